"""Fetch URLs on the executors, with retries and bounded concurrency to limit server load."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HTTP_OK = 200

# Retry on rate limiting and transient server errors.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)

_RESPONSE_SCHEMA = (
    "attempt int, fetched_at timestamp_ntz, http_status int, content binary"
)

# Response bytes that a task buffers before emitting a record batch.
_BATCH_BYTES = 32 << 20

# Takes a URL and a timeout; returns (status, body), both None if no response was received.
Transport = Callable[[str, float], tuple[int | None, bytes | None]]


def http_get(url: str, timeout_seconds: float) -> tuple[int | None, bytes | None]:
    """Send a GET request. This default transport follows redirects and honours proxy env vars."""
    if not url.startswith(("http://", "https://")):
        raise ValueError(f"not an HTTP address: {url}")
    request = urllib.request.Request(url, headers={"User-Agent": "materia"})
    try:
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class Fetcher:
    """HTTP client with at most `connections` concurrent requests and exponential retry backoff."""

    connections: int = 8
    attempts: int = 5
    backoff: float = 1.5
    timeout_seconds: float = 20.0
    transport: Transport = http_get

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch each `url` and return one row per attempt.

        Adds `attempt`, `fetched_at`, `http_status` and `content`. The requests are sent every time
        the result is evaluated, so write it to storage and read it back before use.
        """
        schema = StructType(
            [*requests_df.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, buffered_bytes = [], 0
                for request in batch.to_pylist():
                    rows += [
                        {**request, **response}
                        for response in self._calls(request["url"])
                    ]
                    buffered_bytes += len(rows[-1]["content"] or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return requests_df.repartition(self.connections, "url").mapInArrow(
            fetch_partition, schema
        )

    def _calls(self, url: str) -> Iterator[dict]:
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                time.sleep(self.backoff ** (attempt - 1))
            now = datetime.now(UTC).replace(tzinfo=None)
            status, content = self.transport(url, self.timeout_seconds)
            yield {
                "attempt": attempt,
                "fetched_at": now,
                "http_status": status,
                "content": content,
            }
            if status is not None and status not in RETRYABLE_STATUSES:
                return
