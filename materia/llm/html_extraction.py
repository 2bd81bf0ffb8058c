"""Extract the main text of web pages by diffing each page against its nearest URL on the same host.

Pages with nearby paths share a site template. Each page's lines are aligned with those of the
neighbouring path, and the lines in their longest common subsequence are removed. Neighbours are found
with one distributed sort, regardless of host size, which shuffles line hashes rather than text.

Diffing alone would keep an advert that changes on every page, and remove a paragraph quoted by two
articles. Markup therefore takes precedence: elements marked as boilerplate are removed, and prose
inside an `article` element is kept. The diff classifies all other lines.
"""

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from materia.llm.alignment import lcs_indices
from materia.llm.html_lines import extract_candidate_lines
from materia.llm.words import text_key, text_slices, sanitise_text
from materia.operators.combine import lookup_join
from materia.operators.ordering import with_global_row_number
from materia.workspace import stash

_URL_PATTERN = r"(?s)^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"

# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_\w+|ref|fbclid|gclid)=[^&]*&?"

_PAGE_SCHEMA = pa.schema(
    {
        "title": pa.int64(),
        "lines": pa.list_(pa.string()),
        "marks": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "is_prose": pa.list_(pa.bool_()),
    }
)
_DELETIONS_SCHEMA = pa.schema({"key": pa.binary(), "is_deleted": pa.list_(pa.bool_())})


def _fingerprint(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _parse_page(html: str) -> dict:
    title, lines = extract_candidate_lines(html)
    return {
        "title": _fingerprint(title) if title.strip() else None,
        "lines": [line.text for line in lines],
        "marks": [_fingerprint(line.text, line.place) for line in lines],
        "lengths": [len(line.text) for line in lines],
        "is_prose": [line.is_article_prose for line in lines],
    }


def _parse_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for row_slice in text_slices(batch):
            yield pa.array(
                map(_parse_page, batch[row_slice].to_pylist()), pa.struct(_PAGE_SCHEMA)
            )


def _find_template_lines(page: dict) -> set[int]:
    """Return the indices of lines shared with the nearest neighbour, or with both in a tie.

    Proximity is the number of leading directories in common. Neighbours that duplicate the page are
    skipped, since diffing against them would remove the article too.
    """
    shared_by_depth = {}
    total_length = sum(page["lengths"])
    for neighbour in page["neighbours"]:
        shared_indices = lcs_indices(page["marks"], neighbour["marks"])
        remaining_length = total_length - sum(
            page["lengths"][i] for i in shared_indices
        )
        same_title = page["title"] is not None and page["title"] == neighbour["title"]
        if remaining_length > (total_length / 4 if same_title else 0):
            prefix_depth = len(
                commonprefix([p["path"].split("/")[:-1] for p in (page, neighbour)])
            )
            shared_by_depth[prefix_depth] = shared_indices & shared_by_depth.get(
                prefix_depth, shared_indices
            )
    return shared_by_depth[max(shared_by_depth)] if shared_by_depth else set()


def _flag_template_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        deletions = []
        for page in batch.to_struct_array():
            template_indices = _find_template_lines(page := page.as_py())
            is_deleted = [
                i in template_indices and not is_prose
                for i, is_prose in enumerate(page["is_prose"])
            ]
            if any(is_deleted):
                deletions.append({"key": page["key"], "is_deleted": is_deleted})
        yield pa.RecordBatch.from_pylist(deletions, _DELETIONS_SCHEMA)


def _find_adjacent_pages(page_features: DataFrame) -> DataFrame:
    """For each `host` and `path`, return one page from the previous path and one from the next."""
    representative = F.min_by(F.struct("path", "title", "marks"), "key").alias("page")
    paths = with_global_row_number(
        page_features.groupBy("host", "path").agg(representative), ["host", "path"], "n"
    )
    shifted = paths.selectExpr("host", "explode(array(n - 1, n + 1)) AS n", "page")
    neighbours = shifted.groupBy("host", "n").agg(
        F.collect_list("page").alias("neighbours")
    )
    return paths.drop("page").join(neighbours, ["host", "n"]).drop("n")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the article `text` from the full `html`, and `n_template_lines` removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. There is one row per input row, regardless of its id. A null or empty page yields
    empty text. A page with no host, or with no neighbour that differs from it, is extracted using
    markup alone. Other columns are ignored.
    """
    parse_udf = F.arrow_udf(_parse_pages, from_arrow_schema(_PAGE_SCHEMA))
    page_key = F.concat(text_key("url"), text_key("html"))
    parsed = pages.select(
        "page_id",
        "url",
        page_key.alias("key"),
        parse_udf(sanitise_text("html")).alias("page"),
    )
    parsed = stash(parsed.select("page_id", "url", "key", "page.*"), "page-lines")

    path = F.regexp_replace(
        F.regexp_extract(sanitise_text("url"), _URL_PATTERN, 2),
        _TRACKING_PARAM_PATTERN,
        "",
    )
    page_features = parsed.select(
        F.lower(F.regexp_extract(sanitise_text("url"), _URL_PATTERN, 1)).alias("host"),
        F.rtrim(path, F.lit("/?&")).alias("path"),
        *["key", "title", "marks", "lengths", "is_prose"],
    ).where("host != '' AND size(marks) > 0")
    with_neighbours = lookup_join(
        page_features, _find_adjacent_pages(page_features), ["host", "path"], "inner"
    )
    deletions = with_neighbours.mapInArrow(
        _flag_template_lines, from_arrow_schema(_DELETIONS_SCHEMA)
    )
    deletions = stash(deletions.distinct(), "template-lines")

    content_lines = F.filter(
        "lines", lambda _, i: ~F.get("is_deleted", i).eqNullSafe(True)
    )
    return lookup_join(parsed, deletions, "key").select(
        "page_id",
        "url",
        F.array_join(content_lines, "\n\n").alias("text"),
        (F.array_size("lines") - F.array_size(content_lines))
        .cast("bigint")
        .alias("n_template_lines"),
    )
