"""Strict JSON parsing and literals of nested types."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from materia.functions import expression

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@expression
def is_valid_json(text: Column) -> Column:
    """Check whether `text` is exactly one complete JSON value; never null.

    Spark's parser returns partial results for truncated JSON and ignores trailing content. To catch
    both, the text is wrapped in an array followed by a sentinel it cannot contain: its own hash.
    The sentinel is parsed as the second element only if the text is one complete value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(sentinel)


@expression
def parse_json(text: Column, schema: str) -> Column:
    """Parse `text` with `schema`, returning null for invalid JSON."""
    return F.when(is_valid_json(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal from a small nested config value. The optimiser constant-folds it once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
