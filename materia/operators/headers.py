"""Map source file headers to target table columns.

Header names and order can vary between files, so each file's header is stored as an array in its
row. Matching runs on that array, once per file, and requires no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions import expression
from materia.functions.json_text import nested_literal
from materia.functions.names import normalise
from materia.operators.cells import evaluate_once, array_to_columns


@dataclass(frozen=True)
class HeaderRule:
    """Header matching rule for one target column. Patterns must be in `normalise` output form.

    Every header that equals one of the `aliases` is a source for the column. If none match, the
    `fallbacks` are tried in order, each first as an exact match and then as a substring.
    """

    target: str
    aliases: tuple[str, ...] = ()
    fallbacks: tuple[str, ...] = ()


def rules_column(rules: Sequence[HeaderRule]) -> Column:
    """Return `rules` as a literal array of structs."""
    rules_schema = "array<struct<target: string, aliases: array<string>, fallbacks: array<string>>>"
    return nested_literal([asdict(rule) for rule in rules], rules_schema)


@expression
def _normalise_header(header: Column) -> Column:
    return F.transform(header, normalise)


def with_header_keys(files_df: DataFrame) -> DataFrame:
    """Add a `header_keys` column containing the normalised names from `header`."""
    return evaluate_once(files_df, header_keys=_normalise_header("header"))


def _matching_indexes(keys: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.array_compact(
        F.transform(keys, lambda key, index: F.when(predicate(key), index))
    )


def match_header(keys: Column, rule: Column) -> Column:
    """Apply a rule and return a struct of `matched_by` and `sources` (0-based header indexes)."""

    def build_match(matched_by: Column, sources: Column) -> Column:
        return F.struct(matched_by.alias("matched_by"), sources.alias("sources"))

    def match_fallback(fallback: Column) -> Column:
        exact_pos = F.array_position(keys, fallback).cast("int")
        substring_index = F.get(
            _matching_indexes(keys, lambda key: key.contains(fallback)), 0
        )
        return F.when(
            exact_pos > 0, build_match(F.lit("exact"), F.array(exact_pos - 1))
        ).when(
            substring_index.isNotNull(),
            build_match(F.lit("contains"), F.array(substring_index)),
        )

    alias_indexes = _matching_indexes(
        keys, lambda key: F.array_contains(rule["aliases"], key)
    )
    return F.coalesce(
        F.when(
            F.arrays_overlap(keys, rule["aliases"]),
            build_match(F.lit("alias"), alias_indexes),
        ),
        F.get(F.array_compact(F.transform(rule["fallbacks"], match_fallback)), 0),
        build_match(F.lit("none"), F.array().cast("array<int>")),
    )


@expression
def _source_indexes(keys: Column, *rules: HeaderRule) -> Column:
    return F.transform(
        rules_column(rules), lambda rule: match_header(keys, rule)["sources"]
    )


def with_sources(
    files_df: DataFrame, rules: Sequence[HeaderRule], target_cols: Sequence[str]
) -> DataFrame:
    """Add a `sources` column with the matching header indexes for each target column, in order."""
    rules_by_target = {rule.target: rule for rule in rules}
    target_rules = [
        rules_by_target.get(target, HeaderRule(target)) for target in target_cols
    ]
    return evaluate_once(
        with_header_keys(files_df),
        sources=_source_indexes("header_keys", *target_rules),
    )


@expression
def _leftmost_cells(sources: Column) -> Column:
    def coalesce_cells(indexes: Column) -> Column:
        initial = F.lit(None).cast("string")
        return F.aggregate(
            indexes, initial, lambda acc, i: F.coalesce(acc, F.get("cells", i))
        )

    return F.transform(sources, coalesce_cells)


def coalesce_source_columns(
    df: DataFrame, target_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Build each target column from the first non-null value of its `sources` in cleaned `cells`.

    Headers that map to the same target are coalesced, which avoids column name collisions.
    """
    coalesced_df = df.withColumn("picked", _leftmost_cells("sources"))
    return array_to_columns(coalesced_df, "picked", target_cols, keep)


def exact_header_indexes(header: Column, names: Column) -> Column:
    """Return the index of the first exact match in `header` for each of `names`, or -1."""
    return F.transform(
        names, lambda name: F.array_position(header, name).cast("int") - 1
    )


@expression
def repeated_names(header: Column) -> Column:
    """Return the distinct names that appear more than once in `header`."""
    duplicates = F.filter(
        header, lambda name, index: F.array_position(header, name) <= index
    )
    return F.array_distinct(duplicates)
