"""Parse text files of unknown encoding with a header line and unquoted, delimited cells.

Each file stays a single row until its header is parsed. Its lines are then exploded into rows that
carry the header metadata. None of these operations trigger a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions import expression
from materia.functions.arrays import empty_if_null
from materia.functions.content import content_kind, text_lines
from materia.functions.text import SPACE, clean, clean_each, strip
from materia.operators.cells import evaluate_once, array_to_columns
from materia.operators.headers import (
    HeaderRule,
    exact_header_indexes,
    coalesce_source_columns,
    with_sources,
)

TILDE = "~"

# Any character except letters, numbers, spaces and quotes can be a delimiter.
_DELIMITER_CANDIDATE = r"""[^\p{L}\p{N} '"]"""


def filter_text_downloads(landed_df: DataFrame, *prefixes: str) -> DataFrame:
    """Return the approved-drug `*.txt` downloads whose content is text, adding a `lines` column.

    If `prefixes` are given, only files whose names start with one of them are included.
    """
    files_df = landed_df.filter(
        (F.col("folder") == "approved")
        & F.col("file_name").rlike(rf"(?is)^({'|'.join(prefixes)}).*\.txt\z")
        & (content_kind("content") == "text")
    )
    return evaluate_once(files_df, lines=text_lines("content"))


@expression
def detected_delimiter(lines: Column) -> Column:
    """Return the most frequent delimiter candidate in the first line, or null if there is none.

    Ties are broken by first occurrence.
    """
    header_line = F.get(lines, 0)

    def build_sort_key(character: Column, position: Column) -> Column:
        remaining_length = F.length(F.replace(header_line, character, F.lit("")))
        return F.struct(
            remaining_length.alias("rest"),
            position.alias("seen"),
            character.alias("character"),
        )

    candidates = F.array_distinct(
        F.regexp_extract_all(header_line, F.lit(_DELIMITER_CANDIDATE), 0)
    )
    return F.array_min(F.transform(candidates, build_sort_key))["character"]


@expression
def split_line(line: Column) -> Column:
    """Split a line into cells on `delimiter`, or on runs of whitespace if `delimiter` is null."""
    delimited_cells = F.split(line, F.concat(F.lit("\\"), F.col("delimiter")))
    return F.coalesce(delimited_cells, F.split(strip(line), f"{SPACE}+"))


@expression
def fits_header(cells: Column) -> Column:
    """Check whether a line's cell count is compatible with `header`.

    A delimited line may have fewer cells, since their positions are preserved. In whitespace-separated
    lines, a missing cell shifts the others, so the count must match exactly.
    """
    column_count = F.array_size("header")
    missing_count = column_count - F.array_size(cells)
    return F.when(F.isnotnull("delimiter"), missing_count >= 0).otherwise(
        (missing_count == 0) & (column_count >= 2)
    )


@expression
def _parse_header(lines: Column) -> Column:
    return F.transform(split_line(F.get(lines, 0)), strip)


def with_header(files_df: DataFrame, delimiter: Column | str = TILDE) -> DataFrame:
    """Add `delimiter` and `header` (the first line's trimmed cells, or null if there are no lines)."""
    files_df = evaluate_once(files_df, delimiter=F.lit(delimiter))
    return evaluate_once(files_df, header=_parse_header("lines"))


@expression
def body_lines(lines: Column) -> Column:
    """Return the lines after the header."""
    return F.slice(lines, 2, F.array_size(lines))


def _parse_valid_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per line with a valid cell count, with its `line_no` and untrimmed `cells`."""
    lines_df = files_df.select(
        "*", F.posexplode(body_lines("lines")).alias("index", "line")
    )
    parsed_df = evaluate_once(
        lines_df, line_no=F.col("index") + 2, cells=split_line("line")
    )
    return parsed_df.filter(fits_header("cells"))


@expression
def absent_headers(header: Column, *required: str) -> Column:
    """Return the `required` column names that are missing from `header`."""
    return F.array_except(F.lit(list(required)), empty_if_null(header))


def read_known_columns(
    files_df: DataFrame, column_map: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Read cleaned rows from files that have every header in `column_map` (header to column name)."""
    valid_files_df = files_df.filter(
        F.array_size(absent_headers("header", *column_map)) == 0
    )
    indexes = exact_header_indexes(F.col("header"), F.lit(list(column_map)))
    parsed_df = _parse_valid_lines(valid_files_df.withColumn("indexes", indexes))
    selected_df = parsed_df.withColumn(
        "picked", F.transform("indexes", lambda index: clean(F.get("cells", index)))
    )
    return array_to_columns(
        selected_df, "picked", column_map.values(), [*keep, "line_no"]
    )


def read_matched_columns(
    files_df: DataFrame,
    rules: Sequence[HeaderRule],
    target_columns: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read cleaned rows, using `rules` to map each file's headers to `target_columns`."""
    parsed_df = _parse_valid_lines(with_sources(files_df, rules, target_columns))
    return coalesce_source_columns(
        evaluate_once(parsed_df, cells=clean_each("cells")), target_columns, keep
    )
