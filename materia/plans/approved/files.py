"""Readers for the four kinds of approved-drug text file. Inputs must have a `lines` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.operators.cells import evaluate_once, parse_dates
from materia.operators.headers import match_header, rules_column, with_header_keys
from materia.plans.approved import star
from materia.sources import delimited
from materia.sources.rules import HeaderRules

# Required headers of a products file, mapped to their target columns.
PRODUCT_HEADERS = {
    "Ingredient": "ingredient",
    "DF;Route": "df_route",
    "Trade_Name": "trade_name",
    "Applicant": "applicant",
    "Strength": "strength",
    "Appl_Type": "appl_type",
    "Appl_No": "appl_no",
    "Product_No": "product_no",
    "TE_Code": "te_code",
    "Approval_Date": "approval_date",
    "RLD": "rld",
    "RS": "rs",
    "Type": "marketing_type",
    "Applicant_Full_Name": "applicant_full_name",
}

# File kinds with variable headers, identified by file name prefix.
MATCHED_KINDS = ("patent", "exclusivity", "application")
FACT_COLUMNS = {"patent": star.PATENT_COLUMNS, "exclusivity": star.EXCLUSIVITY_COLUMNS}

# A file with fewer headers is not considered tilde-delimited.
MIN_FACT_HEADERS = 3


def read_products(files: DataFrame) -> DataFrame:
    """Read product rows from the files that have all required headers."""
    return delimited.read_known_columns(
        delimited.with_header(files), PRODUCT_HEADERS, ["file_id"]
    )


def incomplete_product_files(files: DataFrame) -> DataFrame:
    """Return the files that `read_products` skips, with their missing headers."""
    missing_headers = delimited.absent_headers("header", *PRODUCT_HEADERS).alias(
        "absent_headers"
    )
    header_checks = delimited.with_header(files).select(
        "file_id", "file_name", missing_headers
    )
    return header_checks.filter(F.array_size("absent_headers") > 0)


def read_fact_lines(
    files: DataFrame,
    rules: HeaderRules,
    kind: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Read patent or exclusivity rows as strings, mapped to the fact table's columns."""
    valid_files = delimited.with_header(files).filter(
        F.array_size("header") >= MIN_FACT_HEADERS
    )
    return delimited.read_matched_columns(
        valid_files, rules[kind], FACT_COLUMNS[kind], passthrough_cols
    )


def read_patents(
    files: DataFrame, rules: HeaderRules, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the patent fact table from the files."""
    return star.build_patent_fact(read_fact_lines(files, rules, "patent", scope), scope)


def read_exclusivities(
    files: DataFrame, rules: HeaderRules, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the exclusivity fact table from the files."""
    return star.build_exclusivity_fact(
        read_fact_lines(files, rules, "exclusivity", scope), scope
    )


def _application_files(files: DataFrame) -> DataFrame:
    return delimited.with_header(
        files.filter(F.array_size("lines") > 0), delimited.detected_delimiter("lines")
    )


def read_applications(files: DataFrame, rules: HeaderRules) -> DataFrame:
    """Read and deduplicate application rows, detecting each file's delimiter."""
    applications = delimited.read_matched_columns(
        _application_files(files), rules["application"], star.APPLICATION_COLUMNS
    )
    parsed = parse_dates(
        applications, "first_approval_date", "last_update_date", approval_prefix=True
    )
    return parsed.distinct()


def describe_delimiters(files: DataFrame) -> DataFrame:
    """Report each file's delimiter, column count, and number of valid and skipped lines."""
    data_lines = delimited.body_lines("lines")
    valid_lines = F.filter(
        data_lines, lambda line: delimited.fits_header(delimited.split_line(line))
    )
    file_stats = _application_files(files).withColumn(
        "lines_kept", F.array_size(valid_lines).cast("long")
    )
    return file_stats.select(
        "file_id",
        "delimiter",
        F.array_size("header").alias("column_count"),
        "lines_kept",
        (F.array_size("lines") - 1 - F.col("lines_kept")).alias("lines_skipped"),
    )


def explain_headers(files: DataFrame, rules: HeaderRules) -> DataFrame:
    """Report the matching rule, header position and match count per file and target column."""

    def is_kind(kind: str) -> Column:
        return F.col("file_name").ilike(f"{kind}%")

    applicable_rules = F.coalesce(
        *[F.when(is_kind(kind), rules_column(rules[kind])) for kind in MATCHED_KINDS]
    )
    delimiter = F.when(
        is_kind("application"), delimited.detected_delimiter("lines")
    ).otherwise(delimited.TILDE)
    files_with_headers = with_header_keys(
        delimited.with_header(files.filter(F.array_size("lines") > 0), delimiter)
    )
    matched = evaluate_once(
        files_with_headers.withColumn("rule", F.explode(applicable_rules)),
        match=match_header(F.col("header_keys"), F.col("rule")),
    )
    first_match_index = F.get("match.sources", 0)
    return matched.select(
        "file_id",
        F.col("rule.target").alias("target_column"),
        "match.matched_by",
        F.array_size("match.sources").alias("source_count"),
        (first_match_index + 1).alias("column_no"),
        F.get("header", first_match_index).alias("source_header"),
    )
