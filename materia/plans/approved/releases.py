"""Ingest release archives in a single query plan, keeping releases isolated from each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions.content import text_lines
from materia.operators.cells import evaluate_once
from materia.operators.combine import union_all
from materia.plans.approved import files, star
from materia.sinks.files import replace_csv_partitions, save
from materia.sources import delimited
from materia.sources.archives import base_name, with_members
from materia.sources.rules import HeaderRules
from materia.workspace import run_concurrently_by_key, new_run_folder

# A release archive must contain a `<name>.txt` member for each of these names.
MEMBERS = ("products", "patent", "exclusivity")

# Maps each table to its row count column in the summary.
COUNT_COLUMNS = {
    "ob_dim_application": "applications",
    "ob_dim_product": "products",
    "ob_dim_tecode": "te_codes",
    "ob_dim_product_te": "product_codes",
    "ob_fact_patent": "patents",
    "ob_fact_exclusivity": "exclusivities",
}


def _last_member_content(name: str) -> Column:
    matching_members = F.filter(
        "members", lambda member: base_name(member["name"]) == f"{name}.txt"
    )
    return F.try_element_at(matching_members, F.lit(-1))["content"]


def extract_release_archives(landed_files: DataFrame) -> DataFrame:
    """Return one row per archive with its `status` and, if 'ok', the lines of each of MEMBERS."""
    archives = landed_files.filter(
        (F.col("folder") == "approved") & F.col("file_name").ilike("%.zip")
    )
    contents = F.array(*[_last_member_content(name) for name in MEMBERS])
    extracted = evaluate_once(
        with_members(archives, rf"(^|/)({'|'.join(MEMBERS)})\.txt\Z"),
        unreadable=F.isnull("members"),
        texts=F.transform(contents, text_lines),
    )
    missing_headers = delimited.absent_headers("header", *files.PRODUCT_HEADERS)
    status = (
        F.when(F.col("unreadable"), "bad_archive")
        .when(F.exists("texts", F.isnull), "missing_member")
        .when(F.array_size(missing_headers) > 0, "bad_products")
        .otherwise("ok")
    )
    product_files = extracted.withColumn(
        "lines", F.get("texts", MEMBERS.index("products"))
    )
    validated = evaluate_once(delimited.with_header(product_files), status=status)
    valid_texts = F.when(F.col("status") == "ok", F.col("texts"))
    member_lines = [
        F.get(valid_texts, index).alias(name) for index, name in enumerate(MEMBERS)
    ]
    return validated.select("file_id", "status", *member_lines)


def get_member_lines(releases: DataFrame, member: str) -> DataFrame:
    """Return the `file_id` and the given member's `lines` for each valid release."""
    return releases.filter(F.col("status") == "ok").select(
        "file_id", F.col(member).alias("lines")
    )


def build_release_tables(
    releases: DataFrame, rules: HeaderRules
) -> dict[str, DataFrame]:
    """Build the six star schema tables for all valid releases, with `file_id` as the first column."""
    scope = ["file_id"]
    products, patents, exclusivities = (
        get_member_lines(releases, member) for member in MEMBERS
    )
    product_rows = files.read_products(products).withColumnRenamed("line_no", "row_id")
    return {
        **star.build_dimensions(product_rows, scope),
        "ob_fact_patent": files.read_patents(patents, rules, scope),
        "ob_fact_exclusivity": files.read_exclusivities(exclusivities, rules, scope),
    }


def ingest_releases(
    landed_files: DataFrame, rules: HeaderRules, output_dir: str
) -> DataFrame:
    """Write `output_dir/<table>/file_id=<release>` as CSV and return each release's row counts.

    Only the partitions of the input releases are overwritten. Failed releases write no partitions.
    """
    releases = save(
        extract_release_archives(landed_files),
        new_run_folder(landed_files.sparkSession, "releases"),
        "opened",
    )
    valid_release_ids = releases.filter(F.col("status") == "ok").select("file_id")
    tables = build_release_tables(releases, rules)

    def write_table(name: str) -> DataFrame:
        row_counts = replace_csv_partitions(
            tables[name], valid_release_ids, output_dir, name
        )
        return row_counts.withColumn("table_name", F.lit(name))

    table_counts = union_all(
        run_concurrently_by_key(landed_files.sparkSession, write_table, tables).values()
    )
    release_counts = table_counts.groupBy("file_id").agg(
        *[
            F.sum(F.when(F.col("table_name") == table, F.col("row_count"))).alias(
                column
            )
            for table, column in COUNT_COLUMNS.items()
        ]
    )
    return releases.select("file_id", "status").join(release_counts, "file_id", "left")
