"""Input table schemas and readers.

Each table is stored in the data folder as `<name>.parquet`, either a file or a directory of files.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RAW_PRODUCT_COLUMNS = (
    "ingredient",
    "df_route",
    "trade_name",
    "applicant",
    "strength",
    "appl_type",
    "appl_no",
    "product_no",
    "te_code",
    "approval_date",
    "rld",
    "rs",
    "marketing_type",
    "applicant_full_name",
)
RAW_PATENT_COLUMNS = (
    "appl_no",
    "appl_type",
    "product_no",
    "patent_no",
    "patent_expire_date_text",
    "drug_substance_flag",
    "drug_product_flag",
    "patent_use_code",
    "delist_flag",
    "submission_date",
)
RAW_EXCLUSIVITY_COLUMNS = (
    "appl_no",
    "appl_type",
    "product_no",
    "exclusivity_code",
    "exclusivity_date",
)
RAW_LISTING_COLUMNS = (
    "nru",
    "applicant",
    "bla_number",
    "proprietary_name",
    "proper_name",
    "strength",
    "dosage_form",
    "route_of_administration",
    "marketing_status",
    "licensure",
    "approval_date",
    "ref_product_proper_name",
    "ref_product_proprietary_name",
    "date_of_first_licensure",
    "exclusivity_expiration_date",
    "first_interchangeable_exclusivity_exp_date",
    "ref_product_exclusivity_exp_date",
    "orphan_exclusivity_exp_date",
)


def _build_release_schema(columns: Sequence[str]) -> str:
    columns_ddl = ", ".join(f"{name} string" for name in columns)
    return f"{columns_ddl}, release_date date, received_at timestamp_ntz"


_DOWNLOADS_SCHEMA = (
    "file_id bigint, folder string, file_name string, release_date date, "
    "received_at timestamp_ntz, content binary"
)

SCHEMAS = {
    "drug_products": f"row_id bigint, {_build_release_schema(RAW_PRODUCT_COLUMNS)}",
    "drug_patents": _build_release_schema(RAW_PATENT_COLUMNS),
    "drug_exclusivities": _build_release_schema(RAW_EXCLUSIVITY_COLUMNS),
    "biologic_listings": f"row_id bigint, {_build_release_schema(RAW_LISTING_COLUMNS)}",
    "lookup_names": "name_id bigint, drug_name string",
    "service_responses": (
        "response_id bigint, endpoint string, request string, fetched_at timestamp_ntz, "
        "http_status int, body string"
    ),
    "landed_files": _DOWNLOADS_SCHEMA,
    "landed_workbooks": _DOWNLOADS_SCHEMA,
    "staged_files": (
        "file_id bigint, batch_id bigint, table_name string, received_at timestamp_ntz, "
        "content binary"
    ),
    "table_rules": (
        "table_name string, source_area string, column_names array<string>, "
        "required_columns array<string>, key_columns array<string>, parent_table string, "
        "link_columns array<string>"
    ),
    "header_aliases": (
        "alias_id bigint, file_kind string, target_column string, match_rule string, "
        "spelling string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small job summary DataFrame via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
