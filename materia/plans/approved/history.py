"""Current state and change history of products across monthly releases."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from materia.functions.drugs import is_marketed
from materia.functions.names import name_key
from materia.functions.text import clean
from materia.operators.cells import clean_cells, evaluate_once
from materia.operators.ordering import top_n_per_key
from materia.plans.approved.star import PRODUCT_KEY
from materia.sinks.keyed_table import KeyedTable
from materia.sources.tables import SCHEMAS
from materia.workspace import checkpoint, run_concurrently

# Current-product columns taken from each product's latest row, mapped to their source columns.
CURRENT_CELLS = {
    "trade_name": "trade_name",
    "active_ingredient": "ingredient",
    "strength": "strength",
    "marketing_status": "marketing_type",
    "te_codes": "te_code",
    "applicant_name": "applicant_full_name",
}


def has_product_key() -> Column:
    return F.isnotnull("appl_no") & F.isnotnull("product_no")


def latest_first_order() -> list[Column]:
    """Return the latest-first sort order: by release date, then by source row position."""
    return [F.desc("release_date"), F.desc("row_id")]


def filter_keyed_rows(rows: DataFrame) -> DataFrame:
    """Clean the product key columns of a raw table and drop rows with an incomplete key."""
    return rows.withColumns({name: clean(name) for name in PRODUCT_KEY}).filter(
        has_product_key()
    )


def current_products(products: DataFrame, *columns: str) -> DataFrame:
    """Return the key and cleaned `columns` of each product's last row in its latest release."""
    keyed_rows = filter_keyed_rows(
        products.select(*PRODUCT_KEY, *columns, "release_date", "row_id")
    )
    latest_rows = top_n_per_key(keyed_rows, PRODUCT_KEY, latest_first_order())
    return evaluate_once(
        latest_rows.select(*PRODUCT_KEY, *columns),
        **{name: clean(name) for name in columns},
    )


def build_status_history(products: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's marketing status and application holder.

    Rows are first deduplicated to one per product and release, so each window partition is
    bounded by the number of releases, however often the product is listed.
    """
    dedup_key = [*PRODUCT_KEY, "release_date"]
    keyed_rows = filter_keyed_rows(
        products.select(*dedup_key, "row_id", "marketing_type", "applicant_full_name")
    )
    state = F.struct(
        F.upper(clean("marketing_type")).alias("marketing_status"),
        F.upper(clean("applicant_full_name")).alias("applicant_name"),
    )
    snapshots = top_n_per_key(keyed_rows, dedup_key, [F.desc("row_id")]).select(
        *dedup_key, state.alias("state")
    )
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("release_date")
    has_changed = ~F.col("state").eqNullSafe(F.lag("state").over(product_window))
    return (
        snapshots.withColumn("changed", has_changed)
        .filter("changed")
        .select(
            *PRODUCT_KEY,
            F.row_number().over(product_window).alias("version_no"),
            "state.*",
            F.col("release_date").alias("valid_from"),
            F.lead("release_date").over(product_window).alias("valid_to"),
        )
    )


def count_changes_per_release(products: DataFrame) -> DataFrame:
    """Count the products added, withdrawn, reinstated or transferred to a new holder per release.

    Releases without changes get zeros. A blank status or holder is treated as unknown, so each
    value is compared with the product's last non-null value.
    """
    preceding_window = Window.partitionBy(*PRODUCT_KEY).orderBy("valid_from")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    status_history = build_status_history(products).withColumns(
        {
            "on_sale": F.when(
                F.isnotnull("marketing_status"), is_marketed("marketing_status")
            ),
            "holder": name_key("applicant_name"),
        }
    )
    previous_values = {
        f"was_{name}": F.last(name, True).over(preceding_window)
        for name in ("on_sale", "holder")
    }
    on_sale = F.col("on_sale")
    was_on_sale = F.col("was_on_sale")
    change_counts = (
        status_history.withColumns(previous_values)
        .groupBy(F.col("valid_from").alias("release_date"))
        .agg(
            F.count_if(F.col("version_no") == 1).alias("added"),
            F.count_if(was_on_sale & ~on_sale).alias("withdrawn"),
            F.count_if(on_sale & ~was_on_sale).alias("returned"),
            F.count_if(F.col("holder") != F.col("was_holder")).alias("changed_holder"),
        )
    )
    return (
        products.select("release_date")
        .distinct()
        .join(change_counts, "release_date", "left")
        .fillna(0)
    )


def _get_latest_per_product(rows: DataFrame) -> DataFrame:
    latest_row = F.max(F.struct("last_release", "row_id", *CURRENT_CELLS))
    merged = rows.groupBy(*PRODUCT_KEY).agg(
        latest_row.alias("newest"), F.min("first_release").alias("first_release")
    )
    return merged.select(*PRODUCT_KEY, "newest.*", "first_release")


class ProductStore:
    """Stores each product's latest row in `current` and rows without a product key in `rejects`.

    Merges keep the latest row and the earliest release date, so they are idempotent and independent
    of batch order. Reopening the same folder resumes from the previous run's state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        string_cols_ddl = ", ".join(
            f"{name} string" for name in (*PRODUCT_KEY, *CURRENT_CELLS)
        )
        schema = StructType.fromDDL(
            f"{string_cols_ddl}, row_id bigint, first_release date, last_release date"
        )
        raw_schema = StructType.fromDDL(SCHEMAS["drug_products"])
        self.current = KeyedTable(spark, f"{folder}/current", schema, PRODUCT_KEY)
        self.rejects = KeyedTable(spark, f"{folder}/rejects", raw_schema, ["row_id"])

    def apply(self, batch: DataFrame) -> None:
        """Upsert a batch of raw product rows."""
        cleaned = checkpoint(clean_cells(batch))
        updates = cleaned.filter(has_product_key()).select(
            *PRODUCT_KEY,
            *[F.col(source).alias(target) for target, source in CURRENT_CELLS.items()],
            "row_id",
            F.col("release_date").alias("first_release"),
            F.col("release_date").alias("last_release"),
        )
        latest_rows = _get_latest_per_product(updates)
        rejected_rows = cleaned.filter(~has_product_key())
        run_concurrently(
            batch.sparkSession,
            lambda: self.current.merge(
                latest_rows, _get_latest_per_product, self.current.next_version()
            ),
            lambda: self.rejects.upsert(rejected_rows, self.rejects.next_version()),
        )


def split_by_arrival_time(rows: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into `num_batches` equal-length `received_at` intervals, earliest first.

    Each batch is a plain range filter, so predicate pushdown skips the files and row groups outside
    its interval.
    """
    received_at = F.col("received_at")
    min_time, max_time = rows.agg(F.min(received_at), F.max(received_at)).first()
    if min_time is None:
        return []
    duration = max_time - min_time + timedelta(seconds=1)
    boundaries = [
        F.lit(str(min_time + duration * i / num_batches)).cast("timestamp_ntz")
        for i in range(num_batches + 1)
    ]
    return [
        rows.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(boundaries)
    ]
