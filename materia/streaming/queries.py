"""Entry points that run each streaming job from scratch over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from materia.plans.approved.star import PRODUCT_KEY, ROLLUP_INPUTS
from materia.sources.rules import read_header_rules
from materia.streaming import approved, biologics, concepts
from materia.streaming.feeds import backfill
from materia.workspace import new_run_folder


def stream_patent_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patent fact table by appending only the new facts from each batch."""
    patents = backfill(spark, data_dir, "drug_patents")
    return approved.append_patents(
        patents, new_run_folder(spark, "stream_patent_append")
    )


def stream_application_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the application dimension by upserting the applications affected by each batch."""
    products = backfill(
        spark, data_dir, "drug_products", *ROLLUP_INPUTS, "release_date"
    )
    return approved.roll_up_applications(
        products, new_run_folder(spark, "stream_application_rollup")
    )


def stream_orphan_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether each patent's product arrived within a week of the patent, later, or not at all."""
    patents = backfill(spark, data_dir, "drug_patents", *PRODUCT_KEY, "received_at")
    products = backfill(spark, data_dir, "drug_products", *PRODUCT_KEY, "received_at")
    return approved.watch_orphans(
        patents, products, new_run_folder(spark, "stream_orphan_watch")
    )


def stream_biologics_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest biologic products from landed listings, reading each file only on arrival."""
    return biologics.track_distinct_products(
        backfill(spark, data_dir, "landed_files"),
        read_header_rules(spark, data_dir)["biologics"],
        new_run_folder(spark, "stream_biologics_folder"),
    )


def stream_pack_code_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's current and retired pack codes from the service responses."""
    responses = backfill(spark, data_dir, "service_responses")
    return concepts.track_pack_codes(
        responses, new_run_folder(spark, "stream_pack_code_upsert")
    )


def stream_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, malformed, retryable and refused concept service calls per hour."""
    responses = backfill(spark, data_dir, "service_responses")
    return concepts.track_health(
        responses, new_run_folder(spark, "stream_service_health")
    )
