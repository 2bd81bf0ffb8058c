"""Queries that build the marts from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from materia.plans.approved import queries as approved
from materia.plans.biologics import queries as biologics
from materia.plans.marts import bundle
from materia.workspace import new_run_folder


def mart_ob_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of products with their application's holder, type, status and first approval."""
    products = approved.ob_dim_product(spark, data_dir)
    applications = approved.ob_dim_application(spark, data_dir)
    return bundle.OB_PRODUCTS.of(bundle.with_application(products, applications))


def mart_ob_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of patent listings that have an expiry date."""
    return bundle.OB_PATENTS.of(approved.ob_fact_patent(spark, data_dir))


def mart_ob_exclusivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of exclusivity periods that have an end date."""
    return bundle.OB_EXCLUSIVITY.of(approved.ob_fact_exclusivity(spark, data_dir))


def mart_pb_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of biologic products."""
    return bundle.PB_PRODUCTS.of(biologics.pb_dim_product(spark, data_dir))


def mart_pb_biosimilars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of biosimilars and their reference products."""
    return bundle.PB_BIOSIMILARS.of(biologics.pb_dim_biosimilar(spark, data_dir))


def mart_bundle_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five marts as CSV and return the written and dropped row counts for each."""
    star_tables = {
        "ob_dim_application": approved.ob_dim_application(spark, data_dir),
        "ob_dim_product": approved.ob_dim_product(spark, data_dir),
        "ob_fact_patent": approved.ob_fact_patent(spark, data_dir),
        "ob_fact_exclusivity": approved.ob_fact_exclusivity(spark, data_dir),
        "pb_dim_product": biologics.pb_dim_product(spark, data_dir),
        "pb_dim_biosimilar": biologics.pb_dim_biosimilar(spark, data_dir),
    }
    return bundle.export_bundle(
        star_tables, new_run_folder(spark, "mart_bundle_export")
    )
