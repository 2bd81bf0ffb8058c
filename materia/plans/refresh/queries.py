"""Jobs that refresh the warehouse from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from materia.plans.approved.star import star_tables
from materia.plans.refresh.backfill import Backfill
from materia.plans.refresh.dim_fact import load_dimensions_and_facts
from materia.plans.refresh.run import Refresh
from materia.sinks.files import write_csv_tables
from materia.sinks.warehouse import CatalogSchema
from materia.sources.rules import read_header_rules, read_table_rules
from materia.sources.tables import read_table, read_tables
from materia.workspace import new_run_folder


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and load all thirteen tables into schema `raw`; return per-table counts."""
    run_dir = new_run_folder(spark, "full_refresh_run")
    refresh = Refresh(
        spark, data_dir, run_dir, CatalogSchema(spark, location=f"{run_dir}/raw")
    )
    refresh.run()
    refresh.raise_if_load_failed()
    return refresh.summary()


def dim_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the approved-drug tables into `dim` and `fact` via CSV; return column statistics."""
    run_dir = new_run_folder(spark, "dim_fact_load")
    inputs = read_tables(
        spark, data_dir, "drug_products", "drug_patents", "drug_exclusivities"
    )
    write_csv_tables(star_tables(*inputs), f"{run_dir}/csv")
    dim, fact = (
        CatalogSchema(spark, name, f"{run_dir}/{name}") for name in ("dim", "fact")
    )
    return load_dimensions_and_facts(spark, f"{run_dir}/csv", dim, fact)


def release_backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every downloaded release into schema `raw`; return per-table load results."""
    run_dir = new_run_folder(spark, "release_backfill_load")
    backfill = Backfill(
        read_table(spark, data_dir, "landed_files"), read_header_rules(spark, data_dir)
    )
    target = CatalogSchema(spark, location=f"{run_dir}/raw")
    return backfill.run(read_table_rules(spark, data_dir), f"{run_dir}/staged", target)
