"""Jobs that process the staged files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from materia.operators.column_types import infer_types
from materia.plans.staging import loading, typed_loading, validation
from materia.plans.staging.gated_loading import ValidatedAppend
from materia.sinks.files import report_rejected_rows
from materia.sinks.warehouse import DEFAULT_SCHEMA, CatalogSchema
from materia.sources import staged
from materia.sources.rules import read_table_rules
from materia.sources.tables import read_table
from materia.workspace import new_run_folder, generate_run_id


def _read_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_files")


def staged_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells in the staged files as strings. Unreadable files are reported and skipped."""
    files_df = staged.parse_files(_read_staged_files(spark, data_dir))
    run_dir = new_run_folder(spark, "staged_csv_scan")
    report_rejected_rows(staged.unreadable_files(files_df), run_dir, "unreadable_files")
    return staged.explode_file_cells(files_df)


def duplicate_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate column names in staged file headers, which indicate a rename collision."""
    return staged.repeated_headers(_read_staged_files(spark, data_dir))


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the database type of each staged column."""
    cells_df = staged.explode_file_cells(
        staged.parse_files(_read_staged_files(spark, data_dir))
    )
    return infer_types(cells_df).select(
        "table_name", "column_name", "filled", "max_length", "inferred_type"
    )


def staged_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged batch and record the result; return all errors and warnings."""
    return validation.validate_batches(
        _read_staged_files(spark, data_dir),
        read_table_rules(spark, data_dir),
        new_run_folder(spark, "staged_batch_validation"),
    )


def staged_load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the tables in schema `raw` with all staged rows; return per-table load metrics."""
    target = CatalogSchema(spark, location=new_run_folder(spark, "staged_load_replace"))
    rules = read_table_rules(spark, data_dir)
    return loading.replace_tables(_read_staged_files(spark, data_dir), rules, target)


def gated_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append batches that pass validation to a new, empty schema; return each batch's decision."""
    run_dir = new_run_folder(spark, "gated_append_load")
    target = CatalogSchema(
        spark, f"{DEFAULT_SCHEMA}_{generate_run_id()}", f"{run_dir}/tables"
    )
    loader = ValidatedAppend(
        target, read_table_rules(spark, data_dir), f"{run_dir}/ledger"
    )
    return loader.run(_read_staged_files(spark, data_dir))


def concept_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged concept tables into schema `dim` with declared types; return the pack dimension."""
    target = CatalogSchema(spark, "dim", new_run_folder(spark, "concept_typed_load"))
    typed_loading.load_concept_tables(_read_staged_files(spark, data_dir), target)
    return target.read("rxnorm_dim_productpack")


def inferred_type_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged tables into schema `typed`; return per-column type conversion results."""
    target = CatalogSchema(spark, "typed", new_run_folder(spark, "inferred_type_load"))
    return typed_loading.load_inferred_tables(
        _read_staged_files(spark, data_dir), target
    )
