"""Test the refresh options and the outputs of the other write jobs."""

from pathlib import Path

import pytest

from materia.plans.biologics import sql as biologics_sql
from materia.plans.concepts import sql as concepts_sql
from materia.plans.concepts.ingest import ingest_concepts
from materia.plans.quality.keys import quarantine_orphans
from materia.plans.refresh.dim_fact import load_dimensions_and_facts
from materia.plans.refresh.queries import full_refresh_run
from materia.plans.refresh.run import Refresh, RefreshOptions
from materia.sinks.files import write_csv
from materia.sinks.warehouse import CatalogSchema, TableLoadError
from materia.sources.tables import read_tables, create_summary_df
from tests.support.data import (
    assert_rows_equal,
    to_csv_values,
    read_written_csv,
    collect_tuples,
)


@pytest.fixture
def refresh(spark, schema, tmp_path):
    def run_refresh(data, **overrides) -> dict[str, str]:
        options = RefreshOptions(**{"areas": ["biologics"], **overrides})
        job = Refresh(spark, data.path, str(tmp_path / "work"), schema, options)
        succeeded = job.run()
        steps_df = spark.read.parquet(str(tmp_path / "work" / "steps")).select(
            "step", "status"
        )
        statuses = dict(collect_tuples(steps_df))
        assert succeeded == (statuses["overall"] == "ok")
        return statuses

    return run_refresh


def errors(spark, base_dir: Path):
    report_df = spark.read.parquet(str(base_dir / "work" / "report"))
    return report_df.filter("severity = 'error'").select("table_name", "check_name")


def test_refresh_resumes_from_staged_tables_and_appends(
    refresh, awkward, schema, tmp_path
):
    assert refresh(awkward, skip_load=True)["load"] == "skipped"
    empty_data = awkward.derive(tmp_path / "empty")
    for _ in range(2):
        statuses = refresh(
            empty_data, skip_ingest=True, skip_validation=True, append=True
        )
        assert (
            list(statuses.values()).count("skipped") == 2
            and statuses["overall"] == "ok"
        )

    flags_sql = f"SELECT interchangeability_flag = 'Y' FROM ({biologics_sql.BIOSIMILAR_DIMENSION})"
    loaded_df = schema.read("pb_dim_biosimilar").select("interchangeability_flag")
    assert_rows_equal(loaded_df, collect_tuples(awkward.query(flags_sql)) * 2)


def test_empty_table_blocks_load_unless_forced(
    spark, refresh, sample, schema, tmp_path
):
    data = sample.derive(tmp_path / "data", biologic_listings=[{"bla_number": "1"}])
    assert refresh(data)["load"] == "blocked"
    assert not spark.catalog.databaseExists(schema.name)
    assert_rows_equal(
        errors(spark, tmp_path),
        [("pb_dim_biosimilar", "empty"), ("pb_fact_exclusivity", "empty")],
    )

    assert refresh(data, skip_ingest=True, force_load=True)["load"] == "ok"
    assert schema.read("pb_dim_product").count() == 1


def test_failed_source_does_not_stop_other_ingests(spark, refresh, awkward, tmp_path):
    tables = {
        name: awkward.rows(name)
        for name in ("biologic_listings", "lookup_names", "landed_files")
    }
    data = awkward.derive(tmp_path / "data", **tables)
    Path(data.path, "service_responses.parquet").write_bytes(
        b"deliberately not Parquet"
    )

    statuses = refresh(data, areas=["biologics", "concepts"], scan_downloads=True)
    assert (statuses["ingest biologics"], statuses["ingest concepts"]) == (
        "ok",
        "failed",
    )
    assert statuses["load"] == "blocked"
    missing_table_errors = [
        (f"rxnorm_dim_{name}", "missing")
        for name in ("ingredient", "product", "productpack")
    ]
    download_errors = [
        ("biologics/page.csv", "download_is_html"),
        ("biologics/disguised.csv", "download_is_zip"),
    ]
    assert_rows_equal(errors(spark, tmp_path), missing_table_errors + download_errors)


def test_stale_tables_from_failed_source_are_not_loaded(refresh, awkward, tmp_path):
    data = awkward.derive(
        tmp_path / "data", biologic_listings=awkward.rows("biologic_listings")
    )
    assert refresh(data, skip_validation=True, skip_load=True)["overall"] == "ok"
    Path(data.path, "biologic_listings.parquet").unlink()
    assert refresh(data)["load"] == "blocked"


def test_dimension_load_skips_missing_files_and_appends(spark, schema, tmp_path):
    codes_df = create_summary_df(
        spark, [(" 007 ", " ")], "te_code string, te_description string"
    )
    write_csv(codes_df, str(tmp_path), "ob_dim_tecode")
    for append in (False, False, True):
        load_dimensions_and_facts(spark, str(tmp_path), schema, schema, append)
    assert_rows_equal(schema.read("ob_tecode"), [("007", None)] * 2)


def test_concept_ingest_writes_tables_and_reports(spark, awkward, tmp_path):
    input_dfs = read_tables(spark, awkward.path, "lookup_names", "service_responses")
    ingest_concepts(*input_dfs, str(tmp_path))
    for name, statement in {
        "rxnorm_dim_ingredient": concepts_sql.INGREDIENT_DIMENSION,
        "rxnorm_dim_product": concepts_sql.PRODUCT_DIMENSION,
        "rxnorm_dim_productpack": concepts_sql.PACK_DIMENSION,
        "rxnorm_summary": concepts_sql.PRODUCT_SUMMARY,
    }.items():
        table = awkward.query(statement)
        assert_rows_equal(
            read_written_csv(tmp_path / name, table.column_names),
            to_csv_values(collect_tuples(table)),
        )
    resolution_sql = concepts_sql.NAME_RESOLUTION
    unresolved_sql = (
        f"SELECT name_id, drug_name FROM ({resolution_sql}) WHERE rxcui IS NULL"
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "unresolved_names")),
        collect_tuples(awkward.query(unresolved_sql)),
    )


def test_every_patent_row_is_accepted_or_quarantined_unchanged(
    spark, awkward, tmp_path
):
    patents_df, products_df = read_tables(
        spark, awkward.path, "drug_patents", "drug_products"
    )
    quarantine_orphans(patents_df, products_df, str(tmp_path))
    output_df = spark.read.parquet(str(tmp_path / "lines"))
    assert_rows_equal(
        output_df.select(*patents_df.columns),
        collect_tuples(awkward.table("drug_patents")),
    )
    outcomes_df = output_df.selectExpr("outcome", "reason IS NULL").distinct()
    assert_rows_equal(outcomes_df, [("accepted", True), ("quarantined", False)])


def test_refresh_query_raises_on_load_failure(spark, sample, monkeypatch):
    monkeypatch.setattr(CatalogSchema, "write", lambda *args: 1 / 0)
    with pytest.raises(TableLoadError, match="ob_fact_patent"):
        full_refresh_run(spark, sample.path)
