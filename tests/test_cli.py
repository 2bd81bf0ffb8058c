"""End-to-end CLI tests, from source files to warehouse tables and marts."""

from materia.cli import main
from materia.plans.marts.sql import APPROVED_PRODUCTS
from materia.sources.tables import RAW_LISTING_COLUMNS
from tests.support import plain_files, plain_staged
from tests.support.data import (
    DataFolder,
    assert_rows_equal,
    to_csv_values,
    read_written_csv,
    collect_tuples,
)


def write_file(path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"full_refresh_run", "stream_orphan_watch"} <= descriptions.keys()
    assert all(text.endswith(".") for text in descriptions.values())


def test_prepare_initializes_data_folder_with_standard_rules(spark, sample, tmp_path):
    assert main(["prepare", str(tmp_path), "--names", "alphamab"]) == 0
    data = DataFolder(tmp_path)
    assert data.rows("lookup_names") == [{"name_id": 1, "drug_name": "alphamab"}]
    for name in ("table_rules", "header_aliases"):
        assert sorted(data.rows(name), key=str) == sorted(sample.rows(name), key=str)


def test_builds_marts_from_landed_files(spark, awkward, schema, tmp_path):
    files = {file["file_name"]: file for file in awkward.rows("landed_files")}
    for name in ("release_1.zip", "release_7.zip", "Listing 2.CSV", "bundle.zip"):
        write_file(
            tmp_path / "landing" / files[name]["folder"] / name, files[name]["content"]
        )
    data = DataFolder(tmp_path / "data")
    work_dir = str(tmp_path / "work")

    assert main(["prepare", data.path, "--landing-dir", str(tmp_path / "landing")]) == 0
    target_args = ["--schema", schema.name, "--location", schema.location]
    assert (
        main(
            [
                "refresh",
                data.path,
                work_dir,
                *target_args,
                "--only",
                "approved",
                "biologics",
            ]
        )
        == 0
    )
    assert main(["export-marts", data.path, work_dir, str(tmp_path / "marts")]) == 0

    listings = sorted(data.rows("biologic_listings"), key=lambda row: row["row_id"])
    for actual, expected in zip(listings, plain_files.listing_rows(data), strict=True):
        assert all(actual[name] == expected[name] for name in RAW_LISTING_COLUMNS)
    products = data.rows("drug_products")
    assert schema.read("ob_dim_product").count() == len(products) > 0
    expected_mart = awkward.query(APPROVED_PRODUCTS, drug_products=products)
    exported_rows = read_written_csv(
        tmp_path / "marts" / "ob_products", expected_mart.column_names
    )
    assert_rows_equal(exported_rows, to_csv_values(collect_tuples(expected_mart)))


def test_writes_validation_report_for_staged_files(spark, awkward, schema, tmp_path):
    for file in awkward.rows("staged_files"):
        path = tmp_path / "in" / str(file["batch_id"]) / f"{file['table_name']}.csv"
        write_file(path, file["content"])
    data_dir = str(tmp_path / "data")

    assert main(["prepare", data_dir, "--staging-dir", str(tmp_path / "in")]) == 0
    report_dir = str(tmp_path / "report")
    assert (
        main(["query", data_dir, "staged_batch_validation", "--output", report_dir])
        == 0
    )

    assert_rows_equal(spark.read.parquet(report_dir), plain_staged.findings(awkward))
