"""Test validation and loading of synthetic files, some malformed, against hand-computed results."""

from datetime import date
from types import SimpleNamespace

from materia.operators.integrity import TableRule
from materia.plans.refresh.backfill import Backfill
from materia.plans.staging import typed_loading
from materia.plans.staging.gated_loading import ValidatedAppend
from materia.plans.staging.validation import validate_batches
from materia.sources.rules import read_header_rules
from materia.sources.tables import SCHEMAS, read_table, create_summary_df
from tests.support.data import assert_rows_equal

RULES = [
    TableRule("parent", "approved", ("id",), key_columns=("id",)),
    TableRule(
        "child", "approved", ("id",), parent_table="parent", link_columns=("id",)
    ),
]
JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))


def staged(spark, *files):
    rows = [
        (file_id, batch_id, name, None, content)
        for file_id, (batch_id, name, content) in enumerate(files)
    ]
    return create_summary_df(spark, rows, SCHEMAS["staged_files"])


def test_key_checks_run_only_if_every_file_has_key_columns(spark, tmp_path):
    second_parent_by_batch = {1: b"id\n1\n", 2: b"\xff", 3: b"other\n2\n"}
    files = [
        (batch_id, name, content)
        for batch_id, second_parent in second_parent_by_batch.items()
        for name, content in [
            ("parent", b"id\n1\n1\n"),
            ("parent", second_parent),
            ("child", b"id\n1\n2\n"),
        ]
    ]
    assert_rows_equal(
        validate_batches(staged(spark, *files), RULES, str(tmp_path)).drop("severity"),
        [
            (1, "parent", "duplicate_key", 2),
            (1, "child", "orphans", 1),
            (2, "parent", "unreadable", 1),
        ],
    )
    orphans = (
        spark.read.parquet(str(tmp_path / "report"))
        .filter("check_name = 'orphans'")
        .first()
    )
    assert (orphans.percent_of_keys, orphans.examples) == (50, ["2"])


def test_late_arriving_file_in_loaded_batch_is_appended_once(spark, schema, tmp_path):
    loader = ValidatedAppend(schema, RULES[:1], str(tmp_path / "ledger"))
    files = [
        (1, "parent", b"id\n1\n"),
        (1, "parent", b"id\n2\n"),
        (1, "parent", b"\xff"),
    ]
    outcomes = [
        loader.run(staged(spark, *files[:count])).first() for count in (1, 2, 3)
    ]
    assert [batch.decision for batch in outcomes] == ["loaded", "loaded", "skipped"]
    assert_rows_equal(schema.read("parent"), [("1",), ("2",)])


def test_numbers_of_any_length_are_stored_as_float_and_exact_string(spark, schema):
    numbers = {"short": "-01.5", "long": "1" * 50 + ".5"}
    files = [(1, name, f"amount\n{text}\n".encode()) for name, text in numbers.items()]
    typed_loading.load_inferred_tables(staged(spark, *files), schema)
    for name, text in numbers.items():
        assert schema.read(name).first().asDict() == {
            "amount": float(text),
            "amount_exact": text,
        }


def test_parent_tables_are_loaded_before_child_tables(spark, awkward):
    written_tables = []
    target = SimpleNamespace(
        create=lambda: None, write=lambda table, *_: written_tables.append(table)
    )
    typed_loading.load_concept_tables(
        read_table(spark, awkward.path, "staged_files"), target
    )
    written_tables.remove(typed_loading.REJECTS_TABLE)
    assert written_tables == [
        "rxnorm_dim_ingredient",
        "rxnorm_dim_product",
        "rxnorm_dim_productpack",
    ]


def test_backfill_prefers_curated_tables_and_overwrites_only_valid_releases(
    spark, awkward, schema, tmp_path
):
    def run_backfill(*files, **options):
        rows = [
            (n, folder, name, day, None, content)
            for n, (day, folder, name, content) in enumerate(files)
        ]
        job = Backfill(
            create_summary_df(spark, rows, SCHEMAS["landed_files"]),
            header_rules,
            **options,
        )
        return job.run(rules, str(tmp_path), schema)

    header_rules = read_header_rules(spark, awkward.path)
    rules = [
        TableRule(
            "pb_dim_product", "biologics", ("bla_number", "is_reference_product_flag")
        ),
        TableRule("ob_dim_tecode", "approved", ("te_code", "te_description")),
    ]
    listing = (
        "biologics",
        "listing.csv",
        b"N/R/U,BLA Number,Applicant\n" + b"N,001,Acme\n" * 100,
    )
    curated = ("biologics", "PB_dim_product.csv")
    summary_df = run_backfill(
        (JAN, *listing),
        (JAN, "approved", "release.zip", b"PK cut off"),
        (FEB, *listing),
        (FEB, *curated, b"bla_number\n002\nN/A\n"),
        (MAR, *curated, b"\xff"),
    )
    assert_rows_equal(
        summary_df,
        [
            (JAN, "pb_dim_product", "listings", "loaded", 1, 0),
            (FEB, "pb_dim_product", "curated", "loaded", 2, 3),
            (MAR, "pb_dim_product", "curated", "failed", -1, 0),
            (JAN, "ob_dim_tecode", "archives", "failed", -1, 0),
            (FEB, "ob_dim_tecode", "archives", "skipped", 0, 0),
            (MAR, "ob_dim_tecode", "archives", "skipped", 0, 0),
        ],
    )
    run_backfill(
        (FEB, *listing), (FEB, *curated, b"bla_number\n002\n"), ignore_curated=True
    )
    assert_rows_equal(
        schema.read("pb_dim_product"), [("001", True, JAN), ("001", True, FEB)]
    )
