"""Test reports on synthetic rows against hand-computed results."""

import itertools
from datetime import date

from materia.plans.approved.queries import release_change_report
from materia.plans.concepts.queries import unanswered_concept_requests
from materia.plans.downloads.fallback import publish_selected_downloads
from materia.plans.markets.queries import (
    generic_competition,
    patent_expiry_revisions,
    therapeutic_substitutes,
)
from materia.plans.quality.queries import duplicate_key_report
from materia.sources.tables import read_table
from tests.support.data import assert_rows_equal

JAN, FEB, MAR, APR, MAY = (date(2025, month, 1) for month in range(1, 6))

GENERIC_PRODUCT = {
    "product_no": "1",
    "ingredient": "X",
    "df_route": "GEL",
    "strength": "1%",
    "appl_type": "A",
    "marketing_type": "RX",
}


def test_expiry_revisions_are_tracked_per_product(spark, sample, tmp_path):
    listings = [(JAN, "1", 10), (FEB, "2", 20), (MAR, "1", 15), (MAR, "2", 20)]
    patent_rows = [
        dict(patent_no="7", appl_no="1", product_no=product, release_date=release)
        | {"patent_expire_date_text": f"2030-01-{day}"}
        for release, product, day in listings
    ]
    assert_rows_equal(
        patent_expiry_revisions(
            spark, sample.derive(tmp_path, drug_patents=patent_rows).path
        ),
        [
            ("7", MAR, "moved", date(2030, 1, 15), date(2030, 1, 10), 1, 5),
            ("7", MAR, "products_disagree", date(2030, 1, 20), date(2030, 1, 15), 2, 5),
        ],
    )


def test_unchanged_or_blank_status_reports_zero_changes(spark, sample, tmp_path):
    statuses = {JAN: "RX", FEB: "RX", MAR: " ", APR: "DISCN", MAY: "OTC"}
    rows = [
        dict(appl_no="1", product_no="1", release_date=release, marketing_type=status)
        for release, status in statuses.items()
    ]
    report_df = release_change_report(
        spark, sample.derive(tmp_path, drug_products=rows).path
    )
    assert_rows_equal(
        report_df.drop("changed_holder"),
        [
            (JAN, 1, 0, 0),
            (FEB, 0, 0, 0),
            (MAR, 0, 0, 0),
            (APR, 0, 1, 0),
            (MAY, 0, 0, 1),
        ],
    )


def test_request_with_malformed_response_counts_as_unanswered(spark, sample, tmp_path):
    responses = [
        ("a", 200, "{}"),
        ("a", 503, None),
        ("b", 200, "{}"),
        ("b", 200, '{"idGr'),
    ]
    responses += [("c", 404, None), ("d", 429, None)]
    data = sample.derive(
        tmp_path,
        lookup_names=[{"drug_name": name} for name in "abcde"],
        service_responses=[
            dict(endpoint="rxcui", request=name, http_status=status, body=body)
            for name, status, body in responses
        ],
    )
    assert_rows_equal(
        unanswered_concept_requests(spark, data.path).drop("endpoint"),
        [
            ("b", 2, 200, "broken_answer", True),
            ("c", 1, 404, "refused", False),
            ("d", 1, 429, "failed", True),
            ("e", 0, None, "never_asked", True),
        ],
    )


def test_downloads_fall_back_by_format_and_month_and_are_stored_once(
    spark, sample, tmp_path
):
    valid_content = b"a,b\n" * 300
    html = b" <!-- -->" * 300
    files = [
        (JAN, "a.xlsx", valid_content),
        (JAN, "b.csv", valid_content[:1024]),
        (JAN, "c.CSV", valid_content),
    ]
    files += [
        (JAN, "d.csv", html),
        (FEB, "e.csv", html),
        (APR, "pb_dim_product.csv", valid_content),
    ]
    rows = [
        dict(folder="biologics", release_date=release, file_name=name, content=content)
        for release, name, content in files
    ]
    landed_df = read_table(
        spark, sample.derive(tmp_path, landed_files=rows).path, "landed_files"
    )
    (tmp_path / "kept").mkdir()
    (tmp_path / "kept" / "2025-01_earlier.csv").write_bytes(b"earlier")
    assert_rows_equal(
        publish_selected_downloads(
            landed_df, str(tmp_path / "kept"), month_count=2
        ).drop("file_name"),
        [(JAN, 3, 0, 1), (FEB, 3, 1, 2), (MAR, None, None, 1), (APR, None, None, 0)],
    )
    published_files = {
        path.name: path.read_bytes() for path in (tmp_path / "kept").iterdir()
    }
    assert published_files == {
        "2025-01_earlier.csv": b"earlier",
        "2025-02_3.csv": valid_content,
    }


def test_duplicate_key_report_handles_nulls_blanks_and_duplicate_row_ids(
    spark, sample, tmp_path
):
    columns = ("row_id", "appl_no", "product_no", "trade_name", "release_date")
    rows = [
        (1, "1", "1", "A", JAN),
        (2, " 1", "1\u2003", " A ", FEB),
        (3, "1", "1", "a", FEB),
        (4, "2", "1", None, None),
        (4, "2", "1", " ", None),
        (5, None, "1", "A", JAN),
        (None, "", "1", "A", None),
        (7, None, None, None, JAN),
        (8, "3", "1", "A", JAN),
    ]
    data = sample.derive(
        tmp_path, drug_products=[dict(zip(columns, row)) for row in rows]
    )
    assert_rows_equal(
        duplicate_key_report(spark, data.path),
        [
            ("1", "1", 2, False, 2, 2, 1),
            ("2", "1", 1, False, 1, 0, 4),
            (None, "1", 1, True, 1, 1, 5),
            (None, None, 0, True, 1, 1, 7),
        ],
    )
    assert_rows_equal(
        duplicate_key_report(spark, sample.derive(tmp_path / "empty").path), []
    )


def test_values_shifted_across_columns_count_as_distinct_variants(
    spark, sample, tmp_path
):
    values = [None, "a", "~", "~~", "a~", "~a", "a~a", "~ a", "~ ~"]
    rows = [
        dict(
            appl_no="1",
            product_no="1",
            ingredient=ingredient,
            df_route=route,
            trade_name=trade_name,
        )
        for ingredient, route, trade_name in itertools.product(values, repeat=3)
    ]
    report_df = duplicate_key_report(
        spark, sample.derive(tmp_path, drug_products=rows * 2).path
    )
    assert_rows_equal(report_df.select("variants"), [(len(rows),)])


def test_substitutes_are_counted_once_across_single_and_multiple_te_codes(
    spark, sample, tmp_path
):
    overrides = [
        dict(appl_no="1", te_code="AB", appl_type="N"),
        dict(appl_no="2", te_code="ab,,AB BX"),
        dict(appl_no="3", te_code="AB;AB1", row_id=99),
        dict(appl_no="3", te_code="AB;AB1", row_id=99),
        dict(appl_no="4", te_code="AB1 AB", appl_type=None),
        dict(appl_no="5", te_code="AB,AB1,AB2"),
        dict(appl_no="6", te_code="AB2"),
        dict(appl_no="7", te_code="AP1,AP2"),
        dict(appl_no="8", te_code="AP1,AP2"),
        dict(appl_no="9", te_code="AB", strength="2%"),
        dict(appl_no="10", te_code="AB", strength=" "),
        dict(appl_no="11", te_code=None),
        dict(appl_no=None, te_code="AB"),
    ]
    data = sample.derive(
        tmp_path, drug_products=[GENERIC_PRODUCT | override for override in overrides]
    )
    assert_rows_equal(
        therapeutic_substitutes(spark, data.path).drop("product_no"),
        [
            ("1", "AB", 4, 3),
            ("2", "AB", 4, 2),
            ("3", "AB,AB1", 4, 2),
            ("4", "AB,AB1", 4, 3),
            ("5", "AB,AB1,AB2", 5, 3),
            ("6", "AB2", 1, 1),
            ("7", "AP1,AP2", 1, 1),
            ("8", "AP1,AP2", 1, 1),
            ("9", "AB", 0, 0),
        ],
    )
    assert_rows_equal(
        therapeutic_substitutes(spark, sample.derive(tmp_path / "empty").path), []
    )


def test_latest_record_determines_substitute_eligibility(spark, sample, tmp_path):
    initial_rows = [dict(appl_no=appl_no) for appl_no in "12345"]
    initial_rows += [
        dict(appl_no="6", marketing_type="DISCN"),
        dict(appl_no="7", release_date=FEB),
    ]
    updates = [
        dict(appl_no="1", marketing_type="DISCN"),
        dict(appl_no="2", marketing_type=None),
        dict(appl_no="3", te_code=None),
        dict(appl_no="4", te_code="BA"),
        dict(appl_no="5", te_code="bx; ab"),
        dict(appl_no="6", marketing_type="\u2003otc "),
        dict(appl_no="7", te_code="BX"),
    ]
    overrides = initial_rows + [update | dict(release_date=FEB) for update in updates]
    rows = [GENERIC_PRODUCT | dict(te_code="AB") | override for override in overrides]
    assert_rows_equal(
        therapeutic_substitutes(
            spark, sample.derive(tmp_path, drug_products=rows).path
        ),
        [("5", "1", "AB", 1, 1), ("6", "1", "AB", 1, 1)],
    )


def test_competitor_counts_are_distinct_per_role_and_can_be_zero(
    spark, sample, tmp_path
):
    overrides = [
        dict(appl_no="1", appl_type="n", applicant="Maker", approval_date="2001-01-11"),
        dict(appl_no="1", product_no="2", applicant="1", approval_date="2001-02-30"),
        dict(appl_no="2", applicant="Copier", approval_date="1/5/2001", row_id=99),
        dict(appl_no="2", applicant="Copier", approval_date="1/5/2001", row_id=99),
        dict(
            appl_no="2", product_no="2", applicant=" COPIER", approval_date="20010101"
        ),
        dict(appl_no="3", applicant=" "),
        dict(appl_no="4", applicant="Leaver", approval_date="1990-01-01"),
        dict(appl_no="4", applicant="Leaver", marketing_type=None, release_date=FEB),
        dict(
            appl_no="5",
            applicant="Padded",
            appl_type=" a\u2003",
            marketing_type="\totc",
        ),
        dict(
            appl_no="2",
            product_no="3",
            ingredient="Y",
            appl_type=None,
            applicant="Copier",
        ),
        dict(appl_no="6", ingredient=" ", applicant="Nowhere"),
        dict(appl_no=None, applicant="Keyless"),
    ]
    data = sample.derive(
        tmp_path, drug_products=[GENERIC_PRODUCT | override for override in overrides]
    )
    assert_rows_equal(
        generic_competition(spark, data.path),
        [
            ("X", "GEL", 1, 5, 3, date(2001, 1, 11), date(2001, 1, 1), -10),
            ("Y", "GEL", 0, 0, 0, None, None, None),
        ],
    )
    assert_rows_equal(
        generic_competition(spark, sample.derive(tmp_path / "empty").path), []
    )
