"""Tests for workbook parsing, using handwritten XML with the cell encodings spreadsheet apps use."""

import io
import re
import zipfile
from xml.etree import ElementTree

from materia.plans.biologics.workbooks import ingest_workbooks, extract_workbook_cells
from materia.plans.downloads.row_tables import extract_row_tables
from materia.sinks.files import read_csv
from materia.sources.rules import read_header_rules
from materia.sources.tables import read_table
from tests.support.awkward import build_zip
from tests.support.data import assert_rows_equal

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def build_workbook(properties: str = "", change=lambda name, xml: xml) -> bytes:
    parts = {
        "xl/workbook.xml": f"""<workbook {MAIN_XMLNS} {RELATIONSHIPS_XMLNS}>{properties}<sheets>
            <sheet name="Listing &amp; more" sheetId="1" r:id="rId2"/>
            <sheet name="Empty" sheetId="2" r:id="rId3"/>
            <sheet name="Notes" sheetId="3" r:id="rId1"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": """<Relationships>
            <Relationship Id="rId1" Target="/xl/worksheets/sheet1.xml"/>
            <Relationship Id="rId2" Target="worksheets/sheet2.xml"/>
            <Relationship Id="rId3" Target="worksheets/sheet3.xml"/></Relationships>""",
        "xl/sharedStrings.xml": f"""<sst {MAIN_XMLNS}><si><t/></si><si><t>N/R/U</t></si>
            <si><r><rPr><b/></rPr><t xml:space="preserve">BLA </t></r><r><t>Number</t></r></si>
            <si><t>Applicant</t></si><si><t xml:space="preserve"> Zénith &lt;Labs&gt; </t></si>
            <si><t>Approval Date</t></si></sst>""",
        "xl/styles.xml": f"""<styleSheet {MAIN_XMLNS}><numFmts>
            <numFmt numFmtId="164" formatCode="mm/dd/yyyy"/>
            <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs>
            <xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>
            </cellXfs></styleSheet>""",
        "xl/worksheets/sheet1.xml": f"""<worksheet {MAIN_XMLNS}><sheetData>
            <row><c t="inlineStr"><is><t>Checked</t></is></c></row>
            <row><c t="b"><v>1</v></c></row></sheetData></worksheet>""",
        "xl/worksheets/sheet2.xml": f"""<worksheet {MAIN_XMLNS}><dimension ref="A1:D6"/><sheetData>
            <row r="1"><c r="A1" t="inlineStr"><is><t>Monthly listing</t></is></c></row><row r="2"/>
            <row r="3"><c r="A3" t="s"><v>1</v></c><c r="B3" t="s"><v>2</v></c>
                <c r="C3" t="s"><v>3</v></c><c r="D3" t="s"><v>5</v></c></row>
            <row r="4"><c r="B4" s="3"><v>125057</v></c><c r="D4" s="1"><v>43835</v></c></row>
            <row r="5"><c r="A5" s="1"/></row>
            <row r="6"><c r="B6" t="str"><f>B4</f><v>007</v></c><c r="C6" t="s"><v>4</v></c>
                <c r="D6" s="2" t="n"><v>43836.5</v></c></row></sheetData></worksheet>""",
        "xl/worksheets/sheet3.xml": f"<worksheet {MAIN_XMLNS}><sheetData/></worksheet>",
    }
    declaration = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    return build_zip(
        (name, (declaration + change(name, xml)).encode())
        for name, xml in parts.items()
    )


def cells(source: tuple, first_date: str, second_date: str) -> list[tuple]:
    header = ("N/R/U", "BLA Number", "Applicant", "Approval Date")
    rows = [
        (None, "125057", None, first_date),
        (None, "007", "Zénith <Labs>", second_date),
    ]
    listing_cells = [
        (*source, "Listing & more", row_no, *cell)
        for row_no, row in enumerate(rows, start=1)
        for cell in zip(header, row)
    ]
    return [*listing_cells, (*source, "Notes", 1, "Checked", "TRUE")]


def test_reads_standalone_and_zipped_workbooks_and_reports_unreadable_files(
    spark, sample, tmp_path
):
    files = {
        "listing.XLSX": build_workbook(),
        "bundle.zip": build_zip(
            [
                ("a.csv", b"a"),
                ("in/b.xlsx", build_workbook('<workbookPr date1904="1"/>')),
            ]
        ),
        "old.xls": b"\xd0\xcf\x11\xe0" * 300,
    }
    landed = [
        {"folder": "biologics", "file_name": name, "content": files[name]}
        for name in files
    ]
    data = sample.derive(tmp_path / "data", landed_files=landed)

    cells_df = extract_workbook_cells(
        read_table(spark, data.path, "landed_files"), str(tmp_path)
    )
    assert_rows_equal(
        cells_df.select(
            "file_name",
            "member_name",
            "sheet_name",
            "row_no",
            "column_name",
            "cell_value",
        ),
        cells(("listing.XLSX", None), "2020-01-05", "2020-01-06 12:00:00")
        + cells(("bundle.zip", "in/b.xlsx"), "2024-01-06", "2024-01-07 12:00:00"),
    )
    unreadable_df = spark.read.parquet(str(tmp_path / "unreadable_workbooks"))
    assert_rows_equal(unreadable_df.select("file_name"), [("old.xls",)])


def test_extracts_listing_sheets_into_row_table(spark, sample, tmp_path):
    landed = [
        {
            "folder": "biologics",
            "file_name": "listing.xlsx",
            "content": build_workbook(),
        }
    ]
    data = sample.derive(tmp_path, landed_files=landed)
    rules = read_header_rules(spark, data.path)
    tables = extract_row_tables(read_table(spark, data.path, "landed_files"), rules)
    listings_df = tables["biologic_listings"].select(
        "row_id", "bla_number", "approval_date"
    )
    assert_rows_equal(
        listings_df, [(1, "125057", "2020-01-05"), (2, "007", "2020-01-06")]
    )


def test_handles_max_date_escape_sequences_and_truncated_xml(spark, sample, tmp_path):
    def truncate(part):
        return build_workbook(
            change=lambda name, xml: xml[:-30] if part in name else xml
        )

    def add_edge_cases(_, xml):
        xml = xml.replace("43835", "2958465").replace("125057", "1.25E3")
        return xml.replace("Zénith &lt;Labs&gt;", "A_x000D_B_x005F_x000D_")

    workbooks = [
        build_workbook(change=add_edge_cases),
        truncate("sheet2"),
        truncate("sharedStrings"),
        truncate("styles"),
    ]
    landed = [
        {"folder": "biologics", "file_name": "a.xlsx", "content": content}
        for content in workbooks
    ]
    data = sample.derive(tmp_path / "data", landed_files=landed)
    cells_df = extract_workbook_cells(
        read_table(spark, data.path, "landed_files"), str(tmp_path)
    )
    edge_values = [
        "1250",
        "9999-12-31",
        "007",
        "A\rB_x000D_",
        "2020-01-06 12:00:00",
        "TRUE",
    ]
    assert_rows_equal(
        cells_df.select("file_id", "cell_value").dropna(),
        [*[(1, cell) for cell in edge_values], (2, "TRUE")],
    )
    unreadable_df = spark.read.parquet(str(tmp_path / "unreadable_workbooks"))
    assert_rows_equal(
        unreadable_df.select("file_id", "sheet_no", "broken_part"),
        [
            (2, 1, "xl/worksheets/sheet2.xml"),
            (3, 0, "shared strings"),
            (4, 0, "styles"),
        ],
    )


def expected_sheet_errors(content: bytes) -> list[tuple]:
    """Return (`sheet_no`, error code or None) per sheet, using the standard library XML parser."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = {
            "xl/workbook.xml",
            *filter(re.compile("xl/(?!worksheets)").match, archive.namelist()),
        }
        parts = {name: ElementTree.fromstring(archive.read(name)) for name in names}
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError):
        return [(0, "bad_workbook")]
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    results = []
    for sheet_no, sheet in enumerate(
        parts["xl/workbook.xml"].findall(".//{*}sheet"), start=1
    ):
        rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
        try:
            ElementTree.fromstring(
                archive.read("xl/" + targets[rel_id].removeprefix("/xl/"))
            )
            results.append((sheet_no, None))
        except (KeyError, ElementTree.ParseError):
            results.append((sheet_no, "bad_sheet"))
    return results


def test_ingest_reports_all_sheet_statuses_and_written_row_counts(
    spark, sample, tmp_path
):
    rules = read_header_rules(spark, sample.path)["biologics"]
    sheets = ingest_workbooks(
        read_table(spark, sample.path, "landed_workbooks"), rules, str(tmp_path)
    )
    sheets = sheets.collect()
    standalone = {
        file["file_id"]: file["content"]
        for file in sample.rows("landed_workbooks")
        if ".xls" in file["file_name"].lower()
        and re.match(b"(?s)[^<].{1023}", file["content"])
    }
    assert_rows_equal(
        [
            (
                sheet.file_id,
                sheet.sheet_no,
                sheet.status if "bad" in sheet.status else None,
            )
            for sheet in sheets
            if sheet.file_id in standalone
        ],
        [
            (file_id, *sheet)
            for file_id in standalone
            for sheet in expected_sheet_errors(standalone[file_id])
        ],
    )
    for table, count_col in {
        "pb_dim_product": "products_added",
        "pb_dim_biosimilar": "biosimilars_added",
        "pb_fact_exclusivity": "exclusivities_added",
        "pb_dim_application": "licences_added",
    }.items():
        assert (
            read_csv(spark, str(tmp_path), table).count()
            == sum(s[count_col] for s in sheets)
            > 0
        )
