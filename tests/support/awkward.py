"""Generate small input tables in which nearly every value is an edge case.

All data is synthetic, and the malformed files and response bodies are intentional. Values are
sampled from short lists with a fixed seed to produce duplicate keys and combinations of edge cases.
"""

import csv
import io
import json
import warnings
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from materia.sources.standard_rules import TABLE_RULES
from tests.support.data import DataFolder

BLANKS = [None, "", " \t", "\xa0\u2003"]
DATES = [
    "2020-01-05",
    "2027-03-01",
    "3/1/2027",
    "01/31/2031",
    "20260101",
    "Dec 31, 2025",
    "MAY 1, 1999",
    "february 29, 2024",
    "Approved Prior to Jan 1, 1982",
    "approved prior to 1/1/1982",
    "Feb 29, 2023",
    "13/1/2020",
    "2020-1-5",
    "1/5/20",
    "N/A",
    "see footnote",
    "20201301",
]
FLAGS = ["Y", "yes", "TRUE", "1", "n", "No", "false", "0", "T", "maybe"]
APPLICATIONS = ["000777", "777", "010", "021", "a31", "A31", *map(str, range(40, 58))]
PRODUCT_NOS = ["001", "1", "002"]
COMPANIES = [
    "Zénith Labs, Inc.",
    "ZENITH LABS INC",
    "Ze\u0301nith Labs Inc",
    "Zenith Lab Inc",
    "Zenyth Lab Inc",
    'Orbit "North" Ltd',
    "Orbit North Ltd",
    "Ab Co",
    "Ab Cp",
    "***",
]
INGREDIENTS = [
    "alphamab",
    "ALPHAMAB",
    "Betanol; alphamab;;BETANOL",
    "gammaline sodium",
    "; -",
]
BRANDS = ["Alfa", "ALFA", "Brio", "n/a", "N/A"]
NAMES = [
    "alphamab",
    "Betanol",
    "gammaline sodium",
    "Alfa",
    "Brio",
    "Delta",
    "Epsilon",
    "Zeta",
]
CONCEPTS = [str(number) for number in (9, 10, 101, *range(20, 40))]
TERM_TYPES = ["IN", "PIN", "BN", "BN", "DF", "SCD", "SBD", "SBD", "BPCK", " IN", None]
PACK_CODES = [
    "00001-0001-01",
    "00001000101",
    "00002-0002-02",
    "00003000303",
    "12-3",
    "-",
    None,
]

PRODUCT_HEADER = (
    "Ingredient~DF;Route~Trade_Name~Applicant~Strength~Appl_Type~Appl_No~Product_No~TE_Code~"
    "Approval_Date~RLD~RS~Type~Applicant_Full_Name"
)
LISTING_HEADER = [
    "N/R/U",
    "Applicant",
    "BLA Number",
    "Proprietary Name",
    "Proper Name",
    "Strength",
    "Dosage Form",
    "Route of Administration",
    "Marketing Status",
    "Licensure",
    "Approval Date",
    "Ref. Product Proper Name",
    "Ref. Product Proprietary Name",
    "Date of First Licensure",
    "Exclusivity Expiration Date",
    "First Interchangeable Exclusivity Exp. Date",
    "Ref. Product Exclusivity Exp. Date",
    "Orphan Exclusivity Exp. Date",
]

PRODUCT_CHOICES = {
    "ingredient": INGREDIENTS,
    "df_route": [
        "TABLET;ORAL",
        "tablet;oral",
        "tablet;oral",
        "KIT",
        "A ; B;C",
        ";ORAL",
    ],
    "trade_name": [
        "Alfa",
        'Say "ah", twice',
        "#1",
        "back\\slash",
        "two\r\nlines",
        "😀",
    ],
    "applicant": ["ZENITH", "Zénith", "ORBIT", "Ab Co", "-"],
    "strength": ["5MG", "5mg"],
    "appl_type": ["N", "n", "A", "a", "X"],
    "appl_no": APPLICATIONS,
    "product_no": PRODUCT_NOS,
    "te_code": ["AB", "ab", "AB1, AB2;AB3", "AB2\xa0AB2", "BX", ",;", "BX AB"],
    "approval_date": DATES,
    "rld": FLAGS,
    "rs": FLAGS,
    "marketing_type": ["RX", "rx", "OTC", "DISCN", "discn", "unknown"],
    "applicant_full_name": COMPANIES,
}
PATENT_CHOICES = {
    "appl_no": [*APPLICATIONS[:14], "999", "0999"],
    "product_no": [*PRODUCT_NOS, "009"],
    "patent_no": ["re1", "RE1*PED", "*PED", "2*ped", *map(str, range(2, 400, 3))],
    "patent_expire_date_text": DATES,
    "drug_substance_flag": FLAGS,
    "drug_product_flag": FLAGS,
    "patent_use_code": ["U-1", "u-1"],
    "delist_flag": FLAGS,
    "submission_date": DATES,
}
EXCLUSIVITY_CHOICES = {
    "appl_no": [*APPLICATIONS, "999"],
    "product_no": PRODUCT_NOS,
    "exclusivity_code": ["NCE", "nce"],
    "exclusivity_date": DATES,
}
LISTING_CHOICES = {
    "nru": ["N", "R", "U"],
    "applicant": COMPANIES,
    "bla_number": ["0101", "101", *map(str, range(5, 15))],
    "proprietary_name": BRANDS,
    "proper_name": ["alphamab", "Alfa", "N/A"],
    "strength": ["80MG/4ML\n(20MG/ML)", '1,000 "U"'],
    "dosage_form": ["Injection", "Injection ; Subcutaneous;Slow"],
    "route_of_administration": ["Intravenous"],
    "marketing_status": ["Rx"],
    "licensure": ["Licensed", None],
    "approval_date": DATES,
    "ref_product_proper_name": ["ALPHAMAB", "unknownmab", "N/A", None, None],
    "ref_product_proprietary_name": [*BRANDS, None, None],
    "date_of_first_licensure": DATES,
    "exclusivity_expiration_date": DATES,
    "first_interchangeable_exclusivity_exp_date": [
        *DATES[-4:],
        "1/1/2030",
        *[None] * 8,
    ],
    "ref_product_exclusivity_exp_date": DATES,
    "orphan_exclusivity_exp_date": DATES,
}


def build_zip(members: Iterable[tuple[str, bytes]]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def to_csv_bytes(records: Iterable[Sequence], line_terminator: str = "\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue().encode()


def _random_cell(random: Random, choices: Sequence[str | None]) -> str | None:
    value = random.choice(BLANKS if random.random() < 0.08 else choices)
    return f"\u2003{value}\t\xa0" if value and random.random() < 0.15 else value


def _random_rows(random: Random, choices: dict, count: int) -> list[dict]:
    rows = [
        {name: _random_cell(random, values) for name, values in choices.items()}
        for _ in range(count)
    ]
    return [*rows, *rows[:2], dict.fromkeys(choices)]


def _with_release_dates(random: Random, rows: list[dict]) -> list[dict]:
    delays = [
        timedelta(0),
        timedelta(days=7),
        timedelta(days=7, microseconds=1),
        timedelta(days=90),
    ]
    return [
        {
            **row,
            "release_date": date(2025, random.randint(1, 5), 1),
            "received_at": datetime(2025, 3, 5, 2, 30) + random.choice(delays),
        }
        for row in rows
    ]


def _generate_service_log(random: Random) -> list[dict]:
    def random_list(factory) -> list | None:
        return random.choice(
            [None, [], *[[factory() for _ in range(size)] for size in range(1, 7)]]
        )

    def make_concept() -> dict:
        rxcui = random.choice([*CONCEPTS, "", None, "404"])
        return {
            "rxcui": rxcui,
            "name": _random_cell(random, NAMES),
            "tty": random.choice(TERM_TYPES),
        }

    def make_concept_groups() -> dict:
        def make_group() -> dict:
            return {
                "tty": random.choice(TERM_TYPES),
                "conceptProperties": random_list(make_concept),
            }

        return {"conceptGroup": random_list(make_group), "extra": {"ignored": ["é"]}}

    def make_ndc_response() -> dict:
        return {
            "ndcGroup": {
                "ndcList": {"ndc": random_list(lambda: random.choice(PACK_CODES))}
            }
        }

    doses = ["0.8 ML x 50 MG/ML", "5\xa0mcg", "1.5.2%", "10 Gel", "no dose"]
    case_variants = [
        variant for name in NAMES for variant in (name, name.lower(), name.upper())
    ]
    endpoints = {
        "rxcui": (
            NAMES,
            lambda: {
                "idGroup": {"rxnormId": random_list(lambda: make_concept()["rxcui"])}
            },
        ),
        "drugs": (case_variants, lambda: {"drugGroup": make_concept_groups()}),
        "properties": (
            CONCEPTS,
            lambda: {
                "properties": {
                    **make_concept(),
                    "rxstring": _random_cell(random, doses),
                }
            },
        ),
        "allrelated": (CONCEPTS, lambda: {"allRelatedGroup": make_concept_groups()}),
        "ndcs": (CONCEPTS, make_ndc_response),
        "allndcs": (CONCEPTS, make_ndc_response),
    }
    calls = []
    for endpoint, (requests, make_response) in endpoints.items():
        for request in requests * 2:
            body = json.dumps(make_response())
            invalid_bodies = [
                body[:-1],
                body + "}",
                body + body,
                "<html>",
                "{}",
                "",
                None,
            ]
            calls.append(
                {
                    "endpoint": endpoint,
                    "request": request,
                    "fetched_at": datetime(
                        2025, 3, 9, random.randint(1, 3), random.choice([0, 59])
                    ),
                    "http_status": random.choice([200] * 12 + [404, 429, 503, None]),
                    "body": (
                        random.choice(invalid_bodies)
                        if random.random() < 0.15
                        else body
                    ),
                }
            )
    random.shuffle(calls)

    # Add names that share an ID and only return search results when lowercased or uppercased.
    def make_search_body(*rxcuis: str) -> str:
        group = {
            "tty": "SCD",
            "conceptProperties": [{"rxcui": rxcui} for rxcui in rxcuis],
        }
        return json.dumps({"drugGroup": {"conceptGroup": [group]}})

    calls += [
        {
            "endpoint": "rxcui",
            "request": "Eta",
            "body": '{"idGroup": {"rxnormId": ["500"]}}',
        },
        {
            "endpoint": "rxcui",
            "request": "ETA",
            "body": '{"idGroup": {"rxnormId": ["500"]}}',
        },
        {"endpoint": "drugs", "request": "eta", "body": make_search_body("501", "20")},
        {"endpoint": "drugs", "request": "ETA", "body": make_search_body("502", "501")},
    ]
    responses = [
        {**call, "response_id": response_id} for response_id, call in enumerate(calls)
    ]
    return random.sample(responses + responses[:20], len(responses) + 20)


def _generate_delimited_text(
    random: Random, header: str, choices: dict, delimiter: str = "~"
) -> str:
    lines = [
        delimiter.join(cell or "" for cell in row.values())
        for row in _random_rows(random, choices, 8)
    ]
    malformed_lines = [
        " \u2003",
        lines[0] + delimiter + "surplus",
        lines[1].rsplit(delimiter, 2)[0],
        "\0x",
    ]
    return random.choice(["\n", "\r\n", "\r"]).join(
        ["", header, *lines, *malformed_lines]
    )


def _generate_approved_files(random: Random) -> list[tuple[str, bytes]]:
    def make_products(header: str = PRODUCT_HEADER) -> str:
        return _generate_delimited_text(random, header, PRODUCT_CHOICES)

    patents = _generate_delimited_text(
        random,
        "NDA Id~Prod No~Patent Nº~Exp. Date~Substance~Is Product~Use Code~Pediatric~File Date",
        PATENT_CHOICES,
    )
    exclusivities = _generate_delimited_text(
        random,
        "Appl_No~ Próduct_No ~Exclusivity~End Date~Exp Date~Comment",
        {**EXCLUSIVITY_CHOICES, "second date": DATES, "comment": ["€5 “quoted”"]},
    )
    application_choices = {
        "number": APPLICATIONS,
        "type": ["N", "A"],
        "status": ["Active"],
    }
    members = [
        ("data/", b""),
        ("data/PRODUCTS.TXT", make_products().encode("utf-16")),
        ("patent.txt", b"superseded"),
        ("fixed/patent.txt", patents.encode()),
        ("exclusivity.txt", exclusivities.encode("utf-16-le")),
    ]
    return [
        ("release_1.zip", build_zip(members)),
        ("RELEASE_2.ZIP", build_zip([*members, ("patent.txt", b"two~headers\n1~2")])),
        (
            "release_3.zip",
            build_zip([*members, ("products.txt", PRODUCT_HEADER.encode())]),
        ),
        ("release_4.zip", build_zip([*members, ("products.txt", b"")])),
        (
            "release_5.zip",
            build_zip([*members, ("products.txt", make_products("a~b~c").encode())]),
        ),
        ("release_6.zip", build_zip(members[:-1])),
        ("release_7.zip", build_zip(members)[:-30]),
        ("release_8.zip", build_zip(members).replace(b"superseded", b"tampered!!")),
        ("release_9.zip", build_zip([])),
        ("release_10.zip", b"<html>moved</html>"),
        ("products_1.txt", b"\xfe\xff" + make_products().encode("utf-16-be") + b"\xd8"),
        (
            "Products_2.TXT",
            make_products(PRODUCT_HEADER + "~Type~Extra").encode("utf-8-sig"),
        ),
        ("products_3.txt", make_products(PRODUCT_HEADER.lower()).encode()),
        ("products_4.txt", b""),
        ("patent_1.txt", patents.encode("utf-16-le") + b"\x00\xdc"),
        ("patent_2.txt", b"Appl_No~Patent_No\n1~2"),
        (
            "patent.txt",
            build_zip([("notes.txt", b"first"), ("out/PATENT_full.TXT", b"named")]),
        ),
        ("patent.txt", build_zip([("cover.htm", b"page"), ("export.txt", b"")])),
        ("patent.txt", build_zip([("export.dat", b"data")])),
        ("patent.txt", b"PK but no archive"),
        ("exclusivity_1.txt", exclusivities.encode("cp1252", "ignore") + b"\x81"),
        ("exclusivity_2.txt", b"%PDF-1.4"),
        ("exclusivity_3.txt", b" \r\n<!DOCTYPE HTML><HTML>"),
        ("exclusivity_4.txt", b"<!-- moved --><html>"),
        (
            "application_1.txt",
            _generate_delimited_text(
                random, "Appl.No|Kind of Type|Status", application_choices, "|"
            ).encode(),
        ),
        (
            "application_2.txt",
            _generate_delimited_text(
                random, "Agenda\tANDA\tFirm", application_choices, "\t"
            ).encode(),
        ),
        (
            "application_3.txt",
            _generate_delimited_text(
                random, " ApplNo  Type Status", application_choices, "  "
            ).encode(),
        ),
        (
            "application_4.txt",
            _generate_delimited_text(
                random, "Appl\\Appl_Type\\Appl_Status", application_choices, "\\"
            ).encode(),
        ),
        ("application_5.txt", b"Status\nActive"),
        ("application_6.txt", b"\xff\xfe"),
        ("picture.txt", b"\x89PNG\r\n\x1a\n"),
    ]


def _generate_biologics_files(random: Random) -> list[tuple[str, bytes]]:
    def make_listing(header: Sequence[str], *preamble: Sequence[str]) -> bytes:
        rows = [list(row.values()) for row in _random_rows(random, LISTING_CHOICES, 8)]
        malformed_rows = [
            [],
            header,
            rows[0][:9],
            rows[1][:8],
            [*rows[2], "surplus"],
            ["* footnote"],
        ]
        return to_csv_bytes(
            [*preamble, header, *rows[:5], *malformed_rows, *rows[5:]],
            random.choice(["\n", "\r\n"]),
        )

    full_csv = make_listing(
        LISTING_HEADER, ["Changes are marked in N/R/U", "by\nApplicant"], []
    )
    no_route_csv = make_listing(
        [
            name.replace("Route of Administration", "Proper Name")
            for name in LISTING_HEADER
        ]
    )
    no_marker_csv = make_listing(["", *LISTING_HEADER[1:]])
    unrelated_csv = make_listing(["Applicant", *map(str, range(17))])
    return [
        ("listing_1.csv", full_csv),
        ("listing_1.csv", full_csv),
        (
            "Listing 2.CSV",
            b"\xef\xbb\xbf" + no_route_csv.replace(b"Licensed", b"Licen\xe9ed"),
        ),
        ("export.csv", no_marker_csv + b'N,st"ray,"clo"sed,,,,,,,"never closed\n'),
        ("contacts.csv", unrelated_csv),
        (
            "bundle.zip",
            build_zip([("a.txt", full_csv), ("b.csv", b""), ("c/D.CSV", no_route_csv)]),
        ),
        (
            "disguised.csv",
            build_zip(
                [("contacts.csv", unrelated_csv), ("listing.csv", no_marker_csv)]
            ),
        ),
        ("cut.zip", build_zip([("listing.csv", full_csv)])[:-30]),
        ("listing.xlsx", full_csv),
        ("small.csv", full_csv[:1023]),
        ("page.csv", b"\n<!DOCTYPE html>" + full_csv),
        ("listing.csv.tmp", full_csv),
        ("pb_dim_product.csv", b'a,b\r\n\r\n1,"x\ny"\r\n1,"x\ny"'),
        ("PB_DIM_PRODUCT.CSV", b"a,b\n"),
        ("pb_dim_biosimilar.csv", b""),
        ("pb_dim_application.csv", b"a\ncaf\xe9\n"),
        ("pb_fact_exclusivity.csv", b'a\n"cut off'),
    ]


def _generate_staged_files(random: Random) -> list[dict]:
    def get_choices(column: str) -> list[str]:
        choices_by_keyword = {
            "date": DATES,
            "flag": ["0", "1"] * 6 + FLAGS,
            "current": ["0", "1", "1", "+1"],
            "units": ["1", "-2.00005", "0.12344", "99999999999999.99995"],
            "gtin": ["007", "12.0", "9" * 19],
            "ndc": ["00001000101"] * 4 + ["00001-0001-01"],
            "cui": ["1", "2", "3", "01", "None", "x" * 21],
            "status": ["yes", "N"],
        }
        defaults = ["1", "01", "a", "A", "nan", "NULL", "Null", 'say "a,\nb"', "é" * 51]
        return next(
            (
                values
                for keyword, values in choices_by_keyword.items()
                if keyword in column
            ),
            defaults,
        )

    def make_csv(columns: Sequence[str]) -> bytes:
        rows = [
            [_random_cell(random, get_choices(name)) for name in columns]
            for _ in range(4)
        ]
        return to_csv_bytes(
            [[], columns, *rows, rows[0], rows[1][:1], []],
            random.choice(["\n", "\r\n"]),
        )

    invalid_csv_factories = [
        lambda columns: b"",
        lambda columns: to_csv_bytes([columns]),
        lambda columns: to_csv_bytes([[*columns[1:], columns[1]]]),
        lambda columns: make_csv(columns) + b'"cut off',
        lambda columns: make_csv([*columns, columns[0]]) + b"caf\xe9",
        lambda columns: make_csv(columns) + to_csv_bytes([[*columns, "surplus"]]),
        lambda columns: make_csv(
            [*columns, columns[0], "", "", columns[0], columns[0].upper()]
        ),
        lambda columns: make_csv(columns[1:]),
    ]
    files = [
        (
            9,
            "Site Notes",
            make_csv(["note", "Note", "ratio units"]) + b"a,b," + b"1" * 40 + b".5",
        )
    ]
    for index, rule in enumerate(TABLE_RULES):
        name, columns = rule.table_name, rule.column_names
        files.append((1, name, b"\xef\xbb\xbf" + make_csv(columns)))
        files.append((2, name, make_csv(["site_code", *reversed(columns)])))
        for batch_id in range(3, 7):
            if (index + batch_id) % 2:
                files.append(
                    (
                        batch_id,
                        name,
                        invalid_csv_factories[
                            (index + batch_id // 2) % len(invalid_csv_factories)
                        ](columns),
                    )
                )
            elif index != batch_id:
                files.append((batch_id, name, make_csv(columns)))
    return [dict(zip(("batch_id", "table_name", "content"), file)) for file in files]


def write_edge_case_tables(
    folder: Path, sample: DataFolder, seed: int = 1
) -> DataFolder:
    random = Random(seed)
    landed_files = [
        {"folder": name, "file_name": file_name, "content": content}
        for name, generate_files in (
            ("approved", _generate_approved_files),
            ("biologics", _generate_biologics_files),
        )
        for file_name, content in generate_files(random)
    ]
    misspelled_names = [
        "alfamab",
        "Bétanol",
        "gamaline-sodium",
        "Bri",
        "x",
        "***",
        "unheard of",
    ]
    names = [
        *NAMES,
        *BLANKS,
        "Eta",
        "ETA",
        *[f" {name}\xa0" for name in NAMES],
        *misspelled_names,
    ]
    duplicate_patent_choices = {
        **PATENT_CHOICES,
        "appl_no": ["000777"],
        "patent_no": ["re1", "RE1", "re1*PED"],
    }
    patents = _random_rows(random, PATENT_CHOICES, 60) + _random_rows(
        random, duplicate_patent_choices, 20
    )
    return sample.derive(
        folder,
        drug_products=_with_release_dates(
            random, _random_rows(random, PRODUCT_CHOICES, 300)
        ),
        drug_patents=_with_release_dates(random, patents),
        drug_exclusivities=_with_release_dates(
            random, _random_rows(random, EXCLUSIVITY_CHOICES, 200)
        ),
        biologic_listings=_with_release_dates(
            random, _random_rows(random, LISTING_CHOICES, 80)
        ),
        lookup_names=[{"drug_name": name} for name in random.sample(names, len(names))],
        service_responses=_generate_service_log(random),
        landed_files=_with_release_dates(random, landed_files),
        staged_files=_generate_staged_files(random),
    )
