"""Tests for the text, date, flag, code and name key column functions."""

import sys
from datetime import date

from materia.functions.dates import drop_approval_prefix, parse_date
from materia.functions.drugs import (
    base_patent,
    extract_strength,
    first_code,
    split_codes,
)
from materia.functions.flags import to_boolean, to_yes_no
from materia.functions.json_text import is_valid_json
from materia.functions.names import name_key
from materia.functions.text import clean, split_once
from tests.support import plain_files as plain
from tests.support.data import evaluate


def assert_maps(spark, function, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_clean_trims_only_unicode_whitespace(spark):
    texts = [
        f"{chr(code_point)}a {chr(code_point)}" for code_point in range(0x3100)
    ] + [plain.WHITESPACE, None]
    assert evaluate(spark, clean, texts) == [plain.clean(text) for text in texts]


def test_split_once_splits_on_first_delimiter(spark):
    texts = ["TABLET;ORAL", "KIT", "A ; B;C", ";", None]
    forms, routes = (
        evaluate(spark, lambda text: split_once(text, ";")[i], texts) for i in (0, 1)
    )
    assert forms == ["TABLET", "KIT", "A", None, None]
    assert routes == ["ORAL", None, "B;C", None, None]


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid_dates = [
        "2025-01-06",
        "1/6/2025",
        "01/06/2025",
        "20250106",
        "jan 6, 2025",
        "JANUARY 06, 2025",
    ]
    invalid_dates = [
        "2025-02-30",
        "13/1/2025",
        "1/6/25",
        "2025-1-6",
        "0000-01-01",
        "Sept 5, 2025",
    ]
    invalid_dates += [
        "2025-01-06 12:00",
        "2025-01-06\n",
        "Approved Prior to 1/6/2025",
        "",
        None,
    ]
    cases = {
        **dict.fromkeys(valid_dates, date(2025, 1, 6)),
        **dict.fromkeys(invalid_dates),
    }
    assert_maps(spark, parse_date, {**cases, "1582-10-10": date(1582, 10, 10)})


def test_drops_approval_prefix(spark):
    cases = {
        "APPROVED  prior to Jan 1, 1982": "Jan 1, 1982",
        "Not approved prior to 1": None,
    }
    assert_maps(
        spark,
        drop_approval_prefix,
        {text: stripped or text for text, stripped in cases.items()},
    )


def test_converts_flags_to_yes_no_and_boolean(spark):
    texts = ["yes", "TRUE", "1", "n", "0", "T", "maybe", None]
    assert evaluate(spark, to_yes_no, texts) == [*"YYYNN", None, None, None]
    assert evaluate(spark, to_boolean, texts) == [
        True,
        True,
        True,
        False,
        False,
        None,
        None,
        None,
    ]


def test_parses_delimited_code_lists(spark):
    assert_maps(
        spark,
        split_codes,
        {"AB1, AB2;AB3 ": ["AB1", "AB2", "AB3"], " ,;": [], None: None},
    )
    assert_maps(spark, first_code, {";AB1\N{EM SPACE}AB2": "AB1", " ,;": None})


def test_extract_strength_returns_first_match(spark):
    cases = {
        "0.8 ML alphamab 50 MG/ML Auto-Injector": "0.8 ML",
        "alphamab 50 MG/ML": "50 MG",
        "24 HR betanol 5mcg": "5mcg",
        "cream 1 %": "1 %",
        "no amount": None,
    }
    assert_maps(spark, extract_strength, cases)


def test_base_patent_strips_ped_suffix(spark):
    assert_maps(
        spark, base_patent, {"re12*ped": "RE12", "1*PED2": "1*PED2", "*PED": None}
    )


def test_name_key_matches_unicode_normalisation_for_every_character(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "".join(characters[start : start + 500]) for start in range(0, 0x20000, 500)
    ]
    assert evaluate(spark, name_key, texts) == [
        plain.name_key(text) or None for text in texts
    ]
    assert not plain.name_key("".join(characters[0x20000:]))


def test_is_valid_json_requires_single_complete_value(spark):
    valid = ["{}", ' {"a": [1, null], "a": "\\u00e9"}\n', "[]", '"text"', "1", "null"]
    invalid = [
        "",
        None,
        "<html>",
        '{"a": "b"',
        '{"a": 1}}',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        "NaN",
    ]
    assert_maps(
        spark, is_valid_json, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )
