"""Test decoding and CSV splitting against the standard library on synthetic, malformed input."""

import csv
import io
from random import Random

from materia.functions.content import (
    content_kind,
    decode_utf8,
    detect_encoding,
    text_lines,
)
from tests.support import plain_files as plain
from tests.support.data import evaluate


def random_bytes(
    fragments: list[bytes], prefixes: tuple[bytes, ...] = (b"",)
) -> list[bytes]:
    rng = Random(3)
    return [
        rng.choice(prefixes) + b"".join(rng.choices(fragments, k=rng.randint(0, 12)))
        for _ in range(3000)
    ]


def random_csv() -> list[str]:
    fragments = [
        b'"',
        b'"',
        b",",
        b"\n",
        b"\r\n",
        b"\r",
        b" ",
        b"a",
        "😀".encode(),
        b"\\",
    ]
    return [content.decode() for content in random_bytes(fragments)]


def test_detects_encoding_and_splits_lines(spark):
    fragments = [
        bytes([byte]) for byte in b"\0\0a \n\r\x80\x81\x85\xa0\xc2\xd8\xdc\xfe\xff"
    ]
    contents = random_bytes(
        fragments, (b"", b"\xff\xfe", b"\xfe\xff", b"a\0", b"\xef\xbb\xbf")
    )
    assert evaluate(spark, detect_encoding, contents, "binary") == [
        *map(plain.encoding, contents)
    ]
    assert evaluate(spark, text_lines, contents, "binary") == [
        *map(plain.lines, contents)
    ]


def test_invalid_utf8_is_replaced(spark):
    contents = random_bytes(
        [bytes([byte]) for byte in b"a\x80\x90\xa0\xbf\xc0\xc2\xe0\xe9\xed\xf0\xf4"]
    )
    expected = [content.decode(errors="replace") for content in contents]
    assert evaluate(spark, decode_utf8, contents, "binary") == expected


def test_detects_content_type(spark):
    cases = {
        b"\xff\xd8\xff\xe0": "jpeg",
        b"GIF89a": "gif",
        b"PK\x03\x04": "zip",
        b"PK": "text",
        b"\t\n<HTML>": "html",
        b" " * 252 + b"<html>": "text",
        b"": "text",
    }
    assert evaluate(spark, content_kind, list(cases), "binary") == list(cases.values())
