"""File type detection, encoding detection and text decoding for downloaded content."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

from materia.functions import expression
from materia.functions.text import SPACE

# Leading magic bytes for each file format.
FILE_SIGNATURES = {
    "jpeg": b"\xff\xd8\xff",
    "png": b"\x89PNG\r\n\x1a\n",
    "gif": b"GIF8",
    "pdf": b"%PDF",
    "zip": b"PK\x03\x04",
}

# The only byte range where Windows-1252 and Latin-1 differ.
_WINDOWS_1252_BYTES = bytes(range(0x80, 0xA0))

# Matches a line with at least one non-whitespace character.
_NON_BLANK_LINE_PATTERN = rf"(?<![^\r\n])[{SPACE}&&[^\r\n]]*+[^\r\n]++"


def _decode_latin1(content: Column) -> Column:
    """Decode as Latin-1 (one character per byte) so that regexes can match raw bytes."""
    return F.decode(content, "ISO-8859-1")


@expression
def starts_with(content: Column, signature: bytes) -> Column:
    return F.startswith(content, F.lit(signature))


@expression
def looks_zipped(content: Column) -> Column:
    """Check for the ZIP magic prefix. Empty and corrupt archives also match."""
    return starts_with(content, b"PK")


@expression
def head_matches(content: Column, size: int, pattern: str) -> Column:
    """Check whether `pattern` occurs in the first `size` bytes, ignoring ASCII case."""
    return _decode_latin1(F.substring(content, 1, size)).rlike(f"(?i){pattern}")


@expression
def content_kind(content: Column) -> Column:
    """Detect the file type: a `FILE_SIGNATURES` key, 'html' for a web page, otherwise 'text'."""
    signature_cases = [
        F.when(starts_with(content, magic), kind)
        for kind, magic in FILE_SIGNATURES.items()
    ]
    is_html = head_matches(content, 256, r"^\s*(<!doctype html|<html)")
    return F.coalesce(*signature_cases, F.when(is_html, "html"), F.lit("text"))


@expression
def as_utf8(content: Column) -> Column:
    """Cast bytes to a string without validation. Check it with `is_valid_utf8` before use."""
    return content.cast("string")


@expression
def drop_byte_order_mark(text: Column) -> Column:
    return F.regexp_replace(text, r"^\x{FEFF}", "")


@expression
def decode_utf8(content: Column) -> Column:
    """Decode UTF-8, stripping the BOM and replacing invalid sequences with U+FFFD."""
    return drop_byte_order_mark(F.make_valid_utf8(as_utf8(content)))


def _decode_utf16(content: Column, charset: str) -> Column:
    """Decode UTF-16BE or UTF-16LE, using U+FFFD for lone surrogates and a truncated code unit.

    Spark's decoder fails the whole job on such bytes, so they are replaced before decoding.
    """

    def unit_pattern(high_byte: str) -> str:
        return f"[{high_byte}]." if charset == "UTF-16BE" else f".[{high_byte}]"

    bmp = unit_pattern(r"^\xD8-\xDF")
    lead = unit_pattern(r"\xD8-\xDB")
    trail = unit_pattern(r"\xDC-\xDF")
    repair_pattern = rf"(?s)\G((?:{bmp}|{lead}{trail})*+)(?:{lead}.\z|..?)"
    replacement = "\N{REPLACEMENT CHARACTER}".encode(charset).decode("latin-1")
    repaired = F.regexp_replace(
        _decode_latin1(content), repair_pattern, f"$1{replacement}"
    )
    return F.decode(F.encode(repaired, "ISO-8859-1"), charset)


def _decode_windows_1252(content: Column) -> Column:
    return F.translate(
        _decode_latin1(content),
        _WINDOWS_1252_BYTES.decode("latin-1"),
        _WINDOWS_1252_BYTES.decode("cp1252", errors="replace"),
    )


def _encoding_candidates(content: Column) -> list[tuple[Column, str, Column]]:
    """Return (condition, name, decoded text) for each encoding, in priority order."""
    utf16_le_text = _decode_utf16(content, "UTF-16LE")
    return [
        (
            starts_with(content, codecs.BOM_UTF16_BE),
            "utf-16",
            _decode_utf16(content, "UTF-16BE"),
        ),
        (starts_with(content, codecs.BOM_UTF16_LE), "utf-16", utf16_le_text),
        (F.substring(content, 2, 1) == F.lit(b"\x00"), "utf-16-le", utf16_le_text),
        (F.is_valid_utf8(as_utf8(content)), "utf-8", as_utf8(content)),
        (content.isNotNull(), "cp1252", _decode_windows_1252(content)),
    ]


@expression
def detect_encoding(content: Column) -> Column:
    """Detect the encoding as 'utf-16', 'utf-16-le', 'utf-8' or 'cp1252'."""
    return F.coalesce(
        *[F.when(cond, name) for cond, name, _ in _encoding_candidates(content)]
    )


@expression
def decode_text(content: Column) -> Column:
    """Decode with the detected encoding and strip the BOM. Never fails on invalid bytes."""
    decoded = F.coalesce(
        *[F.when(cond, text) for cond, _, text in _encoding_candidates(content)]
    )
    return drop_byte_order_mark(decoded)


@expression
def text_lines(content: Column) -> Column:
    """Return non-blank lines, untrimmed, with NULs removed and no-break spaces mapped to spaces."""
    text = F.replace(decode_text(content), F.lit("\x00"), F.lit(""))
    text = F.replace(text, F.lit("\N{NO-BREAK SPACE}"), F.lit(" "))
    return F.regexp_extract_all(text, F.lit(_NON_BLANK_LINE_PATTERN), 0)
