"""Inspect the content of downloads, which may not match their file extensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions.content import (
    FILE_SIGNATURES,
    content_kind,
    detect_encoding,
    head_matches,
    looks_zipped,
    starts_with,
)
from materia.operators.cells import evaluate_once
from materia.sources.archives import base_name, unpack, with_members

PREVIEW_LINES = 3


def _fingerprint(content: Column) -> list[Column]:
    return [
        F.length(content).cast("long").alias("size_bytes"),
        F.sha2(content, 256).alias("sha256"),
    ]


def scan_downloads(landed: DataFrame) -> DataFrame:
    """Detect the `content_kind` of each text or CSV download and flag non-text as an error."""
    files = landed.filter(F.col("file_name").rlike(r"(?i)\.(txt|csv)\z"))
    classified = files.select(
        "file_id", "folder", "file_name", content_kind("content").alias("content_kind")
    )
    return classified.withColumn("is_error", F.col("content_kind") != "text")


def find_duplicate_downloads(landed: DataFrame) -> DataFrame:
    """Find duplicate content within each folder, with its first file ID and release date range."""
    by_content = landed.groupBy("folder", *_fingerprint(F.col("content"))).agg(
        F.count("*").alias("copies"),
        F.min("file_id").alias("first_file_id"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
    )
    return by_content.filter(F.col("copies") > 1)


def extract_archive_members(landed: DataFrame) -> DataFrame:
    """Extract all archive members with their bytes. A corrupt archive yields one row numbered 0."""
    return unpack(
        landed.select("file_id", "content").filter(looks_zipped("content"))
    ).select(
        "file_id",
        "member_no",
        "member_name",
        base_name(F.col("member_name")).alias("base_name"),
        *_fingerprint(F.col("content")),
        "content",
    )


def extract_text_downloads(landed: DataFrame) -> DataFrame:
    """Return the usable `content` and extraction `outcome` of each approved-drug `*.txt` download.

    If the file is actually a ZIP archive, use the text member whose name contains the download's
    stem, falling back to the first text member. `content` is null for PDFs and HTML pages.
    """
    is_zip = looks_zipped("content")
    files = landed.filter(
        (F.col("folder") == "approved") & F.col("file_name").ilike("%.txt")
    )
    stem = F.regexp_replace(F.lower("file_name"), r"\.txt\z", "")
    text_members = F.col("members")
    matching_members = F.filter(
        text_members, lambda member: F.lower(member["name"]).contains(stem)
    )
    extracted = evaluate_once(
        with_members(files, r"\.txt\Z", only=is_zip),
        member=F.coalesce(F.get(matching_members, 0), F.get(text_members, 0)),
    )
    outcome = (
        F.when(F.isnotnull("member"), "extracted")
        .when(F.isnotnull("members"), "no_text_member")
        .when(is_zip, "bad_archive")
        .when(starts_with("content", FILE_SIGNATURES["pdf"]), "pdf")
        .when(head_matches("content", 400, "<html"), "html")
        .otherwise("plain")
    )
    usable_content = F.coalesce(
        "member.content", F.when(F.col("outcome") == "plain", F.col("content"))
    )
    return extracted.withColumn("outcome", outcome).select(
        "file_id",
        "outcome",
        F.col("member.name").alias("member_name"),
        *_fingerprint(usable_content),
        usable_content.alias("content"),
    )


def explode_numbered_lines(files: DataFrame) -> DataFrame:
    """Explode text downloads into one row per line, with the line number and file encoding."""
    with_encoding = evaluate_once(files, encoding=detect_encoding("content"))
    lines = with_encoding.select(
        "file_id", "encoding", F.posexplode("lines").alias("index", "line_text")
    )
    return lines.select(
        "file_id", (F.col("index") + 1).alias("line_no"), "encoding", "line_text"
    )


def preview_files(files: DataFrame) -> DataFrame:
    """Return the first lines and total line count of each text download."""
    first_lines = [
        F.get("lines", index).alias(f"line_{index + 1}")
        for index in range(PREVIEW_LINES)
    ]
    return files.select(
        "file_id", "file_name", *first_lines, F.array_size("lines").alias("line_count")
    )
