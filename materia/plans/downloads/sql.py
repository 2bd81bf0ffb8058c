"""DuckDB SQL equivalents of the download reports."""


def head_text(num_bytes: int) -> str:
    """Return SQL decoding the first bytes of `content` to lowercase, one character per byte."""
    hex_pairs = f"regexp_extract_all(left(hex(content), {2 * num_bytes}), '..')"
    return f"lower(array_to_string([chr(('0x' || pair)::INTEGER) FOR pair IN {hex_pairs}], ''))"


CONTENT_KINDS = rf"""
SELECT file_id, folder, file_name,
       CASE WHEN hex(content) LIKE 'FFD8FF%' THEN 'jpeg'
            WHEN hex(content) LIKE '89504E470D0A1A0A%' THEN 'png'
            WHEN hex(content) LIKE hex('GIF8') || '%' THEN 'gif'
            WHEN hex(content) LIKE hex('%PDF') || '%' THEN 'pdf'
            WHEN hex(content) LIKE '504B0304%' THEN 'zip'
            WHEN regexp_matches({head_text(256)}, '^[ \t-\r]*(<!doctype html|<html)') THEN 'html'
            ELSE 'text' END AS content_kind,
       content_kind <> 'text' AS is_error
FROM landed_files WHERE file_name ILIKE '%.txt' OR file_name ILIKE '%.csv'
"""

DUPLICATE_DOWNLOADS = """
SELECT folder, octet_length(content) AS size_bytes, sha256(content) AS sha256, count(*) AS copies,
       min(file_id) AS first_file_id, min(release_date) AS first_release,
       max(release_date) AS last_release
FROM landed_files GROUP BY folder, content HAVING copies > 1
"""
