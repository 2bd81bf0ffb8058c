"""Pieces of DuckDB SQL shared by the `sql` modules.

Those modules state each job's result in the plainest way, with no thought for scale. They share no
code with the jobs, so the tests that compare the two are a real check.
"""

WHITESPACE = r"\t-\r\x{85}\p{Z}"

_PRIOR_TO = r"(?i)^approved\s+prior\s+to\s+"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d{8}|[A-Za-z]+ \d\d?, \d{4}"
_DATE_FORMATS = "['%Y-%m-%d', '%m/%d/%Y', '%Y%m%d', '%b %d, %Y', '%B %d, %Y']"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g')"


def clean(text: str) -> str:
    return f"nullif({trim(text)}, '')"


def date(text: str) -> str:
    return f"try_strptime(regexp_extract({text}, '^({_DATE_PATTERN})$'), {_DATE_FORMATS})::DATE"


def approval_date(text: str) -> str:
    return date(f"regexp_replace({text}, '{_PRIOR_TO}', '')")


def flag(text: str) -> str:
    return (
        f"CASE WHEN upper({text}) IN ('Y', 'YES', 'TRUE', '1') THEN 'Y' "
        f"WHEN upper({text}) IN ('N', 'NO', 'FALSE', '0') THEN 'N' END"
    )


def null_if_not_applicable(text: str) -> str:
    return f"CASE WHEN upper({text}) <> 'N/A' THEN {text} END"


def codes(text: str) -> str:
    return f"regexp_extract_all({text}, '[^,;{WHITESPACE}]+')"


def name_key(text: str) -> str:
    """Accents only: DuckDB can't decompose ligatures and other compatibility characters."""
    return f"nullif(regexp_replace(lower(strip_accents({text})), '[^a-z0-9]', '', 'g'), '')"


def _cleaned_table(table: str, typed: str) -> str:
    return f"(SELECT {typed}, {clean(f'COLUMNS(* EXCLUDE ({typed}))')} FROM {table})"


PRODUCTS = _cleaned_table("drug_products", "row_id, release_date, received_at")
PATENTS = _cleaned_table("drug_patents", "release_date, received_at")
EXCLUSIVITIES = _cleaned_table("drug_exclusivities", "release_date, received_at")
LISTINGS = _cleaned_table("biologic_listings", "row_id, release_date, received_at")

HAS_PRODUCT_KEY = "appl_no IS NOT NULL AND product_no IS NOT NULL"
IS_MARKETED = "upper(marketing_type) IN ('RX', 'OTC')"
BASE_PATENT = r"nullif(regexp_replace(upper(patent_no), '\*PED$', ''), '')"

CURRENT_PRODUCTS = f"""(
SELECT * FROM {PRODUCTS} WHERE {HAS_PRODUCT_KEY}
QUALIFY row_number() OVER (
    PARTITION BY appl_no, product_no ORDER BY release_date DESC, row_id DESC) = 1
)"""
