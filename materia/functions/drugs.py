"""Column expressions for drug codes and strengths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from materia.functions import expression
from materia.functions.text import SPACE, non_empty

# Marketing types of currently marketed products: prescription or over the counter.
MARKETED_TYPES = ("RX", "OTC")

# Matches one code in a list delimited by commas, semicolons or whitespace.
CODE_PATTERN = rf"[^,;{SPACE}]+"

# Matches an amount and unit. The first matching unit is used, so '50 MG/ML' yields '50 MG'.
STRENGTH_PATTERN = rf"(?i)\d+(?:\.\d+)?{SPACE}*(?:mg|mcg|g|units|ml|%)"


@expression
def is_marketed(marketing_type: Column) -> Column:
    """Check whether a trimmed marketing type denotes a marketed product; never null."""
    return F.coalesce(F.upper(marketing_type).isin(*MARKETED_TYPES), F.lit(False))


@expression
def is_innovator(appl_type: Column) -> Column:
    """Check whether a trimmed application type denotes a new drug; never null."""
    return F.upper(appl_type).eqNullSafe("N")


@expression
def is_generic(appl_type: Column) -> Column:
    """Check whether a trimmed application type denotes a generic drug; never null."""
    return F.upper(appl_type).eqNullSafe("A")


@expression
def split_codes(codes: Column) -> Column:
    """Split a string such as 'AB1, AB2;AB3' into an array of codes, preserving order."""
    return F.regexp_extract_all(codes, F.lit(CODE_PATTERN), 0)


@expression
def first_code(codes: Column) -> Column:
    """Return the first code in a delimited string, or null if there is none."""
    return F.regexp_substr(codes, F.lit(CODE_PATTERN))


@expression
def extract_strength(description: Column) -> Column:
    """Extract the first amount with a unit verbatim, or return null if there is none."""
    return F.regexp_substr(description, F.lit(STRENGTH_PATTERN))


@expression
def compact_pack_code(code: Column) -> Column:
    """Remove the dashes from a pack code."""
    return F.replace(code, F.lit("-"), F.lit(""))


@expression
def base_patent(patent_no: Column) -> Column:
    """Uppercase a trimmed patent number and strip its pediatric extension suffix."""
    return non_empty(F.regexp_replace(F.upper(patent_no), r"\*PED\z", ""))
