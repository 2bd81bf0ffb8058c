"""Date parsing and date range helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from materia.functions import ColumnOrName, expression
from materia.functions.text import SPACE

# Source date formats, each mapped to the regex that identifies it. Slash-separated dates are
# always month first: inferring the order per value would silently swap days and months.
DATE_FORMATS = {
    "MMM d, yyyy": r"[A-Za-z]{3} \d\d?, (?!0000)\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/(?!0000)\d{4}",
    "yyyy-MM-dd": r"(?!0000)\d{4}-\d\d-\d\d",
    "yyyyMMdd": r"(?!0000)\d{8}",
    "MMMM d, yyyy": r"[A-Za-z]{4,9} \d\d?, (?!0000)\d{4}",
}

# Prefix on the oldest approval dates in the approved-drug files.
APPROVAL_PREFIX = rf"(?i)^approved{SPACE}+prior{SPACE}+to{SPACE}+"


@expression
def parse_date(text: Column) -> Column:
    """Parse a trimmed string as a date, returning null for unknown formats and invalid dates.

    A regex selects the single format to try, because each failed parse costs an exception.
    """
    parsed = F.when(text.isNull(), None)
    for date_format, pattern in DATE_FORMATS.items():
        parsed = parsed.when(
            text.rlike(rf"^{pattern}\z"), F.try_to_date(text, date_format)
        )
    return parsed


@expression
def drop_approval_prefix(text: Column) -> Column:
    """Turn 'Approved Prior to Jan 1, 1982' into 'Jan 1, 1982'."""
    is_short = F.octet_length(text) <= len("approved prior to ")
    return F.when(is_short, text).otherwise(F.regexp_replace(text, APPROVAL_PREFIX, ""))


def months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month start dates from the month of `start` through the month of `end`."""
    return F.sequence(
        F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH")
    )
