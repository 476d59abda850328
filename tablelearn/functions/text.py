"""Column expressions for tokenizing text and extracting values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column

# Term patterns: two or more word characters, or three or more characters other than ASCII whitespace.
WORD_TERMS = r"[\p{L}\p{N}_]{2,}"
WHITESPACE_TERMS = r"[^ \t\n\x0B\f\r]{3,}"


def terms(text: ColumnOrName, pattern: str = WORD_TERMS) -> Column:
    """Extract all matches of ``pattern`` from the lowercased text, including duplicates. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(column(text), F.lit(""))), F.lit(pattern), 0
    )


def extract_integer(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group of ``pattern`` as an integer, or null if there is no match."""
    return F.regexp_extract(column(text), pattern, 1).try_cast("int")


def format_fraction(numerator: ColumnOrName, denominator: int, decimals: int) -> Column:
    """Format a ratio of integers to fixed decimal places, rounding half to even in decimal arithmetic."""
    return F.bround(
        column(numerator).cast("decimal(19,0)") / denominator, decimals
    ).cast("string")
