"""Unicode-aware whitespace and case normalization. Spark's ``trim`` only strips ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
]
_WHITESPACE_CODE_POINTS += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITESPACE_CHARS = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def collapse_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and collapse its whitespace, preserving accents."""
    return collapse_whitespace(F.lower(text))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match; null if there is no match or it is empty."""
    return empty_to_null(F.regexp_extract(text, pattern, group))
