"""Parsing rules for the lines of a printed statement. Surrounding whitespace is always ignored.

::

    Solde initial : 250,00
    Date Transaction N° Libellé Total Solde
    2023-05-09 - Vente 93771 41,30 291,30
    Solde final : 291,30
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ardoise.functions.dates import ISO_DATE_PATTERN
from ardoise.functions.money import MONEY_TYPE

# Keywords and number formats used in the portal's statements.
OPENING_KEYWORDS = "solde initial"
CLOSING_KEYWORDS = "solde final"
HEADER_PATTERN = r"Date\s+Transaction\s+N°\s+Libellé\s+Total\s+Solde"
STATED_BALANCE_PATTERN = r"[0-9]+[ ,]?[0-9]{0,3}[.,][0-9]+"
AMOUNT_PATTERN = r"-?[0-9]{1,3}[.,][0-9]{2}"
BALANCE_PATTERN = r"-?[0-9]{1,3}(?: [0-9]{3}){0,4}[.,][0-9]{2}"
ODDLY_GROUPED_BALANCE_PATTERN = r"-?[0-9]{1,3}(?:[\s.,][0-9]{3})*[.,][0-9]{2}"

# Fits any stated balance below 10^15, leaving headroom to add movements without overflow.
_STATED_BALANCE_TYPE = "decimal(17,2)"

# The label is optional and its leading dash is dropped. It must end in a non-whitespace character,
# which prevents quantifiers from backtracking over the same whitespace and keeps matching linear.
_LABEL_PATTERN = r"(?:\s*+(?:- \s*+)?(.*\S))?"


def _movement_pattern(balance_pattern: str) -> str:
    return rf"(?sU)\A\s*+({ISO_DATE_PATTERN})\s{_LABEL_PATTERN}\s++({AMOUNT_PATTERN})\s++({balance_pattern})\s*+\z"


def _normalize_number(raw_number: Column) -> Column:
    return F.replace(F.replace(raw_number, F.lit(" ")), F.lit(","), F.lit("."))


def is_header(line: Column) -> Column:
    """Check whether the line starts with the column headers (case-insensitive)."""
    return line.rlike(rf"(?iU)\A\s*+{HEADER_PATTERN}")


def is_opening(line: Column) -> Column:
    """Check whether this is an opening balance line."""
    return F.lower(line).contains(OPENING_KEYWORDS)


def is_closing(line: Column) -> Column:
    """Check whether this is a closing balance line, excluding headers ending in "Solde final"."""
    return F.lower(line).contains(CLOSING_KEYWORDS) & ~is_header(line)


def starts_with_date(line: Column) -> Column:
    """Check whether the line starts with an ISO-formatted date, as movement lines do."""
    return line.rlike(rf"(?U)\A\s*+{ISO_DATE_PATTERN}")


def parse_stated_balance(line: Column) -> Column:
    """Parse the first number of an opening or closing line, ignoring its sign; null on failure."""
    number = F.regexp_substr(line, F.lit(f"(?<![0-9]){STATED_BALANCE_PATTERN}"))
    return _normalize_number(number).try_cast(_STATED_BALANCE_TYPE).cast(MONEY_TYPE)


def extract_movement_fields(line: Column) -> Column:
    """Extract date, amount, balance and label as four strings, all empty for non-movement lines."""
    # Extracting each capture group separately would evaluate the regex four times per line.
    fields = F.regexp_replace(
        line, _movement_pattern(BALANCE_PATTERN) + "|.+", "$1\n$3\n$4\n$2"
    )
    return F.split(fields, "\n", 4)


def cast_movement_fields(fields: Column) -> dict[str, Column]:
    """Cast ``extract_movement_fields`` output to typed columns, all null for non-movement lines."""
    date_text, amount, balance, label = (fields[i] for i in range(4))
    typed_columns = {
        "date_text": date_text,
        "libelle": label,
        "raw_total": _normalize_number(amount).cast(MONEY_TYPE),
        "printed_balance": _normalize_number(balance).cast(MONEY_TYPE),
    }
    return {
        name: F.when(date_text != "", value) for name, value in typed_columns.items()
    }


def rejection_reason(line: Column) -> Column:
    """Return the reason a line that starts with a date failed to parse as a movement."""
    return F.when(
        line.rlike(_movement_pattern(ODDLY_GROUPED_BALANCE_PATTERN)), "bad_balance"
    ).otherwise("no_match")
