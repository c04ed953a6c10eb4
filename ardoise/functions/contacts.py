"""Normalize customer and pharmacy identifiers and contact details. Placeholders become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ardoise.functions.text import empty_to_null, regexp_extract_or_null, normalize_text

CUSTOMER_URL_PATTERN = "/customer/([0-9]+)/"
MIN_PHONE_DIGITS = 8


def client_key(url: Column | str) -> Column:
    """Extract the key from a customer page URL, as a string to preserve leading zeros."""
    return regexp_extract_or_null(url, CUSTOMER_URL_PATTERN)


def clean_email(email: str) -> Column:
    """Return the normalized, lowercase email address, or null if it contains no @."""
    return F.when(F.col(email).contains("@"), normalize_text(email))


def clean_insurer(insurer: str) -> Column:
    """Normalize the case and whitespace of an insurer name; null if it is blank."""
    return empty_to_null(normalize_text(insurer))


def clean_phone(phone: str) -> Column:
    """Return the digits of a phone number, or null if there are too few or all are zeros."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(
        F.col(phone).rlike("[1-9]") & (F.length(digits) >= MIN_PHONE_DIGITS), digits
    )


def clean_registration(registration: str) -> Column:
    """Return the ASCII letters and digits in uppercase, or null if there is no nonzero digit."""
    code = F.upper(F.regexp_replace(registration, "[^A-Za-z0-9]", ""))
    return F.when(F.col(registration).rlike("[1-9]"), code)


def login_slug(login: str) -> Column:
    """Convert a pharmacy login to a slug for file names. Slugs of different logins can collide."""
    return F.replace(
        F.replace(login, F.lit("@"), F.lit("_at_")), F.lit("."), F.lit("_")
    )


def store_name(login: str) -> Column:
    """Build a pharmacy's database file name from its login."""
    return F.concat(F.lit("pharmacie_"), login_slug(login), F.lit(".db"))
