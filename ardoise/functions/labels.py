"""Classify movements by their label.

Classes are based on substring matches and can overlap: "Paiement avoir" is both a payment and a
credit. All functions read the ``libelle`` column by default.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ardoise.functions.money import money_sum
from ardoise.functions.text import normalize_text

# French keywords that identify a payment, a return, a credit note and a sale.
PAYMENT_KEYWORD = "paiement"
RETURN_KEYWORD = "retour"
CREDIT_KEYWORD = "avoir"
SALE_KEYWORD = "vente"

LABEL_COLUMN = "libelle"
FLAG_COLUMNS = ("is_payment", "is_return", "is_credit", "has_sale_word")
CLASS_TOTAL_COLUMNS = (
    "total_sales",
    "total_payments",
    "total_credits",
    "total_returns",
)


def is_payment(label: str = LABEL_COLUMN) -> Column:
    return F.lower(label).contains(PAYMENT_KEYWORD)


def is_return(label: str = LABEL_COLUMN) -> Column:
    return F.lower(label).contains(RETURN_KEYWORD)


def is_credit(label: str = LABEL_COLUMN) -> Column:
    return F.lower(label).contains(CREDIT_KEYWORD)


def has_sale_word(label: str = LABEL_COLUMN) -> Column:
    return F.lower(label).contains(SALE_KEYWORD)


def is_return_or_credit(label: str = LABEL_COLUMN) -> Column:
    """Check for a return or a credit note, either of which can cancel a payment."""
    return is_return(label) | is_credit(label)


def reduces_balance(label: str = LABEL_COLUMN) -> Column:
    """Check whether the movement reduces the customer's outstanding balance."""
    return is_payment(label) | is_return_or_credit(label)


def is_sale(label: str = LABEL_COLUMN) -> Column:
    """Check for a sale, excluding payments, returns and credit notes that reference one."""
    return has_sale_word(label) & ~reduces_balance(label)


def in_sales_total(label: str = LABEL_COLUMN) -> Column:
    """Check whether the row counts toward the sales total, which is net of sales credit notes."""
    return has_sale_word(label) & ~is_payment(label) & ~is_return(label)


def keyword_flags(label: str = LABEL_COLUMN) -> dict[str, Column]:
    """Return one boolean column per keyword, indicating whether the label contains it."""
    predicates = (is_payment, is_return, is_credit, has_sale_word)
    return {name: fn(label) for name, fn in zip(FLAG_COLUMNS, predicates, strict=True)}


def class_conditions(label: str = LABEL_COLUMN) -> dict[str, Column]:
    """Return the filter condition for each of the four account totals."""
    predicates = (in_sales_total, is_payment, is_credit, is_return)
    return {
        name: fn(label)
        for name, fn in zip(CLASS_TOTAL_COLUMNS, predicates, strict=True)
    }


def class_total_aggregates() -> list[Column]:
    """Return aggregates for the four account totals. A row may count toward several, or none."""
    return [
        money_sum("total", cond).alias(name)
        for name, cond in class_conditions().items()
    ]


def kind(label: str = LABEL_COLUMN) -> Column:
    """Assign each movement a single class, using the first matching rule."""
    return (
        F.when(is_payment(label), "payment")
        .when(is_return(label), "return")
        .when(is_credit(label), "credit")
        .otherwise("other")
    )


def apply_label_sign(amount: str, label: str = LABEL_COLUMN) -> Column:
    """Return the amount with the sign implied by its label, ignoring the printed sign."""
    return F.when(reduces_balance(label), -F.abs(amount)).otherwise(F.abs(amount))


def normalize_label(label: str = LABEL_COLUMN) -> Column:
    """Normalize the label's case and whitespace, and replace each digit sequence with ``#``."""
    return F.regexp_replace(normalize_text(label), "[0-9]+", "#")


def extract_document_number(label: str = LABEL_COLUMN) -> Column:
    """Extract the first digit sequence in the label as a string; null if there is none."""
    return F.regexp_substr(label, F.lit("[0-9]+"))
