"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: long, digest: long>"


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    # On pure ASCII text, ``lower`` matches ``translate`` and is several times faster.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def rewrite_texts(
    documents: DataFrame, annotate: Callable[[DataFrame], DataFrame], new_text: Column
) -> DataFrame:
    """Replace ``text`` with non-null ``new_text``, computed from the columns ``annotate`` adds.

    All other columns are preserved, even if their names collide with an added column.
    """
    passthrough = F.struct("*").withField("text", F.lit(""))
    annotated_df = annotate(
        documents.select("doc_id", "text", passthrough.alias("others"))
    )
    columns = {name: F.col("others")[name] for name in documents.columns}
    columns["text"] = F.coalesce(new_text, "text")
    return annotated_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def document_key() -> Column:
    """Return the join key for matching results to documents. Handles null or duplicate IDs."""
    # Cast to the exact type the key has when read back, so a join can reuse an earlier shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, which means once per element inside a
    higher-order function. A lambda variable is the only binding that the optimizer never inlines.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
