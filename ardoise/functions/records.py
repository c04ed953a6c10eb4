"""CSV serialization that, unlike Spark's CSV writer, does not trim fields or escape backslashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_field(value: str) -> Column:
    """Format a column as a CSV field, quoting only when needed. Null becomes an empty field."""
    text = F.coalesce(F.col(value).cast("string"), F.lit(""))
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def to_csv_record(*columns: str) -> Column:
    """Format the columns as one CSV record, without a line terminator."""
    return F.concat_ws(",", *map(csv_field, columns))
