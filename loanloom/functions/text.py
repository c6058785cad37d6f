"""Normalization and parsing of manually entered and exported text."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, trim, when
from pyspark.sql.types import DataType


def one_spelling(text: Column | str) -> Column:
    """Lowercase text and normalize whitespace so that variants group together; null if blank."""
    normalized = trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))
    return nullif(normalized, lit(""))


def parse_as(text: Column, data_type: DataType | str) -> Column:
    """Cast text to the given type, returning null for empty or invalid input."""
    # A failed cast throws an expensive exception inside Spark, so skip the common empty-string case.
    return when(text != "", text.try_cast(data_type))
