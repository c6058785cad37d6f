"""Delimited text I/O that preserves quotes, separators, line breaks and surrounding whitespace.

Null is written as an empty field and the empty string as a pair of quotes, so the two remain distinct.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(rows: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files to a new folder, each with a header row."""
    rows.write.options(**_CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_delimited``, failing if a header or value does not match the schema."""
    # Spark always reads empty fields as null; a different nullValue preserves "" as an empty string.
    strict_options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": "\0",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)
