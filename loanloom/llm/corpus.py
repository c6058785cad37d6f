"""Helpers for reading corpus tables, building document keys, and selecting folds and samples."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from loanloom.session import ship_library

# The Spark type of ``document_key``.
KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"

_HASH_RANGE = 1 << 62


def read_corpus_table(
    spark: SparkSession, directory: str | os.PathLike, name: str
) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, and ship the library to the executors so they can run the operators."""
    ship_library(spark)
    return spark.read.parquet(f"{os.fspath(directory).rstrip('/')}/{name}.parquet")


def document_key(
    doc_id: Column | str = "doc_id", text: Column | str = "text"
) -> Column:
    """Build a key that identifies a document even if ids are null or duplicated. Keys sort by id, nulls last.

    Rows with the same id and text are treated as the same document.
    """
    numeric_id = (col(doc_id) if isinstance(doc_id, str) else doc_id).cast("long")
    return struct(
        numeric_id.isNull().alias("no_id"),
        coalesce(numeric_id, lit(0)).alias("doc_id"),
        xxhash64(isnull(text), text).alias("text_hash"),
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the original ``doc_id`` from a ``document_key``."""
    return when(~key["no_id"], key["doc_id"])


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def bounded_sample(df: DataFrame, limit: int, *key_columns: str) -> DataFrame:
    """Sample up to ``limit`` rows with the lowest hashes of ``key_columns``, independently of partitioning."""
    key_hash = pmod(xxhash64(*key_columns), lit(_HASH_RANGE))
    # Pre-filter by hash so that each task does not send a full ``limit`` rows of its own.
    fraction = min(1.0, 4 * limit / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, xxhash64(*df.columns))
        .limit(limit)
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct to avoid name collisions between input and intermediate columns."""
    return docs.select(struct("*").alias("row"))


def unwrap_rows_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Undo ``wrap_rows`` and replace ``text``. If ``n_chars`` exists, recompute it where the text changed."""
    schema = df.schema["row"].dataType
    row = col("row").withField("text", text)
    if "n_chars" in schema.names:
        length = F.length(text).cast(schema["n_chars"].dataType)
        unchanged = text.eqNullSafe(col("row.text"))
        row = row.withField(
            "n_chars", when(unchanged, col("row.n_chars")).otherwise(length)
        )
    return df.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
