"""Skew-tolerant joins that only broadcast data of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType

# Target number of rows per salt bucket. Keys with more rows than this are treated as hot.
ROWS_PER_SALT = 2_000
# Maximum number of hot keys to broadcast. Any other key accounts for under 1/10,000 of the rows
# and is joined without salting.
HOT_KEY_LIMIT = 10_000

# Maximum number of keys pushed down to a scan as an IN list. Above this, a min/max range is pushed instead.
PUSHED_KEY_LIMIT = 1_000

# Each Bloom filter word is stored as an index plus a 64-bit mask.
_BYTES_PER_FILTER_WORD = 16
# Assuming about 1 KB of stored rows per filter key, this much data nearly saturates a word.
_ROW_BYTES_PER_FILTER_WORD = 1 << 16
_SALT_COLUMNS = 5


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, byte_limit: int | None = None) -> bool:
    """Return whether the estimated size is within ``byte_limit`` (default: the session's broadcast threshold)."""
    return estimated_bytes(df) <= (byte_limit or broadcast_limit(df.sparkSession))


def bloom_filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The Bloom filter is sized by the session's broadcast threshold, regardless of the number of keys. More
    keys only raise the false positive rate, so use it where false positives are harmless. If ``df`` is so
    large that its keys would saturate the filter, the filter is not built and all rows are returned.
    """
    return split_by_bloom_filter(df, keys_df, key)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see ``bloom_filter_by_keys``) and definite non-matches."""
    word_count = broadcast_limit(df.sparkSession) // _BYTES_PER_FILTER_WORD
    if word_count < 1 or not fits_broadcast(
        df, word_count * _ROW_BYTES_PER_FILTER_WORD
    ):
        return df, df.limit(0)
    word_index = pmod(xxhash64(key), word_count)
    bit_mask = expr(
        f"shiftleft(1L, hash(`{key}`) & 63) | shiftleft(1L, shiftright(hash(`{key}`), 6) & 63)"
    )
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    conditions = [
        word_index == col("_word"),
        col("_bits").bitwiseAND(bit_mask) == bit_mask,
    ]
    return df.join(broadcast(bloom), conditions, "left_semi"), df.join(
        broadcast(bloom), conditions, "left_anti"
    )


def anti_join(df: DataFrame, exclude_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti join with ``exclude_df``. If its keys are too large to broadcast, shuffle only the possible matches."""
    keys_df = exclude_df.select(*on)
    if fits_broadcast(keys_df):
        return df.join(keys_df, list(on), "left_anti").select(*df.columns)
    candidate_df, unmatched_df = split_by_bloom_filter(df, keys_df, on[0])
    return unmatched_df.unionByName(candidate_df.join(keys_df, list(on), "left_anti"))


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate like ``distinct``, but shuffle only ``key``, plus the full rows of possible duplicates."""
    duplicate_keys = (
        df.groupBy(key).agg(count("*").alias("_rows")).filter(col("_rows") > 1)
    )
    candidate_df, unique_df = split_by_bloom_filter(df, duplicate_keys, key)
    return unique_df.unionByName(candidate_df.distinct())


def split_hot_keys(df: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with hot keys and all other rows. Only the per-key counts are shuffled."""
    hot_keys = broadcast(_find_hot_keys(df, on, ROWS_PER_SALT).select(*on))
    return join_null_safe(df, hot_keys, on, "left_semi"), join_null_safe(
        df, hot_keys, on, "left_anti"
    )


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join keys appear in ``keys_df``, which should be cheap to read more than once.

    A predicate on the first join key is also pushed down to the scan, so most files can be skipped when
    the data is sorted by that key. Null keys match each other.
    """
    first_key = col(on[0])
    values = [
        row[0]
        for row in keys_df.select(first_key).distinct().take(PUSHED_KEY_LIMIT + 1)
    ]
    if len(values) > PUSHED_KEY_LIMIT:
        predicate = (
            first_key.between(*keys_df.agg(F.min(first_key), F.max(first_key)).first())
            | first_key.isNull()
        )
    else:
        predicate = first_key.isin(
            [v for v in values if v is not None]
        ) | first_key.isNull() & lit(None in values)
    return join_null_safe(
        df.filter(predicate), keys_df.select(*on).distinct(), on, "left_semi"
    )


def salt(df: DataFrame, salt_count: Column) -> Column:
    """Return a salt in ``[0, salt_count)`` that distributes rows evenly.

    Hashing the input partition id lets even exact duplicates get different salts. The salt is deterministic,
    so task retries reproduce it. Only a few narrow columns are hashed, so the rest can still be pruned.
    """
    narrow_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, DateType))
    ]
    hash_cols = [f"`{name}`" for name in narrow_cols[:_SALT_COLUMNS]]
    return pmod(xxhash64(spark_partition_id(), *hash_cols), salt_count).cast("int")


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    sized_like: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one row per key; null keys match each other.

    A dimension that is known to be small is broadcast. Otherwise the hot keys of ``facts`` are
    counted, their rows are salted, and their dimension rows are replicated once per salt. Adaptive query
    execution (AQE) cannot do this for us, as it only splits a skewed join when both sides come directly
    from a shuffle. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Spark estimates the size of a join as the product of its inputs. If the dimension is itself a join
    result, pass its base table as ``sized_like`` to use that table's size estimate instead.
    """
    if fits_broadcast(dimension if sized_like is None else sized_like):
        return join_null_safe(facts, broadcast(dimension), on, how)

    hot_keys = broadcast(_find_hot_keys(facts, on, rows_per_salt))
    salt_count = coalesce("_salts", lit(1))
    salted_facts = join_null_safe(facts, hot_keys, on, "left").withColumn(
        "_salt", salt(facts, salt_count)
    )
    replicated_dim = join_null_safe(dimension, hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return join_null_safe(
        salted_facts.drop("_salts"), replicated_dim.drop("_salts"), [*on, "_salt"], how
    ).drop("_salt")


def _find_hot_keys(
    facts: DataFrame, on: Sequence[str], rows_per_salt: int
) -> DataFrame:
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        facts.groupBy(*on)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > rows_per_salt)
        .orderBy(desc("_rows"), *on)
        .limit(HOT_KEY_LIMIT)
        .select(
            *on,
            least(ceil(col("_rows") / rows_per_salt), lit(n_partitions))
            .cast("int")
            .alias("_salts"),
        )
    )
