"""The Poisson bootstrap (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012).

When sampling a group with replacement, the number of times each row is drawn is approximately Poisson(1).
Each row can therefore draw its counts independently, so all resamples are summed in one pass before any
shuffle and a group's rows never need to be collected in one place.
"""

import math
from bisect import bisect
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    sqrt,
    xxhash64,
)

from loanloom.functions.measures import coalesce_zero, ratio

_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(8))
)
# Inverse CDF lookup table that maps a random byte to a Poisson count.
_POISSON_COUNT_BY_BYTE = [
    bisect(_POISSON_CDF, (value + 0.5) / 256) for value in range(256)
]
# A 64-bit hash supplies one byte for each of eight resamples.
_DRAWS_PER_HASH = 8


def bootstrap_share(
    df: DataFrame,
    group: Sequence[str],
    key: str,
    amount: Column,
    counted: Column,
    n_resamples: int = 256,
) -> DataFrame:
    """Compute each group's share of ``amount`` where ``counted`` is true, with a bootstrap standard error.

    Returns ``row_count``, ``share`` and ``standard_error`` per group. Draws come from a hash of each row's
    ``key``. With integer amounts, which sum exactly, the result is therefore deterministic across runs,
    partitionings and retries.
    """
    counts_sql = f"array({', '.join(map(str, _POISSON_COUNT_BY_BYTE))})"
    resample_sums = {
        f"_drawn_{byte}": expr(
            f"sum(_amount * {counts_sql}[int(shiftright(_hash, {8 * byte}) & 255)])"
        )
        for byte in range(_DRAWS_PER_HASH)
    }
    batch_sums = (
        df.select(
            *group, key, amount.alias("_amount"), counted.cast("int").alias("_counted")
        )
        .withColumn(
            "_batch",
            explode(sequence(lit(1), lit(math.ceil(n_resamples / _DRAWS_PER_HASH)))),
        )
        .withColumn("_hash", xxhash64(key, "_batch"))
        .groupBy(*group, "_batch", "_counted")
        .agg(
            F.count("*").alias("_rows"),
            F.sum("_amount").alias("_all"),
            *[weighted_sum.alias(name) for name, weighted_sum in resample_sums.items()],
        )
    )

    def compute_share(name: str) -> Column:
        return ratio(F.sum(col(name) * col("_counted")), F.sum(name))

    batch_shares = batch_sums.groupBy(*group, "_batch").agg(
        F.sum("_rows").alias("row_count"),
        compute_share("_all").alias("share"),
        array(*map(compute_share, resample_sums)).alias("_shares"),
    )
    return (
        batch_shares.withColumn("_resampled", explode("_shares"))
        .groupBy(*group)
        .agg(
            F.max("row_count").alias("row_count"),
            F.max("share").alias("share"),
            _deterministic_stddev(col("_resampled")).alias("standard_error"),
        )
    )


def _deterministic_stddev(share: Column) -> Column:
    """Compute a ``stddev`` aggregate from decimal sums, so the result does not depend on row order."""
    decimal_share = share.cast("decimal(13,12)")
    count = F.count(decimal_share)
    total = F.sum(decimal_share).cast("double")
    squared_deviations = F.sum(decimal_share * decimal_share).cast("double") - ratio(
        total * total, count
    )
    return coalesce_zero(
        sqrt(ratio(greatest(squared_deviations, lit(0.0)), greatest(count - 1, lit(0))))
    )
