"""Portfolio default tail risk under the one-factor model (Vasicek, 2002)."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from random import Random
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    rint,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.labels import is_true
from loanloom.functions.measures import DEFAULT_DAYS, is_overdue_beyond, total
from loanloom.operators.joins import join_null_safe
from loanloom.plans.arrears.defaults import annual_default_rate
from loanloom.plans.book.month_ends import current_book
from loanloom.scratch import materialize
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse

QUANTILES = {"p95_default_balance": 0.95, "p99_default_balance": 0.99}

_GROUP_KEYS = ["scope", "branch_id"]
_STANDARD_NORMAL = NormalDist()


def portfolio_tail_risk(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    correlation: float = 0.15,
    years: int = 10_000,
    simulated_borrowers: int = 500,
) -> DataFrame:
    """Estimate the mean, p95 and p99 of the performing balance that defaults in a year, per branch and bank-wide.

    A credit's default probability is its bucket's ``annual_default_rate``. Borrowers share one systematic
    factor with weight ``correlation``, and all credits of a borrower share one idiosyncratic factor.

    In each of the ``years`` scenarios, a group's ``simulated_borrowers`` riskiest borrowers are simulated
    individually. The rest are numerous and comparatively small, so their total uses a normal approximation
    with its exact mean and variance for that scenario. Cost thus scales with book size, not book size
    times ``years``. Draws are hash-based, so results are deterministic.
    """
    tables = open_warehouse(spark, source)
    default_probs = _bucket_default_rates(tables, config)
    bucket_indices = range(len(default_probs))
    borrowers = materialize(_borrower_exposures(tables, config))
    default_stddev = sum(
        col(f"cents_{b}") * math.sqrt(default_probs[b] * (1 - default_probs[b]))
        for b in bucket_indices
    )
    risk_rank = row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(default_stddev.desc(), "borrower")
    )
    top_borrowers = materialize(
        borrowers.withColumn("place", risk_rank).filter(
            col("place") <= simulated_borrowers
        )
    )
    remaining_borrowers = join_null_safe(
        borrowers,
        top_borrowers.select(*_GROUP_KEYS, "borrower"),
        [*_GROUP_KEYS, "borrower"],
        "left_anti",
    )

    scenarios = broadcast(
        spark.createDataFrame(
            _build_economic_scenarios(default_probs, correlation, years)
        )
    )

    def join_scenarios(df: DataFrame) -> DataFrame:
        return df.withColumn("year", explode(sequence(lit(0), lit(years - 1)))).join(
            scenarios, "year"
        )

    uniform_draw = xxhash64("borrower", "year") / 2.0**64 + 0.5
    defaulted_cents = sum(
        when(uniform_draw < col(f"chance_{b}"), col(f"cents_{b}")).otherwise(0.0)
        for b in bucket_indices
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    outcomes = (
        join_scenarios(top_borrowers.repartition(num_partitions, "borrower"))
        .select(*_GROUP_KEYS, "year", defaulted_cents.alias("cents"))
        .union(
            join_scenarios(
                _aggregate_moments(remaining_borrowers, bucket_indices)
            ).select(*_GROUP_KEYS, "year", _approximate_defaulted_cents(bucket_indices))
        )
        .groupBy(*_GROUP_KEYS, "year")
        .agg((F.sum("cents") / 100).cast("decimal(38,2)").alias("defaulted"))
        .groupBy(*_GROUP_KEYS)
        .agg(sort_array(collect_list("defaulted")).alias("outcomes"))
    )
    group_totals = borrowers.groupBy(*_GROUP_KEYS).agg(
        F.sum("credit_count").alias("credit_count"),
        total("principal_balance").alias("principal_balance"),
        sum(F.sum(f"cents_{b}") * default_probs[b] / 100 for b in bucket_indices).alias(
            "expected_default_balance"
        ),
    )
    quantiles = [
        col("outcomes")[math.ceil(level * years) - 1].alias(name)
        for name, level in QUANTILES.items()
    ]
    return join_null_safe(
        group_totals, outcomes.select(*_GROUP_KEYS, *quantiles), _GROUP_KEYS
    )


def _bucket_default_rates(tables: Warehouse, config: ReportConfig) -> list[float]:
    """Return each bucket's observed default rate, falling back to the opening book's overall rate for empty buckets."""
    rates = annual_default_rate(tables.spark, tables, config)
    bucket_counts = (
        rates.groupBy("bucket")
        .agg(F.sum("default_count"), F.sum("credit_count"))
        .collect()
    )
    overall_rate = sum(defaults for _, defaults, _ in bucket_counts) / max(
        sum(credits for _, _, credits in bucket_counts), 1
    )
    rate_by_bucket = {
        bucket: defaults / credits for bucket, defaults, credits in bucket_counts
    }
    return [rate_by_bucket.get(bucket, overall_rate) for bucket in config.buckets]


def _borrower_exposures(tables: Warehouse, config: ReportConfig) -> DataFrame:
    """Aggregate each bucket's balance per group and borrower. Whole cents keep sums exact and order-independent."""
    borrower_key = struct(
        isnull("customer_hub_id").alias("unknown"),
        coalesce("customer_hub_id", "credit_hub_id").alias("id"),
    )
    bucket_cents = [
        (100 * total("principal_balance", where=col("bucket") == name)).cast("double")
        for name in config.buckets
    ]
    return (
        current_book(tables, config, "bucket")
        .filter(~is_true(is_overdue_beyond(DEFAULT_DAYS)))
        .withColumn("scope", explode(lit(["branch", "bank"])))
        .groupBy(
            "scope",
            when(col("scope") == "branch", col("branch_id")).alias("branch_id"),
            borrower_key.alias("borrower"),
        )
        .agg(
            count("*").alias("credit_count"),
            F.sum("principal_balance").alias("principal_balance"),
            *[
                amount.alias(f"cents_{index}")
                for index, amount in enumerate(bucket_cents)
            ],
        )
    )


def _build_economic_scenarios(
    default_probs: Sequence[float], correlation: float, years: int
) -> pa.Table:
    """Build scenarios at evenly spaced factor quantiles, each with conditional default probabilities and a normal draw."""
    systematic_factors = [
        _STANDARD_NORMAL.inv_cdf((year + 0.5) / years) for year in range(years)
    ]

    def compute_conditional_probs(default_prob: float) -> list[float]:
        threshold = (
            _STANDARD_NORMAL.inv_cdf(default_prob)
            if 0 < default_prob < 1
            else math.copysign(math.inf, default_prob - 0.5)
        )
        return [
            _STANDARD_NORMAL.cdf(
                (threshold - math.sqrt(correlation) * factor)
                / math.sqrt(1 - correlation)
            )
            for factor in systematic_factors
        ]

    prob_columns = {
        f"chance_{index}": compute_conditional_probs(default_prob)
        for index, default_prob in enumerate(default_probs)
    }
    return pa.table(
        {
            "year": pa.array(range(years), pa.int32()),
            "draw": Random(0).sample(systematic_factors, years),
            **prob_columns,
        }
    )


def _aggregate_moments(borrowers: DataFrame, bucket_indices: range) -> DataFrame:
    bucket_pairs = combinations_with_replacement(bucket_indices, 2)
    product_sums = [
        F.sum(col(f"cents_{a}") * col(f"cents_{b}")).alias(f"product_{a}_{b}")
        for a, b in bucket_pairs
    ]
    return borrowers.groupBy(*_GROUP_KEYS).agg(
        *[F.sum(f"cents_{b}").alias(f"cents_{b}") for b in bucket_indices],
        *product_sums,
    )


def _approximate_defaulted_cents(bucket_indices: range) -> Column:
    """Draw a scenario's defaulted cents from a normal approximation based on ``_aggregate_moments``.

    The joint default probability of two credits of one borrower is the lower of their probabilities.
    """
    default_probs = [col(f"chance_{b}") for b in bucket_indices]
    mean = sum(default_probs[b] * col(f"cents_{b}") for b in bucket_indices)
    total_exposure = sum(col(f"cents_{b}") for b in bucket_indices)
    variance = sum(
        (1 if a == b else 2)
        * (
            least(default_probs[a], default_probs[b])
            - default_probs[a] * default_probs[b]
        )
        * col(f"product_{a}_{b}")
        for a, b in combinations_with_replacement(bucket_indices, 2)
    )
    return least(
        greatest(rint(mean + col("draw") * sqrt(variance)), lit(0.0)), total_exposure
    )
