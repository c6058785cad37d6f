"""Anomaly detection on monthly office metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    greatest,
    inline,
    least,
    lit,
    median,
    sqrt,
    struct,
    when,
)

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.measures import clamp, ratio
from loanloom.plans.kpis.branches import aggregate_monthly_metrics
from loanloom.sources.warehouse import Source, open_warehouse

# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_STDDEV = 1.4826
# Pseudo-count for shrinkage: each rate is smoothed with this many credits at the bank-wide mean.
SHRINKAGE_CREDITS = 20


def office_anomaly_scores(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    threshold: float = 3.0,
) -> DataFrame:
    """Score anomalies in each office's monthly issuance, same-day closures, defaults, roll rate and reserves.

    ``own_score`` is a robust z-score against the office's own months, and ``peer_score`` against all
    offices in that month. A persistent office difference or a bank-wide monthly shift raises only
    one of them. ``anomaly_score`` is the smaller absolute score if both have the same sign, and 0
    otherwise. Rows at or above ``threshold`` are flagged for review.
    """
    metrics = aggregate_monthly_metrics(
        open_warehouse(spark, source), config, "office_id"
    )
    # Maps each measure to its value expression and sample size column.
    measures = {
        "issued_count": (col("issued_count").cast("double"), "issued_count"),
        "same_day_rate": (ratio("same_day_count", "issued_count"), "issued_count"),
        "fpd_rate": (ratio("fpd_count", "scheduled_count"), "scheduled_count"),
        "roll_in_rate": (
            ratio("rolled_in_count", "performing_count"),
            "performing_count",
        ),
        "reserve_rate": (ratio("reserve_total", "principal_balance"), "credit_count"),
    }
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            col(count_col).alias("credit_count"),
            value.alias("value"),
        )
        for name, (value, count_col) in measures.items()
    ]
    long_df = metrics.select("month_end", "office_id", inline(array(*measure_structs)))
    scored = score_anomalies(
        long_df.dropna(subset=["office_id", "value"]),
        is_count=col("measure") == "issued_count",
    )
    return scored.withColumn("is_anomaly", col("anomaly_score") >= threshold)


def score_anomalies(metrics: DataFrame, is_count: Column) -> DataFrame:
    """Compute anomaly scores for the count or rate in ``value``, per ``month_end``, ``office_id`` and ``measure``.

    Small-sample rates are shrunk towards the mean, and all values get a variance-stabilizing
    transform. The standard deviation is floored at the sampling error, so one default among two
    credits is not flagged. Medians prevent outliers from distorting their own baseline.
    Each window partition holds at most one row per office and month.
    """
    value = col("value")
    credit_count = col("credit_count")
    measure_window = Window.partitionBy("measure")
    global_mean = ratio(
        F.sum(value * credit_count).over(measure_window),
        F.sum(credit_count).over(measure_window),
    )
    smoothed_rate = (value * credit_count + global_mean * SHRINKAGE_CREDITS) / (
        credit_count + SHRINKAGE_CREDITS
    )
    scored = metrics.withColumns(
        {
            "_level": when(is_count, sqrt(value)).otherwise(
                asin(sqrt(clamp(smoothed_rate, 0, 1)))
            ),
            "_chance": when(is_count, 0.5).otherwise(
                0.5 / sqrt(credit_count + SHRINKAGE_CREDITS)
            ),
        }
    )
    for name, partition_col in {"own": "office_id", "peer": "month_end"}.items():
        window = Window.partitionBy("measure", partition_col)
        robust_stddev = greatest(
            MAD_TO_STDDEV * median(F.abs("_off")).over(window), "_chance"
        )
        scored = scored.withColumn(
            "_off", col("_level") - median("_level").over(window)
        ).withColumns(
            {
                f"{name}_median": median(value).over(window),
                f"{name}_score": col("_off") / robust_stddev,
            }
        )
    own_score = col("own_score")
    peer_score = col("peer_score")
    anomaly_score = when(
        own_score * peer_score > 0, least(F.abs(own_score), F.abs(peer_score))
    ).otherwise(0.0)
    return scored.drop("_level", "_chance", "_off").withColumn(
        "anomaly_score", anomaly_score
    )
