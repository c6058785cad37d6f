"""Observed and projected cumulative bad rates by cohort and month on book.

Cohorts are keyed by issue month and client status. A credit is classified as bad from the first
month end at which it is over 30 days overdue, even if it later cures.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    product,
    sequence,
    when,
)

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import months_since
from loanloom.functions.measures import (
    SERIOUS_ARREARS_DAYS,
    coalesce_zero,
    is_overdue_beyond,
    ratio,
)
from loanloom.plans.book.states import prefilter_delinquent_states
from loanloom.plans.marts.issued_credits import issued_rows
from loanloom.plans.marts.vintage import cohort_states
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse

_COHORT_KEY = ("disb_month", "client_status")


def vintage_triangle(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Build the vintage triangle, where column ``mob_k`` is the cumulative bad rate at month on book ``k``.

    Each column compares cohorts at the same age. Months that a cohort has not reached are null.
    """
    cohort_age = months_since(lit(config.last_day), "disb_month")
    bad_rates = [
        when(
            cohort_age >= mob, ratio(count_if(col("bad_from") <= mob), count("*"))
        ).alias(f"mob_{mob}")
        for mob in range(len(config.month_ends))
    ]
    credits = _first_bad_months(open_warehouse(spark, source), config)
    return credits.groupBy(*_COHORT_KEY).agg(
        count("*").alias("credit_count"), *bad_rates
    )


def vintage_projection(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Project the unobserved part of the vintage triangle, so cohorts can be assessed before they mature.

    For each unobserved month, a cohort's surviving credits go bad at the hazard rate observed at
    that age in older cohorts with the same client status.
    """
    credit_count = col("credits")
    mob = col("mob")
    is_observed = col("observed")
    counts = (
        _first_bad_months(open_warehouse(spark, source), config)
        .groupBy(*_COHORT_KEY, "bad_from")
        .agg(count("*").alias("credits"))
        .withColumn("mob", explode(sequence(lit(0), lit(len(config.month_ends) - 1))))
        .groupBy(*_COHORT_KEY, "mob")
        .agg(
            F.sum(credit_count).alias("size"),
            F.sum(when(col("bad_from") < mob, credit_count).otherwise(0)).alias(
                "bad_before"
            ),
            F.sum(when(col("bad_from") == mob, credit_count).otherwise(0)).alias(
                "going_bad"
            ),
        )
        .withColumn("observed", mob <= months_since(lit(config.last_day), "disb_month"))
    )
    window = Window.partitionBy("client_status", "mob")
    hazard = ratio(
        F.sum("going_bad").over(window),
        F.sum(when(is_observed, col("size") - col("bad_before"))).over(window),
    )
    # No new bad credits are counted after the last observed month, so this rate carries forward.
    observed_bad_rate = ratio(col("bad_before") + col("going_bad"), "size")
    survival = product("stays_good").over(
        Window.partitionBy(*_COHORT_KEY).orderBy("mob")
    )
    return counts.withColumn(
        "stays_good", when(is_observed, 1.0).otherwise(1 - coalesce_zero(hazard))
    ).select(
        *_COHORT_KEY,
        "mob",
        "observed",
        (observed_bad_rate + (1 - observed_bad_rate) * (1 - survival)).alias(
            "bad_share"
        ),
    )


def with_overdue_months(
    issued: DataFrame, states: DataFrame, config: ReportConfig, beyond: int
) -> DataFrame:
    """Return one row per issued credit and ``mob`` at which it is more than ``beyond`` days overdue.

    Month-end ``principal_balance`` and ``overdue_days`` match the vintage mart, but the mart's other
    months are never computed. A credit with no such month gets a single row with null state columns.
    """
    overdue = cohort_states(prefilter_delinquent_states(states, beyond), config).filter(
        is_overdue_beyond(beyond)
    )
    join_condition = (col("credit_hub_id") == col("state_credit")) & (
        col("valid_from") >= col("disb_date")
    )
    return issued.join(overdue, join_condition, "left").withColumn(
        "mob", months_since("state_month_end", "disb_date")
    )


def _first_bad_months(tables: Warehouse, config: ReportConfig) -> DataFrame:
    """Return one row per issued credit with its first bad ``mob``, or null if it never goes bad."""
    bad_months = with_overdue_months(
        issued_rows(tables, config), tables.credit_states, config, SERIOUS_ARREARS_DAYS
    )
    return bad_months.groupBy(*_COHORT_KEY, "credit_hub_id").agg(
        F.min("mob").alias("bad_from")
    )
