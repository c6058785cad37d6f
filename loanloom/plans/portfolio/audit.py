"""Sampling of credits for audit review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.measures import (
    MONEY_TOTAL,
    SERIOUS_ARREARS_DAYS,
    is_overdue_beyond,
    integer_divide,
)
from loanloom.operators.running import with_running_aggregates
from loanloom.plans.book.month_ends import current_book
from loanloom.sources.warehouse import Source, open_warehouse


def audit_sample(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    overdue_interval: int = 200_000,
    performing_interval: int = 1_000_000,
) -> DataFrame:
    """Draw a monetary-unit sample of the current loan book, oversampling credits over 30 days overdue.

    Balances are accumulated in key order within each stratum, with a selection point at the midpoint
    of every sampling interval. Selection probability is therefore proportional to balance, a credit
    at least as large as the interval is always selected, and an auditor can reproduce the sample.
    """
    stratum = when(is_overdue_beyond(SERIOUS_ARREARS_DAYS), "overdue").otherwise(
        "performing"
    )
    population = current_book(open_warehouse(spark, source), config).select(
        "credit_hub_id", stratum.alias("stratum"), "branch_id", "principal_balance"
    )
    running_balances = with_running_aggregates(
        population,
        ["stratum"],
        ["credit_hub_id"],
        {"balance": col("principal_balance")},
    )
    interval = (
        when(col("stratum") == "overdue", overdue_interval)
        .otherwise(performing_interval)
        .cast("long")
    )

    def count_selection_points(cumulative_balance: Column) -> Column:
        return integer_divide(cumulative_balance * 2 + interval, interval * 2)

    start = col("balance_before")
    end = start + col("principal_balance")
    return running_balances.select(
        *population.columns,
        end.cast(MONEY_TOTAL).alias("cumulative_balance"),
        (count_selection_points(end) - count_selection_points(start)).alias(
            "hit_count"
        ),
    ).filter(col("hit_count") > 0)
