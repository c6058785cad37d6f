"""Reserve movements, class migration and breakdown by reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, substring_index

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.measures import ratio, share_of_group, total
from loanloom.functions.text import one_spelling
from loanloom.operators.transitions import pair_consecutive_months
from loanloom.plans.book.reserves import credit_month_reserves, total_reserve_amount
from loanloom.scratch import materialize
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse


def reserve_movement(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Compute the monthly reserve roll-forward per branch; the net change is recognized in profit and loss.

    Closing is opening plus ``new_reserves`` (credits new to the report) and ``charges``, less
    ``releases`` and ``exits`` (credits no longer in the report).
    """
    opening = col("before.value")
    closing = col("now.value")
    return (
        _compare_with_previous_month(
            open_warehouse(spark, source), config, F.sum(total_reserve_amount())
        )
        .groupBy("month_end", "branch_id")
        .agg(
            total(opening).alias("opening_reserve"),
            total(closing, where=opening.isNull()).alias("new_reserves"),
            total(closing - opening, where=closing > opening).alias("charges"),
            total(opening - closing, where=closing < opening).alias("releases"),
            total(opening, where=closing.isNull()).alias("exits"),
            total(closing).alias("closing_reserve"),
        )
    )


def reserve_class_migration(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Compute the monthly migration matrix of credits between reserve classes.

    A credit with multiple report rows is assigned the worst of their classes. ``current_class`` is
    null for credits that no longer have a class.
    """
    return (
        _compare_with_previous_month(
            open_warehouse(spark, source), config, F.max("reserve_type_id")
        )
        .select(
            "month_end",
            col("before.value").alias("previous_class"),
            col("now.value").alias("current_class"),
        )
        .filter(col("previous_class").isNotNull())
        .groupBy("month_end", "previous_class", "current_class")
        .agg(count("*").alias("credit_count"))
        .withColumn(
            "credit_share",
            share_of_group("credit_count", "month_end", "previous_class"),
        )
    )


def reserve_reason_breakdown(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Aggregate reserves by month, class and reason.

    Reasons are free text, so case and whitespace are normalized and any note after a colon is dropped.
    """
    reason = one_spelling(substring_index("reserve_reason", ":", 1)).alias("reason")
    credit_reserves = credit_month_reserves(
        open_warehouse(spark, source),
        config,
        count("*").alias("rows"),
        F.sum(total_reserve_amount()).alias("reserve"),
        by=["reserve_type_id", reason],
    )
    reason_totals = materialize(
        credit_reserves.groupBy("month_end", "reserve_type_id", "reason").agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("credit_count"),
            total("reserve").alias("reserve_total"),
        )
    )
    # Free-text reasons have unbounded cardinality, so broadcast-join the monthly totals instead of using a window.
    monthly_totals = reason_totals.groupBy("month_end").agg(
        F.sum("reserve_total").alias("month_total")
    )
    return reason_totals.join(broadcast(monthly_totals), "month_end").select(
        *reason_totals.columns,
        ratio("reserve_total", "month_total").alias("month_share")
    )


def _compare_with_previous_month(
    tables: Warehouse, config: ReportConfig, measure: Column
) -> DataFrame:
    """Aggregate ``measure`` per credit and month, pairing consecutive months as ``before.value`` and ``now.value``."""
    date_range = (config.opening_month_end.replace(day=1), config.closing_month_end)
    monthly_values = credit_month_reserves(
        tables, config, measure.alias("value"), days=date_range
    )
    return pair_consecutive_months(
        monthly_values, "credit_hub_id", ["value"], config.month_ends
    )
