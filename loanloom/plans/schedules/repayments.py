"""Repayment schedule reports: schedule profiles, arrears and the maturity ladder."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    datediff,
    desc,
    get,
    inline,
    lag,
    last_day,
    lead,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from loanloom.config import DEFAULTS, ReportConfig, end_of_month
from loanloom.functions.dates import month_start
from loanloom.functions.measures import (
    MONEY_TOTAL,
    clamp,
    coalesce_zero,
    positive_part,
    running_total,
    total,
)
from loanloom.operators.intervals import join_point_in_time
from loanloom.plans.book.month_ends import active_book, current_book
from loanloom.plans.book.payments import deduplicate_schedule
from loanloom.sources.warehouse import Source, open_warehouse


def schedule_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each schedule's first and last due date, longest gap, and scheduled versus disbursed principal.

    A non-zero ``principal_difference`` or a long gap indicates missing or duplicate instalments.
    All schedules are included, even those of excluded products and unknown credits.
    """
    tables = open_warehouse(spark, source)
    # collect_set keeps only distinct dates, so its size is bounded regardless of a schedule's row count.
    schedules = (
        deduplicate_schedule(tables.payment_schedule)
        .groupBy("credit_hub_id")
        .agg(
            sort_array(collect_set("pay_date")).alias("days"),
            total("main_summ").alias("scheduled_principal"),
            total("percents_summ").alias("scheduled_interest"),
        )
    )
    gaps = transform("days", lambda day, index: datediff(get("days", index + 1), day))
    return schedules.join(tables.credits, "credit_hub_id", "left").select(
        "credit_hub_id",
        array_min("days").alias("first_pay_date"),
        array_max("days").alias("last_pay_date"),
        size("days").cast("long").alias("instalment_count"),
        array_max(gaps).alias("longest_gap_days"),
        "scheduled_principal",
        "scheduled_interest",
        (col("scheduled_principal") - col("disbursed_summ_lcy")).alias(
            "principal_difference"
        ),
    )


def schedule_arrears(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Compare each active credit's month-end principal with its scheduled balance.

    An excess is reported as ``arrears`` and a shortfall as ``paid_ahead``, which cross-checks the posted
    overdue days against balances. A payment due on the month end is expected to have been made. Credits
    without a dated schedule are omitted.
    """
    tables = open_warehouse(spark, source)
    scheduled = _scheduled_balances(tables.payment_schedule, config)
    excess = col("principal_balance") - col("scheduled_balance")
    return (
        join_point_in_time(
            active_book(tables, config), scheduled, "credit_hub_id", "month_end"
        )
        .filter(col("scheduled_balance").isNotNull())
        .select(
            "credit_hub_id",
            "month_end",
            "principal_balance",
            "overdue_days",
            "scheduled_balance",
            positive_part(excess).alias("arrears"),
            positive_part(-excess).alias("paid_ahead"),
            "next_pay_date",
        )
    )


def _scheduled_balances(payment_schedule: DataFrame, config: ReportConfig) -> DataFrame:
    """Build a gapless ``scheduled_balance`` and ``next_pay_date`` timeline per credit, accurate at month ends."""
    # Payments due before the first month end, or after the last, are grouped into one month each.
    due_month = clamp(
        last_day("pay_date"), config.opening_month_end, end_of_month(config.last_day, 1)
    )
    monthly_due = (
        deduplicate_schedule(payment_schedule.filter(col("pay_date").isNotNull()))
        .groupBy("credit_hub_id", due_month)
        .agg(
            F.min("pay_date").alias("first_due"), F.sum("main_summ").alias("principal")
        )
    )
    due_desc_window = Window.partitionBy("credit_hub_id").orderBy(desc("first_due"))
    remaining_balances = monthly_due.select(
        "credit_hub_id",
        "first_due",
        lead("first_due").over(due_desc_window).alias("earlier_due"),
        F.sum("principal").over(due_desc_window).alias("to_come"),
        lag("first_due").over(due_desc_window).isNull().alias("is_last"),
    )
    due_range = struct(
        col("earlier_due").alias("valid_from"),
        col("first_due").alias("valid_to"),
        "to_come",
    )
    open_ended_range = struct(
        col("first_due").alias("valid_from"),
        lit(None).alias("valid_to"),
        lit(None).alias("to_come"),
    )
    ranges = when(col("is_last"), array(due_range, open_ended_range)).otherwise(
        array(due_range)
    )
    return remaining_balances.select("credit_hub_id", inline(ranges)).select(
        "credit_hub_id",
        "valid_from",
        "valid_to",
        coalesce_zero("to_come").cast(MONEY_TOTAL).alias("scheduled_balance"),
        col("valid_to").alias("next_pay_date"),
    )


def maturity_ladder(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Return the current book's scheduled principal and interest for each future month.

    Results are split by delinquency bucket, since treasury cannot rely on payments from overdue credits.
    """
    tables = open_warehouse(spark, source)
    monthly_due = (
        deduplicate_schedule(
            tables.payment_schedule.filter(col("pay_date") > config.closing_month_end)
        )
        .groupBy("credit_hub_id", month_start("pay_date").alias("due_month"))
        .agg(
            F.sum("main_summ").alias("principal"),
            F.sum("percents_summ").alias("interest"),
        )
    )
    return (
        current_book(tables, config, "bucket")
        .join(monthly_due, "credit_hub_id")
        .groupBy("bucket", "due_month")
        .agg(
            count("*").alias("credit_count"),
            total("principal").alias("principal_due"),
            total("interest").alias("interest_due"),
        )
        .withColumn(
            "cumulative_principal",
            running_total("principal_due", "due_month", "bucket"),
        )
    )
