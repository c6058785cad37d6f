"""Credit state history compaction, coverage gaps and overdue counter anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    lag,
    least,
    lit,
    struct,
    when,
)

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import in_period, months_since
from loanloom.functions.measures import SERIOUS_ARREARS_DAYS
from loanloom.operators.timelines import merge_adjacent_intervals, find_coverage_gaps
from loanloom.plans.book.credits import eligible_credits
from loanloom.plans.book.states import (
    prefilter_delinquent_states,
    get_observations,
    effective_state_intervals,
)
from loanloom.sources.warehouse import Source, open_warehouse


def state_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return each credit's state history as compact, non-overlapping intervals.

    Overlaps, corrections and duplicates are resolved up front, and adjacent intervals with the same
    principal and overdue days are merged, so the result can be joined by date without any ranking.
    """
    value_cols = ["som_balance", "overdue_days", "overdue_mainsumm_days"]
    effective_states = effective_state_intervals(
        open_warehouse(spark, source).credit_states, value_cols
    )
    return merge_adjacent_intervals(effective_states, "credit_hub_id", value_cols)


def state_coverage_gaps(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Find the date ranges, up to the end of the period, in which an open credit has no state record.

    Such a credit is silently omitted from the measures for every month end in the gap. All products are included.
    """
    tables = open_warehouse(spark, source)
    lifetimes = tables.credits.filter(col("disb_date").isNotNull()).select(
        "credit_hub_id",
        col("disb_date").alias("valid_from"),
        least("close_date", date_add(lit(config.last_day), 1)).alias("valid_to"),
    )
    return find_coverage_gaps(lifetimes, tables.credit_states, "credit_hub_id").select(
        "credit_hub_id",
        col("valid_from").alias("gap_start"),
        date_sub("valid_to", 1).alias("gap_end"),
        datediff("valid_to", "valid_from").alias("gap_days"),
        months_since("valid_to", "valid_from").alias("month_ends_missed"),
    )


def overdue_counter_breaks(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """List the states in the period whose overdue days are inconsistent with the credit's previous state.

    Every risk measure depends on this counter. The finding is ``reset`` if it fell from over 30 days
    with no decrease in principal or interest, which indicates re-ageing of bad debt. It is ``jumped``
    if it rose by more than the elapsed days to over 30, meaning earlier reports understated the arrears.
    """
    tables = open_warehouse(spark, source)
    states = prefilter_delinquent_states(tables.credit_states, SERIOUS_ARREARS_DAYS)
    state_cols = ["valid_from", "overdue_days", "principal_balance", "interest_balance"]
    previous_state = lag(struct(*state_cols)).over(
        Window.partitionBy("credit_hub_id").orderBy("valid_from")
    )
    current_days = col("overdue_days").cast("long")
    previous_days = col("previous.overdue_days")
    no_repayment = (col("principal_balance") >= col("previous.principal_balance")) & (
        col("interest_balance") >= col("previous.interest_balance")
    )
    increase_exceeds_elapsed = current_days - previous_days > datediff(
        "valid_from", "previous.valid_from"
    )
    finding = when(
        (previous_days > SERIOUS_ARREARS_DAYS)
        & (current_days < previous_days)
        & no_repayment,
        "reset",
    ).when((current_days > SERIOUS_ARREARS_DAYS) & increase_exceeds_elapsed, "jumped")
    return (
        get_observations(
            states.filter(col("valid_from") <= config.last_day), "interest_balance"
        )
        .withColumn("previous", previous_state)
        .filter(in_period("valid_from", config) & finding.isNotNull())
        .join(eligible_credits(tables.credits, config), "credit_hub_id")
        .select(
            "credit_hub_id",
            "branch_id",
            finding.alias("finding"),
            col("previous.valid_from").alias("previous_date"),
            previous_days.alias("previous_overdue_days"),
            col("valid_from").alias("break_date"),
            "overdue_days",
            "principal_balance",
        )
    )
