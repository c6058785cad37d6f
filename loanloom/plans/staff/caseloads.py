"""Officer assignments and caseload performance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, date_sub, datediff, desc, isnull, rank

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.measures import (
    balance_at_risk,
    portfolio_totals,
    is_active,
    is_overdue_beyond,
    ratio,
)
from loanloom.operators.timelines import merge_adjacent_intervals, overlay_timeline
from loanloom.plans.book.credits import eligible_credits
from loanloom.plans.book.days import get_active_intervals
from loanloom.plans.book.officers import (
    month_end_officers,
    get_officer_intervals,
    officer_tenures,
    with_officer_name,
)
from loanloom.plans.book.states import month_end_states, prefilter_delinquent_states
from loanloom.sources.warehouse import Source, open_warehouse


def officer_timeline(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Resolve overlapping assignments into a single officer timeline per credit, over its full history.

    The most recently started assignment takes precedence, and an older one resumes when it ends. Both
    dates are inclusive, as in the source assignments.
    """
    return officer_tenures(
        open_warehouse(spark, source).officer_history, config
    ).select(
        "credit_hub_id",
        col("valid_from").alias("start_date"),
        date_sub("valid_to", 1).alias("end_date"),
        "user_hub_id",
        "officer_type",
    )


def officer_portfolio_ranking(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Return each officer's caseload and PAR 30 at every month end, ranked by principal at risk.

    Officers are ranked within their type, since collectors and lawyers are assigned the delinquent credits.
    """
    tables = open_warehouse(spark, source)
    month_ends = config.book_month_ends
    officers = month_end_officers(tables.officer_history, config, month_ends).filter(
        col("user_hub_id").isNotNull()
    )
    caseloads = (
        month_end_states(
            tables.credit_states, month_ends, ["principal_balance", "overdue_days"]
        )
        .filter(is_active())
        .join(officers, ["credit_hub_id", "month_end"])
        .join(eligible_credits(tables.credits, config), "credit_hub_id")
        .groupBy("month_end", "officer_type", "user_hub_id")
        .agg(*portfolio_totals(), balance_at_risk("par30").alias("par30_balance"))
    )
    # Each window partition has only one row per officer.
    rank_window = Window.partitionBy("month_end", "officer_type").orderBy(
        desc("par30_balance")
    )
    return with_officer_name(caseloads, tables.bank_users).select(
        "month_end",
        "officer_type",
        "user_hub_id",
        "officer_name",
        "credit_count",
        "principal_balance",
        "par30_balance",
        ratio("par30_balance", "principal_balance").alias("par30"),
        rank().over(rank_window).alias("risk_rank"),
    )


def unattended_arrears(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Return the date ranges in the period during which an active, overdue credit had no assigned officer.

    These arrears get no follow-up and appear in no officer's metrics. An assignment without a
    user is treated as unassigned. Both dates are inclusive.
    """
    tables = open_warehouse(spark, source)
    interval_cols = ["credit_hub_id", "valid_from", "valid_to"]
    states = prefilter_delinquent_states(tables.credit_states)
    measure_cols = ["principal_balance", "overdue_days"]
    overdue = get_active_intervals(states, tables.credits, config, measure_cols).filter(
        is_overdue_beyond(0)
    )
    officers = get_officer_intervals(
        tables.officer_history, config, needed=(config.first_day, config.last_day)
    )
    unassigned = overlay_timeline(
        overdue.select(*interval_cols, "branch_id"), officers, "credit_hub_id"
    ).filter(isnull("user_hub_id"))
    return merge_adjacent_intervals(unassigned, "credit_hub_id", ["branch_id"]).select(
        "credit_hub_id",
        "branch_id",
        col("valid_from").alias("start_date"),
        date_sub("valid_to", 1).alias("end_date"),
        datediff("valid_to", "valid_from").alias("unattended_days"),
    )
