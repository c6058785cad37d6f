"""Scorecards of key risk metrics per branch or office."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, last_day

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import date_array
from loanloom.functions.measures import (
    portfolio_totals,
    is_active,
    par_balances,
    par_shares,
    ratio,
    total,
)
from loanloom.operators.grids import expand_groups, union_and_sum
from loanloom.operators.picks import pick_last_per_key
from loanloom.plans.book.credits import eligible_credits, eligible_issued_credits
from loanloom.plans.book.reserves import credit_month_reserves, total_reserve_amount
from loanloom.plans.book.states import STATE_ORDER
from loanloom.plans.marts.first_payment_default import with_fpd
from loanloom.plans.marts.roll_rate import (
    get_bucket_transitions,
    month_end_candidates,
    join_eligible_credits,
    prune_candidates,
)
from loanloom.scratch import materialize
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse


def branch_monthly_scorecard(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Compute issuance, volume, PAR, first payment default, reserves and roll rate per branch and month.

    Every branch has a row for every month, zero-filled if there was no activity.
    ``roll_in_rate`` is the share of credits with no overdue principal that have overdue principal a month later.
    """
    return aggregate_monthly_metrics(
        open_warehouse(spark, source), config, "branch_id"
    ).select(
        "month_end",
        "branch_id",
        "issued_amount",
        "credit_count",
        "principal_balance",
        *par_shares(),
        ratio("fpd_count", "scheduled_count").alias("fpd_rate"),
        "reserve_total",
        ratio("rolled_in_count", "performing_count").alias("roll_in_rate"),
    )


def aggregate_monthly_metrics(
    tables: Warehouse, config: ReportConfig, dimension_col: str
) -> DataFrame:
    """Aggregate the KPIs' base counts and sums for every month and value of the credit column ``dimension_col``."""
    group_cols = ["month_end", dimension_col]
    credits = eligible_credits(tables.credits, config)
    month_spine = expand_groups(
        credits, [dimension_col], "month_end", date_array(config.month_ends)
    )
    issuance = (
        with_fpd(eligible_issued_credits(tables.credits, config), tables, config)
        .groupBy(last_day("disb_date").alias("month_end"), dimension_col)
        .agg(
            count("*").alias("issued_count"),
            total("disbursed_amount").alias("issued_amount"),
            count_if(col("closed_same_day") == "yes").alias("same_day_count"),
            count("fpd").alias("scheduled_count"),
            count_if(col("fpd") == "yes").alias("fpd_count"),
        )
    )
    reserves = (
        credit_month_reserves(
            tables, config, F.sum(total_reserve_amount()).alias("reserve")
        )
        .groupBy(*group_cols)
        .agg(total("reserve").alias("reserve_total"))
    )
    candidates = materialize(
        prune_candidates(
            month_end_candidates(tables.credit_states, config, "overdue_days")
        )
    )
    portfolio = (
        pick_last_per_key(
            candidates,
            ["credit_hub_id", "month_end"],
            STATE_ORDER,
            ["principal_balance", "overdue_days"],
        )
        .filter(is_active() & (col("month_end") > config.opening_month_end))
        .join(credits, "credit_hub_id")
        .groupBy(*group_cols)
        .agg(*portfolio_totals(), *par_balances())
    )
    performing_bucket = config.buckets[0]
    roll_counts = (
        get_bucket_transitions(
            join_eligible_credits(candidates, tables.credits, config, dimension_col),
            config,
        )
        .filter(col("previous_bucket") == performing_bucket)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("performing_count"),
            count_if(col("current_bucket") != performing_bucket).alias(
                "rolled_in_count"
            ),
        )
    )
    return union_and_sum(
        group_cols, month_spine, issuance, reserves, portfolio, roll_counts
    )
