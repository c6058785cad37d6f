"""Origination fraud indicators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.measures import coalesce_zero, is_overdue_beyond, ratio
from loanloom.functions.ranges import contains
from loanloom.functions.text import one_spelling
from loanloom.operators.joins import join_null_safe, bloom_filter_by_keys
from loanloom.plans.book.credits import eligible_issued_credits
from loanloom.plans.book.month_ends import current_book
from loanloom.plans.book.officers import month_end_officers, with_officer_name
from loanloom.plans.book.payments import due_dates
from loanloom.plans.marts.first_payment_default import with_fpd
from loanloom.sources.warehouse import Source, open_warehouse

# Flag officers with at least FLAG_MINIMUM_CASES cases and a rate above FLAG_MULTIPLE times the peer rate.
FLAG_MINIMUM_CASES = 3
FLAG_MULTIPLE = 2


def never_paid_watchlist(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """List overdue credits in the current loan book on which no principal has been repaid.

    Each row includes the number of instalments due to date, the issuing officer and the current officer.
    """
    tables = open_warehouse(spark, source)
    as_of_date = config.closing_month_end
    overdue_states = tables.credit_states.filter(
        is_overdue_beyond(0) & contains(lit(as_of_date))
    )
    overdue_keys = overdue_states.select(col("credit_hub_id").alias("hub_id"))
    officers = month_end_officers(
        bloom_filter_by_keys(tables.officer_history, overdue_keys, "hub_id"),
        config,
        [as_of_date],
    )
    schedules = (
        due_dates(bloom_filter_by_keys(tables.payment_schedule, overdue_keys, "hub_id"))
        .groupBy("credit_hub_id")
        .agg(
            F.min("pay_date").alias("first_pay_date"),
            count_if(col("pay_date") <= as_of_date).alias("due"),
        )
    )
    watchlist = (
        current_book(tables, config)
        .filter(
            is_overdue_beyond(0) & (col("principal_balance") == col("disbursed_amount"))
        )
        .join(schedules, "credit_hub_id", "left")
        .join(officers.drop("month_end"), "credit_hub_id", "left")
    )
    return with_officer_name(watchlist, tables.bank_users).select(
        "credit_hub_id",
        "customer_id",
        "branch_id",
        "principal_balance",
        "overdue_days",
        "first_pay_date",
        coalesce_zero("due").alias("instalments_due"),
        col("officer_fullname").alias("issued_by"),
        "officer_name",
        "officer_type",
    )


def originator_risk_flags(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Flag issuing officers with unusually high first payment default or same-day closure rates.

    Each officer is compared with the rest of their branch, which serves the same market. Credits
    identify the officer only by a free-text name, so case and whitespace are normalized.
    """
    tables = open_warehouse(spark, source)
    count_exprs = {
        "credit_count": count("*"),
        "same_day_count": count_if(col("closed_same_day") == "yes"),
        "scheduled_count": count("fpd"),
        "fpd_count": count_if(col("fpd") == "yes"),
    }
    officer_counts = (
        with_fpd(eligible_issued_credits(tables.credits, config), tables, config)
        .groupBy("branch_id", one_spelling("officer_fullname").alias("officer_key"))
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    branch_counts = officer_counts.groupBy("branch_id").agg(
        *[F.sum(name).alias(f"branch_{name}") for name in count_exprs]
    )
    return join_null_safe(officer_counts, branch_counts, ["branch_id"]).select(
        *officer_counts.columns,
        ratio("fpd_count", "scheduled_count").alias("fpd_rate"),
        ratio(_peer_count("fpd_count"), _peer_count("scheduled_count")).alias(
            "peer_fpd_rate"
        ),
        _exceeds_peer_rate("fpd_count", "scheduled_count").alias("fpd_flag"),
        _exceeds_peer_rate("same_day_count", "credit_count").alias("same_day_flag"),
    )


def _peer_count(count_col: str) -> Column:
    return col(f"branch_{count_col}") - col(count_col)


def _exceeds_peer_rate(case_count_col: str, credit_count_col: str) -> Column:
    """Check the flag thresholds, cross-multiplying to compare rates exactly; without peers both sides are 0."""
    scaled_officer_cases = col(case_count_col).cast("decimal(19,0)") * _peer_count(
        credit_count_col
    )
    scaled_peer_cases = _peer_count(case_count_col).cast("decimal(19,0)") * col(
        credit_count_col
    )
    return (col(case_count_col) >= FLAG_MINIMUM_CASES) & (
        scaled_officer_cases > scaled_peer_cases * FLAG_MULTIPLE
    )
