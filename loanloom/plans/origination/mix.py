"""Origination mix stability and credit closure rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    datediff,
    explode,
    isnull,
    lit,
    when,
)

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import date_array, in_period, month_start
from loanloom.functions.measures import share_of_group, total
from loanloom.operators.divergence import feature_bins, with_divergence
from loanloom.plans.book.credits import credits_with_status, eligible_credits
from loanloom.plans.origination.first_payments import ISSUE_FEATURES
from loanloom.sources.warehouse import Source, open_warehouse

BASELINE_MONTHS = 12
# A credit that closes within this many days of its maturity is on time.
ON_TIME_DAYS = 30
# Approved terms outside these bounds, in months, are treated as data entry errors.
PLAUSIBLE_TERMS = (1, 600)


def issuance_stability_index(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Compute the population stability index (PSI) per issue month and feature.

    The baseline is the year before the period. By convention, PSI under 0.1 is stable and over 0.25
    is a significant shift, at which point cohort performance is a poor indicator of underwriting quality.
    """
    baseline_start = add_months(lit(config.first_day), -BASELINE_MONTHS)
    credits = (
        credits_with_status(open_warehouse(spark, source).credits, config)
        .filter(col("disb_date").between(baseline_start, config.last_day))
        .withColumn(
            "own_month", when(in_period("disb_date", config), month_start("disb_date"))
        )
    )
    in_baseline = isnull("own_month")
    count = col("count")
    all_months = date_array(
        [month_end.replace(day=1) for month_end in config.month_ends]
    )
    group_cols = ["disb_month", "feature_name"]
    bins = (
        feature_bins(credits, ["own_month"], ISSUE_FEATURES)
        .groupBy("own_month", "feature_name", "bin_value")
        .count()
        .withColumn(
            "disb_month",
            explode(when(in_baseline, all_months).otherwise(array("own_month"))),
        )
        .groupBy(*group_cols, "bin_value")
        .agg(
            F.sum(when(in_baseline, 0).otherwise(count)).alias("in_month"),
            F.sum(when(in_baseline, count).otherwise(0)).alias("in_baseline"),
        )
    )
    return (
        with_divergence(bins, group_cols, "in_month", "in_baseline")
        .groupBy(*group_cols)
        .agg(
            F.sum("in_month").alias("credit_count"),
            F.sum("in_baseline").alias("baseline_count"),
            F.count("*").alias("bin_count"),
            F.sum("divergence").alias("stability_index"),
        )
        .filter(col("credit_count") > 0)
    )


def early_closure_rates(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Break down closed credits by closure timing relative to the approved term, per month and product.

    The closure type is ``same_day`` (closed on the issue date), ``early``, ``on_time``, ``late`` or
    ``invalid`` (bad dates or term). Early closures represent a loss of expected interest income.
    """
    issue_date = col("disb_date")
    close_date = col("close_date")
    term = col("approved_period")
    days_late = datediff(
        close_date, add_months(issue_date, when(term.between(*PLAUSIBLE_TERMS), term))
    )
    closure_type = (
        when(close_date == issue_date, "same_day")
        .when(days_late.isNull() | (close_date < issue_date), "invalid")
        .when(days_late < -ON_TIME_DAYS, "early")
        .when(days_late > ON_TIME_DAYS, "late")
        .otherwise("on_time")
    )
    return (
        eligible_credits(open_warehouse(spark, source).credits, config)
        .filter(in_period("close_date", config))
        .groupBy(
            month_start(close_date).alias("close_month"),
            "product_id",
            closure_type.alias("closure_type"),
        )
        .agg(
            F.count("*").alias("credit_count"),
            total("disbursed_amount").alias("disbursed_amount"),
        )
        .withColumn(
            "closure_share", share_of_group("credit_count", "close_month", "product_id")
        )
    )
