"""First payment default (FPD) rates, subsequent outcomes and predictors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, row_number, when

from loanloom.config import DEFAULTS, ReportConfig, end_of_month
from loanloom.functions.labels import is_true
from loanloom.functions.measures import (
    DEFAULT_DAYS,
    ratio,
    share_of_group,
    total,
    integer_divide,
)
from loanloom.operators.divergence import feature_bins, with_divergence
from loanloom.operators.running import with_running_aggregates
from loanloom.plans.book.credits import eligible_issued_credits
from loanloom.plans.book.payments import due_dates
from loanloom.plans.marts.first_payment_default import flag_missed_payments, fpd_rows
from loanloom.plans.origination.cohorts import with_overdue_months
from loanloom.sources.warehouse import Source, open_warehouse

EARLY_INSTALMENTS = 3
OUTCOME_MOB = 6
ISSUE_FEATURES = ("product_id", "branch_id", "approved_period", "client_status")


def early_payment_default(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Compute first, second and third payment default rates per issue month and product.

    An instalment is at risk only if its observation window has elapsed, its credit was still open,
    and no earlier instalment was missed. This avoids understating rates for recent cohorts and
    counts at most one default per credit.
    """
    tables = open_warehouse(spark, source)
    observable_due_dates = due_dates(tables.payment_schedule).filter(
        col("pay_date") <= config.last_judged_due_date
    )
    instalment_window = Window.partitionBy("credit_hub_id").orderBy("pay_date")
    instalments = (
        eligible_issued_credits(tables.credits, config)
        .join(observable_due_dates, "credit_hub_id")
        .filter(~is_true(col("close_date") < col("pay_date")))
        .withColumn("instalment_no", row_number().over(instalment_window))
        .filter(col("instalment_no") <= EARLY_INSTALMENTS)
    )
    missed_earlier = F.max("missed").over(
        instalment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        flag_missed_payments(instalments, "pay_date", tables.credit_states, config)
        .withColumn("at_risk", ~is_true(missed_earlier))
        .filter("at_risk")
        .groupBy("disb_month", "product_id", "instalment_no")
        .agg(
            count("*").alias("at_risk_count"), count_if("missed").alias("missed_count")
        )
        .withColumn("default_rate", ratio("missed_count", "at_risk_count"))
    )


def fpd_later_outcome(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Measure how well FPD predicts a bad outcome: over 90 days overdue by the sixth month on book.

    Per product and FPD status, ``bad_rate`` is the fraction of credits with a bad outcome, and
    ``share_of_bad`` is the group's share of the product's bad credits. Only credits issued at least
    six months before the end of the period are included.
    """
    tables = open_warehouse(spark, source)
    last_issue_day = end_of_month(config.last_day, -OUTCOME_MOB)
    credits = fpd_rows(
        tables,
        config,
        eligible_issued_credits(tables.credits, config).filter(
            col("disb_date") <= last_issue_day
        ),
    )
    is_bad_outcome = (col("mob") <= OUTCOME_MOB) & (col("overdue_days") > DEFAULT_DAYS)
    return (
        with_overdue_months(credits, tables.credit_states, config, beyond=0)
        .groupBy("product_id", "fpd", "credit_hub_id")
        .agg(
            bool_or(is_bad_outcome).alias("bad"),
            F.max(when(col("mob") == OUTCOME_MOB, col("principal_balance"))).alias(
                "overdue_balance"
            ),
        )
        .groupBy("product_id", "fpd")
        .agg(
            count("*").alias("credit_count"),
            count_if("bad").alias("bad_count"),
            total("overdue_balance").alias("overdue_balance_mob6"),
        )
        .select(
            "product_id",
            "fpd",
            "credit_count",
            "bad_count",
            ratio("bad_count", "credit_count").alias("bad_rate"),
            share_of_group("bad_count", "product_id").alias("share_of_bad"),
            "overdue_balance_mob6",
        )
    )


def fpd_weight_of_evidence(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Compute the weight of evidence and information value of origination features as FPD predictors.

    A bin with a positive ``weight_of_evidence`` has below-average risk, and a feature with a higher
    ``information_value`` is a stronger scorecard candidate. Amounts are binned into exact deciles.
    """
    credits = fpd_rows(open_warehouse(spark, source), config)
    observable_credits = credits.filter(
        col("first_pay_date") <= config.last_judged_due_date
    )
    value_counts = (
        feature_bins(observable_credits, ["fpd"], [*ISSUE_FEATURES, "disbursed_amount"])
        .groupBy("feature_name", "bin_value")
        .agg(count("*").alias("credits"), count_if(col("fpd") == "yes").alias("bad"))
    )
    bins = (
        _amounts_as_deciles(value_counts)
        .groupBy("feature_name", "bin_value")
        .agg(
            F.sum(col("credits") - col("bad")).alias("good_count"),
            F.sum("bad").alias("bad_count"),
        )
    )
    return with_divergence(bins, ["feature_name"], "good_count", "bad_count").select(
        *bins.columns,
        col("log_ratio").alias("weight_of_evidence"),
        F.sum("divergence")
        .over(Window.partitionBy("feature_name"))
        .alias("information_value"),
    )


def _amounts_as_deciles(value_counts: DataFrame) -> DataFrame:
    """Replace each ``disbursed_amount`` value with its decile; cardinality can be as high as the credit count."""
    is_amount = col("feature_name") == "disbursed_amount"
    amount = when(is_amount, col("bin_value").try_cast("decimal(18,2)"))
    amount_frequency = when(amount.isNotNull(), col("credits"))
    ranked = with_running_aggregates(
        value_counts,
        ["feature_name"],
        [amount, "bin_value"],
        {"ranked": amount_frequency},
    )
    cumulative_count = col("ranked_before") + amount_frequency
    total_count = col("ranked_total")
    decile = integer_divide(10 * cumulative_count + total_count - 1, total_count)
    return ranked.withColumns(
        {
            "feature_name": when(is_amount, "amount_decile").otherwise(
                col("feature_name")
            ),
            "bin_value": when(is_amount, decile.cast("string")).otherwise(
                col("bin_value")
            ),
        }
    )
