"""KPI reports at the grain shown on the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.measures import coalesce_zero
from loanloom.operators.joins import lookup
from loanloom.operators.transitions import with_previous_month
from loanloom.plans.book.credits import eligible_credits, eligible_issued_credits
from loanloom.plans.book.month_ends import month_end_book
from loanloom.plans.kpis import measures
from loanloom.plans.marts.first_payment_default import fpd_rows
from loanloom.plans.marts.issued_credits import issued_rows
from loanloom.plans.marts.loan_loss_reserves import reported_reserves
from loanloom.plans.marts.roll_rate import roll_rate_rows
from loanloom.plans.marts.vintage import vintage_rows
from loanloom.sources.warehouse import Source, open_warehouse


def portfolio_volume(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Report portfolio size, share and month-over-month change per month end and product.

    The opening month end has no prior month to compare with, so its ``principal_change`` is null.
    """
    book = month_end_book(open_warehouse(spark, source), config, "interest_balance")
    product_volume = measures.volume(book, by=["product_id"])
    change = col("principal_balance") - coalesce_zero("previous_principal_balance")
    return with_previous_month(
        product_volume, "product_id", ["principal_balance"]
    ).select(
        *product_volume.columns,
        when(col("month_end") > config.opening_month_end, change).alias(
            "principal_change"
        )
    )


def portfolio_at_risk(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Report PAR 1, PAR 30 and PAR 90 per month end, branch and office.

    A credit's whole principal is at risk once any payment is overdue by more than 0, 30 or 90 days.
    """
    return measures.portfolio_at_risk_metrics(
        month_end_book(open_warehouse(spark, source), config),
        by=["branch_id", "office_id"],
    )


def fpd_rate(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Report first payment default rates by count and amount, per issue month, branch and client status.

    Unseasoned credits count as paid, so rates for the most recent months are understated;
    ``early_payment_default`` excludes those credits.
    """
    credits = fpd_rows(open_warehouse(spark, source), config)
    return measures.fpd_rates(
        credits, by=["branch_id", "client_status"], amount="disbursed_amount"
    )


def reserve_totals(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Report loan-loss reserves per month, branch and category. Source rows are not deduplicated."""
    tables = open_warehouse(spark, source)
    branches = eligible_credits(tables.credits, config).select(
        "credit_hub_id", "branch_id"
    )
    reserves = reported_reserves(tables.reserves, config).drop(
        "reserve_type_name", "reserve_reason"
    )
    return measures.reserve_sums(
        lookup(reserves, branches, ["credit_hub_id"], "inner"), by=["branch_id"]
    )


def roll_rate_matrix(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Report the monthly delinquency transition matrix, by credit count and current balance.

    Shows how much of each bucket cures, stays or worsens. Credits that left the portfolio are excluded.
    """
    tables = open_warehouse(spark, source)
    return measures.roll_matrix(roll_rate_rows(tables, config, described_by=()))


def vintage_curve(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Report overdue principal as a share of the disbursed amount, per issue cohort and month on book.

    The denominator stays fixed as a cohort ages, so repayments on performing credits do not inflate the rate.
    """
    tables = open_warehouse(spark, source)
    return measures.vintage_rates(
        vintage_rows(tables, config, eligible_issued_credits(tables.credits, config))
    )


def issuance_summary(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Report issued credit count, amount and term per month, branch and client status, with a running total."""
    return measures.issuance(
        issued_rows(open_warehouse(spark, source), config),
        by=["branch_id", "client_status"],
    )
