"""KPI aggregations. Each takes a mart DataFrame, computed or stored, and columns to group ``by``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, last_day

from loanloom.functions.dates import month_start
from loanloom.functions.measures import (
    DEFAULT_DAYS,
    SERIOUS_ARREARS_DAYS,
    portfolio_totals,
    is_active,
    par_balances,
    par_shares,
    ratio,
    running_total,
    share_of_group,
    total,
)


def volume(month_end_portfolio: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute active credit counts, balances and portfolio share per month end."""
    return (
        month_end_portfolio.filter(is_active())
        .groupBy("month_end", *by)
        .agg(*portfolio_totals(), total("interest_balance").alias("interest_balance"))
        .withColumn("portfolio_share", share_of_group("principal_balance", "month_end"))
    )


def portfolio_at_risk_metrics(
    month_end_portfolio: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the principal of credits over 0, 30 and 90 days overdue, as amounts and shares, per month end."""
    balances = (
        month_end_portfolio.filter(is_active())
        .groupBy("month_end", *by)
        .agg(*portfolio_totals(), *par_balances())
    )
    return balances.select("*", *par_shares())


def fpd_rates(
    first_payment_default: DataFrame, by: Sequence[str] = (), amount: str | None = None
) -> DataFrame:
    """Compute the first payment default rate per issue month, by count and optionally by ``amount``."""
    defaulted = col("fpd") == "yes"
    aggregates = [
        count("*").alias("credit_count"),
        count_if(defaulted).alias("fpd_count"),
    ]
    rates = {"fpd_rate": ratio("fpd_count", "credit_count")}
    if amount:
        aggregates += [
            total(amount).alias(amount),
            total(amount, where=defaulted).alias("fpd_amount"),
        ]
        rates["fpd_amount_rate"] = ratio("fpd_amount", amount)
    return (
        first_payment_default.groupBy(_issue_month(), *by)
        .agg(*aggregates)
        .withColumns(rates)
    )


def reserve_sums(loan_loss_reserves: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum principal and interest reserves per month and category, and add each category's share."""
    return (
        loan_loss_reserves.groupBy(
            last_day("end_month").alias("month_end"), *by, "reserve_category"
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("credit_id").alias("credit_count"),
            total("reserve_principal").alias("reserve_principal"),
            total("reserve_interest").alias("reserve_interest"),
        )
        .withColumn("reserve_total", col("reserve_principal") + col("reserve_interest"))
        .withColumn("category_share", share_of_group("reserve_total", "month_end", *by))
    )


def roll_counts(roll_rate: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate credit counts and principal per month end and bucket transition."""
    return roll_rate.groupBy("month_end", *by, "previous_bucket", "current_bucket").agg(
        *portfolio_totals()
    )


def roll_matrix(roll_rate: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``roll_counts`` with each transition's share of its starting bucket."""
    partition_cols = ["month_end", *by, "previous_bucket"]
    return roll_counts(roll_rate, by).withColumns(
        {
            "credit_share": share_of_group("credit_count", *partition_cols),
            "balance_share": share_of_group("principal_balance", *partition_cols),
        }
    )


def vintage_rates(vintage: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute overdue principal as a share of the disbursed amount, per issue month and month on book."""

    def overdue_rate(days: int) -> Column:
        return ratio(
            total("overdue_balance_eom", where=col("overdue_days_eom") > days),
            total("disbursed_amount"),
        )

    return vintage.groupBy("disb_month", *by, "mob").agg(
        count("*").alias("credit_count"),
        total("disbursed_amount").alias("disbursed_amount"),
        total("principal_balance_eom").alias("principal_balance"),
        total("overdue_balance_eom").alias("overdue_balance"),
        overdue_rate(0).alias("overdue_rate"),
        overdue_rate(SERIOUS_ARREARS_DAYS).alias("overdue30_rate"),
        overdue_rate(DEFAULT_DAYS).alias("overdue90_rate"),
    )


def issuance(issued_credits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate credits, customers and amounts per issue month, with a running total and amount-weighted term."""
    amount = col("disbursed_amount")
    term = col("approved_period")
    is_valid = (amount > 0) & (term > 0)
    monthly_totals = issued_credits.groupBy(_issue_month(), *by).agg(
        count("*").alias("credit_count"),
        count_distinct("customer_id").alias("customer_count"),
        count_if(col("closed_same_day") == "yes").alias("same_day_count"),
        total(amount).alias("disbursed_amount"),
        ratio(
            total(amount * term, where=is_valid), total(amount, where=is_valid)
        ).alias("weighted_term"),
    )
    ytd_amount = running_total("disbursed_amount", "disb_month", *by).alias(
        "year_to_date_amount"
    )
    return monthly_totals.select(
        *monthly_totals.drop("weighted_term").columns, ytd_amount, "weighted_term"
    )


def _issue_month() -> Column:
    return month_start("disb_date").alias("disb_month")
