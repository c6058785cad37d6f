"""Portfolio at risk (PAR) trends that separate credit quality from growth and product mix."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import month_index
from loanloom.functions.measures import coalesce_zero, ratio, share_of_group
from loanloom.operators.transitions import pair_consecutive_months
from loanloom.plans.book.month_ends import month_end_book
from loanloom.plans.kpis.measures import portfolio_at_risk_metrics
from loanloom.sources.warehouse import Source, open_warehouse

# Minimum months after issue for a credit with monthly payments to reach each PAR level.
LAG_MONTHS = {"par30": 2, "par90": 4}


def lagged_portfolio_at_risk(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Report PAR 30 and PAR 90 per branch, plus rates with the denominator lagged by two and four months.

    New credits cannot be far overdue yet, so rapid growth lowers standard PAR even as quality falls.
    Lagged rates divide by the earlier portfolio that produced the arrears, and are null if there was none.
    """
    book = month_end_book(
        open_warehouse(spark, source), config.with_lead_in(max(LAG_MONTHS.values()))
    )
    branch_par = portfolio_at_risk_metrics(book, by=["branch_id"])
    window = Window.partitionBy("branch_id").orderBy(month_index("month_end"))

    def lagged_par(level: str) -> Column:
        lagged_balance = F.sum("principal_balance").over(
            window.rangeBetween(-LAG_MONTHS[level], -LAG_MONTHS[level])
        )
        return ratio(f"{level}_balance", lagged_balance).alias(f"lagged_{level}")

    rates = branch_par.select(
        "month_end",
        "branch_id",
        "principal_balance",
        *LAG_MONTHS,
        *map(lagged_par, LAG_MONTHS),
    )
    return rates.filter(col("month_end") >= config.opening_month_end)


def par_change_attribution(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Decompose the monthly change in bank-wide PAR 30 into mix and quality effects per product.

    ``mix_effect`` reflects the change in the product's portfolio share and ``quality_effect`` the change
    in its own PAR; each is weighted by the other factor's two-month mean. Across all products they sum
    exactly to the total change. A product that enters or leaves the portfolio has only a mix effect.
    """
    product_par = portfolio_at_risk_metrics(
        month_end_book(open_warehouse(spark, source), config), by=["product_id"]
    ).withColumn("share", share_of_group("principal_balance", "month_end"))
    prev_share = coalesce_zero("before.share")
    curr_share = coalesce_zero("now.share")
    prev_par = coalesce("before.par30", "now.par30")
    curr_par = coalesce("now.par30", "before.par30")
    return pair_consecutive_months(
        product_par, "product_id", ["share", "par30"], config.month_ends
    ).select(
        "month_end",
        "product_id",
        curr_share.alias("portfolio_share"),
        "now.par30",
        ((curr_share - prev_share) * (curr_par + prev_par) / 2).alias("mix_effect"),
        ((curr_par - prev_par) * (curr_share + prev_share) / 2).alias("quality_effect"),
    )
