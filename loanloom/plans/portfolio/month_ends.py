"""Month-end loan book snapshots, ageing and month-over-month balance movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, last_day, lit

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import date_array
from loanloom.functions.labels import is_overdue_days_unknown, is_true
from loanloom.functions.measures import (
    portfolio_totals,
    is_active,
    share_of_group,
    total,
)
from loanloom.operators.grids import union_and_sum
from loanloom.operators.transitions import pair_consecutive_months
from loanloom.plans.book.month_ends import active_book, month_end_book
from loanloom.sources.warehouse import Source, open_warehouse


def month_end_portfolio(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Return the loan book with exactly one state per credit and month end, the basis for portfolio measures.

    Snapshots start at the month end before the period. Repaid credits whose last state is open-ended
    are retained, with ``active`` set to false.
    """
    book = month_end_book(
        open_warehouse(spark, source),
        config,
        "client_status",
        "interest_balance",
        "bucket",
    )
    return book.select(
        "credit_hub_id",
        "month_end",
        "customer_hub_id",
        "product_id",
        "branch_id",
        "office_id",
        "client_status",
        "principal_balance",
        "interest_balance",
        "overdue_days",
        "bucket",
        is_true(is_active()).alias("active"),
    )


def bucket_distribution(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Build the ageing report: credit count and principal for every delinquency bucket and month end.

    Credits with missing or negative overdue days fall in the worst bucket; ``unknown_days_count``
    shows how many credits are there because of data quality issues rather than known delinquency.
    """
    group_cols = ["month_end", "bucket"]
    bucket_totals = (
        active_book(open_warehouse(spark, source), config, "bucket")
        .groupBy(*group_cols)
        .agg(
            *portfolio_totals(),
            count_if(is_overdue_days_unknown(col("overdue_mainsumm_days"))).alias(
                "unknown_days_count"
            ),
        )
    )
    month_ends = spark.tvf.explode(date_array(config.book_month_ends)).toDF("month_end")
    month_bucket_grid = month_ends.withColumn("bucket", explode(lit(config.buckets)))
    return union_and_sum(group_cols, month_bucket_grid, bucket_totals).select(
        *group_cols,
        "credit_count",
        "principal_balance",
        share_of_group("principal_balance", "month_end").alias("balance_share"),
        "unknown_days_count",
    )


def portfolio_movement(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Compute the monthly roll-forward from opening to closing principal per branch.

    Closing is opening plus ``new_lending``, ``other_entries`` (older credits that appear or return)
    and ``increases``, less ``repayments`` and ``exits`` (credits with no remaining balance or no state).
    """
    book = active_book(open_warehouse(spark, source), config)
    opening = col("before.principal_balance")
    closing = col("now.principal_balance")
    is_newly_issued = last_day("disb_date").eqNullSafe(col("month_end"))
    return (
        pair_consecutive_months(
            book, "credit_hub_id", ["principal_balance"], config.month_ends
        )
        .groupBy("month_end", "branch_id")
        .agg(
            total(opening).alias("opening_balance"),
            total(closing, where=opening.isNull() & is_newly_issued).alias(
                "new_lending"
            ),
            total(closing, where=opening.isNull() & ~is_newly_issued).alias(
                "other_entries"
            ),
            total(closing - opening, where=closing > opening).alias("increases"),
            total(opening - closing, where=closing < opening).alias("repayments"),
            total(opening, where=closing.isNull()).alias("exits"),
            total(closing).alias("closing_balance"),
        )
    )
