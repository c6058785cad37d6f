"""Borrower exposure and concentration risk reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping,
    lit,
    row_number,
    when,
)

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.labels import is_true
from loanloom.functions.measures import (
    SERIOUS_ARREARS_DAYS,
    coalesce_zero,
    is_overdue_beyond,
    ratio,
    total,
)
from loanloom.operators.running import with_running_aggregates
from loanloom.plans.book.month_ends import active_book
from loanloom.sources.warehouse import Source, open_warehouse

_BORROWER_KEY = ("month_end", "customer_hub_id")


def largest_exposures(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS, top: int = 20
) -> DataFrame:
    """Return each month end's top borrowers by principal plus interest, with portfolio share and max overdue days."""
    exposures = (
        active_book(open_warehouse(spark, source), config, "interest_balance")
        .groupingSets([_BORROWER_KEY, ["month_end"]], *_BORROWER_KEY)
        .agg(
            (grouping("customer_hub_id") == 1).alias("is_whole_book"),
            count("*").alias("credit_count"),
            total(col("principal_balance") + coalesce_zero("interest_balance")).alias(
                "exposure"
            ),
            F.max("overdue_days").alias("worst_overdue_days"),
        )
        .filter(col("is_whole_book") | col("customer_hub_id").isNotNull())
    )
    # Rank the monthly total first so it passes the top-N filter. Spark applies a row number limit in
    # each task before the shuffle, so only each task's top rows are shuffled.
    month_window = Window.partitionBy("month_end")
    rank = row_number().over(
        month_window.orderBy(desc("is_whole_book"), desc("exposure"), "customer_hub_id")
    )
    return (
        exposures.withColumn("place", rank)
        .filter(col("place") <= top + 1)
        .withColumn(
            "whole_book",
            F.max(when(col("is_whole_book"), col("exposure"))).over(month_window),
        )
        .filter(~col("is_whole_book"))
        .select(
            "month_end",
            (col("place") - 1).alias("exposure_rank"),
            "customer_hub_id",
            "credit_count",
            "exposure",
            "worst_overdue_days",
            ratio("exposure", "whole_book").alias("portfolio_share"),
        )
    )


def borrower_concentration(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Measure the concentration of principal across known borrowers at each month end.

    Returns the Herfindahl-Hirschman index, the Gini coefficient, the share of the top 1% of borrowers
    and the minimum number of borrowers that account for half of the principal. All metrics are exact.
    """
    balances = (
        active_book(open_warehouse(spark, source), config)
        .filter(col("customer_hub_id").isNotNull())
        .groupBy(*_BORROWER_KEY)
        .agg(F.sum("principal_balance").alias("balance"))
    )
    balance = col("balance")
    rank_index = col("borrowers_before")
    num_borrowers = col("borrowers_total")
    ranked = with_running_aggregates(
        balances,
        ["month_end"],
        [desc("balance"), "customer_hub_id"],
        {"borrowers": lit(1), "owed": balance},
    )
    return ranked.groupBy("month_end").agg(
        count("*").alias("borrower_count"),
        total(balance).alias("principal_balance"),
        F.sum(ratio(balance, "owed_total") ** 2).alias("hhi"),
        (
            ratio(total((num_borrowers - 2 * rank_index - 1) * balance), total(balance))
            / count("*")
        ).alias("gini"),
        ratio(
            total(balance, where=100 * rank_index < num_borrowers), total(balance)
        ).alias("top_percent_share"),
        count_if(2 * col("owed_before") < col("owed_total")).alias(
            "borrowers_for_half"
        ),
    )


def cross_default_exposure(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Compute borrower-level PAR 30 per month end and branch.

    A credit that is not itself more than 30 days overdue is *linked* if its borrower has another credit
    that is, in any branch. Linked credits tend to become delinquent too, and standard PAR misses them.
    """
    is_delinquent = col("troubled")
    # Pre-aggregate so each borrower contributes at most two rows per branch to the window.
    borrower_balances = (
        active_book(open_warehouse(spark, source), config)
        .groupBy(
            *_BORROWER_KEY,
            "branch_id",
            is_true(is_overdue_beyond(SERIOUS_ARREARS_DAYS)).alias("troubled")
        )
        .agg(count("*").alias("credits"), F.sum("principal_balance").alias("balance"))
        .withColumn(
            "borrower_troubled",
            F.max(is_delinquent).over(Window.partitionBy(*_BORROWER_KEY)),
        )
    )
    is_linked = (
        col("customer_hub_id").isNotNull() & col("borrower_troubled") & ~is_delinquent
    )
    return (
        borrower_balances.groupBy("month_end", "branch_id")
        .agg(
            total("balance").alias("principal_balance"),
            total("balance", where=is_delinquent).alias("par30_balance"),
            F.sum(when(is_linked, col("credits")).otherwise(0)).alias("linked_count"),
            total("balance", where=is_linked).alias("linked_balance"),
        )
        .withColumn(
            "borrower_par30",
            ratio(col("par30_balance") + col("linked_balance"), "principal_balance"),
        )
    )
