"""Portfolio metrics for every combination of dashboard filters."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count,
    explode,
    expr,
    grouping_id,
    last_day,
    lit,
    make_date,
    sequence,
    year,
)

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.measures import portfolio_totals, par_balances, par_shares
from loanloom.operators.grids import union_and_sum
from loanloom.plans.book.month_ends import active_book
from loanloom.sources.warehouse import Source, open_warehouse

FILTER_DIMENSIONS = ("branch_id", "product_id", "client_status")
_CELL_KEY = ("month_end", "grouping_mask", *FILTER_DIMENSIONS)


def dashboard_kpi_cube(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Aggregate credits, borrowers, principal and PAR per month end for every combination of the three filters.

    A rolled-up dimension is null and adds 4 (branch), 2 (product) or 1 (client status) to
    ``grouping_mask``, which distinguishes a subtotal from an unknown branch. Every cell has an exact
    distinct borrower count because, unlike the other metrics, it is not additive.
    """
    book = active_book(open_warehouse(spark, source), config, "client_status")
    base_totals = book.groupBy("month_end", *FILTER_DIMENSIONS).agg(
        *portfolio_totals(), *par_balances()
    )
    sums = [
        F.sum(name).alias(name) for name in base_totals.columns if name not in _CELL_KEY
    ]
    return union_and_sum(
        _CELL_KEY, _cube(base_totals, ["month_end"], *sums), _borrower_counts(book)
    ).select(
        *_CELL_KEY, "credit_count", "borrower_count", "principal_balance", *par_shares()
    )


def _cube(df: DataFrame, fixed_cols: Sequence[str], *aggregates: Column) -> DataFrame:
    grouping_sets = [
        [*fixed_cols, *dims]
        for size in range(len(FILTER_DIMENSIONS) + 1)
        for dims in combinations(FILTER_DIMENSIONS, size)
    ]
    mask = grouping_id().cast("int").alias("grouping_mask")
    return df.groupingSets(grouping_sets, *fixed_cols, *FILTER_DIMENSIONS).agg(
        mask, *aggregates
    )


def _borrower_counts(book: DataFrame) -> DataFrame:
    """Count distinct borrowers per cell, using a month bitmask so the cube expands yearly rather than monthly rows."""
    active_months = (
        book.filter(col("customer_hub_id").isNotNull())
        .groupBy("customer_hub_id", year("month_end").alias("year"), *FILTER_DIMENSIONS)
        .agg(expr("bit_or(shiftleft(1, month(month_end)))").alias("months"))
    )
    return (
        _cube(
            active_months, ["customer_hub_id", "year"], bit_or("months").alias("months")
        )
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .filter(bit_get("months", "month") == 1)
        .withColumn("month_end", last_day(make_date("year", "month", lit(1))))
        .groupBy(*_CELL_KEY)
        .agg(count("*").alias("borrower_count"))
    )
