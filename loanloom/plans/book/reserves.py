"""Aggregations over the reserve report, which can have any number of rows per credit and month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, last_day

from loanloom.config import ReportConfig
from loanloom.functions.measures import coalesce_zero
from loanloom.plans.book.credits import eligible_credits
from loanloom.sources.warehouse import Warehouse


def total_reserve_amount() -> Column:
    """Return the sum of a row's principal and interest reserves, treating nulls as zero."""
    return coalesce_zero("reserve_summ_n") + coalesce_zero("percents_reserve_summn")


def monthly_reserves(
    reserves: DataFrame,
    days: tuple[date, date],
    *measures: Column,
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Aggregate ``measures`` per credit, ``month_end`` and ``by`` over the inclusive date range ``days``.

    Rows dated mid-month are assigned to the end of that month.
    """
    period_reserves = reserves.filter(col("end_month").between(*days))
    return period_reserves.groupBy(
        "credit_hub_id", last_day("end_month").alias("month_end"), *by
    ).agg(*measures)


def credit_month_reserves(
    tables: Warehouse,
    config: ReportConfig,
    *measures: Column,
    by: Sequence[Column | str] = (),
    days: tuple[date, date] | None = None,
) -> DataFrame:
    """Join ``monthly_reserves`` to the eligible credits. ``days`` defaults to the reporting period.

    Aggregating before the join avoids skew from credits with very many rows.
    """
    aggregated = monthly_reserves(
        tables.reserves, days or (config.first_day, config.last_day), *measures, by=by
    )
    return aggregated.join(eligible_credits(tables.credits, config), "credit_hub_id")
