"""Sums and ratios shared by all reports. Monetary totals are exact decimals and ratios are not rounded."""

from datetime import date

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

MONEY_TOTAL = DecimalType(38, 2)

# A balance is at risk when its credit is overdue by more than this many days.
PAR_DAYS = {"par1": 0, "par30": 30, "par90": 90}
SERIOUS_ARREARS_DAYS = PAR_DAYS["par30"]
DEFAULT_DAYS = PAR_DAYS["par90"]


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def positive_part(value: Column) -> Column:
    """Replace negative values and null with 0."""
    return greatest(value, lit(0))


def clamp(
    value: Column, lower_bound: Column | int | date, upper_bound: Column | int | date
) -> Column:
    """Clamp the value to the given bounds; null maps to the lower bound."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def integer_divide(value: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, avoiding the rounding of decimal and floating-point division."""
    return call_function("div", value, divisor)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum an amount over the rows matching ``where``, returning 0 if no rows match."""
    filtered_amount = (
        _to_column(amount) if where is None else when(where, _to_column(amount))
    )
    return coalesce_zero(F.sum(filtered_amount)).cast(MONEY_TOTAL)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def share_of_group(measure: str, *partition_cols: str) -> Column:
    """Return the row's share of its group's total. Intended for small window partitions of report rows."""
    return ratio(measure, F.sum(measure).over(Window.partitionBy(*partition_cols)))


def running_total(
    measure: Column | str, order_col: str, *partition_cols: Column | str
) -> Column:
    """Return the cumulative sum through the current row. Intended for small window partitions of report rows."""
    return F.sum(measure).over(Window.partitionBy(*partition_cols).orderBy(order_col))


def is_active() -> Column:
    """Return whether the credit has outstanding principal. Only active credits count towards the portfolio."""
    return col("principal_balance") > 0


def is_overdue_beyond(days: int) -> Column:
    """Return whether the credit is more than ``days`` days overdue; null if ``overdue_days`` is null."""
    return col("overdue_days") > days


def balance_at_risk(level: str) -> Column:
    """Sum the principal of the credits at risk at the given ``PAR_DAYS`` level."""
    return total("principal_balance", where=is_overdue_beyond(PAR_DAYS[level]))


def portfolio_totals() -> list[Column]:
    """Return the ``credit_count`` and ``principal_balance`` aggregates. Assumes one row per credit."""
    return [
        count("*").alias("credit_count"),
        total("principal_balance").alias("principal_balance"),
    ]


def par_balances() -> list[Column]:
    """Return the ``par1_balance``, ``par30_balance`` and ``par90_balance`` aggregates."""
    return [balance_at_risk(level).alias(f"{level}_balance") for level in PAR_DAYS]


def par_shares() -> list[Column]:
    """Return ``par1``, ``par30`` and ``par90``: a report row's ``par_balances`` divided by its principal."""
    return [
        ratio(f"{level}_balance", "principal_balance").alias(level)
        for level in PAR_DAYS
    ]
