"""Month-end snapshots of the loan book, used to compute portfolio metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanloom.config import ReportConfig
from loanloom.functions.labels import delinquency_bucket
from loanloom.functions.measures import is_active
from loanloom.plans.book.credits import eligible_credits, with_client_status
from loanloom.plans.book.states import month_end_states
from loanloom.sources.warehouse import Warehouse

# Optional columns that add compute cost, mapped to the state columns they require.
_EXTRA_SOURCE_COLUMNS = {
    "interest_balance": ["interest_balance"],
    "bucket": ["overdue_mainsumm_days"],
    "client_status": [],
}


def month_end_book(
    tables: Warehouse,
    config: ReportConfig,
    *extra_cols: str,
    month_ends: Sequence[date] | None = None
) -> DataFrame:
    """Return one row per eligible credit and month end on which it has an effective state.

    Rows contain the credit's columns, ``principal_balance`` and ``overdue_days``. ``extra_cols`` may
    include ``interest_balance``, ``bucket`` or ``client_status``; the first two widen the largest
    shuffle and the last adds a shuffle. ``month_ends`` defaults to ``config.book_month_ends``.
    """
    value_cols = [
        "principal_balance",
        "overdue_days",
        *[
            source_col
            for extra_col in extra_cols
            for source_col in _EXTRA_SOURCE_COLUMNS[extra_col]
        ],
    ]
    states = month_end_states(
        tables.credit_states, month_ends or config.book_month_ends, value_cols
    )
    if "bucket" in extra_cols:
        states = states.withColumn(
            "bucket", delinquency_bucket(col("overdue_mainsumm_days"), config)
        )
    book = states.join(eligible_credits(tables.credits, config), "credit_hub_id")
    return (
        with_client_status(book, tables.credits, config)
        if "client_status" in extra_cols
        else book
    )


def active_book(
    tables: Warehouse,
    config: ReportConfig,
    *extra_cols: str,
    month_ends: Sequence[date] | None = None
) -> DataFrame:
    """Return the rows of ``month_end_book`` with outstanding principal."""
    return month_end_book(tables, config, *extra_cols, month_ends=month_ends).filter(
        is_active()
    )


def current_book(
    tables: Warehouse, config: ReportConfig, *extra_cols: str
) -> DataFrame:
    """Return the active book as of the period's last month end, with one row per credit."""
    return active_book(
        tables, config, *extra_cols, month_ends=[config.closing_month_end]
    )
