"""Resolve which officer is assigned to a credit on a given date.

When assignments overlap, the one with the latest start date takes precedence. Ties are broken by
the lowest user ID, then the lowest type code, with nulls last.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, broadcast, col, date_add, lit

from loanloom.config import ReportConfig
from loanloom.functions.labels import officer_type
from loanloom.functions.ranges import overlaps
from loanloom.operators.intervals import explode_month_ends
from loanloom.operators.joins import fits_broadcast, lookup
from loanloom.operators.picks import pick_last_per_key
from loanloom.operators.timelines import merge_adjacent_intervals, resolve_overlaps

# The staff table does not grow with the book, so broadcast it up to this size regardless of session settings.
STAFF_BROADCAST_MAX_BYTES = 8 * 2**20

_OFFICER_COLUMNS = ["user_hub_id", "officer_type_id"]
_TIE_BREAK = ["user_precedence", "type_precedence"]


def get_officer_intervals(
    officer_history: DataFrame,
    config: ReportConfig,
    needed: tuple[date, date] | None = None,
) -> DataFrame:
    """Return ``user_hub_id`` and ``officer_type`` for each interval in which an assignment is effective.

    A credit's intervals never overlap, and ``valid_to`` is exclusive. If ``needed`` is given, only
    assignments overlapping that date range are read, and the result is only valid within it.
    """
    assignments = _assignment_intervals(officer_history)
    if needed:
        assignments = assignments.filter(overlaps(lit(needed[0]), lit(needed[1])))
    return _with_officer_type(
        resolve_overlaps(assignments, "credit_hub_id", _TIE_BREAK, _OFFICER_COLUMNS),
        config,
    )


def officer_tenures(officer_history: DataFrame, config: ReportConfig) -> DataFrame:
    """Merge adjacent intervals from ``get_officer_intervals`` that have the same user and officer type."""
    intervals = get_officer_intervals(officer_history, config)
    return merge_adjacent_intervals(
        intervals, "credit_hub_id", ["user_hub_id", "officer_type"]
    )


def month_end_officers(
    officer_history: DataFrame, config: ReportConfig, month_ends: Sequence[date]
) -> DataFrame:
    """Return ``user_hub_id`` and ``officer_type`` for each credit and month end with an effective assignment."""
    candidates = explode_month_ends(_assignment_intervals(officer_history), month_ends)
    effective_assignments = pick_last_per_key(
        candidates,
        ["credit_hub_id", "month_end"],
        ["valid_from", *_TIE_BREAK],
        _OFFICER_COLUMNS,
    )
    return _with_officer_type(effective_assignments, config)


def in_collection() -> Column:
    """Return whether the officer is a collector or a lawyer."""
    return col("officer_type").isin("collector", "lawyer")


def with_officer_name(df: DataFrame, bank_users: DataFrame) -> DataFrame:
    """Add ``officer_name`` by looking up ``user_hub_id``; null if the user is unknown."""
    officer_names = bank_users.select(
        col("hub_id").alias("user_hub_id"), col("fullname").alias("officer_name")
    )
    if fits_broadcast(officer_names, STAFF_BROADCAST_MAX_BYTES):
        return df.join(broadcast(officer_names), "user_hub_id", "left")
    return lookup(df, officer_names, ["user_hub_id"])


def _assignment_intervals(officer_history: DataFrame) -> DataFrame:
    # Bitwise NOT reverses integer sort order without overflow, and nulls still rank lowest.
    return officer_history.filter(col("start_date").isNotNull()).select(
        col("hub_id").alias("credit_hub_id"),
        col("start_date").alias("valid_from"),
        date_add("end_date", 1).alias("valid_to"),
        *_OFFICER_COLUMNS,
        *[
            bitwise_not(id_col).alias(precedence_col)
            for id_col, precedence_col in zip(_OFFICER_COLUMNS, _TIE_BREAK)
        ],
    )


def _with_officer_type(officers: DataFrame, config: ReportConfig) -> DataFrame:
    return officers.withColumn(
        "officer_type", officer_type(col("officer_type_id"), config)
    ).drop("officer_type_id")
