"""Resolution of overlapping, corrected and duplicate credit states.

The same precedence applies throughout: latest ``valid_from``, then latest ``loaded_at``, then highest
``state_id``. Each function reduces the states before any join, so even a credit with millions of
state records produces at most one row per day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanloom.functions.measures import is_overdue_beyond
from loanloom.functions.ranges import is_non_empty_range
from loanloom.operators.intervals import explode_month_ends
from loanloom.operators.joins import bloom_filter_by_keys
from loanloom.operators.picks import pick_last_per_key
from loanloom.operators.timelines import resolve_overlaps

CORRECTION_ORDER = ("loaded_at", "state_id")
STATE_ORDER = ("valid_from", *CORRECTION_ORDER)

# Maps the warehouse's balance columns to the names used in reports.
BALANCE_RENAMES = {
    "som_balance": "principal_balance",
    "percents_som": "interest_balance",
}


def rename_balance_columns(states: DataFrame) -> DataFrame:
    """Rename the balance columns to ``principal_balance`` and ``interest_balance``."""
    return states.withColumnsRenamed(BALANCE_RENAMES)


def filter_dated_states(states: DataFrame) -> DataFrame:
    """Keep states that have a non-null ``valid_from`` and are valid for at least one day."""
    return states.filter(col("valid_from").isNotNull() & is_non_empty_range())


def filter_arrears_states(states: DataFrame) -> DataFrame:
    """Keep dated states in arrears, including those superseded by a later correction."""
    return filter_dated_states(states).filter(is_overdue_beyond(0))


def prefilter_delinquent_states(
    states: DataFrame, threshold_days: int = 0
) -> DataFrame:
    """Keep all states of credits that were ever more than ``threshold_days`` days overdue.

    The Bloom filter can let a few other credits through as false positives. Most credits never exceed
    the threshold, so applying this first saves an arrears report most of its sorting and shuffling.
    """
    return bloom_filter_by_keys(
        states, states.filter(is_overdue_beyond(threshold_days)), "credit_hub_id"
    )


def deduplicate_state_starts(states: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return ``value_cols`` from the latest state version for each credit and ``valid_from``."""
    dated_states = rename_balance_columns(filter_dated_states(states))
    return pick_last_per_key(
        dated_states, ["credit_hub_id", "valid_from"], CORRECTION_ORDER, value_cols
    )


def get_observations(states: DataFrame, *extra_cols: str) -> DataFrame:
    """Return principal, overdue days and ``extra_cols`` for each state start with non-null ``overdue_days``."""
    state_starts = deduplicate_state_starts(
        states, ["principal_balance", "overdue_days", *extra_cols]
    )
    return state_starts.filter(col("overdue_days").isNotNull())


def get_balance_observations(states: DataFrame, last_day: date) -> DataFrame:
    """Return observations on or before ``last_day`` with a non-null ``principal_balance``."""
    return get_observations(states).filter(
        col("principal_balance").isNotNull() & (col("valid_from") <= last_day)
    )


def month_end_states(
    states: DataFrame, month_ends: Sequence[date], value_cols: Sequence[str]
) -> DataFrame:
    """Return ``value_cols`` from the effective state for each credit and month end that has one."""
    candidates = explode_month_ends(rename_balance_columns(states), month_ends)
    return pick_last_per_key(
        candidates, ["credit_hub_id", "month_end"], STATE_ORDER, value_cols
    )


def effective_state_intervals(
    states: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return non-overlapping date intervals per credit, with ``value_cols`` from the state effective in each."""
    return resolve_overlaps(states, "credit_hub_id", CORRECTION_ORDER, value_cols)
