"""The loan book as date intervals, used to compute daily metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loanloom.config import ReportConfig
from loanloom.functions.measures import is_active
from loanloom.functions.ranges import overlaps
from loanloom.operators.intervals import clip_ranges
from loanloom.plans.book.credits import eligible_credits
from loanloom.plans.book.states import effective_state_intervals, rename_balance_columns


def get_active_intervals(
    states: DataFrame,
    credits: DataFrame,
    config: ReportConfig,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the intervals in the period when an eligible credit has outstanding principal, with the credit's columns.

    ``value_cols`` lists the state columns to keep and must include ``principal_balance``.
    """
    period_states = states.filter(overlaps(lit(config.first_day), lit(config.last_day)))
    active_intervals = effective_state_intervals(
        rename_balance_columns(period_states), value_cols
    ).filter(is_active())
    return clip_ranges(active_intervals, config.first_day, config.last_day).join(
        eligible_credits(credits, config), "credit_hub_id"
    )
