"""Month-over-month comparisons per key.

The input has one row per key and ``month_end``, so a window partition holds at most one row per month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, inline, lead, lit, struct, when

from loanloom.functions.dates import month_end_after, months_since


def _adjacent_month_value(key: str, value: Column, offset: int) -> Column:
    """Return the value for the next (1) or previous (-1) month, or null if that month is missing."""
    key_window = Window.partitionBy(key).orderBy("month_end")
    is_adjacent = (
        months_since(lead("month_end", offset).over(key_window), "month_end") == offset
    )
    return when(is_adjacent, lead(value, offset).over(key_window))


def with_previous_month(
    df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous_<name>`` for each value column; null if the key has no row in the previous month."""
    return df.withColumns(
        {
            f"previous_{name}": _adjacent_month_value(key, col(name), -1)
            for name in value_cols
        }
    )


def pair_consecutive_months(
    df: DataFrame, key: str, value_cols: Sequence[str], month_ends: Sequence[date]
) -> DataFrame:
    """Pair each month's ``value_cols`` with the previous month's, including entries and exits.

    The values are returned as ``before`` and ``now`` structs. ``before`` is null in the month a key
    appears, and an extra row with a null ``now`` marks the first month it is absent. Other columns
    pass through. Only pairs that end on one of the consecutive ``month_ends`` are returned.
    """
    current_values = struct(*value_cols)
    with_adjacent = df.withColumns(
        {
            "_before": _adjacent_month_value(key, current_values, -1),
            "_leaves": _adjacent_month_value(key, col("month_end"), 1).isNull(),
        }
    )
    current_pair = struct(
        "month_end", col("_before").alias("before"), current_values.alias("now")
    )
    exit_pair = struct(
        month_end_after("month_end", 1).alias("month_end"),
        current_values.alias("before"),
        lit(None).alias("now"),
    )
    pairs = when(col("_leaves"), array(current_pair, exit_pair)).otherwise(
        array(current_pair)
    )
    passthrough_cols = [
        name for name in df.columns if name not in ("month_end", *value_cols)
    ]
    return with_adjacent.select(*passthrough_cols, inline(pairs)).filter(
        col("month_end").between(month_ends[0], month_ends[-1])
    )
