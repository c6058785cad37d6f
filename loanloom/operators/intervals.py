"""Date range operators and temporal joins, implemented with equi-joins only.

A range is two DATE columns: ``valid_from`` (inclusive) and ``valid_to`` (exclusive). Null means unbounded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    greatest,
    isnull,
    last,
    least,
    lit,
    raise_error,
    sequence,
    struct,
    unix_date,
    when,
)

from loanloom.functions.dates import date_array, month_start, months_since
from loanloom.functions.ranges import contains, overlaps, parse_range


def normalize_ranges(df: DataFrame, range_col: str) -> DataFrame:
    """Replace a column of date range strings with ``valid_from`` and ``valid_to``.

    Rows with a null or empty range cover no dates and are dropped. A malformed range fails
    the job; use ``parse_range`` to quarantine such rows instead.
    """
    text = col(range_col).cast("string")
    parsed = coalesce(
        parse_range(text), raise_error(concat(lit("not a date range: "), text))
    )
    return (
        df.withColumn("_range", when(text.isNotNull(), parsed))
        .filter(~col("_range.empty"))
        .withColumns(
            {"valid_from": col("_range.valid_from"), "valid_to": col("_range.valid_to")}
        )
        .drop("_range", range_col)
    )


def explode_month_ends(intervals: DataFrame, month_ends: Sequence[date]) -> DataFrame:
    """Explode each range into one row per month end it contains. ``month_ends`` must be consecutive.

    The months are computed from the bounds, which avoids a calendar join: a range contains the month
    ends from the month of ``valid_from`` (inclusive) to the month of ``valid_to`` (exclusive).
    """
    earliest = lit(month_ends[0])
    latest = lit(month_ends[-1])
    start_index = greatest(months_since("valid_from", earliest), lit(0))
    end_index = least(months_since("valid_to", earliest), lit(len(month_ends)))
    covered_dates = F.slice(
        date_array(month_ends),
        start_index + 1,
        greatest(end_index - start_index, lit(0)),
    )
    spans_month_end = coalesce(F.last_day("valid_from") < col("valid_to"), lit(True))
    candidates = intervals.filter(overlaps(earliest, latest) & spans_month_end)
    return candidates.withColumn("month_end", explode(covered_dates))


def clip_ranges(intervals: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Clip ranges to ``first_day`` through ``last_day`` (inclusive), dropping those with no overlap."""
    bounds = {
        "valid_from": greatest("valid_from", lit(first_day)),
        "valid_to": least("valid_to", date_add(lit(last_day), 1)),
    }
    return intervals.withColumns(bounds).filter(col("valid_from") < col("valid_to"))


def split_by_month(intervals: DataFrame, month_col: str) -> DataFrame:
    """Split bounded, non-empty ranges at month boundaries, adding the month's first day as ``month_col``."""
    max_month_offset = months_since(date_sub("valid_to", 1), "valid_from")
    monthly_df = intervals.withColumn(
        month_col, explode(sequence(lit(0), max_month_offset))
    )
    return monthly_df.withColumn(
        month_col, add_months(month_start("valid_from"), col(month_col))
    ).withColumns(
        {
            "valid_from": greatest("valid_from", month_col),
            "valid_to": least("valid_to", add_months(month_col, 1)),
        }
    )


def explode_days(intervals: DataFrame, date_col: str) -> DataFrame:
    """Explode each range into one row per day. Ranges must be non-empty and bounded on both sides."""
    epoch_days = sequence(unix_date("valid_from"), unix_date("valid_to") - 1)
    return (
        intervals.withColumn(date_col, explode(epoch_days))
        .withColumn(date_col, date_from_unix_date(date_col))
        .drop("valid_from", "valid_to")
    )


def join_point_in_time(
    df: DataFrame, timeline: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Left join each row to the ``timeline`` row for its key that is valid on ``date_col``.

    Timeline ranges must not overlap within a key (see ``resolve_overlaps``). This guarantees the join
    never fans out, so no ranking is needed afterwards.
    """
    join_condition = (col(key) == col("_timeline_key")) & contains(col(date_col))
    return df.join(
        timeline.withColumnRenamed(key, "_timeline_key"), join_condition, "left"
    ).drop("_timeline_key", "valid_from", "valid_to")


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, date_col: str, history_date_col: str
) -> DataFrame:
    """Left join each row to the latest ``history`` row for its key on or before ``date_col``.

    Both sides are unioned and sorted once, then the history is forward-filled, so there is no join fan-out.
    ``history`` must have one row per key and date, and ``df`` no more than a few.
    """
    value_cols = [
        name for name in history.columns if name not in (key, history_date_col)
    ]
    entries = history.select(
        key, col(history_date_col).alias(date_col), struct(*value_cols).alias("_entry")
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_col, isnull("_entry"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(
            entries.filter(col(date_col).isNotNull()), allowMissingColumns=True
        )
        .withColumn("_latest", last("_entry", ignorenulls=True).over(fill_window))
        .filter(isnull("_entry"))
        .select(*df.columns, "_latest.*")
    )


def flag_start_within(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    date_col: str,
    offsets: tuple[int, int],
    flag_col: str,
) -> DataFrame:
    """Flag rows where an interval with the same key starts within ``offsets`` days after ``date_col``.

    Both offsets are inclusive. Intervals are first deduplicated by key and start date, and the
    existence join stops at the first match.
    """
    starts = intervals.select(
        col(key).alias("_start_key"), col("valid_from").alias("_start")
    ).distinct()
    matching_starts = starts.filter(
        (col("_start_key") == col(f"_asking.{key}").outer())
        & datediff("_start", col(f"_asking.{date_col}").outer()).between(*offsets)
    )
    return df.alias("_asking").withColumn(flag_col, matching_starts.exists())
