"""Resolve overlapping date intervals into a timeline with at most one row per key and day.

Cost scales with the number of intervals, not their length: nothing is exploded into daily rows.
Intervals are deduplicated or aggregated before any window, so a window partition holds at most one
row per day, regardless of duplicates in the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    desc,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    nullif,
    struct,
    unix_date,
    when,
)

from loanloom.operators.grids import union_and_sum
from loanloom.operators.picks import pick_last_per_key

# Sentinel epoch days for unbounded starts and ends.
_ALWAYS, _NEVER = -(2**31), 2**31 - 1


def _epoch_day_bounds() -> list[Column]:
    return [
        coalesce(unix_date("valid_from"), lit(_ALWAYS)).alias("_start"),
        coalesce(unix_date("valid_to"), lit(_NEVER)).alias("_end"),
    ]


def _date_bounds(start_col: str, end_col: str) -> list[Column]:
    return [
        date_from_unix_date(nullif(col(start_col), lit(_ALWAYS))).alias("valid_from"),
        date_from_unix_date(nullif(col(end_col), lit(_NEVER))).alias("valid_to"),
    ]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def resolve_overlaps(
    intervals: DataFrame,
    key: str,
    tie_break_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Resolve overlaps in favor of the latest start date, breaking ties by the highest ``tie_break_cols``.

    An older, longer interval takes effect again when a newer one ends. Returns ``key``,
    ``valid_from``, ``valid_to`` and ``value_cols``, with one row per effective segment of an interval.
    Intervals with a null key are dropped.

    Ties are resolved per key and start date, which spreads a skewed key across many tasks.
    Resolving overlaps between start dates only requires the maximum end date of each.
    """
    epoch_intervals = intervals.select(
        key, *_epoch_day_bounds(), *tie_break_cols, *value_cols
    )
    valid_intervals = epoch_intervals.filter(
        isnotnull(key) & (col("_start") < col("_end"))
    )
    deduplicated = pick_last_per_key(
        valid_intervals, [key, "_start", "_end"], tie_break_cols
    )
    priority_window = Window.partitionBy(key, "_start").orderBy(
        *map(desc, tie_break_cols), desc("_end")
    )
    segments = deduplicated.withColumn(
        "_from",
        greatest("_start", F.max("_end").over(_preceding_rows(priority_window))),
    )

    # Unmatched intervals are never interrupted; greatest/least ignore their null bounds, so nothing is clipped.
    return (
        segments.join(
            _uninterrupted_intervals(segments.filter(col("_from") < col("_end")), key),
            [key, "_start"],
            "left",
        )
        .withColumn("_turn", explode_outer("_turns"))
        .withColumns(
            {
                "_from": greatest("_from", "_turn._start"),
                "_end": least("_end", "_turn._end"),
            }
        )
        .filter(col("_from") < col("_end"))
        .select(key, *_date_bounds("_from", "_end"), *value_cols)
    )


def _uninterrupted_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Return ``_turns``, the segments no later interval covers, for each key and start date that is interrupted."""
    longest_per_start = intervals.groupBy(key, "_start").agg(
        F.max("_end").alias("_end")
    )
    key_window = Window.partitionBy(key).orderBy("_start")
    interval = struct("_start", "_end")
    next_interval = col("_following")

    def make_interval(start: Column, end: Column) -> Column:
        return struct(start.alias("_start"), end.alias("_end"))

    def make_accumulator(covered_until: Column, gaps: Column) -> Column:
        return struct(covered_until.alias("covered"), gaps.alias("gaps"))

    def accumulate_gaps(acc: Column, later_interval: Column) -> Column:
        """Record any gap before ``later_interval`` and advance the end of the covered range."""
        has_gap = (later_interval["_start"] > acc["covered"]) & (
            acc["covered"] < col("_end")
        )
        gaps = when(
            has_gap,
            array_append(
                acc["gaps"], make_interval(acc["covered"], later_interval["_start"])
            ),
        )
        return make_accumulator(
            greatest(acc["covered"], later_interval["_end"]),
            gaps.otherwise(acc["gaps"]),
        )

    first_segment = array(make_interval(col("_start"), next_interval["_start"]))
    all_segments = aggregate(
        F.filter("_spans", lambda other: other["_start"] > next_interval["_start"]),
        make_accumulator(next_interval["_end"], first_segment),
        accumulate_gaps,
        lambda acc: array_append(
            acc["gaps"], make_interval(acc["covered"], col("_end"))
        ),
    )
    can_resume = col("_end") > next_interval["_end"]
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        longest_per_start.withColumns(
            {
                "_following": lead(interval).over(key_window),
                "_spans": collect_list(interval).over(unbounded_window),
            }
        )
        .filter(next_interval["_start"] < col("_end"))
        .select(
            key,
            "_start",
            when(can_resume, all_segments).otherwise(first_segment).alias("_turns"),
        )
    )


def merge_adjacent_intervals(
    timeline: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Merge adjacent intervals with equal ``value_cols``, using null-safe comparison."""
    key_window = Window.partitionBy(key).orderBy("_start")
    start_boundary = struct(col("_start").alias("_day"), *value_cols)
    end_boundary = struct(col("_end").alias("_day"), *value_cols)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        timeline.select(key, *_epoch_day_bounds(), *value_cols)
        .withColumns(
            {
                "_opens": ~start_boundary.eqNullSafe(
                    lag(end_boundary).over(key_window)
                ),
                "_closes": ~end_boundary.eqNullSafe(
                    lead(start_boundary).over(key_window)
                ),
            }
        )
        .withColumn(
            "_run_start", F.max(when(col("_opens"), col("_start"))).over(running_window)
        )
        .filter("_closes")
        .select(key, *_date_bounds("_run_start", "_end"), *value_cols)
    )


def overlay_timeline(intervals: DataFrame, timeline: DataFrame, key: str) -> DataFrame:
    """Split ``intervals`` at their key's ``timeline`` boundaries and add its columns, null where unmatched."""
    key_window = Window.partitionBy(key).orderBy("_start")
    value_struct = struct(*timeline.drop(key, "valid_from", "valid_to").columns)
    with_gap_bounds = timeline.select(
        key, *_epoch_day_bounds(), value_struct.alias("_values")
    ).withColumns(
        {
            "_gap_start": lag("_end", default=_ALWAYS).over(key_window),
            "_tail_end": when(lead("_start").over(key_window).isNull(), _NEVER),
        }
    )
    # Fill gaps with null-valued rows so the timeline covers all dates and the join drops no days.
    segments = expr(
        "stack(3, _gap_start, _start, null, _start, _end, _values, _end, _tail_end, null)"
    )
    filled_timeline = with_gap_bounds.select(
        col(key).alias("_key"), segments.alias("_from", "_to", "_values")
    )

    overlap_start = greatest("_start", "_from")
    overlap_end = least("_end", "_to")
    passthrough_cols = intervals.drop("valid_from", "valid_to").columns
    return (
        intervals.select(*passthrough_cols, *_epoch_day_bounds())
        .join(
            filled_timeline.filter("_from < _to"),
            [col(key) == col("_key"), overlap_start < overlap_end],
            "left",
        )
        .withColumns({"_start": overlap_start, "_end": overlap_end})
        .select(*passthrough_cols, *_date_bounds("_start", "_end"), "_values.*")
    )


def find_coverage_gaps(
    expected: DataFrame, intervals: DataFrame, key: str
) -> DataFrame:
    """Return the maximal segments of each key's single ``expected`` interval not covered by its ``intervals``.

    Uses a sweep line: each interval emits +1 at its start and -1 at its exclusive end. These cancel for
    adjacent intervals, so only the few dates on which coverage changes are shuffled by key.
    """

    def to_boundary_events(df: DataFrame, delta_col: str) -> DataFrame:
        non_empty = df.select(key, *_epoch_day_bounds()).filter(
            col("_start") < col("_end")
        )
        return non_empty.select(
            key, expr("stack(2, _start, 1, _end, -1)").alias("_day", delta_col)
        )

    key_window = Window.partitionBy(key).orderBy("_day")
    is_gap = (F.sum("_expected").over(key_window) > 0) & (
        F.sum("_covers").over(key_window) == 0
    )
    return (
        union_and_sum(
            [key, "_day"],
            to_boundary_events(expected, "_expected"),
            to_boundary_events(intervals, "_covers"),
        )
        .filter((col("_expected") != 0) | (col("_covers") != 0))
        .withColumns({"_is_gap": is_gap, "_next_day": lead("_day").over(key_window)})
        .filter("_is_gap")
        .select(key, *_date_bounds("_day", "_next_day"))
    )
