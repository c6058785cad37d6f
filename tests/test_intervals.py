"""Tests for date range operators against a day-by-day brute-force reference on random ranges."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    spark_partition_id,
    unix_date,
)

from loanloom.operators.intervals import (
    explode_month_ends,
    clip_ranges,
    explode_days,
    flag_start_within,
    join_as_of,
    join_point_in_time,
    normalize_ranges,
    split_by_month,
)
from loanloom.operators.timelines import (
    merge_adjacent_intervals,
    overlay_timeline,
    resolve_overlaps,
    find_coverage_gaps,
)
from loanloom.scratch import materialize
from tests.compare import to_sorted_tuples

KEYS = range(40)
DAYS = [date(2024, 1, 20) + timedelta(days=offset) for offset in range(80)]
MONTH_ENDS = [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)]


@pytest.fixture(scope="module")
def ranges(spark):
    """Generate unbounded, empty, reversed, nested and identical ranges. Key n has n ranges, plus any duplicates."""
    rng = random.Random(1)
    bounds = [None, *DAYS[5:-5:4], *MONTH_ENDS, date(2024, 2, 1), date(2024, 3, 1)]
    rows = [
        (key, *rng.choices(bounds, k=2), rank, rng.choice([None, 1, 2]))
        for key in KEYS
        for rank in range(key)
    ]
    return spark.createDataFrame(
        rows + rows[::7], "key int, valid_from date, valid_to date, rank int, value int"
    )


@pytest.fixture(scope="module")
def timeline(ranges):
    return resolve_overlaps(ranges, "key", ["rank"], ["value"])


@pytest.fixture(scope="module")
def in_force(ranges):
    """Map each covered (key, day) to its effective value, preferring the latest start, then the highest rank."""
    rows_by_precedence = sorted(
        ranges.collect(), key=lambda row: (row.valid_from or date.min, row.rank)
    )
    return {
        (row.key, day): row.value
        for row in rows_by_precedence
        for day in covered_days(row)
    }


@pytest.fixture(scope="module")
def probes(spark):
    return spark.createDataFrame(
        [(key, day) for key in KEYS for day in DAYS], "key int, day date"
    )


def covered_days(row):
    return [
        day
        for day in DAYS
        if (row.valid_from or date.min) <= day < (row.valid_to or date.max)
    ]


def value_by_day(rows):
    entries = [((row.key, day), row.value) for row in rows for day in covered_days(row)]
    assert len(dict(entries)) == len(entries), "a day is covered twice"
    return dict(entries)


def test_explode_month_ends_returns_month_ends_within_each_range(ranges):
    expected = [
        (row.key, row.rank, str(day))
        for row in ranges.collect()
        for day in covered_days(row)
        if day in MONTH_ENDS
    ]
    assert to_sorted_tuples(
        explode_month_ends(ranges, MONTH_ENDS), "key", "rank", "month_end"
    ) == sorted(expected)


def test_resolve_overlaps_selects_highest_precedence_value_per_day(timeline, in_force):
    assert value_by_day(timeline.collect()) == in_force


def test_resolve_overlaps_handles_skewed_key_with_nested_ranges(spark):
    nested_ranges = spark.range(500 * 60).selectExpr(
        "1 AS key",
        "date_add(DATE '2023-07-01', 2 * int(id DIV 60)) AS valid_from",
        "int(id % 60) + 1 AS length",
        "date_add(valid_from, length) AS valid_to",
        "-length AS shortness",
    )
    interval_counts = (
        resolve_overlaps(nested_ranges, "key", ["shortness"], ["length"])
        .groupBy("length")
        .count()
    )
    assert to_sorted_tuples(interval_counts) == [
        (length, 500 if length <= 2 else 1) for length in range(1, 61)
    ]


def test_resolve_overlaps_distributes_fragmented_long_ranges_across_partitions(cluster):
    nested_ranges = cluster.range(400 * 400).selectExpr(
        "int(id DIV 400) AS first", "int(1300 - first - id % 400) AS after", "id"
    )
    short_ranges = cluster.range(400).selectExpr(
        "int(400 + 2 * id) AS first", "first + 1 AS after", "-1 - id"
    )
    spans = nested_ranges.union(short_ranges)
    expected = np.full(1300, None)
    for start, end, range_id in sorted(
        spans.collect(), key=lambda row: (row.first, row.id)
    ):
        expected[start:end] = range_id

    bounds = [
        date_from_unix_date("first").alias("valid_from"),
        date_from_unix_date("after").alias("valid_to"),
    ]
    ranges = materialize(
        spans.select(lit(1).alias("key"), *bounds, "id", col("id").alias("rank"))
    )
    resolved = resolve_overlaps(ranges, "key", ["rank"], ["id"])
    actual = resolved.select(
        unix_date("valid_from"), unix_date("valid_to"), "id", spark_partition_id()
    ).collect()
    ids_by_day = sorted(
        (day, range_id)
        for start, end, range_id, _ in actual
        for day in range(start, end)
    )
    assert ids_by_day == list(enumerate(expected))
    assert len({partition_id for *_, partition_id in actual}) > 4


def test_merged_intervals_preserve_daily_values_and_are_maximal(timeline, in_force):
    merged = merge_adjacent_intervals(timeline, "key", ["value"]).collect()
    assert value_by_day(merged) == in_force
    ends = {(row.key, row.valid_to, row.value) for row in merged if row.valid_to}
    assert not [row for row in merged if (row.key, row.valid_from, row.value) in ends]


def test_clipping_and_splitting_by_month_preserve_daily_values(timeline, in_force):
    daily_rows = explode_days(
        split_by_month(clip_ranges(timeline, DAYS[0], DAYS[-1]), "month"), "day"
    ).collect()
    assert len(daily_rows) == len(in_force)
    assert {(row.key, row.day): row.value for row in daily_rows} == in_force
    assert all(row.month == row.day.replace(day=1) for row in daily_rows)


def test_overlay_and_coverage_gaps_account_for_every_day(
    spark, ranges, timeline, in_force
):
    spans = spark.createDataFrame(
        [(key, DAYS[2], DAYS[-9]) for key in KEYS],
        "key int, valid_from date, valid_to date",
    )
    key_days = [(key, day) for key in KEYS for day in DAYS[2:-9]]
    assert value_by_day(overlay_timeline(spans, timeline, "key").collect()) == {
        entry: in_force.get(entry) for entry in key_days
    }
    gaps = [
        (row.key, day)
        for row in find_coverage_gaps(spans, ranges, "key").collect()
        for day in covered_days(row)
    ]
    assert sorted(gaps) == [entry for entry in key_days if entry not in in_force]


def test_point_in_time_join_returns_each_input_row_once(probes, timeline, in_force):
    actual = join_point_in_time(probes, timeline, "key", "day").collect()
    assert len(actual) == len(KEYS) * len(DAYS)
    assert all(row.value == in_force.get((row.key, row.day)) for row in actual)


def test_as_of_join_matches_latest_record_on_or_before_date(probes, ranges):
    history = (
        ranges.groupBy("key", "valid_from")
        .max("rank")
        .toDF("key", "valid_from", "rank")
    )
    entries = sorted(history.dropna().collect())
    for row in join_as_of(probes, history, "key", "day", "valid_from").collect():
        candidate_ranks = [
            entry.rank
            for entry in entries
            if entry.key == row.key and entry.valid_from <= row.day
        ]
        assert row.rank == (candidate_ranks[-1] if candidate_ranks else None)


def test_flag_start_within_requires_same_key_and_start_within_offsets(probes, ranges):
    starts = {(row.key, row.valid_from) for row in ranges.collect()}
    for row in flag_start_within(probes, ranges, "key", "day", (1, 2), "hit").collect():
        assert row.hit == any(
            (row.key, row.day + timedelta(days=offset)) in starts for offset in (1, 2)
        )


def test_normalize_ranges_drops_empty_ranges_and_rejects_malformed_text(spark):
    df = spark.createDataFrame(
        [(1, "(2024-01-01,]"), (2, "empty"), (3, None), (4, "soon")],
        "key int, days string",
    )
    assert to_sorted_tuples(normalize_ranges(df.filter("key < 4"), "days")) == [
        (1, "2024-01-02", None)
    ]
    with pytest.raises(SparkRuntimeException, match="not a date range: soon"):
        normalize_ranges(df, "days").collect()
