"""Test that stored tables commit atomically and avoid unnecessary rewrites."""

from datetime import date
from pathlib import Path

import pytest

from loanloom import read_table, superseded_folders
from loanloom.sinks.tables import KeyedTable, StoredTable
from tests.compare import to_sorted_tuples
from tests.plans import rows_shuffled
from tests.stops import stopped_at

JULY, AUGUST = date(2025, 7, 1), date(2025, 8, 1)


@pytest.fixture
def rows(spark):
    def create_df(*records):
        return spark.createDataFrame(
            list(records), "key int, month date, value int, is_deleted boolean"
        )

    return create_df


def test_interrupted_write_preserves_previous_version(spark, target):
    StoredTable(spark, f"{target}/numbers").overwrite(spark.range(2))
    with stopped_at("numbers", version=2):
        StoredTable(spark, f"{target}/numbers").overwrite(spark.range(5))
    assert to_sorted_tuples(read_table(spark, target / "numbers")) == [(0,), (1,)]


def test_overwrite_clears_previous_commit_metadata(spark, target):
    StoredTable(spark, str(target)).overwrite(spark.range(1), run="first")
    assert StoredTable(spark, str(target)).notes == {"run": "first"}
    StoredTable(spark, str(target)).overwrite(spark.range(2))
    assert StoredTable(spark, str(target)).notes == {}


def test_commit_from_stale_writer_is_rejected(spark, target):
    writer = StoredTable(spark, str(target))
    stale_writer = StoredTable(spark, str(target))
    writer.overwrite(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.overwrite(spark.range(2))


def test_reading_missing_table_raises_file_not_found(spark, target):
    with pytest.raises(FileNotFoundError, match="no table"):
        read_table(spark, target)


def test_upsert_applies_changes_and_compacts_only_partitions_over_layer_limit(
    spark, target, rows
):
    table = KeyedTable(spark, str(target), ["key"], partition_by="month", max_layers=2)
    table.upsert(
        rows((1, JULY, 1, False), (2, AUGUST, 1, False), (0, AUGUST, 1, False))
    )
    july_folder = table.folders[0]

    table.upsert(rows((0, AUGUST, 2, False), (3, AUGUST, 2, False)))
    assert to_sorted_tuples(read_table(spark, target), "key", "value") == [
        (0, 2),
        (1, 1),
        (2, 1),
        (3, 2),
    ]

    table.upsert(rows((2, AUGUST, 3, True), (3, AUGUST, 3, False)))
    assert to_sorted_tuples(read_table(spark, target), "key", "value") == [
        (0, 2),
        (1, 1),
        (3, 3),
    ]
    assert len(table.folders) == 2 and july_folder in table.folders


def test_small_layers_are_compacted_without_rewriting_large_base_layer(spark, target):
    table = KeyedTable(spark, str(target), ["id"], max_layers=2)
    table.upsert(spark.range(50_000).selectExpr("id", "0 AS value"))
    (base_folder,) = table.folders
    for value in (1, 2, 3):
        table.upsert(
            spark.range(value, value + 2, numPartitions=1).selectExpr(
                "id", f"{value} AS value"
            )
        )
    assert table.folders[:-1] == [base_folder]
    assert to_sorted_tuples(table.read().filter("id <= 5")) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 0),
    ]


def test_changes_too_large_to_broadcast_are_read_without_shuffling_the_table(
    spark, configure, target
):
    configure("spark.sql.autoBroadcastJoinThreshold", "8k")
    table = KeyedTable(spark, str(target), ["id"])
    table.upsert(spark.range(200_000).selectExpr("xxhash64(id) AS id", "0 AS value"))
    table.upsert(spark.range(5000).selectExpr("xxhash64(id) AS id", "1 AS value"))
    with rows_shuffled(spark) as counts:
        assert to_sorted_tuples(table.read().groupBy("value").count()) == [
            (0, 195_000),
            (1, 5000),
        ]
    assert sum(counts) < 50_000


def test_merge_ignores_updates_older_than_existing_row_or_tombstone(
    spark, target, rows
):
    table = KeyedTable(spark, str(target), ["key"], partition_by="month")
    table.merge(
        rows((1, JULY, 5, False), (2, JULY, 5, True), (3, JULY, 5, False)),
        order=["value"],
    )
    table.merge(
        rows(
            (1, JULY, 4, False),
            (2, JULY, 4, False),
            (3, JULY, 6, False),
            (4, AUGUST, 1, False),
        ),
        ["value"],
    )
    assert to_sorted_tuples(table.read(), "key", "value") == [(1, 5), (3, 6), (4, 1)]


def test_superseded_folders_contain_exactly_the_unreferenced_files(spark, target, rows):
    table = StoredTable(spark, str(target), partition_by="month")
    for value in (1, 2):
        table.overwrite(rows((1, JULY, value, False), (2, AUGUST, value, False)))
    table.replace_partitions(rows((2, AUGUST, 3, False)), [AUGUST])
    superseded = {
        file
        for folder in superseded_folders(spark, target)
        for file in Path(folder).rglob("*.parquet")
    }
    active_files = {
        Path(file.removeprefix("file://")) for file in table.read().inputFiles()
    }
    assert (
        len(superseded) == 3
        and superseded == set(target.rglob("*.parquet")) - active_files
    )
