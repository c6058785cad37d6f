"""Test that streaming jobs produce the same tables regardless of row order, batching and restarts."""

import random
import threading
import time
from contextlib import contextmanager

import pytest

from loanloom import Pace, ReportConfig, jobs, read_table
from loanloom.sinks.tables import StoredTable
from tests.compare import assert_same_rows, run_plain_sql, to_sorted_tuples
from tests.hostile import generate_adversarial_tables
from tests.rows import change, credit, state
from tests.stops import stopped_at

FEEDS = ("credit_states", "credit_changes", "state_export")
ONE_FILE_AT_A_TIME = Pace(files_per_batch=1)

# The last table each job writes in a micro-batch. If that write is interrupted, all others are already committed.
LAST_WRITTEN = {
    "stream_current_state": "current_state",
    "stream_portfolio_snapshots": "live_portfolio_snapshots",
    "stream_month_end_par": "states",
    "stream_roll_rate_matrix": "states",
    "stream_fpd_alerts": "fpd_alerts",
    "stream_delinquency_alerts": "delinquency_alerts",
    "stream_daily_issuance": "credits",
    "stream_load_monitor": "seen",
}


@pytest.fixture
def deliver(warehouse):
    """Return a function that appends the given batches (0-2) of each shuffled feed. Batch 0 adds all other tables."""
    tables = generate_adversarial_tables(seed=2)
    feeds = {name: tables.pop(name) for name in FEEDS}
    for rows in feeds.values():
        random.Random(0).shuffle(rows)

    def append_batches(*batch_ids):
        for batch_id in batch_ids:
            warehouse(
                **{name: rows[batch_id::3] for name, rows in feeds.items()},
                **(tables if batch_id == 0 else {}),
            )
        return warehouse()

    return append_batches


def test_export_lines_are_ingested_exactly_once(spark, deliver, target):
    jobs.stream_export_intake(spark, deliver(0, 1), target, ONE_FILE_AT_A_TIME)
    source = deliver(2)
    expected = run_plain_sql("stream_export_intake", source)
    for _ in range(2):
        assert_same_rows(jobs.stream_export_intake(spark, source, target), expected)


def test_unknown_cdc_ops_are_quarantined_once_across_restart(spark, warehouse, target):
    changes = [
        change("?", "2026-08-01", credit(1)),
        change("I", "2026-08-01", credit(2)),
    ]
    with stopped_at("totals", version=2):
        jobs.stream_daily_issuance(
            spark, warehouse(credit_changes=changes), target=target
        )
    assert to_sorted_tuples(
        jobs.stream_daily_issuance(spark, warehouse(), target=target), "credit_count"
    ) == [(1,)]
    assert to_sorted_tuples(
        read_table(spark, target / "live_daily_issuance" / "quarantine"), "op"
    ) == [("?",)]


def test_correction_that_empties_a_group_deletes_its_aggregate_row(
    spark, warehouse, target
):
    source = warehouse(
        credits=[credit(1)], credit_states=[state(1, "2026-06-01", days=40)]
    )
    assert to_sorted_tuples(
        jobs.stream_month_end_par(spark, source, target=target), "month_end", "par30"
    ) == [("2026-06-30", 1)]
    warehouse(credit_states=[state(1, "2026-06-01", owed=0, loaded_at="2026-07-20")])
    assert jobs.stream_month_end_par(spark, source, target=target).isEmpty()


@contextmanager
def rows_scanned(spark):
    """Yield a list that is populated on exit with the input record count of each stage run inside the block."""
    context, counts = spark.sparkContext._jsc.sc(), []
    first_stage_id = context.dagScheduler().nextStageId()
    yield counts
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    counts += [
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    ]


def test_stream_rejects_restart_with_different_config(spark, warehouse, target):
    jobs.stream_fpd_alerts(spark, warehouse(), target=target)
    with pytest.raises(ValueError, match="need a new target"):
        jobs.stream_fpd_alerts(
            spark, warehouse(), ReportConfig(excluded_products=()), target
        )


def test_empty_source_directory_produces_empty_table(spark, tmp_path):
    (tmp_path / "credit_states.parquet").mkdir()
    assert jobs.stream_current_state(spark, tmp_path).isEmpty()


def test_polling_stream_ingests_files_until_stopped(spark, warehouse, target):
    def wait_for_version(version):
        deadline = time.monotonic() + 60
        while StoredTable(spark, f"{target}/current_state").version < version:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    source = warehouse(credit_states=[state(1, "2025-08-01", days=3)])
    job = threading.Thread(
        target=jobs.stream_current_state,
        args=(spark, source, target, Pace(poll_every="2 seconds")),
    )
    job.start()
    try:
        wait_for_version(1)
        warehouse(credit_states=[state(1, "2025-07-01", days=9)])
        wait_for_version(2)
    finally:
        for query in spark.streams.active:
            query.stop()
        job.join()
    assert to_sorted_tuples(
        read_table(spark, target / "current_state"),
        "overdue_days",
        "worst_overdue_days",
    ) == [(3, 9)]
