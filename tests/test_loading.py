"""Tests that load jobs are idempotent, resumable and consistent with a full rebuild."""

from datetime import date, datetime

import pytest

from loanloom import ReportConfig, jobs, read_table
from loanloom.plans.loading.credit_history import credits_as_of
from loanloom.sinks.tables import StoredTable
from tests.compare import assert_same_rows, run_plain_sql, to_sorted_tuples
from tests.rows import change, credit, instalment, line, state, write_warehouse
from tests.stops import stopped_at


def test_malformed_lines_are_quarantined_with_raw_text_and_reason(
    spark, warehouse, target
):
    # The malformed lines are synthetic test data.
    raw_lines = [
        "1;2;3;[2026-08-01,);5.50;;0;0",
        "1;2;3",
        "1;2;3;empty;5,50;;0;0",
        "1;2;3;[2026-02-30,);5;;0;0",
    ]
    jobs.state_export_load(
        spark, warehouse(state_export=[line(text) for text in raw_lines]), target
    )
    assert to_sorted_tuples(
        read_table(spark, target / "state_lines"), "valid_from", "som_balance"
    ) == [("2026-08-01", 5.5)]
    assert to_sorted_tuples(
        read_table(spark, target / "state_lines_quarantine"),
        "reason",
        "file_name",
        "raw_line",
    ) == [
        ("bad_range", "states.csv", raw_lines[3]),
        ("bad_shape", "states.csv", raw_lines[1]),
        ("bad_value", "states.csv", raw_lines[2]),
    ]


@pytest.mark.parametrize(
    "name, table",
    [("state_export_merge", "credit_states"), ("credit_changes_merge", "credits")],
)
def test_merge_is_resumable_and_idempotent(spark, hostile, target, name, table):
    with stopped_at(table, version=2):
        jobs.JOBS[name](spark, hostile, target)
    source_df = spark.read.parquet(str(hostile / f"{table}.parquet")).distinct()
    assert_same_rows(
        read_table(spark, target / table).select(*source_df.columns), source_df
    )

    for _ in range(2):
        assert_same_rows(
            jobs.JOBS[name](spark, hostile, target), run_plain_sql(name, hostile)
        )


def test_merged_states_use_export_time_as_load_time(spark, warehouse, target):
    source = warehouse(
        credit_states=[state(1, "2026-07-01", state_id=1)],
        state_export=[line("1;1;1;(,);1;1;0;0", "2026-08-05")],
    )
    jobs.state_export_merge(spark, source, target)
    assert (
        read_table(spark, target / "credit_states").first().loaded_at.isoformat()
        == "2026-08-05T00:00:00"
    )


def test_backdated_credit_updates_client_status_of_unchanged_credit(
    spark, warehouse, target
):
    source = warehouse(
        credits=[credit(1), credit(2), credit(3)],
        credit_changes=[
            change("I", "2026-08-01", credit(4, "2020-01-01", customer_hub_id=1)),
            change("D", "2026-08-01", credit(2)),
            change("x", "2026-08-01", credit(3, product_id=None)),
        ],
    )
    changes = jobs.issued_credits_refresh(spark, source, target=target)
    assert to_sorted_tuples(
        changes, "credit_hub_id", "refresh_action", "directly_changed"
    ) == [
        (1, "update", False),
        (2, "delete", True),
    ]
    assert jobs.issued_credits_refresh(spark, source, target=target).isEmpty()
    mart = read_table(spark, target / "issued_credits")
    assert to_sorted_tuples(mart, "credit_id", "client_status") == [
        (1, "repeat"),
        (3, "new"),
    ]


def test_issued_credits_refresh_matches_full_rebuild(spark, hostile, warehouse, target):
    jobs.issued_credits_refresh(spark, hostile, target=target)
    merged_source = warehouse(
        credits=run_plain_sql("credit_changes_merge", hostile).to_pylist()
    )
    mart = read_table(spark, target / "issued_credits").drop(
        "credit_hub_id", "report_month"
    )
    assert_same_rows(mart, run_plain_sql("issued_credits", merged_source))


def test_change_feeds_apply_incrementally_after_interrupted_refresh(
    spark, tmp_path, target
):
    def write_batch(name, new_credit):
        return write_warehouse(
            tmp_path / name,
            credits=[credit(1)],
            credit_changes=[change("I", "2026-08-01", new_credit)],
        )

    first_batch = write_batch("first", credit(2, "2025-07-01", customer_hub_id=1))
    jobs.issued_credits(spark, first_batch, target=target)
    with stopped_at("issued_credits", version=3):
        jobs.issued_credits_refresh(spark, first_batch, target=target)
    jobs.issued_credits_refresh(spark, first_batch, target=target)
    changes = jobs.issued_credits_refresh(
        spark,
        write_batch("second", credit(3, "2026-01-05", customer_hub_id=1)),
        target=target,
    )
    assert to_sorted_tuples(changes, "credit_hub_id", "refresh_action") == [
        (3, "insert")
    ]
    mart = read_table(spark, target / "issued_credits")
    assert to_sorted_tuples(mart, "credit_id", "client_status") == [
        (1, "repeat"),
        (2, "new"),
        (3, "repeat"),
    ]


def test_quarantine_tables_retain_rejected_rows_from_earlier_feeds(
    spark, tmp_path, target
):
    for name in ("first", "second", "second"):
        # The malformed lines and invalid operations are synthetic test data.
        source = tmp_path / name
        if not source.exists():
            write_warehouse(
                source,
                credit_changes=[change(name, "2026-08-01", credit(1))],
                state_export=[line(name)],
            )
        jobs.credit_changes_merge(spark, source, target)
        assert jobs.state_export_load(spark, source, target).count() == 1
    assert to_sorted_tuples(
        read_table(spark, target / "credit_changes_quarantine"), "op"
    ) == [("first",), ("second",)]
    assert to_sorted_tuples(
        read_table(spark, target / "state_lines_quarantine"), "raw_line"
    ) == [("first",), ("second",)]


def test_late_arriving_change_is_merged_into_version_history(spark, tmp_path, target):
    def update_history(name, *changes):
        source = write_warehouse(
            tmp_path / name, credits=[credit(1), credit(2)], credit_changes=changes
        )
        return jobs.credit_version_history(spark, source, target)

    transferred_credit = credit(1, branch_id=7)
    update_history(
        "first",
        change("U", "2026-08-05", transferred_credit),
        change("D", "2026-08-03", credit(2)),
        change("I", "2026-08-06", credit(2)),
    )
    history = update_history(
        "second",
        change("U", "2026-08-02", transferred_credit),
        change("U", "2026-08-03", credit(2)),
    )
    transferred_at = datetime(2026, 8, 2)
    assert to_sorted_tuples(
        history,
        "credit_hub_id",
        "version_no",
        "effective_from",
        "effective_to",
        "branch_id",
    ) == [
        (1, 1, None, transferred_at, 1),
        (1, 2, transferred_at, None, 7),
        (2, 1, None, None, 1),
    ]
    assert to_sorted_tuples(
        credits_as_of(history, transferred_at), "credit_id", "branch_id"
    ) == [(1, 7), (2, 1)]


def test_refresh_ingests_late_arriving_file_with_same_load_time(
    spark, warehouse, target
):
    for start in ("2026-06-10", "2026-05-10"):
        source = warehouse(
            credit_states=[state(1, start, loaded_at="2026-06-11")],
            credits=[credit(1)] * (start > "2026-06"),
        )
        jobs.portfolio_snapshots_refresh(spark, source, target=target)
    assert to_sorted_tuples(
        read_table(spark, target / "portfolio_snapshots"), "snapshot_date"
    ) == [
        ("2026-05-10",),
        ("2026-06-10",),
    ]


def test_refresh_never_reverts_published_mart_to_earlier_cutoff(
    spark, warehouse, target
):
    source = warehouse(
        credits=[credit(1)],
        credit_states=[state(1, "2025-07-10"), state(1, "2026-06-10")],
    )
    jobs.portfolio_snapshots(spark, source, target=target)
    warehouse(credit_states=[state(1, "2026-06-20")])
    with stopped_at("portfolio_snapshots", version=2):
        jobs.portfolio_snapshots_refresh(spark, source, target=target)
    assert read_table(spark, target / "portfolio_snapshots").count() == 2
    jobs.portfolio_snapshots_refresh(spark, source, target=target)
    mart = StoredTable(spark, f"{target}/portfolio_snapshots")
    assert (mart.version, mart.read().count()) == (2, 3)


def test_portfolio_refresh_resumes_and_rewrites_only_affected_month_partitions(
    spark, warehouse, target
):
    source = warehouse(
        credits=[credit(1)],
        credit_states=[
            state(1, "2025-07-10"),
            state(1, "2025-08-10"),
            state(1, "2026-06-10"),
        ],
    )
    with stopped_at("portfolio_snapshots", version=2):
        jobs.portfolio_snapshots_refresh(spark, source, target=target)
    jobs.portfolio_snapshots_refresh(spark, source, target=target)
    july, august, june = StoredTable(spark, f"{target}/portfolio_snapshots").folders

    warehouse(credit_states=[state(1, "2025-08-10", owed=700, loaded_at="2026-07-01")])
    report = jobs.portfolio_snapshots_refresh(spark, source, target=target)
    assert to_sorted_tuples(report, "snapshot_month", "updated_rows") == [
        ("2025-07-01", 0),
        ("2025-08-01", 1),
        ("2026-06-01", 0),
    ]
    mart = StoredTable(spark, f"{target}/portfolio_snapshots")
    assert {july, june} < set(mart.folders) and august not in mart.folders
    assert_same_rows(
        mart.read().drop("report_month"), run_plain_sql("portfolio_snapshots", source)
    )

    jobs.portfolio_snapshots_refresh(spark, source, target=target)
    assert StoredTable(spark, mart.path).version == mart.version


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.issued_credits_refresh, "issued_credits"),
        (jobs.portfolio_snapshots_refresh, "portfolio_snapshots"),
    ],
)
def test_refresh_rebuilds_mart_when_config_changes(
    spark, warehouse, target, job, table
):
    source = warehouse(
        credits=[credit(1, product_id=1205)], credit_states=[state(1, "2025-07-10")]
    )
    job(spark, source, target=target)
    job(spark, source, ReportConfig(excluded_products=()), target)
    assert to_sorted_tuples(read_table(spark, target / table), "product_id") == [
        (1205,)
    ]


def test_closed_month_is_never_overwritten(spark, warehouse, target):
    source = warehouse(
        credits=[credit(1)],
        credit_states=[state(1, "2025-07-10", "2025-09-01", owed=1000)],
    )
    jobs.month_close_restatement(
        spark, source, target=target, close_through=date(2025, 7, 31)
    )

    warehouse(credit_states=[state(1, "2025-07-20", "2025-09-01", owed=600)])
    report = jobs.month_close_restatement(spark, source, target=target)
    assert to_sorted_tuples(
        report, "month_end", "reported_balance", "final_balance", "restated_credits"
    ) == [
        ("2025-07-31", 1000, 600, 1),
        ("2025-08-31", 600, 600, 0),
    ]


def test_month_closes_only_when_load_watermark_reaches_cutoff(spark, warehouse, target):
    def run_month_close():
        october_report = jobs.month_close_restatement(
            spark, warehouse(), target=target
        ).filter("month_end = '2025-10-31'")
        last_closed = StoredTable(spark, f"{target}/closed_months").notes["month_ends"][
            -1
        ]
        return (
            last_closed,
            *to_sorted_tuples(
                october_report, "reported_balance", "final_balance", "restated_credits"
            )[0],
        )

    warehouse(credits=[credit(1)], credit_states=[state(1, "2025-07-10", owed=1000)])
    assert run_month_close() == ("2025-06-30", 1000, 1000, 0)
    warehouse(
        credit_states=[state(1, "2025-10-10", owed=400, loaded_at="2025-11-03 23:59")]
    )
    assert run_month_close() == ("2025-09-30", 400, 400, 0)
    warehouse(credit_states=[state(1, "2025-10-20", owed=300, loaded_at="2025-11-04")])
    assert run_month_close() == ("2025-10-31", 400, 300, 1)
    with pytest.raises(ValueError, match="was closed without the products"):
        jobs.month_close_restatement(
            spark, warehouse(), ReportConfig(excluded_products=()), target
        )


def test_invalid_source_rows_are_quarantined_with_all_failed_checks(
    spark, warehouse, target
):
    schedule = [instalment(1, "2025-07-01")] * 3 + [
        instalment(1, "2025-08-10"),
        instalment(2, None),
    ]
    report = jobs.source_quality_report(
        spark, warehouse(credits=[credit(1)], payment_schedule=schedule), target
    )
    quarantine = read_table(spark, target / "quarantine" / "payment_schedule")
    assert to_sorted_tuples(quarantine, "hub_id", "copies", "failed_checks") == [
        (1, 3, ["bad_dates", "repeated_row"]),
        (2, 1, ["missing_value", "unknown_credit"]),
    ]
    assert ("payment_schedule", "repeated_row", 5, 2) in to_sorted_tuples(report)
