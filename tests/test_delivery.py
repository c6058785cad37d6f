"""Tests for mart publishing and dashboard exports."""

import csv
import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom import ParquetWarehouse, ReportConfig, jobs, read_table
from loanloom.config import DEFAULTS
from loanloom.plans.delivery.cycle import refresh_dashboard
from loanloom.plans.delivery.russian import translate_to_russian
from loanloom.plans.marts.catalog import MARTS
from loanloom.plans.marts.gathering import prune_states_for_marts
from loanloom.sinks.delimited import read_delimited
from loanloom.sources.validation import SourceError
from tests.compare import assert_same_rows, run_plain_sql, to_sorted_tuples
from tests.plans import rows_shuffled
from tests.rows import change, credit, instalment, line, state
from tests.stops import stopped_at


def mart_versions(spark, target):
    return {mart.name: mart.table(spark, str(target)).version for mart in MARTS}


def test_resumed_publish_builds_only_the_missing_mart(spark, hostile, target):
    with stopped_at("vintage"):
        jobs.publish_all_marts(spark, hostile, target=target)
    assert [
        name for name, version in mart_versions(spark, target).items() if version == 0
    ] == ["vintage"]

    jobs.publish_all_marts(spark, hostile, target=target)
    assert set(mart_versions(spark, target).values()) == {1}
    assert_same_rows(
        read_table(spark, target / "manifest"),
        run_plain_sql("publish_all_marts", hostile),
    )


def test_marts_are_republished_when_data_or_config_changes(spark, warehouse, target):
    def publish_and_get_issued_counts(*config):
        manifest = jobs.publish_all_marts(spark, warehouse(), *config, target=target)
        return to_sorted_tuples(
            manifest.filter("mart = 'issued_credits'"), "report_month", "row_count"
        )

    warehouse(credits=[credit(1)])
    assert publish_and_get_issued_counts() == [("2025-07-01", 1)]
    warehouse(credits=[credit(2, "2025-08-01")])
    assert publish_and_get_issued_counts() == [("2025-07-01", 1), ("2025-08-01", 1)]
    assert publish_and_get_issued_counts(ReportConfig(first_day=date(2025, 8, 1))) == [
        ("2025-08-01", 1)
    ]


@pytest.mark.parametrize(
    "credits", [[credit(1), credit(1)], [credit(1, credit_hub_id=None)]]
)
def test_duplicate_or_null_credit_key_fails_before_publishing(
    spark, warehouse, target, credits
):
    with pytest.raises(SourceError, match="credit_hub_id"):
        jobs.publish_all_marts(spark, warehouse(credits=credits), target=target)
    assert not target.exists()


@pytest.mark.parametrize("job", [jobs.publish_all_marts, jobs.source_quality_report])
def test_schema_mismatch_fails_before_writing(spark, warehouse, target, job):
    source = warehouse()
    pq.write_table(
        pa.table({"hub_id": ["1"]}), next((source / "bank_users.parquet").iterdir())
    )
    with pytest.raises(
        SourceError,
        match="hub_id should be bigint but is string; .*fullname .* missing",
    ):
        job(spark, source, target=target)
    assert not target.exists()


def test_csv_export_preserves_free_text_for_spark_and_python_readers(
    spark, hostile, target
):
    jobs.dashboard_export_ru(spark, hostile, target=target)
    for mart in MARTS:
        expected_df = translate_to_russian(
            mart.build(ParquetWarehouse(spark, hostile), DEFAULTS), mart.name
        )
        exported_df = read_delimited(spark, f"{target}/{mart.name}", expected_df.schema)
        assert_same_rows(
            exported_df.toDF(*mart.columns), expected_df.toDF(*mart.columns)
        )

    reasons = []
    for path in (target / "loan_loss_reserves").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            reasons += [
                row["Основание для РППУ"]
                for row in csv.DictReader(csv_file, delimiter=";")
            ]
    expected_reasons = run_plain_sql("loan_loss_reserves", hostile)[
        "reserve_reason"
    ].fill_null("")
    assert sorted(reasons) == sorted(expected_reasons.to_pylist())


def test_russian_table_translates_headers_and_labels_but_not_officer_names(
    spark, warehouse, target
):
    jobs.issued_credits_ru(
        spark, warehouse(credits=[credit(1, officer_fullname="new")]), target=target
    )
    assert read_table(spark, target / "issued_credits_ru").first().asDict() == {
        "ID клиента": 1,
        "ID кредита": 1,
        "ID продукта": 1200,
        "Сумма кредита": 1000,
        "Срок кредита (мес.)": 12,
        "Дата выдачи": date(2025, 7, 10),
        "Закрытие кредита в день выдачи": "Нет",
        "Статус клиента": "Новый",
        "Кредитный специалист": "new",
        "ID филиала": 1,
        "ID отделения": 101,
    }


def test_export_can_be_rerun_on_the_same_target(spark, warehouse, target):
    for key in (1, 2):
        counts = jobs.dashboard_export_ru(
            spark, warehouse(credits=[credit(key)]), target=target
        )
        assert to_sorted_tuples(
            counts.filter("mart = 'issued_credits'"), "label", "row_count"
        ) == [("Нет", key), ("Новый", key)]


def test_all_marts_have_russian_views_and_control_totals(spark, warehouse, target):
    source = warehouse(
        credits=[
            credit(1, officer_fullname=" Ия "),
            credit(2, "2026-06-30", branch_id=None),
        ]
    )
    totals = (
        jobs.dashboard_tables_ru(spark, source, target=target)
        .filter("mart = 'issued_credits'")
        .drop("mart")
    )
    assert set(to_sorted_tuples(totals)) > {
        ("Срок кредита (мес.)", 5, "int", 2, 0, 24),
        ("Дата выдачи", 6, "date", 2, 0, 20279 + 20634),
        ("Статус клиента", 8, "string", 2, 0, 10),
        ("Кредитный специалист", 9, "string", 2, 1, 4),
        ("ID филиала", 10, "int", 2, 1, 1),
    }
    assert [spark.table(f"{mart.name}_ru").count() for mart in MARTS] == [
        2,
        0,
        0,
        0,
        13,
        0,
    ]


def test_marts_build_from_minimal_source_schema(spark, warehouse, target):
    def overwrite_source_table(name, table):
        pq.write_table(table, next((source / f"{name}.parquet").iterdir()))

    tied_states = [
        state(1, None, owed=900, days=5),
        state(1, None, owed=900, days=45),
        state(1, None, owed=None, days=99),
    ]
    source = warehouse(
        credits=[credit(1)],
        credit_states=tied_states,
        payment_schedule=[instalment(1, "2025-07-15")],
    )
    states = pq.read_table(source / "credit_states.parquet").drop_columns(
        ["state_id", "loaded_at", "valid_from", "valid_to"]
    )
    overwrite_source_table(
        "payment_schedule",
        pq.read_table(
            source / "payment_schedule.parquet", columns=["hub_id", "pay_date"]
        ),
    )
    overwrite_source_table("credit_states", states)
    with pytest.raises(SourceError, match="credit_states.valid_from"):
        jobs.minimal_warehouse_marts(spark, source, target=target)
    assert not target.exists()

    overwrite_source_table(
        "credit_states",
        states.append_column("date_range", [["(2025-07-19,2025-08-31]"] * 3]),
    )
    totals = jobs.minimal_warehouse_marts(spark, source, target=target)
    assert to_sorted_tuples(
        totals.filter("control_total > 0"), "mart", "report_month", "control_total"
    ) == [
        ("first_payment_default", "2025-07-01", 1),
        ("issued_credits", "2025-07-01", 1000),
        ("portfolio_snapshots", "2025-07-01", 900),
        ("roll_rate", "2025-08-01", 900),
        ("vintage", "2025-07-01", 900),
        ("vintage", "2025-08-01", 900),
    ]
    assert to_sorted_tuples(
        read_table(spark, target / "roll_rate"), "current_bucket"
    ) == [("31-60",)]


def test_refresh_cycle_is_resumable_and_idempotent(spark, warehouse, target):
    source = warehouse(
        credits=[credit(1), credit(2, "2025-08-10")],
        credit_states=[state(2, "2026-06-10", "2026-06-11", owed=500, state_id=1)],
        credit_changes=[
            change("I", "2026-08-07", credit(3, "2026-07-31")),
            change("D", "2026-08-08", credit(3)),
        ],
        state_export=[line("1;2;2;[2026-07-01,2026-07-02);400;0;0;0", "2026-08-02")],
    )
    with stopped_at("runs", version=3):
        jobs.dashboard_refresh_cycle(spark, source, target=target)
    for _ in range(2):
        totals = jobs.dashboard_refresh_cycle(spark, source, target=target).filter(
            "mart != 'vintage'"
        )
        assert to_sorted_tuples(
            totals, "run_no", "mart", "report_month", "control_total"
        ) == [
            (1, "issued_credits", "2025-07-01", 1000),
            (1, "issued_credits", "2025-08-01", 1000),
            (1, "portfolio_snapshots", "2026-06-01", 500),
            (2, "issued_credits", "2025-08-01", 1000),
            (2, "issued_credits", "2026-07-01", 1000),
            (2, "portfolio_snapshots", "2026-07-01", 400),
            (3, "issued_credits", "2025-08-01", 1000),
            (3, "portfolio_snapshots", "2026-07-01", 400),
        ]
        assert pq.read_table(target / "marts" / "issued_credits")[
            "credit_id"
        ].to_pylist() == [2]


def test_refresh_shuffles_states_once_for_all_marts(spark, warehouse, target):
    days = [date(2025, 7, 10) + timedelta(days=offset) for offset in range(301)]
    states = [
        state(key, start, end)
        for key in range(100)
        for start, end in zip(days, days[1:])
    ]
    tables = ParquetWarehouse(
        spark,
        warehouse(credits=[credit(key) for key in range(100)], credit_states=states),
    )
    jobs.state_export_merge(spark, tables, target=target / "sources")
    with rows_shuffled(spark) as shuffle_row_counts:
        refresh_dashboard(
            spark,
            tables,
            tables.credit_changes,
            tables.state_export,
            DEFAULTS,
            target,
            run_no=1,
        )
    assert sum(shuffle_row_counts) < 1.2 * len(states)
    assert pq.read_table(target / "marts" / "portfolio_snapshots").num_rows == len(
        states
    )


def test_pruning_states_of_skewed_keys_preserves_mart_results(spark, warehouse, target):
    choice = random.Random(1).choice
    days = [
        None,
        "2025-05-20",
        "2025-06-30",
        "2025-07-20",
        "2025-07-31",
        "2025-08-01",
        "2025-08-31",
        "2026-07-05",
    ]

    def make_random_state(key):
        days_past_due = 45 if choice(range(10)) == 0 else choice([None, 0])
        tiebreakers = {"credit_id": choice([key, 9]), "loaded_at": choice(days[1:])}
        return state(
            key,
            choice(days),
            choice(days),
            owed=choice(range(1000)),
            days=days_past_due,
            **tiebreakers,
        )

    due_dates = {1: "2025-05-15", 2: "2025-07-15", 3: "2026-07-01"}
    source = warehouse(
        credits=[credit(key) for key in due_dates],
        credit_states=[
            make_random_state(key) for key in due_dates for _ in range(6000)
        ],
        payment_schedule=[instalment(key, day) for key, day in due_dates.items()],
    )
    tables = ParquetWarehouse(spark, source)
    assert prune_states_for_marts(tables.credit_states, DEFAULTS).count() < 400
    refresh_dashboard(
        spark,
        tables,
        tables.credit_changes,
        tables.state_export,
        DEFAULTS,
        target,
        run_no=1,
    )
    for mart in MARTS:
        assert_same_rows(
            spark.read.parquet(f"{target}/marts/{mart.name}"),
            run_plain_sql(mart.name, source),
        )


def test_office_with_two_parent_branches_is_reported_as_ambiguous(
    spark, warehouse, target
):
    credits = [
        credit(1, "2026-06-30"),
        credit(2, "2026-05-01", branch_id=2),
        credit(3, branch_id=None),
    ]
    jobs.dashboard_dimensions(spark, warehouse(credits=credits), target=target)
    assert to_sorted_tuples(
        read_table(spark, target / "dimensions" / "ambiguous_members")
    ) == [("office", 101, 2, 2, 2, 2 + 3 + 13)]
    last_day = read_table(spark, target / "dimensions" / "day").filter(
        "member_id = 20260630"
    )
    assert to_sorted_tuples(
        last_day, "row_count", "date", "month", "quarter", "year"
    ) == [(4, "2026-06-30", "2026-06-01", 2, 2026)]
