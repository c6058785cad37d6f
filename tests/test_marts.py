"""Tests for error-prone business rules in the six marts, using hand-written rows."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loanloom import (
    CatalogWarehouse,
    ParquetWarehouse,
    ReportConfig,
    jobs,
    read_table,
    register_marts,
)
from loanloom.config import DEFAULTS
from loanloom.plans.kpis import measures
from loanloom.plans.marts.portfolio_snapshots import PORTFOLIO_SNAPSHOTS
from tests.compare import assert_same_rows, run_plain_sql, to_sorted_tuples
from tests.rows import assignment, credit, instalment, reserve, state


def test_client_status_uses_full_history_and_ignores_excluded_products(
    spark, warehouse
):
    credits = [
        credit(1, "2024-01-01", customer_hub_id=10),
        credit(2, customer_hub_id=10),
        credit(3, "2024-01-01", customer_hub_id=20, product_id=1205),
        credit(4, customer_hub_id=20),
        credit(5, None, customer_hub_id=30),
        credit(6, customer_hub_id=30),
        credit(7, customer_hub_id=None, close_date="2025-07-10"),
        credit(8, customer_hub_id=None),
        credit(9, product_id=None),
    ]
    mart = jobs.issued_credits(spark, warehouse(credits=credits))
    assert to_sorted_tuples(mart, "credit_id", "client_status", "closed_same_day") == [
        (2, "repeat", "no"),
        (4, "new", "no"),
        (6, "new", "no"),
        (7, "new", "yes"),
        (8, "repeat", "no"),
    ]


def test_report_period_and_excluded_products_are_configurable(spark, warehouse, target):
    credits = [
        credit(1, "2020-01-01", product_id=1205),
        credit(2, "2020-03-31"),
        credit(3, "2020-04-01", product_id=1),
    ]
    config = ReportConfig(
        date(2020, 1, 1), date(2020, 3, 31), excluded_products=(1200,)
    )
    jobs.vintage(spark, warehouse(credits=credits), config, target)
    assert to_sorted_tuples(
        read_table(spark, target / "vintage"), "credit_id", "month_end"
    ) == [
        (1, "2020-01-31"),
        (1, "2020-02-29"),
        (1, "2020-03-31"),
    ]


def test_snapshots_include_assigned_officer_and_repayment_flag(spark, warehouse):
    source = warehouse(
        credits=[credit(1)],
        credit_states=[
            state(1, "2025-07-10", owed=1000, days=0),
            state(1, "2025-08-01", owed=1, days=1, loaded_at="2025-08-02"),
            state(1, "2025-08-01", owed=1000, days=5, loaded_at="2025-08-03"),
            state(1, "2025-08-20", owed=900, days=5),
            state(1, "2025-08-21", owed=None, days=5),
            state(1, "2025-09-01", "2025-09-01"),
        ],
        officer_history=[
            assignment(1, 1, "2025-08-01", kind=None),
            assignment(1, 2, "2025-08-10", "2025-08-20", 6),
        ],
        bank_users=[{"hub_id": 1, "fullname": "Anna"}],
    )
    mart = jobs.portfolio_snapshots(spark, source)
    assert to_sorted_tuples(
        mart, "snapshot_date", "repayment_flag", "officer_name", "officer_type"
    ) == [
        ("2025-07-10", "none", None, None),
        ("2025-08-01", "no", "Anna", "specialist"),
        ("2025-08-20", "yes", None, "collector"),
        ("2025-08-21", "none", "Anna", "specialist"),
    ]


def test_reserve_rows_are_preserved_as_reported(spark, warehouse):
    rows = [reserve(1, "2025-07-30", 4, credit_id=77)] * 2 + [
        reserve(1, "2025-08-31", None),
        reserve(2, "2025-07-31"),
    ]
    mart = jobs.loan_loss_reserves(
        spark, warehouse(credits=[credit(1, "2020-01-01")], reserves=rows)
    )
    assert to_sorted_tuples(mart, "end_month", "credit_id", "reserve_category") == [
        ("2025-07-30", 77, "classified"),
        ("2025-07-30", 77, "classified"),
        ("2025-08-31", 1, "unclassified"),
    ]


def test_fpd_is_flagged_when_arrears_start_1_to_15_days_after_first_due_date(
    spark, warehouse
):
    arrears_starts = {
        1: "2025-08-10",
        2: "2025-08-11",
        3: "2025-08-25",
        4: "2025-08-26",
    }
    source = warehouse(
        credits=[credit(key) for key in range(1, 7)],
        payment_schedule=[
            *[instalment(key, "2025-08-10") for key in arrears_starts],
            instalment(5, None),
        ],
        credit_states=[
            state(key, start, days=1) for key, start in arrears_starts.items()
        ],
    )
    mart = jobs.first_payment_default(spark, source)
    assert to_sorted_tuples(mart, "credit_id", "fpd") == [
        (1, "no"),
        (2, "yes"),
        (3, "yes"),
        (4, "no"),
        (5, "no"),
    ]


def test_vintage_keeps_months_without_a_state_and_ignores_states_before_disbursement(
    spark, warehouse
):
    states = [
        state(1, "2026-04-29", days=9),
        state(1, "2026-05-31", "2026-06-30", owed=800, days=3),
    ]
    mart = jobs.vintage(
        spark, warehouse(credits=[credit(1, "2026-04-30")], credit_states=states)
    )
    assert to_sorted_tuples(
        mart, "mob", "principal_balance_eom", "overdue_balance_eom"
    ) == [
        (0, None, 0),
        (1, 800, 800),
        (2, None, 0),
    ]


def test_roll_rate_only_includes_transitions_between_consecutive_month_ends(
    spark, warehouse
):
    states = [
        state(1, None, "2025-08-31", days=0),
        state(1, "2025-07-31", "2025-08-01", days=0, overdue_mainsumm_days=31),
        state(1, "2025-09-30", "2025-11-01", days=None),
    ]
    mart = jobs.roll_rate(spark, warehouse(credits=[credit(1)], credit_states=states))
    assert to_sorted_tuples(mart, "month_end", "previous_bucket", "current_bucket") == [
        ("2025-07-31", "0", "31-60"),
        ("2025-10-31", "90+", "90+"),
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    PORTFOLIO_SNAPSHOTS.build(ParquetWarehouse(spark, sample), DEFAULTS).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(valid_from,2025-07-01)" in plan
    assert "Not(In(product_id" in plan
    assert "officer_fullname" not in plan


def test_measures_aggregate_stored_marts_at_any_grain(spark, sample):
    mart = jobs.first_payment_default(spark, sample)
    by_office = measures.fpd_rates(mart, by=["office_id"])
    assert (
        by_office.agg(F.sum("fpd_count")).first()[0]
        == mart.filter("fpd = 'yes'").count()
    )
    assert_same_rows(
        measures.roll_matrix(jobs.roll_rate(spark, sample)),
        run_plain_sql("roll_rate_matrix", sample),
    )


def test_marts_register_as_views_over_catalog_tables_with_string_date_ranges(
    spark, sample
):
    source = ParquetWarehouse(spark, sample)
    date_range_expr = expr(
        "if(valid_to <= valid_from, 'empty', concat_ws('', '[', string(valid_from), ',', string(valid_to), ')'))"
    )
    states = source.credit_states.withColumn("date_range", date_range_expr).drop(
        "valid_from", "valid_to"
    )
    states.createOrReplaceTempView("balances")
    for name in (
        "credits",
        "officer_history",
        "bank_users",
        "payment_schedule",
        "reserves",
    ):
        source.table(name).createOrReplaceTempView(name)

    register_marts(spark, CatalogWarehouse(spark, {"credit_states": "balances"}))
    assert_same_rows(
        spark.sql("SELECT * FROM vintage"), run_plain_sql("vintage", sample)
    )
