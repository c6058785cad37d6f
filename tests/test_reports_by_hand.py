"""Test reports against hand-calculated results for two small portfolios. All people and amounts are fictional."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from math import log

import pytest

from loanloom.jobs import JOBS
from tests.compare import to_sorted_tuples
from tests.rows import assignment, credit, instalment, reserve, state, write_warehouse

JUL = "2025-07-31"
AUG = "2025-08-31"
SEP = "2025-09-30"
OCT = "2025-10-31"
LAST = "2026-06-30"
JULY = "2025-07-01"
ALL, IN_SEP = "true", f"month_end = '{SEP}'"

# Credit 1 closes in arrears and is refinanced by credit 2, which has no repayments. Under a new customer hub ID, the
# borrower takes credit 3, which is performing except for two anomalous October days and has no state in the last month.
ROLLOVER = {
    "credits": [
        credit(
            1,
            "2025-01-10",
            close_date="2025-07-05",
            disbursed_summ_lcy=600,
            approved_period=6,
        ),
        credit(
            2,
            "2025-07-10",
            customer_hub_id=1,
            customer_id=1,
            officer_fullname="Ann  Lee",
        ),
        credit(
            3,
            "2025-07-20",
            customer_id=1,
            disbursed_summ_lcy=4000,
            officer_fullname="ann lee",
        ),
    ],
    "credit_states": [
        state(1, "2025-01-10", "2025-06-20", 600),
        state(1, "2025-06-20", "2025-07-05", 300, days=10),
        state(1, "2025-07-05", "2025-07-06", 0),
        state(2, "2025-07-10", "2025-08-15"),
        state(2, "2025-08-15", "2025-09-20", days=5),
        state(2, "2025-09-20", "2025-11-20", days=41),
        state(2, "2025-11-20", days=102),
        state(3, "2025-07-20", "2025-09-01", 4000),
        state(3, "2025-09-01", "2026-06-01", 3000),
        state(3, "2025-10-05", "2025-10-07", 2900, days=50),
    ],
    "payment_schedule": [
        instalment(2, "2025-08-10", 500),
        instalment(2, "2026-08-10", 500),
        instalment(3, "2025-08-20", 1000),
        instalment(3, "2025-09-20", 2500),
    ],
    "officer_history": [
        assignment(2, 7, "2025-07-10", AUG),
        assignment(2, 8, "2025-10-01", kind=6),
        assignment(3, 7, "2025-07-20"),
    ],
    "bank_users": [
        {"hub_id": 7, "fullname": "Ann Lee"},
        {"hub_id": 8, "fullname": "Bo Chen"},
    ],
    "reserves": [
        reserve(2, AUG, 1, 10, reserve_reason="Arrears: first"),
        reserve(2, SEP, 4, 150, reserve_reason=" ARREARS"),
        reserve(3, SEP, 1, 50),
    ],
}
ROLLOVER_EXPECTED = {
    "state_coverage_gaps": (ALL, [(3, "2026-06-01", LAST, 30, 1)]),
    "state_timeline": (
        "credit_hub_id = 3 AND som_balance < 4000",
        [
            (3, "2025-09-01", "2025-10-05", 3000, 0, 0),
            (3, "2025-10-05", "2025-10-07", 2900, 50, 50),
            (3, "2025-10-07", "2026-06-01", 3000, 0, 0),
        ],
    ),
    "overdue_counter_breaks": (
        ALL,
        [(3, 1, "jumped", "2025-09-01", 0, "2025-10-05", 50, 2900)],
    ),
    "dashboard_kpi_cube": (
        f"{IN_SEP} AND grouping_mask >= 6",
        [
            (SEP, 6, None, None, "new", 1, 1, 3000, 0, 0, 0),
            (SEP, 6, None, None, "repeat", 1, 1, 1000, 1, 1, 0),
            (SEP, 7, None, None, None, 2, 2, 4000, 0.25, 0.25, 0),
        ],
    ),
    "branch_monthly_scorecard": (
        f"month_end <= '{SEP}'",
        [
            (JUL, 1, 5000, 2, 5000, 0, 0, 0, 0.5, 0, None),
            (AUG, 1, 0, 2, 5000, 0.2, 0, 0, None, 10, 0.5),
            (SEP, 1, 0, 2, 4000, 0.25, 0.25, 0, None, 200, 0),
        ],
    ),
    "portfolio_volume": (IN_SEP, [(SEP, 1200, 2, 4000, 0, 1, -1000)]),
    "portfolio_at_risk": (
        IN_SEP,
        [(SEP, 1, 101, 2, 4000, 1000, 1000, 0, 0.25, 0.25, 0)],
    ),
    "reserve_totals": (
        IN_SEP,
        [
            (SEP, 1, "classified", 1, 1, 150, 0, 150, 0.75),
            (SEP, 1, "unclassified", 1, 1, 50, 0, 50, 0.25),
        ],
    ),
    "vintage_curve": (
        "mob IN (2, 11)",
        [
            (JULY, 2, 2, 5000, 4000, 1000, 0.2, 0.2, 0),
            (JULY, 11, 2, 5000, 1000, 1000, 0.2, 0.2, 0.2),
        ],
    ),
    "lagged_portfolio_at_risk": (
        f"month_end IN ('2025-06-30', '{SEP}')",
        [("2025-06-30", 1, 300, 0, 0, 0, 0), (SEP, 1, 4000, 0.25, 0, 0.2, 0)],
    ),
    "par_change_attribution": (IN_SEP, [(SEP, 1200, 1, 0.25, 0, 0.25)]),
    "daily_credit_snapshots": (
        f"credit_hub_id = 2 AND snapshot_date IN ('{SEP}', '2025-10-01')",
        [
            (2, SEP, 1000, 0, 41, None, None, None),
            (2, "2025-10-01", 1000, 0, 41, 8, "Bo Chen", "collector"),
        ],
    ),
    "daily_portfolio": (
        "snapshot_date = '2025-10-05'",
        [("2025-10-05", 1, 2, 3900, 3900, 3900, 0, 3980)],
    ),
    "portfolio_movement": (
        f"month_end IN ('{JUL}', '{SEP}')",
        [
            (JUL, 1, 300, 5000, 0, 0, 0, 300, 5000),
            (SEP, 1, 5000, 0, 0, 0, 1000, 0, 4000),
        ],
    ),
    "schedule_profile": (
        ALL,
        [
            (2, "2025-08-10", "2026-08-10", 2, 365, 1000, 20, 0),
            (3, "2025-08-20", "2025-09-20", 2, 31, 3500, 20, -500),
        ],
    ),
    "schedule_arrears": (
        IN_SEP,
        [
            (2, SEP, 1000, 41, 500, 500, 0, "2026-08-10"),
            (3, SEP, 3000, 0, 0, 3000, 0, None),
        ],
    ),
    "maturity_ladder": (ALL, [("90+", "2026-08-01", 1, 500, 10, 500)]),
    "vintage_triangle": (
        ALL,
        [(JULY, "new", 1, *[0] * 12), (JULY, "repeat", 1, 0, 0, *[1] * 10)],
    ),
    "early_payment_default": (
        ALL,
        [(JULY, 1200, 1, 2, 1, 0.5), (JULY, 1200, 2, 1, 1, 1)],
    ),
    "never_paid_watchlist": (
        ALL,
        [(2, 1, 1, 1000, 102, "2025-08-10", 1, "Ann  Lee", "Bo Chen", "collector")],
    ),
    "fpd_later_outcome": (
        ALL,
        [(1200, "no", 1, 0, 0, 0, 0), (1200, "yes", 1, 1, 1, 1, 1000)],
    ),
    "originator_risk_flags": (
        ALL,
        [(1, "ann lee", 2, 0, 2, 1, 0.5, None, False, False)],
    ),
    "early_closure_rates": (ALL, [(JULY, 1200, "on_time", 1, 600, 1)]),
    "issuance_stability_index": (
        "feature_name = 'approved_period'",
        [(JULY, "approved_period", 2, 1, 2, 7 / 12 * log(15))],
    ),
    "fpd_weight_of_evidence": (
        "feature_name = 'client_status'",
        [
            ("client_status", "new", 1, 0, log(3), log(3)),
            ("client_status", "repeat", 0, 1, -log(3), log(3)),
        ],
    ),
    "bucket_flows_with_exits": (
        f"month_end IN ('{JUL}', '{LAST}')",
        [
            (JUL, 1200, "1-30", "closed", 1, 300, 0),
            (JUL, 1200, "entry", "0", 2, 0, 5000),
            (LAST, 1200, "0", "missing", 1, 3000, 0),
            (LAST, 1200, "90+", "90+", 1, 1000, 1000),
        ],
    ),
    "default_survival_curve": (
        "default_count + censored_count > 0",
        [("new", 6, 2, 0, 1, 1), ("new", 11, 1, 0, 1, 1), ("repeat", 4, 1, 1, 0, 0)],
    ),
    "roll_rate_backtest": (
        f"month_end <= '{AUG}' AND forecast_error != 0",
        [
            (JUL, 1200, "1-30", 1, 0, -1),
            (JUL, 1200, "exit", 0, 1, 1),
            (AUG, 1200, "0", 1.6, 1, -0.6),
            (AUG, 1200, "1-30", 0.4, 1, 0.6),
        ],
    ),
    "reserve_reconciliation": (
        f"month_end IN ('{AUG}', '{SEP}')",
        [(3, AUG, "no_reserve", 4000, 0, None, None)],
    ),
    "reserve_coverage": (IN_SEP, [(SEP, 1, 4000, 1000, 0, 200, 150, 0.05, 0.2, None)]),
    "reserve_movement": (
        ALL,
        [
            (AUG, 1, 0, 10, 0, 0, 0, 10),
            (SEP, 1, 10, 50, 140, 0, 0, 200),
            (OCT, 1, 200, 0, 0, 0, 200, 0),
        ],
    ),
    "reserve_class_migration": (
        ALL,
        [(SEP, 1, 4, 1, 1), (OCT, 1, None, 1, 1), (OCT, 4, None, 1, 1)],
    ),
    "reserve_reason_breakdown": (
        ALL,
        [
            (AUG, 1, "arrears", 1, 1, 10, 1),
            (SEP, 1, None, 1, 1, 50, 0.25),
            (SEP, 4, "arrears", 1, 1, 150, 0.75),
        ],
    ),
    "officer_timeline": (
        "credit_hub_id = 2",
        [
            (2, "2025-07-10", AUG, 7, "specialist"),
            (2, "2025-10-01", None, 8, "collector"),
        ],
    ),
    "officer_portfolio_ranking": (
        f"month_end = '{OCT}'",
        [
            (OCT, "collector", 8, "Bo Chen", 1, 1000, 1000, 1, 1),
            (OCT, "specialist", 7, "Ann Lee", 1, 3000, 0, 0, 1),
        ],
    ),
    "escalation_delay": (
        ALL,
        [("2025-08-01", 1, 1, 1, 47, 47, 0), ("2025-10-01", 1, 1, 0, None, None, 2900)],
    ),
    "unattended_arrears": (
        ALL,
        [(1, 1, JULY, "2025-07-04", 4), (2, 1, "2025-09-01", SEP, 30)],
    ),
    "customer_credit_sequence": (
        "customer_hub_id = 1",
        [
            (1, 1, "2025-01-10", 1, "new", None, None, 0),
            (2, 1, "2025-07-10", 2, "repeat", 1, 181, 0),
        ],
    ),
    "largest_exposures": (
        IN_SEP,
        [(SEP, 1, 3, 1, 3000, 0, 0.75), (SEP, 2, 1, 1, 1000, 41, 0.25)],
    ),
    "borrower_concentration": (IN_SEP, [(SEP, 2, 4000, 0.625, 0.25, 0.75, 1)]),
    "repeat_borrowing_cohorts": (
        "cohort_month = '2025-01-01' AND months_since BETWEEN 5 AND 7",
        [
            ("2025-01-01", 5, 1, 0, 0, 0, 0),
            ("2025-01-01", 6, 1, 1, 1000, 1, 1),
            ("2025-01-01", 7, 1, 0, 0, 1, 1),
        ],
    ),
    "refinancing_chains": (
        ALL,
        [
            (1, None, 1, 0, "2025-01-10", 0),
            (2, 1, 1, 1, "2025-01-10", 1),
            (3, None, 3, 0, "2025-07-20", 0),
        ],
    ),
    "borrower_identity_groups": (
        ALL,
        [
            (1, 1, 3, "new", "new"),
            (2, 1, 3, "repeat", "repeat"),
            (3, 1, 3, "new", "repeat"),
        ],
    ),
}

# Credit 1 defaults, cures while assigned to a lawyer and re-enters arrears; the borrower's credit 2 stays current.
# One of three small, recently disbursed credits becomes delinquent in its second month.
RELAPSE = {
    "credits": [
        credit(1, "2025-01-10"),
        credit(2, "2025-01-20", customer_hub_id=1),
        credit(3, "2026-05-05"),
        credit(4, "2026-05-05"),
        credit(5, "2026-06-05"),
    ],
    "credit_states": [
        state(1, "2025-01-10", owed=800_000),
        state(1, "2025-08-01", owed=800_000, days=95),
        state(1, "2025-09-10", owed=600_000),
        state(1, "2025-10-01", owed=600_000, days=40),
        state(2, "2025-01-20", owed=1_600_000),
        state(3, "2026-05-05"),
        state(3, "2026-06-15", days=31),
        state(4, "2026-05-05"),
        state(5, "2026-06-05"),
    ],
    "officer_history": [assignment(1, 9, "2025-08-05", "2025-09-15", kind=5)],
}
RELAPSE_EXPECTED = {
    "audit_sample": (
        ALL,
        [
            (1, "overdue", 1, 600_000, 600_000, 3),
            (2, "performing", 1, 1_600_000, 1_600_000, 2),
        ],
    ),
    "vintage_projection": (
        "disb_month = '2026-06-01' AND mob <= 1",
        [("2026-06-01", "new", 0, True, 0), ("2026-06-01", "new", 1, False, 0.5)],
    ),
    "cure_and_relapse": (
        "start_month = '2025-08-01'",
        [("2025-08-01", 1200, 1, 0, 1, 40, 1, 1, 1)],
    ),
    "annual_default_rate": (ALL, [(1200, "0", 2, 2_400_000, 1, 800_000, 0.5, 1 / 3)]),
    "default_recovery_curve": (
        "months_after <= 1",
        [(JULY, 0, 1, 800_000, 0, 0), (JULY, 1, 1, 800_000, 200_000, 0.25)],
    ),
    "bucket_forecast": (
        "months_ahead = 1 AND expected_credits > 0",
        [
            (1200, 1, "0", 3 * 14 / 17),
            (1200, 1, "31-60", 2 + 3 * 2 / 17),
            (1200, 1, "90+", 3 / 17),
        ],
    ),
    "collection_effectiveness": (ALL, [("lawyer", 9, 1, 1, 800_000, 200_000, 0.25)]),
    "cross_default_exposure": (
        f"month_end = '{OCT}'",
        [(OCT, 1, 2_200_000, 600_000, 1, 1_600_000, 1)],
    ),
    "portfolio_tail_risk": (
        "scope = 'bank'",
        [("bank", None, 5, 2_203_000, 1_101_500, 2_203_000, 2_203_000)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future for each selected report's rows. Reports run concurrently, as one leaves most cores idle."""

    def run_report(name, source, condition):
        return to_sorted_tuples(JOBS[name](spark, source).filter(condition))

    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(run_report, name, source, cases[name][0])
            for tables, cases in (
                (ROLLOVER, ROLLOVER_EXPECTED),
                (RELAPSE, RELAPSE_EXPECTED),
            )
            for source in [
                write_warehouse(tmp_path_factory.mktemp("by_hand"), **tables)
            ]
            for name in selected & cases.keys()
        }


@pytest.mark.parametrize("name", ROLLOVER_EXPECTED | RELAPSE_EXPECTED)
def test_report_matches_hand_calculated_rows(results, name):
    _, expected = (ROLLOVER_EXPECTED | RELAPSE_EXPECTED)[name]
    actual = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in results[name].result()
    ]
    assert actual == [pytest.approx(row) for row in expected]
