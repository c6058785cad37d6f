"""Tests for sketches, bootstrap resampling and Markov chains against brute-force reference results."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from loanloom import jobs
from loanloom.config import DEFAULTS
from loanloom.functions.markov import hitting_probabilities, transition_matrix
from loanloom.plans.arrears.flows import markov_states
from tests.compare import run_plain_sql, to_sorted_tuples
from tests.rows import credit, state

STATES = markov_states(DEFAULTS)
WORST_BUCKET_INDEX = STATES.index("90+")


@pytest.fixture(scope="module", params=["large sample", "hostile"])
def source(request, samples, hostile):
    return hostile if request.param == "hostile" else samples / "sf0.1"


@pytest.fixture(scope="module")
def book(source):
    active_book = (
        run_plain_sql("active_book", source).to_pandas().fillna({"branch_id": -1})
    )
    return active_book.astype({"principal_balance": float, "over_30": float})


def worst_bucket_probabilities(matrix, num_steps):
    absorbing = matrix.copy()
    absorbing[WORST_BUCKET_INDEX] = np.eye(len(matrix))[WORST_BUCKET_INDEX]
    return np.linalg.matrix_power(absorbing, num_steps)[:, WORST_BUCKET_INDEX]


def product_matrices(source):
    probabilities = run_plain_sql("bucket_chances", source).to_pandas()
    return {
        product: transitions.pivot(index="origin", columns="goal", values="chance")
        .reindex(STATES, columns=STATES)
        .fillna(0)
        for product, transitions in probabilities.groupby("product_id")
    }


def test_approx_borrower_counts_are_close_to_exact_counts(spark, source, book):
    eligible_rows = book[
        book.customer_hub_id.notna() & (book.month_end >= DEFAULTS.first_day)
    ]
    exact_counts = {}
    for period_type, frequency in {
        "month": "M",
        "quarter": "Q",
        "year": "Y-JUN",
    }.items():
        period_starts = pd.PeriodIndex(
            eligible_rows.month_end, freq=frequency
        ).start_time.date
        for start, rows in eligible_rows.groupby(period_starts):
            exact_counts[period_type, start, True, -1] = rows.customer_hub_id.nunique()
            for branch, borrowers in rows.groupby("branch_id").customer_hub_id:
                exact_counts[period_type, start, False, branch] = borrowers.nunique()

    estimates = {
        row[:4]: row[4]
        for row in jobs.approx_active_borrowers(spark, source).fillna(-1).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_balance_quantiles_are_within_rank_error_tolerance(spark, source, book):
    groups = book.groupby(["month_end", "bucket"]).principal_balance
    actual = jobs.approx_balance_quantiles(spark, source).collect()
    assert len(actual) == len(groups)
    for row in actual:
        balances = groups.get_group((row.month_end, row.bucket))
        assert row.credit_count == len(balances)
        assert (float(row.min_balance), float(row.max_balance)) == (
            balances.min(),
            balances.max(),
        )
        for quantile, value in {
            0.5: row.p50_balance,
            0.9: row.p90_balance,
            0.99: row.p99_balance,
        }.items():
            assert (balances < float(value)).sum() <= (quantile + 0.002) * len(
                balances
            ) + 1
            assert (balances <= float(value)).sum() >= (quantile - 0.002) * len(
                balances
            ) - 1


def test_quantiles_preserve_maximum_decimal_balance(spark, warehouse):
    max_balance = Decimal("9999999999999999.99")
    source = warehouse(
        credits=[credit(1)],
        credit_states=[state(1, "2026-06-01", som_balance=max_balance)],
    )
    assert set(jobs.approx_balance_quantiles(spark, source).first()[3:]) == {
        max_balance
    }


def test_bootstrap_error_matches_resampling_with_replacement(spark, source, book):
    groups = book.groupby(["month_end", "branch_id"])
    rng = np.random.default_rng(0)
    actual = jobs.par_bootstrap_error(spark, source).fillna(-1, "branch_id").collect()
    assert len(actual) == len(groups)
    for row in actual:
        credits = groups.get_group((row.month_end, row.branch_id))
        balances = credits.principal_balance.to_numpy()
        at_risk = credits.over_30.to_numpy()
        assert (row.credit_count, row.par30) == (
            len(credits),
            pytest.approx(at_risk.sum() / balances.sum()),
        )
        assert (row.standard_error == 0) == (row.par30 in (0, 1))
        if len(credits) >= 100:
            sample_indices = rng.integers(len(credits), size=(1000, len(credits)))
            expected = np.std(
                at_risk[sample_indices].sum(axis=1)
                / balances[sample_indices].sum(axis=1)
            )
            assert row.standard_error == pytest.approx(expected, rel=0.2)


def test_bootstrap_is_independent_of_partitioning(spark, sample, configure):
    baseline = to_sorted_tuples(jobs.par_bootstrap_error(spark, sample))
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "13")
    assert to_sorted_tuples(jobs.par_bootstrap_error(spark, sample)) == baseline


def test_hitting_probabilities_handle_absorbing_states_and_closed_classes(spark):
    rng = np.random.default_rng(0)
    sparse_counts = rng.integers(1, 9, size=(200, 6, 6)) * (
        rng.random((200, 6, 6)) < 0.3
    )
    chains = spark.createDataFrame(
        [(counts.tolist(),) for counts in sparse_counts], "counts array<array<long>>"
    )
    matrices = chains.select(transition_matrix(col("counts")).alias("matrix"))
    for matrix, actual in matrices.select(
        "matrix", hitting_probabilities(col("matrix"), WORST_BUCKET_INDEX)
    ).collect():
        np.testing.assert_allclose(
            actual, worst_bucket_probabilities(np.array(matrix), 2**20), rtol=1e-8
        )


def test_lifetime_default_probability_matches_long_horizon_limit(spark, source, book):
    matrices = product_matrices(source)
    current_balances = (
        book[book.month_end == DEFAULTS.last_day]
        .groupby(["product_id", "bucket"])
        .principal_balance
    )
    actual = jobs.lifetime_default_probability(spark, source).collect()
    assert {
        (row.product_id, row.bucket): row.credit_count for row in actual
    } == current_balances.size().to_dict()
    for row in actual:
        prob = worst_bucket_probabilities(matrices[row.product_id].to_numpy(), 2**20)[
            STATES.index(row.bucket)
        ]
        balance = current_balances.get_group((row.product_id, row.bucket)).sum()
        np.testing.assert_allclose(
            [row.default_probability, row.expected_default_balance],
            [prob, prob * balance],
        )


def test_expected_loss_uses_stage_horizon_and_booked_reserves(spark, source):
    matrices = product_matrices(source)
    reserves_by_segment = {}
    reserves = [
        row
        for row in run_plain_sql("period_reserves", source).to_pylist()
        if row["month_end"].month == 6
    ]
    segment_by_credit = {
        row["credit_hub_id"]: (row["product_id"], row["bucket"])
        for row in run_plain_sql("active_book", source).to_pylist()
        if row["month_end"] == DEFAULTS.last_day
    }
    for row in reserves:
        segment = segment_by_credit.get(row["credit_hub_id"])
        reserves_by_segment[segment] = reserves_by_segment.get(segment, 0) + (
            row["reserve_summ_n"] or 0
        )

    actual = jobs.expected_credit_loss(spark, source, loss_given_default=0.6).collect()
    assert {(row.product_id, row.bucket) for row in actual} == set(
        segment_by_credit.values()
    )
    for row in actual:
        state_idx = STATES.index(row.bucket)
        prob = worst_bucket_probabilities(
            matrices[row.product_id].to_numpy(), 12 if state_idx < 2 else 2**20
        )[state_idx]
        assert (row.stage, row.reserve_principal) == (
            [1, 1, 2, 2, 3][state_idx],
            reserves_by_segment.get(row[:2], 0),
        )
        assert row.expected_loss == pytest.approx(
            prob * 0.6 * float(row.principal_balance)
        )
        assert row.shortfall == pytest.approx(
            row.expected_loss - float(row.reserve_principal)
        )
