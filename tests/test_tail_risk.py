"""Validate simulated default tail quantiles against the exact distribution for a homogeneous portfolio."""

from math import comb, sqrt
from statistics import NormalDist, fmean

import pytest

from loanloom import jobs
from tests.rows import credit, state

STANDARD_NORMAL = NormalDist()


def default_count_cdf(max_defaults, credit_count, default_probability):
    systematic_factors = [
        STANDARD_NORMAL.inv_cdf((step + 0.5) / 1000) for step in range(1000)
    ]
    conditional_pds = [
        STANDARD_NORMAL.cdf(
            (STANDARD_NORMAL.inv_cdf(default_probability) - sqrt(0.15) * factor)
            / sqrt(0.85)
        )
        for factor in systematic_factors
    ]
    binomial_coefficients = [
        float(comb(credit_count, count)) for count in range(max_defaults + 1)
    ]
    return fmean(
        sum(
            coefficient * p**count * (1 - p) ** (credit_count - count)
            for count, coefficient in enumerate(binomial_coefficients)
        )
        for p in conditional_pds
    )


@pytest.mark.parametrize("simulated_borrowers", [20, 1000])
def test_quantiles_match_one_factor_model(spark, warehouse, simulated_borrowers):
    states = [state(key, "2025-01-01") for key in range(600)] + [
        state(key, "2026-01-01", days=91) for key in range(30)
    ]
    source = warehouse(
        credits=[credit(key, "2025-01-01") for key in range(600)], credit_states=states
    )
    branch, bank = jobs.portfolio_tail_risk(
        spark, source, simulated_borrowers=simulated_borrowers
    ).collect()
    assert branch[2:] == bank[2:]
    assert (bank.credit_count, bank.expected_default_balance) == (
        570,
        pytest.approx(0.05 * 570_000),
    )
    for balance, confidence_level, tolerance in (
        (bank.p95_default_balance, 0.95, 0.01),
        (bank.p99_default_balance, 0.99, 0.005),
    ):
        assert (
            default_count_cdf(int((100 * balance - 1) // 100_000), 570, 0.05)
            <= confidence_level + tolerance
        )
        assert (
            default_count_cdf(int(balance // 1000), 570, 0.05)
            >= confidence_level - tolerance
        )
