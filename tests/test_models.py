"""Tests for model populations, labels, holdout performance and data leakage."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from loanloom import jobs, read_table
from loanloom.config import DEFAULTS, end_of_month
from loanloom.learning import scorecard
from loanloom.learning.clustering import assign_segments
from loanloom.learning.evaluation import compute_ranking_metrics
from loanloom.learning.scorecard import Scorecard
from loanloom.plans.models.anomalies import SHRINKAGE_CREDITS
from loanloom.plans.models.effects import fit_age_period_cohort_effects
from loanloom.plans.models.segments import SEGMENT_FEATURES
from tests.compare import run_plain_sql, to_sorted_tuples
from tests.hostile import generate_adversarial_tables
from tests.rows import credit, state, write_warehouse

# Minimum ROC AUC for each model to be considered useful.
USEFUL_AUC = {
    "fpd_score_model": 0.62,
    "early_warning_model": 0.72,
    "cure_propensity_model": 0.57,
}


def area_under_curve(labels, scores):
    events = labels.sum()
    return (scores.rank()[labels == 1].sum() - events * (events + 1) / 2) / (
        events * (len(labels) - events)
    )


@pytest.mark.parametrize("name", USEFUL_AUC)
def test_models_meet_minimum_holdout_auc_and_are_calibrated(
    spark, samples, target, name
):
    scores = jobs.JOBS[name](spark, samples / "sf0.1", target=target).toPandas()
    train, test = (scores[scores.data_split == split] for split in ("train", "test"))
    probability_col = scores.columns[-1]
    auc = area_under_curve(test.label, test[probability_col])
    assert auc >= USEFUL_AUC[name]
    assert train[probability_col].mean() == pytest.approx(train.label.mean(), rel=0.01)

    metrics = (
        read_table(spark, target / name / "measures")
        .where("data_split = 'test'")
        .first()
    )
    assert (metrics.row_count, metrics.auc) == (
        len(test),
        pytest.approx(auc, abs=1e-12),
    )


def test_fpd_model_scores_all_mart_credits_without_target_leakage(
    spark, hostile, warehouse
):
    def get_split_and_label(row):
        if not row["first_pay_date"] or row["first_pay_date"] > date(2026, 6, 15):
            return "score", None
        return "train" if row["disb_date"] < date(2026, 2, 1) else "test", int(
            row["fpd"] == "yes"
        )

    scores = jobs.fpd_score_model(spark, hostile)
    mart = run_plain_sql("first_payment_default", hostile).to_pylist()
    expected = {row["credit_id"]: get_split_and_label(row) for row in mart}
    assert to_sorted_tuples(scores, "credit_id", "data_split", "label") == sorted(
        (key, *rest) for key, rest in expected.items()
    )

    # Mark the latest non-training credit as severely overdue in every state, including those before disbursement.
    tables = generate_adversarial_tables(seed=1)
    non_training = [
        row
        for row in tables["credits"]
        if expected.get(row["credit_id"], ["train"])[0] != "train"
    ]
    latest_credit = max(non_training, key=lambda row: row["disb_date"])
    for row in tables["credit_states"]:
        if row["credit_hub_id"] == latest_credit["credit_hub_id"]:
            row["overdue_days"] = 999
    for row in tables["credits"]:
        row["close_date"] = None
    rescored = jobs.fpd_score_model(spark, warehouse(**tables))
    assert to_sorted_tuples(
        rescored, "credit_id", "fpd_probability"
    ) == to_sorted_tuples(scores, "credit_id", "fpd_probability")


def test_early_warning_labels_use_three_month_horizon(spark, hostile):
    snapshots = run_plain_sql("month_end_portfolio", hostile).to_pylist()
    portfolio = {(row["credit_hub_id"], row["month_end"]): row for row in snapshots}
    splits = dict(
        zip(
            DEFAULTS.book_month_ends,
            ["train"] * 4 + [None] * 2 + ["test"] * 4 + [None] * 2 + ["score"],
        )
    )

    def is_over_30_dpd(key, day):
        return (portfolio.get((key, day), {}).get("overdue_days") or 0) > 30

    def get_label(key, day):
        return (
            None
            if splits[day] == "score"
            else int(any(is_over_30_dpd(key, end_of_month(day, n)) for n in (1, 2, 3)))
        )

    expected = [
        (key, str(day), splits[day], get_label(key, day))
        for (key, day), row in portfolio.items()
        if row["active"] and splits[day] and not is_over_30_dpd(key, day)
    ]
    assert to_sorted_tuples(
        jobs.early_warning_model(spark, hostile).drop("risk_probability")
    ) == sorted(expected)


def test_cure_labels_match_delinquency_episodes(spark, hostile):
    def get_split_and_label(start, end):
        if start >= date(2026, 6, 1):
            return "score", None
        return "train" if start < date(2026, 1, 1) else "test", int(
            end is not None and (end - start).days <= 30
        )

    expected = [
        (
            row["credit_hub_id"],
            row["episode_no"],
            *get_split_and_label(row["start_date"], row["end_date"]),
        )
        for row in run_plain_sql("delinquency_episodes", hostile).to_pylist()
        if row["start_date"] <= DEFAULTS.last_day
    ]
    assert to_sorted_tuples(
        jobs.cure_propensity_model(spark, hostile).drop("cure_probability")
    ) == sorted(expected)


@pytest.mark.parametrize("job", [jobs.early_warning_model, jobs.cure_propensity_model])
def test_future_states_do_not_leak_into_scores(spark, sample, tmp_path, job):
    def collect_scores(source):
        scores = job(spark, source)
        comparable_scores = (
            scores.where("month_end < '2026-03-01'")
            if "month_end" in scores.columns
            else scores
        )
        return set(to_sorted_tuples(comparable_scores.drop("label")))

    credits, states = (
        [
            row.asDict()
            for row in spark.read.parquet(str(sample / f"{name}.parquet")).collect()
        ]
        for name in ("credits", "credit_states")
    )
    february_source = write_warehouse(
        tmp_path,
        credits=[row | {"close_date": None} for row in credits],
        credit_states=[
            row for row in states if (row["valid_from"] or date.min) < date(2026, 3, 1)
        ],
    )
    february_scores = collect_scores(february_source)
    assert len(february_scores) > 100 and february_scores <= collect_scores(sample)


def test_scorecard_recovers_known_odds_after_save_and_load(spark, target):
    rows = [("a", 10**6, 500_000), ("b", 10**6, 100_000), (None, 10**6, 10_000)]
    model = Scorecard.fit(
        spark.createDataFrame(rows, "kind string, cases long, events long"),
        ["kind"],
        1.0,
    )
    model.save(spark, str(target))
    unscored = spark.createDataFrame(
        [("a",), ("b",), (None,), ("unseen",)], "kind string"
    )
    actual = dict(
        to_sorted_tuples(
            Scorecard.load(spark, str(target)).score(unscored), "kind", "probability"
        )
    )
    assert actual.pop("unseen") == pytest.approx(1 / (1 + math.exp(-model.base_points)))
    assert actual == pytest.approx({"a": 0.5, "b": 0.1, None: 0.01}, rel=0.001)


def test_scorecard_fits_single_class_data(spark):
    df = spark.createDataFrame([("a", 9, 0)], "kind string, cases long, events long")
    assert Scorecard.fit(df, ["kind"], 1.0).score(
        df
    ).first().probability == pytest.approx(0.05, abs=1e-6)


def test_scorecard_detects_risky_category_in_high_cardinality_feature(cluster):
    baseline_df = cluster.range(5000).selectExpr(
        "id AS officer", "id % 7 AS branch", "100 AS cases", "5 AS events"
    )
    df = baseline_df.union(cluster.sql("SELECT -1, 0, 99, 90"))
    scores = dict(
        to_sorted_tuples(
            Scorecard.fit(df, ["officer", "branch"], 0.3).score(df),
            "officer",
            "probability",
        )
    )
    assert scores.pop(-1) == pytest.approx(0.556, abs=0.005)
    assert max(scores.values()) < 0.051


@pytest.mark.parametrize("joint_bins", [0, 5])
def test_per_bin_solution_matches_joint_solution(spark, monkeypatch, joint_bins):
    df = spark.range(120).selectExpr(
        "id", "id % 40 AS officer", "id % 3 AS term", "50 AS cases"
    )
    df = df.withColumn("events", expr("5 + officer % 9 + 2 * term + id % 2"))

    def fit_and_score():
        return dict(
            to_sorted_tuples(
                Scorecard.fit(df, ["officer", "term"], 0.3).score(df),
                "id",
                "probability",
            )
        )

    joint_scores = fit_and_score()
    monkeypatch.setattr(scorecard, "JOINT_BINS", joint_bins)
    assert fit_and_score() == pytest.approx(joint_scores, rel=0.01)


def test_ranking_metrics_are_exact_for_near_zero_scores(spark):
    scored = spark.range(40).selectExpr(
        "'test' AS part", "int(id >= 30) AS label", "id * 1e-9 AS chance"
    )
    assert to_sorted_tuples(
        compute_ranking_metrics(scored, "part", "label", "chance"),
        "auc",
        "gini",
        "ks_distance",
    ) == [(1, 1, 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segmentation_has_low_inertia_and_assigns_credits_to_nearest_centroid(
    spark, samples, target, scale
):
    credits = jobs.repayment_behaviour_segments(
        spark, samples / scale, target=target
    ).toPandas()
    points = credits[list(SEGMENT_FEATURES)].to_numpy()
    centroids = credits.groupby("segment")[list(SEGMENT_FEATURES)].mean().to_numpy()
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert sorted(credits.segment.unique()) == list(range(6))
    assert (
        distances[range(len(points)), credits.segment].sum()
        <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert (distances.argmin(axis=1) == credits.segment).mean() >= 0.99

    stored_centroids = (
        read_table(spark, target / "repayment_segment_centres")
        .toPandas()
        .sort_values("segment")
    )
    np.testing.assert_allclose(stored_centroids[list(SEGMENT_FEATURES)], centroids)


def test_segment_features_match_reference_and_assignments_are_deterministic(
    spark, hostile, configure
):
    actual = to_sorted_tuples(jobs.repayment_behaviour_segments(spark, hostile))
    portfolio = (
        run_plain_sql("active_book", hostile)
        .to_pandas()
        .fillna({"overdue_days": 0})
        .sort_values("month_end")
    )
    expected = {
        key: (
            (history.overdue_days > 0).mean(),
            np.clip(history.overdue_days.max(), 0, 180) / 180,
            float(history.principal_balance.iloc[-1] / history.principal_balance.max()),
        )
        for key, history in portfolio.groupby("credit_hub_id")
        if len(history) >= 3
    }
    assert [row[0] for row in actual] == list(expected)
    np.testing.assert_allclose([row[1:4] for row in actual], list(expected.values()))

    configure("spark.sql.adaptive.enabled", "false")
    assert to_sorted_tuples(jobs.repayment_behaviour_segments(spark, hostile)) == actual


def test_segmentation_handles_fewer_distinct_points_than_segments(spark):
    points = spark.createDataFrame([(0.0,), (0.0,), (1.0,)], "x double")
    assert to_sorted_tuples(assign_segments(points, ["x"], 6)) == [
        (0.0, 0),
        (0.0, 0),
        (1.0, 1),
    ]


def test_segmentation_iterates_until_convergence(spark, monkeypatch):
    monkeypatch.setattr("loanloom.learning.clustering.SETTLED_SHARE", 0)
    actual = assign_segments(
        spark.range(300).selectExpr("pow(id / 300, 3) AS x"), ["x"], 3
    ).toPandas()
    distances = np.abs(
        actual.x.to_numpy()[:, None] - actual.groupby("segment").x.mean().to_numpy()
    )
    assert (distances.argmin(axis=1) == actual.segment).all()


def test_age_period_cohort_model_separates_cohort_and_period_effects(spark):
    def make_cell(cohort, age):
        odds = 0.01 * (2 if cohort == 4 else 1) * (3 if cohort + age == 9 else 1)
        disb_month = date(2025, cohort, 1)
        return (
            disb_month,
            age,
            end_of_month(disb_month, age),
            100_000,
            int(100_000 * odds / (1 + odds)),
        )

    cells = [
        make_cell(cohort, age)
        for cohort in range(1, 12)
        for age in range(1, 13 - cohort)
    ]
    schema = "disb_month date, mob int, month_end date, at_risk_count long, new_arrears_count long"
    actual = fit_age_period_cohort_effects(
        spark.createDataFrame(cells, schema)
    ).toPandas()
    np.testing.assert_allclose(actual.fitted_rate, actual.observed_rate, rtol=0.01)

    def detrend_effects(dimension, effect_col):
        """Divide each level's effect by the geometric mean of its neighbours, cancelling any log-linear trend."""
        log_effects = np.log(actual.groupby(dimension)[effect_col].first())
        return np.exp(
            log_effects - (log_effects.shift(1) + log_effects.shift(-1)) / 2
        ).dropna()

    assert detrend_effects("disb_month", "cohort_effect")[
        date(2025, 4, 1)
    ] == pytest.approx(2, rel=0.02)
    assert detrend_effects("month_end", "period_effect")[
        date(2025, 9, 30)
    ] == pytest.approx(3, rel=0.02)
    np.testing.assert_allclose(detrend_effects("mob", "age_effect"), 1, rtol=0.02)


def test_age_period_cohort_risk_set_is_credits_performing_at_month_start(
    spark, hostile
):
    over_30_flags = {
        (row["credit_hub_id"], row["disb_month"], row["month_end"]): row["over_30"] > 0
        for row in run_plain_sql("active_book", hostile).to_pylist()
        if date(2025, 6, 1) <= (row["disb_date"] or date.min) <= row["month_end"]
    }
    outcomes = defaultdict(list)
    for (key, cohort, month_end), was_over_30 in over_30_flags.items():
        next_month_end = end_of_month(month_end, 1)
        if not was_over_30 and next_month_end <= DEFAULTS.last_day:
            outcomes[str(cohort), str(next_month_end)].append(
                over_30_flags.get((key, cohort, next_month_end), False)
            )
    expected = sorted(
        (*cell, len(flags), sum(flags)) for cell, flags in outcomes.items()
    )
    actual = jobs.vintage_age_period_cohort(spark, hostile, history_months=13)
    assert (
        to_sorted_tuples(
            actual, "disb_month", "month_end", "at_risk_count", "new_arrears_count"
        )
        == expected
    )


def test_age_period_cohort_model_includes_oldest_cohort(spark, warehouse):
    source = warehouse(
        credits=[credit(1, "2021-03-05")],
        credit_states=[state(1, "2021-03-05", "2021-04-10")],
    )
    assert to_sorted_tuples(
        jobs.vintage_age_period_cohort(spark, source), "disb_month", "mob"
    ) == [("2021-03-01", 1)]


def test_anomaly_requires_deviation_from_both_history_and_peers(spark, warehouse):
    def closes_same_day(office, month, index):
        always_high = office == 1
        bank_wide_spike = month == 3
        is_outlier = (office, month) == (2, 7)
        return index < (
            20
            if always_high or bank_wide_spike or is_outlier
            else 1 + (office + month) % 2
        )

    combinations = [
        (office, month, index)
        for office in range(8)
        for month in range(12)
        for index in range(40)
    ]
    credits = [
        credit(key, str(DEFAULTS.month_ends[month]), office_id=office)
        | {
            "close_date": (
                DEFAULTS.month_ends[month]
                if closes_same_day(office, month, index)
                else None
            )
        }
        for key, (office, month, index) in enumerate(combinations)
    ]
    low_volume = [
        credit(-month, str(day), office_id=9)
        for month, day in enumerate(DEFAULTS.month_ends, start=1)
    ]
    low_volume[0]["close_date"] = low_volume[0]["disb_date"]
    source = warehouse(credits=[*credits, *low_volume, credit(-99, office_id=None)])
    scores = jobs.office_anomaly_scores(spark, source)
    assert to_sorted_tuples(
        scores.where(col("is_anomaly")), "month_end", "office_id", "measure", "value"
    ) == [("2026-02-28", 2, "same_day_rate", 0.5)]


def test_anomaly_scores_match_pandas_reference(spark, hostile):
    actual = (
        jobs.office_anomaly_scores(spark, hostile)
        .where("measure = 'fpd_rate'")
        .toPandas()
    )
    actual = actual.set_index(["office_id", "month_end"]).sort_index()

    mart = run_plain_sql("first_payment_default", hostile).to_pandas()
    defaults = (mart.fpd == "yes").groupby(
        [mart.office_id, mart.disb_date.map(end_of_month)]
    )
    counts = defaults.size() + SHRINKAGE_CREDITS
    overall_rate = defaults.sum().sum() / defaults.size().sum()
    arcsine_rate = np.arcsin(
        np.sqrt((defaults.sum() + SHRINKAGE_CREDITS * overall_rate) / counts)
    )
    np.testing.assert_allclose(actual.value, defaults.mean())
    for level, score in enumerate([actual.own_score, actual.peer_score]):
        deviation = arcsine_rate - arcsine_rate.groupby(level=level).transform("median")
        scale = np.maximum(
            1.4826 * deviation.abs().groupby(level=level).transform("median"),
            0.5 / np.sqrt(counts),
        )
        np.testing.assert_allclose(score, deviation / scale, atol=1e-12)
