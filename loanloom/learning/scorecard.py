"""Scorecards: logistic regression on binned features, stored as a human-readable table of points."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat_ws,
    exp,
    inline,
    lit,
    struct,
    when,
)

from loanloom.functions.measures import clamp, coalesce_zero
from loanloom.operators.grids import union_all
from loanloom.operators.joins import lookup
from loanloom.scratch import cached, materialize
from loanloom.sinks.tables import StoredTable

# Features with up to this many bins in total are fitted jointly, which needs a bins-by-bins matrix in each task.
# High-cardinality features, such as names, get per-bin updates between joint fits. Every bin is fitted either way.
JOINT_BINS = 1024
# Coordinate descent stops when no step changes a bin's points by more than this.
CONVERGENCE_TOLERANCE = 0.005
# Rounding the points removes noise caused by floating-point summation order.
POINT_DECIMALS = 6

_BIN_COLUMNS = ["feature", "bin", "cases", "events", "points"]


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return the bin label for a number, using the ascending ``edges`` as inclusive upper bounds. Null stays null."""
    label = when(value > edges[-1], f">{edges[-1]}")
    for edge in edges:
        label = label.when(value <= edge, f"<={edge}")
    return label


@dataclass(frozen=True)
class Scorecard:
    """A model of an event's log-odds as ``base_points`` plus the points of one bin per feature.

    Every feature value, including null, is a bin, and ``bin_counts`` holds the number of bins per feature.
    ``bins`` has one row per ``feature`` and ``bin``, with its training ``cases`` and ``events`` and its ``points``.
    """

    bin_counts: Mapping[str, int]
    base_points: float
    bins: DataFrame

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str], prior_std: float
    ) -> "Scorecard":
        """Fit a scorecard on rows that hold the features, a count of ``cases`` and the ``events`` among them.

        ``prior_std`` is the standard deviation of the Gaussian prior on the points. It shrinks bins with
        few cases towards 0, and has less effect as the data grows. The input is scanned once: rows with
        the same bins are aggregated, and the solver iterates over the aggregates.
        """
        binned = materialize(rows.groupBy(*features).agg(*_case_and_event_sums()))
        row_bins = array(
            *[
                struct(lit(name).alias("feature"), _bin(name).alias("bin"))
                for name in features
            ]
        )
        by_bin = binned.select(inline(row_bins), "cases", "events").groupBy(
            "feature", "bin"
        )
        bins = materialize(
            by_bin.agg(*_case_and_event_sums()).withColumn("points", lit(0.0))
        )
        totals = (
            bins.groupBy("feature")
            .agg(F.count("*").alias("bins"), *_case_and_event_sums())
            .collect()
        )
        counts = dict.fromkeys(features, 0) | {row.feature: row.bins for row in totals}
        cases, events = (totals[0].cases, totals[0].events) if totals else (0, 0)
        base_points = math.log((events + 0.5) / (cases - events + 0.5))
        if 0 < events < cases:
            base_points, bins = _fit_coordinate_descent(
                cls(counts, base_points, bins),
                binned,
                prior_std,
                events * (1 - events / cases),
            )
        return cls(
            counts,
            round(base_points, POINT_DECIMALS),
            bins.withColumn("points", F.round("points", POINT_DECIMALS)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        table = StoredTable(spark, path)
        return cls(table.notes["bin_counts"], table.notes["base_points"], table.read())

    def save(self, spark: SparkSession, path: str) -> None:
        StoredTable(spark, path).overwrite(
            self.bins, bin_counts=self.bin_counts, base_points=self.base_points
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the event ``probability`` and each feature's contribution, ``<feature>_points``. Unseen bins score 0."""
        for name, count in self.bin_counts.items():
            rows = _join_bin_points(
                rows, name, self.bins.filter(col("feature") == name), count
            )
        return rows.withColumn(
            "probability", _probability(self.base_points, list(self.bin_counts))
        )


def _case_and_event_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("cases", "events")]


def _bin(feature: str) -> Column:
    return concat_ws(": ", lit(feature), col(feature).cast("string"))


def _sum_of_points(features: Sequence[str]) -> Column:
    return sum((col(f"{name}_points") for name in features), lit(0.0))


def _probability(base_points: float, features: Sequence[str]) -> Column:
    return 1 / (1 + exp(-base_points - _sum_of_points(features)))


def _join_bin_points(
    rows: DataFrame, feature: str, bins: DataFrame, bin_count: int
) -> DataFrame:
    keyed = rows.withColumn("_bin", _bin(feature))
    points = bins.select("bin", "points").toDF("_bin", "_points")
    if bin_count <= JOINT_BINS:
        joined = keyed.join(broadcast(points), "_bin", "left")
    else:
        joined = lookup(materialize(keyed), points, ["_bin"])
    return joined.withColumn(f"{feature}_points", coalesce_zero("_points")).drop(
        "_bin", "_points"
    )


def _fit_coordinate_descent(
    start: Scorecard, binned: DataFrame, prior_std: float, variance: float
) -> tuple[float, DataFrame]:
    """Return the maximum a posteriori (MAP) base points and bins, fitted by block coordinate descent."""
    counts = start.bin_counts
    base_points = start.base_points
    by_size = sorted(counts, key=counts.get)
    joint = [
        name
        for name, total in zip(by_size, accumulate(map(counts.get, by_size)))
        if total <= JOINT_BINS
    ]
    joint_bins = start.bins.filter(col("feature").isin(joint))
    high_cardinality = {
        name: start.bins.filter(col("feature") == name)
        for name in by_size[len(joint) :]
    }
    rows = binned.withColumns({f"{name}_points": lit(0.0) for name in high_cardinality})
    while True:
        if joint:
            # The solver scales the penalty by the total variance of the rows.
            penalty = 1 / (prior_std**2 * variance)
            base_points, joint_bins = _fit_joint_bins(
                rows, joint, joint_bins, _sum_of_points(list(high_cardinality)), penalty
            )
        for name in joint if high_cardinality else ():
            rows = _join_bin_points(rows, name, joint_bins, counts[name])
        max_change = 0.0
        for name in high_cardinality:
            updated_bins = materialize(
                _newton_step(rows, name, _probability(base_points, by_size), prior_std)
            )
            # Centre the feature's points and move their mean into the base points, which have no prior.
            mean, max_step = updated_bins.agg(
                avg("points"), F.max(F.abs("step"))
            ).first()
            high_cardinality[name] = updated_bins.withColumn(
                "points", col("points") - mean
            ).select(*_BIN_COLUMNS)
            rows = _join_bin_points(rows, name, high_cardinality[name], counts[name])
            base_points = base_points + mean
            max_change = max(max_change, max_step)
        if max_change <= CONVERGENCE_TOLERANCE:
            return base_points, union_all([joint_bins, *high_cardinality.values()])
        rows = materialize(rows)


def _newton_step(
    rows: DataFrame, feature: str, probability: Column, prior_std: float
) -> DataFrame:
    """Apply one clipped Newton ``step`` to a feature's bins. They share no rows, so all can be updated at once."""
    expected = col("cases") * probability
    points = F.max(f"{feature}_points")
    gradient = F.sum(col("events") - expected) - points / prior_std**2
    step = clamp(
        gradient / (F.sum(expected * (1 - probability)) + 1 / prior_std**2), -2, 2
    )
    by_bin = rows.groupBy(lit(feature).alias("feature"), _bin(feature).alias("bin"))
    return by_bin.agg(
        *_case_and_event_sums(), (points + step).alias("points"), step.alias("step")
    )


def _fit_joint_bins(
    rows: DataFrame,
    features: Sequence[str],
    bins: DataFrame,
    offset: Column,
    penalty: float,
) -> tuple[float, DataFrame]:
    """Jointly fit the base points and up to ``JOINT_BINS`` bins, with the other features' points as ``offset``."""
    table = bins.drop("points").toArrow().sort_by("bin")
    encoder = CountVectorizerModel.from_vocabulary(
        table["bin"].to_pylist(), inputCol="bins", outputCol="features"
    )
    label = col("events") / col("cases")
    examples = rows.select(
        array(*map(_bin, features)).alias("bins"),
        label.alias("label"),
        "cases",
        offset.alias("offset"),
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="cases",
        offsetCol="offset",
        regParam=penalty,
        tol=1e-3,
    )
    with cached(vectors := encoder.transform(examples).drop("bins")):
        model = regression.fit(vectors)
    fitted = table.append_column("points", pa.array(model.coefficients.toArray()))
    return model.intercept, rows.sparkSession.createDataFrame(fitted).coalesce(1)
