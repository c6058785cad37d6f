"""Features and training steps shared by all scoring jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from loanloom.functions.labels import is_true
from loanloom.learning.evaluation import compute_ranking_metrics
from loanloom.learning.scorecard import Scorecard, bucketize
from loanloom.scratch import materialize
from loanloom.sinks.tables import StoredTable

# The prior assumes that a product, office or feature bucket changes the odds by about a third.
PRIOR_STDDEV = 0.3


def credit_features() -> dict[str, Column]:
    """Return feature expressions for the credit attributes known at issue."""
    return {
        "product": col("product_id"),
        "branch": col("branch_id"),
        "office": col("office_id"),
        "term": bucketize(col("approved_period"), (3, 12)),
        "amount": bucketize(col("disbursed_amount"), (20_000, 100_000, 300_000)),
    }


def train_and_score(
    df: DataFrame,
    key: Sequence[str],
    data_split: Column,
    outcome: Column,
    features: Mapping[str, Column],
    probability: str,
    folder: str,
) -> DataFrame:
    """Fit a scorecard on the ``train`` split and apply it to the ``train``, ``test`` and ``score`` splits.

    Writes the ``model``, ``scores`` and ``measures`` tables to ``folder`` and returns the scores.
    The saved model is reloaded before scoring, so the scores match what downstream users would get.
    """
    spark = df.sparkSession
    label = when(data_split != "score", is_true(outcome).cast("int"))
    features_df = materialize(
        df.select(
            *key,
            data_split.alias("data_split"),
            label.alias("label"),
            *[expr.alias(name) for name, expr in features.items()],
        )
    )
    train_df = features_df.filter(col("data_split") == "train").withColumns(
        {"cases": lit(1), "events": col("label")}
    )
    Scorecard.fit(train_df, list(features), PRIOR_STDDEV).save(spark, f"{folder}/model")

    scored = Scorecard.load(spark, f"{folder}/model").score(features_df)
    scores = StoredTable(spark, f"{folder}/scores").overwrite(
        scored.select(
            *key, "data_split", "label", col("probability").alias(probability)
        )
    )
    StoredTable(spark, f"{folder}/measures").overwrite(
        compute_ranking_metrics(scores, "data_split", "label", probability)
    )
    return scores
