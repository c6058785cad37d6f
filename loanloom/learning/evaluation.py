"""Evaluation metrics for predicted probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanloom.functions.measures import ratio
from loanloom.operators.running import with_running_aggregates


def compute_ranking_metrics(
    scored_df: DataFrame, group_col: str, label_col: str, probability_col: str
) -> DataFrame:
    """Compute ROC AUC, Gini, Kolmogorov-Smirnov distance, Brier score and means per group of labelled rows.

    The ranking is exact: only equal probabilities tie.
    """
    score_counts_df = (
        scored_df.filter(col(label_col).isNotNull())
        .groupBy(group_col, col(probability_col).alias("level"))
        .agg(
            F.sum(label_col).alias("events"), F.sum(1 - col(label_col)).alias("others")
        )
    )
    score = col("level")
    positives = col("events")
    negatives = col("others")
    cdf_distance = F.abs(
        ratio("events_before", "events_total") - ratio("others_before", "others_total")
    )
    negatives_below = col("others_before") + negatives / 2
    row_count = F.sum(positives + negatives)
    return (
        with_running_aggregates(
            score_counts_df,
            [group_col],
            ["level"],
            {"events": positives, "others": negatives},
        )
        .groupBy(group_col)
        .agg(
            row_count.alias("row_count"),
            ratio(F.sum(positives), row_count).alias("mean_label"),
            ratio(F.sum((positives + negatives) * score), row_count).alias(
                "mean_probability"
            ),
            ratio(
                F.sum(positives * (1 - score) ** 2 + negatives * score**2), row_count
            ).alias("brier_score"),
            F.max(cdf_distance).alias("ks_distance"),
            ratio(
                ratio(F.sum(positives * negatives_below), F.sum(positives)),
                F.sum(negatives),
            ).alias("auc"),
        )
        .withColumn("gini", 2 * col("auc") - 1)
    )
