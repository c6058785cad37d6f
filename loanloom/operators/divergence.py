"""Divergence between the feature distributions of two populations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

# Additive smoothing for every count; keeps the log ratio finite when a bin is empty in one population.
SMOOTHING = 0.5


def feature_bins(
    df: DataFrame, id_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``feature_cols`` into ``feature_name`` and a string ``bin_value``, keeping ``id_cols``."""
    cast_df = df.select(*id_cols, *[col(name).cast("string") for name in feature_cols])
    return cast_df.unpivot(
        list(id_cols), list(feature_cols), "feature_name", "bin_value"
    )


def with_divergence(
    bins: DataFrame, group: Sequence[str], first_col: str, second_col: str
) -> DataFrame:
    """Compare the distributions of two count columns over each group's bins. Assumes low-cardinality bins.

    Adds ``log_ratio``, the bin's weight of evidence (WoE), and ``divergence``, which sums over a group
    to the information value (IV) or population stability index (PSI).
    """
    group_window = Window.partitionBy(*group)
    smoothed_counts = [col(name) + SMOOTHING for name in (first_col, second_col)]
    first_share, second_share = (
        count / F.sum(count).over(group_window) for count in smoothed_counts
    )
    log_ratio = log(first_share / second_share)
    return bins.withColumns(
        {"log_ratio": log_ratio, "divergence": (first_share - second_share) * log_ratio}
    )
