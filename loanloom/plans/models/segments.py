"""Segmentation of credits by repayment behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, max_by

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.measures import clamp, is_overdue_beyond, ratio
from loanloom.learning.clustering import assign_segments
from loanloom.plans.book.month_ends import active_book
from loanloom.scratch import materialize
from loanloom.sinks.tables import StoredTable, Target, resolve_target_folder
from loanloom.sources.warehouse import Source, open_warehouse

SEGMENT_FEATURES = ("overdue_share", "severity", "remaining_share")
MINIMUM_MONTHS = 3
# Severity reaches its maximum at this many overdue days.
OVERDUE_DAYS_CAP = 180


def repayment_behaviour_segments(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
    segments: int = 6,
) -> DataFrame:
    """Cluster credits by delinquency frequency, delinquency severity and share of principal remaining.

    This allows a separate treatment strategy per segment. Credits active at fewer than three month ends
    are excluded. Segment centroids and sizes are written to ``repayment_segment_centres``.
    """
    features_df = materialize(
        active_book(open_warehouse(spark, source), config)
        .groupBy("credit_hub_id")
        .agg(
            count("*").alias("months"),
            ratio(count_if(is_overdue_beyond(0)), count("*")).alias("overdue_share"),
            (
                clamp(F.max("overdue_days"), 0, OVERDUE_DAYS_CAP) / OVERDUE_DAYS_CAP
            ).alias("severity"),
            ratio(
                max_by("principal_balance", "month_end"), F.max("principal_balance")
            ).alias("remaining_share"),
        )
        .filter(col("months") >= MINIMUM_MONTHS)
        .drop("months")
    )
    segmented = assign_segments(features_df, SEGMENT_FEATURES, segments)
    centroids = segmented.groupBy("segment").agg(
        count("*").alias("credit_count"),
        *[avg(feature).alias(feature) for feature in SEGMENT_FEATURES],
    )
    StoredTable(
        spark, f"{resolve_target_folder(spark, target)}/repayment_segment_centres"
    ).overwrite(centroids)
    return segmented
