"""Delinquency episodes, time to cure and relapse rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, datediff, lead, median

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import in_period, month_start
from loanloom.functions.measures import ratio
from loanloom.plans.book.episodes import eligible_episodes
from loanloom.sources.warehouse import Source, open_warehouse

RELAPSE_DAYS = 90


def delinquency_episodes(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Split each credit's full history into delinquency episodes, with their dates, peak and outcome.

    An episode ends at the first state with no overdue days: ``repaid`` if no principal is outstanding,
    otherwise ``cured``. Until then it is ``open``; a gap in the state history does not end it.
    """
    return eligible_episodes(open_warehouse(spark, source), config).select(
        "credit_hub_id",
        "episode_no",
        "start_date",
        "end_date",
        col("opening_principal_balance").alias("opening_balance"),
        "peak_overdue_days",
        "outcome",
    )


def cure_and_relapse(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Summarize episode durations, cures and relapses by start month and product.

    A cure counts as relapsed if the credit is delinquent again within 90 days, even after the period ends.
    """
    credit_window = Window.partitionBy("credit_hub_id").orderBy("episode_no")
    duration_days = datediff("end_date", "start_date")
    is_cured = col("outcome") == "cured"
    return (
        eligible_episodes(open_warehouse(spark, source), config)
        .withColumn(
            "days_to_next", datediff(lead("start_date").over(credit_window), "end_date")
        )
        .filter(in_period("start_date", config))
        .groupBy(month_start("start_date").alias("start_month"), "product_id")
        .agg(
            count("*").alias("episode_count"),
            count_if(duration_days <= 30).alias("ended_in_30"),
            count_if(duration_days <= 90).alias("ended_in_90"),
            # Spark keeps one counter per distinct duration, so the date range bounds this exact median's memory use.
            median(duration_days).alias("median_days"),
            count_if(is_cured).alias("cured_count"),
            count_if(is_cured & (col("days_to_next") <= RELAPSE_DAYS)).alias(
                "relapsed_count"
            ),
        )
        .withColumn("relapse_rate", ratio("relapsed_count", "cured_count"))
    )
