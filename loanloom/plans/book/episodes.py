"""Delinquency episodes: runs of consecutive observations in which a credit is overdue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lag, when

from loanloom.config import ReportConfig
from loanloom.functions.measures import is_overdue_beyond
from loanloom.plans.book.credits import eligible_credits
from loanloom.plans.book.states import prefilter_delinquent_states, get_observations
from loanloom.sources.warehouse import Warehouse


def build_arrears_episodes(observations: DataFrame) -> DataFrame:
    """Return one row per credit and ``episode_no``, with its dates, peak overdue days and outcome.

    Each value of the episode's first observation is kept as ``opening_<name>``. The episode ends at the
    first observation that is not overdue. A credit has at most one observation per day, which bounds
    the window partition size.
    """
    credit_window = Window.partitionBy("credit_hub_id").orderBy("valid_from")
    is_overdue = is_overdue_beyond(0)
    was_overdue = col("was_overdue")
    is_episode_start = is_overdue & ~was_overdue
    value_cols = observations.drop("credit_hub_id", "valid_from").columns
    outcome = (
        when(isnull("end_date"), "open")
        .when(col("closing_balance") <= 0, "repaid")
        .otherwise("cured")
    )
    return (
        observations.withColumn(
            "was_overdue", lag(is_overdue, default=False).over(credit_window)
        )
        .filter(is_overdue | was_overdue)
        .withColumn(
            "episode_no", count_if(is_episode_start).over(credit_window).cast("int")
        )
        .groupBy("credit_hub_id", "episode_no")
        .agg(
            F.min("valid_from").alias("start_date"),
            F.max(when(~is_overdue, col("valid_from"))).alias("end_date"),
            F.max(when(~is_overdue, col("principal_balance"))).alias("closing_balance"),
            F.max("overdue_days").alias("peak_overdue_days"),
            *[
                F.max(when(is_episode_start, col(name))).alias(f"opening_{name}")
                for name in value_cols
            ],
        )
        .withColumn("outcome", outcome)
    )


def eligible_episodes(tables: Warehouse, config: ReportConfig) -> DataFrame:
    """Return the episodes of eligible credits over the full history, with the credit's columns."""
    episodes = build_arrears_episodes(
        get_observations(prefilter_delinquent_states(tables.credit_states))
    )
    return episodes.join(eligible_credits(tables.credits, config), "credit_hub_id")
