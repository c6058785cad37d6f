"""Flows between delinquency buckets, including entries and exits, and a roll rate backtest."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import month_index
from loanloom.functions.measures import coalesce_zero, ratio, total
from loanloom.operators.transitions import pair_consecutive_months
from loanloom.plans.book.month_ends import active_book
from loanloom.sources.warehouse import Source, open_warehouse


def bucket_flows_with_exits(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Compute monthly flows between buckets per product, including the entries and exits that roll rates omit.

    ``from_state`` is ``entry`` if the credit was not active in the previous month. On exit, ``to_state`` is
    ``closed``, or ``missing`` if the absence is unexplained. Each month's inflows thus equal the next month's outflows.
    """
    book = active_book(open_warehouse(spark, source), config, "bucket")
    exit_state = when(col("close_date") <= col("month_end"), "closed").otherwise(
        "missing"
    )
    return (
        pair_consecutive_months(
            book, "credit_hub_id", ["bucket", "principal_balance"], config.month_ends
        )
        .groupBy(
            "month_end",
            "product_id",
            coalesce("before.bucket", lit("entry")).alias("from_state"),
            coalesce("now.bucket", exit_state).alias("to_state"),
        )
        .agg(
            count("*").alias("credit_count"),
            total("before.principal_balance").alias("opening_balance"),
            total("now.principal_balance").alias("closing_balance"),
        )
    )


def roll_rate_backtest(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Forecast monthly bucket counts per product from the trailing year's transitions and compare with actuals.

    The lookback is as long as the report period, as in ``bucket_forecast``, so this measures that forecast's
    reliability: a ``forecast_error`` with a persistent sign indicates that the product's roll rates are
    drifting. Credits that enter during a month are excluded from both its forecast and its actuals.
    """
    lookback_months = len(config.month_ends)
    target_states = explode(lit(markov_states(config)))
    transitions = (
        bucket_flows_with_exits(spark, source, config.with_lead_in(lookback_months))
        .filter(col("from_state") != "entry")
        .withColumn("forecast_state", target_states)
        .groupBy("month_end", "product_id", "from_state", "forecast_state")
        .agg(
            F.sum("credit_count").alias("starting"),
            coalesce_zero(
                F.sum(
                    when(
                        markov_target_state(config) == col("forecast_state"),
                        col("credit_count"),
                    )
                )
            ).alias("moved"),
        )
    )
    lookback_window = (
        Window.partitionBy("product_id", "from_state", "forecast_state")
        .orderBy(month_index("month_end"))
        .rangeBetween(-lookback_months, -1)
    )
    identity_prob = (col("from_state") == col("forecast_state")).cast("double")
    transition_prob = coalesce(
        ratio(
            F.sum("moved").over(lookback_window),
            F.sum("starting").over(lookback_window),
        ),
        identity_prob,
    )
    return (
        transitions.withColumn("expected", col("starting") * transition_prob)
        .filter(col("month_end") > config.opening_month_end)
        .groupBy("month_end", "product_id", "forecast_state")
        .agg(
            F.sum("expected").alias("expected_credits"),
            F.sum("moved").alias("actual_credits"),
        )
        .withColumn("forecast_error", col("actual_credits") - col("expected_credits"))
    )


def markov_states(config: ReportConfig) -> list[str]:
    """Return the Markov chain states: the delinquency buckets followed by ``exit``."""
    return [*config.buckets, "exit"]


def markov_target_state(config: ReportConfig) -> Column:
    """Map a flow's ``to_state`` to one of the ``markov_states``."""
    return when(col("to_state").isin(config.buckets), col("to_state")).otherwise("exit")
