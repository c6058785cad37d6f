"""Markov chain forecasts of the current book, based on each product's observed bucket transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.markov import (
    hitting_probabilities,
    hitting_probabilities_within,
    project_state_distribution,
    transition_matrix,
)
from loanloom.functions.measures import coalesce_zero, total
from loanloom.plans.arrears.flows import (
    bucket_flows_with_exits,
    markov_target_state,
    markov_states,
)
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse


def bucket_forecast(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    months: int = 12,
) -> DataFrame:
    """Project the monthly distribution of each product's current credits across the buckets and ``exit``.

    Uses the product's observed monthly transition probabilities and assumes no new credits, so the
    result is the collections workload from the existing book alone.
    """
    current_counts = transform(
        "current", lambda state: coalesce_zero(state["credit_count"]).cast("double")
    )
    expected_by_state = map_from_arrays(lit(markov_states(config)), "expected")
    return (
        _product_transition_matrices(open_warehouse(spark, source), config)
        .filter(array_max(current_counts) > 0)
        .select(
            "product_id",
            posexplode(
                project_state_distribution(current_counts, col("matrix"), months)
            ).alias("step", "expected"),
        )
        .select(
            "product_id",
            (col("step") + 1).alias("months_ahead"),
            explode(expected_by_state).alias("forecast_state", "expected_credits"),
        )
    )


def lifetime_default_probability(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Estimate the probability that a current credit ever reaches the worst bucket, and the expected default balance.

    Derived from the product's observed monthly transition probabilities over an unlimited horizon.
    """
    return default_probabilities(open_warehouse(spark, source), config).select(
        "product_id",
        "bucket",
        "credit_count",
        "principal_balance",
        col("ever").alias("default_probability"),
        (col("ever") * col("principal_balance")).alias("expected_default_balance"),
    )


def default_probabilities(tables: Warehouse, config: ReportConfig) -> DataFrame:
    """Return the current book by product and bucket with 12-month and lifetime probabilities of reaching the worst bucket."""
    matrix = col("matrix")
    worst_bucket_index = len(config.buckets) - 1
    state_metrics = arrays_zip(
        lit(markov_states(config)),
        "current",
        hitting_probabilities_within(matrix, worst_bucket_index, steps=12),
        hitting_probabilities(matrix, worst_bucket_index),
    )
    return (
        _product_transition_matrices(tables, config)
        .select(
            "product_id",
            inline(state_metrics).alias("bucket", "current", "within_a_year", "ever"),
        )
        .filter(col("current.credit_count") > 0)
        .select("product_id", "bucket", "current.*", "within_a_year", "ever")
    )


def _product_transition_matrices(tables: Warehouse, config: ReportConfig) -> DataFrame:
    """Return one row per product with its monthly transition ``matrix`` and ``current`` book, both indexed by state."""
    states = markov_states(config)
    is_current = (col("goal") != "exit") & (
        col("month_end") == config.closing_month_end
    )
    inflow_counts = array(
        *[
            F.sum(when(col("from_state") == state, col("credit_count")))
            for state in states
        ]
    )
    current_totals = struct(
        F.sum(when(is_current, col("credit_count"))).alias("credit_count"),
        total("closing_balance", where=is_current).alias("principal_balance"),
    )
    # collect_list is bounded to one entry per state.
    product_flows = (
        bucket_flows_with_exits(tables.spark, tables, config)
        .withColumn("goal", markov_target_state(config))
        .groupBy("product_id", "goal")
        .agg(
            struct(
                inflow_counts.alias("arrivals"), current_totals.alias("current")
            ).alias("figures")
        )
        .groupBy("product_id")
        .agg(map_from_entries(collect_list(struct("goal", "figures"))).alias("goals"))
    )
    target_metrics = transform(
        lit(states), lambda state: try_element_at("goals", state)
    )
    transition_counts = transform(
        target_metrics,
        lambda _, from_index: transform(
            target_metrics, lambda target: coalesce_zero(target["arrivals"][from_index])
        ),
    )
    return product_flows.select(
        "product_id",
        transition_matrix(transition_counts).alias("matrix"),
        target_metrics["current"].alias("current"),
    )
