"""Detection of refinancing chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, datediff, lit, max_by

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.labels import is_true
from loanloom.functions.measures import coalesce_zero
from loanloom.operators.graphs import trace_roots
from loanloom.operators.intervals import join_as_of
from loanloom.operators.joins import lookup
from loanloom.plans.book.credits import eligible_credits
from loanloom.plans.book.states import prefilter_delinquent_states, get_observations
from loanloom.scratch import materialize
from loanloom.sources.warehouse import Source, open_warehouse

# A credit issued at most this many days after the same customer closed another counts as refinancing it.
REFINANCING_WINDOW_DAYS = 7

_CUSTOMER_DAY_KEY = ["customer_hub_id", "disb_date"]


def refinancing_chains(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Trace each credit's refinancing chain back to the original loan.

    Refinancing resets the overdue days, so a long chain with ``overdue_rollovers`` (predecessors that
    closed in arrears) indicates old bad debt that appears as a new performing credit.
    """
    tables = open_warehouse(spark, source)
    credits = eligible_credits(tables.credits, config)
    candidates = credits.dropna(subset=_CUSTOMER_DAY_KEY)
    refinanced = materialize(
        _with_closing_arrears(
            _find_refinanced_credits(candidates), tables.credit_states
        )
    )
    edges = lookup(
        candidates.select("credit_hub_id", *_CUSTOMER_DAY_KEY),
        refinanced,
        _CUSTOMER_DAY_KEY,
        "inner",
    ).select(
        col("credit_hub_id").alias("node"),
        col("predecessor").alias("parent"),
        lit(1).alias("links"),
        datediff("disb_date", "predecessor_issued").alias("days"),
        col("closed_in_arrears").cast("int").alias("rollovers"),
    )
    chains = trace_roots(materialize(edges), weights=["links", "days", "rollovers"])
    return credits.join(chains, col("credit_hub_id") == col("node"), "left").select(
        "credit_hub_id",
        col("parent").alias("predecessor_hub_id"),
        coalesce("root", "credit_hub_id").alias("root_hub_id"),
        coalesce_zero("links").alias("chain_depth"),
        date_sub("disb_date", coalesce_zero("days")).alias("root_disb_date"),
        coalesce_zero("rollovers").alias("overdue_rollovers"),
    )


def _find_refinanced_credits(credits: DataFrame) -> DataFrame:
    """Find the ``predecessor`` per customer and issue date. Both join sides have one row per customer and date."""
    closures = (
        credits.filter(col("close_date") > col("disb_date"))
        .groupBy("customer_hub_id", "close_date")
        .agg(
            F.max("credit_hub_id").alias("predecessor"),
            max_by("disb_date", "credit_hub_id").alias("predecessor_issued"),
        )
        .withColumn("predecessor_closed", col("close_date"))
    )
    issue_dates = credits.select(*_CUSTOMER_DAY_KEY).distinct()
    latest_closures = join_as_of(
        issue_dates, closures, "customer_hub_id", "disb_date", "close_date"
    )
    return latest_closures.filter(
        datediff("disb_date", "predecessor_closed") <= REFINANCING_WINDOW_DAYS
    )


def _with_closing_arrears(refinanced: DataFrame, states: DataFrame) -> DataFrame:
    join_condition = [
        col("credit_hub_id") == col("predecessor"),
        col("valid_from") < col("predecessor_closed"),
    ]
    return (
        refinanced.join(
            get_observations(prefilter_delinquent_states(states)),
            join_condition,
            "left",
        )
        .groupBy(*refinanced.columns)
        .agg(
            is_true(max_by("overdue_days", "valid_from") > 0).alias("closed_in_arrears")
        )
    )
