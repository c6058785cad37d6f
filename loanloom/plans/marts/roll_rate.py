"""The roll-rate mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    expr,
    inline,
    isnotnull,
    struct,
)

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import date_array
from loanloom.functions.labels import delinquency_bucket
from loanloom.operators.intervals import explode_month_ends
from loanloom.operators.joins import fits_broadcast
from loanloom.operators.picks import pick_last_per_key
from loanloom.plans.book.credits import credits_with_status, eligible_credits
from loanloom.plans.book.states import STATE_ORDER, rename_balance_columns
from loanloom.plans.marts.mart import Mart
from loanloom.scratch import materialize
from loanloom.sinks.tables import Target, resolve_target_folder
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse

DIMENSIONS = ("product_id", "branch_id", "office_id", "client_status")

_CANDIDATE_COLUMNS = [*STATE_ORDER, "principal_balance", "overdue_mainsumm_days"]


def month_end_candidates(
    states: DataFrame, config: ReportConfig, *extra_cols: str
) -> DataFrame:
    """Explode each state to one row per book month end at which it is valid, with its measures and ``extra_cols``."""
    candidates = explode_month_ends(
        rename_balance_columns(states), config.book_month_ends
    )
    return candidates.select(
        "credit_hub_id", "credit_id", "month_end", *_CANDIDATE_COLUMNS, *extra_cols
    )


def prune_candidates(candidates: DataFrame) -> DataFrame:
    """Keep only candidates that could be the latest at a month end, by either ``credit_hub_id`` or ``credit_id``."""
    return pick_last_per_key(
        candidates, ["credit_hub_id", "credit_id", "month_end"], STATE_ORDER
    )


def join_eligible_credits(
    candidates: DataFrame, credits: DataFrame, config: ReportConfig, *described_by: str
) -> DataFrame:
    """Inner-join candidates to eligible credits, adding the ``described_by`` columns, such as ``client_status``."""
    prepare_credits = (
        credits_with_status if "client_status" in described_by else eligible_credits
    )
    eligible = prepare_credits(credits, config).select("credit_hub_id", *described_by)
    if fits_broadcast(credits):
        joined = candidates.join(broadcast(eligible), "credit_hub_id")
    else:
        # Both sides come directly from a shuffle, so AQE can split partitions skewed by a credit with many credit_ids.
        joined = prune_candidates(candidates).join(
            materialize(eligible), "credit_hub_id"
        )
    return joined.select("credit_id", "month_end", *_CANDIDATE_COLUMNS, *described_by)


def get_bucket_transitions(candidates: DataFrame, config: ReportConfig) -> DataFrame:
    """Pair the latest states at consecutive month ends to derive ``previous_bucket`` and ``current_bucket``.

    States are deduplicated by their own business key (``credit_id``). One aggregation finds each key's
    latest state for every month end, so only one shuffle is needed, and partial aggregation limits
    even the most skewed key to one shuffled row per task.
    """
    value_cols = [
        name
        for name in candidates.columns
        if name not in ("credit_id", "month_end", *STATE_ORDER)
    ]
    latest_sql = ", ".join(
        f"max(state) FILTER (WHERE month_end = DATE '{day}')"
        for day in config.book_month_ends
    )
    by_credit_id = candidates.withColumn(
        "state", struct(*STATE_ORDER, *value_cols)
    ).groupBy("credit_id")
    num_months = len(config.month_ends)
    state_pairs = arrays_zip(
        date_array(config.month_ends).alias("month_end"),
        F.slice("winners", 1, num_months).alias("before"),
        F.slice("winners", 2, num_months).alias("now"),
    )
    return (
        by_credit_id.agg(expr(f"array({latest_sql})").alias("winners"))
        .select("credit_id", inline(state_pairs))
        .filter(isnotnull("before") & isnotnull("now"))
        .select(
            "credit_id",
            "month_end",
            delinquency_bucket(col("before.overdue_mainsumm_days"), config).alias(
                "previous_bucket"
            ),
            delinquency_bucket(col("now.overdue_mainsumm_days"), config).alias(
                "current_bucket"
            ),
            *[f"now.{name}" for name in value_cols],
        )
    )


def roll_rate_rows(
    tables: Warehouse, config: ReportConfig, described_by: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return bucket transitions for all eligible credits, with dimensions from the current state's credit."""
    candidates = month_end_candidates(tables.credit_states, config)
    return get_bucket_transitions(
        join_eligible_credits(candidates, tables.credits, config, *described_by), config
    )


ROLL_RATE = Mart(
    name="roll_rate",
    rows=roll_rate_rows,
    columns=(
        "credit_id",
        "product_id",
        "previous_bucket",
        "current_bucket",
        "principal_balance",
        "month_end",
        "branch_id",
        "office_id",
        "client_status",
    ),
    dated_by="month_end",
    control_amount="principal_balance",
)


def roll_rate(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Write the mart of delinquency bucket transitions between consecutive month ends.

    Buckets are based on days overdue on principal. A credit is tracked by the ``credit_id`` on its
    states and needs a state at both month ends; ``bucket_flows_with_exits`` also counts the others.
    """
    return ROLL_RATE.write(
        open_warehouse(spark, source), config, resolve_target_folder(spark, target)
    )
