"""Marts at credit or snapshot grain, updated incrementally from the credit state stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import in_period
from loanloom.functions.ranges import is_non_empty_range
from loanloom.plans.book.credits import credits_with_status
from loanloom.plans.book.states import CORRECTION_ORDER, STATE_ORDER
from loanloom.plans.marts.mart import REPORT_MONTH
from loanloom.plans.marts.portfolio_snapshots import (
    PORTFOLIO_SNAPSHOTS,
    enrich_snapshots,
    period_officers,
    snapshot_states,
)
from loanloom.scratch import cached
from loanloom.sinks.tables import KeyedTable, Target, resolve_target_folder
from loanloom.sources.warehouse import Source, open_warehouse
from loanloom.streaming.runner import CATCH_UP, Pace, run_foreach_batch, stream_folder


def stream_current_state(
    spark: SparkSession, source: Source, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain each credit's latest state and all-time maximum days overdue in ``current_state``.

    A late-arriving row for an earlier date never replaces a newer state. Spark's state store holds one row
    per credit, and each batch upserts only the affected credits.
    """
    states = open_warehouse(spark, source).stream("credit_states", pace.files_per_batch)
    measures = ["som_balance", "percents_som", "overdue_days"]
    latest_states = (
        states.filter(is_non_empty_range())
        .groupBy("credit_hub_id")
        .agg(
            F.max(struct(*STATE_ORDER, *measures)).alias("state"),
            F.max("overdue_days").alias("worst_overdue_days"),
        )
        .select("credit_hub_id", "state.*", "worst_overdue_days")
        .select(
            "credit_hub_id", "state_id", "valid_from", *measures, "worst_overdue_days"
        )
    )
    table = KeyedTable(
        spark,
        f"{resolve_target_folder(spark, target)}/current_state",
        key=["credit_hub_id"],
    )
    return run_foreach_batch(
        table, latest_states, lambda batch, _: table.upsert(batch), pace
    )


def stream_portfolio_snapshots(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Keep the portfolio mart current, as ``live_portfolio_snapshots``, by enriching each arriving state.

    Stored rows remember when their state was loaded, so a correction wins even if it arrives first.
    A batch reads and writes only the months in which its states start.
    """
    tables = open_warehouse(spark, source)
    path = stream_folder(spark, target, "live_portfolio_snapshots", config)
    mart = KeyedTable(
        spark, path, key=["credit_hub_id", "snapshot_date"], partition_by=REPORT_MONTH
    )
    state_stream = tables.stream("credit_states", pace.files_per_batch)
    states = state_stream.filter(in_period("valid_from", config)).drop(
        "credit_id", "overdue_mainsumm_days"
    )
    credits = credits_with_status(tables.credits, config)
    officers = period_officers(tables, config)

    def process_batch(batch: DataFrame, _: int) -> None:
        snapshots = enrich_snapshots(
            snapshot_states(batch, config, *CORRECTION_ORDER), credits, officers
        )
        mart.merge(
            PORTFOLIO_SNAPSHOTS.as_stored(
                snapshots, "credit_hub_id", *CORRECTION_ORDER
            ),
            CORRECTION_ORDER,
        )

    with cached(credits, officers):
        return run_foreach_batch(mart, states, process_batch, pace).select(
            *PORTFOLIO_SNAPSHOTS.columns
        )
