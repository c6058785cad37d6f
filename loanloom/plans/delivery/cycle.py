"""Jobs that refresh the marts in the fixed folders the dashboard reads from."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanloom.concurrency import run_concurrently
from loanloom.config import DEFAULTS, ReportConfig, end_of_month
from loanloom.functions.dates import timestamp_ntz_literal
from loanloom.plans.delivery.publish import control_totals
from loanloom.plans.loading.credit_changes import credit_changes_merge
from loanloom.plans.loading.state_export import merge_state_lines
from loanloom.plans.marts.catalog import MARTS
from loanloom.plans.marts.gathering import gathered_by_credit
from loanloom.plans.marts.mart import Mart
from loanloom.scratch import temporary_steps
from loanloom.sinks.folders import replace_folder
from loanloom.sinks.tables import StoredTable, Target, resolve_target_folder
from loanloom.sources.schemas import CREDIT_STATES, CREDITS
from loanloom.sources.warehouse import (
    AmendedWarehouse,
    Source,
    Warehouse,
    open_warehouse,
)


def refresh_dashboard(
    spark: SparkSession,
    source: Source,
    credit_changes: DataFrame,
    state_lines: DataFrame,
    config: ReportConfig,
    target: Target,
    run_no: int,
) -> DataFrame:
    """Merge a credit change feed and state export lines, then publish the marts for the period in ``config``.

    The merged credits and states and both quarantine tables are stored under ``<target>/sources``, so changes
    persist across runs. Each mart is fully overwritten as plain Parquet at ``<target>/marts/<mart>``. Finally,
    the control totals are appended to the ``runs`` table, which is returned.

    Run numbers must increase. Repeating a completed or superseded run is a no-op. An interrupted run
    restarts from the beginning, which is safe because the merges are idempotent.
    """
    folder = resolve_target_folder(spark, target)
    runs = StoredTable(spark, f"{folder}/runs")
    if runs.exists and runs.notes["last_run"] >= run_no:
        return runs.read()

    def merge_feed(
        merge_fn: Callable[[Warehouse, str], DataFrame], columns: list[str]
    ) -> DataFrame:
        with temporary_steps(spark):
            return merge_fn(source_tables, f"{folder}/sources").select(*columns)

    source_tables = AmendedWarehouse(
        open_warehouse(spark, source),
        credit_changes=credit_changes,
        state_export=state_lines,
    )
    credits, states = run_concurrently(
        spark,
        partial(merge_feed, partial(credit_changes_merge, spark), CREDITS.names),
        partial(merge_feed, merge_state_lines, CREDIT_STATES.names),
    )
    with gathered_by_credit(
        AmendedWarehouse(source_tables, credits=credits, credit_states=states), config
    ) as tables:
        mart_dfs = run_concurrently(
            spark,
            *[partial(_publish_mart, mart, tables, config, folder) for mart in MARTS],
        )
    runs.append(
        control_totals(dict(zip(MARTS, mart_dfs))).select(
            lit(run_no).alias("run_no"), "*"
        ),
        last_run=run_no,
    )
    return runs.read()


def dashboard_refresh_cycle(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
    second_feed_from: datetime | None = None,
) -> DataFrame:
    """Run three dashboard refreshes across a month rollover and return their control totals.

    Run 1 publishes the period without applying any feeds. Runs 2 and 3 use the period shifted forward one
    month. Run 2 merges feed records from before ``second_feed_from`` (by default a week after the new period
    ends), and run 3 merges those at or after it.
    See ``refresh_dashboard`` for a single run. Rerunning the job executes only the incomplete runs.
    """
    tables = open_warehouse(spark, source)
    folder = resolve_target_folder(spark, target)
    next_config = replace(
        config,
        first_day=end_of_month(config.first_day) + timedelta(days=1),
        last_day=end_of_month(config.last_day, 1),
    )
    cutoff = timestamp_ntz_literal(
        second_feed_from
        or datetime.combine(next_config.last_day + timedelta(days=8), time())
    )

    def run_refresh(
        run_no: int, run_config: ReportConfig, feed_filter: Callable[[Column], Column]
    ) -> DataFrame:
        credit_changes = tables.credit_changes.filter(feed_filter(col("changed_at")))
        state_lines = tables.state_export.filter(feed_filter(col("exported_at")))
        return refresh_dashboard(
            spark, tables, credit_changes, state_lines, run_config, folder, run_no
        )

    run_refresh(1, config, lambda _: lit(False))
    run_refresh(2, next_config, lambda timestamp: timestamp < cutoff)
    return run_refresh(3, next_config, lambda timestamp: timestamp >= cutoff)


def _publish_mart(
    mart: Mart, tables: Warehouse, config: ReportConfig, folder: str
) -> DataFrame:
    with temporary_steps(tables.spark):
        df = mart.build(tables, config)
        path = f"{folder}/marts/{mart.name}"
        replace_folder(tables.spark, path, df.write.parquet)
    return tables.spark.read.schema(df.schema).parquet(path)
