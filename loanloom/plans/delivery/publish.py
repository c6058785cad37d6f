"""Nightly job that publishes all marts."""

import hashlib
import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    month,
    pmod,
    sequence,
    struct,
    year,
)

from loanloom.concurrency import run_concurrently
from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.measures import total
from loanloom.operators.grids import union_all
from loanloom.plans.book.credits import credits_with_status
from loanloom.plans.marts.catalog import MARTS
from loanloom.plans.marts.mart import REPORT_MONTH, Mart
from loanloom.scratch import cached
from loanloom.sinks.tables import StoredTable, Target, resolve_target_folder
from loanloom.sources.schemas import MART_SOURCES
from loanloom.sources.validation import check_credit_keys, check_schemas
from loanloom.sources.warehouse import (
    AmendedWarehouse,
    Source,
    Warehouse,
    open_warehouse,
    with_date_bounds,
)

# Columns that no mart outputs. The first two are only tie-breakers for states with the same start date.
OPTIONAL_COLUMNS = ("state_id", "loaded_at", "main_summ", "percents_summ")
# Fallback tie-breakers: the state that sorts highest on these columns takes precedence.
METRIC_SORT_ORDER = (
    "som_balance",
    "overdue_days",
    "overdue_mainsumm_days",
    "percents_som",
    "credit_hub_id",
)


def publish_all_marts(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
    run_id: str | None = None,
) -> DataFrame:
    """Validate the sources, write all six marts, and return the run's manifest of control totals.

    Each mart is tagged with the fingerprint of the run that wrote it, so a repeated or resumed run builds
    only unfinished marts. The fingerprint covers the config and ``run_id``, or the state of the source files
    if no ``run_id`` is given. A different fingerprint triggers a full rebuild.
    """
    tables = open_warehouse(spark, source)
    folder = resolve_target_folder(spark, target)
    check_schemas(tables, MART_SOURCES)
    check_credit_keys(tables.credits)

    fingerprint = _run_fingerprint(tables, config, run_id)
    pending = [
        mart
        for mart in MARTS
        if mart.table(spark, folder).notes.get("run") != fingerprint
    ]
    with cached(credits_with_status(tables.credits, config)):
        run_concurrently(
            spark,
            *[
                partial(mart.write, tables, config, folder, run=fingerprint)
                for mart in pending
            ],
        )

    manifest = StoredTable(spark, f"{folder}/manifest")
    if pending or manifest.notes.get("run") != fingerprint:
        manifest.overwrite(
            control_totals({mart: mart.table(spark, folder).read() for mart in MARTS}),
            run=fingerprint,
        )
    return manifest.read()


def minimal_warehouse_marts(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Write all six marts from a warehouse without state IDs, load timestamps or instalment amounts.

    State validity can be two date columns or a ``date_range`` string. Corrections cannot be identified, so
    states with the same start date are deduplicated by highest balance, then most overdue days. If a required
    column is missing, the job reports it and writes nothing. Returns the marts' control totals.
    """
    raw_tables = open_warehouse(spark, source)
    folder = resolve_target_folder(spark, target)
    states = with_date_bounds(raw_tables.as_stored("credit_states"))
    schedule = raw_tables.as_stored("payment_schedule")
    check_schemas(
        AmendedWarehouse(raw_tables, credit_states=states),
        MART_SOURCES,
        ignored=OPTIONAL_COLUMNS,
    )
    check_credit_keys(raw_tables.credits)

    keyed_states = states.withColumns(
        {
            "loaded_at": lit(None).cast("timestamp_ntz"),
            "state_id": struct(*METRIC_SORT_ORDER),
        }
    )
    tables = AmendedWarehouse(
        raw_tables,
        credit_states=keyed_states,
        payment_schedule=schedule.select("hub_id", "pay_date"),
    )
    with cached(credits_with_status(tables.credits, config)):
        mart_dfs = run_concurrently(
            spark, *[partial(mart.write, tables, config, folder) for mart in MARTS]
        )
    return control_totals(dict(zip(MARTS, mart_dfs)))


def _run_fingerprint(
    tables: Warehouse, config: ReportConfig, run_id: str | None
) -> str:
    source_versions = (
        [run_id] if run_id else [tables.fingerprint(name) for name in MART_SOURCES]
    )
    if not all(source_versions):
        raise ValueError(
            "pass a run_id: the sources are not files, so their changes cannot be detected"
        )
    return hashlib.sha256(
        json.dumps([repr(config), source_versions]).encode()
    ).hexdigest()


def control_totals(mart_dfs: Mapping[Mart, DataFrame]) -> DataFrame:
    """Compute counts and sums per mart and month. Pass marts read back from storage, not their unevaluated plans."""
    control_dfs = [
        mart.as_stored(df).select(
            lit(mart.name).alias("mart"),
            REPORT_MONTH,
            "credit_id",
            expr(mart.control_amount).alias("amount"),
        )
        for mart, df in mart_dfs.items()
    ]
    combined_df = union_all(control_dfs)
    group_cols = ["mart", REPORT_MONTH]
    return (
        combined_df.groupBy(*group_cols)
        .agg(count("*").alias("row_count"), total("amount").alias("control_total"))
        .join(_credit_counts(combined_df), group_cols, "left")
        .select(
            *group_cols,
            "row_count",
            coalesce("credit_count", lit(0)).alias("credit_count"),
            "control_total",
        )
    )


def _credit_counts(df: DataFrame) -> DataFrame:
    """Count distinct credits per mart and month, packing each credit's months into 64-bit masks for the shuffle."""
    bit_index = col("_bit")
    return (
        df.withColumn("_bit", pmod(year(REPORT_MONTH) * 12 + month(REPORT_MONTH), 64))
        .groupBy(
            "mart",
            "credit_id",
            add_months(REPORT_MONTH, -bit_index).alias("_first_month"),
        )
        .agg(bit_or(expr("shiftleft(1L, _bit)")).alias("_months"))
        .groupBy("mart", "_first_month", "_months")
        .agg(count("credit_id").alias("_credits"))
        .withColumn("_bit", explode(sequence(lit(0), lit(63))))
        .filter(bit_get("_months", bit_index) == 1)
        .groupBy("mart", add_months("_first_month", bit_index).alias(REPORT_MONTH))
        .agg(F.sum("_credits").alias("credit_count"))
    )
