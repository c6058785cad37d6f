"""SCD Type 2 credit history, for tracing past reports to point-in-time credit data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, struct, timestamp_diff, when

from loanloom.functions.dates import timestamp_ntz_literal
from loanloom.operators.joins import semi_join, lookup
from loanloom.operators.picks import pick_last_per_key
from loanloom.operators.running import with_running_aggregates
from loanloom.plans.loading.credit_changes import changes_to_versions
from loanloom.scratch import materialize
from loanloom.sinks.tables import (
    DELETED_COLUMN,
    KeyedTable,
    StoredTable,
    Target,
    resolve_target_folder,
)
from loanloom.sources.schemas import CREDITS
from loanloom.sources.warehouse import Source, open_warehouse

_CREDIT_KEY = ["credit_hub_id"]
_COLUMNS = [
    "credit_hub_id",
    "version_no",
    "effective_from",
    "effective_to",
    *CREDITS.names[1:],
]


def credit_version_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Maintain the ``credit_history`` table, with one row per credit and validity interval.

    ``effective_from`` is inclusive and ``effective_to`` exclusive; null means unbounded. The first run is
    seeded from the warehouse's credits. All changes are kept in ``credit_change_log``, and the credits in a
    feed are rebuilt from that log, so changes may be duplicated, arrive late or span several runs.
    """
    tables = open_warehouse(spark, source)
    folder = resolve_target_folder(spark, target)
    log = StoredTable(spark, f"{folder}/credit_change_log")
    history = KeyedTable(
        spark, f"{folder}/credit_history", key=["credit_hub_id", "version_no"]
    )
    feed = materialize(changes_to_versions(tables.credit_changes))
    if not history.exists:
        initial_versions = feed.limit(0).unionByName(
            tables.credits.withColumn(DELETED_COLUMN, lit(False)),
            allowMissingColumns=True,
        )
        scd_cols = {
            "version_no": lit(1),
            "effective_from": col("changed_at"),
            "effective_to": col("changed_at"),
        }
        history.overwrite(
            log.overwrite(initial_versions)
            .withColumns(scd_cols)
            .select(*_COLUMNS, DELETED_COLUMN)
        )

    log.append(
        feed.distinct().join(
            semi_join(log.read(), feed, ["last_change_id"]),
            "last_change_id",
            "left_anti",
        )
    )
    intervals = materialize(
        _build_version_intervals(
            lookup(
                log.read(),
                feed.select(*_CREDIT_KEY).distinct(),
                _CREDIT_KEY,
                "left_semi",
            )
        )
    )
    obsolete = history.matching(feed, on=_CREDIT_KEY).join(
        intervals, history.key, "left_anti"
    )
    history.upsert(
        intervals.withColumn(DELETED_COLUMN, lit(False)).unionByName(
            obsolete.withColumn(DELETED_COLUMN, lit(True))
        )
    )
    return history.read()


def credits_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the credits table from the output of ``credit_version_history``."""
    as_of_ts = timestamp_ntz_literal(as_of)
    has_started = isnull("effective_from") | (col("effective_from") <= as_of_ts)
    return history.filter(
        has_started & (isnull("effective_to") | (col("effective_to") > as_of_ts))
    ).select(*CREDITS.names)


def _build_version_intervals(versions: DataFrame) -> DataFrame:
    """Build validity intervals from each credit's full version history without collecting it in a single task."""
    content = struct(*CREDITS.names)
    not_deleted = ~col(DELETED_COLUMN)
    deduplicated = pick_last_per_key(
        versions, ["credit_hub_id", "changed_at"], ["last_change_id"]
    )
    lag_cols = {
        "version": struct("changed_at", when(not_deleted, content).alias("content"))
    }
    changes = with_running_aggregates(
        deduplicated, _CREDIT_KEY, ["changed_at"], {}, lag_cols
    ).filter(~when(not_deleted, content).eqNullSafe(col("version_before.content")))
    # In descending time order, the preceding rows are later changes; the earliest of them closes the interval.
    reverse_timestamp = timestamp_diff(
        "microsecond", "changed_at", timestamp_ntz_literal(datetime.max)
    )
    with_next_change = with_running_aggregates(
        changes.drop("version_before"),
        _CREDIT_KEY,
        [desc("changed_at")],
        {"spans": not_deleted.cast("int")},
        {"change": struct(reverse_timestamp.alias("earliness"), "changed_at")},
    )
    scd_cols = {
        "version_no": (col("spans_total") - col("spans_before")).cast("int"),
        "effective_from": col("changed_at"),
        "effective_to": col("change_before.changed_at"),
    }
    return with_next_change.filter(not_deleted).withColumns(scd_cols).select(*_COLUMNS)
