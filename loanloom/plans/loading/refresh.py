"""Incremental refresh of stored marts.

Each mart records the settings it was built with and is fully rebuilt if they change.
"""

from collections.abc import Sequence
from datetime import datetime, time
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import timestamp_ntz_literal
from loanloom.functions.labels import is_true
from loanloom.functions.measures import total
from loanloom.operators.grids import union_and_sum
from loanloom.plans.book.credits import credits_with_status, filter_issued_in_period
from loanloom.plans.loading.credit_changes import (
    apply_versions,
    changes_to_versions,
    get_affected_credits,
    stored_credits,
    unapplied_versions,
)
from loanloom.plans.marts.issued_credits import ISSUED_CREDITS
from loanloom.plans.marts.mart import REPORT_MONTH
from loanloom.plans.marts.portfolio_snapshots import (
    PORTFOLIO_SNAPSHOTS,
    enrich_snapshots,
    period_officers,
    snapshot_states,
)
from loanloom.scratch import cached, materialize
from loanloom.sinks.tables import StoredTable, Target, resolve_target_folder
from loanloom.sources.warehouse import Source, open_warehouse

_SNAPSHOT_KEY = ["credit_id", "snapshot_date"]


def _join_table_versions(
    before: DataFrame, after: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join two table versions on ``key`` as ``old`` and ``new`` structs, each null where its row is missing."""
    values = struct(*[name for name in before.columns if name not in key])
    return before.select(*key, values.alias("old")).join(
        after.select(*key, values.alias("new")), key, how
    )


def _apply_differences(
    differences: DataFrame, mart: StoredTable, key: list[str], **notes: Any
) -> None:
    """Replace ``old`` rows with ``new`` rows, overwriting only the affected month partitions."""
    old_and_new_months = explode(array(f"old.{REPORT_MONTH}", f"new.{REPORT_MONTH}"))
    months = [
        month
        for (month,) in differences.select(old_and_new_months).distinct().collect()
        if month
    ]
    if months or mart.notes != notes:
        stored = mart.read()
        unchanged = stored.filter(col(REPORT_MONTH).isin(months)).join(
            differences, key, "left_anti"
        )
        upserts = differences.filter(isnotnull("new")).select(*key, "new.*")
        mart.replace_partitions(
            unchanged.unionByName(upserts).select(*stored.columns), months, **notes
        )


def _issued_by_hub_id(credits: DataFrame, config: ReportConfig) -> DataFrame:
    return ISSUED_CREDITS.as_stored(
        filter_issued_in_period(credits_with_status(credits, config), config),
        "credit_hub_id",
    )


def issued_credits_refresh(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Apply the credit change feed to the stored issued-credits mart, and return the rows that changed.

    The feed is merged into the same ``credits`` table that ``credit_changes_merge`` uses, so earlier feeds
    stay applied. A backdated, reassigned or deleted credit can alter the client status of otherwise
    unchanged credits, so all rows of the affected customers are recomputed. Only month partitions with
    changed rows are overwritten. The refresh is idempotent.

    The mart gains a ``credit_hub_id`` column and records the credits table version it reflects. If that
    version is stale, after an interrupted run or a write by another job, all mart rows are compared.
    """
    tables = open_warehouse(spark, source)
    folder = resolve_target_folder(spark, target)
    settings = repr(config)
    credits = stored_credits(tables.credits, folder)
    mart = ISSUED_CREDITS.table(spark, folder)
    if mart.notes.get("settings") != settings:
        mart.overwrite(
            _issued_by_hub_id(credits.read(), config),
            settings=settings,
            credits_version=credits.version,
        )

    versions = materialize(unapplied_versions(credits, tables.credit_changes))
    if mart.notes["credits_version"] == credits.version:
        after = materialize(
            apply_versions(get_affected_credits(credits.read(), versions), versions)
        )
        affected_keys = after.select("credit_hub_id").union(
            versions.select("credit_hub_id")
        )
        before = mart.read().join(affected_keys, "credit_hub_id", "left_semi")
    else:
        before = mart.read()
        after = apply_versions(credits.read(), versions)
    compared = _join_table_versions(
        before, _issued_by_hub_id(after, config), ["credit_hub_id"], "full"
    )
    differences = materialize(compared.filter(~col("old").eqNullSafe(col("new"))))

    if not versions.isEmpty():
        credits.upsert(versions)
    _apply_differences(
        differences,
        mart,
        ["credit_hub_id"],
        settings=settings,
        credits_version=credits.version,
    )
    changed_keys = changes_to_versions(tables.credit_changes).select(
        "credit_hub_id", lit(True).alias("directly_changed")
    )
    action = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return differences.join(changed_keys.distinct(), "credit_hub_id", "left").select(
        "credit_hub_id",
        action.alias("refresh_action"),
        col("old.client_status").alias("old_status"),
        col("new.client_status").alias("new_status"),
        col("old.disbursed_amount").alias("old_amount"),
        col("new.disbursed_amount").alias("new_amount"),
        is_true(col("directly_changed")).alias("directly_changed"),
    )


def portfolio_snapshots_refresh(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
    first_load_before: datetime | None = None,
) -> DataFrame:
    """Merge newly loaded states into the stored portfolio mart and summarize the changes per month.

    The mart records its latest load time as a watermark. The next refresh includes the watermark itself,
    since more states may arrive with that timestamp. A new target is initialized with states loaded before
    ``first_load_before``, by default the start of the period's last month; a mart written any other way
    is compared against all states. Only month partitions with new or changed rows are overwritten.

    Stored rows keep the credit and officer attributes they were written with; updating those requires a
    rebuild with ``portfolio_snapshots``.
    """
    tables = open_warehouse(spark, source)
    settings = repr(config)
    mart = PORTFOLIO_SNAPSHOTS.table(spark, resolve_target_folder(spark, target))
    credits = credits_with_status(tables.credits, config)
    officers = period_officers(tables, config)

    def build_mart_rows(states: DataFrame) -> DataFrame:
        return PORTFOLIO_SNAPSHOTS.as_stored(
            enrich_snapshots(snapshot_states(states, config), credits, officers)
        )

    with cached(credits, officers):
        if not mart.exists:
            cutoff = first_load_before or datetime.combine(
                config.last_day.replace(day=1), time()
            )
            initial_states = tables.credit_states.filter(
                col("loaded_at") < timestamp_ntz_literal(cutoff)
            )
            mart.overwrite(
                build_mart_rows(initial_states),
                settings=settings,
                loaded_before=cutoff.isoformat(),
            )
        before, incoming_states, watermark = (
            mart.read(),
            tables.credit_states,
            datetime.min,
        )
        if mart.notes.get("settings") == settings:
            watermark = datetime.fromisoformat(mart.notes["loaded_before"])
            incoming_states = incoming_states.filter(
                col("loaded_at") >= timestamp_ntz_literal(watermark)
            )
            # These states supersede earlier loads for the same snapshot dates, so older states need not be read.
            new_rows = materialize(build_mart_rows(incoming_states))
            months = [
                month for (month,) in new_rows.select(REPORT_MONTH).distinct().collect()
            ]
            compared = _join_table_versions(
                before.filter(col(REPORT_MONTH).isin(months)),
                new_rows,
                _SNAPSHOT_KEY,
                "right",
            )
        else:
            compared = _join_table_versions(
                before, build_mart_rows(incoming_states), _SNAPSHOT_KEY, "full"
            )
        differences = materialize(compared.filter(~col("old").eqNullSafe(col("new"))))

    new_watermark = incoming_states.agg(F.max("loaded_at")).first()[0] or watermark
    _apply_differences(
        differences,
        mart,
        _SNAPSHOT_KEY,
        settings=settings,
        loaded_before=new_watermark.isoformat(),
    )
    return _monthly_changes(before, mart.read(), differences.filter(isnotnull("new")))


def _monthly_changes(
    before: DataFrame, after: DataFrame, upserts: DataFrame
) -> DataFrame:
    """Summarize changes per month. Only ``upserts`` are compared row by row; the full tables are just aggregated."""
    change_counts = upserts.groupBy(f"new.{REPORT_MONTH}").agg(
        count_if(isnull("old")).alias("inserted_rows"),
        count_if(col("old") != col("new")).alias("updated_rows"),
    )
    old_totals = before.groupBy(REPORT_MONTH).agg(
        total("principal_balance").alias("principal_before")
    )
    new_totals = after.groupBy(REPORT_MONTH).agg(
        count("*").alias("rows"), total("principal_balance").alias("principal_after")
    )
    return union_and_sum([REPORT_MONTH], change_counts, old_totals, new_totals).select(
        col(REPORT_MONTH).alias("snapshot_month"),
        "inserted_rows",
        "updated_rows",
        (col("rows") - col("inserted_rows") - col("updated_rows")).alias(
            "unchanged_rows"
        ),
        "principal_before",
        "principal_after",
    )
