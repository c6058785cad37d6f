"""Incrementally maintained dashboard aggregates.

Each job stores the detail rows behind its totals. A batch looks up the affected rows, subtracts their
contribution from the totals and adds that of their replacements. Totals are written before detail
rows, so a batch replayed after a restart can still find the rows it replaces.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import month_end_after
from loanloom.functions.measures import PAR_DAYS, par_shares, total
from loanloom.functions.ranges import overlaps
from loanloom.operators.joins import semi_join, lookup
from loanloom.operators.picks import pick_last_per_key
from loanloom.plans.book.credits import credits_with_status, eligible_credits
from loanloom.plans.book.states import STATE_ORDER, month_end_states
from loanloom.plans.kpis.measures import portfolio_at_risk_metrics, roll_counts
from loanloom.plans.loading.credit_changes import (
    apply_versions,
    has_known_op,
    stored_credits,
    unapplied_versions,
)
from loanloom.plans.marts.roll_rate import (
    get_bucket_transitions,
    month_end_candidates,
    join_eligible_credits,
)
from loanloom.scratch import materialize
from loanloom.sinks.tables import DELETED_COLUMN, KeyedTable, StoredTable, Target
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse
from loanloom.streaming.runner import (
    CATCH_UP,
    SETUP_BATCH,
    Pace,
    resolve_batch_upserts,
    is_batch_applied,
    run_foreach_batch,
    update_totals,
    stream_folder,
)


def stream_month_end_par(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally update month-end volume and PAR per branch, applying late-arriving states and corrections."""
    tables = open_warehouse(spark, source)
    folder = stream_folder(spark, target, "live_month_end_par", config)
    totals = StoredTable(spark, f"{folder}/totals")
    group_keys = ["month_end", "branch_id"]
    effective_states = KeyedTable(
        spark,
        f"{folder}/states",
        key=["credit_hub_id", "month_end"],
        partition_by="month_end",
    )
    branches = eligible_credits(tables.credits, config).select(
        "credit_hub_id", "branch_id"
    )

    def aggregate_par(states: DataFrame) -> DataFrame:
        return portfolio_at_risk_metrics(states, by=["branch_id"]).drop(*PAR_DAYS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = month_end_states(
            batch,
            config.book_month_ends,
            [*STATE_ORDER, "principal_balance", "overdue_days"],
        )
        existing, updated = resolve_batch_upserts(
            effective_states, incoming.join(branches, "credit_hub_id"), STATE_ORDER
        )
        update_totals(
            totals,
            batch_id,
            group_keys,
            aggregate_par(updated),
            aggregate_par(existing),
            derived=par_shares(),
        )
        effective_states.upsert(updated)

    par_totals = run_foreach_batch(
        totals,
        _read_pruned_state_stream(tables, config, pace, "overdue_days"),
        process_batch,
        pace,
    )
    return par_totals.select(
        *group_keys, "credit_count", "principal_balance", *PAR_DAYS
    )


def stream_roll_rate_matrix(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally update the roll-rate matrix, applying late-arriving states and corrections.

    Replacing a month-end state changes the transitions into and out of that month. Each batch therefore reads
    its credits' stored rows for that month and both adjacent months, and upserts only new or superseding states.
    """
    tables = open_warehouse(spark, source)
    folder = stream_folder(spark, target, "live_roll_rate_matrix", config)
    totals = StoredTable(spark, f"{folder}/totals")
    group_keys = ["month_end", "previous_bucket", "current_bucket"]
    effective_states = KeyedTable(
        spark,
        f"{folder}/states",
        key=["credit_id", "month_end"],
        partition_by="month_end",
    )

    def aggregate_transitions(month_end_rows: DataFrame) -> DataFrame:
        return roll_counts(get_bucket_transitions(month_end_rows, config))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        candidates = materialize(month_end_candidates(batch, config))
        incoming = join_eligible_credits(
            candidates, semi_join(tables.credits, candidates, ["credit_hub_id"]), config
        )
        upserts = materialize(
            effective_states.newer_rows(
                pick_last_per_key(incoming, effective_states.key, STATE_ORDER),
                STATE_ORDER,
            )
        )
        affected_month_ends = explode(
            array(*[month_end_after("month_end", offset) for offset in (-1, 0, 1)])
        )
        lookup_rows = upserts.withColumn("month_end", affected_month_ends)
        existing = (
            materialize(effective_states.matching(lookup_rows))
            if effective_states.exists
            else upserts.limit(0)
        )
        update_totals(
            totals,
            batch_id,
            group_keys,
            added=aggregate_transitions(existing.unionByName(upserts)),
            removed=aggregate_transitions(existing),
        )
        effective_states.upsert(upserts)

    states = _read_pruned_state_stream(
        tables, config, pace, "credit_id", "overdue_mainsumm_days"
    )
    return run_foreach_batch(totals, states, process_batch, pace)


def stream_daily_issuance(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally update issuance per day, branch and client status, bootstrapping from the credits table.

    A change can also affect the status of the customer's other credits, so those are re-aggregated too.
    Changes with an unknown ``op`` are quarantined, and a stale change never overwrites a newer one.
    Credits are stored by key with a secondary index by customer, so each batch reads only a small part of both.
    """
    tables = open_warehouse(spark, source)
    folder = stream_folder(spark, target, "live_daily_issuance", config)
    totals = StoredTable(spark, f"{folder}/totals")
    group_keys = ["disb_date", "branch_id", "client_status"]
    quarantine = StoredTable(spark, f"{folder}/quarantine")
    current_credits = stored_credits(tables.credits, folder)
    customer_index = KeyedTable(
        spark, f"{folder}/holders", key=["holder", "credit_hub_id"]
    )
    if not customer_index.exists:
        customer_index.overwrite(_customer_credit_keys(current_credits.read()))

    def aggregate_issuance(credits: DataFrame) -> DataFrame:
        return (
            credits_with_status(credits, config)
            .filter(col("disb_date").isNotNull())
            .groupBy(*group_keys)
            .agg(
                count("*").alias("credit_count"),
                total("disbursed_amount").alias("disbursed_amount"),
            )
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(quarantine, batch_id):
            quarantine.append(batch.filter(~has_known_op()), batch=batch_id)
        versions = materialize(unapplied_versions(current_credits, batch))
        old_keys, new_keys = (
            _customer_credit_keys(df.filter(~col(DELETED_COLUMN)))
            for df in (current_credits.matching(versions), versions)
        )
        affected_keys = materialize(old_keys.union(new_keys))
        index_entries = materialize(
            customer_index.matching(affected_keys, on=["holder"])
        )
        candidate_credits = (
            current_credits.matching(index_entries)
            .filter(~col(DELETED_COLUMN))
            .withColumn("holder", _customer_key())
        )
        existing = materialize(
            lookup(
                candidate_credits,
                affected_keys.select("holder").distinct(),
                ["holder"],
                "left_semi",
            )
        )
        updated = apply_versions(existing, versions)
        update_totals(
            totals,
            batch_id,
            group_keys,
            added=aggregate_issuance(updated),
            removed=aggregate_issuance(existing),
        )
        customer_index.upsert(new_keys)
        current_credits.upsert(versions)

    update_totals(
        totals,
        SETUP_BATCH,
        group_keys,
        added=aggregate_issuance(current_credits.read()),
    )
    return run_foreach_batch(
        totals,
        tables.stream("credit_changes", pace.files_per_batch),
        process_batch,
        pace,
    )


def _customer_key() -> Column:
    """Return a non-null customer key. Collisions are harmless: those customers are just re-aggregated together."""
    return coalesce("customer_hub_id", lit(-1))


def _customer_credit_keys(credits: DataFrame) -> DataFrame:
    return credits.select(_customer_key().alias("holder"), "credit_hub_id")


def _read_pruned_state_stream(
    tables: Warehouse, config: ReportConfig, pace: Pace, *extra_columns: str
) -> DataFrame:
    """Filter and project the state stream up front, since micro-batch operations are not pushed down to the scan."""
    return (
        tables.stream("credit_states", pace.files_per_batch)
        .filter(overlaps(lit(config.opening_month_end), lit(config.closing_month_end)))
        .select(
            "credit_hub_id", *STATE_ORDER, "valid_to", "som_balance", *extra_columns
        )
    )
