"""Helpers for writing streams to stored tables with exactly-once semantics across restarts.

On restart, Spark replays the unfinished micro-batch with the same batch ID. Upserts are idempotent.
Appends and sums are not, so their tables commit the last batch ID together with the data.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from loanloom.config import ReportConfig
from loanloom.files import Location
from loanloom.functions.measures import coalesce_zero
from loanloom.operators.grids import union_all
from loanloom.operators.picks import pick_last_per_key
from loanloom.scratch import materialize, temporary_steps
from loanloom.sinks.tables import KeyedTable, StoredTable, Target, resolve_target_folder

# Batch ID used to initialize a table. The stream's own batch IDs start at 0.
SETUP_BATCH = -1

_SETTINGS_NAME = "_settings"


@dataclass(frozen=True)
class Pace:
    """Rate limit and trigger settings for a file stream.

    Attributes:
        files_per_batch: maximum number of files per micro-batch; defaults to all available files.
        poll_every: trigger interval, such as ``"5 minutes"``. If set, the job runs until stopped.
            Static tables are read once, at startup.
    """

    files_per_batch: int | None = None
    poll_every: str | None = None


CATCH_UP = Pace()


def stream_folder(
    spark: SparkSession, target: Target, name: str, config: ReportConfig
) -> str:
    """Return a stream's folder in ``target``. Reject config changes, since past rows are never reprocessed."""
    folder = f"{resolve_target_folder(spark, target)}/{name}"
    location = Location(spark, folder)
    if not location.names(_SETTINGS_NAME):
        location.create_text(_SETTINGS_NAME, repr(config))
    elif location.read_text(_SETTINGS_NAME) != repr(config):
        raise ValueError(
            f"{folder} was started with {location.read_text(_SETTINGS_NAME)}; other settings need a new target"
        )
    return folder


def run_writers(writers: Mapping[str, DataStreamWriter], pace: Pace) -> None:
    """Run each table folder's streaming query until it terminates. A failure or interruption stops all queries.

    The checkpoint is stored in the table's folder, so the two are retained, moved and dropped together.
    """
    trigger = (
        {"processingTime": pace.poll_every}
        if pace.poll_every
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for folder, writer in writers.items():
            active_queries.append(
                writer.option("checkpointLocation", f"{folder}/_checkpoint")
                .trigger(**trigger)
                .start()
            )
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def run_foreach_batch(
    table: StoredTable,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    pace: Pace,
) -> DataFrame:
    """Call ``process_batch`` with each micro-batch and its ID to update ``table``, then return the table's rows."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_steps(table.spark):
            process_batch(batch, batch_id)

    run_writers(
        {table.path: stream.writeStream.outputMode("update").foreachBatch(run_batch)},
        pace,
    )
    if not table.exists:
        run_batch(table.spark.createDataFrame([], stream.schema), SETUP_BATCH)
    return table.read()


def is_batch_applied(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch has already been applied to the table."""
    return "batch" in table.notes and table.notes["batch"] >= batch_id


def resolve_batch_upserts(
    table: KeyedTable, batch: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the existing rows for the batch's keys and the rows to upsert, keeping the highest by ``order_by``.

    Keys must be unique within the batch.
    """
    incoming = materialize(batch)
    if not table.exists:
        return incoming.limit(0), incoming
    existing = materialize(table.matching(incoming))
    return existing, pick_last_per_key(
        incoming.unionByName(existing), table.key, order_by
    ).select(*incoming.columns)


def update_totals(
    totals: StoredTable,
    batch_id: int,
    keys: Sequence[str],
    added: DataFrame,
    removed: DataFrame | None = None,
    maxima: Sequence[str] = (),
    derived: Sequence[Column] = (),
) -> None:
    """Add a batch's sums to a small aggregate table and subtract the sums they replace, exactly once.

    The first measure must be a count; rows where it falls to 0 are dropped. Measures listed in
    ``maxima`` are aggregated with max instead of sum. ``derived`` columns, such as ratios,
    are computed from the updated totals and stored with them.
    """
    if is_batch_applied(totals, batch_id):
        return
    measures = added.drop(*keys).columns
    partial_totals = [added]
    if removed is not None:
        partial_totals.append(
            removed.withColumns({name: -col(name) for name in measures})
        )
    if totals.exists:
        partial_totals.append(totals.read())
    aggregations = [
        (F.max(name) if name in maxima else coalesce_zero(F.sum(name))).alias(name)
        for name in measures
    ]
    updated_totals = (
        union_all(partial_totals)
        .groupBy(*keys)
        .agg(*aggregations)
        .filter(col(measures[0]) > 0)
    )
    totals.overwrite(updated_totals.select("*", *derived), batch=batch_id)
