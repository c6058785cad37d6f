"""Load the nightly state files and merge them into the state history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from loanloom.concurrency import run_concurrently
from loanloom.operators.joins import deduplicate_rows
from loanloom.operators.picks import pick_last_per_key
from loanloom.sinks.tables import (
    DELETED_COLUMN,
    KeyedTable,
    StoredTable,
    Target,
    resolve_target_folder,
)
from loanloom.sources.state_lines import (
    STATE_COLUMNS,
    accepted_lines,
    union_lines,
    parse_state_lines,
    rejected_lines,
)
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse


def load_lines(lines: DataFrame, folder: str) -> list[DataFrame]:
    """Overwrite ``state_lines``, upsert rejects into ``state_lines_quarantine`` and return the rows written to each.

    The quarantine table retains rejected lines from earlier files.
    """
    spark = lines.sparkSession
    parsed = parse_state_lines(lines)
    staging = StoredTable(spark, f"{folder}/state_lines")
    quarantine = KeyedTable(
        spark, f"{folder}/state_lines_quarantine", key=["line_id", "file_name"]
    )
    return run_concurrently(
        spark,
        partial(staging.overwrite, accepted_lines(parsed)),
        partial(quarantine.upsert, rejected_lines(parsed)),
    )


def state_export_load(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Parse the nightly state files into typed columns and quarantine invalid lines.

    Range strings are parsed into an inclusive start and an exclusive end. Invalid lines never fail the
    load; the result includes every line with its ``line_status``.
    """
    accepted, rejected = load_lines(
        open_warehouse(spark, source).state_export, resolve_target_folder(spark, target)
    )
    return union_lines(accepted, rejected).select(
        "line_id", "line_status", *STATE_COLUMNS
    )


def state_export_merge(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge new, corrected and deleted states from the nightly files into the stored history.

    The first run initializes the ``credit_states`` table with the deduplicated warehouse states. The
    latest valid line for each state is upserted, and no other states are written. Returns the merged
    table; ``merge_action`` describes each state relative to the warehouse.
    """
    return merge_state_lines(
        open_warehouse(spark, source), resolve_target_folder(spark, target)
    ).drop("loaded_at")


def merge_state_lines(tables: Warehouse, folder: str) -> DataFrame:
    """Run the merge for ``state_export_merge``, setting each merged state's ``loaded_at`` to its export time."""
    history = KeyedTable(tables.spark, f"{folder}/credit_states", key=["state_id"])

    def initialize_history() -> None:
        if not history.exists:
            initial_metadata = {"merge_action": lit("kept"), DELETED_COLUMN: lit(False)}
            history.overwrite(
                deduplicate_rows(tables.credit_states, "state_id").withColumns(
                    initial_metadata
                )
            )

    (accepted, _), _ = run_concurrently(
        tables.spark,
        partial(load_lines, tables.state_export, folder),
        initialize_history,
    )
    from_warehouse = history.matching(accepted).filter(
        col("merge_action") != "inserted"
    )
    updated_keys = from_warehouse.select(
        "state_id", lit("updated").alias("merge_action")
    )
    latest_lines = pick_last_per_key(
        accepted.drop("file_name"), ["state_id"], ["exported_at", "line_id"]
    )
    history.upsert(
        latest_lines.join(updated_keys, "state_id", "left").select(
            *STATE_COLUMNS,
            col("exported_at").alias("loaded_at"),
            coalesce("merge_action", lit("inserted")).alias("merge_action"),
            (col("line_status") == "empty").alias(DELETED_COLUMN),
        )
    )
    return history.read()
