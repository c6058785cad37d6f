"""Apply the change data capture (CDC) feed to the credits table.

Stored rows and change events are both *versions* of a credit: its columns, change metadata and a
delete flag. The latest version takes precedence, so duplicate and out-of-order changes are safe.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanloom.concurrency import run_concurrently
from loanloom.operators.joins import lookup
from loanloom.operators.picks import pick_last_per_key
from loanloom.sinks.tables import (
    DELETED_COLUMN,
    KeyedTable,
    Target,
    resolve_target_folder,
)
from loanloom.sources.schemas import CREDITS
from loanloom.sources.warehouse import Source, open_warehouse

VERSION_ORDER = ("changed_at", "last_change_id")


def has_known_op() -> Column:
    """Return whether a change is an insert, update or delete."""
    return col("op").isin("I", "U", "D")


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert valid change events to credit versions. Both inserts and updates carry the full row."""
    return changes.filter(has_known_op()).select(
        *CREDITS.names,
        "changed_at",
        col("change_id").alias("last_change_id"),
        (col("op") == "D").alias(DELETED_COLUMN),
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each credit."""
    return pick_last_per_key(versions, ["credit_hub_id"], VERSION_ORDER)


def apply_versions(credits: DataFrame, latest_versions: DataFrame) -> DataFrame:
    """Return ``credits`` after applying the inserts, updates and deletes in ``latest_versions``."""
    unchanged = credits.join(latest_versions, "credit_hub_id", "left_anti")
    return unchanged.select(*CREDITS.names).unionByName(
        latest_versions.filter(~col(DELETED_COLUMN)).select(*CREDITS.names)
    )


def get_affected_credits(credits: DataFrame, versions: DataFrame) -> DataFrame:
    """Return all credits of customers who have a credit added, removed or updated in ``versions``.

    A change can alter the client status of the same customer's other credits, but not of other customers'.
    """
    changed = credits.join(
        versions.select("credit_hub_id").distinct(), "credit_hub_id", "left_semi"
    )
    customers = changed.select("customer_hub_id").union(
        versions.filter(~col(DELETED_COLUMN)).select("customer_hub_id")
    )
    return lookup(credits, customers.distinct(), ["customer_hub_id"], "left_semi")


def stored_credits(credits: DataFrame, folder: str) -> KeyedTable:
    """Return the ``credits`` table in ``folder``, initializing it from the given credits if it does not exist."""
    table = KeyedTable(credits.sparkSession, f"{folder}/credits", key=["credit_hub_id"])
    if not table.exists:
        initial_metadata = {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "last_change_id": lit(None).cast("long"),
            DELETED_COLUMN: lit(False),
        }
        table.overwrite(credits.withColumns(initial_metadata))
    return table


def unapplied_versions(credits: KeyedTable, changes: DataFrame) -> DataFrame:
    """Return the latest version of each credit in ``changes``, if newer than the one in ``stored_credits``."""
    return credits.newer_rows(
        get_latest_versions(changes_to_versions(changes)), VERSION_ORDER
    )


def credit_changes_merge(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the stored credits and return the current rows.

    Changes with any other ``op`` are upserted into ``credit_changes_quarantine``. A change older than
    the last one applied to its credit is ignored, even across runs.
    """
    tables = open_warehouse(spark, source)
    folder = resolve_target_folder(spark, target)
    quarantine = KeyedTable(
        spark, f"{folder}/credit_changes_quarantine", key=["change_id"]
    )
    table, _ = run_concurrently(
        spark,
        partial(stored_credits, tables.credits, folder),
        partial(
            quarantine.upsert, tables.credit_changes.filter(~has_known_op()).distinct()
        ),
    )
    table.merge(
        get_latest_versions(changes_to_versions(tables.credit_changes)), VERSION_ORDER
    )
    return table.read().drop("changed_at")
