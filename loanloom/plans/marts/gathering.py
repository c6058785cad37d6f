"""Co-partition credits and their states so all marts for a period share one shuffle of each."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loanloom.concurrency import run_concurrently
from loanloom.config import ReportConfig
from loanloom.functions.dates import month_start
from loanloom.functions.measures import is_overdue_beyond
from loanloom.functions.ranges import is_non_empty_range, overlaps
from loanloom.operators.joins import estimated_bytes, split_hot_keys
from loanloom.operators.picks import pick_last_per_key
from loanloom.plans.book.credits import credits_with_status
from loanloom.plans.book.states import CORRECTION_ORDER
from loanloom.scratch import cached
from loanloom.session import overridden
from loanloom.sources.warehouse import AmendedWarehouse, Warehouse

# On-disk size of the states that one task can sort in memory once decompressed.
_STATE_BYTES_PER_TASK = 16 * 2**20

# When true, a join on credit and month shuffles even data that is already partitioned by credit.
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def prune_states_for_marts(states: DataFrame, config: ReportConfig) -> DataFrame:
    """Drop states that cannot affect the period's marts, reducing skew before partitioning by credit.

    States outside the period are kept only if they show arrears, since a first payment may be due on any day.
    For hot keys, states with the same credit ID, start date, covered month ends and arrears flag are
    deduplicated to the latest correction, the only one any mart can select.
    """
    is_relevant = overlaps(
        lit(config.opening_month_end), lit(config.closing_month_end)
    ) | is_overdue_beyond(0)
    hot_states, other_states = split_hot_keys(
        states.filter(is_non_empty_range() & is_relevant), ["credit_hub_id"]
    )
    temp_cols = {
        "_end_month": month_start("valid_to"),
        "_in_arrears": is_overdue_beyond(0).eqNullSafe(True),
    }
    dedup_key = ["credit_hub_id", "credit_id", "valid_from", *temp_cols]
    return other_states.unionByName(
        pick_last_per_key(
            hot_states.withColumns(temp_cols), dedup_key, CORRECTION_ORDER
        ).drop(*temp_cols)
    )


@contextmanager
def gathered_by_credit(tables: Warehouse, config: ReportConfig) -> Iterator[Warehouse]:
    """Yield a warehouse whose credits and pruned states are co-partitioned and cached within the context.

    The period's marts can then group and join them by credit without another shuffle.
    """
    spark = tables.spark
    num_partitions = max(
        estimated_bytes(tables.credit_states) // _STATE_BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    credits = tables.credits.repartition(num_partitions, "credit_hub_id")
    states = prune_states_for_marts(tables.credit_states, config).repartition(
        num_partitions, "credit_hub_id"
    )
    # The planner only knows a cached DataFrame's partitioning once the cache is materialized.
    with cached(credits, states), overridden(
        spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"
    ):
        run_concurrently(spark, credits.count, states.count)
        with cached(with_status := credits_with_status(credits, config)):
            with_status.count()
            yield AmendedWarehouse(tables, credits=credits, credit_states=states)
