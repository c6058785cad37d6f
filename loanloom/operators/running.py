"""Running aggregates over groups of any size.

A regular window sorts each group in a single task. Here rows are range-partitioned into blocks of similar
size; each block is scanned independently and combined with the aggregates of the preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    greatest,
    spark_partition_id,
)

from loanloom.functions.measures import coalesce_zero
from loanloom.operators.joins import join_null_safe
from loanloom.scratch import materialize


def with_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``<name>_before``: the running sum or maximum within the group, excluding the current row.

    Each sum also gets ``<name>_total``, over the whole group. ``order`` must be unique within a group.
    For a group's first row, sums are 0 and maxima are null. The input is materialized eagerly because
    the range partition bounds are sampled and must not change between the two passes or after a retry.
    """
    maxima = maxima or {}
    blocks = materialize(
        df.repartitionByRange(*group, *order).withColumn("_block", spark_partition_id())
    )
    block_window = Window.partitionBy(*group, "_block")
    prefix_window = block_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    agg_cols = {}
    for name, value in sums.items():
        agg_cols[f"{name}_before"] = coalesce_zero(f"{name}_before") + coalesce_zero(
            F.sum(value).over(prefix_window)
        )
        agg_cols[f"{name}_total"] = coalesce(
            f"{name}_total", F.sum(value).over(block_window)
        )
    for name, value in maxima.items():
        agg_cols[f"{name}_before"] = greatest(
            f"{name}_before", F.max(value).over(prefix_window)
        )

    cross_block_df = broadcast(_cross_block_aggregates(blocks, group, sums, maxima))
    joined_df = join_null_safe(blocks, cross_block_df, [*group, "_block"], "left")
    return joined_df.withColumns(agg_cols).select(*df.columns, *agg_cols)


def _cross_block_aggregates(
    blocks: DataFrame,
    group: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Compute preceding-block aggregates and group totals for groups that span multiple blocks.

    Only a block's first and last groups can span other blocks, so there are at most two rows per block.
    """
    group_window = Window.partitionBy(*group)
    prefix_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_aggregates = blocks.groupBy(*group, "_block").agg(
        *[F.sum(value).alias(f"_{name}") for name, value in sums.items()],
        *[F.max(value).alias(f"_{name}") for name, value in maxima.items()],
    )
    return block_aggregates.select(
        *group,
        "_block",
        (count("*").over(group_window) > 1).alias("_is_split"),
        *[
            F.sum(f"_{name}").over(prefix_window).alias(f"{name}_before")
            for name in sums
        ],
        *[F.sum(f"_{name}").over(group_window).alias(f"{name}_total") for name in sums],
        *[
            F.max(f"_{name}").over(prefix_window).alias(f"{name}_before")
            for name in maxima
        ],
    ).filter("_is_split")
