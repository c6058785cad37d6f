"""Reshape aggregated data: fill gaps in series and combine measures from multiple sources."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, lead, sequence, when

from loanloom.functions.measures import coalesce_zero


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union DataFrames and sum every non-key column per key, using 0 for missing values.

    A single aggregation replaces a chain of full outer joins. Null keys match each other.
    """
    unioned_df = union_all(dfs)
    measure_cols = [name for name in unioned_df.columns if name not in keys]
    return unioned_df.groupBy(*keys).agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in measure_cols]
    )


def expand_groups(
    df: DataFrame, group: Sequence[str], output_col: str, values: Column
) -> DataFrame:
    """Return one row per distinct group and element of ``values``, a small array such as a calendar."""
    return df.select(*group).distinct().withColumn(output_col, explode(values))


def fill_missing_steps(
    df: DataFrame, group: Sequence[str], step_col: str, last: Column | None = None
) -> DataFrame:
    """Fill gaps so each group has a row for every step from 0 to ``last`` (default: its highest step).

    ``df`` must have one row per group and step. All other columns are 0 in the added rows.
    """
    step_window = Window.partitionBy(*group).orderBy(step_col)
    expanded_df = df.withColumns(
        {
            "_from": when(lag(step_col).over(step_window).isNull(), 0).otherwise(
                col(step_col)
            ),
            "_to": coalesce(
                lead(step_col).over(step_window) - 1,
                col(step_col) if last is None else last,
            ),
        }
    ).withColumn("_step", explode(sequence("_from", "_to")))
    is_original = col("_step") == col(step_col)
    measure_cols = [name for name in df.columns if name not in (*group, step_col)]
    return expanded_df.select(
        *group,
        col("_step").alias(step_col),
        *[
            when(is_original, col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ],
    )
