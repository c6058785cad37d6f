"""Select one row per key by aggregation, so each task shuffles a single candidate even for a hot key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct


def pick_last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the keys and ``value_cols`` (default: all columns) of the last row per key, sorted by ``order``.

    Nulls sort first, so non-null values take precedence. Also supports streaming DataFrames.
    """
    output_cols = [name for name in value_cols or df.columns if name not in keys]
    last_row = F.max(
        struct(*order, *[name for name in output_cols if name not in order])
    )
    return (
        df.groupBy(*keys)
        .agg(last_row.alias("_winner"))
        .select(*keys, *[f"_winner.{name}" for name in output_cols])
    )


def nulls_last(first_col: str, *other_cols: str) -> Column:
    """Build a struct sort key that compares the columns in order, with nulls in ``first_col`` sorting last."""
    return struct(isnull(first_col).alias("_missing"), first_col, *other_cols)
