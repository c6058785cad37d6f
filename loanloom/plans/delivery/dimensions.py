"""Conformed dimension tables that let one dashboard filter apply to all marts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_add,
    inline,
    lit,
    month,
    quarter,
    struct,
    to_date,
    when,
    year,
)

from loanloom.concurrency import run_concurrently
from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import month_start
from loanloom.operators.grids import union_all
from loanloom.plans.marts.catalog import MARTS
from loanloom.plans.marts.mart import Mart
from loanloom.scratch import materialize
from loanloom.sinks.tables import StoredTable, Target, resolve_target_folder
from loanloom.sources.warehouse import Source, open_warehouse

# Maps each dimension derived from a mart ID column to its parent dimension, if any.
PARENT_DIMENSIONS = {
    "customer": None,
    "credit": "customer",
    "product": None,
    "branch": None,
    "office": "branch",
}

_DATE_KEY_FORMAT = "yyyyMMdd"


def dashboard_dimensions(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Write the day, customer, credit, product, branch and office dimensions, and return all their members.

    Members cover every ID in the marts, including null, and every date in the period. A credit's parent is
    its most frequent customer and an office's is its most frequent branch, with ties broken by lowest ID.
    Members with multiple parents are also written to ``ambiguous_members``, because a drill-down would
    misattribute some of their rows.
    """
    tables = open_warehouse(spark, source)
    folder = f"{resolve_target_folder(spark, target)}/dimensions"
    days = spark.range((config.last_day - config.first_day).days + 1).select(
        inline(
            array(
                _member_struct(
                    "day",
                    _date_key(date_add(lit(config.first_day), col("id").cast("int"))),
                )
            )
        )
    )
    member_refs = union_all(
        [
            days,
            *[
                _explode_dimension_members(mart.build(tables, config), mart)
                for mart in MARTS
            ],
        ]
    )
    parent_id = col("parent_id")
    members = materialize(
        member_refs.groupBy("dimension", "member_id", parent_id)
        .agg(count("mart_bit").alias("rows"), bit_or("mart_bit").alias("marts"))
        .groupBy("dimension", "member_id")
        .agg(
            F.min(when(parent_id.isNotNull(), struct(-col("rows"), parent_id)))[
                "parent_id"
            ].alias("parent_id"),
            count(parent_id).alias("parent_count"),
            coalesce(bit_count(bit_or("marts")), lit(0)).alias("mart_count"),
            F.sum("rows").alias("row_count"),
        )
    )
    outputs = {
        name: members.filter(col("dimension") == name).drop("dimension")
        for name in [*PARENT_DIMENSIONS, "day"]
    }
    day = to_date(col("member_id").cast("string"), _DATE_KEY_FORMAT)
    calendar_cols = {
        "date": day,
        "month": month_start(day),
        "quarter": quarter(day),
        "year": year(day),
    }
    outputs |= {
        "day": outputs["day"].withColumns(calendar_cols),
        "ambiguous_members": members.filter(col("parent_count") > 1),
    }
    run_concurrently(
        spark,
        *[
            partial(StoredTable(spark, f"{folder}/{name}").overwrite, df)
            for name, df in outputs.items()
        ],
    )
    return members


def _explode_dimension_members(df: DataFrame, mart: Mart) -> DataFrame:
    """Explode each mart row into one row per dimension member it references."""
    id_cols = {
        name: col(f"{name}_id")
        for name in PARENT_DIMENSIONS
        if f"{name}_id" in df.columns
    }
    members = [
        _member_struct(name, id_col, id_cols.get(PARENT_DIMENSIONS[name]))
        for name, id_col in id_cols.items()
    ]
    day_member = _member_struct("day", _date_key(col(mart.dated_by)))
    return df.select(
        inline(array(day_member, *members)),
        lit(1 << MARTS.index(mart)).alias("mart_bit"),
    )


def _member_struct(
    dimension: str, member_id: Column, parent_id: Column | None = None
) -> Column:
    id_cols = [
        member_id.cast("long").alias("member_id"),
        lit(parent_id).cast("long").alias("parent_id"),
    ]
    return struct(lit(dimension).alias("dimension"), *id_cols)


def _date_key(day: Column) -> Column:
    return year(day) * 10_000 + month(day) * 100 + F.day(day)
