"""Mart tables and exports for the Russian-language dashboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    unix_date,
)

from loanloom.concurrency import run_concurrently
from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.measures import total
from loanloom.operators.grids import union_all
from loanloom.plans.book.credits import credits_with_status
from loanloom.plans.delivery.russian import translate_to_russian, label_columns
from loanloom.plans.marts.catalog import MARTS
from loanloom.plans.marts.issued_credits import ISSUED_CREDITS
from loanloom.plans.marts.mart import Mart
from loanloom.scratch import cached
from loanloom.sinks.delimited import read_delimited, write_delimited
from loanloom.sinks.folders import replace_folder
from loanloom.sinks.tables import StoredTable, Target, resolve_target_folder
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse


def issued_credits_ru(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Write the issued-credits mart with the dashboard's Russian headers and labels.

    Returns the table read back from storage, with English column names.
    """
    mart_df = _write_table(
        ISSUED_CREDITS,
        open_warehouse(spark, source),
        config,
        resolve_target_folder(spark, target),
    )
    return mart_df.toDF(*ISSUED_CREDITS.columns)


def dashboard_tables_ru(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Write all marts as typed tables in Russian, register temporary views, and return per-column control totals.

    Each table and its view are named ``<mart>_ru``. Totals are computed from the stored tables by summing
    numeric values, dates as days since the Unix epoch, or string lengths.
    """
    tables = open_warehouse(spark, source)
    folder = resolve_target_folder(spark, target)
    with cached(credits_with_status(tables.credits, config)):
        mart_dfs = run_concurrently(
            spark,
            *[partial(_write_table, mart, tables, config, folder) for mart in MARTS],
        )
    for mart, df in zip(MARTS, mart_dfs):
        df.createOrReplaceTempView(f"{mart.name}_ru")
    return union_all(
        [_column_totals(df, mart.name) for mart, df in zip(MARTS, mart_dfs)]
    )


def dashboard_export_ru(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Export all marts as delimited files in Russian, then read them back and return label counts.

    Each mart's fixed folder in ``target`` is fully overwritten, so the export is safe to rerun, including
    after an interruption. Each column's counts sum to the mart's row count, confirming that no free-text
    value split a record across lines.
    """
    tables = open_warehouse(spark, source)
    folder = resolve_target_folder(spark, target)
    with cached(credits_with_status(tables.credits, config)):
        mart_dfs = run_concurrently(
            spark,
            *[
                partial(_export_delimited, mart, tables, config, folder)
                for mart in MARTS
            ],
        )
    label_dfs = [
        df.withColumn("mart", lit(mart.name)).unpivot(
            "mart", label_columns(mart.columns), "column_name", "label"
        )
        for mart, df in zip(MARTS, mart_dfs)
    ]
    return (
        union_all(label_dfs)
        .groupBy("mart", "column_name", "label")
        .agg(count("*").alias("row_count"))
    )


def _export_delimited(
    mart: Mart, tables: Warehouse, config: ReportConfig, folder: str
) -> DataFrame:
    df = translate_to_russian(mart.build(tables, config), mart.name)
    path = f"{folder}/{mart.name}"
    replace_folder(tables.spark, path, partial(write_delimited, df))
    return read_delimited(tables.spark, path, df.schema).toDF(*mart.columns)


def _write_table(
    mart: Mart, tables: Warehouse, config: ReportConfig, folder: str
) -> DataFrame:
    df = translate_to_russian(mart.build(tables, config), mart.name)
    return StoredTable(tables.spark, f"{folder}/{mart.name}_ru").overwrite(df)


def _column_totals(df: DataFrame, mart_name: str) -> DataFrame:
    summaries = []
    for column_no, (header, dtype) in enumerate(df.dtypes, start=1):
        quoted_name = f"`{header}`"
        numeric_value = {"date": unix_date, "string": length}.get(dtype, col)(
            quoted_name
        )
        summaries.append(
            struct(
                lit(mart_name).alias("mart"),
                lit(header).alias("heading"),
                lit(column_no).alias("column_no"),
                lit(dtype).alias("data_type"),
                count("*").alias("row_count"),
                count_if(isnull(quoted_name)).alias("null_count"),
                total(numeric_value.cast("decimal(21,2)")).alias("control_total"),
            )
        )
    return df.agg(array(*summaries).alias("columns")).select(inline("columns"))
