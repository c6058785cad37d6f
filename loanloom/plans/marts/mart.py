"""Definition and storage logic shared by all marts."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loanloom.config import ReportConfig
from loanloom.functions.dates import month_start
from loanloom.sinks.tables import StoredTable
from loanloom.sources.warehouse import Warehouse

REPORT_MONTH = "report_month"


@dataclass(frozen=True)
class Mart:
    """A data mart table read by the dashboard.

    Attributes:
        name: the mart's name, also used as its folder name.
        rows: function that builds the rows; it may return columns beyond the output schema.
        columns: the output columns, in order.
        dated_by: the date column whose month partitions the stored table.
        control_amount: SQL expression whose sum is the mart's control total.
    """

    name: str
    rows: Callable[[Warehouse, ReportConfig], DataFrame]
    columns: tuple[str, ...]
    dated_by: str
    control_amount: str

    def build(self, tables: Warehouse, config: ReportConfig) -> DataFrame:
        """Build the mart as a DataFrame without writing it."""
        return self.rows(tables, config).select(*self.columns)

    def table(self, spark: SparkSession, folder: str) -> StoredTable:
        """Return the mart's stored table in the target folder."""
        return StoredTable(spark, f"{folder}/{self.name}", partition_by=REPORT_MONTH)

    def as_stored(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Project to the stored table's schema, including any ``extra_cols`` needed for table maintenance."""
        return df.select(
            *self.columns, *extra_cols, month_start(self.dated_by).alias(REPORT_MONTH)
        )

    def write(
        self, tables: Warehouse, config: ReportConfig, folder: str, **metadata: Any
    ) -> DataFrame:
        """Build the mart, overwrite its stored table, and return the written rows."""
        df = self.as_stored(self.rows(tables, config))
        return (
            self.table(tables.spark, folder)
            .overwrite(df, **metadata)
            .drop(REPORT_MONTH)
        )
