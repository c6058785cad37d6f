"""Access to the warehouse tables, in a folder of Parquet tables or in a Spark catalog."""

import os
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from loanloom.files import Location
from loanloom.operators.intervals import normalize_ranges
from loanloom.sources.schemas import SCHEMAS


class Warehouse(ABC):
    """Base class for reading source tables with their declared schemas. Tables are opened lazily."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""

    @abstractmethod
    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing and new rows with its declared schema."""

    @abstractmethod
    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its actual schema rather than the declared one."""

    def fingerprint(self, name: str) -> list[str]:
        """Return a fingerprint that changes when the table's files change."""
        return sorted(self.table(name).inputFiles())

    def _stream_reader(self, files_per_batch: int | None) -> DataStreamReader:
        reader = self.spark.readStream
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )

    @cached_property
    def credits(self) -> DataFrame:
        return self.table("credits")

    @cached_property
    def credit_states(self) -> DataFrame:
        return self.table("credit_states")

    @cached_property
    def officer_history(self) -> DataFrame:
        return self.table("officer_history")

    @cached_property
    def bank_users(self) -> DataFrame:
        return self.table("bank_users")

    @cached_property
    def payment_schedule(self) -> DataFrame:
        return self.table("payment_schedule")

    @cached_property
    def reserves(self) -> DataFrame:
        return self.table("reserves")

    @cached_property
    def state_export(self) -> DataFrame:
        return self.table("state_export")

    @cached_property
    def credit_changes(self) -> DataFrame:
        return self.table("credit_changes")


class ParquetWarehouse(Warehouse):
    """Tables stored as ``<folder>/<table>.parquet``, each a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike) -> None:
        super().__init__(spark)
        self.folder = os.fspath(folder).rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        path = self._path(name)
        if Location(self.spark, path).is_file():
            # A file stream source requires a directory or a glob, so match a single file with a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        return self._stream_reader(files_per_batch).schema(SCHEMAS[name]).parquet(path)

    def as_stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def fingerprint(self, name: str) -> list[str]:
        return [
            *super().fingerprint(name),
            Location(self.spark, self._path(name)).size_and_age(),
        ]


class CatalogWarehouse(Warehouse):
    """Tables or views registered in a Spark catalog, such as a metastore or a JDBC catalog.

    ``names`` maps logical table names to catalog names where they differ. States may have a single
    ``date_range`` string column instead of ``valid_from`` and ``valid_to``.
    """

    def __init__(
        self, spark: SparkSession, names: Mapping[str, str] | None = None
    ) -> None:
        super().__init__(spark)
        self.names = {name: name for name in SCHEMAS} | dict(names or {})

    def table(self, name: str) -> DataFrame:
        return _conform_to_schema(self.spark.table(self.names[name]), SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return _conform_to_schema(
            self._stream_reader(files_per_batch).table(self.names[name]), SCHEMAS[name]
        )

    def as_stored(self, name: str) -> DataFrame:
        return with_date_bounds(self.spark.table(self.names[name]))


class AmendedWarehouse(Warehouse):
    """A warehouse wrapper that overrides some tables with DataFrames, such as tables with a feed merged in."""

    def __init__(self, base: Warehouse, **replaced: DataFrame) -> None:
        super().__init__(base.spark)
        self.base, self.replaced = base, replaced

    def table(self, name: str) -> DataFrame:
        return self.replaced[name] if name in self.replaced else self.base.table(name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        if name in self.replaced:
            raise ValueError(
                f"{name} was replaced by fixed rows, and cannot be read as a stream"
            )
        return self.base.stream(name, files_per_batch)

    def as_stored(self, name: str) -> DataFrame:
        return (
            self.replaced[name] if name in self.replaced else self.base.as_stored(name)
        )


def with_date_bounds(df: DataFrame) -> DataFrame:
    """Replace the ``date_range`` string column, if present, with ``valid_from`` and ``valid_to``."""
    return normalize_ranges(df, "date_range") if "date_range" in df.columns else df


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return with_date_bounds(df).select(
        *[col(field.name).cast(field.dataType) for field in schema]
    )


Source = str | os.PathLike | Warehouse


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Resolve a job's ``source`` argument: a folder of Parquet tables, or an existing ``Warehouse``."""
    return source if isinstance(source, Warehouse) else ParquetWarehouse(spark, source)
