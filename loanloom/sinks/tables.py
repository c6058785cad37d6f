"""Parquet tables with atomic commits, so an interrupted job leaves either the old or the new version.

Spark writes every change to a new folder under ``data/``. The change is committed by a small,
numbered manifest under ``_versions/`` that lists the table's current folders. Nothing is
overwritten or deleted, which also keeps a DataFrame valid while its table is being replaced.
A table supports only one writer at a time.
"""

import json
import os
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.types import StructType

from loanloom.files import Location
from loanloom.operators.joins import semi_join, salt, anti_join
from loanloom.operators.picks import pick_last_per_key
from loanloom.scratch import materialize, new_scratch_path

Target = str | os.PathLike | None

DELETED_COLUMN = "is_deleted"
_WRITE_ID_COLUMN = "write_id"
_SLICES_PER_PARTITION = 4


def resolve_target_folder(spark: SparkSession, target: Target) -> str:
    """Take a job's ``target`` argument; without one, use a new folder under ``spark.checkpoint.dir``."""
    return (
        new_scratch_path(spark, "output")
        if target is None
        else os.fspath(target).rstrip("/")
    )


def read_table(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read the current version of a stored table, keyed or not."""
    table = StoredTable(spark, os.fspath(path))
    return (KeyedTable(spark, table.path, table.key) if table.key else table).read()


def superseded_folders(spark: SparkSession, path: str | os.PathLike) -> list[str]:
    """List the folders that a table's current version no longer references, for a retention job to expire.

    Deletion is left to the table's owner, since readers of an earlier version may still need
    them. A write in progress is never listed.
    """
    table = StoredTable(spark, os.fspath(path))
    data_dir, in_use, unused = (
        f"{table.path}/data",
        {folder.partition("/")[0] for folder in table.folders},
        [],
    )
    for write_dir in Location(spark, data_dir).names(f"{_WRITE_ID_COLUMN}=*"):
        if write_dir in in_use:
            unused += [
                f"{write_dir}/{name}"
                for name in Location(spark, f"{data_dir}/{write_dir}").names("*=*")
            ]
        elif write_dir < _write_folder_name(table.version + 1):
            unused.append(write_dir)
    return [f"{data_dir}/{folder}" for folder in unused if folder not in table.folders]


def repartition_for_write(rows: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance by partition column and a small salt; Spark splits oversized partitions further to size files."""
    salted_df = rows.withColumn("_slice", salt(rows, lit(_SLICES_PER_PARTITION)))
    return salted_df.hint("rebalance", partition_by, "_slice").drop("_slice")


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A snapshot of a table taken when it was opened, plus the commits made through this object.

    ``partition_by`` names a non-null date partition column; set ``arranged`` if incoming rows have
    already been through ``repartition_for_write``. A commit may include ``notes``, metadata such as
    load progress, which are committed atomically with its rows and replaced by the next commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        arranged: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.arranged = arranged
        self._versions = Location(spark, f"{path}/_versions")
        latest_file = self._versions.last_name("*.json")
        self._version = (
            _Version(**json.loads(self._versions.read_text(latest_file)))
            if latest_file
            else _Version()
        )
        self.key = self._version.key

    @property
    def version(self) -> int:
        """The current version number, equal to the number of commits."""
        return self._version.number

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self._version.notes

    @property
    def folders(self) -> list[str]:
        """The current version's folders under ``data/``, oldest first. Any others may be expired."""
        return self._version.folders

    def read(self) -> DataFrame:
        return self._read(self.folders).drop(_WRITE_ID_COLUMN)

    def overwrite(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Replace all rows, and return the table as written."""
        self._commit(rows, [], notes)
        return self.read()

    def append(self, rows: DataFrame, **notes: Any) -> None:
        self._commit(rows, self.folders, notes)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[date], **notes: Any
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving other partitions untouched."""
        self._commit(rows, self._folders_except(self._folders_of(partitions)), notes)

    def _folders_of(self, partitions: Iterable[date]) -> list[str]:
        suffixes = tuple(f"/{self.partition_by}={value}" for value in partitions)
        return [folder for folder in self.folders if folder.endswith(suffixes)]

    def _folders_except(self, excluded: Sequence[str]) -> list[str]:
        return [folder for folder in self.folders if folder not in excluded]

    def _commit(
        self, rows: DataFrame, retained_folders: Sequence[str], notes: dict[str, Any]
    ) -> None:
        version_number = self.version + 1
        new_folders = self._write(
            rows, f"{_write_folder_name(version_number)}-{uuid.uuid4().hex}"
        )
        version = _Version(
            version_number,
            rows.schema.jsonValue(),
            self.key,
            [*retained_folders, *new_folders],
            notes,
        )
        self._versions.create_text(
            f"{version_number:010d}.json", json.dumps(asdict(version), indent=1)
        )
        self._version = version

    def _write(self, rows: DataFrame, folder: str) -> list[str]:
        path = f"{self.path}/data/{folder}"
        if self.partition_by is None:
            (rows.sortWithinPartitions(*self.key) if self.key else rows).write.parquet(
                path
            )
            return [folder]
        partitioned_df = (
            rows if self.arranged else repartition_for_write(rows, self.partition_by)
        )
        if self.key:
            partitioned_df = partitioned_df.sortWithinPartitions(
                self.partition_by, *self.key
            )
        partitioned_df.write.partitionBy(self.partition_by).parquet(path)
        return [
            f"{folder}/{name}"
            for name in Location(self.spark, path).names(f"{self.partition_by}=*")
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(self._version.schema).add(
            _WRITE_ID_COLUMN, "string"
        )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(
            *[f"{self.path}/data/{folder}" for folder in folders]
        ).select(*[f"`{name}`" for name in schema.names])


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per non-null ``key``, whose upserts write only the changed rows.

    Files are sorted by key, so selective lookups skip most of them. An upsert adds a layer of delta
    files that readers merge with the older rows; a key must always map to the same partition. Beyond
    ``max_layers``, deltas are compacted into one layer, or into the base once they reach half its size.
    A row whose optional ``is_deleted`` column is true is a tombstone: it hides its key from readers but
    stays stored, so that a late-arriving, stale change can be distinguished from a new one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: str | None = None,
        max_layers: int = 16,
    ) -> None:
        super().__init__(spark, path, partition_by)
        self.key, self.max_layers = list(key), max_layers

    def read(self) -> DataFrame:
        df = self._newest_rows(self.folders)
        return (
            df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
            if DELETED_COLUMN in df.columns
            else df
        )

    def matching(self, rows: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return stored rows, including tombstones, that match ``rows`` on the key or on the key columns ``on``.

        A lookup by full key reads only the partitions present in ``rows``. ``rows`` is evaluated several times.
        """
        folders = self.folders
        if self.partition_by and not on:
            folders = self._folders_of(
                row[0] for row in rows.select(self.partition_by).distinct().collect()
            )
        return pick_last_per_key(
            semi_join(self._read(folders), rows, on or self.key),
            self.key,
            [_WRITE_ID_COLUMN],
        ).drop(_WRITE_ID_COLUMN)

    def upsert(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Insert or replace ``rows``, which must be unique by key, and return them as written."""
        previous_folders = self.folders
        self.append(rows, **notes)
        written_df = self._read(self._folders_except(previous_folders)).drop(
            _WRITE_ID_COLUMN
        )
        if to_compact := [
            folder
            for group in _group_folders_by_partition(self.folders)
            for folder in self._due_for_merging(group)
        ]:
            self._commit(
                self._newest_rows(to_compact), self._folders_except(to_compact), notes
            )
        return written_df

    def merge(self, rows: DataFrame, order: Sequence[str]) -> None:
        """Upsert ``rows``, replacing a stored row only if the incoming row is greater by ``order``."""
        self.upsert(self.newer_rows(rows, order))

    def newer_rows(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Filter ``rows`` (unique by key) to those that are new or greater by ``order`` than the stored row."""
        if not self.exists:
            return rows
        incoming_df = materialize(rows)
        stored_df = self.matching(incoming_df).select(
            *self.key, struct(*order).alias("_stored")
        )
        is_newer = isnull("_stored") | (struct(*order) > col("_stored"))
        return (
            incoming_df.join(stored_df, self.key, "left")
            .filter(is_newer)
            .select(*rows.columns)
        )

    def _due_for_merging(self, folders: list[str]) -> list[str]:
        if len(folders) <= self.max_layers:
            return []
        base_size, *delta_sizes = [
            Location(self.spark, f"{self.path}/data/{folder}").size()
            for folder in folders
        ]
        return folders if 2 * sum(delta_sizes) >= base_size else folders[1:]

    def _newest_rows(self, folders: Sequence[str]) -> DataFrame:
        partition_groups = _group_folders_by_partition(folders)
        df = self._read([group[0] for group in partition_groups])
        delta_folders = [folder for group in partition_groups for folder in group[1:]]
        if delta_folders:
            delta_df = self._read(delta_folders)
            df = anti_join(df, delta_df, self.key).unionByName(
                pick_last_per_key(delta_df, self.key, [_WRITE_ID_COLUMN])
            )
        return df.drop(_WRITE_ID_COLUMN)


def _write_folder_name(version: int) -> str:
    return f"{_WRITE_ID_COLUMN}=v{version:010d}"


def _group_folders_by_partition(folders: Sequence[str]) -> list[list[str]]:
    """Group folders by partition, oldest first within each group."""
    by_partition: dict[str, list[str]] = {}
    for folder in folders:
        by_partition.setdefault(folder.partition("/")[2], []).append(folder)
    return list(by_partition.values())
