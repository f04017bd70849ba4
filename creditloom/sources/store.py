"""Atomic commits for tables stored as plain files.

Data is first staged in a new directory that is not visible to readers. A versioned manifest in ``_commits``
then lists the directories that make up each table. Readers use the latest manifest, so they never see a
partially written table or orphan files from a failed write. Nothing is overwritten or deleted.
"""

import json
import threading
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.runtime.files import FileSystem
from creditloom.runtime.scratch import Scratch
from creditloom.runtime.session import run_concurrently
from creditloom.sources.constants import create_empty_df

_COMMITS_DIR = "_commits"


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer has committed since this store was opened."""


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    name: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat()


@dataclass(frozen=True)
class TableFiles:
    """Data directories relative to a store's root, and the schema used to read them."""

    folders: tuple[str, ...]
    schema: StructType

    def without(self, column: str) -> "TableFiles":
        """Return the same files with ``column`` dropped from the read schema."""
        return replace(
            self, schema=StructType([f for f in self.schema if f.name != column])
        )


class TableStore:
    """A snapshot of the tables under ``root``, taken when opened and advanced only by this instance's commits."""

    def __init__(
        self, spark: SparkSession, root: str, file_format: FileFormat = PARQUET
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._format = file_format
        self._files = FileSystem(spark, self.root)
        self._lock = threading.Lock()
        self.version = self._latest_version()
        self._tables: dict[str, TableFiles] = {}
        self._notes: dict[str, Any] = {}
        if self.version:
            manifest = json.loads(self._files.read_text(self._manifest(self.version)))
            self._notes = manifest["notes"]
            for name, table in manifest["tables"].items():
                self._tables[name] = TableFiles(
                    tuple(table["folders"]), StructType.fromJson(table["schema"])
                )

    @classmethod
    def in_scratch(cls, spark: SparkSession, label: str) -> "TableStore":
        """Create an empty temporary store that lasts for the lifetime of the Spark application."""
        return cls(spark, Scratch(spark, label).location)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    @property
    def notes(self) -> Mapping[str, Any]:
        """Small metadata values that jobs committed along with their tables."""
        return self._notes

    def files(self, name: str) -> TableFiles:
        if name not in self:
            raise FileNotFoundError(f"no table {name} is published in {self.root}")
        return self._tables[name]

    def locations(self, name: str) -> list[str]:
        """Return a table's current data directories, for tools that read the files directly."""
        return [f"{self.root}/{folder}" for folder in self.files(name).folders]

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a committed table. Later commits do not affect the returned DataFrame."""
        return self.open(self.files(name))

    def read_all(self, names: Iterable[str], schema: StructType) -> DataFrame:
        """Read tables that share a schema in a single scan, treating uncommitted tables as empty."""
        return self.open_all(
            [self.files(name) for name in names if name in self], schema
        )

    def open_all(self, tables: Iterable[TableFiles], schema: StructType) -> DataFrame:
        """Read the columns shared by several file sets in a single scan."""
        return self.open(
            TableFiles(
                tuple(folder for files in tables for folder in files.folders), schema
            )
        )

    def open(self, files: TableFiles) -> DataFrame:
        """Read committed or staged files."""
        if not files.folders:
            return create_empty_df(self.spark, files.schema)
        paths = [f"{self.root}/{folder}" for folder in files.folders]
        return self.spark.read.load(
            paths, self._format.name, files.schema, **self._format.read_options
        )

    def stage(self, name: str, df: DataFrame) -> TableFiles:
        """Write a DataFrame to a new directory without committing it."""
        return TableFiles((self._write(name, df),), df.schema)

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableFiles]:
        """Stage several tables concurrently."""
        return run_concurrently(
            self.spark,
            {name: partial(self.stage, name, df) for name, df in tables.items()},
        )

    def stage_split(
        self, label: str, df: DataFrame, column: str, names: Iterable[str]
    ) -> dict[str, TableFiles]:
        """Stage tables that share a schema in one partitioned write; ``column`` holds each row's target table."""
        folder = self._write(label, df, column)
        partitions = set(self._files.names_in(f"{self.root}/{folder}"))
        schema = df.drop(column).schema
        return {
            name: TableFiles(
                (
                    (f"{folder}/{column}={name}",)
                    if f"{column}={name}" in partitions
                    else ()
                ),
                schema,
            )
            for name in names
        }

    def commit(
        self,
        replace: Mapping[str, TableFiles] | None = None,
        append: Mapping[str, TableFiles] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit staged files and the metadata in ``notes``."""
        with self._lock:
            tables = {**self._tables, **(replace or {})}
            for name, new_files in (append or {}).items():
                existing_folders = tables[name].folders if name in tables else ()
                tables[name] = TableFiles(
                    existing_folders + new_files.folders, new_files.schema
                )
            merged_notes = {**self._notes, **(notes or {})}
            entries = {
                name: {"folders": t.folders, "schema": t.schema.jsonValue()}
                for name, t in tables.items()
            }
            manifest = json.dumps({"tables": entries, "notes": merged_notes})
            try:
                self._files.write_text(
                    self._manifest(self.version + 1), manifest, replace=False
                )
            except FileExistsError as exc:
                raise ConcurrentCommitError(
                    f"{self.root} has changed since version {self.version}"
                ) from exc
            self.version, self._tables, self._notes = (
                self.version + 1,
                tables,
                merged_notes,
            )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table and return a DataFrame that reads the committed data."""
        self.commit(replace={name: self.stage(name, df)})
        return self.read(name)

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned write and partition directories, safe to delete once no job uses them."""
        referenced = {
            folder for table in self._tables.values() for folder in table.folders
        }
        referenced_parents = {
            folder.rpartition("/")[0] for folder in referenced if "=" in folder
        }

        def list_children(parents: Iterable[str]) -> list[str]:
            return [
                f"{parent}/{name}"
                for parent in parents
                for name in self._files.names_in(f"{self.root}/{parent}")
            ]

        labels = [
            label
            for label in self._files.names_in(self.root)
            if not label.startswith("_")
        ]
        write_dirs = {folder for folder in list_children(labels) if "/write-" in folder}
        partition_dirs = {
            folder for folder in list_children(referenced_parents) if "=" in folder
        }
        return [
            f"{self.root}/{folder}"
            for folder in sorted(
                (write_dirs | partition_dirs) - referenced - referenced_parents
            )
        ]

    def _write(self, label: str, df: DataFrame, partition_by: str | None = None) -> str:
        folder = f"{label}/write-{uuid.uuid4().hex}"
        df.write.save(
            f"{self.root}/{folder}",
            self._format.name,
            partitionBy=partition_by,
            **self._format.write_options,
        )
        return folder

    def _manifest(self, version: int) -> str:
        return f"{self.root}/{_COMMITS_DIR}/{version:010d}.json"

    def _latest_version(self) -> int:
        manifests = [
            name
            for name in self._files.names_in(f"{self.root}/{_COMMITS_DIR}")
            if name.endswith(".json")
        ]
        return int(manifests[-1].removesuffix(".json")) if manifests else 0
