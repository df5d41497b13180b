"""Parquet tables in the Bronze, Silver and Gold schemas of the Spark catalog.

Every table is partitioned by ``load_id``. A write never modifies existing files: it creates a new
folder, ``<layer>/<table>/<sequence>.<action>.<load_id>``, which becomes the partition location once
Spark has written its ``_SUCCESS`` marker. An interrupted job therefore leaves each table consistent,
and the markers tell the next run which steps have completed. A table has one writer at a time.

A file-based load stores its source file listing in its own folder. Files therefore count as loaded
exactly when their rows are committed, and resetting the table clears both together.
"""

import hashlib
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfhouse.parallel import run_concurrently
from shelfhouse.sources import folders
from shelfhouse.sources.catalog import CatalogEntry, ensure_schema
from shelfhouse.sources.scratch import create_scratch_folder

LAYERS = ("bronze", "silver", "gold")
FIRST_LOAD_ID = "first"

_REPLACE, _APPEND = "replace", "append"
_SOURCE_FILES = "_source/files"
_DATA_FILES = "part-[0-9]*-*.parquet"


@dataclass(frozen=True)
class Table:
    """A warehouse table's layer, name and initial schema."""

    layer: str
    name: str
    schema: StructType = field(default_factory=StructType, compare=False, repr=False)


class FileSource(NamedTuple):
    """A file ``listing``, stored with the load, and the ``read`` function that loads its rows."""

    listing: DataFrame
    read: Callable[[DataFrame], DataFrame]


class _Write(NamedTuple):
    sequence: int
    action: str
    load_id: str
    folder: str


def _parse_write(folder: str) -> _Write:
    sequence, action, load_id = folder.rpartition("/")[2].split(".")
    return _Write(int(sequence), action, load_id, folder)


def _check_id(identifier: str) -> None:
    if identifier in (FIRST_LOAD_ID, _REPLACE, _APPEND):
        raise ValueError(f"the id {identifier!r} is reserved")
    if not re.fullmatch(r"[A-Za-z0-9_-]+", identifier):
        raise ValueError(
            f"use only letters, digits, '_' and '-' in the id {identifier!r}"
        )


class Warehouse:
    """The tables under one location, exposed to SQL as ``<name>_<layer>.<table>``.

    Opening a warehouse creates any missing schemas and registers any tables at the location that
    are not yet in the catalog, so it works with or without a metastore.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.location = folders.qualify_path(spark, location)
        self.name = (
            name
            or f"warehouse_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        if not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII):
            raise ValueError(f"not usable in a schema name: {self.name!r}")
        self._entries: dict[Table, CatalogEntry] = {}
        for layer in LAYERS:
            ensure_schema(spark, f"{self.name}_{layer}", f"{self.location}/{layer}")
        run_concurrently(spark, self._columns, self.tables())

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space."""
        return cls(spark, create_scratch_folder(spark))

    def sql_name(self, table: Table) -> str:
        """Return the qualified table name for ``spark.table`` and SQL."""
        return f"{self.name}_{table.layer}.{table.name}"

    def tables(self) -> list[Table]:
        """List the tables with committed loads, ordered by layer and name."""
        candidates = (
            Table(layer, path.rpartition("/")[2])
            for layer in LAYERS
            for path in folders.glob(self.spark, f"{self.location}/{layer}/*")
        )
        return [table for table in candidates if self.loads(table)]

    def loads(self, table: Table) -> list[str]:
        """List the ids of the table's committed loads, oldest first."""
        return list(self._live_writes(table))

    def read(self, table: Table, load_ids: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given loads. Later writes do not affect it."""
        live_writes = self._live_writes(table)
        selected_ids = list(live_writes if load_ids is None else load_ids)
        if unknown_ids := [
            load_id for load_id in selected_ids if load_id not in live_writes
        ]:
            raise LookupError(f"{self.sql_name(table)} has no load {unknown_ids[0]!r}")
        reader = self.spark.read.schema(self._columns(table))
        return reader.parquet(
            *(live_writes[load_id].folder for load_id in selected_ids)
        )

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.loads(table):
            self.replace(table, self.spark.range(0).to(table.schema))

    def replace(self, table: Table, source: DataFrame | FileSource) -> None:
        """Create or reset the table with the rows from ``source``, using its declared schema."""
        column_names = table.schema.names
        self._write(
            table,
            _REPLACE,
            FIRST_LOAD_ID,
            source,
            lambda df: df.select(column_names).to(table.schema),
        )
        self._publish(table, table.schema)

    def append_once(
        self,
        table: Table,
        load_id: str,
        source: DataFrame | FileSource | Callable[[], DataFrame],
    ) -> None:
        """Idempotently append ``source`` as one load, skipping it if ``load_id`` already exists.

        Columns are matched by name, and those missing from ``source`` are null. A DataFrame that is
        expensive to plan can be passed as a callable, which is invoked only if needed.
        """
        _check_id(load_id)
        self.create(table)
        schema = self._columns(table)
        if load_id not in self.loads(table):
            source = source() if callable(source) else source
            self._write(table, _APPEND, load_id, source, lambda df: df.to(schema))
        self._publish(table, schema)

    def update_once(
        self, table: Table, change_id: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite each load with ``transform``, skipping those last written under ``change_id``."""
        _check_id(change_id)
        schema = self._columns(table)

        def rewrite_load(load_id: str) -> None:
            load_df = self.read(table, [load_id])
            self._write(
                table, change_id, load_id, load_df, lambda df: transform(df).to(schema)
            )

        pending_ids = [
            load_id
            for load_id, w in self._live_writes(table).items()
            if w.action != change_id
        ]
        run_concurrently(self.spark, rewrite_load, pending_ids)
        self._publish(table, schema)

    def add_columns(self, table: Table, columns: StructType) -> None:
        """Add any missing ``columns`` to the table schema. They are null for existing rows."""
        if not set(columns.names) <= set(self._columns(table).names):
            self._entry(table).add_columns(columns)

    def source_files(
        self, table: Table, load_ids: Iterable[str] | None = None
    ) -> DataFrame | None:
        """Return the source file listing of the table or given loads, or None if there is none."""
        selected_ids = set(self.loads(table) if load_ids is None else load_ids)
        generation = self.generation(table)
        committed = set(self._writes(table, "/_SUCCESS"))
        listings = [
            f"{write.folder}/{_SOURCE_FILES}"
            for write in self._writes(table, f"/{_SOURCE_FILES}")
            if write in committed
            and write.sequence >= generation
            and write.load_id in selected_ids
        ]
        return self.spark.read.parquet(*listings) if listings else None

    def generation(self, table: Table) -> int:
        """Return the sequence number of the last reset, or 0. It increases with every reset."""
        resets = (
            w.sequence for w in self._writes(table, "/_SUCCESS") if w.action == _REPLACE
        )
        return max(resets, default=0)

    def unused_folders(self, table: Table) -> list[str]:
        """List the superseded and uncommitted folders, which the table does not reference."""
        live_writes = set(self._live_writes(table).values())
        return [
            write.folder for write in self._writes(table) if write not in live_writes
        ]

    def superseded_files(self, table: Table) -> list[str]:
        """List the data files in the table's unused folders."""
        patterns = (f"{folder}/{_DATA_FILES}" for folder in self.unused_folders(table))
        return [
            path for pattern in patterns for path in folders.glob(self.spark, pattern)
        ]

    def reclaim(self, table: Table) -> None:
        """Vacuum the superseded files written by this process. No job may be using the table.

        Folders that predate the last reset are also deleted, unless they contain externally added
        files. Later folders keep their markers and listings as load history. Safe to interrupt.
        """
        generation = self.generation(table)
        for folder in filter(folders.is_own_folder, self.unused_folders(table)):
            folders.remove_from_owned_folder(self.spark, folder, _DATA_FILES)
            remaining = {
                path.rpartition("/")[2]
                for path in folders.glob(self.spark, f"{folder}/*")
            }
            if _parse_write(folder).sequence < generation and remaining <= {
                "_SUCCESS",
                "_source",
            }:
                folders.remove_from_owned_folder(self.spark, folder)

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.location}/checkpoints/{stream_name}"

    def _folder(self, table: Table) -> str:
        return f"{self.location}/{table.layer}/{table.name}"

    def _writes(self, table: Table, marker: str = "") -> list[_Write]:
        paths = folders.glob(self.spark, f"{self._folder(table)}/[0-9]*.*.*{marker}")
        return sorted(_parse_write(path.removesuffix(marker)) for path in paths)

    def _live_writes(self, table: Table) -> dict[str, _Write]:
        live_writes: dict[str, _Write] = {}
        for write in self._writes(table, "/_SUCCESS"):
            if write.action == _REPLACE:
                live_writes.clear()
            live_writes[write.load_id] = write
        return live_writes

    def _write(
        self,
        table: Table,
        action: str,
        load_id: str,
        source: DataFrame | FileSource,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        sequence = 1 + max((write.sequence for write in self._writes(table)), default=0)
        folder = f"{self._folder(table)}/{sequence:06d}.{action}.{load_id}"
        folders.make_owned_folder(self.spark, folder)
        if isinstance(source, FileSource):
            source.listing.write.parquet(f"{folder}/{_SOURCE_FILES}")
            listing_reader = self.spark.read.schema(source.listing.schema)
            source = source.read(listing_reader.parquet(f"{folder}/{_SOURCE_FILES}"))
        writer = transform(source).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder, mode="append")

    def _entry(self, table: Table) -> CatalogEntry:
        if table not in self._entries:
            entry = CatalogEntry(self.spark, self.sql_name(table), self._folder(table))
            self._entries.setdefault(table, entry)
        return self._entries[table]

    def _publish(self, table: Table, schema: StructType) -> None:
        live_writes = self._live_writes(table).values()
        self._entry(table).publish(
            schema, {write.load_id: write.folder for write in live_writes}
        )

    def _columns(self, table: Table) -> StructType:
        """Return the table's schema, first registering it from its files if not in the catalog."""
        if self._entry(table).columns is None:
            live_folders = [write.folder for write in self._live_writes(table).values()]
            if not live_folders:
                raise LookupError(f"{self.sql_name(table)} has not been written yet")
            first_part_reader = self.spark.read.option("pathGlobFilter", "part-00000-*")
            self._publish(
                table, first_part_reader.parquet(*live_folders, mergeSchema=True).schema
            )
        return self._entry(table).columns
