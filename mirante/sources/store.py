"""Output tables stored as plain Parquet directories with atomic multi-table commits.

Each write is staged in a new directory, ``<store>/<table>/load_id=<id>``. Once all writes of a step have finished, a
JSON manifest records the directories that make up each table, along with the job's progress. Readers see the previous
snapshot until that manifest exists, so an interrupted job never exposes partial results. Directories are never
overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from mirante.session import run_concurrently, new_scratch_path
from mirante.sources.files import HadoopDirectory
from mirante.sources.schemas import Schema, to_ddl
from mirante.sources.tables import conform_to_schema, empty_table

LOAD_ID = "load_id"
"""Column that identifies the write a row came from, for use by a table's ``merge``. Later writes sort higher."""

MOST_FOLDERS = 64
"""Directory count above which a table with a ``merge`` has its newest directories compacted into one."""


@dataclass(frozen=True, eq=False)
class Table:
    """Storage definition of a table.

    If ``schema`` is omitted, it is taken from the DataFrame being written. If ``merge`` is set, it must deduplicate
    rows by key, and appends become merge-on-read upserts: the cost of a write depends only on the incoming rows.
    """

    name: str
    schema: Schema | None = None
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class StagedWrite:
    """A completed write that is not visible to readers until it is published."""

    table: Table
    folder: str
    schema: Schema
    row_count: int


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has published to the store since this job opened it."""


def _manifest_path(version: int) -> str:
    return f"_published/{version:010d}.json"


class Store:
    """A snapshot of the tables under ``path``, taken on open and advanced only by this instance's commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self.path = self.folder.path
        self._state: dict[str, Any] = {"version": 0, "tables": {}, "progress": {}}
        if latest_version := self._latest_version():
            self._state = json.loads(
                self.folder.read_text(_manifest_path(latest_version))
            )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, label))

    @property
    def progress(self) -> Mapping[str, Any]:
        """Cursors and progress markers that jobs committed with their data."""
        return self._state["progress"]

    @property
    def table_names(self) -> list[str]:
        """Sorted names of the published tables."""
        return sorted(self._state["tables"])

    def __contains__(self, table: Table) -> bool:
        return table.name in self._state["tables"]

    def folders(self, table: Table) -> list[str]:
        """Return the names of a table's published load directories."""
        return list(self._state["tables"][table.name]["loads"]) if table in self else []

    def read(
        self, table: Table, where: Column | None = None, merged: bool = True
    ) -> DataFrame:
        """Read a table. An unpublished table with a declared schema is returned as an empty DataFrame.

        ``where`` is applied before the merge, so it may only reference columns that are constant within a key.
        Callers that deduplicate or aggregate by key themselves can pass ``merged=False`` to avoid a shuffle.
        """
        if table not in self and table.schema is None:
            raise LookupError(f"{self.path} has no table {table.name}")
        entry = self._state["tables"].get(
            table.name, {"schema": table.schema, "loads": {}}
        )
        if not entry["loads"]:
            return empty_table(self.spark, entry["schema"])
        df = self._scan(table, entry["schema"], entry["loads"])
        if where is not None:
            df = df.where(where)
        if merged and table.merge and len(entry["loads"]) > 1:
            df = table.merge(df)
        return conform_to_schema(df, entry["schema"])

    def write(self, table: Table, rows: DataFrame) -> StagedWrite:
        """Stage rows for the next ``publish``. Keys must be unique if the table has a ``merge``."""
        if table.schema:
            rows = conform_to_schema(rows, table.schema)
        if table.cluster_by:
            rows = rows.sortWithinPartitions(*table.partition_by, *table.cluster_by)
        folder = f"{self._next_load_prefix()}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write.partitionBy(
            *table.partition_by
        )
        writer.parquet(f"{self.path}/{table.name}/{folder}")
        return StagedWrite(table, folder, dict(rows.dtypes), observation.get["rows"])

    def read_back(self, staged_write: StagedWrite) -> DataFrame:
        """Read the rows of a staged write, to derive other changes that must be published with it."""
        return conform_to_schema(
            self._scan(staged_write.table, staged_write.schema, [staged_write.folder]),
            staged_write.schema,
        )

    def publish(
        self,
        append: Mapping[Table, DataFrame | StagedWrite] | None = None,
        replace: Mapping[Table, DataFrame | StagedWrite] | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> dict[Table, int]:
        """Atomically commit table changes and progress markers. Return the number of rows written per table."""
        append, replace = append or {}, replace or {}
        changes = {**append, **replace}
        write_tasks = [
            partial(self.write, table, data)
            for table, data in changes.items()
            if isinstance(data, DataFrame)
        ]
        loads = [
            *(load for load in changes.values() if isinstance(load, StagedWrite)),
            *run_concurrently(self.spark, *write_tasks),
        ]

        entries = {}
        for load in loads:
            keep_existing = load.table in append and load.table in self
            existing = (
                self._state["tables"][load.table.name]
                if keep_existing
                else {"schema": {}, "loads": {}}
            )
            new_loads = {load.folder: load.row_count} if load.row_count else {}
            entries[load.table.name] = {
                "schema": {**existing["schema"], **load.schema},
                "loads": existing["loads"] | new_loads,
            }
        self._commit(entries, progress or {})
        for table in append:
            if table.merge and len(entries[table.name]["loads"]) > MOST_FOLDERS:
                self._merge_newest(table)
        return {load.table: load.row_count for load in loads}

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace a table's contents and return the stored result."""
        self.publish(replace={table: rows})
        return self.read(table)

    def seed(self, seed_data: Mapping[Table, DataFrame]) -> None:
        """Initialize unpublished tables with seed data, leaving existing tables unchanged."""
        if missing := {
            table: df for table, df in seed_data.items() if table not in self
        }:
            self.publish(replace=missing)

    def compact(self, table: Table) -> None:
        """Compact a table into one directory, merging rows by key, to speed up reads."""
        if table in self and len(self._state["tables"][table.name]["loads"]) > 1:
            self.publish(replace={table: self.read(table)})

    def unused_folders(self) -> list[str]:
        """List directories orphaned by replaced data or interrupted runs, for a retention policy to expire."""
        return [
            f"{self.path}/{name}/{folder}"
            for name, entry in self._state["tables"].items()
            for folder in self.folder.names(f"{name}/{LOAD_ID}=*")
            if folder not in entry["loads"] and folder < self._next_load_prefix()
        ]

    def _latest_version(self) -> int:
        """Find the latest manifest version by exponential search, which relies on versions being contiguous."""
        upper_bound = 1
        while self.folder.exists(_manifest_path(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self.folder.exists(_manifest_path(version)),
        )

    def _commit(self, entries: Mapping[str, Any], progress: Mapping[str, Any]) -> None:
        state = {
            "version": self._state["version"] + 1,
            "tables": {**self._state["tables"], **entries},
            "progress": {**self.progress, **progress},
        }
        try:
            self.folder.write_new(_manifest_path(state["version"]), json.dumps(state))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another job; run this one again"
            ) from exc
        self._state = state

    def _merge_newest(self, table: Table) -> None:
        """Compact the newest loads to limit the number of directories a stream accumulates.

        Older loads are skipped as long as each has more rows than all later loads combined.
        """
        entry = self._state["tables"][table.name]
        retained, to_compact = {}, dict(entry["loads"])
        for folder, row_count in entry["loads"].items():
            if len(to_compact) == 2 or 2 * row_count <= sum(to_compact.values()):
                break
            retained[folder] = to_compact.pop(folder)
        compacted = self.write(
            table,
            table.merge(self._scan(table, entry["schema"], to_compact)).drop(LOAD_ID),
        )
        self._commit(
            {
                table.name: {
                    **entry,
                    "loads": {**retained, compacted.folder: compacted.row_count},
                }
            },
            progress={},
        )

    def _next_load_prefix(self) -> str:
        return f"{LOAD_ID}={self._state['version'] + 1:010d}"

    def _scan(self, table: Table, schema: Schema, folders: Iterable[str]) -> DataFrame:
        base_path = f"{self.path}/{table.name}"
        reader = self.spark.read.schema(to_ddl({**schema, LOAD_ID: "string"})).option(
            "basePath", base_path
        )
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
