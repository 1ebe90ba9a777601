"""Atomic commits across related Parquet tables, such as a fact table and its dimensions.

Overwriting tables one at a time leaves a partially loaded star schema if a job fails. Instead,
every write goes to a new folder, and ``commit`` publishes a manifest listing each table's folders.
Readers therefore see a consistent snapshot from before or after a job. No files are ever deleted.
A warehouse supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossrun.functions.reshape import union_all
from lossrun.scale.joins import bloom_semi_join
from lossrun.scale.ordering import first_per_key
from lossrun.sources.filesystem import SharedPath, find_last_sequence_number

# Streams add a folder per micro-batch. Above this limit, recent folders of similar size are merged.
MAX_CHANGE_FOLDERS = 16
# Compact a table once its upserts exceed this fraction of the base data, in both bytes and rows.
MAX_CHANGE_SHARE = 0.5

Filter = Callable[[DataFrame], DataFrame]


@dataclass
class _Table:
    """A table's manifest entry, listing the folders from its initial load, appends and upserts."""

    schema: dict
    partition_by: list[str]
    loaded: str
    appended: list[str] = field(default_factory=list)
    upserted: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    upserts: int = 0
    highest: dict[str, int] = field(default_factory=dict)


class Warehouse:
    """The latest committed tables under ``root``, plus this instance's uncommitted writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.version = find_last_sequence_number(self._version_file)
        manifest = self._version_file(self.version).read_json() if self.version else {}
        self._tables = {name: _Table(**entry) for name, entry in manifest.items()}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, keep: Filter = lambda rows: rows) -> DataFrame:
        """Return the current rows of a table, merging upserts and deletes on read.

        ``keep`` filters the stored rows before the merge to avoid shuffling the whole table.
        It must filter only on the table's upsert key columns.
        """
        if name not in self:
            raise LookupError(f"no table {name} has been committed under {self.root}")
        table = self._tables[name]
        columns = StructType.fromJson(table.schema).names
        rows = keep(self._added_rows(table, [table.loaded, *table.appended]))
        if table.upserted:
            changes = self._latest_changes(table, table.upserted, keep)
            upserted_rows = changes.filter("NOT _removed").select(*columns)
            rows = rows.join(changes, table.key, "left_anti").unionByName(upserted_rows)
        return rows.select(*columns)

    def read_matching(
        self, name: str, rows: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Semi-join a table with ``rows`` on ``key``. ``rows`` must have the table's columns.

        Returns an empty DataFrame if the table does not exist yet.
        """
        if name not in self:
            return rows.limit(0)
        return self.read(
            name, lambda stored: bloom_semi_join(stored, rows.select(*key))
        )

    def highest(self, name: str, key: str) -> int:
        """Return the maximum surrogate key, or 0. Computed once, then tracked in the manifest."""
        table = self._tables[name]
        if key not in table.highest:
            table.highest[key] = self.read(name).agg(F.max(key)).first()[0] or 0
        return table.highest[key]

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create or replace a table with ``rows``."""
        folder = self._write(name, rows, partition_by)
        self._tables[name] = _Table(rows.schema.jsonValue(), list(partition_by), folder)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` without rewriting existing data. Their keys must be new to the table."""
        if name not in self:
            self.replace(name, rows)
            return
        table = self._tables[name]
        new_rows = _cast_to_table_schema(rows, table)
        self._add(name, new_rows, table.appended, self._added_rows, table.partition_by)

    def append_missing(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Append only rows whose ``key`` is not in the table, making replays idempotent."""
        self.append(
            name, rows.join(self.read_matching(name, rows, key), list(key), "left_anti")
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        stale: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` on a unique, non-null ``key``, writing only the changes.

        Keys in ``stale`` are deleted unless they also appear in ``rows``.
        """
        if name not in self:
            self.replace(name, rows)
            return
        table = self._tables[name]
        if table.upserted and table.key != list(key):
            raise ValueError(f"{name} is upserted by {table.key}, not by {list(key)}")
        table.key = list(key)
        table.upserts += 1
        changes = _cast_to_table_schema(rows, table).withColumn(
            "_removed", F.lit(False)
        )
        if stale is not None:
            tombstones = stale.select(*key, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
            changes = first_per_key(changes, key, ["_removed"])
        versioned_changes = changes.withColumn(
            "_upsert", F.lit(table.upserts).cast("long")
        )
        self._add(
            name,
            versioned_changes,
            table.upserted,
            self._latest_changes,
            partition_by=(),
        )
        if self._is_outdated(table):
            self.compact(name)

    def clear(self) -> None:
        """Drop all tables, so the next commit includes only those written after this call."""
        self._tables = {}

    def compact(self, name: str) -> None:
        """Rewrite a table with its changes applied, so reads no longer need to merge them."""
        table = self._tables[name]
        self.replace(name, self.read(name).hint("rebalance"), table.partition_by)
        self._tables[name].highest = table.highest

    def folders(self) -> list[str]:
        """Return the active data folders, relative to ``root``. All others are superseded."""
        tables = self._tables.values()
        return [
            folder for t in tables for folder in (t.loaded, *t.appended, *t.upserted)
        ]

    def commit(self) -> None:
        """Commit writes atomically. Raises ``FileExistsError`` if another job committed first."""
        manifest = {name: asdict(table) for name, table in self._tables.items()}
        self._version_file(self.version + 1).create_json(manifest)
        self.version += 1

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}", partitionBy=list(partition_by))
        return folder

    def _add(
        self,
        name: str,
        rows: DataFrame,
        folders: list[str],
        read_folders: Callable[[_Table, Sequence[str]], DataFrame],
        partition_by: Sequence[str],
    ) -> None:
        """Write a change folder, then merge the newer half of ``folders`` if there are too many.

        An older folder is included in the merge only if no larger than the newer ones combined.
        """
        table = self._tables[name]
        folders.append(self._write(name, rows, partition_by))
        for key, current_max in table.highest.items():
            batch_max = read_folders(table, folders[-1:]).agg(F.max(key)).first()[0]
            table.highest[key] = max(current_max, batch_max or 0)
        if len(folders) > MAX_CHANGE_FOLDERS:
            sizes = [self._size([folder]) for folder in folders]
            merge_start = len(folders) // 2
            while merge_start and sizes[merge_start - 1] <= sum(sizes[merge_start:]):
                merge_start -= 1
            merged = read_folders(table, folders[merge_start:]).hint("rebalance")
            folders[merge_start:] = [self._write(name, merged, partition_by)]

    def _is_outdated(self, table: _Table) -> bool:
        """Return whether the table needs compaction.

        File sizes are checked first because that needs no Spark job. Row counts then confirm the
        result, since footers dominate the size of small Parquet files.
        """
        base_folders = [table.loaded, *table.appended]
        if self._size(table.upserted) <= MAX_CHANGE_SHARE * self._size(base_folders):
            return False
        changes = self._scan(table.upserted, StructType.fromJson(table.schema))
        return (
            changes.count()
            > MAX_CHANGE_SHARE * self._added_rows(table, base_folders).count()
        )

    def _size(self, folders: Sequence[str]) -> int:
        return sum(
            SharedPath(self.spark, f"{self.root}/{folder}").size() for folder in folders
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{f}" for f in folders)
        )

    def _added_rows(self, table: _Table, folders: Sequence[str]) -> DataFrame:
        """Read base data folders without applying upserts.

        Partitioned folders are scanned separately, as partition discovery needs a single root.
        """
        groups = [[folder] for folder in folders] if table.partition_by else [folders]
        return union_all(
            self._scan(group, StructType.fromJson(table.schema)) for group in groups
        )

    def _latest_changes(
        self, table: _Table, folders: Sequence[str], keep: Filter = lambda rows: rows
    ) -> DataFrame:
        schema = (
            StructType.fromJson(table.schema)
            .add("_removed", "boolean")
            .add("_upsert", "long")
        )
        changes = keep(self._scan(folders, schema))
        return (
            first_per_key(changes, table.key, [F.desc("_upsert")])
            if folders[1:]
            else changes
        )

    def _version_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_versions/{version}.json")


def _cast_to_table_schema(rows: DataFrame, table: _Table) -> DataFrame:
    schema = StructType.fromJson(table.schema)
    return rows.select(*(F.col(column.name).cast(column.dataType) for column in schema))
