"""Versioned Parquet tables with atomic, partition-level updates.

Overwriting Parquet in place loses data if a job fails midway. Every write therefore goes to new directories, which
become visible only once a commit file lists them::

    <table>/rows/table_version=3/folder=19783/     rows that version 3 wrote to one daily or monthly partition
    <table>/kept/table_version=3/folder=19783/     existing rows of that partition that it carried over unchanged
    <table>/commits/00000003.<label>               the manifest: the schema and all active partition files

A read is a plain scan of the active files, regardless of how many writes the table has had. Readers keep seeing the
version they opened, and files are never deleted. Each table supports one writer at a time.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date, trunc, unix_date
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.snapshots import filter_newer_than
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import Folder, ScratchFolder
from tallyhouse.sources.scratch import materialize, get_checkpoint_folder

VERSION_COLUMN = "table_version"
PARTITION_COLUMN = "folder"


@dataclass(frozen=True)
class Table:
    """A table's name and storage layout.

    ``key`` is the upsert key and need not be unique. If ``dated_by`` names a date or timestamp column, the table is
    partitioned by month, or by day with ``daily_folders``; otherwise it has a single partition. A table with a
    ``schema`` is a source table: its initial data is the read-only ``<name>.parquet`` in the data directory.
    """

    name: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    daily_folders: bool = False
    schema: str | None = None

    def columns(self) -> StructType:
        """Return the schema of a source table."""
        return StructType.fromDDL(self.schema)

    def folder(self) -> Column:
        """Return an expression for each row's partition value."""
        if not self.dated_by:
            return lit(0)
        first_day = (
            to_date(self.dated_by)
            if self.daily_folders
            else trunc(self.dated_by, "month")
        )
        return coalesce(unix_date(first_day), lit(0))

    def folder_of(self, day: date) -> int:
        """Return the partition value for a date."""
        return (
            (day if self.daily_folders else day.replace(day=1)) - date(1970, 1, 1)
        ).days


class Commit(NamedTuple):
    """A committed write."""

    version: int
    label: str


class PartitionFiles(NamedTuple):
    """The files that one table version wrote to one partition."""

    kind: str
    version: int
    folder: int


class Manifest(NamedTuple):
    """The table state recorded by a commit. ``mask`` is the path of the keys to exclude from the source file."""

    columns: dict | None
    parts: Sequence[PartitionFiles]
    reads_delivered: bool
    mask: str | None = None


class Warehouse:
    """The source tables in ``data_dir`` combined with all data that jobs have written under ``root``.

    Without a ``root``, writes go to a temporary directory under ``spark.checkpoint.dir`` that lasts until the
    application exits. A write's optional ``label`` is an idempotency key: the write is skipped if the table already
    has a commit with that label, so batches can be replayed safely.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.root = (
            Folder(spark, root) if root else ScratchFolder(get_checkpoint_folder(spark))
        )

    def commits(self, table: Table) -> list[Commit]:
        """Return the table's commits, oldest first."""
        names = (self.root / table.name / "commits").names()
        return [
            Commit(int(version), label)
            for version, _, label in (name.partition(".") for name in names)
        ]

    def contents(self, table: Table) -> Manifest:
        """Return the manifest of the table's latest commit."""
        if not (record := self._last_record(table)):
            return Manifest(None, [], table.schema is not None)
        return Manifest(
            **record["contents"]
            | {"parts": [PartitionFiles(*part) for part in record["contents"]["parts"]]}
        )

    def written_tables(self) -> list[Table]:
        """Return all tables with at least one commit."""
        records = filter(
            None, (self._last_record(Table(name)) for name in self.root.names())
        )
        return [
            Table(**record["layout"] | {"key": tuple(record["layout"]["key"])})
            for record in records
        ]

    def exists(self, table: Table) -> bool:
        """Return whether the table is a source table or has a commit."""
        return table.schema is not None or bool(self.commits(table))

    def has_commit(self, table: Table, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(label) and any(
            commit.label == label for commit in self.commits(table)
        )

    def read(
        self,
        table: Table,
        days: Collection[date] | None = None,
        after_version: int | None = None,
    ) -> DataFrame:
        """Read the table's current rows, optionally only those for ``days`` or written after ``after_version``."""
        if days is not None and not table.dated_by:
            raise ValueError(f"table {table.name} is not dated")
        if not self.exists(table):
            raise FileNotFoundError(f"table {table.name} has not been written yet")
        manifest = self.contents(table)
        partitions = None if days is None else set(map(table.folder_of, days))
        parts = [
            part
            for part in manifest.parts
            if partitions is None or part.folder in partitions
        ]
        if after_version is not None:
            newer_df = self._scan(
                table,
                manifest,
                [part for part in parts if part.version > after_version],
            )
            df = newer_df.where(col(VERSION_COLUMN) > after_version).drop(
                VERSION_COLUMN
            )
        elif manifest.reads_delivered:
            df = self.spark.read.schema(table.schema).parquet(
                f"{self.data_dir}/{table.name}.parquet"
            )
            df = (
                _join_on_keys(df, self._masked_keys(table, manifest), "left_anti")
                if manifest.mask
                else df
            )
            df = (
                df.unionByName(self._scan(table, manifest, parts).drop(VERSION_COLUMN))
                if parts
                else df
            )
        else:
            df = self._scan(table, manifest, parts).drop(VERSION_COLUMN)
        return (
            df if days is None else df.where(to_date(table.dated_by).isin(list(days)))
        )

    def read_or_empty(self, table: Table, like: DataFrame) -> DataFrame:
        """Read the table if it exists; otherwise return an empty DataFrame with the schema of ``like``."""
        return self.read(table) if self.exists(table) else self.no_rows(like.schema)

    def no_rows(self, schema: StructType | str) -> DataFrame:
        """Return a DataFrame that the optimiser knows is empty."""
        return self.spark.createDataFrame([], schema).limit(0)

    def append(self, table: Table, df: DataFrame, label: str = "") -> None:
        """Append rows to the table."""
        if not self.has_commit(table, label):
            version, staged = self._draft(table, df)
            self._commit(
                table,
                version,
                label,
                staged._replace(parts=[*self.contents(table).parts, *staged.parts]),
            )

    def append_missing(self, table: Table, df: DataFrame) -> None:
        """Append only the rows whose keys are not already in the table."""
        if self.exists(table):
            existing_keys = self.read(table).select(*table.key).distinct()
            df = lookup_join(df, existing_keys, table.key, "left_anti").select(
                *df.columns
            )
        self.append(table, df)

    def overwrite(self, table: Table, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``, which may be derived from it. Its source file, if any, is no longer read."""
        if not self.has_commit(table, label):
            version, staged = self._draft(table, df)
            self._commit(
                table, version, label, staged._replace(reads_delivered=False, mask=None)
            )

    def overwrite_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently. Each table commits independently."""
        run_concurrently(
            self.spark,
            *[partial(self.overwrite, table, df) for table, df in dfs_by_table.items()],
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        scope: DataFrame | None = None,
        label: str = "",
        arranged: bool = False,
    ) -> None:
        """Upsert ``df``, replacing all rows for each of its keys and rewriting only the affected partitions.

        ``scope`` contains some or all of the key columns. Existing rows that match it are deleted even if ``df`` has
        no replacement for them. If the date column is not part of the key, the affected partitions are found by
        scanning just the key and date columns, so a row's date may change. Set ``arranged`` to skip the rebalance
        when ``df`` is already evenly range-partitioned by date.
        """
        if not table.key:
            raise ValueError(f"table {table.name} has no key to replace by")
        if not self.exists(table) or self.has_commit(table, label):
            self.append(table, df, label)
            return
        current, (version, staged) = self.contents(table), self._draft(
            table, df, arranged
        )
        keys, affected_partitions = self._scan(table, staged, staged.parts).select(
            *table.key
        ), {part.folder for part in staged.parts}
        if scope is not None:
            existing_keys = self.read(table).select(*table.key).distinct()
            keys = keys.unionByName(
                materialize(
                    lookup_join(
                        existing_keys, scope.distinct(), scope.columns, "left_semi"
                    )
                )
            )
        if table.dated_by and table.dated_by not in table.key:
            affected_partitions |= _collect_partition_values(
                table,
                _join_on_keys(
                    self._scan(table, current, current.parts), keys, "left_semi"
                ),
            )
        elif scope is not None:
            affected_partitions |= _collect_partition_values(table, keys)

        parts = [
            *(part for part in current.parts if part.folder not in affected_partitions),
            *staged.parts,
        ]
        if stale_parts := [
            part for part in current.parts if part.folder in affected_partitions
        ]:
            unchanged_df = _join_on_keys(
                self._scan(table, current, stale_parts), keys.distinct(), "left_anti"
            )
            parts += self._store(table, unchanged_df, "kept", version)
        if current.reads_delivered and (affected_partitions or not keys.isEmpty()):
            # The source file is read-only, so record its replaced and deleted keys to filter them out on read.
            staged = staged._replace(mask=f"masks/{VERSION_COLUMN}={version}")
            keys = (
                keys.unionByName(self._masked_keys(table, current))
                if current.mask
                else keys
            )
            keys.distinct().write.parquet((self.root / table.name / staged.mask).path)
        self._commit(table, version, label, staged._replace(parts=parts))

    def replace_older(
        self, table: Table, df: DataFrame, time_col: str, or_equal: bool = False
    ) -> None:
        """Upsert only the keys that are new or whose existing rows have an earlier ``time_col`` than in ``df``."""
        if self.exists(table):
            df = filter_newer_than(df, self.read(table), table.key, time_col, or_equal)
        self.replace(table, df)

    def compact(self, table: Table) -> None:
        """Compact the files accumulated by appends into a single version."""
        current = self.contents(table)
        version = self._next_version(table)
        parts = self._store(
            table, self._scan(table, current, current.parts), "rows", version
        )
        self._commit(table, version, "", current._replace(parts=parts))

    def _next_version(self, table: Table) -> int:
        """Return the next unused version. Directories orphaned by failed writes keep theirs and are never read."""
        return 1 + max(
            _list_partition_values(self.root / table.name / "rows"), default=0
        )

    def _draft(
        self, table: Table, df: DataFrame, arranged: bool = False
    ) -> tuple[int, Manifest]:
        version = self._next_version(table)
        df = df.to(table.columns()) if table.schema else df
        parts = self._store(
            table,
            df.withColumn(VERSION_COLUMN, lit(version)),
            "rows",
            version,
            arranged,
        )
        return version, self.contents(table)._replace(
            columns=df.schema.jsonValue(), parts=parts
        )

    def _store(
        self,
        table: Table,
        df: DataFrame,
        kind: str,
        version: int,
        arranged: bool = False,
    ) -> list[PartitionFiles]:
        target = self.root / table.name / kind / f"{VERSION_COLUMN}={version}"
        df = df.withColumn(PARTITION_COLUMN, table.folder())
        if table.dated_by:
            # Unlike a repartition, a rebalance splits a skewed partition across as many tasks as needed.
            sort_cols = filter(None, (PARTITION_COLUMN, table.dated_by, *table.key))
            df = (
                df if arranged else df.hint("rebalance", PARTITION_COLUMN)
            ).sortWithinPartitions(*sort_cols)
        df.write.partitionBy(PARTITION_COLUMN).parquet(target.path)
        return [
            PartitionFiles(kind, version, partition)
            for partition in _list_partition_values(target)
        ]

    def _commit(
        self, table: Table, version: int, label: str, manifest: Manifest
    ) -> None:
        record = json.dumps({"layout": asdict(table), "contents": manifest._asdict()})
        (self.root / table.name / "commits").write_text(
            f"{version:08d}.{label}".rstrip("."), record
        )

    def _last_record(self, table: Table) -> dict | None:
        commits_dir = self.root / table.name / "commits"
        return next(
            (
                json.loads(commits_dir.read_text(name))
                for name in commits_dir.names()[-1:]
            ),
            None,
        )

    def _scan(
        self, table: Table, manifest: Manifest, parts: Sequence[PartitionFiles]
    ) -> DataFrame:
        data_schema = (
            StructType.fromJson(manifest.columns)
            if manifest.columns
            else table.columns()
        )
        paths = [
            f"{self.root.path}/{table.name}/{kind}/{VERSION_COLUMN}={v}/{PARTITION_COLUMN}={partition}"
            for kind, v, partition in parts
        ]
        schema = data_schema.add(VERSION_COLUMN, "integer")
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else self.no_rows(schema)
        )

    def _masked_keys(self, table: Table, manifest: Manifest) -> DataFrame:
        schema = StructType(
            [field for field in table.columns() if field.name in table.key]
        )
        return self.spark.read.schema(schema).parquet(
            (self.root / table.name / manifest.mask).path
        )


def collect_distinct_days(df: DataFrame, date_col: str) -> list[date]:
    """Collect a column's distinct dates for partition pruning. The result is small: at most one value per day."""
    return [row[0] for row in df.select(date_col).distinct().collect()]


def _list_partition_values(folder: Folder) -> list[int]:
    return [int(name.partition("=")[2]) for name in folder.names()]


def _collect_partition_values(table: Table, df: DataFrame) -> set[int]:
    return {
        partition for (partition,) in df.select(table.folder()).distinct().collect()
    }


def _join_on_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_condition = [
        col(name).eqNullSafe(col(f"_gone_{name}")) for name in keys.columns
    ]
    return df.join(
        keys.toDF(*[f"_gone_{name}" for name in keys.columns]), join_condition, how
    )
