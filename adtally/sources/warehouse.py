"""A directory of Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder under ``data/``. A small JSON commit record under ``commits/``
then lists each table's folders, along with the job's progress, such as its cursor. Readers resolve tables
through the latest commit, so a job that fails before committing leaves no visible changes and can simply
be rerun. Files are never overwritten or deleted.

A warehouse supports one writer at a time and requires a file system with atomic file renames.
"""

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtally.operators.conform import create_empty_df
from adtally.schemas import select_fields
from adtally.session import new_scratch_path
from adtally.sources.files import HadoopFileSystem

MAX_RANGE_ROWS = 4_000_000


class Warehouse:
    """The tables stored under ``root``. Use ``snapshot`` to read them and ``begin`` to start a transaction."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return the snapshot at commit ``version``, defaulting to the latest. Version 0 is empty."""
        version = self._newest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        progress = json.loads(self.files.read_text(self.commit_path(version)))
        tables = {
            name: StoredTable.from_record(**metadata)
            for name, metadata in progress.pop("tables").items()
        }
        return Snapshot(self, version, progress, tables)

    def read(self, table: str) -> DataFrame:
        """Read the latest version of a table. Use ``snapshot`` to read several tables from the same commit."""
        return self.snapshot().read(table)

    def begin(self) -> "Transaction":
        """Start a transaction on the latest version."""
        return Transaction(self.snapshot())

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def commit_path(self, version: int) -> str:
        return self.path(f"commits/{version:010d}.json")

    def writes_until(self, version: int) -> list[str]:
        """List the data folders written for versions up to ``version``, including those from failed attempts."""
        matches = [
            re.fullmatch(r"(\d{10})-.+", name)
            for name in self.files.names_in(self.path("data"))
        ]
        return [
            f"data/{match[0]}"
            for match in matches
            if match and int(match[1]) <= version
        ]

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids listing every commit."""
        latest, step = 0, 1
        while step:
            if self.files.exists(self.commit_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if latest == 0 and any(
            not name.startswith(f"{1:010d}")
            for name in self.files.names_in(self.path("commits"))
        ):
            raise RuntimeError(
                f"The first commit records of {self.root} are missing; all must be kept"
            )
        return latest


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the schema and the data folders, relative to the warehouse root.

    With ``keys`` and ``buckets``, the table is a single folder bucketed and sorted by Spark. With only
    ``keys``, it is range-partitioned: ``folders`` lists individual files, each holding one key range.
    """

    schema: StructType
    folders: tuple[str, ...]
    keys: tuple[str, ...] = ()
    buckets: int = 0

    @classmethod
    def from_record(
        cls,
        schema: dict,
        folders: list[str],
        keys: Sequence[str] = (),
        buckets: int = 0,
    ) -> Self:
        return cls(StructType.fromJson(schema), tuple(folders), tuple(keys), buckets)

    def record(self) -> dict[str, Any]:
        return {**vars(self), "schema": self.schema.jsonValue()}


@dataclass(frozen=True)
class Snapshot:
    """A read-only view of the tables and the job's ``progress`` at one commit."""

    warehouse: Warehouse
    version: int
    progress: Mapping[str, Any]
    tables: Mapping[str, StoredTable]

    def folders(self, table: str) -> tuple[str, ...]:
        return self.tables[table].folders if table in self.tables else ()

    def dates(self, table: str) -> set[date]:
        """Return the partition dates of a date-partitioned table."""
        return {
            day
            for folder in self.folders(table)
            if (day := _parse_partition_date(folder))
        }

    def undated_folders(self, table: str) -> list[str]:
        """Return the folders without a partition date, whose rows may have any date or a null date."""
        return [
            folder
            for folder in self.folders(table)
            if _parse_partition_date(folder) is None
        ]

    def read(
        self,
        table: str,
        fallback_schema: StructType | None = None,
        dates: Collection[date | None] | None = None,
    ) -> DataFrame:
        """Read a table. If it does not exist and ``fallback_schema`` is given, return an empty DataFrame.

        With ``dates``, partitions for other dates are pruned. Undated folders are always read.
        """
        if table not in self.tables and fallback_schema is None:
            raise KeyError(
                f"No table {table} in {self.warehouse.root}, which holds {sorted(self.tables)}"
            )
        folders = self.folders(table)
        if folders and self.tables[table].buckets:
            return self._bucketed(self.tables[table])
        if dates is not None:
            selected_dates = {*dates, None}
            folders = [
                folder
                for folder in folders
                if _parse_partition_date(folder) in selected_dates
            ]
        return self.scan(
            folders,
            self.tables[table].schema if table in self.tables else fallback_schema,
        )

    def aligned(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Deduplicate ``keys_df`` and co-partition it with any table buckets, so joins do not shuffle the table."""
        num_buckets = self.tables[table].buckets if table in self.tables else 0
        return (
            keys_df.distinct().repartition(num_buckets, *keys_df.columns)
            if num_buckets
            else keys_df.distinct()
        )

    def files_holding(
        self, table: str, keys_df: DataFrame, among: Column | None = None
    ) -> list[str]:
        """Return the names of the files containing any key in ``keys_df``.

        Only the key columns are read. ``among`` is an optional filter on the stored rows.
        """
        if not self.folders(table):
            return []
        stored_df = self.read(table).select(*keys_df.columns, "_metadata.file_name")
        matched_df = (stored_df if among is None else stored_df.filter(among)).join(
            self.aligned(table, keys_df), keys_df.columns, "semi"
        )
        return [name for (name,) in matched_df.select("file_name").distinct().collect()]

    def appended_since(self, previous: "Snapshot", table: str) -> DataFrame:
        """Return the rows added to an append-only table since the ``previous`` snapshot."""
        previous_folders = set(previous.folders(table))
        if not previous_folders <= set(self.folders(table)):
            raise ValueError(f"{table} was rewritten after version {previous.version}")
        return self.scan(
            [f for f in self.folders(table) if f not in previous_folders],
            self.tables[table].schema,
        )

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given folders of a single table."""
        spark = self.warehouse.spark
        if not folders:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(*map(self.warehouse.path, folders))

    def _bucketed(self, table: StoredTable) -> DataFrame:
        """Register and read the folder as an external table, since Spark only gets bucket metadata from its catalog."""
        spark, (folder,) = self.warehouse.spark, table.folders
        name = _get_catalog_name(self.warehouse.path(folder))
        keys_sql = ", ".join(f"`{key}`" for key in table.keys)
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in table.schema
        )
        location = (
            self.warehouse.files.uri(self.warehouse.path(folder))
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet "
            f"CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {table.buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


class Transaction:
    """Changes staged on top of the ``base`` snapshot, invisible to readers until ``commit``.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot):
        self.base = base
        self.version = base.version + 1
        self.progress = dict(base.progress)
        self._warehouse = base.warehouse
        self._tables = dict(base.tables)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return the materialized copy, which is unaffected by later source changes."""
        return self._add(table, df.schema, self._write(table, df))

    def replace(
        self, table: str, df: DataFrame, date_col: Column | None = None
    ) -> None:
        """Overwrite a table, partitioning it by ``date_col`` if given."""
        folders = (
            self._write(table, df)
            if date_col is None
            else self._write_by_date(table, df, date_col)
        )
        self._tables[table] = StoredTable(df.schema, folders)

    def replace_bucketed(self, table: str, df: DataFrame, key: str) -> None:
        """Overwrite a table, bucketed by ``key`` with one sorted file per shuffle partition."""
        spark = df.sparkSession
        folder = self._new_folder(table)
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        path = self._warehouse.path(folder)
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            _get_catalog_name(path), "parquet", path=self._warehouse.files.uri(path)
        )
        self._tables[table] = StoredTable(df.schema, (folder,), (key,), num_buckets)

    def replace_ranges(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        files: Collection[str],
        num_ranges: int,
    ) -> None:
        """Replace ``files`` with ``df``, range-partitioned by ``keys`` into ``num_ranges`` files (more if large)."""
        self._check_columns(table, df.schema)
        new_files = self._write_ranges(
            table, df.repartitionByRange(num_ranges, *keys).sortWithinPartitions(*keys)
        )
        retained_files = sorted(set(self._folders(table)) - set(files))
        self._tables[table] = StoredTable(
            df.schema, (*retained_files, *new_files), tuple(keys)
        )

    def replace_dates(
        self,
        table: str,
        df: DataFrame,
        date_col: Column,
        dates: Collection[date | None],
    ) -> None:
        """Overwrite the partitions for ``dates`` (``None`` for undated folders), dropping any left without rows."""
        self._check_columns(table, df.schema)
        target_dates = set(dates)
        new_folders = self._write_by_date(table, df, date_col)
        if (
            unexpected_dates := set(map(_parse_partition_date, new_folders))
            - target_dates
        ):
            raise ValueError(
                f"Rows for {table} fall outside the dates being replaced: {unexpected_dates}"
            )
        retained_folders = tuple(
            folder
            for folder in self._folders(table)
            if _parse_partition_date(folder) not in target_dates
        )
        self._tables[table] = StoredTable(df.schema, retained_folders + new_folders)

    def route(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> list[DataFrame]:
        """Append each row to the table named by ``destination``, in a single pass over ``df``.

        ``columns_by_table`` lists the columns of each destination. Returns the materialized copies in that order.
        """
        new_folders = self._write(
            "+".join(columns_by_table), df.withColumn("table", destination), "table"
        )
        return [
            self._add(
                table,
                select_fields(df.schema, *columns),
                [
                    folder
                    for folder in new_folders
                    if folder.endswith(f"/table={table}")
                ],
            )
            for table, columns in columns_by_table.items()
        ]

    def gather(self, table: str, folders: Sequence[str]) -> None:
        """Compact the given undated folders of a table into one, without changing its rows."""
        metadata = self._tables[table]
        df = self.base.scan(folders, metadata.schema)
        if metadata.keys:
            compacted_paths = self._write_ranges(table, df.orderBy(*metadata.keys))
        else:
            compacted_paths = self._write(table, df.hint("rebalance"))
        self._tables[table] = replace(
            metadata,
            folders=(*sorted(set(metadata.folders) - set(folders)), *compacted_paths),
        )

    def clear(self, table: str, schema: StructType) -> None:
        """Truncate a table, set its schema, and remove the progress stored under its name."""
        self._tables[table] = StoredTable(schema, ())
        self.progress.pop(table, None)

    def commit(self) -> Snapshot:
        """Publish all changes. Raises ``FileExistsError`` if another writer committed first."""
        tables = {name: table.record() for name, table in self._tables.items()}
        record = json.dumps({**self.progress, "tables": tables})
        self._warehouse.files.publish_text(
            self._warehouse.commit_path(self.version), record
        )
        return Snapshot(
            self._warehouse, self.version, dict(self.progress), dict(self._tables)
        )

    def _folders(self, table: str) -> tuple[str, ...]:
        return self._tables[table].folders if table in self._tables else ()

    def _add(self, table: str, schema: StructType, folders: Sequence[str]) -> DataFrame:
        self._check_columns(table, schema)
        self._tables[table] = StoredTable(schema, (*self._folders(table), *folders))
        return self.base.scan(folders, schema)

    def _check_columns(self, table: str, schema: StructType) -> None:
        metadata = self._tables.get(table)
        if metadata and metadata.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{table} holds {metadata.schema.simpleString()}, not {schema.simpleString()}"
            )

    def _write_by_date(
        self, table: str, df: DataFrame, date_col: Column
    ) -> tuple[str, ...]:
        # Rebalancing keeps the file count per date low while splitting skewed dates across tasks.
        return self._write(
            table, df.withColumn("date", date_col).hint("rebalance", "date"), "date"
        )

    def _write_ranges(self, table: str, sorted_df: DataFrame) -> list[str]:
        folder = self._new_folder(table)
        path = self._warehouse.path(folder)
        sorted_df.write.option("maxRecordsPerFile", MAX_RANGE_ROWS).parquet(path)
        return [
            f"{folder}/{name}"
            for name in self._warehouse.files.names_in(path)
            if name.endswith(".parquet")
        ]

    def _new_folder(self, name: str) -> str:
        return f"data/{self.version:010d}-{name}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> tuple[str, ...]:
        folder = self._new_folder(name)
        path = self._warehouse.path(folder)
        df.write.parquet(path, partitionBy=partition_by)
        if partition_by is None:
            return (folder,)
        children = self._warehouse.files.names_in(path)
        return tuple(
            f"{folder}/{child}"
            for child in children
            if child.startswith(f"{partition_by}=")
        )


def _get_catalog_name(path: str) -> str:
    return f"adtally_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"


def _parse_partition_date(folder: str) -> date | None:
    match = re.search(r"/date=(\d{4}-\d\d-\d\d)$", folder)
    return date.fromisoformat(match[1]) if match else None
