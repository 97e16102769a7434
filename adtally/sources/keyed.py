"""A warehouse table with one row per key that is too large to rewrite for every batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from adtally.operators.conform import create_empty_df
from adtally.operators.versions import get_latest_by_key
from adtally.schemas import BIGINT, build_schema
from adtally.sources.warehouse import Snapshot, Transaction


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts append to a change table, which readers merge with the base table.

    After ``tidy_after`` upserts the changes are compacted to one row per key. Once they reach a quarter
    of the base table's size they are merged into it, so a full rewrite is rare at any scale. The base
    table is bucketed by the key, so neither a read nor a lookup shuffles it.
    """

    name: str
    key: str
    schema: StructType
    tidy_after: int = 16

    @property
    def _changes_name(self) -> str:
        return f"{self.name}_changes"

    @property
    def _changes_schema(self) -> StructType:
        return build_schema(self.schema, changed_in=BIGINT)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current row for every key."""
        return self._overlay(snapshot, self._changes(snapshot))

    def versions(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return all stored row versions for ``keys``, both current and superseded.

        The key column is scanned first, and other columns are read only from files with a matching key.
        """
        keys, matched_df = keys.select(self.key), create_empty_df(
            keys.sparkSession, self._changes_schema
        )
        for table in (self.name, self._changes_name):
            if files := snapshot.files_holding(table, keys):
                df = snapshot.read(table).filter(col("_metadata.file_name").isin(files))
                df = df.join(snapshot.aligned(table, keys), self.key, "semi")
                matched_df = matched_df.unionByName(df, allowMissingColumns=True)
        return matched_df

    def lookup(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return the current rows for ``keys``."""
        return self._newest(self.versions(snapshot, keys)).select(*self.schema.names)

    def replace(self, transaction: Transaction, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        transaction.replace_bucketed(self.name, df.select(*self.schema.names), self.key)
        transaction.clear(self._changes_name, self._changes_schema)

    def upsert(self, transaction: Transaction, df: DataFrame) -> None:
        """Insert or replace whole rows. Call at most once per transaction; ``df`` must have one row per key."""
        snapshot = transaction.base
        new_changes = df.select(
            *self.schema.names,
            lit(transaction.version).cast(BIGINT).alias("changed_in"),
        )
        if not snapshot.folders(self.name):
            self.replace(transaction, df)
        elif len(snapshot.folders(self._changes_name)) < self.tidy_after:
            transaction.append(self._changes_name, new_changes)
        elif 4 * _get_table_size_bytes(
            snapshot, self._changes_name
        ) < _get_table_size_bytes(snapshot, self.name):
            transaction.replace(
                self._changes_name,
                self._newest(self._changes(snapshot).union(new_changes)),
            )
        else:
            self.replace(
                transaction,
                self._overlay(snapshot, self._changes(snapshot).union(new_changes)),
            )

    def _changes(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self._changes_name, self._changes_schema)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return get_latest_by_key(versions, self.key, ["changed_in"])

    def _overlay(self, snapshot: Snapshot, changes: DataFrame) -> DataFrame:
        changed_keys = snapshot.aligned(self.name, changes.select(self.key))
        unchanged_df = snapshot.read(self.name, self.schema).join(
            changed_keys, self.key, "anti"
        )
        return unchanged_df.unionByName(
            self._newest(changes).drop("changed_in")
        ).select(*self.schema.names)


def _get_table_size_bytes(snapshot: Snapshot, table: str) -> int:
    warehouse = snapshot.warehouse
    return sum(
        warehouse.files.size(warehouse.path(directory))
        for directory in snapshot.folders(table)
    )
