"""Read inputs with their declared schemas, from files or through any Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit
from pyspark.sql.types import StructType, TimestampType

from adtally.operators.batches import filter_after_cursor
from adtally.operators.conform import conform_to_schema
from adtally.schemas import (
    EVENT_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    TIMESTAMP_NTZ,
    build_schema,
)
from adtally.sources.files import HadoopFileSystem

MAX_SCHEMA_CHECK_FILES = 64

_TEXT_FORMATS = ("csv", "json")
# Fail on malformed records or a header/schema mismatch, and parse timestamps without an offset as UTC.
_STRICT_TEXT_OPTIONS = {"mode": "FAILFAST", "enforceSchema": "false", "timeZone": "UTC"}


class MissingColumnsError(ValueError):
    """Raised when a source lacks declared columns, which would otherwise be loaded as null."""


@dataclass(frozen=True)
class Source:
    """A table's data source: a Spark ``format``, its ``options`` and, for files, a ``path``.

    ``date_column`` names a partition column that holds the UTC date of ``ts``. When it is set, a scan from
    a cursor prunes the older partitions.

    Reading or streaming Parquet raises ``MissingColumnsError`` if a file lacks a declared column. Only the
    newest ``MAX_SCHEMA_CHECK_FILES`` files are checked, since upstream schema changes show up there.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    date_column: str | None = None

    def read(
        self,
        spark: SparkSession,
        schema: StructType = EVENT_SCHEMA,
        after: datetime | None = None,
        keep_null_ts: bool = False,
    ) -> DataFrame:
        """Read the table with its declared schema.

        If ``after`` is given, return only rows with a later ``ts``, plus rows with a null ``ts`` if ``keep_null_ts``.
        """
        reader = spark.read.format(self.format).options(**self._reader_options())
        if file_schema := self._file_schema(schema):
            reader = reader.schema(file_schema)
        df = reader.load(self.path)
        if self.format == "parquet":
            self._require_columns(df, schema)
        if after is not None:
            df = self._newer_rows(df, after, keep_null_ts)
        return conform_to_schema(df, schema)

    def stream(
        self, spark: SparkSession, schema: StructType = EVENT_SCHEMA
    ) -> DataFrame:
        """Read the table's existing and new rows as a stream with the declared schema."""
        reader = spark.readStream.format(self.format).options(**self._reader_options())
        path = self.path
        if self.format == "parquet" and HadoopFileSystem(spark, path).matches(path):
            self.read(spark, schema)
        if path and HadoopFileSystem(spark, path).is_file(path):
            # A file stream requires a directory or a glob, so express a single file as a glob.
            directory, separator, file_name = path.rpartition("/")
            path = f"{directory}{separator}{{{file_name}}}"
        df = (
            reader.schema(self._file_schema(schema) or schema).load(path)
            if path
            else reader.load()
        )
        return conform_to_schema(df, schema)

    def _reader_options(self) -> dict[str, str]:
        return {
            **(_STRICT_TEXT_OPTIONS if self.format in _TEXT_FORMATS else {}),
            **self.options,
        }

    def _file_schema(self, schema: StructType) -> StructType | None:
        """Return the read schema, or ``None`` if the source provides its own."""
        if self.format in _TEXT_FORMATS:
            # Timestamp strings may include a UTC offset, which TimestampType applies but TimestampNTZType does not.
            return build_schema(
                **{
                    f.name: (
                        TimestampType() if f.dataType == TIMESTAMP_NTZ else f.dataType
                    )
                    for f in schema
                }
            )
        return schema if self.format == "parquet" else None

    def _newer_rows(
        self, df: DataFrame, cursor: datetime, keep_null_ts: bool
    ) -> DataFrame:
        """Filter to rows after ``cursor`` using the source's native types, to allow predicate pushdown."""
        cursor_utc = (
            cursor.astimezone(UTC) if cursor.tzinfo else cursor.replace(tzinfo=UTC)
        )
        if self.date_column:
            partition_date = col(self.date_column)
            df = df.filter(
                (partition_date >= cursor_utc.date().isoformat())
                | (partition_date.isNull() & lit(keep_null_ts))
            )
        if df.select("ts").schema[0].dataType == TimestampType():
            is_newer = col("ts") > lit(cursor_utc.isoformat()).cast("timestamp")
            return df.filter(is_newer | (isnull("ts") & lit(keep_null_ts)))
        return filter_after_cursor(df, cursor, keep_null_ts)

    def _require_columns(self, df: DataFrame, schema: StructType) -> None:
        # Keep the file list in the JVM, as it may contain millions of paths.
        spark = df.sparkSession
        files = df._jdf.inputFiles()
        if len(files) > MAX_SCHEMA_CHECK_FILES:
            listing = spark.read.options(**self.options).load(self.path, "binaryFile")
            newest_files = listing.orderBy(desc("modificationTime")).select(
                "_metadata.file_path"
            )
            files = [file for (file,) in newest_files.take(MAX_SCHEMA_CHECK_FILES)]
        for file in files:
            file_columns = {
                name.lower()
                for name in HadoopFileSystem(spark, file).parquet_columns(file)
            }
            if missing := [
                name
                for name in schema.names
                if name not in file_columns and f"/{name}=" not in file
            ]:
                raise MissingColumnsError(
                    f"{file} lacks the columns {', '.join(missing)}"
                )


def get_input_source(data_dir: str, name: str) -> Source:
    """Return the source for the input table stored at ``<data_dir>/<name>.parquet``."""
    return Source(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data directory with its declared schema."""
    return get_input_source(data_dir, name).read(spark, INPUT_TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data directory as a file stream."""
    return get_input_source(data_dir, name).stream(spark, INPUT_TABLE_SCHEMAS[name])


def read_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source events from a data directory, including their ``written_at`` timestamps."""
    return read_table(spark, data_dir, "tracking")
