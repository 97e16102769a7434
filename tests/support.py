"""Helpers for building small test tables and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtally.schemas import INPUT_TABLE_SCHEMAS, TRACKING_SCHEMA

_DEFAULT_EVENT = {
    "ts": datetime(2024, 1, 1, 9),
    "publisher_id": 1,
    "publisher_name": "Board",
    "publisher_traffic": "HIGH",
    "publisher_quality": "MED",
    "bid": 2,
    "job_id": 10,
    "campaign_id": 101,
    "industry": "Retail",
    "location": "North",
    "impressions": 1000,
    "clicks": 50,
    "apply_count": 5,
    "cost": 100.0,
    "quality_score": 60,
    "device": "mobile",
    "hour": 9,
    "day_of_week": 1,
    "written_at": datetime(2024, 1, 1, 9),
}


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_tracking_pandas(data_dir: str) -> pd.DataFrame:
    """Read the tracking table into pandas, using nullable integers to avoid a lossy cast to float."""
    dtype_mapping = dict.fromkeys([pa.int32(), pa.int64()], pd.Int64Dtype())
    return pq.read_table(f"{data_dir}/tracking.parquet").to_pandas(
        types_mapper=dtype_mapping.get
    )


def event(event_id: str, **overrides) -> dict:
    """Build an event row from the default values, with ``overrides`` applied."""
    return {"event_id": event_id, **_DEFAULT_EVENT, **overrides}


def make_arrow_table(
    rows: Iterable[Mapping], schema: StructType = TRACKING_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = TRACKING_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and floating-point rounding error."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, allow_empty: bool = False
) -> None:
    """Assert that ``result`` has the same schema and rows as ``sql`` run in DuckDB on the same input tables."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        expected = conn.sql(sql).to_arrow_table()
    assert allow_empty or expected.num_rows > 0
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(
        *(zip(*table.to_pydict().values(), strict=True) for table in (actual, expected))
    )


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
