"""Look up built-in queries and stored tables by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from adtally.plans import corrections, ingest, upserts
from adtally.reports import estimates
from adtally.sources.warehouse import Warehouse
from adtally.streaming import live_totals, messages, windows

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "streaming",
    "audits",
    "reports",
    "models",
)

_KEYED_TABLES = {
    table.name: table
    for table in (
        ingest.PREPARED_EVENTS,
        ingest.SOURCE_EVENTS,
        messages.RECEIVED_EVENTS,
        live_totals.LATEST_WRITES,
    )
}
# Tables stored as mergeable intermediate state, mapped to the function that finalizes each on read.
_TABLE_FINALIZERS = {
    corrections.CAMPAIGN_TOTALS_TABLE: corrections.campaign_totals,
    corrections.DAILY_TOTALS_TABLE: corrections.daily_totals,
    upserts.PLACEMENTS_TABLE: upserts.placements,
    upserts.JOB_LIFETIMES_TABLE: upserts.lifetime_averages,
    estimates.JOB_SKETCHES_TABLE: estimates.active_jobs,
    live_totals.CORRECTED_TOTALS_TABLE: live_totals.corrected_totals,
    windows.PUBLISHER_HOURLY_WINDOWS.name: windows.publisher_hours,
    windows.CAMPAIGN_SLIDING_WINDOWS.name: windows.campaign_days,
}


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"adtally.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the input tables, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def read_stored_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read any table that a job maintains, finalizing it if it is stored as intermediate state."""
    if name in _KEYED_TABLES:
        return _KEYED_TABLES[name].read(warehouse.snapshot())
    return (
        _TABLE_FINALIZERS[name](warehouse)
        if name in _TABLE_FINALIZERS
        else warehouse.read(name)
    )
