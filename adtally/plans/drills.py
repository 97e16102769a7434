"""Fault injection for verifying, on a deployment's own storage, that a failed run leaves no partial state."""

import logging

from pyspark.sql import DataFrame

from adtally.plans.refresh import RAW_EVENTS_TABLE, RunResult, refresh
from adtally.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)


class DrillFailure(RuntimeError):
    """Raised deliberately to simulate a failure."""


class FailsAfterRawWrite(Transaction):
    """A transaction that fails after writing the raw rows, before writing any summary."""

    def append(self, table: str, df: DataFrame) -> DataFrame:
        stored_df = super().append(table, df)
        if table == RAW_EVENTS_TABLE:
            raise DrillFailure("stopped after writing the raw rows")
        return stored_df


class FailsBeforeCommit(Transaction):
    """A transaction that fails after writing every table, before committing."""

    def commit(self) -> Snapshot:
        raise DrillFailure("stopped before saving the cursor")


class FailsAfterCommit(Transaction):
    """A transaction that fails after committing, before returning to the caller."""

    def commit(self) -> Snapshot:
        super().commit()
        raise DrillFailure("stopped after publishing the outputs")


class FaultyWarehouse(Warehouse):
    """A view of a warehouse that creates its transactions from the failing class ``transaction_cls``."""

    def __init__(self, warehouse: Warehouse, transaction_cls: type[Transaction]):
        super().__init__(warehouse.spark, warehouse.root)
        self._fault = transaction_cls

    def begin(self) -> Transaction:
        return self._fault(self.snapshot())


def refresh_with_injected_failure(
    warehouse: Warehouse, source: DataFrame, transaction_cls: type[Transaction]
) -> RunResult:
    """Run a refresh with the failing ``transaction_cls``, log the error, and retry using only the persisted state."""
    try:
        refresh(FaultyWarehouse(warehouse, transaction_cls), source)
    except DrillFailure as exc:
        log.warning("The refresh %s; starting it again", exc)
    return refresh(Warehouse(warehouse.spark, warehouse.root), source)
