"""Upsert a batch into a keyed table."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, raise_error, struct, when

from adtally.functions.totals import sum_columns

# A merge rule is a SQL template that combines a column's stored and incoming values for a matched key.
ADD = "COALESCE({old} + {new}, {old}, {new})"
OVERWRITE = "{new}"
KEEP = "{old}"
LEAST = "LEAST({old}, {new})"
GREATEST = "GREATEST({old}, {new})"


def merge_keyed(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    additive_columns: Iterable[str] = (),
    *,
    rules: Mapping[str, str] | None = None,
    action_column: str | None = None,
    mark_unchanged: bool = False,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``. Keys must be unique on each side; see ``combine_duplicate_keys``.

    Unmatched rows from either side pass through unchanged. For matched keys, ``additive_columns`` are summed,
    ignoring nulls; columns in ``rules`` follow their rule; and all others take the incoming value,
    even if it is null. A null key fails the job. The result has the columns of ``incoming``, plus an optional
    ``action_column`` containing ``kept``, ``inserted``, ``updated`` or, with ``mark_unchanged``,
    ``unchanged``.
    """
    value_columns = [name for name in incoming.columns if name not in keys]
    rules = {**dict.fromkeys(additive_columns, ADD), **(rules or {})}
    if unknown_columns := rules.keys() - set(value_columns):
        raise ValueError(
            f"Not value columns of the incoming rows: {sorted(unknown_columns)}"
        )

    # Packing each side's values into a struct distinguishes a missing row from an all-null row.
    value_struct = struct(*value_columns)
    joined = stored.select(*keys, value_struct.alias("_old")).join(
        incoming.select(*keys, value_struct.alias("_new")), list(keys), "full"
    )

    def build_column_expr(name: str) -> str:
        if name in keys:
            return f"COALESCE(`{name}`, raise_error('Cannot merge a row with a null {name}')) AS `{name}`"
        old, new = f"_old.`{name}`", f"_new.`{name}`"
        return _build_merge_case_expr(
            old, new, rules.get(name, OVERWRITE).format(old=old, new=new), name
        )

    select_exprs = [build_column_expr(name) for name in incoming.columns]
    if action_column:
        is_unchanged = (
            f"_old = struct({', '.join(map(build_column_expr, value_columns))})"
            if mark_unchanged
            else "false"
        )
        on_match = f"IF({is_unchanged}, 'unchanged', 'updated')"
        select_exprs.append(
            _build_merge_case_expr("'kept'", "'inserted'", on_match, action_column)
        )
    return joined.selectExpr(*select_exprs)


def combine_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    additive_columns: Iterable[str] = (),
    order_by: Sequence[str] = (),
    rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate to one row per key, so that merging it is equivalent to merging the rows in ``order_by`` order.

    The ordering columns are dropped. Ties are broken by column values, so the result does not depend on input
    order. A duplicate key fails the job if any column uses a rule that is not defined in this module.
    """
    rules = {**dict.fromkeys(additive_columns, ADD), **(rules or {})}
    column_rules = {
        name: rules.get(name, OVERWRITE)
        for name in df.columns
        if name not in (*keys, *order_by)
    }
    sort_key = struct(
        *order_by,
        *[name for name, rule in column_rules.items() if rule in (OVERWRITE, KEEP)],
    )

    def aggregate_column(name: str, rule: str) -> Column:
        if rule in (OVERWRITE, KEEP):
            return (F.max if rule == OVERWRITE else F.min)(sort_key)[name]
        if agg_func := {ADD: F.sum, LEAST: F.min, GREATEST: F.max}.get(rule):
            return agg_func(name).cast(df.schema[name].dataType)
        duplicate_key_error = raise_error(f"Cannot fold {name} of a repeated key")
        return when(count("*") == 1, first(name)).otherwise(duplicate_key_error)

    aggregated = df.groupBy(*keys).agg(
        *[
            aggregate_column(name, rule).alias(name)
            for name, rule in column_rules.items()
        ]
    )
    return aggregated.select(*[name for name in df.columns if name not in order_by])


def _build_merge_case_expr(
    only_stored: str, only_incoming: str, on_match: str, alias: str
) -> str:
    cases = f"WHEN _new IS NULL THEN {only_stored} WHEN _old IS NULL THEN {only_incoming} ELSE {on_match}"
    return f"CASE {cases} END AS `{alias}`"


def merge_totals(
    stored: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``deltas`` to a table whose non-key columns are all additive. Null is treated as a regular key value."""
    measures = [name for name in deltas.columns if name not in keys]
    return (
        stored.select(*deltas.columns)
        .union(deltas)
        .groupBy(*keys)
        .agg(*sum_columns(*measures))
    )
