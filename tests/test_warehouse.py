import random
import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from adtally.functions.times import utc_date
from adtally.plans.upkeep import expired_folders, gather_small_batches
from adtally.schemas import BIGINT, TEXT, build_schema
from adtally.session import materialize, run_with_cleanup
from adtally.sources.keyed import KeyedTable
from tests.support import assert_rows_equal, event, make_df, get_query_plan, settings

NOTES_TABLE = KeyedTable(
    "notes", "id", build_schema(id=BIGINT, note=TEXT), tidy_after=2
)


def commit(warehouse, write_fn):
    transaction = warehouse.begin()
    write_fn(transaction)
    return transaction.commit()


def make_events_on_days(spark, *days):
    return make_df(
        spark, [event(f"day {day}", ts=datetime(2024, 1, day)) for day in days]
    )


def test_commit_is_atomic_and_old_snapshots_remain_readable(spark, warehouse):
    first = commit(warehouse, lambda txn: txn.append("log", spark.range(2)))
    transaction = warehouse.begin()
    transaction.append("log", spark.range(2, 5))
    transaction.replace("total", spark.range(1))
    assert warehouse.snapshot() == first

    second = transaction.commit()
    assert (
        first.read("log").count(),
        warehouse.read("log").count(),
        warehouse.read("total").count(),
    ) == (2, 5, 1)
    assert_rows_equal(second.appended_since(first, "log"), [(2,), (3,), (4,)])


def test_concurrent_write_conflict_fails_second_commit(spark, warehouse):
    stale_transaction = warehouse.begin()
    stale_transaction.append("log", spark.range(5))
    commit(warehouse, lambda txn: txn.append("log", spark.range(2)))
    with pytest.raises(FileExistsError):
        stale_transaction.commit()
    assert warehouse.read("log").count() == 2


def test_finds_latest_version_among_many_commits(warehouse):
    assert [warehouse.begin().commit().version for _ in range(20)] == list(range(1, 21))


def test_missing_first_commit_raises_instead_of_returning_empty_snapshot(warehouse):
    warehouse.files.publish_text(warehouse.commit_path(5), "{}")
    with pytest.raises(RuntimeError, match="missing"):
        warehouse.snapshot()


def test_rejects_missing_table_and_schema_mismatch(spark, warehouse):
    with pytest.raises(KeyError, match="log"):
        warehouse.read("log")
    commit(warehouse, lambda txn: txn.append("log", spark.range(1)))
    with pytest.raises(ValueError, match="holds"):
        warehouse.begin().append("log", spark.range(1).toDF("other"))


def test_replace_dates_overwrites_only_target_partitions(spark, warehouse):
    before = commit(
        warehouse,
        lambda txn: txn.replace(
            "days", make_events_on_days(spark, 1, 2, 3), utc_date("ts")
        ),
    )
    target_dates = [date(2024, 1, day) for day in (2, 3, 4)]
    after = commit(
        warehouse,
        lambda txn: txn.replace_dates(
            "days", make_events_on_days(spark, 3, 3, 4), utc_date("ts"), target_dates
        ),
    )

    assert_rows_equal(after.read("days").select(F.day("ts")), [(1,), (3,), (3,), (4,)])
    assert set(before.folders("days")) & set(after.folders("days")) == {
        before.folders("days")[0]
    }
    assert len(after.read("days", dates=[date(2024, 1, 1)]).inputFiles()) == 1
    assert expired_folders(warehouse, 1) == [
        warehouse.path(folder) for folder in before.folders("days")[1:]
    ]
    with pytest.raises(ValueError, match="outside"):
        warehouse.begin().replace_dates(
            "days", make_events_on_days(spark, 1), utc_date("ts"), target_dates
        )


def test_maintenance_compacts_small_batches_and_lists_expired_folders(spark, warehouse):
    warehouse.begin().append("abandoned", spark.range(1))
    for start in range(3):
        commit(
            warehouse,
            lambda txn, start=start: txn.append("log", spark.range(start, start + 2)),
        )
    compacted = gather_small_batches(warehouse)
    warehouse.begin().append("running", spark.range(1))

    assert len(compacted.folders("log")) == 1
    assert_rows_equal(compacted.read("log"), [(0,), (1,), (1,), (2,), (2,), (3,)])
    assert gather_small_batches(warehouse) == compacted
    assert [
        Path(folder).name.split("-")[1] for folder in expired_folders(warehouse, 2)
    ] == ["abandoned"]
    assert len(expired_folders(warehouse, 1)) == 4
    assert all(Path(folder).exists() for folder in expired_folders(warehouse, 1))


@pytest.mark.parametrize(("size", "is_rewritten"), [(10, True), (20_000, False)])
def test_upsert_rewrites_base_table_only_when_changes_are_relatively_large(
    spark, warehouse, size, is_rewritten
):
    rng = random.Random(size)
    expected = {}

    def upsert(ids):
        rows = [
            {"id": row_id, "note": rng.choice([None, str(rng.random())])}
            for row_id in ids
        ]
        expected.update({row["id"]: row["note"] for row in rows})
        return commit(
            warehouse,
            lambda txn: NOTES_TABLE.upsert(
                txn, make_df(spark, rows, NOTES_TABLE.schema)
            ),
        )

    initial = upsert(range(size))
    for _ in range(5):
        latest = upsert(rng.sample(range(-3, 6), 4))
        assert len(latest.folders("notes_changes")) <= NOTES_TABLE.tidy_after
    assert_rows_equal(NOTES_TABLE.read(latest), expected.items())
    assert_rows_equal(
        NOTES_TABLE.lookup(latest, spark.range(8)),
        [(row_id, expected[row_id]) for row_id in range(8)],
    )
    assert (latest.folders("notes") != initial.folders("notes")) == is_rewritten


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_keeps_result_and_removes_only_own_temp_tables(spark):
    input_df = materialize(spark.range(3))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    result_df = run_with_cleanup(
        lambda: materialize(input_df).union(
            run_with_cleanup(lambda: materialize(input_df))
        )
    )
    assert (result_df.count(), input_df.count()) == (6, 3)
    assert (
        before < set(checkpoint_dir.iterdir())
        and len(set(checkpoint_dir.iterdir()) - before) == 1
    )


def test_cleanup_removes_temp_tables_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    input_df = materialize(spark.range(3))
    before = set(checkpoint_dir.iterdir())
    with pytest.raises(Exception, match="out of order"):
        run_with_cleanup(
            lambda: materialize(
                materialize(input_df).filter(
                    raise_error("out of order").cast("boolean")
                )
            )
        )
    assert set(checkpoint_dir.iterdir()) == before


def operators_above_scans(plan, ancestors=()):
    """Yield each Parquet scan in a physical plan with the names of the operators between it and the join it feeds."""
    if plan.nodeName().startswith("Scan parquet"):
        yield plan.toString(), ancestors
    ancestors = () if "Join" in plan.nodeName() else (*ancestors, plan.nodeName())
    for i in range(plan.children().size()):
        yield from operators_above_scans(plan.children().apply(i), ancestors)


@pytest.mark.parametrize("partitions", ["3", "8", "20"])
def test_bucketed_base_table_is_never_shuffled(spark, warehouse, partitions):
    for df in (spark.range(5000), spark.range(4990, 5010)):
        snapshot = commit(
            warehouse,
            lambda txn, df=df: NOTES_TABLE.upsert(txn, df.withColumn("note", lit("a"))),
        )
    base_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, base_conf | {"spark.sql.shuffle.partitions": partitions}):
        for result_df, expected_count in (
            (NOTES_TABLE.read(snapshot), 5010),
            (NOTES_TABLE.lookup(snapshot, spark.range(4000, 6000)), 1010),
        ):
            scans = operators_above_scans(
                result_df._jdf.queryExecution().executedPlan()
            )
            (base_scan_ancestors,) = [
                ancestors for scan, ancestors in scans if "Bucketed: true" in scan
            ]
            assert (
                "Exchange" not in base_scan_ancestors
                and result_df.count() == expected_count
            )


def test_lookup_reads_non_key_columns_only_from_matching_files(
    spark, warehouse, monkeypatch
):
    snapshot = commit(
        warehouse,
        lambda txn: NOTES_TABLE.upsert(
            txn, spark.range(5000).withColumn("note", lit("a"))
        ),
    )
    recorded_plans = []
    original_collect = type(spark.range(0)).collect

    def collect_spy(df):
        recorded_plans.append(get_query_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(spark.range(0)), "collect", collect_spy)
    assert NOTES_TABLE.lookup(snapshot, spark.range(6000, 7000)).inputFiles() == []
    assert re.findall("ReadSchema: (.*)", "".join(recorded_plans)) == [
        "struct<id:bigint>"
    ]

    (matching_file,) = snapshot.files_holding("notes", spark.range(1))
    result_df = NOTES_TABLE.lookup(snapshot, spark.range(1))
    # Corrupt the other files to verify that they are not opened.
    for file in Path(warehouse.root).glob("data/*/*.parquet"):
        if file.name != matching_file:
            file.write_bytes(b"damaged")
    assert_rows_equal(result_df, [(0, "a")])
