import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from adtally.operators.enrich import enrich
from adtally.operators.merge import GREATEST, KEEP, merge_keyed
from adtally.operators.summaries import CAMPAIGN_SUMMARY, PUBLISHER_SUMMARY
from adtally.plans import drills, upserts
from adtally.plans.refresh import NULL_KEY_GROUPS_TABLE, reset
from adtally.plans.upkeep import expired_folders, gather_small_batches
from adtally.schemas import BIGINT, CAMPAIGN_STATE_SCHEMA, DOUBLE, TEXT, build_schema
from tests.odd_tables import INT_MAX
from tests.support import assert_rows_equal, event, make_df

TABLE_SCHEMA = build_schema(job=BIGINT, site=TEXT, clicks=BIGINT, mean=DOUBLE)
MERGE_KEYS = ["job", "site"]

table_contents_strategy = st.dictionaries(
    st.tuples(st.integers(0, 2), st.sampled_from(["a", "A", "a "])),
    st.tuples(st.none() | st.integers(-(2**40), 2**40), st.none() | st.floats(-9, 9)),
)


def table(spark, *rows):
    return make_df(
        spark,
        [dict(zip(TABLE_SCHEMA.names, row, strict=True)) for row in rows],
        TABLE_SCHEMA,
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(stored=table_contents_strategy, incoming=table_contents_strategy)
def test_merge_matches_dict_reference_implementation(spark, stored, incoming):
    expected = {key: (*values, "kept") for key, values in stored.items()}
    for key, (clicks, mean) in incoming.items():
        counts = [
            count for count in (clicks, stored.get(key, [None])[0]) if count is not None
        ]
        expected[key] = (
            sum(counts) if counts else None,
            mean,
            "updated" if key in stored else "inserted",
        )

    input_dfs = [
        table(spark, *[key + values for key, values in records.items()])
        for records in (stored, incoming)
    ]
    merged_df = merge_keyed(*input_dfs, MERGE_KEYS, ["clicks"], action_column="action")
    assert_rows_equal(merged_df, [key + values for key, values in expected.items()])


def test_merge_applies_rules_and_marks_unchanged_rows(spark):
    stored_df = table(spark, (1, "a", 5, None), (2, "a", 5, 1.0))
    incoming_df = table(spark, (1, "a", 3, 7.0), (2, "a", 9, 7.0))
    rules = {"clicks": GREATEST, "mean": KEEP}
    merged_df = merge_keyed(
        stored_df,
        incoming_df,
        MERGE_KEYS,
        rules=rules,
        action_column="action",
        mark_unchanged=True,
    )
    assert_rows_equal(
        merged_df, [(1, "a", 5, None, "unchanged"), (2, "a", 9, 1.0, "updated")]
    )


def test_merge_rejects_unknown_additive_column(spark):
    with pytest.raises(ValueError, match="click"):
        merge_keyed(table(spark), table(spark), MERGE_KEYS, ["click"])


@pytest.mark.parametrize("earlier_batches", [0, 1])
def test_upsert_with_null_key_fails_without_committing(
    spark, warehouse, earlier_batches
):
    for batch_index in range(earlier_batches):
        upserts.upsert(
            warehouse,
            "totals",
            f"good {batch_index}",
            table(spark, (1, "a", 1, 1.0)),
            MERGE_KEYS,
        )
    with pytest.raises(PySparkException, match="null site"):
        upserts.upsert(
            warehouse,
            "totals",
            "bad",
            table(spark, (2, "a", 1, 1.0), (1, None, 1, 1.0)),
            MERGE_KEYS,
        )
    assert warehouse.snapshot().version == earlier_batches


def test_renamed_publisher_sums_across_names_and_takes_averages_from_max_name(spark):
    scores_by_name = {"Board": 10, "Zed": 30, None: 90}
    events_df = make_df(
        spark,
        [
            event(str(name), publisher_name=name, quality_score=score)
            for name, score in scores_by_name.items()
        ],
    )
    assert PUBLISHER_SUMMARY.aggregate(enrich(events_df)).count() == 3
    assert_rows_equal(
        PUBLISHER_SUMMARY.delta(enrich(events_df)),
        [(1, "Zed", 3000, 150, 15, 30.0, 0.05, 2.0, 20.0, 0.05)],
    )


def test_import_summary_widens_types_and_batch_merge_is_idempotent(spark, warehouse):
    initial_state_df = make_df(
        spark,
        [{"campaign_id": 101, "total_impressions": INT_MAX, "avg_cpc": 9.0}],
        CAMPAIGN_STATE_SCHEMA,
    )
    batch_df = make_df(spark, [event("a", cost=None), event("b", campaign_id=None)])
    upserts.import_summary(warehouse, CAMPAIGN_SUMMARY, initial_state_df)

    assert upserts.merge_summary(warehouse, CAMPAIGN_SUMMARY, "monday", batch_df)
    assert not upserts.merge_summary(warehouse, CAMPAIGN_SUMMARY, "monday", batch_df)
    assert not upserts.import_summary(warehouse, CAMPAIGN_SUMMARY, initial_state_df)
    assert_rows_equal(
        warehouse.read(CAMPAIGN_SUMMARY.table),
        [(101, INT_MAX + 1000, 50, 5, 0.05, None, None, 0.0)],
    )
    assert_rows_equal(
        warehouse.read(NULL_KEY_GROUPS_TABLE),
        [(CAMPAIGN_SUMMARY.table, 1, 1000, 50, 5)],
    )


def test_import_summary_does_not_overwrite_existing_data(spark, warehouse):
    upserts.merge_summary(
        warehouse, CAMPAIGN_SUMMARY, "monday", make_df(spark, [event("a")])
    )
    with pytest.raises(ValueError, match="already has content"):
        upserts.import_summary(
            warehouse, CAMPAIGN_SUMMARY, make_df(spark, [], CAMPAIGN_STATE_SCHEMA)
        )


def test_upsert_with_duplicate_keys_matches_sequential_upserts(spark, warehouse):
    upserts.upsert(
        warehouse,
        "totals",
        "first",
        table(spark, (1, "a", 10, 1.0)),
        MERGE_KEYS,
        ["clicks"],
    )
    rows = [
        (1, "a", 2, None, 3),
        (1, "a", 1, 9.0, 2),
        (2, "a", None, 5.0, 1),
        (2, "a", None, 4.0, 2),
    ]
    updates_df = spark.createDataFrame(rows, build_schema(TABLE_SCHEMA, day=BIGINT))
    upserts.upsert(
        warehouse, "totals", "second", updates_df, MERGE_KEYS, ["clicks"], order=["day"]
    )
    assert_rows_equal(
        warehouse.read("totals"), [(1, "a", 13, None), (2, "a", None, 4.0)]
    )

    upserts.upsert(
        warehouse, "totals", "unordered", updates_df.drop("day"), MERGE_KEYS, ["clicks"]
    )
    assert_rows_equal(
        warehouse.read("totals"), [(1, "a", 16, 9.0), (2, "a", None, 5.0)]
    )
    with pytest.raises(PySparkException, match="Cannot fold mean"):
        upserts.upsert(
            warehouse,
            "totals",
            "unfoldable",
            updates_df.drop("day"),
            MERGE_KEYS,
            rules={"mean": "{old} * {new}"},
        )


def test_merge_backlog_quarantines_rows_with_null_keys(spark, warehouse):
    rows = [
        {"campaign_id": key, "total_clicks": 5, "day": day}
        for key in (1, None)
        for day in (1, 2)
    ]
    backlog_df = make_df(spark, rows, build_schema(CAMPAIGN_SUMMARY.schema, day=BIGINT))
    upserts.merge_backlog(warehouse, CAMPAIGN_SUMMARY, "backlog", backlog_df, ["day"])
    assert_rows_equal(
        warehouse.read(CAMPAIGN_SUMMARY.table).select("campaign_id", "total_clicks"),
        [(1, 10)],
    )
    assert_rows_equal(
        warehouse.read("campaign_summary_unkeyed").select("day"), [(1,), (2,)]
    )


def test_small_batch_rewrites_only_affected_files(spark, warehouse):
    def merge_batch(batch_id, *job_ids):
        upserts.merge_placements(
            warehouse,
            batch_id,
            make_df(spark, [event("e", job_id=job_id) for job_id in job_ids]),
        )
        return set(warehouse.snapshot().folders(upserts.PLACEMENTS_TABLE))

    def get_changed_rows():
        return (
            upserts.placements(warehouse)
            .filter("merge_action != 'kept'")
            .select("job_id", "clicks", "merge_action")
        )

    files_before = merge_batch("history", *range(16_000))
    files_after = merge_batch("small", 7, -1)
    assert (
        len(files_before) == 8
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )
    assert_rows_equal(get_changed_rows(), [(7, 100, "updated"), (-1, 50, "inserted")])
    assert expired_folders(warehouse, 1) == [
        warehouse.path(file) for file in files_before - files_after
    ]

    assert files_after <= merge_batch("empty")
    gather_small_batches(warehouse)
    assert get_changed_rows().isEmpty()
    merge_batch("after gathering", 7)
    assert_rows_equal(get_changed_rows(), [(7, 150, "updated")])
    assert upserts.placements(warehouse).count() == 16_001


def test_committed_batch_ids_are_tracked_outside_commit_record(warehouse):
    def commit_batch(target_warehouse, batch_id):
        return upserts.commit_batch_once(
            target_warehouse, CAMPAIGN_SUMMARY.table, batch_id, lambda _: None
        )

    with pytest.raises(drills.DrillFailure):
        commit_batch(
            drills.FaultyWarehouse(warehouse, drills.FailsBeforeCommit), "failed"
        )
    assert [
        commit_batch(warehouse, batch_id)
        for batch_id in ("first", "failed", "last") * 2
    ] == [True] * 3 + [False] * 3
    assert "first" not in warehouse.files.read_text(warehouse.commit_path(3))
    reset(warehouse)
    assert commit_batch(warehouse, "last") and commit_batch(warehouse, "first")
