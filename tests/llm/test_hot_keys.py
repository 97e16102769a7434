"""Check that a hot key with a third of all rows is spread across tasks without broadcast joins or AQE skew handling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, input_file_name, lit

from adtally.llm.embedding_duplicates import group_near_vectors
from adtally.llm.hot_keys import HotKeys
from adtally.llm.line_dedup import deduplicate_lines
from adtally.llm.mixing import assign_cyclic_weights, mix_sources
from adtally.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from adtally.llm.warc import read_archives, restore_pages, write_archives
from adtally.session import materialize
from tests.support import assert_rows_equal, settings

NUM_ROWS = 6000
NO_SKEW_MITIGATION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.minPartitionNum": "16",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(autouse=True)
def unaided(spark):
    with settings(spark, NO_SKEW_MITIGATION_SETTINGS):
        yield


@pytest.fixture
def corpus(spark):
    """Return synthetic documents in which every third text is a duplicate of the first."""
    words_expr = (
        "transform(sequence(1, 12), word -> left(md5(concat(original, '-', word)), 9))"
    )
    ids_df = spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 0, id) AS original"
    )
    return materialize(ids_df.selectExpr("*", f"array_join({words_expr}, ' ') AS text"))


def get_original_id(doc_id):
    return doc_id if doc_id % 3 else 0


def assert_not_skewed(materialized_df):
    """Assert that every task wrote fewer rows than the hot key has. Each file holds the output of one task."""
    assert (
        max(Counter(materialized_df.select(input_file_name()).collect()).values())
        < NUM_ROWS / 3
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = (
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN -1 WHEN 2 THEN -2 ELSE id END AS key"
    )
    skewed_df = spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        key_expr, "id AS _salt", "id AS _other_key"
    )
    lookup_df = spark.range(-2, 900).selectExpr("nullif(id, -2) AS key", "id AS value")
    expected_df = skewed_df.join(
        lookup_df.toDF("other", "value"), expr("key <=> other"), how
    ).drop("other")
    assert_rows_equal(
        HotKeys(skewed_df.groupBy("key").count()).join(
            skewed_df, lookup_df, "key", how
        ),
        expected_df,
    )


def test_groups_duplicate_and_null_texts_without_skew(corpus):
    groups_df = group_near_duplicates(
        corpus.withColumn("text", expr("IF(doc_id % 3 = 1, NULL, text)"))
    )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"),
        [(i, get_original_id(i)) for i in range(NUM_ROWS)],
    )
    assert_not_skewed(groups_df)


def test_keeps_one_of_thousands_of_duplicate_rows(corpus):
    duplicated_df = corpus.selectExpr("original AS doc_id", "text")
    assert_rows_equal(drop_near_duplicates(duplicated_df), duplicated_df.distinct())


def test_removes_common_line_from_duplicate_rows_without_skew(corpus):
    duplicated_df = corpus.selectExpr("nullif(original, 0) AS doc_id", "text")
    deduped_df = materialize(
        deduplicate_lines(
            duplicated_df.withColumn("text", concat("text", lit("\nthe end")))
        )
    )
    expected_df = duplicated_df.selectExpr(
        "doc_id", "IF(doc_id = 1, concat(text, '\nthe end'), text)"
    )
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected_df)
    assert_not_skewed(deduped_df)


def test_groups_duplicate_and_null_vectors_without_skew(corpus):
    vector_expr = "transform(sequence(1, 48), axis -> double(hash(original, axis)))"
    groups_df = group_near_vectors(
        corpus.selectExpr(
            "doc_id AS vec_id", f"IF(doc_id % 3 = 1, NULL, {vector_expr}) embedding"
        )
    )
    expected = [
        (i, 0 if i % 3 else NUM_ROWS // 3 - 1, get_original_id(i))
        for i in range(NUM_ROWS)
    ]
    assert_rows_equal(groups_df.drop("kept"), expected)
    assert_not_skewed(groups_df)


def test_mixes_large_source_without_skew(corpus):
    documents_df = corpus.withColumn(
        "source", expr("string(nullif(original, 0) % 200)")
    )
    ledger_df = materialize(
        mix_sources(
            documents_df, assign_cyclic_weights(documents_df), 5 + col("doc_id") % 7
        ).ledger()
    )
    deviations = (
        ledger_df.join(documents_df, "doc_id")
        .groupBy("source")
        .agg(F.sum("taken") - F.max("target"))
        .collect()
    )
    assert len(deviations) == 201 and all(
        abs(deviation) <= 5.5 for _, deviation in deviations
    )
    assert_not_skewed(ledger_df)


def test_archives_and_restores_duplicate_pages_without_skew(corpus, tmp_path):
    pages_df = corpus.selectExpr(
        "doc_id AS page_id",
        "concat('https://example.org/', doc_id) AS url",
        "text AS html",
    )
    manifest_df = write_archives(pages_df, str(tmp_path))
    restored_df = materialize(restore_pages(read_archives(manifest_df)))
    assert_rows_equal(restored_df, pages_df)
    assert max(file.records for file in manifest_df.collect()) < NUM_ROWS / 3
    assert_not_skewed(restored_df)
