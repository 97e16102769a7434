from collections import Counter
from pathlib import Path
from random import Random

import corpus_pipeline
from adtally.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_random_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_pieces, sequence_lengths
from tests.support import assert_rows_equal

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_targeted_content(spark, library_ids):
    rng = Random(1)
    clean_texts = {
        doc_id: "\n".join(make_random_text(rng, 40) for _ in range(4))
        for doc_id in range(30)
    }
    clean_texts |= {30: make_random_text(rng, 20_000), None: make_random_text(rng, 70)}
    unique_line = make_random_text(rng, 60)
    near_duplicate_line = apply_random_edits(rng, clean_texts[0].split("\n")[1], 1)
    low_quality_texts = dict(enumerate([*EDGE_CASE_TEXTS, "buy this now " * 40], 100))
    texts = (
        clean_texts
        | low_quality_texts
        | {
            200: clean_texts[1],
            201: f"{near_duplicate_line}\n{unique_line}",
            300: clean_texts[2].replace("\n", " ") + " more",
        }
    )
    rows = [
        (doc_id, text, None, [None, "a", "b"][(doc_id or 0) % 3], None)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, rows[5]], DOCS_SCHEMA), "ids", "shard"
    )

    results, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    filtered, cleaned, deduplicated, mixed = (
        [(row.doc_id, row.text) for row in result] for result in results[:-1]
    )

    assert_rows_equal(
        filtered, [(5, clean_texts[5]), *(texts.items() - low_quality_texts.items())]
    )
    assert_rows_equal(
        cleaned,
        [
            (5, clean_texts[5]),
            *clean_texts.items(),
            (201, unique_line),
            (300, texts[300]),
        ],
    )
    assert all(row.n_chars == len(row.text) for row in results[1])
    assert_rows_equal(deduplicated, [*clean_texts.items(), (201, unique_line)])
    assert set(mixed) < set(deduplicated) and max(Counter(mixed).values()) == 3
    assert_rows_equal(
        [row[:5] for row in results[-1]], reference_pieces(library_ids, mixed)
    )
    assert sequence_lengths(results[-1])


def test_empty_corpus_returns_no_sequences_and_cleans_up_intermediate_tables(
    spark, tmp_path
):
    table(spark, [], DOCS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(checkpoint_dir.glob("*-table-*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(set(checkpoint_dir.glob("*-table-*")) - existing_tables) == 1
