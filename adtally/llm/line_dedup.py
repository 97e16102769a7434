"""Deduplicate lines across a corpus with an exact set-similarity join, dropping those that match an earlier line.

1. Count all words, so that the words of each line can be ordered by rarity.
2. Collapse lines with identical word sets into one *node*. Node ids follow corpus order.
3. Add each node to the posting lists of its rarest words, then filter those lists down to a few candidates.
   Long lists are split, so a large group of similar lines is spread over many tasks.
4. Verify each node's closest candidate against the actual words. One match is enough to remove the node.
5. For unmatched nodes with unchecked candidates, search their full posting lists in tiles, raising the
   candidate limit each round until a match is found or the candidates are exhausted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    count,
    desc,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from adtally.llm.hot_keys import HotKeys, find_hot_document_keys
from adtally.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    mix64,
    run_start_mask,
    to_binary,
)
from adtally.llm.runtime import (
    KEY_BYTES,
    Columns,
    document_key,
    map_batches,
    map_groups,
    raw_text,
    iter_text_slices,
    store,
    stored,
    make_text_udf,
    unique_column_name,
    with_struct_fields,
)
from adtally.llm.set_filters import (
    POSTING_DTYPE,
    are_similar,
    compute_line_signatures,
    find_candidates,
    make_postings,
)
from adtally.llm.tiles import BLOCK_COLUMNS, build_bipartite_tiles
from adtally.llm.word_rarity import compute_word_rarity
from adtally.llm.words import has_words, split_lines

MAX_SPLIT_LISTS = 1_000_000

_QUOTA_GROWTH = 32
_SAMPLES_PER_BLOCK = 32
_SHARDS_PER_TASK = 4

# Each line is serialized as one binary record: this header, then its prefix tokens. Records sort in corpus order.
_RECORD_HEADER_DTYPE = np.dtype(
    [("key", f"V{KEY_BYTES}"), ("line", ">i4"), ("size", "<i4"), ("parities", "<u8", 2)]
)
_LINE_ID_BYTES = KEY_BYTES + 4


@dataclass(frozen=True)
class LineSimilarity:
    """Line matching settings. Lines match if the Jaccard similarity of their word sets is at least ``threshold``.

    Words are compared with A-Z lowercased. The other settings affect only the execution plan, not the result:
    ``2**counter_bits`` bytes of word counts are broadcast, posting lists are split into blocks of about
    ``block_postings``, and a task holds about ``shard_postings`` postings at a time.
    """

    threshold: float = 0.8
    counter_bits: int = 22
    block_postings: int = 4096
    shard_postings: int = 50_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 14 <= self.counter_bits <= 28:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and counter_bits from 14 to 28"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def deduplicate_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove from each row's ``text`` every line that matches an earlier line, even one that is itself removed.

    Adds ``n_lines`` (lines containing a word), ``n_removed`` and ``removed_lines`` (zero-based indices), replacing
    any existing columns with those names. Lines are split on line feeds, are never truncated, and are ordered by
    ``doc_id`` (nulls last), then by position. Lines without words are always kept, and null text becomes an empty
    string. Different texts with the same id are ordered by hash. Rows with identical id and text are treated as
    one document and get the same result.
    """
    joined, cleaned, temp_columns = _prepare_line_removal(documents, similarity)
    return with_struct_fields(joined, cleaned).drop(*temp_columns)


def drop_duplicate_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Like ``deduplicate_lines``, but update only ``text`` and drop documents that lose all their words."""
    joined, cleaned, temp_columns = _prepare_line_removal(documents, similarity)
    result = col(result_name := unique_column_name(joined))
    is_emptied = (result["n_removed"] > 0) & (result["n_removed"] == result["n_lines"])
    return (
        joined.withColumn(result_name, cleaned)
        .filter(~is_emptied)
        .withColumn("text", result["text"])
        .drop(result_name, *temp_columns)
    )


def _prepare_line_removal(
    documents: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, Column, list[str]]:
    """Return the documents joined to their duplicate lines, the removal expression, and the temporary column names."""
    key_col = unique_column_name(documents, "_key")
    removed_col = unique_column_name(documents, "_removed")
    hot = find_hot_document_keys(documents)
    duplicates = _find_duplicate_lines(
        documents.select(document_key().alias("key"), raw_text().alias("text")),
        hot,
        similarity,
    )
    joined = hot.join(
        documents.withColumn(key_col, document_key()),
        duplicates.toDF(key_col, removed_col),
        key_col,
        "left",
    )
    schema = "text string, n_lines long, n_removed long, removed_lines array<int>"
    remove_udf = make_text_udf(documents.sparkSession, _remove_lines, schema)
    return (
        joined,
        remove_udf(raw_text(), coalesce(removed_col, array().cast("array<int>"))),
        [key_col, removed_col],
    )


@stored
def _find_duplicate_lines(
    texts: DataFrame, hot: HotKeys, similarity: LineSimilarity
) -> DataFrame:
    """Return each document ``key`` that has duplicate lines, with the sorted indices of those lines."""
    rarity = texts.sparkSession.sparkContext.broadcast(
        compute_word_rarity(texts, similarity.counter_bits)
    )
    lines = store(_build_line_sets(texts, rarity, similarity))
    first_lines = lines.groupBy("digest").agg(
        F.min("record").alias("record"), count("*").alias("copies")
    )
    nodes = store(
        first_lines.orderBy("record").withColumn("node", monotonically_increasing_id())
    )
    matched = _find_matched_nodes(nodes, texts, hot, rarity, similarity)

    line_id = substring("record", 1, _LINE_ID_BYTES)
    duplicate_nodes = nodes.select(
        "node", "digest", "copies", when(col("copies") > 1, line_id).alias("first")
    )
    duplicate_nodes = duplicate_nodes.join(matched, "node", "left").filter(
        "is_matched OR copies > 1"
    )
    occurrences = lines.select("digest", line_id.alias("record"))
    duplicates = HotKeys(nodes.select("digest", "copies")).join(
        occurrences, duplicate_nodes, "digest"
    )
    duplicates = duplicates.filter("is_matched OR record != first")
    return (
        duplicates.select(*_unpack_key_and_line())
        .groupBy("key")
        .agg(sort_array(collect_set("line")).alias("lines"))
    )


def _unpack_key_and_line() -> list[Column]:
    line = conv(
        F.hex(substring("record", KEY_BYTES + 1, _LINE_ID_BYTES - KEY_BYTES)), 16, 10
    ).cast("int")
    return [substring("record", 1, KEY_BYTES).alias("key"), line.alias("line")]


def _build_line_sets(
    texts: DataFrame, rarity: Broadcast, similarity: LineSimilarity
) -> DataFrame:
    def encode_lines(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows in iter_text_slices(batch["text"]):
            lines, counts = split_lines(batch["text"][rows])
            signatures = compute_line_signatures(
                lines, rarity.value, similarity.fraction
            )
            headers = np.empty(len(lines), _RECORD_HEADER_DTYPE)
            has_word = signatures.sizes > 0
            headers["key"] = np.repeat(
                from_binary(batch["key"][rows], _RECORD_HEADER_DTYPE["key"])[0], counts
            )
            headers["line"], headers["size"], headers["parities"] = (
                concat_ranges(0, counts),
                signatures.sizes,
                signatures.parities,
            )
            prefixes = to_binary(signatures.prefixes, signatures.prefix_sizes[has_word])
            records = pc.binary_join_element_wise(
                to_binary(headers[has_word]), prefixes, b""
            )
            yield {"digest": to_binary(signatures.digests[has_word]), "record": records}

    return map_batches(texts, encode_lines, "digest binary, record binary")


def _find_matched_nodes(
    nodes: DataFrame,
    texts: DataFrame,
    hot: HotKeys,
    rarity: Broadcast,
    similarity: LineSimilarity,
) -> DataFrame:
    """Return each ``node`` that matches an earlier node, with ``is_matched`` set to true."""
    active_postings = store(_find_active_postings(nodes, rarity, similarity))
    line_ids = nodes.select(
        "node", substring("record", 1, _LINE_ID_BYTES).alias("record")
    )
    active_nodes = line_ids.join(
        active_postings.select("node").distinct(), "node"
    ).select("node", *_unpack_key_and_line())
    lines = store(_get_representative_lines(active_nodes, texts, hot))
    has_more = bool_or("unfinished") | (F.min("partner") != F.max("partner"))
    candidates = active_postings.groupBy("node").agg(
        min_by("partner", "distance").alias("partner"), has_more.alias("has_more")
    )

    results = round_results = store(
        _verify_candidates(
            candidates.filter("partner IS NOT NULL OR has_more"), lines, similarity
        )
    )
    quota = 1
    while not (unresolved := round_results.filter("NOT is_matched")).isEmpty():
        quota *= _QUOTA_GROWTH
        candidates = _find_more_candidates(
            active_postings.select("token", "node", "posting"),
            unresolved,
            quota,
            similarity,
        )
        round_results = store(_verify_candidates(candidates, lines, similarity))
        results = results.union(round_results)
    return results.filter("is_matched")


def _find_active_postings(
    nodes: DataFrame, rarity: Broadcast, similarity: LineSimilarity
) -> DataFrame:
    """Return the postings in a candidate pair or a split list, each with its closest earlier ``partner``, if any.

    Postings are packed for the shuffle, with one binary value per batch of nodes and shard of posting lists.
    """
    header = substring("record", 1, _RECORD_HEADER_DTYPE.itemsize)
    prefix = substr("record", lit(_RECORD_HEADER_DTYPE.itemsize + 1))
    records = nodes.select("node", header.alias("head"), prefix.alias("prefix"))
    long_lists = nodes.sparkSession.sparkContext.broadcast(
        _find_long_posting_lists(records.select("prefix"), similarity)
    )
    estimated_postings = (
        1 + nodes.count() + rarity.value.total_at_most() * (1 - similarity.threshold)
    )
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        math.ceil(estimated_postings / similarity.shard_postings),
        _SHARDS_PER_TASK * num_partitions,
    )

    def compute_list_ids(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash of each posting's token and block, and whether the token's list is split into blocks."""
        tokens, block_counts = long_lists.value
        positions = np.searchsorted(tokens, postings["token"])
        block_counts = np.where(
            tokens[positions] == postings["token"], block_counts[positions], 1
        ).astype(np.uint64)
        block = mix64(postings["node"].astype(np.uint64)) % block_counts
        return mix64(block << 32 | postings["token"]), block_counts > 1

    def partition_postings(batch: pa.RecordBatch) -> Iterator[Columns]:
        headers, _ = from_binary(batch["head"], _RECORD_HEADER_DTYPE)
        node_fields = (
            batch["node"].to_numpy(),
            headers["size"],
            headers["parities"],
            *from_binary(batch["prefix"], "<u4"),
        )
        postings = make_postings(*node_fields, similarity.fraction)
        shard_ids = (compute_list_ids(postings)[0] % num_shards).astype(
            np.min_scalar_type(num_shards)
        )
        unique_shards, counts = np.unique(shard_ids, return_counts=True)
        yield {
            "shard": unique_shards,
            "postings": to_binary(
                postings.take(np.argsort(shard_ids, kind="stable")), counts
            ),
        }

    def filter_postings(shard: pa.Table) -> pa.Table:
        postings = from_binary(shard["postings"].combine_chunks(), POSTING_DTYPE)[0]
        list_ids, is_split = compute_list_ids(postings)
        order = np.argsort(list_ids)
        postings = postings.take(order)
        list_ids = np.cumsum(run_start_mask(list_ids[order]))
        is_split = is_split[order]
        candidates = find_candidates(
            postings, list_ids, postings, list_ids, similarity.fraction, quota=1
        )
        partners, distances = np.full((2, len(postings)), -1)
        partners[candidates.probes], distances[candidates.probes] = (
            candidates.partners,
            candidates.distances,
        )
        active = np.flatnonzero(candidates.has_partner | is_split)
        return pa.table(
            {
                "token": postings["token"][active].astype(np.int64),
                "node": postings["node"][active],
                "posting": to_binary(postings.take(active)),
                "partner": pa.array(partners[active], mask=partners[active] < 0),
                "distance": pa.array(distances[active], mask=partners[active] < 0),
                "unfinished": (candidates.unfinished | is_split)[active],
            }
        )

    sharded_postings = map_batches(
        records, partition_postings, "shard long, postings binary"
    )
    schema = "token long, node long, posting binary, partner long, distance long, unfinished boolean"
    return sharded_postings.groupBy("shard").applyInArrow(filter_postings, schema)


def _find_long_posting_lists(
    prefixes: DataFrame, similarity: LineSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted tokens whose posting lists span several blocks, plus a sentinel, and their block counts.

    Up to ``MAX_SPLIT_LISTS`` tokens are found by sampling. The sample only affects how lists are split, so
    results remain exact.
    """
    sample_fraction = min(_SAMPLES_PER_BLOCK / similarity.block_postings, 1.0)

    def unpack_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {"token": from_binary(batch["prefix"], "<u4")[0]}

    num_blocks = ceil(count("*") / sample_fraction / similarity.block_postings).alias(
        "blocks"
    )
    block_counts = (
        map_batches(
            prefixes.sample(sample_fraction, seed=0), unpack_tokens, "token long"
        )
        .groupBy("token")
        .agg(num_blocks)
    )
    longest = (
        block_counts.filter("blocks > 1")
        .orderBy(desc("blocks"))
        .limit(MAX_SPLIT_LISTS)
        .toArrow()
        .sort_by("token")
    )
    return np.append(longest["token"].to_numpy(), 1 << 32), np.append(
        longest["blocks"].to_numpy(), 1
    )


def _find_more_candidates(
    active_postings: DataFrame,
    unresolved: DataFrame,
    quota: int,
    similarity: LineSimilarity,
) -> DataFrame:
    """Return up to ``quota`` candidates per unresolved node from each block of each of its posting lists."""
    keys = ["token", *BLOCK_COLUMNS]

    def search_tiles(batch: pa.RecordBatch) -> Iterator[Columns]:
        postings = from_binary(batch["posting"], POSTING_DTYPE)[0]
        is_probe = batch["is_guest"].to_numpy(zero_copy_only=False)
        tile_ids = np.cumsum(run_start_mask(*(batch[key].to_numpy() for key in keys)))
        build_postings = postings[~is_probe]
        probe_postings = postings[is_probe]
        matches = find_candidates(
            build_postings,
            tile_ids[~is_probe],
            probe_postings,
            tile_ids[is_probe],
            similarity.fraction,
            quota,
        )
        probe_indices = matches.probes
        yield {
            "node": probe_postings["node"][probe_indices],
            "partner": matches.partners,
            "has_more": matches.unfinished[probe_indices],
        }

    probe_side = active_postings.join(unresolved, "node", "semi").withColumn(
        "is_guest", lit(True)
    )
    both_sides = active_postings.withColumn("is_guest", lit(False)).unionByName(
        probe_side
    )
    tiles = build_bipartite_tiles(
        both_sides, "token", lit(1), similarity.block_postings
    )
    candidates = map_groups(
        tiles, keys, search_tiles, "node long, partner long, has_more boolean"
    )
    return candidates.groupBy("node", "partner").agg(
        bool_or("has_more").alias("has_more")
    )


def _get_representative_lines(
    nodes: DataFrame, texts: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return each ``node`` with the ``text`` of the first line that has its word set."""

    def extract_lines(batch: pa.RecordBatch) -> Iterator[Columns]:
        lines, counts = split_lines(batch["text"])
        requested = batch["wanted"].flatten()
        starts = np.repeat(
            lengths_to_offsets(counts)[:-1],
            pc.list_value_length(batch["wanted"]).to_numpy(),
        )
        yield {
            "node": requested.field("node"),
            "text": lines.take(starts + requested.field("line").to_numpy()),
        }

    lines_by_key = nodes.groupBy("key").agg(
        collect_list(struct("node", "line")).alias("wanted")
    )
    return map_batches(
        hot.join(texts, lines_by_key, "key").drop("key"),
        extract_lines,
        "node long, text string",
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Verify candidate pairs and return ``is_matched`` per ``node``, omitting unmatched nodes with no candidates left."""

    def verify_pairs(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows in iter_text_slices(batch["text"]):
            chunk = batch[rows]
            matches = are_similar(
                chunk["text"], chunk["partner_text"].fill_null(""), similarity.fraction
            )
            yield {
                "node": chunk["node"],
                "is_matched": matches,
                "has_more": chunk["has_more"],
            }

    # Null partners would all go to one task. Avoid the skew with a unique negative join key that matches no node.
    candidates = candidates.withColumn("partner", coalesce("partner", -1 - col("node")))
    pairs = candidates.join(
        lines.toDF("partner", "partner_text"), "partner", "left"
    ).join(lines, "node")
    results = map_batches(
        pairs, verify_pairs, "node long, is_matched boolean, has_more boolean"
    )
    return (
        results.filter("is_matched OR has_more")
        .groupBy("node")
        .agg(bool_or("is_matched").alias("is_matched"))
    )


def _remove_lines(texts: pa.Array, removed: pa.ListArray) -> Columns:
    lines, counts = split_lines(texts)
    removed_counts = pc.list_value_length(removed).to_numpy()
    keep_mask = np.ones(len(lines), bool)
    keep_mask[
        np.repeat(lengths_to_offsets(counts)[:-1], removed_counts)
        + removed.flatten().to_numpy()
    ] = False
    remaining = pa.ListArray.from_arrays(
        lengths_to_offsets(counts - removed_counts).astype(np.int32),
        lines.filter(keep_mask),
    )
    return {
        "text": pc.binary_join(remaining, pa.scalar("\n", lines.type)),
        "n_lines": run_sums(has_words(lines), counts),
        "n_removed": removed_counts,
        "removed_lines": removed,
    }
