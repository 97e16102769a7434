"""Mix sources according to target weights and partition the mix into shuffled shards without a global sort.

Each source is treated as a stream of documents in seeded random order, repeated until it reaches its target and
split into blocks with equal word counts. The shard range is then bisected recursively. At each tree node, one
sample from the multivariate hypergeometric distribution determines how many blocks of each source go to the left
child, so quotas are met exactly and every shard's mixture has the same distribution as after a full shuffle
(Sanders et al., "Efficient parallel random sampling", 2018). Each shard is allocated a disjoint range in a
permutation of the source's blocks. Finally, documents are shuffled within each shard.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from adtally.llm.hot_keys import HotKeys
from adtally.llm.ragged import GOLDEN_RATIO_64, run_ids, concat_ranges, mix64
from adtally.llm.runtime import (
    Columns,
    iter_groups,
    map_batches,
    map_groups,
    make_text_udf,
    sanitized_text,
)
from adtally.llm.words import count_words
from adtally.operators.joins import null_safe_join
from adtally.operators.ordered import (
    group_sum,
    with_ordered_measures,
    running_count,
    running_sum,
)
from adtally.session import materialize

LEVELS_PER_STAGE = 6

_FEISTEL_ROUNDS = 6
_SHARD_ALLOCATION_SCHEMA = (
    "shard long, shards long, source_number long, quota long, first long, count long"
)


@dataclass(frozen=True)
class MixSettings:
    """Size and sharding settings for a mix.

    The mix targets ``volume`` times the corpus word count and includes each document at most ``max_epochs`` times.
    It has ``min_shards`` shards, or more if needed to keep each within ``shard_blocks`` blocks of ``block_words``
    words.
    """

    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 4096
    shard_blocks: int = 256
    min_shards: int = 64
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A sampled mix: input ``rows`` with row ids, targets in ``sources``, and one row per sampled copy in ``draws``."""

    rows: DataFrame
    sources: DataFrame
    draws: DataFrame
    columns: Sequence[str]

    def ledger(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, source size and target, words ``taken``, and ``shards``."""
        shards_by_row = self.draws.groupBy("row").agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        shards = coalesce("shards", array().cast("array<long>"))
        sampled_words = col("size") * F.size(shards)
        return _join_sources(
            self.rows.drop("content").join(shards_by_row, "row", "left"), self.sources
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            shards.alias("shards"),
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy, with the input columns. Each shard is in one partition, in shuffled order."""
        return self._shuffled().select("content.*").toDF(*self.columns)

    def shards(self) -> DataFrame:
        """Return each copy's ``shard``, zero-based ``position`` in it and ``epoch``, and input row as ``document``."""
        position = (
            row_number().over(
                Window.partitionBy("shard").orderBy("place", "row", "epoch")
            )
            - 1
        )
        fields = [
            col(f"content.c{i}").alias(name) for i, name in enumerate(self.columns)
        ]
        document = struct(*fields).alias("document")
        return self._shuffled().select(
            "shard", position.alias("position"), "epoch", document
        )

    def _shuffled(self) -> DataFrame:
        sampled = self.draws.join(self.rows.select("row", "content"), "row")
        return sampled.repartition("shard").sortWithinPartitions(
            "shard", "place", "row", "epoch"
        )


def word_count(spark: SparkSession) -> Column:
    """Return an expression that counts the words in the untruncated ``text`` column. Null text counts as zero."""
    return make_text_udf(
        spark, lambda texts: {"words": count_words(texts)}, "words long"
    )(sanitized_text())["words"]


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, ordering sources by code point, nulls last."""
    sources = materialize(
        documents.select("source", isnull("source").alias("is_null")).distinct()
    )
    numbered = with_ordered_measures(
        sources, [], ["is_null", "source"], number=running_count()
    )
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
) -> Mix:
    """Sample a mix from rows with ``doc_id`` and ``source``, given a ``weight`` per ``source`` and each row's ``size``.

    The total volume is allocated to sources by weight. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed to the other sources. A source's sampled word count is typically within
    a few words of its target, and is off by at most half a document. Within a source, the number of copies per
    document differs by at most one. The result is deterministic for the same rows and seed.

    A null source is treated like any other. Sources without a positive weight and rows with a null or zero size
    are not sampled. Rows are treated individually, even if their ids are null or duplicated. Other columns are
    passed through. The tree root holds one row per source in a single task, which scales to millions of sources.
    """
    quoted_names = [f"`{name.replace('`', '``')}`" for name in documents.columns]
    rows = materialize(
        documents.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            greatest(size.cast("long"), lit(0)).alias("size"),
            struct(
                *[col(name).alias(f"c{i}") for i, name in enumerate(quoted_names)]
            ).alias("content"),
        )
    )
    sources = materialize(_compute_source_targets(rows, weights, settings))
    # Force a sort-merge join: Spark would estimate the block count from the few source rows and broadcast the blocks.
    blocks = _assign_blocks_to_shards(sources, settings).hint("merge")
    samples = _sample_copies(rows, sources, settings).join(
        blocks, ["source_number", "block"]
    )
    return Mix(
        rows,
        sources,
        samples.select("row", "epoch", "shard", "place"),
        documents.columns,
    )


def _compute_source_targets(
    rows: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size, ``target`` in words and ``quota`` in blocks by water-filling.

    Sources reach their caps in ascending order of cap per unit weight. For each source, assume that all earlier
    sources are capped and divide the remaining words by the remaining weight. The maximum of these ratios is the
    actual allocation per unit weight.
    """
    sizes = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_rows")
    )
    weights = (
        weights.groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
        .filter("weight > 0")
    )
    sources = null_safe_join(sizes, weights, ["source"], "left").withColumn(
        "cap", col("source_size") * settings.max_epochs
    )
    ranked = with_ordered_measures(
        materialize(sources.withColumn("cap_per_weight", col("cap") / col("weight"))),
        [],
        ["cap_per_weight", "source"],
        source_number=running_count(),
        caps_so_far=running_sum(when(col("weight") > 0, col("cap"))),
        weight_so_far=running_sum("weight"),
        all_weight=group_sum("weight"),
        all_words=group_sum("source_size"),
    )
    remaining_words = col("all_words") * settings.volume - (
        col("caps_so_far") - col("cap")
    )
    remaining_weight = col("all_weight") - col("weight_so_far") + col("weight")
    (words_per_weight,) = ranked.agg(
        coalesce(F.max(remaining_words / remaining_weight), lit(0.0))
    ).first()
    target = least(
        col("cap").cast("double"), coalesce("weight", lit(0.0)) * words_per_weight
    )
    quota = ceil(target / settings.block_words).alias("quota")
    return ranked.select(
        "source",
        "source_number",
        "source_rows",
        "source_size",
        target.alias("target"),
        quota,
    )


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return HotKeys(sources.select("source", "source_rows")).join(
        rows, sources, "source"
    )


def _sample_copies(
    rows: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Sample copies from each source's stream up to its target, and tag each with the block in which it starts.

    The copy that would overshoot the target is replaced by the remaining document that gets closest to the target.
    """
    sort_key = xxhash64(lit(settings.seed), "doc_id", "size")
    non_empty = rows.filter("size > 0").select(
        "row", "source", "size", sort_key.alias("lot")
    )
    ordered = with_ordered_measures(
        non_empty, ["source"], ["lot", "row"], end=running_sum("size")
    )
    stream = materialize(_join_sources(ordered, sources).drop("source"))
    stream = stream.withColumn(
        "epoch", explode(sequence(lit(0), lit(settings.max_epochs - 1)))
    )
    stream = stream.withColumn(
        "start", col("epoch") * col("source_size") + col("end") - col("size")
    )

    remaining_words = col("target") - col("start")
    copy_columns = ["lot", "row", "epoch", "start"]
    within_target = stream.filter(col("size") <= remaining_words)
    overflow = stream.filter(col("size") > remaining_words)
    boundary = overflow.filter(remaining_words > 0).select(
        "source_number", col("epoch").alias("last_epoch"), "start"
    )
    best_fit = (
        HotKeys(sources.select("source_number", "source_rows"))
        .join(overflow.drop("start"), boundary, "source_number")
        .filter(
            (col("epoch") == col("last_epoch")) & (col("size") < 2 * remaining_words)
        )
        .groupBy("source_number")
        .agg(
            F.min(
                struct(
                    F.abs(col("size") - remaining_words).alias("miss"), *copy_columns
                )
            ).alias("nearest")
        )
        .select("source_number", "nearest.*")
    )
    copies = within_target.select("source_number", *copy_columns).union(
        best_fit.drop("miss")
    )
    block = floor(col("start") / settings.block_words)
    return copies.withColumns({"block": block, "place": xxhash64("lot", "start")})


def _assign_blocks_to_shards(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return ``shard``, ``source_number`` and ``block`` for every block in each source's quota."""
    (total_blocks,) = sources.agg(coalesce(F.sum("quota"), lit(0))).first()
    num_shards = max(
        settings.min_shards, math.ceil(total_blocks / settings.shard_blocks)
    )

    def split_nodes(batch: pa.RecordBatch) -> Iterator[Columns]:
        for node in iter_groups(batch, ["shard"]):
            node = node.sort_by("source_number")
            columns = {name: node[name].to_numpy() for name in node.column_names}
            yield from _split(columns, settings.seed, LEVELS_PER_STAGE)

    def expand_allocations(batch: pa.RecordBatch) -> Iterator[Columns]:
        counts = batch["count"].to_numpy()
        expanded = batch.take(run_ids(counts))
        keys = expanded["source_number"].to_numpy().astype(
            np.uint64
        ) * GOLDEN_RATIO_64 + np.uint64(settings.seed)
        block_ids = permute(
            concat_ranges(batch["first"].to_numpy(), counts),
            expanded["quota"].to_numpy(),
            keys,
        )
        yield {
            "shard": expanded["shard"],
            "source_number": expanded["source_number"],
            "block": block_ids,
        }

    root = {
        "shard": lit(0),
        "shards": lit(num_shards),
        "first": lit(0).cast("long"),
        "count": col("quota"),
    }
    allocations = (
        sources.filter("quota > 0").select("source_number", "quota").withColumns(root)
    )
    for _ in range(0, (num_shards - 1).bit_length(), LEVELS_PER_STAGE):
        allocations = map_groups(
            allocations, ["shard"], split_nodes, _SHARD_ALLOCATION_SCHEMA
        )
    return map_batches(
        allocations, expand_allocations, "shard long, source_number long, block long"
    )


def _split(node: dict[str, np.ndarray], seed: int, levels: int) -> Iterator[Columns]:
    """Recursively bisect a tree node up to ``levels`` times and yield the resulting nodes.

    A node covers ``shards`` consecutive shards starting at ``shard``, and a range of each source's blocks.
    """
    node = {name: values[node["count"] > 0] for name, values in node.items()}
    if not len(node["count"]):
        return
    first_shard = int(node["shard"][0])
    num_shards = int(node["shards"][0])
    if num_shards == 1 or levels == 0:
        yield node
        return
    half = num_shards // 2
    rng = np.random.default_rng([seed, first_shard, num_shards])
    left_counts = draw_hypergeometric(
        node["count"], int(node["count"].sum()) * half // num_shards, rng
    )
    right_range = {"shard": node["shard"] + half, "shards": node["shards"] - half}
    yield from _split(
        node | {"shards": np.full(len(left_counts), half), "count": left_counts},
        seed,
        levels - 1,
    )
    yield from _split(
        node
        | right_range
        | {"first": node["first"] + left_counts, "count": node["count"] - left_counts},
        seed,
        levels - 1,
    )


def draw_hypergeometric(
    counts: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``size`` items without replacement and return the count per category. Exact for arbitrarily large counts.

    Bernoulli sampling gives a uniform subset of about the right size, which a smaller recursive draw then corrects.
    """
    if size == 0:
        return np.zeros_like(counts)
    sampled = rng.binomial(counts, size / counts.sum())
    surplus = int(sampled.sum()) - size
    if surplus > 0:
        return sampled - draw_hypergeometric(sampled, surplus, rng)
    return sampled + draw_hypergeometric(counts - sampled, -surplus, rng)


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materializing the permutation.

    Uses cycle walking: a Feistel network permutes a power-of-four domain and is reapplied until the value is in range.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        high = values[pending] >> bits
        low = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + GOLDEN_RATIO_64)
            high, low = low, high ^ (mix64(low + key) & mask)
        values[pending] = high << bits | low
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
