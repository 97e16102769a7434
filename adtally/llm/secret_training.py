"""Train the secret classifier on labelled findings, either user-supplied or labelled by the base rules."""

import builtins
import math
import re
import string
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    col,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from adtally.llm.ragged import lengths_to_offsets
from adtally.llm.runtime import (
    Columns,
    map_batches,
    map_partitions,
    iter_text_slices,
    sanitized_text,
)
from adtally.llm.secret_network import (
    EPOCHS,
    VALUE_CHARS,
    ScoreCounts,
    SecretModel,
    Weights,
    calibrate,
    count_scores,
    init_weights,
    train_epoch,
)
from adtally.llm.secret_rules import (
    Finding,
    find_base_spans,
    find_candidate_spans,
    build_finding,
    spans_contained_in,
    iter_candidate_lines,
)
from adtally.session import cached

FINDINGS_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

# Candidates labelled benign without review: numbers, and words joined into an identifier or path.
BENIGN_PATTERN = re.compile(
    r"[0-9+/_.-]+|(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[/_.-])++[0-9]{0,4}"
)

# Inputs for data augmentation: key alphabets, keywords that indicate a secret, and placeholder values.
KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
)
CUE_WORDS = (
    "auth",
    "credential",
    "key",
    "pass",
    "passphrase",
    "password",
    "pwd",
    "secret",
    "token",
)
PLACEHOLDERS = tuple(
    "changeme default example optional placeholder redacted required ******** xxxxxxxx".split()
)
_NAMING_STYLES = (
    (str.lower, "_"),
    (str.lower, "-"),
    (str.lower, "/"),
    (str.upper, "_"),
    (str.title, ""),
)
# Weights are summed as fixed-point integers in this unit, so their mean does not depend on summation order.
_WEIGHT_UNIT = 2.0**-24


@dataclass(frozen=True)
class Training:
    """Training configuration.

    Findings are hash-partitioned into shards of about ``shard_windows`` windows, and a third of them are held out.
    ``recall`` is the target recall on held-out secrets, used to set the thresholds. ``variants`` is the number of
    augmented pairs per shard, which keep the network from overfitting to the few formats in the labelled data.
    """

    shard_windows: int = 4000
    recall: float = 0.99
    variants: int = 3000
    seed: int = 0


def label_by_rules(documents: DataFrame) -> DataFrame:
    """Label unambiguous candidates: secret if inside a base rule match, otherwise benign if matching ``BENIGN_PATTERN``."""

    def label_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice in iter_text_slices(batch["text"]):
            labelled = []
            for _, _, line in iter_candidate_lines(batch["text"][row_slice]):
                spans = find_candidate_spans(line)
                for span, is_secret in zip(
                    spans,
                    spans_contained_in(spans, spans and find_base_spans(line)),
                    strict=True,
                ):
                    if is_secret or BENIGN_PATTERN.fullmatch(
                        line, span.start, span.end
                    ):
                        labelled.append((*build_finding(line, span), is_secret))
            if labelled:
                yield _rows_to_columns(labelled, *Finding._fields, "is_secret")

    return map_batches(
        documents.select(sanitized_text().alias("text")), label_batch, FINDINGS_SCHEMA
    )


def train_secret_model(
    findings: DataFrame, config: Training = Training()
) -> SecretModel:
    """Fit the model to rows matching ``FINDINGS_SCHEMA``. The result is deterministic for a given input and seed.

    Values are neither sampled nor truncated. They are deduplicated, so none leaks between the training and held-out
    sets. In each epoch, every shard trains from the same weights, and Spark averages the results. Calibration and
    thresholds use the scores of all held-out findings. Only weights and score counts are collected to the driver.
    Rows containing a null are dropped. If the input is empty, the model is trained on augmented data only.
    """
    findings = findings.select(*Finding._fields, "is_secret").dropna()
    deduplicated = (
        findings.groupBy("value")
        .agg(F.max(struct("is_secret", "kind", "before", "after")).alias("one"))
        .select("value", "one.*")
    )
    with cached(deduplicated), cached(
        _build_examples(deduplicated, config)
    ) as examples:
        train_df = examples.filter(~col("is_held_out"))
        held_out_df = examples.filter("is_held_out")
        if not train_df.agg(bool_or("is_secret") & ~bool_and("is_secret")).first()[0]:
            raise ValueError(
                "Training needs secrets and harmless findings, or variants"
            )
        weights = init_weights(np.random.default_rng(config.seed))
        for epoch in range(EPOCHS):
            weights = _train_averaged_epoch(train_df, weights, epoch, config.seed)
        return calibrate(
            weights, _collect_score_counts(held_out_df, weights), config.recall
        )


def _build_examples(findings: DataFrame, config: Training) -> DataFrame:
    """Return the findings and augmented examples, with one partition per ``shard`` and an ``is_held_out`` flag."""
    num_windows = findings.agg(F.sum(ceil(length("value") / VALUE_CHARS))).first()[0]
    num_shards = math.ceil((num_windows or 1) / config.shard_windows)

    def split_and_augment(shard: int, labelled: dict[Finding, bool]) -> Columns:
        rng, train_set, held_out_set = Random(f"{config.seed} {shard}"), {}, {}
        for label in (False, True):
            class_findings = [
                finding for finding, is_secret in labelled.items() if is_secret == label
            ]
            rng.shuffle(class_findings)
            for i, finding in enumerate(class_findings):
                (held_out_set if i % 3 == 2 else train_set)[finding] = label
        train_set |= augment(train_set, config.variants * 2 // 3, rng)
        held_out_set |= augment(held_out_set, config.variants // 3, rng)
        rows = [(*finding, label, shard, False) for finding, label in train_set.items()]
        rows += [
            (*finding, label, shard, True) for finding, label in held_out_set.items()
        ]
        return _rows_to_columns(
            rows, *Finding._fields, "is_secret", "shard", "is_held_out"
        )

    sharded = findings.withColumn(
        "shard", pmod(xxhash64(lit(config.seed), "value"), lit(num_shards))
    )
    # Add a placeholder row so that shard 0 generates augmented examples even when there are no findings.
    sharded = sharded.unionByName(
        findings.sparkSession.range(1, numPartitions=1).toDF("shard"),
        allowMissingColumns=True,
    )
    sharded = sharded.repartitionById(num_shards, col("shard").cast("int"))
    return _map_shards(
        sharded,
        split_and_augment,
        f"{FINDINGS_SCHEMA}, shard long, is_held_out boolean",
    )


def _train_averaged_epoch(
    train_df: DataFrame, weights: Weights, epoch: int, seed: int
) -> Weights:
    """Train each shard for one epoch and return the averaged weights."""

    def train_shard(shard: int, labelled: dict[Finding, bool]) -> Columns:
        shard_weights = train_epoch(
            weights, labelled, epoch, np.random.default_rng([seed, epoch, shard])
        )
        flat = np.concatenate([values.ravel() for values in shard_weights.values()])
        return {
            "place": np.arange(len(flat)),
            "units": np.rint(flat / _WEIGHT_UNIT).astype(np.int64),
        }

    by_index = _map_shards(train_df, train_shard, "place long, units long").groupBy(
        "place"
    )
    means = by_index.agg(F.sum("units") / F.count("*") * _WEIGHT_UNIT).collect()
    flat = np.array([mean for _, mean in sorted(means)], np.float32)
    parts = np.split(
        flat, lengths_to_offsets([values.size for values in weights.values()])[1:-1]
    )
    return {
        name: part.reshape(weights[name].shape)
        for name, part in zip(weights, parts, strict=True)
    }


def _collect_score_counts(held_out_df: DataFrame, weights: Weights) -> ScoreCounts:
    def score_shard(_: int, labelled: dict[Finding, bool]) -> Columns:
        rows = [(*key, count) for key, count in count_scores(weights, labelled).items()]
        return _rows_to_columns(rows, "kind", "is_secret", "logit", "count")

    counts = _map_shards(
        held_out_df,
        score_shard,
        "kind string, is_secret boolean, logit double, count long",
    )
    return {
        row[:3]: row[3]
        for row in counts.groupBy("kind", "is_secret", "logit").sum("count").collect()
    }


def _map_shards(
    df: DataFrame, func: Callable[[int, dict[Finding, bool]], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's shard id and labelled findings, which are sorted for determinism."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if buffered := list(batches):
            table = pa.Table.from_batches(buffered)
            non_null_rows = zip(
                *table.select([*Finding._fields, "is_secret"])
                .drop_null()
                .to_pydict()
                .values(),
                strict=True,
            )
            yield func(
                table["shard"][0].as_py(),
                {Finding(*row): label for *row, label in sorted(non_null_rows)},
            )

    return map_partitions(df, process_partition, schema)


def _rows_to_columns(rows: list[tuple], *names: str) -> Columns:
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}


def augment(
    labelled: Mapping[Finding, bool], num_pairs: int, rng: Random
) -> dict[Finding, bool]:
    """Generate pairs of examples that share a context: a random key (secret) and a name, number or id (benign)."""
    contexts = " ".join(f"{finding.before} {finding.after}" for finding in labelled)
    context_words = re.findall(r"[^\W\d_]+[.,]?", contexts) + list(PLACEHOLDERS)
    name_words = re.findall(r"[a-z]{3,}", contexts.lower()) + list(CUE_WORDS)
    # Source code identifiers are English regardless of the corpus language; Python's builtins are a handy word list.
    english_words = [
        word.lower() for word in re.findall(r"[A-Za-z][a-z]+", " ".join(dir(builtins)))
    ]
    examples = {}
    for _ in range(num_pairs):
        kind = rng.choice(("cued", "opaque"))
        quote = rng.choice(("", "", '"', "'"))
        before = _random_context(context_words, rng)
        after = _random_context(context_words, rng)
        cue = rng.choice((str.lower, str.upper, str.title))(
            rng.choice(CUE_WORDS)
        ) + rng.choice(("=", " = ", ": "))
        before = f"{before} {cue if kind == 'cued' else ''}{quote}".lstrip()
        after = f"{quote} {after}".rstrip()
        examples[Finding(kind, before, _random_key(kind, rng), after)] = True
        examples[
            Finding(
                kind,
                before,
                _random_benign_name(kind, rng.choice((name_words, english_words)), rng),
                after,
            )
        ] = False
    return examples


def _random_context(context_words: list[str], rng: Random) -> str:
    """Sample a context, sometimes adding noise so the model does not treat unusual nearby characters as a signal."""
    words = rng.choices(context_words, k=rng.randrange(6))
    if rng.random() < 0.3:
        convert_case = rng.choice((str.lower, str.upper))
        words = [
            convert_case(word)
            + rng.choice(string.punctuation + string.digits) * rng.randrange(4)
            for word in words
        ]
    return " ".join(words)


def _random_key(kind: str, rng: Random) -> str:
    alphabet = rng.choice(KEY_ALPHABETS) + (
        "!#$%&*@^" if kind == "cued" and rng.random() < 0.2 else ""
    )
    prefix = "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(2, 6))
    ) + rng.choice("_-")
    length_range = (
        (8, 20)
        if kind == "cued" and rng.random() < 0.6
        else (20, VALUE_CHARS - len(prefix))
    )
    key = "".join(rng.choices(alphabet, k=rng.randint(*length_range)))
    return prefix + key if rng.random() < 0.3 else key


def _random_benign_name(kind: str, words: list[str], rng: Random) -> str:
    if kind == "cued" and rng.random() < 0.4:
        return rng.choice(rng.choice((PLACEHOLDERS, words)))
    if kind == "opaque" and rng.random() < 0.1:
        return str(uuid.UUID(int=rng.getrandbits(128)))
    if kind == "opaque" and rng.random() < 0.3:
        digit_groups = (
            "".join(rng.choices(string.digits, k=rng.randint(4, 5))) for _ in range(4)
        )
        return rng.choice(("", "", "", "-", "/")).join(digit_groups)
    convert_case, separator = rng.choice(_NAMING_STYLES)
    parts = [convert_case(word) for word in rng.choices(words, k=rng.randint(2, 5))]
    if rng.random() < 0.4:
        parts.insert(
            rng.randint(1, len(parts)), str(rng.randrange(10 ** rng.randint(1, 4)))
        )
    if rng.random() < 0.2:
        parts.insert(rng.randint(0, len(parts)), rng.choice(words)[:3].upper())
    return separator.join(parts)
