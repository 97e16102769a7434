"""All credentials in these tests are synthetic; most come from a seeded random generator."""

import hashlib
import re
import string
from random import Random

import numpy as np
import pytest
from adtally.llm.secret_network import ForwardPass, encode, fit, init_weights
from adtally.llm.secret_rules import Finding
from adtally.llm.secret_training import (
    FINDINGS_SCHEMA,
    Training,
    label_by_rules,
    train_secret_model,
)
from tests.llm.support import table
from tests.support import get_data_dir

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        label_by_rules(
            spark.read.parquet(f"{get_data_dir('sf0.01')}/documents.parquet")
        )
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: values + rng.normal(0, 0.01, values.shape)
        for name, values in init_weights(rng).items()
    }
    codes, _ = encode(
        [
            Finding("cued", "key = ", "q8Zt3LmX", " é"),
            Finding("opaque", "", "plain_words", ""),
        ]
    )
    labels = np.array([1.0, 0.0])

    def compute_loss(overrides):
        logits = ForwardPass(weights | overrides, codes).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in ForwardPass(weights, codes).gradients(labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_model_learns_context_and_maintains_recall_with_noisy_labels():
    rng = Random(2)

    def make_noisy_examples(count):
        """Generate numeric findings labeled secret with probability 0.85 after "pin" and 0.15 after "ref"."""
        cases = [rng.choice([("pin ", 0.85), ("ref ", 0.15)]) for _ in range(count)]
        return {
            Finding("cued", prefix, str(rng.getrandbits(40)), ""): rng.random()
            < secret_rate
            for prefix, secret_rate in cases
        }

    fitted_model = fit(
        make_noisy_examples(4000),
        make_noisy_examples(2000),
        0.95,
        np.random.default_rng(2),
    )
    test_set = make_noisy_examples(2000)
    findings = list(test_set)
    labels = np.array(list(test_set.values()))
    probabilities = fitted_model.probabilities(findings)
    for prefix, secret_rate in (("pin ", 0.85), ("ref ", 0.15)):
        assert probabilities[
            [finding.before == prefix for finding in findings]
        ].mean() == pytest.approx(secret_rate, abs=0.05)
    assert (
        fitted_model.thresholds["cued"] < 0.5
        and fitted_model.are_secrets(findings, probabilities)[labels].mean() >= 0.92
    )


def generate_labeled_findings(count, seed):
    """Return ``FINDINGS_SCHEMA`` rows: ``count`` random keys labeled secret and ``count`` numbers labeled non-secret."""
    rng = Random(seed)
    alphabets = {True: string.ascii_letters, False: string.digits}
    labels = [*alphabets] * count
    return [
        ("opaque", "", "".join(rng.choices(alphabets[label], k=20)), "", label)
        for label in labels
    ]


def fingerprint(model):
    return (
        [values.tobytes() for values in model.weights.values()],
        model.calibration,
        model.thresholds,
    )


def test_calibration_uses_all_held_out_findings_across_shards(spark):
    """Platt scaling targets 1 / (n_negatives + 2) for negatives; predictions approach it when classes are well separated."""
    train_rows = generate_labeled_findings(9000, seed=5)
    fitted_model = train_secret_model(
        table(spark, train_rows, FINDINGS_SCHEMA), Training(variants=0)
    )
    test_rows = generate_labeled_findings(500, seed=6)
    findings = [Finding(*row[:4]) for row in test_rows]
    labels = np.array([row[4] for row in test_rows])
    probabilities = fitted_model.probabilities(findings)
    assert fitted_model.are_secrets(findings, probabilities).tolist() == labels.tolist()
    assert probabilities[~labels].mean() == pytest.approx(1 / 3002, rel=0.5)


def test_model_depends_on_long_value_suffix_but_not_row_order_or_duplicates(spark):
    def train_and_fingerprint(rows, num_partitions):
        findings = table(spark, rows, FINDINGS_SCHEMA).repartition(num_partitions)
        return fingerprint(train_secret_model(findings, Training(variants=0)))

    def make_rows_with_long_values(suffix):
        return generate_labeled_findings(2500, seed=7) + [
            ("opaque", "", f"{n}Qz" * 100 + suffix, "", True) for n in range(10)
        ]

    baseline = train_and_fingerprint(make_rows_with_long_values("abc"), 1)
    assert (
        train_and_fingerprint(make_rows_with_long_values("abc")[::-1] * 2, 5)
        == baseline
    )
    assert train_and_fingerprint(make_rows_with_long_values("abd"), 1) != baseline
