"""A small character-level CNN, implemented in NumPy, that classifies candidate strings as secret or benign.

Characters are embedded and convolved. Each filter is max-pooled over the left context, the candidate and the
right context, and mean-pooled over the candidate. One hidden layer maps the pooled features to a logit.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from adtally.llm.ragged import lengths_to_offsets, reduce_runs
from adtally.llm.secret_rules import CANDIDATE_KINDS, CONTEXT_CHARS, Finding

VALUE_CHARS = 48
EMBEDDING, WIDTH, FILTERS, HIDDEN = 12, 5, 32, 24
EPOCHS = 6
BATCH_WINDOWS = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.3
# Logits are quantized to this step, so their histogram stays small regardless of the number of findings.
LOGIT_STEP = 1 / 128

# Code 0 is padding, and all non-ASCII characters map to the last code.
_NUM_CHAR_CODES = 129
_VALUE_SLICE = slice(CONTEXT_CHARS, CONTEXT_CHARS + VALUE_CHARS)
_WINDOW_SLICES = (
    slice(0, _VALUE_SLICE.start),
    _VALUE_SLICE,
    slice(_VALUE_SLICE.stop, None),
)
_WINDOW_BATCH_SIZE = 512

Weights = dict[str, np.ndarray]
# Number of findings per (kind, label, logit).
ScoreCounts = Mapping[tuple[str, bool, float], int]


@dataclass(frozen=True)
class SecretModel:
    """Network weights, Platt scaling coefficients (slope and intercept), and a decision threshold per kind."""

    weights: Weights
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        return _sigmoid(
            np.polyval(self.calibration, _predict_logits(self.weights, findings))
        )

    def are_secrets(
        self, findings: Sequence[Finding], probabilities: np.ndarray
    ) -> np.ndarray:
        return probabilities >= np.array(
            [self.thresholds[finding.kind] for finding in findings]
        )


def fit(
    train_set: Mapping[Finding, bool],
    val_set: Mapping[Finding, bool],
    target_recall: float,
    rng: np.random.Generator,
) -> SecretModel:
    """Train in memory on ``train_set``, then calibrate and select thresholds on ``val_set``."""
    weights = init_weights(rng)
    for epoch in range(EPOCHS):
        weights = train_epoch(weights, train_set, epoch, rng)
    return calibrate(weights, count_scores(weights, val_set), target_recall)


def train_epoch(
    initial: Weights,
    examples: Mapping[Finding, bool],
    epoch: int,
    rng: np.random.Generator,
) -> Weights:
    """Run one epoch of Adam with weight decay over the shuffled windows and return the updated weights.

    The learning rate decays linearly to zero by the end of the last epoch. A finding's sample weight is split
    across its windows, so long and short values contribute equally.
    """
    codes, counts = encode(list(examples))
    labels = np.repeat(list(examples.values()), counts)
    sample_weight = np.repeat(1 / counts, counts)
    weights = {name: values.copy() for name, values in initial.items()}
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    order = rng.permutation(len(codes))
    num_steps = math.ceil(len(codes) / BATCH_WINDOWS)
    for step in range(1, num_steps + 1):
        batch = order[step - 1 :: num_steps]
        progress = (epoch + (step - 1) / num_steps) / EPOCHS
        lr = (
            LEARNING_RATE
            * (1 - progress)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, grad in (
            ForwardPass(weights, codes[batch])
            .gradients(labels[batch], sample_weight[batch])
            .items()
        ):
            exp_avg[name] += 0.1 * (grad - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (grad**2 - exp_avg_sq[name])
            weights[name] -= lr * (
                exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                + WEIGHT_DECAY * weights[name]
            )
    return weights


def count_scores(weights: Weights, examples: Mapping[Finding, bool]) -> ScoreCounts:
    kinds = [finding.kind for finding in examples]
    return Counter(
        zip(
            kinds,
            examples.values(),
            _predict_logits(weights, list(examples)).tolist(),
            strict=True,
        )
    )


def calibrate(
    weights: Weights, val_counts: ScoreCounts, target_recall: float
) -> SecretModel:
    """Fit Platt scaling and set each kind's threshold to 0.5, or lower if needed to reach ``target_recall``."""
    dtype = [
        ("kind", object),
        ("is_secret", bool),
        ("logit", float),
        ("count", np.int64),
    ]
    scores = np.array(
        [(*score, count) for score, count in sorted(val_counts.items())], dtype
    )
    calibration = _fit_platt_scaling(
        scores["logit"], scores["is_secret"], scores["count"]
    )
    thresholds = {}
    for kind in CANDIDATE_KINDS:
        positives = scores[scores["is_secret"] & (scores["kind"] == kind)]
        probs = _sigmoid(np.polyval(calibration, positives["logit"]))
        order = np.argsort(-probs)
        cum_tp = lengths_to_offsets(positives["count"][order])
        thresholds[kind] = float(
            probs[order][cum_tp[:-1] < math.ceil(target_recall * cum_tp[-1])].min(
                initial=0.5
            )
        )
    return SecretModel(weights, calibration, thresholds)


def encode(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of character codes per window and the window count per finding. Long values use several windows."""
    windows, counts = [], []
    for _, before, value, after in findings:
        last_start = max(len(value) - VALUE_CHARS, 0)
        starts = [*range(0, last_start, VALUE_CHARS), last_start]
        before = before[-CONTEXT_CHARS:].rjust(CONTEXT_CHARS, "\0")
        after = after[:CONTEXT_CHARS].ljust(CONTEXT_CHARS, "\0")
        windows += [
            before + value[start : start + VALUE_CHARS].ljust(VALUE_CHARS, "\0") + after
            for start in starts
        ]
        counts.append(len(starts))
    codes = np.minimum(
        np.frombuffer("".join(windows).encode("utf-32-le"), "<u4"), _NUM_CHAR_CODES - 1
    ).astype(np.uint8)
    return codes.reshape(-1, VALUE_CHARS + 2 * CONTEXT_CHARS), np.array(
        counts, np.int64
    )


def init_weights(rng: np.random.Generator) -> Weights:
    shapes = {
        "filters": (EMBEDDING * WIDTH, FILTERS),
        "hidden": (4 * FILTERS, HIDDEN),
        "output": (HIDDEN, 1),
    }
    weights = {
        "embedding": rng.standard_normal((_NUM_CHAR_CODES, EMBEDDING), np.float32) / 2
    }
    for layer, (fan_in, fan_out) in shapes.items():
        weights[layer] = rng.standard_normal((fan_in, fan_out), np.float32) / math.sqrt(
            fan_in
        )
        weights[f"{layer}_bias"] = np.zeros(fan_out, np.float32)
    return weights


class ForwardPass:
    """Forward pass over a batch of encoded windows. Exposes ``logits`` and caches activations for backpropagation."""

    def __init__(self, weights: Weights, codes: np.ndarray):
        self._weights = weights
        self._padded = np.pad(codes, ((0, 0), (WIDTH // 2, WIDTH // 2)))
        patches = sliding_window_view(
            weights["embedding"][self._padded], (WIDTH, EMBEDDING), axis=(1, 2)
        )
        self._patches = patches.reshape(-1, WIDTH * EMBEDDING)
        self._responses = _dense_relu(weights, "filters", self._patches).reshape(
            *codes.shape, FILTERS
        )
        value_mask = (codes[:, _VALUE_SLICE, None] > 0).astype(self._responses.dtype)
        self._mean_weights = value_mask / np.maximum(
            value_mask.sum(axis=1, keepdims=True), 1
        )
        mean = (self._responses[:, _VALUE_SLICE] * self._mean_weights).sum(axis=1)
        self._pooled = np.hstack(
            [
                *(
                    self._responses[:, segment].max(axis=1)
                    for segment in _WINDOW_SLICES
                ),
                mean,
            ]
        )
        self._hidden = _dense_relu(weights, "hidden", self._pooled)
        self.logits = (self._hidden @ weights["output"] + weights["output_bias"])[:, 0]

    def gradients(
        self, labels: np.ndarray, sample_weight: np.ndarray | float = 1
    ) -> Weights:
        """Return the gradient of the sample-weighted mean cross-entropy with respect to each parameter."""
        weights = self._weights
        d_output = (
            (_sigmoid(self.logits) - labels) * sample_weight / len(labels)
        ).astype(self.logits.dtype)[:, None]
        d_hidden = d_output @ weights["output"].T * (self._hidden > 0)
        *d_max_pools, d_mean_pool = np.hsplit(d_hidden @ weights["hidden"].T, 4)
        d_responses = np.zeros_like(self._responses)
        for segment, grad in zip(_WINDOW_SLICES, d_max_pools, strict=True):
            max_indices = self._responses[:, segment].argmax(axis=1, keepdims=True)
            np.put_along_axis(
                d_responses[:, segment], max_indices, grad[:, None], axis=1
            )
        d_responses[:, _VALUE_SLICE] += d_mean_pool[:, None] * self._mean_weights
        d_filters = (d_responses * (self._responses > 0)).reshape(-1, FILTERS)

        d_patches = (d_filters @ weights["filters"].T).reshape(
            len(labels), -1, WIDTH, EMBEDDING
        )
        d_embedded = np.zeros((*self._padded.shape, EMBEDDING), d_patches.dtype)
        for shift in range(WIDTH):
            d_embedded[:, shift : shift + d_patches.shape[1]] += d_patches[:, :, shift]
        columns = d_embedded.reshape(-1, EMBEDDING).T
        embedding_grads = [
            np.bincount(self._padded.ravel(), column, _NUM_CHAR_CODES)
            for column in columns
        ]
        grads = {"embedding": np.column_stack(embedding_grads)}
        for layer, inputs, grad in (
            ("filters", self._patches, d_filters),
            ("hidden", self._pooled, d_hidden),
            ("output", self._hidden, d_output),
        ):
            grads[layer], grads[f"{layer}_bias"] = inputs.T @ grad, grad.sum(axis=0)
        return grads


def _dense_relu(weights: Weights, layer: str, inputs: np.ndarray) -> np.ndarray:
    return np.maximum(inputs @ weights[layer] + weights[f"{layer}_bias"], 0)


def _predict_logits(weights: Weights, findings: Sequence[Finding]) -> np.ndarray:
    """Return the maximum logit over each finding's windows, quantized to ``LOGIT_STEP``."""
    codes, counts = encode(findings)
    logits = [
        ForwardPass(weights, codes[i : i + _WINDOW_BATCH_SIZE]).logits
        for i in range(0, len(codes), _WINDOW_BATCH_SIZE)
    ]
    return (
        np.rint(
            reduce_runs(np.maximum, np.concatenate([np.empty(0), *logits]), counts)
            / LOGIT_STEP
        )
        * LOGIT_STEP
    )


def _fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression on the logits by Newton's method. Platt's smoothed targets keep the fit finite."""
    num_positives = counts[labels].sum()
    num_negatives = counts[~labels].sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    features = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(features @ coefficients)
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + 1e-3 * np.eye(2)
        coefficients -= (
            np.linalg.solve(hessian, features.T @ (counts * (probs - targets))) / 2
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
