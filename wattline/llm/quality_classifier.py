"""Document quality by naive Bayes support vectors.

A text is the set of n-grams that occur in it: its words, and up to four neighbouring signs of its shape, in which each run
of small letters, capitals or digits is one sign. Indicators are scaled by the n-gram's log-count ratio between the
classes; a linear hinge-loss model over them is fitted by dual coordinate descent on a bounded sample and calibrated on
a part that it hasn't seen. Scoring reads whole texts, one column function, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from wattline.llm.batches import bytes_of, text_function
from wattline.llm.words import FACTOR, mix, word_hashes

#: Hashed n-grams.
FEATURES = 1 << 18

#: Signs of the shape: small and other letters, capitals, digits; white space and punctuation stand for themselves.
SHAPE = np.array([97 if 97 <= b <= 122 or b >= 128 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256)], np.uint64)


def share(part: int, whole: int) -> int:
    """A share in sixteenths."""
    return 16 * part // max(whole, 1)


def ngrams(texts: pa.Array) -> list[np.ndarray]:
    """The hashed n-grams of each text, each once; an empty text has only the statistics' indicators."""
    data, offsets = bytes_of(texts)
    words, first = word_hashes(data, offsets)
    seen, out = np.zeros(FEATURES, np.int64), []
    for k in range(len(texts)):
        own = words[first[k] : first[k + 1]]
        shape = SHAPE[data[offsets[k] : offsets[k + 1]]]
        shape = shape[np.flatnonzero(np.diff(shape, prepend=np.uint64(0)))]
        grams, found = np.zeros(len(shape), np.uint64), [own]
        for n in range(4):
            grams = grams[: len(shape) - n] * np.uint64(FACTOR) + shape[n:]
            found.append(mix(grams + np.uint64(n)))
        # How much of the text repeats counts as indicators too.
        again = share(int((own[1:] == own[:-1]).sum()), len(own)), share(len(np.unique(own)), len(own))
        found.append(mix(np.array([1 << 40 | again[0], 1 << 41 | again[1]], np.uint64)))
        hashed = (np.concatenate(found) >> np.uint64(46)).astype(np.int64)
        places = np.arange(len(hashed))
        seen[hashed] = places  # the last place of each n-gram stays
        out.append(hashed[seen[hashed] == places])
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights by hashed n-gram, already scaled by the log-count ratios; slope and shift turn a margin into a probability."""

    weights: np.ndarray
    slope: float
    shift: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        return np.array([self.weights[own].sum() / np.sqrt(len(own)) for own in ngrams(texts)], np.float64)

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that a text is of label 1; null counts as empty."""
        model = self
        return text_function(lambda texts: pa.array(1 / (1 + np.exp(-np.clip(model.slope * model.margins(texts) + model.shift, -30, 30)))), "double")(text)


def hinge_weights(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float, epochs: int) -> np.ndarray:
    """Dual coordinate descent for the linear hinge-loss model over scaled indicators, each row divided by the root of its size."""
    weights, duals, order = np.zeros(len(ratios)), np.zeros(len(rows)), np.random.default_rng(7)
    values = [ratios[row] / np.sqrt(len(row)) for row in rows]
    norms = [max(float(v @ v), 1e-9) for v in values]
    for _ in range(epochs):
        for k in order.permutation(len(rows)).tolist():
            slack = 1 - signs[k] * float(weights[rows[k]] @ values[k])
            dual = min(max(duals[k] + slack / norms[k], 0.0), cost)
            if dual != duals[k]:
                weights[rows[k]] += (dual - duals[k]) * signs[k] * values[k]
                duals[k] = dual
    return weights * ratios


def calibrated(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through margins and labels, by Newton's steps with a little shrinkage."""
    design, beta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        bend = (design * (chance * (1 - chance))[:, None]).T @ design + np.diag([1e-2, 1e-2])
        step = np.linalg.solve(bend, design.T @ (labels - chance) - 1e-2 * (beta - [1.0, 0.0]))
        beta = beta + np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def fit(rows: DataFrame, cost: float = 1.0, epochs: int = 10) -> QualityModel:
    """Fit on rows of text and label (0 or 1); they come to the driver as n-grams, so bound their number.

    Without labels of both kinds, every text gets the score of the only label, or one half.
    """
    features = text_function(lambda texts: pa.array(ngrams(texts), pa.list_(pa.int32())), "array<int>")
    table = rows.select(features("text").alias("ngrams"), "label").toArrow()
    labels = table["label"].to_numpy().astype(np.float64)
    if len(np.unique(labels)) < 2:
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0, float(np.sum(2 * labels - 1).clip(-9, 9)))
    grams = [row.values.to_numpy(zero_copy_only=False) for row in table["ngrams"]]
    checked = np.arange(len(grams)) % 4 == 0
    if len(np.unique(labels[checked])) < 2 or len(np.unique(labels[~checked])) < 2:
        checked = np.ones(len(grams), bool)
    fitted = np.flatnonzero(~checked) if not checked.all() else np.arange(len(grams))
    counts = [np.bincount(np.concatenate([grams[k] for k in fitted if labels[k] == label]), minlength=FEATURES) + 1.0 for label in (0, 1)]
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights = hinge_weights([grams[k] for k in fitted], 2 * labels[fitted] - 1, ratios, cost, epochs)
    margins = np.array([weights[grams[k]].sum() / np.sqrt(len(grams[k])) for k in np.flatnonzero(checked)])
    return QualityModel(weights.astype(np.float32), *calibrated(margins, labels[checked]))
