"""Judging the quality of documents from the quality of their lines.

A linear-chain conditional random field labels every line good or bad, from
features of the line, of its two neighbours, and from how labels follow each
other. The probability of each line being good, weighted by its length, gives
the quality of the document, which a logistic curve turns into the probability
that a reader would call the document good.

The model learns from at most ``TRAIN_DOCS`` labelled documents, taken by hash
of their id; a line takes the label of its document. Every document is scored
whole. An absent or empty text is one empty line. Without documents of both
labels, every document scores the share of good ones, or 0.5 without any.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.batches import map_batches, texts_of

PART, OVERLAP = 20_000, 2_000  # lines of a long text that are taken at once, and around them
CELLS = 500_000  # lines, padding included, whose probabilities are computed at once
TRAIN_DOCS, WINDOW = 1_000, 64  # documents, and lines of a document that are learnt from together
STEPS, RATE, RIDGE = 200, 0.1, 1e-3
FEATURES = 10  # of a line itself

# Byte classes: 1 upper case, 2 other letters, 3 digits, 4 blanks, 5 sentence marks, 6 other symbols.
CLASS = np.full(256, 6)
CLASS[65:91], CLASS[97:123], CLASS[128:], CLASS[48:58] = 1, 2, 2, 3
CLASS[[9, 11, 12, 13, 32]] = 4
CLASS[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = 5


class Model(NamedTuple):
    weights: np.ndarray  # by feature, for a good line
    follow: np.ndarray  # score of a label (column) after another (row)
    slope: float
    offset: float


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line, and the lines' lengths."""
    own = []
    for line in text.split("\n"):
        raw = line.encode()
        n = np.bincount(CLASS[np.frombuffer(raw, np.uint8)], minlength=7)[1:] / max(1, len(raw))
        words = raw.split()
        own.append([*n, np.log1p(len(raw)) / 8, len(set(words)) / max(1, len(words)), min(1.0, len(raw) / 20 / max(1, len(words))), float(line[-1:] in ".!?")])
    x = np.array(own)
    before, after = np.vstack([x[:1], x[:-1]]), np.vstack([x[1:], x[-1:]])
    return np.hstack([x, x**2, before, after, np.ones((len(x), 1))]), np.array([1.0 + len(line) for line in text.split("\n")])


def marginals(scores: np.ndarray, lengths: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and of each pair of labels in a row summed over lines.

    ``scores`` has a row for each document, padded; ``lengths`` are its numbers of lines.
    """
    docs, steps = scores.shape
    lines = np.exp(np.stack([np.zeros_like(scores), np.clip(scores, -30, 30)], axis=2))
    move = np.exp(follow)
    ahead, back = np.ones((docs, steps, 2)), np.ones((docs, steps, 2))
    for t in range(steps):
        a = lines[:, t] * (ahead[:, t - 1] @ move if t else 1)
        ahead[:, t] = a / a.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        b = (lines[:, t + 1] * back[:, t + 1]) @ move.T
        back[:, t] = np.where((t + 1 < lengths)[:, None], b / b.sum(axis=1, keepdims=True), 1)
    both = ahead * back
    good = both[:, :, 1] / both.sum(axis=2)
    pairs = ahead[:, :-1, :, None] * move * (lines * back)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return good, (pairs * (np.arange(1, steps) < lengths[:, None])[:, :, None, None]).sum(axis=(0, 1))


def padded(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in parts])
    out = np.zeros((len(parts), lengths.max(), *parts[0].shape[1:]))
    for row, part in zip(out, parts, strict=True):
        row[: len(part)] = part
    return out, lengths


def line_scores(text: str, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The score of each line, and the lines' lengths. Long texts are taken in parts, each with the lines around it."""
    lines = text.split("\n")
    if len(lines) <= PART:
        features, lengths = line_features(text)
        return features @ weights, lengths
    scores = []
    for i in range(0, len(lines), PART):
        before = min(i, 1)
        features, _ = line_features("\n".join(lines[i - before : i + PART + 1]))
        scores.append((features @ weights)[before : before + PART])
    return np.concatenate(scores), np.array([1.0 + len(line) for line in lines])


def raw_quality(scored: list[tuple[np.ndarray, np.ndarray]], follow: np.ndarray) -> np.ndarray:
    """Length-weighted share of good lines of each document, from the scores and lengths of its lines."""
    out = np.empty(len(scored))
    order = sorted(range(len(scored)), key=lambda i: len(scored[i][0]))
    while order:  # the longest first, with as many of like length as fit
        part = order[-max(1, min(256, CELLS // len(scored[order[-1]][0]))) :]
        del order[-len(part) :]
        if len(part) == 1:
            good = [long_marginals(scored[part[0]][0], follow)]
        else:
            good, _ = marginals(*padded([scored[i][0] for i in part]), follow)
        for row, i in zip(good, part, strict=True):
            out[i] = np.average(row[: len(scored[i][1])], weights=scored[i][1])
    return out


def long_marginals(scores: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Probability that each line of one text is good, in parts that overlap.

    What a label says about others fades with every line between them: ``OVERLAP``
    lines away nothing of it is left, so the parts give what the whole text would.
    """
    good = []
    for i in range(0, len(scores), PART):
        start = max(0, i - OVERLAP)
        part = scores[start : i + PART + OVERLAP]
        found, _ = marginals(part[None], np.array([len(part)]), follow)
        good.append(found[0, i - start : i - start + PART])
    return np.concatenate(good)


def fit(texts: list[str], labels: np.ndarray) -> Model:
    """Maximise the likelihood of the lines' labels, then fit the curve for documents."""
    features = [line_features(t) for t in texts]
    windows = [(x[i : i + WINDOW], y) for (x, _), y in zip(features, labels, strict=True) for i in range(0, len(x), WINDOW)]
    x, lengths = padded([w for w, _ in windows])
    real = np.arange(x.shape[1]) < lengths[:, None]
    y = np.array([label for _, label in windows], float)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y.astype(int), y.astype(int)), lengths - 1)
    theta = np.zeros(x.shape[2] + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        follow = theta[-4:].reshape(2, 2)
        good, pairs = marginals(x @ theta[:-4], lengths, follow)
        slope = np.concatenate([np.einsum("dt,dtf->f", real * (y[:, None] - good), x), (seen - pairs).ravel()]) / real.sum() - RIDGE * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights, follow = theta[:-4], theta[-4:].reshape(2, 2)
    quality = np.column_stack([raw_quality([(x @ weights, n) for x, n in features], follow), np.ones(len(texts))])
    curve = np.zeros(2)
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-quality @ curve))
        curve += np.linalg.solve((quality * (p * (1 - p))[:, None]).T @ quality + 1e-2 * np.eye(2), quality.T @ (labels - p) - 1e-2 * curve)
    return Model(weights, follow, *curve.tolist())


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit to ``labels``, rows of ``doc_id`` and ``quality`` (1 good, 0 bad)."""
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id")).limit(TRAIN_DOCS)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id").select("text", "quality").toArrow()
    y = rows["quality"].to_numpy()
    if len(np.unique(y)) < 2:
        share = (y.sum() + 0.5) / (len(y) + 1) if len(y) == 0 else min(max(y.mean(), 1e-6), 1 - 1e-6)
        return Model(np.zeros(4 * FEATURES + 1), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    return fit(texts_of(rows["text"]), y)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the document is good."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts, out = texts_of(batch.column(1)), []
            for i in range(0, len(texts), 1_000):
                quality = raw_quality([line_scores(t, model.weights) for t in texts[i : i + 1_000]], model.follow)
                out.append(1 / (1 + np.exp(-(model.slope * quality + model.offset))))
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(out))], ["doc_id", "score"])

        return step

    return map_batches(docs.select("doc_id", "text"), start, "doc_id long, score double")
