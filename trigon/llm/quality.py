"""Document quality from a linear-chain conditional random field over lines.

Every line gets a few measures of its make-up (length, capitals, symbols, digits,
repeated words), joined by those of the lines before and after it. The field scores the
labels "good" and "bad" of all lines together: a line's own features count, and so does
whether neighbours agree. Forward and backward sums give each line's probability of being
good; their mean, weighted by line length, is the document's quality, which a logistic
curve turns into the score.

Fitting uses documents labelled as a whole, each line taking the label of its document,
from a bounded sample. Only text enters a score.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.llm.columns import with_score
from trigon.llm.samples import fit_logistic, fold, labelled_sample, sigmoid

#: Documents of each class that the model is fitted on.
SAMPLE_PER_CLASS = 1500
#: Longer documents are fitted as several sequences of so many lines.
FIT_LINES = 64
STEPS = 150
PENALTY = 1e-3
THRESHOLD = 0.3

CAPITALS = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()
SYMBOLS = string.punctuation.encode()
MEASURES = 7


def _measures(line: bytes) -> tuple[float, ...]:
    size = len(line) or 1
    words = line.split()
    count = len(words) or 1
    share = lambda chars: (len(line) - len(line.translate(None, chars))) / size
    return (
        math.log1p(len(line)) / 5,
        share(CAPITALS),
        share(SYMBOLS),
        share(DIGITS),
        len(set(words)) / count,
        min(size / count, 30) / 10,
        sum(map(bytes.__eq__, words, words[1:])) / count,
    )


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that isn't blank, with its neighbours', and the lines' lengths.

    A text without any such line counts as one empty line.
    """
    lines = [line for line in text.encode().split(b"\n") if line.strip()] or [b""]
    own = np.array([_measures(line) for line in lines])
    edge = np.zeros((1, MEASURES))
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]), np.array([len(x) or 1 for x in lines])


def chain_marginals(good: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "good" per line, and the expected number of each move between labels.

    ``good`` is each line's own probability of being good, for sequences of ``counts`` lines
    that follow each other; ``moves`` holds the weights of moves from label to label. All
    sequences advance together, the longest ones alone at the end.
    """
    own = np.column_stack([1 - good, good])
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-counts[order], -np.arange(counts.max()), side="left")
    ahead, behind = own.copy(), np.ones_like(own)
    ahead[starts] = own[starts]
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        now = (ahead[at - 1] @ moves) * own[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        after = own[at] * behind[at]
        now = after @ moves.T
        pairs = ahead[at - 1, :, None] * moves * after[:, None, :]
        expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        behind[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), expected


@dataclass(frozen=True)
class QualityModel:
    """Feature weights with a constant, weights of moves between labels, and the final curve."""

    weights: np.ndarray
    moves: np.ndarray
    curve: np.ndarray

    def mean_marginals(self, docs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Length-weighted mean probability of a good line, per document."""
        features = np.vstack([f for f, _ in docs])
        lengths = np.concatenate([n for _, n in docs])
        counts = np.array([len(n) for _, n in docs])
        line, _ = chain_marginals(sigmoid(features @ self.weights[:-1] + self.weights[-1]), counts, self.moves)
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(line * lengths, starts) / np.add.reduceat(lengths, starts)

    def scores(self, texts: list[str]) -> np.ndarray:
        means = self.mean_marginals([line_features(t) for t in texts])
        return sigmoid(_logit(means) * self.curve[0] + self.curve[1])


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def fit(texts: list[str], labels: np.ndarray) -> QualityModel:
    """Maximum likelihood with a penalty, by gradient steps with momentum and scaling (Adam)."""
    docs = [line_features(t) for t in texts]
    if not docs:
        return QualityModel(np.zeros(3 * MEASURES + 1), np.full((2, 2), 0.5), np.zeros(2))
    counts = np.array([min(FIT_LINES, len(n) - i) for _, n in docs for i in range(0, len(n), FIT_LINES)])
    x = np.vstack([f for f, _ in docs])
    x = np.column_stack([x, np.ones(len(x))])
    y = np.repeat(labels, [len(n) for _, n in docs]).astype(float)
    inner = np.ones(len(y), bool)
    inner[np.cumsum(counts) - counts] = False
    seen = np.zeros((2, 2))
    for label in (0, 1):
        seen[label, label] = (inner & (y == label)).sum()
    params = np.zeros(x.shape[1] + 4)
    speed, scale = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        moves = np.exp(params[-4:].reshape(2, 2))
        p, expected = chain_marginals(sigmoid(x @ params[:-4]), counts, moves)
        slope = np.concatenate([x.T @ (y - p), (seen - expected).ravel()]) / len(y) - PENALTY * params
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        params += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    model = QualityModel(params[:-4], np.exp(params[-4:].reshape(2, 2)), np.zeros(2))
    curve = fit_logistic(_logit(model.mean_marginals(docs))[:, None], labels)
    return QualityModel(model.weights, model.moves, curve)


def fit_from(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fits on up to ``per_class`` documents of each class of ``labels`` (doc_id, quality)."""
    rows = labelled_sample(docs, labels, "quality", per_class).toPandas().sort_values("doc_id")
    return fit(list(rows["text"]), rows["label"].to_numpy())


def add_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``score`` (0 to 1, higher is better), replacing one of that name.

    Null texts score like empty ones, and every text is read whole.
    """
    return with_score(docs, model.scores)


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Scores all documents with a model that never saw the labels of the held-out fold."""
    known = labels.where(fold(F.col("doc_id"), folds) != held_out)
    scored = add_scores(docs.select("doc_id", "text"), fit_from(docs, known)).drop("text")
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model fitted on them and ``labels`` takes for good."""
    known = labels.where(fold(F.col("doc_id"), 5) != 0)
    return add_scores(docs, fit_from(docs, known)).where(F.col("score") >= THRESHOLD).select(*docs.columns)
