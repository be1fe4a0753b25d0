"""Toxicity from subword embeddings, so that unseen spellings share what known ones taught.

Words are bags of character n-grams. Every n-gram has an embedding; the mean embedding of
a few neighbouring words goes into a linear softmax. Embeddings and softmax are trained
together. A document is as toxic as its worst passage, so one insult in a long text isn't
averaged away.

Labels belong to whole documents. The first pass takes every passage of a toxic document
as toxic; clean wording cancels out, as it occurs in clean documents too. The second pass
keeps only the passages that the first one found toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.llm.columns import with_score
from trigon.llm.samples import fit_logistic, fold, labelled_sample, sigmoid

#: Documents of each class that the model is fitted on, and their longest text.
SAMPLE_PER_CLASS = 1200
SAMPLE_CHARS = 10_000
PASSAGE_WORDS = 4
SIZES = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 8
EPOCHS = 6
RATE = 1.0
BATCH = 4096
THRESHOLD = 0.7


def passages(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams, which of them count, and where each passage starts.

    N-grams lie within a word and the white space at either end of it. A text without words
    has one passage without n-grams.
    """
    words = text.lower().split()
    codes = np.frombuffer(f" {' '.join(words)}{' ' * max(SIZES)}".encode("utf-32-le"), np.uint32)
    space = codes == 32
    at = np.flatnonzero(space)[: len(words) or 1 : PASSAGE_WORDS]
    hashed, grams, valid = codes, [], []
    inner = np.zeros(len(codes), bool)
    for n in range(2, max(SIZES) + 1):
        if n > 2:
            inner = inner[:-1] | space[n - 2 : -1] if n > 3 else space[1:-1]
        hashed = hashed[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        if n in SIZES:
            own = (hashed * np.uint32(0x9E3779B1)) >> np.uint32(15)
            grams.append(np.pad(own, (0, n - 1)))
            valid.append(np.pad(~inner, (0, n - 1)))
    return np.stack(grams, axis=1), np.stack(valid, axis=1), at


def _means(table: np.ndarray, text: str) -> np.ndarray:
    """Mean of ``table`` over the n-grams of each passage."""
    grams, valid, at = passages(text)
    sums = np.add.reduceat((table[grams] * valid).sum(axis=1), at)
    return sums / np.maximum(np.add.reduceat(valid.sum(axis=1), at), 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Each n-gram's embedding times the softmax weights, its constant, and the final curve."""

    table: np.ndarray
    constant: float
    curve: np.ndarray

    def evidence(self, text: str) -> tuple[float, float]:
        """The highest margin of any passage, and how many passages had the chance to reach it."""
        means = _means(self.table, text)
        return float(means.max()) + self.constant, float(np.log(len(means)))

    def scores(self, texts: list[str]) -> np.ndarray:
        return sigmoid(np.array([self.evidence(t) for t in texts]).reshape(-1, 2) @ self.curve[:2] + self.curve[2])


def _train(grams: np.ndarray, passage: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Embeddings times softmax weights, and the constant, from passages given as runs of n-grams.

    Both classes weigh the same. The slope of every n-gram's embedding is its summed error
    times the softmax weights, so one sum per n-gram serves both sides of the product.
    """
    rng = np.random.default_rng(5)
    embedding = np.zeros((BUCKETS, DIMENSIONS), np.float32)  # n-grams that never occur stay neutral
    softmax = rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    constant = np.zeros(2, np.float32)
    params = [embedding, softmax, constant]
    speed, scale = [np.zeros_like(p) for p in params], [0.0, 0.0, 0.0]
    starts = np.cumsum(sizes) - sizes
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    step = 0
    for _ in range(EPOCHS):
        for chosen in np.array_split(rng.permutation(len(sizes)), max(1, len(sizes) // BATCH)):
            step += 1
            n = sizes[chosen]
            own = np.repeat(starts[chosen] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            ids, bag = grams[own], np.repeat(np.arange(len(chosen)), n)
            difference = embedding @ (softmax[:, 1] - softmax[:, 0])
            margin = np.bincount(bag, difference[ids], len(chosen)) / n + constant[1] - constant[0]
            error = weight[chosen] * (sigmoid(margin) - labels[chosen]) / len(chosen)
            summed = np.bincount(ids, (error / n)[bag], BUCKETS).astype(np.float32)
            toward = embedding.T @ summed
            slopes = [np.outer(summed, softmax[:, 1] - softmax[:, 0]), np.stack([-toward, toward], axis=1), np.array([-error.sum(), error.sum()])]
            for i, (p, g, rate) in enumerate(zip(params, slopes, (RATE, 0.01, 0.01))):
                # one scale for all n-grams, so that rare ones, which prove little, move little
                scale[i] += 0.05 * (float(np.abs(g).max()) - scale[i])
                speed[i] += 0.1 * (g - speed[i])
                p -= rate / (scale[i] / (1 - 0.95**step) + 1e-12) * speed[i]
    return embedding @ (softmax[:, 1] - softmax[:, 0]), float(constant[1] - constant[0])


def fit(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Trains on four fifths of the texts; the rest sets the curve from margins to scores."""
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, fit_logistic(np.zeros((len(labels), 2)), labels))
    kept = np.arange(len(texts)) % 5 != 0
    runs, sizes, of = [], [], []
    for i in np.flatnonzero(kept):
        grams, valid, at = passages(texts[i])
        runs.append(grams[valid])
        sizes.append(np.add.reduceat(valid.sum(axis=1), at))
        of.append(np.full(len(at), i))
    grams, sizes, of = np.concatenate(runs), np.concatenate(sizes), np.concatenate(of)
    filled = sizes > 0
    sizes, of = sizes[filled], of[filled]
    bag = np.repeat(np.arange(len(sizes)), sizes)
    table, constant = _train(grams, bag, sizes, labels[of])
    margin = np.bincount(bag, table[grams], len(sizes)) / sizes + constant
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, of, margin)
    sure = (labels[of] == 0) | (margin >= np.minimum(worst[of], 1.0))
    table, constant = _train(grams[sure[bag]], bag, sizes[sure], labels[of[sure]])
    model = ToxicityModel(table, constant, np.zeros(3))
    evidence = np.array([model.evidence(texts[i]) for i in np.flatnonzero(~kept)])
    return ToxicityModel(table, constant, fit_logistic(evidence, labels[~kept], penalty=1e-3))


def fit_from(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, longest: int = SAMPLE_CHARS) -> ToxicityModel:
    """Fits on up to ``per_class`` documents of each class of ``labels`` (doc_id, toxic) of at most ``longest`` characters."""
    drawn = labelled_sample(docs, labels, "toxic", per_class).where(F.length("text") <= longest)
    rows = drawn.toPandas().sort_values("doc_id")
    return fit(list(rows["text"]), rows["label"].to_numpy())


def add_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``score`` (0 to 1, higher is more toxic), replacing one of that name.

    Null texts score like empty ones, and every text is read whole.
    """
    return with_score(docs, model.scores)


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Scores all documents with a model that never saw the labels of the held-out fold."""
    known = labels.where(fold(F.col("doc_id"), folds) != held_out)
    scored = add_scores(docs.select("doc_id", "text"), fit_from(docs, known)).drop("text")
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
