"""Bounded samples of labelled documents to fit classifiers on, and the fit that turns margins into scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(label, text) of up to ``per_class`` documents of each class 0 and 1, drawn by a hash of their ids.

    ``labels`` has doc_id and the column ``label``; rows with any other value, and null
    texts, are left out. Only the drawn ids are broadcast, so their number bounds it.
    """
    drawn = [
        labels.where(F.col(label) == value).select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for value in (0, 1)
    ]
    return docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("label", "text", "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights (the last one constant) of a logistic regression, by Newton's method.

    Both classes weigh the same. With a class missing, the constant alone says which is there.
    """
    x = np.column_stack([inputs, np.ones(len(labels))])
    w = np.zeros(x.shape[1])
    if len(set(labels.tolist())) < 2:
        w[-1] = 0.0 if not len(labels) else 3.0 * (2 * labels[0] - 1)
        return w
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for _ in range(50):
        p = sigmoid(x @ w)
        slope = x.T @ (balance * (p - labels)) / len(labels) + penalty * w
        curve = (x * (balance * p * (1 - p))[:, None]).T @ x / len(labels) + penalty * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w
