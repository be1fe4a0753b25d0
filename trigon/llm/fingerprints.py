"""Document fingerprints by consistent weighted sampling.

A text is a bag of terms, here its words with their counts as weights. For each of a
number of samples, every term draws two gamma variables and a uniform one from its hash;
with its weight they give the term a quantised weight and a rank, and the term of lowest
rank is the sample. Two texts get the same sample with a probability equal to their
generalised Jaccard similarity (sum of lower weights over sum of higher weights), so the
share of equal samples estimates it.

The draws of a term depend on its own hash alone, so they are the same in every document,
partition and run, and terms have a chance by their weight however long the text is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from trigon.llm.words import mixed, word_hashes

SAMPLES = 64
#: Values that a gamma variable can take, one for each value of 16 bits of a hash.
GAMMA_VALUES = 1 << 16
#: Terms of a text whose draws are held at once.
TERMS_AT_ONCE = 1 << 14


@cache
def _gamma() -> tuple[np.ndarray, np.ndarray]:
    """Equally likely values of a gamma variable of shape 2, and their logarithms."""
    grid = np.geomspace(1e-4, 40, 200_000)
    values = np.interp((np.arange(GAMMA_VALUES) + 0.5) / GAMMA_VALUES, 1 - (1 + grid) * np.exp(-grid), grid)
    return values.astype(np.float32), np.log(values).astype(np.float32)


def _lowest(terms: np.ndarray, weights: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank, hash and quantised weight of the term of lowest rank, for each sample."""
    gamma, log_gamma = _gamma()
    drawn = mixed(terms ^ mixed(np.arange(1, samples + 1, dtype=np.uint64))[:, None])
    parts = drawn.view(np.uint16).reshape(samples, len(terms), 4)
    r, log_c = gamma[parts[:, :, 0]], log_gamma[parts[:, :, 1]]
    beta = (drawn >> np.uint64(40)).astype(np.float32) * np.float32(2**-24)
    steps = np.floor(np.log(weights).astype(np.float32) / r + beta)
    ranks = log_c - r * (steps - beta + 1)
    best, each = ranks.argmin(axis=1), np.arange(samples)
    return ranks[each, best], terms[best], steps[each, best]


def signature(text: str | None, samples: int = SAMPLES) -> bytes:
    """The fingerprint of a text: two bytes per sample. A text without words has its own fixed one."""
    bag = Counter((text or "").encode().split())
    if not bag:
        return bytes(2 * samples)
    terms = word_hashes(bag)
    weights = np.fromiter(bag.values(), np.int64, len(bag))
    starts = range(0, len(bag), TERMS_AT_ONCE)
    found = [_lowest(terms[i : i + TERMS_AT_ONCE], weights[i : i + TERMS_AT_ONCE], samples) for i in starts]
    ranks, best, steps = (np.stack(x) for x in zip(*found))
    at = ranks.argmin(axis=0), np.arange(samples)
    return (mixed(best[at] + mixed(steps[at].astype(np.int64).view(np.uint64))) >> np.uint64(48)).astype(">u2").tobytes()


def add_fingerprints(df: DataFrame, columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """``df`` with the fingerprint of each text column named in ``columns`` instead of the text.

    ``columns`` maps text columns to the names of their fingerprints. Other columns stay.
    Null and empty texts have the fingerprint of a text without words.
    """
    kept = [f for f in df.schema.fields if f.name not in columns]
    schema = StructType([*kept, *[StructField(c, BinaryType()) for c in columns.values()]])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = {new: [signature(t, samples) for t in batch[old]] for old, new in columns.items()}
            yield batch.drop(columns=list(columns)).assign(**made)

    return df.mapInPandas(run, schema)


def as_text(fingerprint: Column) -> Column:
    """A binary value in lower-case hex digits."""
    return F.lower(F.hex(fingerprint))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples of two fingerprints: an estimate of their texts' similarity, from 0 to 1."""
    starts = F.sequence(F.lit(1), F.length(one), F.lit(2))
    equal = F.filter(starts, lambda i: F.substring(one, i, F.lit(2)) == F.substring(other, i, F.lit(2)))
    return F.size(equal) / F.size(starts)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents and of an edited version, and how alike they are.

    ``docs`` has doc_id, next_id, text, edited_text and any other columns, which stay.
    ``near_edited`` compares a document with its edited text, ``near_next`` with the
    document ``next_id``.
    """
    done = add_fingerprints(docs, {"text": "fingerprint", "edited_text": "edited_fingerprint"})
    return done.withColumn("near_edited", likeness(F.col("fingerprint"), F.col("edited_fingerprint")))


def compare_with_next(done: DataFrame) -> DataFrame:
    """Adds ``near_next`` to documents that have a fingerprint and a ``next_id`` (unique among them)."""
    following = done.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("_next"))
    return done.join(following, "next_id", "left").withColumn("near_next", likeness(F.col("fingerprint"), F.col("_next"))).drop("_next", "next_id")
