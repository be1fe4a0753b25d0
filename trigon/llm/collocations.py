"""Phrases whose words stand together more often than their parts would by chance.

Only single words and the longest windows are counted: every word with the words that follow it,
as far as its piece of text goes. Windows that begin with the same two words meet in one
task, so their counts can be summed there over ever shorter prefixes, down to these two
words. Single words are summed by a ROLLUP over words and languages. So texts are cut into
windows once, not once for each phrase length, and the windows are shuffled once.

A phrase is scored at its weakest cut: with ``a`` occurrences, and ``l`` and ``r`` of the
parts before and after the cut, the score is ``floor(1000000 * a * a / (l * r))``.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.operators.skew import hot_keys, salted_join
from trigon.storage import cut_lineage

#: Characters at which a text is cut into pieces; no phrase reaches over them.
BREAKS = ".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"
LONGEST = 3
LEAST = 10
#: Share of its occurrences, in percent, that a phrase may have inside one longer phrase.
INSIDE = 50
LISTED = 2000
#: Words whose windows a task counts together before the shuffle.
WORDS_AT_ONCE = 500_000


def _windows(words: list[bytes], lengths: list[int], longest: int) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Words and distinct windows of pieces that follow each other, in order, and how often each occurs.

    A window is a word with up to ``longest - 1`` that follow it in its piece, at least one. Its first two words
    are the first result and its others the second, which is empty for single words.
    """
    coded = pa.array(words, pa.binary()).dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    codes = np.argsort(order)[coded.indices.to_numpy()]
    counts = np.array(lengths)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(codes))  # words to the piece's end, this one included
    most = len(order) + 1
    window, span = codes, most
    for ahead in range(1, longest):
        following = np.zeros(len(codes), np.int64)
        following[:-ahead] = codes[ahead:] + 1
        if span * most >= 2**63:  # number the windows anew, in the same order
            found, window = np.unique(window, return_inverse=True)
            span = len(found)
        window, span = window * most + np.where(left > ahead, following, 0), span * most
    _, first, times = np.unique(window, return_index=True, return_counts=True)
    first, times = first[left[first] > 1], times[left[first] > 1]
    lead = [np.minimum(first + ahead, len(codes) - 1) for ahead in range(longest)]
    columns = [coded.dictionary.take(pa.array(order[codes[at]], mask=left[first] <= ahead)) for ahead, at in enumerate(lead)]
    joined = lambda parts: pc.binary_join_element_wise(*parts, b" ", null_handling="skip")
    others = joined([pc.fill_null(columns[2], b""), *columns[3:]]) if longest > 2 else pa.array([b""] * len(first), pa.binary())
    singles = coded.dictionary.take(pa.array(order))
    return (
        pa.concat_arrays([singles, joined(columns[:2])]),
        pa.concat_arrays([pa.array([b""] * len(singles), pa.binary()), others]),
        np.concatenate([np.bincount(codes), times]),
    )


def _count_windows(longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    plain = bytes.maketrans((string.ascii_uppercase + BREAKS).encode(), string.ascii_lowercase.encode() + b"\n" * len(BREAKS))

    def counted(held: dict[str, tuple[list[bytes], list[int]]]) -> Iterator[pa.RecordBatch]:
        for lang, (words, lengths) in held.items():
            begin, others, times = _windows(words, lengths, longest)
            begin = pc.binary_join_element_wise(pa.scalar(f"{lang}\n".encode()), begin, b"")
            columns = [begin.cast(pa.string()), others.cast(pa.string()), pa.array(times.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["begin", "others", "f"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[list[bytes], list[int]]] = {}
        size = 0
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                for piece in (text.as_py() or "").encode().translate(plain).split(b"\n"):
                    if own := piece.split():
                        words, lengths = held.setdefault(NO_LANGUAGE if lang.as_py() is None else lang.as_py(), ([], []))
                        words += own
                        lengths.append(len(own))
                        size += len(own)
                        if size >= WORDS_AT_ONCE:
                            yield from counted(held)
                            held, size = {}, 0
        yield from counted(held)

    return run


def longest_windows(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Every word, and every word with the up to ``longest - 1`` that follow it in its piece, as (begin, others, f).

    ``begin`` is the language, a line feed (which no word contains) and up to two words; ``others`` has the
    further words. Tasks count the windows of many texts at once, in order, which more than halves what
    shuffles have to move.
    """
    texts = docs.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    return texts.mapInArrow(_count_windows(longest), "begin string, others string, f long")


def window_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(lang, phrase, size, f): all single words, and phrases of up to ``longest`` words with ``least`` occurrences or more."""
    prefixes = F.array_distinct(F.array(F.lit(""), *[F.substring_index("others", " ", n) for n in range(1, longest - 1)]))
    # all windows with the same beginning are in one task, so that the sums need no further shuffle
    windows = longest_windows(docs, longest).repartition("begin").select("begin", F.explode(prefixes).alias("others"), "f")
    counts = windows.groupBy("begin", "others").agg(F.sum("f").alias("f"))
    words = F.substring_index("begin", "\n", -1)
    kept = counts.where((F.col("f") >= least) | ~words.contains(" "))
    lang = F.expr("left(begin, length(begin) - length(substring_index(begin, '\n', -1)) - 1)")
    phrase = F.when(F.col("others") == "", words).otherwise(F.concat_ws(" ", words, "others"))
    return kept.select(lang.alias("lang"), phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("size"), "f")


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(lang, phrase, size, f): phrases of up to ``longest`` words with ``least`` occurrences or more.

    The row of size 0 has the number of all words of a language.
    """
    found = cut_lineage(window_counts(docs, longest, least))
    sums = found.where("size = 1").rollup("lang", "phrase").agg(F.sum("f").alias("f"), F.grouping_id().alias("summed"))
    single = sums.where((F.col("summed") == 1) | (F.col("summed") == 0) & (F.col("f") >= least))
    single = single.select("lang", "phrase", (1 - F.col("summed")).cast("int").alias("size"), "f")
    return single.union(found.where("size > 1"))


def _scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with ``a``, and ``l``, ``r`` and ``score`` of their weakest cut."""
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").withColumn("words", words)
    cuts = phrases.select("lang", "phrase", "size", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "size", "a", "k",
        F.concat_ws(" ", F.slice("words", 1, F.col("k"))).alias("before"),
        F.concat_ws(" ", F.slice("words", F.col("k") + 1, F.col("size"))).alias("after"),
    )
    parts = counts.where("size > 0")
    for part, n in (("before", "l"), ("after", "r")):
        hot = hot_keys(cuts.groupBy("lang", part).agg(F.count(F.lit(1)).alias("n")), ["lang", part], "n")
        cuts = salted_join(cuts, parts.select("lang", F.col("phrase").alias(part), F.col("f").alias(n)), ["lang", part], hot, ["phrase"])
    exact = {n: F.col(n).cast("decimal(38,0)") for n in "alr"}
    scored = cuts.withColumn("above", exact["a"] * exact["a"] * 1_000_000).withColumn("below", exact["l"] * exact["r"])
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "size", "a").agg(weakest).select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def _contained(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, within): shorter phrases inside longer ones, and the most that one of those occurs."""
    words, size = F.split("phrase", " "), F.col("size")
    longer = phrases.where("size > 2").select("lang", "a", "size", words.alias("words"), F.explode(F.sequence(F.lit(2), size - 1)).alias("n"))
    longer = longer.select("lang", "a", "words", "n", F.explode(F.sequence(F.lit(1), size - F.col("n") + 1)).alias("at"))
    inner = F.concat_ws(" ", F.slice("words", F.col("at"), F.col("n"))).alias("phrase")
    return longer.groupBy("lang", inner).agg(F.max("a").alias("within"))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, listed: int = LISTED) -> DataFrame:
    """The ``listed`` best phrases of 2 to ``longest`` words of each language.

    ``docs`` has text and lang; a null text is empty and a null lang counts as ``und``. Words
    are what spaces and tabs separate, with A to Z in lower case. Returns lang, rank (from 1),
    phrase, a, l, r, n (all words of the language) and score. Phrases with under ``least``
    occurrences are no candidates, and those that occur mostly inside one longer candidate are
    left out. Ties go to the more frequent phrase, then to the lower one in byte order.
    No texts: no rows.
    """
    counts = cut_lineage(phrase_counts(docs, longest, least))
    found = _scored(counts)
    kept = found.join(_contained(found), ["lang", "phrase"], "left").where(f"within IS NULL OR 100 * within < {INSIDE} * a")
    # each part of a language first ranks its own phrases, so that no task sorts all of them
    parts = max(1, math.isqrt(counts.where("size > 1").count() // listed))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= listed)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= listed)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
