"""Quality rules that people can read, learned from labelled documents.

Every text is measured once, in columns: its words, symbols, repeated lines and repeated
words. A fixed base rule turns away very short and very repetitive texts. For the rest, a
decision list is learned by sequential covering. A rule is a conjunction of thresholds, such as
``symbol_share >= 0.05 AND new_words < 0.6``, that holds for bad documents. It grows by the
threshold that gains most on two thirds of the labelled documents and is pruned on the others;
then the documents it covers are set aside and the next rule is learned. The list becomes one
ordered CASE expression.

Learning needs only statistics: documents are counted by their place between the possible
thresholds, and each step is one aggregation over these counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigon.llm.samples import fold
from trigon.storage import cut_lineage

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MARKS = ".,;:!?"
FEWEST_WORDS = 50
#: Most words, in percent, that may lie in repeated windows of WINDOW words.
REPEATED = 50
WINDOW = 3

#: What rules may look at: name and (numerator, denominator).
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "new_words": ("n_distinct_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "line_words": ("n_words", "n_lines"),
}
#: Thresholds tried for each measure and class.
THRESHOLDS = 24
MOST_RULES = 8
MOST_CONDITIONS = 4
#: Share of bad documents among those a rule covers, on the documents it is pruned on.
PRECISION = 0.95
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count_of(text: Column, characters: str) -> Column:
    """How many of some ASCII characters a text has."""
    return F.octet_length(text) - F.octet_length(F.regexp_replace(text, f"[{characters}]+", ""))


def _repeated_words(counted: DataFrame) -> DataFrame:
    """``counted`` with ``n_repeat_words``, the words in runs of WINDOW words that a text has at least twice.

    Each run is one number: a hash in the upper bits, and in as many lower ones as the text's length
    needs, its place (``places`` masks these). Sorted, equal runs are neighbours.
    """
    run = F.slice("words", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)))
    hashed = lambda w, i: F.xxhash64(w, *[F.get("words", i + j) for j in range(1, WINDOW)])
    upper = lambda x: x.bitwiseAND(F.bitwise_not("places"))
    runs = F.sort_array(F.transform(run, lambda w, i: upper(hashed(w, i)).bitwiseOR(i.cast("long"))))
    placed = counted.withColumn("runs", runs).drop("words")
    same = lambda x, other: F.coalesce(upper(x) == upper(F.get("runs", other)), F.lit(False))
    twice = F.filter("runs", lambda x, i: same(x, i - 1) | same(x, i + 1))
    found = placed.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.col("places"))))).drop("runs", "places")
    # a run adds the words up to the start of the next one
    added = F.zip_with("starts", F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1))), lambda a, b: F.least(b - a, F.lit(WINDOW).cast("long")))
    return found.withColumn("n_repeat_words", F.aggregate(added, F.lit(0).cast("long"), lambda total, x: total + x)).drop("starts")


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, the counts of ``COUNTS`` and the shares of ``SHARES`` for every document.

    Words are separated by white space; null texts count as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts = docs.select(
        "doc_id",
        text.alias("text"),
        F.array_remove(F.split(text, f"[{SPACES}]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
    )
    counted = parts.select(
        "doc_id",
        "words",
        F.expr("coalesce(shiftleft(1L, length(bin(size(words)))), 1L) - 1L").alias("places"),
        F.size("words").alias("n_words"),
        (F.length("text") - _count_of(F.col("text"), SPACES)).alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        _count_of(F.col("text"), "A-Z").alias("n_capitals"),
        _count_of(F.col("text"), MARKS).alias("n_marks"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
    )
    filled = _repeated_words(counted)
    shares = [F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0)).alias(name) for name, (a, b) in SHARES.items()]
    return filled.select("doc_id", *[F.col(c).cast("long").alias(c) for c in COUNTS], *shares)


def base_failed() -> Column:
    """Whether a measured document is too short or too repetitive, whatever the labels say."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``measure >= threshold``, or ``measure < threshold``; ``step`` is the threshold's place in order, from 1."""

    measure: str
    at_least: bool
    threshold: float
    step: int

    def column(self) -> Column:
        value = F.col(self.measure)
        return value >= self.threshold if self.at_least else value < self.threshold

    def on_steps(self) -> Column:
        value = F.col(self.measure)
        return value >= self.step if self.at_least else value < self.step

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _all(conditions: list[Column]) -> Column:
    together = F.lit(True)
    for c in conditions:
        together = together & c
    return together


def first_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that a measured document meets; null if it meets none."""
    if not rules:
        return F.lit(None).cast("int")
    cases = F
    for i, rule in enumerate(rules, 1):
        cases = cases.when(_all([c.column() for c in rule]), F.lit(i))
    return cases


def _thresholds(labelled: DataFrame) -> dict[str, list[float]]:
    """Values between which measures are told apart: quantiles of good and of bad documents."""
    shares = [i / THRESHOLDS for i in range(1, THRESHOLDS)]
    rows = labelled.groupBy("bad").agg(*[F.percentile_approx(m, shares, 10_000).alias(m) for m in SHARES]).collect()
    return {m: sorted({x for r in rows for x in r[m]}) for m in SHARES}


def _step(measure: str, thresholds: list[float]) -> Column:
    """How many of the thresholds a measure reaches."""
    value = F.col(measure)
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t <= value)).alias(measure)


def _by_step(counted: DataFrame) -> dict[str, dict[int, tuple[int, int]]]:
    """Bad and good documents of each step of each measure."""
    places = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("step")) for m in SHARES]))
    rows = counted.select("bad", "n", places.alias("place")).groupBy("place.measure", "place.step")
    found: dict[str, dict[int, tuple[int, int]]] = {m: {} for m in SHARES}
    for r in rows.agg(F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad"), F.sum("n").alias("n")).collect():
        found[r.measure][r.step] = (r.bad, r.n - r.bad)
    return found


def _best_condition(counts: dict[str, dict[int, tuple[int, int]]], thresholds: dict[str, list[float]]) -> Condition | None:
    """The condition that gains most: bad documents kept, times how much purer they get."""
    purity = lambda bad, good: math.log2(bad / (bad + good))
    best, gained = None, 1e-9
    for measure, steps in counts.items():
        bad, good = (sum(s[i] for s in steps.values()) for i in (0, 1))
        below = [0, 0]
        for step, threshold in enumerate(thresholds[measure], 1):
            below = [b + x for b, x in zip(below, steps.get(step - 1, (0, 0)))]
            for at_least, (p, n) in ((True, (bad - below[0], good - below[1])), (False, below)):
                gain = p * (purity(p, n) - purity(bad, good)) if p else 0.0
                if gain > gained:
                    best, gained = Condition(measure, at_least, threshold, step), gain
    return best


def learn(labelled: DataFrame) -> list[Rule]:
    """Rules for bad documents, in order, from measured documents with ``bad`` (boolean) and ``prune`` (boolean).

    Stops where a new rule would be wrong for more than one in twenty. Without documents of
    both classes there are no rules.
    """
    thresholds = _thresholds(labelled)
    if not thresholds["word_length"]:
        return []
    left = cut_lineage(labelled.select("bad", "prune", *[_step(m, thresholds[m]) for m in SHARES]).groupBy("bad", "prune", *SHARES).agg(F.count(F.lit(1)).alias("n")))
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        covered, rule = left.where("NOT prune"), []
        while len(rule) < MOST_CONDITIONS and (condition := _best_condition(_by_step(covered), thresholds)):
            rule.append(condition)
            covered = covered.where(condition.on_steps())
        if not rule:
            break
        held = [_all([c.on_steps() for c in rule[:i]]) for i in range(1, len(rule) + 1)]
        count = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))
        tried = left.where("prune").agg(*[count(h & F.col("bad") if bad else h & ~F.col("bad")) for h in held for bad in (True, False)]).first()
        worth = [((p - n) / (p + n) if p + n else -1.0, -i, p, n) for i, (p, n) in enumerate(zip(tried[::2], tried[1::2]), 1)]
        _, length, bad, good = max(worth)
        if bad < PRECISION * (bad + good) or not bad:
            break
        rules.append(tuple(rule[:-length]))
        left = left.where(~held[-length - 1])
    return rules


def judge(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> tuple[DataFrame, list[Rule]]:
    """Every document with its counts, ``base_failed``, ``rule`` and ``kept``; and the rules.

    ``labels`` has doc_id and quality (1: good, 0: bad); other values and the labels of the
    held-out fold are not used. ``rule`` is the number of the first rule that a document meets.
    A document is kept if it passes the base rule and meets no other. No documents: no rows.
    """
    measured = cut_lineage(measure(docs))
    known = labels.where((fold(F.col("doc_id"), folds) != held_out) & F.col("quality").isin(0, 1))
    known = known.select("doc_id", (F.col("quality") == 0).alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prune"))
    rules = learn(measured.where(~base_failed()).join(known, "doc_id"))
    judged = measured.withColumn("base_failed", base_failed()).withColumn("rule", first_rule(rules))
    kept = (~F.col("base_failed") & F.col("rule").isNull()).alias("kept")
    return judged.select("doc_id", *COUNTS, "base_failed", "rule", kept), rules


def describe(rules: list[Rule]) -> list[str]:
    """The rules as text, in order."""
    return [" AND ".join(map(str, rule)) for rule in rules]
