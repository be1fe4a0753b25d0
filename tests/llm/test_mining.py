"""Phrases, clusters and quality rules against plain versions, on rows built here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_pairs import shuffled_rows
from trigon.llm import clustering, collocations, rules
from trigon.llm.samples import fold

DOCS = "doc_id long, text string, lang string, n string, rank string, size string"


def docs_frame(spark, texts):
    return spark.createDataFrame([(i, t, lang, "clash", "clash", "clash") for i, (t, lang) in enumerate(texts)], DOCS)


def plain_phrases(texts, least: int, listed: int) -> list[tuple]:
    """The same phrases, counted one by one."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in texts:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            if any(100 * b >= 50 * a for q, b in candidates.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:listed], 1)]
    return sorted(out)


@pytest.mark.parametrize("listed", [7, 2000])
def test_phrases_equal_a_plain_count(spark, listed):
    rng = random.Random(5)
    words = ["New", "york", "São", "paulo", "the", "THE", "of", "a", " x", "É", "é"]
    texts = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ",", " \r\n"]) for _ in range(rng.randint(0, 60))), lang) for lang in ["en", "en US\n", None] for _ in range(40)]
    texts += [(None, "en"), ("", None), ("...", "de"), ("one", "es"), ("same " * 500, "en"), ("und", "und")]
    got = collocations.collocations(docs_frame(spark, texts), least=4, listed=listed)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_phrases(texts, 4, listed)


@pytest.mark.parametrize("longest", [2, 4])
def test_windows_are_shuffled_once(spark, longest):
    docs = docs_frame(spark, [("a b c d a b c d. A b", "en"), ("a b c", "en"), ("a b", None)])
    found = collocations.window_counts(docs, longest, least=2)
    assert shuffled_rows(found) == collocations.longest_windows(docs, longest).count()
    got = {(r.lang, r.phrase): (r["size"], r.f) for r in found.collect() if r["size"] > 1}
    counts = {"a b": 4, "b c": 3, "c d": 2, "a b c": 3, "b c d": 2, "a b c d": 2}
    assert got == {("en", p): (len(p.split()), f) for p, f in counts.items() if len(p.split()) <= longest}


def test_scores_past_64_bits(spark):
    rows = [("en", "a b", 2, 3 * 10**11), ("en", "a", 1, 4 * 10**11), ("en", "b", 1, 5 * 10**11)]
    scored = collocations._scored(spark.createDataFrame(rows, "lang string, phrase string, size int, f long")).first()
    assert scored.score == 10**6 * 9 // 20


def plain_clusters(rows: dict[int, list[int]], k: int, rounds: int) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    first = sorted(rows, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids = [list(rows[i]) for i in first]
    for step in range(rounds + 1):
        placed = {}
        for i, v in rows.items():
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            placed[i] = (distances.index(min(distances)), min(distances))
        if step < rounds:
            for c in range(len(centroids)):
                own = [rows[i] for i, (cluster, _) in placed.items() if cluster == c]
                if own:
                    centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return placed, centroids


@pytest.mark.parametrize("spread", [3, 200, 10**8])
def test_clusters_equal_plain_k_means(spark, spread):
    rng = random.Random(spread)
    centres = [[rng.randint(-spread, spread) * 4 for _ in range(6)] for _ in range(5)]
    rows = {i: [x + rng.randint(-spread, spread) for x in rng.choice(centres)] for i in range(300)}
    rows |= {i: rows[0] for i in range(300, 340)}
    frame = spark.createDataFrame([*rows.items(), (None, rows[0]), (999, None)], "id long, vector array<long>")
    got = {r.id: r for r in clustering.cluster(frame, clusters=12, rounds=4).collect()}
    placed, centroids = plain_clusters(rows, 12, 4)
    assert {i: (r.cluster, r.distance) for i, r in got.items()} == placed
    inertia = Counter()
    for cluster, distance in placed.values():
        inertia[cluster] += distance
    for r in got.values():
        digest = hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert (r.cluster_inertia, r.inertia, r.centroid_sha256) == (inertia[r.cluster], sum(inertia.values()), digest)


def test_fewer_vectors_than_clusters(spark):
    frame = spark.createDataFrame([(1, [5, 5]), (2, [9, 9])], "id long, vector array<long>")
    assert sorted((r.id, r.distance) for r in clustering.cluster(frame).collect()) == [(1, 0), (2, 0)]
    assert clustering.cluster(frame.limit(0)).count() == 0


def test_loosening_covers_every_point_of_a_sphere():
    rng = np.random.default_rng(1)
    old = rng.normal(size=(6, 4)) * 10
    new = old + rng.normal(size=(6, 4)) * np.array([0, 0.1, 1, 3, 8, 20])[:, None]
    radii = rng.uniform(0, 8, 6)
    loosened = clustering.loosening(old, new, radii)
    length = lambda x: np.sqrt((x**2).sum(axis=-1))
    assert (loosened <= length(new - old) + 1e-9).all()
    assert loosened.sum() < 0.8 * 6 * length(new - old).sum()
    for i in range(6):
        ways = rng.normal(size=(20_000, 4))
        points = old[i] + ways / length(ways)[:, None] * radii[i] * rng.uniform(0, 1, (20_000, 1)) ** 0.2
        for j in range(6):
            assert (length(points - old[j]) - length(points - new[j])).max() <= loosened[i, j] + 1e-9


def test_bounds_spare_comparisons():
    rng = np.random.default_rng(2)
    centres = rng.integers(-500, 500, (8, 16))
    vectors = centres[rng.integers(0, 8, 4000)] + rng.integers(-20, 20, (4000, 16))
    state = np.zeros(4000, np.int16), np.full(4000, -np.inf)
    centroids = clustering.Centroids(centres + 5, np.zeros(8))
    clusters, bounds, distances, compared = centroids.assign(vectors, *state)
    assert compared == 4000
    radii = np.array([np.sqrt(distances[clusters == c].max()) for c in range(8)])
    again = centroids.moved(centres, radii).assign(vectors, clusters, bounds)
    assert again[3] < 40
    assert (again[0] == clustering.squared_distances(vectors, centres).argmin(axis=1)).all()


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counts(spark):
    rng = random.Random(8)
    words = ["a", "b", "é𝄞", "x#", "<b>", " ", "C"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t", "\r\n", "  "]) for _ in range(rng.randint(0, 90))) for _ in range(80)]
    texts += [None, "", " ", "\n\n", "a", "a b", "a b c", "a b c a b c", "a a a a", "x\n x\nx", "same line here\n" * 4000]
    got = rules.measure(docs_frame(spark, [(t, None) for t in texts])).select("doc_id", *rules.COUNTS).collect()
    assert sorted(map(tuple, got)) == [(i, *plain_counts(t)) for i, t in enumerate(texts)]


def quality_texts(rng: random.Random, n: int) -> list[tuple[str, int]]:
    """Made-up prose, and two kinds of bad text: symbols after words, and everything in capitals."""
    out = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 120))]
        kind = i % 4
        text = " ".join(w + "%%" if kind == 1 else w.upper() if kind == 2 else w for w in words)
        out.append((text, int(kind in (0, 3))))
    return out


def test_rules_find_both_kinds_of_bad_text(spark):
    texts = quality_texts(random.Random(3), 400)
    docs = docs_frame(spark, [(t, "en") for t, _ in texts] + [(None, None), ("too short", "en")])
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(texts)] + [(None, 1), (3, None), (4, 7)], "doc_id long, quality int")
    judged, learned = rules.judge(docs, labels)
    assert 2 <= len(learned) <= rules.MOST_RULES and all(rules.describe(learned))
    held_out = {r.doc_id for r in docs.where(fold(F.col("doc_id"), 5) == 0).collect()}
    rows = {r.doc_id: r for r in judged.collect()}
    assert len(rows) == 402 and rows[400].base_failed and rows[401].base_failed and not rows[401].kept
    wrong = [i for i in held_out if i < 400 and rows[i].kept != bool(texts[i][1])]
    assert len(wrong) <= 2
    assert all(r.kept == (not r.base_failed and r.rule is None) for r in rows.values())


def test_no_labels_no_rules(spark):
    docs = docs_frame(spark, [("word " * 10 + " ".join(map(str, range(60))), "en")])
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged, learned = rules.judge(docs, none)
    assert learned == [] and [r.kept for r in judged.collect()] == [True]
    assert rules.judge(docs.limit(0), none)[0].count() == 0
    only_good = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert rules.judge(docs, only_good)[1] == []
    assert collocations.collocations(docs.limit(0)).count() == 0
