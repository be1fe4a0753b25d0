"""Near duplicates, shared passages, fingerprints, packing, search and classifiers on rows built here."""

from __future__ import annotations

import os
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trigon.llm import fingerprints, nearest, packing, quality, repeats, similar, toxicity

DOCS = "doc_id long, text string, lang string, n_chars long, score string"


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)]


def docs_frame(spark, texts):
    return spark.createDataFrame([(i, t, None, len(t or ""), "clash") for i, t in enumerate(texts)], DOCS)


def family_texts() -> list[str | None]:
    """Edited copies in groups below and above what counts as rare, and odd texts."""
    rng = random.Random(3)
    quote = prose(rng, 60)
    texts: list[str | None] = [None, "", " \n", "One two", "one  TWO", "a b c d", "a b c d e f"]
    for size in (2, 5, 40):
        base = prose(rng, rng.choice([12, 90, 300]))
        for _ in range(size):
            own = list(base)
            for _ in range(rng.randint(0, len(own) // 25 + 1)):
                own[rng.randrange(len(own))] = "edit" + str(rng.random())
            texts.append(" ".join(own))
    texts += [" ".join(prose(rng, 80) + quote + prose(rng, 30)) for _ in range(30)]
    return texts + texts[8:12] + ["x " * 3000]


def test_near_duplicates_equal_brute_force(spark):
    texts = family_texts()
    sets = [set(similar.shingles(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = similar.similar_groups(docs_frame(spark, texts)).collect()
    assert sorted(tuple(r) for r in got) == [(i, len(sets[i]), root[i]) for i in range(len(texts))]
    kept = similar.keep_one_each(docs_frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "lang", "n_chars", "score"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_sets_without_combinations_do_not_split_a_family():
    rng = np.random.default_rng(6)
    shared = np.sort(rng.integers(1, 2**62, 40))
    rows = [(shared[0], 1, 5000, shared[:1]), (shared[0], 2, 300, shared), (shared[1], 3, 300, shared[1:])]
    batch = pd.DataFrame(rows, columns=["lowest", "node", "n_shingles", "frequent"])
    keys = pd.concat(similar._combine(iter([batch])))
    assert set(keys["node"]) == {2, 3}
    assert set(keys["key"][keys["node"] == 2]) & set(keys["key"][keys["node"] == 3])


def test_no_documents(spark):
    empty = docs_frame(spark, ["x"]).limit(0)
    assert similar.similar_groups(empty).count() == 0
    assert repeats.remove_copies(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0


def test_shared_passages_stay_in_the_first_document(spark):
    rng = random.Random(4)
    passage, short = prose(rng, 70), prose(rng, 49)
    own = [prose(rng, n) for n in (100, 0, 40, 200, 30)]
    texts = [" ".join(o[:20] + passage + o[20:]) for o in own] + [" ".join(short + prose(rng, 9)) for _ in range(3)] + [None, "", "same " * 200]
    rows = repeats.repeated_passages(docs_frame(spark, texts)).collect()
    assert sorted((r.doc_id, r.first_word, r.last_word, r.copied) for r in rows) == [
        (i, min(20, len(o)), min(20, len(o)) + 70, i > 0) for i, o in enumerate(own)
    ]
    assert all(r.first_doc_id < r.doc_id if r.copied else r.first_doc_id == r.doc_id for r in rows)
    left = {r.doc_id: r for r in repeats.remove_copies(docs_frame(spark, texts)).collect()}
    assert set(left) == set(range(len(texts))) - {1}
    assert left[0].text == texts[0] and left[2].text.split() == own[2] and left[2].n_chars == len(left[2].text)
    assert all(left[i].text == texts[i] for i in range(5, len(texts)))


def repeated_words(texts: list[str]) -> dict[bool, set[tuple[int, int]]]:
    """Words (document, position) of all windows of 50 words that several documents have, by whether an earlier one has them."""
    places: dict[tuple, list] = {}
    for i, text in enumerate(texts):
        words = text.split()
        for at in range(len(words) - 49):
            places.setdefault(tuple(words[at : at + 50]), []).append((i, at))
    found: dict[bool, set[tuple[int, int]]] = {True: set(), False: set()}
    for own in places.values():
        if len({i for i, _ in own}) > 1:
            for i, at in own:
                found[i != own[0][0]] |= {(i, at + k) for k in range(50)}
    return found


def test_search_for_passages_holds_few_windows_at_once():
    rng = random.Random(5)
    words = prose(rng, 20_000)
    texts = [" ".join(rng.choices(words, k=20_000)) for _ in range(100)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    tracemalloc.start()
    try:
        rows = sum(found.num_rows for found in repeats._within_batches(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows > 100_000
    assert peak < 160_000_000


@pytest.mark.parametrize("held", [1, repeats.HELD])
@pytest.mark.parametrize("batches", [1, 6])
def test_every_repeated_window_is_found(spark, batches, held):
    rng = random.Random(9)
    snippet, twice = prose(rng, 40), prose(rng, 60)
    texts = [" ".join(prose(rng, 40) + snippet + prose(rng, 40)) for _ in range(60)]
    for _ in range(12):  # passages that end in the snippet, each in two documents
        passage = prose(rng, 20) + snippet
        for _ in range(2):
            texts.insert(rng.randrange(len(texts)), " ".join(prose(rng, 30) + passage + prose(rng, 30)))
    texts.insert(5, " ".join(prose(rng, 9) + twice + prose(rng, 9)))
    texts.append(" ".join(twice + prose(rng, 30) + twice + prose(rng, 5)))
    expected = repeated_words(texts)
    rows = repeats.repeated_passages(docs_frame(spark, texts).repartitionByRange(batches, "doc_id"), held).collect()
    got = {copied: {(r.doc_id, k) for r in rows if r.copied == copied for k in range(r.first_word, r.last_word)} for copied in (True, False)}
    assert got[True] == expected[True]
    assert got[True] | got[False] == expected[True] | expected[False]


def test_passages_one_word_too_short_are_left_alone(spark):
    rng = random.Random(12)
    texts = []
    for _ in range(700):
        passage = prose(rng, 49)
        texts += [" ".join(prose(rng, 20) + passage + prose(rng, 20)) for _ in range(2)]
    assert repeats.repeated_passages(docs_frame(spark, texts)).isEmpty()


def test_both_places_in_the_first_document_of_a_batch_are_copies(spark):
    rng = random.Random(10)
    passage = prose(rng, 60)
    texts = [" ".join(passage), " ".join(passage + prose(rng, 90) + passage)]
    docs = docs_frame(spark, texts).repartitionByRange(2, "doc_id")
    rows = repeats.repeated_passages(docs).where("copied").collect()
    assert sorted((r.doc_id, r.first_word, r.last_word) for r in rows) == [(1, 0, 60), (1, 150, 210)]


def test_fingerprints_estimate_similarity():
    rng = random.Random(5)
    base = prose(rng, 400)
    one, other = " ".join(base), " ".join(base[:300] + prose(rng, 100))
    a, b = (fingerprints.signature(t, 512) for t in (one, other))
    alike = np.mean([a[i : i + 2] == b[i : i + 2] for i in range(0, len(a), 2)])
    assert alike == pytest.approx(300 / 500, abs=0.1)
    assert fingerprints.signature(one + " ") == fingerprints.signature(one)
    assert fingerprints.signature(None) == fingerprints.signature(" \n") != fingerprints.signature("x")


@pytest.mark.parametrize("often", [1, 6])
def test_late_and_rare_words_of_long_texts_count(often):
    common = [f"common{i}" for i in range(5000)] * often
    kept, old, new = ([f"{name}{i}" for i in range(n)] for name, n in (("kept", 5000), ("old", 10_000), ("new", 10_000)))
    a, b = (np.frombuffer(fingerprints.signature(" ".join(common + kept + own), 1024), ">u2") for own in (old, new))
    same = len(common) + len(kept)
    assert np.mean(a == b) == pytest.approx(same / (same + 20_000), abs=0.06)


def test_packing_is_an_exact_round_trip(spark):
    rng = random.Random(6)
    texts = [" ".join(prose(rng, rng.randint(0, 900))) for _ in range(60)] + [None, "", "a   b \n\n c", "<|endoftext|> x  ", " y"]
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = packing.TokenIds(os.path.join(folder, packing.TOKENIZER_FILE))
    ids = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert all(np.frombuffer(encode(t or ""), "<u4").tolist() == own for t, own in zip(texts, ids))
    rows = packing.pack_documents(docs_frame(spark, texts), folder).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    for i, own in enumerate(ids):
        pieces = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == i)
        assert sum(p[2] for p in pieces) == len(own) + 1 and all(p[2] == 1024 for p in pieces[1:])
    assert len(sequences) <= sum(len(o) + 1 for o in ids) / 1024 * 1.05 + 1


def test_every_capacity_holds():
    lengths = np.sort(np.random.default_rng(1).integers(1, 500, 300))[::-1]
    for by in ("norm", "dot"):
        sequence, _ = packing.best_fit(lengths, (1000, 4, 400_000), by)
        for s in set(sequence.tolist()):
            own = lengths[sequence == s].astype(float)
            assert own.sum() <= 1000 and len(own) <= 4 and (own**2).sum() <= 400_000


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=8).tolist() for _ in range(300)] + [[0.5] * 8] * 200 + [None, [float("nan")] * 8, [None] * 8, []]
    df = spark.createDataFrame(list(enumerate(vectors)), "id long, raw array<double>").select("id", nearest.whole_numbers(F.col("raw")).alias("vector"))
    known = {r.id: np.pad(np.array(r.vector, np.int64), (0, 8 - len(r.vector))) for r in df.collect() if r.vector is not None}
    assert set(known) == set(range(500)) | {503}
    got: dict[int, list] = {}
    for r in nearest.top_k(df, df.where("id % 25 = 0"), k=7, shard_rows=100, block_rows=8).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    for q in range(0, 500, 25):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:7]
        assert sorted(got[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_repeated_rows_are_searched_once(spark):
    df = spark.range(60).select("id", F.array("id", F.lit(1).cast("long")).alias("vector"))
    found = nearest.top_k(df.union(df), df.where("id = 5").union(df.where("id = 5")), k=10, shard_rows=50).collect()
    assert sorted((r.rank, r.id) for r in found) == [(n + 1, 59 - n) for n in range(10)]


def labelled(rng: random.Random, spoil) -> tuple[list[str], np.ndarray]:
    labels = np.array([i % 2 for i in range(240)])
    texts = ["\n".join(" ".join(spoil(prose(rng, 12)) if bad else prose(rng, 12)) for _ in range(6)) for bad in labels]
    return texts, labels


def test_quality_on_held_out_texts():
    texts, bad = labelled(random.Random(7), lambda w: [x.upper() + "!!" for x in w])
    model = quality.fit(texts[:160], 1 - bad[:160])
    right = (model.scores(texts[160:]) >= quality.THRESHOLD) == (bad[160:] == 0)
    assert right.mean() > 0.95
    assert ((model.scores(["", " ", "x" * 100_000]) >= 0) & (model.scores(["", " ", "x" * 100_000]) <= 1)).all()


def test_toxicity_knows_unseen_spellings():
    """The insult and its misspelling are made up for the test."""
    rng = random.Random(8)
    texts, toxic = labelled(rng, lambda w: [*w[:5], "zvornak" + rng.choice(["", "s", "ish"]), *w[6:]])
    model = toxicity.fit(texts[:200], toxic[:200])
    plain, hidden = " ".join(prose(rng, 40)), " ".join([*prose(rng, 20), "zvornakkx", *prose(rng, 20)])
    assert ((model.scores(texts[200:]) >= 0.5) == toxic[200:]).mean() > 0.9
    assert model.scores([hidden])[0] > model.scores([plain])[0]
    assert 0 <= model.scores([""])[0] <= 1


def test_scores_keep_other_columns(spark):
    df = docs_frame(spark, ["a b", None])
    got = quality.add_scores(df, quality.fit([], np.array([])))
    assert got.columns == ["doc_id", "text", "lang", "n_chars", "score"] and got.count() == 2
    assert {r.score for r in got.collect()} == {0.5}
