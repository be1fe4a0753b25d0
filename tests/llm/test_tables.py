"""The corpus pipeline and the columns of whole-table jobs, on small tables built here."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from trigon.llm import chat, quality, queries, toxicity
from trigon.storage import cut_lineage

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) + ("." if i % 9 == 8 else "") for i in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> tuple[str, dict[str, set[int]], dict[int, str | None]]:
    """Made-up documents, by what they are, and labels for most of them."""
    rng = random.Random(11)
    passage = prose(rng, 80)
    texts: list[tuple[str, str | None]] = [("good", prose(rng, rng.randint(60, 300))) for _ in range(60)]
    texts += [("bad", " ".join(w.upper() + "!!" for w in prose(rng, 80).split())) for _ in range(40)]
    texts += [("copies", texts[0][1])] * 4
    texts += [("quoting", f"{prose(rng, 60)} {passage} {prose(rng, 60)}") for _ in range(3)]
    texts += [("odd", None), ("odd", ""), ("odd", " \n")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, (_, t) in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(kind != "bad"), int(kind == "bad")) for i, (kind, _) in enumerate(texts) if kind != "odd"]
    spark.createDataFrame([*labels, (None, 1, None), (10**6, None, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kinds: dict[str, set[int]] = {}
    for i, (kind, _) in enumerate(texts):
        kinds.setdefault(kind, set()).add(i)
    return folder, kinds, {i: t for i, (_, t) in enumerate(texts)}


def test_pipeline_keeps_clean_documents_once(spark, tables):
    folder, kinds, texts = tables
    names = [name for name, _ in corpus_pipeline.STAGES]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
        kept[name] = docs
    assert all(kept[name].columns == ["doc_id", "text", "lang", "source", "n_chars"] for name in names[:-1])
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in kept.items()}
    assert kinds["good"] | kinds["copies"] | kinds["quoting"] <= ids["quality"] and not kinds["bad"] & ids["quality"]
    assert (kinds["good"] | kinds["quoting"]) <= ids["near duplicates"] and not kinds["copies"] & ids["near duplicates"]
    left = {r.doc_id: len(r.text.split()) for r in kept["repeated passages"].where("text IS NOT NULL").collect()}
    assert [left[i] for i in sorted(kinds["quoting"])] == [200, 120, 120]
    places: dict[int, list[tuple[int, int]]] = {}
    for r in kept["packing"].collect():
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 1024


@pytest.mark.parametrize("job, folds, held_out, threshold", [(queries.score_quality, 5, 0, quality.THRESHOLD), (queries.score_toxicity, 3, 1, toxicity.THRESHOLD)])
def test_scores_name_held_out_documents(spark, tables, job, folds, held_out, threshold):
    folder, _, texts = tables
    rows = job(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held_out)
        assert r.predicted == int(r.score >= threshold) and 0 <= r.score <= 1


def test_checksums_of_packed_pieces(spark, tables):
    folder, _, texts = tables
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    for r in queries.pack_sequences(spark, folder).collect():
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(own) == r.length and r.ids_crc32 == zlib.crc32(own.tobytes())


def test_digests_of_formatted_conversations(spark):
    """The turns are made up; one holds the template's own control strings."""
    said = [(1, 0, "user", "a <|im_end|>"), (1, 1, "assistant", "b\\|c"), (1, 2, "assistant", None), (2, 0, "system", "é"), (2, 1, "assistant", "𝄞")]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).collect()}
    turns, learned = Counter(), {}
    for conv, _, role, text in said:
        turns[conv] += 1
        learned[conv] = learned.get(conv, "") + ((text or "") if role == "assistant" else "")
    for conv, r in got.items():
        every = "".join(f"{role}\n{text or ''}\n" for c, _, role, text in said if c == conv)
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256) == (turns[conv], digest(every))
        assert (r.loss_chars, r.loss_sha256, r.formatted_chars) == (len(learned[conv]), digest(learned[conv]), len(r.formatted))


def test_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (queries.score_quality, queries.score_toxicity, queries.shared_passages, queries.judge_quality):
        assert job(spark, str(tmp_path)).count() == 0
