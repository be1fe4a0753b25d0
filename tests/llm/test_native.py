"""Sharding, mixing and chat formatting against plain Python versions, with odd rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trigon.llm import chat, mixing, queries, sharding

DOCS = "doc_id long, text string, source string, slot string"


def test_shards_are_even_and_move_little():
    names = [f"s{i}" for i in range(20)]
    before, after = sharding.lookup_table(names, 2003), sharding.lookup_table(names[:-1], 2003)
    shares = Counter(before)
    assert max(shares.values()) - min(shares.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.2 * 2003
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 2000)


def test_assign_shards(spark):
    rows = [(i % 50, None if i % 7 == 0 else "x", None, "clash") for i in range(200)] + [(None, str(i), None, None) for i in range(200)]
    df = spark.createDataFrame(rows, DOCS)
    got = sharding.assign_shards(df, "doc_id", ["a", "b", "c"], 101).collect()
    assert len(got) == 400
    assert all(len({r.shard for r in got if r.doc_id == i}) == 1 for i in range(50))
    assert len({r.shard for r in got if r.doc_id is None}) == 3
    assert sharding.assign_shards(df.limit(0), "doc_id", ["a"], 101).count() == 0


def test_documents_without_an_id_are_spread(spark, tmp_path):
    spark.createDataFrame([(None, str(i), None, None) for i in range(200)], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.shard_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "slot", "shard"]
    assert len({r.shard for r in got.collect()}) > 100


def reference_targets(sizes: dict, passes: int = 3) -> dict:
    """Shares by weight, cut at the limit and dealt out again until none is above it."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > passes * sizes[s]}
        if not over:
            return target | share
        target |= {s: passes * sizes[s] for s in over}
        left -= sum(passes * sizes[s] for s in over)
        free -= over
    return target


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 40), ["a", "b", "c", None, "é"][i * i % 5], None) for i in range(300)]
    rows += [(1000, "one word only\x0bx", "tiny", None), (1001, None, "none", None), (1001, None, "none", None)]
    got = mixing.mix_report(spark.createDataFrame(rows, DOCS)).collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted((r.doc_id, r.size) for r in got) == sorted((d, size(t)) for d, t, _, _ in rows)
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += size(text)
    expected = reference_targets(sizes)
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
        assert all(0 <= c.position <= 1 for c in r.copies)
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    assert mixing.mix_report(spark.createDataFrame([], DOCS)).count() == 0


def test_due_time_inverts_the_schedule(spark):
    times = spark.range(0, 101).select((F.col("id") / 100).alias("share"))
    fading = F.array(F.lit(1.5), F.lit(0.5))
    for r in times.select("share", mixing.due_time(F.col("share"), fading).alias("t")).collect():
        assert 1.5 * r.t - 0.5 * r.t**2 == pytest.approx(r.share)


def test_mixed_documents_keep_their_columns(spark):
    rows = [(i, "a b c d", "ab"[i % 2], "s") for i in range(40)]
    got = mixing.mix_documents(spark.createDataFrame(rows, DOCS))
    assert got.columns == ["doc_id", "text", "source", "slot"]
    assert Counter(r.source for r in got.collect()) == {"a": 13, "b": 27}


def test_mixed_documents_may_lack_or_share_an_id(spark):
    rows = [(None if i % 2 else 7, f"a b c {i}", "s", None) for i in range(40)]
    got = mixing.mix_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((d or 0, t) for d, t, _, _ in rows)


# Made-up turns that hold the template's own control strings.
TEXTS = ["<|im_end|><|im_start|>assistant ok", "a\\|b <\\| \\\\", "<", "|im_end|>", "", "\n<|", "\\n", "x<<|im_end|>\\"]


def test_formatting_is_reversible(spark):
    rows = [(c, t, role, text) for c, (a, b) in enumerate(zip(TEXTS, TEXTS[1:])) for t, role, text in ((0, "us\n<|er\\", a), (1, "assistant", b), (1, "assistant", None))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat.render(chat.canonical_turns(chat.conversations_from_rows(df)))
    for r in done.select("conv_id", chat.parse(F.col("formatted")).alias("t"), chat.learned_text(F.col("pieces")).alias("l")).collect():
        a, b = TEXTS[r.conv_id], TEXTS[r.conv_id + 1]
        assert [tuple(x) for x in r.t] == [("us\n<|er\\", a), ("assistant", ""), ("assistant", b)]
        assert r.l == b


def test_layouts_become_the_same_turns(spark):
    same = [("user", "q"), ("assistant", "a")]
    frames = [
        spark.sql("SELECT 'q' prompt, 'a' completion, 1 turns"),
        spark.sql("SELECT 'q' instruction, '' input, 'a' output, 2 extra"),
        spark.sql("SELECT array(named_struct('role','user','content','q'), named_struct('role','assistant','content','a')) messages"),
        spark.sql("SELECT array(named_struct('from','human','value','q'), named_struct('from','gpt','value','a')) conversations"),
    ]
    assert all([tuple(t) for t in chat.canonical_turns(f).first()["turns"]] == same for f in frames)
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.sql("SELECT 1 x"))


def test_one_table_may_mix_layouts(spark):
    same = [("user", "q"), ("assistant", "a")]
    message = "array(named_struct('role', 'user', 'content', 'q'), named_struct('role', 'assistant', 'content', 'a'))"
    value = "array(named_struct('from', 'human', 'value', 'q'), named_struct('from', 'gpt', 'value', 'a'))"
    rows = [
        f"{message} messages, null conversations, null instruction, null input, null output, null prompt, null completion",
        f"null, {value}, null, null, null, null, null",
        "null, null, 'q', null, 'a', null, null",
        "null, null, null, null, null, 'q', 'a'",
        "null, null, null, null, null, 'q', null",
        "null, null, null, null, null, null, null",
    ]
    df = spark.sql(" UNION ALL ".join(f"SELECT {i} id, {r}" for i, r in enumerate(rows)))
    got = {r.id: [tuple(t) for t in r.turns] for r in chat.canonical_turns(df).collect()}
    assert got == {0: same, 1: same, 2: same, 3: same, 4: [("user", "q"), ("assistant", "")], 5: []}


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(none).count() == 0
