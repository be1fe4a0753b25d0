"""Passages that documents share word for word, found with a sparse suffix array.

Of all suffixes of all texts, only those are kept that start at a minimiser: the run of ANCHOR
words with the lowest hash in a window of PASSAGE words. Which one that is depends on the
window's words alone, so equal windows have equal anchors wherever they stand. A kept suffix
stands for all neighbouring windows that have it as their anchor and carries their hashes.

Suffixes are sorted by anchor, and those with equal anchors are compared: matches extend to
the left and right of the anchor as far as the windows are equal. The first document (by id) that has a
window keeps it, and in all others it is a copy, so the work follows the number of
suffixes, not of pairs.

This is done twice: within each batch of documents, where copied windows drop out, and then
across all batches. Suffixes that share an anchor have at least ANCHOR words in common. If a
snippet of that length stands in so many different surroundings that one task could not hold
them, their windows are passed on one by one and meet by their own hashes instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.llm.columns import replaced
from trigon.llm.words import run_hashes, word_hashes
from trigon.storage import cut_lineage

PASSAGE = 50
ANCHOR = 33
#: Characters of text that are searched together before the shuffle, and that are hashed at a time.
TEXT_AT_ONCE = 8_000_000
SLICE = 500_000
#: Windows with one anchor that a task holds at once.
HELD = 2_000_000

SUFFIXES = "anchor long, doc_id long, first long, last long, source long, windows binary"
MATCHES = "doc_id long, first long, last long, source long, window long, shared boolean"

Windows = dict[str, np.ndarray]


def _slide(pick: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def windows(texts: list[str | None], ids: np.ndarray) -> Windows:
    """All windows of PASSAGE words: hash, anchor, document and first word. The last bit of a hash is free."""
    hashed = [word_hashes((t or "").encode().split()) for t in texts]
    counts = np.array([len(h) for h in hashed], np.int64)
    words = np.concatenate(hashed) if hashed else np.empty(0, np.uint64)
    stops = np.cumsum(counts)
    found = run_hashes(words, PASSAGE)
    anchors = _slide(np.minimum, run_hashes(words, ANCHOR), PASSAGE - ANCHOR + 1) if len(found) else found
    whole = np.flatnonzero(np.arange(len(found)) + PASSAGE <= np.repeat(stops, counts)[: len(found)])
    doc = np.repeat(np.arange(len(texts)), counts)[whole]
    return {
        "window": found[whole] & ~np.uint64(1),
        "anchor": anchors[whole].view(np.int64),
        "doc_id": ids[doc].astype(np.int64),
        "at": whole - (stops - counts)[doc],
        "shared": np.zeros(len(whole), bool),
    }


def compare(found: Windows) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the lowest document that has it, and whether others have it or one is known to."""
    window, doc, shared = found["window"], found["doc_id"], found["shared"]
    source, common = doc.copy(), shared.copy()
    if len(window):
        order = np.argsort(window)
        docs = doc[order]
        starts = np.flatnonzero(np.concatenate([[True], np.diff(window[order]) != 0]))
        sizes = np.diff(np.append(starts, len(window)))
        lowest = np.minimum.reduceat(docs, starts)
        several = (np.maximum.reduceat(docs, starts) != lowest) | np.logical_or.reduceat(shared[order], starts)
        source[order], common[order] = np.repeat(lowest, sizes), np.repeat(several, sizes)
    return source, common


def _stretches(found: Windows, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of windows that follow each other in one document and agree in ``same``."""
    if not len(found["at"]):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    new = (np.diff(found["doc_id"]) != 0) | (np.diff(found["at"]) != 1)
    for column in same:
        new |= column[1:] != column[:-1]
    starts = np.concatenate([[0], np.flatnonzero(new) + 1])
    return starts, np.append(starts[1:], len(found["at"]))


def _only(found: Windows, rows: np.ndarray) -> Windows:
    return {name: values[rows] for name, values in found.items()}


def _matches(found: Windows, source: np.ndarray, chosen: np.ndarray) -> dict[str, np.ndarray]:
    """The chosen windows as passages (doc_id, first, last, source), joined where they follow each other."""
    own, source = _only(found, chosen), source[chosen]
    starts, ends = _stretches(own, source == own["doc_id"])
    lowest = np.minimum.reduceat(source, starts) if len(starts) else source
    return {"doc_id": own["doc_id"][starts], "first": own["at"][starts], "last": own["at"][ends - 1] + PASSAGE, "source": lowest}


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Windows]:
    """Windows of so many documents at once that their texts have about TEXT_AT_ONCE characters.

    Texts are hashed SLICE by slice, as that takes several times the memory of the windows themselves.
    """
    for batch in batches:
        ids, texts = batch["doc_id"].to_numpy(), batch["text"]
        sizes = pc.fill_null(pc.utf8_length(texts), 0).to_pylist()
        parts: list[Windows] = []
        start, size, held = 0, 0, 0
        for i, n in enumerate(sizes):
            size, held = size + n, held + n
            whole = held >= TEXT_AT_ONCE or i + 1 == len(sizes)
            if whole or size >= SLICE:
                parts.append(windows(texts[start : i + 1].to_pylist(), ids[start : i + 1]))
                start, size = i + 1, 0
            if whole:
                found = {name: np.concatenate([part.pop(name) for part in parts]) for name in list(parts[0])}
                parts, held = [], 0
                yield found
                del found


def _sorted_out(found: Windows) -> Iterator[pa.RecordBatch]:
    """Copies among documents, and suffixes with the windows that other batches must see."""
    names = [f.split()[0] for f in SUFFIXES.split(", ")]
    source, common = compare(found)
    copied = common & (source != found["doc_id"])
    copies = _matches(found, source, copied)
    n = len(copies["doc_id"])
    # copies go to any task, as their anchor is not needed any more
    yield pa.RecordBatch.from_arrays([pa.array(copies["doc_id"] * 31 + copies["first"]), *(pa.array(copies[c]) for c in names[1:5]), pa.nulls(n, pa.binary())], names)
    kept = _only(found, ~copied)
    hashes = kept["window"] | common[~copied].astype(np.uint64)
    starts, ends = _stretches(kept, kept["anchor"])
    offsets = np.append(starts, len(hashes)).astype(np.int32) * 8
    carried = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(hashes))])
    blank = pa.nulls(len(starts), pa.int64())
    yield pa.RecordBatch.from_arrays([pa.array(kept["anchor"][starts]), pa.array(kept["doc_id"][starts]), pa.array(kept["at"][starts]), blank, blank, carried], names)


def _within_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies within each batch of documents, and the suffixes that are left."""
    for found in _texts(batches):
        yield from _sorted_out(found)
        del found  # or it would be held while the next texts are hashed


def _carried(batch: pa.RecordBatch) -> Windows:
    """The windows of a batch of suffixes, one by one."""
    column = batch["windows"]
    hashes, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    if len(column):
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        hashes = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].view(np.uint64)
        counts = np.diff(offsets) // 8
    ahead = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    each = {"anchor": "anchor", "doc_id": "doc_id", "at": "first"}
    found = {name: np.repeat(batch[c].to_numpy(), counts) for name, c in each.items()}
    return found | {"at": found["at"] + ahead, "window": hashes & ~np.uint64(1), "shared": (hashes & np.uint64(1)).astype(bool)}


def _across_batches(held: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares suffixes sorted by anchor; ``held`` windows of one anchor at most are kept for the next batch."""
    names = [f.split()[0] for f in MATCHES.split(", ")]

    def out(rows: dict[str, np.ndarray], single: Windows | None = None) -> pa.RecordBatch:
        n = len(rows["doc_id"])
        known = [pa.array(single["window"].view(np.int64)), pa.array(single["shared"])] if single else [pa.nulls(n, pa.int64()), pa.nulls(n, pa.bool_())]
        return pa.RecordBatch.from_arrays([*(pa.array(rows[c]) for c in names[:4]), *known], names)

    def settled(found: Windows) -> pa.RecordBatch:
        source, common = compare(found)
        return out(_matches(found, source, common))

    def passed_on(found: Windows) -> Iterator[pa.RecordBatch]:
        source, common = compare(found)
        copied = common & (source != found["doc_id"])
        yield out(_matches(found, source, copied))
        single = _only(found | {"shared": common}, ~copied)
        yield out({"doc_id": single["doc_id"], "first": single["at"], "last": single["at"] + PASSAGE, "source": single["doc_id"]}, single)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: Windows | None = None
        crowded = None  # an anchor with too many windows to hold
        for batch in batches:
            done = batch["windows"].is_null().to_numpy(zero_copy_only=False)
            yield out({c: batch[c].filter(pa.array(done)).to_numpy() for c in names[:4]})
            found = _carried(batch.filter(pa.array(~done)))
            if waiting:
                found = {name: np.concatenate([waiting[name], values]) for name, values in found.items()}
            if not len(found["anchor"]):
                continue
            if crowded is not None:
                same = found["anchor"] == crowded
                yield from passed_on(_only(found, same))
                found = _only(found, ~same)
                crowded = crowded if not len(found["anchor"]) else None
            last = found["anchor"] == found["anchor"][-1] if len(found["anchor"]) else np.empty(0, bool)
            yield settled(_only(found, ~last))
            waiting = _only(found, last)
            if last.sum() > held:
                crowded = waiting["anchor"][0]
                yield from passed_on(waiting)
                waiting = None
        if waiting:
            yield settled(waiting)

    return run


def repeated_passages(docs: DataFrame, held: int = HELD) -> DataFrame:
    """Passages of at least 50 words that also stand in another document.

    Returns doc_id, first_word and last_word (not included, from 0), n_words, first_doc_id
    and copied. Overlapping passages are joined. A copied passage also stands in
    ``first_doc_id``, a document with a lower id; the first document that has a passage names
    itself, with ``copied`` false. Words are what white
    space separates, compared exactly. Null texts and texts of under 50 words have no rows,
    and rows without a doc_id take no part. ``held`` bounds the memory of a task.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    kept = texts.mapInArrow(_within_batches, SUFFIXES)
    found = cut_lineage(kept.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_across_batches(held), MATCHES))
    same = Window.partitionBy("window")
    single = found.where("window IS NOT NULL").select(
        "doc_id", "first", "last", F.min("doc_id").over(same).alias("source"), ((F.min("doc_id").over(same) != F.max("doc_id").over(same)) | F.max("shared").over(same)).alias("common")
    )
    matches = found.where("window IS NULL").select("doc_id", "first", "last", "source").union(single.where("common").drop("common"))
    matches = matches.withColumn("copied", F.col("source") != F.col("doc_id"))
    order = Window.partitionBy("doc_id", "copied").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = matches.withColumn("new", F.coalesce((F.col("first") > before).cast("int"), F.lit(1)))
    joined = (
        islands.withColumn("island", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "copied", "island")
        .agg(F.min("first").alias("first_word"), F.max("last").alias("last_word"), F.min("source").alias("first_doc_id"))
    )
    # the first of a batch may turn out to be a copy itself; then only that counts
    so_far = Window.partitionBy("doc_id").orderBy("first_word", F.desc("copied")).rowsBetween(Window.unboundedPreceding, 0)
    covered = F.max(F.when(F.col("copied"), F.col("last_word"))).over(so_far)
    known = joined.withColumn("covered", covered).where("copied OR covered IS NULL OR covered < last_word")
    return known.select("doc_id", "first_word", "last_word", (F.col("last_word") - F.col("first_word")).alias("n_words"), "first_doc_id", "copied")


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and the white space after them."""
    raw, out, done = text.encode(), [], 0
    at = np.flatnonzero(~_is_space(raw))
    starts = at[np.concatenate([[True], np.diff(at) > 1])] if len(at) else at
    for first, last in sorted(spans):
        begin, end = int(starts[first]), int(starts[last]) if last < len(starts) else len(raw)
        out.append(raw[done : max(done, begin)])
        done = max(done, end)
    return b"".join([*out, raw[done:]]).decode()


def _is_space(raw: bytes) -> np.ndarray:
    codes = np.frombuffer(raw, np.uint8)
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def remove_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with every shared passage left in the first document that has it.

    ``n_chars`` follows the text, if there is such a column. Documents of which nothing but
    white space is left are dropped; all others stay, and so do null texts.
    """
    spans = repeated_passages(docs).where("copied").groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "last_word")).alias("_spans"))
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = batch["text"].to_pylist(), []
            spans = batch["_spans"].to_pylist()
            batch = batch.select(columns)
            for i, own in enumerate(spans):
                if own:
                    texts[i] = without_words(texts[i], [(s["first_word"], s["last_word"]) for s in own])
                keep.append(not own or bool(texts[i].strip()))
            if any(spans):
                batch = replaced(batch, "text", texts)
                if "n_chars" in columns:
                    known = batch["n_chars"].to_pylist()
                    batch = replaced(batch, "n_chars", [len(t) if own else n for t, own, n in zip(texts, spans, known)])
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.join(spans, "doc_id", "left").select(*columns, "_spans").mapInArrow(cut, docs.schema)
