"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

A document is the set of its five-word shingles, as hashes; equal sets are one node from
the start. Two sets of similarity 0.8 or more differ in few shingles. So if every set
lists its lowest hashes, extended beyond those that may differ, similar sets have at least
``needed`` of the listed ones in common. How those find each other depends on how many sets
list them:

* Rare shingles are index keys on their own, and all pairs under a key become candidates if
  they have enough keys in common.
* Frequent shingles are keys only in combination. A set's frequent shingles are dealt into
  fewer classes than must be shared, so similar sets share two within a class, and each
  combination of two is a key. A passage that many documents quote yields few keys.

Candidates form families. Each family's sets are brought together once and compared: first
by short bitmaps, which give a sure limit on how similar two sets can be, then exactly.
Sets already linked are not compared again. A family too large for a task is cut into
blocks by size, and only blocks whose sizes allow a link meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.llm.components import components
from trigon.llm.words import mixed, run_hashes, word_hashes
from trigon.storage import cut_lineage

SHINGLE = 5
#: Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: A shingle that more sets list than this is frequent.
RARE = 16
#: Shingles whose sets one task compares at once.
BLOCK_SHINGLES = 2_000_000


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; the whole text is one if it has fewer than five words."""
    words = word_hashes((text or "").encode().lower().split())
    return np.unique(run_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def differing(n: int) -> int:
    """Shingles of a set of ``n`` that a similar set may lack."""
    return n * (100 - PERCENT) // 100


def needed(n: int) -> int:
    """Listed shingles that a similar set must share."""
    return min(n - differing(n), 4 + n * 8 // 100)


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, node, n_shingles and the listed shingles: only once per node and task, as copies add nothing."""
    seen: set[int] = set()
    for batch in batches:
        nodes, sizes, listed = [], [], []
        for text in batch["text"].to_pylist():
            own = shingles(text)
            n = len(own)
            node = int(mixed(own).sum(dtype=np.uint64)) >> 1 if n else None
            nodes.append(node)
            sizes.append(n)
            listed.append(own[: differing(n) + needed(n)].view(np.int64) if n > 3 and node not in seen else np.empty(0, np.int64))
            if len(seen) < 1_000_000:  # beyond, a copy is merely listed again
                seen.add(node)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in listed])]).astype(np.int32)
        arrays = [batch["doc_id"], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate(listed) if listed else np.empty(0, np.int64))]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "node", "n_shingles", "listed"])


def _by_key(batches: Iterator[pa.RecordBatch], size: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, nodes and n of rows sorted by key and node, without repeats; a key's rows stay together."""
    held: list[np.ndarray] = []
    rows = 0
    def cut(last: bool):
        key, node, n = (np.concatenate(x) for x in zip(*held))
        end = len(key) if last else int(np.searchsorted(key, key[-1]))
        fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])])[:end]
        held[:] = [(key[end:], node[end:], n[end:])]
        return key[:end][fresh], node[:end][fresh], n[:end][fresh]

    for batch in batches:
        if batch.num_rows:
            held.append(tuple(batch[c].to_numpy() for c in ("key", "node", "n_shingles")))
            rows += batch.num_rows
        if rows >= size:
            yield cut(False)
            rows = 0
    if held:
        yield cut(True)


def _match_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes under rare keys (a, b and their sizes), and frequent keys as rows with b null."""
    for key, node, n in _by_key(batches):
        fresh = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.empty(0, bool)
        starts = np.flatnonzero(fresh)
        count = np.repeat(np.diff(np.append(starts, len(key))), np.diff(np.append(starts, len(key)))) if len(key) else key
        rare = (count > 1) & (count <= RARE)
        key_r, node_r, n_r = key[rare], node[rare], n[rare]
        out = []
        for step in range(1, RARE):
            same = np.flatnonzero((key_r[step:] == key_r[:-step]) & (np.minimum(n_r[step:], n_r[:-step]) * 100 >= np.maximum(n_r[step:], n_r[:-step]) * PERCENT))
            out.append((node_r[same], node_r[same + step], n_r[same], n_r[same + step]))
        a, b, na, nb = (np.concatenate(x) for x in zip(*out))
        often = count > RARE
        m = int(often.sum())
        blank = pa.nulls(m, pa.int64())
        join = lambda x, y: pa.concat_arrays([pa.array(x, pa.int64()), y if isinstance(y, pa.Array) else pa.array(y, pa.int64())])
        columns = [join(a, node[often]), join(b, blank), join(na, n[often]), join(nb, blank), join(np.zeros(len(a), np.int64), key[often])]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "na", "nb", "key"])


def _combinations(own: np.ndarray, n: int) -> np.ndarray:
    """A key for every two frequent shingles of the same class, of those that a set of size ``n`` lists.

    The number of classes is a power of two below what must be shared. Of two similar sets,
    the smaller one's number counts, so each set also uses the next lower power.
    """
    own = np.sort(own).view(np.uint64)
    level = int(math.log2(needed(n) - 1))
    keys = [np.empty(0, np.uint64)]
    for classes in {1 << level, 1 << max(0, level - 1)}:
        if len(own) <= classes:
            continue  # too few to share two in a class for sure
        of = own & np.uint64(classes - 1)
        own_sorted, of = own[np.argsort(of, kind="stable")], np.sort(of)
        for step in range(1, len(own)):
            same = of[step:] == of[:-step]
            if not same.any():
                break
            keys.append(mixed(own_sorted[:-step][same] * np.uint64(3) + mixed(own_sorted[step:][same] + np.uint64(classes))))
    return np.concatenate(keys).view(np.int64)


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keys of frequent shingles, from sets sorted by their lowest frequent shingle.

    Sets with the same lowest one are a family already, apart from those without a combination.
    The first of the family stands for all of it, so copies of a text add one key each, and a
    combination counts once for the family.
    """
    lowest, first, seen = None, None, set()
    for batch in batches:
        rows = []
        for low, node, n, own in zip(batch["lowest"], batch["node"], batch["n_shingles"], batch["frequent"]):
            keys = _combinations(np.asarray(own, np.int64), n).tolist()
            if keys:
                if low != lowest or len(seen) > 1_000_000:
                    lowest, first, seen = low, node, set()
                rows.append((low, node, n))
                rows += [(k, first, n) for k in set(keys) - seen]
                seen.update(keys)
        yield pd.DataFrame(rows, columns=["key", "node", "n_shingles"], dtype="int64")


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins all nodes under a key to the lowest one."""
    for key, node, _ in _by_key(batches):
        if len(key):
            fresh = np.concatenate([[True], key[1:] != key[:-1]])
            first = node[np.maximum.accumulate(np.where(fresh, np.arange(len(key)), 0))]
            pairs = np.unique(np.stack([first[~fresh], node[~fresh]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def candidate_pairs(listed: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that join all similar sets into families, from (node, n_shingles, listed)."""
    postings = listed.select(F.explode("listed").alias("key"), "node", "n_shingles")
    sorted_ = lambda df: df.repartition("key").sortWithinPartitions("key", "node")
    matched = cut_lineage(sorted_(postings).mapInArrow(_match_keys, "a long, b long, na long, nb long, key long"))
    frequent = cut_lineage(
        matched.where("b IS NULL").groupBy(F.col("a").alias("node"), F.col("na").alias("n_shingles")).agg(F.collect_set("key").alias("frequent"))
    )
    must = lambda n: F.least(n - F.floor(n * (100 - PERCENT) / 100), 4 + F.floor(n * 8 / 100))
    common = matched.where("b IS NOT NULL").groupBy("a", "b", "na", "nb").agg(F.count("*").alias("common"))
    often = lambda side: frequent.select(F.col("node").alias(side), F.size("frequent").alias(f"often_{side}"))
    joined = common.where("common > 1 OR least(na, nb) < 100").join(often("a"), "a", "left").join(often("b"), "b", "left")
    both = F.least(F.coalesce("often_a", F.lit(0)), F.coalesce("often_b", F.lit(0)))
    rare = joined.where(F.col("common") + both >= F.least(must(F.col("na")), must(F.col("nb"))))
    together = frequent.withColumn("lowest", F.array_min("frequent")).repartition("lowest").sortWithinPartitions("lowest", "node")
    combined = together.mapInPandas(_combine, "key long, node long, n_shingles long")
    return rare.select("a", "b").union(sorted_(combined).mapInArrow(_stars, "a long, b long"))


def _bitmaps(sets: list[np.ndarray], words: int) -> np.ndarray:
    """Each set as bits: whether an odd number of its hashes falls on each. Sets differ in at least as many items as bits."""
    at = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * (64 * words)
    bits = np.bincount(at + (np.concatenate(sets) % np.uint64(64 * words)).astype(np.int64), minlength=len(sets) * 64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64).reshape(len(sets), words)


def link_sets(sets: list[np.ndarray], block: np.ndarray) -> np.ndarray:
    """The group of each set after linking all similar ones, as the lowest index in it.

    Sets must be ordered by size. With two different values in ``block`` only sets of
    different blocks are compared.
    """
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(sets))
    across = len(set(block.tolist())) > 1
    start = 0
    while start < len(sets):  # a stretch of similar sizes, so that bitmaps fit them
        stop = int(np.searchsorted(sizes, sizes[start] * 3 // 2, side="right"))
        reach = int(np.searchsorted(sizes, sizes[stop - 1] * 100 // PERCENT, side="right"))
        bitmaps = _bitmaps(sets[start:reach], -(-4 * int(sizes[reach - 1]) // 64))
        for i in range(start, stop):
            end = int(np.searchsorted(sizes, sizes[i] * 100 // PERCENT, side="right"))
            others = np.arange(i + 1, end)
            others = others[(group[i + 1 : end] != group[i]) & (block[i + 1 : end] != block[i] if across else True)]
            if not len(others):
                continue
            apart = np.bitwise_count(bitmaps[others - start] ^ bitmaps[i - start]).sum(axis=1, dtype=np.int64)
            for j in others[apart * (100 + PERCENT) <= (sizes[others] + sizes[i]) * (100 - PERCENT)]:
                if group[j] == group[i]:
                    continue
                both = np.concatenate([sets[i], sets[j]])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= PERCENT * (len(both) - shared):
                    low, high = sorted((group[i], group[j]))
                    group[group == high] = low
        start = stop
    return group


def _link_families(unit: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) within each family of a unit of work."""
    out = []
    for _, family in unit.groupby("family"):
        family = family.sort_values(["n_shingles", "node"])
        nodes = family["node"].to_numpy()
        group = link_sets([np.frombuffer(s, np.uint64) for s in family["shingles"]], family["block"].to_numpy())
        linked = group != np.arange(len(group))
        out.append(pd.DataFrame({"a": nodes[group[linked]], "b": nodes[linked]}))
    return pd.concat(out)


def _with_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(shingles=[shingles(t).tobytes() for t in batch["text"]]).drop(columns="text")


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Documents link when 100 * intersection >= 80 * union of their shingle sets;
    ``component_id`` is the smallest doc_id that links lead to. Letters A to Z count as lower
    case. Null texts and texts without words have no shingles and link with nothing. Rows
    without a doc_id take no part.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    listed = cut_lineage(texts.mapInArrow(_list_shingles, "doc_id long, node long, n_shingles long, listed array<long>"))
    families = components(candidate_pairs(listed))
    nodes = listed.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    sized = nodes.join(families, "node").withColumnRenamed("root", "family")
    so_far = Window.partitionBy("family").orderBy("n_shingles", "node").rowsBetween(Window.unboundedPreceding, 0)
    blocked = cut_lineage(sized.withColumn("block", F.floor(F.sum("n_shingles").over(so_far) / BLOCK_SHINGLES)))
    blocks = blocked.groupBy("family", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    later = blocks.select("family", F.col("block").alias("with"), F.col("low").alias("with_low"))
    meet = blocks.join(later, "family").where(f"with >= block AND with_low * {PERCENT} <= high * 100")
    total = blocked.agg(F.sum("n_shingles")).first()[0] or 0
    alone = F.max("with").over(Window.partitionBy("family")) == 0
    unit = F.when(alone, F.pmod(F.xxhash64("family"), F.lit(total // BLOCK_SHINGLES + 1))).otherwise(F.xxhash64("family", "block", "with"))
    meet = meet.withColumn("unit", unit).select("family", "unit", F.explode(F.array_distinct(F.array("block", "with"))).alias("block"))
    units = meet.groupBy("family", "block").agg(F.collect_set("unit").alias("units"))
    members = blocked.join(units, ["family", "block"])
    sets = texts.join(members, "doc_id").drop("doc_id").mapInPandas(
        _with_shingles, "node long, n_shingles long, family long, block long, units array<long>, shingles binary"
    )
    links = sets.withColumn("unit", F.explode("units")).drop("units").groupBy("unit").applyInPandas(_link_families, "a long, b long")
    roots = components(links)
    placed = listed.drop("listed").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return placed.join(lowest, "root", "left").select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest doc_id stays."""
    copies = similar_groups(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
