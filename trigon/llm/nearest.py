"""Exact top-k search by inner product, with ball trees over shards of the vectors.

Every shard gets a ball tree: each node has a centre and a radius, which bound the inner
product of any vector below it with a query by ``q . centre + |q| * radius``. A search
opens nodes from the highest bound down and stops where no bound reaches the k-th best
score so far. A block of queries first searches one shard; the k-th scores found there
are the starting point in all other shards, so those prune from their first node on.

Trees and query blocks are single rows of bounded size. Every block meets every shard,
since the search is exact, but as one row each: the work is dealt out by (block, shard).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trigon.storage import cut_lineage

SHARD_ROWS = 16_384
BLOCK_ROWS = 1_024
LEAF_ROWS = 64
SCALE = 1024


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    double = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(double, lambda x: F.floor(x * scale).cast("long")))


def _matrix(rows: list) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    width = max((len(r) for r in rows), default=0)
    out = np.zeros((len(rows), width), dtype=np.int64)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of whole numbers: in floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[-1]
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if largest < 2**53 else a @ b


class BallTree:
    """A ball tree over the rows of ``vectors``; children of node i are in ``children[i]`` (-1: leaf)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.arange(len(ids))
        self.spans, self.children, centres, radii = [], [], [], []
        todo = [(0, len(ids), None)]
        while todo:
            start, end, parent = todo.pop()
            own = vectors[order[start:end]].astype(float)
            centre = own.mean(axis=0)
            away = np.sqrt(((own - centre) ** 2).sum(axis=1))
            node = len(self.spans)
            self.spans.append((start, end))
            self.children.append([])
            centres.append(centre)
            radii.append(away.max())
            if parent is not None:
                self.children[parent].append(node)
            if end - start > LEAF_ROWS and away.max() > 0:
                one = own[away.argmax()]
                other = own[((own - one) ** 2).sum(axis=1).argmax()]
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(own @ (other - one), middle)]
                todo += [(start, start + middle, node), (start + middle, end, node)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.lowest = [int(self.ids[s:e].min()) for s, e in self.spans]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the k best vectors per query, but none that score below the query's floor."""
        lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        bounds = queries @ self.centres.T + lengths[:, None] * self.radii
        bounds += 1e-9 * (np.abs(bounds) + 1) + 1e-3  # rounding never hides a vector
        for query_id, query, bound, floor in zip(query_ids, queries, bounds.tolist(), floors.tolist()):
            ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
            last = (floor, math.inf)  # score and id that a vector must beat
            heap = [(-bound[0], self.lowest[0], 0)]
            while heap and -heap[0][0] >= last[0]:
                _, lowest, node = heapq.heappop(heap)
                if bound[node] < last[0] + 1 and lowest > last[1]:
                    continue  # at best a tie with higher ids
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(heap, (-bound[child], self.lowest[child], child))
                    continue
                start, end = self.spans[node]
                got = _product(self.vectors[start:end], query)
                good = (got >= last[0]) & (self.ids[start:end] != query_id)
                if good.any():
                    ids = np.concatenate([ids, self.ids[start:end][good]])
                    scores = np.concatenate([scores, got[good]])
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                    if len(ids) == k:
                        last = (int(scores[-1]), int(ids[-1]))
            yield ids, scores


def _packed(df: DataFrame, group: str) -> DataFrame:
    """Each group of (id, vector) rows as one row of two binary columns; an id counts once."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id").sort_values("id")
        return pd.DataFrame({group: rows[group].iloc[:1], f"{group}_ids": [rows["id"].to_numpy(np.int64).tobytes()], f"{group}_vectors": [_matrix(list(rows["vector"])).tobytes()]})

    return df.groupBy(group).applyInPandas(pack, f"{group} long, {group}_ids binary, {group}_vectors binary")


def _unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    known = np.frombuffer(ids, np.int64)
    return known, np.frombuffer(vectors, np.int64).reshape(len(known), -1)


def _search(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, tree = None, None
        for batch in batches:
            for row in batch.itertuples():
                if row.shard != shard:
                    shard, tree = row.shard, BallTree(*_unpacked(row.shard_ids, row.shard_vectors))
                query_ids, queries = _unpacked(row.block_ids, row.block_vectors)
                width = tree.vectors.shape[1]
                queries = np.pad(queries, ((0, 0), (0, max(0, width - queries.shape[1]))))[:, :width]
                floors = np.frombuffer(row.floors, np.float64) if row.floors else np.full(len(query_ids), -math.inf)
                found = list(tree.search(query_ids, queries, floors, k))
                kth = [max(f, s[-1]) if len(s) == k else f for f, (_, s) in zip(floors, found)]
                yield pd.DataFrame({
                    "block": row.block, "query_id": query_ids, "ids": [i for i, _ in found], "scores": [s for _, s in found], "floor": kth,
                })

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Both have an ``id`` (long) and a ``vector`` (array of long). Returns query_id, rank (from
    1), id and score; ties go to the lower id and a row never finds its own id. Null vectors
    take no part, shorter vectors count as if they ended in zeros, and with fewer than ``k``
    candidates all are returned. Scores must fit a long. No vectors or no queries: no rows.
    Repeated rows count once, in both tables; rows with the same id must have the same vector.
    """
    vectors, queries = (df.where("id IS NOT NULL AND vector IS NOT NULL").select("id", "vector") for df in (vectors, queries))
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / block_rows))
    part = lambda df, name, n: _packed(df.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n))), name)
    trees = cut_lineage(part(vectors, "shard", shards))
    asked = cut_lineage(part(queries, "block", blocks))
    home = F.pmod("block", F.lit(shards))
    columns = "block long, query_id long, ids array<long>, scores array<long>, floor double"

    def searched(pairs: DataFrame) -> DataFrame:
        return pairs.join(trees, "shard").sortWithinPartitions("shard").mapInPandas(_search(k), columns)

    first = cut_lineage(searched(asked.withColumn("shard", home).withColumn("floors", F.lit(None).cast("binary"))))

    def floors(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": rows["block"].iloc[:1], "floors": [rows.sort_values("query_id")["floor"].to_numpy(float).tobytes()]})

    known = first.select("block", "query_id", "floor").groupBy("block").applyInPandas(floors, "block long, floors binary")
    others = asked.join(known, "block").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    found = first.unionByName(searched(others.where(F.col("shard") != home)))
    each = found.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("hit")).select("query_id", F.col("hit.ids").alias("id"), F.col("hit.scores").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
