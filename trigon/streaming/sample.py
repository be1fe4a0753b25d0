"""An estimate of the running triangle count from a fixed number of stored edges.

Edges are sampled by a hash of their ends: those below a limit are stored. The limit starts at the top
and falls whenever more than ``most`` edges lie below it, so the sample always fits, and
an edge that arrives again is found in the sample or left out again: repeats never count twice.
With a share ``p`` of all edges below the limit, a triangle is in the sample with
probability ``p^3``, so the number of sampled triangles over ``p^3`` is an unbiased estimate. It is
exact as long as the graph has no more than ``most`` edges.

A micro-batch may cover many dates. The limit of each follows from the number of edges per
date and per step of the hash range, and one listing of the sampled triangles, by closing date and highest
step, then gives the estimates of all dates.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trigon.functions.time import unix_date_utc
from trigon.operators.incremental import triangles_with_new_edges
from trigon.storage import batch_attempt_path, batch_done, committed_batches, mark_done
from trigon.streaming.windows import latest_totals

MOST_EDGES = 100_000
#: Steps by which the limit falls, as parts of the range below it.
STEPS = 1024
TOP = 1 << 63


def limits(counts: dict[tuple[int, int], int], days: list[int], most: int) -> dict[int, int]:
    """For each date, how many steps may stay such that at most ``most`` edges that came so far lie in them.

    ``counts`` has the number of edges by date of arrival and step.
    """
    so_far, left, held, found = Counter(), STEPS, 0, {}
    by_day: dict[int, list[tuple[int, int]]] = {}
    for (day, step), n in counts.items():
        by_day.setdefault(day, []).append((step, n))
    for day in days:
        for step, n in by_day.get(day, []):
            if step < left:
                so_far[step] += n
                held += n
        while held > most:
            left -= 1
            held -= so_far.pop(left, 0)
        found[day] = left
    return found


def _process(root: str, most: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        if batch_done(batch.sparkSession, root, batch_id):
            return
        rows = batch.select("follower_id", "followee_id", "ingested_at").persist()
        try:
            _estimate_batch(rows, batch_id, root, most)
        finally:
            rows.unpersist()

    return run


def _estimate_batch(batch: DataFrame, batch_id: int, root: str, most: int) -> None:
    """Store the sample after one micro-batch and the estimates of its dates."""
    spark = batch.sparkSession
    earlier = committed_batches(spark, root, before=batch_id)
    stored, limit = spark.createDataFrame([], "u long, v long, hash long"), TOP
    if earlier:
        stored = spark.read.parquet(f"{earlier[-1]}/edges")
        limit = int(spark.read.parquet(f"{earlier[-1]}/totals").orderBy(F.desc("day")).first()["limit"])
    a, b = F.col("follower_id"), F.col("followee_id")
    day = unix_date_utc(F.col("ingested_at")).alias("day")
    days = sorted(r.day for r in batch.select(day).distinct().collect())
    if not days:
        return
    new = batch.where(a.isNotNull() & b.isNotNull() & (a != b)).select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"), day)
    new = new.withColumn("hash", F.shiftrightunsigned(F.xxhash64("u", "v"), 1)).where(F.col("hash") <= limit - 1)
    new = new.groupBy("u", "v", "hash").agg(F.min("day").alias("day")).join(stored, ["u", "v"], "left_anti")
    known = stored.select("u", "v", "hash", F.lit(days[0]).alias("day"))
    while True:
        width = -(-limit // STEPS)
        edges = known.unionByName(new).where(F.col("hash") <= limit - 1).withColumn("step", F.expr(f"cast(hash div {width} AS int)"))
        counts = {(r.day, r.step): r["count"] for r in edges.groupBy("day", "step").count().collect()}
        steps = limits(counts, days, most)
        if steps[days[-1]]:
            break
        limit = width  # a single step has too many edges: look at it alone
    allowed = F.create_map(*[F.lit(x) for pair in steps.items() for x in pair])
    sampled = edges.where(F.col("step") < F.element_at(allowed, F.col("day"))).select("u", "v", F.struct("day", "step").alias("t"))
    last = lambda *t: F.struct(*[F.greatest(*[x[part] for x in t]).alias(part) for part in ("day", "step")])
    closed = triangles_with_new_edges(sampled.limit(0), sampled, True, combine=last).groupBy("closed_at").count().collect()
    totals = []
    for date in days:
        share = min(limit, steps[date] * width) / TOP
        n = sum(r["count"] for r in closed if r.closed_at.day <= date and r.closed_at.step < steps[date])
        totals.append((date, n / share**3, str(min(limit, steps[date] * width))))
    attempt = batch_attempt_path(root, batch_id)
    edges.where(F.col("step") < steps[days[-1]]).select("u", "v", "hash").write.parquet(f"{attempt}/edges")
    spark.createDataFrame(totals, "day int, n_triangles_estimate double, limit string").coalesce(1).write.parquet(f"{attempt}/totals")
    mark_done(spark, attempt)


def streaming_estimate(events: DataFrame, root: str, checkpoint: str, most: int = MOST_EDGES, processing_time: str | None = None) -> StreamingQuery:
    """Start estimating the triangles of all follows so far, storing at most ``most`` edges under ``root``.

    ``events`` is a stream of follow events in order of arrival. Restart with the same ``checkpoint`` and
    ``root`` to resume. Without ``processing_time`` the query drains what is there and stops.
    """
    writer = events.writeStream.foreachBatch(_process(root, most)).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def estimates(spark: SparkSession, root: str) -> DataFrame:
    """``(ingest_date, n_triangles_estimate)`` of every arrival date so far; grows as batches end."""
    rows = [(date, r.n_triangles_estimate) for date, r in latest_totals(spark, root).items()]
    return spark.createDataFrame(rows, "ingest_date date, n_triangles_estimate double")
