"""Triangles among the follows of the last days, as new follows arrive and old ones expire.

An edge counts for ``DAYS`` dates from its latest arrival. The stored state holds only the edges
that are alive on the last date seen, each with its last date. A micro-batch covers a stretch of dates.
Within it, each edge gets a bit mask with one bit for every date on which it is alive, so a
triangle is alive on the dates of its three masks' common bits. Edges that are alive throughout
form triangles that were counted before; only triangles with an edge that arrives or expires are
looked up (``trigon.operators.incremental``).

Every batch writes its state and the totals of its dates into a folder of its own. A batch
that runs again finds them there and writes nothing, so totals don't depend on stops or on where
batches begin. The last date of a batch may get more rows in the next one, whose total then replaces
the first.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trigon.functions.time import unix_date_utc
from trigon.operators.edges import vertex_degrees
from trigon.operators.incremental import triangles_with_new_edges
from trigon.operators.skew import fixed_hot_keys
from trigon.storage import RoundTable, batch_attempt_path, batch_done, committed_batches, mark_done

DAYS = 30
#: Dates handled at once: as many bits as a mask has, less one that marks edges known before.
AT_ONCE = 62
KNOWN = 1 << 62
TOTALS = "day int, n_edges long, n_triangles long"


def _alive(first: Column, last: Column, start: int, stop: int) -> Column:
    """Bits of the dates from ``first`` to ``last``, where bit 0 stands for ``start``; none from ``stop`` on."""
    low = F.greatest(first - F.lit(start), F.lit(0))
    high = F.least(last - F.lit(start) + 1, F.lit(stop - start))
    bits = lambda n: F.call_function("shiftleft", F.lit(1).cast("long"), n) - 1
    return F.when(high > low, bits(high) - bits(low)).otherwise(F.lit(0).cast("long"))


def _per_day(rows: DataFrame, mask: str, days: int) -> list[int]:
    """How many rows are alive on each date."""
    sums = [F.coalesce(F.sum(F.shiftright(mask, i).bitwiseAND(F.lit(1))), F.lit(0)) for i in range(days)]
    return list(rows.agg(*sums).first())


def advance(
    table: RoundTable, state: DataFrame, known: int, arrivals: DataFrame, start: int, stop: int, days: int
) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """The state after the dates from ``start`` up to ``stop`` (not included), and these dates' totals.

    ``state`` has the edges alive on ``start`` before ``arrivals`` came, as (u, v, until), and
    ``known`` is the number of their triangles. ``arrivals`` has (u, v, day). Dates are days since
    1970-01-01. The new state is kept in ``table``, in place of the one before.
    """
    new = arrivals.where(F.col("day") < stop).select("u", "v", (F.col("day") + days - 1).alias("until"), _alive(F.col("day"), F.col("day") + days - 1, start, stop).alias("t"))
    old = state.select("u", "v", "until", _alive(F.lit(start), F.col("until"), start, stop).bitwiseOR(F.lit(KNOWN)).alias("t"))
    edges = table.save(old.union(new).groupBy("u", "v").agg(F.max("until").alias("until"), F.bit_or("t").alias("t")))
    n_edges = _per_day(edges, "t", stop - start)
    throughout = KNOWN + (1 << (stop - start)) - 1
    hot = fixed_hot_keys(vertex_degrees(edges), "vertex", "degree")
    changed = triangles_with_new_edges(
        edges.where(F.col("t") == throughout), edges.where(F.col("t") != throughout), True, hot, lambda a, b, c: a.bitwiseAND(b).bitwiseAND(c)
    )
    masks = changed.groupBy("closed_at").agg(F.count(F.lit(1)).alias("n"))
    bit = lambda i: F.coalesce(F.sum(F.shiftright("closed_at", i).bitwiseAND(F.lit(1)) * F.col("n")), F.lit(0))
    *alive, before = masks.agg(*[bit(i) for i in range(stop - start)], bit(62)).first()
    totals = [(start + i, n_edges[i], known - before + n) for i, n in enumerate(alive)]
    return edges.where(F.col("until") >= stop - 1).select("u", "v", "until"), totals


def _process(root: str, days: int):
    tables: list[RoundTable] = []  # of this run's rows and edges

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_done(spark, root, batch_id):
            return
        a, b = F.col("follower_id"), F.col("followee_id")
        if not tables:
            tables.extend((RoundTable(spark), RoundTable(spark)))
        edge = F.coalesce(a != b, F.lit(False)).alias("edge")
        ends = F.least(a, b).alias("u"), F.greatest(a, b).alias("v")
        rows = tables[0].save(batch.select(*ends, unix_date_utc(F.col("ingested_at")).alias("day"), edge).distinct())
        first, end = rows.agg(F.min("day"), F.max("day")).first()
        earlier = committed_batches(spark, root, before=batch_id)
        state, start, known = spark.createDataFrame([], "u long, v long, until int"), first, 0
        if earlier:
            state = spark.read.parquet(f"{earlier[-1]}/edges")
            start, _, known = spark.read.parquet(f"{earlier[-1]}/totals").orderBy(F.desc("day")).first()
        end = start if end is None else max(end, start)
        arrivals, totals = rows.where("edge").select("u", "v", "day"), []
        while start is not None:
            stop = min(end + 1, start + AT_ONCE)
            state, found = advance(tables[1], state, known, arrivals, start, stop, days)
            totals = totals[:-1] + found
            if stop > end:
                break
            start, _, known = found[-1]
            arrivals = arrivals.where(F.col("day") > start)
        if totals:
            attempt = batch_attempt_path(root, batch_id)
            state.write.parquet(f"{attempt}/edges")
            spark.createDataFrame(totals, TOTALS).coalesce(1).write.parquet(f"{attempt}/totals")
            mark_done(spark, attempt)

    return run


def sliding_window_count(events: DataFrame, root: str, checkpoint: str, days: int = DAYS, processing_time: str | None = None) -> StreamingQuery:
    """Start counting the triangles among the follows of the last ``days`` dates of arrival.

    ``events`` is a stream of follow events in order of arrival. State and totals are kept under
    ``root``; restart with the same ``checkpoint`` and ``root`` to resume. Without
    ``processing_time`` the query drains what is there and stops.
    """
    writer = events.writeStream.foreachBatch(_process(root, days)).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def latest_totals(spark: SparkSession, root: str) -> dict[datetime.date, Row]:
    """The last totals written for each date by the batches so far: a few hundred rows a year."""
    found: dict[datetime.date, Row] = {}
    for path in committed_batches(spark, root):
        found |= {datetime.date(1970, 1, 1) + datetime.timedelta(r.day): r for r in spark.read.parquet(f"{path}/totals").collect()}
    return found


def window_totals(spark: SparkSession, root: str) -> DataFrame:
    """``(window_end, n_edges, n_triangles)`` of every date so far with an edge in its window; grows as batches end."""
    rows = [(date, r.n_edges, r.n_triangles) for date, r in latest_totals(spark, root).items() if r.n_edges]
    return spark.createDataFrame(rows, "window_end date, n_edges long, n_triangles long")
