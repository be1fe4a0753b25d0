"""A training mix of weighted sources whose weights change over the run.

Every source has a weight schedule: its weights at equally spaced times of the run, with
straight lines between them. The integral of a schedule is the source's weight and sets
its target, its share of all words. A target stops at a number of passes over the source;
what is cut off goes to the other sources by weight, until no target is above its limit.

The words of a source form a line, pass after pass, in an order drawn from the document
ids. Its schedule says how many of them are due by any time; the inverse of that function
gives every document its position in the run, and sorting by position gives the mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trigon.storage import cut_lineage

#: Weights at equally spaced times. Their integrals are 1, 2 and 3: the first source fades, the last one grows.
SCHEDULES = ((1.5, 0.5), (2.0, 2.0), (2.0, 4.0))
MAX_PASSES = 3
#: Running sums within a source are taken over buckets of about so many documents.
BUCKET_ROWS = 4096


def word_count(text: Column) -> Column:
    """Number of words between white space (tab, line feed, vertical tab, form feed, return, space); null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def _integral(weights: Sequence[float]) -> float:
    return sum((a + b) / 2 for a, b in zip(weights, weights[1:])) / (len(weights) - 1)


def source_targets(sources: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, max_passes: int = MAX_PASSES) -> DataFrame:
    """Adds ``rank``, ``target`` and ``schedule`` to one row per source with its ``source_size``.

    Sources follow in code-point order, null last, and use the schedules in turn. Targets
    come from one level: a source gets the level times its weight, or its limit if that is
    less. Taking sources by limit over weight, the sources that stop at their limit come
    first, so running sums find the level without any repetition.
    """
    arrays = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])
    weights = F.array(*[F.lit(_integral(s)) for s in schedules])
    turn = F.pmod(F.col("rank"), F.lit(len(schedules))) + 1
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    ranked = ranked.withColumn("weight", F.element_at(weights, turn)).withColumn("schedule", F.element_at(arrays, turn))
    limit = F.col("source_size") * F.lit(max_passes)
    by_limit = Window.orderBy(limit / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.sum(limit).over(by_limit) + limit) / (
        F.sum("weight").over(whole) - F.sum("weight").over(by_limit) + F.col("weight")
    )
    found = ranked.withColumn("limit", limit).withColumn("level", level)
    candidate = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "rank", "level"))
    reached = F.min(candidate).over(whole)["level"]  # of the first source that stays within its limit
    target = F.least(F.col("limit").cast("double"), reached * F.col("weight"))
    return found.select("source", "source_size", "n_docs", "rank", target.alias("target"), "schedule")


def due_time(share: Column, schedule: Column) -> Column:
    """When a source with this schedule has delivered ``share`` of its words: the inverse of the schedule's integral."""
    steps = F.size(schedule) - 1
    area = lambda i: (F.element_at(schedule, i) + F.element_at(schedule, i + 1)) / 2  # of a step of width 1
    start = F.struct(F.lit(0.0).alias("left"), F.lit(-1.0).alias("time"))
    areas = F.transform(F.sequence(F.lit(1), steps), area)
    wanted = share * F.aggregate(areas, F.lit(0.0), lambda a, b: a + b)

    def step(at: Column, i: Column) -> Column:
        left, own = wanted - at["left"], area(i)
        a, b = F.element_at(schedule, i), F.element_at(schedule, i + 1)
        # left = a x + (b - a) x^2 / 2, solved for x in a form that also holds for a = b
        x = 2 * left / F.greatest(a + F.sqrt(F.greatest(a * a + 2 * (b - a) * left, F.lit(0.0))), F.lit(1e-12))
        here = (at["time"] < 0) & ((left <= own) | (i == steps))
        return F.struct((at["left"] + own).alias("left"), F.when(here, (i - 1 + F.least(x, F.lit(1.0))) / steps).otherwise(at["time"]).alias("time"))

    return F.aggregate(F.sequence(F.lit(1), steps), start, step)["time"]


def plan_mix(
    docs: DataFrame,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """What the mix takes of every document: one row per row of ``docs`` (doc_id, source, text).

    ``copies`` lists (position, words) for each time that the document occurs; position runs
    from 0 to 1 over the run. Each source delivers its target to the word, so its last document may
    occur in part; ``taken`` sums the words. Equal input gives equal output. Null and empty
    texts have size 0 and never occur. Repeated rows count like different documents. Columns
    named in ``keep`` are passed on.

    Running sums are split: first over buckets of a source, then within a bucket, so a
    source that holds most rows is spread over many tasks.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sizes = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("order"), *keep))
    buckets = max(1, sizes.count() // BUCKET_ROWS)
    sizes = sizes.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    per_bucket = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"), F.count("*").alias("n"))
    sources = per_bucket.groupBy("source").agg(F.sum("bucket_size").alias("source_size"), F.sum("n").alias("n_docs"))
    targets = source_targets(sources, schedules, max_passes).drop("n_docs")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_bucket.select("source", "bucket", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("bucket_start"))
    targets = targets.withColumnRenamed("source", "_target_of")
    starts = starts.join(targets, F.col("source").eqNullSafe(F.col("_target_of"))).drop("_target_of")
    starts = starts.withColumnsRenamed({"source": "_source", "bucket": "_bucket"})
    placed = sizes.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
    within = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size", *keep).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("bucket_start") + F.sum("size").over(within) - F.col("size")
    placed = placed.withColumn("start", start).withColumn("due", F.round("target").cast("long"))

    def copy(i: Column) -> Column:
        at = F.col("start") + i * F.col("source_size")
        words = F.greatest(F.least(F.col("due") - at, F.col("size")), F.lit(0))
        return F.struct((at + words / 2).alias("middle"), words.cast("long").alias("words"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), copy), lambda c: c["words"] > 0)
    timed = F.transform("copies", lambda c: F.struct(due_time(c["middle"] / F.col("due"), F.col("schedule")).alias("position"), c["words"].alias("words")))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda a, c: a + c["words"])
    return placed.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), timed.alias("copies"), "order", *keep
    )


def mix_report(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document, in the order of first use; unused documents come last."""
    planned = plan_mix(docs)
    first = F.when(F.size("copies") > 0, F.col("copies")[0]["position"])
    return planned.withColumn("position", first).orderBy(F.asc_nulls_last("position"), "order", "doc_id").drop("order")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` in training order, each as often as it occurs.

    Documents stay whole here: the one that a source takes in part occurs if at least half
    of it is taken. Repeated rows and rows without a doc_id count like all others.
    """
    numbered = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    planned = plan_mix(numbered, keep=["_row"], **options).select("_row", "size", F.explode("copies").alias("copy"))
    used = planned.where(F.col("copy.words") * 2 >= F.col("size")).select("_row", F.col("copy.position").alias("_position"))
    return numbered.join(used, "_row").orderBy("_position", "doc_id", "_row").select(*docs.columns)
