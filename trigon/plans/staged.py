"""File-to-file triangle counting over folders of edge-list text.

``triangle_count_file`` is the one-pass job: edge-list text in, one line
``result<TAB>N`` out. The three ``*_job`` functions run the classic formulation
stage by stage, exchanging text between them:

1. ``pair_records_job``: edge lines to pair records ``u,v<TAB>apex``, one per
   distinct edge (apex -1) and one per wedge of forward neighbours;
2. ``edge_counts_job``: pair records to one ``result<TAB>n`` line per edge;
3. ``total_job``: the per-edge lines summed by key.

Self-loops stay in this chain, so its total is the loop-inflated number described
in ``trigon.operators.triangles.triangle_count``. ``staged_triangle_count`` is
the restartable form of the one-pass job: it keeps its stages on storage and
resumes from the finished ones after a stop.

All outputs go to new folders; an existing output folder is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.operators import edges as E
from trigon.operators import keyvalue as KV
from trigon.operators import triangles as T
from trigon.sources import text as P
from trigon.storage import child_dirs, cut_lineage, is_committed, path_exists, publish

EDGE_MARKER = -1
KEY_SLOTS = 1 << 26


def edges_from_text(spark: SparkSession, input_path: str, self_loops: str = E.SELF_LOOPS_DROP) -> DataFrame:
    """Distinct canonical edges of the edge-list text under ``input_path``; a bad id fails the job."""
    raw = P.parse_edges(P.scan_lines(spark, input_path))
    return E.distinct_edges(E.canonical_edges(raw, self_loops=self_loops))


def result_line(count: DataFrame, column: str = "n_triangles") -> DataFrame:
    """``(key, value)`` = ``('result', N)`` from a one-row count."""
    return count.select(F.lit("result").alias("key"), F.col(column).cast("long").alias("value"))


def triangle_count_file(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count the triangles of the edge-list text under ``input_path``; write ``result<TAB>N``.

    Loops are dropped; repeats and both directions count once. A bad id fails the
    job before anything is written. Returns the written record read back.
    """
    total = T.TrianglePlan(edges_from_text(spark, input_path)).count()
    P.write_key_values(result_line(total).coalesce(1), output_path)
    return P.read_key_values(spark, output_path)


def pair_records_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Stage 1: write ``u,v<TAB>apex`` pair records; return them with a null apex for edges.

    Loops are kept, so a looped vertex is its own forward neighbour. The records far outnumber
    the edges, so they are stored only once, as compressed text; those returned are made anew from the edges.
    """
    edges = cut_lineage(edges_from_text(spark, input_path, self_loops=E.SELF_LOOPS_KEEP))
    records = T.pair_records(edges)
    on_disk = records.select(
        F.concat_ws(",", "u", "v").alias("key"), F.coalesce(F.col("apex"), F.lit(EDGE_MARKER)).alias("value")
    )
    P.write_key_values(on_disk, output_path, compression="gzip")
    return records


def _slots(df: DataFrame) -> DataFrame:
    """``df`` with the place of its ``key`` among ``KEY_SLOTS`` bits, as a word of 64 bits and a bit in it."""
    slot = F.pmod(F.xxhash64("key"), F.lit(KEY_SLOTS))
    return df.withColumns({"_word": F.shiftright(slot, 6), "_bit": F.pmod(slot, F.lit(64)).cast("int")})


def records_of_edges(records: DataFrame, marked: DataFrame) -> DataFrame:
    """The ``records`` whose key may be one of the ``marked`` ones: all that are, and a few others.

    Most wedges are open, so this leaves out most records before they are shuffled. The marked keys
    are kept as bits of a table of fixed size, which is small enough to broadcast whatever their number.
    """
    words = _slots(marked).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    # a left join reads all records, and so finds bad lines, even if no key is marked
    found = _slots(records).join(F.broadcast(words), "_word", "left")
    return found.where(F.getbit(F.coalesce("_bits", F.lit(0)), F.col("_bit")) == 1).select("key", "value")


def edge_counts_from_records(records: DataFrame) -> DataFrame:
    """``(u, v, n_triangles)`` from parsed pair records: keys with a -1 are edges.

    Any value -1 reads as the edge marker, whatever ids the graph has.
    """
    per_key = records.groupBy("key").agg(
        F.bool_or(F.col("value") == EDGE_MARKER).alias("is_edge"),
        F.count_if(F.col("value") != EDGE_MARKER).cast("long").alias("n_triangles"),
    )
    ends = F.split(F.col("key"), ",", 2)
    return per_key.where("is_edge").select(
        F.get(ends, 0).try_cast("long").alias("u"), F.get(ends, 1).try_cast("long").alias("v"), "n_triangles"
    )


def edge_counts_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Stage 2: read pair records, write ``result<TAB>n`` per edge as compressed text; return ``(u, v, n_triangles)``."""
    # only lines with a minus sign can hold a marker; all lines are checked when the records are read
    signed = P.scan_lines(spark, input_path).where(F.col("value").contains("-"))
    marked = P.parse_key_values(signed).where(F.col("value") == EDGE_MARKER)
    records = records_of_edges(P.read_key_values(spark, input_path), marked)
    counts = cut_lineage(edge_counts_from_records(records))
    P.write_key_values(counts.select(F.lit("result").alias("key"), F.col("n_triangles").alias("value")), output_path, compression="gzip")
    return counts


def total_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Stage 3: sum the count lines by key, write ``key<TAB>total``; return it read back."""
    totals = KV.sum_by_key(P.read_key_values(spark, input_path))
    P.write_key_values(totals.coalesce(1), output_path)
    return P.read_key_values(spark, output_path)


def _finished_attempt(spark: SparkSession, stage_root: str) -> str | None:
    for name in child_dirs(spark, stage_root):
        path = f"{stage_root}/{name}"
        if name.startswith("attempt-") and is_committed(spark, path):
            return path
    return None


def _run_stage(spark: SparkSession, stage_root: str, build, attempt: str) -> str:
    """Path of a finished attempt of a stage, running ``build()`` into a new attempt if none finished."""
    done = _finished_attempt(spark, stage_root)
    if done is not None:
        return done
    path = f"{stage_root}/attempt-{attempt}"
    build().write.mode("errorifexists").parquet(path)
    return path


def staged_triangle_count(spark: SparkSession, input_path: str, output_path: str, work_path: str | None = None) -> DataFrame:
    """Restartable triangle count: ``result<TAB>N`` in ``output_path``, stages in ``work_path``.

    Without ``work_path`` stages lie beside the output, in a folder named after it, so the
    same input and output are all that a rerun needs to resume.

    Stages are the distinct edges, the per-edge credited counts and the total
    line. Each runs into its own attempt folder under ``work_path`` and counts as
    finished once Spark has committed it, so a run that was stopped at any point
    resumes from the finished stages, and an attempt cut short is never read.
    The total is written to a finished attempt first and then moved to
    ``output_path`` in one rename, so the output is never partial or doubled. A
    rerun after success leaves the output as it is.
    """
    work = (work_path or f"{output_path.rstrip('/')}.stages").rstrip("/")
    attempt = uuid.uuid4().hex
    if not path_exists(spark, output_path):
        edges_path = _run_stage(spark, f"{work}/edges", lambda: edges_from_text(spark, input_path), attempt)
        counts_path = _run_stage(
            spark,
            f"{work}/edge_counts",
            lambda: T.edge_triangle_counts(spark.read.parquet(edges_path)),
            attempt,
        )
        total_root = f"{work}/total"
        done = _finished_attempt(spark, total_root)
        if done is None:
            done = f"{total_root}/attempt-{attempt}"
            totals = spark.read.parquet(counts_path).agg(
                F.coalesce(F.sum("n_triangles"), F.lit(0)).cast("long").alias("n_triangles")
            )
            P.write_key_values(result_line(totals).coalesce(1), done)
        publish(spark, done, output_path)
    return P.read_key_values(spark, output_path)
