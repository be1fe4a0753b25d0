"""Pairs of a hub's neighbours must come from few shuffled rows, and be written once."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.graphs import edge_frame, hub_graph
from trigon.operators import triangles as T
from trigon.operators.skew import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK_KEY
from trigon.plans import staged


def shuffled_rows(df: DataFrame) -> int:
    """Rows that running ``df`` writes to shuffles."""
    df.collect()

    def below(plan) -> int:
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return below(plan.executedPlan())
        if name.endswith("QueryStageExec"):
            return below(plan.plan())
        own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
        return own + sum(below(plan.children().apply(i)) for i in range(plan.children().size()))

    return below(df._jdf.queryExecution().executedPlan())


def star(spark, n: int) -> DataFrame:
    return spark.range(1, n + 1).selectExpr("0L AS u", "id AS v")


def test_hub_wedges_need_few_copies_of_its_neighbours(spark):
    found = T.wedges(star(spark, 300))
    assert shuffled_rows(found) < 300 * 60
    assert found.distinct().count() == found.where("apex = 0 AND u < v").count() == 300 * 299 // 2


def test_hub_pair_records_need_few_copies_of_its_neighbours(spark):
    assert shuffled_rows(T.pair_records(star(spark, 300))) < 300 * 60


def test_pairs_are_counted_where_they_are_made(spark):
    found = T.pair_stats(T.pair_records(star(spark, 300), together=True))
    assert shuffled_rows(found) < 300 * 60
    assert found.where("n_wedges = 1 AND NOT is_edge").count() == 300 * 299 // 2


@pytest.mark.parametrize("seed", [1, 2])
def test_pairs_made_together_have_the_same_counts(spark, seed):
    edges = edge_frame(spark, hub_graph(seed))
    apart, together = (T.pair_stats(T.pair_records(edges, together=t)) for t in (False, True))
    assert sorted(map(tuple, together.collect())) == sorted(map(tuple, apart.collect()))


def test_open_wedges_are_left_out_before_the_shuffle(spark):
    records = spark.range(5000).selectExpr("concat(id, ',', id + 1) AS key", "7L AS value")
    edges = spark.range(10).selectExpr("concat(id, ',', id + 1) AS key", "-1L AS value")
    found = staged.records_of_edges(records.union(edges), edges)
    assert found.count() < 100
    assert {tuple(r) for r in staged.edge_counts_from_records(found).collect()} == {(i, i + 1, 1) for i in range(10)}


def test_bad_pair_records_fail_even_without_an_edge(spark, tmp_path):
    (tmp_path / "records.txt").write_text("1,2\t3\n1,2\tx\n")
    with pytest.raises(Exception, match="key/value line"):
        staged.edge_counts_job(spark, str(tmp_path / "records.txt"), str(tmp_path / "counts"))


def test_jobs_in_a_row_give_the_total_of_the_graph(spark, tmp_path):
    edges = hub_graph(2)
    (tmp_path / "edges.txt").write_text("".join(f"{u} {v}\n" for u, v in sorted(edges)))
    at = {name: str(tmp_path / name) for name in ("edges.txt", "records", "counts", "total")}
    staged.pair_records_job(spark, at["edges.txt"], at["records"])
    assert glob.glob(f"{at['records']}/*.gz")
    staged.edge_counts_job(spark, at["records"], at["counts"])
    total = staged.total_job(spark, at["counts"], at["total"]).first()
    assert total.value == T.TrianglePlan(edge_frame(spark, edges)).count().first().n_triangles


def test_pairs_of_a_hub_take_little_space_as_compressed_text(spark, tmp_path):
    """Near lines repeat the same ends, so a line of about 40 characters takes few bytes."""
    spread = spark.range(600).select(F.lit(7).cast("long").alias("u"), (F.lit(10**17) + F.pmod(F.xxhash64("id"), F.lit(10**15))).alias("v"))
    budget = spark.conf.get(ROWS_PER_TASK_KEY)
    spark.conf.set(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK))
    try:
        lines = T.wedges(spread).select(F.format_string("%d,%d\t%d", "u", "v", "apex"))
        lines.coalesce(1).write.text(str(tmp_path / "wedges"), compression="gzip")
    finally:
        spark.conf.set(ROWS_PER_TASK_KEY, budget)
    n = 600 * 599 // 2
    assert spark.read.text(str(tmp_path / "wedges")).distinct().count() == n
    size = sum(os.path.getsize(f) for f in glob.glob(f"{tmp_path}/wedges/part-*"))
    assert size < 4 * n, size / n
