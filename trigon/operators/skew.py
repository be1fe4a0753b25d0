"""Joins that stay balanced when one key holds a large share of the rows.

Graph joins are keyed by vertex, and vertex frequencies are as skewed as the
degrees: in a follow graph a mass-follow bot or a celebrity can end a third of all
edges. A plain shuffle join sends every row of such a key to one task.

``hot_keys`` lists the keys that need splitting, from a table of exact frequencies (the
degree table, in practice). A task's budget is at least one part in 10,000 of the rows of all large
keys, so never more than 10,000 keys are above it, and the list can be broadcast at any data size.
``salted_join`` then spreads each hot key over ``ceil(frequency / budget)`` salts. Rows of
the large side get a salt from a hash of their other columns; rows of the small side for a
hot key are copied once per salt. Cold keys keep salt 0 and join as usual, and no row is
dropped or duplicated in the result.

The session setting ``trigon.skew.rowsPerTask`` (default 1,000,000) is the lowest budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_TASK_KEY = "trigon.skew.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000
MAX_HOT_KEYS = 10_000
#: Items that ``paired`` repeats at a time: as many text lines lie within the 32 KB that gzip looks back.
PAIRED_RUN = 128

HOT_PREFIX = "_hot_"
N_SALTS = "_n_salts"
SALT = "_salt"


def _conf_int(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value is not None else default


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def hot_keys(freq: DataFrame, keys: str | Sequence[str], freq_col: str) -> DataFrame:
    """The keys that need splitting, with their salt counts: at most ``MAX_HOT_KEYS`` rows.

    ``freq`` holds one row per key with an upper bound on how often the key occurs
    on the large side of later joins. Every key above the budget is listed. Columns are
    ``_hot_<key>`` for each key column and ``_n_salts``.
    """
    keys = _as_list(keys)
    lowest = _conf_int(freq.sparkSession, ROWS_PER_TASK_KEY, DEFAULT_ROWS_PER_TASK)
    # only the few keys above the lowest budget are summed, in the same pass
    large = freq.where(F.col(freq_col) > lowest).select(*keys, F.col(freq_col).cast("double").alias("_n"))
    share = F.sum("_n").over(Window.partitionBy()) / F.lit(MAX_HOT_KEYS)
    listed = large.withColumn("_budget", F.greatest(F.lit(float(lowest)), share)).where("_n > _budget")
    return listed.select(*[F.col(k).alias(HOT_PREFIX + k) for k in keys], F.ceil(F.col("_n") / F.col("_budget")).cast("int").alias(N_SALTS))


def fixed_hot_keys(freq: DataFrame, keys: str | Sequence[str], freq_col: str) -> DataFrame:
    """``hot_keys``, found at once: for jobs that join with the same keys again and again.

    The list has at most ``MAX_HOT_KEYS`` rows, so it can pass through the driver. Where no key is
    hot, Spark drops the joins with it from all later plans.
    """
    hot = hot_keys(freq, keys, freq_col)
    return freq.sparkSession.createDataFrame(hot.collect(), hot.schema)


def _with_hot(df: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    """Left-join the broadcast hot table; its key columns match ``keys`` by position.

    The hot table is joined as it is, without renaming, so every join against it
    plans the same broadcast and Spark reuses one exchange for all of them.
    """
    hot_cols = [c for c in hot.columns if c != N_SALTS]
    if len(hot_cols) != len(keys):
        raise ValueError(f"hot table has keys {hot_cols}, join keys are {keys}")
    cond = [F.col(k) == F.col(h) for h, k in zip(hot_cols, keys)]
    return df.join(F.broadcast(hot), cond, "left").drop(*hot_cols)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: str | Sequence[str],
    hot: DataFrame,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``big`` to ``small`` on the columns ``keys``, splitting the hot keys.

    ``small`` should hold few rows per key (one, typically); those rows are copied
    once per salt of a hot key. ``salt_by`` names columns of ``big`` whose hash
    spreads a hot key's rows over its salts; it must vary within a key. ``hot``
    comes from ``hot_keys``; its key columns match ``keys`` by position. ``how`` is
    any join type that keeps the rows of ``big`` on the left: inner, left,
    left_semi or left_anti.
    """
    return _with_salt(big, _as_list(keys), hot, salt_by).join(_salt_copies(small, _as_list(keys), hot), [*_as_list(keys), SALT], how).drop(SALT)


def _with_salt(big: DataFrame, keys: list[str], hot: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    return _with_hot(big, keys, hot).withColumn(
        SALT,
        F.when(F.col(N_SALTS).isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.col(N_SALTS)).cast("int")
        ),
    ).drop(N_SALTS)


def _salt_copies(small: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    return _with_hot(small, keys, hot).withColumn(
        SALT,
        F.explode(
            F.when(F.col(N_SALTS).isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col(N_SALTS) - F.lit(1)))
        ),
    ).drop(N_SALTS)


class PlacedTable:
    """A large table that many ``salted_join``s read: it is shuffled once, and then only the small sides are.

    Its rows stay on the executors, in memory or else on their disks, until ``close`` is called.
    """

    def __init__(self, big: DataFrame, keys: str | Sequence[str], hot: DataFrame, salt_by: Sequence[str]):
        self._keys, self._hot = _as_list(keys), hot
        by = [*self._keys, SALT]
        parts = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._rows = _with_salt(big, self._keys, hot, salt_by).repartition(parts, *by).sortWithinPartitions(*by).persist()

    def join(self, small: DataFrame, how: str = "inner") -> DataFrame:
        """The rows joined to ``small``, as ``salted_join`` does."""
        return self._rows.join(_salt_copies(small, self._keys, self._hot), [*self._keys, SALT], how).drop(SALT)

    def close(self) -> None:
        self._rows.unpersist()


def paired(items: DataFrame, key: str, item: str, hot: DataFrame) -> DataFrame:
    """``(key, first, second)``: every two items of each key once, the smaller one as ``first``.

    ``items`` has no row twice. The items of a hot key are dealt into blocks, and every two
    blocks meet in a group of their own. So each item is copied once per block, not once per task,
    and the pairs themselves never pass through a shuffle. ``hot`` comes from ``hot_keys`` of the squared number of items.

    Pairs come out in stretches that each repeat the same ``PAIRED_RUN`` items in the same order, so what is
    written of them compresses well.
    """
    blocks = F.ceil(F.sqrt(F.coalesce(F.col(N_SALTS), F.lit(1)))).cast("int")
    dealt = _with_hot(items.select(key, item), [key], hot).withColumn("_blocks", blocks).drop(N_SALTS)
    placed = dealt.withColumn("_own", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    )
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    groups = placed.groupBy(key, low.alias("_low"), high.alias("_high")).agg(
        F.array_sort(F.collect_list(F.when(F.col("_own") == low, F.col(item)))).alias("_p"),
        F.array_sort(F.collect_list(F.when(F.col("_own") == high, F.col(item)))).alias("_q"),
    )
    begins = F.sequence(F.lit(1), F.greatest(F.size("_q"), F.lit(1)), F.lit(PAIRED_RUN))
    runs = groups.withColumn("_begin", F.explode(begins)).withColumn("_q", F.slice("_q", F.col("_begin"), PAIRED_RUN))
    pairs = runs.select(key, "_low", "_high", "_q", F.explode("_p").alias("p")).select(
        key, "_low", "_high", "p", F.explode("_q").alias("q")
    )
    return pairs.where((F.col("_low") < F.col("_high")) | (F.col("p") < F.col("q"))).select(
        key, F.least("p", "q").alias("first"), F.greatest("p", "q").alias("second")
    )


def dealt_lists(rows: DataFrame, key: str, items: str, hot: DataFrame) -> DataFrame:
    """``rows`` with a column ``part``: the lists ``items`` of a hot key are split, equal items always into the same part.

    Rows without items are left out. Other keys have part 0 only.
    """
    salted = _with_hot(rows, [key], hot).withColumn(N_SALTS, F.coalesce(N_SALTS, F.lit(1)))
    part = lambda item: F.pmod(F.xxhash64(item), F.col(N_SALTS)).cast("int")
    parts = F.when(F.col(N_SALTS) > 1, F.array_distinct(F.transform(items, part))).otherwise(F.array(F.lit(0)))
    split = salted.withColumn("part", F.explode(parts))
    own = F.when(F.col(N_SALTS) > 1, F.filter(items, lambda item: part(item) == F.col("part"))).otherwise(F.col(items))
    return split.withColumn(items, own).where(F.size(items) > 0).drop(N_SALTS)


def _with_edge_salts(df: DataFrame, ends: Sequence[str], hot_vertices: DataFrame) -> DataFrame:
    """``df`` with ``_n_salts`` for the edge ``ends``: the lower salt count of its two vertices."""
    vertex = next(c for c in hot_vertices.columns if c != N_SALTS)
    counts = []
    for i, end in enumerate(ends):
        listed = hot_vertices.select(F.col(vertex).alias(f"_end_{i}"), F.col(N_SALTS).alias(f"_salts_{i}"))
        df = df.join(F.broadcast(listed), F.col(end) == F.col(f"_end_{i}"), "left").drop(f"_end_{i}")
        counts.append(F.coalesce(F.col(f"_salts_{i}"), F.lit(1)))
    return df.withColumn(N_SALTS, F.least(*counts)).drop("_salts_0", "_salts_1")


def triangle_edge_join(
    triangles: DataFrame, edge_values: DataFrame, ends: Sequence[str], hot_vertices: DataFrame, third: str
) -> DataFrame:
    """Join rows of triangles to the values of their edge ``ends``, splitting edges between hubs.

    An edge lies in no more triangles than either end has neighbours, so the list of hot
    vertices (``hot_keys`` of the degrees) is enough to split an edge that millions of
    triangles share. ``edge_values`` has one row per edge; ``third`` is the vertex opposite it.
    """
    ends = list(ends)
    n = F.col(N_SALTS)
    rows = _with_edge_salts(triangles, ends, hot_vertices).withColumn(SALT, F.pmod(F.xxhash64(third), n).cast("int")).drop(N_SALTS)
    copies = _with_edge_salts(edge_values, ends, hot_vertices).withColumn(SALT, F.explode(F.sequence(F.lit(0), n - 1))).drop(N_SALTS)
    return rows.join(copies, [*ends, SALT]).drop(SALT)
