"""Where jobs keep intermediate and scratch outputs.

On a cluster, staged outputs must live in shared storage. The library uses the
folder the session names as its checkpoint directory (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``). Only a local-mode session without one gets
a fresh folder of its own under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; staged jobs need storage every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trigon-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one job output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Iterative jobs call this each round, so a lost executor recomputes at most one
    round and the plan does not grow with the number of rounds. A written table is
    used rather than ``DataFrame.checkpoint()``: the read-back relation carries no
    constraints from the plan that made it (a checkpoint keeps them, and they pile
    up over many rounds until planning dominates), and the data is computed once
    instead of once for the action and again for the checkpoint files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "lineage")
    df.write.parquet(path)
    return spark.read.parquet(path)


class RoundTable:
    """The current table of an iterative job, in the shared checkpoint folder.

    Each round saves its result here, which cuts the lineage as ``cut_lineage`` does. Once a
    round's table is complete, the one before it is deleted, so disk use does not grow with
    the rounds. Only folders that this object wrote are deleted.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path: str | None = None

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the current table and read it back; the previous one can't be read after."""
        path = scratch_path(self._spark, "round")
        df.write.parquet(path)
        if self._path is not None:
            fs, previous = _fs(self._spark, self._path)
            fs.delete(previous, True)
        self._path = path
        return self._spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished: its ``_SUCCESS`` marker exists."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``, sorted; empty if ``path`` does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def publish(spark: SparkSession, finished: str, target: str) -> None:
    """Move the finished folder ``finished`` to the new path ``target`` in one rename.

    Readers see either no ``target`` or all of it. The parent of ``target`` is
    created if needed; an existing ``target`` is an error.
    """
    fs, src = _fs(spark, finished)
    _, dst = _fs(spark, target)
    if fs.exists(dst):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {finished} to {target}")


VERSION_PREFIX = "version="


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new Parquet version under ``root`` and return its path.

    Versions are named so that they sort by creation time. A version counts only
    once its write has committed, so readers switch from the previous version to
    this one as a whole; a failed write leaves the previous version current.
    """
    path = new_version_path(root)
    df.write.mode("errorifexists").parquet(path)
    return path


def new_version_path(root: str) -> str:
    """An unused path for a new version under ``root``; it counts once ``mark_done`` has marked it."""
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version under ``root``, or None."""
    names = [n for n in child_dirs(spark, root) if n.startswith(VERSION_PREFIX)]
    for name in reversed(names):
        path = f"{root.rstrip('/')}/{name}"
        if is_committed(spark, path):
            return path
    return None


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the table under ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)


BATCH_PREFIX = "batch="


def batch_attempt_path(root: str, batch_id: int) -> str:
    """A new attempt folder for micro-batch ``batch_id`` of a batch log under ``root``."""
    return f"{root.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}/attempt-{uuid.uuid4().hex}"


BASE_PREFIX = "base="


def _first_committed(spark: SparkSession, folder: str) -> str | None:
    for attempt in child_dirs(spark, folder):
        if is_committed(spark, f"{folder}/{attempt}"):
            return f"{folder}/{attempt}"
    return None


def latest_base(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """``(batch_id, path)`` of the newest committed compaction covering batches up to ``batch_id``.

    Only bases that cover batches before ``before`` count, so a batch never reads a
    base that already includes it.
    """
    best = None
    for name in child_dirs(spark, root):
        if not name.startswith(BASE_PREFIX):
            continue
        covered = int(name[len(BASE_PREFIX):])
        if before is not None and covered >= before:
            continue
        path = _first_committed(spark, f"{root.rstrip('/')}/{name}")
        if path is not None and (best is None or covered > best[0]):
            best = (covered, path)
    return best


def committed_batches(spark: SparkSession, root: str, before: int | None = None, after: int | None = None) -> list[str]:
    """One committed attempt per micro-batch of the batch log under ``root``, in batch order.

    A batch that was cut short and run again may have several attempts; the first
    committed one is its output, so a replayed batch is never counted twice.
    ``before`` keeps only batches with a lower id and ``after`` only those with a
    higher one.
    """
    paths = []
    for name in child_dirs(spark, root):
        if not name.startswith(BATCH_PREFIX):
            continue
        batch_id = int(name[len(BATCH_PREFIX):])
        if (before is not None and batch_id >= before) or (after is not None and batch_id <= after):
            continue
        path = _first_committed(spark, f"{root.rstrip('/')}/{name}")
        if path is not None:
            paths.append(path)
    return paths


def log_parts(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """The folders holding a batch log's content: the newest compaction, then the batches after it."""
    base = latest_base(spark, root, before)
    if base is None:
        return committed_batches(spark, root, before)
    return [base[1], *committed_batches(spark, root, before, after=base[0])]


def base_attempt_path(root: str, batch_id: int) -> str:
    """A new attempt folder for a compaction of a batch log covering batches up to ``batch_id``."""
    return f"{root.rstrip('/')}/{BASE_PREFIX}{batch_id:012d}/attempt-{uuid.uuid4().hex}"


def batch_done(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether micro-batch ``batch_id`` already has a committed attempt under ``root``."""
    folder = f"{root.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}"
    return any(is_committed(spark, f"{folder}/{a}") for a in child_dirs(spark, folder))


def mark_done(spark: SparkSession, path: str) -> None:
    """Write the ``_SUCCESS`` marker of a folder whose parts were written separately."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    fs.create(p, False).close()
