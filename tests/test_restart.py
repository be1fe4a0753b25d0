"""Jobs that must survive a stop: staged counts, repeated merges and restarted streams."""

from __future__ import annotations

import datetime
import os
from itertools import combinations

import pytest

from trigon.plans import incremental, staged
from trigon.sources.follows import follow_edge_table
from trigon.storage import child_dirs

EDGE_TEXT = ["1 2", "2 3", "3 1", "3 4", "4 5", "5 3", "4 4", "", "#comment", "6 7 9", "7 8", "8 6", "2 1"]


def brute_triangles(edges):
    adj = {}
    for u, v in edges:
        if u != v:
            adj.setdefault(u, set()).add(v)
            adj.setdefault(v, set()).add(u)
    return sum(1 for a, b, c in combinations(sorted(adj), 3) if b in adj[a] and c in adj[a] and c in adj[b])


def write_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_staged_count_fails_on_bad_id_and_writes_nothing(spark, tmp_path):
    src = str(tmp_path / "in")
    write_text(src, "a.txt", ["1 2", "x y"])
    out = str(tmp_path / "out")
    try:
        staged.triangle_count_file(spark, src, out)
        raise AssertionError("a bad id must fail the job")
    except Exception as err:
        assert "bad edge line" in str(err) or "x y" in str(err)
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))


def follow_rows():
    base = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    rows = []
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 1), (5, 5), (None, 2), (4, 2), (6, 4), (6, 2), (2, 6), (7, 1)]
    for i, (a, b) in enumerate(pairs):
        arrived = base + datetime.timedelta(days=3 * i, hours=i)
        followed = None if i == 4 else arrived - datetime.timedelta(minutes=5 * i)
        rows.append((100 + i, a, b, followed, arrived, "web", None))
    rows.append(rows[1])  # a replayed delivery, an exact copy
    rows.append((200, 2, 1, base, base + datetime.timedelta(days=40), "ios", None))  # a late re-follow
    return sorted(rows, key=lambda r: r[4])


SCHEMA = (
    "event_id long, follower_id long, followee_id long, followed_at timestamp, ingested_at timestamp, "
    "client string, context string"
)


def write_stream_files(spark, folder, rows):
    for start in range(0, len(rows), 4):
        spark.createDataFrame(rows[start : start + 4], SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_incremental_merge_twice_is_a_no_op(spark, tmp_path):
    tables = str(tmp_path / "tables")
    spark.createDataFrame(follow_rows(), SCHEMA).write.parquet(f"{tables}/follows.parquet")
    store = str(tmp_path / "store")
    split = datetime.datetime(2026, 3, 15, tzinfo=datetime.timezone.utc)
    first = incremental.incremental_triangle_count(spark, tables, store, split).collect()[0]
    versions = child_dirs(spark, store)
    second = incremental.incremental_triangle_count(spark, tables, store, split).collect()[0]
    assert child_dirs(spark, store) == versions
    assert (second.n_edges_before, second.n_triangles_before) == (first.n_edges_after, first.n_triangles_after)
    assert (second.n_edges_after, second.n_triangles_after) == (first.n_edges_after, first.n_triangles_after)
    edges = {tuple(sorted((r[1], r[2]))) for r in follow_rows() if r[1] is not None and r[2] is not None and r[1] != r[2]}
    assert first.n_triangles_after == brute_triangles(edges)


def edges_of(rows) -> set[tuple[int, int]]:
    return {tuple(sorted((r[1], r[2]))) for r in rows if r[1] is not None and r[2] is not None and r[1] != r[2]}


def arrival_date(row) -> datetime.date:
    return row[4].astimezone(datetime.timezone.utc).date()
