"""Consistent assignment of rows to shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table. The
shards take turns, each claiming its most preferred slot that is still free, until the
table is full. All shards therefore own nearly the same number of slots, and adding or
removing a shard moves few slots besides those it gains or loses. A row's key hashes to
a slot and the slot names the shard, so placing a row is one lookup in a broadcast
table whose size depends on the table size alone, never on the data.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime well above 100 slots for each of a few hundred shards, so that shares differ by under 1%.
TABLE_SIZE = 65_537


def _digest(name: str, use: str) -> int:
    return int.from_bytes(hashlib.sha256(f"{use}:{name}".encode()).digest()[:8], "big")


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def lookup_table(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that owns each slot.

    ``table_size`` must be a prime no smaller than the number of shards: only then does
    every stride visit each slot, and every shard get one.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and differ")
    if not _is_prime(table_size) or table_size < len(shards):
        raise ValueError(f"table_size {table_size} must be a prime of at least {len(shards)}")
    nearest = [_digest(s, "start") % table_size for s in shards]
    strides = [_digest(s, "stride") % (table_size - 1) + 1 for s in shards]
    owner = [-1] * table_size
    free = table_size
    while free:
        for shard, stride in enumerate(strides):
            if not free:
                break
            slot = nearest[shard]
            while owner[slot] >= 0:
                slot = (slot + stride) % table_size
            owner[slot] = shard
            nearest[shard] = (slot + stride) % table_size
            free -= 1
    return owner


def slots(spark: SparkSession, shards: Sequence[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """The lookup table as rows of ``slot`` and ``shard`` (its name)."""
    owners = F.from_json(F.lit(json.dumps(lookup_table(shards, table_size))), "array<int>")
    names = F.array(*[F.lit(s) for s in shards])
    return (
        spark.range(1)
        .select(F.posexplode(owners).alias("slot", "owner"))
        .select("slot", F.element_at(names, F.col("owner") + 1).alias("shard"))
    )


def assign_shards(
    df: DataFrame,
    key: str,
    shards: Sequence[str],
    table_size: int = TABLE_SIZE,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard`` added; both replace columns of those names.

    Rows with equal keys share a shard. A key that holds a large part of all rows would
    overfill its shard: name columns that vary within it in ``spread_by``, which are then
    hashed along with the key. A null key is spread over all shards by the other columns
    (maps excepted), as it says nothing about what belongs together. An empty ``df`` gives
    an empty result.
    """
    plain = df.drop("slot", "shard") if key not in ("slot", "shard") else df
    others = [F.col(f"`{f.name}`") for f in plain.schema.fields if f.name != key and "map<" not in f.dataType.simpleString()]
    keyed = F.xxhash64(F.col(key), *[F.col(c) for c in spread_by])
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*others)).otherwise(keyed) if others else keyed
    placed = plain.withColumn("slot", F.pmod(hashed, F.lit(table_size)).cast("int"))
    return placed.join(F.broadcast(slots(df.sparkSession, shards, table_size)), "slot").select(*plain.columns, "slot", "shard")
