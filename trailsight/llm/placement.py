"""Placement of rows on shards by a filled lookup table.

Each shard has its own order of preference over the slots of a table whose size is prime. The shards take
turns, each claiming the first slot of its order that is free, until the table is full. A key's hash names a
slot, and the slot names the shard. Shards get equal shares within one slot, and adding or removing a shard
moves few other keys.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsight.llm.columns import unused_name

SLOTS = 65537  # prime, and far more than there are shards


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot. The table's size bounds the work, whatever the data."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shard names must be different, and between one and the number of slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    digests = [hashlib.sha256(s.encode()).digest() for s in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while free:
        for i in range(min(len(shards), free)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + skip[i]) % slots
            owner[at[i]] = i
            free -= 1
    return owner


def place_rows(df: DataFrame, shards: list[str], key_cols: list[str], slots: int = SLOTS, shard_col: str = "shard") -> DataFrame:
    """``df`` with ``shard_col``, the shard of each row.

    Rows with equal keys get the same shard; null is a key like any other. Every row stays, and a column of
    that name is replaced. The broadcast table has ``slots`` rows.
    """
    slot, name = unused_name(df, "_slot"), unused_name(df, "_shard")
    table = df.sparkSession.createDataFrame(list(enumerate(shards[i] for i in fill_slots(shards, slots))), f"`{slot}` bigint, `{name}` string")
    placed = df.withColumn(slot, F.pmod(F.xxhash64(*key_cols), F.lit(slots).cast("long"))).join(F.broadcast(table), slot)
    return placed.withColumn(shard_col, F.col(name)).drop(slot, name)
