"""Placing rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized
table, and the shards take turns claiming their next free slot. All shards so
own almost equally many slots, and adding or removing one shard moves few
slots besides its own. A row is placed by one hash and one lookup.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot.

    ``slots`` must be a prime of at least the number of shards, since only then
    does every stride visit all slots.
    """
    if len(set(shards)) != len(shards) or not shards:
        raise ValueError("shard names must be given and differ")
    if slots < max(2, len(shards)) or any(slots % k == 0 for k in range(2, math.isqrt(slots) + 1)):
        raise ValueError(f"{slots} is not a prime of at least {len(shards)}")
    at, stride = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % slots)
        stride.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner, free = [-1] * slots, slots
    while free:
        for k in range(len(shards)):
            while owner[at[k]] >= 0:
                at[k] = (at[k] + stride[k]) % slots
            owner[at[k]] = k
            free -= 1
            if not free:
                break
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows (slot, shard); ``slots`` rows however large the data."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.array(*[F.lit(s) for s in shards])
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard")))


def place(df: DataFrame, key: Column, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard``; columns of those names are replaced.

    Equal keys share a shard. Rows whose key is NULL have no key to share, so
    each goes where its other columns send it. Repeated rows stay and go to the
    same shard.
    """
    anything = F.xxhash64(*[df[f"`{c}`"] for c in df.columns])
    slot = F.pmod(F.when(key.isNull(), anything).otherwise(F.xxhash64(key)), F.lit(slots)).cast("int")
    return (df.withColumn("slot", slot).drop("shard")
            .join(F.broadcast(slot_table(df.sparkSession, shards, slots)), "slot"))
