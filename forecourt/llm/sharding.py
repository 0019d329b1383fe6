"""Place rows on shards through a lookup table that shards fill in turns.

Every shard has its own preference order over the slots of a table of prime
size: a starting slot and a step, both from a hash of its name.  The shards
take turns; each claims the next slot in its order that is still free, until
the table is full.  All shards so hold the same number of slots (give or take
one), and when a shard joins or leaves, few slots change hands, so few rows
move.  A row is placed in constant time: hash its key to a slot, read the slot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A prime, and at least a hundred times the usual number of shards, which keeps
# the shards' sizes within one per cent of each other.  It also bounds what is
# broadcast: one short row for each slot, whatever the input.
TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The number of the shard that owns each slot.  ``size`` must be prime, so
    that every step reaches every slot."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and differ")
    if len(shards) > size:
        raise ValueError(f"{len(shards)} shards need a table larger than {size}")
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"table size {size} is not prime")
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        place.append(int.from_bytes(digest[:8], "big") % size)
        step.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1)
    owner = [-1] * size
    free = size
    while True:
        for k in range(len(shards)):
            while owner[place[k]] >= 0:
                place[k] = (place[k] + step[k]) % size
            owner[place[k]] = k
            free -= 1
            if not free:
                return owner


def assign_shards(rows: DataFrame, keys: Sequence[str | Column], shards: Sequence[str],
                  size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard`` (a name from ``shards``).

    Equal keys share a shard, so give keys that tell rows apart where one value
    may hold a large part of them (the document id rather than its source).  A
    null is a key like any other.  Columns already called ``slot`` or
    ``shard`` are replaced.  The rows are neither shuffled nor collected.
    """
    names = F.array(*[F.lit(s) for s in shards])
    owners = ",".join(map(str, fill_table(shards, size)))
    table = (rows.sparkSession.range(1)
             .select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "_owner"))
             .select("slot", F.element_at(names, F.col("_owner").cast("int") + 1).alias("shard")))
    placed = rows.withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int"))
    return placed.drop("shard").join(F.broadcast(table), "slot").select(
        *[c for c in rows.columns if c not in ("slot", "shard")], "slot", "shard")
