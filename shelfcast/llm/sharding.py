"""Balanced, stable sharding using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. Shards claim their next free
slot in round-robin order, so their slot counts differ by at most one, and adding or removing a shard
reassigns few slots among the others. Rows are assigned using only built-in Spark functions.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.settings import require
from shelfcast.sources.tables import write_table

# Caps the size of the broadcast table, regardless of corpus size.
MAX_SLOTS = 2**21


@dataclass(frozen=True)
class ShardTable:
    """Maglev lookup table, defined by its shard ids and slot count. Allow at least 100 slots per shard."""

    shards: Sequence[int] = range(64)
    slots: int = 65537

    def __post_init__(self) -> None:
        require(
            0 < len(set(self.shards)) == len(self.shards),
            "give one or more different shards",
        )
        require(
            max(len(self.shards), 2) <= self.slots <= MAX_SLOTS,
            f"give every shard a slot, {MAX_SLOTS} at most",
        )
        require(
            all(self.slots % n for n in range(2, math.isqrt(self.slots) + 1)),
            "the table size must be prime",
        )

    def owners(self) -> list[int]:
        """Return the shard for each slot. The table size is prime, so any probe sequence visits every slot."""
        shards = sorted(self.shards)
        next_slots = []
        strides = []
        for shard in shards:
            digest = hashlib.sha256(str(shard).encode()).digest()
            next_slots.append(int.from_bytes(digest[:8]) % self.slots)
            strides.append(int.from_bytes(digest[8:16]) % (self.slots - 1) + 1)

        slot_to_shard = [None] * self.slots
        for num_assigned in range(self.slots):
            shard_idx = num_assigned % len(shards)
            while slot_to_shard[next_slots[shard_idx]] is not None:
                next_slots[shard_idx] = (
                    next_slots[shard_idx] + strides[shard_idx]
                ) % self.slots
            slot_to_shard[next_slots[shard_idx]] = shards[shard_idx]
        return slot_to_shard

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame with one (``slot``, ``shard``) row per slot."""
        slot_to_shard = F.split(F.lit(",".join(map(str, self.owners()))), ",").cast(
            "array<int>"
        )
        return spark.range(1, numPartitions=1).select(
            F.posexplode(slot_to_shard).alias("slot", "shard")
        )


def assign_shards(
    docs: DataFrame, table: ShardTable = ShardTable(), key: Column | None = None
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    The slot is a hash of ``key``, which defaults to ``doc_id``, or the text if the id is null. Equal keys,
    including nulls, map to the same shard, and a row's shard does not depend on other rows.
    """
    if key is None:
        key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    with_slots = docs.withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(table.slots)).cast("int")
    ).drop("shard")
    lookup = F.broadcast(table.rows(docs.sparkSession))
    return with_slots.join(lookup, with_slots["slot"] == lookup["slot"]).drop(
        lookup["slot"]
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    table: ShardTable = ShardTable(),
    key: Column | None = None,
) -> DataFrame:
    """Write the rows to the ``shards`` table in ``folder``, partitioned by shard, and return the table.

    Large shards are split across multiple tasks and files.
    """
    return write_table(
        assign_shards(docs, table, key).hint("rebalance", "shard"),
        folder,
        "shards",
        "shard",
    )
