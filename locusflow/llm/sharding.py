"""Balanced, stable shard assignment using Maglev consistent hashing (Eisenbud et al. 2016).

Each shard has its own preference list over the slots of a prime-sized lookup table, and the shards
take turns claiming their next preferred free slot. Slot counts therefore differ by at most one, and
adding or removing a shard reassigns few rows besides its own. The table depends only on the shard
IDs, never on the data. Assigning a row takes one hash and one lookup in the JVM.
"""

import hashlib
import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    row_number,
    split,
    struct,
    xxhash64,
)

# Limits the broadcast lookup table to about 50 MB.
MAX_SLOTS = 1 << 21

_MIN_SLOTS = 10_000
_SLOTS_PER_SHARD = 100

Shards = int | Mapping[int, float]


def _next_prime(start: int) -> int:
    return next(
        n
        for n in count(max(2, start))
        if all(n % d for d in range(2, math.isqrt(n) + 1))
    )


def _slot_preferences(shard: int, n_slots: int, seed: int) -> Iterator[int]:
    """Yield slots in preference order. ``n_slots`` is prime, so any step visits every slot."""
    digest = hashlib.sha256(f"{seed}:{shard}".encode()).digest()
    offset = int.from_bytes(digest[:16])
    step = int.from_bytes(digest[16:]) % (n_slots - 1) + 1
    return (slot % n_slots for slot in count(offset % n_slots, step))


def build_lookup_table(
    shards: Shards, min_slots: int | None = None, seed: int = 0
) -> list[int]:
    """Build the lookup table that maps each slot to a shard.

    ``shards`` is a shard count or a mapping from shard ID to a positive weight; higher weights get
    more slots. The table size is the smallest prime >= ``min_slots``, which by default allows at
    least 100 slots per shard. Set it explicitly if the shard count may grow past 100, because
    resizing the table remaps all rows.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError("there must be shards, and their weights must be positive")
    n_slots = _next_prime(min_slots or max(_MIN_SLOTS, _SLOTS_PER_SHARD * len(weights)))
    if not len(weights) <= n_slots <= MAX_SLOTS:
        raise ValueError(
            f"the table needs a slot per shard, and may have {MAX_SLOTS} at most"
        )

    preferences = {shard: _slot_preferences(shard, n_slots, seed) for shard in weights}
    turn_heap = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
    slot_to_shard: dict[int, int] = {}
    while len(slot_to_shard) < n_slots:
        _, shard, n_turns = turn_heap[0]
        slot_to_shard[next(s for s in preferences[shard] if s not in slot_to_shard)] = (
            shard
        )
        heapq.heapreplace(
            turn_heap, ((n_turns + 1) / weights[shard], shard, n_turns + 1)
        )
    return [slot_to_shard[slot] for slot in range(n_slots)]


def _hash_key(key: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed), *(col(name).cast("string") for name in key))


def assign_shards(
    df: DataFrame,
    shards: Shards = 64,
    key: Sequence[str] = ("doc_id",),
    min_slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add a ``shard`` column without a shuffle. See ``build_lookup_table``.

    The shard depends only on the ``key`` columns cast to string, so rows with equal keys, including
    duplicates and rows with null keys, share a shard. An existing ``shard`` column is replaced, and
    all other columns are preserved. Empty input returns no rows.
    """
    slot_to_shard = build_lookup_table(shards, min_slots, seed)
    id_array = split(lit(",".join(map(str, slot_to_shard))), ",").cast("array<int>")
    lookup = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(id_array).alias("slot", "shard")
    )
    slot = pmod(_hash_key(key, seed), len(slot_to_shard)).cast("int")
    with_slot = df.drop("shard").select(struct("*").alias("row"), slot.alias("slot"))
    return with_slot.join(broadcast(lookup), "slot").select("row.*", "shard")


def sort_by_shard(df: DataFrame, seed: int = 0) -> DataFrame:
    """Sort rows by ``shard``, then in a seeded pseudorandom order, using one shuffle.

    Rows are partitioned on a hash of all columns, so a large shard spans many partitions even if
    its rows share one key. Duplicate rows, such as a document sampled twice by a mix, share a
    partition but are scattered within it so that they do not end up in the same training batch.
    """
    aliases = [
        "shard" if name == "shard" else f"_{i}" for i, name in enumerate(df.columns)
    ]
    hashed = df.toDF(*aliases).withColumn("draw", _hash_key(aliases, seed))
    copy_number = row_number().over(Window.partitionBy("shard", "draw").orderBy("draw"))
    return (
        hashed.repartitionByRange("shard", "draw")
        .withColumn("place", xxhash64("draw", copy_number))
        .sortWithinPartitions("shard", "place")
        .select(*aliases)
        .toDF(*df.columns)
    )


def write_shards(df: DataFrame, path: str, seed: int = 0) -> DataFrame:
    """Write Parquet files partitioned by shard (``shard=N``) to ``path``, which must not exist.

    Returns the rows read back from ``path``. Empty shards have no folder.
    """
    sort_by_shard(df, seed).write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
