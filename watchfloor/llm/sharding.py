"""Even and stable sharding through a permutation-filled lookup table (Eisenbud et al., NSDI 2016)."""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537

# Keeps the broadcast table under 64 MB.
MAX_TABLE_SIZE = 2_000_003


def build_lookup_table(
    shards: int | Sequence[int], size: int = TABLE_SIZE
) -> list[int]:
    """The shard that owns each slot. ``shards`` is their number, or their ids.

    The shards take turns, and each claims the first free slot in its own order of preference. Their
    slot counts therefore differ by at most one. A shard's order depends on nothing but its id and
    ``size``, so adding or removing a shard moves few slots between the others.
    """
    ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"size must be a prime of at most {MAX_TABLE_SIZE}, got {size}"
        )
    if not 1 <= len(ids) <= size:
        raise ValueError(
            f"A table of {size} slots takes 1 to {size} shards, got {len(ids)}"
        )
    owners: dict[int, int] = {}
    for shard, preferences in islice(
        cycle([(shard, _slot_permutation(shard, size)) for shard in ids]), size
    ):
        owners[next(slot for slot in preferences if slot not in owners)] = shard
    return [owners[slot] for slot in range(size)]


def assign_shards(
    rows: DataFrame,
    shards: int | Sequence[int],
    key: str = "doc_id",
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Add each row's ``slot`` and ``shard``, with one hash and one probe of the broadcast table and no shuffle.

    The key is hashed as text, so its integer type does not matter. Rows with equal keys share a
    shard, and so do rows with a null key; no other column is read. Existing ``slot`` and ``shard``
    columns are replaced. An empty table gives an empty result.
    """
    owners = F.split(
        F.lit(",".join(map(str, build_lookup_table(shards, size)))), ","
    ).cast("array<int>")
    table = rows.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(owners).alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)).cast("int")
    slotted = rows.withColumn("slot", slot).drop("shard")
    return slotted.join(F.broadcast(table), slotted["slot"] == table["slot"]).drop(
        table["slot"]
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, with one subfolder per shard.

    Rebalancing lets several tasks write a shard that is too large for one.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Steps through all slots, because every step is coprime to a prime size."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    first = int.from_bytes(digest[:8], "big") % size
    step = int.from_bytes(digest[8:16], "big") % (size - 1) + 1
    return (position % size for position in count(first, step))
