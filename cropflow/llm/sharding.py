"""Sharding by jump consistent hashing, in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropflow.llm.tables import with_row_numbers

# A key jumps about ln(shards) times, and hardly ever more often than this.
FIRST_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to shards-1) of a key, without a table of shard positions.

    The key seeds a fixed sequence of random numbers. From bucket b it jumps to
    floor((b + 1) / r) with r uniform in (0, 1], and the last bucket below
    ``shards`` is its shard. With one more shard, a key either stays or moves
    into the new shard. A null key is a key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, step: Column) -> Column:
        r = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        moved = F.struct(
            state["next"].alias("shard"), F.floor((state["next"] + 1) / r).cast("bigint").alias("next")
        )
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, FIRST_JUMPS))), start, jump)
    if shards > FIRST_JUMPS:  # the few keys that are still below go on; each jump leads at least one bucket further
        further = F.aggregate(F.sequence(F.lit(FIRST_JUMPS + 1), F.lit(shards)), found, jump)
        found = F.when(found["next"] < shards, further).otherwise(found)
    return found["shard"].cast("int")


def shard_rows(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every row.

    ``slot`` numbers the rows of a shard from 0 without gaps. ``grown_shard``
    is the shard of the row once one more is appended. Rows with equal or null
    keys share a shard and get slots of their own. Columns of these three names
    in ``df`` are replaced; an empty table stays empty.
    """
    rows = df.drop("slot").withColumns(
        {"shard": jump_shard(F.col(key), shards), "grown_shard": jump_shard(F.col(key), shards + 1)}
    )
    return with_row_numbers(rows, ["shard"], [key], "slot")
