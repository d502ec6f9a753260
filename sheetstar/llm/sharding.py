"""Sharding by jump consistent hashing, in column expressions only.

The shard depends on nothing but the key and the number of shards. There is
no ring or routing table, and appending a shard moves only the rows that the
new shard receives, one in ``shards + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetstar.llm.tables import free_name

# Multiplier of the published 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757
LOW_32 = 0xFFFFFFFF
# Numbering ranges per shard; shards times ranges bounds the offset table.
SLOT_RANGES = 1024


def _advance(state: Column) -> Column:
    """One jump: step the generator, then draw the next shard count at which the key moves.

    The 64-bit product wraps around, which checked integer arithmetic
    forbids, so the generator is held in two 32-bit halves.
    """
    high_factor, low_factor = MULTIPLIER >> 32, MULTIPLIER & LOW_32
    low, high = state["low"], state["high"]
    first = low.bitwiseAND(F.lit(0xFFFF)) * F.lit(low_factor)
    second = F.shiftrightunsigned(low, 16) * F.lit(low_factor)
    sum_low = first + F.shiftleft(second.bitwiseAND(F.lit(0xFFFF)), 16) + F.lit(1)
    sum_high = (
        F.shiftrightunsigned(sum_low, 32)
        + F.shiftrightunsigned(second, 16)
        + low * F.lit(high_factor)
        + high * F.lit(low_factor - (1 << 32))
    ).bitwiseAND(F.lit(LOW_32))
    drawn = F.shiftrightunsigned(sum_high, 1) + F.lit(1)
    jump = (state["next"] + F.lit(1)).cast("double") * (F.lit(float(1 << 31)) / drawn.cast("double"))
    return F.struct(
        state["next"].alias("shard"),
        F.floor(jump).cast("long").alias("next"),
        sum_low.bitwiseAND(F.lit(LOW_32)).alias("low"),
        sum_high.alias("high"),
    )


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a non-null 64-bit ``key``.

    A key takes about ln(shards) jumps and never more than ``shards``. Most
    rows end within the first short run of steps; the others go on.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def run(state: Column, steps: int) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(steps)),
            state,
            lambda s, _: F.when(s["next"] < F.lit(shards), _advance(s)).otherwise(s),
        )

    start = F.struct(
        F.lit(-1).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("next"),
        key.bitwiseAND(F.lit(LOW_32)).alias("low"),
        F.shiftrightunsigned(key, 32).alias("high"),
    )
    short = min(shards, 4 + 2 * shards.bit_length())
    if short == shards:
        return run(start, shards)["shard"].cast("int")
    return F.aggregate(
        F.array(run(start, short)),
        start,
        lambda _, s: F.when(s["next"] < F.lit(shards), run(s, shards)).otherwise(s),
        lambda s: s["shard"],
    ).cast("int")


def assign_shards(docs: DataFrame, key: str, shards: int, shard: str = "shard") -> DataFrame:
    """Add the column ``shard`` from the column ``key``.

    Keys of any type are hashed to 64 bits first. Rows with a null key all
    go to one fixed shard; equal keys always share a shard. An existing
    column named ``shard`` is replaced.
    """
    return docs.withColumn(shard, jump_shard(F.xxhash64(F.col(key)), shards))


def number_slots(docs: DataFrame, shard: str, order: list[str], shards: int, slot: str = "slot",
                 ranges: int = SLOT_RANGES) -> DataFrame:
    """Number the rows of each shard 0, 1, 2, … without gaps in the column ``slot``.

    Rows are spread over ``ranges`` hash ranges per shard and numbered inside
    each, then shifted by the count of the ranges before. Rows equal in all
    ``order`` columns are interchangeable. The offsets have at most
    ``shards * ranges`` rows, which is what makes them safe to broadcast.
    """
    part, rank, offset = (free_name(docs, n) for n in ("_range", "_rank", "_offset"))
    spread = docs.withColumn(part, F.pmod(F.xxhash64(*order, F.lit(1)), F.lit(ranges)).cast("int"))
    counts = spread.groupBy(shard, part).agg(F.count(F.lit(1)).alias(offset))
    before = Window.partitionBy(shard).orderBy(part)
    offsets = counts.withColumn(offset, F.sum(offset).over(before) - F.col(offset))
    within = Window.partitionBy(shard, part).orderBy(*order)
    return (
        spread.withColumn(rank, F.row_number().over(within) - F.lit(1))
        .join(F.broadcast(offsets), [shard, part])
        .withColumn(slot, (F.col(offset) + F.col(rank)).cast("long"))
        .drop(part, rank, offset)
    )
