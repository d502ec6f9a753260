"""Mixing sources to target weights.

Every source gets an exact quota of equal blocks of words. A splitting tree
halves the output shards again and again and deals the quotas of all sources
to the halves by a multivariate hypergeometric draw, so each output shard
has its exact share and a random composition. A source's documents lie on a
line of words in random order; its blocks are consecutive pieces of that
line, so no two shards draw the same piece, and a source that is wanted more
than once starts again from the line's beginning. The mix takes a document
once for each dealt block that its middle lies in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetstar.llm.tables import free_name

WORD = r"[^\x20\x09-\x0D]+"
# Pieces of a source's word line that are ordered in parallel.
LINE_RANGES = 1024
# Blocks that an output shard receives on average.
BLOCKS_PER_SHARD = 1024


def word_count(text: Column) -> Column:
    """Words between white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, no source above ``most`` times its size.

    What a full source can't take is shared again among the others, by
    weight. A source of size 0 gets 0.
    """
    targets = [0.0] * len(sizes)
    open_, rest = {i for i, s in enumerate(sizes) if s > 0}, float(total)
    while open_:
        level = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i] if full else level * weights[i])
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's blocks to ``shards`` output shards; one row per shard.

    Row sums differ by one at most per level of the tree, column sums are
    the quotas.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    first = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(first, left, rng), split_quotas(quotas - first, shards - left, rng)])


def mix_sources(docs: DataFrame, source: str, size: str, order: list[str],
                weight_of: Callable[[int], float], share: float = 1.5, most: int = 2,
                shards: int = 16, seed: int = 42) -> DataFrame:
    """Add source_size, target and draws to each row of ``docs``.

    ``weight_of`` gives the weight of the n-th source in code point order,
    null last. All sources together get ``share`` times the corpus, each at
    most ``most`` times its own size. ``draws`` lists where the document goes:
    one output shard and a random position in it for each dealt block that
    takes it, none if it is left out. A source's words come within one
    document of its target. ``order`` names columns that tell rows apart;
    rows equal in all of them are interchangeable. A row of size 0 is drawn
    with its neighbours; a source without words gives nothing. The result
    doesn't depend on how rows are stored.

    One row per source passes through the driver to share out the quotas.
    """
    spark = docs.sparkSession
    key, part, at, before, cuts = (free_name(docs, n) for n in ("_source", "_part", "_at", "_before", "_cuts"))
    keyed = docs.withColumn(key, F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")))
    # The hash is the random order; its top bits cut the line into ranges.
    mixed = F.xxhash64(F.lit(seed), *order)
    placed = keyed.withColumn(at, mixed).withColumn(
        part, F.shiftrightunsigned(F.col(at), 64 - (LINE_RANGES - 1).bit_length()).cast("int"))

    ranges = placed.groupBy(key, part).agg(F.sum(size).alias(before))
    totals = [(r[key], r["n"]) for r in ranges.groupBy(key).agg(F.sum(before).alias("n")).collect()]
    totals.sort(key=lambda r: (r[0] == "", r[0]))
    sizes = [n for _, n in totals]
    targets = fill_targets(sizes, [weight_of(i) for i in range(len(sizes))], share * sum(sizes), most)
    words = sum(targets) / (shards * BLOCKS_PER_SHARD)
    quotas = np.array([max(1, round(t / words)) if t else 0 for t in targets], dtype=np.int64)
    # A source's blocks are dealt to the shards in turn: shard i takes those before the i-th cut, in words.
    dealt = split_quotas(quotas, shards, np.random.default_rng(seed)).cumsum(axis=0)
    ends = dealt * (np.array(targets) / np.maximum(quotas, 1))
    sources = spark.createDataFrame(
        [(k, n, t, ends[:, i].tolist()) for i, ((k, n), t) in enumerate(zip(totals, targets, strict=True))],
        f"`{key}` string, source_size long, target double, `{cuts}` array<double>",
    )

    running = Window.partitionBy(key).orderBy(part)
    starts = ranges.withColumn(before, F.sum(before).over(running) - F.col(before)).join(sources, key)
    line = Window.partitionBy(key, part).orderBy(at, *order).rowsBetween(Window.unboundedPreceding, 0)
    docs = placed.drop("source_size", "target", "draws").withColumn(at, F.sum(size).over(line) - F.col(size))

    def shard(turn: Column) -> Column:
        """The shard that was dealt the block around the document's middle; ``shards`` if none was."""
        middle = turn * F.col("source_size") + F.col(before) + F.col(at) + F.col(size) / F.lit(2)
        return F.size(F.filter(F.col(cuts), lambda end: end <= middle))

    dealt_to = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda turn: F.struct(
        shard(turn).alias("shard"), F.xxhash64(F.lit(seed), turn, *order).alias("position")))
    draws = F.filter(dealt_to, lambda draw: draw["shard"] < shards)
    return docs.join(starts, [key, part]).withColumn("draws", draws).drop(key, part, at, before, cuts)
