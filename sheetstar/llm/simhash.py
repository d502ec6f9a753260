"""Near-duplicates by SimHash fingerprints and a binary trie joined with itself.

A fingerprint has 64 bits; two texts are linked if theirs differ in few of
them. Fingerprints are sorted, so each node of their binary trie is a range
of rows. Nodes are visited in pairs from the root down, counting the bits in
which the two paths differ, and a pair is left as soon as it has too many.

To spread the work, the bits are cut into ``budget + SHARED`` blocks: two
linked fingerprints agree in at least ``SHARED`` of them. Each choice of
blocks gives a forest in which only fingerprints with equal values there meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetstar.llm.tables import free_name, written

BITS = 64
SEED = 42
# Blocks in which two linked fingerprints are equal for certain.
SHARED = 2
# Fingerprints of one tree that a task joins at once; larger trees are split.
TREE_ROWS = 20_000
# Node pairs held at once while walking the trees.
FRONTIER = 500_000
# Shingles whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint_of(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words.

    Words lie between ASCII white space, with A-Z in lower case. A text of
    fewer than ``shingle`` words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    last = max(0, len(words) - shingle)
    ends = ends[len(words) - last - 1:]
    hashes = [xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in zip(starts, ends, strict=False)]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), COUNTED):
        part = np.array(hashes[i:i + COUNTED], np.uint64).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint as a signed 64-bit column."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint_of(t, shingle) for t in texts.to_pylist()], np.uint64)
        return pa.array(found.view(np.int64))

    return fingerprints(text)


def _walk(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
          budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked rows of trees given as sorted row ranges of ``values``."""
    stack = [(BITS - 1, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    ones: dict[int, np.ndarray] = {}
    while stack:
        bit, a0, a1, b0, b1, far = stack.pop()
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            a, b = a0[single], b0[single]
            near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= budget)
            yield a[near], b[near]
            rest = ~single
            a0, a1, b0, b1, far = a0[rest], a1[rest], b0[rest], b1[rest], far[rest]
        if not len(a0):
            continue
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            for cut in (slice(None, half), slice(half, None)):
                stack.append((bit, a0[cut], a1[cut], b0[cut], b1[cut], far[cut]))
            continue
        if bit not in ones:
            is_one = (values >> np.uint64(bit)) & np.uint64(1)
            ones[bit] = np.concatenate([[0], np.cumsum(is_one, dtype=np.int64)])
        up = ones[bit]
        a, b = a1 - (up[a1] - up[a0]), b1 - (up[b1] - up[b0])
        own = (a0 == b0) & (a1 == b1)
        children = [(a0, a, b0, b, far), (a, a1, b, b1, far), (a0, a, b, b1, far + 1), (a, a1, b0, b, far + 1)]
        kept = []
        for i, (c0, c1, d0, d1, f) in enumerate(children):
            keep = (c1 > c0) & (d1 > d0) & (f <= budget)
            keep &= ~((c0 == d0) & (c1 - c0 == 1) & (d1 - d0 == 1))
            if i == 3:
                keep &= ~own
            kept.append([x[keep] for x in (c0, c1, d0, d1, f)])
        stack.append((bit - 1, *(np.concatenate(x) for x in zip(*kept, strict=True))))


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; every set is named by its smallest row."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (up := parent[parent])).any():
            parent[:] = up


def links_in(trees: np.ndarray, values: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near values of each tree: pairs (value, smallest value of its set).

    ``trees`` numbers the tree of each value; rows are sorted by both. The
    pairs are fewer than the values, however many of these are near each other.
    """
    edge = np.flatnonzero(np.diff(trees)) + 1
    starts, ends = np.concatenate([[0], edge]), np.concatenate([edge, [len(trees)]])
    several = ends - starts > 1
    parent = np.arange(len(values))
    for a, b in _walk(values, starts[several], ends[several], budget):
        _unite(parent, a, b)
    child = np.flatnonzero(parent != np.arange(len(values)))
    return values[child], values[parent[child]]


def _join_trees(budget: int):
    """Arrow batches sorted by tree and value -> links; a tree is joined once its last row is here."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def linked(final: bool) -> Iterator[pa.RecordBatch]:
            tree, part, value = (np.concatenate(x) for x in zip(*held, strict=True))
            new = (np.diff(tree) != 0) | (np.diff(part) != 0)
            whole = len(tree) if final else (int(np.flatnonzero(new)[-1]) + 1 if new.any() else 0)
            held[:] = [] if final else [(tree[whole:], part[whole:], value[whole:])]
            if whole:
                number = np.concatenate([[0], np.cumsum(new[:whole - 1])])
                a, b = links_in(number, value[:whole], budget)
                yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if batch.num_rows:
                columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("tree", "part", "value")]
                held.append((columns[0], columns[1], columns[2].view(np.uint64)))
                if sum(len(h[0]) for h in held) >= 4 * TREE_ROWS:
                    yield from linked(final=False)
        if held:
            yield from linked(final=True)

    return join


def near_links(values: DataFrame, budget: int, tree_rows: int = TREE_ROWS) -> DataFrame:
    """Links (a, b) that connect all pairs of distinct ``value`` within ``budget`` bits.

    A tree of more than ``tree_rows`` values is cut into parts by hash, and
    each pair of parts is joined in a task of its own.
    """
    blocks = budget + SHARED
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:], strict=False)]
    chosen = [sum(masks[i] for i in c) for c in combinations(range(blocks), SHARED)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    trees = values.select("value", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("value").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("tree"))
    large = trees.groupBy("tree").count().where(F.col("count") > tree_rows).select(
        "tree", F.ceil(F.col("count") / F.lit(tree_rows)).cast("int").alias("parts"))
    large = written(large, "large-trees")
    own = F.pmod(F.xxhash64("value", F.lit(7)), F.col("parts")).cast("int")
    # Part p meets part q in the task numbered by the smaller and the larger of the two.
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - F.lit(1)), lambda q: (
        F.least(own, q) * F.col("parts") + F.greatest(own, q)).cast("int"))
    dealt = trees.join(large, "tree", "left").select(
        "tree", "value", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(meets)).alias("part"))
    ordered = F.col("value").bitwiseXOR(F.lit(-(1 << 63)))  # unsigned order
    dealt = dealt.repartition("tree", "part").sortWithinPartitions("tree", "part", ordered)
    return dealt.select("tree", "part", "value").mapInArrow(_join_trees(budget), "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Components of an undirected graph: (node, root) for each node but the smallest, the root.

    Each round hangs every node's larger neighbours on its smallest one, then
    every node on its smallest neighbour, until nothing changes. The number
    of rounds grows with the logarithm of the longest path.
    """
    links = written(links.select("a", "b").where("a != b"), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        star = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        star = written(star.where("a != b").distinct(), "links")
        least = star.groupBy("a").agg(F.min("b").alias("m"))
        joined = star.join(least, "a")
        links = written(joined.select("a", F.col("m").alias("b")).union(
            joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "links")
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.shiftright(F.xxhash64("a", "b"), 16))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _row_id(key: str, text: str) -> Column:
    """Names a row by key and text; never null."""
    return F.xxhash64(F.col(key), F.col(text), F.length(text))


def _groups(docs: DataFrame, key: str, text: str, shingle: int, budget: int) -> tuple[DataFrame, DataFrame]:
    """Rows (key, value) with their fingerprint, and per fingerprint the first row of its component."""
    marked = written(docs.select(
        F.col(key).alias("key"), _row_id(key, text).alias("id"),
        fingerprint(F.col(text), shingle).alias("value")), "fingerprints")
    first = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "id"))
    values = written(marked.groupBy("value").agg(first.alias("first")), "values")
    roots = connected(near_links(values.select("value"), budget))
    known = values.join(roots, F.col("value") == F.col("node"), "left").select(
        "value", "first", F.coalesce("root", "value").alias("root"))
    smallest = known.groupBy("root").agg(F.min("first").alias("smallest"))
    return marked, written(known.join(smallest, "root").select("value", "smallest"), "components")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    budget: int = 4) -> DataFrame:
    """The fingerprint and the component of every row.

    One row per row of ``docs`` with ``key``, ``fingerprint`` (signed 64 bits)
    and ``component``, the smallest key reachable over links. Null and empty
    texts have fingerprint 0 and are linked like any other. A null key names
    a component only if all its keys are null.
    """
    marked, components = _groups(docs, key, text, shingle, budget)
    return marked.join(components, "value").select(
        F.col("key").alias(key), F.col("value").alias("fingerprint"), F.col("smallest.key").alias("component"))


def keep_one_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                  budget: int = 4) -> DataFrame:
    """``docs`` with one row of each component: that of the smallest key.

    If several rows carry that key, the smallest hash of key and text decides,
    and of rows equal in both any one stays.
    """
    row, rank = free_name(docs, "_row"), free_name(docs, "_rank")
    _, components = _groups(docs, key, text, shingle, budget)
    first = components.select(F.col("smallest.id").alias(row)).distinct()
    kept = docs.withColumn(row, _row_id(key, text)).join(first, row, "left_semi")
    same = Window.partitionBy(row).orderBy(row)
    return kept.withColumn(rank, F.row_number().over(same)).where(F.col(rank) == 1).drop(row, rank)
