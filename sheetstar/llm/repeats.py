"""Removing text that occurs earlier in the corpus, by merged Burrows-Wheeler columns.

Every string of ``SPAN`` bytes has an anchor: its ``GRAM``-byte piece with the
smallest hash. Equal strings have equal anchors, so all that can repeat meets
where the anchors are gathered, and a corpus of any size falls into small,
independent collections of pieces of text, aligned at their anchors.

In such a collection the pieces are ordered by what follows the anchor. The
bytes before a column, read in that order, are its Burrows-Wheeler column; a
stable counting sort by them refines the interleave of all pieces to the
order one column further left. Suffixes are never sorted again. Neighbours
in the order with a common prefix of ``SPAN`` bytes form a repeated interval, of
which all but the earliest occurrence are removed.

A passage that very many texts share has an anchor at its edge with another
piece in nearly each of them. Such a crowd is not put into one collection:
its strings are compared one by one, by hash, wherever that hash sends them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetstar.llm.tables import free_name, written

SPAN = 100
# Long enough to be repeated by chance only rarely, in a corpus of any size.
GRAM = 32
# Anchors that a string can have: GRAM-byte pieces in it.
PLACES = SPAN - GRAM + 1
WIDTH = PLACES - 1 + SPAN
# Bytes of text whose anchors are looked for at once.
CHUNK = 1 << 18
# Bytes of text whose pieces are held at once while they are gathered.
SLICE = 1 << 22
# Pieces of text that are ordered at once. An anchor with more is a crowd.
ROWS = 50_000
# Pieces of crowds whose strings are held at once while they are gathered.
CROWD_PIECES = 2000
# 64-bit words of the bitmaps that describe anchors, 4 MB each at any scale.
# When they fill up, more text is gathered in vain; none is missed.
BITMAP_WORDS = 1 << 19

# (hash of the anchor, first and last string that has it, place of the anchor)
Anchors = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0x7F4A7C15))
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(29))


def find_anchors(text: np.ndarray, valid: np.ndarray) -> Anchors:
    """Runs of strings with a common anchor; ``valid`` tells the places at which a string begins."""
    h = text.astype(np.uint64)
    for ahead in (1, 2, 4, 8, 16):
        h = _mixed(h[:-ahead], h[ahead:])
    least = h
    for ahead in (1, 2, 4, 8, 16, 32, PLACES - 64):
        least = np.minimum(least[:-ahead], least[ahead:])
    new = np.ones(len(least), bool)  # the leftmost smallest gram is another one than before
    new[1:] = (least[1:] != least[:-1]) | (h[:len(least) - 1] == least[:-1]) | ~valid[:-1]
    first = np.flatnonzero(new & valid)
    bounds = np.flatnonzero(new | ~valid)
    after = np.append(bounds, len(least))[np.searchsorted(bounds, first, side="right")]
    at = np.empty(len(first), np.int64)
    for i in range(0, len(first), 4096):
        part = first[i:i + 4096]
        at[i:i + 4096] = part + (h[part[:, None] + np.arange(PLACES)] == least[part, None]).argmax(axis=1)
    return least[first], first, after - 1, at


def _chunks(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, list[tuple[int, int, int]]]]:
    """Texts in chunks of about CHUNK bytes: the bytes, where strings begin, and (place, text, offset) of the parts.

    Parts of a long text overlap, so that each string lies whole in one part.
    """
    held: list[bytes] = []
    parts: list[tuple[int, int, int]] = []
    size = 0
    for i, text in enumerate(texts):
        for offset in range(0, len(text) - SPAN + 1, CHUNK):
            piece = text[offset:offset + CHUNK + SPAN - 1]
            parts.append((size, i, offset))
            held.append(piece)
            size += len(piece)
            if size >= CHUNK:
                yield _chunk(held, parts)
                held, parts, size = [], [], 0
    if held:
        yield _chunk(held, parts)


def _chunk(held: list[bytes], parts: list[tuple[int, int, int]]) -> tuple[bytes, np.ndarray, list]:
    text = b"".join(held)
    valid = np.zeros(len(text) - SPAN + 1, bool)
    for piece, (place, _, _) in zip(held, parts, strict=True):
        valid[place:place + len(piece) - SPAN + 1] = True
    return text, valid, parts


def _bytes_of(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.large_binary()).to_pylist()]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about SLICE bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // SLICE)) + 1
        for start, end in pairwise([0, *starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per anchor of a batch: its number, and the smallest and largest hash of the pieces around it."""
    for batch in batches:
        found, hashes = [], []
        for text, valid, _ in _chunks(_bytes_of(batch)):
            anchors, first, last, _ = find_anchors(np.frombuffer(text, np.uint8), valid)
            found.append(anchors)
            hashes += [xxhash.xxh3_64_intdigest(text[i:j]) >> 1
                       for i, j in zip(first.tolist(), (last + SPAN).tolist(), strict=True)]
        if found:
            anchors, pieces = np.concatenate(found), np.array(hashes, np.int64)
            order = np.argsort(anchors)
            anchors, pieces = anchors[order], pieces[order]
            starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
            yield pa.record_batch(
                [pa.array(anchors[starts].view(np.int64)), pa.array(np.diff(np.append(starts, len(anchors)))),
                 pa.array(np.minimum.reduceat(pieces, starts)), pa.array(np.maximum.reduceat(pieces, starts))],
                ["anchor", "n", "low", "high"])


def repeated_anchors(texts: DataFrame, most: int) -> np.ndarray:
    """Bitmaps of the anchors that occur more than once, that lie in different pieces, and that have over ``most``."""
    counts = texts.select("text").mapInArrow(_count_anchors, "anchor long, n long, low long, high long")
    often = counts.groupBy("anchor").agg(
        F.sum("n").alias("n"), (F.min("low") != F.max("high")).alias("differ")).where("n > 1")
    word = F.col("anchor").bitwiseAND(F.lit(BITMAP_WORDS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("anchor", 58).cast("int"))
    words = often.groupBy(word.alias("word")).agg(
        F.bit_or(bit).alias("often"), F.bit_or(F.when(F.col("differ"), bit).otherwise(F.lit(0))).alias("differ"),
        F.bit_or(F.when(F.col("n") > most, bit).otherwise(F.lit(0))).alias("crowded"),
    ).toArrow()
    bitmaps = np.zeros((3, BITMAP_WORDS), np.uint64)
    for bitmap, name in zip(bitmaps, ("often", "differ", "crowded"), strict=True):
        bitmap[words["word"].to_numpy()] = words[name].to_numpy().view(np.uint64)
    return bitmaps


def _has(bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    word = bitmap[(anchors & np.uint64(BITMAP_WORDS - 1)).astype(np.int64)]
    return (word >> (anchors >> np.uint64(58))) & np.uint64(1) == 1


# Without a piece, what has the same anchor and mark is equal as a whole.
PIECES = "anchor long, mark long, key long, row long, start long, end long, lead int, piece binary"
# (key, start, row, anchor, end, lead, whether the anchor's pieces differ, whether they are a crowd)
Place = tuple[int, int, int, int, int, int, bool, bool]


def _joined(extents: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Extents (row, start, end) with those that touch made one."""
    extents.sort()
    for i, (row, start, end) in enumerate(extents):
        if i and row == last[0] and start <= last[2]:
            last = (row, last[1], max(end, last[2]))
            continue
        if i:
            yield last
        last = (row, start, end)
    if extents:
        yield last


def _earliest(pieces: Iterable[tuple[bytes, Place]], repeats: list[tuple[int, int, int]]) -> list[tuple[bytes, Place]]:
    """The earliest of equal pieces; the extents of the others are added to ``repeats``."""
    earliest: dict[bytes, Place] = {}
    found = []
    for piece, new in pieces:
        old = earliest.setdefault(piece, new)
        if new[:2] < old[:2]:
            earliest[piece], new, old = new, old, new
        if new[:2] > old[:2]:
            repeats.append((new[2], new[1], new[4]))
        elif new is not old:  # rows with the same key: neither comes first
            found.append((piece, new))
    return found + list(earliest.items())


def _pieces(batch: pa.RecordBatch, bitmaps: np.ndarray) -> Iterator[tuple[bytes, Place]]:
    """The pieces around repeated anchors."""
    often, differ, crowded = bitmaps
    keys, rows = batch.column("key").to_pylist(), batch.column("row").to_pylist()
    for text, valid, parts in _chunks(_bytes_of(batch)):
        anchors, first, last, at = find_anchors(np.frombuffer(text, np.uint8), valid)
        some = _has(often, anchors)
        anchors, first, last, at = anchors[some], first[some], last[some], at[some]
        owner = np.searchsorted([p for p, _, _ in parts], first, side="right") - 1
        for a, i, j, p, o, d, c in zip(
                anchors.view(np.int64).tolist(), first.tolist(), (last + SPAN).tolist(), at.tolist(),
                owner.tolist(), _has(differ, anchors).tolist(), _has(crowded, anchors).tolist(), strict=True):
            place, document, offset = parts[o]
            start = i - place + offset
            yield text[i:j], (keys[document], start, rows[document], a, start + j - i, p - i, d, c)


def _strings(pieces: list[tuple[bytes, Place]]) -> Iterator[tuple[bytes, Place]]:
    """Each string of the pieces, as a piece of its own."""
    for piece, (key, start, row, anchor, _, _, differ, crowded) in pieces:
        for i in range(len(piece) - SPAN + 1):
            yield piece[i:i + SPAN], (key, start + i, row, anchor, start + i + SPAN, 0, differ, crowded)


def _piece_batch(table: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 6 + [pa.int32(), pa.binary()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*table, strict=True), kinds, strict=True)],
                           [c.split()[0] for c in PIECES.split(", ")])


def _gather(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function: texts -> pieces around repeated anchors.

    Of equal pieces in a slice the earliest goes on; the others repeat it as
    a whole, so only their extents are passed on, without a ``lead``. That keeps
    what a very common passage sends to one place small. Where an anchor lies
    in equal pieces everywhere, the piece itself is left out. Where it has a
    crowd of different ones, their strings go on in the same way, each under
    its own hash.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            repeats: list[tuple[int, int, int]] = []
            found = _earliest(_pieces(batch, shared.value), repeats)
            table = [(a, 0, key, row, start, end, lead, piece if differ else None)
                     for piece, (key, start, row, a, end, lead, differ, crowded) in found if not (differ and crowded)]
            crowds = sorted((f for f in found if f[1][6] and f[1][7]), key=lambda f: f[1][3])
            for i in range(0, len(crowds), CROWD_PIECES):
                strings = []
                for string, (key, start, row, _, end, lead, _, _) in _earliest(
                        _strings(crowds[i:i + CROWD_PIECES]), repeats):
                    anchor, mark = np.frombuffer(xxhash.xxh3_128_digest(string), np.int64).tolist()
                    strings.append((anchor, mark, key, row, start, end, lead, None))
                yield _piece_batch(strings)
                repeats = list(_joined(repeats))
            table += [(row, 0, None, row, start, end, None, None) for row, start, end in _joined(repeats)]
            if table:
                yield _piece_batch(table)

    return gather


def repeated_strings(pieces: list[bytes], lead: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Which strings of aligned pieces occur in an older piece: [piece, column], string by first byte.

    ``lead`` is the number of bytes before a piece's anchor, ``age`` rises with
    the order of occurrence.
    """
    edge = PLACES - 1
    padded = b"".join((b"\0" * (edge - n) + p).ljust(WIDTH, b"\0") for p, n in zip(pieces, lead.tolist(), strict=True))
    matrix = np.frombuffer(padded, np.uint8).reshape(len(pieces), WIDTH)
    begin = edge - lead
    end = begin + np.fromiter(map(len, pieces), np.int64, len(pieces)) - SPAN
    repeated = np.zeros((len(pieces), PLACES), bool)
    columns = np.ascontiguousarray(matrix[:, :edge].T)
    order = np.argsort(np.ascontiguousarray(matrix[:, edge:]).view(f"S{SPAN}").ravel(), kind="stable")
    for column in range(edge, -1, -1):
        if column < edge:
            order = order[np.argsort(columns[column][order], kind="stable")]
        own = order[(begin[order] <= column) & (column <= end[order])]
        if len(own) < 2:
            continue
        strings = matrix[own, column:column + SPAN]
        starts = np.flatnonzero(np.append(True, (strings[1:] != strings[:-1]).any(axis=1)))
        oldest = np.repeat(np.minimum.reduceat(age[own], starts), np.diff(np.append(starts, len(own))))
        repeated[own, column] = age[own] > oldest
    return repeated


def _merged(table: pa.Table) -> pa.RecordBatch:
    """Repeated extents among all pieces of some anchors."""
    key, row, start, lead = (table[c].to_numpy() for c in ("key", "row", "start", "lead"))
    by_age = np.lexsort((start, key))
    later = (np.diff(key[by_age]) != 0) | (np.diff(start[by_age]) != 0)
    age = np.empty(len(key), np.int64)
    age[by_age] = np.append(0, np.cumsum(later))
    lead = lead.astype(np.int64)
    repeated = repeated_strings(table["piece"].to_pylist(), lead, age)
    change = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (piece, first), (_, after) = np.nonzero(change == 1), np.nonzero(change == -1)
    origin = start[piece] + lead[piece] - (PLACES - 1)
    return pa.record_batch([pa.array(row[piece]), pa.array(origin + first), pa.array(origin + after - 1 + SPAN)],
                           ["row", "start", "end"])


def _later(batch: pa.RecordBatch, oldest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted pieces that are equal as a whole aren't the earliest, and the last one's earliest.

    ``oldest`` is what the batch before gave: anchor, mark, key and start.
    """
    places = np.column_stack([batch.column(c).to_numpy() for c in ("anchor", "mark", "key", "start")])
    places = np.concatenate([oldest, places])
    new = np.append(True, (places[1:, :2] != places[:-1, :2]).any(axis=1))
    first = places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    return (places != first).any(axis=1)[len(oldest):], first[-1:]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces sorted by anchor, mark and age -> repeated extents (row, start, end)."""
    held: list[pa.RecordBatch] = []
    oldest = np.empty((0, 4), np.int64)
    for batch in batches:
        known = batch.filter(batch.column("lead").is_null())
        if known.num_rows:
            yield known.select(["row", "start", "end"])
        batch = batch.filter(batch.column("lead").is_valid())
        whole = batch.filter(batch.column("piece").is_null())
        if whole.num_rows:
            again, oldest = _later(whole, oldest)
            yield whole.filter(pa.array(again)).select(["row", "start", "end"])
        held.append(batch.filter(batch.column("piece").is_valid()))
        if sum(b.num_rows for b in held) >= ROWS:
            table = pa.Table.from_batches(held)
            edges = np.flatnonzero(np.diff(table["anchor"].to_numpy())) + 1
            ready = int(edges[-1]) if len(edges) else 0  # the last anchor may go on in the next batch
            held = table.slice(ready).to_batches()
            if ready:
                yield _merged(table.slice(0, ready))
    if sum(b.num_rows for b in held):
        yield _merged(pa.Table.from_batches(held))


def _without(texts: pa.Array, extents: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(texts.to_pylist(), extents.to_pylist(), strict=True):
        data = (text or "").encode()
        kept, reach, n = [], 0, 0
        for span in spans or ():
            if span["start"] > reach or n == 0:
                kept.append(data[reach:span["start"]])
                n += 1
            reach = max(reach, span["end"])
        kept.append(data[reach:])
        left = b"".join(kept)
        rows.append((len(data), len(data) - len(left), n, left))
    kinds = [pa.int64()] * 3 + [pa.binary()]
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      ["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, key: str, text: str, most_pieces: int = ROWS) -> DataFrame:
    """Per row of ``docs``, the UTF-8 bytes left without strings of SPAN bytes that occur earlier.

    Earlier means in a row with a smaller ``key`` (a whole number; null comes
    last) or further ahead in a row with the same key. Returns ``key``,
    n_bytes, n_removed, n_spans (removed runs) and ``kept``, which may cut a
    character. Null counts as empty; repeated rows get the same result.
    Anchors with over ``most_pieces`` pieces are compared string by string.
    """
    row = F.xxhash64(F.col(key), F.col(text), F.length(text)).alias("row")
    last = F.lit((1 << 63) - 1)
    texts = docs.select(F.coalesce(F.col(key).cast("long"), last).alias("key"), row, F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(repeated_anchors(texts, most_pieces))
    pieces = texts.mapInArrow(_gather(shared), PIECES)
    extents = pieces.repartition("anchor").sortWithinPartitions("anchor", "mark", "key", "start").mapInArrow(
        _merge, "row long, start long, end long")
    extents = written(extents.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("extents")), "repeated-extents")
    name = free_name(docs, "_found")
    without = F.arrow_udf(_without, "n_bytes long, n_removed long, n_spans long, kept binary")
    return docs.select(F.col(key), F.col(text).alias("text"), row).join(extents, "row", "left").withColumn(
        name, without("text", "extents")).select(key, f"{name}.*")
