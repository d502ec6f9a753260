"""Packing documents into training sequences next to their lexical neighbours.

A sequence starts with a seed document. An inverted index with BM25 scores
returns the unused documents that share most with it, and these fill the
window, best first; the one that no longer fits is cut, and its rest seeds the
next sequence. The index is sharded: documents are ordered by a term that
tells their subject, and each stretch of the order gets an index of its own.
Term statistics are those of the whole corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from sheetstar.llm.tables import written

TOKENIZER = "word_bpe_49k.json"
WINDOW = 4096
# Tokens of one index shard; a longer document has a shard by itself.
SHARD_TOKENS = 1 << 20
# Words whose tokens a task remembers, and the longest of them in bytes.
CACHED_WORDS, LONGEST_CACHED = 1 << 19, 64
# A control character that text hardly ever has; it parts words that are encoded together.
MARK, WORDS_AT_ONCE = "\x01", 200
# Punctuation that closes words; an apostrophe may begin a token with the letters after it.
CLOSING = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Rows whose words are held at once.
ROWS_AT_ONCE = 1024
# BM25: how soon repeated terms saturate, and how much a document's length counts.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Neighbours ranked at a time.
FIRST_NEIGHBOURS = 32


@lru_cache(maxsize=1)
def _encoder(model: str) -> tuple[Tokenizer, dict[str, bytes]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task already
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True  # names of special tokens are ordinary text here
    return tokenizer, {}


def _encode_words(words: list[str], tokenizer: Tokenizer, kind: np.dtype) -> Iterator[bytes]:
    """The ids of each word. Words are encoded a few hundred at a time with a mark between them."""
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    groups = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
    lines = tokenizer.encode_batch_fast([f" {MARK} ".join(g) for g in groups], add_special_tokens=False)
    for group, line in zip(groups, lines, strict=True):
        ids = np.array(line.ids, kind)
        ends = np.flatnonzero(ids == mark[0])
        if len(mark) == 1 and len(ends) == len(group) - 1:
            packed, size = ids.tobytes(), kind.itemsize
            starts = [0, *((ends + 1) * size).tolist()]
            yield from map(packed.__getitem__, map(slice, starts, [*(ends * size).tolist(), len(packed)]))
        else:  # a word holds the mark itself
            for encoded in tokenizer.encode_batch_fast(group, add_special_tokens=False):
                yield np.array(encoded.ids, kind).tobytes()


def _ids_of(words: list[str], model: str, kind: np.dtype) -> list[bytes]:
    """The ids of distinct words; each is encoded once, apart from the punctuation that closes it, and remembered."""
    tokenizer, known = _encoder(model)
    if len(known) > CACHED_WORDS:
        known.clear()
    new = [w for w in words if w not in known]
    closed = {}
    for word in new:
        stem = word.rstrip(CLOSING)
        if len(stem) < len(word) and stem.isascii() and stem.isalpha():
            closed[word] = stem, word[len(stem):]
    plain = {p for pair in closed.values() for p in pair}.union(w for w in new if w not in closed)
    plain = [w for w in plain if w not in known]
    known.update(zip(plain, _encode_words(plain, tokenizer, kind), strict=True))
    known.update((w, known[stem] + known[end]) for w, (stem, end) in closed.items())
    ids = list(map(known.__getitem__, words))
    for word in {*new, *plain}:
        if len(word) > LONGEST_CACHED:
            del known[word]
    return ids


def encode(texts: pa.Array, model: str, kind: np.dtype) -> list[bytes]:
    """Token ids of whole texts as numbers of type ``kind``; null has none.

    The tokenizer must ignore case, drop white space, and never join tokens
    across white space or between a letter and the punctuation after it.
    """
    # Both functions go by ASCII rules only.
    rows = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = rows.flatten().dictionary_encode()
    ids = _ids_of(words.dictionary.to_pylist(), model, kind)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // kind.itemsize
    of_word = words.indices.to_numpy()
    size = sizes[of_word]
    ends = np.concatenate([[0], np.cumsum(size)])
    shift = (np.cumsum(sizes) - sizes)[of_word] - ends[:-1]
    line = np.frombuffer(b"".join(ids), kind)[np.arange(ends[-1]) + np.repeat(shift, size)].tobytes()
    first = rows.offsets.to_numpy()
    cuts = (ends[first - first[0]] * kind.itemsize).tolist()
    return [line[a:b] for a, b in pairwise(cuts)]


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file; by default the one that splits at white space, in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def _tokens(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a binary column, and where each row starts and the last one ends."""
    rows = column.to_pylist()
    sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // kind.itemsize
    return np.frombuffer(b"".join(rows), kind), np.concatenate([[0], np.cumsum(sizes)])


def _terms(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (term, row) pairs by term, and how often each occurs."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs = np.sort(ids.astype(np.int64) * len(bounds) + rows)
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.zeros(0, np.int64)
    often = np.diff(np.append(first, len(pairs)))
    term, row = np.divmod(pairs[first], len(bounds))
    return term, row, often


def term_documents(tokens: DataFrame, vocabulary: int, kind: np.dtype) -> np.ndarray:
    """In how many documents each term occurs; one number per term of the tokenizer."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            term, _, _ = _terms(*_tokens(batch.column(0), kind))
            total += np.bincount(term, minlength=vocabulary)
        term = np.flatnonzero(total)
        yield pa.record_batch([pa.array(term), pa.array(total[term])], ["term", "n"])

    found = np.zeros(vocabulary, np.int64)
    counts = tokens.select("ids").mapInArrow(counted, "term long, n long")
    for r in counts.groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[r["term"]] = r["n"]
    return found


class Index:
    """BM25 over the documents of one shard."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, rarity: np.ndarray, mean_length: float):
        term, self.row, often = _terms(ids, bounds)
        length = np.diff(bounds)[self.row]
        damp = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length / mean_length)
        self.weight = rarity[term] * often * (SATURATION + 1) / (often + damp)
        self.starts = np.searchsorted(term, np.arange(len(rarity) + 1))
        self.rarity = rarity
        self.size = len(bounds) - 1

    def scores(self, query: np.ndarray) -> np.ndarray:
        """How much each document shares with the distinct terms ``query``."""
        query = query[self.rarity[query] > 0]
        start, count = self.starts[query], self.starts[query + 1] - self.starts[query]
        ends = np.cumsum(count)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - count), count)
        return np.bincount(self.row[at], self.weight[at], self.size)


def _best_first(scores: np.ndarray, unused: np.ndarray) -> Iterator[int]:
    """Unused documents with a score, by falling score and then place."""
    found = np.flatnonzero(unused & (scores > 0))
    done, ahead = 0, FIRST_NEIGHBOURS
    while done < len(found):
        # Those tied with the last one wanted come along, so ties are ordered whole.
        want = min(done + ahead, len(found))
        least = -np.partition(-scores[found], want - 1)[want - 1]
        top = found[scores[found] >= least]
        top = top[np.argsort(-scores[top], kind="stable")]
        yield from map(int, top[done:])
        done, ahead = len(top), ahead * 8


def pack(ids: np.ndarray, bounds: np.ndarray, index: Index, window: int) -> np.ndarray:
    """Rows (document, start, length, sequence, offset) that place every id of a shard once.

    All sequences are full but the last ones, whose lengths are falling powers of two.
    """
    lengths = np.diff(bounds).tolist()
    unused = np.ones(len(lengths), bool)
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = filled = 0

    def place(doc: int) -> bool:
        """Append a whole document, cut where sequences end; true if one did."""
        nonlocal sequence, filled
        unused[doc] = False
        before, at = sequence, 0
        while at < lengths[doc]:
            part = min(window - filled, lengths[doc] - at)
            pieces.append((doc, at, part, sequence, filled))
            at, filled = at + part, filled + part
            if filled == window:
                sequence, filled = sequence + 1, 0
        return sequence > before

    for doc in range(len(lengths)):
        if not unused[doc]:
            continue
        place(doc)
        seed: int | None = doc
        while seed is not None and filled:
            terms = np.unique(ids[bounds[seed]:bounds[seed + 1]])
            # The neighbour that completes the sequence seeds the next one with its rest.
            seed = next((n for n in _best_first(index.scores(terms), unused) if place(n)), None)

    done = np.array(pieces, np.int64).reshape(-1, 5)
    return np.vstack([done[done[:, 3] < sequence], _in_powers(done[done[:, 3] == sequence], filled)])


def _in_powers(tail: np.ndarray, filled: int) -> np.ndarray:
    """The pieces of an unfinished sequence, dealt to sequences whose lengths are powers of two."""
    ends = np.cumsum([1 << b for b in reversed(range(filled.bit_length())) if filled >> b & 1]).tolist()
    cut = []
    for doc, start, length, sequence, offset in tail.tolist():
        for k, (low, high) in enumerate(zip([0, *ends], ends, strict=False)):
            first, last = max(low, offset), min(high, offset + length)
            if first < last:
                cut.append((doc, start + first - offset, last - first, sequence + k, first - low))
    return np.array(cut, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, key: str, text: str, model: str, end_id: int, window: int = WINDOW,
                   shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pieces of documents in their places in training sequences.

    Each text is encoded by the tokenizer ``model`` and followed by
    ``end_id``; a null text counts as empty. A row is a piece: the ``key`` of
    its document, ``start`` (the document's ids before it), ``length``,
    ``ids`` (unsigned 32-bit, little-endian), ``doc_tokens``, ``sequence_id``
    and ``offset`` there. Each id lies in one piece. Sequences hold ``window``
    ids, or a smaller power of two at the end of a shard, so nothing is padded.
    Exact copies share most with each other and end up side by side; remove
    them first. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # a few MB
    vocabulary = Tokenizer.from_str(model).get_vocab_size()
    kind = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
    end = np.array([end_id], kind).tobytes()

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(i, ROWS_AT_ONCE) for i in range(0, len(texts), ROWS_AT_ONCE))
        return pa.array([ids + end for part in parts for ids in encode(part, shared.value, kind)], pa.binary())

    tokens = written(docs.select(F.col(key).alias("key"), encoded(F.col(text)).alias("ids")), "tokens")
    size = tokens.agg(F.count(F.lit(1)), F.sum(F.octet_length("ids"))).first()
    n_docs, n_tokens = size[0], (size[1] or 0) // kind.itemsize
    mean_length = n_tokens / max(n_docs, 1)
    n_with = term_documents(tokens, vocabulary, kind)
    # A term that half of all documents hold says nothing about any of them.
    rarity = np.maximum(0, np.log((n_docs - n_with + 0.5) / (n_with + 0.5)))
    # The best subject term occurs in about as many documents as a shard has.
    fit = np.abs(np.log(np.maximum(n_with, 0.5) * mean_length / shard_tokens + 1e-9))
    place_of = np.argsort(np.argsort(fit, kind="stable")).astype(np.int32)

    @F.arrow_udf("int")
    def subject(column: pa.Array) -> pa.Array:
        ids, bounds = _tokens(column, kind)
        return pa.array(np.minimum.reduceat(place_of[ids], bounds[:-1]))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 40
        for table in _shards(batches, shard_tokens * kind.itemsize):
            ids, bounds = _tokens(table["ids"], kind)
            pieces = pack(ids, bounds, Index(ids, bounds, rarity, mean_length), window)
            doc, start, length, sequence, offset = pieces.T
            first = bounds[doc] + start
            yield pa.record_batch([
                table["key"].combine_chunks().take(pa.array(doc)), pa.array(start), pa.array(length),
                pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(first, first + length, strict=True)],
                         pa.binary()),
                pa.array(np.diff(bounds)[doc]), pa.array(sequence + next_sequence), pa.array(offset),
            ], ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            next_sequence += int(sequence.max()) + 1

    placed = tokens.withColumn("subject", subject("ids")).withColumn("turn", F.xxhash64("key"))
    near = placed.repartitionByRange("subject", "turn").sortWithinPartitions("subject", "turn", "key", "ids")
    schema = T.StructType([tokens.schema["key"]]).add("start", "long").add("length", "long").add("ids", "binary")
    for name in ("doc_tokens", "sequence_id", "offset"):
        schema.add(name, "long")
    return near.select("key", "ids").mapInArrow(packed, schema).withColumnRenamed("key", key)


def _shards(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.Table]:
    """Neighbouring rows whose ids take ``most_bytes``, or little more."""
    held: list[pa.RecordBatch] = []
    n_held = 0
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch["ids"]).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = int(sizes[at - 1]) if at else 0
            until = min(int(np.searchsorted(sizes, before + most_bytes - n_held)) + 1, batch.num_rows)
            held.append(batch.slice(at, until - at))
            n_held, at = n_held + int(sizes[until - 1]) - before, until
            if n_held >= most_bytes:
                yield pa.Table.from_batches(held)
                held, n_held = [], 0
    if held:
        yield pa.Table.from_batches(held)
