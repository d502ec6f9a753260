"""Benchmark decontamination by winnowing, in DataFrame functions only.

A text is a row of word hashes. Of every ``MARKS_WINDOW`` neighbouring
``GRAM``-word hashes the smallest is kept as a mark, so two texts that share
``SPAN = GRAM + MARKS_WINDOW - 1`` consecutive words keep a common mark inside
them. Marks of documents and benchmark items are joined; each mark carries
the word hashes around it, and a hit counts where they agree over ``SPAN``
words. Overlapping hits cover longer passages.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetstar.llm.tables import written

GRAM = 4
MARKS_WINDOW = 7
SPAN = GRAM + MARKS_WINDOW - 1
# Words carried before and after a mark's own.
REACH = SPAN - GRAM
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# 64-bit words of the bitmap that tells most documents' marks from the benchmark's: 256 KB at any scale.
FILTER_WORDS = 1 << 15
# Benchmark marks up to this number (some 300 bytes each) are sent to every executor.
BROADCAST_MARKS = 200_000


def _word_hashes(text: Column) -> Column:
    """Hashes of the words: digits, letters and all beyond ASCII, A-Z lower-cased."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    hashes = F.transform(F.split(lowered, NOT_A_WORD), lambda w: F.xxhash64(w))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))  # before a first and after a last separator


def _with_next(array: str, ahead: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with the one ``ahead`` places on; the last ``ahead`` elements go."""
    left = F.greatest(F.size(array) - F.lit(ahead), F.lit(0))
    return F.zip_with(F.slice(array, F.lit(1), left), F.slice(array, F.lit(1 + ahead), left), combine)


def _in_filter(bitmap: Column, mark: Column) -> Column:
    word = F.get(bitmap, mark.bitwiseAND(F.lit(FILTER_WORDS - 1)).cast("int"))
    return F.getbit(word, F.shiftrightunsigned(mark, 58).cast("int")) == 1


def _bitmap(marks: DataFrame) -> Column:
    """The marks as a constant array of FILTER_WORDS words, one bit each."""
    word = F.col("mark").bitwiseAND(F.lit(FILTER_WORDS - 1)).alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("mark", 58).cast("int"))
    words = np.zeros(FILTER_WORDS, np.int64)
    for row in marks.where("length = 0").groupBy(word).agg(F.bit_or(bit).alias("bits")).collect():
        words[row["word"]] = row["bits"]
    return F.lit(words)


def _marked(texts: DataFrame, short: list[int], bitmap: Column | None) -> DataFrame:
    """Add ``marks`` to texts with ``hashes``: array of (length, mark, start, around).

    Length 0 stands for winnowed marks; those that ``bitmap`` lacks are left
    out. For each length in ``short`` runs of so many words are marks too: all
    runs of a document, or a benchmark item (no bitmap) of exactly that length.

    Callers expand marks with an outer generator. A plain one adds a filter on
    the array's size, which the optimizer pushes below these columns by
    writing their expressions into each other.
    """
    h, g, m = F.col("hashes"), F.col("grams"), F.col("least")
    n = F.size(h)
    places = F.array().cast("array<int>")
    mix, least = (lambda a, b: F.xxhash64(a, b)), (lambda a, b: F.least(a, b))
    # Grams of 2 and 4 words, then their minima over 2, 4 and 7 places.
    texts = texts.withColumn("grams", _with_next("hashes", 1, mix)).withColumn("grams", _with_next("grams", 2, mix))
    for ahead in (1, 2, 3):
        source = "grams" if ahead == 1 else "least"
        texts = texts.withColumn("least", _with_next(source, ahead, least))
    wanted = F.array_distinct(m)
    if bitmap is not None:
        wanted = F.filter(wanted, lambda mark: _in_filter(bitmap, mark))
    texts = texts.withColumn("wanted", wanted)
    # With nulls on both ends, the words around a gram are one slice.
    gap = F.lit(None).cast("long")
    texts = texts.withColumn("padded", F.when(
        (F.size("wanted") > 0) | F.lit(bool(short)),
        F.concat(F.array(*[gap] * REACH), h, F.array(*[gap] * (SPAN - 1)))))
    # The leftmost smallest gram of a window is a new one if the smallest value changed, or if it left the window.
    changes = F.filter(
        F.when(F.size("wanted") > 0, F.sequence(F.lit(0), F.size(m) - F.lit(1))).otherwise(places),
        lambda i: ((i == 0) | (F.get(m, i) != F.get(m, i - F.lit(1)))
                   | (F.get(g, i - F.lit(1)) == F.get(m, i - F.lit(1))))
        & F.array_contains("wanted", F.get(m, i)))
    kept = F.transform(changes, lambda i: (
        i + F.array_position(F.slice(g, i + F.lit(1), MARKS_WINDOW), F.get(m, i)) - F.lit(1)).cast("int"))

    def entry(length: int, mark: Column, i: Column) -> Column:
        return F.struct(
            F.lit(length).alias("length"), mark.alias("mark"), i.alias("start"),
            F.slice("padded", i + F.lit(1), SPAN + REACH).alias("around"))

    marks = [F.transform(kept, lambda i: entry(0, F.get(g, i), i))]

    def whole_run(length: int) -> Callable[[Column], Column]:
        return lambda i: entry(length, F.xxhash64(*[F.get(h, i + F.lit(k)) for k in range(length)]), i)

    for length in short:
        fits = n == length if bitmap is None else n >= length
        starts = F.when(fits, F.sequence(F.lit(0), n - F.lit(length))).otherwise(places)
        marks.append(F.transform(starts, whole_run(length)))
    return texts.withColumn("marks", F.concat(*marks)).drop("grams", "least", "padded", "wanted")


def _benchmark_marks(benchmark: DataFrame, item: str, text: str) -> tuple[DataFrame, list[int]]:
    """Distinct marks with the items that hold them, and the lengths of items below SPAN words."""
    items = written(
        benchmark.select(F.col(item).cast("string").alias("item"), _word_hashes(F.col(text)).alias("hashes")),
        "benchmark-words")
    lengths = items.select(F.size("hashes").alias("n")).where(F.col("n").between(1, SPAN - 1)).distinct()
    short = sorted(r["n"] for r in lengths.collect())  # nine values at most
    marks = _marked(items, short, None).select("item", F.inline_outer("marks")).where(
        F.col("mark").isNotNull())
    marks = marks.groupBy("length", "mark", "around").agg(F.collect_set("item").alias("items"))
    return written(marks.withColumnRenamed("around", "item_around"), "benchmark-marks"), short


def _agreeing(ours: Column, theirs: Column, places: list[int]) -> Column:
    """How many places agree before the first that doesn't."""
    count = F.lit(len(places))
    for done, place in reversed(list(enumerate(places))):
        same = F.coalesce(F.get(ours, F.lit(place)) == F.get(theirs, F.lit(place)), F.lit(False))
        count = F.when(~same, F.lit(done)).otherwise(count)
    return count


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Words of each document that lie in a benchmark passage of SPAN words.

    An item with fewer words, but at least one, is a passage as a whole.
    Returns one row per row of ``docs``: its ``key``, ``text_hash``, n_words,
    n_hit and items (array of the ids found, as sorted strings). Null and
    empty texts have no words; rows with equal key and text get equal results;
    items with a null id count as hits but aren't listed, items with equal ids
    are listed once.
    """
    items, short = _benchmark_marks(benchmark, item, item_text)
    few = items.limit(BROADCAST_MARKS + 1).count() <= BROADCAST_MARKS
    texts = docs.select(
        F.col(key).alias("key"), F.xxhash64(F.col(text), F.length(text)).alias("text_hash"),
        _word_hashes(F.col(text)).alias("hashes"))
    # Counted here: rows of single marks must not carry the whole text along.
    texts = texts.withColumn("n_words", F.size("hashes"))
    # One entry of length -1 stands for the row itself, so that texts without a hit stay.
    itself = F.array(F.struct(
        F.lit(-1).alias("length"), F.xxhash64("key", "text_hash").alias("mark"), F.lit(0).alias("start"),
        F.array().cast("array<bigint>").alias("around")))
    marks = _marked(texts, short, _bitmap(items)).select(
        "key", "text_hash", "n_words", F.inline_outer(F.concat("marks", itself)))
    found = marks.join(F.broadcast(items) if few else items, ["length", "mark"], "left")

    ours, theirs = F.col("around"), F.col("item_around")
    centre = F.slice(ours, REACH + 1, GRAM) == F.slice(theirs, REACH + 1, GRAM)
    before = _agreeing(ours, theirs, list(range(REACH - 1, -1, -1)))
    after = _agreeing(ours, theirs, list(range(REACH + GRAM, SPAN + REACH)))
    run = F.when(F.col("length") > 0, F.col("length")).otherwise(before + F.lit(GRAM) + after)
    start = F.when(F.col("length") > 0, F.col("start")).otherwise(F.col("start") - before)
    is_hit = F.col("items").isNotNull() & F.when(
        F.col("length") > 0, F.lit(True)).otherwise(centre & (run >= SPAN))
    hit = F.when(is_hit, F.struct(start.alias("start"), (start + run).alias("end")))
    spans = (
        found.where((F.col("length") == -1) | is_hit)
        .select("key", "text_hash", "n_words", (F.col("length") == -1).cast("long").alias("row"),
                hit.alias("span"), F.when(is_hit, F.col("items")).alias("items"))
        .groupBy("key", "text_hash", "n_words")
        .agg(F.sum("row").alias("rows"), F.collect_set("span").alias("spans"),
             F.collect_set("items").alias("items"))
    )
    covered = F.aggregate(
        F.sort_array("spans"),
        F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["reach"], x["end"]).alias("reach"),
            (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["reach"], x["start"]))).alias("n")),
        lambda s: s["n"])
    return spans.select(
        F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row"),
        F.col("key").alias(key), "text_hash", F.col("n_words").cast("long").alias("n_words"),
        covered.cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"),
    ).drop("row")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    hit = find_contamination(docs, benchmark, key, text, item, item_text).where("n_hit > 0")
    hit = hit.select(F.col(key).alias("_key"), "text_hash").distinct()
    same = F.col(key).eqNullSafe(F.col("_key")) & (
        F.xxhash64(F.col(text), F.length(text)) == F.col("text_hash"))
    return docs.join(hit, same, "left_anti")
