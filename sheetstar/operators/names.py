"""Searching for many names at once: the nearest spelling, and names that texts mention.

Neither compares every text with every name. Both look up candidates by a
piece that a match must share with the name, and check only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Edits up to which neighbours are found through shared pieces.
NEAR_EDITS = 2
# Names that one task compares at a time with a text that has no near neighbour.
BLOCK_NAMES = 1000
LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"


def _piece(text: str, size: Column, place: Column, shift: Column) -> Column:
    """The ``place``-th of NEAR_EDITS + 1 even pieces of a name of ``size`` characters, ``shift`` further on."""
    start = F.floor(place * size / (NEAR_EDITS + 1)).cast("int")
    stop = F.floor((place + 1) * size / (NEAR_EDITS + 1)).cast("int")
    inside = (start + shift >= 0) & (stop + shift <= F.length(text))
    return F.when(inside, F.substring(F.col(text), start + shift + 1, stop - start))


def _closest(pairs: DataFrame) -> DataFrame:
    best = F.min(F.struct(F.levenshtein("text", "name").alias("distance"), "name"))
    return pairs.groupBy("text").agg(best.alias("best")).select(
        "text", F.col("best.name").alias("suggestion"), F.col("best.distance").alias("distance"))


def nearest_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """text, suggestion and distance: the name with the fewest single-character edits to each text.

    ``texts`` has a column text, ``names`` a column name; both are read more
    than once. Ties go to the smallest name. Repeated, null and empty names
    don't count; without any other name, suggestion and distance are null.

    Of a name's NEAR_EDITS + 1 pieces one survives NEAR_EDITS edits, at most
    that many places away, so an equality join on pieces finds every near
    name. The texts left over are compared with all names, block by block.
    """
    texts = texts.select("text").where("text is not null").distinct()
    names = names.select("name").where("name != ''").distinct()
    places = F.explode(F.sequence(F.lit(0), F.lit(NEAR_EDITS)))
    keys = ["size", "place", "piece"]
    parts = names.withColumn("size", F.length("name")).withColumn("place", places).withColumn(
        "piece", _piece("name", F.col("size"), F.col("place"), F.lit(0)))
    length = F.length("text")
    windows = texts.withColumn(
        "size", F.explode(F.sequence(F.greatest(length - NEAR_EDITS, F.lit(1)), length + NEAR_EDITS))
    ).withColumn("place", places).withColumn(
        "shift", F.explode(F.sequence(F.lit(-NEAR_EDITS), F.lit(NEAR_EDITS)))
    ).withColumn("piece", _piece("text", F.col("size"), F.col("place"), F.col("shift")))
    pairs = windows.select("text", *keys).where("piece is not null").distinct().join(parts, keys)
    near = _closest(pairs).where(F.col("distance") <= NEAR_EDITS)

    blocks = -(-names.count() // BLOCK_NAMES)
    if not blocks:
        return texts.select("text", F.lit(None).cast("string").alias("suggestion"),
                            F.lit(None).cast("int").alias("distance"))
    block = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int")
    blocked = names.groupBy(block.alias("block")).agg(F.collect_list("name").alias("block_names"))
    rest = texts.join(near, "text", "left_anti").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    far = _closest(rest.join(blocked, "block").select("text", F.explode("block_names").alias("name")))
    return near.unionByName(far)


def mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs (text, name) where the text holds the name with no letter or digit directly around it.

    ``texts`` has a column text, ``names`` a column name. Each pair comes once.
    Every word of a mentioned name is a word of the text, so a name is looked
    up by its longest word, and only texts with that word are searched. Names
    without a letter or digit are searched in every text. Null and empty names
    don't count.
    """
    def words(text: str) -> Column:
        return F.regexp_extract_all(F.col(text), F.lit(f"({LETTER_OR_DIGIT}+)"), 1)

    longest = F.array_max(F.transform(words("name"), lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]
    by_word = names.select("name").where("name != ''").distinct().withColumn("word", F.coalesce(longest, F.lit("")))
    found = texts.select("text").distinct().withColumn(
        "word", F.explode(F.array_distinct(F.array_append(words("text"), F.lit("")))))
    quoted = F.concat(F.lit(r"\Q"), F.replace(F.col("name"), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = F.concat(F.lit(f"(?<!{LETTER_OR_DIGIT})"), quoted, F.lit(f"(?!{LETTER_OR_DIGIT})"))
    return found.join(by_word, "word").where(
        F.contains("text", "name") & F.regexp_like("text", alone)).select("text", "name")
