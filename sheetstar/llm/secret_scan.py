"""Finding secrets in text by form and by chance.

Three patterns find secrets that give themselves away. Any other long token
is read by character models: how likely is it under a model of random
strings, how likely under one of ordinary words and identifiers? If the
random model is clearly ahead, the token is reported too.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetstar.llm.tables import hashed_sample

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEAST_ASSIGNED, LEAST_ACCESS = 8, 16
KINDS = ("assign", "access", "hex", "random")

# Tokens that the character models judge, and how far the random model must be ahead per character.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=-])")
LEAST_LEAD = 2.5
# Transitions that the second character's own frequency stands for.
PRIOR = 10
WORD = re.compile(r"[A-Za-z0-9+/_=-]+")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Rows from which ordinary words are learned, and random strings of each kind.
SAMPLE_ROWS = 1000
RANDOM_STRINGS = 2000

Span = tuple[int, int, str]
Model = dict[str, float]


class Models(NamedTuple):
    """Log-likelihood of each pair of neighbouring characters."""

    random: tuple[Model, ...]
    ordinary: Model


def pairs_in(strings: Iterable[str]) -> Counter[str]:
    """Neighbouring characters, the first of a string after a caret."""
    return Counter(p for s in strings for p in map("".join, zip("^" + s, s, strict=False)))


def model_of(pairs: Mapping[str, int]) -> Model:
    """Log-likelihood of each transition; the less is known of a first character, the more counts the second alone."""
    firsts: Counter[str] = Counter()
    seconds = Counter(dict.fromkeys(ALPHABET, 1))
    for pair, n in pairs.items():
        firsts[pair[0]] += n
        seconds[pair[1]] += n
    total = seconds.total()
    return {a + b: math.log((pairs.get(a + b, 0) + PRIOR * seconds[b] / total) / (firsts[a] + PRIOR))
            for a in "^" + ALPHABET for b in ALPHABET}


def random_strings() -> tuple[list[str], list[str]]:
    """Samples known to be random: digests in hexadecimal and in base 64."""
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(RANDOM_STRINGS)]
    return [d.hex() for d in digests], [base64.b64encode(d).decode().rstrip("=") for d in digests]


def patterned(text: str) -> list[Span]:
    """Spans (start, end, kind) of the three patterns, each kind without overlaps."""
    found = []
    folded = text.lower()
    if any(k in folded for k in KEYWORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def lead(token: str, models: Models) -> float:
    """Log-likelihood ratio per character of the best random model over the ordinary one."""
    pairs = list(map("".join, zip("^" + token, token, strict=False)))
    ordinary = sum(map(models.ordinary.__getitem__, pairs))
    return (max(sum(map(m.__getitem__, pairs)) for m in models.random) - ordinary) / len(token)


def find_spans(text: str | None, models: Models) -> list[Span]:
    """All spans in order. A token that touches a pattern's span is not reported again."""
    text = text or ""
    found = patterned(text)
    added = []
    starts = [start for start, _, _ in found]
    furthest = [0, *accumulate((end for _, end, _ in found), max)]  # end of the spans up to each
    for m in TOKEN.finditer(text):
        if furthest[bisect_left(starts, m.end())] <= m.start() and lead(m[0], models) > LEAST_LEAD:
            added.append((*m.span(), "random"))
    return sorted(found + added, key=lambda s: (s[0], KINDS.index(s[2]))) if added else found


def learn_models(docs: DataFrame, key: str, text: str) -> Models:
    """Random models from digests, the ordinary one from the words of SAMPLE_ROWS rows.

    Text that the patterns report is left out. Without any words all ordinary
    transitions are alike.
    """

    @F.arrow_udf("array<struct<pair string, n long>>")
    def counted(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            text = text or ""
            for start, end, _ in reversed(patterned(text)):
                text = f"{text[:start]} {text[end:]}"
            rows.append([{"pair": p, "n": n} for p, n in pairs_in(WORD.findall(text)).items()])
        return pa.array(rows, pa.list_(pa.struct([("pair", pa.string()), ("n", pa.int64())])))

    sample = hashed_sample(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key", SAMPLE_ROWS)
    pairs = sample.select(F.inline(counted("text"))).groupBy("pair").agg(F.sum("n").alias("n"))
    ordinary = {r["pair"]: r["n"] for r in pairs.collect()}  # at most the square of the alphabet
    return Models(tuple(model_of(pairs_in(s)) for s in random_strings()), model_of(ordinary))


def secret_spans(text: Column, models: Models) -> Column:
    """Array of (start, end, kind) in code points, end exclusive; empty for null and clean texts."""
    shared = SparkSession.active().sparkContext.broadcast(models)

    @F.arrow_udf("array<struct<start long, end long, kind string>>")
    def scanned(texts: pa.Array) -> pa.Array:
        rows = [[{"start": a, "end": b, "kind": k} for a, b, k in find_spans(t, shared.value)]
                for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct(
            [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))

    return scanned(text)
