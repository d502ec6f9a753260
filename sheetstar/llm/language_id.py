"""Language identification by cross-parsing.

A text is read as a chain of phrases, each the longest piece that occurs
somewhere in the labelled text of a language. The language that needs the
fewest phrases, each weighed by what it takes to point into that language's
text, wins. A suffix automaton per language finds the longest pieces in one
step per character.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetstar.llm.tables import hashed_sample

# Labelled characters learned per language, from this many rows at most.
SAMPLE_CHARS = 40_000
SAMPLE_ROWS = 100
CHARS_PER_ROW = 1000
# Texts are parsed in pieces of so many characters, many at a time.
PIECE = 1024
PIECES = 8192
UNKNOWN = "und"


def normal_form(text: str) -> str:
    """Lower-case letters, with one space for everything between them."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions (symbol: state) of each state of the automaton of all pieces of ``text``; 0 is the root."""
    step: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in text.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p != -1:
            q = step[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return step


class Transitions:
    """A hash table from (state, symbol) to the next state, looked up for whole arrays.

    It holds existing transitions only, at most three for each learned
    character, however many letters a language has.
    """

    def __init__(self, keys: np.ndarray, states: np.ndarray) -> None:
        bits = max(4, int(4 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.states = np.full(1 << bits, -1, np.int32)
        place, left = self._place(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[place[left]] < 0]
            self.keys[place[free]] = keys[free]
            left = left[self.keys[place[left]] != keys[left]]
            place[left] = (place[left] + 1) & self.mask
        self.states[place] = states

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def follow(self, keys: np.ndarray) -> np.ndarray:
        """The next state for each key; -1 where there is none."""
        keys = keys.ravel()
        place = self._place(keys)
        found = self.keys[place]
        left = np.flatnonzero((found != keys) & (found >= 0))
        while len(left):
            place[left] = (place[left] + 1) & self.mask
            found = self.keys[place[left]]
            left = left[(found != keys[left]) & (found >= 0)]
        # Where the search ended at a free place, its state is -1.
        return self.states[place]


class Parser:
    """Counts the phrases of texts against every language's labelled text."""

    def __init__(self, samples: tuple[tuple[str, str], ...]) -> None:
        self.languages = [lang for lang, _ in samples]
        texts = [normal_form(t)[:SAMPLE_CHARS] for _, t in samples]
        letters = sorted(set("".join(texts)) | {" "})
        self.codes = {ord(c): i for i, c in enumerate(letters)}
        self.other = len(letters)  # a letter that no sample has
        self.table = np.full(0x110000, self.other, np.int32)
        self.table[list(self.codes)] = list(self.codes.values())
        self.width = len(letters) + 1
        parts = [suffix_automaton(self._encoded(t)) for t in texts]
        self.roots = np.cumsum([0, *map(len, parts[:-1])]).astype(np.int64)
        # States of all languages are numbered through.
        arrows = np.array([((root + state) * self.width + c, root + to)
                           for part, root in zip(parts, self.roots.tolist(), strict=False)
                           for state, steps in enumerate(part) for c, to in steps.items()], np.int64).reshape(-1, 2)
        self.step = Transitions(arrows[:, 0], arrows[:, 1])
        self.cost = np.array([np.log2(len(t) + 2) for t in texts])

    def _encoded(self, text: str) -> np.ndarray:
        return self.table[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per text and language."""
        counts = np.zeros((len(texts), len(self.languages)), np.int64)
        owners, pieces = [], []
        for i, text in enumerate(texts):
            codes = self._encoded(text)
            for at in range(0, len(codes), PIECE):
                owners.append(i)
                pieces.append(codes[at:at + PIECE])
            if len(pieces) >= PIECES or i == len(texts) - 1:
                if pieces:
                    np.add.at(counts, np.array(owners), self._parsed(pieces))
                owners, pieces = [], []
        return counts

    def _parsed(self, pieces: list[np.ndarray]) -> np.ndarray:
        """Phrases per piece and language; all pieces advance together, character by character."""
        lengths = np.array([len(p) for p in pieces])
        order = np.argsort(-lengths, kind="stable")
        codes = np.zeros((lengths[order[0]], len(pieces)), np.int32)
        for column, i in enumerate(order):
            codes[:lengths[i], column] = pieces[i]
        alive = np.searchsorted(-lengths[order], -np.arange(len(codes)), side="left")
        roots = self.roots[:, None]
        state = np.repeat(roots, len(pieces), axis=1)
        found = np.ones(state.shape, np.int64)
        letters = np.arange(self.width)
        first = self.step.follow(roots * self.width + letters).reshape(len(roots), -1)
        first = np.where(first < 0, roots, first)
        for at, n in enumerate(alive.tolist()):
            c = codes[at, :n]
            here = self.step.follow(state[:, :n] * self.width + c).reshape(-1, n)
            ended = here < 0
            if ended.any():
                found[:, :n] += ended
                here = np.where(ended, first[:, c], here)
            state[:, :n] = here
        result = np.empty((len(pieces), len(roots)), np.int64)
        result[order] = found.T
        return result

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score: how far the second language lies behind, from 0 to 1."""
        normal = [normal_form(t or "") for t in texts]
        cost = self.phrases(normal) * self.cost
        names, scores = [], []
        for text, row in zip(normal, cost, strict=True):
            if not text or not self.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            best = int(row.argmin())
            second = np.delete(row, best).min() if len(row) > 1 else np.inf
            names.append(self.languages[best])
            scores.append(float(1 - row[best] / second))
        return names, scores


@lru_cache(maxsize=2)
def parser_of(samples: tuple[tuple[str, str], ...]) -> Parser:
    """The parser of a sample, built once per Python process."""
    return Parser(samples)


def even_share(lengths: list[int], total: int) -> int:
    """The length to cut texts to, so that together they have at most ``total`` characters."""
    for i, n in enumerate(sorted(lengths)):
        if n * (len(lengths) - i) > total:
            return total // (len(lengths) - i)
        total -= n
    return max(lengths, default=0)


def labelled_samples(labelled: DataFrame, key: str, text: str, lang: str) -> tuple[tuple[str, str], ...]:
    """Labelled text per language: SAMPLE_CHARS characters from up to SAMPLE_ROWS rows.

    The same rows give the same sample, however they are stored. Long rows
    are cut to an equal share, at most CHARS_PER_ROW, so every row teaches
    and the driver holds a bounded text.
    Rows without a text or a language teach nothing.
    """
    known = labelled.select(
        F.col(key).alias("key"), F.col(lang).alias("lang"),
        F.substring(F.col(text), 1, CHARS_PER_ROW).alias("text"),
    ).where("lang is not null and text is not null")
    texts: dict[str, list[str]] = {}
    for row in hashed_sample(known, "key", SAMPLE_ROWS, by="lang").collect():
        texts.setdefault(row["lang"], []).append(normal_form(row["text"]))
    samples = []
    for name in sorted(texts):
        # One character of each row's share is the space after it.
        share = even_share([len(t) + 1 for t in texts[name]], SAMPLE_CHARS) - 1
        samples.append((name, " ".join(sorted(t[:share] for t in texts[name]))))
    return tuple(samples)


def language(text: Column, samples: tuple[tuple[str, str], ...]) -> Column:
    """Struct (lang, score) for a text column; ``und`` and 0 for a text that is null or has no letter."""
    shared = SparkSession.active().sparkContext.broadcast(samples)

    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = parser_of(shared.value).predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    return predicted(text)
