"""Finding stretches of text that repeat themselves over and over.

A run is a stretch of words with a period: words that far apart are equal.
Runs come from a dictionary of basic factors. All stretches of 1, 2, 4, 8, …
words get names, equal stretches the same name, each made from the two names
of half its length. If a stretch of ``size`` words occurs again within twice
``size``, the distance is proposed as a period. In a run of that period, each
place proposes the same distance, so a progression of neighbouring proposals
shows where the run starts and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetstar.llm.tables import free_name

# Words of neighbouring rows that are named together; a longer text is named by itself.
BATCH_WORDS = 1 << 20

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "struct<n_words long, runs array<struct<start long, length long, period long>>, collapsed string>"


def _renamed(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal names as equal small numbers, and whether each occurs more than once."""
    _, small, counts = np.unique(names, return_inverse=True, return_counts=True)
    return small, counts[small] > 1


def find_runs(words: np.ndarray, least_power: int, least_length: int) -> np.ndarray:
    """Rows (start, length, period), by start and period, of all runs in a sequence of numbers.

    A run has its smallest period at least ``least_power`` (3 or more) times
    and ``least_length`` words, and neither neighbour extends it.
    """
    found = [np.zeros((0, 3), np.int64)]
    names, repeated = _renamed(words)
    at, size = np.flatnonzero(repeated), 1
    names = names[repeated]
    while len(at):
        order = np.lexsort((at, names))
        place, name = at[order], names[order]
        ahead = np.diff(place)
        near = (np.diff(name) == 0) & (ahead <= 2 * size)
        # Longer periods are left to longer stretches; shorter ones were settled before.
        near &= (ahead <= size) & (2 * ahead > size)
        start, period = place[:-1][near], ahead[near]
        if len(start):
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            first = np.flatnonzero(np.concatenate([[True], (np.diff(start) != 1) | (np.diff(period) != 0)]))
            last = np.concatenate([first[1:], [len(start)]]) - 1
            length = start[last] - start[first] + period[first] + size
            runs = np.column_stack([start[first], length, period[first]])
            found.append(runs[length >= np.maximum(least_length, least_power * period[first])])
        # A stretch that occurs once has no longer one that occurs twice.
        half = np.searchsorted(at, at + size)
        half[half == len(at)] = 0
        both = at[half] == at + size
        names = names[both] * (len(words) + 1) + names[half[both]]
        at, size = at[both], 2 * size
        names, repeated = _renamed(names)
        at, names = at[repeated], names[repeated]
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept(runs: np.ndarray, n_words: int) -> np.ndarray:
    """Which words stay when each run keeps its first period only."""
    depth = np.zeros(n_words + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(depth[:-1]) == 0


def _in_batches(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    held: list[list[bytes]] = []
    n_held = 0
    for text in texts:
        # Bytes are split at ASCII white space only.
        words = (text.as_py() or "").encode().split()
        if held and n_held + len(words) > BATCH_WORDS:
            yield held
            held, n_held = [], 0
        held.append(words)
        n_held += len(words)
    yield held


def runs_of(texts: pa.Array, least_power: int, least_length: int) -> pa.Array:
    """n_words, runs and collapsed text of each row."""
    parts = []
    for rows in _in_batches(texts):
        numbers: dict[bytes, int] = {}
        line: list[int] = []
        starts = []
        for i, words in enumerate(rows):
            starts.append(len(line))
            line += [numbers.setdefault(w, len(numbers)) for w in words]
            line.append(-1 - i)  # a word of its own between two texts
        found = find_runs(np.array(line, np.int64), least_power, least_length)
        cuts = np.searchsorted(found[:, 0], [*starts, len(line)])
        collapsed = []
        for i, words in enumerate(rows):
            own = found[cuts[i]:cuts[i + 1]]
            own[:, 0] -= starts[i]
            if len(own):
                words = [words[k] for k in np.flatnonzero(_kept(own, len(words)))]
            collapsed.append(b" ".join(words).decode())
        runs = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(3)], fields=list(RUN))
        parts.append(pa.StructArray.from_arrays(
            [pa.array(list(map(len, rows)), pa.int64()),
             pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs),
             pa.array(collapsed, pa.string())], ["n_words", "runs", "collapsed"]))
    return pa.concat_arrays(parts)


def mark_runs(docs: DataFrame, text: str = "text", least_power: int = 4, least_length: int = 6) -> DataFrame:
    """``docs`` with the columns n_words, runs and collapsed.

    Words stand between ASCII white space and are numbered from 0. ``runs``
    lists the start, length and smallest period of every run, by start and
    then period; see ``find_runs``. ``collapsed`` is the text without the words
    that come after the first period of a run, joined by single spaces. A null
    text counts as empty: no words, no runs, an empty collapsed text. Texts are
    taken whole; memory grows with the longest one. Existing columns of these
    names are replaced.
    """

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return runs_of(texts, least_power, least_length)

    result = free_name(docs, "_found")
    marked = docs.withColumn(result, found(F.col(text)))
    return marked.withColumns({c: F.col(result)[c] for c in ("n_words", "runs", "collapsed")}).drop(result)
