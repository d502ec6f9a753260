"""Quality rules that clean line by line before judging the document.

Each line is held against punctuation, navigation, repetition and
boilerplate rules. Lines that fail go; a document that loses too much of its
text that way goes as a whole. So one bad line costs a good document that
line only, and a page of menus can't hide behind a few good sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters between words.
SPACES = " \t\n\x0b\x0c\r"
# Characters counted as symbols.
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
# Share of a document's word characters that may be lost with failing lines.
MOST_LOST = 0.3
# A line fails with more symbols per word, unless they are so few as in a section break.
MOST_SYMBOLS_PER_WORD = 1
FREE_SYMBOLS = 3
# A line fails with more exclamation marks per word.
MOST_MARKS_PER_WORD = 0.3
# A menu on one line: entries of few words each, with separators standing alone between them.
SEPARATOR = re.compile(r"(?:^|\s)[|»·•](?=\s|$)")
ENTRY_WORDS = 3
# A menu with one entry a line: so many short lines in a row without an end mark, a third of them common entries.
MENU_LINES = 4
END_MARKS = tuple(".!?:;,…。！？)}]{\"'”»")
MENU_ENTRY = re.compile(
    r"(?i)\W*(home( ?page)?|about( us)?|contacts?( us)?|news|search|help|faqs?|shop|store|blog|products?|services|"
    r"log ?in|sign (in|up)|register|site ?map|careers|jobs|press|support|my account|cart|menu|privacy|"
    r"accueil|startseite|kontakt|impressum|inicio|contacto)\W*")
# A list of teasers: so many lines in a row that break off.
TEASER_LINES = 3
# Lines of so many words or more are checked for repetition (few distinct words, words said twice) and shouting.
LONG_LINE = 8
LEAST_DISTINCT = 0.3
# Words among which distinct ones are counted; their share falls with length in any text.
STRETCH = 200
# Share of a line's words that may lie in stretches with few distinct ones.
MOST_MONOTONOUS = 0.5
MOST_DOUBLED = 0.3
MOST_UPPER = 0.7
# Site notices that don't belong to a text, by their opening words.
BOILERPLATE = re.compile(
    r"(?i)^\W*(all rights reserved|copyright\b|©|terms (of|and) |privacy policy|cookie (policy|settings)|"
    r"(this (site|website) uses|we use|accept) cookies|sign (in|up)\b|log ?in\b|subscribe\b|"
    r"click here|read more|share (this|on)\b|enable javascript|skip to (main )?content)")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])")
# Characters that a notice can have in one sentence; text may lack sentence marks.
LONGEST_NOTICE = 200
# Share of a line that notices may take up.
MOST_NOTICE = 0.5

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(text: str) -> tuple[int, int]:
    """(words, words in WINDOW-word windows that the text holds twice or more, the first included)."""
    words = text.encode().split()
    if len(words) <= WINDOW:
        return len(words), 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)][WINDOW - 1:]
    windows = [joined[i:j] for i, j in zip(starts, ends, strict=False)]
    if len(set(windows)) == len(windows):
        return len(words), 0
    times = Counter(windows)
    often = np.array([times[w] > 1 for w in windows])
    edges = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(often)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW, -1)
    return len(words), int((np.cumsum(edges)[:-1] > 0).sum())


def _monotonous(words: list[str]) -> bool:
    """Whether most words lie in stretches of STRETCH words with few distinct ones."""
    stretches = (words[i:i + STRETCH] for i in range(0, len(words), STRETCH))
    return sum(len(s) for s in stretches if len(set(s)) < LEAST_DISTINCT * len(s)) > MOST_MONOTONOUS * len(words)


def _is_notice(line: str) -> bool:
    """Whether a line begins with a site notice and consists mostly of such."""
    if not BOILERPLATE.match(line):
        return False
    notices = (min(len(s), LONGEST_NOTICE) for s in SENTENCE_END.split(line) if BOILERPLATE.match(s))
    return sum(notices) > MOST_NOTICE * len(line)


def _is_menu(line: str, words: int) -> bool:
    """Whether a line consists of short entries between separators; a table row has them at both ends."""
    separators = len(SEPARATOR.findall(line))
    if not separators or (line.strip()[0] == line.strip()[-1] == "|" and separators > 2):
        return False
    return words - separators <= ENTRY_WORDS * (separators + 1)


def listed_lines(lines: list[str]) -> set[int]:
    """Places of lines that stand in a menu with one entry a line, or in a list of teasers.

    Such lines show only by their neighbours: alone, an entry looks like a
    heading, and a teaser like a sentence that trails off. Blank lines between
    them don't count.
    """
    def kind(place: int) -> str:
        line = lines[place].rstrip()
        if line.endswith(("...", "…")):
            return "teaser"
        return "entry" if not line.endswith(END_MARKS) and len(line.split(None, ENTRY_WORDS)) <= ENTRY_WORDS else ""

    found: set[int] = set()
    for name, run in groupby((i for i, line in enumerate(lines) if line.strip(SPACES)), kind):
        places = list(run)
        if name == "teaser" and len(places) >= TEASER_LINES:
            found.update(places)
        elif name == "entry" and len(places) >= MENU_LINES:
            if 3 * sum(MENU_ENTRY.fullmatch(lines[i]) is not None for i in places) >= len(places):
                found.update(places)
    return found


def line_fails(line: str) -> bool:
    """Whether a line by itself breaks a punctuation, navigation, repetition or boilerplate rule."""
    words = line.split()
    if not words:
        return False
    n = len(words)
    if sum(line.count(c) for c in SYMBOLS) > max(FREE_SYMBOLS, MOST_SYMBOLS_PER_WORD * n):
        return True
    if _is_menu(line, n):
        return True
    if line.count("!") > MOST_MARKS_PER_WORD * n and n > 2:
        return True
    if n >= LONG_LINE:
        if _monotonous(words) or sum(map(eq, words, words[1:])) > MOST_DOUBLED * n:
            return True
        letters = sum(map(str.isalpha, line))
        if letters and sum(map(str.isupper, line)) > MOST_UPPER * letters:
            return True
    return _is_notice(line)


def judge(text: str | None) -> tuple[int, int, int, int, int, bool, str]:
    """Counts of the whole text, whether to keep it, and its lines that passed."""
    text = text or ""
    n_words, n_repeat = repeated_words(text)
    chars = len(text) - sum(text.count(c) for c in SPACES)
    symbols = sum(text.count(c) for c in SYMBOLS)
    lines = text.split("\n")
    seen: set[str] = set()
    passed, duplicates, lost = [], 0, 0
    listed = listed_lines(lines)
    for place, line in enumerate(lines):
        if not line.strip(SPACES):
            passed.append(line)
        elif line in seen:
            duplicates += 1
            lost += len(line)
        else:
            seen.add(line)
            if place in listed or line_fails(line):
                lost += len(line)
            else:
                passed.append(line)
    kept = (n_words >= LEAST_WORDS and 100 * n_repeat <= MOST_REPEATED_PERCENT * n_words
            and lost <= MOST_LOST * len(text))
    return n_words, chars, symbols, duplicates, n_repeat, kept, text if not lost else "\n".join(passed)


def text_quality(text: Column) -> Column:
    """Struct of the counts and ``kept`` for a text column; null counts as empty."""

    @F.arrow_udf(f"{COUNTS}, kept boolean")
    def quality(texts: pa.Array) -> pa.Array:
        found = [judge(t)[:6] for t in texts.to_pylist()]
        columns = list(zip(*found, strict=True)) or [()] * 6
        kinds = [pa.int64()] * 5 + [pa.bool_()]
        names = [c.split()[0] for c in COUNTS.split(", ")] + ["kept"]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return quality(text)


def clean_lines(text: Column) -> Column:
    """The text without failing and repeated lines; null if the document is rejected."""

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array([t if keep else None for *_, keep, t in map(judge, texts.to_pylist())], pa.string())

    return cleaned(text)


def keep_clean(docs: DataFrame, text: str = "text", n_chars: str | None = None) -> DataFrame:
    """``docs`` without rejected rows, the others without their failing lines.

    ``n_chars`` names a column to set to the new length. Null and empty texts
    are rejected; other columns pass unchanged.
    """
    cleaned = docs.withColumn(text, clean_lines(F.col(text))).where(F.col(text).isNotNull())
    return cleaned.withColumn(n_chars, F.length(text).cast("long")) if n_chars else cleaned
