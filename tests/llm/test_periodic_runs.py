"""Periodic runs against a search of every period at every place."""

import random

import numpy as np

from sheetstar.llm import periodic_runs


def search(words, power=4, least=6):
    found = []
    for period in range(1, len(words) // power + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if length >= max(least, power * period) and not smaller:
                found.append((start, length, period))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = [rng.randint(0, rng.randint(1, 3)) for _ in range(rng.randint(0, 60))]
    if words and rng.random() < 0.5:
        start, period = rng.randrange(len(words)), rng.randint(1, 9)
        words[start:] = (words[start:start + period] * len(words))[:len(words) - start]
    return words


def test_runs_equal_a_search(spark):
    rng = random.Random(5)
    for _ in range(1500):
        words = made_up_words(rng)
        assert list(map(tuple, periodic_runs.find_runs(np.array(words, np.int64), 4, 6).tolist())) == search(words)


def test_texts(spark):
    rng = random.Random(6)
    texts = [" ".join(map(str, made_up_words(rng))) for _ in range(200)]
    long = "a b " * 30_000 + "c"
    texts += [None, "", " \t\n", long, "x x " * 6, "ha ha ha ha ha ha", "ha ha ha ha ha ha"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r["doc_id"]: r for r in periodic_runs.mark_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 60_000, 2)] if text == long else search(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i]["n_words"] == len(words)
        assert list(map(tuple, got[i]["runs"])) == runs
        assert got[i]["collapsed"] == " ".join(w.decode() for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs.mark_runs(docs.limit(0)).count() == 0
