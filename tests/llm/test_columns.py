"""Sharding, mixing and contamination against plain Python, on small made-up rows."""

import re
from collections import defaultdict

import numpy as np

from sheetstar.llm import decontamination, mixing, sharding

DOCS = "doc_id long, text string, source string, _range int"


def jump(key: int, shards: int) -> int:
    key, shard, ahead = key % 2**64, -1, 0
    while ahead < shards:
        shard = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_shard_follows_the_published_algorithm(spark):
    keys = [(k,) for k in [0, 1, -1, 2**63 - 1, -(2**63), *range(7, 5000, 13)]]
    df = spark.createDataFrame(keys, "k long")
    for shards in (1, 2, 16, 1000):
        got = df.select("k", sharding.jump_shard(df["k"], shards).alias("s")).collect()
        assert all(r["s"] == jump(r["k"], shards) for r in got)


def test_slots_have_no_gaps_and_growth_moves_rows_to_the_new_shard_only(spark):
    rows = [(i % 400 or None, "t", None, i) for i in range(1000)]
    docs = sharding.assign_shards(spark.createDataFrame(rows, DOCS), "doc_id", 5)
    placed = sharding.number_slots(sharding.assign_shards(docs, "doc_id", 6, "more"), "shard", ["doc_id"], 5)
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r["shard"]].append(r["slot"])
        assert r["more"] in (r["shard"], 5)
    assert "_range" in placed.columns and sum(map(len, slots.values())) == 1000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.number_slots(docs.limit(0), "shard", ["doc_id"], 5).count() == 0


def test_targets_are_shared_again_when_a_source_is_full():
    assert mixing.fill_targets([10, 100, 100], [5, 1, 1], 150, 2) == [20.0, 65.0, 65.0]
    assert mixing.fill_targets([], [], 0, 2) == []
    assert mixing.fill_targets([0, 10], [5, 1], 15, 2) == [0.0, 15.0]


def test_mix_meets_targets_and_is_the_same_for_any_storage(spark):
    rows = [(i, " ".join(["w"] * (i % 9)), [None, "a", "b", "b"][i % 4], 0) for i in range(800)]
    def mixed(n):
        docs = spark.createDataFrame(rows, DOCS).repartition(n)
        docs = docs.withColumn("size", mixing.word_count(docs["text"]))
        return sorted(mixing.mix_sources(docs, "source", "size", ["doc_id"], lambda i: (5, 2, 1)[i % 3]).collect())
    first = mixed(1)
    assert first == mixed(7) and len(first) == 800
    taken, target = defaultdict(int), {}
    for r in first:
        assert len(r["draws"]) <= 2 and all(0 <= d["shard"] < 16 for d in r["draws"])
        taken[r["source"]] += r["size"] * len(r["draws"])
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 8 for s, t in target.items())


def test_documents_go_where_the_tree_deals_their_blocks(spark, monkeypatch):
    def deal(quotas, shards, rng):
        # The first source's blocks all go to shard 2, half of the second's to shard 0 and the rest nowhere.
        out = np.zeros((shards, len(quotas)), np.int64)
        out[2, 0], out[0, 1] = quotas[0], quotas[1] // 2
        return out

    monkeypatch.setattr(mixing, "split_quotas", deal)
    docs = spark.createDataFrame([(i, None, "ab"[i % 2], 0) for i in range(400)] + [(1000, None, "c", 0)], DOCS)
    docs = docs.selectExpr("*", "if(source = 'c', 0, 10) as size")
    found = mixing.mix_sources(docs, "source", "size", ["doc_id"], lambda i: 1, share=1.0, shards=4).collect()
    shards = {s: [d["shard"] for r in found if r["source"] == s for d in r["draws"]] for s in "abc"}
    assert shards == {"a": [2] * 200, "b": [0] * 100, "c": []}


def words(text):
    lowered = (text or "").translate(str.maketrans(decontamination.UPPER, decontamination.LOWER))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_contamination_equals_a_search_for_every_window(spark):
    run = " ".join(f"w{i}" for i in range(30))
    items = [(1, run), (2, "Short One"), (3, None), (4, ""), (5, "É " + " ".join(["la"] * 14)), (1, run), (6, run[:60])]
    texts = [run.upper(), "x " + run[20:90] + " y", "la " * 25, "é la", "a short, ONE!", None, "", run[:33], "  ",
             "É " + "la " * 11, run + " short one " + run, run + " short one " + run]
    docs = spark.createDataFrame([(i % 11, t, None, 0) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(len(w) - min(10, len(w)) + 1):
            if w:
                windows[tuple(w[k:k + min(10, len(w))])].add(str(item))
    expected = []
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        expected.append((i % 11, len(w), len(hit), sorted(found)))
    found = decontamination.find_contamination(docs, benchmark).drop("text_hash")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == sorted(i for i, _, hit, _ in expected if not hit)
    assert decontamination.find_contamination(docs.limit(0), benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_benchmark_item_without_id_is_a_hit(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"before {passage} after"), (2, "nothing of it"), (3, "a short item")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, passage), (None, "short item"), ("b", "short item")],
                                      "item_id string, text string")
    found = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert found == {1: (20, []), 2: (0, []), 3: (2, ["b"])}
    assert [r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [2]
