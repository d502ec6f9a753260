"""Packing: every token in one place, no padding, neighbours side by side."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sheetstar.llm import packing

SUBJECTS = ("river boat fish water bank sail", "stock share price trade bond fund", "cell gene virus blood organ tissue")


@pytest.fixture(scope="module")
def model():
    return packing.read_tokenizer()


def texts():
    rng = random.Random(4)
    made = [" ".join(rng.choices(SUBJECTS[i % 3].split(), k=rng.randint(1, 60))) for i in range(300)]
    return made + [None, "", "  \n", "Don't STOP!! 123  café 中文\x1cend", "a\x01b \x01 c", "word " * 5000, "x" * 3000] + made[:30]


@pytest.mark.parametrize("shard_tokens", [700, 1 << 21])
def test_each_token_has_one_place(spark, model, shard_tokens):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts())], "doc_id long, text string, ids int")
    pieces = packing.pack_documents(docs, "doc_id", "text", model, 2, 256, shard_tokens).collect()
    tokenizer = Tokenizer.from_str(model)
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0
        of_doc[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
        of_sequence[p["sequence_id"]].append((p["offset"], len(ids)))
    for i, text in enumerate(texts()):
        joined = []
        for start, ids, total in sorted(of_doc[i]):
            assert start == len(joined)
            joined += ids
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] and total == len(joined)
    for places in of_sequence.values():
        filled = 0
        for offset, length in sorted(places):
            assert offset == filled
            filled += length
        assert filled in {1 << b for b in range(9)}


def test_neighbours_share_a_subject(spark, model):
    docs = spark.createDataFrame(list(enumerate(texts()[:300])), "doc_id long, text string")
    subjects = defaultdict(list)
    for p in packing.pack_documents(docs.coalesce(1), "doc_id", "text", model, 2, 256).collect():
        subjects[p["sequence_id"]].append(p["doc_id"] % 3)
    pure = [len(set(s)) == 1 for s in subjects.values()]
    assert sum(pure) > 0.8 * len(pure)


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, "doc_id", "text", model, 2).count() == 0
