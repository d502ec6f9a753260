"""Token totals for every context limit from one exact length histogram.

Documents are counted by their encoded length. Sums over the histogram from
the long end answer, for any limit: how many documents exceed it, how many
tokens fit if longer documents are cut there, and which share of documents
is shorter. Nothing is encoded again for another limit.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# How the rank files' tokenizer splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
# White space so long that the pattern's search for its end fails.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(n) for t, n in pairs}, special_tokens={})


def read_ranks(path: str | None = None) -> bytes:
    """A tokenizer's rank file; by default the byte-level one in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)).read_bytes()


def count_tokens(text: str, encoding: tiktoken.Encoding) -> int:
    """Tokens of a text of any length and any content."""
    total = at = 0
    for run in LONG_SPACE.finditer(text):
        # The pattern takes a run as one piece, but leaves its last character to a word that follows.
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[at:run.start()]))
        total += len(encoding._encode_single_piece(text[run.start():end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def token_count(text: Column, ranks: bytes) -> Column:
    """Tokens of a text column; null and empty texts have none."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)  # under 1 MB

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        encoding = _encoding(shared.value)
        return pa.array([count_tokens(t, encoding) if t else 0 for t in texts.to_pylist()], pa.int64())

    return counted(text)


def length_histogram(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """One row per encoded length that occurs, with its place among all documents.

    - ``n_tokens``, ``n_docs``: the length and how many documents have it
    - ``docs_longer``: documents that a context of ``n_tokens`` would cut
    - ``tokens_within``: tokens of documents that fit whole
    - ``tokens_cut_at``: tokens left if all documents are cut at ``n_tokens``
    - ``share_within``: share of documents that fit, so the smallest length
      with a share of q or more is the q-quantile

    An empty table gives no rows. The running sums go over distinct lengths,
    not documents.
    """
    lengths = docs.select(token_count(F.col(text), ranks).alias("n_tokens"))
    histogram = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))
    upto, everything = Window.orderBy("n_tokens"), Window.partitionBy()
    docs_within = F.sum("n_docs").over(upto)
    all_docs = F.sum("n_docs").over(everything)
    within = F.sum(F.col("n_docs") * F.col("n_tokens")).over(upto)
    return histogram.select(
        "n_tokens", "n_docs",
        (all_docs - docs_within).alias("docs_longer"),
        within.alias("tokens_within"),
        (within + (all_docs - docs_within) * F.col("n_tokens")).alias("tokens_cut_at"),
        (docs_within / all_docs).alias("share_within"),
    )
