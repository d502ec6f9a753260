"""Corpus jobs over stored tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetstar.llm import (
    decontamination,
    language_id,
    line_quality,
    main_text,
    mixing,
    packing,
    periodic_runs,
    repeats,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    whitening,
)
from sheetstar.session import read_table

SHARDS = 16
# Weights of the sources in code point order, over and over.
SOURCE_WEIGHTS = (5, 2, 1)
SHINGLE, BIT_BUDGET = 4, 4
# Token that ends every packed document.
END_ID = 2


def weight_of_source(place: int) -> float:
    return SOURCE_WEIGHTS[place % len(SOURCE_WEIGHTS)]


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 16 shards by its id, and tell where it goes with 17."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    docs = sharding.assign_shards(docs, "doc_id", SHARDS)
    docs = sharding.number_slots(docs, "shard", ["doc_id", "text_crc32", "size"], SHARDS)
    docs = sharding.assign_shards(docs, "doc_id", SHARDS + 1, "grown_shard")
    return docs.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the bytes left once text that occurs earlier in the corpus is removed."""
    docs = read_table(spark, data_dir, "documents")
    kept = repeats.remove_repeats(docs, "doc_id", "text")
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every stored page."""
    pages = read_table(spark, data_dir, "pages")
    weights = main_text.learn_weights(pages, "page_id", "html")
    return pages.select("page_id", "url", main_text.main_text(F.col("html"), weights).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold keys, tokens and passwords."""
    docs = read_table(spark, data_dir, "documents")
    models = secret_scan.learn_models(docs, "doc_id", "text")
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), models).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != F.lit("random"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == F.lit(kind))).cast("long")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark."""
    found = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources by weight takes, and where each copy goes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(docs, "source", "size", ["doc_id", "size"], weight_of_source, shards=SHARDS)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("draws")).alias("taken"), "draws")


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=SHINGLE, budget=BIT_BUDGET)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document, and whether the rules keep it."""
    rated = read_table(spark, data_dir, "documents").select(
        "doc_id", line_quality.text_quality(F.col("text")).alias("q")).select("doc_id", "q.*")
    failed = (F.col("n_words") < line_quality.LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > line_quality.MOST_REPEATED_PERCENT * F.col("n_words"))
    return rated.withColumn("base_failed", failed).select(
        *[c for c in rated.columns if c != "kept"], "base_failed", "kept")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the corpus at every context limit."""
    return token_counts.length_histogram(read_table(spark, data_dir, "documents"), token_counts.read_ranks())


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    samples = language_id.labelled_samples(docs.where(~held_out), "doc_id", "text", "lang")
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_id.language(F.col("text"), samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row per component."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    white, fitted = whitening.whiten(vectors, "embedding")
    parts = white.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened"))
    explained = F.element_at(F.array(*map(F.lit, fitted.explained)).cast("array<double>"), F.col("pos") + 1)
    return parts.select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation",
        F.col("col").alias("whitened"), explained.alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"))


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its longest run, and digests of all runs and of the text without them."""
    longest = F.element_at(F.array_sort("runs", lambda a, b: F.when(
        a["length"] != b["length"], F.signum(b["length"] - a["length"])).when(
        a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(
        F.signum(a["period"] - b["period"])).cast("int")), 1)
    listed = F.array_join(F.transform(
        "runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return periodic_runs.mark_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, longest).alias("longest"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document go in sequences of 4096."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), "doc_id", "text", packing.read_tokenizer(), END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
