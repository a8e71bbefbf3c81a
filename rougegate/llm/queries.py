"""The operations of this package on the tables of a folder.

Every function takes a session and a folder with one ``<name>.parquet`` per
table and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rougegate.catalog import read_table
from rougegate.llm import (katz, mixing, nearest, packing, personal_data, quality_rules,
                           secret_scan, simhash, suffix_dedup, url_filter, window_dedup)
from rougegate.session import ensure_checkpoint_dir

#: Whole hosts with their subdomains, and sections of them.
URL_RULES = [
    url_filter.UrlRule("org", "/", True),
    url_filter.UrlRule("example.org", "/es/", False),
    url_filter.UrlRule("example.org", "/en/1", False),
    url_filter.UrlRule("com", "/fr/", True),
    url_filter.UrlRule("com", "/de/", False),
]


def _digest(spans: Column, kinds: list[str] | None = None) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _span_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.col("spans")
    return found.select("doc_id", *map(count, kinds), F.sha2(_digest(spans, kinds), 256).alias("base_sha256"),
                        _digest(spans).alias("spans"))


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which personal data each document holds, and where."""
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents"))
    return _span_report(found, ["email", "ip", "card", "phone"])


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which secrets each document holds, and where."""
    found = secret_scan.find_secrets(read_table(spark, base_dir, "documents"))
    return _span_report(found, ["assign", "access", "hex"])


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 2048 tokens.

    The environment variable ``TOKENIZER_DIR`` names the folder of tokenizers.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, base_dir, "documents"), path)


def without_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur again."""
    found = suffix_dedup.remove_repeated_strings(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occurred earlier."""
    found = window_dedup.remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counts of each document and whether the quality rules keep it."""
    ensure_checkpoint_dir(spark)
    counts = quality_rules.with_statistics(read_table(spark, base_dir, "documents")).checkpoint()
    judged = quality_rules.judge(counts, read_table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "rule")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth vector."""
    vectors = read_table(spark, base_dir, "embeddings").select(
        "vec_id", nearest.quantize(F.col("embedding")).alias("vector"))
    return nearest.top_k(vectors, F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so."""
    return url_filter.judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents")).drop("text_hash")


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each text is to a language model that learns from six of seven documents."""
    training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    scores = katz.score_texts(read_table(spark, base_dir, "documents"), training)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
