"""The text jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import decontaminate, hidden_markov, html_text, mixing, pii, quality_rules, shingle_join, tokens, top_k, toxicity
from barlake.sources.tables import read_table

#: A text of more tokens than this doesn't fit the context it is counted for.
TOKEN_LIMIT = 512


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind and the spans."""
    found = pii.find_personal_data(read_table(spark, folder, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    base = of(*pii.BASE_KINDS)
    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.span_list(base), 256).alias("base_sha256"), pii.span_list(F.col("found")).alias("spans"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the limit."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = tokens.count_tokens(read_table(spark, folder, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors most like every hundredth one."""
    return top_k.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"), mixing.Mix(labels=read_table(spark, folder, "labels")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark's questions and answers."""
    hits = decontaminate.find_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    text = html_text.extract_text(F.col("html"), html_text.learn_scores(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a model that never sees a fifth of the labels."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_on_labels(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return shingle_join.near_duplicates(read_table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is by a language model that never sees a fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = hidden_markov.score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents fail fixed rules or are unlike the others of their language and source."""
    judged = quality_rules.judge_texts(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
