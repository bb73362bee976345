"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder), where the folder holds the tables that it needs
besides the documents, and returns a DataFrame. ``run`` writes every stage's result and
reads it back for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import decontaminate, mixing, pii, shingle_join, toxicity
from barlake.plans.sinks import write_job_table
from barlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a model trained on the labels finds likelier clean than toxic."""
    model = toxicity.train_on_labels(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most of its word shingles."""
    return shingle_join.keep_one_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind."""
    redacted = docs.withColumn("text", pii.redact_text(F.col("text")))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document as often as its source's target weight takes it, good ones first."""
    return mixing.mixed_documents(docs, mixing.Mix(labels=read_table(spark, folder, "labels")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_job_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
