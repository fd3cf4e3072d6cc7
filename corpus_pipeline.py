"""From raw documents to token ids, in stages that each write a table.

Poor documents go, one document of each group of near duplicates stays, personal data is
replaced, the rest is mixed to target weights and encoded.  Every stage reads what the
one before has written, so a lost executor costs no more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import jaccard_join, line_classifier, mixing, pii, queries, tokenizer
from wordloom.sources.tables import fresh_dir, load_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = line_classifier.score_documents(docs, queries.train_quality(spark, sf_dir))
    return scored.filter(F.col("score") >= queries.GOOD).select(COLUMNS)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar documents."""
    groups = jaccard_join.similar_documents(docs)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id").select(COLUMNS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    private = pii.replace_personal_data(docs, queries.surrogate_key())
    return private.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents, some of them repeated, in the target proportions."""
    return mixing.mix_sources(docs, queries.mixture_levels(), queries.WEIGHTS).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS)
    return tokenizer.encode_texts(docs, ranks).select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("personal_data", hide_personal_data),
    ("mixture", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    folder = fresh_dir(spark, "pipeline")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
