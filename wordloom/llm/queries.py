"""The text operators applied to the tables of a folder, each with its production settings."""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import (
    jaccard_join,
    line_classifier,
    mixing,
    pii,
    quality_rules,
    ranked_search,
    repeats,
    sharding,
    token_files,
    tokenizer,
    vector_search,
    whitening,
)
from wordloom.sources.tables import fresh_dir, load_table

RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
GOOD = 0.7


@cache
def surrogate_key() -> str:
    """The secret from which surrogates follow: the environment variable SURROGATE_KEY.

    Without it a key is drawn for this process and kept nowhere: surrogates then agree
    within the process, and nobody can turn them back or repeat them later.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring instead of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_quality(spark: SparkSession, root: str):
    labels = load_table(spark, root, "labels").filter(~held_out(F.col("doc_id")))
    return line_classifier.train(load_table(spark, root, "documents"), labels)


def cleaned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether line-first cleaning keeps it."""
    docs = quality_rules.clean_lines(load_table(spark, root, "documents"))
    return docs.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_chars"
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place among 40 shards, and its shard once a 41st is appended."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = load_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.place(docs, "doc_id", 40, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates."""
    docs = pii.replace_personal_data(load_table(spark, root, "documents"), surrogate_key())
    return docs.select("doc_id", "text", "n_entities")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to.

    The rank file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return tokenizer.encode_texts(load_table(spark, root, "documents").select("doc_id", "text"), ranks, keep_text=False)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learnt from the labels that aren't held out."""
    docs = load_table(spark, root, "documents").select("doc_id", "text")
    scored = line_classifier.score_documents(docs, train_quality(spark, root))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of shingles and the group of similar documents it belongs to."""
    return jaccard_join.similar_documents(load_table(spark, root, "documents"))


# Domains of the sources; any other source belongs to the web.
DOMAINS = {"reference": ["src1", "src2", "src3"], "books": ["src4", "src5", "src6", "src7"]}
WEIGHTS = {
    ("web",): 0.6,
    ("books",): 0.25,
    ("reference",): 0.15,
    **{(domain, lang): w for domain in ("web", "books", "reference")
       for lang, w in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))},
}


def mixture_levels() -> dict[str, Column]:
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents, with repetitions, that bring domains and languages to their weights."""
    docs = load_table(spark, root, "documents").select("doc_id", "lang", "source", "text")
    return mixing.mix_sources(docs, mixture_levels(), WEIGHTS).drop("text")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words left after passages of earlier documents are removed."""
    return repeats.remove_repeats(load_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return vector_search.nearest(load_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, as read back from token files.

    The tokenizer lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    folder = fresh_dir(spark, "token_files")
    definition = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    token_files.write_tokens(load_table(spark, root, "documents"), definition, folder, end_id=1)
    return token_files.read_tokens(spark, folder, ids=False)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every vector."""
    white = whitening.whiten(load_table(spark, root, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that answer each benchmark item best."""
    folder = fresh_dir(spark, "search_index")
    ranked_search.write_index(load_table(spark, root, "documents"), folder)
    return ranked_search.search(spark, folder, load_table(spark, root, "benchmark"))
