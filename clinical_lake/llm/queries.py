"""The corpus operators applied to whole tables, one function of (spark, sf_dir) per operator.

`sf_dir` holds `documents.parquet`, `pages.parquet`, `labels.parquet` and `embeddings.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.llm import (
    backoff_lm,
    exact_dedup,
    host_quality,
    html_extraction,
    mixing,
    sentencepiece_codec,
    simhash,
    suffix_dedup,
    url_filter,
)
from clinical_lake.llm import collocations as phrases
from clinical_lake.llm import token_counts as tokens
from clinical_lake.llm import vector_search


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document under a unigram model."""
    return tokens.token_counts(_table(spark, sf_dir, "documents"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document the copy of its text that stays."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


def backoff_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is under a language model of all documents."""
    return backoff_lm.backoff_scores(_table(spark, sf_dir, "documents"))


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    return html_extraction.extract_main_text(_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages that also occur earlier."""
    cut = suffix_dedup.remove_repeats(_table(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return cut.select(
        "doc_id",
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def host_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of each document and whether it and its host pass the quality rules."""
    return host_quality.judge_documents(_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be crawled, judged by its URL."""
    return url_filter.judge_urls(_table(spark, sf_dir, "pages"))


def sentencepiece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    return sentencepiece_codec.encoding_digests(_table(spark, sf_dir, "documents"))


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document should occur for the corpus to meet its target mixture."""
    return mixing.mix_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than apart."""
    return phrases.collocations(_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return vector_search.top_k(_table(spark, sf_dir, "embeddings"), lambda vec_id: vec_id % 50 == 0, k=5, scale=256.0)
