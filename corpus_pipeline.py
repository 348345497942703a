"""Prepares a training corpus from raw documents, one operator per stage.

Each stage works on everything that the stage before it kept. All but the last return
documents with their columns unchanged; the last returns their token ids. A document is known
by its id and text together, as ids may be missing or shared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.llm.exact_dedup import exact_duplicates
from clinical_lake.llm.frames import keep_rows, text_key
from clinical_lake.llm.host_quality import judge_documents
from clinical_lake.llm.mixing import mix_documents
from clinical_lake.llm.sentencepiece_codec import encode_texts
from clinical_lake.llm.simhash import near_duplicates
from clinical_lake.session import shared_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, as do their hosts."""
    return keep_rows(docs, judge_documents(docs, keyed=True).where("kept").select("doc_id", "source", "text_key").distinct())


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; a row repeated under one id stays once."""
    kept = exact_duplicates(docs, keyed=True).where("kept")
    # One spelling of each text, should an id have it in upper and lower case.
    kept = kept.groupBy("doc_id", "text_sha256").agg(F.min("text_key").alias("text_key")).select("doc_id", "text_key")
    rows = keep_rows(docs, kept).withColumn("__text_key", text_key(F.col("text")))
    return rows.dropDuplicates(["doc_id", "__text_key"]).drop("__text_key")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    groups = near_duplicates(docs, keyed=True).groupBy("component_mark").agg(first)
    return keep_rows(docs, groups.select("first.doc_id", "first.text_key"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that together meet the target mixture of domains, each kept once."""
    mixed = mix_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), max_copies=1, keyed=True)
    return keep_rows(docs, mixed.where("copies > 0").select("doc_id", "text_key"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, with the text decoded from them."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("SimHash near-dedup", near_dedup),
    ("mixing to target weights", mix_domains),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
