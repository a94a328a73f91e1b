"""Raw documents to packed training sequences, in five stages.

Each stage reads all that the one before it kept. Between stages the documents
are written to shared storage, so that a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import decontaminate
from shoplens.llm.packing import pack_documents
from shoplens.llm.quality import keep_good
from shoplens.llm.repeated_text import kept_text, remove_repeats
from shoplens.llm.similar_sets import similar_groups
from shoplens.llm.storage import written
from shoplens.llm.tokens import tokenizer_path


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The documents with a changed text and its new length, under the given columns."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    return docs.select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest doc_id.

    Rows that share that id all stay, and so do rows with a NULL doc_id, which cannot be told apart.
    """
    copies = similar_groups(docs).filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes or more that stand earlier; those with no text left go."""
    cut = remove_repeats(docs).filter((F.octet_length("kept_bytes") > 0) | (F.size("removed") == 0))
    return _with_text(cut, kept_text(), docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that are mostly benchmark text go."""
    found = decontaminate(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return _with_text(found.filter("n_hit = 0 OR clean_text IS NOT NULL"), F.col("clean_text"), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token pieces placed in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_passages", benchmark_passages),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the table `documents` of a source folder through all stages."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name)
    return docs
