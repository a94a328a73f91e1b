"""Corpus reports: each reads its whole table in a source folder and returns one row per document, page or piece."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, licenses, packing, quality, repeated_text, sharding, similar_sets, token_files, toxicity, urls, warc
from shoplens.llm.storage import new_folder, written
from shoplens.llm.tokens import tokenizer_path
from shoplens.llm.vector_codes import compress_vectors

URL_POLICY = (
    urls.Rule("allow", "org/"),
    urls.Rule("block", "example.org/es/"),
    urls.Rule("block", "example.org/en/1"),
    urls.Rule("allow", "com/fr/"),
    urls.Rule("block", "com/de/"),
)
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SHARDS = 40


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by policy rule or else by the classifier."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_POLICY).select("page_id", "host", "path", "rule", "verdict", "block_score")


def training_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and slot in a uniform shuffle into 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, distances to the language's usual make-up, and the verdict for every document."""
    return quality.judge_quality(_table(spark, source_dir, "documents").select("doc_id", "text", "lang"), language="lang").drop("lang")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document's token pieces in training sequences of 2048 tokens."""
    docs = _table(spark, source_dir, "documents")
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


def token_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids in doc_id order, read the files back and give each document's place in them."""
    folder = f"{new_folder(spark, 'tokens')}/ids"
    token_files.write_tokens(_table(spark, source_dir, "documents"), folder, tokenizer_path("word_bpe_49k.json"))
    return token_files.with_checksums(token_files.read_tokens(spark, folder))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each document's words stand in benchmark passages, and of how many items."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.decontaminate(docs, _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and misspelt license notices of every document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = licenses.find_licenses(docs, LICENSE_PHRASES)

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places)), ",")

    exact, near = F.col("phrases"), F.col("notices")
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("bigint").alias("n_base"),
        F.array_min(exact["first_word"]).alias("first_word"), F.array_max(exact["first_word"]).alias("last_word"),
        labels(exact["label"]).alias("base_labels"), labels(F.concat(exact["label"], near["label"])).alias("labels"),
        F.coalesce(F.array_max(F.concat(exact["score"], near["score"])), F.lit(0.0)).alias("score"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back and say what each record holds."""
    folder = new_folder(spark, "warc")
    warc.write_archives(_table(spark, source_dir, "pages"), folder)
    records = spark.read.parquet(f"{folder}/index")
    return warc.read_archives(records, folder, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "offset", "length")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_sets.similar_groups(_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    found = repeated_text.remove_repeats(_table(spark, source_dir, "documents").select("doc_id", "text"))
    lengths = F.transform("removed", lambda s: (s["end"] - s["start"]).cast("bigint"))
    removed = F.aggregate(lengths, F.lit(0).cast("bigint"), lambda a, b: a + b)
    return found.select(
        "doc_id", (F.octet_length("kept_bytes") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How toxic every document is, learnt from four fifths of the labelled ones; the others are marked as held out."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, source_dir, "labels").filter(~held_out)
    model = toxicity.train(toxicity.labelled_texts(docs, labels))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "word")


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's code of eight bytes, its error, and the error of all embeddings with its label."""
    codes, codebooks = compress_vectors(_table(spark, source_dir, "embeddings"))
    codes = written(codes, "codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
