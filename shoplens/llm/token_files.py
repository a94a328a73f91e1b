"""Token ids as Parquet list columns that can be read selectively.

Documents are written in ascending doc_id order, each as one row with its ids
in a list column and its length beside them. Ids are dictionary-encoded, which
packs a vocabulary of 2**16 into two bytes an id; the other columns are
sorted or small. Row groups and pages are kept small, and Parquet's page
indexes let a reader of some documents, or of lengths alone, skip the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import ship_package
from shoplens.llm.tokens import encoder, read_tokenizer

PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.write-checksum.enabled": "true",
    "compression": "zstd",
}


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Write the ids of every document, `end_id` last, in ascending doc_id order (NULL first).

    Takes `doc_id` and `text`; a NULL or empty text has the end id alone, and
    repeated doc_ids are rows of their own. Columns: part (number of the file in
    order), start (ids before the document in its file), doc_id, n_tokens, ids.
    """
    ship_package(docs.sparkSession)
    kind = dict(docs.dtypes)["doc_id"]
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    definition = read_tokenizer(tokenizer_file)
    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_id", arrow), ("n_tokens", pa.int64()),
                        ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                found = [np.append(x, np.uint32(end_id)) for x in encode([t or "" for t in some.column(1).to_pylist()])]
                ends = np.cumsum([0] + [len(x) for x in found])
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                               pa.array(np.concatenate(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), part, np.int32)), pa.array(before + ends[:-1]), some.column(0),
                     pa.array(np.diff(ends)), ids], schema=schema)
                before += int(ends[-1])

    # The row number only parts rows of equal doc_id, so that no id must fit in one range.
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row"))
    ordered = rows.repartitionByRange("doc_id", "_row").sortWithinPartitions("doc_id", "_row").select("doc_id", "text")
    tokens = ordered.mapInArrow(run, f"part int, start bigint, doc_id {kind}, n_tokens bigint, ids array<int>")
    tokens.write.options(**PARQUET_OPTIONS).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder, with `start` counted over all files in order.

    Selecting columns or filtering by doc_id reads only the pages needed.
    """
    files = spark.read.parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    parts = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return files.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("_before") + F.col("start")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace `ids` by `ids_crc32`, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    rest = [c for c in tokens.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(rest))
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy().tolist()
            sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], [*rest, "ids_crc32"])

    schema = ", ".join(f"{c} {kind}" for c, kind in tokens.select(*rest).dtypes)
    return tokens.select(*rest, "ids").mapInArrow(run, f"{schema}, ids_crc32 bigint")
