"""CSV files: readers for the raw exports, and an exchange of the legacy contacts without loss.

The shop's stored tables already use canonical column names. The original
exports are CSV files with foreign headers; the readers apply a declared
all-text (legacy) or typed (catalog) schema, normalise the headers and give
every legacy row a position so that "keep the first" stays well defined.

The exchange writes contacts with their row_id and reads them back unchanged: a
missing value is an empty field, an empty text is a pair of quotes, and text
with line breaks is quoted. Such a break keeps a file from being split, so
files are limited in rows, and many are read at once. Without breaks inside
values, files of any size are split.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.tables import LEGACY_CSV_HEADERS, LEGACY_FIELDS, SCHEMAS

ROWS_PER_FILE = 500_000
_FORMAT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def normalize_headers(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Strip white space around header names, then rename them to canonical names."""
    stripped = df.toDF(*[c.strip() for c in df.columns])
    return stripped.withColumnsRenamed({k: v for k, v in mapping.items() if k in stripped.columns})


def read_legacy_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read the legacy contact CSV as text with canonical names and a row position.

    row_id follows file order (split order, then position in the split). Store
    the result once: positions are only meaningful for the file as read. With
    `multi_line`, values may hold line breaks, and each file is read by one task.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .csv(path)
    )
    named = normalize_headers(raw, LEGACY_CSV_HEADERS)
    return named.select(
        F.monotonically_increasing_id().alias("row_id"),
        *[F.col(c).cast(T.StringType()).alias(c) for c in LEGACY_FIELDS],
    )


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the supplier price list CSV with its declared types; white space around headers is ignored."""
    raw = normalize_headers(spark.read.option("header", True).option("escape", '"').csv(path), {})
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS["supplier_catalog"].fields])


def write_contact_csv(contacts: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write contacts (row_id and the legacy fields) as CSV files with the export's headers."""
    named = contacts.select("row_id", *[F.col(field).alias(header) for header, field in LEGACY_CSV_HEADERS.items()])
    named.write.options(**_FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file).mode("overwrite").csv(path)


def import_contact_csv(spark: SparkSession, path: str, store: str, multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """Import CSV files of contacts; return the good records and the malformed ones.

    Columns are found by their headers, without outer white space; all files need
    the same ones. A record is malformed if it doesn't have six values or its
    row_id is no 64-bit integer. Malformed records come as (file, position, record):
    the position counts a file's records from 1, blank lines and the header left
    out, also where several tasks read the file. The parsed records are stored
    in the new folder `store`, so that positions are taken once.

    Set `multi_line` to False for large files without line breaks inside values: they are then split.
    """
    headers = [c.strip() for c in spark.read.options(**_FORMAT).csv(path).columns]
    names = [LEGACY_CSV_HEADERS.get(c, c) for c in headers]
    if sorted(names) != sorted(["row_id", *LEGACY_FIELDS]):
        raise ValueError(f"unexpected headers: {headers}")
    schema = T.StructType([T.StructField(c, T.LongType() if c == "row_id" else T.StringType()) for c in names])
    # An empty field reads as this text and so as NULL, while a pair of quotes reads as an empty text.
    nothing = uuid.uuid4().hex
    parsed = spark.read.schema(schema.add("_record", T.StringType())).options(
        **_FORMAT, nullValue=nothing, multiLine=multi_line, columnNameOfCorruptRecord="_record").csv(path)
    parsed.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                  F.monotonically_increasing_id().alias("_at")).write.parquet(store)
    stored = spark.read.parquet(store)

    good = F.col("_record").isNull() & F.col("row_id").isNotNull()
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    blocks = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    text = F.coalesce("_record", F.concat_ws(",", *names))
    malformed = stored.filter(~good).join(blocks, ["_file", "_block"]).select(
        F.col("_file").alias("file"), (F.col("_at") - F.col("_first") + F.col("_before") + 1).alias("position"), text.alias("record"))
    return stored.filter(good).select("row_id", *LEGACY_FIELDS), malformed
