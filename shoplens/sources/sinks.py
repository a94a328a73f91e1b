"""Sinks: result tables and nested summary documents.

Tables are written with Spark's writers, so every executor writes its own
part files. Summaries are small by construction (a handful of metrics, a few
top-k lists) and are written as one JSON document per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", order_by: list[str] | None = None) -> str:
    """Overwrite a result table at `path` (Parquet by default, CSV with a header on request)."""
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a written result table; reading it back also cuts the lineage."""
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    return spark.read.format(fmt).load(path)


def summary_document(spark: SparkSession, sections: dict[str, DataFrame]) -> DataFrame:
    """One-row DataFrame holding each small section as an array of row structs.

    Every section must be bounded (a summary, a top-k list); each is gathered
    into one value by a global aggregate, inlined as a scalar subquery.
    """
    values = [
        df.agg(F.collect_list(F.struct(*[F.col(c) for c in df.columns]))).scalar().alias(name)
        for name, df in sections.items()
    ]
    return spark.range(1).select(*values)


def write_report(spark: SparkSession, sections: dict[str, DataFrame], path: str) -> str:
    """Write a summary document as one JSON object (one file) at `path`."""
    summary_document(spark, sections).coalesce(1).write.mode("overwrite").json(path)
    return path


def run_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Folder for one run's outputs.

    An explicit `output_dir` wins. Otherwise the folder lies under the shared
    checkpoint folder the cluster names in `spark.checkpoint.dir`, which every
    executor can reach.
    """
    if output_dir:
        return output_dir.rstrip("/")
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("no output folder: pass output_dir or set spark.checkpoint.dir to a shared folder")
    return f"{base.rstrip('/')}/shoplens-runs/{name}-{uuid.uuid4().hex[:12]}"
