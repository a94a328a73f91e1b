"""Shared storage and code shipping for corpus jobs.

Intermediate tables go to the folder that the cluster names in
`spark.checkpoint.dir`, which the driver and all executors share, so a lost
executor never takes data with it. Folders made here are removed when the
application ends.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_shipped: set[str] = set()


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder path in shared storage, removed at the end of the application.

    The base is `spark.checkpoint.dir`, else the context's checkpoint folder;
    where neither is set, a local session makes and sets a temporary folder,
    and on a cluster, whose executors couldn't reach it, this is an error.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="shoplens-")
        context.setCheckpointDir(base)
    folder = f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(context._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return folder


def written(df: DataFrame, label: str) -> DataFrame:
    """`df` written once as Parquet into shared storage and read again: its lineage is cut there."""
    folder = f"{new_folder(df.sparkSession, label)}/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, for functions that run in Python there."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="shoplens-code-"), "shoplens_code.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
