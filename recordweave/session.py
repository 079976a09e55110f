"""Session-level settings the jobs read: the shared work folder and table locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that materialize tables or streaming checkpoints write below it, so on a
    cluster it must be a shared file system path. It is never guessed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder for job output and checkpoints"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/recordweave/{job}-{uuid.uuid4().hex[:12]}"


def table_name(job: str) -> str:
    """A fresh catalog table name for one run of ``job``."""
    return f"{job}_{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, taken from their listing; no file is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.agg(F.sum("length")).first()[0] or 0


def table_bytes(spark: SparkSession, base_dir: str, name: str) -> int:
    """Total size of the files of table ``name``."""
    return stored_bytes(spark, f"{base_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back, cutting its lineage.

    Used where a DataFrame that is itself the result of shuffles feeds several
    branches of a later plan: the branches then scan the written table instead of
    recomputing it, and a lost executor never forces a recomputation from the start.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
