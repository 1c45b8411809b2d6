"""Session-level helpers: the shared work folder, reliable checkpoints, table loading.

Jobs that need durable scratch space (streaming checkpoints, iterative jobs that cut
their lineage, sink tables of a run) use the folder the cluster names in
``spark.checkpoint.dir``.  It must be on a file system every executor and the driver can
reach; a machine-local temporary folder would lose state when an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` when the cluster names one; otherwise a folder under the
    catalog warehouse (``spark.sql.warehouse.dir``), which is shared storage wherever
    tables are.  The result is also set as the reliable checkpoint folder when none is.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tidepool_work"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared work folder for one run of a job."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return it with a short plan."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table in the shared work folder and read back.

    Like ``cut_lineage``, but columnar and compressed, and later joins see the table's true
    size: the estimate of a checkpoint is that of the plan it came from, which grows with
    every join of an iterative job.  Columns need distinct names.
    """
    folder = run_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table of part files) rather than one file."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
