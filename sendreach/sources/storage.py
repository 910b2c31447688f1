"""Where jobs keep their outputs, and the writers they use.

Stored tables, quarantines, reports and streaming checkpoints live under a
shared folder that every executor can reach.  On a cluster that folder is the
one named by ``spark.checkpoint.dir``; a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder as
    its checkpoint folder.  Any other session without it is a configuration
    error, since a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="sendreach-")
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` over the given inputs.

    Rerunning the same job over the same inputs reuses the folder, so stored
    tables are replaced and streaming checkpoints resume.
    """
    digest = hashlib.sha1("\0".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/sendreach/{job}/{digest}"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A folder path under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/sendreach/{job}/{uuid.uuid4().hex}"


def write_report(report: DataFrame, path: str, column: str = "line") -> None:
    """Write report lines as unordered text part files; fail if ``path`` exists."""
    report.select(column).write.mode("errorifexists").text(path)


def checkpoint_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` as Parquet and read it back, cutting its lineage.

    Used where a later step would otherwise recompute a long plan, and where a
    lost executor must not force recomputation from the raw logs.  Such tables
    are written once and read a few times, so they take the smaller codec.
    """
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


__all__ = [
    "checkpoint_table",
    "fresh_folder",
    "job_folder",
    "path_exists",
    "shared_root",
    "write_report",
]
