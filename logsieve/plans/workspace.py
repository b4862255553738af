"""Run folders for jobs that write tables, placed in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from logsieve.sources.readers import join_path


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach.

    Taken from the SparkContext when a checkpoint folder is set on it, else
    from ``spark.checkpoint.dir``. Raises when neither is set: a folder local
    to one machine would not survive on a cluster.
    """
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    raise RuntimeError("set spark.checkpoint.dir to a folder all executors share, or pass an output folder")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return join_path(checkpoint_root(spark), f"logsieve-runs/{name}-{uuid.uuid4().hex[:12]}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``; callers only pass folders they created in the same run."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> list[str]:
    """Data files under ``folder`` sorted by path; names starting with '_' or '.' are skipped."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    out: list[str] = []
    folders = [root]
    while folders:
        # Plain statuses: asking for the blocks' places too starts a process for every local file.
        for status in fs.listStatus(folders.pop()):
            path = status.getPath()
            if path.getName().startswith(("_", ".")):
                continue
            if not status.isDirectory():
                out.append(path.toString())
            elif recursive:
                folders.append(path)
    return sorted(out)
