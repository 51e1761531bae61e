"""Parquet tables of a dataset folder and scratch space for jobs."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set, since executors and the driver share it.  A
    local session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="loglens-")
    sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job.

    Nothing is created here; the writers that use the path create it.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """The file system that the scheme of ``path`` names, and ``path`` on it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its scheme names."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The existing paths that a glob pattern names."""
    fs, hadoop_pattern = _file_system(spark, pattern)
    return [x.getPath().toString() for x in fs.globStatus(hadoop_pattern) or []]


def _beside(path: str, kind: str, name: str) -> str:
    """A hidden folder next to ``path``, which readers of the parent folder skip."""
    parent, _, own = path.rstrip("/").rpartition("/")
    return f"{parent}/.{own}.{kind}-{name}" if parent or path.startswith("/") else f".{own}.{kind}-{name}"


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _file_system(spark, source)
    if not fs.rename(source_path, _file_system(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Put what ``write`` writes into a new folder in the place of ``path``.

    ``write`` gets the path of a hidden folder beside ``path``.  Only when it has returned are the folders
    switched, by two renames, so a failed write leaves the earlier folder as it was.  If the second rename fails,
    the first is undone; if the job dies between the two, ``current_folder`` still finds the earlier folder.  The
    earlier folder is kept, hidden, as ``.<name>.former-<time>``: it is the caller's to delete.  Where a
    rename copies (as in object stores), the switch takes longer but goes through the same steps.
    """
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    staged, former = _beside(path, "staged", name), _beside(path, "former", name)
    write(staged)
    replaced = path_exists(spark, path)
    if replaced:
        _move(spark, path, former)
    try:
        _move(spark, staged, path)
    except Exception:
        if replaced:
            _move(spark, former, path)
        raise


def current_folder(spark: SparkSession, path: str) -> str:
    """Where the contents of ``path`` are: there, or, if a switch was cut off, in the folder it replaced last."""
    if path_exists(spark, path):
        return path
    return max(matching_paths(spark, _beside(path, "former", "*")), default=path)
