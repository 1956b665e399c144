"""Snapshots in the shared work folder.

Parquet tables cannot be updated in place, and overwriting a path while it is
being read destroys it.  Every changed table is therefore written to a new
directory under the run's folder and read back from there; a run is published
by writing a manifest only after all of its tables were written.

The work folder is the cluster's ``spark.checkpoint.dir`` (shared storage that
survives the loss of an executor).  Nothing here uses a machine-local path.

A run removes its work tables when it ends.  Only folders that :func:`new_run_dir` named in this
process can be removed, so nothing that another run or a user wrote is ever touched.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class SnapshotWriteError(RuntimeError):
    """Writing a snapshot failed; ``code`` is the load's return code for it."""

    def __init__(self, message: str, code: int):
        super().__init__(message)
        self.code = code


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the load needs a shared work folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the work folder and return it."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


#: The run folders that this process has named.
_OWN_RUNS: set[str] = set()


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of ``job``; never reused.  It lies in the work folder or
    in ``root``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{root or work_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
    _OWN_RUNS.add(path)
    return path


def _tables_below(spark: SparkSession, path: str) -> tuple[object, list[str]]:
    """The file system of ``path``, and the topmost written tables in it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found, todo = [], [path] if files.exists(folder) else []
    while todo:
        here = todo.pop()
        inside = files.listStatus(spark._jvm.org.apache.hadoop.fs.Path(here))
        names = [(s.getPath().getName(), s.isDirectory()) for s in inside]
        is_table = here != path and (not names or any(not d or "=" in n or n.startswith("_temporary") for n, d in names))
        if is_table:
            found.append(here)
        else:
            todo += [f"{here}/{n}" for n, d in names if d]
    return files, found


def remove_work_tables(spark: SparkSession, run_dir: str, keep: Iterable[str] = ()) -> list[str]:
    """Remove the tables of a run that are not in ``keep`` (paths), and return their paths.

    ``run_dir`` must be a folder that this process got from :func:`new_run_dir`.
    """
    if run_dir not in _OWN_RUNS:
        raise ValueError(f"{run_dir} was not made by this process")
    keep = {path for path in keep if path.startswith(run_dir + "/")}
    if keep:
        keep.add(run_dir + "/_manifest")
    files, tables = _tables_below(spark, run_dir)
    gone = sorted(t for t in tables if t not in keep)
    for table in gone:
        files.delete(spark._jvm.org.apache.hadoop.fs.Path(table), True)
    return gone


def write_snapshot(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    code: int = -1,
    cluster: bool = False,
) -> DataFrame:
    """Write ``df`` to a new directory and return a frame reading it back.

    The path must not exist; a failure raises :class:`SnapshotWriteError` with
    ``code`` so the caller can end the run with the load's code for that step.
    ``cluster`` first gathers each partition value's rows into one task (one
    file per folder); use it only for small tables, since a dominant value
    would otherwise land in a single task.
    """
    try:
        if partition_by and cluster:
            df = df.repartition(*partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    except Exception as exc:  # any write failure maps to the step's code
        raise SnapshotWriteError(f"writing {path} failed: {exc}", code) from exc
    # read back with the written schema: no inference, and an empty snapshot reads as empty
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stage_table(df: DataFrame, name: str, path: str, scope: str = "session") -> DataFrame:
    """Snapshot ``df`` and expose it under ``name`` (session or global temp view).

    The snapshot fixes the rows once, so every later step sees the same batch
    even if the source changes or an executor is lost.
    """
    staged = write_snapshot(df, path)
    if scope == "global":
        staged.createOrReplaceGlobalTempView(name)
    else:
        staged.createOrReplaceTempView(name)
    return staged


def publish_run(spark: SparkSession, run_dir: str, tables: dict[str, str]) -> None:
    """Record the run's tables in a manifest, written last."""
    rows = [(name, path) for name, path in sorted(tables.items())]
    spark.createDataFrame(rows, "table string, path string").coalesce(1).write.mode(
        "errorifexists"
    ).json(run_dir + "/_manifest")
