"""Writing result tables safely on shared storage.

Jobs never overwrite their inputs: every result goes to a new location.  A
step is written to a hidden staging folder next to its target and renamed into
place only when Spark's commit has finished, so a reader sees either the
whole table or none of it.  A step whose target already exists is skipped,
which makes a rerun after a stop resume where it left off without writing
anything twice.  Staging folders of an interrupted attempt are left alone;
they are never read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call SparkContext.setCheckpointDir) before running this job"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def default_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return join_path(shared_dir(spark), "ledgerline-output", f"{job}-{uuid.uuid4().hex[:12]}")


def run_id(spark: SparkSession, inputs: Sequence[str], *parameters: object) -> str:
    """Names a run by its parameters and by the state of its input tables.

    The same work gets the same name, so a stopped run is found again; new
    rows in an input or another parameter make a new run.
    """
    state = []
    for path in inputs:
        fs, hpath = _fs_and_path(spark, path)
        if fs.exists(hpath):
            state.append((path, fs.getFileStatus(hpath).getModificationTime(), fs.getContentSummary(hpath).getLength()))
    return hashlib.sha256(repr((state, parameters)).encode()).hexdigest()[:16]


def run_dir(spark: SparkSession, out_dir: str | None, job: str, inputs: Sequence[str], *parameters: object) -> str:
    """Where one run writes: its own folder under ``out_dir``, or a fresh one when that is not given."""
    if out_dir is None:
        return default_output_dir(spark, job)
    return join_path(out_dir, f"{job}-{run_id(spark, inputs, *parameters)}")


def write_together(tables: Mapping[str, DataFrame], path: str) -> bool:
    """Write several tables as folders of ``path``, in one commit, unless ``path`` already exists.

    Returns True when this call wrote them.
    """
    if not tables:
        raise ValueError("no tables to write")
    spark = next(iter(tables.values())).sparkSession
    if path_exists(spark, path):
        return False
    staging = _staging(path)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(join_path(staging, name))
    _commit(spark, staging, path)
    return True


def _staging(path: str) -> str:
    """A folder next to ``path``; its leading underscore hides it from partition discovery."""
    parent_dir, _, leaf = path.rstrip("/").rpartition("/")
    return f"{parent_dir}/_staging-{leaf}-{uuid.uuid4().hex}"


def _commit(spark: SparkSession, staging: str, path: str) -> None:
    """Give a finished staging folder its final name."""
    fs, src = _fs_and_path(spark, staging)
    _, dst = _fs_and_path(spark, path)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        if not fs.exists(dst):
            raise RuntimeError(f"could not move {staging} to {path}")


def write_once(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> bool:
    """Write ``df`` to ``path`` atomically unless ``path`` already exists.

    Returns True when this call wrote the table, False when it was already
    there (a resumed run).
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return False
    staging = _staging(path)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    _commit(spark, staging, path)
    return True


def read_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query run inside as soon as that query ends."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def cut_lineage(df: DataFrame, made: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` as a table in the shared checkpoint folder and read it back.

    Iterative jobs call this once per round so that a lost executor recomputes
    at most one round, and plans do not grow with the number of rounds.  A
    written table is computed once, where an RDD checkpoint would run the plan
    a second time to save it.  Its shuffle files are of no use once it is
    written, so they do not stay on disk.  When ``made`` is given, the new table's folder
    is appended to it so that the caller can remove it once nothing reads it.
    """
    spark = df.sparkSession
    path = join_path(shared_dir(spark), "ledgerline-lineage", uuid.uuid4().hex)
    with _shuffles_removed(spark):
        df.write.mode("errorifexists").parquet(path)
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_made(spark: SparkSession, made: list[str]) -> None:
    """Delete lineage tables this run wrote (folders listed by ``cut_lineage``)."""
    while made:
        fs, hpath = _fs_and_path(spark, made.pop())
        fs.delete(hpath, True)
