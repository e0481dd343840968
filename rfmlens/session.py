"""Session-level helpers: the shared checkpoint folder and small-side joins."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a driver-built lookup table that is shipped to every
# executor instead of shuffling the large side of a join.
BROADCAST_ROW_LIMIT = 100_000

# Folders that this process made itself. No other folder is ever removed.
_made: set[str] = set()
_stages: ContextVar[list[str] | None] = ContextVar("stages", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reliable checkpoints and job outputs that must outlive an executor go
    here. The setting belongs to the cluster. Only a session on one machine
    (a ``local`` master) may go without: it gets a temporary folder.
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not conf:
            if not re.match(r"local(\[|$)", sc.master):
                raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
            conf = "file://" + tempfile.mkdtemp(prefix="rfmlens-")
        sc.setCheckpointDir(conf)
    return (conf or sc.getCheckpointDir()).rstrip("/")


def stable(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where a result is read by several passes (quantile sketch, bucket
    counts, final scoring): the expensive shuffle over invoice lines runs
    exactly once, and a lost executor re-reads the written files instead of
    recomputing the upstream plan. Unlike an RDD checkpoint of an unpersisted
    plan, this computes ``df`` once, stores it columnar, and later passes
    read only the columns they need.
    """
    spark = df.sparkSession
    path = made_here(spark, new_output_dir(spark, purpose))
    if _stages.get() is not None:
        _stages.get().append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def made_here(spark: SparkSession, path: str) -> str:
    """Note, before it is written, that this process makes the folder ``path``; one that exists already is not its own."""
    files, folder = _file_system(spark, path)
    if not files.exists(folder):
        _made.add(path)
    return path


def folders_made(parent: str) -> list[str]:
    """The folders right below ``parent`` that this process made and has not removed."""
    return sorted(path for path in _made if path.rpartition("/")[0] == parent)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process made. Any other path is left as it is."""
    if path in _made:
        files, folder = _file_system(spark, path)
        files.delete(folder, True)
        _made.discard(path)  # only now, so that a removal that was stopped is taken up again


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stable`` writes inside the ``with`` block when it ends.

    For work whose results are written or collected before the block ends, such as
    the micro-batches of a stream. DataFrames made inside cannot be read after it.
    """
    token = _stages.set([])
    try:
        yield
    finally:
        for path in _stages.get():
            remove_made(spark, path)
        _stages.reset(token)


@contextmanager
def reading_in_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Read files in about ``tasks`` tasks or more inside the ``with`` block, as far as their row groups allow.

    Spark deals files to tasks by their size on disk. Rows that compress well are many
    times larger once read, so a task that shuffles them whole would have to spill.
    The rows must be written or collected before the block ends.
    """
    key = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(max(tasks, int(before or spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    small_rows: int,
    how: str = "inner",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a lookup table whose row count is known.

    The lookup side is broadcast only when ``small_rows`` is within
    ``limit``; beyond that the planner picks a shuffle join. Keys compare
    null-safely and appear once in the output.
    """
    renamed = small
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__k_{k}")
    side = F.broadcast(renamed) if small_rows <= limit else renamed
    cond = F.lit(True)
    for k in keys:
        cond = cond & big[k].eqNullSafe(side[f"__k_{k}"])
    return big.join(side, cond, how).drop(*[f"__k_{k}" for k in keys])
