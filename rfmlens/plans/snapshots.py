"""The stored persona snapshot: one slice per scoring window, in versions, with removal of what no version needs.

A run writes its rows to a folder of their own under ``slices``. One small file
under ``versions`` then lists, for every window, the run that holds its rows, also
for windows without any. That file makes the version: a run stopped before it
changes nothing. Each version's list is complete, so an old version goes by
removing its list and then the slices that no other list names.

Only folders that the same process made are removed. What other processes left is
listed by ``unneeded_slices``, for whoever looks after the storage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import folders_made, made_here, remove_made

KEEP_VERSIONS = 3
VERSION_SCHEMA = "window_id bigint, run string, version bigint"

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("cohort_date", T.TimestampNTZType()),
        T.StructField("cohort_month", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("recency", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DecimalType(38, 4)),
        T.StructField("r_score", T.LongType()),
        T.StructField("f_score", T.LongType()),
        T.StructField("m_score", T.LongType()),
        T.StructField("fm_score", T.LongType()),
        T.StructField("rfm_score", T.StringType()),
        T.StructField("aov", T.DecimalType(38, 2)),
        T.StructField("quantity_per_order", T.DecimalType(38, 2)),
        T.StructField("customer_persona", T.StringType()),
        T.StructField("window_id", T.LongType()),
    ]
)


def _versions(spark: SparkSession, table_path: str) -> dict[int, dict[int, str]]:
    """For each stored version, the run that holds each window's rows; one small row per version and window."""
    try:
        rows = spark.read.schema(VERSION_SCHEMA).parquet(f"{table_path}/versions").collect()
    except AnalysisException:  # no run has made a version yet
        return {}
    versions: dict[int, dict[int, str]] = {}
    for row in rows:
        versions.setdefault(row["version"], {})[row["window_id"]] = row["run"]
    return versions


def newest_version(spark: SparkSession, table_path: str) -> int:
    """The number of the newest version, 0 before the first one."""
    return max(_versions(spark, table_path), default=0)


def write_slices(detail: DataFrame, table_path: str) -> str:
    """Write the rows of a run and return the run's name. They are in no version yet."""
    run = uuid.uuid4().hex
    path = made_here(detail.sparkSession, f"{table_path}/slices/run={run}")
    detail.select(*[f.name for f in SNAPSHOT_SCHEMA.fields]).write.parquet(path)
    return run


def replace_windows(detail: DataFrame, table_path: str, window_ids: list[int]) -> int:
    """Make a new version in which ``detail`` replaces all rows of ``window_ids``; returns its number.

    One run at a time may write to a table. Reads may go on meanwhile.
    """
    spark = detail.sparkSession
    run = write_slices(detail, table_path)
    versions = _versions(spark, table_path)
    newest = max(versions, default=0)
    runs = {**versions.get(newest, {}), **{int(w): run for w in window_ids}}
    path = made_here(spark, f"{table_path}/versions/version={newest + 1}")
    # Appending, as a run stopped before its file was complete can have left the folder.
    spark.createDataFrame(list(runs.items()), "window_id bigint, run string").coalesce(1).write.mode("append").parquet(path)
    return newest + 1


def clean_up(spark: SparkSession, table_path: str, keep_versions: int = KEEP_VERSIONS) -> None:
    """Remove what only versions before the newest ``keep_versions`` need, and rows that stopped runs left.

    Lists of old versions go first, so no version ever lacks rows. A clean-up that
    was stopped is completed by the next one, and repeating it changes nothing.
    """
    if keep_versions < 1:
        raise ValueError("keep_versions must be at least 1")
    versions = _versions(spark, table_path)
    kept = sorted(versions)[-keep_versions:]
    for path in folders_made(f"{table_path}/versions"):
        if int(path.rpartition("=")[2]) not in kept:
            remove_made(spark, path)
            versions.pop(int(path.rpartition("=")[2]), None)  # a stopped run can have left a folder without a list
    needed = {run for version in versions.values() for run in version.values()}
    for path in folders_made(f"{table_path}/slices"):
        if path.rpartition("=")[2] not in needed:
            remove_made(spark, path)


def _slices(spark: SparkSession, table_path: str, runs: set[str]) -> DataFrame:
    """The rows of some runs, with the ``run`` that wrote them; no other folder is looked at."""
    schema = T.StructType([*SNAPSHOT_SCHEMA.fields, T.StructField("run", T.StringType())])
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{table_path}/slices").parquet(*[f"{table_path}/slices/run={r}" for r in sorted(runs)])


def unneeded_slices(spark: SparkSession, table_path: str) -> list[str]:
    """Names of the stored runs that no version needs, whichever process wrote them."""
    files = spark.read.schema(SNAPSHOT_SCHEMA).option("recursiveFileLookup", True).parquet(f"{table_path}/slices").inputFiles()
    stored = {path.rpartition("/run=")[2].partition("/")[0] for path in files}
    return sorted(stored - {run for version in _versions(spark, table_path).values() for run in version.values()})


def read_persona_snapshot(spark: SparkSession, table_path: str, version: int | None = None) -> DataFrame:
    """The rows of a version, by default the newest one."""
    versions = _versions(spark, table_path)
    if version is not None and version not in versions:
        raise ValueError(f"version {version} is not stored; stored are {sorted(versions)}")
    runs = versions.get(max(versions, default=0) if version is None else version, {})
    current = spark.createDataFrame(list(runs.items()), "window_id bigint, run string")
    return _slices(spark, table_path, set(runs.values())).join(F.broadcast(current), ["window_id", "run"], "left_semi").drop("run")


def version_summary(spark: SparkSession, table_path: str) -> DataFrame:
    """Segments and revenue of every window in every stored version; rows that versions share are read once."""
    lists = [(v, w, run) for v, runs in _versions(spark, table_path).items() for w, run in runs.items()]
    named = spark.createDataFrame(lists, "version bigint, window_id bigint, run string")
    sums = _slices(spark, table_path, {run for _, _, run in lists}).groupBy("run", "window_id").agg(
        F.count("*").alias("segments"), F.sum("monetary").cast("decimal(38,4)").alias("revenue"))
    return sums.join(named, ["run", "window_id"]).select("version", "window_id", "segments", "revenue")
