"""Results at the edges: clock changes, white space, empty windows and versions, existing folders."""

import os
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rfmlens.functions.timefn import ntz, ts_text, whole_days
from rfmlens.operators.personas import validate_rules
from rfmlens.operators.quantiles import approx_percentiles
from rfmlens.plans import windows as W
from rfmlens.plans.snapshots import SNAPSHOT_SCHEMA, read_persona_snapshot
from rfmlens.plans.extract import write_extract
from rfmlens.plans.reports import write_delimited
from rfmlens.streaming.jobs import read_latest_epoch, write_epoch


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Europe/London"])
def test_whole_days_ignore_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        days = lambda a, b: spark.range(1).select(whole_days(ntz(a), ntz(b))).first()[0]
        assert days("2011-10-16 00:00:00", "2011-12-02 00:00:00") == 47
        assert (days("2011-03-26 12:00:00", "2011-03-27 12:00:00"), days("2011-03-26 12:00:01", "2011-03-27 12:00:00")) == (1, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_window_bounds_keep_fractions_of_a_second():
    assert ts_text(datetime(2011, 12, 1, 23, 59, 59, 999999)) == "2011-12-01 23:59:59.999999"


def test_code_with_a_line_break_is_not_valid(spark):
    rules = spark.createDataFrame([(1, "A", ["444\n", "443"], False), (2, "B", None, True)], "rule_order int, persona string, rfm_codes array<string>, is_default boolean")
    assert {r["rfm_code"]: r["is_valid"] for r in validate_rules(rules).collect()} == {"444\n": False, "443": True}


def test_delimited_text_keeps_white_space(spark, scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    write_delimited(spark.createDataFrame([("United Kingdom",), ("United Kingdom ",)], "country string"), path)
    assert spark.read.option("header", True).csv(path).distinct().count() == 2


def test_extract_leaves_an_existing_folder_alone(spark, scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    os.makedirs(os.path.join(path, "csv"))
    with pytest.raises(FileExistsError):
        write_extract(spark.range(1), path)
    assert os.listdir(path) == ["csv"]


def test_sketch_percentiles_of_any_group_size(spark):
    sizes = (1, 7, 690, 1999, 2001, 9000)
    for parts in (1, 5):
        df = spark.createDataFrame([(n, v) for n in sizes for v in range(1, n + 1)], "g int, value int").withColumn("value", F.col("value").cast("decimal(38,4)")).repartition(parts)
        for r in approx_percentiles(df, ["g"], range(101), 1000).collect():
            rank = max(1, -(-r["percentile"] * r["g"] // 100))
            assert abs(int(r["value"]) - rank) <= r["g"] / 1000, r


def test_snapshot_slices(spark, scratch, monkeypatch):
    """A window that becomes empty loses its rows; a run without its commit changes nothing."""
    path = os.path.join(scratch, uuid.uuid4().hex)
    row = {f.name: None for f in SNAPSHOT_SCHEMA.fields}
    held = {1: 2, 2: 1}
    detail = lambda spark, tables, ids: spark.createDataFrame([tuple((row | {"window_id": w}).values()) for w in ids for _ in range(held[w])], SNAPSHOT_SCHEMA)
    monkeypatch.setattr(W, "persona_detail_by_window", detail)
    counts = lambda: {r["window_id"]: r["n"] for r in read_persona_snapshot(spark, path).groupBy("window_id").agg(F.count("*").alias("n")).collect()}
    W.upsert_persona_snapshot(spark, "", path, [2, 1])
    assert counts() == {1: 2, 2: 1}
    held[1] = 0
    W.upsert_persona_snapshot(spark, "", path, [1])
    assert counts() == {2: 1}
    detail(spark, "", [2]).write.parquet(f"{path}/slices/run=stopped")
    assert counts() == {2: 1}


def test_newest_version_without_rows_reads_as_empty(spark, scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    df = spark.range(3)
    write_epoch(df, path, 0)
    write_epoch(df.where("id < 0"), path, 1)
    assert read_latest_epoch(spark, path, df.schema).count() == 0
