"""Repairing the invoice line table: united spellings, single copies, nothing else."""

import os
import uuid
from datetime import datetime
from decimal import Decimal

import pytest

from rfmlens.plans import quality, repair
from rfmlens.plans.quality import distinct_lines
from rfmlens.plans.repair import country_repairs, invoice_lines_repair
from rfmlens.session import reading_in_tasks
from rfmlens.sources.tables import INVOICE_LINES_SCHEMA


def _line(invoice, customer, country, quantity=1):
    return (invoice, "A", "X", quantity, datetime(2011, 5, 1), Decimal("2"), customer, country)


def test_repair_unites_spellings_and_copies(spark, data_root, scratch):
    base, out = f"{scratch}/{uuid.uuid4().hex}", f"{scratch}/{uuid.uuid4().hex}"
    lines = [_line("1", 1, "France"), _line("1", 1, "France"), _line("2", 1, " france"), _line("3", 2, "EIRE"), _line("4", 2, "Eire"), _line("5", 3, None), _line("5", 3, None)]
    spark.createDataFrame(lines, INVOICE_LINES_SCHEMA).write.parquet(f"{base}/invoice_lines.parquet")
    os.symlink(os.path.join(data_root, "sf0.001", "persona_rules.parquet"), f"{base}/persona_rules.parquet")
    got = {(r["customer_id"], r["country"]): (r["segments_before"], r["monetary_before"], r["monetary_after"]) for r in invoice_lines_repair(spark, base, out).collect()}
    assert got == {(1, "France"): (2, 6, 4), (2, "EIRE"): (2, 4, 4), (3, None): (1, 4, 2)}
    repaired = spark.read.parquet(out)
    assert repaired.count() == 5 and country_repairs(repaired).count() == 0
    assert repaired.distinct().count() == 5
    assert spark.read.parquet(f"{base}/invoice_lines.parquet").count() == len(lines)


def test_distinct_lines_are_dealt_by_invoice_before_grouping(spark):
    lines = [_line(None, 1, None)] * 3 + [_line(None, 2, "EIRE")] + [_line("large", 3, "EIRE", n % 50) for n in range(500)] + [_line(str(n), 4, "EIRE") for n in range(200)]
    found = distinct_lines(spark.createDataFrame(lines, INVOICE_LINES_SCHEMA))
    copies = {}
    for line in lines:
        copies[line] = copies.get(line, 0) + 1
    assert sorted(r["copies"] for r in found.collect()) == sorted(copies.values())
    assert {(r["customer_id"], r["copies"]) for r in found.where("invoice_no is null").collect()} == {(1, 3), (2, 1)}
    plan = found.select("*")._jdf.queryExecution().executedPlan().toString()
    # Grouping whole lines before the exchange would hold a task's lines in memory.
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.partition("Exchange")[2]


def test_larger_tables_are_grouped_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_LINES", 100)
    lines = spark.createDataFrame([_line(str(n), n, "EIRE") for n in range(2000)], INVOICE_LINES_SCHEMA)
    held = quality.distinct_lines(lines).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(held) == 20 and sum(held) == 2000 and max(held) < 200
    assert quality.distinct_lines(lines.where("false")).count() == 0


def test_repaired_lines_are_read_in_more_tasks_than_files_need(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(repair, "READ_LINES", 10)
    base, key = f"{scratch}/{uuid.uuid4().hex}", "spark.sql.files.minPartitionNum"
    lines = [_line(str(n), n, "EIRE") for n in range(600)]
    spark.createDataFrame(lines, INVOICE_LINES_SCHEMA).repartition(60).write.parquet(f"{base}/invoice_lines.parquet")
    os.symlink(os.path.join(data_root, "sf0.001", "persona_rules.parquet"), f"{base}/persona_rules.parquet")
    spark.sparkContext.setJobGroup(base, "repair")
    invoice_lines_repair(spark, base, f"{base}/out")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    seen = spark.sparkContext.statusTracker()
    stages = [seen.getStageInfo(s) for job in seen.getJobIdsForGroup(base) for s in seen.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) == 60
    assert spark.read.parquet(f"{base}/out").count() == 600 and spark.conf.get(key, None) is None


def test_reading_in_tasks_gives_the_setting_back(spark):
    key = "spark.sql.files.minPartitionNum"
    spark.conf.set(key, "70")
    try:
        with pytest.raises(RuntimeError), reading_in_tasks(spark, 5):
            assert spark.conf.get(key) == "70"  # never fewer tasks than set
            raise RuntimeError("the work failed")
        with reading_in_tasks(spark, 90):
            assert spark.conf.get(key) == "90"
        assert spark.conf.get(key) == "70"
    finally:
        spark.conf.unset(key)


def test_copies_are_found_in_tasks_of_bounded_size_and_read_back(spark, scratch, monkeypatch):
    monkeypatch.setattr(quality, "READ_LINES", 10)
    base = f"{scratch}/{uuid.uuid4().hex}"
    lines = [_line(str(n), n, "EIRE") for n in range(590)] + [_line(None, None, None)] * 3 + [_line("7", 7, "EIRE")] * 7
    spark.createDataFrame(lines, INVOICE_LINES_SCHEMA).repartition(60).write.parquet(f"{base}/invoice_lines.parquet")
    spark.sparkContext.setJobGroup(base, "copies")
    found = quality.duplicate_line_groups(spark, base)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    seen = spark.sparkContext.statusTracker()
    stages = [seen.getStageInfo(s) for job in seen.getJobIdsForGroup(base) for s in seen.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) == 60
    assert {(r["invoice_no"], r["customer_id"], r["copies"]) for r in found.collect()} == {(None, None, 3), ("7", 7, 8)}
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
