"""Versions of the persona snapshot, and removal of what no reader needs any more."""

import os
import uuid

import pytest

from rfmlens.plans import snapshots as S
from rfmlens.session import made_here, remove_made, stable, temporary_stages
from rfmlens.streaming import jobs


def _detail(spark, window_id, customers):
    row = {f.name: None for f in S.SNAPSHOT_SCHEMA.fields} | {"window_id": window_id}
    return spark.createDataFrame([tuple((row | {"customer_id": c}).values()) for c in customers], S.SNAPSHOT_SCHEMA)


def _content(spark, path, version=None):
    return sorted((r["window_id"], r["customer_id"]) for r in S.read_persona_snapshot(spark, path, version).collect())


def _folders(path):
    return {part: sorted(os.listdir(f"{path}/{part}")) for part in ("slices", "versions")}


def test_kept_versions_stay_readable_and_storage_stays_flat(spark, scratch):
    path, want, sizes = f"{scratch}/{uuid.uuid4().hex}", {}, []
    state = {}
    for run in range(1, 13):
        window = run % 3
        if run == 9:  # an attempt that stops after some of its rows
            S.write_slices(_detail(spark, window, [99]), path)
        customers = [] if run == 10 else [run, run + 100]
        assert S.replace_windows(_detail(spark, window, customers), path, [window]) == run
        state = {**state, window: customers}
        want[run] = sorted((w, c) for w, own in state.items() for c in own)
        reading = S.read_persona_snapshot(spark, path, max(1, run - 1))  # began before the clean-up
        S.clean_up(spark, path, keep_versions=2)
        assert sorted((r["window_id"], r["customer_id"]) for r in reading.collect()) == want[max(1, run - 1)]
        sizes.append({part: len(own) for part, own in _folders(path).items()})
    assert [_content(spark, path, v) for v in (11, 12)] == [want[11], want[12]]
    assert _content(spark, path) == want[12]
    with pytest.raises(ValueError):
        S.read_persona_snapshot(spark, path, 10)
    assert all(s == {"slices": 4, "versions": 2} for s in sizes[3:]), sizes
    before = _folders(path)
    S.clean_up(spark, path, keep_versions=2)
    assert _folders(path) == before
    got = {(r["version"], r["window_id"]): r["segments"] for r in S.version_summary(spark, path).collect()}
    assert got == {(11, 0): 2, (11, 2): 2, (12, 0): 2, (12, 2): 2}  # run 10 left window 1 without rows


def test_clean_up_reads_the_versions_once(spark, scratch, monkeypatch):
    path, read, versions = f"{scratch}/{uuid.uuid4().hex}", [], S._versions
    for run in range(3):
        S.replace_windows(_detail(spark, 1, [run]), path, [1])
    monkeypatch.setattr(S, "_versions", lambda *a: read.append(a) or versions(*a))
    S.clean_up(spark, path, 1)
    assert len(read) == 1 and _content(spark, path) == [(1, 2)]
    assert {part: len(own) for part, own in _folders(path).items()} == {"slices": 1, "versions": 1}


def test_folders_of_others_stay(spark, scratch):
    path = f"{scratch}/{uuid.uuid4().hex}"
    S.replace_windows(_detail(spark, 1, [1]), path, [1])
    other = f"{path}/slices/run=other"
    _detail(spark, 1, [5]).write.parquet(other)
    assert made_here(spark, other) == other  # it exists, so it is not this process's own
    remove_made(spark, other)
    S.clean_up(spark, path, 1)
    assert os.path.isdir(other) and S.unneeded_slices(spark, path) == ["other"]
    assert _content(spark, path) == [(1, 1)]


def test_temporary_stages_go_when_the_work_is_over(spark):
    outside = stable(spark.range(3))
    with pytest.raises(RuntimeError), temporary_stages(spark):
        inside = stable(spark.range(4)).inputFiles()[0].removeprefix("file://")
        assert os.path.exists(inside)
        raise RuntimeError("the work failed")
    assert not os.path.exists(os.path.dirname(inside)) and outside.count() == 3


def test_stream_tables_stay_flat_over_many_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "SNAPSHOT_EVERY", 4)
    path, want, sizes = f"{scratch}/{uuid.uuid4().hex}", {}, []
    schema = spark.createDataFrame([], "k bigint, v bigint").schema
    for epoch in range(50):
        rows = [(epoch % 7, epoch), (epoch % 3, epoch)] if epoch % 7 != epoch % 3 else [(epoch % 7, epoch)]
        df = spark.createDataFrame(rows, schema).coalesce(1)
        jobs.write_changes(df, f"{path}/keyed", epoch, schema, ["k"])
        jobs.write_version(df, f"{path}/whole", epoch)
        want |= dict(rows)
        sizes.append([len(os.listdir(f"{path}/{t}")) for t in ("keyed/changes", "whole")])
        if epoch % 9 == 0 or epoch > 46:
            assert {r["k"]: r["v"] for r in jobs.current_rows(spark, f"{path}/keyed", schema, ["k"]).collect()} == want
    assert max(s[0] for s in sizes) <= 8 and sizes[-1][1] == jobs.KEPT_VERSIONS
    assert len(os.listdir(f"{path}/keyed/snapshot")) == 2
