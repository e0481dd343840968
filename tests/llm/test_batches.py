"""Texts in small steps: all of them, in order, and few at a time."""

import pyarrow as pa
from pyspark.sql import functions as F

from rfmlens.llm.batches import text_steps
from rfmlens.llm.near_texts import near_texts


def test_steps_hold_all_texts_and_few_bytes():
    texts = ["é" * (n % 50) if n % 7 else None for n in range(500)] + ["long" * 1000, "", None, "end"]
    steps = list(text_steps([pa.array(texts, pa.string()), pa.array([], pa.string()), pa.array([None], pa.string())], 1000))
    assert [t for s in steps for t in s.to_pylist()] == [*texts, None]
    assert all(sum(len((t or "").encode()) for t in s.to_pylist()[1:]) <= 1000 for s in steps)
    assert len(steps) > 20


def test_no_function_runs_twice_for_a_filter(spark, monkeypatch):
    plans = []
    from rfmlens.llm import near_texts as module
    stored = module.stable
    monkeypatch.setattr(module, "stable", lambda df, purpose: plans.append((purpose, df._jdf.queryExecution().optimizedPlan().toString())) or stored(df, purpose))
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words that all texts share and one more "), F.col("id") % 9).alias("text"))
    assert near_texts(docs).count() == 40
    assert {purpose: plan.count("ArrowEvalPython") for purpose, plan in plans if "ArrowEvalPython" in plan} == {"shingle-keys": 1, "prefixes": 1}
