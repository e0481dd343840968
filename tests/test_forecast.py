"""The repurchase forecast: quality on a window it has not seen, no look ahead, and histories with one outcome."""

import os
from datetime import datetime
from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rfmlens.functions.timefn import ntz
from rfmlens.plans.forecast import fit_repurchase_model, repurchase_forecast, with_probability
from rfmlens.sources import tables

SEGMENTS = "window_id long, as_of timestamp_ntz, customer_id long, country string, recency long, frequency long, monetary decimal(38,4), total_quantity long, cohort_date timestamp_ntz, returned boolean"


def test_forecast_beats_the_observed_share_and_does_not_look_ahead(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.01")
    forecast = repurchase_forecast(spark, source, f"{tmp_path}/model")
    quality = spark.read.json(f"{tmp_path}/model/quality").first()
    assert quality["window_id"] == 10 and quality["segments"] >= 500
    assert quality["squared_error"] <= 0.85 * quality["constant_squared_error"]
    assert PipelineModel.load(f"{tmp_path}/model/model").stages
    assert forecast.where("probability is null or probability not between 0 and 1 or (window_id = 1) != (returned is null)").isEmpty()

    windows = tables.scoring_windows(spark, source)
    end = windows.where("window_id = 10").first()["window_end"]
    tables.invoice_lines(spark, source).where(F.col("invoice_ts") <= ntz(end)).write.parquet(f"{tmp_path}/cut/invoice_lines.parquet")
    windows.write.parquet(f"{tmp_path}/cut/scoring_windows.parquet")
    chances = lambda df: {(r["customer_id"], r["country"]): round(r["probability"], 9) for r in df.where("window_id = 10").collect()}
    assert chances(repurchase_forecast(spark, f"{tmp_path}/cut")) == chances(forecast)


def test_model_is_defined_for_one_outcome_and_for_no_history(spark):
    day = datetime(2011, 1, 1)
    rows = [(1, day, n, "UK", 10 * n, n, Decimal(n), None, day, True) for n in range(1, 6)] + [(1, day, 9, None, None, 0, Decimal(0), None, None, True)]
    segments = spark.createDataFrame(rows, SEGMENTS)
    for examples in (segments, segments.limit(0)):
        scored = with_probability(segments.drop("returned"), fit_repurchase_model(examples)).collect()
        assert len(scored) == 6 and all(0 <= r["probability"] <= 1 for r in scored)
