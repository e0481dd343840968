"""Which segments will buy again: a probability model learned from past scoring windows.

Every kept segment of a past window is one example, and whether it bought again in
the 90 days after that window is its outcome. The model looks only at a window's
own metrics, so it can score any window, the current one included, and no
purchase after a window's end reaches that window's probabilities.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import whole_days
from ..session import new_output_dir
from ..sources import tables
from .repurchase import follow_up_purchases, with_follow_up
from .windows import kept_segments_by_window, window_rows

KEYS = ["window_id", "customer_id", "country"]
LEARNED_WINDOWS = list(range(2, 8))  # their follow-up ends before the test window does
TEST_WINDOW = 10
CURRENT_WINDOW = 1


def features() -> dict:
    """What the model looks at: how often, how much, how lately and how steadily a segment bought."""
    known = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    log = lambda c: F.log1p(F.greatest(c, F.lit(0.0)))
    recency, orders = known("recency"), known("frequency")
    age = F.coalesce(whole_days(F.col("cohort_date"), F.col("as_of")).cast("double"), F.lit(0.0))
    gap = (age - recency) / F.greatest(orders - 1, F.lit(1.0))  # mean days between orders
    return {
        "recency_days": recency / 365,
        "log_recency": log(recency),
        "log_orders": log(orders),
        "log_spend": log(known("monetary")),
        "log_units": log(known("total_quantity")),
        "log_age": log(age),
        "log_gap": log(gap),
        "overdue": F.when(orders > 1, log(recency) - log(gap)).otherwise(0.0),
        "ordered_once": (orders <= 1).cast("double"),
        "steady": log(orders) * log(recency),
    }


def fit_repurchase_model(examples: DataFrame) -> PipelineModel:
    """Learn the chance of ``returned`` from kept segments.

    One made-up return and one made-up absence are added, so that the model is
    defined when all examples share one outcome, or when there are none.
    """
    names = list(features())
    known = examples.select(*[c.alias(n) for n, c in features().items()], F.col("returned").cast("double").alias("label"))
    prior = known.sparkSession.createDataFrame([(*[0.0] * len(names), label) for label in (0.0, 1.0)], known.schema)
    steps = [VectorAssembler(inputCols=names, outputCol="features"), LogisticRegression(regParam=1e-3, maxIter=50)]
    return Pipeline(stages=steps).fit(known.unionByName(prior))


def with_probability(segments: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds ``probability``, the chance that a kept segment buys again within the follow-up time."""
    inputs = features()
    scored = model.transform(segments.withColumns(inputs)).withColumn("probability", vector_to_array("probability")[1])
    return scored.drop(*inputs, "features", "rawPrediction", "prediction")


def forecast_quality(scored: DataFrame) -> DataFrame:
    """Mean squared error of the probabilities, and that of giving every segment the observed share of returns."""
    outcome = F.col("returned").cast("double")
    known = scored.where(F.col("returned").isNotNull()).groupBy("window_id")
    return known.agg(
        F.count("*").alias("segments"),
        F.avg(outcome).alias("returned_share"),
        F.avg((F.col("probability") - outcome) ** 2).alias("squared_error"),
        F.var_pop(outcome).alias("constant_squared_error"),
    )


def repurchase_forecast(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, learned: list[int] = LEARNED_WINDOWS,
    test: int = TEST_WINDOW, current: int = CURRENT_WINDOW,
) -> DataFrame:
    """Each kept segment's chance to buy again within 90 days, for the test window and the current base.

    ``model_dir`` receives the learned model and its quality on the test window. It
    must not exist yet; by default it is a new folder beside the checkpoints.
    """
    model_dir = model_dir or new_output_dir(spark, "repurchase-model")
    rows, lines = window_rows(tables.scoring_windows(spark, tables_dir), [*learned, test, current]), tables.invoice_lines(spark, tables_dir)
    kept = kept_segments_by_window(lines, rows)
    bought = follow_up_purchases(lines, [r for r in rows if r["window_id"] != current])
    examples = with_follow_up(kept.where(F.col("window_id").isin(learned)), bought)
    fit_repurchase_model(examples).write().save(f"{model_dir}/model")
    scored = with_probability(kept.where(F.col("window_id").isin(test, current)), PipelineModel.load(f"{model_dir}/model"))
    outcomes = with_follow_up(scored.select(*KEYS, "probability"), bought)
    forecast = outcomes.select(*KEYS, "probability", F.when(F.col("window_id") != current, F.col("returned")).alias("returned"))
    forecast_quality(forecast).coalesce(1).write.json(f"{model_dir}/quality")
    return forecast
