"""Mix documents to target weights by iterative proportional fitting.

Tokens are summed per combination of the margins (source, language, topic).
The combinations' weights are then raked: scaled to each margin's targets in
turn until all margins fit. A document is sampled with its combination's
calibrated probability, or all documents stay and those of combinations below
their weight are repeated. Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import join_lookup, stable

MARGINS = ("source", "lang", "topic")
# A margin's default target for a value is its share of the tokens to this power: rare values gain on common ones.
FLATTENING = 0.7
LEAST_SHARE = 0.01  # values with a smaller share of the tokens gain no more than one with this share
ROUNDS_A_STEP = 3
TOLERANCE = 0.002
MOST_STEPS = 30
RATE_STEPS = 100  # steps in which rates are compared, for each factor of e


def text_topic(text: Column) -> Column:
    """What a text is about as far as its form tells: a licence notice, a table or prose."""
    return (
        F.when(text.rlike(r"(?i)\b(licen[sc]ed? under|general public license|all rights reserved|under the \w+ license)"), "notice")
        .when(text.rlike(r" \| [^|]{0,200} \| "), "table")
        .otherwise("prose")
    )


def estimated_tokens(text: Column) -> Column:
    """About one token for four bytes, and at least one."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4), F.lit(1)).cast("long")


def default_targets(cells: DataFrame, margin: str, flattening: float = FLATTENING) -> DataFrame:
    """(margin, target) from the tokens of each value; the targets of a margin sum to 1 after scaling."""
    own = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    share = F.col("tokens") / F.col("all")
    own = own.crossJoin(F.broadcast(own.agg(F.sum("tokens").alias("all")))).select(margin, (share * F.pow(F.greatest(share, F.lit(LEAST_SHARE)), F.lit(flattening - 1))).alias("target"))
    return own.crossJoin(F.broadcast(own.agg(F.sum("target").alias("all")))).select(margin, (F.col("target") / F.col("all")).alias("target"))


def raked(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` (margins, tokens) with a weight each, so that every margin's weights reach its targets.

    A value without a target gets none, and weights always sum to 1. Stops when every
    margin fits to ``TOLERANCE``, or after a fixed number of steps where targets contradict the data.
    """
    work = cells.withColumn("weight", F.col("tokens").cast("double"))
    for margin, target in targets.items():
        named = target.select(F.col(margin).alias("__value"), F.col("target").alias(f"__{margin}"))
        work = work.join(named, F.col(margin).eqNullSafe(F.col("__value")), "left").drop("__value").fillna(0.0, [f"__{margin}"])
    reached = {m: F.sum("weight").over(Window.partitionBy(m)) for m in targets}
    for _ in range(MOST_STEPS):
        for _ in range(ROUNDS_A_STEP):
            for margin, sum_of in reached.items():
                work = work.withColumn("weight", F.when(sum_of > 0, F.col("weight") * F.col(f"__{margin}") / sum_of).otherwise(0.0))
        work = stable(work, "mixture")
        gaps = work.select(*[F.abs(sum_of - F.col(f"__{m}")).alias(m) for m, sum_of in reached.items()])
        worst = gaps.agg(F.max(F.greatest(*targets, F.lit(0.0)))).first()[0]
        if worst is None or worst <= TOLERANCE:
            break
    return work.drop(*[f"__{m}" for m in targets])


def full_rate(rates: DataFrame) -> float:
    """The rate (of ``rate``, ``weight``) from which on documents are always sampled.

    Combinations with a higher rate hold at most ``TOLERANCE`` of the weight, so a few
    stray documents that can't be sampled more than once don't thin out all others.
    """
    step = F.floor(F.log("rate") * RATE_STEPS)
    steps = rates.where("rate > 0").groupBy(step.alias("step")).agg(F.sum("weight").alias("weight"), F.max("rate").alias("rate"))
    above = 0.0
    for row in steps.orderBy(F.desc("step")).collect():
        above += row["weight"]
        if above > TOLERANCE:
            return row["rate"]
    return 1.0


def single_rate(rates: DataFrame) -> float:
    """The rate (of ``rate``, ``tokens``) up to which documents enter a mix with repeats once.

    Combinations with a lower rate hold at most ``TOLERANCE`` of the tokens, so a few
    stray documents that should hardly enter don't multiply all others.
    """
    step = F.floor(F.log("rate") * RATE_STEPS)
    steps = rates.where("rate > 0").groupBy(step.alias("step")).agg(F.sum("tokens").alias("tokens"), F.min("rate").alias("rate")).orderBy("step").collect()
    below, most = 0, TOLERANCE * sum(row["tokens"] for row in steps)
    for row in steps:
        below += row["tokens"]
        if below > most:
            return row["rate"]
    return 1.0


def with_mixture(
    docs: DataFrame, targets: dict[str, DataFrame] | None = None, margins: tuple[str, ...] = MARGINS, text: str = "text", doc_id: str = "doc_id", seed: int = 17,
    copies: str | None = None,
) -> DataFrame:
    """Add ``tokens``, the calibrated ``probability`` of each document and whether it is ``sampled``.

    The largest probability is 1, so no document is repeated, and the expected
    tokens of every margin are in the targets' proportions but for twice
    ``TOLERANCE``. A null source, language
    or topic is a value of its own; a null text counts as one token. Sampling
    depends only on the document's id and text, so a rerun gives the same rows.
    Columns of ``docs`` with the names of the added ones are replaced.

    ``copies`` names a column for a mix that reaches the targets without leaving
    documents out: how often each one enters it. That is at least once, but for
    documents with a value whose target is 0.
    """
    added = [copies] if copies else []
    rows = docs.drop("probability", "sampled", *added).withColumn("tokens", estimated_tokens(F.col(text)))
    cells = stable(rows.groupBy(*margins).agg(F.sum("tokens").alias("tokens")), "mixture-cells")
    weights = raked(cells, targets or {m: default_targets(cells, m) for m in margins})
    rate = F.when(F.col("weight") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0)
    rates = weights.select(*margins, "weight", "tokens", rate.alias("rate"))
    scaled = [F.least(F.col("rate") / full_rate(rates), F.lit(1.0)).alias("probability")]
    if copies:
        scaled.append(F.when(F.col("rate") > 0, F.greatest(F.col("rate") / single_rate(rates), F.lit(1.0))).otherwise(0.0).alias("__copies"))
    rates = stable(rates.select(*margins, *scaled), "mixture-rates")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(1 << 40)) / float(1 << 40)
    mixed = join_lookup(rows, rates, list(margins), rates.count()).withColumn("sampled", draw < F.col("probability"))
    return mixed.withColumn(copies, F.floor(F.col("__copies") + draw)).drop("__copies") if copies else mixed
