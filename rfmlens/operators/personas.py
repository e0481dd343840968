"""Persona rules: ordered, overlapping lists of RFM codes, first match wins.

The rule table is resolved once into a lookup of the 64 possible codes
(each digit 1 to 4). Segments then pick up their persona through a broadcast
join with that 64-row table, whose size is fixed by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# The number of possible codes: three digits, each 1 to 4.
CODE_COUNT = 64


def default_rule(rules: DataFrame) -> tuple[str, int]:
    """The (persona, rule_order) of the single default row; fails otherwise."""
    rows = rules.where(F.col("is_default")).select("persona", "rule_order").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"persona rules need exactly one default row, found {len(rows) if len(rows) < 2 else 'several'}")
    return rows[0]["persona"], rows[0]["rule_order"]


def all_codes(spark) -> DataFrame:
    """The 64 three-digit codes 111 to 444."""
    d = F.col("id")
    return spark.range(CODE_COUNT).select(
        F.concat(
            (F.floor(d / 16) + 1).cast("string"),
            (F.floor(d / 4) % 4 + 1).cast("string"),
            (d % 4 + 1).cast("string"),
        ).alias("rfm_score")
    )


def rule_codes(rules: DataFrame) -> DataFrame:
    """One row per (non-default rule, distinct code written in it)."""
    return rules.where(~F.col("is_default")).select(
        "rule_order", "persona", F.explode(F.array_distinct("rfm_codes")).alias("rfm_code")
    )


def code_personas(rules: DataFrame) -> DataFrame:
    """Each of the 64 codes with the persona and rule_order of its first matching rule, else the default."""
    default_persona, default_order = default_rule(rules)
    first = (
        rule_codes(rules)
        .groupBy("rfm_code")
        .agg(F.min(F.struct("rule_order", "persona")).alias("hit"))
        .withColumnRenamed("rfm_code", "rfm_score")
    )
    codes = all_codes(rules.sparkSession)
    return codes.join(F.broadcast(first), "rfm_score", "left").select(
        "rfm_score",
        F.coalesce(F.col("hit.persona"), F.lit(default_persona)).alias("customer_persona"),
        F.coalesce(F.col("hit.rule_order"), F.lit(default_order)).cast("int").alias("rule_order"),
    )


def assign_persona(scored: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``customer_persona``; a NULL or unmatched code takes the default persona."""
    default_persona, _ = default_rule(rules)
    lookup = code_personas(rules).select(F.col("rfm_score").alias("__code"), "customer_persona")
    joined = scored.join(F.broadcast(lookup), scored["rfm_score"] == lookup["__code"], "left").drop("__code")
    return joined.withColumn("customer_persona", F.coalesce(F.col("customer_persona"), F.lit(default_persona)))


def validate_rules(rules: DataFrame) -> DataFrame:
    """Per (rule, code) written: is it a valid code, which earlier rule shadows it, does it win."""
    default_rule(rules)
    codes = rule_codes(rules)
    earlier = Window.partitionBy("rfm_code").orderBy("rule_order").rowsBetween(Window.unboundedPreceding, -1)
    out = codes.withColumns(
        {
            "is_valid": F.coalesce(F.col("rfm_code").rlike(r"^[1-4]{3}\z"), F.lit(False)),
            "shadowed_by": F.min("rule_order").over(earlier),
        }
    )
    return out.select(
        F.col("rule_order").cast("int"),
        "persona",
        "rfm_code",
        "is_valid",
        F.col("shadowed_by").cast("int"),
        (F.col("is_valid") & F.col("shadowed_by").isNull()).alias("wins"),
    )
