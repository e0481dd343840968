"""Reports over the scored base: findings tables, rankings, groups and markets.

Every report starts from the full segment-level detail. Aggregations by
persona, country or code shrink it to a few dozen rows first; windows
without a partition (totals, running shares, ranks among personas) only ever
run on those small aggregates. Ranks over segments use the distributed
ranking operators instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import REFERENCE_WINDOW
from ..functions.numeric import percent, rounded_ratio
from ..operators.quantiles import exact_percentiles
from ..operators.ranking import rank_descending, top_k_descending
from ..session import join_lookup, new_output_dir, stable
from ..sources import tables
from .detail import detail_from_kept, kept_segments_of, persona_detail

def _all_rows() -> Window:
    """A window over every row of a small aggregate (one row per persona or country)."""
    return Window.partitionBy()


def _per_persona(detail: DataFrame) -> DataFrame:
    return detail.groupBy("customer_persona").agg(F.count("*").alias("segments"), F.sum("monetary").alias("revenue"))


def portfolio_totals_of(detail: DataFrame) -> DataFrame:
    per_customer = detail.groupBy("customer_id").agg(F.count("*").alias("k"), F.sum("monetary").alias("rev"))
    return per_customer.agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("segments"),
        F.count("*").alias("customers"),
        F.count(F.when(F.col("k") > 1, True)).alias("multi_country_customers"),
        F.sum("rev").cast("decimal(38,4)").alias("revenue"),
    )


def portfolio_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals: segments, distinct customers, multi-country customers, revenue."""
    return portfolio_totals_of(persona_detail(spark, tables_dir))


def multi_country_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored in more than one country, one row per country segment."""
    detail = persona_detail(spark, tables_dir)
    n = F.count("*").over(Window.partitionBy("customer_id"))
    return (
        detail.withColumn("n_countries", n)
        .where(F.col("n_countries") > 1)
        .select("customer_id", "country", "n_countries", "rfm_score", "monetary", "customer_persona")
    )


def persona_revenue_of(detail: DataFrame) -> DataFrame:
    per = _per_persona(detail).withColumns(
        {"all_segments": F.sum("segments").over(_all_rows()), "all_revenue": F.sum("revenue").over(_all_rows())}
    )
    return per.select(
        "customer_persona",
        "segments",
        percent("segments", "all_segments").alias("pct_segments"),
        F.col("revenue").cast("decimal(38,4)").alias("revenue"),
        percent("revenue", "all_revenue", 1, 4, 4).alias("pct_revenue"),
        rounded_ratio("revenue", "segments", 2, num_scale=4).alias("avg_segment_value"),
    ).orderBy(F.desc("revenue"), "customer_persona")


def persona_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per persona: segments, revenue, their shares of the whole, average segment value."""
    return persona_revenue_of(persona_detail(spark, tables_dir))


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running share of segments and revenue held by the top personas by revenue."""
    per = _per_persona(persona_detail(spark, tables_dir))
    order = Window.orderBy(F.desc("revenue"), "customer_persona")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per.withColumns(
        {
            "position": F.row_number().over(order).cast("bigint"),
            "cum_segments": F.sum("segments").over(running),
            "cum_revenue": F.sum("revenue").over(running),
            "all_segments": F.sum("segments").over(_all_rows()),
            "all_revenue": F.sum("revenue").over(_all_rows()),
        }
    )
    return out.select(
        "customer_persona",
        "position",
        F.col("cum_segments").cast("bigint"),
        F.col("cum_revenue").cast("decimal(38,4)"),
        percent("cum_segments", "all_segments").alias("cum_pct_segments"),
        percent("cum_revenue", "all_revenue", 1, 4, 4).alias("cum_pct_revenue"),
    )


def _exact_average_key() -> F.Column:
    # Revenue per segment with twelve decimal places: a sort key for averages.
    return F.col("revenue").cast("decimal(26,4)") / F.col("segments").cast("decimal(12,0)")


def persona_value_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personas ranked by average segment value; equal averages share a rank."""
    per = _per_persona(persona_detail(spark, tables_dir))
    rank = F.rank().over(Window.orderBy(F.desc(_exact_average_key())))
    return per.select(
        "customer_persona",
        "segments",
        rounded_ratio("revenue", "segments", 2, num_scale=4).alias("avg_segment_value"),
        rank.cast("bigint").alias("value_rank"),
    )


def persona_value_ratio(spark: SparkSession, tables_dir: str, focus: str = "At Risk") -> DataFrame:
    """How many times the focus persona's average segment value is each other persona's."""
    per = _per_persona(persona_detail(spark, tables_dir))
    # One row: the focus persona's totals, carried as literals.
    row = per.where(F.col("customer_persona") == F.lit(focus)).collect()
    if not row:
        return per.where(F.lit(False)).select("customer_persona", F.lit(None).cast("decimal(38,2)").alias("value_ratio"))
    f_rev, f_seg = row[0]["revenue"], row[0]["segments"]
    num = F.lit(f_rev).cast("decimal(38,4)") * F.col("segments")
    den = F.col("revenue") * F.lit(f_seg)
    return per.where(F.col("customer_persona") != F.lit(focus)).select(
        "customer_persona", rounded_ratio(num, den, 2, num_scale=4, den_scale=4).alias("value_ratio")
    )


def persona_group_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and shares for named, possibly overlapping groups of personas."""
    per = _per_persona(persona_detail(spark, tables_dir))
    totals = per.agg(F.sum("segments").alias("s"), F.sum("revenue").alias("r")).collect()[0]
    all_seg, all_rev = totals["s"] or 0, totals["r"]
    members = tables.persona_groups(spark, tables_dir).distinct()
    joined = members.join(per, members["persona"] == per["customer_persona"], "left")
    zero, none = F.lit(0).cast("decimal(38,4)"), F.lit(0).cast("decimal(38,1)")
    grouped = joined.groupBy("group_name").agg(
        F.coalesce(F.sum("segments"), F.lit(0)).cast("bigint").alias("segments"),
        F.coalesce(F.sum("revenue"), zero).cast("decimal(38,4)").alias("revenue"),
    )
    return grouped.select(
        "group_name",
        "segments",
        F.coalesce(percent(F.col("segments"), F.lit(all_seg)), none).alias("pct_segments"),
        "revenue",
        F.coalesce(percent(F.col("revenue"), F.lit(all_rev).cast("decimal(38,4)"), 1, 4, 4), none).alias("pct_revenue"),
    )


def country_distribution_of(detail: DataFrame) -> DataFrame:
    per = detail.groupBy("country").agg(F.count("*").alias("segments"))
    return per.select(
        "country", "segments", percent("segments", F.sum("segments").over(_all_rows())).alias("pct_segments")
    ).orderBy(F.desc("segments"), F.asc_nulls_last("country"))


def country_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments per country and each country's share, largest first."""
    return country_distribution_of(persona_detail(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """The k countries with most segments, shares of the whole base."""
    dist = country_distribution_of(persona_detail(spark, tables_dir))
    pos = F.row_number().over(Window.orderBy(F.desc("segments"), F.asc_nulls_last("country")))
    return (
        dist.withColumn("rank_position", pos.cast("bigint"))
        .where(F.col("rank_position") <= k)
        .select("rank_position", "country", "segments", "pct_segments")
    )


def country_persona_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments, revenue and average value per (country, persona)."""
    detail = persona_detail(spark, tables_dir)
    per = detail.groupBy("country", "customer_persona").agg(F.count("*").alias("segments"), F.sum("monetary").alias("revenue"))
    in_country = F.sum("segments").over(Window.partitionBy("country"))
    return per.select(
        "country",
        "customer_persona",
        "segments",
        F.col("revenue").cast("decimal(38,4)"),
        percent(F.col("segments"), in_country).alias("pct_of_country"),
        rounded_ratio("revenue", "segments", 2, num_scale=4).alias("avg_segment_value"),
    )


def persona_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, mean and max of recency, frequency and monetary per persona, plus median spend."""
    detail = persona_detail(spark, tables_dir)
    stats = detail.groupBy("customer_persona").agg(
        F.count("*").alias("segments"),
        F.min("recency").alias("min_recency"),
        F.sum("recency").alias("sum_recency"),
        F.max("recency").alias("max_recency"),
        F.min("frequency").alias("min_frequency"),
        F.sum("frequency").alias("sum_frequency"),
        F.max("frequency").alias("max_frequency"),
        F.min("monetary").alias("min_monetary"),
        F.sum("monetary").alias("sum_monetary"),
        F.max("monetary").alias("max_monetary"),
    )
    medians = exact_percentiles(
        detail.select("customer_persona", F.col("monetary").alias("value")), ["customer_persona"], [50]
    ).select("customer_persona", F.col("value").alias("median_monetary"))
    n_personas = stats.count()
    joined = join_lookup(stats, medians, ["customer_persona"], n_personas, "left")
    return joined.select(
        "customer_persona",
        "segments",
        "min_recency",
        rounded_ratio("sum_recency", "segments", 2).alias("avg_recency"),
        "max_recency",
        "min_frequency",
        rounded_ratio("sum_frequency", "segments", 2).alias("avg_frequency"),
        "max_frequency",
        F.col("min_monetary").cast("decimal(38,4)"),
        rounded_ratio("sum_monetary", "segments", 2, num_scale=4).alias("avg_monetary"),
        F.col("max_monetary").cast("decimal(38,4)"),
        F.col("median_monetary").cast("decimal(38,4)"),
    )


def segment_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scored segment: cancelled invoices, returned units, refunded and gross value, with persona."""
    kept = kept_segments_of(tables.invoice_lines(spark, tables_dir), REFERENCE_WINDOW, with_returns=True)
    detail = detail_from_kept(kept, tables.persona_rules(spark, tables_dir))
    return detail.select(
        "customer_id",
        "country",
        "customer_persona",
        F.col("cancelled_invoices").cast("bigint"),
        "returned_units",
        "refund_value",
        "gross_value",
    )


def top_segments_by_value(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most valuable segments; every segment tied at the cut is kept."""
    detail = persona_detail(spark, tables_dir).select("customer_id", "country", "monetary", "frequency", "customer_persona")
    return top_k_descending(detail, "monetary", k).select(
        "customer_id", "country", "monetary", "frequency", "customer_persona", "value_rank"
    )


def winback_list(detail: DataFrame, persona: str = "At Risk") -> DataFrame:
    """All segments of the win-back persona ranked by spend, none capped."""
    chosen = detail.where(F.col("customer_persona") == F.lit(persona)).select(
        "customer_id", "country", "rfm_score", "recency", "frequency", "monetary"
    )
    return rank_descending(chosen, "monetary").select(
        "customer_id", "country", "rfm_score", "recency", "frequency", "monetary", "value_rank"
    )


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated text files with a header line into a new folder, white space as it is."""
    as_is = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("errorifexists").options(header=True, **as_is).csv(path)


def winback_targets(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, persona: str = "At Risk"
) -> DataFrame:
    """Campaign list of a win-back persona, most valuable first; also written as delimited text.

    ``out_dir`` must not exist yet; by default a new folder under the
    cluster's shared checkpoint folder is used.
    """
    ranked = stable(winback_list(persona_detail(spark, tables_dir), persona))
    ordered = ranked.orderBy("value_rank", "customer_id", "country")
    write_delimited(ordered, out_dir or new_output_dir(spark, "winback-targets"))
    return ordered


def customer_persona_lookup(detail: DataFrame, ids: DataFrame) -> DataFrame:
    """Current segments of the given customers (any number of ids; NULLs and repeats ignored)."""
    wanted = ids.select(F.col(ids.columns[0]).cast("bigint").alias("customer_id")).where(F.col("customer_id").isNotNull())
    return detail.join(wanted, "customer_id", "left_semi").select("customer_id", "country", "rfm_score", "customer_persona")


def customer_persona_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per scored customer: segments, total spend, personas held, top persona, countries."""
    detail = persona_detail(spark, tables_dir)
    # Largest spend first, then smallest country with NULL last.
    order_key = F.struct(
        (F.lit(0).cast("decimal(38,4)") - F.col("monetary")).alias("neg"),
        F.col("country").isNull().alias("no_country"),
        F.col("country").alias("c"),
    )
    return detail.groupBy("customer_id").agg(
        F.count("*").alias("n_segments"),
        F.sum("monetary").cast("decimal(38,4)").alias("total_monetary"),
        F.array_sort(F.collect_set("customer_persona")).alias("personas"),
        F.min_by("customer_persona", order_key).alias("top_persona"),
        F.array_sort(F.collect_set("country")).alias("countries"),
    )


def cohort_month_persona_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persona mix of the segments that started in each cohort month."""
    detail = persona_detail(spark, tables_dir)
    per = detail.groupBy("cohort_month", "customer_persona").agg(
        F.count("*").alias("segments"), F.sum("monetary").alias("revenue"), F.sum("recency").alias("sum_recency")
    )
    return per.select(
        "cohort_month",
        "customer_persona",
        "segments",
        F.col("revenue").cast("decimal(38,4)"),
        rounded_ratio("sum_recency", "segments", 2).alias("avg_recency"),
    )
