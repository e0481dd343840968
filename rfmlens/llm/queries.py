"""The text operators applied to the tables of a folder, with production settings.

Each function takes the session and the folder of tables and returns one row per
document, page or vector, with digests in place of long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .centroids import cluster_vectors
from .exact_copies import exact_groups
from .mixture import text_topic, with_mixture
from .near_texts import near_texts
from .near_vectors import near_vectors
from .page_text import with_main_text
from .personal_data import BASE_DETECTORS, with_personal_data
from .piece_codec import with_pieces
from .quality import fit_quality, with_quality
from .repeated_passages import without_repeats
from .token_counts import with_token_count

CONTEXT_TOKENS = 4096


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(doc_id: Column) -> Column:
    """The third of the labelled documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the training context."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_count(docs, _piece_model()).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_exact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the one that stays."""
    return exact_groups(_table(spark, tables_dir, "documents"))


def document_piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_pieces(docs, _piece_model()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document: counts by kind and where each span lies."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    base = [d.kind for d in BASE_DETECTORS]
    spans = F.col("personal_data")
    number_of = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return with_personal_data(docs).select(
        "doc_id",
        *[number_of(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["score"] >= 0.9)).cast("long").alias("n_confident"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a third of the labels is held out of training to measure it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return with_quality(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95 or more."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document among those whose 3-word shingle sets are at least 90 % alike."""
    return near_texts(_table(spark, tables_dir, "documents"))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters the training mix; and, for a mix without repeats, its probability and whether it was drawn."""
    docs = _table(spark, tables_dir, "documents").withColumn("topic", text_topic(F.col("text")))
    return with_mixture(docs, copies="copies").select("doc_id", "source", "lang", "topic", "tokens", "probability", "sampled", "copies")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier one holds."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, how tight the clusters are, and a digest of each centroid."""
    return cluster_vectors(_table(spark, tables_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    )
