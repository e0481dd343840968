"""Exact duplicates by content-defined chunk recipes.

Each text, with white space removed, is cut where its own content says so (at
the first sentence end after a least length), so a passage shared by many
documents gives the same chunks wherever it stands. Distinct chunks are
gathered once to prove that their 128-bit identifiers never stand for two
different chunks. From then on a document is its recipe, the ordered list of
identifiers: equal recipes mean equal texts, and long texts need not move again.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]+"
LEAST_CHUNK = 512
LONGEST_CHUNK = 8192


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def content_chunks(text: Column) -> Column:
    """The whole text cut after the first sentence end past the least length; joined, the chunks give the text."""
    cut = rf"(?s).{{{LEAST_CHUNK},{LONGEST_CHUNK}}}?(?<=[.!?;])|.{{1,{LONGEST_CHUNK}}}"
    return F.regexp_extract_all(text, F.lit(cut), F.lit(0))


def chunk_identifier(seed: int) -> Callable[[Column], Column]:
    """A 128-bit identifier of a chunk; each seed gives another family."""
    return lambda chunk: F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("a"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("b"))


def verified_identifier(chunks: DataFrame, families: Callable[[int], Callable[[Column], Column]] = chunk_identifier) -> Callable[[Column], Column]:
    """The first identifier family that gives all distinct values of ``chunks.chunk`` distinct identifiers.

    Copies of a chunk collapse before the shuffle, so each distinct chunk moves once per task.
    """
    seed = 0
    while True:
        identify = families(seed)
        distinct = chunks.select(identify(F.col("chunk")).alias("id"), "chunk").groupBy("id", "chunk").agg(F.count("*").alias("n"))
        if distinct.groupBy("id").agg(F.count("*").alias("texts")).where("texts > 1").isEmpty():
            return identify
        seed += 1


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", families: Callable[[int], Callable[[Column], Column]] = chunk_identifier) -> DataFrame:
    """One row per document: the document that stands for its text, and the size of its group.

    Texts are equal when they are identical without ASCII white space; a null
    text counts as empty. Of a group, the document with the most characters in
    its original text stays, then the one with the smallest id (a null id comes
    last). Repeated rows are members like any other, so a row repeated with its
    id is marked as kept each time; :func:`keep_one_per_text` keeps it once.
    """
    prepared = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_chars"),
        squeezed(F.col(text)).alias("squeezed"),
    )
    identify = verified_identifier(prepared.select(F.explode(content_chunks(F.col("squeezed"))).alias("chunk")), families)
    recipes = prepared.select(
        "doc_id", "n_chars", F.sha2("squeezed", 256).alias("text_sha256"),
        F.transform(content_chunks(F.col("squeezed")), identify).alias("recipe"),
    )
    best = F.min(F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id")))
    groups = recipes.groupBy(F.col("recipe").alias("group_recipe")).agg(best.alias("best"), F.count("*").alias("group_size"))
    return recipes.join(groups, F.col("recipe") == F.col("group_recipe")).select(
        "doc_id", F.col("best")["id"].alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best")["id"]).alias("kept"), "text_sha256",
    )


def keep_one_per_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document left of each group of equal texts, all columns as they were."""
    key, id_of = "__text_key", "__kept_id"
    kept = exact_groups(docs, doc_id, text).where("kept").select(F.col("doc_id").alias(id_of), F.col("text_sha256").alias("__kept_key")).distinct()
    keyed = docs.withColumn(key, F.sha2(squeezed(F.col(text)), 256))
    same = keyed[key].eqNullSafe(kept["__kept_key"]) & keyed[doc_id].eqNullSafe(kept[id_of])
    return keyed.join(kept, same, "left_semi").dropDuplicates([key, doc_id]).drop(key)
