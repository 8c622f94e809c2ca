"""Exact duplicates of whole texts, found with DataFrame functions only.

Two texts are equal when they agree after all ASCII white space is deleted.
Copies are combined in three steps, so that a text held by a third of all
rows never meets in one task: each task first merges its own copies (the
partial aggregation), a merge per (digest, salt) follows, and the few salt
winners of a text are merged last. Every step groups by the whole content
beside its digest, so texts that merely share a digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .tables import keep_ids

ASCII_SPACE = " \t\n\x0b\x0c\r"
SALTS = 16


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ASCII_SPACE, "")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, digest.

    Of equal texts the longest original stays, then the smallest id; a null
    id comes last. Rows that repeat an id and its text cannot be told apart:
    each counts in `group_size` and all share one decision. An empty table
    gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n"),
        squeezed(F.col(text_col)).alias("body"),
    ).withColumn("digest", digest(F.col("body")))
    # The smallest value is the best row: longest, then an id, then the smallest.
    rank = F.struct((-F.col("n")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    salted = (rows.withColumn("salt", F.spark_partition_id() % SALTS)
              .groupBy("digest", "salt", "body")
              .agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("group_size")))
    # Dealt out by digest alone, so that all contents of a digest meet below too.
    merged = (salted.repartition("digest").groupBy("digest", "body")
              .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size")))
    # Only where one digest has several contents is the content needed below.
    shared = F.count(F.lit(1)).over(Window.partitionBy("digest")) > 1
    groups = materialize(merged.select(
        "digest", F.when(shared, F.col("body")).alias("body"),
        F.col("best.doc_id").alias("keep_id"), "group_size"))
    narrow = rows.select("doc_id", "digest")
    found = narrow.join(groups.filter("body IS NULL").drop("body"), "digest")
    mixed = groups.filter("body IS NOT NULL")
    if not mixed.isEmpty():
        found = found.unionByName(
            rows.select("doc_id", "digest", "body").join(mixed, ["digest", "body"]).drop("body"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    return keep_ids(docs, find_copies(docs, id_col, text_col).filter("kept"), id_col)
