"""Estimates over the records: distinct strings, heavy strings, sort-key
split points and line-size quantiles.

Each estimate is a mergeable summary computed per partition and combined
(HyperLogLog++ sketches, quantile summaries), or ranked in a distributed sort, so none needs the whole data in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sorting import sort_records as sort_op
from .common import line_sizes, records

# HyperLogLog sketch size, 2^14 registers: about 0.8% relative standard
# error, well inside a 5% bound.
SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_texts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct strings per file, plus a row with a NULL file_id
    for all files together.

    One HyperLogLog sketch per file is built in a single aggregation
    (map-side partial sketches, then merged); the overall estimate unions
    those per-file sketches instead of reading the records again.
    """
    # The sketch skips empty strings, so each string gets a letter in front.
    sketches = (records(spark, root).groupBy("file_id")
                .agg(F.hll_sketch_agg(F.concat(F.lit("x"), "text"), SKETCH_LG_K).alias("_sketch")))
    per_file = sketches.select("file_id", F.hll_sketch_estimate("_sketch").alias("n_distinct_texts"))
    overall = sketches.agg(F.hll_union_agg("_sketch").alias("_all")).select(
        F.lit(None).cast("long").alias("file_id"), F.hll_sketch_estimate("_all").alias("n_distinct_texts"))
    return per_file.unionByName(overall)


def approx_heavy_texts(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Strings carrying at least `share` of all records, with their counts.

    Counts per string are combined map-side before the shuffle, so a hot
    string costs one row per partition; the threshold is applied after.
    The counts are exact, which is within any estimate bound.
    """
    recs = records(spark, root).select("text")
    counts = recs.groupBy("text").agg(F.count(F.lit(1)).alias("n_records"))
    # The smallest whole count that reaches the share (rounding noise aside).
    least = max(1, math.ceil(share * recs.count() - 1e-9))
    return counts.filter(F.col("n_records") >= F.lit(least)).select("text", "n_records")


def approx_sort_key_splits(spark: SparkSession, root: str, parts: int = 100) -> DataFrame:
    """`parts - 1` record lines that cut the sorted records into `parts`
    pieces of about equal count, for range sharding.

    All records are ranked by one distributed sort and the evenly spaced
    lines are taken, so each split is at its exact rank at any size.
    """
    recs = records(spark, root).select("file_id", "line_no", "num", "text", "line")
    ranked = sort_op(recs, tiebreak=["file_id", "line_no"])
    m = ranked.count()
    if m == 0:
        return spark.createDataFrame([], "split_no int, line string")
    targets = spark.createDataFrame(
        [(k, max(1, min(m, round(k * m / parts)))) for k in range(1, parts)], "split_no int, pos long")
    return ranked.join(F.broadcast(targets), "pos").select("split_no", "line")


def approx_line_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile line size of each file."""
    sized = line_sizes(spark, root)
    q = F.percentile_approx("n_bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (sized.groupBy("file_id").agg(q.alias("_q"))
            .select("file_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
