"""Checks on submitted requests and registered files.

Each check yields one row per request with `valid` and the first `reason`
that fails, so invalid requests are refused before any data is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_FILE = "unknown_file"
UNREADABLE_NAME = "unreadable_name"
CHUNK_BELOW_1 = "chunk_below_1"
DST_CONTAINS_SRC = "dst_contains_src"


def last_component(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def readable_name(path: Column) -> Column:
    """A name starting with `_` or `.` is hidden from file listings."""
    name = last_component(path)
    return ~(name.startswith("_") | name.startswith("."))


def first_reason(*checks: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def check_sort_jobs(sort_jobs: DataFrame, record_files: DataFrame) -> DataFrame:
    """job_id, valid, reason, plus the job's fields and its source `src_path`.

    Paths compare literally (case, spaces and glob characters matter).
    Sorting a file onto its own path is allowed.
    """
    jobs = sort_jobs.dropDuplicates(["job_id"])
    files = record_files.select("file_id", F.col("path").alias("src_path"))
    j = jobs.join(files, "file_id", "left")
    reason = first_reason(
        (F.col("src_path").isNull(), UNKNOWN_FILE),
        (~readable_name(F.col("src_path")), UNREADABLE_NAME),
        (F.col("chunk_bytes") < 1, CHUNK_BELOW_1),
        (F.col("src_path").startswith(F.concat(F.col("dst_path"), F.lit("/"))), DST_CONTAINS_SRC),
    )
    return j.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def valid_sort_jobs(sort_jobs: DataFrame, record_files: DataFrame) -> DataFrame:
    return check_sort_jobs(sort_jobs, record_files).filter("valid").drop("valid", "reason")


def check_gen_requests(gen_requests: DataFrame) -> DataFrame:
    """request_id, valid, reason, plus the request's fields."""
    reqs = gen_requests.dropDuplicates(["request_id"])
    reason = first_reason(
        (F.col("strings_count") < 1, "strings_count_below_1"),
        (F.col("nums_count") < 1, "nums_count_below_1"),
        (F.col("max_str_len") < 1, "max_str_len_below_1"),
    )
    return reqs.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def current_versions(record_files: DataFrame) -> DataFrame:
    """Per path, the file that holds it now: the latest `created_at`, ties
    to the larger `file_id`. Columns: path, file_id, n_versions."""
    return (record_files.groupBy("path")
            .agg(F.max_by("file_id", F.struct("created_at", "file_id")).alias("file_id"),
                 F.count(F.lit(1)).alias("n_versions")))


def superseded_flags(record_files: DataFrame) -> DataFrame:
    """file_id, superseded: another file at the same path is newer."""
    cur = current_versions(record_files).select("path", F.col("file_id").alias("_current"))
    return (record_files.select("file_id", "path").join(cur, "path")
            .select("file_id", (F.col("file_id") != F.col("_current")).alias("superseded")))
