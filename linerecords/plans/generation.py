"""Generation requests: checks, synthetic files of a requested size, and
the published benchmark workload (generate, then sort)."""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.records import format_line, line_bytes
from ..operators import files
from ..operators.generate import PARAMS, generate_rows, plan_row_counts
from ..operators.positions import rank_in_order
from ..operators.validate import check_gen_requests
from ..session import scratch_path
from ..sources.textio import publish_groups, scan_files, write_grouped_lines
from .common import table
from .jobs import store_path

log = logging.getLogger(__name__)


def validate_gen_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every generation request, whether it may run, and the first reason not."""
    return check_gen_requests(table(spark, root, "gen_requests")).select("request_id", "valid", "reason")


VALIDATE_GEN_REQUESTS_SQL = """
SELECT request_id, reason IS NULL AS valid, reason FROM (
  SELECT DISTINCT request_id, CASE WHEN strings_count < 1 THEN 'strings_count_below_1'
                          WHEN nums_count < 1 THEN 'nums_count_below_1'
                          WHEN max_str_len < 1 THEN 'max_str_len_below_1' END AS reason
  FROM gen_requests)
"""


def valid_requests(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests, once each, with a seed (a request without one may
    take any draw; its id is used)."""
    reqs = check_gen_requests(table(spark, root, "gen_requests")).filter("valid")
    return reqs.select("request_id", "dst_path", "submitted_at", "size_bytes",
                       F.coalesce("seed", "request_id").alias("seed"), *PARAMS)


def generated_lines(spark: SparkSession, reqs: DataFrame) -> DataFrame:
    """Lines of each request up to its byte size: request_id, id, line, ..."""
    counts = plan_row_counts(spark, reqs.filter(F.col("size_bytes") > 0))
    sized = reqs.join(counts, "request_id", "left").withColumn(
        "n_rows", F.coalesce("n_rows", F.lit(0)).cast("long"))
    return generate_rows(spark, sized)


def _winners(reqs: DataFrame) -> list[tuple[int, str]]:
    """The request that writes each target: the latest submitted."""
    w = Window.partitionBy("dst_path").orderBy(F.col("submitted_at").desc(), F.col("request_id").desc())
    return [(r.request_id, r.dst_path) for r in
            reqs.withColumn("_r", F.row_number().over(w)).filter("_r = 1").toLocalIterator()]


def run_requests(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """Generate and write every valid request; report what was written.

    Each target gets one file, every line ending in LF; when requests share
    a target the later submitted one is written. Report per request:
    request_id, n_lines, n_bytes, n_distinct_texts, n_distinct_nums,
    max_line_bytes, seconds, bytes_per_second.
    """
    started = time.time()
    reqs = valid_requests(spark, root)
    rows = generated_lines(spark, reqs)
    staging = scratch_path(spark, "generated-staging")
    write_grouped_lines(rows, "request_id", ["id"], staging)
    publish_groups(spark, staging, "request_id",
                   [(rid, store_path(store_root, dst), True) for rid, dst in _winners(reqs)])
    seconds = max(time.time() - started, 1e-3)
    stats = (rows.groupBy("request_id")
             .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(line_bytes("line")).alias("n_bytes"),
                  F.countDistinct("text").alias("n_distinct_texts"),
                  F.countDistinct("num").alias("n_distinct_nums"),
                  F.max(line_bytes("line")).alias("max_line_bytes")))
    out = reqs.select("request_id").join(stats, "request_id", "left")
    cols = ["n_lines", "n_bytes", "n_distinct_texts", "n_distinct_nums", "max_line_bytes"]
    return out.select("request_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols],
                      F.lit(seconds).alias("seconds"),
                      (F.coalesce("n_bytes", F.lit(0)) / F.lit(seconds)).alias("bytes_per_second"))


def run_gen_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every valid request generated and written; what each file holds."""
    report = run_requests(spark, root, scratch_path(spark, "store"))
    return report.select("request_id", "n_lines", "n_bytes", "n_distinct_texts", "n_distinct_nums",
                         "max_line_bytes")


def write_requested_files(spark: SparkSession, requests: DataFrame, store_root: str, at_once: int = 4) -> list[dict]:
    """Write each request's file to its target under `store_root`, `at_once` at a time.

    Of requests that share a target, the last submitted one is written. Every
    file is a Spark job of its own, which reports its own time: request_id,
    path, lines, bytes, seconds and bytes_per_second.
    """
    last = Window.partitionBy("dst_path").orderBy(F.col("submitted_at").desc(), F.col("request_id").desc())
    wanted = requests.withColumn("_nth", F.row_number().over(last)).filter("_nth = 1").collect()

    def write(r: Row) -> dict:
        path = store_path(store_root, r.dst_path)
        done = files.generate_file(spark, path, r.size_bytes, single_file=True, seed=r.seed, **{p: r[p] for p in PARAMS})
        log.info("%s: %d lines, %d bytes, %.1f s, %.0f bytes a second", path, *(
            done[k] for k in ("lines", "bytes", "seconds", "bytes_per_second")))
        return {"request_id": r.request_id, "path": path, **done}

    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(write, wanted))


def generate_file(spark: SparkSession, root: str) -> DataFrame:
    """Every valid request's file, written and read back: request_id, pos, line."""
    made = write_requested_files(spark, valid_requests(spark, root), scratch_path(spark, "store"))
    if not made:
        return spark.createDataFrame([], "request_id long, pos long, line string")
    return scan_files(spark, {r["request_id"]: r["path"] for r in made}, "request_id").select(
        "request_id", F.col("line_no").alias("pos"), "line")


def _large_files(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "large_file_requests").withColumn("full_random", F.lit(False))


def _timed(spark: SparkSession, reports: list[dict]) -> DataFrame:
    """One row per report: request_id, sizes, whole milliseconds and bytes per second."""
    rows = []
    for r in reports:
        ms = max(1, round(1000 * r["seconds"]))
        rows.append((r["request_id"], r["lines"], r["bytes"], ms, 1000 * r["bytes"] / ms))
    return spark.createDataFrame(rows, "request_id long, n_lines long, n_bytes long, elapsed_ms long, bytes_per_second double")


def generate_file_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Generate every large requested file as one file, one after another, and time each."""
    return _timed(spark, write_requested_files(spark, _large_files(spark, root), scratch_path(spark, "store"), at_once=1))


def sort_file_single_output(spark: SparkSession, root: str) -> DataFrame:
    """Sort every large requested file into one file, and time the sort alone."""
    store = scratch_path(spark, "store")
    targets = {r.request_id: store_path(store, r.sorted_path) for r in _large_files(spark, root).collect()}
    reports = [{"request_id": r["request_id"], **files.sort_file(spark, r["path"], targets[r["request_id"]], single_file=True)}
               for r in write_requested_files(spark, _large_files(spark, root), store, at_once=1)]
    return _timed(spark, reports).select("request_id", F.lit(1).cast("long").alias("n_files"), "n_lines", "n_bytes",
                                         "elapsed_ms", "bytes_per_second")


def generate_and_sort(spark: SparkSession, root: str, store_root: str) -> tuple[DataFrame, DataFrame]:
    """The benchmark workload: generate each valid non-empty request, write
    it, sort its lines and write the sorted file beside it (`.sorted`).

    A generated line is fixed by its number and string, so the sort moves
    only (request, id, num, text) through the shuffle and renders the line
    afterwards; equal (text, num) means an equal line, so the order is the
    record order. Returns (rows: request_id, pos, line in sort order;
    report per request: n_lines, n_bytes and the seconds and bytes per
    second of the generate step and of the sort step, each step timed over
    all requests together).
    """
    reqs = valid_requests(spark, root).filter(F.col("size_bytes") > 0)
    winners = _winners(reqs)
    started = time.time()
    rows = generated_lines(spark, reqs)
    staging = scratch_path(spark, "generated-staging")
    write_grouped_lines(rows, "request_id", ["id"], staging)
    publish_groups(spark, staging, "request_id",
                   [(rid, store_path(store_root, dst), True) for rid, dst in winners])
    generated_at = time.time()
    keyed = rows.select("request_id", "id", "num", "text")
    ranked = (rank_in_order(keyed, ["text", "num"], group=["request_id"], tiebreak=["id"])
              .withColumn("line", format_line("num", "text")))
    sorted_staging = scratch_path(spark, "sorted-staging")
    write_grouped_lines(ranked, "request_id", ["pos"], sorted_staging)
    publish_groups(spark, sorted_staging, "request_id",
                   [(rid, store_path(store_root, dst) + ".sorted", True) for rid, dst in winners])
    sorted_at = time.time()
    gen_s, sort_s = max(generated_at - started, 1e-3), max(sorted_at - generated_at, 1e-3)
    report = (ranked.groupBy("request_id")
              .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(line_bytes("line")).alias("n_bytes"))
              .select("request_id", "n_lines", "n_bytes",
                      F.lit(gen_s).alias("generate_seconds"),
                      (F.col("n_bytes") / gen_s).alias("generate_bytes_per_second"),
                      F.lit(sort_s).alias("sort_seconds"),
                      (F.col("n_bytes") / sort_s).alias("sort_bytes_per_second")))
    return ranked.select("request_id", "pos", "line"), report


def generate_then_sort(spark: SparkSession, root: str) -> DataFrame:
    """Each valid non-empty request generated, written, sorted and written
    again; its lines in sort order."""
    rows, _ = generate_and_sort(spark, root, scratch_path(spark, "store"))
    return rows


def job_timing_report(spark: SparkSession, root: str) -> DataFrame:
    """Size, elapsed time and throughput of every sort job and generation
    request, each run for real and written under the session's store.

    All runnable sort jobs run as one distributed pass, and so do all valid
    generation requests; `seconds` is the wall time of the pass that ran
    the job (jobs of a pass share the cluster), and `bytes_per_second` is
    the job's bytes over that time. Columns: kind ("sort" or "generate"),
    job_id, n_lines, n_bytes, seconds, bytes_per_second, status (a sort
    job whose file holds a malformed line is reported as failed, naming
    the line).
    """
    from .jobs import run_jobs
    store = scratch_path(spark, "store")
    _, sorts = run_jobs(spark, root, store)
    gens = run_requests(spark, root, store)
    cols = ["n_lines", "n_bytes", "seconds", "bytes_per_second"]
    return (sorts.select(F.lit("sort").alias("kind"), "job_id", *cols, "status")
            .unionByName(gens.select(F.lit("generate").alias("kind"),
                                     F.col("request_id").alias("job_id"), *cols,
                                     F.lit("written").alias("status"))))
