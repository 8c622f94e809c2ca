"""Sort jobs: byte shards, sorted runs, end-to-end sorts and their outputs.

A sort job names a registered file, a target path, a shard size and the
order to use. The file's lines come from the delivered lines; outputs are
written under a store root, where a job's `dst_path` names its target.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.records import line_bytes, malformed_reason, strip_bom
from ..operators.records import malformed_lines, parse_records
from ..operators.sizing import shard_number, shard_summary, with_byte_offsets
from ..operators.sorting import sort_records as sort_op
from ..operators.validate import valid_sort_jobs
from ..session import join_lookup, materialize, scratch_path
from ..sources.delivered import file_lines
from ..sources.textio import publish_groups, write_grouped_lines
from .common import line_sizes, lines, table

JOB_FIELDS = ["job_id", "file_id", "dst_path", "chunk_bytes", "compat", "single_file", "submitted_at"]


def valid_jobs(spark: SparkSession, root: str) -> DataFrame:
    return valid_sort_jobs(table(spark, root, "sort_jobs"),
                           table(spark, root, "record_files")).select(*JOB_FIELDS, "src_path")


def malformed_files(record_lines: DataFrame) -> DataFrame:
    """file_id of the files that hold a malformed line.

    Lines are checked as they are read. Repeated deliveries are told apart by the
    outcome alone, so no text is shuffled.
    """
    malformed = malformed_reason(strip_bom("line", "line_no")).isNotNull()
    return (record_lines.select("file_id", "line_no", "received_at", malformed.alias("_malformed"))
            .groupBy("file_id", "line_no").agg(F.min_by("_malformed", "received_at").alias("_malformed"))
            .filter("_malformed").select("file_id").distinct())


def runnable_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Valid jobs whose file holds no malformed line."""
    return valid_jobs(spark, root).join(malformed_files(table(spark, root, "record_lines")), "file_id", "left_anti")


def job_file_offsets(spark: SparkSession, root: str, jobs: DataFrame, with_lines: bool = False) -> DataFrame:
    """Lines of the jobs' files with byte offsets, one row per (job, line);
    the text itself only `with_lines`.

    Offsets are computed once per file (a file sorted by two jobs is
    measured once), then the jobs are attached by a size-checked lookup.
    """
    fl = lines(spark, root) if with_lines else line_sizes(spark, root)
    wanted = jobs.select("file_id").distinct()
    fl = join_lookup(fl, wanted, "file_id", "left_semi")
    off = with_byte_offsets(fl, ["file_id"], ["line_no"], tiebreak=[])
    return join_lookup(off, jobs, "file_id")


def shard_by_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Each valid job's lines assigned to shards of about `chunk_bytes`."""
    jobs = valid_jobs(spark, root).select("job_id", "file_id", "chunk_bytes")
    off = job_file_offsets(spark, root, jobs)
    return off.select("job_id", "line_no", "byte_offset",
                      shard_number("byte_offset", "chunk_bytes").alias("shard"))


SHARD_BY_BYTES_SQL = """
WITH once AS (
  SELECT file_id, line_no, arg_min(line, received_at) AS line FROM record_lines GROUP BY ALL
), lines AS (
  SELECT file_id, line_no,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM once
), j AS (SELECT DISTINCT s.* FROM sort_jobs s JOIN record_files f USING (file_id)
         WHERE NOT (starts_with(split_part(f.path, '/', -1), '_') OR starts_with(split_part(f.path, '/', -1), '.'))
           AND s.chunk_bytes >= 1 AND NOT starts_with(f.path, s.dst_path || '/')
), off AS (
  SELECT file_id, line_no,
         (sum(strlen(line) + 1) OVER (PARTITION BY file_id ORDER BY line_no) - (strlen(line) + 1))::BIGINT AS byte_offset,
         (strlen(line) + 1)::BIGINT AS n_bytes
  FROM lines
)
SELECT j.job_id, o.line_no, o.byte_offset, (greatest(o.byte_offset - 1, 0) // j.chunk_bytes)::BIGINT AS shard
FROM j JOIN off o USING (file_id)
"""


def _shards(spark: SparkSession, root: str) -> DataFrame:
    jobs = valid_jobs(spark, root).select("job_id", "file_id", "chunk_bytes")
    off = job_file_offsets(spark, root, jobs)
    return off.withColumn("shard", shard_number("byte_offset", "chunk_bytes"))


def chunk_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per valid job and non-empty shard: first and last line, start byte,
    lines and bytes."""
    return shard_summary(_shards(spark, root), ["job_id"]).select(
        "job_id", "shard", "first_line_no", "last_line_no", "start_byte", "n_lines",
        F.col("n_bytes").cast("long").alias("n_bytes"))


CHUNK_BOUNDS_SQL = """
SELECT job_id, shard, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       min(byte_offset) AS start_byte, count(*) AS n_lines, sum(n_bytes)::BIGINT AS n_bytes
FROM (""" + SHARD_BY_BYTES_SQL.replace(
    "SELECT j.job_id, o.line_no, o.byte_offset,",
    "SELECT j.job_id, o.line_no, o.byte_offset, o.n_bytes,") + """) GROUP BY job_id, shard
"""


def job_shard_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per valid job: lines, bytes and shards of its input (0s when empty)."""
    jobs = valid_jobs(spark, root).select("job_id")
    per_job = (_shards(spark, root).groupBy("job_id")
               .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("n_bytes").alias("n_bytes"),
                    F.countDistinct("shard").alias("n_shards")))
    return (jobs.join(per_job, "job_id", "left")
            .select("job_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ["n_lines", "n_bytes", "n_shards"]]))


JOB_SHARD_STATS_SQL = """
WITH s AS (""" + SHARD_BY_BYTES_SQL.replace(
    "SELECT j.job_id, o.line_no, o.byte_offset,",
    "SELECT j.job_id, o.line_no, o.byte_offset, o.n_bytes,") + """),
jobs AS (SELECT DISTINCT s.job_id FROM sort_jobs s JOIN record_files f USING (file_id)
         WHERE NOT (starts_with(split_part(f.path, '/', -1), '_') OR starts_with(split_part(f.path, '/', -1), '.'))
           AND s.chunk_bytes >= 1 AND NOT starts_with(f.path, s.dst_path || '/'))
SELECT jobs.job_id, count(s.line_no)::BIGINT AS n_lines, coalesce(sum(s.n_bytes), 0)::BIGINT AS n_bytes,
       count(DISTINCT s.shard)::BIGINT AS n_shards
FROM jobs LEFT JOIN s USING (job_id) GROUP BY jobs.job_id
"""


def job_lines(spark: SparkSession, root: str, jobs: DataFrame, with_shards: bool = True) -> DataFrame:
    """Parsed lines of the jobs' files, one row per (job, line), with the
    line's `n_bytes` and, with `with_shards`, its `byte_offset` and `shard`.

    A file sorted by several jobs is read and measured once; the jobs are
    attached by a size-checked lookup.
    """
    fl = join_lookup(lines(spark, root), jobs.select("file_id").distinct(), "file_id", "left_semi")
    if with_shards:
        fl = with_byte_offsets(fl, ["file_id"], ["line_no"]).drop("pos")
    else:
        fl = fl.withColumn("n_bytes", line_bytes("line"))
    joined = join_lookup(fl, jobs, "file_id")
    if with_shards:
        joined = joined.withColumn("shard", shard_number("byte_offset", "chunk_bytes"))
    return parse_records(joined, on_malformed="drop")


def job_shard_skew(spark: SparkSession, root: str) -> DataFrame:
    """How unevenly each valid job's file falls into its byte shards.

    Per valid job: n_shards (shards holding a line), max_shard_bytes and
    min_shard_bytes over those shards, max_line_bytes, and n_long_lines,
    the lines longer than chunk_bytes (each leaves a gap in the shard
    numbers and makes its shard larger than asked). Jobs without lines get
    zeros. Shard totals come from a map-side combined aggregation.
    """
    jobs = valid_jobs(spark, root).select("job_id", "chunk_bytes")
    per_shard = (_shards(spark, root).groupBy("job_id", "shard")
                 .agg(F.sum("n_bytes").alias("_b"), F.max("n_bytes").alias("_longest"),
                      F.count_if(F.col("n_bytes") > F.col("chunk_bytes")).alias("_long")))
    per_job = (per_shard.groupBy("job_id")
               .agg(F.count(F.lit(1)).alias("n_shards"), F.max("_b").alias("max_shard_bytes"),
                    F.min("_b").alias("min_shard_bytes"), F.max("_longest").alias("max_line_bytes"),
                    F.sum("_long").alias("n_long_lines")))
    cols = ["n_shards", "max_shard_bytes", "min_shard_bytes", "max_line_bytes", "n_long_lines"]
    return (jobs.join(per_job, "job_id", "left")
            .select("job_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]))


JOB_SHARD_SKEW_SQL = """
WITH s AS (""" + SHARD_BY_BYTES_SQL.replace(
    "SELECT j.job_id, o.line_no, o.byte_offset,",
    "SELECT j.job_id, j.chunk_bytes, o.line_no, o.byte_offset, o.n_bytes,") + """),
jobs AS (SELECT DISTINCT s.job_id FROM sort_jobs s JOIN record_files f USING (file_id)
         WHERE NOT (starts_with(split_part(f.path, '/', -1), '_') OR starts_with(split_part(f.path, '/', -1), '.'))
           AND s.chunk_bytes >= 1 AND NOT starts_with(f.path, s.dst_path || '/')),
per_shard AS (SELECT job_id, shard, sum(n_bytes) AS b, max(n_bytes) AS longest,
                     count(*) FILTER (WHERE n_bytes > chunk_bytes) AS long_lines
              FROM s GROUP BY job_id, shard)
SELECT jobs.job_id, count(p.shard)::BIGINT AS n_shards, coalesce(max(p.b), 0)::BIGINT AS max_shard_bytes,
       coalesce(min(p.b), 0)::BIGINT AS min_shard_bytes, coalesce(max(p.longest), 0)::BIGINT AS max_line_bytes,
       coalesce(sum(p.long_lines), 0)::BIGINT AS n_long_lines
FROM jobs LEFT JOIN per_shard p USING (job_id) GROUP BY jobs.job_id
"""


def _runnable_lines(spark: SparkSession, root: str, jobs: DataFrame | None = None,
                    with_shards: bool = True) -> DataFrame:
    """Lines of runnable jobs, with their shard unless not wanted, parsed: one row per (job, line)."""
    return job_lines(spark, root, runnable_jobs(spark, root) if jobs is None else jobs, with_shards)


def sort_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each byte shard of each runnable job sorted on its own, as the runs
    of an external sort (job order: compat or default per job)."""
    rl = _runnable_lines(spark, root)
    ranked = sort_op(rl, compat=F.col("compat"), group=["job_id", "shard"], tiebreak=["line_no"], keep=["line"])
    return ranked.select("job_id", "shard", "pos", "line")


def standing_jobs(jobs: DataFrame) -> DataFrame:
    """The job whose file stands at each target: the latest submitted, ties to the larger job id."""
    w = Window.partitionBy("dst_path").orderBy(F.col("submitted_at").desc(), F.col("job_id").desc())
    return jobs.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def _targets(jobs: DataFrame) -> list[tuple[int, str, bool]]:
    """(job_id, dst_path, single_file) of the job that wins each target. Bounded by the jobs."""
    winners = standing_jobs(jobs).select("job_id", "dst_path", "single_file")
    return [(r.job_id, r.dst_path, bool(r.single_file)) for r in winners.toLocalIterator()]


def store_path(store_root: str, path: str) -> str:
    return store_root.rstrip("/") + "/" + path.lstrip("/")


def write_job_outputs(spark: SparkSession, ranked: DataFrame, jobs: DataFrame,
                      store_root: str) -> str:
    """Write each job's sorted lines to its target under `store_root`.

    All jobs are written in one pass into a staging folder, then each
    finished output is moved onto its target, so a target is replaced only
    when its new content is complete.
    """
    staging = scratch_path(spark, "sorted-staging")
    write_grouped_lines(ranked, "job_id", ["pos"], staging)
    targets = [(jid, store_path(store_root, dst), single) for jid, dst, single in _targets(jobs)]
    return publish_groups(spark, staging, "job_id", targets)


def sort_job_lines(rows: DataFrame, keep: Sequence[str] = ("line",)) -> DataFrame:
    """Rank each job's parsed lines in its order: job_id, the columns to keep, pos."""
    return sort_op(rows, compat=F.col("compat"), group=["job_id"], tiebreak=["line_no"], keep=keep)


def job_failures(spark: SparkSession, root: str, runnable: DataFrame) -> DataFrame:
    """Valid jobs that cannot run because their file holds a malformed line,
    naming the first such line. Only the files of jobs that are not `runnable` are read closely."""
    stopped = materialize(valid_jobs(spark, root).join(runnable.select("file_id"), "file_id", "left_anti"))
    fl = file_lines(join_lookup(table(spark, root, "record_lines"), stopped.select("file_id").distinct(), "file_id", "left_semi"))
    bad = (malformed_lines(fl).groupBy("file_id")
           .agg(F.min_by(F.struct("line_no", "line", "reason"), "line_no").alias("_first")))
    return (stopped.join(bad, "file_id")
            .select("job_id", "file_id", F.col("_first.line_no").alias("line_no"),
                    F.col("_first.line").alias("line"), F.col("_first.reason").alias("reason")))


def run_jobs(spark: SparkSession, root: str, store_root: str) -> tuple[DataFrame, DataFrame]:
    """Run every runnable sort job end to end and write its output.

    Returns (sorted rows: job_id, pos, line; report per valid job: job_id,
    n_lines, n_bytes, seconds, bytes_per_second, status). A job whose file
    holds a malformed line fails alone: it writes nothing, and its status
    names the first such line; the other jobs still run.
    """
    started = time.time()
    # One small row per job, stored: finding them reads all lines.
    jobs = materialize(runnable_jobs(spark, root))
    rl = job_lines(spark, root, jobs, with_shards=False)
    ranked = sort_job_lines(rl, keep=["line", "n_bytes"])
    write_job_outputs(spark, ranked, jobs, store_root)
    seconds = max(time.time() - started, 1e-3)
    sizes = (ranked.groupBy("job_id")
             .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("n_bytes").alias("n_bytes")))
    report = (jobs.select("job_id").join(sizes, "job_id", "left")
              .select("job_id", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                      F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"),
                      F.lit(seconds).alias("seconds"),
                      (F.coalesce("n_bytes", F.lit(0)) / F.lit(seconds)).alias("bytes_per_second"),
                      F.lit("written").alias("status")))
    failed = job_failures(spark, root, jobs).select(
        "job_id", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_bytes"),
        F.lit(seconds).alias("seconds"), F.lit(0.0).alias("bytes_per_second"),
        F.format_string("failed: malformed line %d (%s): %s", "line_no", "reason", "line").alias("status"))
    report = report.unionByName(failed)
    return ranked.select("job_id", "pos", "line"), report


def run_sort_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Every runnable sort job, sorted and written; its rows in output order."""
    rows, _ = run_jobs(spark, root, scratch_path(spark, "store"))
    return rows


RUN_SORT_JOBS_SQL = """
WITH once AS (
  SELECT file_id, line_no, arg_min(line, received_at) AS line FROM record_lines GROUP BY ALL
), lines AS (
  SELECT file_id, line_no,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM once
), marked AS (
  SELECT *, strpos(line, '.') AS dot, regexp_extract(line, '^[ \\t\\r\\v\\f]*([+-]?[0-9]+)', 1) AS digits FROM lines
), bad AS (
  SELECT DISTINCT file_id FROM marked
  WHERE dot = 0 OR dot = length(line) OR (digits <> '' AND TRY_CAST(digits AS BIGINT) IS NULL)
), j AS (SELECT DISTINCT s.* FROM sort_jobs s JOIN record_files f USING (file_id)
         WHERE NOT (starts_with(split_part(f.path, '/', -1), '_') OR starts_with(split_part(f.path, '/', -1), '.'))
           AND s.chunk_bytes >= 1 AND NOT starts_with(f.path, s.dst_path || '/')
           AND s.file_id NOT IN (SELECT file_id FROM bad)
), recs AS (
  SELECT j.job_id, j.compat, m.line, CASE WHEN digits = '' THEN 0 ELSE CAST(digits AS BIGINT) END AS num,
         substr(m.line, dot + 2) AS text
  FROM j JOIN marked m USING (file_id)
)
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY
         CASE WHEN compat THEN text || chr(10) ELSE text END,
         CASE WHEN compat THEN (num % 4294967296 + 4294967296) % 4294967296 ELSE num END, line) AS pos, line
FROM recs
"""


def merge_sorted_outputs(spark: SparkSession, root: str) -> DataFrame:
    """The sorted outputs of all runnable default-order jobs merged into one
    ordered sequence; a file sorted by two jobs appears twice."""
    rl = _runnable_lines(spark, root, with_shards=False).filter(~F.col("compat"))
    return sort_op(rl, tiebreak=["job_id", "line_no"], keep=["line"]).select("pos", "line")


MERGE_SORTED_OUTPUTS_SQL = """
SELECT row_number() OVER (ORDER BY text, num, line) AS pos, line FROM (
""" + RUN_SORT_JOBS_SQL.split("SELECT job_id, row_number()")[0].replace("WITH once", "WITH once", 1) + """
SELECT * FROM recs WHERE NOT compat)
"""


SORT_RUNS_SQL = RUN_SORT_JOBS_SQL.replace(
    """), recs AS (
  SELECT j.job_id, j.compat, m.line,""", """), off AS (
  SELECT file_id, line_no,
         (sum(strlen(line) + 1) OVER (PARTITION BY file_id ORDER BY line_no) - (strlen(line) + 1))::BIGINT AS byte_offset
  FROM lines
), recs AS (
  SELECT j.job_id, j.compat, m.line, (greatest(o.byte_offset - 1, 0) // j.chunk_bytes)::BIGINT AS shard,""").replace(
    "FROM j JOIN marked m USING (file_id)",
    "FROM j JOIN marked m USING (file_id) JOIN off o ON o.file_id = m.file_id AND o.line_no = m.line_no").replace(
    "SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY",
    "SELECT job_id, shard, row_number() OVER (PARTITION BY job_id, shard ORDER BY")
