"""Spilled runs of sort jobs that stopped before their merge.

A stopped job left sorted runs, one per byte shard it reached; a run is
`complete` or `partial` (cut off while writing). These jobs check runs,
merge them, and finish stopped jobs, reusing a complete run only when it
holds exactly its shard's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import key_struct
from ..functions.records import parse_num, parse_text
from ..operators.sorting import sort_records as sort_op
from ..session import join_lookup, scratch_path
from .common import table
from ..operators.sizing import shard_number
from .jobs import (CHUNK_BOUNDS_SQL, RUN_SORT_JOBS_SQL, job_file_offsets, job_lines, runnable_jobs, valid_jobs,
                   write_job_outputs)


def _compat(spark: SparkSession, root: str) -> DataFrame:
    return (table(spark, root, "sort_jobs").dropDuplicates(["job_id"])
            .select("job_id", F.col("compat").cast("boolean").alias("compat")))


def run_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every run once per (run_id, seq), with the run's job, shard,
    state, the job's order flag, and the parsed key fields."""
    rl = table(spark, root, "spill_run_lines").dropDuplicates(["run_id", "seq"])
    runs = table(spark, root, "spill_runs").select("run_id", "job_id", "shard", "state", "n_lines")
    j = join_lookup(rl, runs, "run_id")
    j = join_lookup(j, _compat(spark, root), "job_id", "left")
    return j.select("*", F.coalesce("compat", F.lit(False)).alias("_compat"),
                    parse_num("line").alias("num"), parse_text("line").alias("text")) \
        .drop("compat").withColumnRenamed("_compat", "compat")


def merge_runs(spark: SparkSession, root: str) -> DataFrame:
    """All lines of each job's complete runs in one ordered sequence."""
    rl = run_lines(spark, root).filter(F.col("state") == "complete")
    return (sort_op(rl, compat=F.col("compat"), group=["job_id"], tiebreak=["run_id", "seq"])
            .select("job_id", "pos", "line"))


RUN_LINES_CTE = """
WITH rl AS (SELECT DISTINCT * FROM spill_run_lines), j AS (SELECT DISTINCT job_id, compat FROM sort_jobs),
r AS (
  SELECT rl.run_id, rl.seq, rl.line, s.job_id, s.shard, s.state, coalesce(j.compat, false) AS compat,
         regexp_extract(rl.line, '^[ \\t\\r\\v\\f]*([+-]?[0-9]+)', 1) AS digits,
         substr(rl.line, strpos(rl.line, '.') + 2) AS text
  FROM rl JOIN spill_runs s USING (run_id) LEFT JOIN j USING (job_id)
), k AS (
  SELECT *, CASE WHEN digits = '' THEN 0 ELSE TRY_CAST(digits AS BIGINT) END AS num,
         CASE WHEN compat THEN text || chr(10) ELSE text END AS k1,
         CASE WHEN compat THEN ((CASE WHEN digits = '' THEN 0 ELSE TRY_CAST(digits AS BIGINT) END) % 4294967296 + 4294967296) % 4294967296
              ELSE CASE WHEN digits = '' THEN 0 ELSE TRY_CAST(digits AS BIGINT) END END AS k2
  FROM r
)
"""

MERGE_RUNS_SQL = RUN_LINES_CTE + """
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY k1, k2, line) AS pos, line
FROM k WHERE state = 'complete'
"""


def verify_runs_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Per run: its lines, whether it is in order, and the first seq that
    sorts strictly before the line above it.

    Each line is compared with its predecessor through an equi-join on
    (run_id, seq - 1), so no run has to sit in one task.
    """
    rl = run_lines(spark, root).select(
        "run_id", "seq", key_struct("num", "text", "line", F.col("compat")).alias("_key"))
    prev = rl.select("run_id", (F.col("seq") + 1).alias("seq"), F.col("_key").alias("_prev"))
    breaks = (rl.join(prev, ["run_id", "seq"])
              .filter(F.col("_key") < F.col("_prev"))
              .groupBy("run_id").agg(F.min("seq").alias("first_break_seq")))
    counts = rl.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"))
    runs = table(spark, root, "spill_runs").select("run_id")
    return (runs.join(counts, "run_id", "left").join(breaks, "run_id", "left")
            .select("run_id", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.col("first_break_seq").isNull().alias("in_order"), "first_break_seq"))


VERIFY_RUNS_SORTED_SQL = RUN_LINES_CTE + """
, b AS (
  SELECT a.run_id, min(a.seq) AS first_break_seq FROM k a JOIN k p ON a.run_id = p.run_id AND a.seq = p.seq + 1
  WHERE (a.k1, a.k2, a.line) < (p.k1, p.k2, p.line) GROUP BY a.run_id
), c AS (SELECT run_id, count(*) AS n_rows FROM k GROUP BY run_id)
SELECT s.run_id, coalesce(c.n_rows, 0)::BIGINT AS n_rows, b.first_break_seq IS NULL AS in_order, b.first_break_seq
FROM spill_runs s LEFT JOIN c USING (run_id) LEFT JOIN b USING (run_id)
"""


def run_key_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest line of each run in its job's order."""
    rl = run_lines(spark, root).withColumn(
        "_key", key_struct("num", "text", "line", F.col("compat")))
    return (rl.groupBy("run_id", "job_id", "shard")
            .agg(F.min_by("line", "_key").alias("min_line"), F.max_by("line", "_key").alias("max_line")))


RUN_KEY_RANGES_SQL = RUN_LINES_CTE + """
SELECT run_id, job_id, shard, arg_min(line, (k1, k2, line)) AS min_line, arg_max(line, (k1, k2, line)) AS max_line
FROM k GROUP BY run_id, job_id, shard
"""


def _stopped_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Valid jobs with at least one spilled run."""
    jobs = valid_jobs(spark, root)
    stopped = table(spark, root, "spill_runs").select("job_id").distinct()
    return jobs.join(stopped, "job_id", "left_semi")


def _job_shards(spark: SparkSession, root: str, jobs: DataFrame) -> DataFrame:
    """Lines of the given jobs' files with their shard: job_id, shard, line_no, line."""
    off = job_file_offsets(spark, root, jobs.select("job_id", "file_id", "chunk_bytes"), with_lines=True)
    return off.select("job_id", shard_number("byte_offset", "chunk_bytes").alias("shard"),
                      "line_no", "line")


def run_progress(spark: SparkSession, root: str) -> DataFrame:
    """How far each stopped valid job got: shards, complete, partial and
    missing runs, and lines in complete runs."""
    stopped = _stopped_jobs(spark, root)
    jobs = stopped.select("job_id")
    shards = _job_shards(spark, root, stopped).select("job_id", "shard").distinct()
    runs = table(spark, root, "spill_runs").join(jobs, "job_id", "left_semi")
    n_shards = shards.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_shards"))
    states = (runs.groupBy("job_id")
              .agg(F.sum((F.col("state") == "complete").cast("long")).alias("n_complete"),
                   F.sum((F.col("state") == "partial").cast("long")).alias("n_partial"),
                   F.sum(F.when(F.col("state") == "complete", F.col("n_lines"))).alias("lines_done")))
    missing = (shards.join(runs.select("job_id", "shard"), ["job_id", "shard"], "left_anti")
               .groupBy("job_id").agg(F.count(F.lit(1)).alias("n_missing")))
    out = jobs.join(n_shards, "job_id", "left").join(states, "job_id", "left").join(missing, "job_id", "left")
    return out.select("job_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                  ["n_shards", "n_complete", "n_partial", "n_missing", "lines_done"]])


def run_matches(spark: SparkSession, root: str, jobs: DataFrame,
                source: DataFrame | None = None) -> DataFrame:
    """Each complete run of the given jobs against its source shard, as
    multisets of exact lines: run_id, n_run, n_source, n_missing, n_extra,
    matches. `source` holds the jobs' lines with job_id, shard and line
    (measured here when not given)."""
    runs = (table(spark, root, "spill_runs").filter(F.col("state") == "complete")
            .join(jobs.select("job_id"), "job_id", "left_semi").select("run_id", "job_id", "shard"))
    run_side = (table(spark, root, "spill_run_lines").dropDuplicates(["run_id", "seq"])
                .join(runs.select("run_id"), "run_id", "left_semi")
                .groupBy("run_id", "line").agg(F.count(F.lit(1)).alias("_r")))
    if source is None:
        source = _job_shards(spark, root, jobs)
    src = source.select("job_id", "shard", "line").join(runs, ["job_id", "shard"])
    src_side = src.groupBy("run_id", "line").agg(F.count(F.lit(1)).alias("_s"))
    both = run_side.join(src_side, ["run_id", "line"], "full")
    r, s = F.coalesce("_r", F.lit(0)), F.coalesce("_s", F.lit(0))
    per_run = (both.groupBy("run_id")
               .agg(F.sum(r).alias("n_run"), F.sum(s).alias("n_source"),
                    F.sum(F.greatest(s - r, F.lit(0))).alias("n_missing"),
                    F.sum(F.greatest(r - s, F.lit(0))).alias("n_extra")))
    out = runs.select("run_id").join(per_run, "run_id", "left")
    cols = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_run", "n_source", "n_missing", "n_extra"]]
    return (out.select("run_id", *cols)
            .withColumn("matches", (F.col("n_missing") == 0) & (F.col("n_extra") == 0)))


def compare_runs_with_source(spark: SparkSession, root: str) -> DataFrame:
    """Each complete run of a valid job compared with its source shard."""
    return run_matches(spark, root, _stopped_jobs(spark, root))


def resume_jobs(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """Finish stopped jobs: reuse complete runs that hold exactly their
    shard, redo every other shard from the source, sort, and write.

    The output is staged and moved into place at the end, so a second stop
    leaves the old target untouched and a rerun starts clean.
    """
    jobs = runnable_jobs(spark, root).join(
        table(spark, root, "spill_runs").select("job_id").distinct(), "job_id", "left_semi").persist()
    try:
        source = job_lines(spark, root, jobs)
        check = run_matches(spark, root, jobs, source).filter("matches").select("run_id")
        reusable = (table(spark, root, "spill_runs").join(check, "run_id", "left_semi")
                    .dropDuplicates(["job_id", "shard"]).select("run_id", "job_id", "shard"))
        reused_lines = (table(spark, root, "spill_run_lines").dropDuplicates(["run_id", "seq"])
                        .join(reusable, "run_id")
                        .select("job_id", "shard", "line", F.col("seq").alias("_order")))
        redo = (source
                .join(reusable.select("job_id", "shard"), ["job_id", "shard"], "left_anti")
                .select("job_id", "shard", "line", F.col("line_no").alias("_order")))
        both = join_lookup(reused_lines.unionByName(redo), jobs.select("job_id", "compat"), "job_id")
        parsed = both.select("*", parse_num("line").alias("num"), parse_text("line").alias("text"))
        ranked = sort_op(parsed, compat=F.col("compat"), group=["job_id"], tiebreak=["shard", "_order"])
        write_job_outputs(spark, ranked, jobs, store_root)
    finally:
        jobs.unpersist()
    return ranked.select("job_id", "pos", "line")


def resume_stopped_sorts(spark: SparkSession, root: str) -> DataFrame:
    return resume_jobs(spark, root, scratch_path(spark, "store"))


def spill_run_reuse_report(spark: SparkSession, root: str) -> DataFrame:
    """What its stop cost each resumed sort job.

    A shard is reused when a complete run holds exactly its lines, in any
    order; every other shard is sorted again. Per job: n_shards (shards that
    hold a line), n_reused_runs, n_redone_shards and redone_bytes.
    """
    jobs = runnable_jobs(spark, root).join(
        table(spark, root, "spill_runs").select("job_id").distinct(), "job_id", "left_semi")
    source = job_file_offsets(spark, root, jobs.select("job_id", "file_id", "chunk_bytes"), with_lines=True).select(
        "job_id", shard_number("byte_offset", "chunk_bytes").alias("shard"), "line", "n_bytes")
    matching = run_matches(spark, root, jobs, source).filter("matches").select("run_id")
    reused = (table(spark, root, "spill_runs").join(matching, "run_id", "left_semi")
              .select("job_id", "shard", F.lit(True).alias("_reused")).distinct())
    redone = F.col("_reused").isNull()
    per_job = (source.groupBy("job_id", "shard").agg(F.sum("n_bytes").alias("_bytes"))
               .join(reused, ["job_id", "shard"], "left").groupBy("job_id")
               .agg(F.count(F.lit(1)).alias("n_shards"), F.count("_reused").alias("n_reused_runs"),
                    F.count_if(redone).alias("n_redone_shards"), F.sum(F.when(redone, F.col("_bytes"))).alias("redone_bytes")))
    return jobs.select("job_id").join(per_job, "job_id", "left").fillna(0)


RUN_PROGRESS_SQL = """
WITH once AS (
  SELECT file_id, line_no, arg_min(line, received_at) AS line FROM record_lines GROUP BY ALL
), lines AS (
  SELECT file_id, line_no,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM once
), j AS (SELECT DISTINCT s.* FROM sort_jobs s JOIN record_files f USING (file_id)
         WHERE NOT (starts_with(split_part(f.path, '/', -1), '_') OR starts_with(split_part(f.path, '/', -1), '.'))
           AND s.chunk_bytes >= 1 AND NOT starts_with(f.path, s.dst_path || '/')
           AND s.job_id IN (SELECT job_id FROM spill_runs)
), off AS (
  SELECT file_id, line_no,
         (sum(strlen(line) + 1) OVER (PARTITION BY file_id ORDER BY line_no) - (strlen(line) + 1))::BIGINT AS byte_offset
  FROM lines
), sh AS (
  SELECT DISTINCT j.job_id, (greatest(o.byte_offset - 1, 0) // j.chunk_bytes)::BIGINT AS shard FROM j JOIN off o USING (file_id)
)
SELECT j.job_id,
  (SELECT count(*) FROM sh WHERE sh.job_id = j.job_id)::BIGINT AS n_shards,
  (SELECT count(*) FROM spill_runs r WHERE r.job_id = j.job_id AND r.state = 'complete')::BIGINT AS n_complete,
  (SELECT count(*) FROM spill_runs r WHERE r.job_id = j.job_id AND r.state = 'partial')::BIGINT AS n_partial,
  (SELECT count(*) FROM sh WHERE sh.job_id = j.job_id AND NOT EXISTS
      (SELECT 1 FROM spill_runs r WHERE r.job_id = sh.job_id AND r.shard = sh.shard))::BIGINT AS n_missing,
  coalesce((SELECT sum(n_lines) FROM spill_runs r WHERE r.job_id = j.job_id AND r.state = 'complete'), 0)::BIGINT AS lines_done
FROM j
"""

COMPARE_RUNS_WITH_SOURCE_SQL = """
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
  SELECT file_id, line_no, line,
         (sum(strlen(line) + 1) OVER (PARTITION BY file_id ORDER BY line_no) - (strlen(line) + 1))::BIGINT AS byte_offset
  FROM lines
), runs AS (
  SELECT r.run_id, r.job_id, r.shard FROM spill_runs r JOIN j USING (job_id) WHERE r.state = 'complete'
), src AS (
  SELECT runs.run_id, o.line, count(*) AS s FROM runs JOIN j USING (job_id) JOIN off o ON o.file_id = j.file_id
  WHERE (greatest(o.byte_offset - 1, 0) // j.chunk_bytes) = runs.shard GROUP BY ALL
), rs AS (
  SELECT l.run_id, l.line, count(*) AS r FROM (SELECT DISTINCT * FROM spill_run_lines) l JOIN runs USING (run_id) GROUP BY ALL
), b AS (
  SELECT coalesce(rs.run_id, src.run_id) AS run_id, coalesce(r, 0) AS r, coalesce(s, 0) AS s
  FROM rs FULL JOIN src ON rs.run_id = src.run_id AND rs.line = src.line
), agg AS (
  SELECT run_id, sum(r)::BIGINT AS n_run, sum(s)::BIGINT AS n_source,
         sum(greatest(s - r, 0))::BIGINT AS n_missing, sum(greatest(r - s, 0))::BIGINT AS n_extra
  FROM b GROUP BY run_id
)
SELECT runs.run_id, coalesce(n_run, 0) AS n_run, coalesce(n_source, 0) AS n_source,
       coalesce(n_missing, 0) AS n_missing, coalesce(n_extra, 0) AS n_extra,
       coalesce(n_missing, 0) = 0 AND coalesce(n_extra, 0) = 0 AS matches
FROM runs LEFT JOIN agg USING (run_id)
"""

RESUME_STOPPED_SORTS_SQL = RUN_SORT_JOBS_SQL.replace(
    "AND s.file_id NOT IN (SELECT file_id FROM bad)",
    "AND s.file_id NOT IN (SELECT file_id FROM bad) AND s.job_id IN (SELECT job_id FROM spill_runs)")

SPILL_RUN_REUSE_REPORT_SQL = (
    "WITH shards AS (" + CHUNK_BOUNDS_SQL + "), matching AS (" + COMPARE_RUNS_WITH_SOURCE_SQL + "), resumed AS ("
    + RESUME_STOPPED_SORTS_SQL.split("), recs AS (")[0] + """) SELECT DISTINCT job_id FROM j
), reused AS (SELECT DISTINCT r.job_id, r.shard FROM matching m JOIN spill_runs r USING (run_id) WHERE m.matches)
SELECT resumed.job_id, count(s.shard) AS n_shards, count(r.shard) AS n_reused_runs,
       count(s.shard) - count(r.shard) AS n_redone_shards,
       coalesce(sum(s.n_bytes) FILTER (WHERE r.shard IS NULL), 0)::BIGINT AS redone_bytes
FROM resumed LEFT JOIN shards s USING (job_id)
LEFT JOIN reused r ON r.job_id = s.job_id AND r.shard = s.shard
GROUP BY resumed.job_id
""")
