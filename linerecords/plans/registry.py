"""Jobs over deliveries and the file registry: redeliveries, lateness,
orphans, path versions and the table of current files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.validate import check_sort_jobs, current_versions
from ..session import join_lookup
from .common import LINES_CTE, lines, table

LATE_AFTER_SECONDS = 3600


def redelivered_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Chunks delivered more than once: deliveries, first and last arrival,
    and rows beyond one per line."""
    rl = table(spark, root, "record_lines").select("file_id", "chunk_no", "line_no", "received_at")
    per_line = (rl.groupBy("file_id", "chunk_no", "line_no")
                .agg(F.count(F.lit(1)).alias("_rows")))
    extra = (per_line.groupBy("file_id", "chunk_no")
             .agg(F.sum(F.col("_rows") - 1).alias("n_extra_rows"),
                  F.max("_rows").alias("_max_rows")))
    deliveries = (rl.groupBy("file_id", "chunk_no")
                  .agg(F.countDistinct("received_at").alias("n_deliveries"),
                       F.min("received_at").alias("first_received_at"),
                       F.max("received_at").alias("last_received_at")))
    return (extra.filter(F.col("_max_rows") >= 2).join(deliveries, ["file_id", "chunk_no"])
            .select("file_id", "chunk_no", "n_deliveries", "first_received_at", "last_received_at",
                    F.col("n_extra_rows").cast("long").alias("n_extra_rows")))


REDELIVERED_CHUNKS_SQL = """
WITH per_line AS (
  SELECT file_id, chunk_no, line_no, count(*) AS r FROM record_lines GROUP BY ALL
), extra AS (
  SELECT file_id, chunk_no, sum(r - 1)::BIGINT AS n_extra_rows, max(r) AS mx FROM per_line GROUP BY ALL
)
SELECT e.file_id, e.chunk_no, count(DISTINCT l.received_at) AS n_deliveries,
       min(l.received_at) AS first_received_at, max(l.received_at) AS last_received_at, e.n_extra_rows
FROM extra e JOIN record_lines l USING (file_id, chunk_no)
WHERE e.mx >= 2
GROUP BY e.file_id, e.chunk_no, e.n_extra_rows
"""


def late_chunks(spark: SparkSession, root: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Chunks of registered files whose first arrival came more than
    `late_after` seconds after the file was written."""
    arrivals = (table(spark, root, "record_lines")
                .groupBy("file_id", "chunk_no").agg(F.min("received_at").alias("arrived_at")))
    files = table(spark, root, "record_files").select("file_id", "created_at")
    micros = F.expr("timestampdiff(MICROSECOND, created_at, arrived_at)")
    return (arrivals.join(files, "file_id")
            .withColumn("_us", micros)
            .filter(F.col("_us") > F.lit(late_after * 1_000_000))
            .select("file_id", "chunk_no", "arrived_at",
                    F.expr("_us div 1000000").alias("delay_seconds")))


LATE_CHUNKS_SQL = """
WITH arr AS (SELECT file_id, chunk_no, min(received_at) AS arrived_at FROM record_lines GROUP BY ALL)
SELECT a.file_id, a.chunk_no, a.arrived_at,
       (date_diff('microsecond', f.created_at, a.arrived_at) // 1000000)::BIGINT AS delay_seconds
FROM arr a JOIN record_files f USING (file_id)
WHERE date_diff('microsecond', f.created_at, a.arrived_at) > 3600000000
"""


def orphan_files(spark: SparkSession, root: str) -> DataFrame:
    """Files with delivered lines but no registry row."""
    rl = table(spark, root, "record_lines").select("file_id", "line_no", "received_at")
    files = table(spark, root, "record_files").select("file_id")
    return (rl.join(files, "file_id", "left_anti")
            .groupBy("file_id")
            .agg(F.countDistinct("line_no").alias("n_lines"),
                 F.min("received_at").alias("first_received_at")))


ORPHAN_FILES_SQL = """
SELECT file_id, count(DISTINCT line_no) AS n_lines, min(received_at) AS first_received_at
FROM record_lines WHERE file_id NOT IN (SELECT file_id FROM record_files) GROUP BY file_id
"""


def path_versions(spark: SparkSession, root: str) -> DataFrame:
    """Paths uploaded more than once and the upload that is current."""
    return (current_versions(table(spark, root, "record_files"))
            .filter(F.col("n_versions") >= 2)
            .select("path", "n_versions", F.col("file_id").alias("current_file_id")))


PATH_VERSIONS_SQL = """
SELECT path, count(*) AS n_versions, arg_max(file_id, (created_at, file_id)) AS current_file_id
FROM record_files GROUP BY path HAVING count(*) >= 2
"""


def compare_versions(record_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Lines added to or removed from a path's file each time it was uploaded again.

    Each file is compared with the one written just before it at its path, as
    multisets of lines. Only lines whose number of occurrences changed have a
    row: path, old_file_id, new_file_id, line, n_old, n_new. A file without
    lines compares as empty. Files without a path are left out.

    Equal lines are counted before they are shuffled, and the two sides of a
    pair meet in one aggregation, not in a join.
    """
    files = record_files.filter("path IS NOT NULL").select("path", "created_at", "file_id").distinct()
    before = F.lag("file_id").over(Window.partitionBy("path").orderBy("created_at", "file_id"))
    pairs = (files.select("path", before.alias("old_file_id"), F.col("file_id").alias("new_file_id"))
             .filter("old_file_id IS NOT NULL"))
    sides = pairs.select("*", F.inline(F.array(
        F.struct(F.col("old_file_id").alias("file_id"), F.lit(False).alias("_new")),
        F.struct(F.col("new_file_id").alias("file_id"), F.lit(True).alias("_new")))))
    counts = (join_lookup(file_lines, sides.select("file_id").distinct(), "file_id", "left_semi")
              .groupBy("file_id", "line").agg(F.count(F.lit(1)).alias("_n")))
    return (join_lookup(counts, sides, "file_id").groupBy("path", "old_file_id", "new_file_id", "line")
            .agg(F.sum(F.when(F.col("_new"), 0).otherwise(F.col("_n"))).alias("n_old"),
                 F.sum(F.when(F.col("_new"), F.col("_n")).otherwise(0)).alias("n_new"))
            .filter("n_old != n_new"))


def compare_path_versions(spark: SparkSession, root: str) -> DataFrame:
    """What changed each time a path was uploaded again."""
    return compare_versions(table(spark, root, "record_files"), lines(spark, root))


COMPARE_PATH_VERSIONS_SQL = LINES_CTE + """
, pairs AS (
  SELECT * FROM (SELECT path, lag(file_id) OVER (PARTITION BY path ORDER BY created_at, file_id) AS old_file_id,
                        file_id AS new_file_id FROM (SELECT DISTINCT path, created_at, file_id FROM record_files))
  WHERE old_file_id IS NOT NULL AND path IS NOT NULL
), n AS (SELECT file_id, line, count(*) AS n FROM lines GROUP BY ALL
), either AS (
  SELECT p.*, line FROM pairs p JOIN n ON file_id = old_file_id
  UNION SELECT p.*, line FROM pairs p JOIN n ON file_id = new_file_id
)
SELECT e.*, coalesce(o.n, 0) AS n_old, coalesce(w.n, 0) AS n_new FROM either e
LEFT JOIN n o ON o.file_id = old_file_id AND o.line = e.line
LEFT JOIN n w ON w.file_id = new_file_id AND w.line = e.line
WHERE coalesce(o.n, 0) <> coalesce(w.n, 0)
"""


def merge_current_files(existing: DataFrame | None, record_files: DataFrame,
                        file_lines: DataFrame) -> DataFrame:
    """Merge newly registered files into a table of current lines by path:
    path, created_at, file_id, line_no, line.

    The file written last holds a path, whichever was registered first; all
    lines of older versions go. Other paths keep their rows. A current file
    without lines keeps one row, with a null line_no, so that no older upload
    registered later takes its place. Applying the same input twice gives the
    same table. The new table is returned for the caller to write. The text is
    not shuffled as long as the table of files is small enough for every task.
    """
    current = current_versions(record_files).select("path", "file_id").join(
        record_files.select("file_id", "created_at"), "file_id")
    columns = ["path", "created_at", "file_id", "line_no", "line"]
    empty = current.join(file_lines.select("file_id").distinct(), "file_id", "left_anti")
    fresh = join_lookup(file_lines, current, "file_id").select(columns).unionByName(
        empty.select("path", "created_at", "file_id"), allowMissingColumns=True)
    if existing is None:
        return fresh
    version = ["path", "created_at", "file_id"]
    newest = (existing.select(*version).union(record_files.select(*version)).groupBy("path")
              .agg(F.max(F.struct("created_at", "file_id")).alias("_newest"))
              .select("path", F.col("_newest.file_id").alias("file_id")))
    kept = existing.join(record_files.select("file_id"), "file_id", "left_anti").select(fresh.columns)
    return join_lookup(kept.unionByName(fresh), newest, ["path", "file_id"], "left_semi")


def upsert_current_files(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every path, merged into a table written under
    the session's checkpoint folder and read back."""
    from ..session import scratch_path
    files = table(spark, root, "record_files")
    merged = merge_current_files(None, files, lines(spark, root))
    target = scratch_path(spark, "current-files")
    merged.write.mode("errorifexists").parquet(target)
    again = merge_current_files(spark.read.parquet(target), files, lines(spark, root))
    second = scratch_path(spark, "current-files")
    again.write.mode("errorifexists").parquet(second)
    return (spark.read.parquet(second).filter("line_no IS NOT NULL")
            .select("path", "file_id", "line_no", "line"))


UPSERT_CURRENT_FILES_SQL = """
WITH once AS (
  SELECT file_id, line_no, arg_min(line, received_at) AS line FROM record_lines GROUP BY ALL
), lines AS (
  SELECT file_id, line_no,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM once
), cur AS (
  SELECT path, arg_max(file_id, (created_at, file_id)) AS file_id FROM record_files GROUP BY path
)
SELECT c.path, c.file_id, l.line_no, l.line FROM cur c JOIN lines l USING (file_id)
"""


def validate_sort_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Every submitted sort job, whether it may run, and the first reason not."""
    return (check_sort_jobs(table(spark, root, "sort_jobs"), table(spark, root, "record_files"))
            .select("job_id", "valid", "reason"))


VALIDATE_SORT_JOBS_SQL = """
WITH j AS (SELECT DISTINCT * FROM sort_jobs), x AS (
  SELECT j.job_id, CASE
      WHEN f.file_id IS NULL THEN 'unknown_file'
      WHEN starts_with(split_part(f.path, '/', -1), '_') OR starts_with(split_part(f.path, '/', -1), '.') THEN 'unreadable_name'
      WHEN j.chunk_bytes < 1 THEN 'chunk_below_1'
      WHEN starts_with(f.path, j.dst_path || '/') THEN 'dst_contains_src'
    END AS reason
  FROM j LEFT JOIN record_files f USING (file_id))
SELECT job_id, reason IS NULL AS valid, reason FROM x
"""
