"""Inputs shared by the jobs: each table read once, lines and records derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.records import line_bytes, strip_bom
from ..operators.records import parse_records
from ..sources.delivered import delivered_once, file_lines
from ..sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def lines(spark: SparkSession, root: str) -> DataFrame:
    """Each file's lines: file_id, line_no, line."""
    return file_lines(table(spark, root, "record_lines"))


def line_sizes(spark: SparkSession, root: str, as_delivered: bool = False) -> DataFrame:
    """Each line's bytes in its file: file_id, line_no, n_bytes.

    Sizes are taken at the scan and repeated deliveries, which carry the same
    text, are combined on them, so no text is shuffled. A byte-order mark at
    the start of a file counts only `as_delivered`.
    """
    line = F.col("line") if as_delivered else strip_bom("line", "line_no")
    return (table(spark, root, "record_lines").select("file_id", "line_no", line_bytes(line).alias("n_bytes"))
            .groupBy("file_id", "line_no").agg(F.min("n_bytes").alias("n_bytes")))


def delivered(spark: SparkSession, root: str) -> DataFrame:
    """Each file's lines as delivered (byte-order mark kept), with first arrival."""
    return delivered_once(table(spark, root, "record_lines")
                          .select("file_id", "line_no", "line", "received_at"))


def records(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records of every file: file_id, line_no, line, num, text."""
    return parse_records(lines(spark, root), on_malformed="drop")


# DuckDB views that restate the line and record rules, shared by the
# SQL statements of the jobs' results below.
LINES_CTE = """
WITH once AS (
  SELECT file_id, line_no, arg_min(line, received_at) AS line
  FROM record_lines GROUP BY file_id, line_no
), lines AS (
  SELECT file_id, line_no,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM once
), marked AS (
  SELECT *, strpos(line, '.') AS dot,
         regexp_extract(line, '^[ \\t\\r\\v\\f]*([+-]?[0-9]+)', 1) AS digits
  FROM lines
), records AS (
  SELECT file_id, line_no, line,
         CASE WHEN digits = '' THEN 0 ELSE CAST(digits AS BIGINT) END AS num,
         substr(line, dot + 2) AS text
  FROM marked
  WHERE dot > 0 AND dot < length(line) AND (digits = '' OR TRY_CAST(digits AS BIGINT) IS NOT NULL)
)
"""
