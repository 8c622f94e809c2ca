"""Record files as text: writing each file's lines and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.records import format_line
from ..operators.lookalike import lookalike_records
from ..session import materialize, scratch_path
from ..sources.textio import scan_grouped, write_grouped_lines
from .common import lines, records


def write_file_lines(file_lines: DataFrame, root: str) -> None:
    """Write every file's lines, in line order, to `root/file_id=<id>/`:
    each line followed by exactly one LF, bytes unchanged."""
    write_grouped_lines(file_lines, "file_id", ["line_no"], root, ordered=False)


def write_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every file's lines written to its own text target under the session's
    checkpoint folder, then read back in written order: file_id, pos, line."""
    target = scratch_path(spark, "written")
    write_file_lines(lines(spark, root), target)
    back = scan_grouped(spark, target, "file_id", keep_mark=True)
    return back.select("file_id", F.col("line_no").alias("pos"), "line")


WRITE_LINES_SQL = """
WITH once AS (
  SELECT file_id, line_no, arg_min(line, received_at) AS line FROM record_lines GROUP BY ALL
)
SELECT file_id, line_no AS pos,
       CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
FROM once
"""


def generate_lookalike_files(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Test files that sort like the received ones, without their strings.

    Numbers, string lengths and repetitions stay; malformed lines are left out.
    One text file per received file is written under the session's checkpoint
    folder. Returns the records: file_id, line_no, num, text.
    """
    made = materialize(lookalike_records(records(spark, root).select("file_id", "line_no", "num", "text"), seed))
    write_file_lines(made.select("file_id", "line_no", format_line().alias("line")), scratch_path(spark, "lookalikes"))
    return made
