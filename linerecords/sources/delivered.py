"""Delivered lines: from chunk deliveries to each file's lines.

`record_lines` holds one row per delivered line, and chunks may be delivered
more than once. A file's lines are its distinct `line_no`, each once, with
a byte-order mark at the very start of line 1 removed. Repeated deliveries
carry the same text, so the copy from the earliest delivery is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.records import strip_bom

LINE_KEY = ["file_id", "line_no"]


def delivered_once(record_lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no) as delivered, with its first arrival.

    The aggregation is partial on the map side, so repeated deliveries
    shrink before the shuffle. Columns: file_id, line_no, line,
    received_at (the earliest arrival of that line).
    """
    return (record_lines
            .groupBy(*LINE_KEY)
            .agg(F.min_by("line", "received_at").alias("line"),
                 F.min("received_at").alias("received_at")))


def file_lines(record_lines: DataFrame) -> DataFrame:
    """Each file's lines: file_id, line_no, line (leading U+FEFF removed)."""
    d = delivered_once(record_lines.select(*LINE_KEY, "line", "received_at"))
    return d.select(*LINE_KEY, strip_bom("line", "line_no").alias("line"))
