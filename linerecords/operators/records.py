"""Parsing, quarantining and formatting record lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.records import (format_guard, format_line, malformed_reason, parse_num,
                                 parse_text)


def parse_records(df: DataFrame, on_malformed: str = "fail", line: str = "line") -> DataFrame:
    """Add `num` and `text` parsed from `line`, keeping the line itself.

    `on_malformed="fail"` raises on the first malformed line, naming it;
    `"drop"` leaves malformed lines out. The check is a filter, so it runs even when later
    steps use only `line` or only count rows.
    """
    reason = malformed_reason(line)
    if on_malformed == "drop":
        kept = df.filter(reason.isNull())
    elif on_malformed == "fail":
        kept = df.filter(F.when(reason.isNotNull(), F.raise_error(
            F.concat(F.lit("malformed record line ("), reason, F.lit("): "), F.col(line))))
            .otherwise(F.lit(True)))
    else:
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    return kept.select("*", parse_num(line).alias("num"), parse_text(line).alias("text"))


def malformed_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Rows whose line cannot be parsed, with a `reason` column."""
    return df.select("*", malformed_reason(line).alias("reason")).filter(F.col("reason").isNotNull())


def format_records(df: DataFrame, num: str = "num", text: str = "text",
                   out: str = "line") -> DataFrame:
    """Render `num` and `text` as `<num>. <text>` into `out`.

    Fails on a NULL field or a text holding LF, which would not survive as
    one line of a file.
    """
    return df.filter(format_guard(num, text)).withColumn(out, format_line(num, text))
