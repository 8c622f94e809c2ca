"""Byte offsets, byte budgets and byte shards of line sequences.

A line's size in its file is its UTF-8 bytes plus one LF; its byte offset
is the total size of the lines before it. Offsets come from the two-level
running total of `positions.rank_in_order`, so a single huge file is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.records import line_bytes
from .positions import rank_in_order


def with_byte_offsets(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                      line: str = "line", tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """Add pos (1-based), byte_offset (from 0) and n_bytes within each group.
    Rows that already have n_bytes need no text."""
    sized = df if "n_bytes" in df.columns else df.withColumn("n_bytes", line_bytes(line))
    return rank_in_order(sized, order, group=group, size="n_bytes", rank_col="pos",
                         offset_col="byte_offset", tiebreak=tiebreak)


def within_budget(df: DataFrame, budget, offset: str = "byte_offset") -> DataFrame:
    """Rows whose preceding bytes are below the budget: the shortest prefix
    of whole lines that reaches it. A budget of 0 or less keeps nothing."""
    b = budget if isinstance(budget, Column) else F.lit(budget)
    return df.filter(F.col(offset) < b)


def shard_number(offset: str, shard_bytes) -> Column:
    """The shard of a line starting at `offset`: a cut falls after the line
    holding each multiple of `shard_bytes`, so a line starting exactly on a
    multiple stays in the earlier shard. `shard_bytes` is a column name or
    a positive integer; the division is exact integer division."""
    if isinstance(shard_bytes, int):
        if shard_bytes < 1:
            raise ValueError("shard size must be at least 1 byte")
        shard_bytes = str(shard_bytes)
    return F.expr(f"greatest({offset} - 1, 0) div {shard_bytes}")


def shard_summary(sharded: DataFrame, group: Sequence[str], shard: str = "shard",
                  order: str = "line_no") -> DataFrame:
    """Per (group, shard): first and last line, start byte, lines and bytes."""
    return (sharded.groupBy(*group, shard)
            .agg(F.min(order).alias("first_" + order), F.max(order).alias("last_" + order),
                 F.min("byte_offset").alias("start_byte"),
                 F.count(F.lit(1)).alias("n_lines"), F.sum("n_bytes").alias("n_bytes")))
