"""Positions and running byte offsets in a sort order, without single-task windows.

A window such as `row_number() OVER (PARTITION BY file_id ORDER BY ...)`
sends every row of one file to one task, and without PARTITION BY it sends
the whole table to one task. A single file or job may hold a large share of
all rows, so positions are computed in two levels instead:

1. Range-partition and sort by (group, order). A large group spreads over
   many consecutive partitions; each partition holds one key range.
2. In each partition, an Arrow batch pass numbers the rows of each group
   run and sums their sizes (`mapInArrow`: no per-row Python objects).
3. The result is checkpointed, so ranges and local numbers are fixed.
4. A small aggregate per (partition, group) gives each group's rows and
   bytes in earlier partitions. Only the first group of a partition can
   continue from an earlier one, so the carry table has at most one row per
   partition. It is broadcast after that bound is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

_PID = "_pos_pid"
_SIZE = "_pos_size"
_LRANK = "_pos_lrank"
_LOFF = "_pos_loff"


def _local_numbering(group: list[str], with_size: bool):
    """Per-partition pass: 1-based rank and exclusive byte total per group run."""

    def run(batches):
        prev = None
        run_rank = 0
        run_off = 0
        for b in batches:
            n = b.num_rows
            if n == 0:
                continue
            idx = np.arange(n, dtype=np.int64)
            starts = np.zeros(n, dtype=bool)
            for g in group:
                arr = b.column(g).to_numpy(zero_copy_only=False)
                if n > 1:
                    starts[1:] |= arr[1:] != arr[:-1]
            first = tuple(b.column(g)[0].as_py() for g in group)
            starts[0] = prev is None or first != prev
            has_start = np.logical_or.accumulate(starts)
            seg_start = np.maximum.accumulate(np.where(starts, idx, 0))
            rank = np.where(has_start, idx - seg_start + 1, run_rank + idx + 1)
            cols = list(b.columns) + [pa.array(rank, type=pa.int64())]
            names = list(b.schema.names) + [_LRANK]
            if with_size:
                sz = b.column(_SIZE).to_numpy(zero_copy_only=False).astype(np.int64)
                excl = np.cumsum(sz) - sz
                off = np.where(has_start, excl - excl[seg_start], run_off + excl)
                cols.append(pa.array(off, type=pa.int64()))
                names.append(_LOFF)
                run_off = int(off[-1] + sz[-1])
            run_rank = int(rank[-1])
            prev = tuple(b.column(g)[n - 1].as_py() for g in group)
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return run


def rank_in_order(df: DataFrame, order: Sequence[Column | str], group: Sequence[str] = (),
                  size: Column | str | None = None, rank_col: str = "pos",
                  offset_col: str | None = None, tiebreak: Sequence[Column | str] = (),
                  keep: Sequence[str] | None = None) -> DataFrame:
    """Add `rank_col` (1-based) and optionally `offset_col` (bytes before the
    row, from 0) within each `group`, in ascending `order`.

    `size` is each row's byte size when offsets are wanted. `tiebreak`
    columns extend the order for rows whose keys are equal, so that runs of
    identical keys can still be cut across partitions; they must not change
    the meaning of the order. With `keep`, only the group and these columns are
    returned; columns that only give the order are dropped right after the sort,
    so they are neither numbered nor stored. The result keeps the sorted partition layout:
    partitions in order, rows in order within them.
    """
    group = list(group)
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order]
    tie_exprs = [F.col(c) if isinstance(c, str) else c for c in tiebreak]
    base_cols = df.columns if keep is None else list(dict.fromkeys([*group, *keep]))
    if not group and size is None:
        return _global_rank(df, order_exprs + tie_exprs, rank_col, base_cols)
    sized = df
    if size is not None:
        sized = df.select("*", (F.col(size) if isinstance(size, str) else size).cast("long").alias(_SIZE))
    # Sort on the key expressions themselves: they are evaluated by the
    # exchange and the sort, and never stored as extra columns.
    s = (sized.orderBy(*[F.col(g) for g in group], *order_exprs, *tie_exprs)
         .select(*base_cols, *([_SIZE] if size is not None else []))
         .withColumn(_PID, F.spark_partition_id()))
    fields = list(s.schema.fields) + [T.StructField(_LRANK, T.LongType(), False)]
    if size is not None:
        fields.append(T.StructField(_LOFF, T.LongType(), False))
    local = materialize(s.mapInArrow(_local_numbering(group, size is not None), T.StructType(fields)))

    aggs = [F.count(F.lit(1)).alias("_n")]
    if size is not None:
        aggs.append(F.sum(_SIZE).alias("_b"))
    per_part = local.groupBy(_PID, *group).agg(*aggs)
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    if group:
        w = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_cn")]
    if size is not None:
        carry_cols.append(F.coalesce(F.sum("_b").over(w), F.lit(0)).alias("_cb"))
    carry = per_part.select(_PID, *group, *carry_cols).filter(F.col("_cn") > 0)

    # At most one group per partition continues from an earlier partition,
    # so the carry table has at most one row per partition: a bound known
    # before running, which makes broadcasting it safe at any data size.
    joined = local.join(F.broadcast(carry), [_PID, *group], "left")
    out = [c for c in base_cols]
    result = joined.select(
        *out,
        (F.col(_LRANK) + F.coalesce(F.col("_cn"), F.lit(0))).alias(rank_col),
        *([(F.col(_LOFF) + F.coalesce(F.col("_cb"), F.lit(0))).alias(offset_col)]
          if size is not None and offset_col else []),
    )
    return result


def _global_rank(df: DataFrame, keys: list[Column], rank_col: str, base_cols: list[str]) -> DataFrame:
    """Ranks over the whole table, kept inside the JVM.

    After the range-partitioned sort, `monotonically_increasing_id` holds
    the partition number in its upper bits and the row's index within the
    partition in its lower 33 bits. Rows per partition, summed over the
    earlier partitions, give each partition's first rank; that table has
    one row per partition and is broadcast.
    """
    local = materialize(df.orderBy(*keys).select(*base_cols).withColumn("_pos_mid", F.monotonically_increasing_id()))
    split = local.select("*", F.shiftright("_pos_mid", 33).alias(_PID),
                         (F.col("_pos_mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias(_LRANK))
    per_part = split.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_cn"))
    return (split.join(F.broadcast(carry), _PID, "left")
            .select(*base_cols, (F.col(_LRANK) + F.coalesce(F.col("_cn"), F.lit(0))).alias(rank_col)))
