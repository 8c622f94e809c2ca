"""The top k rows of every group, pre-aggregated before any shuffle.

Each partition keeps, in one vectorized Arrow pass, only its own top k
rows per group (a running selection over its batches). Only those
candidates are shuffled, and a window over them picks the final k. A
group holding most of the data sends at most k rows per partition, so no
task ever receives a whole group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _partition_top_k(group: str, desc: str, asc: str, k: int):
    def run(batches):
        kept: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
        for b in batches:
            if b.num_rows == 0:
                continue
            cols = [b.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (group, desc, asc)]
            if kept is not None:
                cols = [np.concatenate([old, new]) for old, new in zip(kept, cols)]
            g, d, a = cols
            order = np.lexsort((a, -d, g))
            g, d, a = g[order], d[order], a[order]
            starts = np.ones(len(g), dtype=bool)
            starts[1:] = g[1:] != g[:-1]
            idx = np.arange(len(g))
            rank = idx - np.maximum.accumulate(np.where(starts, idx, 0))
            keep = rank < k
            kept = (g[keep], d[keep], a[keep])
        if kept is not None:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in kept], names=[group, desc, asc])
    return run


def top_k_per_group(df: DataFrame, group: str, desc: str, asc: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Per `group`, the k rows with the largest `desc`, ties by the
    smallest `asc`, ranked 1..k. All three columns are integers."""
    if k < 1:
        raise ValueError("k must be at least 1")
    schema = f"{group} long, {desc} long, {asc} long"
    cand = df.select(group, desc, asc).mapInArrow(_partition_top_k(group, desc, asc, k), schema)
    w = Window.partitionBy(group).orderBy(F.col(desc).desc(), F.col(asc).asc())
    return (cand.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= k))
