"""Record order: sorting, sorted runs and merges.

One `orderBy` range-partitions the records, so a sort is one shuffle and the
partitions hold disjoint key ranges; no final merge pass is needed. Merging
sorted inputs is a union followed by that same sort, which is also right
when an input is not fully in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from ..functions.ordering import sort_key
from .positions import rank_in_order


def sort_records(df: DataFrame, compat=False, group: Sequence[str] = (),
                 tiebreak: Sequence[Column | str] = (), size: Column | str | None = None,
                 offset_col: str | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Rank records (`num`, `text`, `line`) by record order into `pos`.

    `compat` is a bool or a boolean column (per-group choice, such as a
    job's flag). With `group`, positions restart in each group. Every
    record keeps its row; duplicates are not removed. With `keep`, only the
    group, these columns and `pos` are returned.
    """
    return rank_in_order(df, sort_key("num", "text", "line", compat), group=group,
                         size=size, rank_col="pos", offset_col=offset_col, tiebreak=tiebreak, keep=keep)


def sort_runs(df: DataFrame, run: Sequence[str], path: str | None = None, compat=False,
              tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """Sort each run (e.g. a byte shard) on its own; `pos` restarts per run.

    With `path`, every run is also saved as its own sorted text folder,
    `path/<run columns>=<values>/`, whose part files joined in name order
    are the run.
    """
    ranked = sort_records(df, compat=compat, group=run, tiebreak=tiebreak)
    if path:
        (ranked.select(*run, "pos", "line")
         .sortWithinPartitions(*run, "pos")
         .select(*run, "line")
         .write.mode("errorifexists").option("lineSep", "\n")
         .partitionBy(*run).text(path))
    return ranked


def merge_runs(*runs: DataFrame, compat=False, group: Sequence[str] = (),
               tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """Merge sorted inputs into one ordered sequence (an ordered UNION ALL)."""
    if not runs:
        raise ValueError("merge_runs needs at least one input")
    merged = runs[0]
    for r in runs[1:]:
        merged = merged.unionByName(r)
    return sort_records(merged, compat=compat, group=group, tiebreak=tiebreak)
