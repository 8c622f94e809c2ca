"""Whole-file operators: scan, write, sort and generate record files by path.

These are the file-level entry points of the library. Each is one Spark
plan over the file's lines: a sort is read, parse, one range-partitioned
sort and a write; a generated file is blocks of ids, one vectorized pass
per block and a write. Outputs are staged under the session's checkpoint
folder and moved over the target only when complete, so a failed run
leaves the old target as it was, and a file can be sorted onto itself.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import sort_key
from ..functions.records import line_bytes, parse_num, parse_text
from ..session import scratch_path, shuffle_files_removed
from ..sources.textio import check_readable, publish, scan_file, scan_text_unnumbered
from .generate import PARAMS, generate_rows, plan_row_counts
from .records import parse_records
from .sizing import shard_number, with_byte_offsets, within_budget

# Parts that a run of equal lines can be split into when a file is sorted.
TIES = 1024


def scan_lines(spark: SparkSession, path: str, keep_mark: bool = False) -> DataFrame:
    """Lines of one text file, numbered in file order: line_no (from 1), line.

    Only LF ends a line; a leading U+FEFF is not part of line 1 unless
    `keep_mark` is set, as for files written here. The file is read in parallel
    blocks without cutting a line. A folder of part files, as the writers here
    leave it, is one file.
    """
    return scan_file(spark, path, keep_mark)


def _write_ordered(df: DataFrame, order: Sequence[str | Column], path: str, ordered: bool) -> Observation:
    """Write `line` in `order` as part files of `path`, joined in name order.

    With `ordered`, the rows already lie in order: partitions hold
    consecutive ranges and rows within them are sorted, as a ranked sort
    or the block generator leaves them, so nothing is sorted again.
    """
    seen = Observation(f"written-{uuid.uuid4().hex[:8]}")
    if not ordered:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Measuring keeps all columns it is given, and a sort below would carry them.
    (df.select("line")
       .observe(seen, F.count(F.lit(1)).alias("lines"), F.sum(line_bytes("line")).alias("bytes"))
       .write.mode("errorifexists").option("lineSep", "\n").text(path))
    return seen


def _finish(spark: SparkSession, staged: str, dst: str, single_file: bool, seen: Observation,
            started: float) -> dict:
    publish(spark, staged, dst, single_file, uuid.uuid4().hex[:12])
    got = seen.get
    seconds = max(time.time() - started, 1e-3)
    n_bytes = int(got.get("bytes") or 0)
    return {"lines": int(got.get("lines") or 0), "bytes": n_bytes, "seconds": seconds,
            "bytes_per_second": n_bytes / seconds}


def write_lines(df: DataFrame, path: str, order: Sequence[str | Column] = ("line_no",),
                single_file: bool = False, ordered: bool = False) -> dict:
    """Write `line` of every row, in `order`, each followed by one LF.

    The output replaces `path` when complete. By default it is a folder of
    part files that, joined in name order, are the file; `single_file`
    joins them into one file without sending them through the driver. `ordered=True`
    says the rows already lie in `order`, partitions and rows within them,
    as a ranked sort leaves them. Returns lines, bytes, seconds and bytes per second.
    """
    started = time.time()
    staged = scratch_path(df.sparkSession, "write-lines")
    seen = _write_ordered(df, list(order), staged, ordered)
    return _finish(df.sparkSession, staged, path, single_file, seen, started)


def sort_file(spark: SparkSession, src: str, dst: str, single_file: bool = False,
              compat: bool = False) -> dict:
    """Sort the record file `src` into `dst` by string bytes, then number.

    Every line is kept once per occurrence and written unchanged, a leading
    U+FEFF included. With `single_file`, the new file takes the place of an old
    one in one step and nothing else is left behind. A
    malformed line fails the job, naming the line. `compat=True` uses
    compat order (see `functions.ordering`). `dst` may equal `src`; a folder containing
    `src` is refused. Returns lines, bytes, seconds and bytes per second.
    """
    check_readable(src)
    if src.startswith(dst.rstrip("/") + "/"):
        raise ValueError(f"cannot sort {src!r} into {dst!r}, a folder that contains it")
    started = time.time()
    lines = scan_text_unnumbered(spark, [src]).select("line", F.pmod("scan_id", F.lit(TIES)).alias("tie"))
    # The output needs order, not positions: one range-partitioned sort,
    # written partition by partition. Only the lines are shuffled, and parsed again
    # where they are sorted, so the shuffle takes little more disk than they do.
    dealt = lines.repartitionByRange(*sort_key(parse_num("line"), parse_text("line"), "line", compat), "tie")
    ordered = parse_records(dealt, on_malformed="fail").sortWithinPartitions(*sort_key("num", "text", "line", compat))
    staged = scratch_path(spark, "sort-file")
    with shuffle_files_removed(spark):
        seen = _write_ordered(ordered, [], staged, ordered=True)
    return _finish(spark, staged, dst, single_file, seen, started)


def generated(spark: SparkSession, size_bytes: int, full_random: bool = False, strings_count: int = 5000,
              nums_count: int = 10000, max_num: int = 100000, max_str_len: int = 50,
              seed: int = 42) -> DataFrame:
    """The lines of a synthetic file of at least `size_bytes` bytes, in id
    order: id, num, text, line. See `operators.generate` for the draws."""
    for name, value in [("strings_count", strings_count), ("nums_count", nums_count),
                        ("max_str_len", max_str_len)]:
        if value < 1:
            raise ValueError(f"{name} must be at least 1")
    if max_num < 0:
        raise ValueError("max_num must be at least 0")
    req = spark.createDataFrame(
        [(0, seed, size_bytes, full_random, nums_count, strings_count, max_num, max_str_len)],
        "request_id long, seed long, size_bytes long, full_random boolean, nums_count long, "
        "strings_count long, max_num long, max_str_len long")
    counts = plan_row_counts(spark, req)
    sized = (req.join(counts, "request_id", "left")
             .select("request_id", "seed", *PARAMS,
                     F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))
    return generate_rows(spark, sized).select("id", "num", "text", "line")


def generate_file(spark: SparkSession, dst: str, size_bytes: int, full_random: bool = False,
                  single_file: bool = False, **options) -> dict:
    """Write a synthetic record file of at least `size_bytes` bytes to `dst`.

    Lines are written while the bytes before them are below the size, so
    the file overshoots by less than one line. `options` are those of
    `generated`. Returns lines, bytes, seconds and bytes per second.
    """
    started = time.time()
    rows = generated(spark, size_bytes, full_random=full_random, **options)
    staged = scratch_path(spark, "generate-file")
    seen = _write_ordered(rows, ["id"], staged, ordered=True)
    return _finish(spark, staged, dst, single_file, seen, started)


def limit_bytes(df: DataFrame, order_by: Sequence[str | Column], budget: int,
                group: Sequence[str] = (), line: str = "line") -> DataFrame:
    """The shortest prefix of whole lines, in `order_by`, whose bytes reach
    `budget` (per `group` when given), with pos and byte_offset."""
    return within_budget(with_byte_offsets(df, group, order_by, line), budget)


def shard_by_bytes(df: DataFrame, order_by: Sequence[str | Column], shard_bytes: int = 2 ** 30,
                   group: Sequence[str] = (), line: str = "line") -> DataFrame:
    """Consecutive lines in `order_by` assigned to shards of about
    `shard_bytes` (per `group` when given), with pos and byte_offset."""
    return with_byte_offsets(df, group, order_by, line).withColumn(
        "shard", shard_number("byte_offset", shard_bytes))


def record_stats(df: DataFrame, shard_col: str | None = None, line: str = "line") -> DataFrame:
    """Lines and bytes (each line with its LF) of a set of lines, and the
    number of shards when `shard_col` is given."""
    aggs = [F.count(F.lit(1)).alias("n_lines"),
            F.coalesce(F.sum(line_bytes(line)), F.lit(0)).cast("long").alias("n_bytes")]
    if shard_col:
        aggs.append(F.count_distinct(shard_col).alias("n_shards"))
    return df.agg(*aggs)
