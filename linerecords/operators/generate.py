"""Repeatable synthetic record files of a requested byte size.

Every random draw is a hash of (seed, tag, index), so a row depends only
on its id and its request's parameters: the same seed gives the same file
at any partition count, and any task can make any rows.

Values: a number uniform on [0, max_num] and a string of 1..max_str_len
letters uniform on a-z. Pooled mode first fixes a pool of `nums_count`
numbers and `strings_count` strings (pool entry i is the random draw for
index i) and picks each row's number and string from the pools by two
more draws, so values repeat and a pool size bounds the distinct values.
Fully random mode draws each row's values from its own id. Pools are
never stored: an entry is recomputed from its index.

Work is split into blocks of `BLOCK_ROWS` consecutive ids. The blocks of all
requests are numbered through in one `spark.range`, so they need no list, no
shuffle and no sort; each task turns its blocks into their rows (or just their
byte totals) with one vectorized NumPy pass inside `mapInArrow`.

Byte cut: a line is kept exactly while the bytes before it are below the
requested size. Block byte totals need only the numbers and the string
lengths; the block that crosses the size is cut exactly, and only kept
rows are ever generated.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import join_lookup

BLOCK_ROWS = 1 << 16
LETTERS = 26  # the alphabet a-z
BLOCKS_PER_TASK = 64
# Letters made at once: bounds a task's memory when strings are long.
BATCH_LETTERS = 1 << 19
SUPER_BLOCKS = 1024

PARAMS = ["full_random", "nums_count", "strings_count", "max_num", "max_str_len"]

# Draw tags: which quantity a hash is for.
TAG_NUM, TAG_LEN, TAG_NUM_INDEX, TAG_STR_INDEX, TAG_LETTER = 1, 2, 3, 4, 5

# Odd 64-bit constants of the splitmix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0xD1B54A32D192ED03)


def _mix64(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finalizer: a fast, well-spread 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def _stream_key(seed: int, tag: int) -> np.uint64:
    with np.errstate(over="ignore"):
        return _mix64(np.array([seed], dtype=np.int64).astype(np.uint64) * _GOLDEN + np.uint64(tag))[0]


def _draw(seed: int, tag: int, index: np.ndarray, modulus: int) -> np.ndarray:
    """Uniform draws on [0, modulus) for each index."""
    with np.errstate(over="ignore"):
        h = _mix64(_stream_key(seed, tag) ^ (index.astype(np.uint64) * _STEP))
    return (h % np.uint64(modulus)).astype(np.int64)


def _digits(num: np.ndarray) -> np.ndarray:
    d = np.ones(num.shape, dtype=np.int64)
    for k in range(1, 19):
        d += num >= 10 ** k
    return d


def block_values(p: dict, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """num, string index and string length of the rows `ids` of one request."""
    seed = int(p["seed"])
    if p["full_random"]:
        ni = si = ids
    else:
        ni = _draw(seed, TAG_NUM_INDEX, ids, int(p["nums_count"]))
        si = _draw(seed, TAG_STR_INDEX, ids, int(p["strings_count"]))
    num = _draw(seed, TAG_NUM, ni, int(p["max_num"]) + 1)
    length = _draw(seed, TAG_LEN, si, int(p["max_str_len"])) + 1
    return num, si, length


def line_sizes(p: dict, ids: np.ndarray) -> np.ndarray:
    """Bytes of each generated line with its LF, without making its letters."""
    num, _, length = block_values(p, ids)
    return _digits(num) + length + 3


def block_text(p: dict, si: np.ndarray, length: np.ndarray) -> pa.Array:
    """Letters of each row's string: letter j of string i is a hash of
    (seed, i, j), built straight into an Arrow string buffer."""
    n = len(si)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(length, out=offsets[1:])
    total = int(offsets[-1])
    row = np.repeat(np.arange(n), length)
    j = (np.arange(total, dtype=np.int64) - offsets[row]).astype(np.uint64)
    with np.errstate(over="ignore"):
        key = _mix64(_stream_key(int(p["seed"]), TAG_LETTER) ^ (si.astype(np.uint64)[row] * _STEP))
        h = _mix64(key + (j + np.uint64(1)) * _GOLDEN)
    data = (h % np.uint64(LETTERS) + np.uint64(97)).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(data.tobytes()))


def _rows_of(batches, fields: list[str]) -> Iterator[dict]:
    for b in batches:
        cols = {f: b.column(f).to_pylist() for f in fields}
        for i in range(b.num_rows):
            yield {f: cols[f][i] for f in fields}


def _block_ids(block: int, limit: int | None = None) -> np.ndarray:
    lo = block * BLOCK_ROWS
    hi = lo + BLOCK_ROWS if limit is None else min(lo + BLOCK_ROWS, limit)
    return np.arange(lo, max(hi, lo), dtype=np.int64)


_PLAN_FIELDS = ["request_id", "block", "seed", *PARAMS]


def _block_totals(blocks: Iterable[dict]):
    """Per block: request_id, block, block_bytes."""
    rid, blk, tot = [], [], []
    for r in blocks:
        rid.append(r["request_id"])
        blk.append(r["block"])
        tot.append(int(line_sizes(r, _block_ids(r["block"])).sum()))
    if rid:
        yield pa.RecordBatch.from_arrays(
            [pa.array(rid, pa.int64()), pa.array(blk, pa.int64()), pa.array(tot, pa.int64())],
            names=["request_id", "block", "block_bytes"])


def _block_cut(batches):
    """For the block that crosses the size: rows kept and their bytes."""
    rid, rows, size = [], [], []
    for r in _rows_of(batches, _PLAN_FIELDS + ["start", "size_bytes"]):
        ids = _block_ids(r["block"])
        sz = line_sizes(r, ids)
        before = r["start"] + np.cumsum(sz) - sz
        kept = int((before < r["size_bytes"]).sum())
        rid.append(r["request_id"])
        rows.append(int(ids[0]) + kept)
        size.append(int(r["start"] + sz[:kept].sum()))
    if rid:
        yield pa.RecordBatch.from_arrays(
            [pa.array(rid, pa.int64()), pa.array(rows, pa.int64()), pa.array(size, pa.int64())],
            names=["request_id", "n_rows", "n_bytes"])


def _block_rows(blocks: Iterable[dict]):
    """Every row of every block: request_id, id, num, text."""
    for r in blocks:
        ids = _block_ids(r["block"], r["n_rows"])
        if len(ids) == 0:
            continue
        num, si, length = block_values(r, ids)
        cuts = np.flatnonzero(np.diff(np.cumsum(length) // BATCH_LETTERS)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(ids)]):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(hi - lo, r["request_id"], dtype=np.int64)), pa.array(ids[lo:hi]),
                 pa.array(num[lo:hi]), block_text(r, si[lo:hi], length[lo:hi])],
                names=["request_id", "id", "num", "text"])


def _over_blocks(spark: SparkSession, requests: list[dict], make, schema) -> DataFrame:
    """What `make` yields for the blocks of all requests, in request and block order.

    A request asks for `count` blocks from block `first` on. Partitions hold
    consecutive blocks, so rows made from them lie in order. The requests go to
    every task: a few numbers each, and each has a file of its own to be written.
    """
    counts = np.array([r["count"] for r in requests], dtype=np.int64)
    ends = np.cumsum(counts)
    total = int(counts.sum())

    def run(batches):
        def blocks():
            for batch in batches:
                for number in batch.column(0).to_pylist():
                    i = int(np.searchsorted(ends, number, side="right"))
                    yield {**requests[i], "block": number - int(ends[i] - counts[i]) + requests[i]["first"]}
        return make(blocks())

    width = max(spark.sparkContext.defaultParallelism, math.ceil(total / BLOCKS_PER_TASK), 1)
    return spark.range(0, total, 1, min(width, max(total, 1))).mapInArrow(run, schema)


_TOTALS_SCHEMA = "request_id long, block long, block_bytes long"
_CUT_SCHEMA = "request_id long, n_rows long, n_bytes long"
_ROWS_SCHEMA = T.StructType([T.StructField("request_id", T.LongType(), False),
                             T.StructField("id", T.LongType(), False),
                             T.StructField("num", T.LongType(), False),
                             T.StructField("text", T.StringType(), False)])


def _block_starts(measured: DataFrame, sizes: DataFrame) -> DataFrame:
    """The block of each request whose bytes cross its size, with the
    bytes before it (`start`).

    Running totals take two bounded steps: over super-blocks of
    `SUPER_BLOCKS` blocks per request, then over the blocks of the one
    super-block that crosses the size. No window holds more than a
    request's super-blocks or one super-block's blocks.
    """
    sb = measured.withColumn("sb", F.expr(f"block div {SUPER_BLOCKS}"))
    before = Window.partitionBy("request_id").orderBy("sb").rowsBetween(Window.unboundedPreceding, -1)
    sb_cross = (sb.groupBy("request_id", "sb").agg(F.sum("block_bytes").alias("sb_bytes"))
                .withColumn("sb_start", F.coalesce(F.sum("sb_bytes").over(before), F.lit(0)))
                .join(sizes, "request_id")
                .filter((F.col("sb_start") < F.col("size_bytes")) &
                        (F.col("sb_start") + F.col("sb_bytes") >= F.col("size_bytes")))
                .select("request_id", "sb", "sb_start", "size_bytes"))
    inside = Window.partitionBy("request_id", "sb").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (join_lookup(sb, sb_cross, ["request_id", "sb"])
            .withColumn("start", F.col("sb_start") + F.coalesce(F.sum("block_bytes").over(inside), F.lit(0)))
            .filter((F.col("start") < F.col("size_bytes")) &
                    (F.col("start") + F.col("block_bytes") >= F.col("size_bytes")))
            .select("request_id", "block", "start", "size_bytes"))


def plan_row_counts(spark: SparkSession, reqs: DataFrame) -> DataFrame:
    """Rows each request needs so that its bytes first reach `size_bytes`.

    `reqs`: request_id, seed, size_bytes and the generator parameters, one
    row per request. Returns request_id, n_rows, n_bytes for requests with
    a positive size, persisted (one small row per request). Block totals are measured from an
    estimate of the block count; a request that falls short is extended
    by as many blocks again and measured again. The driver sees one row per
    request.
    """
    base = reqs.select("request_id", "seed", "size_bytes", *PARAMS).filter(F.col("size_bytes") > 0)
    todo = [{**r.asDict(), "first": 0} for r in base.collect()]
    for r in todo:
        digits = 1.0 if r["max_num"] < 10 else math.log10(r["max_num"] + 1.0)
        r["count"] = math.ceil(r["size_bytes"] * 1.05 / (digits + (1 + r["max_str_len"]) / 2 + 3) / BLOCK_ROWS) + 1
    measured: DataFrame | None = None
    while todo:
        part = _over_blocks(spark, todo, _block_totals, _TOTALS_SCHEMA)
        # One small row per block: kept in memory for the few steps below,
        # and recomputed from the block numbers if an executor is lost.
        measured = (part if measured is None else measured.unionByName(part)).persist()
        totals = {r.request_id: r.total for r in measured.groupBy("request_id").agg(
            F.sum("block_bytes").alias("total")).collect()}
        # A request that falls short gets as many blocks again.
        todo = [{**r, "first": r["first"] + r["count"], "count": r["first"] + r["count"]} for r in todo
                if totals[r["request_id"]] < r["size_bytes"]]
    if measured is None:
        return spark.createDataFrame([], _CUT_SCHEMA)
    crossing = (_block_starts(measured, base.select("request_id", "size_bytes"))
                .join(base.drop("size_bytes"), "request_id")
                .select("request_id", "block", "seed", *PARAMS, "start", "size_bytes"))
    counts = crossing.mapInArrow(_block_cut, _CUT_SCHEMA).persist()
    counts.count()
    measured.unpersist()
    return counts


def generate_rows(spark: SparkSession, reqs: DataFrame) -> DataFrame:
    """Generated lines of each request: request_id, id, num, text, line.

    `reqs` carries request_id, seed, n_rows and the generator parameters.
    Partitions and the rows inside them follow the order of requests and ids.
    """
    wanted = reqs.filter(F.col("n_rows") > 0).select("request_id", "seed", *PARAMS, "n_rows").orderBy("request_id")
    requests = [{**r.asDict(), "first": 0, "count": -(-r.n_rows // BLOCK_ROWS)} for r in wanted.collect()]
    rows = _over_blocks(spark, requests, _block_rows, _ROWS_SCHEMA)
    return rows.withColumn("line", F.concat(F.col("num").cast("string"), F.lit(". "), F.col("text")))


def _single(spark: SparkSession, rows: int, p: dict, seed: int) -> DataFrame:
    for name in ["nums_count", "strings_count", "max_str_len"]:
        if p[name] < 1:
            raise ValueError(f"{name} must be at least 1")
    if p["max_num"] < 0:
        raise ValueError("max_num must be at least 0")
    req = spark.createDataFrame(
        [(0, seed, rows, p["full_random"], p["nums_count"], p["strings_count"], p["max_num"],
          p["max_str_len"])],
        "request_id long, seed long, n_rows long, full_random boolean, nums_count long, "
        "strings_count long, max_num long, max_str_len long")
    return generate_rows(spark, req).select("id", "num", "text")


def generate_random(spark: SparkSession, rows: int, max_num: int = 100000, max_str_len: int = 50,
                    seed: int = 42) -> DataFrame:
    """`rows` lines with fresh values each: id, num, text."""
    return _single(spark, rows, {"full_random": True, "nums_count": 1, "strings_count": 1,
                                 "max_num": max_num, "max_str_len": max_str_len}, seed)


def generate_pooled(spark: SparkSession, rows: int, strings_count: int = 5000, nums_count: int = 10000,
                    max_num: int = 100000, max_str_len: int = 50, seed: int = 42) -> DataFrame:
    """`rows` lines drawn from two bounded pools, so keys repeat: id, num, text."""
    return _single(spark, rows, {"full_random": False, "nums_count": nums_count,
                                 "strings_count": strings_count, "max_num": max_num,
                                 "max_str_len": max_str_len}, seed)
