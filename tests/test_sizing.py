"""Byte offsets, byte budgets and byte shards, checked against a plain loop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linerecords.operators.sizing import shard_number, with_byte_offsets, within_budget

LINES = ["1. aaaaaa", "2. bbbbbb", "3. cccccc", "4. ééé", "5. eeeeee"]


def _offsets(spark, lines, parts=3, groups=1):
    rows = [(g, i + 1, ln) for g in range(groups) for i, ln in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_id long, line_no long, line string").repartition(parts)
    return with_byte_offsets(df, ["file_id"], ["line_no"])


def test_byte_offsets(spark):
    got = sorted((r.line_no, r.pos, r.byte_offset, r.n_bytes) for r in _offsets(spark, LINES).collect())
    assert got == [(1, 1, 0, 10), (2, 2, 10, 10), (3, 3, 20, 10), (4, 4, 30, 10), (5, 5, 40, 10)]


@pytest.mark.parametrize("budget,kept", [(0, 0), (-5, 0), (1, 1), (20, 2), (21, 3), (1000, 5)])
def test_budget(spark, budget, kept):
    assert within_budget(_offsets(spark, LINES), budget).count() == kept


@pytest.mark.parametrize("size,shards", [(50, [0, 0, 0, 0, 0]), (20, [0, 0, 0, 1, 1]),
                                         (15, [0, 0, 1, 1, 2]), (4, [0, 2, 4, 7, 9])])
def test_shards(spark, size, shards):
    off = _offsets(spark, LINES).withColumn("shard", shard_number("byte_offset", size))
    assert [r.shard for r in off.orderBy("line_no").collect()] == shards


def test_shard_size_below_one():
    with pytest.raises(ValueError):
        shard_number("byte_offset", 0)


def test_offsets_match_a_loop_for_a_skewed_group(spark):
    # One made-up file holds most lines, so it spans many partitions.
    lines = [("x" * (i % 23)) + f"{i}. t" for i in range(3000)]
    rows = [(0, i + 1, ln) for i, ln in enumerate(lines)] + [(g, 1, "1. a") for g in range(1, 40)]
    df = spark.createDataFrame(rows, "file_id long, line_no long, line string").repartition(9)
    got = {(r.file_id, r.line_no): (r.pos, r.byte_offset)
           for r in with_byte_offsets(df, ["file_id"], ["line_no"]).collect()}
    total = 0
    for i, ln in enumerate(lines):
        assert got[(0, i + 1)] == (i + 1, total)
        total += len(ln.encode()) + 1
    assert all(got[(g, 1)] == (1, 0) for g in range(1, 40))


def test_results_do_not_depend_on_partitioning(spark):
    a = _offsets(spark, LINES * 40, parts=1, groups=3)
    b = _offsets(spark, LINES * 40, parts=13, groups=3)
    cols = ["file_id", "line_no", "pos", "byte_offset"]
    assert sorted(a.select(cols).collect()) == sorted(b.select(cols).collect())
    assert a.agg(F.sum("n_bytes")).first()[0] == 3 * 40 * 50


def test_top_k_per_group_matches_a_sort(spark):
    from linerecords.operators.topk import top_k_per_group
    # One made-up group holds most rows and spreads over all partitions.
    rows = [(0 if i % 4 else 1 + i % 7, i, (i * 7919) % 101) for i in range(6000)]
    df = spark.createDataFrame(rows, "g long, line_no long, n_bytes long").repartition(7)
    got = sorted((r.g, r.rank, r.line_no) for r in top_k_per_group(df, "g", "n_bytes", "line_no", 5).collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1]) for i, r in enumerate(best)]
    assert got == want
