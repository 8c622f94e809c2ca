"""Synthetic record files: repeatable draws, pools, line shape and the byte cut."""

from __future__ import annotations

import os
import re
import tempfile
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from linerecords.operators.generate import (BLOCK_ROWS, block_text, block_values, generate_pooled, generate_random,
                                            line_sizes, plan_row_counts)
from linerecords.plans.generation import generate_and_sort, generated_lines, run_requests

from .oracle import data_dir

LINE = re.compile(r"^(0|[1-9][0-9]*)\. [a-z]+$")


def test_same_seed_same_rows(spark):
    a = generate_pooled(spark, 3000, strings_count=100, nums_count=50, seed=7).collect()
    b = generate_pooled(spark, 3000, strings_count=100, nums_count=50, seed=7).collect()
    c = generate_pooled(spark, 3000, strings_count=100, nums_count=50, seed=8).collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)


def test_long_strings_made_in_parts_equal_those_made_at_once(spark):
    p = {"seed": 3, "full_random": True, "max_num": 9, "max_str_len": 10_000}
    num, index, length = block_values(p, np.arange(2000))
    expected = sorted(zip(num.tolist(), block_text(p, index, length).to_pylist()))
    found = generate_random(spark, 2000, max_num=9, max_str_len=10_000, seed=3).select("num", "text").collect()
    assert sorted(map(tuple, found)) == expected


def test_pooled_values_stay_in_pools(spark):
    rows = generate_pooled(spark, 20000, strings_count=30, nums_count=40, max_num=1000,
                           max_str_len=5, seed=3).collect()
    assert len({r.text for r in rows}) <= 30
    assert len({r.num for r in rows}) <= 40
    assert all(0 <= r.num <= 1000 and 1 <= len(r.text) <= 5 for r in rows)
    assert all(LINE.match(f"{r.num}. {r.text}") for r in rows)


def test_random_values_cover_their_ranges(spark):
    rows = generate_random(spark, 20000, max_num=9, max_str_len=3, seed=1).collect()
    assert {r.num for r in rows} == set(range(10))
    assert {len(r.text) for r in rows} == {1, 2, 3}
    assert {c for r in rows for c in r.text} == set("abcdefghijklmnopqrstuvwxyz")
    assert sorted(r.id for r in rows) == list(range(20000))


@pytest.mark.parametrize("bad", [{"strings_count": 0}, {"nums_count": -1}, {"max_str_len": 0}])
def test_pool_and_length_below_one_are_refused(spark, bad):
    with pytest.raises(ValueError):
        generate_pooled(spark, 10, **bad)


def _request(spark, size, full_random=False, seed=5, max_str_len=50):
    return spark.createDataFrame(
        [(1, seed, size, full_random, 300, 200, 100000, max_str_len)],
        "request_id long, seed long, size_bytes long, full_random boolean, nums_count long, "
        "strings_count long, max_num long, max_str_len long")


@pytest.mark.parametrize("size", [1, 34, 10_000, 3 * BLOCK_ROWS * 33])
@pytest.mark.parametrize("full_random", [False, True])
def test_byte_cut_matches_a_loop(spark, size, full_random):
    got = plan_row_counts(spark, _request(spark, size, full_random)).first()
    p = {"seed": 5, "full_random": full_random, "nums_count": 300, "strings_count": 200,
         "max_num": 100000, "max_str_len": 50}
    sizes = line_sizes(p, np.arange(got.n_rows + 10, dtype=np.int64))
    before = np.cumsum(sizes) - sizes
    kept = int((before < size).sum())
    assert got.n_rows == kept
    assert got.n_bytes == int(sizes[:kept].sum())
    assert size <= got.n_bytes < size + sizes.max()


def test_generated_lines_have_requested_bytes(spark):
    req = _request(spark, 50_000).withColumn("dst_path", F.lit("/x"))
    lines = generated_lines(spark, req)
    rows = lines.collect()
    total = sum(len(r.line.encode()) + 1 for r in rows)
    last = max(rows, key=lambda r: r.id)
    assert 50_000 <= total < 50_000 + len(last.line) + 1
    assert total - (len(last.line) + 1) < 50_000
    assert sorted(r.id for r in rows) == list(range(len(rows)))


def test_run_requests_laws(spark):
    # The request table is fixed and small; run it whole and check each report row.
    store = tempfile.mkdtemp(prefix="gen-store-")
    report = {r.request_id: r for r in run_requests(spark, data_dir("sf0.01"), store).collect()}
    reqs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "gen_requests.parquet")).dropDuplicates(
        ["request_id"]).collect()
    valid = [q for q in reqs if q.strings_count >= 1 and q.nums_count >= 1 and q.max_str_len >= 1]
    assert set(report) == {q.request_id for q in valid}
    for q in valid:
        r = report[q.request_id]
        if q.size_bytes <= 0:
            assert (r.n_lines, r.n_bytes, r.max_line_bytes) == (0, 0, 0)
            continue
        assert q.size_bytes <= r.n_bytes < q.size_bytes + r.max_line_bytes
        assert r.max_line_bytes <= len(str(q.max_num)) + 3 + q.max_str_len
        if not q.full_random:
            assert r.n_distinct_texts <= q.strings_count
            assert r.n_distinct_nums <= q.nums_count
    # Each target holds one file; a shared target holds the later request.
    written = {}
    for root, _, names in os.walk(store):
        for n in names:
            if not n.startswith("."):
                written[os.path.join(root, n)] = os.path.getsize(os.path.join(root, n))
    small = [q for q in valid if 0 < q.size_bytes <= 100_000]
    for q in small:
        path = store + q.dst_path
        winners = [o for o in valid if o.dst_path == q.dst_path]
        latest = max(winners, key=lambda o: (o.submitted_at, o.request_id))
        assert written[path] == report[latest.request_id].n_bytes
        with open(path, "rb") as f:
            lines = f.read().decode().split("\n")
        assert lines[-1] == ""
        assert all(LINE.match(ln) for ln in lines[:-1])


def test_generate_and_sort_small_requests(spark):
    # Made-up requests: two valid, one empty, one refused, one repeated row.
    root = tempfile.mkdtemp(prefix="gen-tables-")
    t = datetime(2026, 5, 1)
    rows = [(1, "/g/a.txt", 5000, 40, 30, 8, 1000, False, 9, t),
            (2, "/g/b.txt", 3000, 1, 1, 20, 100000, True, None, t),
            (3, "/g/c.txt", 0, 10, 10, 5, 10, False, 1, t),
            (4, "/g/d.txt", 2000, 0, 10, 5, 10, False, 1, t),
            (1, "/g/a.txt", 5000, 40, 30, 8, 1000, False, 9, t)]
    spark.createDataFrame(rows, "request_id long, dst_path string, size_bytes long, strings_count long, "
                                "nums_count long, max_str_len long, max_num long, full_random boolean, "
                                "seed long, submitted_at timestamp_ntz") \
        .write.parquet(os.path.join(root, "gen_requests.parquet"))
    store = tempfile.mkdtemp(prefix="gen-store-")
    ranked, report = generate_and_sort(spark, root, store)
    got = {}
    for r in ranked.collect():
        got.setdefault(r.request_id, []).append((r.pos, r.line))
    assert set(got) == {1, 2}
    for rid, dst in [(1, "/g/a.txt"), (2, "/g/b.txt")]:
        lines = [ln for _, ln in sorted(got[rid])]
        assert [p for p, _ in sorted(got[rid])] == list(range(1, len(lines) + 1))
        keys = [(ln.split(". ", 1)[1].encode(), int(ln.split(".")[0])) for ln in lines]
        assert keys == sorted(keys)
        with open(store + dst, "rb") as f:
            written = f.read().decode().split("\n")[:-1]
        with open(store + dst + ".sorted", "rb") as f:
            assert f.read().decode().split("\n")[:-1] == lines
        assert sorted(written) == sorted(lines)
    rep = {r.request_id: r for r in report.collect()}
    assert rep[1].n_bytes >= 5000 and rep[2].n_bytes >= 3000
    assert rep[1].n_lines == len(got[1])


def test_each_request_writes_its_file_and_reports_its_own_time(spark, tmp_path):
    # Made-up requests: two share a target, one is empty, one is refused.
    from linerecords.plans.generation import generate_file, valid_requests, write_requested_files
    t = datetime(2026, 5, 1)
    rows = [(1, "/g/a.txt", 900, 40, 30, 8, 1000, False, 9, t), (2, "/g/a.txt", 700, 5, 5, 8, 9, True, 4, t),
            (3, "/g/c.txt", 0, 10, 10, 5, 10, False, 1, t), (4, "/g/d.txt", 2000, 0, 10, 5, 10, False, 1, t)]
    spark.createDataFrame(rows, "request_id long, dst_path string, size_bytes long, strings_count long, "
                                "nums_count long, max_str_len long, max_num long, full_random boolean, "
                                "seed long, submitted_at timestamp_ntz").write.parquet(f"{tmp_path}/gen_requests.parquet")
    made = {r["request_id"]: r for r in write_requested_files(spark, valid_requests(spark, str(tmp_path)), f"{tmp_path}/store")}
    assert set(made) == {2, 3} and made[2]["seconds"] != made[3]["seconds"]
    content = (tmp_path / "store" / "g" / "a.txt").read_text()
    assert 700 <= len(content) == made[2]["bytes"] < 700 + 12
    assert (tmp_path / "store" / "g" / "c.txt").read_text() == ""
    found = sorted(map(tuple, generate_file(spark, str(tmp_path)).collect()))
    assert found == [(2, i, line) for i, line in enumerate(content.split("\n")[:-1], 1)]


def test_long_strings_are_made_in_little_memory():
    import tracemalloc

    from linerecords.operators.generate import _block_rows
    request = {"request_id": 1, "seed": 3, "full_random": True, "max_num": 9, "max_str_len": 200, "block": 0, "n_rows": BLOCK_ROWS}
    tracemalloc.start()
    try:
        assert sum(batch.num_rows for batch in _block_rows([request])) == BLOCK_ROWS
        assert tracemalloc.get_traced_memory()[1] < 100_000_000
    finally:
        tracemalloc.stop()
