"""Estimates checked against exact answers, within the bounds they promise."""

from __future__ import annotations

import bisect

import pandas as pd
import pytest

from linerecords.plans import approx
from linerecords.plans.common import LINES_CTE

from .oracle import data_dir, duckdb_result


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_texts_within_five_percent(spark, sf):
    root = data_dir(sf)
    got = {r.file_id: r.n_distinct_texts for r in approx.approx_distinct_texts(spark, root).collect()}
    exact = duckdb_result(root, LINES_CTE + """
        SELECT file_id, count(DISTINCT text) AS n FROM records GROUP BY file_id
        UNION ALL SELECT NULL, count(DISTINCT text) FROM records""")
    want = {(None if f is None or f is pd.NA else int(f)): int(n)
            for f, n in zip(exact["file_id"].astype("object"), exact["n"])}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_heavy_texts(spark, sf):
    root = data_dir(sf)
    got = {r.text: r.n_records for r in approx.approx_heavy_texts(spark, root).collect()}
    exact = duckdb_result(root, LINES_CTE + "SELECT text, count(*) AS n FROM records GROUP BY text")
    total = int(exact["n"].sum())
    counts = dict(zip(exact["text"], exact["n"]))
    for text, n in counts.items():
        if n >= 0.01 * total:
            assert text in got
        if n < 0.009 * total:
            assert text not in got
    for text, n in got.items():
        assert abs(n - counts[text]) <= 0.001 * total


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sort_key_splits(spark, sf):
    root = data_dir(sf)
    splits = sorted((r.split_no, r.line) for r in approx.approx_sort_key_splits(spark, root).collect())
    assert [s for s, _ in splits] == list(range(1, 100))
    order = duckdb_result(root, LINES_CTE + """
        SELECT line, text, num FROM records ORDER BY text, num, line""")
    keys = [(t.encode(), n, ln.encode()) for ln, t, n in zip(order["line"], order["text"], order["num"])]
    key_of = {ln: k for ln, k in zip(order["line"], keys)}
    total = len(keys)
    last = None
    for k, line in splits:
        key = key_of[line]
        first = bisect.bisect_left(keys, key) + 1
        final = bisect.bisect_right(keys, key)
        target = k * total / 100
        assert first - 0.01 * total <= target <= final + 0.01 * total
        assert last is None or last <= key
        last = key


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_line_length_quantiles(spark, sf):
    root = data_dir(sf)
    got = {r.file_id: r for r in approx.approx_line_length_quantiles(spark, root).collect()}
    sizes = duckdb_result(root, LINES_CTE + "SELECT file_id, strlen(line) + 1 AS b FROM lines")
    per_file = {}
    for f, b in zip(sizes["file_id"], sizes["b"]):
        per_file.setdefault(int(f), []).append(int(b))
    assert set(got) == set(per_file)
    for f, bs in per_file.items():
        bs.sort()
        n = len(bs)
        for q, v in [(0.5, got[f].p50), (0.9, got[f].p90), (0.99, got[f].p99)]:
            lo = bisect.bisect_left(bs, v) + 1
            hi = bisect.bisect_right(bs, v)
            slack = max(1, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack


def test_empty_strings_count_as_distinct(spark, tmp_path):
    from datetime import datetime

    from linerecords.plans.approx import approx_distinct_texts
    day = datetime(2026, 3, 1)
    rows = [(1, 0, i, f"{i}. {t}", day) for i, t in enumerate(["", "a", "b", "a"], 1)]
    spark.createDataFrame(rows, "file_id long, chunk_no int, line_no long, line string, received_at timestamp_ntz"
                          ).write.parquet(f"{tmp_path}/record_lines.parquet")
    found = {r[0]: r[1] for r in approx_distinct_texts(spark, str(tmp_path)).collect()}
    assert found == {1: 3, None: 3}
