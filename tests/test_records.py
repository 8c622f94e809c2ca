"""Parsing, formatting and ordering of record lines on small, hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from linerecords.operators.records import format_records, malformed_lines, parse_records
from linerecords.operators.sorting import merge_runs, sort_records, sort_runs


def _lines(spark, lines, parts=3):
    rows = [(i, ln) for i, ln in enumerate(lines)]
    return spark.createDataFrame(rows, "line_no long, line string").repartition(parts)


def _sorted_lines(df):
    return [r.line for r in df.orderBy("pos").collect()]


PARSED = [("1. a. b", 1, "a. b"), ("007. a", 7, "a"), ("  12. a", 12, "a"), ("+5. a", 5, "a"),
          ("-1. a", -1, "a"), ("x. a", 0, "a"), ("12x. a", 12, "a"), ("3.14. pi", 3, "4. pi"),
          ("5.abc", 5, "bc"), ("9. ", 9, ""), ("8.  a ", 8, " a "), ("5.\r", 5, ""),
          ("\t4. tab", 4, "tab"), ("4294967296. a", 4294967296, "a"),
          ("9223372036854775807. max", 9223372036854775807, "max"),
          ("-9223372036854775808. min", -9223372036854775808, "min")]

MALFORMED = [("", "no_dot"), ("nodot", "no_dot"), ("5.", "nothing_after_dot"),
             ("99999999999999999999. a", "number_overflow"),
             ("9223372036854775808. a", "number_overflow")]


def test_parse_rule(spark):
    df = _lines(spark, [p[0] for p in PARSED] + [m[0] for m in MALFORMED])
    got = {(r.line, r.num, r.text) for r in parse_records(df, on_malformed="drop").collect()}
    assert got == set(PARSED)


def test_malformed_reasons(spark):
    df = _lines(spark, [p[0] for p in PARSED] + [m[0] for m in MALFORMED])
    got = {(r.line, r.reason) for r in malformed_lines(df).collect()}
    assert got == set(MALFORMED)


@pytest.mark.parametrize("bad", [m[0] for m in MALFORMED])
def test_fail_mode_raises_even_when_only_counting(spark, bad):
    df = _lines(spark, ["1. a", bad])
    parsed = parse_records(df, on_malformed="fail")
    with pytest.raises(Exception, match="malformed record line"):
        parsed.count()
    with pytest.raises(Exception, match="malformed record line"):
        parsed.select("line").collect()


def test_unknown_malformed_mode(spark):
    with pytest.raises(ValueError):
        parse_records(_lines(spark, ["1. a"]), on_malformed="skip")


def test_format_and_parse_round_trip(spark):
    rows = [(0, "a"), (-12, " b "), (9223372036854775807, "x. y"), (5, ""), (7, "é\tz\r")]
    df = spark.createDataFrame(rows, "num long, text string")
    formatted = format_records(df)
    assert {r.line for r in formatted.collect()} == {"0. a", "-12.  b ", "9223372036854775807. x. y",
                                                     "5. ", "7. é\tz\r"}
    back = parse_records(formatted.select("line"), on_malformed="fail")
    assert {(r.num, r.text) for r in back.collect()} == set(rows)


@pytest.mark.parametrize("rows", [[(1, None)], [(None, "a")], [(1, "a\nb")]])
def test_format_refuses_null_and_lf(spark, rows):
    df = spark.createDataFrame(rows, "num long, text string")
    with pytest.raises(Exception, match="cannot format"):
        format_records(df).select("num").collect()


ORDER_CASES = {
    "printed_input": (["415. Apple", "30432. Something something something", "418. Apple",
                       "419. Cherry is the best", "420. Banana is yellow"],
                      ["415. Apple", "418. Apple", "420. Banana is yellow", "419. Cherry is the best",
                       "30432. Something something something"], None),
    "printed_output": (["415. Apple", "30432. Something something something", "1. Apple",
                        "32. Cherry is the best", "2. Banana is yellow"],
                       ["1. Apple", "415. Apple", "2. Banana is yellow", "32. Cherry is the best",
                        "30432. Something something something"], None),
    "numeric": (["10. a", "9. a", "100. a"], ["9. a", "10. a", "100. a"], None),
    "case": (["1. a", "2. B"], ["2. B", "1. a"], None),
    "prefix": (["1. ab", "2. a b", "3. a", "4. "], ["4. ", "3. a", "2. a b", "1. ab"], None),
    "duplicates": (["2. b", "1. a", "2. b"], ["1. a", "2. b", "2. b"], None),
    "leading_zeros": (["7. a", "007. a", "6. a"], ["6. a", "007. a", "7. a"], None),
    "tab": (["1. a\tb", "2. a"], ["2. a", "1. a\tb"], ["1. a\tb", "2. a"]),
    "negative": (["5. a", "-1. a"], ["-1. a", "5. a"], ["5. a", "-1. a"]),
    "wide": (["4294967296. a", "1. a"], ["1. a", "4294967296. a"], ["4294967296. a", "1. a"]),
    "non_ascii": (["1. я", "2. é", "3. z", "4. A"], ["4. A", "3. z", "2. é", "1. я"], None),
    "trailing_cr": (["1. a\r", "2. a"], ["2. a", "1. a\r"], None),
}


@pytest.mark.parametrize("name", sorted(ORDER_CASES))
def test_sort_order(spark, name):
    lines, plain, compat = ORDER_CASES[name]
    recs = parse_records(_lines(spark, lines))
    assert _sorted_lines(sort_records(recs)) == plain
    assert _sorted_lines(sort_records(recs, compat=True)) == (compat or plain)


def test_sort_is_a_permutation_over_many_partitions(spark):
    # Made-up records with heavy key repetition and one very hot string.
    lines = [f"{(i * 7919) % 1000}. {'hot' if i % 3 == 0 else 'k' + str(i % 37)}" for i in range(5000)]
    recs = parse_records(_lines(spark, lines, parts=11))
    out = sort_records(recs).collect()
    assert sorted(r.pos for r in out) == list(range(1, 5001))
    ordered = [r for r in sorted(out, key=lambda r: r.pos)]
    keys = [(r.text.encode(), r.num, r.line.encode()) for r in ordered]
    assert keys == sorted(keys)
    assert sorted(r.line for r in ordered) == sorted(lines)


def test_runs_then_merge_equal_direct_sort(spark):
    lines = [f"{(i * 31) % 97}. s{(i * 17) % 13}" for i in range(600)]
    recs = parse_records(_lines(spark, lines, parts=5)).withColumn("run", F.col("line_no") % 4)
    runs = sort_runs(recs, ["run"])
    for run in range(4):
        got = [r.line for r in runs.filter(F.col("run") == run).orderBy("pos").collect()]
        mine = [ln for i, ln in enumerate(lines) if i % 4 == run]
        assert got == sorted(mine, key=lambda s: (s.split(". ", 1)[1].encode(), int(s.split(".")[0]), s))
    pieces = [runs.filter(F.col("run") == k).select("num", "text", "line") for k in range(4)]
    merged = _sorted_lines(merge_runs(*pieces))
    assert merged == _sorted_lines(sort_records(recs.select("num", "text", "line")))


def test_merge_needs_an_input():
    with pytest.raises(ValueError):
        merge_runs()


def test_group_positions_restart(spark):
    rows = [(g, f"{n}. t{n % 3}") for g in range(3) for n in range(50)]
    df = spark.createDataFrame(rows, "g long, line string").repartition(4)
    out = sort_records(parse_records(df), group=["g"]).collect()
    for g in range(3):
        assert sorted(r.pos for r in out if r.g == g) == list(range(1, 51))


def test_missing_column_is_an_error(spark):
    with pytest.raises(AnalysisException):
        parse_records(spark.createDataFrame([("1. a",)], "x string")).collect()


def test_sort_runs_can_save_each_run(spark):
    import os
    import tempfile
    lines = [f"{(i * 13) % 50}. r{(i * 7) % 5}" for i in range(400)]
    recs = parse_records(_lines(spark, lines, parts=4)).withColumn("run", F.col("line_no") % 3)
    folder = os.path.join(tempfile.mkdtemp(prefix="runs-"), "runs")
    ranked = sort_runs(recs, ["run"], path=folder)
    for run in range(3):
        part_dir = os.path.join(folder, f"run={run}")
        parts = sorted(p for p in os.listdir(part_dir) if p.startswith("part-"))
        text = b"".join(open(os.path.join(part_dir, p), "rb").read() for p in parts).decode()
        want = [r.line for r in ranked.filter(F.col("run") == run).orderBy("pos").collect()]
        assert text == "".join(ln + "\n" for ln in want)


def test_columns_that_only_give_the_order_are_not_stored(spark):
    from linerecords.operators.sorting import sort_records
    rows = spark.createDataFrame([(1, 2, "b", "2. b"), (1, 1, "b", "1. b"), (2, 5, "a", "5. a")],
                                 "job_id long, num long, text string, line string")
    for group, found in ((["job_id"], [(1, "1. b", 1), (1, "2. b", 2), (2, "5. a", 1)]),
                         ([], [("1. b", 2), ("2. b", 3), ("5. a", 1)])):
        ranked = sort_records(rows, group=group, keep=["line"])
        assert ranked.columns == [*group, "line", "pos"]
        assert sorted(map(tuple, ranked.collect())) == found


def test_compat_divergence_sorts_the_lines_twice_and_joins_nothing(spark, tmp_path):
    from datetime import datetime
    from linerecords.plans.files import compat_divergence
    # Made-up lines: in compat order "a<TAB>" comes before "a", and -1 after 1.
    lines = ["1. a", "1. a", "1. a", "2. a\t", "-1. b", "1. b", "1. c"]
    spark.createDataFrame([(7, 0, n, line, datetime(2026, 1, 1)) for n, line in enumerate(lines, 1)],
                          "file_id long, chunk_no int, line_no long, line string, received_at timestamp_ntz"
                          ).write.parquet(str(tmp_path / "record_lines.parquet"))
    found = compat_divergence(spark, str(tmp_path))
    assert [tuple(r) for r in found.select("file_id", "n_records", "n_moved").collect()] == [(7, 7, 4)]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
