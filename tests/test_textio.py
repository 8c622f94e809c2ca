"""Reading and writing LF-delimited text files byte for byte."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linerecords.operators.records import parse_records
from linerecords.operators.sorting import sort_records
from linerecords.sources.textio import (check_readable, publish, scan_text,
                                        write_grouped_lines)

# File bytes are written from Latin-1 strings: one character per byte.
WHOLE_FILES = [
    ("no_final_lf", "2. b\n1. a", "1. a\n2. b\n"),
    ("crlf", "2. b\r\n1. a\r\n", "1. a\r\n2. b\r\n"),
    ("lone_cr", "2. b\rc\n1. a\n", "1. a\n2. b\rc\n"),
    ("bom", "\xef\xbb\xbf7. a\n3. a\n", "3. a\n7. a\n"),
    ("utf8", "1. \xd1\x8f\n2. \xc3\xa9\n", "2. \xc3\xa9\n1. \xd1\x8f\n"),
]


def _write(folder, name, latin1):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(latin1.encode("latin-1"))
    return path


def _sort_file(spark, src, out_root):
    lines = scan_text(spark, [src]).withColumn("file_id", F.lit(1))
    ranked = sort_records(parse_records(lines), tiebreak=["line_no"])
    staging = os.path.join(out_root, "staging")
    write_grouped_lines(ranked, "file_id", ["pos"], staging)
    dst = os.path.join(out_root, "sorted.txt")
    publish(spark, f"{staging}/file_id=1", dst, single_file=True, run_id="t")
    with open(dst, "rb") as f:
        return f.read().decode("latin-1")


@pytest.mark.parametrize("name,content,expected", WHOLE_FILES)
def test_sort_whole_file(spark, name, content, expected):
    folder = tempfile.mkdtemp(prefix="textio-")
    src = _write(folder, f"{name}.txt", content)
    assert _sort_file(spark, src, folder) == expected


def test_empty_file_sorts_to_empty(spark):
    folder = tempfile.mkdtemp(prefix="textio-")
    src = _write(folder, "empty.txt", "")
    assert _sort_file(spark, src, folder) == ""


def test_hidden_names_are_refused():
    for name in ["/x/_x.txt", "/x/.x.txt"]:
        with pytest.raises(ValueError):
            check_readable(name)
    check_readable("/x/a b.txt")


def test_paths_are_literal(spark):
    folder = tempfile.mkdtemp(prefix="textio-")
    _write(folder, "a1.txt", "1. wrong\n")
    target = _write(folder, "a[1].txt", "1. right\n")
    spaced = _write(folder, "a b.txt", "2. spaced\n")
    assert [r.line for r in scan_text(spark, [target]).collect()] == ["1. right"]
    assert [r.line for r in scan_text(spark, [spaced]).collect()] == ["2. spaced"]


def test_large_file_keeps_line_order(spark):
    folder = tempfile.mkdtemp(prefix="textio-")
    lines = [f"{i}. {'y' * (i % 50)}" for i in range(20000)]
    src = _write(folder, "big.txt", "\n".join(lines) + "\n")
    got = scan_text(spark, [src]).orderBy("line_no").collect()
    assert [r.line for r in got] == lines
    assert [r.line_no for r in got] == list(range(1, 20001))


def test_publish_replaces_a_file_in_one_step(spark):
    folder = tempfile.mkdtemp(prefix="textio-")
    dst = _write(folder, "out.txt", "old\n")
    staged = os.path.join(folder, "staged")
    os.makedirs(staged)
    _write(staged, "part-00000.txt", "new\n")
    publish(spark, staged, dst, single_file=True, run_id="r1")
    with open(dst) as f:
        assert f.read() == "new\n"
    assert os.listdir(folder) == ["out.txt"]


def test_publish_keeps_a_replaced_folder(spark, tmp_path):
    for name in ("out", "staged"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part-0").write_text(name)
    publish(spark, str(tmp_path / "staged"), str(tmp_path / "out"), single_file=False, run_id="r1")
    assert (tmp_path / "out" / "part-0").read_text() == "staged"
    assert (tmp_path / "out.replaced-r1" / "part-0").read_text() == "out"


def test_unnumbered_scan_keeps_all_bytes(spark):
    from linerecords.sources.textio import scan_text_unnumbered
    folder = tempfile.mkdtemp(prefix="textio-")
    # Made-up file: a byte-order mark at the start and one inside line 3.
    src = _write(folder, "m.txt", "\xef\xbb\xbf1. a\n2. b\n\xef\xbb\xbf3. c\n")
    got = [r.line for r in scan_text_unnumbered(spark, [src]).orderBy("scan_id").collect()]
    assert got == ["\ufeff1. a", "2. b", "﻿3. c"]


def test_part_files_are_ordered_by_number():
    from linerecords.sources.textio import part_order
    names = ["f/part-100000-a.txt", "f/part-99999-a.txt", "f/part-00002-a.txt"]
    assert sorted(names, key=part_order) == names[::-1]


def test_lines_of_a_folder_are_numbered_across_its_parts(spark, tmp_path):
    for number, text in (("100000", "c\n"), ("99999", "a\nb\n")):
        (tmp_path / f"part-{number}-x.txt").write_text(text)
    from linerecords.operators.files import scan_lines
    assert sorted(map(tuple, scan_lines(spark, str(tmp_path)).collect())) == [(1, "a"), (2, "b"), (3, "c")]


def test_many_targets_are_published_and_read_back(spark, tmp_path, monkeypatch):
    from linerecords.sources import textio
    names = ["a b", "c%20d", "e+f", "g[1]", "h/i"]
    rows = [(i, n, f"{n}. {name}") for i, name in enumerate(names) for n in range(3)]
    textio.write_grouped_lines(spark.createDataFrame(rows, "job_id long, pos long, line string"), "job_id", ["pos"],
                               str(tmp_path / "staged"), ordered=False)
    searched, found = [], textio.FileSystemOps.matching
    monkeypatch.setattr(textio.FileSystemOps, "matching", lambda fs, glob: searched.append(glob) or found(fs, glob))
    paths = {i: str(tmp_path / "out" / name) for i, name in enumerate(names)}
    textio.publish_groups(spark, str(tmp_path / "staged"), "job_id", [(i, path, i % 2 == 0) for i, path in paths.items()])
    assert len(searched) == 2  # once for each parent folder, not for each target
    scans, rows_of = [], textio._file_rows
    monkeypatch.setattr(textio, "_file_rows", lambda spark, files: scans.append(files) or rows_of(spark, files))
    read = textio.scan_files(spark, paths, "job_id", offsets=True)
    assert sorted((r.job_id, r.line_no - 1, r.line) for r in read.collect()) == rows
    assert len(scans) == 1


def test_a_stopped_replacement_is_mended_for_its_own_path_only(spark, tmp_path):
    from linerecords.sources.textio import finish_replacing
    for name in ("gone.replacing-1", "there.replacing-1", "there", "other.replacing-1"):
        (tmp_path / name).mkdir()
    finish_replacing(spark, str(tmp_path / "gone"), str(tmp_path / "there"))
    assert sorted(os.listdir(tmp_path)) == ["gone", "other.replacing-1", "there", "there.replaced-1"]


def test_single_files_are_joined_together(spark, tmp_path):
    from linerecords.sources.textio import publish_groups, write_grouped_lines
    rows = spark.range(0, 900, 1, 3).selectExpr("id % 12 AS k", "id AS n", "concat(id, '. a') AS line")
    write_grouped_lines(rows, "k", ["n"], str(tmp_path / "staged"))
    assert len(list((tmp_path / "staged" / "k=5").glob("part-*"))) == 3
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    publish_groups(spark, str(tmp_path / "staged"), "k", [(k, str(tmp_path / f"file-{k}"), True) for k in range(12)])
    assert len(set(tracker.getJobIdsForGroup()) - before) < 12
    for k in range(12):
        assert (tmp_path / f"file-{k}").read_text() == "".join(f"{n}. a\n" for n in range(k, 900, 12))


def test_lines_of_many_blocks_are_numbered_without_sorting_them(spark, tmp_path, monkeypatch):
    from linerecords.sources import textio
    # Made-up parts: one starts with a U+FEFF that belongs to its first line, one has no last LF.
    parts = [[f"{i}. {'a' * (i % 40)}" for i in range(k, k + 700)] for k in (0, 700, 1400)]
    parts[1][0] = "﻿" + parts[1][0]
    for number, lines in enumerate(parts):
        (tmp_path / f"part-0000{number}.txt").write_text("\n".join(lines) + "\n" * (number < 2), encoding="utf-8")
    monkeypatch.setattr(textio, "rank_in_order", None)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        found = textio.scan_file(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, found)) == list(enumerate(sum(parts, []), 1))


def test_files_are_read_unnumbered_in_one_pass(spark, tmp_path):
    from linerecords.sources.textio import scan_files
    paths = {7: _write(tmp_path, "a", "2. b\n1. a\n"), 8: _write(tmp_path, "b", "3. c\n")}
    found = scan_files(spark, paths, "job_id", numbered=False)
    assert sorted(map(tuple, found.collect())) == [(7, "1. a"), (7, "2. b"), (8, "3. c")]
