"""Whole-file operators: generate a file, sort it, write lines, size them."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from linerecords.operators.files import (generate_file, limit_bytes, record_stats, scan_lines,
                                         shard_by_bytes, sort_file, write_lines)

LINE = re.compile(r"^(0|[1-9][0-9]*)\. [a-z]+$")


def _read(path):
    if os.path.isdir(path):
        parts = sorted(p for p in os.listdir(path) if not p.startswith((".", "_")))
        return b"".join(open(os.path.join(path, p), "rb").read() for p in parts)
    with open(path, "rb") as f:
        return f.read()


def _key(line: str):
    num, rest = line.split(".", 1)
    return rest[1:].encode(), int(num), line.encode()


def test_generate_then_sort_a_file(spark):
    folder = tempfile.mkdtemp(prefix="fileops-")
    src = os.path.join(folder, "gen.txt")
    made = generate_file(spark, src, 300_000, single_file=True, strings_count=50, seed=11)
    data = _read(src)
    assert 300_000 <= len(data) < 300_000 + 59
    assert made["bytes"] == len(data)
    lines = data.decode().split("\n")
    assert lines[-1] == "" and len(lines) - 1 == made["lines"]
    assert all(LINE.match(ln) for ln in lines[:-1])
    assert len({ln.split(". ", 1)[1] for ln in lines[:-1]}) <= 50

    dst = os.path.join(folder, "sorted")
    done = sort_file(spark, src, dst)
    out = _read(dst).decode().split("\n")
    assert out[-1] == ""
    assert out[:-1] == sorted(lines[:-1], key=_key)
    assert done["lines"] == made["lines"] and done["bytes"] == made["bytes"]


def test_sort_in_place_leaves_one_file(spark):
    folder = tempfile.mkdtemp(prefix="fileops-")
    src = os.path.join(folder, "f.txt")
    with open(src, "wb") as f:
        f.write(b"3. c\n1. a\r\n2. b")
    sort_file(spark, src, src, single_file=True)
    assert _read(src) == b"1. a\r\n2. b\n3. c\n"
    assert [n for n in os.listdir(folder) if not n.endswith(".crc")] == ["f.txt"]


def test_a_mark_that_belongs_to_a_line_survives_in_any_part(spark, tmp_path):
    # Made-up lines; those with U+FEFF come first of their part files.
    lines = ["\ufeff1. a", "2. b", "\ufeff\ufeff3. c", "4. d", "\ufeff5. e"]
    rows = spark.createDataFrame(list(enumerate(lines)), "n long, line string")
    write_lines(rows.repartitionByRange(5, "n"), str(tmp_path / "parts"), ["n"], ordered=True)
    assert len(list((tmp_path / "parts").glob("part-*"))) > 1
    write_lines(rows, str(tmp_path / "one"), ["n"], single_file=True)
    for name in ("parts", "one"):
        assert [r.line for r in scan_lines(spark, str(tmp_path / name), keep_mark=True).orderBy("line_no").collect()] == lines
        assert scan_lines(spark, str(tmp_path / name)).filter("line_no = 1").first().line == "1. a"
        for target in ("again", "again"):
            sort_file(spark, str(tmp_path / name), str(tmp_path / target), single_file=True)
            found = (tmp_path / target).read_text().split("\n")[:-1]
            assert found == sorted(lines, key=lambda x: (x.split(". ")[1], x)) and len(found) == 5
            assert sorted(os.listdir(tmp_path))[0] == ".again.crc" or ".again.crc" not in os.listdir(tmp_path)


def test_parts_are_joined_by_tasks(spark, tmp_path, monkeypatch):
    from linerecords.sources import textio
    monkeypatch.setattr(textio, "COPY_BYTES", 1000)
    made = generate_file(spark, str(tmp_path / "parts"), 3_000_000, seed=3)
    assert len(list((tmp_path / "parts").glob("part-*"))) > 1
    for _ in range(2):  # the second replaces the first
        assert generate_file(spark, str(tmp_path / "one"), 3_000_000, single_file=True, seed=3)["bytes"] == made["bytes"]
    assert (tmp_path / "one").read_bytes() == _read(str(tmp_path / "parts"))


def test_a_stop_between_two_moves_loses_nothing(spark, tmp_path, monkeypatch):
    from linerecords.sources.textio import FileSystemOps
    target = str(tmp_path / "folder")
    generate_file(spark, target, 1000, seed=1)
    before, moves, rename = _read(target), [], FileSystemOps.rename

    def stops(self, src, dst):
        moves.append(dst)
        if len(moves) > 1:
            raise KeyboardInterrupt
        rename(self, src, dst)

    monkeypatch.setattr(FileSystemOps, "rename", stops)
    with pytest.raises(KeyboardInterrupt):
        generate_file(spark, target, 1000, seed=2)
    assert not os.path.exists(target)
    monkeypatch.setattr(FileSystemOps, "rename", rename)
    assert scan_lines(spark, target).count() == before.count(b"\n") and _read(target) == before
    generate_file(spark, target, 1000, seed=2)
    assert _read(target) != before


def test_sort_refuses_a_folder_holding_the_source(spark):
    folder = tempfile.mkdtemp(prefix="fileops-")
    src = os.path.join(folder, "f.txt")
    with open(src, "w") as f:
        f.write("1. a\n")
    with pytest.raises(ValueError):
        sort_file(spark, src, folder)


def test_sort_fails_on_a_malformed_line(spark):
    folder = tempfile.mkdtemp(prefix="fileops-")
    src = os.path.join(folder, "bad.txt")
    with open(src, "w") as f:
        f.write("1. a\nnodot\n2. b\n")
    with pytest.raises(Exception, match="nodot"):
        sort_file(spark, src, os.path.join(folder, "out"))
    assert not os.path.exists(os.path.join(folder, "out"))


def test_write_lines_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="fileops-")
    rows = [(i + 1, ln) for i, ln in enumerate(["1. a\r", "2. \tb", "3. é", "", "4. d"] * 300)]
    df = spark.createDataFrame(rows, "line_no long, line string").repartition(5)
    dst = os.path.join(folder, "w.txt")
    stats = write_lines(df, dst)
    assert _read(dst) == "".join(ln + "\n" for _, ln in rows).encode()
    assert stats["lines"] == len(rows)
    back = scan_lines(spark, dst)
    assert [r.line for r in back.orderBy("line_no").collect()] == [ln for _, ln in rows]


LINES = ["1. aaaaaa", "2. bbbbbb", "3. cccccc", "4. ééé", "5. eeeeee"]


def test_sizing_operators(spark):
    df = spark.createDataFrame([(i + 1, ln) for i, ln in enumerate(LINES)], "line_no long, line string")
    assert [r.line_no for r in limit_bytes(df, ["line_no"], 21).orderBy("line_no").collect()] == [1, 2, 3]
    shards = shard_by_bytes(df, ["line_no"], 15).orderBy("line_no").collect()
    assert [r.shard for r in shards] == [0, 0, 1, 1, 2]
    stats = record_stats(shard_by_bytes(df, ["line_no"], 15), shard_col="shard").first()
    assert (stats.n_lines, stats.n_bytes, stats.n_shards) == (5, 50, 3)
    empty = record_stats(df.filter("false")).first()
    assert (empty.n_lines, empty.n_bytes) == (0, 0)


def test_sort_file_orders(spark):
    folder = tempfile.mkdtemp(prefix="fileops-")
    src = os.path.join(folder, "o.txt")
    with open(src, "wb") as f:
        f.write(b"1. a\tb\n2. a\n-1. a\n")
    sort_file(spark, src, os.path.join(folder, "plain.txt"), single_file=True)
    sort_file(spark, src, os.path.join(folder, "compat.txt"), single_file=True, compat=True)
    assert _read(os.path.join(folder, "plain.txt")) == b"-1. a\n2. a\n1. a\tb\n"
    assert _read(os.path.join(folder, "compat.txt")) == b"1. a\tb\n2. a\n-1. a\n"


def test_sorting_a_file_leaves_no_shuffle_files(spark, tmp_path):
    import glob
    from linerecords.operators.files import sort_file
    folders = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirsString()

    def shuffled():
        return {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}

    (tmp_path / "in.txt").write_text("".join(f"{i % 7}. {i * 7919 % 100003}\n" for i in range(20000)))
    before = shuffled()
    sort_file(spark, str(tmp_path / "in.txt"), str(tmp_path / "out.txt"), single_file=True)
    lines = (tmp_path / "out.txt").read_text().splitlines()
    assert lines == sorted(lines, key=lambda line: (line.split(". ")[1], int(line.split(".")[0]))) and len(lines) == 20000
    # Joining the parts deals out a list of them, which is all that may be left.
    assert sum(os.path.getsize(f) for f in shuffled() - before) < 5000
