"""LF-delimited text files: reading them in file order and writing them verbatim.

Reading: Spark's text source splits large files into blocks and reads them
in parallel without cutting a line. Only LF ends a line (`lineSep="\n"`), so
a CR stays part of its line. The order of lines inside a file is recovered
from the part file name, the block start and an id taken at the scan. Only blocks
are put in order to number lines; the lines themselves are never sorted.

The text reader drops a U+FEFF at the start of every file it reads, part files
included; where bytes are missing, it is put back (`exact_lines`). One at the very
start of a whole file is a byte-order mark, not text, unless `keep_mark` is set.

Writing: lines are written by many tasks into part files of one folder per
target; joined in part-number order the parts are the file. `single_file`
joins them into one file afterwards: by the storage itself where it can, else
by tasks that each copy a range to its place. No content passes the driver.

Paths are literal: glob characters are escaped, and a name starting with
`_` or `.` is refused, since Hadoop listings hide such files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.records import BOM, line_bytes, strip_bom
from ..operators.positions import rank_in_order
from ..session import join_lookup, materialize, scratch_path

# Bytes a task copies at once when parts are joined.
COPY_BYTES = 64 * 1024 * 1024
# Targets moved to their places at once: a move is mostly waiting for the storage.
MOVES_AT_ONCE = 16
COMPRESSED = r"\.(gz|bz2|zst|lz4|snappy|deflate)$"
PART_NUMBER = r"part-(\d+)"
_GLOB_CHARS = re.compile(r"([\\*?\[\]{}])")


def part_order(path: str) -> tuple[int, str]:
    """Sort key of part files: by number, since names order only the first
    100,000 of them. Other files come first, by name."""
    name = path.rsplit("/", 1)[-1]
    number = re.match(PART_NUMBER, name)
    return int(number[1]) if number else -1, name


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters so a path names exactly one file."""
    return _GLOB_CHARS.sub(r"\\\1", path)


def check_readable(path: str) -> None:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name.startswith("_") or name.startswith("."):
        raise ValueError(f"cannot read {path!r}: names starting with '_' or '.' are hidden")


class FileSystemOps:
    """The few file operations publishing needs, through Hadoop's FileSystem,
    so they work on any storage the cluster's Hadoop configuration knows."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        # Looked up once: every name in a dotted one costs a call to the JVM.
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def _fs(self, p):
        return p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p = self._path(path)
        return bool(self._fs(p).exists(p))

    def place(self, path: str) -> str:
        """The full path on its storage, written as `_metadata.file_path` has it."""
        p = self._path(path)
        return self._fs(p).makeQualified(p).toUri().getRawPath()

    def mkdirs(self, path: str) -> None:
        p = self._path(path)
        self._fs(p).mkdirs(p)

    def is_dir(self, path: str) -> bool:
        p = self._path(path)
        return bool(self._fs(p).getFileStatus(p).isDirectory()) if self.exists(path) else False

    def rename(self, src: str, dst: str) -> None:
        """Move a file or folder to a free path."""
        s, d = self._path(src), self._path(dst)
        parent = d.getParent()
        if parent is not None:
            self._fs(d).mkdirs(parent)
        if not self._fs(s).rename(s, d):
            raise OSError(f"could not move {src} to {dst}")

    def replace(self, src: str, dst: str) -> None:
        """Move a file to `dst`, over a file that is there, in one call to the
        storage: one step on HDFS; a local disk drops the old file just before."""
        s, d = (self._path(p) for p in (src, dst))
        s, d = (self._fs(p).makeQualified(p) for p in (s, d))
        self._fs(d).mkdirs(d.getParent())
        options = self._jvm.org.apache.hadoop.fs.Options.Rename
        how = self._gateway.new_array(options, 1)
        how[0] = options.OVERWRITE
        self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(d.toUri(), self._conf).rename(s, d, how)

    def matching(self, pattern: str) -> list[str]:
        """Paths that match a glob pattern, in order."""
        p = self._path(pattern)
        return [st.getPath().toString() for st in self._fs(p).globStatus(p) or []]

    def delete_own(self, path: str) -> None:
        """Remove a folder this run created (intermediate runs, staging)."""
        p = self._path(path)
        self._fs(p).delete(p, True)

    def part_files(self, folder: str) -> list[str]:
        """Data files of a written folder, in part-number order."""
        p = self._path(folder)
        fs = self._fs(p)
        if not fs.exists(p):
            return []
        names = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isFile() and not name.startswith("_") and not name.startswith("."):
                names.append(st.getPath().toString())
        return sorted(names, key=part_order)

    def concat(self, folders: Sequence[tuple[str, str]]) -> None:
        """Join the part files of each folder, made by this run, into a new file: (folder, file).

        Storage that joins files itself (HDFS) does so without copying. On a
        shared file system the tasks of one job copy ranges of all parts to their
        places; a repeated task writes the same bytes again. Elsewhere one task
        writes all lines of a file.
        """
        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            joined = list(pool.map(self._join_in_place, *zip(*folders))) if folders else []
        self._copy_to_places([(parts, dst) for parts, (_, dst) in zip(joined, folders) if parts])

    def _join_in_place(self, folder: str, dst: str) -> list[tuple[str, int]]:
        """Join the parts of `folder` into `dst`, or return the parts (path, size) that tasks must copy."""
        parts = self.part_files(folder)
        d = self._path(dst)
        fs = self._fs(d)
        if len(parts) < 2:
            if parts:
                self.rename(parts[0], dst)
            else:
                fs.create(d, False).close()
        elif fs.getScheme() == "hdfs":
            rest = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
            for i, part in enumerate(parts[1:]):
                rest[i] = self._path(part)
            fs.concat(self._path(parts[0]), rest)
            self.rename(parts[0], dst)
        elif fs.getScheme() == "file":
            return [(p, int(fs.getFileStatus(self._path(p)).getLen())) for p in parts]
        else:
            lines = _file_rows(self._spark, escape_glob(folder))
            one = f"{folder}.one"
            (exact_lines(lines).repartition(1).sortWithinPartitions("_part", "_block", "_seq").select("line")
             .write.option("lineSep", "\n").text(one))
            self.rename(self.part_files(one)[0], dst)
            self.delete_own(one)
        return []

    def _copy_to_places(self, files: Sequence[tuple[list[tuple[str, int]], str]]) -> None:
        """Tasks copy ranges of the parts (path, size) of each file into it, one after another by place.

        Parts are removed as soon as they are copied, an eighth of the bytes at a
        time, so that large files never lie on the disk twice.
        """
        at_once = max(COPY_BYTES, sum(size for parts, _ in files for _, size in parts) // 8)
        ranges, copied, waiting = [], [], 0
        for parts, dst in files:
            target, place = self._local(dst), 0
            with open(target, "xb") as made:
                made.truncate(sum(size for _, size in parts))
            for part, size in parts:
                ranges += [(self._local(part), at, target, place + at, min(COPY_BYTES, size - at))
                           for at in range(0, size, COPY_BYTES)]
                copied.append(part)
                place, waiting = place + size, waiting + size
                if waiting >= at_once:
                    self._copy(ranges, copied)
                    ranges, copied, waiting = [], [], 0
        self._copy(ranges, copied)

    def _copy(self, ranges: list[tuple[str, int, str, int, int]], copied: list[str]) -> None:
        def copy(batches):
            for batch in batches:
                for path, start, target, place, size in zip(*(c.to_pylist() for c in batch.columns)):
                    with open(path, "rb") as source, open(target, "r+b") as out:
                        source.seek(start)
                        out.seek(place)
                        while size:
                            block = source.read(min(size, 1 << 20))
                            if not block:
                                raise OSError(f"{path} ended early")
                            out.write(block)
                            size -= len(block)
                yield batch.slice(0, 0)

        if ranges:
            tasks = min(len(ranges), 4 * self._spark.sparkContext.defaultParallelism)
            frame = self._spark.createDataFrame(ranges, "path string, start long, target string, place long, size long")
            frame.repartition(tasks).mapInArrow(copy, frame.schema).count()
        for part in copied:
            self.delete_own(part)

    def _local(self, path: str) -> str:
        return self._path(path).toUri().getPath()


REPLACING, REPLACED = ".replacing-", ".replaced-"
JOINED = ".joined"


def finish_replacing(spark: SparkSession, *paths: str) -> None:
    """Mend replacements of the folders `paths` that stopped half-way.

    While a folder is replaced, the old one stands beside it under a name that
    says so. If the path is missing then, the old one moves back. Each parent
    folder is searched once, however many of the paths lie in it.
    """
    fs = FileSystemOps(spark)
    beside: dict[str, dict[str, str]] = {}
    for path in paths:
        parent, slash, name = path.rstrip("/").rpartition("/")
        beside.setdefault(parent + slash, {})[name] = path
    for parent, named in beside.items():
        for old in fs.matching(f"{escape_glob(parent)}*{REPLACING}*"):
            name = old.rpartition("/")[2].rpartition(REPLACING)[0]
            if name in named:
                _settle(fs, old, named[name])


def _settle(fs: FileSystemOps, old: str, path: str) -> None:
    """Keep the old folder beside the new one, or move it back if there is none."""
    fs.rename(old, old.replace(REPLACING, REPLACED) if fs.exists(path) else path)


def publish(spark: SparkSession, staged: str, dst: str, single_file: bool, run_id: str) -> None:
    """Move a finished staged folder to `dst`, replacing what was there only
    now that the new output is complete.

    A file takes the place of an old file in one call, and nothing is left
    over. A folder cannot be replaced in one step:
    the old target moves beside it first, and is kept there as `<dst>.replaced-<run
    id>`, never deleted. If the run stops in between, `finish_replacing` moves it
    back, which every later read or write of the path by this library does.
    """
    finish_replacing(spark, dst)
    if single_file:
        FileSystemOps(spark).concat([(staged, staged + JOINED)])
    _move_to_target(FileSystemOps(spark), staged, dst, single_file, run_id)


def _move_to_target(fs: FileSystemOps, staged: str, dst: str, single_file: bool, run_id: str) -> None:
    """Move a staged folder, or with `single_file` the file its parts were joined into."""
    source = staged
    if single_file:
        source = staged + JOINED
        if not fs.is_dir(dst):
            fs.replace(source, dst)
            fs.delete_own(staged)
            return
    elif not fs.exists(staged):
        fs.mkdirs(staged)
    old = f"{dst.rstrip('/')}{REPLACING}{run_id}"
    there = fs.exists(dst)
    if there:
        fs.rename(dst, old)
    try:
        fs.rename(source, dst)
    finally:
        if there:
            _settle(fs, old, dst)
    if single_file:
        fs.delete_own(staged)


def write_grouped_lines(df: DataFrame, key: str, order: Sequence[str], staging: str,
                        ordered: bool = True) -> None:
    """Write `line` of each `key` value into `staging/<key>=<value>/`, rows in
    `order` within each key, part files in that order too.

    With `ordered=True` the input is already range-partitioned by
    (key, order), as a sort leaves it; otherwise it is range-partitioned here.
    """
    cols = df.select(key, *[c for c in order if c != key], "line")
    if not ordered:
        cols = cols.repartitionByRange(key, *order)
    (cols.sortWithinPartitions(key, *order)
       .select(key, "line")
       .write.mode("errorifexists")
       .option("lineSep", "\n")
       .partitionBy(key)
       .text(staging))


def publish_groups(spark: SparkSession, staging: str, key: str,
                   targets: Iterable[tuple[object, str, bool]]) -> str:
    """Publish each staged group to its target: (key value, dst, single_file).
    Groups with no rows become an empty target. The staging folder, made
    by this run, is removed afterwards with any group no target took.
    The parts of all single files are joined together. Several targets are moved
    at once, a target that lies in another one after it.
    Returns the run id."""
    run_id = uuid.uuid4().hex[:12]

    def depth(target: tuple[object, str, bool]) -> int:
        return len([name for name in target[1].split("/") if name])

    def move(target: tuple[object, str, bool]) -> None:
        value, dst, single = target
        _move_to_target(fs, f"{staging}/{key}={value}", dst, single, run_id)

    ordered = sorted(targets, key=depth)
    finish_replacing(spark, *[dst for _, dst, _ in ordered])
    fs = FileSystemOps(spark)
    groups = [f"{staging}/{key}={value}" for value, _, single in ordered if single]
    fs.concat([(group, group + JOINED) for group in groups])
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        for _, level in groupby(ordered, depth):
            list(pool.map(move, level))
    if fs.exists(staging):
        fs.delete_own(staging)
    return run_id


def _part_number() -> Column:
    """The number of a part file, null for other files. A pattern is matched only for unusual names."""
    name = F.col("_metadata.file_name")
    usual = F.substr(F.substring_index(F.substring_index(name, ".", 1), "-", 2), F.lit(6)).try_cast("long")
    return F.when(name.startswith("part-"), F.coalesce(usual, F.regexp_extract(name, PART_NUMBER, 1).try_cast("long")))


def _file_rows(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines as read, with where they stand: _path, _size (of the file), _part, _block, _seq, line."""
    return (spark.read.option("lineSep", "\n").text(paths)
            .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size"),
                    _part_number().alias("_part"), F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line")))


def exact_lines(rows: DataFrame) -> DataFrame:
    """The rows of `_file_rows` with every byte of their files.

    The reader drops a U+FEFF at the start of each file. Then the lines and their
    LFs are at least two bytes shorter than the file (one may have no last LF).
    One light pass adds up the bytes of each file; rows change only where some are missing.
    """
    files = rows.groupBy("_path").agg(F.sum(line_bytes("line")).alias("_read"), F.max("_size").alias("_size"),
                                      F.min(F.struct("_block", "_seq")).alias("_first"))
    short = files.filter((F.col("_read") <= F.col("_size") - 2) & ~F.col("_path").rlike(COMPRESSED)).select(
        F.col("_first._seq").alias("_seq"), F.lit(BOM).alias("_bom"))
    if not short.head(1):
        return rows
    return join_lookup(rows, short, "_seq", "left").withColumn(
        "line", F.concat(F.coalesce("_bom", F.lit("")), "line")).drop("_bom")


def _numbered(rows: DataFrame, group: Sequence[str] = (), order: Sequence[str] = (),
              files: DataFrame | None = None, exact: bool = True) -> DataFrame:
    """The rows of `_file_rows` with line_no, counted through the files of each group in `order`.

    `files` adds columns by _path, several rows for a file that stands in several
    groups. With `exact`, lines have every byte of their files, as in `exact_lines`.

    A block is read by one task from start to end, so its lines have consecutive ids,
    and one row for each block tells their numbers. The rows are stored first,
    since a second read might cut the files into other blocks.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "scanned-lines")
    sized = rows.withColumn("_bytes", line_bytes("line"))
    sized.write.parquet(path)
    kept = spark.read.schema(sized.schema).parquet(path)
    blocks = kept.groupBy(*[c for c in rows.columns if c not in ("_seq", "line")]).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_lines"), F.sum("_bytes").alias("_read"))
    whole = Window.partitionBy("_path")
    short = (F.sum("_read").over(whole) <= F.col("_size") - 2) & ~F.col("_path").rlike(COMPRESSED)
    opening = F.col("_block") == F.min("_block").over(whole)
    blocks = blocks.withColumn("_marked", short & opening if exact else F.lit(False))
    if files is not None:
        blocks = blocks.join(files, "_path")
    before = Window.partitionBy(*group).orderBy(*order, "_block", "_first").rowsBetween(Window.unboundedPreceding, -1)
    places = materialize(blocks.select("_path", "_block", *[c for c in group if c not in rows.columns], "_first", "_marked",
                                       F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before")))
    line = F.when(F.col("_marked") & (F.col("_seq") == F.col("_first")), F.concat(F.lit(BOM), "line")).otherwise(F.col("line"))
    return join_lookup(kept, places, ["_path", "_block"]).select(
        *group, (F.col("_seq") - F.col("_first") + F.col("_before") + 1).alias("line_no"), line.alias("line"))


def _text(keep_mark: bool) -> Column:
    return F.col("line") if keep_mark else strip_bom("line", "line_no").alias("line")


def scan_text(spark: SparkSession, paths: Sequence[str], literal: bool = True, keep_mark: bool = False) -> DataFrame:
    """Read text files as (path, line_no, line), lines numbered in file order."""
    if literal:
        for p in paths:
            check_readable(p)
        paths = [escape_glob(p) for p in paths]
    rows = _numbered(_file_rows(spark, list(paths)), group=["_path"])
    return rows.select(F.col("_path").alias("path"), "line_no", _text(keep_mark))


def scan_file(spark: SparkSession, path: str, keep_mark: bool = False) -> DataFrame:
    """Read one text file as (line_no, line), lines numbered in file order.

    A folder of part files is one file: its parts follow each other by
    number, and lines are numbered across all of them.
    """
    check_readable(path)
    finish_replacing(spark, path)
    return _numbered(_file_rows(spark, escape_glob(path)), order=["_part"]).select("line_no", _text(keep_mark))


def scan_files(spark: SparkSession, paths: dict[int, str], key: str, offsets: bool = False,
               numbered: bool = True) -> DataFrame:
    """Read several text files as (key, line_no, line), each named by its key, lines numbered in file order.

    With `offsets`, also each line's n_bytes and its byte_offset in the file. Without
    `numbered`, only (key, line), which takes a single pass.
    For files whose lines begin with a number: a U+FEFF at the start of one is left out.
    All files are read by one scan, so thousands of them are planned like one.
    """
    for path in paths.values():
        check_readable(path)
    rows = _file_rows(spark, [escape_glob(path) for path in dict.fromkeys(paths.values())])
    fs, keys = FileSystemOps(spark), {}
    for value, path in paths.items():
        keys.setdefault(fs.place(path), []).append(value)
    found = []
    for nth, file in enumerate(sorted(rows.inputFiles(), key=part_order)):
        place = re.sub("^[^/]*(//[^/]*)?", "", file)
        # A file is a target itself or a part in the folder that is one.
        for value in keys.get(place) or keys[place.rpartition("/")[0]]:
            found.append((re.sub("^([^/]*:)///", r"\1/", file), value, nth))
    files = spark.createDataFrame(found, f"_path string, `{key}` long, _file long")
    if numbered and not offsets:
        return _numbered(rows, group=[key], order=["_file"], files=files, exact=False)
    rows = join_lookup(rows.select("_path", "_block", "_seq", "line"), files, "_path").drop("_path")
    if not numbered:
        return rows.select(key, "line")
    ranked = rank_in_order(rows.withColumn("n_bytes", line_bytes("line")), ["_file", "_block", "_seq"], group=[key],
                           size="n_bytes", rank_col="line_no", offset_col="byte_offset")
    return ranked.select(key, "line_no", "line", "n_bytes", "byte_offset")


def scan_text_unnumbered(spark: SparkSession, paths: Sequence[str], literal: bool = True) -> DataFrame:
    """Read text files as (path, scan_id, line) without numbering lines.

    `scan_id` is unique and follows file order within each split; it is
    enough to tell equal lines apart, and costs no sort. All bytes are kept.
    """
    if literal:
        for p in paths:
            check_readable(p)
            finish_replacing(spark, p)
        paths = [escape_glob(p) for p in paths]
    return exact_lines(_file_rows(spark, list(paths))).select(
        F.col("_path").alias("path"), F.col("_seq").alias("scan_id"), "line")


def scan_grouped(spark: SparkSession, root: str, key: str, keep_mark: bool = False) -> DataFrame:
    """Read a folder written by `write_grouped_lines` (or the staged files
    of many records files) as (key, line_no, line), lines numbered in written order.

    Order within a group: part file number, block start, then scan order.
    """
    # With a schema, keys keep their type however small they are, and an empty folder has columns.
    raw = (spark.read.schema(f"value string, `{key}` long").option("lineSep", "\n").text(root)
           .select(F.col(key), F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size"),
                   _part_number().alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq"),
                   F.col("value").alias("line")))
    return _numbered(raw, group=[key], order=["_file"]).select(key, "line_no", _text(keep_mark))
