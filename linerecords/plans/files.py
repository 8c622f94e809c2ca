"""Jobs over the delivered record files: parsing, formatting, sorting, profiles.

Every function takes the session and the folder holding the tables and
returns a DataFrame; nothing is collected. Where the result can be stated
in SQL, a DuckDB query over the same tables sits beside the job as
`<NAME>_SQL` and the tests compare the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.records import BOM, format_line, line_bytes
from ..operators.records import format_records as format_op
from ..operators.records import malformed_lines
from ..operators.records import parse_records as parse_records_op
from ..operators.sizing import with_byte_offsets, within_budget
from ..operators.sorting import sort_records as sort_op
from ..operators.validate import readable_name, superseded_flags
from .common import LINES_CTE, line_sizes, lines, records, table

LIMIT_BUDGET = 100_000


def parse_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of every file; malformed lines left out."""
    return records(spark, root).select("file_id", "line_no", "num", "text", "line")


PARSE_RECORDS_SQL = LINES_CTE + "SELECT file_id, line_no, num, text, line FROM records"


def ingest_lines(spark: SparkSession, record_lines: DataFrame, target: str) -> tuple[str, str]:
    """Load delivered lines into `target/records` and `target/quarantine`.

    Repeated deliveries of a (file_id, line_no) count once; a leading
    U+FEFF on line 1 is dropped. Well-formed lines become typed records,
    malformed ones go to the quarantine with their reason. Both tables are
    written to fresh staging folders and moved into place only when
    complete, so a rerun after a stop replaces them whole and never
    doubles a row. Returns the two table paths.
    """
    from ..sources.delivered import file_lines
    from ..sources.textio import publish
    from ..session import materialize, scratch_path
    # Deliveries are combined once for both tables.
    fl = materialize(file_lines(record_lines))
    run_id = uuid.uuid4().hex[:12]
    out = {}
    for name, df in [("records", parse_records_op(fl, on_malformed="drop").select("file_id", "line_no", "num", "text", "line")),
                     ("quarantine", malformed_lines(fl).select("file_id", "line_no", "line", "reason"))]:
        staged = scratch_path(spark, f"ingest-{name}")
        df.write.mode("errorifexists").parquet(staged)
        dst = f"{target.rstrip('/')}/{name}"
        publish(spark, staged, dst, single_file=False, run_id=run_id)
        out[name] = dst
    return out["records"], out["quarantine"]


def ingest_record_lines(spark: SparkSession, root: str) -> DataFrame:
    """The clean records table, ingested from all delivered lines."""
    from ..session import scratch_path
    recs, _ = ingest_lines(spark, table(spark, root, "record_lines"), scratch_path(spark, "tables"))
    return spark.read.parquet(recs)


INGEST_RECORD_LINES_SQL = PARSE_RECORDS_SQL


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed line with the reason it cannot be parsed."""
    return malformed_lines(lines(spark, root)).select("file_id", "line_no", "line", "reason")


QUARANTINE_MALFORMED_LINES_SQL = LINES_CTE + """
SELECT file_id, line_no, line,
       CASE WHEN dot = 0 THEN 'no_dot'
            WHEN dot = length(line) THEN 'nothing_after_dot'
            ELSE 'number_overflow' END AS reason
FROM marked
WHERE dot = 0 OR dot = length(line) OR (digits <> '' AND TRY_CAST(digits AS BIGINT) IS NULL)
"""


def format_records(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed record rendered back as a canonical record line."""
    recs = records(spark, root).select("file_id", "line_no", "num", "text")
    return format_op(recs).select("file_id", "line_no", "line")


FORMAT_RECORDS_SQL = LINES_CTE + """
SELECT file_id, line_no, CAST(num AS VARCHAR) || '. ' || text AS line FROM records
"""


def sort_records(spark: SparkSession, root: str) -> DataFrame:
    """All records of all files in record order, with their 1-based rank."""
    recs = records(spark, root)
    return sort_op(recs, tiebreak=["file_id", "line_no"]).select("pos", "num", "text", "line")


SORT_RECORDS_SQL = LINES_CTE + """
SELECT row_number() OVER (ORDER BY text, num, line) AS pos, num, text, line FROM records
"""


def sort_records_compat(spark: SparkSession, root: str) -> DataFrame:
    """All records in compat order (string with its LF, then
    the number as a 32-bit unsigned value)."""
    recs = records(spark, root)
    return (sort_op(recs, compat=True, tiebreak=["file_id", "line_no"])
            .select("pos", "num", "text", "line"))


SORT_RECORDS_COMPAT_SQL = LINES_CTE + """
SELECT row_number() OVER (ORDER BY text || chr(10), num % 4294967296 + CASE WHEN num % 4294967296 < 0 THEN 4294967296 ELSE 0 END, line) AS pos,
       num, text, line FROM records
"""


def record_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lines and bytes of every registered file, as delivered."""
    per_file = (line_sizes(spark, root, as_delivered=True)
                .groupBy("file_id")
                .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("n_bytes").alias("n_bytes")))
    files = table(spark, root, "record_files").select("file_id")
    return (files.join(per_file, "file_id", "left")
            .select("file_id", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes")))


RECORD_STATS_SQL = """
WITH once AS (
  SELECT file_id, line_no, arg_min(line, received_at) AS line FROM record_lines GROUP BY ALL
)
SELECT f.file_id, count(o.line_no)::BIGINT AS n_lines,
       coalesce(sum(strlen(o.line) + 1), 0)::BIGINT AS n_bytes
FROM record_files f LEFT JOIN once o USING (file_id)
GROUP BY f.file_id
"""


def byte_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Position and byte offset of every line within its file."""
    off = with_byte_offsets(line_sizes(spark, root), ["file_id"], ["line_no"])
    return off.select("file_id", "line_no", "pos", "byte_offset", "n_bytes")


BYTE_OFFSETS_SQL = LINES_CTE + """
SELECT file_id, line_no, row_number() OVER w AS pos,
       (coalesce(sum(strlen(line) + 1) OVER w, 0) - (strlen(line) + 1))::BIGINT AS byte_offset,
       (strlen(line) + 1)::BIGINT AS n_bytes
FROM lines WINDOW w AS (PARTITION BY file_id ORDER BY line_no)
"""


def limit_bytes(spark: SparkSession, root: str, budget: int = LIMIT_BUDGET) -> DataFrame:
    """Per file, the shortest prefix of whole lines reaching the byte budget."""
    off = with_byte_offsets(line_sizes(spark, root), ["file_id"], ["line_no"])
    return within_budget(off, budget).select("file_id", "line_no", "byte_offset")


LIMIT_BYTES_SQL = "SELECT file_id, line_no, byte_offset FROM (" + BYTE_OFFSETS_SQL + f") WHERE byte_offset < {LIMIT_BUDGET}"


def text_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Records and files per distinct string, to size key skew."""
    return (records(spark, root).groupBy("text")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.countDistinct("file_id").alias("n_files")))


TEXT_FREQUENCY_SQL = LINES_CTE + """
SELECT text, count(*) AS n_records, count(DISTINCT file_id) AS n_files FROM records GROUP BY text
"""


def top_of(recs: DataFrame, k: int = 20) -> DataFrame:
    """The k strings carried by the most records (ties by string bytes).

    Counts are combined map-side, and the top k are taken per partition
    and merged, so no step holds more than k rows per task.
    """
    from pyspark.sql import Window
    freq = recs.groupBy("text").agg(F.count(F.lit(1)).alias("n_records"))
    top = freq.orderBy(F.col("n_records").desc(), F.col("text").asc()).limit(k)
    w = Window.orderBy(F.col("n_records").desc(), F.col("text").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "text", "n_records")


def top_texts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k strings carried by the most records."""
    return top_of(records(spark, root), k)


TOP_TEXTS_SQL = LINES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, text) AS INTEGER) AS rank, text, n_records
FROM (SELECT text, count(*) AS n_records FROM records GROUP BY text)
ORDER BY n_records DESC, text LIMIT 20
"""


def distinct_records_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines, records, and distinct lines, strings and numbers."""
    fl = lines(spark, root)
    line_counts = fl.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                            F.countDistinct("line").alias("n_distinct_lines"))
    rec_counts = (records(spark, root).groupBy("file_id")
                  .agg(F.count(F.lit(1)).alias("n_records"),
                       F.countDistinct("text").alias("n_distinct_texts"),
                       F.countDistinct("num").alias("n_distinct_nums")))
    return (line_counts.join(rec_counts, "file_id", "left")
            .select("file_id", "n_lines", F.coalesce("n_records", F.lit(0)).alias("n_records"),
                    "n_distinct_lines",
                    F.coalesce("n_distinct_texts", F.lit(0)).alias("n_distinct_texts"),
                    F.coalesce("n_distinct_nums", F.lit(0)).alias("n_distinct_nums")))


DISTINCT_RECORDS_PER_FILE_SQL = LINES_CTE + """
SELECT l.file_id, l.n_lines, coalesce(r.n_records, 0) AS n_records, l.n_distinct_lines,
       coalesce(r.n_distinct_texts, 0) AS n_distinct_texts, coalesce(r.n_distinct_nums, 0) AS n_distinct_nums
FROM (SELECT file_id, count(*) AS n_lines, count(DISTINCT line) AS n_distinct_lines FROM lines GROUP BY file_id) l
LEFT JOIN (SELECT file_id, count(*) AS n_records, count(DISTINCT text) AS n_distinct_texts,
                  count(DISTINCT num) AS n_distinct_nums FROM records GROUP BY file_id) r USING (file_id)
"""


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose exact bytes occur at two or more positions of one file."""
    return (lines(spark, root).groupBy("file_id", "line")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("line_no").alias("first_line_no"))
            .filter(F.col("n_copies") >= 2))


DUPLICATE_LINES_SQL = LINES_CTE + """
SELECT file_id, line, count(*) AS n_copies, min(line_no) AS first_line_no
FROM lines GROUP BY file_id, line HAVING count(*) >= 2
"""


def key_ties(spark: SparkSession, root: str) -> DataFrame:
    """Records of one file with equal sort keys but different lines."""
    return (records(spark, root).groupBy("file_id", "text", "num")
            .agg(F.countDistinct("line").alias("n_distinct_lines"))
            .filter(F.col("n_distinct_lines") >= 2))


KEY_TIES_SQL = LINES_CTE + """
SELECT file_id, text, num, count(DISTINCT line) AS n_distinct_lines
FROM records GROUP BY file_id, text, num HAVING count(DISTINCT line) >= 2
"""


def roundtrip_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed lines that do not come back unchanged after parse and format."""
    recs = records(spark, root)
    return (recs.select("file_id", "line_no", "line", format_line("num", "text").alias("canonical"))
            .filter(F.col("canonical") != F.col("line")))


ROUNDTRIP_MISMATCHES_SQL = LINES_CTE + """
SELECT file_id, line_no, line, CAST(num AS VARCHAR) || '. ' || text AS canonical
FROM records WHERE CAST(num AS VARCHAR) || '. ' || text <> line
"""


def encoding_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per file, lines with bytes that change parsing or order."""
    # Flags are taken at the scan; repeated deliveries carry the same ones.
    ln = F.col("line")
    body = F.when((F.col("line_no") == 1) & ln.startswith(BOM), F.substr(ln, F.lit(2))).otherwise(ln)
    flags = table(spark, root, "record_lines").select(
        "file_id", "line_no",
        ln.endswith("\r").cast("int").alias("cr"),
        (F.instr(ln, "\t") > 0).cast("int").alias("tab"),
        ln.rlike("[\\x00-\\x08\\x0A-\\x0C\\x0E-\\x1F]").cast("int").alias("ctl"),
        body.rlike("[^\\x00-\\x7F]").cast("int").alias("non_ascii"),
        ((F.col("line_no") == 1) & ln.startswith(BOM)).cast("int").alias("bom")
    ).groupBy("file_id", "line_no").agg(*[F.max(c).alias(c) for c in ("cr", "tab", "ctl", "non_ascii", "bom")])
    return (flags.groupBy("file_id")
            .agg(F.sum("cr").cast("long").alias("n_cr"), F.sum("tab").cast("long").alias("n_tab"),
                 F.sum("ctl").cast("long").alias("n_control"),
                 F.sum("non_ascii").cast("long").alias("n_non_ascii"),
                 (F.max("bom") == 1).alias("has_bom")))


ENCODING_ANOMALIES_SQL = """
WITH once AS (
  SELECT file_id, line_no, arg_min(line, received_at) AS line FROM record_lines GROUP BY ALL
), f AS (
  SELECT file_id, line_no, line,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS body
  FROM once
)
SELECT file_id,
       count(*) FILTER (WHERE ends_with(line, chr(13)))::BIGINT AS n_cr,
       count(*) FILTER (WHERE strpos(line, chr(9)) > 0)::BIGINT AS n_tab,
       count(*) FILTER (WHERE regexp_matches(line, '[\\x00-\\x08\\x0A-\\x0C\\x0E-\\x1F]'))::BIGINT AS n_control,
       count(*) FILTER (WHERE regexp_matches(body, '[^\\x00-\\x7F]'))::BIGINT AS n_non_ascii,
       bool_or(line_no = 1 AND starts_with(line, chr(65279))) AS has_bom
FROM f GROUP BY file_id
"""


def line_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines and the smallest, largest and mean line size."""
    return (line_sizes(spark, root).groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("n_bytes").alias("min_bytes"),
                 F.max("n_bytes").alias("max_bytes"), F.avg("n_bytes").alias("mean_bytes")))


LINE_LENGTH_PROFILE_SQL = LINES_CTE + """
SELECT file_id, count(*) AS n_lines, min(strlen(line) + 1)::BIGINT AS min_bytes,
       max(strlen(line) + 1)::BIGINT AS max_bytes, avg(strlen(line) + 1)::DOUBLE AS mean_bytes
FROM lines GROUP BY file_id
"""


def longest_lines(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k longest lines of each file (ties by line number).

    Each partition keeps only its own k longest lines per file before the
    shuffle, so a huge file sends k rows per partition, never all lines.
    """
    from ..operators.topk import top_k_per_group
    return top_k_per_group(line_sizes(spark, root), "file_id", "n_bytes", "line_no", k).select(
        "file_id", "rank", "line_no", "n_bytes")


LONGEST_LINES_SQL = LINES_CTE + """
SELECT * FROM (
  SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY strlen(line) DESC, line_no) AS INTEGER) AS rank,
         line_no, (strlen(line) + 1)::BIGINT AS n_bytes
  FROM lines) WHERE rank <= 5
"""


def num_histogram(spark: SparkSession, root: str, width: int = 10_000) -> DataFrame:
    """Records per number range of `width` (floor division, so -1 is in -1)."""
    bucket = F.expr(f"CASE WHEN num % {width} < 0 THEN num div {width} - 1 ELSE num div {width} END")
    return (records(spark, root).select(bucket.alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("n_records")))


NUM_HISTOGRAM_SQL = LINES_CTE + """
SELECT floor(num / 10000)::BIGINT AS bucket, count(*) AS n_records FROM records GROUP BY ALL
"""


def compat_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Per file, output positions whose line differs between the default
    order and compat order.

    In both orders equal lines stand together. So n equal lines that begin
    d positions apart in the two orders fill min(n, d) positions anew.
    """
    plain = sort_op(records(spark, root), group=["file_id"], tiebreak=["line_no"]).withColumnRenamed("pos", "plain_pos")
    both = sort_op(plain, compat=True, group=["file_id"], tiebreak=["line_no"], keep=["line", "plain_pos"])
    return (both.groupBy("file_id", "line")
            .agg(F.count(F.lit(1)).alias("_n"), F.abs(F.min("pos") - F.min("plain_pos")).alias("_apart"))
            .groupBy("file_id")
            .agg(F.sum("_n").alias("n_records"), F.sum(F.least("_n", "_apart")).alias("n_moved")))


COMPAT_DIVERGENCE_SQL = LINES_CTE + """
, a AS (SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY text, num, line) AS pos, line FROM records)
, b AS (SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY text || chr(10),
          CASE WHEN num % 4294967296 < 0 THEN num % 4294967296 + 4294967296 ELSE num % 4294967296 END, line) AS pos,
          line FROM records)
SELECT a.file_id, count(*) AS n_records, sum(CASE WHEN a.line <> b.line THEN 1 ELSE 0 END)::BIGINT AS n_moved
FROM a JOIN b USING (file_id, pos) GROUP BY a.file_id
"""


def validate_file_registry(spark: SparkSession, root: str) -> DataFrame:
    """Per registered file: counts, claimed size, readable name, emptiness
    and whether a newer upload at the same path replaced it."""
    stats = record_stats(spark, root)
    files = table(spark, root, "record_files")
    sup = superseded_flags(files)
    return (files.join(stats, "file_id").join(sup, "file_id")
            .select("file_id", "n_lines", "n_bytes",
                    (F.col("declared_bytes") == F.col("n_bytes")).alias("size_matches"),
                    readable_name(F.col("path")).alias("readable"),
                    (F.col("n_lines") == 0).alias("empty"), "superseded"))


VALIDATE_FILE_REGISTRY_SQL = """
WITH once AS (
  SELECT file_id, line_no, arg_min(line, received_at) AS line FROM record_lines GROUP BY ALL
), stats AS (
  SELECT f.file_id, count(o.line_no)::BIGINT AS n_lines, coalesce(sum(strlen(o.line) + 1), 0)::BIGINT AS n_bytes
  FROM record_files f LEFT JOIN once o USING (file_id) GROUP BY f.file_id
)
SELECT f.file_id, s.n_lines, s.n_bytes, f.declared_bytes = s.n_bytes AS size_matches,
       NOT (starts_with(split_part(f.path, '/', -1), '_') OR starts_with(split_part(f.path, '/', -1), '.')) AS readable,
       s.n_lines = 0 AS empty,
       EXISTS (SELECT 1 FROM record_files g WHERE g.path = f.path AND
               (g.created_at > f.created_at OR (g.created_at = f.created_at AND g.file_id > f.file_id))) AS superseded
FROM record_files f JOIN stats s USING (file_id)
"""


HEAD_BUDGET = 1_000_000
# Letters that tell string beginnings apart when bytes are added up by them.
HEAD_LETTERS = 4
SORTED_SHARD_BYTES = 16 * 1024 * 1024


def _sorted_with_offsets(recs: DataFrame) -> DataFrame:
    return sort_op(recs.withColumn("n_bytes", line_bytes("line")), tiebreak=["file_id", "line_no"], size="n_bytes", offset_col="byte_offset")


def head_bytes_sorted(spark: SparkSession, root: str, budget: int = HEAD_BUDGET) -> DataFrame:
    """The first `budget` bytes of the globally sorted records, whole lines.

    Bytes are added up by how strings begin, which takes one small row per
    beginning. Only records up to the beginning that reaches the budget are sorted.
    """
    recs, head = records(spark, root), F.substring("text", 1, HEAD_LETTERS)
    earlier = Window.orderBy("head").rowsBetween(Window.unboundedPreceding, -1)
    last = (recs.groupBy(head.alias("head")).agg(F.sum(line_bytes("line")).alias("n_bytes"))
            .withColumn("start", F.coalesce(F.sum("n_bytes").over(earlier), F.lit(0)))
            .filter(F.col("start") < budget).agg(F.max("head")).first()[0])
    first = recs.filter(head <= F.lit(last).cast("string"))
    return within_budget(_sorted_with_offsets(first), budget).select("pos", "byte_offset", "line")


SORTED_OFFSETS_SQL = LINES_CTE + """
, s AS (SELECT row_number() OVER w AS pos, line, (strlen(line) + 1)::BIGINT AS n_bytes,
               (sum(strlen(line) + 1) OVER w - (strlen(line) + 1))::BIGINT AS byte_offset
        FROM records WINDOW w AS (ORDER BY text, num, line ROWS UNBOUNDED PRECEDING))
"""

HEAD_BYTES_SORTED_SQL = SORTED_OFFSETS_SQL + f"SELECT pos, byte_offset, line FROM s WHERE byte_offset < {HEAD_BUDGET}"


def sorted_byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """The globally sorted records written as consecutive 16 MiB shards
    under the session's checkpoint folder; per shard its lines, bytes and
    first and last position."""
    from ..session import scratch_path
    return split_sorted_into_shards(spark, root, SORTED_SHARD_BYTES, scratch_path(spark, "sorted-shards"))


def split_sorted_into_shards(spark: SparkSession, root: str, shard_bytes: int,
                             out: str | None = None) -> DataFrame:
    """The globally sorted records cut into consecutive shards of about
    `shard_bytes`; per shard its lines, bytes and first and last position.

    With `out`, each shard is also written as its own folder
    `out/shard=<n>/`, part files in order.
    """
    from ..operators.sizing import shard_number
    from ..sources.textio import write_grouped_lines
    sharded = _sorted_with_offsets(records(spark, root)).withColumn("shard", shard_number("byte_offset", shard_bytes))
    if out:
        write_grouped_lines(sharded, "shard", ["pos"], out)
    return (sharded.groupBy("shard")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("n_bytes").cast("long").alias("n_bytes"),
                 F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos")))


SORTED_BYTE_SHARDS_SQL = SORTED_OFFSETS_SQL + f"""
SELECT (greatest(byte_offset - 1, 0) // {SORTED_SHARD_BYTES})::BIGINT AS shard, count(*) AS n_lines,
       sum(n_bytes)::BIGINT AS n_bytes, min(pos) AS first_pos, max(pos) AS last_pos
FROM s GROUP BY ALL
"""
