"""Record sets built from the shared star-schema tables and documents.

These turn ordinary tables into record lines (`<num>. <text>`), parse them
back and order them: the same path a record file takes, on tables whose
size grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.records import format_records, parse_records
from ..operators.sizing import shard_number, with_byte_offsets, within_budget
from ..operators.sorting import sort_records as sort_op
from .common import table

PRIORITY_BUDGET = 100_000
PRIORITY_SHARD_BYTES = 16_384


def _records_of(df: DataFrame, num: str, text: str, keep=()) -> DataFrame:
    """Rows with both fields set, formatted as record lines and parsed back."""
    base = df.filter(F.col(num).isNotNull() & F.col(text).isNotNull()).select(
        F.col(num).cast("long").alias("num"), F.col(text).alias("text"), *keep)
    lines = format_records(base).select("line", *base.columns[2:])
    return parse_records(lines, on_malformed="fail")


def item_records(spark: SparkSession, root: str) -> DataFrame:
    """Line items joined to their parts: num = order key, text = part name."""
    items = table(spark, root, "lineitem").select("l_orderkey", "l_partkey")
    parts = table(spark, root, "part").select("p_partkey", "p_name")
    joined = items.join(parts, items.l_partkey == parts.p_partkey)
    return _records_of(joined, "l_orderkey", "p_name",
                       keep=[F.monotonically_increasing_id().alias("_row")])


def sort_items_minimum_slice(spark: SparkSession, root: str) -> DataFrame:
    """Line items with part names as records, parsed back and sorted."""
    return (sort_op(item_records(spark, root), tiebreak=["_row"])
            .select("pos", "num", "text"))


SORT_ITEMS_MINIMUM_SLICE_SQL = """
SELECT row_number() OVER (ORDER BY p.p_name, l.l_orderkey) AS pos, l.l_orderkey AS num, p.p_name AS text
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
WHERE l.l_orderkey IS NOT NULL AND p.p_name IS NOT NULL
"""


def document_records(spark: SparkSession, root: str) -> DataFrame:
    """Every LF-separated piece of every document as a record keyed by doc_id."""
    docs = table(spark, root, "documents").select("doc_id", "text").filter(F.col("text").isNotNull())
    pieces = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("piece_no", "piece"))
    return _records_of(pieces, "doc_id", "piece", keep=["piece_no"])


def sort_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Document pieces as records, in record order."""
    return (sort_op(document_records(spark, root), tiebreak=["piece_no"])
            .select("pos", "num", "text"))


SORT_DOCUMENT_LINES_SQL = """
WITH pieces AS (
  SELECT doc_id AS num, unnest(string_split(text, chr(10))) AS text FROM documents WHERE text IS NOT NULL
)
SELECT row_number() OVER (ORDER BY text, num) AS pos, num, text FROM pieces
"""


def priority_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orders as customer-keyed priority lines, with byte offsets in order-key order."""
    orders = table(spark, root, "orders").select("o_orderkey", "o_custkey", "o_orderpriority")
    recs = _records_of(orders, "o_custkey", "o_orderpriority", keep=["o_orderkey"])
    return with_byte_offsets(recs, [], ["o_orderkey"])


def priority_byte_budget(spark: SparkSession, root: str, budget: int = PRIORITY_BUDGET) -> DataFrame:
    """The shortest prefix of priority lines, in order-key order, that
    reaches the byte budget."""
    return within_budget(priority_lines(spark, root), budget).select("o_orderkey", "byte_offset")


PRIORITY_LINES_SQL = """
WITH l AS (
  SELECT o_orderkey, strlen(CAST(o_custkey AS VARCHAR) || '. ' || o_orderpriority) + 1 AS b
  FROM orders WHERE o_custkey IS NOT NULL AND o_orderpriority IS NOT NULL
)
SELECT o_orderkey, (sum(b) OVER (ORDER BY o_orderkey) - b)::BIGINT AS byte_offset, b::BIGINT AS n_bytes FROM l
"""

PRIORITY_BYTE_BUDGET_SQL = (f"SELECT o_orderkey, byte_offset FROM ({PRIORITY_LINES_SQL}) "
                            f"WHERE byte_offset < {PRIORITY_BUDGET}")


def priority_shards(spark: SparkSession, root: str, shard_bytes: int = PRIORITY_SHARD_BYTES) -> DataFrame:
    """Priority lines cut into consecutive shards of about `shard_bytes`."""
    lines = priority_lines(spark, root)
    return (lines.withColumn("shard", shard_number("byte_offset", shard_bytes))
            .groupBy("shard").agg(F.count(F.lit(1)).alias("n_lines"),
                                  F.sum("n_bytes").cast("long").alias("n_bytes")))


PRIORITY_SHARDS_SQL = f"""
SELECT (greatest(byte_offset - 1, 0) // {PRIORITY_SHARD_BYTES})::BIGINT AS shard, count(*) AS n_lines,
       sum(n_bytes)::BIGINT AS n_bytes
FROM ({PRIORITY_LINES_SQL}) GROUP BY ALL
"""


def merge_shared_record_sets(spark: SparkSession, root: str) -> DataFrame:
    """Items, order priorities and customer names merged into one ordered
    sequence, every duplicate kept."""
    items = item_records(spark, root).select("num", "text", "line", F.lit(0).alias("_set"), "_row")
    orders = table(spark, root, "orders")
    prio = _records_of(orders, "o_custkey", "o_orderpriority", keep=["o_orderkey"]).select(
        "num", "text", "line", F.lit(1).alias("_set"), F.col("o_orderkey").alias("_row"))
    cust = _records_of(table(spark, root, "customer"), "c_custkey", "c_name", keep=["c_custkey"]).select(
        "num", "text", "line", F.lit(2).alias("_set"), F.col("c_custkey").alias("_row"))
    merged = items.unionByName(prio).unionByName(cust)
    return sort_op(merged, tiebreak=["_set", "_row"]).select("pos", "num", "text")


MERGE_SHARED_RECORD_SETS_SQL = """
WITH r AS (
  SELECT l.l_orderkey AS num, p.p_name AS text FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
  WHERE l.l_orderkey IS NOT NULL AND p.p_name IS NOT NULL
  UNION ALL SELECT o_custkey, o_orderpriority FROM orders WHERE o_custkey IS NOT NULL AND o_orderpriority IS NOT NULL
  UNION ALL SELECT c_custkey, c_name FROM customer WHERE c_custkey IS NOT NULL AND c_name IS NOT NULL
)
SELECT row_number() OVER (ORDER BY text, num, CAST(num AS VARCHAR) || '. ' || text) AS pos, num, text FROM r
"""
