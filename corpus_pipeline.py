"""Prepare a text corpus for training: what each stage drops stays dropped.

`STAGES` run in order; each takes the documents its predecessor kept, which
are written as Parquet and read again in between, so a lost executor costs
one stage at most. All stages but the last return the columns of documents and
`__corpus_row`, a number of the row's own in the order of `doc_id`: ids may repeat
or be missing, and each row stays or goes by itself. No other name is reserved, so
documents may have any further columns. Rows with null or empty texts go in the first
stage; a table without rows gives an empty result. No stage cuts long texts short.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linerecords.llm import exact, language, packing, simhash, suffixes
from linerecords.llm.tables import keep_ids
from linerecords.session import scratch_path

# Below this cosine a text resembles no learned language, if it has letters
# enough to tell: the few trigrams of a short text give a low cosine in any.
MIN_LANGUAGE_SCORE = 0.1
ENOUGH_LETTERS = 100
END_ID = 2
ROW = "__corpus_row"


def numbered(docs: DataFrame) -> DataFrame:
    """Rows with `__corpus_row`, by `doc_id` (missing ones last), then text. It holds once written."""
    return docs.orderBy(F.col("doc_id").asc_nulls_last(), "text").withColumn(ROW, F.monotonically_increasing_id())


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and long ones that resemble no language.

    Without labelled texts there is nothing to resemble: all with letters stay.
    """
    profiles = language.learn_profiles(docs)
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    some = docs.filter(letters > 0)
    if not profiles:
        return numbered(some)
    # The decision depends on the text alone, so it is found again by the text.
    long, key = some.filter(letters >= ENOUGH_LETTERS), F.xxhash64("text")
    found = language.identify(long.select(key.alias("key"), "text"), profiles, "key")
    return numbered(some.filter(letters < ENOUGH_LETTERS).unionByName(
        keep_ids(long, found.filter(F.col("score") >= MIN_LANGUAGE_SCORE), key)))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.drop_copies(docs, ROW)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return simhash.drop_near_copies(docs, ROW)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; drop documents with nothing left."""
    return suffixes.cut_repeats(docs, ROW)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, each with its place in a full sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer, END_ID))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        target = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
