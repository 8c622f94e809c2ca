"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import exact, language, neural_lm, packing, pieces, secrets, simhash, suffixes, token_files, vectors

END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _share(id_col: str, parts: int) -> Column:
    """A fixed share of 0 to `parts` - 1 per document, from its id; null ids have share 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts, F.lit(0))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sampled SentencePiece ids, and the text decoded from them."""
    model = _tokenizer("piece_bpe_32k.model")
    return pieces.decode_pieces(pieces.encode_pieces(_table(spark, folder, "documents"), model), model)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = _share("doc_id", 3) == 1
    profiles = language.learn_profiles(docs.filter(~held_out))
    return language.identify(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact.find_copies(_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_copies(_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as packed files and read them back."""
    target = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), target,
                                  _tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, target)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are removed."""
    return suffixes.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of near copies and its group."""
    return vectors.near_vectors(_table(spark, folder, "embeddings")).select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, learned from six sevenths of them."""
    docs = _table(spark, folder, "documents")
    held_out = _share("doc_id", 7) == 2
    model, rest = neural_lm.fit(docs.filter(~held_out))
    return neural_lm.score(docs, model, rest).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in full sequences."""
    found = packing.token_pieces(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), END_ID)
    return packing.pack(found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts of the known forms, their digest, and all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    known = (secrets.ASSIGN, secrets.ACCESS, secrets.HEX)
    return secrets.find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in known],
        F.sha2(listed(of(*known)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
