"""Made-up strings that repeat like the real ones and have the same lengths.

For test files that may be passed on: equal texts get equal made-up strings, and
different texts different ones as far as the letters a-z allow.

The distinct texts of each length are numbered in a random order, and the number
is turned into another by a random one-to-one map, then written in letters. So no
two texts meet by chance, and no table of strings already taken is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import join_lookup, materialize
from .positions import rank_in_order

# Letters that tell texts apart: 26 ** 10 strings, more than a table has texts. Further letters are drawn freely.
TELLING = 10
# Digits of base 26, and the letters they become.
DIGITS, ALPHABET = "0123456789ABCDEFGHIJKLMNOP", "abcdefghijklmnopqrstuvwxyz"
ROUNDS = 4
# Letters drawn at once: bounds a task's memory when texts are long.
BATCH_LETTERS = 1 << 19


def _strings(letters: Column) -> Column:
    """How many strings have this many letters."""
    return F.pow(F.lit(26), letters).cast("long")


def _shuffled(number: Column, letters: Column, seed: int) -> Column:
    """A random one-to-one image of a number below 26 ** letters.

    The number is split into a high and a low part. Each in turn is shifted by a
    hash of the other, which could always be undone.
    """
    half = F.floor(letters / 2)
    lows, highs = _strings(half), _strings(letters - half)
    low = F.pmod(number, lows)
    start = F.struct(((number - low) / lows).cast("long").alias("high"), low.alias("low"))

    def shift(parts: Column, turn: Column) -> Column:
        high = F.pmod(parts["high"] + F.pmod(F.xxhash64(F.lit(seed), turn, letters, parts["low"]), highs), highs)
        low = F.pmod(parts["low"] + F.pmod(F.xxhash64(F.lit(seed), -turn, letters, high), lows), lows)
        return F.struct(high.alias("high"), low.alias("low"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, shift, lambda parts: parts["high"] * lows + parts["low"])


def _xxh64(numbers: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """XXH64 of each 32-bit number with its own seed."""
    first, second, third, fifth = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    h = seeds + (fifth + np.uint64(4)) ^ numbers.astype(np.uint64) * first
    h = (h << np.uint64(23) | h >> np.uint64(41)) * second + third
    h = (h ^ h >> np.uint64(33)) * second
    h = (h ^ h >> np.uint64(29)) * third
    return h ^ h >> np.uint64(32)


@F.arrow_udf(T.StringType())
def _free_letters(hashes: pa.Array, lengths: pa.Array) -> pa.Array:
    """Letters from number TELLING + 1 to the length, each drawn by a hash of the text's hash and its number."""
    seeds = hashes.to_numpy(zero_copy_only=False).view(np.uint64)
    counts = np.maximum(lengths.to_numpy(zero_copy_only=False).astype(np.int64) - TELLING, 0)
    ends = np.append(0, np.cumsum(counts))
    cuts = np.flatnonzero(np.diff(ends[1:] // BATCH_LETTERS)) + 1
    made = []
    for lo, hi in zip([0, *cuts], [*cuts, len(counts)]):
        numbers = np.arange(ends[lo], ends[hi]) - np.repeat(ends[lo:hi], counts[lo:hi]) + TELLING + 1
        drawn = _xxh64(numbers, np.repeat(seeds[lo:hi], counts[lo:hi])).view(np.int64) % len(ALPHABET)
        made.append((drawn + ord("a")).astype(np.uint8))
    letters = pa.py_buffer(np.concatenate(made))
    return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(ends), letters).cast(pa.string())


def made_up_texts(texts: DataFrame, seed: int) -> DataFrame:
    """text, made_up: a made-up string for each distinct text.

    It has as many letters as the text has UTF-8 bytes. D texts of L bytes get
    min(D, 26 ** L) different strings. An empty text stays empty; a null text has
    no row. The same texts and seed give the same strings.
    """
    known = texts.select("text").filter("text IS NOT NULL").distinct().withColumn("length", F.octet_length("text"))
    ranked = rank_in_order(known, [F.xxhash64(F.lit(seed), "text")], group=["length"], rank_col="rank", tiebreak=["text"])
    telling = F.least("length", F.lit(TELLING))
    number = _shuffled(F.pmod(F.col("rank") - 1, _strings(telling)), telling, seed)
    letters = F.translate(F.lpad(F.conv(number.cast("string"), 10, 26), telling, F.lit("0")), DIGITS, ALPHABET)
    # The text is hashed once, not for each letter: long texts would take the square of their length.
    rest = F.when(F.col("length") > TELLING, _free_letters(F.xxhash64(F.lit(seed), "text"), F.col("length"))).otherwise("")
    return ranked.select("text", F.concat(letters, rest).alias("made_up"))


def lookalike_records(records: DataFrame, seed: int) -> DataFrame:
    """The records with their text replaced; all other columns stay, and so does a null text."""
    made = join_lookup(records, materialize(made_up_texts(records, seed)), "text", "left")
    return made.select(*[F.col("made_up").alias("text") if c == "text" else F.col(c) for c in records.columns])
