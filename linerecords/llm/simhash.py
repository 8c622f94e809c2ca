"""Near-duplicate texts by SimHash fingerprints.

Fingerprints that differ in few bits must agree on some blocks of bits: of
six blocks, three differing bits touch at most three, so at least three
blocks are equal. Distinct fingerprints are joined on every choice of three
blocks (about 32 equal bits, which keeps chance meetings rare at billions of
texts), and the Hamming distance of each meeting is then verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .tables import keep_ids, slices

BITS = 64
HASH_SEED = 42
# Words whose hashes are unpacked into bits at once.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Bit i is set when it is set in over half of the text's shingle hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) per row, the 64 bits held as a signed long."""

    def run(batches):
        for part in slices(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in part.column(1).to_pylist()],
                            dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string")
                       ).mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(max_distance: int) -> list[int]:
    """Bit masks such that any pair within `max_distance` bits agrees on at
    least one: every choice of half of twice as many blocks."""
    if max_distance == 0:
        return [(1 << BITS) - 1]
    n_blocks = 2 * max_distance
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, max_distance)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_pairs(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (a, b) of ids whose distinct fingerprints differ in at most
    `max_distance` bits, each once. `prints` has one row (rep, fingerprint)
    per distinct fingerprint."""
    masks = [_signed(m) for m in block_masks(max_distance)]
    keyed = prints.select("rep", "fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("block", "bits"))
    a, b = keyed.alias("a"), keyed.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    # A pair meets on every mask it agrees on; only the first one reports it.
    first = F.lit(len(masks))
    for i in reversed(range(len(masks))):
        first = F.when(differ.bitwiseAND(F.lit(masks[i])) == 0, F.lit(i)).otherwise(first)
    return (a.join(b, (F.col("a.block") == F.col("b.block")) & (F.col("a.bits") == F.col("b.bits"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                   & (F.bit_count(differ) <= max_distance) & (first == F.col("a.block")))
            .select(F.col("a.rep").alias("a"), F.col("b.rep").alias("b")))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per input row: doc_id, fingerprint, component_id.

    `component_id` is the smallest id reachable over links between
    fingerprints at most `max_distance` bits apart. Null and blank texts
    share fingerprint zero and are linked like any others. A null id gets
    the component of its fingerprint, or null when only null ids have it;
    those rows then link to nothing else.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    # Copies share a fingerprint: each distinct one is compared once.
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")))
    known = distinct.filter("rep IS NOT NULL")
    groups = connected_components(close_pairs(known, max_distance))
    named = distinct.join(groups, distinct["rep"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(materialize(named), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One document of each group stays (the smallest id), with all its columns."""
    found = near_copies(docs, id_col, text_col, shingle_words, max_distance)
    return keep_ids(docs, found.filter("doc_id <=> component_id"), id_col)
