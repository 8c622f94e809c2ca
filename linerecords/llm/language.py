"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. A letter trigram is
bound into one vector by rotating the first letter's vector twice, the
second's once, and multiplying all three. A text is the sum of its trigram
vectors; a language is the sum of its training texts, each scaled to length
one. A text gets the language whose profile has the highest cosine.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import slices

DIM = 512
ROWS = 64
UNKNOWN = "und"
# A code point takes 21 bits, so three fit in one 64-bit number.
CODE_BITS = 21


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """A repeatable random +1/-1 vector per code point (splitmix64 bits)."""
    words = np.arange(1, DIM // 64 + 1, dtype=np.uint64)
    z = codes.astype(np.uint64)[:, None] * np.uint64(1_000_003) + words
    z = z * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    z = z ^ (z >> np.uint64(31))
    bits = np.unpackbits(np.ascontiguousarray(z, dtype="<u8").view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def trigrams(text: str | None) -> np.ndarray:
    """The letter trigrams of a text, one number each. Runs of other
    characters count as one blank; a text without letters has none."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4")
    codes = np.where(_is_letter()[codes], codes, 0).astype(np.int64)
    if not codes.any():
        return np.zeros(0, dtype=np.int64)
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    return (codes[:-2] << 2 * CODE_BITS) | (codes[1:-1] << CODE_BITS) | codes[2:]


def bundle(texts: list[str | None]) -> np.ndarray:
    """One row per text: the sum of its trigram vectors, scaled to length one
    (all zero for a text without letters)."""
    grams = [trigrams(t) for t in texts]
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    if not len(owner):
        return np.zeros((len(texts), DIM), dtype=np.float32)
    distinct, which = np.unique(np.concatenate(grams), return_inverse=True)
    low = (1 << CODE_BITS) - 1
    letters, at = np.unique(np.concatenate(
        [distinct >> 2 * CODE_BITS, (distinct >> CODE_BITS) & low, distinct & low]), return_inverse=True)
    vectors, (a, b, c) = letter_vectors(letters), np.split(at, 3)
    bound = np.roll(vectors, 2, axis=1)[a] * np.roll(vectors, 1, axis=1)[b] * vectors[c]
    counts = np.bincount(owner * len(distinct) + which, minlength=len(texts) * len(distinct))
    sums = counts.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)


def learn_profiles(labelled: DataFrame, text_col: str = "text",
                   lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Language -> profile of length one, learned from every labelled row.

    Each task adds up its own texts per language; what reaches the driver is
    one vector per language. Rows without a label teach nothing.
    """

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for part in slices(batches, ROWS):
            langs = np.array(part.column(1).to_pylist(), dtype=object)
            rows = bundle(part.column(0).to_pylist())
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + rows[langs == lang].sum(axis=0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums), pa.array([v.tolist() for v in sums.values()])], names=["lang", "v"])

    rows = labelled.filter(F.col(lang_col).isNotNull()).select(
        F.col(text_col).cast("string"), F.col(lang_col).cast("string"))
    parts = rows.mapInArrow(run, "lang string, v array<double>")
    totals = (parts.select("lang", F.posexplode("v").alias("i", "x")).groupBy("lang", "i")
              .agg(F.sum("x").alias("x")).groupBy("lang")
              .agg(F.array_sort(F.collect_list(F.struct("i", "x"))).alias("v")))
    profiles = {r["lang"]: np.array([c["x"] for c in r["v"]]) for r in totals.collect()}
    return {k: v / np.linalg.norm(v) for k, v in sorted(profiles.items()) if np.any(v)}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, lang_pred, score (cosine, 0 to 1).

    A text that is null or has no letter is `und` with score 0, as is every
    text when there are no profiles. Equal scores go to the first language
    in alphabetical order.
    """
    names = [*profiles, UNKNOWN]
    matrix = np.array([*profiles.values(), np.zeros(DIM)], dtype=np.float32)

    def run(batches):
        for part in slices(batches, ROWS):
            rows = bundle(part.column(1).to_pylist())
            cosines = rows @ matrix.T
            cosines[:, -1] = np.where(rows.any(axis=1) & (len(names) > 1), -2, 2)
            best = cosines.argmax(axis=1)
            known = best < len(names) - 1
            score = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([names[i] for i in best]), pa.array(score)],
                names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string")
                       ).mapInArrow(run, "doc_id long, lang_pred string, score double")
