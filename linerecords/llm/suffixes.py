"""Remove passages that an earlier document holds, byte by byte.

A byte goes when a string of `min_bytes` bytes that covers it also starts in
a document with a smaller id. Sorting every suffix of a corpus would take
many times its size, so only suffixes that can matter are sorted:

1. Anchors. In every window of `min_bytes` bytes, the gram with the smallest
   hash is an anchor; equal strings thus share an anchor at the same place.
   An anchor whose gram occurs in one document only is dropped.
2. Sorted runs. Each task sorts the suffixes at its remaining anchors and
   settles what its own documents repeat. The rest is exchanged front-coded:
   each suffix as the length of the prefix it shares with the one before it,
   and the bytes after that.
3. Merge. A loser tree merges the runs. It compares known common prefix
   lengths first and never looks at those bytes again; the prefix lengths
   between neighbours then tell which windows are equal.

A passage that most documents share costs one entry per task and slice, not
one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import slices

MIN_BYTES = 50
GRAM = 16
# Text that one sorted run covers.
RUN_BYTES = 16 << 20
RUN_ROWS = 8192
LAST_ID = np.iinfo(np.int64).max
# Parts of the exchange for each shuffle partition, so that they even out.
BUCKETS_PER_PARTITION = 2


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """`best` (minimum or maximum) of each `width` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return best(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(text: bytes, min_bytes: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Places and gram hashes of a text's anchors."""
    if len(text) < min_bytes:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    n = len(text) - GRAM + 1
    halves = [np.ndarray(n, dtype="<u8", buffer=text, offset=o, strides=(1,)) for o in (0, 8)]
    h = (halves[0] * np.uint64(0x9E3779B97F4A7C15)) ^ (halves[1] * np.uint64(0xC2B2AE3D27D4EB4F))
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    width = min_bytes - GRAM + 1
    lowest = _sliding(h, width, np.minimum)
    pad = np.zeros(width - 1, dtype=np.uint64)
    where = np.flatnonzero(h == _sliding(np.concatenate([pad, lowest, pad]), width, np.maximum))
    return where, (h[where] >> np.uint64(1)).view(np.int64)


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, text_key, text: both keys tell rows apart that repeat an id."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                       F.hash(text).alias("text_key"), text.cast("binary").alias("text"))


# --- 1. anchors whose gram occurs in several documents ---

# Grams of a group of documents: the documents, how many grams each has, and the grams in that order.
ENTRIES = "bucket long, known boolean, doc_id array<long>, text_key array<int>, n array<int>, gram binary"
ENTRIES_ARROW = pa.schema([("bucket", pa.int64()), ("known", pa.bool_()), ("doc_id", pa.list_(pa.int64())),
                           ("text_key", pa.list_(pa.int32())), ("n", pa.list_(pa.int32())), ("gram", pa.binary())])
# The high half of a gram's hash picks its bucket and the low half tells it apart there. Two
# grams that agree in both only cause suffixes to be sorted that need not be.
GRAM_HASH_BYTES = 4


def _packed(grams: np.ndarray) -> bytes:
    return grams.view(np.uint8).reshape(-1, 8)[:, :GRAM_HASH_BYTES].tobytes()


def _widened(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // GRAM_HASH_BYTES, 8), dtype=np.uint8)
    wide[:, :GRAM_HASH_BYTES] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, GRAM_HASH_BYTES)
    return wide.view(np.int64).ravel()


def _entries(bucket: np.ndarray, known: bool, rows: np.ndarray, ids: np.ndarray, grams: np.ndarray) -> list[dict]:
    """One entry per bucket; `rows`, in ascending order, number the documents in `ids`."""
    order = np.argsort(bucket, kind="stable")
    bucket, rows, grams = bucket[order], rows[order], grams[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    found = []
    for lo, hi in zip([0, *cuts], [*cuts, len(bucket)]):
        docs, n = np.unique(rows[lo:hi], return_counts=True)
        found.append({"bucket": int(bucket[lo]), "known": known, "doc_id": ids[docs, 0], "text_key": ids[docs, 1],
                      "n": n, "gram": _packed(grams[lo:hi])})
    return found


def _read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, np.ndarray, np.ndarray, np.ndarray]]:
    """Per entry: known, ids of its documents, each gram's document among them, grams."""
    for batch in batches:
        for known, doc_id, text_key, n, gram in zip(*(batch.column(i) for i in range(1, 6))):
            ids = np.stack([doc_id.values.to_numpy(), text_key.values.to_numpy()], axis=1)
            yield known.as_py(), ids, np.repeat(np.arange(len(ids)), n.values.to_numpy()), _widened(gram.as_py())


def _joined(entries: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """Several entries' ids, rows and grams as one."""
    ids, rows, grams = zip(*entries)
    starts = np.cumsum([0, *map(len, ids[:-1])])
    return np.concatenate(ids), np.concatenate([r + s for r, s in zip(rows, starts)]), np.concatenate(grams)


def _local_grams(batches: Iterator[pa.RecordBatch], min_bytes: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Grams by bucket of their hash, one of each per slice of documents."""
    for part in slices(batches, RUN_ROWS, RUN_BYTES):
        ids = np.stack([part.column(i).to_numpy() for i in range(2)], axis=1)
        found = [np.unique(anchors(t, min_bytes)[1]) for t in part.column(2).to_pylist()]
        row, gram = np.repeat(np.arange(len(found)), [len(g) for g in found]), np.concatenate(found)
        if not len(gram):
            continue
        _, first, at, n = np.unique(gram, return_index=True, return_inverse=True, return_counts=True)
        # Seen in two documents here: settled, and one entry tells the others.
        rows = []
        settled = n[at] > 1
        if settled.any():
            bucket = np.full(settled.sum(), ids[0, 1] % buckets)
            rows += _entries(bucket, True, row[settled], ids, gram[settled])
        send = np.sort(first)
        rows += _entries((gram[send] >> 32) % buckets, False, row[send], ids, gram[send])
        yield pa.RecordBatch.from_pylist(rows, schema=ENTRIES_ARROW)


def _shared_grams(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Grams that several documents hold, by group of documents."""

    def out(ids: np.ndarray, rows: np.ndarray, grams: np.ndarray) -> pa.RecordBatch:
        mixed = (ids[:, 0] ^ ids[:, 1]).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        group = (mixed >> np.uint64(33)).astype(np.int64) % groups
        return pa.RecordBatch.from_pylist(_entries(group[rows], True, rows, ids, grams), schema=ENTRIES_ARROW)

    waiting = []
    for known, *entry in _read_entries(batches):
        if known:
            yield out(*entry)
        else:
            waiting.append(entry)
    if waiting:
        ids, rows, grams = _joined(waiting)
        _, at, n = np.unique(grams, return_inverse=True, return_counts=True)
        shared = n[at] > 1
        if shared.any():
            yield out(ids, rows[shared], grams[shared])


def _document_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with all its shared grams, from whole groups of documents."""
    entries = [entry for _, *entry in _read_entries(batches)]
    if entries:
        ids, rows, grams = _joined(entries)
        ids, doc = np.unique(ids, axis=0, return_inverse=True)
        doc = doc.ravel()[rows]
        ends = GRAM_HASH_BYTES * np.cumsum(np.bincount(doc, minlength=len(ids)))
        packed = pa.Array.from_buffers(pa.large_binary(), len(ids), [
            None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(_packed(grams[np.argsort(doc, kind="stable")]))])
        for lo in range(0, len(ids), RUN_ROWS):
            part = slice(lo, lo + RUN_ROWS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[part, 0]), pa.array(ids[part, 1].astype(np.int32)), packed[part].cast(pa.binary())],
                names=["doc_id", "text_key", "grams"])


# --- 2. sorted runs of suffixes ---

def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """Length of the prefix each row of bytes shares with the row before it."""
    differs = np.ones((len(rows), rows.shape[1] + 1), dtype=bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    shared = differs.argmax(axis=1)
    shared[0] = 0
    return shared


def repeated_windows(suffix: np.ndarray, shared: np.ndarray, before: np.ndarray, place: np.ndarray,
                     room: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, ...]:
    """For suffixes in sorted order, the bytes from each anchor that strings of
    smaller documents cover: [low, high), relative to the anchor; empty if none.
    Also whether each anchor has a window that no smaller document here holds.

    `shared` holds the common prefix of neighbours; `before` the bytes before
    each anchor, `place` how many of them are in the document, and `room` how
    many bytes of the suffix are.
    """
    width = suffix.shape[1]
    low, high = np.full(len(doc_id), width), np.full(len(doc_id), -width)
    left, first_here = np.zeros(len(doc_id), dtype=np.uint64), np.zeros(len(doc_id), dtype=bool)
    for back in range(before.shape[1] + 1):
        if back:
            byte = before[:, -back].astype(np.uint64) + np.uint64(1)
            left = (left ^ byte) * np.uint64(0x9E3779B97F4A7C15)
            left ^= left >> np.uint64(31)
        inside = np.flatnonzero((place >= back) & (room >= width - back))
        if not len(inside):
            continue
        # Equal windows: one run of suffixes that agree far enough, and equal bytes before.
        run = np.cumsum(shared < width - back)[inside]
        order = np.lexsort((doc_id[inside], left[inside], run))
        rows, run = inside[order], run[order]
        new = np.append(True, (run[1:] != run[:-1]) | (left[rows[1:]] != left[rows[:-1]]))
        first = rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
        again = doc_id[rows] > doc_id[first]
        if back:
            tail = before.shape[1] - back
            again[again] = (before[rows[again], tail:] == before[first[again], tail:]).all(axis=1)
        first_here[rows[~again]] = True
        hit = rows[again]
        low[hit] = np.minimum(low[hit], -back)
        high[hit] = np.maximum(high[hit], width - back)
    return low, high, first_here


def joined_spans(doc_id: np.ndarray, key: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same spans with those of a document that touch or overlap made one."""
    order = np.lexsort((low, key, doc_id))
    doc_id, key, low, high = (x[order] for x in (doc_id, key, low, high))
    # Each document gets a stretch of its own, so that one running maximum serves all.
    stretch = np.cumsum(np.append(False, (doc_id[1:] != doc_id[:-1]) | (key[1:] != key[:-1]))) << 32
    reach = np.maximum.accumulate(high + stretch)
    first = np.flatnonzero(np.append(True, (low + stretch)[1:] > reach[:-1]))
    last = np.append(first[1:], len(low)) - 1
    return doc_id[first], key[first], low[first], (reach - stretch)[last]


RUNS = ("bucket long, known boolean, doc_id array<long>, text_key array<int>, low array<int>, high array<int>, "
        "count long, size long, run binary")
RUNS_ARROW = pa.schema([("bucket", pa.int64()), ("known", pa.bool_()), ("doc_id", pa.list_(pa.int64()))]
                       + [(c, pa.list_(pa.int32())) for c in ("text_key", "low", "high")]
                       + [("count", pa.int64()), ("size", pa.int64()), ("run", pa.binary())])


def fold(owner: np.ndarray, place: np.ndarray, room: np.ndarray, before: np.ndarray, suffix: np.ndarray) -> dict:
    """A sorted run, front-coded and compressed column by column."""
    shared = common_prefixes(suffix)
    tails = suffix[np.arange(suffix.shape[1]) >= shared[:, None]]
    data = b"".join([owner.astype("<i4").tobytes(), place.astype("<i4").tobytes(), room.astype(np.uint8).tobytes(),
                     shared.astype(np.uint8).tobytes(), before.tobytes(), tails.tobytes()])
    return {"count": len(owner), "size": len(data), "run": pa.compress(data, codec="zstd", asbytes=True)}


def unfold(count: int, size: int, run: bytes, width: int) -> tuple[np.ndarray, ...]:
    """Owner, place, room, shared prefix, bytes before, and suffix of each row of a run."""
    data = np.frombuffer(pa.decompress(run, size, codec="zstd", asbytes=True), dtype=np.uint8)
    margin = width - GRAM
    owner, place, room, shared, before, tails = np.split(data, np.cumsum([4, 4, 1, 1, margin]) * count)
    rows = np.zeros((count, width), dtype=np.uint8)
    own = np.arange(width) >= shared[:, None]
    rows[own] = tails
    # A byte that a row leaves out is that of the last row above that has it.
    source = np.maximum.accumulate(np.where(own, np.arange(count)[:, None], 0), axis=0)
    return (owner.view("<i4"), place.view("<i4").astype(np.int64), room.astype(np.int64), shared.astype(np.int64),
            before.reshape(count, margin), rows[source, np.arange(width)])


def _sorted_runs(batches: Iterator[pa.RecordBatch], min_bytes: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Front-coded runs of the suffixes at anchors with shared grams, and spans settled here."""
    margin = min_bytes - GRAM
    for part in slices(batches, RUN_ROWS, RUN_BYTES):
        found = []
        for doc_id, key, text, grams in zip(*(part.column(i) for i in range(4))):
            text = text.as_py()
            where, gram = anchors(text, min_bytes)
            keep = np.isin(gram & 0xFFFFFFFF, _widened(grams.as_py()))
            where, gram = where[keep], gram[keep]
            if len(where):
                padded = np.frombuffer(bytes(margin) + text + bytes(min_bytes), dtype=np.uint8)
                found.append((np.full(len(where), doc_id.as_py()), np.full(len(where), key.as_py()), where,
                              np.minimum(len(text) - where, min_bytes), gram,
                              padded[where[:, None] + np.arange(margin + min_bytes)]))
        if not found:
            continue
        doc_id, key, where, room, gram, around = map(np.concatenate, zip(*found))
        suffix = np.ascontiguousarray(around[:, margin:])
        order = np.lexsort((suffix.view(f"S{min_bytes}").ravel(), gram % buckets))
        # Numpy's strings end before trailing zeros, which is the same order.
        doc_id, key, where, room, gram, around, suffix = (
            x[order] for x in (doc_id, key, where, room, gram, around, suffix))
        shared = common_prefixes(suffix)
        before = around[:, :margin]
        low, high, first_here = repeated_windows(suffix, shared, before, np.minimum(where, margin), room, doc_id)
        rows = []
        some = low < high
        if some.any():
            spans = joined_spans(doc_id[some], key[some], (where + low)[some], (where + high)[some])
            rows.append({"bucket": int(key[0]) % buckets, "known": True,
                         **dict(zip(("doc_id", "text_key", "low", "high"), spans))})
        # Where smaller documents here hold every window, they stand for this one.
        open_ = np.flatnonzero(first_here)
        cuts = np.flatnonzero(np.diff(gram[open_] % buckets)) + 1
        for at in np.split(open_, cuts):
            if len(at):
                ids, owner = np.unique(np.stack([doc_id[at], key[at]]), axis=1, return_inverse=True)
                rows.append({"bucket": int(gram[at[0]] % buckets), "known": False, "doc_id": ids[0],
                             "text_key": ids[1], **fold(owner, where[at], room[at], before[at], suffix[at])})
        yield pa.RecordBatch.from_pylist(rows, schema=RUNS_ARROW)


# --- 3. merge ---

def merge_runs(runs: list[np.ndarray], prefixes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of equally long byte rows with a loser tree.

    Gives the merged order, as numbers into the runs laid end to end, and the
    prefix each row shares with the one before it. Every waiting row knows
    how much it shares with the last row put out. Of two rows the one that
    shares more comes first; only rows that share equally much are compared,
    and the loser then knows its prefix with the winner.
    """
    width = runs[0].shape[1]
    rows = [[int.from_bytes(r, "big") for r in map(bytes, run)] for run in runs]
    known = [p.tolist() for p in prefixes]
    starts = np.cumsum([0, *map(len, runs)]).tolist()
    k = 1 << (len(runs) - 1).bit_length()
    at = [0] * len(runs)
    share = [0] * k
    head = [r[0] for r in rows] + [None] * (k - len(runs))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs' heads."""
        x, y = head[a], head[b]
        if y is None:
            return a, b
        if x is None:
            return b, a
        if share[a] != share[b]:
            return (a, b) if share[a] > share[b] else (b, a)
        if x == y:
            share[b] = width
            return a, b
        prefix = width - ((x ^ y).bit_length() + 7) // 8
        if x < y:
            share[b] = prefix
            return a, b
        share[a] = prefix
        return b, a

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if k > 1 else 0
    order, shared = [], []
    while head[best] is not None:
        order.append(starts[best] + at[best])
        shared.append(share[best])
        at[best] += 1
        if at[best] < len(rows[best]):
            head[best], share[best] = rows[best][at[best]], known[best][at[best]]
        else:
            head[best] = None
        node = (best + k) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
    return np.array(order), np.array(shared)


def _merged_spans(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    def out(doc_id, key, low, high):
        columns = [pa.array(doc_id), *(pa.array(x).cast(pa.int32()) for x in (key, low, high))]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "low", "high"])

    buckets: dict[int, list[dict]] = {}
    for batch in batches:
        for row in range(batch.num_rows):
            run = {name: batch.column(i)[row] for i, name in enumerate(RUNS_ARROW.names)}
            if run["known"].as_py():
                yield out(*(run[c].values for c in ("doc_id", "text_key", "low", "high")))
            else:
                buckets.setdefault(run["bucket"].as_py(), []).append(run)
    while buckets:
        runs = buckets.popitem()[1]
        if len(runs) == 1:
            continue
        ids, columns = [], []
        for run in runs:
            owner, *rest = unfold(*(run[c].as_py() for c in ("count", "size", "run")), min_bytes)
            ids.append([run[c].values.to_numpy()[owner] for c in ("doc_id", "text_key")])
            columns.append(rest)
        doc_id, key = map(np.concatenate, zip(*ids))
        place, room, prefixes, before, suffixes = zip(*columns)
        place, room, before = map(np.concatenate, (place, room, before))
        order, shared = merge_runs(suffixes, prefixes)
        place, room = place[order], room[order]
        low, high, _ = repeated_windows(np.concatenate(suffixes)[order], shared, before[order],
                                     np.minimum(place, min_bytes - GRAM), room, doc_id[order])
        some = low < high
        if some.any():
            yield out(*joined_spans(doc_id[order][some], key[order][some], (place + low)[some], (place + high)[some]))


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """doc_id, text_key, spans: byte ranges that smaller documents hold, in no
    order and overlapping. `docs` has doc_id, text_key and text (bytes)."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = BUCKETS_PER_PARTITION * partitions
    local = docs.mapInArrow(lambda b: _local_grams(b, min_bytes, buckets), ENTRIES)
    # Entries travel by group of documents, so their number does not grow with documents times buckets.
    shared = (local.repartition("bucket").mapInArrow(lambda b: _shared_grams(b, partitions), ENTRIES)
              .repartition("bucket").mapInArrow(_document_grams, "doc_id long, text_key int, grams binary"))
    runs = (docs.join(shared, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "grams")
            .mapInArrow(lambda b: _sorted_runs(b, min_bytes, buckets), RUNS))
    spans = runs.repartition("bucket").mapInArrow(
        lambda b: _merged_spans(b, min_bytes), "doc_id long, text_key int, low int, high int")
    return spans.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("low", "high")).alias("spans"))


def without(text: bytes, low: list[int] | None, high: list[int] | None) -> tuple[bytes, int, int]:
    """The bytes outside all ranges, how many are gone, and in how many runs."""
    depth = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(depth, low or [], 1)
    np.add.at(depth, high or [], -1)
    gone = np.cumsum(depth)[:-1] > 0
    starts = gone & ~np.append(False, gone[:-1])[:len(gone)]
    return np.frombuffer(text, dtype=np.uint8)[~gone].tobytes(), int(gone.sum()), int(starts.sum())


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_bytes: int = MIN_BYTES) -> DataFrame:
    """One row per input row: doc_id, text_key, n_bytes, n_removed, n_spans
    (runs of removed bytes) and kept (the remaining bytes, joined).

    Null texts count as empty. Texts shorter than `min_bytes` stay whole. A
    null id counts as the largest; rows that share an id never remove each
    other's text.
    """
    rows = _identified(docs, id_col, text_col)

    def run(batches):
        for part in slices(batches):
            out = []
            for text, low, high in zip(*(part.column(i).to_pylist() for i in range(2, 5))):
                kept, removed, runs = without(text, low, high)
                out.append((len(text), removed, runs, kept))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:2], *(pa.array(c, type=t) for c, t in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                names=["doc_id", "text_key", "n_bytes", "n_removed", "n_spans", "kept"])

    found = rows.join(repeated_spans(rows, min_bytes), ["doc_id", "text_key"], "left").select(
        "doc_id", "text_key", "text", "spans.low", "spans.high").mapInArrow(
        run, "doc_id long, text_key int, n_bytes long, n_removed long, n_spans long, kept binary")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID)))


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                length_col: str = "n_chars", min_bytes: int = MIN_BYTES) -> DataFrame:
    """The documents with repeated passages cut from their texts.

    Keeps all columns; `length_col`, where there is one, is counted anew for
    changed texts. A character cut in half is left out. Documents of which
    only white space is left go; those that had no more to begin with stay.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    spans = repeated_spans(_identified(docs, id_col, text_col), min_bytes).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans.low").alias("_low"),
        F.col("spans.high").alias("_high"))
    joined = docs.withColumns({"_id": F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)),
                               "_key": F.hash(text)}).join(spans, ["_id", "_key"], "left")
    names, schema = docs.columns, docs.schema

    def run(batches):
        for part in slices(batches):
            at, columns, stays = names.index(text_col), list(part.columns[:-2]), np.ones(part.num_rows, dtype=bool)
            texts, lengths = columns[at].to_pylist(), columns[names.index(length_col)].to_pylist() if length_col in names else []
            for row, (low, high) in enumerate(zip(*(c.to_pylist() for c in part.columns[-2:]))):
                if low:
                    texts[row] = without(texts[row].encode(), low, high)[0].decode("utf-8", "ignore")
                    stays[row] = bool(texts[row].strip())
                    if lengths:
                        lengths[row] = len(texts[row])
            columns[at] = pa.array(texts, type=columns[at].type)
            if lengths:
                columns[names.index(length_col)] = pa.array(lengths, type=part.column(length_col).type)
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(stays))

    return joined.select(*names, "_low", "_high").mapInArrow(run, schema)
