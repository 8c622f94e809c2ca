"""Pack tokenised documents into sequences of a fixed length.

Only the counts of piece lengths matter for the plan, at most `max_tokens`
numbers at any scale. Patterns of one to three lengths that fill a sequence
exactly are fitted to those counts by non-negative least squares, rounded to
whole repeats, and what is left over is packed best fit first. Pieces then
find their place from their number among all pieces of their length, which
takes counts per task and length, but no sort of the pieces.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import join_lookup
from .encoding import encoder
from .tables import slices, written

MAX_TOKENS = 1024


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = MAX_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, piece, start, length, ids: each document's ids (with `end_id`
    last), cut into pieces of `max_tokens` when longer; only the first piece
    may then be shorter. `ids` holds little-endian 32-bit numbers. A null text
    is an empty one."""

    def run(batches):
        for part in slices(batches):
            rows = []
            found = encoder(tokenizer_path).encode(part.column(1).to_pylist(), end_id)
            for doc_id, ids in zip(part.column(0).to_pylist(), found):
                first = len(ids) % max_tokens or max_tokens
                cuts = [0, *range(first, len(ids) + 1, max_tokens)]
                rows += [(doc_id, i, a, b - a, ids[a:b].tobytes())
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns, (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string")
                       ).mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def full_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All ways to fill `size` exactly with one to three of the given lengths,
    one row each, padded with zeros."""
    there = np.zeros(size + 1, dtype=bool)
    there[lengths] = True
    there[0] = True
    found = []
    for a in np.flatnonzero(there):
        b = np.arange(a, (size - a) // 2 + 1)
        b = b[there[b] & there[size - a - b]]
        found.append(np.stack([np.full(len(b), a), b, size - a - b], axis=1))
    return np.concatenate(found)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Non-negative least squares: how often each pattern should be used so
    that the lengths used match `counts` (multiplicative updates)."""
    wanted = counts.astype(float)
    wanted[0] = 0

    def per_pattern(values: np.ndarray) -> np.ndarray:
        values[0] = 0
        return values[patterns].sum(axis=1)

    used = np.ones(len(patterns))
    target = per_pattern(wanted)
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(used, patterns.shape[1]), len(counts))
        used *= target / np.maximum(per_pattern(made), 1e-9)
    return used


def plan_sequences(counts: np.ndarray, size: int = MAX_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, repeats) that use up `counts[length]` exactly."""
    left = counts.astype(np.int64)
    plan = []
    if left.any():
        patterns = full_patterns(np.flatnonzero(left), size)
        repeats = fit_repeats(patterns, left) if len(patterns) else np.zeros(0)
        # Rounded down: what is left over keeps a mix that packs well.
        whole = np.floor(repeats)
        for i in np.argsort(-whole, kind="stable")[:np.count_nonzero(whole)]:
            used, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            n = int(min(whole[i], (left[used] // times).min()))
            if n > 0:
                left[used] -= n * times
                plan.append((tuple(int(x) for x in patterns[i] if x), n))
    return plan + _best_fit(left, size)


def _best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counts: equal sequences are filled together."""
    rooms: list[int] = []
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(lengths: tuple[int, ...], n: int) -> None:
        room = size - sum(lengths)
        if room not in open_:
            insort(rooms, room)
        open_.setdefault(room, []).append((lengths, n))

    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                lengths, n = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                # New sequences take as many of this length as they can.
                each = min(size // length, count)
                put((length,) * each, count // each)
                count %= each
                continue
            taken = min(n, count)
            if n > taken:
                put(lengths, n - taken)
            put((*lengths, length), taken)
            count -= taken
    return [group for groups in open_.values() for group in groups]


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add sequence_id and offset to rows with doc_id, piece and length.

    Every piece of 1 to `max_tokens` tokens gets its own place; a sequence
    has no gap before its last token. Repeated rows are packed like any
    others; an empty table gives an empty result.
    """
    fields = {f.name: f for f in pieces.schema.fields}
    at = f"at_{uuid.uuid4().hex[:8]}"  # cannot clash with a column of the pieces
    numbered = written(pieces.mapInArrow(_number(at), T.StructType(
        [*fields.values(), T.StructField(at, T.StructType.fromDDL("part long, nth long"))])), "pieces")
    # At most `max_tokens` rows a task: where its pieces of each length begin among all of that length.
    per_part = numbered.groupBy(F.col(f"{at}.part").alias(f"{at}_part"), F.col("length").alias(f"{at}_length")
                                ).agg(F.count(F.lit(1)).alias(f"{at}_n"))
    counts = np.zeros(max_tokens + 1, dtype=np.int64)
    for length, n in per_part.groupBy(f"{at}_length").agg(F.sum(f"{at}_n")).toLocalIterator():
        counts[length] = n
    first_of_length = np.cumsum(counts) - counts
    spark = pieces.sparkSession
    places = spark.sparkContext.broadcast(_places(plan_sequences(counts, max_tokens)))
    earlier = Window.partitionBy(f"{at}_length").orderBy(f"{at}_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select(f"{at}_part", f"{at}_length", F.coalesce(F.sum(f"{at}_n").over(earlier), F.lit(0)).alias(f"{at}_n"))
    placed = join_lookup(numbered, starts, (F.col(f"{at}.part") == F.col(f"{at}_part")) & (
        F.col("length") == F.col(f"{at}_length")))

    def run(batches):
        first_rank, sequence, offset = places.value
        for batch in batches:
            length, nth = (batch.column(i).to_numpy() for i in (-2, -1))
            rank = first_of_length[length] + nth
            at = np.searchsorted(first_rank, rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(sequence[at] + rank - first_rank[at]), pa.array(offset[at])],
                names=[*batch.schema.names[:-2], "sequence_id", "offset"])

    return placed.select(*pieces.columns, F.col("length").alias(f"{at}_length"), (F.col(f"{at}.nth") + F.col(f"{at}_n")).alias(f"{at}_n")
                         ).mapInArrow(run, T.StructType([*fields.values(), T.StructField("sequence_id", T.LongType()),
                                                         T.StructField("offset", T.LongType())]))


def _number(name: str):
    """A pass that adds a struct `name`: the task's number, and how many pieces of a row's length it had before."""

    def run(batches):
        from pyspark import TaskContext
        part, seen = TaskContext.get().partitionId(), np.zeros(0, dtype=np.int64)
        for batch in batches:
            length = batch.column(batch.schema.get_field_index("length")).to_numpy()
            order = np.argsort(length, kind="stable")
            here = np.bincount(length, minlength=len(seen))
            seen = np.append(seen, np.zeros(len(here) - len(seen), dtype=np.int64))
            nth = np.empty(len(length), dtype=np.int64)
            nth[order] = np.arange(len(length)) - (np.cumsum(here) - here - seen)[length[order]]
            seen += here
            place = pa.StructArray.from_arrays([pa.array(np.full(len(nth), part)), pa.array(nth)], names=["part", "nth"])
            yield pa.RecordBatch.from_arrays([*batch.columns, place], names=[*batch.schema.names, name])

    return run


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of pieces ranked by length: the first rank, its sequence, and
    the offset there. The following pieces of a run take the next sequences."""
    rows, sequence = [], 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            rows.append((length, sequence, offset, n))
            offset += length
        sequence += n
    rows.sort()
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)
    return np.cumsum(table[:, 3]) - table[:, 3], table[:, 1], table[:, 2]
