"""SentencePiece ids by random segmentation, and texts back from ids.

A word's possible segmentations form a lattice: an edge per vocabulary piece
that matches at a place. A forward pass adds up the probability of reaching
each place; walking back from the end, each last piece is then drawn by its
share of that probability. This samples whole segmentations exactly. Random
numbers depend on the row's key and the place in its text alone, so a rerun
gives the same ids on any cluster.

Pieces never continue past the start of a run of blanks, so each distinct
word needs its forward pass once.
"""

from __future__ import annotations

import math
import re
from array import array
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .tables import slices

BLANK = "▁"
WORD = re.compile(rb" +[^ ]*|[^ ]+")


def _mix(z: np.ndarray) -> np.ndarray:
    """splitmix64, as numbers from 0 to 1 (exclusive)."""
    z = z * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) / 2.0 ** 53


class PieceLattice:
    """Samples segmentations of texts and joins pieces back to text.

    A piece of merge rank r has probability proportional to 1 / (r + 1); the
    exponent `alpha` flattens (below 1) or sharpens (above 1) the choice.
    Characters outside the vocabulary, U+2581 itself included, become byte
    pieces, so nothing is lost. `max_places` bounds the remembered lattices.
    """

    def __init__(self, path: str, alpha: float = 1.0, max_places: int = 4_000_000):
        model = SentencePieceProcessor(model_file=path)
        self._bytes = [b""] * model.get_piece_size()
        self._byte = np.zeros(256, dtype=np.int32)
        self._weight = np.full(len(self._bytes), -alpha * math.log(10 * len(self._bytes)))
        self._matches = ahocorasick.Automaton()
        for i in range(len(self._bytes)):
            if model.is_control(i) or model.is_unknown(i):
                continue
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[i] = bytes([int(piece[3:-1], 16)])
                self._byte[self._bytes[i][0]] = i
                continue
            self._bytes[i] = piece.replace(BLANK, " ").encode()
            self._weight[i] = -alpha * math.log1p(max(0.0, -model.get_score(i)))
            self._matches.add_word(self._bytes[i].decode("latin-1"), i)
        self._matches.make_automaton()
        self._size = np.array([len(b) for b in self._bytes])
        self._joined = np.frombuffer(b"".join(self._bytes), dtype=np.uint8)
        self._begin = np.cumsum(self._size) - self._size
        self._max = max_places
        self._forget()

    def _forget(self) -> None:
        self._ends: dict[bytes, int] = {}
        # Per edge, in the order of the places they end at: the share of this
        # and earlier edges of the place, and the piece. Per place: its first edge.
        self._share, self._id, self._first = array("f"), array("i"), array("q")
        self._places = 0

    def _learn(self, words: list[bytes]) -> None:
        """Forward pass over new words, all of them at once place by place."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        # Each word has a place before each byte and one at its end, where a
        # zero byte stands in the joined text: no piece holds one.
        joined = b"\0".join(words) + b"\0"
        last = np.cumsum(sizes + 1) - 1
        depth = np.arange(len(joined)) - np.repeat(last - sizes, sizes + 1)
        found = np.fromiter((x for match in self._matches.iter(joined.decode("latin-1")) for x in match),
                            dtype=np.int64).reshape(-1, 2)
        end, piece = found[:, 0] + 1, found[:, 1]
        start = end - self._size[piece]
        # Characters that are no piece themselves are reached byte by byte.
        text = np.frombuffer(joined, dtype=np.uint8)
        heads = np.flatnonzero((text & 0xC0) != 0x80)
        char_size = np.diff(np.append(heads, len(text)))
        lacks = np.ones(len(text), dtype=bool)
        lacks[start[np.isin(start, heads) & (self._size[piece] == np.repeat(char_size, char_size)[start])]] = False
        single = np.flatnonzero(np.repeat(lacks[heads], char_size))
        single = single[~np.isin(single, last)]
        end = np.concatenate([end, single + 1])
        piece = np.concatenate([piece, self._byte[text[single]]])
        order = np.lexsort((piece, end, depth[end]))
        end, piece = end[order], piece[order]
        start, weight = end - self._size[piece], self._weight[piece]
        reach = np.zeros(len(joined))
        steps = np.searchsorted(depth[end], np.arange(1, sizes.max() + 2))
        for lo, hi in zip(steps, steps[1:]):
            if lo == hi:  # inside a character in every word this long
                continue
            ends = end[lo:hi]
            first = np.flatnonzero(np.append(True, ends[1:] != ends[:-1]))
            reach[ends[first]] = np.logaddexp.reduceat(reach[start[lo:hi]] + weight[lo:hi], first)
        order = np.argsort(end, kind="stable")
        end, piece = end[order], piece[order]
        share = np.cumsum(np.exp(reach[start[order]] + weight[order] - reach[end]))
        first = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
        edges = np.diff(np.append(first, len(end)))
        share -= np.repeat(np.append(0.0, share[first[1:] - 1]), edges)
        share[first + edges - 1] = 1.0
        place_edges = np.searchsorted(end, np.arange(len(joined))) + len(self._id)
        self._first.frombytes(place_edges.tobytes())
        self._share.frombytes(share.astype(np.float32).tobytes())
        self._id.frombytes(piece.astype(np.int32).tobytes())
        self._ends.update(zip(words, (last + self._places).tolist()))
        self._places += len(joined)

    def encode(self, texts: list[str | None], keys: np.ndarray) -> list[np.ndarray | None]:
        """Sampled ids per text; null for null, none for an empty text."""
        if self._places > self._max:
            self._forget()
        rows = [WORD.findall(b" " + text.encode()) if text else [] for text in texts]
        if new := {w for words in rows for w in words if w not in self._ends}:
            self._learn(sorted(new))
        ends, sizes, owner, at = [], [], [], []
        for row, words in enumerate(rows):
            if words:
                ends += map(self._ends.__getitem__, words)
                lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
                sizes.append(lengths)
                at.append(np.cumsum(lengths))
                owner.append(np.full(len(words), row))
        if not ends:
            return [None if t is None else np.zeros(0, dtype=np.int32) for t in texts]
        share, ids, first = (np.frombuffer(x, dtype=t) for x, t in (
            (self._share, np.float32), (self._id, np.int32), (self._first, np.int64)))
        place, size, row, at = np.array(ends), *map(np.concatenate, (sizes, owner, at))
        start = place - size
        seeds = keys.astype(np.int64).view(np.uint64) * np.uint64(0xD1342543DE82EF95)
        rows, ats, found = [], [], []
        while len(place):
            draw = _mix(seeds[row] + at.astype(np.uint64)).astype(np.float32)
            edge = first[place]
            beyond = np.flatnonzero(share[edge] < draw)
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[share[edge[beyond]] < draw[beyond]]
            previous = place - self._size[ids[edge]]
            at = at - (place - previous)
            rows.append(row), ats.append(at), found.append(ids[edge])
            more = previous > start
            place, start, row, at = previous[more], start[more], row[more], at[more]
        rows, ats, found = map(np.concatenate, (rows, ats, found))
        order = np.lexsort((ats, rows))
        cuts = np.searchsorted(rows[order], np.arange(1, len(texts)))
        return [None if t is None else part
                for t, part in zip(texts, np.split(found[order], cuts))]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """The texts that gave these ids; text i has ids `starts[i]` to `starts[i + 1]` - 1."""
        size = self._size[ids]
        ends = np.cumsum(size)
        # Each byte's place in the joined pieces: where its piece begins there, plus how far into it.
        place = np.arange(int(size.sum())) + np.repeat(self._begin[ids] - ends + size, size)
        joined = self._joined[place].tobytes()
        cuts = np.append(0, ends)[starts].tolist()
        return [joined[a:b][1:].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


@cache
def _lattice(path: str, alpha: float) -> PieceLattice:
    return PieceLattice(path, alpha)


def encode_pieces(docs: DataFrame, model_path: str, seed: int = 0, alpha: float = 1.0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ids: a sampled segmentation of every whole text.

    Null texts give null ids, empty texts none. Rows with the same key and
    text get the same ids; null keys count as one key.
    """

    def run(batches):
        for part in slices(batches):
            found = _lattice(model_path, alpha).encode(part.column(2).to_pylist(), part.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(found, type=pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"),
                       F.col(text_col).cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids, text: the text back from each row's ids."""

    def run(batches):
        for part in slices(batches):
            lists = part.column(1)
            starts = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy()))
            texts = _lattice(model_path, 1.0).decode(lists.flatten().to_numpy(), starts)
            none = lists.is_null().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, type=pa.string(), mask=none)],
                                             names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
