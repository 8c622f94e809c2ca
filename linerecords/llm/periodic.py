"""Stretches of words that repeat with a fixed period, and texts without them.

A run is a longest stretch in which words `q` apart are equal, for its smallest
such `q`, at least four periods and six words long. Finding it takes one seed:

- Lags are searched by octaves. A run whose period lies in the octave that
  starts at `lag` overlaps itself, moved by its period, in at least
  `3 * lag` words, so some gram of `2 * lag` words stands at both places; being
  longer than the period, it cannot recur any sooner.
- So only neighbouring occurrences of a gram within a document are paired, and
  the pairs grow with the text, not with the square of a frequent gram's count.
- A pair is extended along its diagonal (all places that lie the same lag
  apart). A table of how far each lag is covered skips later pairs of that run.

Many texts are searched together as one long array of word numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import slices

PERIODS = 4
LEAST_WORDS = 6
# Words compared at once while a seed is extended.
STEP = 256
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _same(words: np.ndarray, at: int, lag: int, stop: int, step: int) -> int:
    """How many words from `at` on, in direction `step`, equal those `lag` later."""
    count, width = 0, STEP
    while True:
        left = (stop - at) * step - count
        size = min(width, left)
        if size <= 0:
            return count
        first = at + step * count
        here = np.arange(first, first + step * size, step)
        differ = np.flatnonzero(words[here] != words[here + lag])
        if len(differ):
            return count + int(differ[0])
        count, width = count + size, width * 2


def _seeds(gram: np.ndarray, doc: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose gram next occurs `low` to `high` - 1 words later in the document, and that lag."""
    order = np.argsort(gram)
    equal = np.diff(gram[order]) == 0
    # Few grams occur twice: only those need their places in order.
    repeated = np.append(equal, False) | np.append(False, equal)
    group = np.cumsum(~np.append(False, equal))[repeated]
    order = order[repeated]
    sort = np.lexsort((order, group))
    order, group = order[sort], group[sort]
    lag = np.diff(order)
    near = (np.diff(group) == 0) & (lag >= low) & (lag < high)
    place, lag = order[:-1][near], lag[near]
    inside = doc[place] == doc[place + lag]
    return place[inside], lag[inside]


def find_runs(words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(document, start, length, period) of every run, by document, start and period.

    `words` holds the word numbers of all documents one after another, and
    `starts` where each begins, with the number of words last.
    """
    sizes = np.diff(starts)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    found = []
    longest = int(sizes.max(initial=0))
    grams, width, low = words.astype(np.uint64) * _MIX, 1, 1
    while low * PERIODS <= longest and longest >= LEAST_WORDS:
        # Grams of twice the octave's smallest lag: each joins two of half its length.
        width *= 2
        with np.errstate(over="ignore"):
            joined = (grams[:-(width // 2)] ^ (grams[:-(width // 2)] >> np.uint64(29))) * _MIX + grams[width // 2:]
        grams = (joined ^ (joined >> np.uint64(32))) * _MIX
        if not len(grams):
            break
        place, lag = _seeds(grams, doc, low, 2 * low)
        order = np.lexsort((place, lag))
        place, lag = place[order], lag[order]
        # A pair right after another of its lag lies on a stretch that is extended anyway.
        fresh = np.append(True, (np.diff(place) != 1) | (np.diff(lag) != 0))[:len(place)]
        covered: dict[int, int] = {}
        for at, q in zip(place[fresh].tolist(), lag[fresh].tolist()):
            if at < covered.get(q, 0):
                continue
            d = int(doc[at])
            first, end = int(starts[d]), int(starts[d + 1])
            after = _same(words, at, q, end - q, 1)
            covered[q] = at + after
            before = _same(words, at - 1, q, first - 1, -1)
            length = before + after + q
            if length >= max(LEAST_WORDS, PERIODS * q):
                found.append((d, at - before - first, length, q))
        low *= 2
    return sorted(found, key=lambda run: (run[0], run[1], run[3]))


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and where each text's words begin."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    # White space at either end of a text leaves an empty word there.
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    return words.filter(pa.array(real)), np.append(0, np.cumsum(real))[offsets]


def _repeated(n_words: int, starts: np.ndarray, runs: list[tuple[int, int, int, int]]) -> np.ndarray:
    """Which words a run holds after its first period."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    for d, start, length, period in runs:
        change[starts[d] + start + period] += 1
        change[starts[d] + start + length] -= 1
    return np.cumsum(change[:-1]) > 0


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, runs, collapsed: every text's runs, and the text with one period of each.

    `runs` lists `start` (word number from 0), `length` and `period` by start,
    then period. `collapsed` joins the words left by one space. Words are what
    ASCII white space parts. A null or empty text has no runs and an empty
    `collapsed`; rows that repeat an id each give a row; an empty table gives
    no rows. A text is searched whole by one task, which needs about 60 bytes a
    word beside the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, rows=2048):
            words, starts = _split(part.column(1))
            numbers = words.dictionary_encode().indices.to_numpy()
            runs = find_runs(numbers, starts)
            kept = ~_repeated(len(numbers), starts, runs)
            ends = np.append(0, np.cumsum(kept))[starts]
            left = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.filter(pa.array(kept)))
            table = np.array(runs, dtype=np.int64).reshape(-1, 4)
            of_doc = np.searchsorted(table[:, 0], np.arange(part.num_rows + 1)).astype(np.int32)
            rows = pa.StructArray.from_arrays([pa.array(table[:, i]) for i in (1, 2, 3)],
                                              names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(of_doc), rows),
                 pc.binary_join(left, " ")], names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
