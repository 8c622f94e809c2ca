"""Spelling variants: words one edit apart, each led to its common form.

The vocabulary is kept as sorted lists. Of two words one edit apart, the longer
with `n` letters, either the first or the last `n // 2` letters are equal. So two
lists, one of the words and one of the words reversed, bring every such pair
together in a stretch of equal first letters, and a word has to be compared
with one stretch in each list.

Within a stretch the words are compared in order, with rows of the edit matrix
cut to the three cells near its diagonal that can hold one edit or less. A word
shares the rows of its predecessor up to their common prefix. Once every cell of
a row is above one edit, all words that go on from the same prefix are skipped.
Many words walk through the list side by side, one matrix row at a time.

The lists are cut into slices of about equal size. A stretch that fills many
slices (many words with one beginning) is searched slice by slice, and a word
goes only to slices whose common prefix it can still match with one edit.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .tables import slices

LEAST_LETTERS = 6
LEAST_COUNT = 5
# A form is at least so many times as frequent as its variant.
RATIO = 5
# Words of a slice, on average, and how many sampled words set each border.
SLICE_WORDS = 1 << 14
PER_BORDER = 8
# Distinct words counted in a task before they are passed on.
MOST_COUNTED = 200_000
# Matrix cells that words compared side by side may take up.
CELLS = 1 << 22


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """word, n: letter runs of all whole texts (Latin-1 letters), A to Z lower-cased."""
    word = re.compile("[A-Za-zÀ-ÿ]{%d,}" % least_letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), type=pa.string()), pa.array(counts.values(), type=pa.int64())],
                names=["word", "n"])

        for part in slices(batches):
            for text in part.column(0).to_pylist():
                if text:
                    # Lower-casing bytes leaves letters beyond A to Z alone.
                    counts.update(word.findall(text.encode().lower().decode()))
            if len(counts) > MOST_COUNTED:
                yield rows()
                counts.clear()
        if counts:
            yield rows()

    return (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def _matches(word: str, start: str) -> bool:
    """Whether some beginning of `word` is at most one edit from `start`."""
    at = len(commonprefix([word, start]))
    rest = start[at + 1:]
    return at == len(start) or any(x.startswith(y) for x, y in (
        (word[at + 1:], rest), (word[at:], rest), (word[at + 1:], start[at:])))


def slices_for(word: str, borders: list[str]) -> list[int]:
    """Slices that may hold words one edit from `word` that begin like it.

    Slice i holds the words from border i - 1 up to border i, exclusive.
    """
    half = word[:len(word) // 2]
    todo, found = [(bisect_right(borders, half), bisect_left(borders, half + "\U0010FFFF"))], []
    while todo:
        low, high = todo.pop()
        # All words of these slices lie between two borders and share their prefix.
        inner = commonprefix([borders[low - 1], borders[high]]) if 0 < low and high < len(borders) else ""
        if _matches(word, inner):
            if low == high:
                found.append(low)
            else:
                middle = (low + high) // 2
                todo += [(low, middle), (middle + 1, high)]
    return found


class SortedWords:
    """A sorted list of distinct words, with the prefixes that neighbours share."""

    def __init__(self, words: list[str]):
        self.words = words
        self._size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        self._letters, self._first = _letters(words, self._size)
        # Letters shared with the word before; the end of the list shares none.
        self._shared = np.append(np.fromiter(
            (len(commonprefix(pair)) for pair in zip(words, ["", *words])), dtype=np.int64, count=len(words)), -1)
        # The next word that shares less with its predecessor than this one does.
        self._less = np.zeros(len(words) + 1, dtype=np.int64)
        waiting: list[int] = []
        for i, shared in enumerate(self._shared.tolist()):
            while waiting and self._shared[waiting[-1]] > shared:
                self._less[waiting.pop()] = i
            waiting.append(i)

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(word, place in the list) of all pairs one edit apart with the same first half.

        The first half is that of the given word: `len(word) // 2` letters.
        """
        size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        letters, first = _letters(words, size)
        half = size // 2
        at = np.fromiter((bisect_left(self.words, w[:len(w) // 2]) for w in words), dtype=np.int64, count=len(words))
        there = np.fromiter((i < len(self.words) and self.words[i].startswith(w[:len(w) // 2])
                             for i, w in zip(at.tolist(), words)), dtype=bool, count=len(words))
        who = np.flatnonzero(there)
        at, depth = at[who], half[who].copy()
        # Rows of every word's matrix from its first half on: the cells before, on and after the diagonal.
        rows = np.full((len(words), int((size - half).max(initial=0)) + 3, 3), 2, dtype=np.int8)
        rows[:, 0] = (1, 0, 1)
        pairs = [np.zeros((2, 0), dtype=np.int64)]
        while len(who):
            row = rows[who, depth - half[who]]
            letter = self._letters[self._first[at] + depth]
            begin = first[who] + depth
            before = np.minimum(row[:, 0] + (letters[begin - 1] != letter), row[:, 1] + 1)
            on = np.minimum(np.minimum(row[:, 1] + (letters[begin] != letter), row[:, 2] + 1), before + 1)
            after = np.minimum(row[:, 2] + (letters[begin + 1] != letter), on + 1)
            row = np.minimum(np.stack([before, on, after], axis=1), 2).astype(np.int8)
            depth = depth + 1
            rows[who, depth - half[who]] = row
            over = row.min(axis=1) > 1
            ended = ~over & (depth == self._size[at])
            cell = size[who] - depth + 1
            hit = ended & (cell >= 0) & (cell <= 2)
            hit[hit] = row[hit, cell[hit]] == 1
            pairs.append(np.stack([who[hit], at[hit]]))
            # Skip all words that begin with the prefix that has too many edits.
            following = np.where(over | ended, at + 1, at)
            beyond = np.flatnonzero(over & (self._shared[following] >= depth))
            while len(beyond):
                following[beyond] = self._less[following[beyond]]
                beyond = beyond[self._shared[following[beyond]] >= depth[beyond]]
            shared = np.where(following > at, self._shared[following], depth)
            depth, at = np.minimum(depth, shared), following
            stay = depth >= half[who]
            who, at, depth = who[stay], at[stay], depth[stay]
        found = np.concatenate(pairs, axis=1)
        return found[0], found[1]


def _letters(words: list[str], size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, three zeros after each, and where each word begins."""
    joined = "".join(word + "\0\0\0" for word in words)
    return np.frombuffer(joined.encode("utf-32-le"), dtype="<i4"), np.cumsum(size + 3) - size - 3


def _side_by_side(words: list[str]) -> Iterator[list[str]]:
    """Parts of the words whose matrices fit in `CELLS` together."""
    words = sorted(words, key=len)
    while words:
        count = len(words)
        while count > 1 and count * len(words[count - 1]) * 3 > CELLS:
            count //= 2
        yield words[:count]
        words = words[count:]


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, form, form_n: how many of the words are one edit away, and the most frequent of them.

    `words` has distinct `word`s and their counts `n`; of equally frequent ones
    the first in code-point order is the form. Words without a near word are left out.
    """
    spark = words.sparkSession
    lists = words.select(F.posexplode(F.array("word", F.reverse("word"))).alias("side", "key"), "n")
    # One border a slice comes to the driver: a fixed share of the vocabulary, about 20 bytes a border.
    marks = lists.filter(F.pmod(F.xxhash64("side", "key"), F.lit(SLICE_WORDS // PER_BORDER)) == 0)
    marks = sorted((r.side, r.key) for r in marks.select("side", "key").toLocalIterator())
    borders = [[key for s, key in marks if s == side][PER_BORDER - 1::PER_BORDER] for side in (0, 1)]
    n_slices = len(borders[0]) + len(borders[1]) + 2
    shared = spark.sparkContext.broadcast(borders)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = shared.value
        for batch in batches:
            rows = []
            for side, key, n in zip(*(c.to_pylist() for c in batch.columns)):
                offset = side * (len(borders[0]) + 1)
                rows.append((offset + bisect_right(borders[side], key), False, side, key, n))
                rows += [(offset + i, True, side, key, n) for i in slices_for(key, borders[side])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             names=["slice", "asks", "side", "key", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[int, list[str], list[int]] = (-1, [], [])
        index = None
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            start = 0
            while start < batch.num_rows:
                here = columns[0][start], columns[1][start]
                end = bisect_right(range(batch.num_rows), here, start, key=lambda i: (columns[0][i], columns[1][i]))
                keys, counts, side = columns[3][start:end], columns[4][start:end], columns[2][start]
                start = end
                if not here[1]:
                    if held[0] != here[0]:
                        held, index = (here[0], [], []), None
                    held[1].extend(keys)
                    held[2].extend(counts)
                    continue
                if held[0] != here[0]:
                    continue  # a slice without words
                index = index or SortedWords(held[1])
                for words in _side_by_side(keys):
                    yield _best(words, index, np.array(held[2]), side)

    places = "slice long, asks boolean, side long, key string, n long"
    found = (lists.mapInArrow(deal, places).repartitionById(n_slices, F.col("slice").cast("int"))
             .sortWithinPartitions("slice", "asks", "key")
             .mapInArrow(search, "word string, n_near long, form string, form_n long"))
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.*"))


def _best(words: list[str], index: SortedWords, counts: np.ndarray, side: int) -> pa.RecordBatch:
    """Per word: how many near words this slice adds, and the most frequent of them."""
    who, at = index.near(words)
    rows: dict[str, tuple[int, int, str]] = {}
    for i, j in zip(who.tolist(), at.tolist()):
        word, other = words[i], index.words[j]
        if side:
            word, other = word[::-1], other[::-1]
            if word[:len(word) // 2] == other[:len(word) // 2]:
                continue  # found by their first halves already
        n_near, least, form = rows.get(word, (0, 0, ""))
        rows[word] = n_near + 1, *min((-int(counts[j]), other), (least, form))
    table = [(word, n_near, form, -least) for word, (n_near, least, form) in rows.items()]
    columns = list(zip(*table)) or [()] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))],
        names=["word", "n_near", "form", "form_n"])


def group_spellings(docs: DataFrame, text_col: str = "text", ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near, form_n: every common word of the texts and what it is a variant of.

    Words have at least `LEAST_LETTERS` letters and `LEAST_COUNT` occurrences in
    all texts. `form` is the most frequent word one edit away if that is at
    least `ratio` times as frequent, else null, as is `form_n`; `root` is where
    following forms ends. Null and empty texts hold no words, rows are counted
    as often as they are repeated, and an empty table gives no rows. A text's
    length only matters to the task that reads it.
    """
    words = materialize(count_words(docs, text_col))
    clear = F.col("form_n") >= ratio * F.col("n")
    near = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(clear, F.col("form")).alias("form"), F.when(clear, F.col("form_n")).alias("form_n")))
    # Each step doubles how many forms are followed; counts grow along a chain, so it ends soon.
    roots = near.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(roots.join(onward, "root", "left"))
        moved = bool(step.filter("next IS NOT NULL").head(1))
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
