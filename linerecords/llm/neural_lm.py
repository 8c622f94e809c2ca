"""Score texts with a log-bilinear language model trained in numpy.

The model predicts each token from the one before it: the score of word w
after word h is context[h] . word[w], where the last number of word[w] is its
bias. It is trained by noise-contrastive estimation on every pair of
neighbouring tokens of the training corpus. Tasks learn from their own texts,
batch by batch, and what they learned is averaged word by word.

Words with similar vectors form classes, about twice the square root of the
vocabulary in number. A word's probability is that of its class times its own
within the class, so both sums that normalise it are short, and the work for a
text grows with the square root of the vocabulary.

Every word seen LEAST times has vectors of its own, so the vocabulary grows
with the corpus. The few tokens beyond share one entry. Its probability is
dealt out among them by their corpus counts, so every text has a probability.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .tables import slices, written

# Occurrences from which a word has vectors of its own.
LEAST = 20
DIMS = 32
NOISE = 10
# Tokens drawn as noise for a batch, and tokens in a batch.
DRAWN = 64
BATCH = 1 << 16
# Tasks exchange what they learned after these shares of the corpus: early, so that they stay together.
EXCHANGES = (0.1, 0.4, 1.0)
RATE = 0.3
# Batches to learn from, at least: a small corpus is read again and again.
STEPS = 80
# Tokens a task learns from, per word of the vocabulary: bounds what is exchanged.
TOKENS_PER_WORD = 50
# Scores computed at once: bounds the memory of normalising.
AT_ONCE = 1 << 18
# The end of a text is a token; no word holds a blank.
END = b" "


def tokens(text: str | None) -> list[bytes]:
    """Lower-cased words (A-Z only), then the end of the text."""
    return [*(text or "").encode().lower().split(), END]


def log_sums(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The logarithm of the sum of exp(row . column) over the rows of `right`, for each row of `left`."""
    sums = np.empty(len(left), dtype=np.float32)
    rows = max(1, AT_ONCE // len(right))
    for at in range(0, len(left), rows):
        scores = left[at:at + rows] @ right.T
        top = scores.max(axis=1)
        scores -= top[:, None]
        sums[at:at + rows] = top + np.log(np.exp(scores, out=scores).sum(axis=1))
    return sums


def products(left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray) -> np.ndarray:
    """left[i] . right[j] for each entry of `i` and `j`."""
    rows = AT_ONCE // 64
    return np.concatenate([np.einsum("ij,ij->i", left[i[at:at + rows]], right[j[at:at + rows]])
                           for at in range(0, len(i), rows)])


def classify(word: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The class of each word: halves along the direction in which vectors differ most, halved again.

    Half of a class means half of its words and of their occurrences, so
    frequent words stand in small classes.
    """
    weight = counts / max(counts.sum(), 1) + 1 / len(counts)
    classes = [np.arange(len(word))]
    while len(classes) < min(2 * len(word) ** 0.5, len(word)):
        halves = []
        for members in classes:
            rows = word[members, :-1]
            rows = rows - rows.mean(axis=0)
            order = members[np.argsort(rows @ np.linalg.eigh(rows.T @ rows)[1][:, -1], kind="stable")]
            total = np.cumsum(weight[order])
            cut = np.searchsorted(total, total[-1] / 2)
            halves += [half for half in np.split(order, [max(cut, 1)]) if len(half)]
        classes = halves
    found = np.empty(len(word), dtype=np.int64)
    for number, members in enumerate(classes):
        found[members] = number
    return found


@dataclass
class LanguageModel:
    """`words`: count by token of the vocabulary, the end first, then by
    frequency. The last row of each matrix stands for all other words;
    `kind` has the class of each row."""

    words: dict[bytes, int]
    train_tokens: int
    distinct: int
    rare_tokens: int
    rare_distinct: int
    context: np.ndarray
    word: np.ndarray
    kind: np.ndarray

    @cached_property
    def members(self) -> list[np.ndarray]:
        order = np.argsort(self.kind, kind="stable")
        return np.split(order, np.searchsorted(self.kind[order], np.arange(1, self.kind.max() + 1)))

    @cached_property
    def classes(self) -> np.ndarray:
        """A vector for each class: the weighted mean of its words, its bias, and half their variance.

        With `_context`, their product is close to the sum over the class's words.
        """
        rows = []
        for members in self.members:
            vectors, bias = self.word[members, :-1], self.word[members, -1]
            share = np.exp(bias - bias.max())
            total = share.sum()
            mean = share @ vectors / total
            rows.append([*mean, bias.max() + np.log(total), *(share @ (vectors - mean) ** 2 / total / 2)])
        return np.array(rows, dtype=np.float32)

    @cached_property
    def norms(self) -> np.ndarray:
        """The logarithm of each context's sum over the classes, once it is needed; NaN before."""
        return np.full(len(self.context), np.nan, dtype=np.float32)

    def log10_of(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each entry of `after`, given `before`."""
        contexts, row = np.unique(before, return_inverse=True)
        context = self.context[contexts]
        wide = np.concatenate([context, context[:, :-1] ** 2], axis=1)
        new = np.isnan(self.norms[contexts])
        self.norms[contexts[new]] = log_sums(wide[new], self.classes)
        # Each pair of context and class once, by class.
        pairs, at = np.unique(self.kind[after] * len(contexts) + row, return_inverse=True)
        kind, row = np.divmod(pairs, len(contexts))
        logs = products(wide, row, self.classes, kind) - self.norms[contexts[row]]
        kinds, starts = np.unique(kind, return_index=True)
        for k, low, high in zip(kinds, starts, [*starts[1:], len(pairs)]):
            logs[low:high] -= log_sums(context[row[low:high]], self.word[self.members[k]])
        return (products(self.context, before, self.word, after) + logs[at]) / np.log(10)

    @property
    def log10(self) -> np.ndarray:
        """The same of each entry (column) after each (row): for small vocabularies."""
        size = len(self.word)
        every = np.arange(size)
        return self.log10_of(np.repeat(every, size), np.tile(every, size)).reshape(size, size)

    @cached_property
    def entry(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self.words)}


def count_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """token, n: how often each token occurs; tasks add up their own first."""

    def run(batches):
        for part in slices(batches, 4096, 16 << 20):
            counts = Counter()
            for text in part.column(0).to_pylist():
                counts.update(tokens(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), type=pa.binary()), pa.array(list(counts.values()), type=pa.int64())],
                names=["token", "n"])

    return (docs.select(F.col(text_col).cast("string")).mapInArrow(run, "token binary, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


def encode(docs: DataFrame, entry: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """ids: batches of vocabulary entries as they follow each other, an end first."""
    known = docs.sparkSession.sparkContext.broadcast(entry)

    def run(batches):
        get, rare, end = known.value.get, len(known.value), known.value[END]
        ids = [end]
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                ids += [get(t, rare) for t in tokens(text)]
                while len(ids) > BATCH:
                    yield packed(ids[:BATCH + 1])
                    ids = ids[BATCH:]
        if len(ids) > 1:
            yield packed(ids)

    def packed(ids):
        return pa.RecordBatch.from_arrays([pa.array([np.array(ids, dtype="<i4").tobytes()])], names=["ids"])

    found = written(docs.select(F.col(text_col).cast("string")).mapInArrow(run, "ids binary"), "token-entries")
    known.destroy()
    return found


def _sums(rows: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each owner; every owner below `size` has some."""
    order = np.argsort(owner, kind="stable")
    return np.add.reduceat(rows[order], np.searchsorted(owner[order], np.arange(size)), axis=0)


class Learner:
    """Noise-contrastive estimation on batches of neighbouring tokens.

    Each pair competes with NOISE words drawn from the word frequencies. The
    contexts of a batch share the DRAWN words they compete with, and its words
    share the contexts, so a rare word's slope is as steady as a common one's.
    Steps shrink with the slopes a row has seen (AdaGrad)."""

    def __init__(self, context: np.ndarray, word: np.ndarray, frequency: np.ndarray, seed: int):
        self.sides = context.copy(), word.copy()
        self.seen = [np.ones(len(word), dtype=np.float32) for _ in self.sides]
        self.noise = np.log(NOISE * frequency).astype(np.float32)
        self.rng = np.random.default_rng(seed)

    def learn(self, ids: np.ndarray) -> None:
        size = len(self.noise)
        pair, n = np.unique(ids[:-1].astype(np.int64) * size + ids[1:], return_counts=True)
        (before, i), (after, j) = (np.unique(x, return_inverse=True) for x in (pair // size, pair % size))
        # A batch's own tokens are draws from the frequencies.
        drawn = self.rng.choice(ids, DRAWN)
        context, word = self.sides[0][before], self.sides[1][after]
        c, w = context[i], word[j]
        pull = (n / (1 + np.exp(np.einsum("ij,ij->i", c, w) - self.noise[after][j]))).astype(np.float32)[:, None]
        slopes = []
        for side, at, mine, other, noise in ((0, i, context, w, self.noise[drawn]),
                                             (1, j, word, c, self.noise[after][:, None])):
            rivals = self.sides[1 - side][drawn]
            push = 1 / (1 + np.exp(noise - mine @ rivals.T))
            times = (np.bincount(at, n) * NOISE / DRAWN).astype(np.float32)[:, None]
            slopes.append(_sums(pull * other, at, len(mine)) - times * (push @ rivals))
        slopes[0][:, -1] = 0  # A context's last number stays one: it takes the bias.
        for side, seen, rows, slope in zip(self.sides, self.seen, (before, after), slopes):
            seen[rows] += (slope ** 2).mean(axis=1)
            side[rows] += RATE * slope / np.sqrt(seen[rows])[:, None]


def train(encoded: DataFrame, counts: np.ndarray, dims: int = DIMS,
          seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Context and word vectors, learned from every batch.

    The start is the frequency model, so training can only add to it. A row's
    change is the mean over the tasks, weighted by how often each saw it.
    """
    rng = np.random.default_rng(seed)
    size = len(counts)
    frequency = (counts + 1) / (counts.sum() + size)
    context, word = (rng.normal(0, 0.1, (size, dims + 1)).astype(np.float32) for _ in range(2))
    context[:, -1], word[:, -1] = 1, np.log(frequency)
    tasks = int(np.ceil((counts.sum() + 1) / (TOKENS_PER_WORD * size)))
    passes = int(np.ceil(STEPS * BATCH / max(counts.sum(), BATCH)))
    # Rows are exchanged in blocks: row r of both matrices, stacked, is in block r % blocks.
    blocks = -(-2 * size // 4096)

    def learned(batches):
        start = shared.value
        learner, times = None, np.zeros((2, size), dtype=np.int64)
        parts = (np.frombuffer(ids.as_py(), dtype="<i4") for batch in batches for ids in batch.column(0))
        for ids in parts if passes == 1 else [*parts] * passes:
            learner = learner or Learner(*start, frequency, seed + int(ids.sum()))
            learner.learn(ids)
            times += [np.bincount(ids[:-1], minlength=size), np.bincount(ids[1:], minlength=size)]
        if learner:
            times = times.ravel()
            change = np.concatenate([new - old for new, old in zip(learner.sides, start)])
            for block in range(blocks):
                rows = np.arange(block, 2 * size, blocks)
                rows = rows[times[rows] > 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), *(pa.array([x.tobytes()], type=pa.binary()) for x in
                                          (rows, times[rows], change[rows].astype(np.float16)))],
                    names=["block", "rows", "times", "change"])

    def averaged(batches):
        sums = {}
        for batch in batches:
            for block, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                rows, times = (np.frombuffer(x, dtype=np.int64) for x in parts[:2])
                change = np.frombuffer(parts[2], dtype=np.float16).reshape(-1, dims + 1).astype(np.float32)
                total = sums.setdefault(block, np.zeros((len(range(block, 2 * size, blocks)), dims + 2)))
                total[rows // blocks] += np.column_stack([change * times[:, None], times])
        for block, total in sums.items():
            change = (total[:, :-1] / np.maximum(total[:, -1:], 1)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([change.tobytes()])], names=["block", "change"])

    place = F.crc32("ids") / 2.0 ** 32
    for low, high in zip((0, *EXCHANGES), EXCHANGES):
        shared = encoded.sparkSession.sparkContext.broadcast((context, word))
        found = (encoded.filter((place >= low) & (place < high)).coalesce(tasks).mapInArrow(
            learned, "block long, rows binary, times binary, change binary")
                 .repartition("block").mapInArrow(averaged, "block long, change binary").toArrow())
        shared.destroy()
        both = np.concatenate([context, word])
        for block, change in zip(found["block"].to_pylist(), found["change"]):
            both[block::blocks] += np.frombuffer(change.as_buffer(), dtype=np.float32).reshape(-1, dims + 1)
        context, word = both[:size], both[size:]
    return context, word


def fit(docs: DataFrame, text_col: str = "text") -> tuple[LanguageModel, DataFrame]:
    """The model, and the counts (token, n) of the words too rare for it to hold.

    Learns from every row given; without rows, every word is unknown.
    """
    counts = materialize(count_tokens(docs, text_col))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    held = (F.col("token") == F.lit(END)) | (F.col("n") >= LEAST)
    top = counts.filter(held).orderBy(F.col("token") != F.lit(END), F.desc("n"), "token").toArrow()
    words = dict(zip(top["token"].to_pylist(), top["n"].to_pylist())) or {END: 0}
    rare = totals[0] - sum(words.values())
    occurrences = np.array([*words.values(), rare])
    context, word = train(encode(docs, {w: i for i, w in enumerate(words)}, text_col), occurrences)
    model = LanguageModel(words, totals[0], totals[1], rare, max(0, totals[1] - len(words)),
                          context, word, classify(word, occurrences))
    return model, counts.filter(~held)


def score(docs: DataFrame, model: LanguageModel, rest: DataFrame, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_tokens, n_known, train_tokens,
    base_score (add-one word frequencies) and score (this model), both log10
    probabilities of the whole text. A null text is an empty one: its only
    token is the end."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        lm = shared.value
        entry, rare = lm.entry, len(lm.words)
        counts = np.array([*lm.words.values(), 0])
        logs = np.log10(counts + 1)
        for part in slices(batches, 4096, 3 << 20):
            rows, ids = [], [entry[END]]
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words = tokens(text)
                start = len(ids)
                ids += [entry.get(w, rare) for w in words]
                after = np.array(ids[start:])
                others = Counter(words[i] for i in np.flatnonzero(after == rare))
                rows.append([doc_id, len(words), np.count_nonzero(counts[after]), logs[after].sum(), start - 1,
                             others.total(), [{"token": w, "times": n} for w, n in others.items()]])
            # An end stands before each text, so all texts are one sequence.
            model = np.add.reduceat(lm.log10_of(np.array(ids[:-1]), np.array(ids[1:])), [r[4] for r in rows])
            for row, total in zip(rows, model):
                row[4] = total
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(zip(*rows), SCORED)], schema=SCORED)

    scored = written(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
                     .mapInArrow(run, "doc_id long, n_tokens long, common long, logs double, model double, "
                                      "n_rare long, others array<struct<token:binary,times:long>>")
                     .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    # Words that tasks don't hold: their counts come by a join, one row per text and word.
    others = (scored.select("row", F.inline("others")).join(rest, "token").groupBy("row")
              .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs")))
    both = scored.drop("others").join(others, "row", "left").fillna(0, ["more", "more_logs"])

    def total(logs: str, n: str, size: int) -> Column:
        return F.col(logs) + F.col("more_logs") - F.col(n) * float(np.log10(size))

    return both.select(
        "doc_id", "n_tokens", (F.col("common") + F.col("more")).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        total("logs", "n_tokens", model.train_tokens + model.distinct + 1).alias("base_score"),
        total("model", "n_rare", model.rare_tokens + model.rare_distinct + 1).alias("score"))


SCORED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("common", pa.int64()),
                    ("logs", pa.float64()), ("model", pa.float64()), ("n_rare", pa.int64()),
                    ("others", pa.list_(pa.struct([("token", pa.binary()), ("times", pa.int64())])))])
