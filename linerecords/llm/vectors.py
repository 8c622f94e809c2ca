"""Near-duplicate embeddings through product-quantised inverted lists.

Vectors of length one are put on the list of their nearest coarse centroid;
what remains of them is coded in a few subspaces. A vector meets its own list
and every other list whose border is near enough for a partner behind it.
There, table lookups against the codes bound all distances from below, and the
cosine of each vector that can be close enough is computed exactly, in double
precision. Both bounds follow from the triangle inequality, so no link is
missed, whatever directions the vectors vary along.

The centroids are fitted on a bounded sample; every vector is indexed and
every vector searches. Lists are cut into blocks, and each pair of blocks meets
once, so a list of any length spreads over many tasks. A task
returns counts and a spanning forest of the links it found, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .tables import slices

# Vectors that the centroids are fitted on, at most, and lists, at most.
SAMPLE = 20_000
MAX_LISTS = 4096
SUBSPACES = 8
CODES = 64
# Vectors in a block, about; lists are made as long.
BLOCK = 4096
# What rounding may add to a distance.
ROUNDING = 1e-5


@dataclass
class Codebooks:
    """Coarse centroids (lists x dims) and, per subspace, centroids of residuals."""

    coarse: np.ndarray
    parts: list[np.ndarray]

    def split(self, rows: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rows, len(self.parts), axis=1)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)


def k_means(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Lloyd's algorithm from evenly spaced rows; empty clusters stay put."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        owner = _nearest(rows, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, rows)
        size = np.bincount(owner, minlength=len(centres))
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


def fit_codebooks(sample: np.ndarray, n_vectors: int) -> Codebooks:
    """One list for each BLOCK vectors, up to MAX_LISTS."""
    coarse = k_means(sample, int(np.clip(np.ceil(n_vectors / BLOCK), 1, MAX_LISTS)))
    rest = sample - coarse[_nearest(sample, coarse)]
    parts = np.array_split(rest, min(SUBSPACES, sample.shape[1]), axis=1)
    return Codebooks(coarse, [k_means(p, CODES) for p in parts])


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id, unit: the vector scaled to length one, as double bytes; null
    where it is null, zero, or holds null or non-finite components."""

    def unit(values) -> bytes | None:
        if values is None or None in values:
            return None
        row = np.array(values, dtype=np.float64)
        with np.errstate(all="ignore"):
            row = row / np.abs(row).max(initial=0)
            row = row / np.linalg.norm(row)
        return row.tobytes() if len(row) and np.isfinite(row).all() else None

    def run(batches):
        for part in slices(batches, 4096):
            units = [unit(v) for v in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(units, type=pa.binary())],
                                             names=["vec_id", "unit"])

    return vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector_col).mapInArrow(
        run, "vec_id long, unit binary")


def _depths(rows: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own list, and how far the border of every list's cell is at least."""
    far = 1 + (books.coarse ** 2).sum(axis=1) - 2 * rows @ books.coarse.T
    own = far.argmin(axis=1)
    gaps = np.sqrt(((books.coarse[np.unique(own)][:, None] - books.coarse) ** 2).sum(axis=2))
    gaps = gaps[np.searchsorted(np.unique(own), own)]
    # Equal centroids have no border between them.
    return own, np.where(gaps > 1e-9, (far - far.min(axis=1, keepdims=True)) / np.maximum(2 * gaps, 1e-9), 0)


def _index(distinct: DataFrame, books: Codebooks) -> DataFrame:
    """Each vector with the number of its list."""

    def run(batches):
        for part in slices(batches, 1024):
            rows = np.frombuffer(b"".join(part.column(2).to_pylist())).reshape(part.num_rows, -1)
            yield pa.RecordBatch.from_arrays([pa.array(_depths(rows, books)[0]), *part.columns],
                                             names=["list", "rep", "n", "unit"])

    return distinct.select("rep", "n", "unit").mapInArrow(run, "list long, rep long, n long, unit binary")


def _reach(blocks: DataFrame, books: Codebooks, radius: float) -> DataFrame:
    """list, block, target: the lists from its own on that a block's vectors may have partners on."""

    def run(batches):
        for batch in batches:
            for number, block, units in zip(*(c.to_pylist() for c in batch.columns)):
                near = np.zeros(len(books.coarse), dtype=bool)
                for lo in range(0, len(units), 1024):
                    rows = np.frombuffer(b"".join(units[lo:lo + 1024])).reshape(-1, books.coarse.shape[1])
                    near |= (_depths(rows, books)[1] <= radius + ROUNDING).any(axis=0)
                target = np.flatnonzero(near)
                target = target[target >= number]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(target), x)) for x in (number, block)] + [pa.array(target)],
                    names=["list", "block", "target"])

    return blocks.select("list", "block", "rows.unit").mapInArrow(run, "list long, block long, target long")


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its part) that connect what a-b connects."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = np.split(at, 2)
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    changed = label != np.arange(len(nodes))
    return nodes[changed], nodes[label[changed]]


def _search(blocks: DataFrame, books: Codebooks, min_cosine: float) -> DataFrame:
    """Per pair of blocks: rows (a, null, links of a) and forest links (a, b, 0)."""
    radius = (2 - 2 * min_cosine) ** 0.5
    dims = books.coarse.shape[1]

    def pairs(number, query, base):
        centre = books.coarse[number]
        rest = base - centre
        codes = [_nearest(r, c) for r, c in zip(books.split(rest), books.parts)]
        error2 = sum(((r - c[k]) ** 2).sum(axis=1) for r, c, k in zip(books.split(rest), books.parts, codes))
        limit = ((radius + np.sqrt(error2)) ** 2 + ROUNDING).astype(np.float32)
        for lo in range(0, len(query), 256):
            which = lo + np.flatnonzero(_depths(query[lo:lo + 256], books)[1][:, number] <= radius + ROUNDING)
            part = query[which]
            far = np.zeros((len(part), len(base)), dtype=np.float32)
            for q, c, k in zip(books.split(part - centre), books.parts, codes):
                table = (q ** 2).sum(axis=1)[:, None] + (c ** 2).sum(axis=1) - 2 * q @ c.T
                far += table.astype(np.float32)[:, k]
            near = np.flatnonzero((far <= limit).any(axis=0))
            i, j = np.nonzero(part @ base[near].T >= min_cosine - ROUNDING)
            j = near[j]
            close = np.einsum("ij,ij->i", part[i], base[j]) >= min_cosine
            yield which[i[close]], j[close]

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                number, same, q_rep, q_n, q_unit, b_rep, b_n, b_unit = (c[row] for c in batch.columns)
                q_rep, q_n, b_rep, b_n = (x.values.to_numpy() for x in (q_rep, q_n, b_rep, b_n))
                query, base = (np.frombuffer(b"".join(u.as_py())).reshape(-1, dims) for u in (q_unit, b_unit))
                i, j = map(np.concatenate, zip(*pairs(number.as_py(), query, base)))
                if same.as_py():  # A block that meets itself finds each pair twice.
                    i, j = i[i < j], j[i < j]
                if len(i):
                    # A pair counts for both its ends.
                    who, at = np.unique(np.concatenate([q_rep[i], b_rep[j]]), return_inverse=True)
                    links = np.bincount(at, np.concatenate([b_n[j], q_n[i]])).astype(np.int64)
                    node, root = forest(q_rep[i], b_rep[j])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([who, node])),
                         pa.array([*[None] * len(who), *root.tolist()], type=pa.int64()),
                         pa.array(np.concatenate([links, np.zeros(len(node), dtype=np.int64)]))],
                        names=["a", "b", "links"])

    return blocks.mapInArrow(run, "a long, b long, links long")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 min_cosine: float = 0.95) -> DataFrame:
    """One row per input row: vec_id, n_links, component_id.

    `n_links` counts the other rows linked directly, equal vectors included;
    `component_id` is the smallest id reachable over links. Vectors that are
    null, zero, or hold null or non-finite components link with nothing, nor
    do vectors of another dimension than most of the sample. A row without an
    id counts as a link but names no component: it gets its group's.
    """
    units = materialize(unit_vectors(vectors, id_col, vector_col)
                        .withColumn("key", F.unhex(F.sha2("unit", 256))))
    # Equal vectors are searched once and counted with their number.
    distinct = materialize(units.filter("unit IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("n"), F.first("unit").alias("unit")))
    alone = F.col("vec_id").alias("component_id")
    sample = [np.frombuffer(r["unit"]) for r in distinct.filter("rep IS NOT NULL")
              .orderBy(F.xxhash64("key")).select("unit").limit(SAMPLE).collect()]
    if not sample:
        return units.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone)
    dims = int(np.bincount([len(v) for v in sample]).argmax())
    sample = np.array([v for v in sample if len(v) == dims])
    same = distinct.filter((F.length("unit") == 8 * dims) & F.col("rep").isNotNull())
    books = fit_codebooks(sample, same.count())

    rows = materialize(_index(same, books))
    sizes = rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))  # One row per list.
    blocks = materialize(rows.join(F.broadcast(sizes), "list")
                         .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks"))).groupBy("list", "block")
                         .agg(F.collect_list(F.struct("rep", "n", "unit")).alias("rows")))
    # Each pair of blocks that may hold partners meets once, the earlier block searching the later.
    others = blocks.select(F.col("list").alias("target"), F.col("block").alias("other"))
    meetings = materialize(_reach(blocks, books, (2 - 2 * min_cosine) ** 0.5).join(others, "target").filter(
        (F.col("list") < F.col("target")) | (F.col("block") <= F.col("other"))))
    base = blocks.select(F.col("list").alias("target"), F.col("block").alias("other"), F.col("rows").alias("base"))
    found = materialize(_search(meetings.join(blocks, ["list", "block"]).join(base, ["target", "other"]).select(
        "target", ((F.col("list") == F.col("target")) & (F.col("block") == F.col("other"))).alias("same"),
        *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("rows", "base") for name in ("rep", "n", "unit")]),
        books, min_cosine))

    links = found.filter("b IS NULL").groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(found.filter("b IS NOT NULL").select("a", "b"))
    by_key = materialize(distinct.select("key", "rep", "n")
                         .join(links, F.col("rep") == F.col("a"), "left")
                         .join(groups, F.col("rep") == F.col("node"), "left")
                         .select("key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                                 F.coalesce("component", "rep").alias("component_id")))
    valid = units.filter("key IS NOT NULL").select("vec_id", "key").join(by_key, "key")
    return (valid.select("vec_id", "n_links", "component_id")
            .union(units.filter("key IS NULL").select("vec_id", F.lit(0).cast("long"), alone)))
