"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F
import xxhash

from linerecords.llm import exact, simhash, suffixes

from .made import docs, documents, empty


def test_exact_copies_match_brute_force(docs):
    groups = {}
    for i, t in documents():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    expected = []
    for i, t in documents():
        group = groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")]
        keep = min(group, key=lambda r: (r[0], r[1], r[2] or 0))[2]
        expected.append((i, keep, len(group), i == keep))
    found = exact.find_copies(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_texts_that_share_a_digest_stay_apart(docs):
    strong = exact.find_copies(docs).drop("digest").collect()
    weak = exact.find_copies(docs, digest=lambda text: F.length(text) % 2).drop("digest").collect()
    assert sorted(map(tuple, strong), key=repr) == sorted(map(tuple, weak), key=repr)


def test_dropping_copies_keeps_columns_and_one_row_per_text(docs):
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns
    texts = {(r.doc_id, re.sub(r"\s", "", r.text or "")) for r in kept.collect()}
    assert len({t for _, t in texts}) == len({re.sub(r"\s", "", t or "") for _, t in documents()})


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(ids, linked):
    """Smallest id reachable, by repeated passes."""
    low = dict(zip(range(len(ids)), ids))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            least = min(low[i], low[j])
            if low[i] != least or low[j] != least:
                low[i] = low[j] = least
                changed = True
    return low


def test_near_copies_match_brute_force(docs):
    rows = [r for r in documents() if r[0] is not None]
    prints = [_fingerprint(t) for _, t in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    low = _groups([r[0] for r in rows], linked)
    expected = sorted((rows[i][0], prints[i], low[i]) for i in range(len(rows)))
    found = simhash.near_copies(docs).filter("doc_id IS NOT NULL").collect()
    assert sorted((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in found) == expected


def test_blocks_catch_every_close_pair(spark):
    one = 0x0123456789ABCDEF
    rows = [(0, one), *((1 + i, one ^ (1 << i) ^ (1 << (i * 7 + 3) % 64) ^ (1 << (i * 13 + 5) % 64)) for i in range(64))]
    rows.append((100, one ^ 0b1111))
    prints = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in rows], "rep long, fingerprint long")
    found = {tuple(sorted(r)) for r in simhash.close_pairs(prints.dropDuplicates(["fingerprint"])).collect()}
    assert found == {(a, b) for a, p in rows for b, q in rows if a < b and 0 < (p ^ q).bit_count() <= 3}


def _kept(rows, size=50):
    first = {}
    key = lambda i: (i is None, i or 0)
    for i, t in rows:
        b = (t or "").encode()
        for p in range(len(b) - size + 1):
            first[b[p:p + size]] = min(first.get(b[p:p + size], (True, 1)), key(i))
    for i, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for p in range(len(b) - size + 1):
            if first[b[p:p + size]] < key(i):
                gone[p:p + size] = b"\1" * size
        left = bytes(x for x, g in zip(b, gone) if not g)
        yield i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest()


def test_repeated_passages_match_brute_force(docs):
    expected = sorted(_kept(documents()), key=repr)
    for parts in (1, 20):  # one run settles all; with few rows to a run, most is left to the merge
        found = suffixes.remove_repeats(docs.repartition(parts)).withColumn("kept", F.sha2("kept", 256)).drop("text_key").collect()
        assert sorted(map(tuple, found), key=repr) == expected


def test_cutting_passages_keeps_columns_and_recounts(docs):
    table = docs.withColumn("n_chars", F.length("text"))
    found = suffixes.cut_repeats(table)
    assert found.columns == table.columns
    # Document 22 repeats document 1 but for a line feed, and goes as well.
    left = {i: n for i, n, gone, _, _ in _kept(documents()) if i is not None and n == gone and n}
    rows = found.collect()
    assert {r.doc_id for r in rows} == {i for i, _ in documents() if i not in left | {22: 0} or i == 5}
    assert all(r.text is None or r.n_chars == len(r.text) for r in rows)
    passage = documents()[12][1].split(" ")[25]
    assert sum(passage in (r.text or "") for r in rows) == 1


def test_loser_tree_orders_rows_and_tells_their_prefixes():
    rng = np.random.default_rng(1)
    for runs in (1, 2, 3, 7):
        rows = [np.array(sorted(map(bytes, rng.integers(0, 2, (rng.integers(1, 40), 8), dtype=np.uint8)))) for _ in range(runs)]
        rows = [np.array([list(x.ljust(8, b"\0")) for x in r.tolist()], dtype=np.uint8) for r in rows]
        order, shared = suffixes.merge_runs(rows, [suffixes.common_prefixes(r) for r in rows])
        merged = np.concatenate(rows)[order]
        assert list(map(bytes, merged)) == sorted(map(bytes, np.concatenate(rows)))
        assert shared[1:].tolist() == suffixes.common_prefixes(merged)[1:].tolist()


def test_touching_spans_of_a_document_become_one():
    doc_id, key = np.array([2, 1, 1, 1, 1, 2]), np.array([0, 0, 0, 0, 5, 0])
    low, high = np.array([9, 0, 20, 5, 0, 0]), np.array([12, 30, 25, 9, 4, 9])
    found = np.stack(suffixes.joined_spans(doc_id, key, low, high), axis=1)
    assert found.tolist() == [[1, 0, 0, 30], [1, 5, 0, 4], [2, 0, 0, 12]]


def test_front_coded_runs_unfold():
    width = suffixes.GRAM + 2
    rows = np.array([list(x * width)[:width] for x in (b"aaaa", b"aaab", b"aaab", b"abca", b"bbbb")], dtype=np.uint8)
    owner, place, room = np.arange(5), np.arange(5) * 70_000, np.full(5, width)
    run = suffixes.fold(owner, place, room, rows[:, :2], rows)
    found = suffixes.unfold(run["count"], run["size"], run["run"], width)
    for got, expected in zip(found, (owner, place, room, suffixes.common_prefixes(rows), rows[:, :2], rows)):
        assert (got == expected).all()


def test_empty_tables(empty):
    assert exact.find_copies(empty).count() == 0
    assert simhash.near_copies(empty).count() == 0
    assert suffixes.remove_repeats(empty).count() == 0
