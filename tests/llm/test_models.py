"""Language identification, text scores and near embeddings."""

import random

import numpy as np
import pytest

from linerecords.llm import language, neural_lm, vectors

from .made import docs, documents, empty, prose


def _tongue(letters, seed):
    """Invented words over a set of letters."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))


def test_held_out_texts_get_their_language(spark):
    tongues = {"aa": "aeiklmn", "bb": "oustrdg", "cc": "äöüßxyz"}
    rows = [(i, _tongue(letters, 7 * i + k), lang) for i in range(30) for k, (lang, letters) in enumerate(tongues.items())]
    rows += [(90, None, "aa"), (91, "12 + 34", "bb"), (92, _tongue("aeiklmn", 1), None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(table.filter("doc_id < 20 OR doc_id >= 90"))
    assert list(profiles) == ["aa", "bb", "cc"]
    found = language.identify(table.filter("doc_id >= 20"), profiles).collect()
    truth = {(i, t): lang for i, t, lang in rows}
    assert len(found) == 33
    assert sorted(r.lang_pred for r in found if r.doc_id < 90) == sorted(["aa", "bb", "cc"] * 10)
    assert {r.doc_id: (r.lang_pred, r.score) for r in found if r.doc_id in (90, 91)} == {90: ("und", 0), 91: ("und", 0)}
    assert all(0 <= r.score <= 1 for r in found) and truth


def test_without_profiles_every_text_is_unknown(docs, empty):
    profiles = language.learn_profiles(empty.withColumnRenamed("score", "lang"))
    assert profiles == {}
    assert {r.lang_pred for r in language.identify(docs, profiles).collect()} == {"und"}


def test_scores_are_normalised_and_beat_word_frequencies(spark):
    rng = random.Random(3)
    pairs = {"ka": "lo", "lo": "mi", "mi": "tu", "tu": "ka"}

    def chain(n):
        words = [rng.choice(list(pairs))]
        while len(words) < n:
            words.append(pairs[words[-1]] if rng.random() < 0.9 else rng.choice(list(pairs)))
        return " ".join(words)

    table = spark.createDataFrame([(i, chain(40)) for i in range(60)], "doc_id long, text string")
    model, rest = neural_lm.fit(table.filter("doc_id < 50"))
    assert np.allclose((10 ** model.log10).sum(axis=1), 1, atol=1e-4)
    held = neural_lm.score(table.filter("doc_id >= 50"), model, rest).collect()
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)


def test_every_frequent_word_learns_its_neighbour(spark):
    """Made-up pairs "aN bN" of 3000 words each: after aN, bN is likely, however many pairs there are."""
    rng = random.Random(4)
    order = [k for k in range(3000) for _ in range(30)]
    rng.shuffle(order)
    table = spark.createDataFrame([(i, " ".join(f"a{k} b{k}" for k in order[i::300])) for i in range(300)],
                                  "doc_id long, text string")
    model, rest = neural_lm.fit(table)
    assert len(model.words) == 6001 and rest.isEmpty()
    before, after = (np.array([model.entry[f"{x}{k}".encode()] for k in range(3000)]) for x in "ab")
    gain = model.log10_of(before, after) - model.log10_of(before, np.roll(after, 1))
    assert (gain > 0.5).mean() > 0.95


@pytest.mark.parametrize("least", [1, neural_lm.LEAST, 400])
def test_word_frequencies_match_brute_force(docs, monkeypatch, least):
    from collections import Counter
    monkeypatch.setattr(neural_lm, "LEAST", least)
    texts = [neural_lm.tokens(t) for _, t in documents()]
    seen = Counter(w for (i, _), words in zip(documents(), texts) if (i or 0) < 40 for w in words)
    size = seen.total() + len(seen) + 1
    expected = sorted((len(w), sum(x in seen for x in w), round(sum(np.log10((seen[x] + 1) / size) for x in w), 4)) for w in texts)
    model, rest = neural_lm.fit(docs.filter("doc_id < 40 OR doc_id IS NULL"))
    found = neural_lm.score(docs, model, rest).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == expected


def test_scores_without_training_rows(docs, empty):
    model, rest = neural_lm.fit(empty)
    found = neural_lm.score(docs, model, rest).collect()
    assert len(found) == len(documents())
    assert all(np.isfinite(r.score) and r.n_known == 0 for r in found)
    assert neural_lm.score(empty, model, rest).count() == 0


def test_near_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(600, 16))
    rows[100:200] = rows[:100] + rng.normal(scale=0.05, size=(100, 16))
    rows[200:240] = rows[7]
    rows[240:260] = 3 * rows[8]
    table = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    table += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0, None] * 8), (1004, []),
              (1005, [1.0] * 3)]
    found = vectors.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")
                                 .selectExpr("*", "1 AS rep", "2 AS key")).collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    low = np.arange(600)
    for _ in range(600):
        low = np.where(close, low, 600).min(axis=1)
    expected = {i: (int(close[i].sum()) - 1, int(low[i])) for i in range(600)}
    expected |= {i: (0, i) for i in range(1000, 1006)}
    right = sum(expected[r.vec_id] == (r.n_links, r.component_id) for r in found)
    assert len(found) == len(expected) and right >= 0.99 * len(expected)


def test_no_link_is_missed_along_few_directions(spark, monkeypatch):
    """Made-up vectors of 64 dimensions that vary along three directions only."""
    monkeypatch.setattr(vectors, "BLOCK", 50)
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(800, 3)) @ np.linalg.qr(rng.normal(size=(64, 3)))[0].T
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert {r.vec_id: r.n_links for r in vectors.near_vectors(table).collect()} == dict(enumerate(expected.tolist()))


def test_no_embeddings(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.near_vectors(table).count() == 0
    assert prose(1, 3) == prose(1, 3)
