"""Spelling variants, repeated runs of words and secrets, against plain versions of each."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linerecords.llm import periodic, secrets, spellings

from .made import docs, documents, empty


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v if counts[v] >= 5 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form.get(word) else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if form.get(w) else None)
            for w, n in counts.items()}


@pytest.mark.parametrize("slice_words", [1 << 14, 16])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, slice_words):
    monkeypatch.setattr(spellings, "SLICE_WORDS", slice_words)
    rng = random.Random(5)
    words = {"".join(rng.choices("abÉé", k=rng.randint(6, 9))): 5 * 6 ** rng.randint(0, 3) for _ in range(150)}
    # Many words with one beginning, one very long word, and chains of forms.
    words |= {"gleich" * 2 + "".join(rng.choices("xyz", k=4)): rng.randint(5, 200) for _ in range(60)}
    words |= {"y" * 3000: 5, "y" * 3001: 30, "kettex": 5, "kettey": 25, "kettye": 25, "kettyy": 125, "kettyyy": 700}
    counts = {w.encode().lower().decode(): 0 for w in words}
    for w, n in words.items():
        counts[w.encode().lower().decode()] += n
    rows = [(" ".join([w] * n),) for w, n in words.items()] + [(None,), ("",), ("seldom kurz kurz",)]
    found = spellings.group_spellings(spark.createDataFrame(rows, "text string").repartition(3)).collect()
    assert {r.word: tuple(r)[1:2] + tuple(r)[2:] for r in found} == _variants(counts)
    assert len(found) == len(counts)


def test_spellings_of_odd_tables(docs, empty):
    assert spellings.group_spellings(empty).count() == 0
    counts = Counter(w for _, t in documents() for w in re.findall("[a-zÀ-ÿ]{6,}", (t or "").lower()))
    found = {r.word: r.n for r in spellings.group_spellings(docs).collect()}
    assert found == {w: n for w, n in counts.items() if n >= 5}


def _runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            part = words[at:end + q]
            if len(part) >= max(6, 4 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((at, len(part), q))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _without(words: list, runs: list) -> list:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return [w for i, w in enumerate(words) if i not in gone]


def test_runs_equal_those_of_every_period():
    rng = random.Random(8)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = []
            while rng.random() < 0.8:
                part = [rng.randrange(2) for _ in range(rng.randint(1, 12))]
                words += (part * 7)[:rng.randint(1, 7 * len(part))]
            texts.append(words)
        starts = np.cumsum([0, *map(len, texts)])
        found = periodic.find_runs(np.array(sum(texts, []), dtype=np.int32), starts)
        assert found == [(i, *run) for i, words in enumerate(texts) for run in _runs(words)]


def test_periodic_runs_of_odd_tables(docs, empty):
    assert periodic.periodic_runs(empty).count() == 0
    expected = Counter()
    for doc_id, text in documents():
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words) if len(words) < 2000 else []
        expected[doc_id, tuple(runs), " ".join(_without(words, runs))] += 1
    found = Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic.periodic_runs(docs).collect())
    assert found == expected


# Credentials made up for these tests.
@pytest.mark.parametrize("text, values", [
    ('K = "Zx81!qpLm27"\npassword = K', ["Zx81!qpLm27"]),
    ('db_password: str = "hunter2-is-bad"', ["hunter2-is-bad"]),
    ('{"client_secret_value": "a8Fk2lsP0qX"}', ["a8Fk2lsP0qX"]),
    ("export DB_PWD=Tr0ub4dor3x\n", ["Tr0ub4dor3x"]),
    ('cfg["passphrase"] = "corr3ct" + "h0rse"', ["corr3ct", "h0rse"]),
    ("<password>Xk29fkQ01lz</password>", ["Xk29fkQ01lz"]),
    ("login --auth-token=Zk29fkQ01lz", ["Zk29fkQ01lz"]),
    ('conf.A = "q8W7e6R5t4"\nB = conf.A\nuser.password=B', ["q8W7e6R5t4"]),
    ("a = b\nb = a\nsecret = a", []),
    ('password = "changeme_now"[0]', []),
    ('token_count = "12345678abc"', []),
    ("The password: everything is fine. Secret: remember it.", []),
    ('password := os.getenv("DB_PASSWORD")', []),
    ("if x.pass > thing12345: pass", []),
    ('password = "${DB_PASSWORD}"', [])])
def test_named_literals(text, values):
    assert [text[s.start:s.end] for s in secrets.find_spans(text) if s.kind == secrets.NAMED] == values


def test_known_forms_stay_beside_named_literals(spark, docs, empty):
    keyword = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
    rng = random.Random(2)
    bits = ["token", "Secret", "api_key", "=", ":", " ", "'", '"', "AKIA", "AKIAQ2", "0f", "deadbeef" * 2, "Zq9x", "é", "x.y=", "\n"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 40))) for _ in range(400)] + [None, "", "ſecret=abcdefghijklmnop"]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for doc_id, spans in found.collect():
        text = texts[doc_id] or ""
        expected = [(m.start(), 0, m.end()) for m in keyword.finditer(text) if len(m[2]) >= 12]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [(s.start, secrets.KINDS.index(s.kind), s.end) for s in spans if s.kind != secrets.NAMED] == sorted(expected)
    assert secrets.find_secrets(empty).count() == 0
    assert secrets.find_secrets(docs).filter(F.size("spans") > 0).count() == 0


def test_secrets_take_time_in_proportion_to_the_text():
    for part in ("token", "secret a='b ", "password=a;a=password;", "key: '", "x.y-"):
        assert secrets.find_spans(part * 50_000) == []
