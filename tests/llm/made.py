"""Small tables made up for these tests, with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vor", "el", "ni", "dra", "os", "pe"]


def prose(seed: int, words: int) -> str:
    """Invented prose."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def changed(text: str, every: int) -> str:
    """A near copy: one word in `every` replaced."""
    return " ".join("ANDER" if i % every == every // 2 else w for i, w in enumerate(text.split(" ")))


def documents() -> list[tuple]:
    """(doc_id, text): copies, near copies, shared passages and odd rows."""
    base = [prose(i, 120) for i in range(8)]
    passage = prose(99, 30)
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(20, base[0]), (21, base[0].replace(" ", "  ")), (22, base[1] + "\n"), (23, changed(base[2], 40))]
    rows += [(30 + i, f"{prose(200 + i, 20)} {passage} {prose(300 + i, 20)}") for i in range(5)]
    rows += [(40, None), (41, ""), (42, None), (43, " \t\n"), (44, "Zu kurz"), (45, "é漢😀\u0000 ▁ x"),
             (46, "ab " * 700), (47, "ab " * 500), (48, prose(7, 9000)), (49, "1234 !!")]
    rows += [(None, base[3]), (None, prose(400, 50)), (5, base[5])]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    """`documents` with further columns whose names the operators use inside."""
    frame = spark.createDataFrame(documents(), "doc_id long, text string").repartition(3)
    for name in ("rep", "n", "body", "digest", "text_key", "grams", "row", "token", "_rank", "score", "kept"):
        frame = frame.withColumn(name, F.lit("x"))
    return frame


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")
