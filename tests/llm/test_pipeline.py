"""What the stages of the corpus pipeline keep, on made-up texts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .made import changed, prose


def _kept(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return sorted(r.doc_id for r in corpus_pipeline.known_language(spark, table, "").collect())


def test_short_texts_stay_and_long_noise_goes(spark):
    rows = [(i, prose(i, 100), "aa") for i in range(20)]
    noise = "".join(chr(0x4E00 + 37 * i % 20000) for i in range(400))
    rows += [(30, "Bqx.", None), (31, "W.", None), (32, noise, None), (33, "12 !", None), (34, None, None)]
    assert _kept(spark, rows) == [*range(20), 30, 31]


def test_without_labels_all_texts_with_letters_stay(spark):
    assert _kept(spark, [(1, prose(1, 100), None), (2, "Ja.", None), (3, "12 !", None)]) == [1, 2]


def test_rows_with_equal_or_no_ids_are_told_apart(spark, tmp_path):
    first, second, third = (prose(i, 100) for i in range(3))
    rows = [(1, first), (1, first), (1, second), (2, second), (None, third), (None, third), (None, first), (None, "12 !")]
    table = spark.createDataFrame([(i, t, "aa") for i, t in rows], "doc_id long, text string, lang string")
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, table, "").write.parquet(f"{tmp_path}/{name}")
        table = spark.read.parquet(f"{tmp_path}/{name}")
        if name == "exact copies":
            found = [(r.doc_id, r.text) for r in table.collect()]
            assert sorted(found, key=repr) == sorted([(1, first), (1, second), (None, third)], key=repr)
    assert table.count() == 3


@pytest.fixture
def table(spark):
    """Made-up documents: one text, a copy, a near copy, a shared passage, rows to drop; clashing column names."""
    passage = prose(70, 40)
    texts = [prose(0, 200), prose(0, 200), changed(prose(0, 200), 180), f"{prose(1, 90)} {passage}", f"{passage} {prose(2, 90)}",
             None, "", "12 !", prose(3, 3000)]
    frame = spark.createDataFrame([(i, t, "aa", "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for name in ("text_key", "row_id", "key", "part", "nth", "_rank"):
        frame = frame.withColumn(name, F.lit("x"))
    return frame


def test_all_stages_together(spark, table, tmp_path):
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Ids in the packed pieces are those of rows; the last stage has a piece of every text that stayed.
    assert len({r.doc_id for r in found}) == 4
    places = Counter()
    for r in found:
        places[r.sequence_id] += r.length
        assert r.offset + r.length <= 1024
    assert len(places) == -(-sum(places.values()) // 1024)


def test_an_empty_table_gives_an_empty_result(spark, table, tmp_path):
    table.filter("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
