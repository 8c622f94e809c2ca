"""Made-up strings that stand for real ones."""

from itertools import product

from linerecords.operators.lookalike import lookalike_records, made_up_texts
from linerecords.plans.common import records
from linerecords.plans.textfiles import generate_lookalike_files

from .oracle import data_dir


def _made(spark, texts, seed=1):
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    return {r.text: r.made_up for r in made_up_texts(table, seed).collect()}


def test_different_texts_stay_different_as_far_as_letters_allow(spark):
    digits = "0123456789"
    texts = ["", None, "é", "a\r", *digits, *map("".join, product(digits, repeat=3)), *(f"{i:012d}" for i in range(3000))]
    texts += [chr(0x4E00 + i) for i in range(26)] + [chr(i) for i in range(33, 127)] + ["x" * 5000]
    made = _made(spark, texts + texts)
    known = {t for t in texts if t is not None}
    assert made.keys() == known and made[""] == ""
    for length in {len(t.encode()) for t in known}:
        strings = [m for t, m in made.items() if len(t.encode()) == length]
        assert all(len(m) == length and (not m or m.isascii() and m.isalpha() and m.islower()) for m in strings)
        assert len(set(strings)) == min(len(strings), 26 ** length)
    assert made == _made(spark, texts[::-1]) != _made(spark, texts, seed=2)


def test_other_columns_stay(spark):
    table = spark.createDataFrame([(1, "b", 7), (2, "b", 8), (3, "", 9), (4, None, 9)], "num long, text string, rank long")
    found = lookalike_records(table, 1).orderBy("num").collect()
    assert [(r.num, r.rank) for r in found] == [(1, 7), (2, 8), (3, 9), (4, 9)] and found[3].text is None
    assert found[0].text == found[1].text != "" == found[2].text


def test_files_keep_numbers_lengths_and_repetitions(spark):
    root = data_dir("odd")
    made = generate_lookalike_files(spark, root).toPandas()
    real = records(spark, root).toPandas()
    both = real.merge(made, on=["file_id", "line_no"], suffixes=("", "_made"))
    assert len(both) == len(real) == len(made) and (both.num == both.num_made).all()
    assert (both.text.map(lambda t: len(t.encode())) == both.text_made.str.len()).all()
    assert both.groupby("text").text_made.nunique().max() == 1


def test_a_long_text_does_not_take_the_square_of_its_length(spark):
    text = "x" * 2_000_000
    assert len(_made(spark, [text])[text]) == len(text)
