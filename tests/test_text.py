"""Cleaning, word counts, sentences and extractive summaries on hand-made rows."""

from pyspark.sql import functions as F

from fabula.functions import text as T
from fabula.operators import corpus as C


def _frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, s string")


def test_cleaning_cases(spark):
    rows = [None, "The <b>Ghost</b> of Room 9!", "See https://x.io/a, or www.y.org now",
            "It's a café", "httpd &amp; http", "run run and run"]
    out = C.with_clean_columns(_frame(spark, rows), "s").orderBy("id").collect()
    assert [(r.text_clean_neural, r.text_clean_classical, r.text_word_count) for r in out] == [
        ("", "", 0),
        ("the ghost of room 9", "ghost room 9", 5),
        ("see or now", "see or now", 5),
        ("it's a caf", "it's caf", 3),
        ("amp http", "amp http", 3),
        ("run run and run", "run run run", 4),
    ]


def test_unicode_whitespace_separates_words(spark):
    text = "one two\u001cthree　four"
    r = _frame(spark, [text]).select(T.word_count("s").alias("n"), T.neural_text("s").alias("c")).first()
    assert r.n == 4 and r.c == "one two three four"


def test_switches_default_to_neural_and_capitals_vanish_without_lowercase(spark):
    df = _frame(spark, ["Big <i>Dog</i> runs"])
    r = df.select(T.clean_text("s").alias("a"), T.neural_text("s").alias("b"),
                  T.clean_text("s", lowercase=False).alias("c")).first()
    assert r.a == r.b == "big dog runs"
    assert r.c == "ig og runs"


def test_sentences(spark):
    df = _frame(spark, ["  One. Two!\nThree?  Four", "", None, "a\nb. c"])
    got = {(r.id, r.position, r.sentence) for r in C.sentences(df, "s", "id").collect()}
    assert got == {(0, 0, "One."), (0, 1, "Two!"), (0, 2, "Three?"), (0, 3, "Four"),
                   (3, 0, "a\nb."), (3, 1, "c")}


def test_ngram_terms(spark):
    df = _frame(spark, ["it's red fox", "a", ""])
    got = [r.t for r in df.select(T.ngram_terms("s").alias("t")).orderBy(F.lit(1)).collect()]
    assert sorted(map(tuple, got)) == sorted([("it", "red", "fox", "it red", "red fox"), (), ()])


def test_text_jobs_stay_in_the_jvm(spark, sf):
    from fabula.plans import corpus, models
    for job in (corpus.clean_summaries, corpus.top_words, corpus.extractive_summaries,
                models.predict_linear):
        plan = job(spark, sf)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__
