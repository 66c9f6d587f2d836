"""Jobs that compare and combine models, score with a saved bundle, and the corpus cube."""

import numpy as np
from pyspark.sql import functions as F
from fabula.plans import corpus, training
from tests.compare import rows_of_duck


def test_cube_counts_plots_exactly_and_words_within_five_percent(spark, sf, duck):
    got = {tuple(r)[:4]: (r.n, r.distinct_words) for r in corpus.corpus_cube(spark, sf).collect()}
    wanted = {r[:4]: r[4:] for r in rows_of_duck(duck, corpus.CORPUS_CUBE_SQL)}
    assert got.keys() == wanted.keys()
    for key, (n, words) in wanted.items():
        assert got[key][0] == n and abs(got[key][1] - words) <= 0.05 * words, key


def test_cube_of_no_plots_is_empty(spark, sf, tmp_path):
    spark.read.parquet(f"{sf}/plots.parquet").limit(0).write.parquet(str(tmp_path / "plots.parquet"))
    assert corpus.corpus_cube(spark, str(tmp_path)).count() == 0


def test_tuning_agrees_with_the_baselines(spark, sf, tmp_path):
    rows = training.tune_text_features(spark, sf, str(tmp_path / "tuned")).collect()
    assert {(r.model, r.ngram_max) for r in rows} == {(m, n) for m in training.LINEAR_MODELS for n in (1, 2)}
    best = [r for r in rows if r.selected]
    assert len(best) == 1 and best[0].validation_accuracy == max(r.validation_accuracy for r in rows)
    assert [r.test_accuracy is None for r in rows] == [not r.selected for r in rows]
    assert len({(r.ngram_max, r.n_terms) for r in rows}) == 2
    board = {r.model: r for r in training.train_linear_baselines(spark, sf, str(tmp_path / "baselines")).collect()}
    for r in rows:
        if r.ngram_max == 2:
            assert r.validation_accuracy == board[r.model].validation_accuracy
    share = spark.read.parquet(str(tmp_path / "baselines/test_predictions")).groupBy("genre").count().agg(
        F.max("count") / F.sum("count")).first()[0]
    assert board["logistic_regression"].accuracy > share and board["linear_svm"].accuracy > share
    assert spark.read.parquet(str(tmp_path / "tuned/selected_model/vocab")).count() == best[0].n_terms
