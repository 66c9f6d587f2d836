"""Jobs that write tables and reports, and jobs that sample: their results, read back."""

import json

from fabula.functions.lexicons import GENRES
from fabula.plans import corpus, models, training


def keyed(rows, *columns):
    return {tuple(r[c] for c in columns): r for r in rows}


def report(spark, path):
    return json.loads(spark.read.text(path).first()["value"])


def test_prepared_corpus_and_its_tables(spark, sf, tmp_path):
    rows = training.prepare_corpus(spark, sf, str(tmp_path)).collect()
    source = {r["plot_id"]: r["genre"] for r in corpus.plots(spark, sf).select("plot_id", "genre").collect()}
    split = {r["plot_id"]: r["split"] for r in rows}
    assert len(rows) == len(split) == len(source)
    assert all((split[i] is None) == (source[i] not in GENRES) for i in source)
    written = spark.read.parquet(f"{tmp_path}/splits").select("plot_id", "split").collect()
    assert {r["plot_id"]: r["split"] for r in written} == {i: s for i, s in split.items() if s}
    aside = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert {r["plot_id"] for r in aside} == {i for i, s in split.items() if s is None}
    assert spark.read.parquet(f"{tmp_path}/enriched_corpus").count() == len(source)
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 20


def test_written_tables_are_the_returned_rows(spark, sf, tmp_path):
    for job, name, key in ((corpus.length_by_label, "word_count_by_genre", "genre"),
                           (corpus.summarize_examples, "sample_summaries", "plot_id"),
                           (corpus.summaries_by_label, "sample_summaries", "plot_id")):
        out = str(tmp_path / job.__name__)
        rows = job(spark, sf, output_dir=out).collect()
        assert rows
        assert keyed(rows, key) == keyed(spark.read.parquet(f"{out}/{name}").collect(), key)


def test_profile_report_is_written(spark, sf, tmp_path):
    row = corpus.corpus_profile(spark, sf, str(tmp_path)).first()
    profile = report(spark, f"{tmp_path}/profile")
    assert {k: profile[k] for k in ("rows", "duplicate_rows", "column_names")} == {
        k: row[k] for k in ("rows", "duplicate_rows", "column_names")}
    assert profile["text_length"]["max"] == row["wc_max"] and len(profile["top_words"]) == 30


def test_summaries_by_label_are_shorter_than_their_plots(spark, sf, tmp_path):
    rows = corpus.summaries_by_label(spark, sf, n=4, output_dir=str(tmp_path)).collect()
    assert all(r["summary_words"] <= r["original_words"] and len(r["original"]) <= 300 for r in rows)
    assert set(GENRES) <= {r["genre"] for r in rows}


def test_samples_have_distinct_rows_and_repeat(spark, sf):
    source = corpus.plots(spark, sf).groupBy("genre").count().where("genre is not null").collect()
    for seed in (1, 2):
        rows = corpus.sample_rows(spark, sf, 7, seed).collect()
        assert len({r["plot_id"] for r in rows}) == 7
        assert keyed(rows, "plot_id") == keyed(corpus.sample_rows(spark, sf, 7, seed).collect(), "plot_id")
    picked = corpus.sample_per_label(spark, sf, 3).collect()
    assert len({r["plot_id"] for r in picked}) == len(picked) == sum(min(3, r["count"]) for r in source)


def test_cleaning_examples_show_each_version_of_a_plot(spark, sf):
    rows = corpus.cleaning_examples(spark, sf, n=5).collect()
    clean = keyed(corpus.clean_summaries(spark, sf).collect(), "plot_id")
    assert len(rows) == 5
    for r in rows:
        whole = clean[(r["plot_id"],)]
        assert r["classical"] == whole["text_clean_classical"][:350]
        assert r["neural"] == whole["text_clean_neural"][:350]


def test_scored_corpus_is_written(spark, data_root, tmp_path):
    rows = models.score_corpus_ensemble(spark, f"{data_root}/sf0.001", str(tmp_path)).collect()
    folders = [p for p in tmp_path.iterdir() if p.is_dir()]
    assert len(folders) == 1
    assert keyed(rows, "plot_id") == keyed(spark.read.parquet(str(folders[0])).collect(), "plot_id")
