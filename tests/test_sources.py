"""Corpus readers: suffix rules, column checks and the CSV reader's missing-value markers."""

import tempfile

import pytest

from fabula.sources import corpus as io


def test_suffix_and_columns(spark):
    base = tempfile.mkdtemp(prefix="fabula-src-")
    df = spark.createDataFrame([(1, "x", "A")], "id long, summary string, genre string")
    df.write.parquet(f"{base}/c.PQ")
    assert io.read_corpus(spark, f"{base}/c.PQ", "summary", "genre").count() == 1
    with pytest.raises(ValueError, match="suffix"):
        io.read_corpus(spark, f"{base}/c.csv", "summary", "genre")
    with pytest.raises(KeyError, match=r"\['label', 'text'\]"):
        io.read_corpus(spark, f"{base}/c.PQ", "text", "label")


def test_csv_markers_quotes_and_newlines(spark):
    base = tempfile.mkdtemp(prefix="fabula-csv-")
    rows = [(1, 'He said "hi",\nthen left', "NA"), (2, "", "Comedy"), (3, "N/A", None), (4, " x ", "n/a")]
    df = spark.createDataFrame(rows, "id long, summary string, genre string")
    io.write_csv(df.coalesce(1), f"{base}/out")
    back = io.read_corpus_csv(spark, f"{base}/out", "id long, summary string, genre string")
    got = {r.id: (r.summary, r.genre) for r in back.collect()}
    assert got == {1: ('He said "hi",\nthen left', None), 2: (None, "Comedy"), 3: (None, None),
                   4: (" x ", None)}


def test_a_large_csv_export_is_read_by_several_tasks(spark, tmp_path):
    # Made-up texts with line breaks and quotes.
    df = spark.range(50, numPartitions=1).selectExpr("id", "concat('line ', id, '\n\"quoted\", end') AS text")
    io.write_csv(df, str(tmp_path / "csv"), rows_per_file=10)
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 5
    assert sorted(io.read_corpus_csv(spark, str(tmp_path / "csv"), "id bigint, text string").collect()) == sorted(df.collect())
