"""TF-IDF, vocabulary and word-id sequences on hand-made documents."""

from pyspark.sql import functions as F

from fabula import session
from fabula.operators import features as Fe
from fabula.operators import profile as P


def _docs(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, classical string")
    return df


def test_tfidf_example(spark):
    docs = _docs(spark, ["red red fox", "red fox", "red owl", "elk"])
    counts = Fe.doc_term_counts(Fe.term_lists(docs, "classical", "id"), "id")
    vocab = Fe.with_idf(Fe.fit_vocabulary(counts, 4, 2, 1.0), 4)
    v = {r.term: (r.term_id, round(r.idf, 6)) for r in vocab.collect()}
    assert v == {"fox": (0, 1.510826), "red": (1, 1.223144), "red fox": (2, 1.510826)}
    w = Fe.tfidf(counts, vocab, "id", ids=docs)
    first = {r.term_id: round(r.weight, 4) for r in w.where("id = 0").collect()}
    assert first == {0: 0.5077, 1: 0.6960, 2: 0.5077}
    last = w.where("id = 3").collect()
    assert len(last) == 1 and last[0].term_id is None
    norms = w.where(F.col("term_id").isNotNull()).groupBy("id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in norms.collect())


def test_max_features_ties_go_to_smaller_term(spark):
    docs = _docs(spark, ["bb aa", "aa bb", "cc"])
    counts = Fe.doc_term_counts(Fe.term_lists(docs, "classical", "id"), "id")
    vocab = Fe.fit_vocabulary(counts, 3, 1, 1.0, max_features=2)
    assert [r.term for r in vocab.orderBy("term_id").collect()] == ["aa", "bb"]


def test_word_index_and_sequences(spark):
    fit = spark.createDataFrame([(0, "b a b c")], "id long, neural string")
    index = Fe.fit_word_index(fit, "neural", "id", max_words=4)
    assert {(r.word, r.word_id) for r in index.collect()} == {("b", 2), ("a", 3)}
    docs = spark.createDataFrame([(0, "a c z b"), (1, "")], "id long, neural string")
    seqs = {r.id: r.ids for r in Fe.to_sequences(docs, index, "neural", "id", 5).collect()}
    assert seqs == {0: [3, 1, 1, 2, 0], 1: [0, 0, 0, 0, 0]}


def test_label_codes_sort_by_code_point(spark):
    df = spark.createDataFrame([(" ACTION",), ("Action",), ("horror",), ("Romance",), (None,)], "g string")
    got = [r.g for r in Fe.encode_labels(df, "g").orderBy("label_id").collect()]
    assert got == [" ACTION", "Action", "Romance", "horror"]


def scattered_words(spark):
    """Words that tie in number and differ by text and place only; d is in the text with the highest id."""
    far = 2 ** 63 - 1
    return spark.createDataFrame([(far, "d d"), (None, "z c"), (-far - 1, "b a"), (5, "e a")], "id long, neural string")


def test_top_tokens_are_counted_without_sorting_them(spark):
    top = P.top_tokens(scattered_words(spark), "neural", "id")
    assert [r.token for r in top.orderBy("rank").collect()] == ["a", "d", "z", "c", "b", "e"]
    assert "SortAggregate" not in top._jdf.queryExecution().toString()


def test_indexed_words_are_counted_without_sorting_them(spark):
    index = Fe.fit_word_index(scattered_words(spark), "neural", "id")
    assert [r.word for r in index.orderBy("word_id").collect()] == ["a", "d", "z", "c", "b", "e"]
    assert "SortAggregate" not in index._jdf.queryExecution().toString()


def test_large_vocabularies_are_looked_up_without_sorting(spark, monkeypatch):
    docs = _docs(spark, ["red red fox", "red fox", "red owl", "elk"])
    counts = Fe.doc_term_counts(Fe.term_lists(docs, "classical", "id"), "id")
    vocab = Fe.with_idf(Fe.fit_vocabulary(counts, 4, 2, 1.0), 4)
    want = sorted(Fe.known_term_counts(counts, vocab, "id").collect())
    monkeypatch.setattr(session, "BROADCAST_ROW_LIMIT", 2)
    known = Fe.known_term_counts(counts, vocab, "id")
    assert sorted(known.collect()) == want
    assert "SortMergeJoin" not in known._jdf.queryExecution().toString()
