"""Feature jobs over the plot corpus: n-grams, vocabulary, TF-IDF, label codes, sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabula import session
from fabula.functions import text as T
from fabula.operators import features as Fe
from fabula.plans.corpus import ID, LABEL, TEXT, plots


def cleaned(df: DataFrame) -> DataFrame:
    """(id, label, classical, neural) with documents hash-partitioned by id."""
    docs = session.spread(df.select(ID, LABEL, TEXT), ID)
    staged = docs.select(ID, LABEL, T.neural_text(TEXT).alias("neural"))
    return staged.select(ID, LABEL, T.classical_from_neural(F.col("neural")).alias("classical"),
                         "neural")


def term_table(df: DataFrame) -> DataFrame:
    """(id, term, count) of the classical text's n-gram terms."""
    return Fe.doc_term_counts(Fe.term_lists(df, "classical", ID), ID)


def corpus_vocabulary(docs: DataFrame, counts: DataFrame, min_df=2, max_df=0.95,
                      max_features=None) -> tuple[DataFrame, int]:
    """Vocabulary with idf over ``docs`` and the document count N."""
    n_docs = docs.count()
    vocab = Fe.fit_vocabulary(counts, n_docs, min_df, max_df, max_features)
    return session.cut_lineage(Fe.with_idf(vocab, n_docs)), n_docs


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fe.term_lists(cleaned(plots(spark, data_dir)), "classical", ID)


def fit_vocabulary(spark: SparkSession, data_dir: str, min_df: int = 2, max_df: float = 0.95,
                   max_features: int | None = None) -> DataFrame:
    docs = cleaned(plots(spark, data_dir))
    vocab, _ = corpus_vocabulary(docs, term_table(docs), min_df, max_df, max_features)
    return vocab.select("term", "term_id", "df", "total_count")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = cleaned(plots(spark, data_dir))
    counts = term_table(docs)
    vocab, _ = corpus_vocabulary(docs, counts)
    return Fe.known_term_counts(counts, vocab, ID)


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = cleaned(plots(spark, data_dir))
    counts = term_table(docs)
    vocab, _ = corpus_vocabulary(docs, counts)
    return Fe.tfidf(counts, vocab, ID, ids=docs)


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fe.encode_labels(plots(spark, data_dir), LABEL)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fe.balanced_weights(plots(spark, data_dir), LABEL)


def word_index(spark: SparkSession, data_dir: str, max_words: int = 15000) -> DataFrame:
    return Fe.fit_word_index(cleaned(plots(spark, data_dir)), "neural", ID, max_words)


def token_sequences(spark: SparkSession, data_dir: str, max_words: int = 15000,
                    max_len: int = 250) -> DataFrame:
    docs = cleaned(plots(spark, data_dir))
    index = Fe.fit_word_index(docs, "neural", ID, max_words)
    return Fe.to_sequences(docs, index, "neural", ID, max_len)


# --------------------------------------------------------------------------- reference SQL

def _term_counts_cte() -> str:
    from fabula.plans.corpus import NEURAL_SQL, STOPWORDS_SQL
    return f"""
n AS (SELECT plot_id, {NEURAL_SQL} AS neural FROM plots),
c AS (SELECT plot_id, array_to_string(list_filter(string_split(neural, ' '),
        lambda x: x <> '' AND NOT list_contains({STOPWORDS_SQL}, x)), ' ') AS classical FROM n),
w AS (SELECT plot_id, regexp_extract_all(classical, '[a-z0-9]{{2,}}') AS words FROM c),
t AS (SELECT plot_id, list_concat(words, list_transform(generate_series(1, len(words) - 1),
        lambda i: words[i] || ' ' || words[i + 1])) AS terms FROM w),
tc AS (SELECT plot_id, term, count(*) AS cnt FROM (SELECT plot_id, unnest(terms) AS term FROM t)
       GROUP BY plot_id, term),
s AS (SELECT term, count(*) AS df, sum(cnt) AS total_count FROM tc GROUP BY term),
v AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_id, df::BIGINT AS df,
             total_count::BIGINT AS total_count,
             ln((1 + (SELECT count(*) FROM plots)) / (1 + df)) + 1 AS idf
      FROM s WHERE df >= 2 AND df <= 0.95 * (SELECT count(*) FROM plots))"""


FIT_VOCABULARY_SQL = f"""
WITH {_term_counts_cte()}
SELECT term, term_id, df, total_count FROM v
"""

TFIDF_FEATURES_SQL = f"""
WITH {_term_counts_cte()},
f AS (SELECT plot_id, term_id, (1 + ln(cnt)) * idf AS raw FROM tc JOIN v USING (term)),
fn AS (SELECT plot_id, term_id, raw / sqrt(sum(raw * raw) OVER (PARTITION BY plot_id)) AS weight FROM f)
SELECT p.plot_id, fn.term_id, fn.weight FROM plots p LEFT JOIN fn USING (plot_id)
"""

NGRAM_TERMS_SQL = f"""
WITH {_term_counts_cte()}
SELECT plot_id, terms FROM t
"""

TERM_COUNTS_SQL = f"""
WITH {_term_counts_cte()}
SELECT plot_id, term_id, cnt::BIGINT AS count FROM tc JOIN v USING (term)
"""

LABEL_ENCODING_SQL = """
SELECT genre, (row_number() OVER (ORDER BY genre) - 1)::INTEGER AS label_id
FROM (SELECT DISTINCT genre FROM plots WHERE genre IS NOT NULL)
"""

CLASS_WEIGHTS_SQL = """
SELECT genre, n_class, sum(n_class) OVER () / (count(*) OVER () * n_class) AS weight
FROM (SELECT genre, count(*)::BIGINT AS n_class FROM plots WHERE genre IS NOT NULL GROUP BY genre)
"""


def _word_index_cte() -> str:
    from fabula.plans.corpus import NEURAL_SQL
    return f"""
n AS (SELECT plot_id, {NEURAL_SQL} AS neural FROM plots),
s AS (SELECT plot_id, list_filter(string_split(neural, ' '), lambda x: x <> '') AS toks FROM n),
u AS (SELECT plot_id, unnest(generate_series(1, len(toks))) AS pos, unnest(toks) AS word FROM s),
cw AS (SELECT word, count(*) AS n, min((plot_id, pos)) AS first FROM u GROUP BY word),
idx AS (SELECT word, word_id, n FROM (
          SELECT word, (row_number() OVER (ORDER BY n DESC, first) + 1)::INTEGER AS word_id,
                 n::BIGINT AS n FROM cw) WHERE word_id < 15000)"""


WORD_INDEX_SQL = f"""
WITH {_word_index_cte()}
SELECT word, word_id, n FROM idx
"""

TOKEN_SEQUENCES_SQL = f"""
WITH {_word_index_cte()},
j AS (SELECT u.plot_id, u.pos, coalesce(idx.word_id, 1) AS wid FROM u LEFT JOIN idx USING (word)
      WHERE u.pos <= 250),
a AS (SELECT plot_id, list(wid ORDER BY pos) AS ids FROM j GROUP BY plot_id)
SELECT n.plot_id,
       list_concat(coalesce(a.ids, []),
                   list_transform(generate_series(1, 250 - len(coalesce(a.ids, []))), lambda i: 0)) AS ids
FROM n LEFT JOIN a USING (plot_id)
"""
