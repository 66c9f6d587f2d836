"""Jobs that fit, load, apply and evaluate linear genre models.

Exported models are the tables ``model_vocab`` and ``model_weights``;
fitted models come out in the same shape, so every scorer works on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabula import session
from fabula.functions.lexicons import GENRES
from fabula.operators import evaluate as E
from fabula.operators import features as Fe
from fabula.operators import linear as L
from fabula.plans import corpus as corpus_sql
from fabula.plans.corpus import ID, LABEL, plots
from fabula.plans.features import cleaned, corpus_vocabulary, term_table
from fabula.sources.corpus import written_table

LINEAR_MODELS = ["naive_bayes", "logistic_regression", "linear_svm"]
ALL_MODELS = LINEAR_MODELS + ["lstm"]


# --------------------------------------------------------------------------- exported models

def model_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The exported (vocabulary, weights) tables, duplicates removed."""
    vocab = spark.read.parquet(f"{data_dir}/model_vocab.parquet").dropDuplicates(["model", "term"])
    weights = spark.read.parquet(f"{data_dir}/model_weights.parquet") \
        .dropDuplicates(["model", "genre", "term"])
    return vocab, weights


def complete_models(vocab: DataFrame, weights: DataFrame) -> DataFrame:
    """(model, n_genres, n_terms, n_weights) of models complete enough to score with."""
    w = weights.groupBy("model").agg(
        F.count_distinct("genre").alias("n_genres"),
        F.count_distinct(F.when(F.col("term").isNull(), F.col("genre"))).alias("_with_icpt"),
        F.count_if(F.col("term").isNotNull()).alias("n_weights"))
    v = vocab.groupBy("model").agg(F.count_distinct("term").alias("n_terms"))
    return w.join(v, "model").where(F.col("n_genres") == F.col("_with_icpt")).select(
        "model", F.col("n_genres").cast("int"), F.col("n_terms").cast("bigint"),
        F.col("n_weights").cast("bigint"))


def saved_model_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_models(*model_tables(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    vocab, weights = model_tables(spark, data_dir)
    ok = complete_models(vocab, weights).select("model")
    vocab = vocab.join(F.broadcast(ok), "model", "left_semi")
    weights = weights.join(F.broadcast(ok), "model", "left_semi")
    docs = cleaned(plots(spark, data_dir))
    scores = L.linear_scores(term_table(docs), docs.select(ID), vocab, weights, ID)
    return scores, docs


def predict_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, _ = _scores(spark, data_dir)
    return L.argmax_class(scores, ID)


def predict_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, _ = _scores(spark, data_dir)
    return L.class_probabilities(scores, ID)


def vote(cols) -> F.Column:
    """(vote, votes): most frequent non-null value, ties to the earliest column's value."""
    arr = F.array(*[F.col(c) for c in cols])
    tally = F.transform(arr, lambda v, i: F.struct(
        F.size(F.filter(arr, lambda u: u == v)).alias("n"), (-i).alias("neg_pos"), v.alias("label")))
    best = F.array_max(F.filter(tally, lambda t: t["label"].isNotNull()))
    return F.struct(best["label"].alias("vote"), F.coalesce(best["n"], F.lit(0)).cast("int").alias("votes"))


def score_corpus_ensemble(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Predictions of all exported linear models and their vote, written as a table and returned."""
    preds = predict_linear(spark, data_dir)
    wide = preds.groupBy(ID).pivot("model", LINEAR_MODELS).agg(F.first("prediction"))
    cols = [f"{m}_prediction" for m in LINEAR_MODELS]
    wide = wide.select(ID, *[F.col(m).alias(c) for m, c in zip(LINEAR_MODELS, cols)])
    v = vote(cols)
    agree = F.coalesce((F.col(cols[0]) == F.col(cols[1])) & (F.col(cols[1]) == F.col(cols[2])),
                       F.lit(False))
    scored = wide.select(ID, *cols, v["vote"].alias("vote"), v["votes"].alias("votes"),
                         agree.alias("agree"))
    return written_table(scored, f"{output_dir or session.output_dir(spark, 'score_corpus')}/scored_corpus")


# --------------------------------------------------------------------------- fitting

def in_domain_features(spark: SparkSession, data_dir: str):
    """Training frame over in-domain plots: docs, TF-IDF rows, vocabulary, N."""
    docs = cleaned(plots(spark, data_dir).where(F.col(LABEL).isin(GENRES)))
    counts = term_table(docs)
    vocab, n_docs = corpus_vocabulary(docs, counts)
    weights = Fe.tfidf(counts, vocab, ID, ids=docs)
    return docs, weights, vocab


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, weights, vocab = in_domain_features(spark, data_dir)
    return L.naive_bayes(weights, docs.select(ID, LABEL), vocab, ID, LABEL, GENRES)


def training_vectors(docs: DataFrame, weights: DataFrame, vocab: DataFrame, classes,
                      max_rows: int = 2_000_000):
    """Labelled vectors for an iterative fit, and the number of terms.

    A fit sees about ``max_rows`` documents at most, drawn by a hash of their
    id; the vocabulary still comes from all of them.
    """
    share = min(1.0, max_rows / max(1, docs.count()))
    docs = docs.where(F.pmod(F.xxhash64(F.lit("fit"), ID), F.lit(1_000_000)) < share * 1_000_000)
    n_terms = vocab.count()
    codes = docs.sparkSession.createDataFrame([(c, i) for i, c in enumerate(classes)],
                                              f"{LABEL} string, label_id int")
    cw = Fe.balanced_weights(docs, LABEL).select(LABEL, F.col("weight").alias("w"))
    vecs = L.sparse_vectors(weights, ID, n_terms)
    data = docs.select(ID, LABEL).join(F.broadcast(codes), LABEL).join(F.broadcast(cw), LABEL) \
        .join(vecs, ID).select(F.col("label_id").cast("double"), "w", "features")
    return session.sized_partitions(data), n_terms


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, weights, vocab = in_domain_features(spark, data_dir)
    data, n_terms = training_vectors(docs, weights, vocab, GENRES)
    return L.logistic_regression(data, n_terms, GENRES, vocab, LABEL)


def fit_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, weights, vocab = in_domain_features(spark, data_dir)
    data, n_terms = training_vectors(docs, weights, vocab, GENRES)
    return L.linear_svm(data, n_terms, GENRES, vocab, LABEL)


# --------------------------------------------------------------------------- exported predictions

def prediction_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The exported predictions of the linear models and of the sequence model."""
    return (spark.read.parquet(f"{data_dir}/baseline_predictions.parquet"),
            spark.read.parquet(f"{data_dir}/lstm_predictions.parquet"))


def joined_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear models' rows with the sequence model's prediction: all four columns, whichever table is empty."""
    base, lstm = prediction_tables(spark, data_dir)
    return base.join(lstm.select(ID, "lstm_prediction"), ID, "left")


def merge_prediction_tables(base: DataFrame, lstm: DataFrame, on=ID) -> DataFrame:
    """Left join of the sequence predictions onto the linear ones; an empty side yields the other."""
    if lstm.isEmpty():
        return base
    if base.isEmpty():
        return lstm
    right = lstm.select(on, "lstm_prediction")
    return base.join(right, on, "left")


def merge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_prediction_tables(*prediction_tables(spark, data_dir))


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = joined_predictions(spark, data_dir)
    v = vote([f"{m}_prediction" for m in ALL_MODELS])
    return merged.select(ID, v["vote"].alias("vote"), v["votes"].alias("votes"),
                         F.lit(len(ALL_MODELS)).alias("n_models"))


def long_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, truth, prediction) evaluation rows of all four exported models."""
    base, lstm = prediction_tables(spark, data_dir)
    linear = base.select(F.col(LABEL).alias("truth"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(f"{m}_prediction").alias("prediction"))
        for m in LINEAR_MODELS])).alias("p")).select("p.model", "truth", "p.prediction")
    seq = lstm.select(F.lit("lstm").alias("model"), F.col(LABEL).alias("truth"),
                      F.col("lstm_prediction").alias("prediction"))
    return linear.unionByName(seq)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_matrix(long_predictions(spark, data_dir), GENRES, ALL_MODELS)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.class_report(long_predictions(spark, data_dir), GENRES, ALL_MODELS)


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.overall_metrics(long_predictions(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.leaderboard(E.overall_metrics(long_predictions(spark, data_dir)).drop("n"))


def f1_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    report = E.class_report(long_predictions(spark, data_dir), GENRES, ALL_MODELS)
    return E.f1_grid(report, GENRES, ALL_MODELS)


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = spark.read.parquet(f"{data_dir}/training_history.parquet").dropDuplicates()
    scored = hist.where(F.col("val_accuracy").isNotNull())
    return scored.groupBy("run_id").agg(
        F.first("model").alias("model"),
        F.max_by("epoch", F.struct(F.col("val_accuracy"), -F.col("epoch"))).alias("best_epoch"),
        F.max("val_accuracy").alias("best_val_accuracy"))


# --------------------------------------------------------------------------- reference SQL

_LONG_PREDICTIONS_SQL = """
SELECT 'naive_bayes' AS model, genre AS truth, naive_bayes_prediction AS prediction FROM baseline_predictions
UNION ALL SELECT 'logistic_regression', genre, logistic_regression_prediction FROM baseline_predictions
UNION ALL SELECT 'linear_svm', genre, linear_svm_prediction FROM baseline_predictions
UNION ALL SELECT 'lstm', genre, lstm_prediction FROM lstm_predictions
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({_LONG_PREDICTIONS_SQL}),
m AS (SELECT DISTINCT model FROM p),
l AS (SELECT unnest(['Action', 'Comedy', 'Horror', 'Romance']) AS label)
SELECT m.model, a.label AS actual, b.label AS predicted,
       (SELECT count(*) FROM p WHERE p.model = m.model AND p.truth = a.label
                                 AND p.prediction = b.label)::BIGINT AS n
FROM m, l a, l b
"""

OVERALL_METRICS_SQL = f"""
WITH p AS ({_LONG_PREDICTIONS_SQL}),
labels AS (SELECT DISTINCT model, truth AS label FROM p WHERE truth IS NOT NULL
           UNION SELECT DISTINCT model, prediction FROM p WHERE prediction IS NOT NULL),
per AS (SELECT l.model, l.label,
               count(*) FILTER (WHERE p.truth = l.label AND p.prediction = l.label) AS tp,
               count(*) FILTER (WHERE p.prediction = l.label) AS pred,
               count(*) FILTER (WHERE p.truth = l.label) AS support
        FROM labels l JOIN p ON p.model = l.model GROUP BY l.model, l.label),
prf AS (SELECT model, label, support,
               CASE WHEN pred = 0 THEN 0 ELSE tp / pred END AS pr,
               CASE WHEN support = 0 THEN 0 ELSE tp / support END AS rc FROM per),
f AS (SELECT model, support, CASE WHEN pr + rc = 0 THEN 0 ELSE 2 * pr * rc / (pr + rc) END AS f1 FROM prf),
agg AS (SELECT model, avg(f1) AS macro_f1, sum(f1 * support) / sum(support) AS weighted_f1
        FROM f GROUP BY model)
SELECT p.model, count(*)::BIGINT AS n,
       (count(*) FILTER (WHERE p.truth = p.prediction)) / count(*) AS accuracy,
       agg.macro_f1, agg.weighted_f1
FROM p JOIN agg USING (model) GROUP BY p.model, agg.macro_f1, agg.weighted_f1
"""

MERGE_PREDICTIONS_SQL = """
SELECT b.plot_id, b.summary, b.genre, b.naive_bayes_prediction, b.logistic_regression_prediction,
       b.linear_svm_prediction, l.lstm_prediction
FROM baseline_predictions b LEFT JOIN lstm_predictions l USING (plot_id)
"""

BEST_EPOCH_SQL = """
WITH h AS (SELECT DISTINCT * FROM training_history WHERE val_accuracy IS NOT NULL),
b AS (SELECT run_id, max(val_accuracy) AS best FROM h GROUP BY run_id)
SELECT h.run_id, any_value(h.model) AS model, min(h.epoch)::INTEGER AS best_epoch,
       any_value(b.best) AS best_val_accuracy
FROM h JOIN b ON h.run_id = b.run_id AND h.val_accuracy = b.best GROUP BY h.run_id
"""

SAVED_MODEL_INVENTORY_SQL = """
WITH w AS (SELECT model, count(DISTINCT genre) AS n_genres,
                  count(DISTINCT genre) FILTER (WHERE term IS NULL) AS with_icpt,
                  count(*) FILTER (WHERE term IS NOT NULL) AS n_weights
           FROM (SELECT DISTINCT model, genre, term, weight FROM model_weights) GROUP BY model),
v AS (SELECT model, count(DISTINCT term) AS n_terms FROM model_vocab GROUP BY model)
SELECT w.model, n_genres::INTEGER AS n_genres, n_terms::BIGINT AS n_terms, n_weights::BIGINT AS n_weights
FROM w JOIN v USING (model) WHERE n_genres = with_icpt
"""

_LINEAR_SCORES_CTE = """
n AS (SELECT plot_id, {neural} AS neural FROM plots),
c AS (SELECT plot_id, array_to_string(list_filter(string_split(neural, ' '),
        lambda x: x <> '' AND NOT list_contains({stopwords}, x)), ' ') AS classical FROM n),
w AS (SELECT plot_id, regexp_extract_all(classical, '[a-z0-9]{{2,}}') AS words FROM c),
t AS (SELECT plot_id, list_concat(words, list_transform(generate_series(1, len(words) - 1),
        lambda i: words[i] || ' ' || words[i + 1])) AS terms FROM w),
tc AS (SELECT plot_id, term, count(*) AS cnt FROM (SELECT plot_id, unnest(terms) AS term FROM t)
       GROUP BY plot_id, term),
v AS (SELECT DISTINCT model, term, idf FROM model_vocab),
ww AS (SELECT DISTINCT model, genre, term, weight FROM model_weights),
f AS (SELECT tc.plot_id, v.model, tc.term, (1 + ln(cnt)) * idf AS raw FROM tc JOIN v USING (term)),
fn AS (SELECT plot_id, model, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY plot_id, model)) AS x
       FROM f),
dots AS (SELECT plot_id, fn.model, genre, sum(x * weight) AS s
         FROM fn JOIN ww ON fn.model = ww.model AND fn.term = ww.term GROUP BY plot_id, fn.model, genre),
base AS (SELECT p.plot_id, i.model, i.genre, i.weight AS icpt
         FROM plots p, (SELECT model, genre, weight FROM ww WHERE term IS NULL) i),
sc AS (SELECT base.plot_id, base.model, base.genre, icpt + coalesce(s, 0) AS score
       FROM base LEFT JOIN dots USING (plot_id, model, genre)),
pred AS (SELECT plot_id, model, arg_min(genre, (-round(score, 10), genre)) AS prediction
         FROM sc GROUP BY plot_id, model)""".format(neural=corpus_sql.NEURAL_SQL,
                                                    stopwords=corpus_sql.STOPWORDS_SQL)

PREDICT_LINEAR_SQL = f"""
WITH {_LINEAR_SCORES_CTE}
SELECT plot_id, model, prediction FROM pred
"""

PREDICT_PROBABILITIES_SQL = f"""
WITH {_LINEAR_SCORES_CTE},
e AS (SELECT plot_id, model, genre,
             exp(score - max(score) OVER (PARTITION BY plot_id, model)) AS ex FROM sc)
SELECT e.plot_id, e.model, e.genre,
       CASE WHEN e.model = 'linear_svm' THEN CASE WHEN e.genre = pred.prediction THEN 1.0 ELSE 0.0 END
            ELSE ex / sum(ex) OVER (PARTITION BY e.plot_id, e.model) END AS probability
FROM e JOIN pred USING (plot_id, model)
"""

SCORE_CORPUS_ENSEMBLE_SQL = f"""
WITH {_LINEAR_SCORES_CTE},
wide AS (SELECT plot_id,
                max(prediction) FILTER (WHERE model = 'naive_bayes') AS naive_bayes_prediction,
                max(prediction) FILTER (WHERE model = 'logistic_regression') AS logistic_regression_prediction,
                max(prediction) FILTER (WHERE model = 'linear_svm') AS linear_svm_prediction
         FROM pred GROUP BY plot_id),
u AS (SELECT plot_id, unnest([naive_bayes_prediction, logistic_regression_prediction,
                              linear_svm_prediction]) AS label, unnest([1, 2, 3]) AS pos FROM wide),
cnt AS (SELECT plot_id, label, count(*) AS n, min(pos) AS first FROM u WHERE label IS NOT NULL
        GROUP BY plot_id, label),
vt AS (SELECT plot_id, arg_max(label, (n, -first)) AS vote, max(n) AS votes FROM cnt GROUP BY plot_id)
SELECT wide.plot_id, naive_bayes_prediction, logistic_regression_prediction, linear_svm_prediction,
       vt.vote, coalesce(vt.votes, 0)::INTEGER AS votes,
       coalesce(naive_bayes_prediction = logistic_regression_prediction
                AND logistic_regression_prediction = linear_svm_prediction, false) AS agree
FROM wide LEFT JOIN vt USING (plot_id)
"""

MAJORITY_VOTE_SQL = """
WITH m AS (SELECT b.plot_id, [b.naive_bayes_prediction, b.logistic_regression_prediction,
                              b.linear_svm_prediction, l.lstm_prediction] AS p
           FROM baseline_predictions b LEFT JOIN lstm_predictions l USING (plot_id)),
u AS (SELECT plot_id, unnest(p) AS label, unnest(generate_series(1, 4)) AS pos FROM m),
c AS (SELECT plot_id, label, count(*) AS n, min(pos) AS first FROM u WHERE label IS NOT NULL
      GROUP BY plot_id, label)
SELECT m.plot_id, arg_max(c.label, (c.n, -c.first)) AS vote, coalesce(max(c.n), 0)::INTEGER AS votes,
       4 AS n_models
FROM m LEFT JOIN c USING (plot_id) GROUP BY m.plot_id
"""

CLASS_REPORT_SQL = f"""
WITH p AS ({_LONG_PREDICTIONS_SQL}),
l AS (SELECT m.model, x.label FROM (SELECT DISTINCT model FROM p) m,
      (SELECT unnest(['Action', 'Comedy', 'Horror', 'Romance']) AS label) x),
per AS (SELECT l.model, l.label,
               count(*) FILTER (WHERE p.truth = l.label AND p.prediction = l.label) AS tp,
               count(*) FILTER (WHERE p.prediction = l.label) AS pred,
               count(*) FILTER (WHERE p.truth = l.label) AS support
        FROM l JOIN p ON p.model = l.model GROUP BY l.model, l.label),
prf AS (SELECT model, label, support, CASE WHEN pred = 0 THEN 0 ELSE tp / pred END AS precision,
               CASE WHEN support = 0 THEN 0 ELSE tp / support END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM prf)
SELECT model, label, precision, recall, f1, support::BIGINT AS support FROM f
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM f GROUP BY model
UNION ALL
SELECT model, 'weighted avg',
       CASE WHEN sum(support) = 0 THEN 0 ELSE sum(precision * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0 ELSE sum(recall * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0 ELSE sum(f1 * support) / sum(support) END,
       sum(support)::BIGINT FROM f GROUP BY model
"""

F1_BY_LABEL_SQL = f"""
WITH r AS ({CLASS_REPORT_SQL})
SELECT label,
       round_even(max(f1) FILTER (WHERE model = 'naive_bayes'), 3) AS naive_bayes,
       round_even(max(f1) FILTER (WHERE model = 'logistic_regression'), 3) AS logistic_regression,
       round_even(max(f1) FILTER (WHERE model = 'linear_svm'), 3) AS linear_svm,
       round_even(max(f1) FILTER (WHERE model = 'lstm'), 3) AS lstm
FROM r WHERE label IN ('Action', 'Comedy', 'Horror', 'Romance') GROUP BY label
"""

COMPARE_MODELS_SQL = f"""
WITH m AS ({OVERALL_METRICS_SQL})
SELECT CAST(row_number() OVER (ORDER BY accuracy DESC, macro_f1 DESC, model) AS INTEGER) AS rank,
       model, accuracy, macro_f1, weighted_f1, CAST(NULL AS DOUBLE) AS validation_accuracy
FROM m
"""

FIT_NAIVE_BAYES_SQL = """
WITH ind AS (SELECT * FROM plots WHERE genre IN ('Action', 'Comedy', 'Horror', 'Romance')),
n AS (SELECT plot_id, genre, {neural} AS neural FROM ind),
c AS (SELECT plot_id, genre, array_to_string(list_filter(string_split(neural, ' '),
        lambda x: x <> '' AND NOT list_contains({stopwords}, x)), ' ') AS classical FROM n),
w AS (SELECT plot_id, genre, regexp_extract_all(classical, '[a-z0-9]{{2,}}') AS words FROM c),
t AS (SELECT plot_id, genre, list_concat(words, list_transform(generate_series(1, len(words) - 1),
        lambda i: words[i] || ' ' || words[i + 1])) AS terms FROM w),
tc AS (SELECT plot_id, genre, term, count(*) AS cnt FROM (SELECT plot_id, genre, unnest(terms) AS term FROM t)
       GROUP BY plot_id, genre, term),
s AS (SELECT term, count(*) AS df FROM tc GROUP BY term),
v AS (SELECT term, ln((1 + (SELECT count(*) FROM ind)) / (1 + df)) + 1 AS idf FROM s
      WHERE df >= 2 AND df <= 0.95 * (SELECT count(*) FROM ind)),
f AS (SELECT plot_id, genre, term, (1 + ln(cnt)) * idf AS raw FROM tc JOIN v USING (term)),
fn AS (SELECT plot_id, genre, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY plot_id)) AS x FROM f),
sc AS (SELECT genre, term, sum(x) AS s FROM fn GROUP BY genre, term),
tot AS (SELECT genre, sum(s) AS tot FROM sc GROUP BY genre),
g AS (SELECT DISTINCT genre FROM ind),
grid AS (SELECT g.genre, v.term FROM g, v)
SELECT grid.genre, grid.term,
       ln((coalesce(sc.s, 0) + 1) / (tot.tot + (SELECT count(*) FROM v))) AS weight
FROM grid JOIN tot USING (genre) LEFT JOIN sc USING (genre, term)
UNION ALL
SELECT genre, CAST(NULL AS VARCHAR), ln(count(*) / (SELECT count(*) FROM ind)) FROM ind GROUP BY genre
""".format(neural=corpus_sql.NEURAL_SQL, stopwords=corpus_sql.STOPWORDS_SQL)
