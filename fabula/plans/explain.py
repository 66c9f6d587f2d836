"""Explanation jobs: disagreements between exported models, evidence, cases, top features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabula import session
from fabula.functions.lexicons import GENRES
from fabula.operators import evaluate as E
from fabula.operators import explain as X
from fabula.plans import sequence
from fabula.plans.corpus import ID, LABEL, TEXT
from fabula.plans.models import ALL_MODELS, joined_predictions, model_tables
from fabula.sources.corpus import write_table

PRED_COLS = [f"{m}_prediction" for m in ALL_MODELS]


def disagreement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.disagreements(joined_predictions(spark, data_dir), PRED_COLS, LABEL)


def explain_models(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   bundle: str | None = None) -> DataFrame:
    """Disagreement rows; also writes top features, the ordered disagreement table and case report.

    Given the path of a complete saved sequence model, writes its most salient words by genre too.
    """
    out = output_dir or session.output_dir(spark, "explain_models")
    dis = disagreement_rows(spark, data_dir)
    _, weights = model_tables(spark, data_dir)
    top = X.top_terms(weights, 15)
    write_table(top, f"{out}/top_features", partition_by=["model"])
    ordered = dis.orderBy(F.col("num_unique_predictions").desc(), F.col("all_wrong").desc(), ID)
    write_table(ordered, f"{out}/disagreements")
    ev = X.case_evidence(dis, PRED_COLS, TEXT, ID)
    cases = X.case_rows(dis, ev, PRED_COLS, ALL_MODELS, LABEL, TEXT, ID)
    X.case_markdown(cases).coalesce(1).orderBy("case").select("value") \
        .write.mode("overwrite").text(f"{out}/case_report")
    model = sequence.load_bundle(spark, bundle)
    if model:
        seqs, _ = sequence.sequence_inputs(spark, data_dir, max_len=model.config["max_len"], index=model.index)
        write_table(sequence.top_salient_words(model, seqs), f"{out}/saliency_by_label")
    return dis


def disagreement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = joined_predictions(spark, data_dir)
    return X.disagreement_stats(merged, X.disagreements(merged, PRED_COLS, LABEL))


def disagreement_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    dis = disagreement_rows(spark, data_dir)
    long = dis.select(F.col(LABEL).alias("truth"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(c).alias("prediction"))
        for m, c in zip(ALL_MODELS, PRED_COLS)])).alias("p")).select("p.model", "truth", "p.prediction")
    return E.confusion_matrix(long, GENRES, ALL_MODELS).select(
        "model", "actual", "predicted",
        F.when(F.col("actual") == F.col("predicted"), F.lit(0))
        .otherwise(F.col("n")).cast("bigint").alias("n"))


def keyword_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.keyword_evidence(disagreement_rows(spark, data_dir), PRED_COLS, TEXT, ID)


def case_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    dis = disagreement_rows(spark, data_dir)
    ev = X.case_evidence(dis, PRED_COLS, TEXT, ID)
    cases = X.case_rows(dis, ev, PRED_COLS, ALL_MODELS, LABEL, TEXT, ID)
    out = output_dir or session.output_dir(spark, "case_report")
    X.case_markdown(cases).coalesce(1).orderBy("case").select("value") \
        .write.mode("overwrite").text(f"{out}/case_report")
    return cases


def top_features(spark: SparkSession, data_dir: str, n: int = 15,
                 output_dir: str | None = None) -> DataFrame:
    _, weights = model_tables(spark, data_dir)
    top = X.top_terms(weights, n)
    out = output_dir or session.output_dir(spark, "top_features")
    write_table(top, f"{out}/top_features", partition_by=["model"])
    return top


def feature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    _, weights = model_tables(spark, data_dir)
    return X.feature_grid(X.top_terms(weights, 5), GENRES, 5)


def cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    _, weights = model_tables(spark, data_dir)
    return X.cloud_weights(X.top_terms(weights, 15))


# --------------------------------------------------------------------------- reference SQL

TOP_FEATURES_SQL = """
SELECT model, genre, rank::INTEGER AS rank, term, score FROM (
  SELECT model, genre, term, weight AS score,
         row_number() OVER (PARTITION BY model, genre ORDER BY weight DESC, term) AS rank
  FROM (SELECT DISTINCT model, genre, term, weight FROM model_weights) WHERE term IS NOT NULL)
WHERE rank <= 15
"""

DISAGREEMENT_STATS_SQL = """
WITH m AS (SELECT b.*, l.lstm_prediction FROM baseline_predictions b
           LEFT JOIN lstm_predictions l USING (plot_id)),
d AS (SELECT *, len(list_distinct(list_filter([naive_bayes_prediction, logistic_regression_prediction,
                                                linear_svm_prediction, lstm_prediction],
                                               lambda x: x IS NOT NULL))) AS u,
             coalesce(naive_bayes_prediction <> genre, true) AND
             coalesce(logistic_regression_prediction <> genre, true) AND
             coalesce(linear_svm_prediction <> genre, true) AND
             coalesce(lstm_prediction <> genre, true) AS all_wrong
      FROM m)
SELECT (SELECT count(*) FROM m)::BIGINT AS total,
       count(*)::BIGINT AS disagreements,
       CASE WHEN (SELECT count(*) FROM m) = 0 THEN 0.0
            ELSE 100.0 * count(*) / (SELECT count(*) FROM m) END AS pct,
       (count(*) FILTER (WHERE all_wrong))::BIGINT AS all_wrong
FROM d WHERE u >= 2
"""

_DISAGREEMENTS_SQL = """
SELECT * FROM (
  SELECT b.*, l.lstm_prediction,
         len(list_distinct(list_filter([b.naive_bayes_prediction, b.logistic_regression_prediction,
                                        b.linear_svm_prediction, l.lstm_prediction],
                                       lambda x: x IS NOT NULL))) AS num_unique_predictions
  FROM baseline_predictions b LEFT JOIN lstm_predictions l USING (plot_id))
WHERE num_unique_predictions >= 2
"""

DISAGREEMENT_CONFUSION_SQL = f"""
WITH d AS ({_DISAGREEMENTS_SQL}),
p AS (SELECT 'naive_bayes' AS model, genre, naive_bayes_prediction AS pred FROM d
      UNION ALL SELECT 'logistic_regression', genre, logistic_regression_prediction FROM d
      UNION ALL SELECT 'linear_svm', genre, linear_svm_prediction FROM d
      UNION ALL SELECT 'lstm', genre, lstm_prediction FROM d),
m AS (SELECT unnest(['naive_bayes', 'logistic_regression', 'linear_svm', 'lstm']) AS model),
l AS (SELECT unnest(['Action', 'Comedy', 'Horror', 'Romance']) AS label)
SELECT m.model, a.label AS actual, b.label AS predicted,
       CASE WHEN a.label = b.label THEN 0 ELSE
         (SELECT count(*) FROM p WHERE p.model = m.model AND p.genre = a.label AND p.pred = b.label)
       END::BIGINT AS n
FROM m, l a, l b
"""


def _cue_lists_sql() -> str:
    from fabula.functions.lexicons import GENRE_CUES
    return "map {" + ", ".join(
        f"'{k}': [" + ", ".join(f"'{w}'" for w in ws) + "]" for k, ws in GENRE_CUES.items()) + "}"


KEYWORD_EVIDENCE_SQL = f"""
WITH d AS ({_DISAGREEMENTS_SQL}),
t AS (SELECT plot_id, list_filter(regexp_split_to_array(lower(coalesce(summary, '')),
                                  '[\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]+'), lambda x: x <> '') AS toks,
             list_distinct(list_filter([lower(naive_bayes_prediction), lower(logistic_regression_prediction),
                                        lower(linear_svm_prediction), lower(lstm_prediction)],
                           lambda p: p IN ('action', 'comedy', 'horror', 'romance'))) AS labels
      FROM d),
e AS (SELECT plot_id, toks, unnest(labels) AS predicted_label FROM t),
cues AS (SELECT {_cue_lists_sql()} AS m)
SELECT plot_id, predicted_label,
       list_filter(cues.m[predicted_label], lambda w: list_contains(toks, w))[1:6] AS evidence
FROM e, cues
WHERE len(list_filter(cues.m[predicted_label], lambda w: list_contains(toks, w))) > 0
"""

FEATURE_GRID_SQL = f"""
WITH t AS ({TOP_FEATURES_SQL})
SELECT model, rank,
       max(term) FILTER (WHERE genre = 'Action') AS "Action",
       max(term) FILTER (WHERE genre = 'Comedy') AS "Comedy",
       max(term) FILTER (WHERE genre = 'Horror') AS "Horror",
       max(term) FILTER (WHERE genre = 'Romance') AS "Romance"
FROM t WHERE rank <= 5 GROUP BY model, rank
"""

CLOUD_WEIGHTS_SQL = f"""
WITH t AS ({TOP_FEATURES_SQL})
SELECT model, genre, term, greatest(score, 0.001) AS cloud_weight FROM t
"""

EXPLAIN_MODELS_SQL = f"""
SELECT plot_id, summary, genre, naive_bayes_prediction, logistic_regression_prediction,
       linear_svm_prediction, lstm_prediction, num_unique_predictions::INTEGER AS num_unique_predictions,
       coalesce(naive_bayes_prediction <> genre, true) AND coalesce(logistic_regression_prediction <> genre, true)
       AND coalesce(linear_svm_prediction <> genre, true) AND coalesce(lstm_prediction <> genre, true)
         AS all_wrong
FROM ({_DISAGREEMENTS_SQL})
"""

CASE_REPORT_SQL = f"""
WITH d AS ({EXPLAIN_MODELS_SQL}),
first AS (SELECT *, CAST(row_number() OVER (ORDER BY num_unique_predictions DESC, all_wrong DESC, plot_id)
                         AS INTEGER) AS "case"
          FROM d ORDER BY num_unique_predictions DESC, all_wrong DESC, plot_id LIMIT 5),
v AS (SELECT "case", plot_id, coalesce(lower(genre), 'none') AS true_label,
             regexp_replace(left(summary, 300), '^[\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]+|[\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]+$',
                            '', 'g') AS excerpt,
             [{{'m': 'naive_bayes', 'p': coalesce(lower(naive_bayes_prediction), 'none')}},
              {{'m': 'logistic_regression', 'p': coalesce(lower(logistic_regression_prediction), 'none')}},
              {{'m': 'linear_svm', 'p': coalesce(lower(linear_svm_prediction), 'none')}},
              {{'m': 'lstm', 'p': coalesce(lower(lstm_prediction), 'none')}}] AS verdicts
      FROM first),
ev AS (SELECT plot_id, flatten(list(evidence ORDER BY predicted_label)) AS evidence
       FROM ({KEYWORD_EVIDENCE_SQL}) GROUP BY plot_id),
rw AS (SELECT *, list_transform(list_filter(verdicts, lambda x: x.p = true_label), lambda x: x.m) AS right_models,
              list_filter(verdicts, lambda x: x.p <> true_label) AS wrong FROM v)
SELECT "case", rw.plot_id, true_label, excerpt, right_models,
       list_transform(wrong, lambda x: x.m) AS wrong_models,
       CASE WHEN len(right_models) > 0 AND len(wrong) > 0 THEN wrong[1].p END AS misleading_label,
       coalesce(ev.evidence, []) AS evidence
FROM rw LEFT JOIN ev USING (plot_id)
"""
