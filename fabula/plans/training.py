"""End-to-end jobs: prepare the corpus, and train and evaluate the linear baselines."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabula import session
from fabula.functions.lexicons import GENRES
from fabula.operators import corpus as C
from fabula.operators import evaluate as E
from fabula.operators import features as Fe
from fabula.operators import linear as L
from fabula.operators import profile as P
from fabula.operators import sampling as S
from fabula.plans.corpus import CONTENT_COLUMNS, ENRICHED, ID, LABEL, TEXT, plots
from fabula.plans.features import cleaned, term_table
from fabula.plans.models import LINEAR_MODELS, training_vectors
from fabula.sources.corpus import require_columns, write_json, write_table


def prepare_corpus(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   test: float = 0.2, validation: float = 0.1, seed: int = 42) -> DataFrame:
    """Clean, profile and split the corpus, writing every artifact; returns the split corpus.

    Writes: the enriched corpus, the JSON profile, word counts by genre, a
    20-row preview, the split rows partitioned by split, and a quarantine
    table of rows outside the four genres.
    """
    out = output_dir or session.output_dir(spark, "prepare_corpus")
    raw = require_columns(plots(spark, data_dir), [TEXT, LABEL])
    enriched = C.with_clean_columns(session.spread(raw, ID), TEXT)
    enriched = session.cut_lineage(enriched)
    write_table(enriched, f"{out}/enriched_corpus")
    write_json(spark, P.profile_report(raw, enriched, CONTENT_COLUMNS, LABEL, TEXT, ID), f"{out}/profile")
    write_table(P.summary_stats(enriched, "text_word_count", [LABEL])
                .where(F.col(LABEL).isNotNull()), f"{out}/word_count_by_genre")
    write_table(C.preview(enriched, ID, 20), f"{out}/preview")
    split = S.stratified_split(enriched.select(ID, LABEL), LABEL, ID, GENRES, test, validation, seed)
    result = enriched.join(split.select(ID, "split"), ID, "left")
    write_table(result.where(F.col("split").isNotNull()), f"{out}/splits", partition_by=["split"])
    write_table(result.where(F.col("split").isNull()), f"{out}/quarantine")
    return result.select(ID, LABEL, "text_clean_classical", "text_clean_neural", "text_word_count",
                         "split")


def fit_baselines(train: DataFrame, counts: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Vocabulary and weights of all three linear models, and the number of terms.

    ``train`` has the documents' ids and labels, ``counts`` their terms.
    """
    n_train = train.count()
    vocab = session.cut_lineage(Fe.with_idf(Fe.fit_vocabulary(counts, n_train, 2, 0.95), n_train))
    weights = Fe.tfidf(counts, vocab, ID, ids=train)
    data, n_terms = training_vectors(train, weights, vocab, GENRES)
    # Each fit runs on a few partitions, so the two optimisers share the cluster side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        lr = pool.submit(L.logistic_regression, data, n_terms, GENRES, vocab, LABEL)
        svm = pool.submit(L.linear_svm, data, n_terms, GENRES, vocab, LABEL)
        fitted = {"naive_bayes": L.naive_bayes(weights, train.select(ID, LABEL), vocab, ID, LABEL, GENRES),
                  "logistic_regression": lr.result(), "linear_svm": svm.result()}
    every = F.explode(F.array(*[F.lit(m) for m in LINEAR_MODELS]))
    tables = [fitted[m].select(F.lit(m).alias("model"), LABEL, "term", "weight") for m in LINEAR_MODELS]
    return vocab.select(every.alias("model"), "term", "idf"), reduce(DataFrame.unionByName, tables), n_terms


def train_linear_baselines(spark: SparkSession, data_dir: str, output_dir: str | None = None
                           ) -> DataFrame:
    """Fit NB, LR and SVM on train TF-IDF; score validation and test; write models and reports."""
    out = output_dir or session.output_dir(spark, "train_linear_baselines")
    corpus = prepare_corpus(spark, data_dir, f"{out}/prepared")
    docs = corpus.where(F.col("split").isNotNull()) \
        .select(ID, LABEL, "split", F.col("text_clean_classical").alias("classical"))
    docs = session.cut_lineage(docs)
    counts = term_table(docs)
    train = docs.where(F.col("split") == "train")
    model_vocab, model_weights, _ = fit_baselines(train, counts.join(train.select(ID), ID, "left_semi"))
    write_table(model_vocab, f"{out}/models/vocab", partition_by=["model"])
    write_table(model_weights, f"{out}/models/weights", partition_by=["model"])
    model_vocab = spark.read.parquet(f"{out}/models/vocab")
    model_weights = spark.read.parquet(f"{out}/models/weights")

    held = docs.where(F.col("split").isin("validation", "test"))
    scores = L.linear_scores(counts.join(held.select(ID), ID, "left_semi"), held.select(ID),
                             model_vocab, model_weights, ID)
    preds = L.argmax_class(scores, ID).join(held.select(ID, LABEL, "split"), ID)
    preds = session.cut_lineage(preds)
    long = preds.select("split", "model", F.col(LABEL).alias("truth"), "prediction")
    test_long = long.where(F.col("split") == "test").drop("split")
    val_long = long.where(F.col("split") == "validation").drop("split")
    metrics = E.overall_metrics(test_long)
    report = E.class_report(test_long, GENRES, LINEAR_MODELS)
    write_table(report, f"{out}/class_report")
    write_table(E.confusion_matrix(test_long, GENRES, LINEAR_MODELS), f"{out}/confusion_matrix")
    wide = preds.where(F.col("split") == "test").groupBy(ID, LABEL) \
        .pivot("model", LINEAR_MODELS).agg(F.first("prediction"))
    wide = wide.select(ID, LABEL, *[F.col(m).alias(f"{m}_prediction") for m in LINEAR_MODELS])
    write_table(wide, f"{out}/test_predictions")
    board = E.leaderboard(metrics.drop("n"), E.overall_metrics(val_long))
    write_table(board.orderBy("rank"), f"{out}/leaderboard")
    write_table(metrics, f"{out}/metrics")
    return board.select("model", "accuracy", "macro_f1", "weighted_f1", "validation_accuracy")


def tune_text_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each linear model with single words and with word pairs too, compared on validation data.

    The best setting alone is scored on the test split; its vocabulary, weights
    and classes are written to ``<output_dir>/selected_model``.
    """
    out = output_dir or session.output_dir(spark, "tune_text_features")
    raw = plots(spark, data_dir).where(F.col(LABEL).isin(GENRES))
    split = S.stratified_split(raw.select(ID, LABEL), LABEL, ID, GENRES, 0.2, 0.1, 42).select(ID, "split")
    docs = session.cut_lineage(cleaned(raw).join(split, ID).select(ID, LABEL, "split", "classical"))
    counts = session.cut_lineage(term_table(docs))  # pairs and single words are counted once for both settings
    train = docs.where(F.col("split") == "train")
    rows, fitted = [], {}

    def predictions(part: str, own: DataFrame, vocab: DataFrame, weights: DataFrame) -> DataFrame:
        held = docs.where(F.col("split") == part)
        scores = L.linear_scores(own.join(held.select(ID), ID, "left_semi"), held.select(ID), vocab, weights, ID)
        return L.argmax_class(scores, ID).join(held.select(ID, F.col(LABEL).alias("truth")), ID).select("model", "truth", "prediction")

    for n in (1, 2):
        own = counts if n == 2 else counts.where(~F.contains("term", F.lit(" ")))
        vocab, weights, n_terms = fit_baselines(train, own.join(train.select(ID), ID, "left_semi"))
        fitted[n] = own, vocab, session.cut_lineage(weights)
        found = {r["model"]: r for r in E.overall_metrics(predictions("validation", *fitted[n])).collect()}
        rows += [(m, n, n_terms, found[m]["accuracy"] if m in found else 0.0, found[m]["macro_f1"] if m in found else 0.0)
                 for m in LINEAR_MODELS]
    best = min(rows, key=lambda r: (-r[3], -r[4], r[1], r[0]))
    own, vocab, weights = fitted[best[1]]
    vocab, weights = (t.where(F.col("model") == best[0]) for t in (vocab, weights))
    write_table(vocab, f"{out}/selected_model/vocab")
    write_table(weights, f"{out}/selected_model/weights")
    write_json(spark, {"model": best[0], "ngram_max": best[1], "classes": list(GENRES)}, f"{out}/selected_model/metadata")
    tested = E.overall_metrics(predictions("test", own, vocab, weights)).first()
    return spark.createDataFrame(
        [(*r, r is best, tested["accuracy"] if r is best and tested else None) for r in rows],
        "model string, ngram_max int, n_terms bigint, validation_accuracy double, validation_macro_f1 double, "
        "selected boolean, test_accuracy double")
