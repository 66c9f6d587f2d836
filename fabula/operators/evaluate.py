"""Classifier evaluation over a long prediction table (model, truth, prediction).

Every metric groups by ``model``, so one pass evaluates all models.  All work
happens on the (model, truth, prediction) count table, whose size is bounded
by models x labels^2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _div(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def pair_counts(preds: DataFrame) -> DataFrame:
    """(model, truth, prediction, n) including null truth or prediction."""
    return preds.groupBy("model", "truth", "prediction").agg(F.count(F.lit(1)).alias("n"))


def _label_frame(preds: DataFrame, labels) -> DataFrame:
    spark = preds.sparkSession
    return spark.createDataFrame([(l, i) for i, l in enumerate(labels)], "label string, _ord int")


def _models_frame(preds: DataFrame, models) -> DataFrame:
    return preds.sparkSession.createDataFrame([(m,) for m in models], "model string")


def confusion_matrix(preds: DataFrame, labels, models) -> DataFrame:
    """(model, actual, predicted, n) for each of ``models`` and label pair, zero cells included."""
    counts = pair_counts(preds)
    lab = F.array(*[F.lit(l) for l in labels])
    grid = _models_frame(preds, models) \
        .select("model", F.explode(lab).alias("actual")) \
        .select("model", "actual", F.explode(lab).alias("predicted"))
    cells = counts.select("model", F.col("truth").alias("actual"),
                          F.col("prediction").alias("predicted"), "n")
    return grid.join(cells, ["model", "actual", "predicted"], "left") \
        .select("model", "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def per_label(preds: DataFrame, labels=None, models=()) -> DataFrame:
    """(model, label, tp, predicted, support) for given labels and models, or every value seen per model."""
    counts = pair_counts(preds)
    as_truth = counts.where(F.col("truth").isNotNull()).groupBy("model", F.col("truth").alias("label")) \
        .agg(F.sum("n").alias("support"),
             F.sum(F.when(F.col("truth") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"))
    as_pred = counts.where(F.col("prediction").isNotNull()) \
        .groupBy("model", F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    if labels is None:
        keys = as_truth.select("model", "label").unionByName(as_pred.select("model", "label")).distinct()
    else:
        keys = _models_frame(preds, models) \
            .select("model", F.explode(F.array(*[F.lit(l) for l in labels])).alias("label"))
    out = keys.join(as_truth, ["model", "label"], "left").join(as_pred, ["model", "label"], "left")
    return out.select("model", "label", F.coalesce("tp", F.lit(0)).alias("tp"),
                      F.coalesce("predicted", F.lit(0)).alias("predicted"),
                      F.coalesce("support", F.lit(0)).alias("support"))


def _with_prf(df: DataFrame) -> DataFrame:
    p = _div(F.col("tp"), F.col("predicted"))
    r = _div(F.col("tp"), F.col("support"))
    return df.withColumn("precision", p).withColumn("recall", r) \
        .withColumn("f1", _div(2 * F.col("precision") * F.col("recall"),
                               F.col("precision") + F.col("recall")))


def class_report(preds: DataFrame, labels, models) -> DataFrame:
    """For each of ``models``: precision, recall, F1 and support per label, plus macro and weighted rows."""
    rows = _with_prf(per_label(preds, labels, models))
    avg = rows.groupBy("model").agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        _div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        _div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        _div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
        F.sum("support").alias("support"))
    macro = avg.select("model", F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"), "support")
    weighted = avg.select("model", F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                          F.col("wr").alias("recall"), F.col("wf").alias("f1"), "support")
    return rows.select("model", "label", "precision", "recall", "f1", "support") \
        .unionByName(macro).unionByName(weighted) \
        .select("model", "label", "precision", "recall", "f1", F.col("support").cast("bigint"))


def overall_metrics(preds: DataFrame) -> DataFrame:
    """Per model: rows, accuracy, and macro / weighted F1 over every label value seen."""
    counts = pair_counts(preds)
    acc = counts.groupBy("model").agg(
        F.sum("n").cast("bigint").alias("n"),
        _div(F.sum(F.when(F.col("truth") == F.col("prediction"), F.col("n")).otherwise(0)),
             F.sum("n")).alias("accuracy"))
    rows = _with_prf(per_label(preds))
    f1 = rows.groupBy("model").agg(
        F.avg("f1").alias("macro_f1"),
        _div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"))
    return acc.join(f1, "model", "left").select(
        "model", "n", "accuracy", F.coalesce("macro_f1", F.lit(0.0)).alias("macro_f1"),
        F.coalesce("weighted_f1", F.lit(0.0)).alias("weighted_f1"))


def leaderboard(metrics: DataFrame, validation: DataFrame | None = None) -> DataFrame:
    """Rank models by accuracy, then macro F1 (descending), then name; add validation accuracy."""
    if validation is None:
        board = metrics.withColumn("validation_accuracy", F.lit(None).cast("double"))
    else:
        board = metrics.join(validation.select("model", F.col("accuracy").alias("validation_accuracy")),
                             "model", "left")
    order = Window.orderBy(F.col("accuracy").desc(), F.col("macro_f1").desc(), F.col("model"))
    return board.select(F.row_number().over(order).alias("rank"), "model", "accuracy", "macro_f1",
                        "weighted_f1", "validation_accuracy")


def f1_grid(report: DataFrame, labels, models) -> DataFrame:
    """Label by model table of F1 rounded to 3 decimals (halves to even)."""
    per = report.where(F.col("label").isin(list(labels)))
    wide = per.groupBy("label").pivot("model", list(models)).agg(F.first(F.bround("f1", 3)))
    lab = _label_frame(report, labels)
    return lab.join(wide, "label", "left").orderBy("_ord").select("label", *models)
