"""Model explanation and disagreement analysis over wide prediction tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabula.functions import text as T
from fabula.functions.lexicons import GENRE_CUES


def disagreements(merged: DataFrame, pred_cols, label_col: str) -> DataFrame:
    """Rows whose non-null predictions take at least two values.

    Adds num_unique_predictions and all_wrong (no prediction equals the
    label; a null prediction is wrong and a null label equals nothing).
    """
    if not pred_cols:
        return merged.limit(0).withColumn("num_unique_predictions", F.lit(0)) \
            .withColumn("all_wrong", F.lit(False))
    arr = F.array(*[F.col(c) for c in pred_cols])
    uniq = F.size(F.array_distinct(F.array_compact(arr)))
    wrong = F.forall(arr, lambda p: F.coalesce(p != F.col(label_col), F.lit(True)))
    return merged.withColumn("num_unique_predictions", uniq.cast("int")) \
        .where(F.col("num_unique_predictions") >= 2).withColumn("all_wrong", wrong)


def disagreement_stats(merged: DataFrame, dis: DataFrame) -> DataFrame:
    """total, disagreements, pct and all_wrong counts, in one row."""
    total = merged.agg(F.count(F.lit(1)).alias("total"))
    d = dis.agg(F.count(F.lit(1)).alias("disagreements"), F.count_if("all_wrong").alias("all_wrong"))
    # Both sides are single-row aggregates.
    return total.crossJoin(d).select(
        F.col("total").cast("bigint"), F.col("disagreements").cast("bigint"),
        F.when(F.col("total") > 0, F.lit(100.0) * F.col("disagreements") / F.col("total"))
        .otherwise(F.lit(0.0)).alias("pct"),
        F.col("all_wrong").cast("bigint"))


def top_terms(weights: DataFrame, n: int = 15) -> DataFrame:
    """(model, genre, rank, term, score): the n highest-weight terms per model and class.

    Spark applies the per-group limit before the shuffle (a window group limit).
    """
    w = Window.partitionBy("model", "genre").orderBy(F.col("weight").desc(), F.col("term"))
    ranked = weights.where(F.col("term").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("model", "genre", F.col("rank").cast("int"),
                                                   "term", F.col("weight").alias("score"))


def feature_grid(top: DataFrame, classes, n: int = 5) -> DataFrame:
    """Per model, a rank by class grid of terms."""
    return top.where(F.col("rank") <= n).groupBy("model", "rank") \
        .pivot("genre", list(classes)).agg(F.first("term"))


def cloud_weights(top: DataFrame, floor: float = 0.001) -> DataFrame:
    """Word-cloud weight per top term: score floored at ``floor``."""
    return top.select("model", "genre", "term", F.greatest("score", F.lit(floor)).alias("cloud_weight"))


def keyword_evidence(dis: DataFrame, pred_cols, text_col: str, id_col: str, cues=None,
                     keep: int = 6) -> DataFrame:
    """(id, predicted_label, evidence): the first cue words of each predicted genre found.

    Words are the lowercased text split on whitespace (punctuation kept);
    cues are checked in lexicon order and matched as whole words.
    """
    cues = cues or GENRE_CUES
    preds = F.array_distinct(F.filter(F.transform(F.array(*[F.col(c) for c in pred_cols]),
                                                  lambda p: F.lower(p)),
                                      lambda p: p.isin(list(cues))))
    lexicon = F.create_map(*[x for k, ws in cues.items()
                             for x in (F.lit(k), F.array(*[F.lit(w) for w in ws]))])

    def found(toks: Column) -> Column:
        return F.transform(preds, lambda p: F.struct(p.alias("predicted_label"), F.slice(
            F.filter(F.element_at(lexicon, p), lambda w: F.array_contains(toks, w)), 1, keep).alias("evidence")))
    # As the one element of an array, a text's words are split once and not again for every cue.
    by_label = F.flatten(F.transform(F.array(T.raw_tokens(text_col)), found))
    return dis.select(id_col, T.explode_tokens(by_label).alias("_e")).select(id_col, "_e.*") \
        .where(F.size("evidence") > 0)


def first_cases(dis: DataFrame, id_col: str, n: int = 5) -> DataFrame:
    """The n disagreement rows to explain: most different predictions first, then those all wrong."""
    return dis.orderBy(F.col("num_unique_predictions").desc(), F.col("all_wrong").desc(), F.col(id_col)).limit(n)


def case_evidence(dis: DataFrame, pred_cols, text_col: str, id_col: str, n: int = 5) -> DataFrame:
    """Keyword evidence of the first n cases; the words of all other texts are never looked at."""
    chosen = dis.join(F.broadcast(first_cases(dis, id_col, n).select(id_col)), id_col, "left_semi")
    return keyword_evidence(chosen, pred_cols, text_col, id_col)


def case_rows(dis: DataFrame, evidence: DataFrame, pred_cols, models, label_col: str,
              text_col: str, id_col: str, n: int = 5, chars: int = 300) -> DataFrame:
    """The first n disagreement cases with right and wrong models, misleading label and evidence."""
    first = first_cases(dis, id_col, n)
    truth = F.coalesce(F.lower(label_col), F.lit("none"))
    verdicts = F.array(*[F.struct(F.lit(m).alias("m"),
                                  F.coalesce(F.lower(c), F.lit("none")).alias("p"))
                         for m, c in zip(models, pred_cols)])
    ev = evidence.groupBy(id_col).agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("predicted_label", "evidence"))),
        lambda e: e["evidence"])).alias("evidence"))
    order = Window.orderBy(F.col("num_unique_predictions").desc(), F.col("all_wrong").desc(),
                           F.col(id_col))
    staged = first.select(
        F.row_number().over(order).alias("case"), id_col, truth.alias("true_label"),
        F.regexp_replace(F.substring(text_col, 1, chars), f"^{T.WS_RUN}|{T.WS_RUN}$", "")
        .alias("excerpt"),
        verdicts.alias("_v"))
    right = F.transform(F.filter("_v", lambda v: v["p"] == F.col("true_label")), lambda v: v["m"])
    wrong_v = F.filter("_v", lambda v: v["p"] != F.col("true_label"))
    staged = staged.select("case", id_col, "true_label", "excerpt", right.alias("right_models"),
                           F.transform(wrong_v, lambda v: v["m"]).alias("wrong_models"),
                           F.when((F.size(right) > 0) & (F.size(wrong_v) > 0),
                                  wrong_v[0]["p"]).alias("misleading_label"))
    return staged.join(ev, id_col, "left").select(
        "case", id_col, "true_label", "excerpt", "right_models", "wrong_models", "misleading_label",
        F.coalesce("evidence", F.array().cast("array<string>")).alias("evidence")).orderBy("case")


def case_markdown(cases: DataFrame) -> DataFrame:
    """One Markdown paragraph per case, in a single ``value`` column for a text sink."""
    def listing(c: Column) -> Column:
        return F.when(F.size(c) > 0, F.array_join(c, ", ")).otherwise(F.lit("none"))
    body = F.format_string(
        "### Case %d (plot %d)\n\n**True genre:** %s\n\n> %s\n\n**Right:** %s  \n**Wrong:** %s  \n"
        "**Misleading genre:** %s  \n**Evidence:** %s\n",
        F.col("case"), F.col(cases.columns[1]), F.col("true_label"), F.col("excerpt"),
        listing(F.col("right_models")), listing(F.col("wrong_models")),
        F.coalesce(F.col("misleading_label"), F.lit("none")), listing(F.col("evidence")))
    return cases.select("case", body.alias("value"))
