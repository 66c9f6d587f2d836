"""Lexicon sentiment of documents and its distribution per label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabula.functions import text as T
from fabula.functions.lexicons import NEGATIVE_WORDS, POSITIVE_WORDS
from fabula.operators import profile as P


def lexicon_sentiment(df: DataFrame, text_col: str, positive=POSITIVE_WORDS,
                      negative=NEGATIVE_WORDS) -> DataFrame:
    """Add n_tokens, pos, neg and sentiment = (pos - neg) / max(n_tokens, 1).

    Tokens are the raw text lowercased and split on whitespace, so words with
    punctuation attached do not count.
    """
    staged = df.withColumn("_toks", T.raw_tokens(text_col))
    pos = F.size(F.filter("_toks", lambda t: t.isin(list(positive))))
    neg = F.size(F.filter("_toks", lambda t: t.isin(list(negative))))
    return staged.withColumns({"n_tokens": F.size("_toks").cast("int"), "pos": pos.cast("int"),
                               "neg": neg.cast("int")}) \
        .withColumn("sentiment", (F.col("pos") - F.col("neg"))
                    / F.greatest(F.col("n_tokens"), F.lit(1)).cast("double")).drop("_toks")


def describe_by(df: DataFrame, value: str, by: str) -> DataFrame:
    """n, mean, sample std, min, quartiles (linear interpolation) and max per group."""
    vc = P.value_counts(df, value, [by])
    stats = vc.groupBy(by).agg(
        F.sum("_n").cast("bigint").alias("n"),
        (F.sum(F.col(value) * F.col("_n")) / F.sum("_n")).alias("mean"),
        F.min(value).alias("min"), F.max(value).alias("max"),
        F.expr(f"percentile({value}, array(0.25, 0.5, 0.75), _n)").alias("_q"))
    spread = vc.join(stats.select(by, "mean", "n"), by).groupBy(by).agg(
        F.when(F.first("n") > 1, F.sqrt(F.sum(F.col("_n") * F.pow(F.col(value) - F.col("mean"), 2))
                                        / (F.first("n") - 1))).alias("std"))
    return stats.join(spread, by).select(
        by, "n", "mean", "std", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"), "max")
