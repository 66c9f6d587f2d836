"""Corpus enrichment and row selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fabula.functions import text as T


def with_clean_columns(df: DataFrame, text_col: str) -> DataFrame:
    """Add text_clean_classical, text_clean_neural and text_word_count.

    The stopword-free text is derived from the stopword-keeping one, so the
    regex cleaning runs once per row.
    """
    staged = df.withColumn("text_clean_neural", T.neural_text(text_col))
    return staged.withColumns({
        "text_clean_classical": T.classical_from_neural(F.col("text_clean_neural")),
        "text_word_count": T.word_count(text_col),
    }).select(*df.columns, "text_clean_classical", "text_clean_neural", "text_word_count")


def drop_incomplete(df: DataFrame, cols, blank_col: str | None = None) -> DataFrame:
    """Drop rows with nulls in ``cols``, and rows whose ``blank_col`` has no visible character."""
    out = df.dropna(subset=list(cols))
    if blank_col is not None:
        out = out.where(~T.is_blank(blank_col))
    return out


def preview(df: DataFrame, id_col: str, n: int = 20) -> DataFrame:
    """The n rows with the lowest id, ranked from 1 (a top-n, no full sort)."""
    top = df.orderBy(id_col).limit(n)
    return top.select(F.row_number().over(Window.orderBy(id_col)).alias("rank"), *df.columns)


def sentences(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """One row per (id, position, sentence), positions from 0 in text order."""
    return df.select(id_col, T.posexplode_tokens(T.split_sentences(text_col))
                      .alias("position", "sentence")) \
        .where(F.col("sentence").isNotNull()) \
        .select(id_col, F.col("position").cast("int"), "sentence")
