"""Corpus profiling: missing values, duplicates, label shares, length statistics.

Every operator aggregates first (with map-side partial aggregation) and only
then works on the small aggregated table, so the data is scanned once and the
shuffles carry partial results, never raw rows.  Exact percentiles run over
value-count tables (``percentile(value, p, frequency)``), whose size is bounded
by the number of distinct values, not by the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fabula.functions import text as T


def missing_by_column(df: DataFrame) -> DataFrame:
    """Nulls per column (and NaN for floating columns), one row per column."""
    aggs = []
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            miss = miss | F.isnan(f.name)
        aggs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*aggs)
    return wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "missing") \
        .select("column_name", F.col("missing").cast("bigint"))


def duplicate_rows(df: DataFrame, cols) -> DataFrame:
    """Rows beyond the first of each group equal on ``cols`` (nulls equal)."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
                      .alias("duplicate_rows"))


def label_distribution(df: DataFrame, label_col: str, keep_null: bool = True) -> DataFrame:
    """Count and percentage per label value, largest first; rank ties by label, null last."""
    base = df if keep_null else df.where(F.col(label_col).isNotNull())
    counts = base.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("n").desc(), F.col(label_col).asc_nulls_last())
    return counts.select(
        F.row_number().over(order).alias("rank"),
        F.col(label_col),
        F.col("n").cast("bigint").alias("n"),
        (F.lit(100.0) * F.col("n") / F.sum("n").over(everything)).alias("pct"),
    )


def value_counts(df: DataFrame, value: str, by=()) -> DataFrame:
    """Distinct values of ``value`` (per ``by``) with their row counts ``_n``."""
    return df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))


def summary_stats(df: DataFrame, value: str, by=()) -> DataFrame:
    """Mean, exact median, min, max and row count of an integer column, per group."""
    vc = value_counts(df, value, by)
    return vc.groupBy(*by).agg(
        (F.sum(F.col(value) * F.col("_n")) / F.sum("_n")).alias("mean"),
        F.expr(f"percentile({value}, 0.5, _n)").alias("median"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.sum("_n").cast("bigint").alias("n"),
    )


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles (linear interpolation), 1.5-IQR whiskers and outlier count per group."""
    vc = value_counts(df, value, [by])
    q = vc.groupBy(by).agg(
        F.sum("_n").cast("bigint").alias("n"),
        F.expr(f"percentile({value}, array(0.25, 0.5, 0.75), _n)").alias("_q"))
    q = q.select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    v = F.col(value)
    joined = vc.join(q.select(by, "_lo", "_hi"), by)
    fences = joined.groupBy(by).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("outliers"))
    return q.join(fences, by).select(by, "n", "q1", "median", "q3", "lower_whisker",
                                     "upper_whisker", "outliers")


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width bins between min and max; the last bin holds the max; empty bins kept."""
    vc = value_counts(df, value)
    lo, hi = vc.agg(F.min(value), F.max(value)).first()
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("n"))
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col(value) - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = vc.groupBy(b.alias("bin")).agg(F.sum("_n").alias("n"))
    out = grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width))
        .alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    return out


def kde_grid(df: DataFrame, value: str, points: int, pad: float, by=()) -> DataFrame:
    """Gaussian kernel density of ``value`` on an even grid, per group.

    Bandwidth h is the sample standard deviation times n^(-1/5).  The grid runs
    from ``min - pad*h`` to ``max + pad*h`` in ``points`` steps.  Groups with
    fewer than two values or zero spread give no rows.  Work is done on the
    value-count table; each distinct value adds its kernel to every point of
    the fixed grid and partial aggregation folds the sums before the shuffle.
    """
    by = list(by)
    keys = by or ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    vc = value_counts(base, value, keys)
    stats = vc.groupBy(*keys).agg(
        F.sum("_n").alias("_cnt"),
        (F.sum(F.col(value) * F.col("_n")) / F.sum("_n")).alias("_mean"),
        F.min(value).alias("_min"), F.max(value).alias("_max"))
    spread = vc.join(stats.select(*keys, "_mean"), keys).groupBy(*keys).agg(
        F.sum(F.col("_n") * F.pow(F.col(value) - F.col("_mean"), 2)).alias("_ss"))
    stats = stats.join(spread, keys).where((F.col("_cnt") >= 2) & (F.col("_ss") > 0))
    stats = stats.withColumn("_h", F.sqrt(F.col("_ss") / (F.col("_cnt") - 1))
                             * F.pow(F.col("_cnt").cast("double"), F.lit(-0.2)))
    start = F.col("_min") - F.lit(pad) * F.col("_h")
    stop = F.col("_max") + F.lit(pad) * F.col("_h")
    stats = stats.select(*keys, "_h", "_cnt", F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda j: start + j * (stop - start) / F.lit(points - 1)).alias("_grid"))
    joined = vc.join(F.broadcast(stats), keys)
    x = F.col(value)
    contrib = joined.select(*keys, F.posexplode("_grid").alias("point", "x"), x, "_n", "_h", "_cnt")
    dens = contrib.groupBy(*keys, "point", "x").agg(
        (F.sum(F.col("_n") * F.exp(-F.pow(F.col("x") - x, 2) / (2 * F.pow(F.col("_h"), 2))))
         / (F.first("_cnt") * F.first("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))
    return dens.select(*by, F.col("point").cast("int"), F.col("x").cast("double"), "density")


def top_tokens(df: DataFrame, text_col: str, id_col: str, n: int = 30) -> DataFrame:
    """The n most frequent lowercased whitespace tokens; ties to the earliest occurrence."""
    toks = df.select(id_col, T.posexplode_tokens(T.raw_tokens(text_col)).alias("pos", "token")) \
        .where(F.col("token").isNotNull())
    counts = toks.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(T.reading_order(id_col, "pos")).alias("_first"))
    order = Window.orderBy(F.col("n").desc(), F.col("_first"))
    top = counts.orderBy(F.col("n").desc(), F.col("_first")).limit(n)
    return top.select(F.row_number().over(order).alias("rank"), "token",
                      F.col("n").cast("bigint").alias("n"))


def column_inventory(df: DataFrame, id_col: str) -> DataFrame:
    """Per column: Spark type, missing count and share, distinct non-null values, first row's value."""
    fields = df.schema.fields
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")

    def as_text(f):
        c = F.col(f.name)
        if f.dataType.typeName() == "timestamp":
            return F.date_format(F.to_utc_timestamp(c, tz), "yyyy-MM-dd HH:mm:ss")
        return c.cast("string")

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs += [F.count_if(F.col(f.name).isNull()).alias(f"m{i}"),
                 F.count_distinct(F.col(f.name)).alias(f"d{i}"),
                 F.min_by(F.struct(as_text(f).alias("v")), F.col(id_col)).alias(f"f{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("ord"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.typeName()).alias("data_type"),
                              F.col(f"m{i}").cast("bigint").alias("missing"),
                              F.col(f"d{i}").cast("bigint").alias("distinct_values"),
                              F.col(f"f{i}.v").alias("first_value"))
                     for i, f in enumerate(fields)])
    long = wide.select("_rows", F.explode(rows).alias("r")).select("_rows", "r.*")
    return long.select(
        "column_name", "data_type", "missing",
        F.when(F.col("_rows") > 0, F.bround(F.lit(100.0) * F.col("missing") / F.col("_rows"), 1))
        .otherwise(F.lit(0.0)).alias("missing_pct"),
        "distinct_values", "first_value")


def vocabulary_reduction(df: DataFrame, text_col: str) -> DataFrame:
    """Distinct tokens of lowercased raw text and of both cleaned texts, with % reduction."""
    neural = T.neural_text(text_col)
    staged = df.select(T.raw_tokens(text_col).alias("raw"), neural.alias("_neu"))
    staged = staged.select("raw", T.space_tokens("_neu").alias("neural"),
                           T.space_tokens(T.classical_from_neural(F.col("_neu"))).alias("classical"))
    toks = staged.select(F.explode(F.array(
        F.struct(F.lit("raw").alias("variant"), F.col("raw").alias("t")),
        F.struct(F.lit("neural").alias("variant"), F.col("neural").alias("t")),
        F.struct(F.lit("classical").alias("variant"), F.col("classical").alias("t")))).alias("v")) \
        .select("v.variant", T.explode_tokens(F.col("v.t")).alias("token")) \
        .where(F.col("token").isNotNull())
    sizes = toks.distinct().groupBy("variant").agg(F.count(F.lit(1)).alias("vocabulary"))
    variants = df.sparkSession.createDataFrame(
        [("raw", 0), ("neural", 1), ("classical", 2)], "variant string, ord int")
    out = variants.join(sizes, "variant", "left").select(
        "variant", "ord", F.coalesce("vocabulary", F.lit(0)).cast("bigint").alias("vocabulary"))
    raw = Window.partitionBy()
    raw_size = F.max(F.when(F.col("variant") == "raw", F.col("vocabulary"))).over(raw)
    return out.select(
        "variant", "vocabulary",
        F.when(F.col("variant") == "raw", F.lit(0.0))
        .when(raw_size > 0, F.bround(F.lit(100.0) * (1 - F.col("vocabulary") / raw_size), 1))
        .otherwise(F.lit(0.0)).alias("reduction_pct"))


def profile_report(df: DataFrame, enriched: DataFrame, content_cols, label_col: str, text_col: str,
                   id_col: str) -> dict:
    """The corpus profile as a nested dict (size, missing values, labels, lengths, top words).

    Every part is a small aggregate; only those aggregates reach the driver.
    """
    stats = summary_stats(enriched.select("text_word_count"), "text_word_count").first()
    dup = duplicate_rows(df, content_cols).first()[0]
    missing = {r[0]: r[1] for r in missing_by_column(enriched).collect()}
    labels = [r.asDict() for r in label_distribution(df, label_col).orderBy("rank").collect()]
    words = [r.asDict() for r in top_tokens(df, text_col, id_col, 30).orderBy("rank").collect()]
    return {"rows": int(stats["n"] or 0), "columns": len(enriched.columns),
            "column_names": enriched.columns, "duplicate_rows": int(dup),
            "missing_values": missing, "label_distribution": labels,
            "text_length": {"mean": stats["mean"], "median": stats["median"],
                            "min": stats["min"], "max": stats["max"]},
            "top_words": words}
