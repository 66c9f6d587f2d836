"""Seeded sampling and exact stratified splitting.

Every row gets a pseudo-random 64-bit key ``xxhash64(seed, id)``: it depends
only on the seed and the row's id, so results repeat for a seed whatever the
partitioning, and every row can be drawn.  Ties on the key fall back to the id.

The stratified split needs each row's exact rank within its label.  A window
partitioned by the label alone would put a whole class (possibly a third of
the data) in one task, so ranks are computed in two levels: rows are ranked
inside (label, top 16 bits of the key) buckets, which spreads a class over
65,536 tasks, and each bucket's offset comes from a small per-bucket count
table.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def sample_key(id_col: str, seed: int) -> Column:
    """A repeatable pseudo-random ordering key for a row."""
    return F.xxhash64(F.lit(int(seed)), F.col(id_col))


def sample_rows(df: DataFrame, n: int, seed: int, id_col: str) -> DataFrame:
    """Exactly min(n, rows) distinct rows without replacement (a top-n by key)."""
    keyed = df.withColumn("_key", sample_key(id_col, seed))
    return keyed.orderBy("_key", id_col).limit(n).drop("_key")


def sample_per_label(df: DataFrame, n: int, seed: int, label_col: str, id_col: str) -> DataFrame:
    """min(n, group size) rows per non-null label; Spark limits each group before the shuffle."""
    w = Window.partitionBy(label_col).orderBy("_key", id_col)
    keyed = df.where(F.col(label_col).isNotNull()).withColumn("_key", sample_key(id_col, seed))
    return keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_key", "_r")


def largest_remainder(counts: dict, total_out: int) -> dict:
    """Share ``total_out`` among classes proportionally to ``counts``.

    Each class gets floor(total_out * n_c / n); leftover units go one each to
    the largest fractional parts, ties to the alphabetically first class.
    """
    n = sum(counts.values())
    base = {label: total_out * c // n for label, c in counts.items()}
    left = total_out - sum(base.values())
    for label in sorted(counts, key=lambda c: (-(total_out * counts[c] % n), c))[:left]:
        base[label] += 1
    return base


def split_quotas(counts: dict, test: float, validation: float) -> dict:
    """Per label (test, validation) row counts of the two-stage split."""
    n = sum(counts.values())
    if any(c < 2 for c in counts.values()):
        small = sorted(k for k, c in counts.items() if c < 2)
        raise ValueError(f"labels with fewer than 2 rows cannot be split: {small}")
    t = ceil(test * n)
    t_q = largest_remainder(counts, t)
    rest = {k: counts[k] - t_q[k] for k in counts}
    m = sum(rest.values())
    v = ceil(validation / (1.0 - test) * m)
    v_q = largest_remainder(rest, v)
    return {k: (t_q[k], v_q[k]) for k in counts}


def rank_within(df: DataFrame, label_col: str, key_col: str, id_col: str) -> DataFrame:
    """Exact 1-based rank of each row within its label by (key, id), computed in buckets."""
    bucket = F.shiftrightunsigned(F.col(key_col), 64 - BUCKET_BITS)
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy(label_col, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(label_col).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label_col, "_bucket",
                           F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(label_col, "_bucket").orderBy(key_col, id_col)
    ranked = keyed.withColumn("_r", F.row_number().over(inner))
    return ranked.join(F.broadcast(offsets), [label_col, "_bucket"]) \
        .withColumn("_rank", F.col("_offset") + F.col("_r")).drop("_bucket", "_r", "_offset")


def stratified_split(df: DataFrame, label_col: str, id_col: str, labels,
                     test: float = 0.2, validation: float = 0.1, seed: int = 42) -> DataFrame:
    """Add ``split`` (train / validation / test) to rows whose label is in ``labels``.

    Counts follow the two-stage largest-remainder rule exactly; which rows go
    where depends only on the seed and the ids.  Other rows are dropped.
    """
    rows = df.where(F.col(label_col).isin(list(labels)))
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    quotas = split_quotas(counts, test, validation)
    spark = df.sparkSession
    quota_df = F.broadcast(spark.createDataFrame(
        [(k, t, v) for k, (t, v) in quotas.items()], f"{label_col} string, _t long, _v long"))
    keyed = rows.withColumn("_key", sample_key(id_col, seed))
    ranked = rank_within(keyed, label_col, "_key", id_col).join(quota_df, label_col)
    split = F.when(F.col("_rank") <= F.col("_t"), F.lit("test")) \
        .when(F.col("_rank") <= F.col("_t") + F.col("_v"), F.lit("validation")) \
        .otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_key", "_rank", "_t", "_v")


def split_sizes(split_df: DataFrame) -> DataFrame:
    """Rows and percentage per split value."""
    counts = split_df.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("split", F.col("n").cast("bigint"),
                         (F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("pct"))
