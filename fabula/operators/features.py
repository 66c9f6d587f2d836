"""Text features: n-gram terms, vocabularies, TF-IDF, label codes and word-id sequences.

Documents are expected hash-partitioned by their id (see ``session.spread``):
per-document counting, the TF-IDF norm window and the re-assembly of
sequences then run inside the partitions, and only per-term statistics cross
a shuffle, after map-side partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fabula import session
from fabula.functions import text as T

# Rows of documents' terms in one partition when they are looked up in a large vocabulary.
TERM_ROWS = 1_000_000


def ordered_index(df: DataFrame, key: str, out: str) -> DataFrame:
    """Number rows 0..n-1 in code-point order of ``key`` without a single-task sort.

    Rows are sorted in even key ranges, one task each.  A row's number is its
    place in its range plus the size of all earlier ranges; that offset table
    has one row per range, so it is broadcast.
    """
    placed = session.cut_lineage(df.repartitionByRange(key).sortWithinPartitions(key)
                                 .withColumn("_id", F.monotonically_increasing_id()))
    # The generated id holds the partition above bit 33 and the row's place in it below.
    ranged = placed.withColumn("_range", F.shiftright("_id", 33))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return ranged.join(F.broadcast(offsets), "_range") \
        .withColumn(out, (F.col("_off") + F.col("_id") - F.shiftleft("_range", 33)).cast("int")) \
        .drop("_id", "_range", "_off")


def term_lists(df: DataFrame, clean_col: str, id_col: str) -> DataFrame:
    """(id, terms): word unigrams then adjacent pairs of the cleaned text."""
    staged = df.select(id_col, T.words(clean_col).alias("_w"))
    return staged.select(id_col, T.with_pairs(F.col("_w")).alias("terms"))


def doc_term_counts(terms: DataFrame, id_col: str, terms_col: str = "terms") -> DataFrame:
    """(id, term, count) for every term occurring in a document."""
    return terms.select(id_col, T.explode_tokens(F.col(terms_col)).alias("term")) \
        .where(F.col("term").isNotNull()) \
        .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("count"))


def fit_vocabulary(counts: DataFrame, n_docs: int, min_df: float = 1, max_df: float = 1.0,
                   max_features: int | None = None, id_col: str | None = None) -> DataFrame:
    """Vocabulary (term, term_id, df, total_count) from per-document term counts.

    Integer ``min_df``/``max_df`` are document counts, floats are shares of
    ``n_docs``.  With ``max_features`` only that many terms of highest total
    count stay (ties to the smaller term).  Terms are numbered in code-point order.
    """
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"),
                                       F.sum("count").alias("total_count"))
    lo = min_df if isinstance(min_df, int) else math.ceil(min_df * n_docs)
    hi = max_df if isinstance(max_df, int) else max_df * n_docs
    kept = stats.where((F.col("df") >= lo) & (F.col("df") <= hi))
    if max_features is not None:
        kept = kept.orderBy(F.col("total_count").desc(), F.col("term")).limit(max_features)
    return ordered_index(kept, "term", "term_id").select(
        "term", "term_id", F.col("df").cast("bigint"), F.col("total_count").cast("bigint"))


def with_idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    """Add the smoothed inverse document frequency ln((1 + N) / (1 + df)) + 1."""
    return vocab.withColumn("idf", F.log((F.lit(1.0) + n_docs) / (F.col("df") + 1.0)) + 1.0)


def join_vocabulary(counts: DataFrame, vocab: DataFrame, *columns: str) -> DataFrame:
    """Counts of the vocabulary's terms, with its ``columns``.

    A vocabulary within the broadcast limit goes to every task.  A larger one
    meets the documents' terms in partitions whose number grows with them, and
    only the vocabulary's part is held in memory, so nothing is sorted.
    """
    terms = vocab.select("term", *columns)
    size = vocab.agg(F.count(F.lit(1)).alias("terms"), F.sum("df").alias("rows")).first()
    if size["terms"] <= session.BROADCAST_ROW_LIMIT:
        return counts.join(F.broadcast(terms), "term")
    parts = max(vocab.sparkSession.sparkContext.defaultParallelism, -(-size["rows"] // TERM_ROWS))
    return counts.repartition(parts, "term").join(terms.repartition(parts, "term").hint("shuffle_hash"), "term")


def known_term_counts(counts: DataFrame, vocab: DataFrame, id_col: str) -> DataFrame:
    """(id, term_id, count) restricted to vocabulary terms."""
    return join_vocabulary(counts, vocab, "term_id") \
        .select(id_col, "term_id", F.col("count").cast("bigint"))


def tfidf(counts: DataFrame, vocab: DataFrame, id_col: str, ids: DataFrame | None = None,
          sublinear: bool = True) -> DataFrame:
    """(id, term_id, weight): (1 + ln count) * idf, scaled to unit length per document.

    ``vocab`` must carry ``idf``.  With ``ids``, documents with no vocabulary
    term keep one row with null term_id and weight.
    """
    joined = join_vocabulary(counts, vocab, "term_id", "idf")
    tf = (F.lit(1.0) + F.log(F.col("count"))) if sublinear else F.col("count").cast("double")
    raw = joined.select(id_col, "term_id", (tf * F.col("idf")).alias("_raw"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(id_col)))
    weights = raw.select(id_col, "term_id", (F.col("_raw") / norm).alias("weight"))
    if ids is None:
        return weights
    return ids.select(id_col).join(weights, id_col, "left")


def encode_labels(df: DataFrame, label_col: str) -> DataFrame:
    """Distinct non-null labels numbered 0..K-1 in code-point order."""
    labels = df.where(F.col(label_col).isNotNull()).select(label_col).distinct()
    return labels.select(label_col, (F.row_number().over(Window.orderBy(label_col)) - 1)
                         .cast("int").alias("label_id"))


def balanced_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Per non-null label: row count and weight n / (K * n_class)."""
    counts = df.where(F.col(label_col).isNotNull()).groupBy(label_col) \
        .agg(F.count(F.lit(1)).alias("n_class"))
    everything = Window.partitionBy()
    return counts.select(label_col, F.col("n_class").cast("bigint"),
                         (F.sum("n_class").over(everything)
                          / (F.count(F.lit(1)).over(everything) * F.col("n_class"))).alias("weight"))


def fit_word_index(df: DataFrame, clean_col: str, id_col: str, max_words: int = 15000) -> DataFrame:
    """(word, word_id, n): ids from 2 by descending count, ties to first appearance.

    Id 0 is padding and 1 out-of-vocabulary; only ids below ``max_words`` are kept.
    """
    toks = df.select(id_col, T.posexplode_tokens(T.space_tokens(clean_col)).alias("pos", "word")) \
        .where(F.col("word").isNotNull())
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"),
                                      F.min(T.reading_order(id_col, "pos")).alias("_first"))
    keep = max(max_words - 2, 0)
    top = counts.orderBy(F.col("n").desc(), F.col("_first")).limit(keep)
    order = Window.orderBy(F.col("n").desc(), F.col("_first"))
    return top.select("word", (F.row_number().over(order) + 1).cast("int").alias("word_id"),
                      F.col("n").cast("bigint"))


def to_sequences(df: DataFrame, index: DataFrame, clean_col: str, id_col: str,
                 max_len: int = 250) -> DataFrame:
    """(id, ids): word ids of the first ``max_len`` words, 1 for unknown, zero-padded at the end.

    The index holds fewer than ``max_words`` rows by construction, so it is
    broadcast; documents keep their partitioning and are re-assembled in place.
    """
    toks = df.select(id_col, T.posexplode_tokens(F.slice(T.space_tokens(clean_col), 1, max_len))
                     .alias("pos", "word")).where(F.col("word").isNotNull())
    looked = toks.join(F.broadcast(index.select("word", "word_id")), "word", "left")
    seqs = looked.groupBy(id_col).agg(F.array_sort(F.collect_list(
        F.struct("pos", F.coalesce("word_id", F.lit(1)).alias("wid")))).alias("_s"))
    ids = df.select(id_col).join(seqs, id_col, "left")
    got = F.transform(F.coalesce(F.col("_s"), F.array().cast("array<struct<pos:int,wid:int>>")),
                      lambda s: s["wid"])
    padded = F.concat(got, F.array_repeat(F.lit(0), F.lit(max_len) - F.size(got)))
    return ids.select(id_col, padded.alias("ids"))
