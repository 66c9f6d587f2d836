"""Compact text fingerprints: one-permutation MinHash with optimal densification.

Every shingle of five words is hashed once.  The hash's first bits choose one
of 128 bins and each bin keeps its smallest hash.  An empty bin borrows from
the first filled one in an order of its own, the same for every text.  Four
bits of each bin are stored, as one hexadecimal digit; bins that agree by
chance are allowed for when two fingerprints are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fabula.llm.tables import stored
from fabula.llm.words import bind, read_documents, split_words, whole_text

BIN_BITS = 7
BINS = 1 << BIN_BITS
SHINGLE = 5
CHANCE = 1 / 16  # that two unlike bins store the same four bits


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as a string of 128 digits; empty for a text without words."""
    def shingles(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(SHINGLE))
        return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(1), F.size(words) - length + 1),
                                                     lambda i: F.xxhash64(F.slice(words, i, length))))

    bin_of = lambda h: F.shiftrightunsigned(h, 64 - BIN_BITS)
    smallest = lambda s: F.filter(s, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(s, F.greatest(i - 1, F.lit(0))))))
    hashes = bind(F.transform(split_words(text), lambda w: F.xxhash64(w)), shingles)

    def digits(filled: Column) -> Column:
        # the lender with the smallest number drawn for the pair of bins; its four bits ride in the number's last ones
        lent = lambda j: F.array_min(F.transform(filled, lambda h: F.xxhash64(j, bin_of(h)).bitwiseOR(F.lit(15))
                                                 - F.lit(15) + h.bitwiseAND(F.lit(15))))
        own = lambda j, bins: F.get(filled, (F.array_position(bins, j) - 1).cast("int"))
        digit = lambda h: F.substring(F.lit("0123456789abcdef"), (h.bitwiseAND(F.lit(15)) + 1).cast("int"), F.lit(1))
        return bind(F.transform(filled, bin_of), lambda bins: F.array_join(F.transform(
            F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")),
            lambda j: digit(F.when(F.array_contains(bins, j), own(j, bins)).otherwise(lent(j)))), ""))

    return F.coalesce(bind(bind(F.sort_array(hashes), smallest), digits), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the texts behind two fingerprints; 1 for two empty ones."""
    same = F.aggregate(F.sequence(F.lit(1), F.lit(BINS)), F.lit(0), lambda n, i: n + (
        F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))).cast("int"))
    estimate = F.greatest(F.lit(0.0), (same / BINS - CHANCE) / (1 - CHANCE))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(estimate)


def id_stretches(ids: DataFrame, rows: int, cuts: int = 64) -> Column:
    """A number for stretches of ascending ``place``, each holding about ``rows`` rows.

    Quantiles cut the values into ``cuts`` parts, each of which is divided evenly.
    """
    found = ids.agg(F.count("*").alias("n"), F.min("place").alias("low"), F.max("place").alias("high"),
                    F.percentile_approx("place", [i / cuts for i in range(1, cuts)]).alias("at")).first()
    at = sorted({found["low"] or 0, *(found["at"] or [])})
    within = max(1, -(-found["n"] // (rows * len(at))))
    starts, ends = F.array(*map(F.lit, at)), F.array(*map(F.lit, [*at[1:], (found["high"] or 0)]))
    part = F.greatest(F.size(F.filter(starts, lambda a: a <= F.col("place"))) - 1, F.lit(0))
    low, high = F.get(starts, part).cast("double"), F.get(ends, part).cast("double")
    return part * within + F.least(F.lit(within - 1), F.floor((F.col("place") - low) / (high - low + 1) * within)).cast("int")


def with_next(rows: DataFrame, values: list[str], stretch_rows: int = 5000) -> DataFrame:
    """Adds to each row the ``values`` of the next one by ascending doc_id, as next_*; the last gets the first's.

    Null ids come last; rows with equal ids stand in the order of a hash of
    their text.  The rows are dealt out in stretches of ids, so each stretch
    finds its successors by itself, but for its last row.
    """
    keyed = rows.withColumns({"place": F.coalesce("doc_id", F.lit(2**63 - 1)), "tie": F.xxhash64("text")})
    keyed = keyed.withColumn("stretch", id_stretches(keyed.select("place"), stretch_rows))
    everything = Window.partitionBy()
    heads = keyed.groupBy("stretch").agg(F.min(F.struct("place", "tie")).alias("head"))
    heads = stored(heads.select("head.place", "head.tie", F.coalesce(
        F.lag("stretch").over(everything.orderBy("stretch")), F.max("stretch").over(everything)).alias("before")))
    first = (keyed.select("place", "tie", F.struct(*values).alias("first")).join(heads, ["place", "tie"])
             .dropDuplicates(["before"]).select(F.col("before").alias("stretch"), "first"))
    in_stretch = Window.partitionBy("stretch").orderBy("place", "tie")
    return (keyed.withColumn("next", F.lead(F.struct(*values)).over(in_stretch)).join(first, "stretch")
            .withColumn("next", F.coalesce("next", "first"))
            .select(*rows.columns, *[F.col(f"next.{v}").alias(f"next_{v}") for v in values]))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edit of it, and how alike they are.

    The edit replaces the last half of the code points by the beginning of the
    next document.  Null texts count as empty.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = docs.select("doc_id", whole_text().alias("text")).withColumns(
        {"n_chars": F.length("text").cast("long"), "fingerprint": fingerprint(F.col("text"))})
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                      F.substring("next_text", F.lit(1), half))
    return (with_next(rows, ["text", "fingerprint"])
            .select("doc_id", "n_chars", edited.alias("edited"), "fingerprint", "next_fingerprint")
            .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
            .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the documents table and of an edit of each document."""
    return edited_fingerprints(read_documents(spark, data_dir))
