"""Mixing sources to target weights, measured in words.

Every document gets a hash-random key.  Within its source the documents are
ordered by that key, in ranges of the key so that no task holds a whole source;
range totals give each range's start and a running sum inside the range gives
each document's.  A source is then cut exactly at its budget: whole passes over
the source first, then the documents up to the cut, the last one in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fabula.llm.tables import stored
from fabula.llm.words import count_words, read_documents, whole_text

RANGE_BITS = 12  # a source's documents are sorted in up to 4,096 ranges of the random key


def source_targets(sources: DataFrame, share: float, weights: tuple[float, ...],
                   most_epochs: float) -> DataFrame:
    """Words to take from each source, given (source_key, source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn and
    share ``share`` times all words.  None gets more than ``most_epochs``
    times its size; what it can't take goes to the others by weight.  With
    sources ordered by size for weight, the full ones come first, so one
    running sum finds the words that a unit of weight gets in the end.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_room = everything.orderBy(F.col("room") / F.col("weight"), "source_key")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    total = share * F.sum("source_size").over(everything)
    full_before = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = F.col("level") * F.col("weight") <= F.col("room")
    return (sources.withColumn("weight", weight)
            .withColumn("room", most_epochs * F.col("source_size"))
            .withColumn("level", (total - full_before) / weight_left)
            .withColumn("level", F.min(F.when(level, F.struct(F.col("room") / F.col("weight"), "source_key", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.least("room", F.coalesce(F.col("level") * F.col("weight"), "room")))
            .select("source_key", "source_size", "target"))


def random_key(seed: int = 17) -> Column:
    """A key that orders documents at random, the same in every run."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mix_sources(rows: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1),
                most_epochs: float = 2.0) -> DataFrame:
    """Adds source_size, target and taken to rows with doc_id, source, size and random_key.

    ``taken`` counts the words that the mix takes from a row, repeats
    included: at most ``most_epochs`` times its size, and together each
    source's target to the word.  A null source is a source of its own; rows
    without words are never taken; equal rows are cut one after the other.
    """
    rows = rows.withColumns({
        "source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "key_range": F.shiftrightunsigned("random_key", 64 - RANGE_BITS)})
    ranges = (rows.groupBy("source_key", "key_range")
              .agg(F.sum("size").alias("range_size"), F.first("source").alias("source")))
    sources = ranges.groupBy("source_key").agg(F.first("source").alias("source"),
                                               F.sum("range_size").alias("source_size"))
    in_source = Window.partitionBy("source_key").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("start", F.coalesce(F.sum("range_size").over(in_source), F.lit(0)))
              .join(source_targets(sources, share, weights, most_epochs), "source_key")
              .select("source_key", "key_range", "start", "source_size", "target"))
    in_range = (Window.partitionBy("source_key", "key_range").orderBy("random_key", "doc_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    rest = F.round("target").cast("long") - epochs * F.col("source_size")
    before = F.col("start") + F.coalesce(F.col("before"), F.lit(0))
    return (rows.withColumn("before", F.sum("size").over(in_range))
            .join(starts, ["source_key", "key_range"])
            .withColumn("taken", (epochs * F.col("size")
                                  + F.greatest(F.lit(0), F.least("size", rest - before))).cast("long"))
            .drop("source_key", "key_range", "before", "start", "random_key"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that a mix consists of, one row for each time one is taken.

    Columns stay as they are, with ``n_chars`` brought up to date.  The
    document at which a source's budget ends keeps its first words only.
    """
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("doc"),
                       count_words(F.col("text")).alias("size"), random_key().alias("random_key"))
    part = F.array_join(F.slice(F.regexp_extract_all("doc.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)),
                                F.lit(1), F.col("piece")), "")
    pieces = F.transform(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size"))),
                         lambda i: F.least("size", F.col("taken") - (i - 1) * F.col("size")).cast("int"))
    taken = (mix_sources(rows, **options).where("taken > 0").withColumn("piece", F.explode(pieces))
             .select("doc", F.when(F.col("piece") < F.col("size"), part).otherwise(F.col("doc.text")).alias("text")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return taken.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at 150% of their words takes."""
    docs = read_documents(spark, data_dir)
    sizes = stored(docs.select("doc_id", "source", count_words(whole_text()).alias("size"),
                               random_key().alias("random_key")))
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken")
