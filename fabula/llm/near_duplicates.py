"""Groups of near-duplicate texts by the Jaccard similarity of their word shingles.

One hash function orders all shingles; a document's sketch is its smallest
values.  Texts that are similar enough have most of their sketches in common, so
they share one of their rarest values too: inverted lists of these hold every
pair that can matter.  The most typical text of a list is compared with all
others first, which joins most families at once.  Then all pairs of a list whose
groups are still apart are compared.  An estimate from the union of both sketches
drops most false pairs with typical texts, and the full shingle sets decide.
Texts with equal sets are one class from the start, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabula.llm.hashing import mixed, sequence_hashes, utf8_texts, word_hashes
from fabula.llm.tables import stored
from fabula.llm.words import bind, read_documents

SKETCH = 32  # values kept of each text
PART = 500  # texts of a long list that one task compares with the whole list


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``length`` words; of all words together if there are fewer.

    The hashes have 63 bits, so that they keep their order as signed longs.
    """
    words = word_hashes(text.lower())  # of bytes, this changes A to Z only
    return np.unique(sequence_hashes(words, min(length, len(words))) >> np.uint64(1)) if len(words) else words


def long_lists(lists: list[np.ndarray]) -> pa.Array:
    """An Arrow column of lists of longs."""
    ends = np.cumsum([0, *map(len, lists)])
    values = np.concatenate(lists).view(np.int64) if lists else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, given links as (a, b): returns (id, component_id).

    Every round ties all larger neighbours of an id to its smallest one, then
    all smaller ones; chains shorten by half each time, until only stars are
    left.  No round collects a group: minima are aggregated and joined back.
    """
    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        low, high = F.least("a", "b"), F.greatest("a", "b")
        around = edges.select(high.alias("id"), low.alias("other"))
        if larger:
            around = around.union(edges.select(low.alias("id"), high.alias("other")))
        smallest = around.groupBy("id").agg(F.least("id", F.min("other")).alias("smallest"))
        moved = around.join(smallest, "id")
        if larger:
            return moved.where("other > id").select(F.col("other").alias("a"), F.col("smallest").alias("b")).distinct()
        return (moved.select(F.col("other").alias("a"), F.col("smallest").alias("b"))
                .union(smallest.select(F.col("id").alias("a"), F.col("smallest").alias("b"))).where("a != b").distinct())

    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(edges)
    while now != before:
        edges = stored(tied(tied(edges, larger=True), larger=False))
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))


def listed_texts(classes: DataFrame, percent: int) -> DataFrame:
    """Texts that may have a near-duplicate, from (id, n_shingles, sketch), with ``common``, ``rare`` and ``weight``.

    Two texts that are similar enough have at least ``common`` sketch values in
    common.  If each text leaves out its ``common`` - 1 most frequent values, one
    of those in common is left in both: ``rare`` has the values that remain and
    stand in other texts too, the rarest first.  ``weight`` is high for texts
    made of frequent values, as the origin of many edited copies is.
    """
    share = percent / 100
    estimated = max(1, math.ceil(SKETCH * share - 4 * math.sqrt(SKETCH * share * (1 - share))))
    common = F.least(F.lit(estimated), F.ceil(F.col("n_shingles") * percent / 100)).cast("int")
    values = classes.select("id", F.explode("sketch").alias("value"))
    # most values stand in one text only: they leave before anything else is gathered about them
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    known = values.join(shared, "value").groupBy("id").agg(
        F.sum("n").alias("weight"), F.sort_array(F.collect_list(F.struct("n", "value")))["value"].alias("shared"))
    return (classes.join(known, "id").withColumn("common", common).withColumn("n_rare", F.size("shared") - F.col("common") + 1).where("n_rare > 0")
            .withColumn("rare", F.slice("shared", 1, F.col("n_rare"))).drop("shared", "n_rare"))


def similar(a: str, b: str, percent: int) -> Column:
    """Whether two sets, given as arrays, have a Jaccard similarity of at least ``percent``/100."""
    return (100 + percent) * F.size(F.array_intersect(a, b)) >= percent * (F.size(a) + F.size(b))


def may_match(a: str, b: str, percent: int) -> Column:
    """Whether the texts in structs ``a`` and ``b`` may be similar enough, by their sizes and sketches."""
    share = percent / 100
    sizes, sketches = [F.col(f"{x}.n_shingles") for x in (a, b)], [F.col(f"{x}.sketch") for x in (a, b)]
    # an estimate from n values strays by four standard deviations once in ten thousand pairs
    alike = bind(F.slice(F.sort_array(F.array_union(*sketches)), 1, SKETCH), lambda union: (
        F.size(F.array_intersect(union, F.array_intersect(*sketches))) / F.size(union)
        >= share - 4 * F.sqrt(share * (1 - share) / F.size(union))))
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & alike


def with_groups(rows: DataFrame, groups: DataFrame, column: str = "id", name: str = "component") -> DataFrame:
    """``rows`` with the group of the text in ``column``, which is its own id if it has no link."""
    groups = groups.select(F.col("id").alias(column), F.col("component_id").alias(name))
    return rows.join(groups, column, "left").withColumn(name, F.coalesce(name, column))


def typical_links(texts: DataFrame, confirmed: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links (a, b) of texts to the most typical one of a list, then of those not joined to it, and so on.

    This saves comparisons and decides nothing: it ends when a round no longer halves what is left to compare.
    """
    side = lambda c: texts.select(F.col("id").alias(c), F.struct("n_shingles", "sketch").alias(f"text_{c}"))
    load = lambda rows: rows.groupBy("value").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    rest = stored(texts.select("id", "weight", F.explode("rare").alias("value")))
    links, cheap = None, 100 * texts.count()
    before, now = math.inf, load(rest)
    while links is None or cheap < now < before / 2:
        led = rest.join(rest.groupBy("value").agg(F.max(F.struct("weight", "id"))["id"].alias("leader")), "value")
        pairs = (led.where("id != leader").select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct()
                 .join(side("a"), "a").join(side("b"), "b").where(may_match("text_a", "text_b", percent)).select("a", "b"))
        found = stored(confirmed(stored(pairs)))
        links = found if links is None else links.union(found)
        groups = connected_components(links)
        rest = stored(with_groups(with_groups(led, groups), groups, "leader", "joined").where("component != joined")
                      .select("id", "weight", "value"))
        before, now = now, load(rest)
    return links


def open_links(texts: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All links (a, b) between texts that are in different groups so far.

    Each list brings its texts' shingle sets together once, so that no set is copied for every pair.
    """
    lists = stored(with_groups(texts, groups).select("id", "component", "weight", F.explode("rare").alias("value")))
    main = lists.groupBy("value").agg(F.max(F.struct("weight", "id", "component"))["component"].alias("main"))
    # of two texts in different groups, one at least is outside the main group of the list
    outside = F.col("component") != F.col("main")
    split = stored(lists.join(main, "value").groupBy("value", "main").agg(F.count_if(outside).alias("n")).where("n > 0")
                   .select("value", "main", F.ceil(F.col("n") / PART).alias("parts")))
    text = F.struct("id", "component", "n_shingles", "common", "sketch", "rare", "shingles", outside.alias("outside"))
    rows = lists.drop("weight").join(split, "value").join(texts.drop("weight"), "id").join(sets, "id")
    left = rows.where(outside).select("value", F.pmod(F.xxhash64("id"), "parts").alias("part"), text.alias("x"))
    right = rows.select("value", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), text.alias("y"))
    sizes = F.col("x.n_shingles"), F.col("y.n_shingles")
    return (left.join(right, ["value", "part"])
            .where(F.expr("x.component != y.component and (not y.outside or x.id < y.id)")
                   & (100 * F.least(*sizes) >= percent * F.greatest(*sizes))
                   # texts that share several lists are compared in the first
                   & (F.get(F.array_intersect("x.rare", "y.rare"), F.lit(0)) == F.col("value"))
                   & (F.size(F.array_intersect("x.sketch", "y.sketch")) >= F.greatest("x.common", "y.common"))
                   & similar("x.shingles", "y.shingles", percent))
            .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate group of every document: doc_id, n_shingles, component_id and kept.

    Texts are linked if their shingle sets have a Jaccard similarity of at
    least ``percent``/100; a group is what links connect, and its smallest id
    is kept.  Texts without words are linked with nothing.  Of rows with
    one id but different texts, one is compared for all.  A row with a null id follows its equals, and is
    kept if it has none with an id.
    """
    spark = docs.sparkSession

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, shingle) for t in utf8_texts(batch.column("text"))]
            signs = [np.array([mixed(s).sum(), mixed(~s).sum()], np.uint64) if len(s) else s for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), long_lists(signs),
                 long_lists([s[:SKETCH] for s in sets])],
                ["doc_id", "n_shingles", "sign", "sketch"])

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):  # sets are several times as large as texts
                part = batch.slice(row, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), long_lists([shingle_set(t, shingle) for t in utf8_texts(part.column("text"))])],
                    ["id", "shingles"])

    rows = stored(docs.select("doc_id", "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, sign array<long>, sketch array<long>")
        .withColumns({"sign_a": F.get("sign", F.lit(0)), "sign_b": F.get("sign", F.lit(1)),
                      "row": F.monotonically_increasing_id()}).drop("sign"))
    sign = ["sign_a", "sign_b", "n_shingles"]
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "row")))
    equal = stored(rows.where("n_shingles > 0").groupBy(*sign).agg(first.alias("first")).where("first is not null")
                   .select(*sign, F.col("first.doc_id").alias("id"), "first.row"))
    compared = stored(equal.groupBy("id").agg(F.min("row").alias("row")))
    classes = stored(rows.join(compared, "row").select("id", "n_shingles", "sketch"))
    texts = stored(listed_texts(classes, percent))
    # written first, so that Spark knows its size and shuffles no texts to find the few that matter
    listed = stored(texts.select("id"))
    sets = stored(docs.select(F.col("doc_id").alias("id"), "text").join(listed, "id").dropDuplicates(["id"]).mapInArrow(
        full_sets, "id long, shingles array<long>"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").where(similar("set_a", "set_b", percent)).select("a", "b")

    links = typical_links(texts, confirmed, percent)
    links = links.union(stored(open_links(texts, sets, connected_components(links), percent)))
    groups = (equal.drop("row").join(connected_components(links), "id", "left")
              .select(*sign, F.coalesce("component_id", "id").alias("component_id")))
    return (rows.join(groups, sign, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents that stay when one of each near-duplicate group is kept; columns stay as they are.

    Rows that repeat an id become one.  Those without an id are dropped only if they repeat each other.
    """
    dropped = near_duplicates(docs, **options).where("not kept and doc_id is not null").select("doc_id").distinct()
    same = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("same")
    rows = docs.select("doc_id", same, F.struct(*docs.columns).alias("doc"))
    return rows.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "same"]).select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, on three-word shingles at 85% similarity."""
    return near_duplicates(read_documents(spark, data_dir), shingle=3, percent=85)
