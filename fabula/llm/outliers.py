"""Quality rules: documents whose text statistics lie far from those of their peers.

Peers are the documents of one language and source.  Their centre and spread
come from minimum-covariance-determinant estimates, which the junk among them
can't pull: from medians and median deviations on, each step keeps the three
quarters of the documents nearest to the centre and estimates mean and
covariance from those alone.  A document is rejected when its Mahalanobis
distance from the centre is beyond what peers reach.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabula.llm.tables import stored
from fabula.llm.words import bind, read_documents, split_words, whole_text

REPEAT_WINDOW = 8
# The statistics, each with the deviation that is always ordinary, however alike the peers are.
STATISTICS = {"symbols": 0.05, "capitals": 0.05, "variety": 0.03, "word_length": 0.06, "repeats": 0.12}
NAMES = list(STATISTICS)
P = len(NAMES)
CHI2_MEDIAN = 4.351  # of the chi-squared distribution with five degrees of freedom


def words_in_repeats(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words inside windows of ``window`` words that occur at least twice among ``words``."""
    def covered(windows: Column) -> Column:
        same = lambda s, i, h: F.coalesce(F.get(s, i)["h"] == h, F.lit(False))
        starts = bind(F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
                      lambda s: F.array_sort(F.transform(
                          F.filter(s, lambda x, k: ((k > 0) & same(s, F.greatest(k - 1, F.lit(0)), x["h"])) | same(s, k + 1, x["h"])),
                          lambda x: x["i"])))
        step = lambda a, i: F.struct((a["n"] + F.least(F.lit(window), i - a["last"])).alias("n"), i.alias("last"))
        total = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")), step,
                            lambda a: F.when(a["last"] >= 0, a["n"]).otherwise(0))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), total).otherwise(0)

    windows = bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
        F.sequence(F.lit(1), F.size(hashes) - (window - 1)), lambda i: F.xxhash64(F.slice(hashes, i, F.lit(window)))))
    return F.when(F.size(words) > window, bind(windows, covered)).otherwise(0).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every document's whole text, and the transformed vector ``x`` that they give.

    Shares enter by their square root and are damped for short texts, where
    a single word moves them far.
    """
    def share(part: Column, whole: Column, usual: float, damping: float) -> Column:
        return F.sqrt((part + usual * damping) / (whole + damping))

    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (docs.select("doc_id", "lang", "source", whole_text().alias("body"))
               .withColumn("words", split_words(F.col("body")))
               .select("doc_id", "lang", "source",
                       F.size("words").cast("long").alias("n_words"),
                       F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                       bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                       words_in_repeats(F.col("words")).alias("n_repeat_words"),
                       F.size(F.array_distinct("words")).alias("n_distinct"),
                       F.regexp_count("body", F.lit(r"\p{Lu}")).alias("n_capitals")))
    n = F.col("n_words")
    vector = {"symbols": share(F.col("n_symbols"), F.col("word_chars"), 0.0, 100),
              "capitals": share(F.col("n_capitals"), F.col("word_chars"), 0.03, 200),
              "variety": F.log(F.col("n_distinct") + 10) / F.log(n + 10),
              "word_length": F.log((F.col("word_chars") + 5 * 40) / (n + 40)),
              "repeats": share(F.col("n_repeat_words"), n, 0.0, 50)}
    return counted.withColumn("x", F.array(*[vector[k] for k in NAMES])).drop("n_distinct", "n_capitals")


def peer_groups(rows: DataFrame, least: int) -> DataFrame:
    """The group of peers of each language and source that occurs.

    Fewer than ``least`` documents don't make a group: such sources of a
    language are taken together, and if that isn't enough, with all the rest.
    """
    cells = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.col("n") < least
    by_language = (cells.where(small).groupBy("lang").agg(F.sum("n").alias("n_rest"))
                   .withColumnRenamed("lang", "rest_lang"))
    return (cells.join(by_language, F.col("lang").eqNullSafe(F.col("rest_lang")), "left")
            .select("lang", "source", F.when(~small, F.to_json(F.struct("lang", "source")))
                    .when(F.col("n_rest") >= least, F.to_json(F.struct("lang"))).otherwise("rest").alias("peers")))


def with_distance(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance ``d`` of ``x`` from the centre of its peers.

    ``centres`` holds a mean and the lower Cholesky factor of the covariance,
    so the distance is the length of a vector found by forward substitution.
    """
    rows = rows.join(centres, "peers")
    for i in range(P):
        known = reduce(lambda a, j: a - F.col(f"l{i}{j}") * F.col(f"z{j}"), range(i), F.col("x")[i] - F.col(f"m{i}"))
        rows = rows.withColumn(f"z{i}", known / F.col(f"l{i}{i}"))
    rows = rows.withColumn("d", reduce(lambda a, b: a + b, [F.col(f"z{i}") ** 2 for i in range(P)]))
    return rows.drop(*[f"z{i}" for i in range(P)], *[c for c in centres.columns if c != "peers"])


def centres_of(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of ``x`` for each group of peers."""
    x = [F.col("x")[i] for i in range(P)]
    found = rows.groupBy("peers").agg(
        *[F.avg(x[i]).alias(f"m{i}") for i in range(P)],
        *[F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i in range(P) for j in range(i + 1)])
    for i in range(P):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"c{i}{j}"))
            floor = STATISTICS[NAMES[i]] ** 2
            found = found.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floor) if i == j
                                     else rest / F.col(f"l{j}{j}"))
    return found.drop(*[f"c{i}{j}" for i in range(P) for j in range(i + 1)])


def robust_centres(rows: DataFrame, share: float, steps: int) -> DataFrame:
    """Centres and spreads from the ``share`` of each group that lies closest together."""
    x = [F.col("x")[i] for i in range(P)]
    medians = rows.groupBy("peers").agg(*[F.percentile_approx(x[i], 0.5).alias(f"m{i}") for i in range(P)])
    deviations = rows.join(medians, "peers").groupBy("peers").agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in range(P)],
        *[F.percentile_approx(F.abs(x[i] - F.col(f"m{i}")), 0.5).alias(f"s{i}") for i in range(P)])
    centres = stored(deviations.select("peers", *[f"m{i}" for i in range(P)], *[
        (F.sqrt((1.4826 * F.col(f"s{i}")) ** 2 + STATISTICS[NAMES[i]] ** 2) if i == j else F.lit(0.0)).alias(f"l{i}{j}")
        for i in range(P) for j in range(i + 1)]))
    for _ in range(steps):
        measured = with_distance(rows, centres)
        cut = measured.groupBy("peers").agg(F.percentile_approx("d", share, 10_000).alias("cut"))
        centres = stored(centres_of(measured.join(cut, "peers").where("d <= cut")))
    return centres


def reject_outliers(docs: DataFrame, cutoff: float = 8.0, share: float = 0.75, steps: int = 4,
                    least_peers: int = 200) -> DataFrame:
    """Base rules and outlier verdict for every document.

    ``base_failed`` marks texts under 20 words and those with over 30% of
    their words in repeated windows.  ``kept`` also needs a distance of at most
    ``cutoff`` deviations, scaled so that the median peer has the distance of
    a normal vector.  Null texts count as empty and fail; null languages and
    sources are groups of their own; repeated rows are judged alike.
    """
    counted = stored(text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))
    groups = peer_groups(counted.where("not base_failed"), least_peers)
    groups = groups.select(F.col("lang").alias("peer_lang"), F.col("source").alias("peer_source"), "peers")
    grouped = stored(counted.join(groups, F.col("lang").eqNullSafe(F.col("peer_lang"))
                                  & F.col("source").eqNullSafe(F.col("peer_source")), "left")
                     .drop("peer_lang", "peer_source"))
    judged = grouped.where("not base_failed and peers is not null")
    measured = with_distance(judged, robust_centres(judged, share, steps))
    scale = measured.groupBy("peers").agg((F.greatest(F.percentile_approx("d", 0.5, 10_000), F.lit(CHI2_MEDIAN / 4))
                                           / CHI2_MEDIAN).alias("scale"))
    measured = measured.join(scale, "peers").withColumn("distance", F.sqrt(F.col("d") / F.col("scale")))
    failed = grouped.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return (measured.select(*[c for c in failed.columns]).unionByName(failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"), "distance"))


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for the documents table."""
    return reject_outliers(read_documents(spark, data_dir))
