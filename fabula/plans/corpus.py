"""Jobs over the labelled plot corpus: cleaning, profiling, sampling and splitting.

Each public function takes a SparkSession and the folder holding the corpus
tables and returns a DataFrame; nothing is collected except tiny aggregates
(a handful of per-label counts or scalar bounds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabula import session
from fabula.functions import text as T
from fabula.functions.lexicons import GENRES, STOPWORDS
from fabula.operators import corpus as C
from fabula.operators import profile as P
from fabula.operators import sampling as S
from fabula.operators import summarize as U
from fabula.sources import corpus as io
from fabula.sources.corpus import write_json, written_table

TEXT, LABEL, ID = "summary", "genre", "plot_id"
CONTENT_COLUMNS = ["title", "summary", "genre", "release_year"]
ENRICHED = ["text_clean_classical", "text_clean_neural", "text_word_count"]


def plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plot corpus table, with its text and label columns checked."""
    return io.read_corpus(spark, f"{data_dir}/plots.parquet", TEXT, LABEL)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """plot_id, genre and the raw whitespace word count of every plot."""
    return plots(spark, data_dir).select(ID, LABEL, T.word_count(TEXT).alias("text_word_count"))


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return plots(spark, data_dir)


def clean_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    df = session.spread(plots(spark, data_dir).select(ID, TEXT))
    return C.with_clean_columns(df, TEXT).select(ID, *ENRICHED)


def clean_text_options(spark: SparkSession, data_dir: str, lowercase: bool = True,
                       strip_html: bool = True, remove_punctuation: bool = True,
                       remove_stopwords: bool = False, collapse_whitespace: bool = True) -> DataFrame:
    df = session.spread(plots(spark, data_dir).select(ID, TEXT))
    return df.select(ID, T.clean_text(TEXT, lowercase, strip_html, remove_punctuation,
                                      remove_stopwords, collapse_whitespace).alias("cleaned"))


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    df = session.spread(plots(spark, data_dir).select(ID, TEXT))
    return C.sentences(df, TEXT, ID)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_incomplete(plots(spark, data_dir), [TEXT, LABEL], blank_col=TEXT)


def cleaning_examples(spark: SparkSession, data_dir: str, n: int = 3, chars: int = 350,
                      seed: int = 7) -> DataFrame:
    picked = S.sample_rows(plots(spark, data_dir).select(ID, LABEL, TEXT), n, seed, ID)
    enriched = C.with_clean_columns(picked, TEXT)
    return enriched.select(ID, LABEL, F.substring(TEXT, 1, chars).alias("raw"),
                           F.substring("text_clean_classical", 1, chars).alias("classical"),
                           F.substring("text_clean_neural", 1, chars).alias("neural"))


def corpus_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return C.preview(plots(spark, data_dir), ID, n)


def corpus_profile(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Size, duplicates and text lengths in one row; also writes the full profile as a JSON report."""
    df = plots(spark, data_dir)
    enriched = C.with_clean_columns(df, TEXT)
    write_json(spark, P.profile_report(df, enriched, CONTENT_COLUMNS, LABEL, TEXT, ID),
               f"{output_dir or session.output_dir(spark, 'corpus_profile')}/profile")
    names = df.columns + ENRICHED
    dup = P.duplicate_rows(df, CONTENT_COLUMNS)
    stats = P.summary_stats(df.select(T.word_count(TEXT).alias("wc")), "wc")
    # Both sides are single-row aggregates.
    return stats.crossJoin(dup).select(
        F.col("n").alias("rows"), F.lit(len(names)).alias("columns"),
        F.array(*[F.lit(c) for c in names]).alias("column_names"),
        "duplicate_rows", F.col("mean").alias("wc_mean"), F.col("median").alias("wc_median"),
        F.col("min").alias("wc_min"), F.col("max").alias("wc_max"))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_by_column(plots(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_rows(plots(spark, data_dir), CONTENT_COLUMNS)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.label_distribution(plots(spark, data_dir), LABEL)


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = P.summary_stats(word_counts(spark, data_dir), "text_word_count")
    return stats.select("mean", "median", "min", "max")


def top_words(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    df = session.spread(plots(spark, data_dir).select(ID, TEXT))
    return P.top_tokens(df, TEXT, ID, n)


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_inventory(plots(spark, data_dir), ID)


def length_by_label(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Word count statistics of each genre, written as a table and returned."""
    wc = word_counts(spark, data_dir).where(F.col(LABEL).isNotNull())
    stats = P.summary_stats(wc, "text_word_count", [LABEL]).select(LABEL, "mean", "median", "min", "max", "n")
    return written_table(stats, f"{output_dir or session.output_dir(spark, 'length_by_label')}/word_count_by_genre")


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return P.histogram(word_counts(spark, data_dir), "text_word_count", bins)


def length_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    return P.kde_grid(word_counts(spark, data_dir), "text_word_count", points, 0.0)


def length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    wc = word_counts(spark, data_dir).where(F.col(LABEL).isNotNull())
    return P.box_stats(wc, "text_word_count", LABEL)


def vocabulary_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    df = session.spread(plots(spark, data_dir).select(TEXT))
    return P.vocabulary_reduction(df, TEXT)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    return S.sample_rows(plots(spark, data_dir), n, seed, ID)


def sample_per_label(spark: SparkSession, data_dir: str, n: int = 3, seed: int = 42) -> DataFrame:
    return S.sample_per_label(plots(spark, data_dir), n, seed, LABEL, ID)


def stratified_split(spark: SparkSession, data_dir: str, test: float = 0.2,
                     validation: float = 0.1, seed: int = 42) -> DataFrame:
    df = plots(spark, data_dir).select(ID, LABEL)
    return S.stratified_split(df, LABEL, ID, GENRES, test, validation, seed) \
        .select(ID, LABEL, "split")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.split_sizes(stratified_split(spark, data_dir))


def approx_length_by_label(spark: SparkSession, data_dir: str,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per genre, from mergeable quantile sketches."""
    wc = word_counts(spark, data_dir).where(F.col(LABEL).isNotNull())
    return wc.groupBy(LABEL).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("text_word_count", [0.5, 0.9], accuracy).alias("_p")) \
        .select(LABEL, "n", F.col("_p")[0].cast("int").alias("p50"),
                F.col("_p")[1].cast("int").alias("p90"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct lowercased raw tokens per genre and overall, from mergeable HLL sketches.

    Tokens are scanned once: one sketch per genre (null genre included) is
    built with partial aggregation, and the corpus-wide estimate is the union
    of those sketches.  lg_k = 14 gives a relative standard error near 0.8%.
    """
    df = session.spread(plots(spark, data_dir).select(LABEL, TEXT))
    toks = df.select(LABEL, T.explode_tokens(T.raw_tokens(TEXT)).alias("token"))
    sketches = toks.groupBy(LABEL).agg(F.hll_sketch_agg("token", lg_k).alias("_sk"))
    sizes = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_plots"))
    per_label = sizes.join(sketches, LABEL, "left").where(F.col(LABEL).isNotNull()).select(
        LABEL, "n_plots", F.hll_sketch_estimate("_sk").alias("distinct_tokens"))
    overall = sketches.agg(F.hll_union_agg("_sk").alias("_sk")).select(
        F.lit(None).cast("string").alias(LABEL),
        F.lit(None).cast("bigint").alias("n_plots"),
        F.hll_sketch_estimate("_sk").alias("distinct_tokens"))
    total = sizes.agg(F.sum("n_plots").alias("_all"))
    # Both sides are single-row aggregates.
    overall = overall.crossJoin(total).withColumn("n_plots", F.col("_all")).drop("_all")
    return per_label.unionByName(overall).select(
        LABEL, F.col("n_plots").cast("bigint"),
        F.coalesce("distinct_tokens", F.lit(0)).cast("bigint").alias("distinct_tokens"))


def corpus_cube(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Plots and distinct words by genre, source and release year, with every subtotal.

    One scan builds a sketch of the words of each combination; subtotals are
    unions of these sketches, so their cost doesn't grow with the corpus.
    ``grouped_by`` names the columns that a row is grouped by, which tells a
    null value from a subtotal.
    """
    keys = [LABEL, "source", "release_year"]
    tokens = session.spread(plots(spark, data_dir).select(*keys, TEXT)) \
        .select(*keys, T.posexplode_tokens(T.raw_tokens(TEXT)).alias("pos", "token"))
    finest = tokens.groupBy(*keys).agg(F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n"),
                                       F.hll_sketch_agg("token", lg_k).alias("words"))
    name = F.concat_ws(",", *[F.when(F.grouping(k) == 0, F.lit(k)) for k in keys])
    cube = finest.cube(*keys).agg(name.alias("grouped_by"), F.sum("n").alias("n"),
                                  F.hll_sketch_estimate(F.hll_union_agg("words")).alias("distinct_words"))
    # without plots the grand total would be a row of its own
    return cube.where("n is not null").select("grouped_by", *keys, "n", F.coalesce("distinct_words", F.lit(0)).alias("distinct_words"))


def sentence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    df = session.spread(plots(spark, data_dir).select(ID, TEXT), ID)
    return U.sentence_scores(df, TEXT, ID)


def extractive_summaries(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    df = session.spread(plots(spark, data_dir).select(ID, TEXT), ID)
    return U.extractive_summary(df, TEXT, ID, k, "summary_out") \
        .select(ID, F.col("summary_out").alias("summary"))


def summaries_by_label(spark: SparkSession, data_dir: str, n: int = 3, seed: int = 42,
                       chars: int = 300, k: int = 2, output_dir: str | None = None) -> DataFrame:
    """Extractive summaries of a few plots of each genre, written as a table and returned."""
    picked = S.sample_per_label(plots(spark, data_dir).select(ID, LABEL, TEXT), n, seed, LABEL, ID)
    picked = picked.withColumn(TEXT, F.coalesce(F.col(TEXT), F.lit("")))
    out = U.extractive_summary(picked, TEXT, ID, k, "extractive_summary")
    out = out.select(LABEL, ID, T.word_count(TEXT).alias("original_words"),
                     F.substring(TEXT, 1, chars).alias("original"), "extractive_summary",
                     T.word_count("extractive_summary").alias("summary_words"))
    return written_table(out, f"{output_dir or session.output_dir(spark, 'summaries_by_label')}/sample_summaries")


def summarize_examples(spark: SparkSession, data_dir: str, n: int = 5, make_fn=None,
                       output_dir: str | None = None) -> DataFrame:
    """Summaries of the first plots by both summarizers, written as a table and returned."""
    first = plots(spark, data_dir).where(F.col(TEXT).isNotNull()).select(ID, TEXT) \
        .orderBy(ID).limit(n)
    out = U.extractive_summary(first, TEXT, ID, 3, "extractive_summary")
    out = U.model_summary(out, TEXT, make_fn, "transformer_summary")
    out = out.select(ID, TEXT, "extractive_summary", "transformer_summary")
    return written_table(out, f"{output_dir or session.output_dir(spark, 'summarize_examples')}/sample_summaries")


def abstractive_summaries(spark: SparkSession, data_dir: str, make_fn=None) -> DataFrame:
    df = session.spread(plots(spark, data_dir).select(ID, TEXT))
    return U.model_summary(df, TEXT, make_fn, "abstractive_summary", 90, 30) \
        .select(ID, "abstractive_summary")


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables (registered as views by name) that
# state exactly what some of the jobs above return; the tests compare them.

_WS = T.WS_CLASS
NEURAL_SQL = (
    "trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(summary, '')), "
    f"'<[^>]+>', ' ', 'g'), 'http[^{_WS}]+|www\\.[^{_WS}]+', ' ', 'g'), "
    f"'[^a-z0-9''{_WS}]', ' ', 'g'), '[{_WS}]+', ' ', 'g'))")
STOPWORDS_SQL = "[" + ", ".join(f"'{w}'" for w in STOPWORDS) + "]"
_WORD_COUNT_SQL = f"len(regexp_extract_all(coalesce(summary, ''), '[^{_WS}]+'))"

CLEAN_SUMMARIES_SQL = f"""
WITH n AS (SELECT plot_id, summary, {NEURAL_SQL} AS neural FROM plots)
SELECT plot_id,
       array_to_string(list_filter(string_split(neural, ' '),
                       lambda x: x <> '' AND NOT list_contains({STOPWORDS_SQL}, x)), ' ')
         AS text_clean_classical,
       neural AS text_clean_neural,
       CAST({_WORD_COUNT_SQL} AS INTEGER) AS text_word_count
FROM n
"""

LENGTH_BY_LABEL_SQL = f"""
SELECT genre, avg(wc) AS mean, median(wc)::DOUBLE AS median, min(wc)::INTEGER AS min,
       max(wc)::INTEGER AS max, count(*)::BIGINT AS n
FROM (SELECT genre, {_WORD_COUNT_SQL} AS wc FROM plots) WHERE genre IS NOT NULL GROUP BY genre
"""

LENGTH_STATS_SQL = f"""
SELECT avg(wc) AS mean, median(wc)::DOUBLE AS median, min(wc)::INTEGER AS min, max(wc)::INTEGER AS max
FROM (SELECT {_WORD_COUNT_SQL} AS wc FROM plots)
"""

LABEL_DISTRIBUTION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, genre ASC NULLS LAST) AS INTEGER) AS rank,
       genre, n, 100.0 * n / sum(n) OVER () AS pct
FROM (SELECT genre, count(*)::BIGINT AS n FROM plots GROUP BY genre)
"""

MISSING_BY_COLUMN_SQL = """
UNPIVOT (SELECT count(*) - count(plot_id) AS plot_id, count(*) - count(title) AS title,
                count(*) - count(summary) AS summary, count(*) - count(genre) AS genre,
                count(*) - count(release_year) AS release_year, count(*) - count(source) AS source,
                count(*) - count(updated_at) AS updated_at FROM plots)
ON COLUMNS(*) INTO NAME column_name VALUE missing
"""

DUPLICATE_ROWS_SQL = """
SELECT (count(*) - (SELECT count(*) FROM (SELECT DISTINCT title, summary, genre, release_year
                                          FROM plots)))::BIGINT AS duplicate_rows FROM plots
"""

CORPUS_CUBE_SQL = f"""
WITH t AS (SELECT genre, source, release_year, plot_id,
                  list_filter(regexp_split_to_array(lower(coalesce(summary, '')), '[{_WS}]+'), lambda x: x <> '') AS words FROM plots),
w AS (SELECT genre, source, release_year, plot_id, unnest(CASE WHEN len(words) = 0 THEN [NULL] ELSE words END) AS word FROM t)
SELECT concat_ws(',', CASE WHEN grouping(genre) = 0 THEN 'genre' END, CASE WHEN grouping(source) = 0 THEN 'source' END,
                 CASE WHEN grouping(release_year) = 0 THEN 'release_year' END) AS grouped_by,
       genre, source, release_year, count(DISTINCT plot_id)::BIGINT AS n, count(DISTINCT word)::BIGINT AS distinct_words
FROM w GROUP BY CUBE (genre, source, release_year)
"""

TOP_WORDS_SQL = f"""
WITH t AS (
  SELECT plot_id, u.pos, u.token
  FROM plots, LATERAL (SELECT unnest(generate_series(1, len(toks))) AS pos, unnest(toks) AS token
                       FROM (SELECT list_filter(regexp_split_to_array(lower(coalesce(summary, '')),
                                                 '[{_WS}]+'), lambda x: x <> '') AS toks)) u
), c AS (SELECT token, count(*)::BIGINT AS n, min((plot_id, pos)) AS first FROM t GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n DESC, first) AS INTEGER) AS rank, token, n
FROM c ORDER BY n DESC, first LIMIT 30
"""

SPLIT_SIZES_SQL = """
WITH c AS (SELECT genre, count(*) AS n FROM plots
           WHERE genre IN ('Action', 'Comedy', 'Horror', 'Romance') GROUP BY genre),
tot AS (SELECT sum(n) AS n, ceil(0.2 * sum(n)) AS t FROM c),
t1 AS (SELECT c.genre, c.n, tot.t * c.n / tot.n AS exact FROM c, tot),
t2 AS (SELECT genre, n, floor(exact) + CASE WHEN row_number() OVER (ORDER BY exact - floor(exact) DESC, genre)
                 <= (SELECT t FROM tot) - (SELECT sum(floor(exact)) FROM t1) THEN 1 ELSE 0 END AS test
       FROM t1),
r AS (SELECT genre, n - test AS rest, test FROM t2),
v0 AS (SELECT ceil(0.125 * sum(rest)) AS v, sum(rest) AS m FROM r),
v1 AS (SELECT r.genre, r.rest, r.test, v0.v * r.rest / v0.m AS exact FROM r, v0),
v2 AS (SELECT genre, rest, test, floor(exact) + CASE WHEN row_number() OVER (ORDER BY exact - floor(exact) DESC, genre)
                 <= (SELECT v FROM v0) - (SELECT sum(floor(exact)) FROM v1) THEN 1 ELSE 0 END AS validation
       FROM v1),
s AS (SELECT 'test' AS split, sum(test) AS n FROM v2 UNION ALL
      SELECT 'validation', sum(validation) FROM v2 UNION ALL
      SELECT 'train', sum(rest - validation) FROM v2)
SELECT split, n::BIGINT AS n, 100.0 * n / sum(n) OVER () AS pct FROM s
"""

LENGTH_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_WORD_COUNT_SQL} AS wc FROM plots),
b AS (SELECT min(wc)::DOUBLE AS lo, max(wc)::DOUBLE AS hi, (max(wc) - min(wc)) / 30.0 AS w FROM v),
g AS (SELECT unnest(generate_series(1, 30)) AS bin),
c AS (SELECT CASE WHEN b.w = 0 THEN 1 ELSE least(floor((wc - b.lo) / b.w)::INTEGER + 1, 30) END AS bin,
             count(*) AS n FROM v, b GROUP BY 1)
SELECT g.bin::INTEGER AS bin, b.lo + (g.bin - 1) * b.w AS lower,
       CASE WHEN g.bin = 30 THEN b.hi ELSE b.lo + g.bin * b.w END AS upper,
       coalesce(c.n, 0)::BIGINT AS n
FROM g CROSS JOIN b LEFT JOIN c USING (bin)
"""

LENGTH_BOX_STATS_SQL = f"""
WITH v AS (SELECT genre, {_WORD_COUNT_SQL} AS wc FROM plots WHERE genre IS NOT NULL),
q AS (SELECT genre, count(*)::BIGINT AS n, quantile_cont(wc, 0.25) AS q1, quantile_cont(wc, 0.5) AS median,
             quantile_cont(wc, 0.75) AS q3 FROM v GROUP BY genre),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.genre, f.n, f.q1, f.median, f.q3,
       min(wc) FILTER (WHERE wc >= lo)::INTEGER AS lower_whisker,
       max(wc) FILTER (WHERE wc <= hi)::INTEGER AS upper_whisker,
       (count(*) FILTER (WHERE wc < lo OR wc > hi))::BIGINT AS outliers
FROM f JOIN v USING (genre) GROUP BY f.genre, f.n, f.q1, f.median, f.q3
"""

CORPUS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plot_id) AS INTEGER) AS rank, * FROM plots
ORDER BY plot_id LIMIT 20
"""

DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT * FROM plots
WHERE summary IS NOT NULL AND genre IS NOT NULL AND regexp_matches(summary, '[^{_WS}]')
"""

VOCABULARY_REDUCTION_SQL = f"""
WITH n AS (SELECT summary, {NEURAL_SQL} AS neural FROM plots),
t AS (SELECT list_filter(regexp_split_to_array(lower(coalesce(summary, '')), '[{_WS}]+'),
                         lambda x: x <> '') AS raw,
             list_filter(string_split(neural, ' '), lambda x: x <> '') AS neu FROM n),
u AS (SELECT 'raw' AS variant, unnest(raw) AS token FROM t
      UNION ALL SELECT 'neural', unnest(neu) FROM t
      UNION ALL SELECT 'classical', unnest(list_filter(neu, lambda x: NOT list_contains({STOPWORDS_SQL}, x)))
      FROM t),
s AS (SELECT variant, count(DISTINCT token)::BIGINT AS vocabulary FROM u GROUP BY variant)
SELECT variant, vocabulary,
       CASE WHEN variant = 'raw' THEN 0.0
            ELSE round_even(100 * (1 - vocabulary / (SELECT vocabulary FROM s WHERE variant = 'raw')), 1)
       END AS reduction_pct
FROM s
"""

_SENTENCES_CTE = f"""
tr AS (SELECT plot_id, summary, regexp_replace(coalesce(summary, ''), '^[{_WS}]+|[{_WS}]+$', '', 'g') AS t
       FROM plots),
pieces AS (SELECT plot_id, unnest(string_split(regexp_replace(t, '([.!?])[{_WS}]+', '\\1' || chr(57344), 'g'),
                                               chr(57344))) AS piece,
                  unnest(generate_series(1, len(string_split(regexp_replace(t, '([.!?])[{_WS}]+',
                                                 '\\1' || chr(57344), 'g'), chr(57344))))) AS k
           FROM tr),
kept AS (SELECT plot_id, k, regexp_replace(piece, '^[{_WS}]+|[{_WS}]+$', '', 'g') AS sentence FROM pieces),
sents AS (SELECT plot_id, (row_number() OVER (PARTITION BY plot_id ORDER BY k) - 1)::INTEGER AS position,
                 sentence FROM kept WHERE sentence <> '')"""

SPLIT_SENTENCES_SQL = f"""
WITH {_SENTENCES_CTE}
SELECT plot_id, position, sentence FROM sents
"""

_SCORES_CTE = f"""{_SENTENCES_CTE},
dt AS (SELECT plot_id, unnest(list_filter(string_split({NEURAL_SQL}, ' '), lambda x: x <> '')) AS token
       FROM plots),
freq AS (SELECT plot_id, token, count(*) AS f FROM dt GROUP BY plot_id, token),
st AS (SELECT plot_id, position,
              unnest(list_filter(string_split({NEURAL_SQL.replace("coalesce(summary, '')", "sentence")}, ' '),
                                 lambda x: x <> '')) AS token FROM sents),
scores AS (SELECT st.plot_id, st.position, count(*)::INTEGER AS n_tokens,
                  sum(coalesce(freq.f, 0)) / sqrt(count(*)) AS score
           FROM st LEFT JOIN freq USING (plot_id, token) GROUP BY st.plot_id, st.position)"""

SENTENCE_SCORES_SQL = f"""
WITH {_SCORES_CTE}
SELECT plot_id, position, n_tokens, score FROM scores
"""

EXTRACTIVE_SUMMARIES_SQL = f"""
WITH {_SCORES_CTE},
nsent AS (SELECT p.plot_id, p.summary, count(s.position) AS n FROM plots p LEFT JOIN sents s USING (plot_id)
          GROUP BY p.plot_id, p.summary),
ntok AS (SELECT plot_id, count(*) AS n FROM dt GROUP BY plot_id),
top AS (SELECT plot_id, position FROM (
          SELECT plot_id, position,
                 row_number() OVER (PARTITION BY plot_id ORDER BY score DESC, position) AS r FROM scores)
        WHERE r <= 3),
chosen AS (SELECT DISTINCT s.plot_id, s.sentence FROM top JOIN sents s USING (plot_id, position)),
picked AS (SELECT s.plot_id, string_agg(s.sentence, ' ' ORDER BY s.position) AS text
           FROM sents s JOIN chosen c ON s.plot_id = c.plot_id AND s.sentence = c.sentence
           GROUP BY s.plot_id),
firsts AS (SELECT plot_id, string_agg(sentence, ' ' ORDER BY position) AS text FROM sents
           WHERE position < 3 GROUP BY plot_id)
SELECT nsent.plot_id,
       CASE WHEN nsent.summary IS NULL THEN NULL
            WHEN nsent.n <= 3 THEN regexp_replace(nsent.summary, '^[{_WS}]+|[{_WS}]+$', '', 'g')
            WHEN coalesce(ntok.n, 0) = 0 THEN firsts.text
            ELSE picked.text END AS summary
FROM nsent LEFT JOIN ntok USING (plot_id) LEFT JOIN picked USING (plot_id) LEFT JOIN firsts USING (plot_id)
"""

CLEAN_TEXT_OPTIONS_SQL = f"""
SELECT plot_id, {NEURAL_SQL} AS cleaned FROM plots
"""

SUMMARIZE_EXAMPLES_SQL = f"""
WITH ex AS ({EXTRACTIVE_SUMMARIES_SQL}),
firsts AS (SELECT plot_id, summary FROM plots WHERE summary IS NOT NULL ORDER BY plot_id LIMIT 5)
SELECT firsts.plot_id, firsts.summary, ex.summary AS extractive_summary,
       'Transformer summarizer unavailable' AS transformer_summary
FROM firsts JOIN ex USING (plot_id)
"""

CORPUS_PROFILE_SQL = f"""
WITH wc AS (SELECT {_WORD_COUNT_SQL} AS wc FROM plots)
SELECT (SELECT count(*) FROM plots)::BIGINT AS rows, 10 AS columns,
       ['plot_id', 'title', 'summary', 'genre', 'release_year', 'source', 'updated_at',
        'text_clean_classical', 'text_clean_neural', 'text_word_count'] AS column_names,
       ({DUPLICATE_ROWS_SQL.strip()}) AS duplicate_rows,
       avg(wc) AS wc_mean, median(wc)::DOUBLE AS wc_median, min(wc)::INTEGER AS wc_min,
       max(wc)::INTEGER AS wc_max
FROM wc
"""

LENGTH_DENSITY_SQL = f"""
WITH v AS (SELECT {_WORD_COUNT_SQL}::DOUBLE AS x FROM plots),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT unnest(generate_series(0, 199)) AS point)
SELECT g.point::INTEGER AS point, s.lo + g.point * (s.hi - s.lo) / 199 AS x,
       sum(exp(-pow(s.lo + g.point * (s.hi - s.lo) / 199 - v.x, 2) / (2 * s.h * s.h)))
         / (s.n * s.h * sqrt(2 * pi())) AS density
FROM g, s, v WHERE s.n >= 2 AND s.h > 0
GROUP BY g.point, s.lo, s.hi, s.n, s.h
"""

LOAD_CORPUS_SQL = """
SELECT * FROM plots
"""


def _inventory_row(name: str, spark_type: str, as_text: str) -> str:
    return f"""SELECT '{name}' AS column_name, '{spark_type}' AS data_type,
       (count(*) - count({name}))::BIGINT AS missing,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(100.0 * (count(*) - count({name})) / count(*), 1) END
         AS missing_pct,
       count(DISTINCT {name})::BIGINT AS distinct_values,
       (SELECT {as_text} FROM plots ORDER BY plot_id LIMIT 1) AS first_value
FROM plots"""


COLUMN_INVENTORY_SQL = "\nUNION ALL\n".join([
    _inventory_row("plot_id", "long", "CAST(plot_id AS VARCHAR)"),
    _inventory_row("title", "string", "title"),
    _inventory_row("summary", "string", "summary"),
    _inventory_row("genre", "string", "genre"),
    _inventory_row("release_year", "integer", "CAST(release_year AS VARCHAR)"),
    _inventory_row("source", "string", "source"),
    _inventory_row("updated_at", "timestamp", "strftime(updated_at, '%Y-%m-%d %H:%M:%S')"),
])
