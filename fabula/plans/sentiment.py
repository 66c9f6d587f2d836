"""Sentiment jobs: per-plot lexicon score, per-genre statistics and density curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabula import session
from fabula.operators import profile as P
from fabula.operators import sentiment as Se
from fabula.plans.corpus import ID, LABEL, TEXT, plots
from fabula.sources.corpus import write_table


def document_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    df = session.spread(plots(spark, data_dir).select(ID, LABEL, TEXT))
    return Se.lexicon_sentiment(df, TEXT).select(ID, LABEL, "n_tokens", "pos", "neg", "sentiment")


def sentiment_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    scored = document_sentiment(spark, data_dir).where(F.col(LABEL).isNotNull())
    return P.kde_grid(scored, "sentiment", points, 2.0, [LABEL])


def sentiment_by_genre(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-genre sentiment statistics; also writes them and the per-genre density curves."""
    scored = document_sentiment(spark, data_dir).where(F.col(LABEL).isNotNull())
    stats = Se.describe_by(scored, "sentiment", LABEL)
    out = output_dir or session.output_dir(spark, "sentiment_by_genre")
    write_table(stats, f"{out}/sentiment_stats")
    write_table(P.kde_grid(scored, "sentiment", 100, 2.0, [LABEL]), f"{out}/sentiment_density")
    return stats


# --------------------------------------------------------------------------- reference SQL

def _words_sql(words) -> str:
    return "[" + ", ".join(f"'{w}'" for w in words) + "]"


DOCUMENT_SENTIMENT_SQL = f"""
WITH t AS (SELECT plot_id, genre,
                  list_filter(regexp_split_to_array(lower(coalesce(summary, '')), '[{Se.T.WS_CLASS}]+'),
                              lambda x: x <> '') AS toks FROM plots)
SELECT plot_id, genre, len(toks)::INTEGER AS n_tokens,
       len(list_filter(toks, lambda x: list_contains({_words_sql(Se.POSITIVE_WORDS)}, x)))::INTEGER AS pos,
       len(list_filter(toks, lambda x: list_contains({_words_sql(Se.NEGATIVE_WORDS)}, x)))::INTEGER AS neg,
       (len(list_filter(toks, lambda x: list_contains({_words_sql(Se.POSITIVE_WORDS)}, x)))
        - len(list_filter(toks, lambda x: list_contains({_words_sql(Se.NEGATIVE_WORDS)}, x))))
        / greatest(len(toks), 1) AS sentiment
FROM t
"""

SENTIMENT_BY_GENRE_SQL = f"""
WITH d AS ({DOCUMENT_SENTIMENT_SQL})
SELECT genre, count(*)::BIGINT AS n, avg(sentiment) AS mean, stddev_samp(sentiment) AS std,
       min(sentiment) AS min, quantile_cont(sentiment, 0.25) AS p25, quantile_cont(sentiment, 0.5) AS p50,
       quantile_cont(sentiment, 0.75) AS p75, max(sentiment) AS max
FROM d WHERE genre IS NOT NULL GROUP BY genre
"""

SENTIMENT_DENSITY_SQL = f"""
WITH v AS (SELECT genre, sentiment AS x FROM ({DOCUMENT_SENTIMENT_SQL}) WHERE genre IS NOT NULL),
s AS (SELECT genre, count(*) AS n, min(x) AS lo, max(x) AS hi,
             stddev_samp(x) * pow(count(*), -0.2) AS h FROM v GROUP BY genre),
g AS (SELECT unnest(generate_series(0, 99)) AS point),
grid AS (SELECT s.genre, g.point, s.lo - 2 * s.h + g.point * (s.hi - s.lo + 4 * s.h) / 99 AS gx, s.n, s.h
         FROM s, g WHERE s.n >= 2 AND s.h > 0)
SELECT grid.genre, grid.point::INTEGER AS point, grid.gx AS x,
       sum(exp(-pow(grid.gx - v.x, 2) / (2 * grid.h * grid.h))) / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM grid JOIN v USING (genre) GROUP BY grid.genre, grid.point, grid.gx, grid.n, grid.h
"""
