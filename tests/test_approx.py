"""Approximate aggregates stay within their stated error against exact DuckDB answers."""

import math

from fabula.functions.text import WS_CLASS
from fabula.plans import corpus

_TOKENS = (f"unnest(list_filter(regexp_split_to_array(lower(coalesce(summary, '')), '[{WS_CLASS}]+'),"
           " lambda x: x <> ''))")


def test_vocabulary_size_within_five_percent(spark, sf, duck):
    got = {r.genre: (r.n_plots, r.distinct_tokens) for r in corpus.approx_vocabulary_size(spark, sf).collect()}
    exact = dict(duck.execute(f"SELECT genre, count(DISTINCT t) FROM (SELECT genre, {_TOKENS} AS t FROM plots) "
                              "WHERE genre IS NOT NULL GROUP BY genre").fetchall())
    exact[None] = duck.execute(f"SELECT count(DISTINCT t) FROM (SELECT {_TOKENS} AS t FROM plots)").fetchall()[0][0]
    plots = dict(duck.execute("SELECT genre, count(*) FROM plots GROUP BY genre").fetchall())
    assert set(got) == set(exact)
    for genre, (n, d) in got.items():
        assert abs(d - exact[genre]) <= 0.05 * exact[genre]
        assert n == (sum(plots.values()) if genre is None else plots[genre])


def test_approximate_percentiles_rank_within_one_percent(spark, sf, duck):
    rows = corpus.approx_length_by_label(spark, sf).collect()
    wc = f"len(regexp_extract_all(coalesce(summary, ''), '[^{WS_CLASS}]+'))"
    for r in rows:
        values = sorted(v for (v,) in duck.execute(f"SELECT {wc} FROM plots WHERE genre = ?", [r.genre]).fetchall())
        n = len(values)
        assert r.n == n and r.p50 <= r.p90
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
