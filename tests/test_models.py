"""Metrics, voting, disagreement and split counts on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from fabula.operators import evaluate as E
from fabula.operators import explain as X
from fabula.operators import sampling as S
from fabula.plans.models import vote


def test_metrics_example(spark):
    preds = spark.createDataFrame([("m", t, p) for t, p in zip("AAAB", "AABB")],
                                  "model string, truth string, prediction string")
    m = E.overall_metrics(preds).first()
    assert m.accuracy == pytest.approx(0.75)
    assert m.macro_f1 == pytest.approx(11 / 15) and m.weighted_f1 == pytest.approx(23 / 30)
    rep = {r.label: r for r in E.class_report(preds, ["A", "B", "C"], ["m"]).collect()}
    assert rep["A"].f1 == pytest.approx(0.8) and rep["C"].f1 == 0.0
    assert rep["macro avg"].f1 == pytest.approx(22 / 45) and rep["macro avg"].support == 4


def test_vote_and_disagreement_table(spark):
    rows = [(1, "A", "A", "A", "A"), (2, "A", "B", "B", "B"), (3, "A", "A", "B", "B"),
            (4, "A", "C", "B", "D"), (5, "A", "B", "C", None), (6, "A", "A", "A", None)]
    df = spark.createDataFrame(rows, "id int, truth string, p1 string, p2 string, p3 string")
    v = {r.id: (r.vote, r.votes) for r in df.select("id", vote(["p1", "p2", "p3"]).alias("v"))
         .select("id", "v.*").collect()}
    assert v == {1: ("A", 3), 2: ("B", 3), 3: ("B", 2), 4: ("C", 1), 5: ("B", 1), 6: ("A", 2)}
    d = {r.id: (r.num_unique_predictions, r.all_wrong)
         for r in X.disagreements(df, ["p1", "p2", "p3"], "truth").collect()}
    assert d == {3: (2, False), 4: (3, True), 5: (2, True)}


def test_split_counts_follow_the_rule(spark):
    counts = {"de": 129, "en": 620, "es": 106, "fr": 145}
    q = S.split_quotas(counts, 0.2, 0.1)
    assert {k: (counts[k] - t - v, v, t) for k, (t, v) in q.items()} == {
        "de": (90, 13, 26), "en": (434, 62, 124), "es": (74, 11, 21), "fr": (102, 14, 29)}
    rows = [(i, lab) for lab, n in counts.items() for i in range(n)]
    df = spark.createDataFrame([(i * 10 + k, lab) for k, (i, lab) in enumerate(rows)], "id long, lab string")
    split = S.stratified_split(df, "lab", "id", list(counts))
    got = {(r.lab, r.split): r.n for r in split.groupBy("lab", "split").agg(F.count("*").alias("n")).collect()}
    assert got[("en", "test")] == 124 and got[("de", "validation")] == 13 and got[("fr", "train")] == 102
    again = S.stratified_split(df.repartition(7), "lab", "id", list(counts))
    assert split.exceptAll(again).count() == 0


def test_split_rejects_tiny_classes(spark):
    with pytest.raises(ValueError):
        S.split_quotas({"a": 10, "b": 1}, 0.2, 0.1)
