"""Keyword evidence and disagreement cases: the words found, and how often a text is read for them."""

from fabula.operators import explain as X

PREDICTIONS = ["a_prediction", "b_prediction"]


def disagreeing(spark, rows):
    df = spark.createDataFrame(rows, "id long, genre string, summary string, a_prediction string, b_prediction string")
    return X.disagreements(df, PREDICTIONS, "genre")


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_evidence_splits_each_text_once(spark):
    dis = disagreeing(spark, [(1, "Horror", "A GHOST in love, dark blood", "Horror", "Romance"),
                              (2, "Action", None, "Action", "Comedy"), (3, None, "no cue", None, "Comedy")])
    found = X.keyword_evidence(dis, PREDICTIONS, "summary", "id")
    assert {tuple(r[:2]): r[2] for r in found.collect()} == {(1, "horror"): ["ghost", "dark", "blood"]}
    assert optimized(found).count("split(") == 1


def test_cases_look_for_evidence_in_their_own_texts_only(spark):
    dis = disagreeing(spark, [(i, "Horror", f"ghost number {i}", "Horror", "Comedy") for i in range(1, 9)])
    evidence = X.case_evidence(dis, PREDICTIONS, "summary", "id", n=2)
    assert sorted(r["id"] for r in evidence.collect()) == [1, 2]
    cases = X.case_rows(dis, evidence, PREDICTIONS, ["a", "b"], "genre", "summary", "id", n=2)
    assert [(r["id"], r["evidence"]) for r in cases.collect()] == [(1, ["ghost"]), (2, ["ghost"])]
