"""Every operator takes null, blank and very long texts, repeated rows, empty tables and clashing columns."""

from collections import Counter

import pytest

from fabula.llm import fingerprints, licenses, mixing, near_duplicates, outliers, packing, personal_data, repeats, toxicity


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


ONE_ROW_EACH = {
    "outliers": outliers.reject_outliers,
    "licenses": licenses.find_licenses,
    "near duplicates": near_duplicates.near_duplicates,
    "fingerprints": fingerprints.edited_fingerprints,
    "repeats": repeats.remove_repeats,
    "redaction": personal_data.redact,
    "toxicity": lambda d: toxicity.score_toxicity(d, labels(d.sparkSession), "doc_id").select("doc.doc_id", "score"),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_each_row_gets_a_result(documents, edge_rows, name):
    if name == "fingerprints":
        edge_rows = [r for r in edge_rows if r[0] is not None]
    got = ONE_ROW_EACH[name](documents(edge_rows)).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in edge_rows)


def test_document_filters_keep_their_columns(documents, edge_rows, spark):
    docs = documents(edge_rows)
    for result in (near_duplicates.without_near_duplicates(docs), mixing.mixed_documents(docs), personal_data.redact(docs),
                   toxicity.without_toxic(docs, labels(spark, [(4, 1), (10, 0), (None, 1), (11, None)]))):
        assert result.columns == docs.columns
        result.collect()


def test_packing_leaves_out_texts_without_words(documents, edge_rows):
    placed = packing.packed_words(documents(edge_rows)).collect()
    words = sum(len((r[1] or "").replace("　", "_").split()) for r in edge_rows)
    assert sum(r.piece_size for r in placed) == words


def test_near_duplicates_of_odd_rows(documents):
    from tests.llm.conftest import ODD
    rows = near_duplicates.near_duplicates(documents(ODD)).collect()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[11].component_id == 10 and not by_id[11].kept and by_id[10].kept
    assert all(by_id[i].kept and by_id[i].n_shingles == 0 for i in (1, 2, 3))
