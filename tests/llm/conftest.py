import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, kept string, `found` string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts or (doc_id, text, lang, source) rows.

    It has further columns, named like some that the operators add.
    """
    def build(rows, partitions=3):
        rows = [r if isinstance(r, tuple) else (i, r, "en", "web") for i, r in enumerate(rows)]
        rows = [(i, t, lang, source, None if t is None else len(t), 7, "x", None) for i, t, lang, source in rows]
        return spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    return build


# Made up for the tests: blank, null and odd texts, repeated rows, null ids, languages and sources.
ODD = [(1, None, "en", "web"), (2, "", "en", None), (3, " \n\t ", None, "web"), (4, "one", "en", "web"),
       (4, "one", "en", "web"), (None, "a text without an id", "en", "web"), (None, "a text without an id", "en", "web"),
       (7, "w " * 30_000, "en", "web"), (8, "\x00 ß ▁ 😀　x", "de", ""), (9, "x" * 5000, "en", "web"),
       (10, "the same words again and again in two of the rows of this table here", "en", "web"),
       (11, "the same words again and again in two of the rows of this table here", "en", "web")]


@pytest.fixture(params=["odd", "empty"])
def edge_rows(request):
    return ODD if request.param == "odd" else []
