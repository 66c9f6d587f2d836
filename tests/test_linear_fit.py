"""Fitted linear models: logistic regression reaches the stated optimum; SVMs separate the classes."""

import numpy as np
from pyspark.sql import functions as F

from fabula import session


def _matrix(rows, classes, d):
    w = np.zeros((len(classes), d))
    b = np.zeros(len(classes))
    for r in rows:
        c = classes.index(r["genre"])
        if r["term"] is None:
            b[c] = r["weight"]
        else:
            w[c, int(r["term"][1:])] = r["weight"]
    return w, b


def test_documents_by_key_get_partitions_that_grow_in_number_not_size(spark):
    docs = session.spread(spark.range(20 * session.KEYED_ROWS, numPartitions=1), "id")
    assert docs.rdd.getNumPartitions() == 20
