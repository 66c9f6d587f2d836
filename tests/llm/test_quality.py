"""The byte-level classifier: gradients, coverage of whole texts, and accuracy on texts it has not seen."""

import os
import random

import numpy as np
import pytest

from fabula.llm import quality


def test_gradients_equal_finite_differences():
    model = quality.ByteClassifier()
    for name, values in vars(model).items():
        setattr(model, name, values.astype(float))
    model.bias += 0.01  # a window of nothing would otherwise stand exactly where a filter begins to respond
    texts, labels = [b"some text " * 90, b"short", "é".encode()], np.array([1.0, 0.0, 1.0], np.float32)
    gradients = model.gradients(texts, labels)

    def loss():
        p = model.scores(texts)
        return -np.mean(np.log(np.where(labels == 1, p, 1 - p)))

    for values, gradient, at in ((model.embedding, gradients[0], (ord("t"), 2)), (model.filters, gradients[1], (2, 4, 7)),
                                 (model.bias, gradients[2], (7,)), (model.weights, gradients[3], (3,)),
                                 (model.prior, gradients[4], (0,))):
        before = values[at]
        values[at] = before + 1e-6
        up = loss()
        values[at] = before - 1e-6
        down = loss()
        values[at] = before
        assert gradient[at] == pytest.approx((up - down) / 2e-6, abs=1e-5)


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 960, 961, 5000])
def test_chunks_cover_every_window(size):
    text = np.random.default_rng(size).integers(0, 256, size, np.uint8).tobytes()
    rows = [bytes(r[r != quality.NOTHING].astype(np.uint8)) for r in quality.chunks_of(text)]
    windows = {row[i:i + quality.WIDTH] for row in rows for i in range(len(row) - quality.WIDTH + 1)}
    assert windows == {text[i:i + quality.WIDTH] for i in range(size - quality.WIDTH + 1)}


def test_planted_noise_is_told_from_clean_text(documents, spark):
    draw = random.Random(6)
    texts, marks = [], []
    for i in range(300):  # made-up texts; every third one has marks after its words
        words = ["".join(draw.choices("aeinrst", k=draw.randrange(2, 9))) for _ in range(draw.randrange(20, 150))]
        texts.append(" ".join(w + "#%" if i % 3 == 0 else w for w in words))
        marks.append((i, int(i % 3 != 0)))
    labels = spark.createDataFrame(marks[:200], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(documents(texts), labels).collect()}
    assert np.mean([(scores[i] >= 0.7) == bool(y) for i, y in marks[200:]]) >= 0.95


def test_held_out_accuracy(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", "quality")
    rows = quality.document_quality(spark, data).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.9


def test_odd_rows_get_scores(documents, edge_rows, spark):
    labels = spark.createDataFrame([(4, 1), (10, 0), (None, 1), (11, None)], "doc_id long, quality int")
    rows = quality.score_quality(documents(edge_rows), labels).collect()
    assert len(rows) == len(edge_rows) and all(0 <= r.score <= 1 for r in rows)
