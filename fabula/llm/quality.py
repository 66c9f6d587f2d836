"""A byte-level convolutional classifier for text quality.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it.
Learned filters slide over each chunk and keep their largest response there;
the chunks' responses are averaged, so every part of a text counts however
long it is, and a logistic layer turns them into one probability.  Training
is plain numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabula.llm.words import read_documents, whole_text

WIDTH = 6
FILTERS = 32
EMBEDDING = 8
CHUNK = 512
STEP = CHUNK - 64
NOTHING = 256  # fills the last chunk; its embedding stays zero
BLOCK = 24  # chunks whose responses are held at a time


def chunks_of(text: bytes) -> np.ndarray:
    """The bytes as rows of CHUNK, each repeating the last 64 of the one before."""
    count = 1 + max(0, -(-(len(text) - CHUNK) // STEP))
    padded = np.full((count - 1) * STEP + CHUNK, NOTHING, np.int16)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


class ByteClassifier:
    """Byte embeddings, filters and logistic layer, with training by Adam."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        self.embedding = random.normal(0, 0.5, (NOTHING + 1, EMBEDDING)).astype(np.float32)
        self.embedding[NOTHING] = 0
        self.filters = random.normal(0, 0.3, (WIDTH, EMBEDDING, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.weights = random.normal(0, 0.1, FILTERS).astype(np.float32)
        self.prior = np.zeros(1, np.float32)

    def responses(self) -> np.ndarray:
        """For each place in a filter, the response to every byte."""
        return np.stack([self.embedding @ place for place in self.filters])

    @staticmethod
    def pooled(chunks: np.ndarray, responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response in each chunk, and where it begins."""
        top, at = [], []
        for begin in range(0, len(chunks), BLOCK):
            block = chunks[begin:begin + BLOCK]
            total = responses[0][block[:, :CHUNK - WIDTH + 1]]
            for place in range(1, WIDTH):
                total += responses[place][block[:, place:CHUNK - WIDTH + 1 + place]]
            at.append(total.argmax(1))
            top.append(np.take_along_axis(total, at[-1][:, None], 1)[:, 0])
        return np.concatenate(top), np.concatenate(at)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for each text; an empty one is a chunk of nothing."""
        responses = self.responses()
        found = np.empty(len(texts))
        for i, text in enumerate(texts):
            active = np.maximum(self.pooled(chunks_of(text), responses)[0] + self.bias, 0).mean(0)
            found[i] = 1 / (1 + np.exp(-np.clip(active @ self.weights + self.prior[0], -30, 30)))
        return found

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01,
            decay: float = 1e-3, seed: int = 3) -> ByteClassifier:
        random = np.random.default_rng(seed)
        share = labels.mean() if len(labels) else 0.5
        self.prior[0] = np.log((share + 1e-3) / (1 - share + 1e-3))
        if not 0 < share < 1:
            self.weights[:] = 0
            return self
        parameters = [self.embedding, self.filters, self.bias, self.weights, self.prior]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        steps = epochs * -(-len(texts) // batch)
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for begin in range(0, len(order), batch):
                chosen = order[begin:begin + batch]
                step += 1
                pace = rate * (1 - (step - 1) / steps)
                for p, g, (m, v) in zip(parameters, self.gradients([texts[i] for i in chosen], labels[chosen]), moments,
                                        strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= pace * (m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8) + decay * p)
        return self

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss."""
        parts = [chunks_of(t) for t in texts]
        sizes = np.array([len(p) for p in parts])
        chunks, of_text = np.concatenate(parts), np.repeat(np.arange(len(texts)), sizes)
        top, at = self.pooled(chunks, self.responses())
        active = np.maximum(top + self.bias, 0)
        mean = np.add.reduceat(active, np.cumsum(sizes) - sizes) / sizes[:, None]
        error = (1 / (1 + np.exp(-np.clip(mean @ self.weights + self.prior[0], -30, 30))) - labels) / len(texts)
        back = (error / sizes)[of_text, None] * self.weights * (active > 0)
        d_embedding, d_filters = np.zeros_like(self.embedding), np.zeros_like(self.filters)
        for place in range(WIDTH):
            seen = np.take_along_axis(chunks, at + place, 1)
            d_filters[place] = np.einsum("cfe,cf->ef", self.embedding[seen], back)
            np.add.at(d_embedding, seen, back[..., None] * self.filters[place].T)
        d_embedding[NOTHING] = 0
        return [d_embedding, d_filters, back.sum(0), error @ mean, np.array([error.sum()])]


def training_sample(docs: DataFrame, labels: DataFrame, most_rows: int) -> tuple[list[bytes], np.ndarray]:
    """Bytes and labels of at most ``most_rows`` documents, drawn by a hash of their id."""
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = (docs.select("doc_id", whole_text().cast("binary").alias("text"))
            .join(F.broadcast(drawn), "doc_id")  # at most most_rows pairs of numbers
            .dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas())
    return [bytes(t) for t in rows["text"]], rows["quality"].to_numpy(np.float32)


def score_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 3000) -> DataFrame:
    """doc_id and score, the probability that a text is of good quality, for every document.

    ``labels`` has doc_id and quality (0 or 1) for some documents; rows with a
    null in either are left out, and of several rows for one document the
    lowest counts.  Only texts decide the score.  Null and empty texts get the
    score of a text without bytes; without labels of both kinds every text
    gets the share of good ones, or 0.5 if there are none.
    """
    labels = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.min(F.col("quality").cast("int")).alias("quality")))
    texts, marks = training_sample(docs, labels, most_rows)
    model = docs.sparkSession.sparkContext.broadcast(ByteClassifier().fit(texts, marks))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.value.scores(texts.tolist()), dtype="float64")

    return docs.select("doc_id", score(whole_text().cast("binary")).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document are kept for measuring; a quarter of all documents is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the documents table, learned from the labels of its training part."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    scored = score_quality(read_documents(spark, data_dir), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
