"""A small convolutional classifier for toxic text.

Words are hashed, and the hashes that enough training texts hold have rows in
an embedding table; the range of hashes is so wide that words hardly ever
share one.  Filters of several widths
slide over the embedded words; each filter's largest response anywhere in the
text enters a logistic layer, so one abusive phrase counts as much in a long
text as in a short one.  Training is plain numpy on a bounded sample of
labelled documents; scoring runs over all documents inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabula.llm.tables import stored
from fabula.llm.words import read_documents, whole_text

HASHES = 1 << 30
WIDTHS = (1, 2, 3)
FILTERS = 12  # of each width
EMBEDDING = 12
RARE = 5  # words in fewer documents of the sample have no embedding
BLOCK = 100_000  # words of a text that are looked at together


def word_hashes(text: Column) -> Column:
    """The text's words, lower-cased and hashed."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(HASHES)).cast("int"))


class ConvolutionalClassifier:
    """Embedding table, filters and logistic layer, with training by Adam."""

    def __init__(self, known: np.ndarray, seed: int = 5):
        """``known`` holds the hashes of words with an embedding, ascending; the table's last row is for all others."""
        random = np.random.default_rng(seed)
        self.known = known
        self.embedding = random.normal(0, 0.1, (len(known) + 1, EMBEDDING)).astype(np.float32)
        self.embedding[-1] = 0
        self.filters = [random.normal(0, 0.3, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.weights = random.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.prior = np.zeros(1, np.float32)

    @classmethod
    def trained(cls, texts: list[np.ndarray], labels: np.ndarray, **options) -> ConvolutionalClassifier:
        """A classifier for hashed texts, with embeddings for the words that at least RARE of them hold."""
        found, counts = np.unique(np.concatenate([np.unique(t) for t in texts] or [np.empty(0, np.int32)]), return_counts=True)
        model = cls(found[counts >= RARE])
        return model.fit([model.rows(t) for t in texts], labels, **options)

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """The words' rows in the embedding table."""
        at = np.searchsorted(self.known, hashes)
        return np.where(np.append(self.known, -1)[at] == hashes, at, len(self.known)).astype(np.int32)

    def responses(self) -> list[np.ndarray]:
        """For each width and place in a filter, the response to every row of the embedding table."""
        return [np.stack([self.embedding @ place for place in f]) for f in self.filters]

    @staticmethod
    def pooled(ids: np.ndarray, responses: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter over a text, and where its words begin (-1 for none)."""
        best = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        at = np.full(len(WIDTHS) * FILTERS, -1)
        for begin in range(0, len(ids), BLOCK):
            block = ids[begin:begin + BLOCK + max(WIDTHS) - 1]
            for k, (width, table) in enumerate(zip(WIDTHS, responses, strict=True)):
                n = len(block) - width + 1
                if n < 1:
                    continue
                total = table[0][block[:n]]
                for place in range(1, width):
                    total += table[place][block[place:place + n]]
                where = total.argmax(0)
                top = total[where, np.arange(FILTERS)]
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                better = (top > best[own]) | (at[own] < 0)
                best[own] = np.where(better, top, best[own])
                at[own] = np.where(better, begin + where, at[own])
        return best, at

    def score(self, ids: np.ndarray, responses: list[np.ndarray]) -> float:
        """Probability that the text is toxic; a text without words gets the one of no response."""
        active = np.maximum(self.pooled(ids, responses)[0] + self.bias, 0)
        return float(1 / (1 + np.exp(-np.clip(active @ self.weights + self.prior[0], -30, 30))))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 4, batch: int = 32,
            rate: float = 0.01, decay: float = 1e-2, seed: int = 5) -> ConvolutionalClassifier:
        """Train on texts given as rows of the embedding table."""
        random = np.random.default_rng(seed)
        self.embedding[:-1, 0] = self.association(texts, labels)[:-1]
        share = labels.mean() if len(labels) else 0.0
        self.prior[0] = np.log((share + 1e-3) / (1 - share + 1e-3))
        if not 0 < share < 1:
            self.weights[:] = 0
            return self
        parameters = [self.embedding, *self.filters, self.bias, self.weights, self.prior]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for begin in range(0, len(order), batch):
                chosen = order[begin:begin + batch]
                gradients, rows = self.gradients([texts[i] for i in chosen], labels[chosen])
                step += 1
                for i, (p, g, (m, v)) in enumerate(zip(parameters, gradients, moments, strict=True)):
                    own = rows if i == 0 else slice(None)
                    m[own] = 0.9 * m[own] + 0.1 * g
                    v[own] = 0.999 * v[own] + 0.001 * g * g
                    p[own] -= rate * (m[own] / (1 - 0.9 ** step) / (np.sqrt(v[own] / (1 - 0.999 ** step)) + 1e-8)
                                      + decay * p[own])
        return self

    def association(self, texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """How surely each word goes with toxic texts: standard errors of its log odds ratio beyond two.

        The first dimension of the embedding starts from this, so that words
        too rare to be learned from alone don't have to be found by chance.
        """
        held = lambda some: np.bincount(np.concatenate([np.unique(t) for t in some] or [np.empty(0, int)]),
                                        minlength=len(self.embedding))
        seen, toxic = held(texts), held([t for t, y in zip(texts, labels, strict=True) if y])
        ratio = (toxic + 0.5) / (seen - toxic + 0.5) * (len(texts) - labels.sum() + 1) / (labels.sum() + 1)
        error = np.sqrt(1 / (toxic + 0.5) + 1 / (seen - toxic + 0.5))
        return np.where(seen > 0, np.maximum(np.log(ratio) / error - 2, 0), 0)

    def gradients(self, texts: list[np.ndarray], labels: np.ndarray):
        """Gradients of the mean log loss, and the embedding rows that the first of them is for."""
        rows = np.unique(np.concatenate([*texts, [len(self.known)]]))
        embedding = self.embedding[rows]
        responses = [np.stack([embedding @ place for place in f]) for f in self.filters]
        d_embedding, d_filters = np.zeros_like(embedding), [np.zeros_like(f) for f in self.filters]
        d_bias, d_weights, d_prior = np.zeros_like(self.bias), np.zeros_like(self.weights), np.zeros(1, np.float32)
        for text, label in zip(texts, labels, strict=True):
            ids = np.searchsorted(rows, text)
            top, at = self.pooled(ids, responses)
            active = np.maximum(top + self.bias, 0)
            error = np.float32((1 / (1 + np.exp(-np.clip(active @ self.weights + self.prior[0], -30, 30))) - label)
                               / len(texts))
            d_weights += error * active
            d_prior += error
            back = error * self.weights * (active > 0)
            d_bias += back
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                if len(ids) < width:
                    continue
                for place in range(width):
                    words = ids[at[own] + place]
                    d_filters[k][place] += embedding[words].T * back[own]
                    np.add.at(d_embedding, words, back[own][:, None] * self.filters[k][place].T)
        d_embedding[-1] = 0
        return [d_embedding, *d_filters, d_bias, d_weights, d_prior], rows


def training_sample(docs: DataFrame, labels: DataFrame, most_rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed texts and labels of at most ``most_rows`` documents, drawn by a hash of their id."""
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most most_rows pairs of numbers
            .select("doc_id", "toxic", word_hashes(whole_text()).alias("ids"))
            .dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas())
    return [np.asarray(t, np.int32) for t in rows["ids"]], rows["toxic"].to_numpy(np.float32)


def language_thresholds(scored: DataFrame, labels: DataFrame, common: int = 200) -> tuple[dict[str, float], float]:
    """For each language the score from which documents are rejected with the fewest errors, and one for all others.

    Errors are counted in steps of 0.01 over ``labels``.  Each language adds
    ``common`` documents with the error rates of all languages to its own, so
    the fewer labels it has, the nearer it stays to the common threshold.
    Equally good steps give the one nearest to 0.5.
    """
    step = F.floor(F.col("score") * 100).cast("int")
    rows = (scored.join(labels, "doc_id")
            .groupBy("lang", step.alias("step")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas())

    def errors(group: pd.DataFrame) -> np.ndarray:
        toxic, n = (np.bincount(group["step"], group[c], minlength=101) for c in ("toxic", "n"))
        return np.append(0, np.cumsum(toxic))[:101] + np.cumsum((n - toxic)[::-1])[::-1]

    def best(wrong: np.ndarray) -> float:
        return min(range(1, 101), key=lambda s: (round(wrong[s], 6), abs(s - 50))) / 100

    if rows.empty:
        return {}, 0.5
    everywhere = errors(rows) / rows["n"].sum()
    return {lang: best(errors(group) + common * everywhere) for lang, group in rows.groupby("lang")}, best(everywhere)


def score_toxicity(docs: DataFrame, labels: DataFrame, *keep: str, most_rows: int = 6000) -> DataFrame:
    """Toxicity of every document: the columns ``keep`` as the struct ``doc``, score and threshold.

    ``labels`` has doc_id and toxic (0 or 1) for some documents; rows with a
    null in either are left out, and of several rows for one document the
    highest counts.  A quarter of them sets each language's threshold, and the
    model learns from a sample of the others.  Texts alone decide the score.
    Null and empty texts get the score of a text without any known word.
    """
    labels = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    for_thresholds = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    texts, marks = training_sample(docs, labels.where(~for_thresholds), most_rows)
    model = docs.sparkSession.sparkContext.broadcast(ConvolutionalClassifier.trained(texts, marks))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        responses = model.value.responses()
        for texts in batches:
            yield pd.Series([model.value.score(model.value.rows(ids), responses) for ids in texts], dtype="float64")

    scored = stored(docs.select("doc_id", "lang", F.struct(*keep).alias("doc"),
                                F.pandas_udf(score, "double")(word_hashes(whole_text())).alias("score")))
    thresholds, common = language_thresholds(scored, labels.where(for_thresholds))
    chosen = [x for item in thresholds.items() for x in map(F.lit, item)]
    threshold = F.coalesce(F.create_map(*chosen)[F.col("lang")], F.lit(common)) if chosen else F.lit(common)
    return scored.select("doc", "score", threshold.alias("threshold"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents below their language's toxicity threshold; columns stay as they are."""
    return score_toxicity(docs, labels, *docs.columns).where("score < threshold").select("doc.*")


def in_training_part(doc_id: Column) -> Column:
    """Whether labels of this document may be learned from; a fifth of all documents is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity labels of the training part."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where(in_training_part(F.col("doc_id")))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of the documents table, learned from its training part."""
    scored = score_toxicity(read_documents(spark, data_dir), read_labels(spark, data_dir), "doc_id")
    return scored.select("doc.doc_id", F.coalesce(~in_training_part(F.col("doc.doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "threshold",
                         (F.col("score") >= F.col("threshold")).alias("rejected"))
