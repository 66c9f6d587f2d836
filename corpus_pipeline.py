"""From raw documents to packed training sequences, in five stages.

Toxic documents go first; one document of each group of near-duplicates stays;
personal data is masked; sources are mixed to their weights; and the mix is
packed into sequences.  Each stage's result is written before the next begins,
so a stage that fails can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fabula.llm.mixing import mixed_documents
from fabula.llm.near_duplicates import without_near_duplicates
from fabula.llm.packing import packed_words
from fabula.llm.personal_data import redact
from fabula.llm.tables import stored
from fabula.llm.toxicity import read_labels, without_toxic
from fabula.llm.words import read_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, learned from the labels in ``sf_dir``, does not reject."""
    return without_toxic(docs, read_labels(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is alike in at least 80% of its five-word shingles."""
    return without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of one training mix, a row for each time one is used."""
    return mixed_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packed_words(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
