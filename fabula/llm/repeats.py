"""Removing passages that an earlier document already has.

A passage counts as repeated from 13 words on.  Every window of 13 words
contains a characteristic phrase, the one of its phrases with the smallest
hash, so equal windows have equal phrases.  Phrases that recur in other
documents are confirmed by counting.  They become patterns of Aho-Corasick
automata, one for each shard of documents, and the shard's texts are streamed
through them to locate every occurrence.  Only the windows found there are
compared as a whole, and the words of those that an earlier document has go.

Texts with the same words are one class: all but the first are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabula.llm.hashing import mixed, sequence_hashes, utf8_texts, word_hashes
from fabula.llm.near_duplicates import long_lists
from fabula.llm.tables import stored
from fabula.llm.words import read_documents

WINDOW = 13
PHRASE = 5  # words
WORD_BITS = 12  # of each word in a phrase's code
FIRST_SYMBOL = 0x4E00  # words become characters from here on
SHARD = 256  # documents that share an automaton


def word_symbols(words: np.ndarray) -> np.ndarray:
    """A number of 12 bits for each hashed word."""
    return (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def phrase_codes(symbols: np.ndarray) -> np.ndarray:
    """The phrase that begins at each word, as its words' symbols in one number."""
    n = len(symbols) - PHRASE + 1
    codes = np.zeros(max(n, 0), np.int64)
    for i in range(PHRASE):
        codes = codes << WORD_BITS | symbols[i:i + len(codes)]
    return codes


def characteristic_places(codes: np.ndarray) -> np.ndarray:
    """Where each window's characteristic phrase begins, given the codes of a text's phrases."""
    span = WINDOW - PHRASE + 1
    if len(codes) < span:
        return np.empty(0, np.int64)
    ranks = mixed(codes.view(np.uint64))
    return np.lib.stride_tricks.sliding_window_view(ranks, span).argmin(1) + np.arange(len(codes) - span + 1)


def as_text(symbols: np.ndarray) -> str:
    """Word symbols as characters, one for each word."""
    return (symbols + FIRST_SYMBOL).astype("<u2").tobytes().decode("utf-16-le")


def phrase_automaton(codes: np.ndarray) -> ahocorasick.Automaton:
    """An automaton that finds the phrases with these codes in the characters of ``as_text``."""
    shifts = np.arange(PHRASE - 1, -1, -1) * WORD_BITS
    text = as_text((codes[:, None] >> shifts & (1 << WORD_BITS) - 1).ravel())
    found = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for i in range(0, len(text), PHRASE):
        found.add_word(text[i:i + PHRASE])
    found.make_automaton()
    return found


def text_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words, the digest of the joined words, and characteristic phrases of each text."""
    for batch in batches:
        counts, digests, phrases = [], [], []
        for text in utf8_texts(batch.column("text")):
            words = word_hashes(text)
            codes = phrase_codes(word_symbols(words))
            counts.append(len(words))
            digests.append(hashlib.sha256(b" ".join(text.split())).hexdigest())
            phrases.append(np.unique(codes[np.unique(characteristic_places(codes))]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests), long_lists(phrases)],
            ["doc_id", "n_words", "digest", "phrases"])


def located_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each text's windows around its recurring phrases."""
    for batch in batches:
        for begin in range(0, batch.num_rows, SHARD):
            shard = batch.slice(begin, SHARD)
            automaton = phrase_automaton(np.unique(shard.column("phrases").flatten().to_numpy()))
            hashes = []
            for text in utf8_texts(shard.column("text")):
                words = word_hashes(text)
                symbols = word_symbols(words)
                recurring = np.zeros(len(words), bool)
                ends = [end for end, _ in automaton.iter(as_text(symbols))]
                recurring[np.asarray(ends, np.int64) - (PHRASE - 1)] = True
                own = recurring[characteristic_places(phrase_codes(symbols))]
                hashes.append(np.unique(sequence_hashes(words, WINDOW)[own]))
            yield pa.RecordBatch.from_arrays([shard.column("doc_id"), long_lists(hashes)], ["doc_id", "windows"])


def without_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts less the words in windows whose hash is in ``repeated``: removed words, digest and text of the others."""
    for batch in batches:
        before, removed, digests, texts = [], [], [], []
        for text, repeated in zip(utf8_texts(batch.column("text")), batch.column("repeated"), strict=True):
            words = text.split()
            windows = sequence_hashes(word_hashes(text), WINDOW)
            places = np.flatnonzero(np.isin(windows, np.asarray(repeated.values).view(np.uint64)))
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, places, 1)
            np.add.at(edges, places + WINDOW, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = b" ".join([word for word, out in zip(words, gone.tolist(), strict=True) if not out])
            before.append(hashlib.sha256(b" ".join(words)).hexdigest())
            removed.append(int(gone.sum()))
            digests.append(hashlib.sha256(kept).hexdigest())
            texts.append(kept.decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(before, pa.string()), pa.array(removed, pa.int64()),
             pa.array(digests, pa.string()), pa.array(texts, pa.string())],
            ["doc_id", "digest", "n_removed", "new_digest", "kept_text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document less the passages that one with a smaller doc_id has.

    Returns doc_id, n_words, n_removed, digest (SHA-256 of the words left,
    joined by spaces) and kept_text (the same words; null where nothing was
    removed, empty where everything was).  Windows are judged on the texts as
    they come in.  Null texts have no words.  Rows that share an id count as
    one document's; rows with a null id come after all others and stay whole.

    What is shuffled for each phrase or window is its hash and an id; texts
    themselves are read again where they are needed, never stored.
    """
    texts = docs.select("doc_id", "text")
    rows = stored(texts.mapInArrow(text_digests, "doc_id long, n_words long, digest string, phrases array<long>"))
    known = rows.where("doc_id is not null")
    firsts = stored(known.where(F.col("n_words") >= WINDOW).groupBy("digest").agg(F.min("doc_id").alias("first_id")))
    leading = known.join(firsts.select("digest", F.col("first_id").alias("doc_id")), ["digest", "doc_id"])
    phrases = leading.select("doc_id", F.explode("phrases").alias("phrase"))
    recurring = phrases.groupBy("phrase").agg(F.count("*").alias("n")).where("n > 1").select("phrase")
    patterns = stored(phrases.join(recurring, "phrase").groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases")))
    windows = stored(texts.join(patterns, "doc_id").mapInArrow(located_windows, "doc_id long, windows array<long>"))
    windows = windows.select("doc_id", F.explode("windows").alias("window"))
    shared = (windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("window", "first"))
    repeated = stored(windows.join(shared, "window").where("doc_id > first")
                      .groupBy("doc_id").agg(F.collect_set("window").alias("repeated")))
    changed = (texts.join(repeated, "doc_id").mapInArrow(
        without_windows, "doc_id long, digest string, n_removed long, new_digest string, kept_text string")
        .dropDuplicates(["doc_id", "digest"]))
    whole = rows.drop("phrases").join(firsts, "digest", "left").join(changed, ["doc_id", "digest"], "left")
    repeat = F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False))
    return whole.select(
        "doc_id", "n_words",
        F.when(repeat, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(repeat, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("new_digest", "digest")).alias("digest"),
        F.when(repeat, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.col("digest").alias("kept_sha256"))
