"""Token counts of whole texts under a SentencePiece BPE model.

A model whose pieces hold the space mark only at their start never merges
across the end of a word, so a text's count is the sum over its pre-tokens (a
run of spaces and the characters up to the next space).  Most pre-tokens are
vocabulary entries.  Those that encode alone as one token are looked up; only
the others go through the merges, once for each distinct one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabula.llm.words import whole_text

MARK = "▁"  # stands for a space inside the model's pieces
PRE_TOKEN = re.compile(" +[^ ]*")


class PreTokenCounts(dict):
    """Tokens of each pre-token, keyed by the pre-token without its first space.

    Starts with the vocabulary entries that encode alone as one token and
    learns the others as they come; ``limit`` bounds what it remembers.
    """

    def __init__(self, model: bytes, limit: int = 400_000):
        import sentencepiece

        super().__init__()
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.limit = limit
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.vocab_size())]
        self.splits = not any(MARK in p.lstrip(MARK) for p in pieces) and all(
            self.encoder.normalize(probe) == MARK + probe.replace(" ", MARK)
            for probe in ("a", " a", "a  b ", "\n\ta", "ﬁ é 　"))
        words = [p[1:].replace(MARK, " ") for p in pieces if p.startswith(MARK)]
        self.whole = {w: 1 for w, ids in zip(words, self.encoder.encode(words, num_threads=1), strict=True)
                      if len(ids) == 1}
        self.update(self.whole)

    def __missing__(self, word: str) -> int:
        if len(self) > self.limit:
            self.clear()
            self.update(self.whole)
        n = len(self.encoder.encode(word)) if word else 1
        if len(word) <= 64:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text, without begin or end tokens."""
        if not text:
            return 0
        if not self.splits:
            return len(self.encoder.encode(text))
        text = text.replace(MARK, " ")
        if "  " in text or text[0] == " ":
            words = [w[1:] for w in PRE_TOKEN.findall(f" {text}")]
        else:
            words = text.split(" ")
        return sum(map(self.__getitem__, words))


def token_count(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Tokens of ``text`` under the SentencePiece model file; 0 for null and empty texts."""
    with open(model_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = PreTokenCounts(model.value)
        for texts in batches:
            yield pd.Series([counts.count(t) for t in texts], dtype="int64")

    return count(whole_text(text))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Null texts count as empty; repeated rows and null ids are kept as they are.
    """
    text = whole_text()
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(docs.sparkSession, F.col("text"), model_path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of the documents table under ``piece_bpe_32k.model`` of ``$TOKENIZER_DIR``."""
    from fabula.llm.words import read_documents

    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_documents(spark, data_dir), path)
