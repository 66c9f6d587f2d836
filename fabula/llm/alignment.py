"""Alignment of two tokenizers' tokens over the same texts.

Token A of a text and token B are linked when they share a byte.  Every token
points to the farthest-right token that it overlaps; doubling these pointers
until they stand still leaves each at the last token of its connected group,
so texts of any length take a logarithmic number of vectorised steps.

No token of either vocabulary reaches over the space after a word, so texts
are cut there and equal segments of a chunk of documents are aligned once.
How common a link is comes from all documents: chunks count the documents that
hold each pair of ids, sums over chunks give the corpus' counts, and each chunk
gets back those of its own pairs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fabula.llm.tables import stored
from fabula.llm.words import read_documents, whole_text

CHUNK = 8 << 20  # characters aligned at a time, a longer text being a chunk of its own
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # no merges across these
CUT = re.compile(r"(?<=\S) (?!\Z)")
SPACED = re.compile(r"\s ")
ALIGNED = ("chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "segments binary, links binary, pairs array<long>, holders array<long>")
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library; special tokens count as plain text.

    Its merges must stand in the order of the ids that they make, as tiktoken expects, which encodes faster.
    """

    def __init__(self, model: bytes):
        import tiktoken

        content = json.loads(model)
        vocabulary, alphabet = content["model"]["vocab"], byte_alphabet()
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        made = [vocabulary[left + right] for left, right in merges]
        if made != sorted(made) or content["pre_tokenizer"].get("type") != "ByteLevel":
            raise ValueError("not a byte-level vocabulary with ids in the order of its merges")
        special = {t["content"] for t in content["added_tokens"] if t["special"]}
        self.spelled = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if token not in special:
                self.spelled[i] = bytes(alphabet[c] for c in token)
        ranks = {token: i for i, token in enumerate(self.spelled) if token}
        self.encoder = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, segments: list[str]) -> list[list[int]]:
        return [self.encoder.encode_ordinary(f" {s}") for s in segments]


class PieceTokens:
    """A SentencePiece vocabulary with byte fallback, which adds the first space itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.vocab_size())]
        self.spelled = [bytes([int(p[3:5], 16)]) if self.encoder.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]

    def encode(self, segments: list[str]) -> list[list[int]]:
        return self.encoder.encode(segments, num_threads=1)


def segments_of(text: str) -> list[str]:
    """The text in pieces that are encoded apart, each without the one space before it.

    Only a space between a character other than white space and further text is a place to cut.
    """
    odd = text[:1] == " " or text[-1:] == " " or SPACED.search(text)
    return CUT.split(text) if odd else text.split(" ")


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For tokens A and then B, given where they end, the number of the last token in their connected group."""
    covering = np.searchsorted(a_ends, b_ends)
    own = len(a_ends) + np.arange(len(b_ends))
    pointers = np.concatenate([len(a_ends) + np.searchsorted(b_ends, a_ends),
                               np.where(a_ends[covering] == b_ends, own, covering)])
    while True:
        further = pointers[pointers]
        if (further == pointers).all():
            return pointers
        pointers = further


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of stretches with these starts and lengths, one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in ascending order, and for each value its place among them."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    new = np.append(True, values[1:] != values[:-1])[:len(values)]
    places = np.empty(len(values), np.int64)
    places[order] = np.cumsum(new) - 1
    return values[new], places


def spell(vocabulary: ByteTokens | PieceTokens, ids: list[list[int]]) -> bytes:
    return b"".join(map(vocabulary.spelled.__getitem__, chain.from_iterable(ids)))


class Segments:
    """Alignment of distinct segments: counts, written groups, and the id pairs of each one's links."""

    def __init__(self, segments: list[str], a: ByteTokens, b: PieceTokens):
        n = len(segments)
        a_ids, b_ids = a.encode(segments), b.encode(segments)
        self.whole = np.ones(n, bool)
        if not spell(a, a_ids) == spell(b, b_ids) == "".join([f" {s}" for s in segments]).encode():
            self.whole = np.array([spell(a, [x]) == spell(b, [y]) == f" {s}".encode()
                                   for s, x, y in zip(segments, a_ids, b_ids, strict=True)], bool)
            a_ids, b_ids = ([x if whole else [] for x, whole in zip(ids, self.whole, strict=True)] for ids in (a_ids, b_ids))
        self.n_a, self.n_b = (np.fromiter(map(len, ids), np.int64, n) for ids in (a_ids, b_ids))
        a_flat, b_flat = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
        a_ends, b_ends = (np.cumsum(np.array([len(t) for t in v.spelled])[flat])
                          for v, flat in ((a, a_flat), (b, b_flat)))
        of_a, of_b = (np.repeat(np.arange(n), counts) for counts in (self.n_a, self.n_b))

        last = last_of_group(a_ends, b_ends)
        ids = np.concatenate([a_flat, b_flat])
        order = np.argsort(last, kind="stable")  # group by group, in each the tokens A first
        group, side = last[order], order >= len(a_flat)
        ends_group = np.append(group[1:] != group[:-1], True)[:len(order)]
        ends_side = np.append(side[1:] != side[:-1], True)[:len(order)]
        known, place = distinct(ids[order] * 3 + np.where(ends_group, 2, ends_side))
        written = np.array([f"{i // 3}{',|;'[i % 3]}" for i in known.tolist()], object)[place]
        at = np.append(0, np.cumsum(self.n_a + self.n_b))
        self.written = ["".join(written[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)]
        self.n_groups = np.bincount(np.concatenate([of_a, of_b])[order][ends_group], minlength=n)

        cuts = distinct(np.concatenate([a_ends, b_ends]))[0]  # two tokens overlap in one stretch between neighbouring ends
        link_a, link_b = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        self.pairs, self.links = distinct(a_flat[link_a] << 32 | b_flat[link_b])
        self.n_links = np.bincount(of_a[link_a], minlength=n)


def align_chunk(texts: list[str], a: ByteTokens, b: PieceTokens) -> dict:
    """Columns of ALIGNED for the texts of one chunk; what all of them share stands in the first row."""
    numbers: dict[str, int] = {}
    found = [[numbers.setdefault(s, len(numbers)) for s in segments_of(t)] if t else [] for t in texts]
    segments = Segments(list(numbers), a, b)
    found = [np.array(f, np.int32) for f in found]
    found = [f if segments.whole[f].all() else f[:0] for f in found]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    flat, doc = np.concatenate(found), np.repeat(np.arange(len(found)), sizes)
    total = lambda values: np.bincount(doc, values[flat], len(found)).astype(np.int64)

    held, _ = distinct(doc * len(numbers) + flat)  # each segment once for each document
    holder, segment = np.divmod(held, max(1, len(numbers)))
    counts = segments.n_links[segment]
    starts = np.cumsum(segments.n_links) - segments.n_links
    pair = segments.links[ragged(starts[segment], counts)]
    held, _ = distinct(np.repeat(holder, counts) * len(segments.pairs) + pair)
    holders = np.bincount(held % max(1, len(segments.pairs)), minlength=len(segments.pairs))
    first = lambda value: [value] + [None] * (len(texts) - 1)
    return {"n_a": total(segments.n_a), "n_b": total(segments.n_b), "n_groups": total(segments.n_groups),
            "n_links": total(segments.n_links),
            "groups_sha256": [sha256("".join(map(segments.written.__getitem__, f.tolist()))[:-1].encode()).hexdigest()
                              if len(f) else "" for f in found],
            "segments": [f.tobytes() for f in found],
            "links": first(np.concatenate([[len(numbers)], segments.n_links, segments.links]).astype(np.int32).tobytes()),
            "pairs": first(segments.pairs), "holders": first(holders)}


def chunks(docs: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows in stretches of about CHUNK characters."""
    size = docs["text"].str.len().cumsum() // CHUNK
    for _, rows in docs.groupby(size.to_numpy()):
        yield rows


def add_counts(docs: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
    """Results of one chunk's documents, given the corpus' counts of its pairs."""
    links = np.frombuffer(docs["links"].dropna().iloc[0], np.int32)
    n = links[0]
    of_link = np.repeat(np.arange(n), links[1:n + 1])
    pairs = links[n + 1:]
    out = docs[["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]].copy()
    out["doc_id"] = out["doc_id"].astype("Int64")
    for name in ("n_best", "count_sum"):
        of_pair = np.zeros(len(values), np.int64)
        of_pair[values["place"]] = values[name]
        # sums stay exact: whole numbers far below 2 ** 53
        of_segment = np.bincount(of_link, of_pair[pairs], n).astype(np.int64)
        out[name] = [int(of_segment[np.frombuffer(s, np.int32)].sum()) for s in docs["segments"]]
    return out[[c.split(" ")[0] for c in RESULT.split(", ")]]


def align_tokens(docs: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """Groups and links between the tokens of two vocabularies in every document.

    ``n_best`` counts the links whose pair of ids is held by as many documents
    as any pair with the same token A; ``count_sum`` adds up the documents that
    hold each link's pair.  Null and empty texts, and those that a vocabulary
    doesn't give back byte by byte, have no tokens: all numbers are 0 and the
    groups' digest is empty.  Repeated rows count as documents of their own.
    """
    context = docs.sparkSession.sparkContext
    models = []
    for path in (byte_model, piece_model):
        with open(path, "rb") as f:
            models.append(context.broadcast(f.read()))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = ByteTokens(models[0].value), PieceTokens(models[1].value)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in chunks(batch):
                yield pd.DataFrame({"chunk": chunk, "doc_id": rows["doc_id"].astype("Int64").array,
                                    **align_chunk(rows["text"].tolist(), a, b)})
                chunk += 1

    aligned = stored(docs.select("doc_id", whole_text().alias("text")).mapInPandas(align, ALIGNED))
    held = (aligned.where("pairs is not null")
            .select(F.col("chunk").alias("of_chunk"), F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "held"))
            .select("of_chunk", "place", F.col("held.pairs").alias("pair"), F.col("held.holders").alias("n")))
    counts = held.groupBy("pair").agg(F.sum("n").alias("count_sum"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = counts.withColumn("n_best", (F.col("count_sum") == F.max("count_sum").over(same_a)).cast("long"))
    values = held.join(counts, "pair").select("of_chunk", "place", "n_best", "count_sum")
    return (aligned.drop("pairs", "holders").groupBy("chunk").cogroup(values.groupBy("of_chunk"))
            .applyInPandas(add_counts, RESULT))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` (default folder: ``$TOKENIZER_DIR``) over all documents."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))
