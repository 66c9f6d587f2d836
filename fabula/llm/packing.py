"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut into pieces.  Pieces are
dealt at random into shards of bounded size and each shard is packed by itself,
longest piece first: into the open sequence that it fills best, or else into a
new one.  The length of a new sequence is the one with the least cost for the
tokens it can still expect to hold.  At the end each sequence shrinks to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabula.llm.tables import stored
from fabula.llm.words import count_words, read_documents

LENGTHS = (1024, 2048, 4096, 8192)
SHARD_PIECES = 50_000


def sequence_cost(length: int, attention: float = 1 / 16384) -> float:
    """Relative cost of training on one sequence: linear layers plus attention over its length."""
    return length * (1 + attention * length)


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its sequence, its offset there and that sequence's final length.

    ``sizes`` are at least 1 and at most the longest permitted length.
    """
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    falling = sizes[order]
    # tokens in pieces from each place of the order on, and where pieces of at most r tokens begin
    left = np.append(np.cumsum(falling[::-1])[::-1], 0)
    begins = np.searchsorted(-falling, -np.arange(lengths[-1] + 1), side="left")
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    filled: list[int] = []
    opened: list[int] = []
    rooms: list[int] = []  # distinct free rooms of open sequences, ascending
    having: dict[int, list[int]] = {}  # open sequences by free room
    for place, size in enumerate(falling.tolist()):
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            b = having[room].pop()
            if not having[room]:
                del having[room], rooms[at]
        else:
            def cost(length: int) -> float:
                room = length - size
                return sequence_cost(length) / (size + min(room, int(left[max(place + 1, begins[room])])))
            b, room = len(filled), min((n for n in lengths if n >= size), key=cost)
            filled.append(0)
            opened.append(room)
        bins[order[place]], offsets[order[place]] = b, filled[b]
        filled[b] += size
        if room := room - size:
            if room not in having:
                insort(rooms, room)
                having[room] = []
            having[room].append(b)
    final = np.asarray(lengths)[np.searchsorted(lengths, np.asarray(filled, np.int64))] if filled else np.empty(0, np.int64)
    return bins, offsets, final[bins]


def pack_documents(sizes: DataFrame, lengths: tuple[int, ...] = LENGTHS, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Places every token of rows with doc_id and size (tokens) in a sequence.

    Returns for each piece doc_id, piece_start (its first token in the
    document), piece_size, sequence_id, sequence_offset and sequence_length.
    Rows of size 0 or null take no room and are not in the result; rows with
    equal or null ids are packed like any other.
    """
    longest = max(lengths)
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(longest).cast("long"))
    pieces = stored(sizes.select("doc_id", F.col("size").cast("long").alias("size")).where("size > 0")
                    .withColumn("piece_start", F.explode(starts))
                    .select("doc_id", "piece_start",
                            F.least(F.lit(longest), F.col("size") - F.col("piece_start")).alias("piece_size"),
                            F.monotonically_increasing_id().alias("row")))
    shards = max(1, -(-pieces.count() // shard_pieces))

    def pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        bins, offsets, final = pack(rows["piece_size"].to_numpy(), lengths)
        return pd.DataFrame({"doc_id": rows["doc_id"], "piece_start": rows["piece_start"],
                             "piece_size": rows["piece_size"], "sequence_id": rows["shard"] * 2**32 + bins,
                             "sequence_offset": offsets, "sequence_length": final})

    return (pieces.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("long"))
            .groupBy("shard").applyInPandas(
                pack_shard, "doc_id long, piece_start long, piece_size long, sequence_id long, "
                            "sequence_offset long, sequence_length long"))


def packed_words(docs: DataFrame) -> DataFrame:
    """The texts of documents packed into sequences, measured in words."""
    return pack_documents(docs.select("doc_id", count_words(F.col("text")).alias("size")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table packed into training sequences."""
    return packed_words(read_documents(spark, data_dir))
