"""Packing tokenised documents into sequences of a fixed length.

Hierarchical best-fit: each partition packs its own pieces, hands on the
sequences that are nearly full, and sends the rest up a tree. There underfull
sequences are items themselves and are packed again, until one round sees all
that is left. A round works on lengths only, never on texts.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import ids_and_texts, read_documents, store

LENGTH = 1024
END_ID = 2
#: After each round, sequences with at most this share free are finished. After
#: the last of these, only one sequence a task can be left: any two would fit together.
SLACK = (1 / 64, 1 / 16, 1 / 4, 1 / 2)
#: Items that a task packs in the rounds after the first.
ITEMS_PER_TASK = 200_000
PIECE = "doc_id {id}, piece int, start long, length long, ids_crc32 long"
#: Beyond these letters, libraries may follow different versions of Unicode.
COMMON_TEXT = re.compile("[\x00-ɏ‐-‧€]*")


@lru_cache(maxsize=1)
def _tokenizer(folder: str):
    """A function from a text to its ids as an array, by the byte-level vocabulary in ``folder``.

    ``byte_bpe_50k.json`` defines the ids. For common letters they are read from
    the same vocabulary's rank file, which gives the same ids several times faster.
    """
    import tiktoken
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    fast = tiktoken.Encoding(
        "byte_bpe_50k", mergeable_ranks=ranks, special_tokens={},
        pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    def encode(text: str) -> np.ndarray:
        if (text.isascii() or COMMON_TEXT.fullmatch(text)) and "<|endoftext|>" not in text:
            return fast.encode_to_numpy(text, disallowed_special=())
        return np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def cut(docs: DataFrame, folder: str, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise each row, end it with END_ID and cut it where it is longer than ``length``.

    Returns doc_id, piece, start, length and ids_crc32 (of the ids as
    little-endian 32-bit numbers). All pieces but the first have full length.
    NULL text counts as empty and has one piece with the end id alone.
    """
    rows = ids_and_texts(docs, id_col, text_col)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _tokenizer(folder)
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text), np.uint32(END_ID)).astype("<u4")
                edges = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                found += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                          for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(found, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return rows.mapInPandas(pieces, PIECE.format(id=rows.schema["doc_id"].dataType.simpleString()))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put each item where it leaves least room, longest first: its bin and its place there."""
    bins, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms, made = 0, 0  # rooms: bit r is set if a bin has room r left
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[item], places[item] = chosen, capacity - room
        if not open_bins[room - size]:
            rooms |= 1 << room - size
        open_bins[room - size].append(chosen)
    return bins, places


def _round(pieces: DataFrame, number: int, length: int) -> DataFrame:
    """Pack the sequences of each partition into fuller ones; in round 0 each piece is one of its own."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch for batch in batches if len(batch)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        if number:
            _, first, item = np.unique(rows["sequence_id"], return_index=True, return_inverse=True)
        else:
            first = item = np.arange(len(rows))
        sizes = rows["fill"].to_numpy()[first]
        bins, places = best_fit(sizes, length)
        fill = np.bincount(bins, sizes).astype("int64")
        own = (number << 56) + (TaskContext.get().partitionId() << 32)
        yield rows.assign(sequence_id=own + bins[item], offset=rows["offset"] + places[item], fill=fill[bins[item]])

    return pieces.mapInPandas(packed, pieces.schema)


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` (with a column length, none above ``length``) with sequence_id and offset.

    The pieces of a sequence follow each other from offset 0 without a gap.
    """
    zero = F.lit(0).cast("long")
    rest = pieces.select("*", zero.alias("sequence_id"), zero.alias("offset"), F.col("length").alias("fill"))
    finished, number, tasks = [], 0, None
    while tasks != 1:
        if number:
            left = rest.select("sequence_id").distinct().count()
            if not left:
                break
            tasks = -(-left // ITEMS_PER_TASK)
            rest = rest.repartition(tasks, "sequence_id")
        packed = store(_round(rest, number, length), "packed")
        full = F.lit(True) if tasks == 1 else F.col("fill") >= length * (1 - SLACK[min(number, len(SLACK) - 1)])
        finished.append(packed.filter(full))
        rest, number = packed.filter(~full), number + 1
    return reduce(DataFrame.unionByName, finished).drop("fill")


def pack_documents(docs: DataFrame, folder: str | None = None, length: int = LENGTH,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every row into pieces of token ids and pack all pieces into sequences.

    Repeated rows are packed as often as they come. ``folder`` holds the
    vocabulary; the environment variable TOKENIZER_DIR names it by default.
    """
    pieces = cut(docs, folder or os.environ["TOKENIZER_DIR"], length, id_col, text_col)
    return pack(store(pieces, "pieces"), length)


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their sequence and place in it."""
    return pack_documents(read_documents(spark, root))
