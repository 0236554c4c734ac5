"""Packing neighbouring documents together, along a space-filling curve.

Each document's tokens are counted by hash, and the counts are projected to a
few dimensions. A Hilbert curve through that space gives each document a key, so
that documents close on the curve use similar words. In the order of the keys
all documents form one stream of tokens, which is cut into full sequences.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import ids_and_texts, read_documents, running_totals, store

LENGTH = 2048
END_ID = 1
#: Dimensions of the space and bits for each of them; a key is a signed 64-bit number.
DIMENSIONS, BITS = 4, 15
#: Counts by hash that describe a document.
BUCKETS = 4096
PROJECTION = np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS))
#: Words whose ids a task remembers, and texts whose new words are looked up together.
REMEMBERED, TEXTS = 1 << 20, 500
#: Marks the end of a word; texts with control characters take the slow way.
WORD_END = "\x01"
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Beyond these letters, libraries may follow different versions of Unicode.
COMMON_TEXT = r"[\t\n\r\x20-\x7e\xa0-ɏ‐-‧€]*"


@lru_cache(maxsize=1)
def _tokenizer(folder: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids, little-endian 32-bit numbers, by ``word_bpe_49k.json`` in ``folder``.

    The tokenizers library defines the ids. Texts of common letters are looked
    up word by word; new words go through a faster library all at once, which
    merges by the same ranks: there the end of a word is a letter of its own,
    and merging it comes first.
    """
    import regex
    import tiktoken
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    exact = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # The vocabulary writes a byte as a visible character: itself if it is one, else the next free one from U+0100.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}

    def as_bytes(token: str) -> bytes:
        stem = token.removesuffix("</w>")
        return bytes(byte_of[c] for c in stem) + WORD_END.encode() * (stem != token)

    fast = tiktoken.Encoding("word_bpe_49k", pat_str=f"[^{WORD_END}]+{WORD_END}", special_tokens={}, mergeable_ranks={
        as_bytes(token): rank for token, rank in vocabulary.items() if not token.startswith("<|")})
    words, common = regex.compile(WORDS), regex.compile(COMMON_TEXT)
    ends = np.zeros(len(vocabulary), bool)
    ends[[rank for token, rank in vocabulary.items() if token.endswith("</w>")]] = True
    known: dict[str, bytes] = {}

    def learn(new: list[str]) -> None:
        parts = [[w] if w.isalpha() else words.findall(w) for w in new]
        ids = fast.encode_to_numpy("".join(w + WORD_END for ws in parts for w in ws), disallowed_special=()).astype("<u4")
        stops = np.flatnonzero(ends[ids])[np.cumsum([len(ws) for ws in parts]) - 1] + 1
        data, at = ids.tobytes(), 0
        for word, stop in zip(new, (4 * stops).tolist()):
            known[word], at = data[at:stop], stop

    def encode(texts: list[str]) -> list[bytes]:
        split = [t.lower().split() if common.fullmatch(t) and "<|" not in t else None for t in texts]
        new = set().union(*filter(None, split)).difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = set().union(*filter(None, split))
        if new:
            learn(list(new))
        return [np.array(exact.encode(t, add_special_tokens=False).ids, "<u4").tobytes() if ws is None
                else b"".join(map(known.__getitem__, ws)) for t, ws in zip(texts, split)]

    return encode


def tokenized(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ids (16 bits each, END_ID last), doc_tokens and the place in space as columns x0, x1 and so on."""
    rows = ids_and_texts(docs, id_col, text_col)
    axes = [f"x{k}" for k in range(DIMENSIONS)]
    schema = rows.select("doc_id", F.lit(b"").alias("ids"), F.lit(0).cast("long").alias("doc_tokens"), *(
        F.lit(0.0).alias(x) for x in axes)).schema

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(folder)
        for batch in batches:
            ids, places = [], np.empty((len(batch), DIMENSIONS))
            texts = batch["text"].to_pylist()
            for k, found in enumerate(part for a in range(0, len(texts), TEXTS) for part in encode(texts[a:a + TEXTS])):
                tokens = np.append(np.frombuffer(found, "<u4"), END_ID).astype("<u2")
                counts = np.sqrt(np.bincount(tokens % BUCKETS, minlength=BUCKETS))
                places[k] = counts @ PROJECTION / np.linalg.norm(counts)
                ids.append(tokens.tobytes())
            lengths = pa.array([len(i) // 2 for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), lengths, *map(pa.array, places.T)], schema.names)

    return rows.mapInArrow(described, schema)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on a Hilbert curve of each row of ``cells``, whole numbers below 2 ** bits.

    From the highest bit down, the part of the curve inside a cell is the whole
    curve mirrored and turned; undoing that leaves a Gray code of the position.
    """
    axes = [axis.astype(np.int64) for axis in cells.T]
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for k, axis in enumerate(axes):
            set_ = axis >> bit & 1 == 1
            swap = np.where(set_, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(set_, axes[0] ^ low, axes[0] ^ swap)
            if k:
                axes[k] = axis ^ swap
    key = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> bit & 1
            key = key << 1 | parity
    return key


def _key(docs: DataFrame) -> Column:
    """Hilbert key from x0, x1 and so on, spread evenly by their mean and deviation over all documents."""
    axes = [f"x{k}" for k in range(DIMENSIONS)]
    moments = docs.agg(*(f(x).alias(f.__name__ + x) for x in axes for f in (F.avg, F.stddev_pop))).first()
    means = np.array([moments["avg" + x] or 0.0 for x in axes])
    spread = np.array([moments["stddev_pop" + x] or 1.0 for x in axes])

    def keys(*columns):
        import pandas as pd

        share = 1 / (1 + np.exp(-1.702 * (np.stack(columns, axis=1) - means) / spread))  # close to a normal distribution
        return pd.Series(hilbert_keys(np.minimum(share * (1 << BITS), (1 << BITS) - 1).astype(np.int64), BITS))

    return F.pandas_udf(keys, "long")(*axes)


def sequence_starts(total: int, length: int) -> np.ndarray:
    """Where sequences start in a stream of ``total`` tokens, and its end.

    What is left after the full ones goes into sequences whose lengths are
    powers of two, which need no padding.
    """
    full, rest = divmod(total, length)
    sizes = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return full * length + np.cumsum([0, *sizes])


def pack_along_curve(docs: DataFrame, folder: str | None = None, length: int = LENGTH,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the stream of all documents, in the order of the curve, into sequences of ``length`` tokens.

    Returns for each piece of a document doc_id, start (its document's tokens
    before it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    doc_tokens, sequence_id (ascending along the curve) and offset. NULL text
    counts as empty and is the end id alone. Repeated rows are packed as often as
    they come. ``folder`` holds the vocabulary; the environment variable
    TOKENIZER_DIR names it by default.
    """
    rows = tokenized(docs, folder or os.environ["TOKENIZER_DIR"], id_col, text_col)
    rows = store(rows.withColumn("row", F.monotonically_increasing_id()), "tokens")
    # Copies share a key; the hash of the row deals them to several ranges.
    keyed = store(rows.select("row", "doc_tokens", F.lit("").alias("all"), F.xxhash64("row").alias("tie"), _key(rows).alias("key")), "keys")
    placed = running_totals(keyed, "all", ["key", "tie"], "doc_tokens").select(F.col("row").alias("placed_row"), "before")
    last = sequence_starts(keyed.agg(F.sum("doc_tokens")).first()[0] or 0, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken, found = [], []
            for k, (before, ids) in enumerate(zip(batch["before"].to_pylist(), batch["ids"])):
                tokens = np.frombuffer(ids.as_py(), "<u2").astype("<u4")
                end = before + len(tokens)
                inner = np.arange(before // length * length + length, min(end, int(last[0]) + 1), length)
                edges = np.unique([before, *inner, *last[(last > before) & (last < end)], end]).tolist()
                for a, b in zip(edges, edges[1:]):
                    tail = int(np.searchsorted(last, a, "right")) - 1
                    sequence, start = (a // length, a // length * length) if tail < 0 else (int(last[0]) // length + tail, int(last[tail]))
                    taken.append(k)
                    found.append((a - before, b - a, zlib.crc32(tokens[a - before:b - before].tobytes()), len(tokens), sequence, a - start))
            columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 6
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(taken, pa.int64())), *columns], schema.names)

    names = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    schema = rows.select("doc_id", *(F.lit(0).cast("long").alias(name) for name in names)).schema
    joined = rows.join(placed.hint("shuffle_hash"), rows["row"] == placed["placed_row"])
    return joined.select("doc_id", "before", "ids").mapInArrow(cut, schema)


def pack_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces, packed with documents of similar words."""
    return pack_along_curve(read_documents(spark, root))
