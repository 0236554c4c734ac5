"""Near-duplicate detection on 64-bit SimHash fingerprints.

Two fingerprints that differ in at most two bits share at least six of their
eight bytes in place. The inverted index therefore has one posting for each
choice of six byte positions and the bytes found there: a pair has the
guaranteed count of shared bytes exactly when it meets in a posting. The two
bytes left free bound a posting to 65,536 different fingerprints, however many
documents there are, and partners within it are looked up, not paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martforge.llm.common import (
    document_key, free_name, ids_and_texts, keep_documents, read_documents, store, unsigned_hex,
)
from martforge.llm.graph import components

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Which two of the eight bytes a posting leaves free.
FREE_BYTES = tuple(combinations(range(8), 2))
#: Shingles hashed at a time, so that a very long text needs no more memory.
BLOCK = 1 << 16
LANES = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    starts = np.arange(0, len(hashes), 255)  # a byte-wide lane holds a sum up to 255
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, starts)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def simhash(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text, as a signed 64-bit number.

    A bit is set when it is set in more than half of the hashes of the text's
    word shingles, ASCII letters in lower case. A text with fewer words than a
    shingle is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    total, counts = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        part = words[start:start + BLOCK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        counts += _bit_counts(np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64))
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (long) of every row."""
    rows = ids_and_texts(docs, id_col, text_col)
    schema = rows.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array((simhash(t.as_py(), size) for t in batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], marks], ["doc_id", "fingerprint"])

    return rows.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(hashed, schema)


def _flips(free: tuple[int, int], distance: int) -> np.ndarray:
    """The bit patterns by which partners in a posting may differ.

    Patterns within one byte fit several postings; each belongs to the first.
    """
    own = [p for p in free if free == next(f for f in FREE_BYTES if p in f)]
    found = []
    for n in range(1, distance + 1):
        for bits in combinations([8 * p + b for p in free for b in range(8)], n):
            touched = {b // 8 for b in bits}
            if len(touched) == 2 or touched <= set(own):
                found.append(sum(1 << b for b in bits))
    return np.array(found, np.uint64)


def _partners(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints of one posting; rows come sorted by slot and key."""
    held: pa.Table | None = None

    def linked(table: pa.Table) -> Iterator[pa.RecordBatch]:
        slots, keys = table["slot"].to_numpy(), table["key"].to_numpy()
        marks = table["fingerprint"].to_numpy().view(np.uint64)
        same = (slots[1:] == slots[:-1]) & (keys[1:] == keys[:-1])
        company = np.append(same, False) | np.append(False, same)
        for slot in np.unique(slots[company]):
            values = np.sort(marks[company & (slots == slot)])
            for flip in _flips(FREE_BYTES[slot], distance):
                other = values ^ flip
                at = np.minimum(np.searchsorted(values, other), len(values) - 1)
                hit = (values[at] == other) & (values.view(np.int64) > other.view(np.int64))
                if hit.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values[hit].view(np.int64)), pa.array(other[hit].view(np.int64))], ["high", "low"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held else table
        if not table.num_rows:
            continue
        slots, keys = table["slot"].to_numpy(), table["key"].to_numpy()
        last = int(np.argmax((slots == slots[-1]) & (keys == keys[-1])))  # the last posting may go on
        yield from linked(table.slice(0, last))
        held = table.slice(last).combine_chunks()
    if held:
        yield from linked(held)


def fingerprint_links(marks: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs (high, low) of different fingerprints at most ``distance`` (1 or 2) bits apart.

    ``marks`` has each fingerprint once.
    """
    if distance not in (1, 2):
        raise ValueError("the index guarantees six shared bytes for a distance of 1 or 2 bits only")
    mark = F.col("fingerprint")
    postings = F.array(*(
        F.struct(F.lit(slot).cast("byte").alias("slot"), mark.bitwiseAND(F.lit(
            int(np.uint64(0xFFFFFFFFFFFFFFFF ^ (0xFF << 8 * a) ^ (0xFF << 8 * b)).view(np.int64)))).alias("key"))
        for slot, (a, b) in enumerate(FREE_BYTES)))
    return (
        marks.select("fingerprint", F.explode(postings).alias("p")).select("p.slot", "p.key", "fingerprint")
        .repartition("slot", "key").sortWithinPartitions("slot", "key")
        .mapInArrow(lambda batches: _partners(batches, distance), "high long, low long")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = SHINGLE_WORDS, distance: int = 2) -> DataFrame:
    """For each row: doc_id, fingerprint and component_id.

    component_id is the smallest id that can be reached over links of at most
    ``distance`` differing bits. NULL text counts as empty; texts without words
    share fingerprint zero. Rows with one fingerprint form one component, so
    repeated rows do too. A NULL id is passed over when the smallest is sought.
    """
    marked = store(fingerprints(docs, id_col, text_col, size), "fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    nodes = store(nodes, "fingerprint-nodes")
    roots = components(fingerprint_links(nodes.select("fingerprint"), distance))
    linked = roots.join(nodes, roots["node"] == nodes["fingerprint"])
    first = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(first, "root").select("node", "component_id")
    known = nodes.join(linked, nodes["fingerprint"] == linked["node"], "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         size: int = SHINGLE_WORDS, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id.

    Different texts that share an id, or have none, are different documents.
    """
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, document_key(docs, id_col, text_col))
    groups = near_duplicates(keyed, key, text_col, size, distance)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id")
    return keep_documents(keyed, kept.distinct(), key).select(*docs.columns)


def mark_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and group of near copies."""
    return near_duplicates(read_documents(spark, root)).withColumn("fingerprint", unsigned_hex(F.col("fingerprint")))
