"""Exact deduplication that takes very frequent texts out of the shuffle.

Texts are compared by SHA-256 digest. A Misra-Gries summary of each partition,
merged into one of fixed size, names every digest that may hold a large share
of all rows. Those few are counted exactly and broadcast, so their rows are
settled where they lie; only the remaining digests are shuffled, and no group
of these is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martforge.llm.common import free_name, ids_and_texts, read_documents, store

#: Counters of a summary. Any digest on more than one row in HEAVY_SLOTS + 1 is found.
HEAVY_SLOTS = 500


def _shrink(counts: pd.Series, slots: int) -> pd.Series:
    """A Misra-Gries summary of at most ``slots`` counters with the guarantee of ``counts``."""
    if len(counts) <= slots:
        return counts
    counts = counts - counts.nlargest(slots + 1).iloc[-1]
    return counts[counts > 0]


def frequent_digests(digests: DataFrame, slots: int = HEAVY_SLOTS) -> list[bytes]:
    """At most ``slots`` digests, among them all on more than 1 / (slots + 1) of the rows."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            summary = _shrink(summary.add(batch["digest"].value_counts(), fill_value=0), slots)
        yield pd.DataFrame({"digest": summary.index.astype(object), "n": summary.to_numpy("int64")})

    merged = (
        digests.select("digest").mapInPandas(summarise, "digest binary, n long")
        .groupBy("digest").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n")).take(slots + 1)
    )
    floor = merged[slots]["n"] if len(merged) > slots else 0
    return [bytes(r["digest"]) for r in merged if r["n"] > max(floor, 1)]


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                slots: int = HEAVY_SLOTS) -> DataFrame:
    """For each row: doc_id, digest, keep_id (the largest id with that text),
    group_size and kept.

    NULL text counts as empty. A NULL id is smaller than any other. Rows that
    share both id and text have the same verdict. No rows give no rows.
    """
    rows = ids_and_texts(docs, id_col, text_col)
    digests = store(rows.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")), "digests")
    spark = docs.sparkSession
    heavy = spark.createDataFrame([(bytearray(d),) for d in frequent_digests(digests, slots)], "digest binary")
    facts = (F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    winners = F.broadcast(digests.join(F.broadcast(heavy), "digest", "left_semi").groupBy("digest").agg(*facts))
    same_text = W.partitionBy("digest")
    rest = digests.join(F.broadcast(heavy), "digest", "left_anti").select(
        "digest", "doc_id", *(f.over(same_text).alias(name) for f, name in
                              ((F.max("doc_id"), "keep_id"), (F.count("*"), "group_size"))))
    return digests.join(winners, "digest").unionByName(rest).select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, that with the largest id."""
    digest, id_ = free_name(docs, "digest"), free_name(docs, "kept_id")
    kept = (find_copies(docs, id_col, text_col).filter("kept")
            .groupBy(F.col("doc_id").alias(id_), F.col("digest").alias(digest)).agg(F.count("*").alias("same")))
    keyed = docs.withColumn(digest, F.unhex(F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)))

    def rows(which: DataFrame) -> DataFrame:
        match = keyed[id_col].eqNullSafe(which[id_]) & (keyed[digest] == which[digest])
        return keyed.join(which, match, "left_semi")

    single = rows(kept.filter("same = 1"))
    repeated = kept.filter("same > 1")
    if repeated.isEmpty():
        return single.select(*docs.columns)
    return single.unionByName(rows(repeated).dropDuplicates([id_col, digest])).select(*docs.columns)


def mark_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return find_copies(read_documents(spark, root)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
