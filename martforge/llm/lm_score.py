"""Scoring texts by an n-gram language model of the whole corpus.

Stupid backoff: a word is as likely as its share among the words that followed
the same context; if the corpus has no such run, the context is shortened at a
fixed price. Texts are dealt into chunks. Each chunk sends its different runs of
words, as hashes, to a count table that is partitioned by hash, and gets back how
often the corpus has each. Runs of one and two words go first. A longer run can
only occur twice if both runs inside it do, so only those are sent, one length
after the other. The counts are joined to the chunk's own runs, and logarithms
are summed by document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import ids_and_texts, read_documents

#: Longest run of words that is counted.
ORDER = 3
BACKOFF = 0.4
#: Runs of several words seen less often do not count, so that a text does not vouch for itself.
LEAST_COUNT = 2
#: Bytes of text in a chunk, and those whose runs share one partition of the count table.
CHUNK = 1 << 23


def _runs(texts: pd.Series, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in each text; for 0 to ``order`` words, the hash of the run that ends at each word; whether it lies in one text.

    The run of no words has the hash 0. It is seen once for each word.
    """
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = hash_array(np.array([w for ws in words for w in ws], object), categorize=False)
    runs = np.zeros((order + 1, len(hashes)), np.uint64)
    for n in range(1, order + 1):
        before = np.roll(runs[n - 1], 1)
        runs[n] = (before ^ (before >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes
    return sizes, runs, place >= np.arange(order + 1)[:, None] - 1


def _squeezed(counts: np.ndarray) -> bytes:
    return zstandard.compress(counts.astype(np.int64).tobytes())


def _restored(parts: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, parts)), np.int64)


def _packed(ascending: np.ndarray) -> bytes:
    """The steps between hashes, first all their lowest bytes and so on: the highest are zero and compress."""
    return np.diff(ascending, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64))


def _wanted(runs: np.ndarray, whole: np.ndarray, seen: np.ndarray, length: int) -> np.ndarray:
    """Which runs are counted in the step for ``length`` words; the first step takes all up to it."""
    wanted = np.zeros(whole.shape, bool)
    if length <= 2:
        wanted[:length + 1] = whole[:length + 1]
    else:
        often = seen[length - 1] >= LEAST_COUNT
        wanted[length] = whole[length] & often & np.roll(often, 1)
    return wanted


def _seen(runs: np.ndarray, whole: np.ndarray, answers: pd.DataFrame, steps: range) -> np.ndarray:
    """How often the corpus has each run, as far as the answers of ``steps`` tell; 0 for runs that were not sent."""
    seen = np.zeros(runs.shape, np.int64)
    for length in steps:
        wanted = _wanted(runs, whole, seen, length)
        _, run = np.unique(runs[wanted], return_inverse=True)
        # Parts and the runs in them ascend, so the counts are in the order of the chunk's different runs.
        counts = answers[answers["step"] == length].sort_values("part")["seen"]
        seen[wanted] = _restored(counts)[run]
    return seen


def _likelihoods(seen: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Of each word, from how often the corpus has the runs that end with it."""
    context = np.maximum(np.roll(seen, 1, axis=1), 1)
    likely = seen[1] / context[0]
    for n in range(2, len(seen)):
        longer = np.where(seen[n] >= LEAST_COUNT, seen[n] / context[n - 1], BACKOFF * likely)
        likely = np.where(whole[n], longer, likely)
    return likely


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """For each id: doc_id, n_words, log_score (summed over words) and perplexity.

    Letters count as lower case. Rows that share an id are scored together, rows
    without one are left out. A text without words, NULL included, has n_words 0,
    log_score 0 and no perplexity.
    """
    texts = ids_and_texts(docs, id_col, text_col).filter("doc_id is not null")
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK
    texts = texts.select("doc_id", F.lower("text").cast("binary").alias("text"),
                         F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("chunk"))
    #: Each partition of the count table holds one range of hashes.
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    steps = range(min(order, 2), order + 1)

    def asked(length: int):
        def ask(rows: pd.DataFrame, answers: pd.DataFrame | None = None) -> pd.DataFrame:
            _, runs, whole = _runs(rows["text"], order)
            seen = _seen(runs, whole, answers, range(steps[0], length))
            runs, times = np.unique(runs[_wanted(runs, whole, seen, length)], return_counts=True)
            cuts = np.searchsorted(runs, bounds)
            sent = [(part, _packed(r), _squeezed(t)) for part, (r, t) in enumerate(zip(np.split(runs, cuts), np.split(times, cuts)))
                    if len(r)]
            return pd.DataFrame(sent, columns=["part", "runs", "seen"]).assign(chunk=rows["chunk"].iloc[0] if len(rows) else 0)

        return ask

    def counted(length: int):
        def count(rows: pd.DataFrame) -> pd.DataFrame:
            _, run = np.unique(np.concatenate([*map(_unpacked, rows["runs"])]), return_inverse=True)
            total = np.bincount(run, _restored(rows["seen"]))[run]
            ends = np.cumsum(rows["runs"].map(len) // 8)
            return rows[["chunk", "part"]].assign(step=length, seen=list(map(_squeezed, np.split(total, ends[:-1]))))

        return count

    def scored(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        sizes, runs, whole = _runs(rows["text"], order)
        logs = np.log(_likelihoods(_seen(runs, whole, answers, steps), whole))
        sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), logs, len(sizes))
        return pd.DataFrame({"doc_id": rows["doc_id"], "n_words": sizes, "log_score": sums})

    counts, sent = None, "chunk long, part long, runs binary, seen binary"
    for length in steps:
        chunks = texts.groupBy("chunk")
        runs = chunks.cogroup(counts.groupBy("chunk")).applyInPandas(asked(length), sent) if counts else chunks.applyInPandas(
            lambda rows: asked(steps[0])(rows), sent)
        answers = runs.groupBy("part").applyInPandas(counted(length), "chunk long, part long, step int, seen binary")
        counts = counts.unionByName(answers) if counts else answers
    id_type = texts.schema["doc_id"].dataType.simpleString()
    scores = texts.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInPandas(
        scored, f"doc_id {id_type}, n_words long, log_score double")
    return scores.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score")).withColumn(
        "perplexity", F.exp(-F.col("log_score") / F.nullif("n_words", F.lit(0))))


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its likelihood under a model of all documents."""
    return score(read_documents(spark, root))
