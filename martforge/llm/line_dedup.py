"""Removing blocks of lines that a document has in common with an earlier one.

Documents meet through the shortest runs of lines that are long enough to be a
block: at each line, the one that starts there and the one that ends there.
Together these cover every line of every block. Each run leads to the first
document that has it, so a passage on many documents makes no more pairs than it
has documents, and short lines alone make none. Each pair is aligned by patience
diff, and the blocks that both have are deleted from the later document. What an
alignment cannot pair, such as blocks in another order or a passage that occurs
twice, is then looked up by the same runs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import ids_and_texts, read_documents, store

#: Least length of a block, in characters, white space included.
LEAST_BLOCK = 80
#: Pairs of lines in the largest range for which a longest common subsequence is sought.
MOST_PAIRS = 1 << 22
#: Base of the hashes of runs, and its inverse among 64-bit numbers.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _anchors(a: list, b: list) -> list[tuple[int, int]]:
    """Lines that are unique in both, as the longest run of pairs that rises on both sides."""
    in_a, in_b = Counter(a), Counter(b)
    place = {line: j for j, line in enumerate(b) if in_b[line] == 1}
    piles: list[int] = []
    tops: list[tuple] = []
    for i, line in enumerate(a):
        if in_a[line] == 1 and line in place:
            pile = bisect_left(piles, place[line])
            entry = (i, place[line], tops[pile - 1] if pile else None)
            piles[pile:pile + 1], tops[pile:pile + 1] = [place[line]], [entry]
    found, entry = [], tops[-1] if tops else None
    while entry:
        found.append(entry[:2])
        entry = entry[2]
    return found[::-1]


def _longest_common(a: list, b: list) -> list[tuple[int, int]]:
    """A longest common subsequence, its pairs side by side where they can be.

    Bit j of a row is 0 where line j of ``b`` makes the subsequence longer.
    """
    where: dict = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    every = (1 << len(b)) - 1
    rows = [every]
    for line in a:
        met = rows[-1] & where.get(line, 0)
        rows.append((rows[-1] + met | rows[-1] - met) & every if met else rows[-1])
    found: list[tuple[int, int]] = []
    i, j = len(a), len(b)
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        elif not rows[i - 1] >> j - 1 & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.append((i, j))
    for k in range(1, len(found)):
        (i, j), (next_i, next_j) = found[k], found[k - 1]
        if a[i] == a[next_i - 1] == b[next_j - 1]:
            found[k] = next_i - 1, next_j - 1
    return found[::-1]


def patience_matches(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of equal lines of ``a`` and ``b`` in order on both sides."""
    matches, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        at = (a0, b0)
        anchors = [(a0 + i, b0 + j) for i, j in _anchors(a[a0:a1], b[b0:b1])]
        for i, j in anchors:
            matches.append((i, j))
            todo.append((at[0], i, at[1], j))
            at = (i + 1, j + 1)
        if anchors:
            todo.append((at[0], a1, at[1], b1))
        elif (a1 - a0) * (b1 - b0) <= MOST_PAIRS:
            matches += [(a0 + i, b0 + j) for i, j in _longest_common(a[a0:a1], b[b0:b1])]
    return sorted(matches)


def _runs(places: list[tuple]) -> Iterator[list[tuple]]:
    """``places`` cut where any of their numbers does not go up by one."""
    run: list[tuple] = []
    for place in places:
        if run and place != tuple(k + 1 for k in run[-1]):
            yield run
            run = []
        run.append(place)
    if run:
        yield run


def block_runs(lines: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, end and hash of the shortest runs of ``least`` characters that start, or end, at each line."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    stop = np.searchsorted(ends, ends[:-1] + least)
    first = np.searchsorted(ends, ends[1:] - least, "right") - 1
    starting, ending = stop <= len(lines), first >= 0
    count = np.arange(len(lines))
    first, stop = np.concatenate([count[starting], first[ending]]), np.concatenate([stop[starting], count[ending] + 1])
    powers = lambda base: np.cumprod(np.array([1] + [base] * len(lines), np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(lines.astype(np.int64).view(np.uint64) * powers(BASE)[:-1]))
    # Taken back to the front, a run's sum is the same wherever it lies.
    return first, stop, ((sums[stop] - sums[first]) * powers(INVERSE)[first] + (stop - first).astype(np.uint64)).view(np.int64)


def shared_blocks(lines: list, sizes: list[int], earlier: list, earlier_sizes: list[int], least: int = LEAST_BLOCK) -> set[int]:
    """Numbers of the ``lines`` that lie in blocks of ``least`` characters which ``earlier`` has too."""
    gone: set[int] = set()
    for run in _runs(patience_matches(lines, earlier)):
        if sum(sizes[i] for i, _ in run) >= least:
            gone.update(i for i, _ in run)
    first, stop, hashes = block_runs(np.array(lines), np.array(sizes), least)
    known = np.isin(hashes, block_runs(np.array(earlier), np.array(earlier_sizes), least)[2])
    for a, b in set(zip(first[known].tolist(), stop[known].tolist())):
        gone.update(range(a, b))
    return gone


def common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 least: int = LEAST_BLOCK) -> DataFrame:
    """doc_id and line (from 0) of each line that lies in a block shared with an earlier document."""
    split = F.split("text", "\n", -1)
    lined = store(ids_and_texts(docs, id_col, text_col).filter("doc_id is not null").dropDuplicates(["doc_id"]).select(
        "doc_id", F.transform(split, lambda line: F.xxhash64(line)).alias("lines"),
        F.transform(split, lambda line: F.length(line) + 1).alias("sizes")), "lines")

    def runs(lines: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([np.unique(block_runs(*pair, least)[2]) for pair in zip(lines, sizes)], dtype=object)

    held = lined.select("doc_id", F.explode(F.pandas_udf(runs, "array<long>")("lines", "sizes")).alias("run"))
    shared = held.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("held_by")).filter("held_by > 1")
    pairs = held.join(shared, "run").filter("doc_id > first_id").select("doc_id", "first_id").distinct()
    earlier = lined.select(F.col("doc_id").alias("first_id"), F.col("lines").alias("earlier"), F.col("sizes").alias("earlier_sizes"))
    both = pairs.join(lined, "doc_id").join(earlier, "first_id")

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc_id, k) for doc_id, *pair in zip(*(batch[c] for c in ("doc_id", "lines", "sizes", "earlier", "earlier_sizes")))
                     for k in shared_blocks(*(values.tolist() for values in pair), least)]
            yield pd.DataFrame(found, columns=["doc_id", "line"])

    id_type = lined.schema["doc_id"].dataType.simpleString()
    return both.select("doc_id", "lines", "sizes", "earlier", "earlier_sizes").mapInPandas(
        aligned, f"doc_id {id_type}, line int").distinct()


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least: int = LEAST_BLOCK) -> DataFrame:
    """For each row: doc_id, n_lines, removed (numbers of deleted lines) and text without them.

    NULL text counts as empty and is one empty line. Rows that share an id must
    share the text (of different texts any one is used); they are never compared with each other. A row without an
    id stays whole.
    """
    gone = common_lines(docs, id_col, text_col, least).groupBy(F.col("doc_id").alias("id")).agg(
        F.sort_array(F.collect_list("line")).alias("removed"))
    rows = ids_and_texts(docs, id_col, text_col)
    joined = rows.join(gone, rows["doc_id"] == gone["id"], "left").select(
        "doc_id", F.split("text", "\n", -1).alias("lines"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
    marks = F.map_from_arrays("removed", F.col("removed"))
    left = F.filter("lines", lambda line, i: ~F.map_contains_key(F.col("marks"), i))
    return joined.withColumn("marks", marks).select(
        "doc_id", F.size("lines").alias("n_lines"), "removed", F.array_join(left, "\n").alias("text"))


def cut_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the lines it loses and the length of what is left."""
    return drop_common_lines(read_documents(spark, root)).select(
        "doc_id", "n_lines", F.size("removed").alias("n_removed"), F.length("text").alias("n_chars_left"), "removed")
