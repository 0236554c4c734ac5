"""Removing long passages that an earlier document already has, byte by byte.

This replaces a suffix array, which would sort pairs of ranks at growing offsets
for every position. Only the question whether a string of LENGTH bytes repeats
matters here, so no position is sorted: strings are hashed, and equal ones meet
by their hashes, called ranks below.

Two shuffles settle the ranks. In the first, each string of LENGTH bytes is
represented by the smallest rank among the ANCHOR-byte strings inside it, which
is the same wherever the string occurs; few positions are such anchors. An
anchor found in one document only is unique, and all strings that it
represents are done. The others are compared at full length in the second.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import ids_and_texts, read_documents

LENGTH = 50
ANCHOR = 20
#: Bytes of text ranked at a time, and those whose anchors meet in one group.
CHUNK, GROUP = 1 << 18, 1 << 24
#: Strings compared at full length are dealt to so many times more groups.
STRING_GROUPS = 4
LETTERS = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _double(values: np.ndarray, length: int, join: Callable) -> np.ndarray:
    """Values of single positions joined until each stands for ``length`` positions."""
    have = 1
    while have < length and len(values):
        step = min(have, length - have)
        values = join(values[:-step], values[step:])
        have += step
    return values


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right


def _owners(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position of texts laid end to end: its text, and whether ``length`` bytes of it follow."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + length <= np.cumsum(sizes)[owner]


def _segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text, first and last start (exclusive) in the joined texts, anchor."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    count = max(0, len(joined) - length + 1)
    owner, inside = (a[:count] for a in _owners(np.array([len(t) for t in texts]), length))
    anchors = _double(_double(LETTERS[joined], ANCHOR, _pair), length - ANCHOR + 1, np.minimum)[:count]
    edge = ~inside
    edge[1:] |= (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
    edge[:1] = True
    edges = np.append(np.flatnonzero(edge), count)
    first, stop = edges[:-1], edges[1:]
    real = inside[first] if count else slice(0)
    return owner[first[real]], first[real], stop[real], anchors[first[real]]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows again, with about CHUNK bytes of text in each frame, by id."""
    for batch in batches:
        size = batch["text"].map(len).cumsum() // CHUNK
        for _, rows in batch.groupby(size):
            yield rows.sort_values("doc_id", ignore_index=True)


def _sent(anchor: np.ndarray, doc: np.ndarray, groups: int) -> pd.DataFrame:
    """Anchors of one batch (``doc`` ascending), packed into a row for each group that they go to.

    One document asks for each anchor of the batch. The batch's other documents
    with it are known to share it; they need no answer and go anywhere, so that
    a very common passage fills no group.
    """
    order = np.argsort(anchor, kind="stable")
    ranks, docs = anchor[order], doc[order]
    differs = lambda values: np.append(True, values[1:] != values[:-1])[:len(values)]
    single = differs(ranks) | differs(docs)
    order, ranks = order[single], ranks[single]
    asks = differs(ranks)
    shared = np.zeros(len(anchor), bool)
    shared[order[~(asks & np.append(asks[1:], True)[:len(asks)])]] = True
    packed = []
    for known, places in ((False, np.sort(order[asks])), (True, np.sort(order[~asks]))):
        group = (doc[places].view(np.uint64) if known else anchor[places]) % np.uint64(groups)
        by_group = np.argsort(group, kind="stable")
        group, places = group[by_group], places[by_group]
        edges = np.flatnonzero(differs(group))
        for to, a, b in zip(group[edges].tolist(), edges, np.append(edges[1:], len(group))):
            part = places[a:b]
            # Ascending ids compress well as steps.
            packed.append((to, known, anchor[part].tobytes(), np.diff(doc[part], prepend=0).tobytes(), shared[part].tobytes()))
    return pd.DataFrame(packed, columns=["group", "known", "anchors", "docs", "shared"])


def _shared_anchors(texts: DataFrame, groups: int, length: int) -> DataFrame:
    """doc_id and anchor, for anchors that several documents have."""

    def ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
            for rows in _chunks([batch.sort_values("doc_id", ignore_index=True)]):
                owner, _, _, anchor = _segments(rows["text"].tolist(), length)
                found.append((anchor, rows["doc_id"].to_numpy()[owner]))
            yield _sent(*map(np.concatenate, zip(*found)), groups)

    def settled(rows: pd.DataFrame) -> pd.DataFrame:
        anchors = np.frombuffer(b"".join(rows["anchors"]), np.int64)
        docs = np.concatenate([np.cumsum(np.frombuffer(d, np.int64)) for d in rows["docs"]])
        met = np.frombuffer(b"".join(rows["shared"]), bool).copy()
        asked = np.flatnonzero(np.repeat(~rows["known"].to_numpy(bool), rows["shared"].map(len)))
        asked = asked[np.argsort(anchors[asked])]
        same = anchors[asked[1:]] == anchors[asked[:-1]]
        met[asked[1:][same]] = met[asked[:-1][same]] = True
        return pd.DataFrame({"doc_id": docs[met], "anchor": anchors[met]})

    packed = texts.mapInPandas(ranked, "group long, known boolean, anchors binary, docs binary, shared binary")
    return packed.groupBy("group").applyInPandas(settled, "doc_id long, anchor long")


def _packed_strings(found: list[tuple], strings: list[bytes]) -> pd.DataFrame:
    """One row for each group: compressed, the documents and places of its strings, and the strings end to end."""
    places, packed = np.array(found, np.int64).reshape(-1, 5), []
    order = np.argsort(places[:, 0], kind="stable")
    edges = np.flatnonzero(np.diff(places[order, 0], prepend=-1))
    for part in np.split(order, edges)[1:]:
        texts = b"".join([strings[k] for k in part.tolist()])
        packed.append((places[part[0], 0], zstandard.compress(places[part, 1:].T.tobytes()), zstandard.compress(texts, 6)))
    return pd.DataFrame(packed, columns=["group", "places", "strings"])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return ids_and_texts(docs, id_col, text_col).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     length: int = LENGTH) -> DataFrame:
    """Where strings of ``length`` bytes start that a document with a smaller id has too.

    Returns doc_id, first and stop (exclusive), positions in the text's UTF-8
    bytes. Ids are integers; rows without one are left out.
    """
    texts = _texts(docs, id_col, text_col)
    groups = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP
    anchors = _shared_anchors(texts.filter("doc_id is not null"), groups, length).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list("anchor").alias("anchors"))

    parts = groups * STRING_GROUPS

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, strings = [], []
            seen: dict[bytes, int] = {}
            for rows in _chunks([batch[batch["anchors"].notna()].sort_values("doc_id", ignore_index=True)]):
                texts, ids = rows["text"].tolist(), rows["doc_id"].tolist()
                owner, first, stop, anchor = _segments(texts, length)
                wanted = np.isin(anchor.view(np.int64), np.concatenate(rows["anchors"].tolist()))
                begins = np.cumsum([0, *map(len, texts)])
                for o, a, b, rank in zip(*(x[wanted].tolist() for x in (owner, first - begins[owner], stop - begins[owner], anchor))):
                    string = texts[o][a:b + length - 1]
                    known = seen.setdefault(string, ids[o]) < ids[o]
                    found.append(((a if known else rank) % parts, ids[o], a, b, known))
                    strings.append(b"" if known else string)
            yield _packed_strings(found, strings)

    def matched(rows: pd.DataFrame) -> pd.DataFrame:
        places = np.concatenate([np.frombuffer(zstandard.decompress(p), np.int64).reshape(4, -1) for p in rows["places"]], axis=1)
        places = pd.DataFrame(places.T, columns=["doc_id", "first", "stop", "known"])
        known = places.pop("known") == 1
        asked = places[~known].reset_index(drop=True)
        joined = np.frombuffer(b"".join(map(zstandard.decompress, rows["strings"])), np.uint8)
        sizes = (asked["stop"] - asked["first"]).to_numpy() + length - 1
        owner, inside = _owners(sizes, length)
        at = np.flatnonzero(inside)
        if not len(at):
            return places[known]
        ranks, docs = _double(LETTERS[joined], length, _pair)[at], asked["doc_id"].to_numpy()[owner[at]]
        order = np.argsort(ranks)
        ranks, docs = ranks[order], docs[order]
        new = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1]))
        late = np.zeros(len(at), bool)
        late[order] = docs > np.repeat(np.minimum.reduceat(docs, new), np.diff(new, append=len(at)))
        begins = np.cumsum([0, *sizes])
        hit, owner = at[late], owner[at[late]]
        edge = np.flatnonzero(np.append(True, (np.diff(hit) != 1) | (np.diff(owner) != 0))) if len(hit) else hit
        last = np.append(edge[1:], len(hit)) - 1 if len(hit) else hit
        shift = asked["first"].to_numpy()[owner] - begins[owner]
        runs = pd.DataFrame({"doc_id": asked["doc_id"].to_numpy()[owner[edge]], "first": (hit + shift)[edge],
                             "stop": (hit + shift)[last] + 1})
        return pd.concat([places[known], runs])

    # A left join, as in remove_repeats, so that Spark shuffles the texts once for both.
    return (texts.join(anchors, texts["doc_id"] == anchors["id"], "left").mapInPandas(
        compared, "group long, places binary, strings binary")
        .groupBy("group").applyInPandas(matched, "doc_id long, first long, stop long"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """For each row: doc_id, n_bytes, spans (start and end of each removed run) and kept (the bytes that stay).

    A byte goes if any string of ``length`` bytes over it also starts in a
    document with a smaller id; all strings are judged on the texts as given.
    NULL text counts as empty. Rows that share an id must share the text, and
    rows without an id stay whole.
    """
    runs = repeated_strings(docs, id_col, text_col, length).groupBy(F.col("doc_id").alias("run_id")).agg(
        F.collect_list("first").alias("first"), F.collect_list("stop").alias("stop"))
    rows = _texts(docs, id_col, text_col)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, first, stop in zip(batch["text"], batch["first"], batch["stop"]):
                depth = np.zeros(len(text) + 1, np.int64)
                if first is not None:
                    np.add.at(depth, first, 1)
                    np.add.at(depth, stop + length - 1, -1)
                gone = np.cumsum(depth) > 0
                edges = np.flatnonzero(np.diff(np.append(False, gone))).reshape(-1, 2)
                kept = np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()
                found.append((len(text), [{"start": a, "end": b} for a, b in edges.tolist()], kept))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(
                found, columns=["n_bytes", "spans", "kept"], index=batch.index)], axis=1)

    return rows.join(runs, rows["doc_id"] == runs["run_id"], "left").mapInPandas(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def cut_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document with what is left once repeated passages are gone."""
    spans = F.col("spans")
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_documents(spark, root)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
