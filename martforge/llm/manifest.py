"""A Merkle manifest of a dataset: one root digest, and a proof for each row.

Each row is a leaf. The rows of a group form a tree in which every run of three
neighbours has one parent, and the groups' roots form the last tree. Builders
take aligned blocks of leaves and append each node to a log when it is complete,
that is in postorder. Sizes of subtrees tell where the log has any node, so a
proof finds its siblings by arithmetic. Block roots are the leaves of the next
builders, until one node is left.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm.common import running_totals, store, text_key

RUN = 3
#: Levels that one builder adds; its block has RUN ** LEVELS leaves.
LEVELS = 6
DIGEST = 64


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


@lru_cache(maxsize=64)
def log_positions(leaves: int, levels: int) -> list[list[int]]:
    """Place in the log of each node, by level, for a tree of ``levels`` levels above its leaves."""
    sizes = [RUN ** level for level in range(levels + 1)]
    complete = sum(leaves // size for size in sizes)
    places = []
    for level, size in enumerate(sizes):
        # A full node follows all that was complete before its last leaf, then that leaf and the levels up to itself.
        full = [sum((last - 1) // s for s in sizes) + level for last in range(size, leaves + 1, size)]
        # At most one node of a level waits for leaves that never come; it is closed at the end.
        waiting = [complete + sum(leaves % s > 0 for s in sizes[:level])] if leaves % size else []
        places.append(full + waiting)
    return places


def append_log(leaves: list[str], levels: int) -> list[str]:
    """Digests of all nodes above and including ``leaves``, in the order in which they are complete."""
    places, log = log_positions(len(leaves), levels), []

    def close(level: int, index: int) -> None:
        log.append(digest("".join(log[at] for at in places[level - 1][index * RUN:(index + 1) * RUN])))

    for done, leaf in enumerate(leaves, 1):
        log.append(leaf)
        for level in range(1, levels + 1):
            if done % RUN ** level:
                break
            close(level, done // RUN ** level - 1)
    for level in range(1, levels + 1):
        if len(leaves) % RUN ** level:
            close(level, len(leaves) // RUN ** level)
    return log


def siblings(log: list[str], leaves: int, levels: int, leaf: int) -> list[str]:
    """For each level above ``leaf``: the digests before and after its ancestor in their run, with a comma between."""
    found, places = [], log_positions(leaves, levels)
    for level in range(levels):
        run = places[level][leaf // RUN * RUN:][:RUN]
        at = leaf % RUN
        found.append("".join(log[p] for p in run[:at]) + "," + "".join(log[p] for p in run[at + 1:]))
        leaf //= RUN
    return found


def fold(leaf: str, proof: str) -> str:
    """The root that follows from a leaf and its proof."""
    for level in proof.split(";") if proof else ():
        before, after = level.split(",")
        leaf = digest(before + leaf + after)
    return leaf


def _height(total: int, levels: int) -> int:
    """Levels that a builder adds in a tree of ``total`` leaves: ``levels``, but the last builder stops at one node."""
    return next((level for level in range(levels) if RUN ** level >= total), levels)


@F.pandas_udf(T.StringType())
def _log(leaves: pd.Series, total: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series(["".join(append_log(list(l), _height(*of))) for l, *of in zip(leaves, total, levels)], dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _proofs(log: pd.Series, leaves: pd.Series, total: pd.Series, levels: pd.Series, above: pd.Series) -> pd.Series:
    """For each leaf of a block its proof, which ends with that of the block's root."""
    found = []
    for text, n, *of, rest in zip(log, leaves, total, levels, above):
        nodes = [text[k:k + DIGEST] for k in range(0, len(text), DIGEST)]
        ends, height = [rest] if rest else [], _height(*of)
        found.append([";".join(siblings(nodes, n, height, leaf) + ends) for leaf in range(n)])
    return pd.Series(found, dtype=object)


@F.pandas_udf(T.StringType())
def _folded(leaves: pd.Series, proofs: pd.Series) -> pd.Series:
    return pd.Series(list(map(fold, leaves, proofs)), dtype=object)


def _build(leaves: DataFrame, levels: int) -> DataFrame:
    """One layer of builders: for each block of a tree its rows, its log and the log's last node.

    ``leaves`` has tree, place, total and leaf; what else it has stays with the rows.
    """
    rows = F.struct("place", *(c for c in leaves.columns if c not in ("tree", "place", "total")))
    blocks = leaves.groupBy("tree", F.expr(f"place div {RUN ** levels}").alias("block")).agg(
        F.max("total").alias("total"), F.lit(levels).alias("levels"), F.array_sort(F.collect_list(rows)).alias("rows"))
    return store(blocks.withColumn("log", _log("rows.leaf", "total", "levels")).withColumn("top", F.right("log", F.lit(DIGEST))), "log")


def _grow(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Layers of builders, from the leaves up to one block for each tree."""
    layers, block = [_build(leaves, levels)], RUN ** levels
    while layers[-1].filter("block > 0").limit(1).count():
        layers.append(_build(layers[-1].select(
            "tree", F.col("block").alias("place"), F.expr(f"(total + {block - 1}) div {block}").alias("total"),
            F.col("top").alias("leaf")), levels))
    return layers


def _descend(layer: DataFrame, above: DataFrame) -> DataFrame:
    """The rows of a layer with their tree and proof, given the proofs of the blocks' roots (tree, place, proof)."""
    above = above.select(F.col("tree").alias("above_tree"), F.col("place").alias("above_block"), F.col("proof").alias("above"))
    joined = layer.join(above, (layer["tree"] == above["above_tree"]) & (layer["block"] == above["above_block"]))
    proofs = _proofs("log", F.size("rows"), "total", "levels", "above")
    return joined.select("tree", F.explode(F.arrays_zip("rows", proofs.alias("proof"))).alias("r")).select(
        "tree", "r.rows.*", "r.proof")


def _proved(layers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest layer's rows with their proofs; ``roots`` has tree and proof of each tree's root."""
    above = roots.withColumn("place", F.lit(0).cast("long"))
    for layer in reversed(layers):
        above = _descend(layer, above)
    return above


def audit(docs: DataFrame, columns: list[str], received: dict[str, Column] | None = None,
          id_col: str = "doc_id", group_col: str = "source", levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and check each row, as it was received, against it.

    Leaves cover ``columns`` in that order. ``received`` holds, by column name,
    the values that arrived where they may differ from those of ``docs``.
    Returns for each row doc_id, leaf, subroot (of its group), root, proof,
    folded_root (from the received row and the proof) and verified. A proof
    lists the levels up to the root, with semicolons between; each has the
    digests before and after the path, with a comma between.

    A group's leaves ascend by id, missing ids first, and rows that share an id
    by leaf. Rows without a group form a group that comes first. An empty table
    gives no rows.
    """
    received = received or {}
    leaves = store(docs.select(
        text_key(docs[group_col]).alias("tree"), docs[id_col].alias("doc_id"), F.lit(1).cast("long").alias("one"),
        leaf_digest([docs[c] for c in columns]).alias("leaf"),
        leaf_digest([received.get(c, docs[c]) for c in columns]).alias("arrived")), "leaves")
    ranked = running_totals(leaves, "tree", ["doc_id", "leaf", "arrived"], "one")
    layers = _grow(ranked.select("tree", F.col("before").alias("place"), "total", "leaf", "doc_id", "arrived"), levels)

    groups = store(layers[-1].select(F.lit("").alias("all"), "tree", F.col("top").alias("leaf"), F.lit(1).cast("long").alias("one")), "groups")
    ranked = running_totals(groups, "all", ["tree"], "one")
    forest = _grow(ranked.select(F.col("all").alias("tree"), F.col("before").alias("place"), "total", "leaf", F.col("tree").alias("group")), levels)
    root = forest[-1].select("tree", F.col("top").alias("root"), F.lit("").alias("proof"))
    groups = store(_proved(forest, root.select("tree", "proof")).join(root.select("tree", "root"), "tree").select(
        F.col("group").alias("tree"), F.col("leaf").alias("subroot"), "root", "proof"), "group-proofs")

    rows = _proved(layers, groups.select("tree", "proof")).join(groups.drop("proof"), "tree")
    folded = _folded("arrived", "proof")
    return rows.withColumn("folded_root", folded).select(
        "doc_id", "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
