"""The manifest against trees that plain Python builds from lists."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from martforge.llm import manifest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, leaf int, place string, log string, total string"


def sha(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root over ``nodes``, and for each of them its proof."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for a in runs:
            for k in range(a, min(a + 3, len(nodes))):
                for i in under[k]:
                    proofs[i].append("".join(nodes[a:k]) + "," + "".join(nodes[k + 1:a + 3]))
        under = [sum(under[a:a + 3], []) for a in runs]
        nodes = [sha("".join(nodes[a:a + 3])) for a in runs]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        ordered = sorted((r[0] is not None, r[0] or 0, leaf_of(r)) for r in groups[name])
        trees.append((ordered, *climb([leaf for _, _, leaf in ordered])))
    root, tops = climb([subroot for _, subroot, _ in trees])
    return sorted((i if known else -1, leaf, subroot, root, ";".join(proof + top))
                  for (ordered, subroot, proofs), top in zip(trees, tops) for (known, i, leaf), proof in zip(ordered, proofs))


@pytest.mark.parametrize("levels", [1, 2, 6])  # small blocks need several layers of builders
def test_equals_plain_trees(spark, levels):
    pick = random.Random(levels)
    rows = [(i, pick.choice(["a", "a", "a", "ß", "z", None, ""]), f"text {i}\n") for i in range(60)]
    rows += [(7, "a", "other"), (None, "a", "no id"), (None, "a", "no id"), (90, "alone", None)]
    table = spark.createDataFrame([(*r, 1, "", "", "") for r in rows], SCHEMA)
    got = manifest.audit(table, COLUMNS, levels=levels).collect()
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got) == expected(rows)


def test_a_changed_row_fails_and_others_hold(spark):
    table = spark.createDataFrame([(i, "ab"[i % 2], f"text {i}", 1, "", "", "") for i in range(20)], SCHEMA)
    arrived = F.when(F.col("doc_id") == 5, "tampered").otherwise(F.col("text"))
    got = {r["doc_id"]: r["verified"] for r in manifest.audit(table, COLUMNS, {"text": arrived}).collect()}
    assert got == {i: i != 5 for i in range(20)}


def test_no_rows_and_one_row(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.audit(none, COLUMNS).count() == 0
    one = manifest.audit(spark.createDataFrame([(1, None, "x", 1, "", "", "")], SCHEMA), COLUMNS).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof"] == "" and one["verified"]


def test_log_is_in_postorder():
    for leaves in range(1, 30):
        for levels in (0, 1, 2, 3, 4):
            if 3 ** levels >= leaves:
                places = manifest.log_positions(leaves, levels)
                assert sorted(sum(places, [])) == list(range(sum(map(len, places))))
                for level in range(levels):
                    for k, place in enumerate(places[level]):
                        assert place < places[level + 1][k // 3]
