"""Parsing and comparison jobs against straightforward Python versions over
the recorded answers: exhaustive column permutations and, for the
approximate mode, an exhaustive row assignment by dynamic programming."""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from martforge.plans import grading
from tests.conftest import data_path

NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def load(name, dataset):
    return pq.read_table(os.path.join(data_path(dataset), f"{name}.parquet")).to_pylist()


def text(v):
    if v is None:
        return None
    if v is True or v is False:
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def parse(s):
    try:
        data = json.loads(s, object_pairs_hook=lambda p: ("obj", p), parse_float=lambda x: ("num", x),
                          parse_int=lambda x: ("num", x))
    except ValueError:
        return None
    if not isinstance(data, list) or not all(isinstance(o, tuple) and o and o[0] == "obj" for o in data):
        return None
    rows = []
    for obj in data:
        rows.append([(k, v[1] if isinstance(v, tuple) and v and v[0] == "num" else text(v)) for k, v in obj[1]])
    return rows


def norm(v):
    if v is None:
        return None
    if NUMBER.match(v):
        return ("n", Decimal(v).normalize())
    return ("s", v)


def records(dataset):
    seen = {}
    for r in load("agent_answers", dataset):
        key = (r["run_id"], int(r["question_id"].strip()))
        seen.setdefault(key, r)
    return {k: r for k, r in seen.items() if 1 <= k[1] <= 37 and r["agent_result"] is not None and r["error"] is None}


def expected(dataset):
    out = {}
    for c in load("reference_cells", dataset):
        out.setdefault(c["question_id"], {})[(c["row_pos"], c["col_pos"])] = (c["col_name"], c["value"])
    table = {}
    for q, cells in out.items():
        nrows = max(r for r, _ in cells) + 1
        ncols = max(c for _, c in cells) + 1
        table[q] = [[cells[(r, c)] for c in range(ncols)] for r in range(nrows)]
    return table


def strict(ans, exp):
    if ans is None:
        ans = []
    if len(ans) != len(exp):
        return False
    for a, e in zip(ans, exp):
        if [k for k, _ in a] != [k for k, _ in e]:
            return False
        if [norm(v) for _, v in a] != [norm(v) for _, v in e]:
            return False
    return True


def tolerant(ans, exp):
    ans = ans or []
    if len(ans) != len(exp):
        return False
    if not exp:
        return True
    width = len(exp[0])
    if any(len(r) != width for r in ans):
        return False
    e_rows = Counter(tuple(norm(v) for _, v in r) for r in exp)
    for perm in itertools.permutations(range(width)):
        if Counter(tuple(norm(r[perm[j]][1]) for j in range(width)) for r in ans) == e_rows:
            return True
    return False


def close(x, y):
    if x is None or y is None:
        return x is None and y is None
    if x[0] == "n" and y[0] == "n":
        a, b = float(x[1]), float(y[1])
        return abs(a - b) <= max(1e-9, 1e-4 * max(abs(a), abs(b)))
    return x == y


def approximate(ans, exp):
    ans = ans or []
    if len(ans) != len(exp):
        return False
    if not exp:
        return True
    width = len(exp[0])
    if any(len(r) != width for r in ans):
        return False
    a = [[norm(v) for _, v in r] for r in ans]
    e = [[norm(v) for _, v in r] for r in exp]
    n = len(a)
    for perm in itertools.permutations(range(width)):
        ok = [[all(close(a[i][perm[j]], e[k][j]) for j in range(width)) for k in range(n)] for i in range(n)]

        @functools.lru_cache(maxsize=None)
        def assign(i, used):
            if i == n:
                return True
            return any(ok[i][k] and not used >> k & 1 and assign(i + 1, used | 1 << k) for k in range(n))

        if assign(0, 0):
            return True
    return False


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    return request.param


def test_read_answers_matches_python_parsing(spark, dataset, scratch_dir):
    got = {}
    for r in grading.read_answers(spark, data_path(dataset), out_dir=scratch_dir + "/ra-" + dataset).collect():
        got[(r["run_id"], r["question_id"], r["row_pos"], r["col_pos"])] = (r["col_name"], r["value"])
    want = {}
    seen = set()
    for r in load("agent_answers", dataset):
        key = (r["run_id"], int(r["question_id"].strip()))
        if key in seen:
            continue
        seen.add(key)
        for i, row in enumerate(parse(r["agent_result"]) or [] if r["agent_result"] is not None else []):
            for j, (k, v) in enumerate(row):
                want[key + (i, j)] = (k, v)
    assert got == want


def test_comparisons_match_exhaustive_search(spark, dataset):
    root = data_path(dataset)
    exp = expected(dataset)
    recs = records(dataset)
    s = {(r["run_id"], r["question_id"]): r["strict"] for r in grading.compare_strict(spark, root).collect()}
    c = {(r["run_id"], r["question_id"]): r["column_tolerant"]
         for r in grading.compare_column_tolerant(spark, root).collect()}
    a = {(r["run_id"], r["question_id"]): r["approximate"] for r in grading.compare_approximate(spark, root).collect()}
    assert set(s) == set(c) == set(a) == set(recs)
    checked = 0
    for key, rec in recs.items():
        ans = parse(rec["agent_result"])
        e = [[(k, v) for k, v in row] for row in exp.get(key[1], [])]
        assert s[key] == strict(ans, e), key
        assert c[key] == tolerant(ans, e), key
        if len(e) <= 12:
            assert a[key] == approximate(ans, e), key
            checked += 1
    assert checked > len(recs) // 2
