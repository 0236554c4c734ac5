"""Result comparison and grading on hand-made answers (made up for the tests)."""

from __future__ import annotations

import json
import random
import time
from itertools import permutations

import pytest

from martforge.operators.compare import approximate_match, exact_match, normalized_cells
from martforge.plans.grading import graded
from martforge.sources.answers import parse_result
from martforge.sources.schemas import EVAL_SCHEMAS
from martforge.sources.tables import Tables

EXPECTED = [
    {"region": "Southeast", "gmv": "100.50", "share": "0.5"},
    {"region": "South", "gmv": "60.30", "share": "0.3"},
    {"region": "North", "gmv": "40.20", "share": "0.2"},
]


def reference_rows(question_id, rows):
    return [
        (question_id, r, c, k, v)
        for r, row in enumerate(rows)
        for c, (k, v) in enumerate(row.items())
    ]


def as_json(rows, numbers=True):
    out = []
    for row in rows:
        out.append({k: (float(v) if numbers and k != "region" else v) for k, v in row.items()})
    return json.dumps(out)


CASES = {
    1: (json.dumps([{"region": r["region"], "gmv": float(r["gmv"]), "share": float(r["share"])} for r in EXPECTED]), "strict"),
    2: (json.dumps([{"amount": float(r["gmv"]), "area": r["region"], "pct": float(r["share"])} for r in reversed(EXPECTED)]),
        "column_tolerant"),
    3: (json.dumps([{"region": r["region"], "gmv": float(r["gmv"]) * 1.000001, "share": float(r["share"])} for r in EXPECTED]),
        "approximate"),
    4: (json.dumps([{"region": r["region"], "gmv": float(r["gmv"]) * (1.05 if i == 0 else 1), "share": float(r["share"])}
                    for i, r in enumerate(EXPECTED)]), "needs_review"),
    5: (json.dumps([{"region": r["region"], "gmv": float(r["gmv"]), "share": float(r["share"])} for r in EXPECTED[:2]]),
        "needs_review"),
    6: (json.dumps([{"region": r["region"], "gmv": float(r["gmv"]), "share": float(r["share"])} for r in EXPECTED + EXPECTED[:1]]),
        "needs_review"),
    7: (json.dumps([{"region": "Southeast", "gmv": 60.30, "share": 0.5}, {"region": "South", "gmv": 100.50, "share": 0.3},
                    {"region": "North", "gmv": 40.20, "share": 0.2}]), "needs_review"),
}


def answer_row(run, qid, result, error=None, declined=False):
    return (run, qid, "q", "model-x", None, "text", "sql", result, [], 1, None, declined, 1, 0.1, 10, error, None)


@pytest.fixture(scope="module")
def grades(spark):
    # Every question here is made up: questions 1-7 share the expected result
    # above, 8 has an error, 9 is declined, 10 has no record, 38-39 are out of
    # scope (declined, then answered).
    golden = [(i, f"question {i}", None, "Ratio" if i < 38 else "Out of Scope", "Easy", "rule") for i in
              list(range(1, 11)) + [38, 39]]
    cells = [row for q in range(1, 11) for row in reference_rows(q, EXPECTED)]
    answers = [answer_row("run1", f" {q}" if q == 2 else str(q), text) for q, (text, _) in CASES.items()]
    answers.append(answer_row("run1", "7", CASES[7][0]))  # an exact repeat
    answers += [answer_row("run1", "8", None, error="timeout"), answer_row("run1", "9", "[]", declined=True),
                answer_row("run1", "38", "[]", declined=True), answer_row("run1", "39", CASES[1][0])]
    verdicts = [("run1", "5", " PASS ", "same answer", None), ("run1", "6", "maybe", "unsure", None)]
    frames = {
        "golden_questions": spark.createDataFrame(golden, EVAL_SCHEMAS["golden_questions"]),
        "reference_cells": spark.createDataFrame(cells, EVAL_SCHEMAS["reference_cells"]),
        "agent_answers": spark.createDataFrame(answers, EVAL_SCHEMAS["agent_answers"]),
        "judge_verdicts": spark.createDataFrame(verdicts, EVAL_SCHEMAS["judge_verdicts"]).selectExpr(
            "run_id", "question_id", "verdict", "reason", "TIMESTAMP_NTZ'2020-01-01 00:00:00' AS judged_at"),
    }
    return {r["question_id"]: r for r in graded(Tables(spark, None, frames)).collect()}


def test_cascade_verdicts(grades):
    expected = {1: "strict", 2: "column_tolerant", 3: "approximate", 4: "needs_review", 5: "judge_pass",
                6: "needs_review", 7: "needs_review", 8: "fail", 9: "fail", 10: "fail", 38: "declined_ok", 39: "fail"}
    assert {q: grades[q]["verdict"] for q in expected} == expected
    assert grades[5]["passed"] and not grades[6]["passed"] and grades[38]["passed"]


def test_parse_result_keeps_order_repeats_and_number_text():
    cells = parse_result('[{"b": 1.50, "a": "x", "b": null, "t": true}]')
    assert cells == [(0, 0, "b", "1.50"), (0, 1, "a", "x"), (0, 2, "b", None), (0, 3, "t", "true")]
    assert parse_result("not json") == [] and parse_result('{"a": 1}') == [] and parse_result("[]") == []


def grid(rows):
    """Rows as the comparison functions take them: (number, text) cells."""
    return [[(float(v), f"n:{v}") if isinstance(v, (int, float)) else (None, v) for v in row] for row in rows]


def test_pairing_search_brute_force():
    # Two columns with the same values in a different row pairing must not match.
    a = grid([(1, 2), (2, 1)])
    assert not exact_match(a, grid([(1, 1), (2, 2)]))
    assert exact_match(a, grid([(2, 1), (1, 2)]))
    x = grid([(1.0, 5.0), (2.0, 7.0)])
    assert approximate_match(x, grid([(7.0000001, 2.0), (5.0, 1.0)]))
    assert not approximate_match(x, grid([(7.1, 2.0), (5.0, 1.0)]))


@pytest.mark.parametrize("seed", range(4))
def test_pairing_equals_trying_all(seed):
    pick = random.Random(seed)
    for _ in range(150):
        height, width = pick.randrange(1, 5), pick.randrange(1, 5)
        a = [[pick.choice([1.0, 1.04, 1.08, 2.0, "x", None]) for _ in range(width)] for _ in range(height)]
        e = [[v if not isinstance(v, float) or pick.random() < 0.6 else round(v + pick.choice([-0.04, 0.04]), 2) for v in row] for row in a]
        e = [[row[k] for k in pick.sample(range(width), width)] for row in pick.sample(e, height)] if pick.random() < 0.1 else (
            [[row[k] for k in order] for order in [pick.sample(range(width), width)] for row in pick.sample(e, height)])

        def found(close):
            return any(all(close(a[r][c], e[rows[r]][columns[c]]) for r in range(height) for c in range(width))
                       for rows in permutations(range(height)) for columns in permutations(range(width)))

        near = lambda x, y: x == y or isinstance(x, float) and isinstance(y, float) and abs(x - y) <= 0.025 * max(x, y) + 1e-12
        assert exact_match(grid(a), grid(e)) == found(lambda x, y: x == y)
        assert approximate_match(grid(a), grid(e), rel_tol=0.025, abs_tol=1e-12) == found(near)


def test_twelve_near_equal_columns_without_a_match_end_soon():
    start = time.perf_counter()
    rows = [[100.0 * (1 + r) + 0.001 * c for c in range(12)] for r in range(20)]
    other = [row[:] for row in rows]
    other[3][5] += 1
    assert approximate_match(grid(rows), grid([row[::-1] for row in rows])) and not approximate_match(grid(rows), grid(other))
    # Rows alike as well: each row and each column has a partner, all together have none.
    rows = [[100.0 + 0.009 * (r * c % 12) for c in range(12)] for r in range(12)]
    other = [[v + 0.012 * (r == c == 3) for c, v in enumerate(row)] for r, row in enumerate(rows)]
    approximate_match(grid(rows), grid(other), rel_tol=5e-5)
    assert time.perf_counter() - start < 2


def test_numbers_are_compared_digit_by_digit(spark):
    different = ["0", "1e-20", "0.1234567890123456789", "0.12345678901234567891", "123456789012345678901234567890",
                 "123456789012345678901234567891", "-1", "1", "1e400", "1e401", "10", "1e-1"]
    equal = [["1", "1.00", "1e0", "+1", "0.1E1", "100e-2", "001"], ["0", "-0.0", "0e7", ".0"], ["-120", "-1.2e2", "-120."], ["text", "text"]]
    values = [*different, *sum(equal, []), " 1", None]
    cells = normalized_cells(spark.createDataFrame([(v,) for v in values], "value string"))
    norm = {r["value"]: r["norm"] for r in cells.collect()}
    assert len({norm[v] for v in different}) == len(different)
    assert all(len({norm[v] for v in group}) == 1 for group in equal)
    assert norm[" 1"] == "s: 1" and norm[None] is None


def test_many_equal_rows_match_without_deep_recursion():
    rows = grid([(1, "a")] * 5000)
    assert approximate_match(rows, rows) and exact_match(rows, rows)
    assert not approximate_match(rows, grid([(1, "a")] * 4999 + [(2, "a")]))


def test_look_alike_columns_are_told_apart_quickly():
    width = 12
    rows = [tuple((i + j) % width for j in range(width)) for i in range(width)]
    turned = [tuple(reversed(row)) for row in rows]
    broken = [(rows[0][1], rows[0][0], *rows[0][2:]), *rows[1:]]
    assert exact_match(grid(rows), grid(turned)) and approximate_match(grid(rows), grid(turned))
    assert not exact_match(grid(rows), grid(broken))


def test_close_numbers_are_placed_anew_where_that_makes_room():
    assert approximate_match(grid([(1.0, 5.0), (1.05, 4.0)]), grid([(1.04, 4.1), (1.1, 4.9)]), rel_tol=0.1)
    assert not approximate_match(grid([(1.0,), (1.0,)]), grid([(1.0,), (3.0,)]), rel_tol=0.1)


def test_not_a_number_is_not_json():
    assert parse_result('[{"a": NaN}]') == [] and parse_result('[{"a": 1}]') == [(0, 0, "a", "1")]
