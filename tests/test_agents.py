"""Comparison of models and of the judge with the grades, recounted in plain Python."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from martforge.plans.agents import compare_agent_models, judge_agreement
from martforge.plans.grading import grade_answers
from martforge.sources.answers import answer_records
from martforge.sources.tables import Tables
from tests.conftest import data_path


@pytest.fixture(scope="module")
def grades(spark):
    return grade_answers(spark, data_path("odd"), publish=False).collect()


def test_judge_agreement_recounted(spark, grades):
    judged = defaultdict(list)
    for r in set(Tables(spark, data_path("odd")).judge_verdicts.collect()):
        if (r["verdict"] or "").strip().lower() in ("pass", "fail"):
            judged[r["run_id"], int(r["question_id"])].append(r["verdict"].strip().lower())
    want = defaultdict(lambda: [0, 0, 0, 0])
    for g in grades:
        kind = "none" if g["verdict"] in ("judge_pass", "judge_fail") else g["verdict"]
        found = judged.get((g["run_id"], g["question_id"]))
        if found and kind in ("none", "strict", "column_tolerant", "approximate"):
            row = [1, found.count("pass"), found.count("fail"), int(len(set(found)) == 2)]
            want[kind] = [a + b for a, b in zip(want[kind], row)]
    got = {r["comparison"]: r for r in judge_agreement(spark, data_path("odd")).collect()}
    assert {k: list(r)[1:5] for k, r in got.items()} == want
    for kind, (_, passes, fails, _) in want.items():
        assert got[kind]["agreement"] == (None if kind == "none" else passes / (passes + fails))


def test_models_recounted(spark, grades):
    t = Tables(spark, data_path("odd"))
    runs = {r["run_id"]: r["model"] for r in t.agent_answers.groupBy("run_id").agg({"model": "min"}).toDF("run_id", "model").collect()}
    questions = {r["id"] for r in t.golden_questions.collect()}
    records = [r for r in answer_records(t.agent_answers).collect() if r["question_id"] in questions]
    got = {r["model"]: r for r in compare_agent_models(spark, data_path("odd"), publish=False).collect()}
    assert set(got) == set(runs.values())
    for model, row in got.items():
        mine = [g for g in grades if runs[g["run_id"]] == model]
        passed = sum(g["passed"] for g in mine)
        by_question = defaultdict(set)
        for g in mine:
            by_question[g["question_id"]].add(g["passed"])
        answers = [r for r in records if runs[r["run_id"]] == model]
        cost, times = sum(r["cost"] for r in answers), [r["duration_ms"] for r in answers]
        assert row["runs"] == sum(m == model for m in runs.values())
        assert row["unstable_questions"] == sum(len(kinds) == 2 for kinds in by_question.values())
        assert (row["answers"], row["errors"]) == (len(answers), sum(r["error"] is not None for r in answers))
        assert row["tool_calls"] == sum(len(r["tool_calls"]) for r in answers)
        assert row["tokens"] == sum(r["tokens"] for r in answers)
        assert [row["pass_rate"], row["cost"], row["cost_per_pass"], row["median_duration_ms"], row["p95_duration_ms"]] == pytest.approx(
            [passed / len(mine), cost, cost / passed, np.percentile(times, 50), np.percentile(times, 95)])
