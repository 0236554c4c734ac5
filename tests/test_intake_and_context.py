"""Staging, quarantine, agent context, regressions and the metric table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge.plans.grading import detect_agent_regressions, graded, prepare_judge_requests
from martforge.plans.marts import publish_agent_context
from martforge.plans.metric_table import metric_by
from martforge.plans.reports import monthly_kpi_report
from martforge.sources.tables import Tables
from tests.conftest import data_path, duck, same_rows


def test_context_describes_every_column_and_lists_values(spark):
    rows = publish_agent_context(spark, data_path("odd")).collect()
    assert all(r["description"] for r in rows)
    scores = next(r for r in rows if r["column_name"] == "review_score")
    assert scores["present_values"] == sorted(scores["present_values"]) and scores["filled"] <= scores["row_count"]
    assert next(r for r in rows if r["column_name"] == "order_id")["present_values"] is None


def test_requests_and_regressions_follow_the_grades(spark):
    t = Tables(spark, data_path("sf0.001"))
    grades = {(r["run_id"], r["question_id"]): r for r in graded(t).collect()}
    requests = prepare_judge_requests.over(t).collect()
    assert {(r["run_id"], r["question_id"]) for r in requests} == {
        key for key, r in grades.items() if r["verdict"] == "needs_review"}
    runs = t.agent_answers.groupBy("run_id").agg(F.min("model").alias("model"), F.min("timestamp").alias("at")).collect()
    expected, last = set(), {}
    for run in sorted(runs, key=lambda r: (r["at"], r["run_id"])):
        before = last.get(run["model"])
        last[run["model"]] = run["run_id"]
        for (run_id, question), new in grades.items():
            if before and run_id == run["run_id"] and new["passed"] != grades[before, question]["passed"]:
                expected.add((run_id, question, before, "fixed" if new["passed"] else "regressed"))
    got = detect_agent_regressions.over(t).select("run_id", "question_id", "previous_run_id", "change").collect()
    assert {tuple(r) for r in got} == expected


def test_metric_table_agrees_with_the_monthly_report_and_sql(spark):
    root = data_path("odd")
    table = metric_by(spark, root, grains=("month",)).cache()
    report = monthly_kpi_report(spark, root)
    shared = [c for c in report.columns if c != "month"]
    ours = table.filter("dimension = 'all'").select(F.date_format("period", "yyyy-MM"), *shared)
    ok, why = same_rows(ours.collect(), report.collect())
    assert ok, why
    expected = duck(root).sql("""
        select seller_state, sum(price), count(distinct order_id)
        from mkt_order_items join mkt_orders using (order_id) left join mkt_sellers using (seller_id)
        where order_status in ('delivered', 'shipped', 'processing', 'invoiced', 'approved')
        group by all""").fetchall()
    by_state = table.filter("dimension = 'seller_state' and order_count > 0").groupBy("value").agg(
        F.sum("gmv"), F.sum("order_count"))
    ok, why = same_rows(by_state.collect(), expected)
    assert ok, why
