"""Plan shape: filters reach the Parquet scans, scans read only the needed
columns, and no job plans a cartesian product or a nested-loop join."""

from __future__ import annotations

import contextlib
import io

import pytest

from martforge.plans import extra, metrics, questions, reports
from tests.conftest import data_path


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_period_and_status_filters_reach_the_orders_scan(spark):
    plan = plan_text(questions.q01_gmv_quarter(spark, data_path("sf0.01")))
    orders_scan = [block for block in plan.split("\n\n") if "mkt_orders.parquet" in block][0]
    assert "GreaterThanOrEqual(order_purchase_timestamp" in orders_scan
    assert "LessThan(order_purchase_timestamp" in orders_scan
    assert "In(order_status" in orders_scan


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(metrics.gmv_by_month(spark, data_path("sf0.01")))
    items_scan = [block for block in plan.split("\n\n") if "mkt_order_items.parquet" in block][0]
    assert "ReadSchema: struct<order_id:string,price:decimal(12,2)>" in items_scan


JOBS = sorted(
    {(name, fn) for module in (metrics, questions, reports, extra) for name, fn in vars(module).items()
     if callable(fn) and hasattr(fn, "over")},
    key=lambda item: item[0],
)


@pytest.mark.parametrize("name,job", JOBS, ids=[name for name, _ in JOBS])
def test_no_cartesian_or_nested_loop_joins(spark, name, job):
    plan = plan_text(job(spark, data_path("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
