"""Approximate jobs stay within their promised error; golden answers round-trip to cells."""

from __future__ import annotations

import numpy as np

from martforge.plans import metrics, questions
from martforge.plans.golden import answer_golden_questions
from martforge.sources.tables import Tables
from tests.conftest import data_path


def test_approx_unique_customers_within_five_percent(spark):
    root = data_path("sf0.01")
    exact = {r["month"]: r["unique_customers"] for r in metrics.unique_customers_by_month(spark, root).collect()}
    approx = {r["month"]: r["unique_customers"] for r in metrics.approx_unique_customers_by_month(spark, root).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert approx[month] >= 0 and abs(approx[month] - n) <= 0.05 * n


def test_delivery_quantiles_rank_error(spark):
    root = data_path("sf0.01")
    days = {}
    for r in metrics.delivered_orders(Tables(spark, root)).select("purchased_at_sao_paulo", "delivery_time_days").collect():
        days.setdefault(r[0].strftime("%Y-%m"), []).append(r[1])
    for r in metrics.delivery_time_quantiles_approx(spark, root).collect():
        values = np.sort(np.array(days[r["month"]]))
        n = len(values)
        assert r["orders"] == n
        for p, got in ((0.5, r["p50_days"]), (0.95, r["p95_days"])):
            ranks = np.nonzero(values == got)[0]
            assert len(ranks) and min(abs(ranks - p * n)).item() <= 0.01 * n + 1


def test_golden_cells_round_trip(spark, scratch_dir):
    root = data_path("sf0.001")
    cells = answer_golden_questions(spark, root, out_dir=scratch_dir + "/golden")
    q4 = questions.q04_top_categories(spark, root).orderBy("rank").collect()
    got = {(r["row_pos"], r["col_name"]): (r["text_value"], r["num_value"])
           for r in cells.filter("question_id = 4").collect()}
    for i, row in enumerate(q4):
        assert got[(i, "category")][0] == row["category"]
        assert got[(i, "gmv")][1] == float(row["gmv"])
    assert cells.select("question_id").distinct().count() <= 37


def test_every_golden_answer_round_trips(spark, scratch_dir):
    import datetime as dt
    from decimal import Decimal

    from martforge.plans.golden import GOLDEN

    root = data_path("sf0.01")
    cells = {}
    for r in answer_golden_questions(spark, root, out_dir=scratch_dir + "/golden-all").collect():
        cells[(r["question_id"], r["row_pos"], r["col_pos"])] = (r["col_name"], r["text_value"], r["num_value"])
    expected = {}
    for n, (job, keys) in GOLDEN.items():
        df = job(spark, root)
        rows = df.collect()
        rows.sort(key=lambda row: tuple((row[k] is not None, row[k]) for k in keys))
        for i, row in enumerate(rows):
            for j, name in enumerate(df.columns):
                v = row[name]
                if v is None:
                    expected[(n, i, j)] = (name, None, None)
                elif isinstance(v, bool):
                    expected[(n, i, j)] = (name, "true" if v else "false", None)
                elif isinstance(v, (int, float, Decimal)):
                    expected[(n, i, j)] = (name, None, float(v))
                elif isinstance(v, dt.date):
                    expected[(n, i, j)] = (name, v.isoformat(), None)
                else:
                    expected[(n, i, j)] = (name, v, None)
    assert cells == expected


def test_questions_move_packed_ids(spark):
    from martforge.plans.golden import with_packed_ids
    from martforge.sources.tables import Tables

    packed = with_packed_ids(Tables(spark, data_path("sf0.001")), share=False)
    assert {kind for name in ("mkt_orders", "mkt_order_items", "mkt_reviews") for c, kind in packed.get(name).dtypes
            if c.endswith("_id") and c != "order_item_id"} == {"binary"}
