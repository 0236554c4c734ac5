"""Sums of each group's largest values against a plain sort."""

from __future__ import annotations

import random
from decimal import Decimal

from martforge.operators.ranking import top_sums


def test_top_sums_match_sorting(spark):
    rng = random.Random(7)
    # Close values, heavy ties, zeros, a NULL group and a group of one row.
    pick = lambda: rng.choice([0, 0, 5, 100, 100, rng.randint(0, 100000), rng.randint(99000, 99100)])
    rows = [(rng.choice(["a", "a", "a", "b", None]), Decimal(pick()) / 100, i) for i in range(900)] + [("c", Decimal(3), 7)]
    df = spark.createDataFrame(rows, "g string, gmv decimal(12,2), lines int")
    got = {r["g"]: tuple(r)[1:] for r in top_sums(df, "gmv", (0.1, 0.25, 1), ("g",), ("lines",)).collect()}
    assert got.keys() == {"a", "b", "c", None}
    for group, found in got.items():
        values = sorted((v for g, v, _ in rows if g == group), reverse=True)
        tops = [sum(values[:int(len(values) * f)]) for f in (Decimal("0.1"), Decimal("0.25"), 1)]
        assert found == (len(values), sum(values), sum(n for g, _, n in rows if g == group), *tops)


def test_top_sums_of_a_whole_table_and_of_negative_values(spark):
    df = spark.createDataFrame([(float(v),) for v in (-5, -400, 3, 1, 3, -1, 2, 0, 7, -2)], "v double")
    assert tuple(top_sums(df, "v", (0.3, 0.8)).first()) == (10, -392.0, 13.0, 13.0)
    assert top_sums(df.limit(0).selectExpr("v", "v AS g"), "v", (0.5,), ("g",)).count() == 0


def test_rows_are_shuffled_once_for_both_halves(spark):
    df = spark.range(1000).selectExpr("id % 7 AS g", "id AS seller", "id * 3 AS v").repartition("seller")
    sums = top_sums(df, "v", (0.1,), ("g",))
    assert len(sums.collect()) == 7
    assert "ReusedExchange" in sums._jdf.queryExecution().executedPlan().toString()  # settled while it ran


def test_ranked_rows_move_once_also_with_further_sums(spark):
    df = spark.range(1000).selectExpr("id % 7 AS g", "id * 3 AS v", "id AS w")
    sums = top_sums(df, "v", (0.1,), ("g",), ("w",))
    assert len(sums.collect()) == 7
    plan = sums._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("REPARTITION_BY_COL" in line and "ReusedExchange" not in line for line in plan.splitlines()) == 1
