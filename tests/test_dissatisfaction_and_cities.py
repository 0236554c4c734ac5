"""Folded texts, words of complaints and the fitted odds, against plain versions."""

from __future__ import annotations

import numpy as np

from martforge.functions.texts import plain
from martforge.plans.cities import unify_cities
from martforge.plans.dissatisfaction import TRAITS, complaint_words, dissatisfaction_drivers, fit_logistic
from martforge.plans.marts import dim_customers
from martforge.sources.tables import Tables
from tests.conftest import data_path, duck

TRAITS_SQL = """
WITH kept AS (SELECT order_id, review_score AS score FROM mkt_reviews QUALIFY row_number() OVER (PARTITION BY review_id, order_id
  ORDER BY review_creation_date NULLS LAST, review_answer_timestamp NULLS LAST, review_score) = 1),
l AS (SELECT i.order_id, COUNT(*) AS n, COUNT(DISTINCT i.seller_id) AS sellers, SUM(price) AS price, SUM(freight_value) AS freight,
  bool_or(c.customer_state != s.seller_state) AS inter FROM mkt_order_items i LEFT JOIN mkt_orders o USING (order_id)
  LEFT JOIN mkt_customers c USING (customer_id) LEFT JOIN mkt_sellers s USING (seller_id) GROUP BY 1)
SELECT (score <= 2)::DOUBLE, 1.0::DOUBLE, (order_delivered_customer_date > order_estimated_delivery_date)::DOUBLE,
  date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE) / 7, coalesce(inter, false)::DOUBLE,
  (n > 1)::DOUBLE, (sellers > 1)::DOUBLE, CASE WHEN price + freight = 0 THEN 0 ELSE freight::DOUBLE / (price + freight)::DOUBLE END
  FROM kept JOIN mkt_orders USING (order_id) JOIN l USING (order_id)
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL"""


def test_plain_drops_marks_and_case():
    assert [plain(x) for x in ("Ótimo", "OTIMO", "Ótimo", "", None, "İ ç")] == ["otimo", "otimo", "otimo", "", None, "i c"]


def test_fitted_odds_are_the_minimum(spark):
    root = data_path("sf0.01")
    found = {r["term"]: r["odds_ratio"] for r in dissatisfaction_drivers(spark, root).collect()}
    assert set(found) == set(TRAITS)
    rows = np.array(duck(root).execute(TRAITS_SQL).fetchall(), dtype=float)
    y, x, b = rows[:, 0], rows[:, 1:], np.log([found[trait] for trait in TRAITS])
    # The loss is strictly convex, so its only minimum is where the slope is 0.
    slope = x.T @ (1 / (1 + np.exp(-x @ b)) - y) + b
    assert np.abs(slope).max() < 1e-6 * len(rows)


def test_fit_without_rows_and_with_separable_rows(spark):
    none = spark.createDataFrame([], "x double, y double")
    assert fit_logistic(none, ["x"], "y").tolist() == [0.0]
    apart = spark.createDataFrame([(-900.0, 0.0), (800.0, 1.0), (1000.0, 1.0)], "x double, y double")
    b = fit_logistic(apart, ["x"], "y")[0]
    x, y = np.array([-900.0, 800, 1000]), np.array([0.0, 1, 1])
    assert abs(x @ (1 / (1 + np.exp(-x * b)) - y) + b) < 1e-6


def test_words_count_once_per_review_over_all_its_records(spark):
    # Made up for the test.
    rows = [("r1", "o1", 1, "Péssimo", "pessimo 2dias\nnunca"), ("r1", "o1", 1, None, "Nunca chegou"), ("r2", "o1", 5, "bom", None),
            ("r3", "o2", 3, "nunca", None), ("r4", "o3", 2, None, "123 !"), ("r5", "o3", 4, "", "bom nunca")]
    reviews = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, review_comment_title string, "
                                          "review_comment_message string").selectExpr(
        "*", "timestamp_ntz'2018-01-01' AS review_creation_date", "timestamp_ntz'2018-01-02' AS review_answer_timestamp")
    got = {r[0]: tuple(r)[1:] for r in complaint_words.over(Tables(spark, "", {"mkt_reviews": reviews})).collect()}
    assert {w: c[:2] for w, c in got.items()} == {
        "pessimo": (1, 0), "dias": (1, 0), "nunca": (1, 1), "chegou": (1, 0), "bom": (0, 2)}
    assert got["nunca"][2] == (1.5 / 0.5) / (1.5 / 1.5)


def test_every_person_and_seller_has_a_city(spark):
    root = data_path("odd")
    cities = unify_cities(spark, root, publish=False).selectExpr("sum(customers)", "sum(sellers)").first()
    assert tuple(cities) == (dim_customers(spark, root, publish=False).count(), Tables(spark, root).mkt_sellers.count())
