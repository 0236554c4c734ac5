"""Star-schema operators on small hand-made tables (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from martforge.operators import marts as m
from martforge.operators import staging as s
from martforge.sources.schemas import RAW_SCHEMAS


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def orders_df(spark, rows):
    full = [
        (oid, cid, status, ts(p), ts(a), ts(c), ts(d), ts(e))
        for oid, cid, status, p, a, c, d, e in rows
    ]
    return spark.createDataFrame(full, RAW_SCHEMAS["mkt_orders"])


def customers_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["mkt_customers"])


def test_fct_orders_delivery_measures(spark):
    orders = orders_df(spark, [
        # delivered exactly at the estimate: on time
        ("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-01 12:00:00", "2018-01-02 09:00:00",
         "2018-01-10 00:00:00", "2018-01-10 00:00:00"),
        # delivered at noon on the estimate's date: late by 0 days
        ("o2", "c2", "delivered", "2018-01-01 23:00:00", "2018-01-02 01:00:00", "2018-01-01 20:00:00",
         "2018-01-10 12:00:00", "2018-01-10 00:00:00"),
        # shipped: handoff set, delivery measures NULL
        ("o3", "c3", "shipped", "2018-01-01 10:00:00", "2018-01-01 12:00:00", "2018-01-03 09:00:00",
         None, "2018-01-20 00:00:00"),
        # NULL status: flags NULL
        ("o4", "c9", None, "2018-01-01 10:00:00", None, None, None, "2018-01-20 00:00:00"),
    ])
    customers = customers_df(spark, [
        ("c1", "p1", 1001, "city", "SP"), ("c2", "p2", 1002, "city", "XX"), ("c3", "p3", 1003, "city", None),
    ])
    rows = {r["order_id"]: r for r in m.fct_orders(orders, customers).collect()}
    assert rows["o1"]["is_on_time"] is True and rows["o1"]["days_late"] is None
    assert rows["o1"]["delivery_time_days"] == 9 and rows["o1"]["customer_region"] == "Southeast"
    assert rows["o2"]["is_late"] is True and rows["o2"]["days_late"] == 0
    assert rows["o2"]["carrier_handoff_days"] == -1 and rows["o2"]["customer_region"] == "Unknown"
    assert rows["o3"]["carrier_handoff_days"] == 2 and rows["o3"]["delivery_time_days"] is None
    assert rows["o3"]["is_on_time"] is None and rows["o3"]["customer_region"] == "Unknown"
    assert rows["o4"]["is_completed"] is None and rows["o4"]["customer_region"] is None
    assert rows["o4"]["customer_unique_id"] is None


def test_dedupe_reviews_prefers_dated_rows_and_keeps_shared_ids(spark):
    reviews = spark.createDataFrame([
        ("r1", "o1", 5, None, "again", None, ts("2018-01-02 00:00:00")),
        ("r1", "o1", 1, None, None, ts("2018-01-01 00:00:00"), ts("2018-01-03 00:00:00")),
        ("r1", "o1", 1, None, None, ts("2018-01-01 00:00:00"), ts("2018-01-03 00:00:00")),
        ("r1", "o2", 4, None, None, ts("2018-01-05 00:00:00"), ts("2018-01-06 00:00:00")),
        ("r2", "o3", 3, None, None, ts("2018-01-05 00:00:00"), ts("2018-01-06 00:00:00")),
        ("r2", "o3", 2, None, None, ts("2018-01-05 00:00:00"), ts("2018-01-06 00:00:00")),
    ], RAW_SCHEMAS["mkt_reviews"])
    kept = {(r["review_id"], r["order_id"]): r for r in m.dedupe_reviews(reviews).collect()}
    assert len(kept) == 3
    assert kept[("r1", "o1")]["review_score"] == 1
    assert kept[("r1", "o2")]["review_score"] == 4
    assert kept[("r2", "o3")]["review_score"] == 2  # tie on dates: lowest score


def test_dim_customers_latest_address_and_people_without_orders(spark):
    customers = customers_df(spark, [
        ("c1", "p1", 1001, "sao paulo", "SP"),
        ("c2", "p1", 20000, "rio", "RJ"),
        ("c3", "p1", 3000, "bh", "MG"),
        ("c4", "p2", 4000, "recife", "PE"),
    ])
    orders = orders_df(spark, [
        ("o1", "c1", "delivered", "2018-01-01 10:00:00", None, None, None, "2018-01-20 00:00:00"),
        ("o2", "c3", "delivered", "2018-02-01 10:00:00", None, None, None, "2018-02-20 00:00:00"),
        ("o3", "c2", "canceled", "2018-03-01 10:00:00", None, None, None, "2018-03-20 00:00:00"),
    ])
    people = {r["customer_unique_id"]: r for r in m.dim_customers(customers, orders).collect()}
    p1 = people["p1"]
    assert (p1["customer_state"], p1["customer_city"], p1["customer_zip_code_prefix"]) == ("RJ", "rio", "20000")
    assert p1["completed_order_count"] == 2 and p1["is_repeat_buyer"] is True
    assert p1["first_purchased_at"] == ts("2018-01-01 10:00:00")
    assert p1["last_purchased_at"] == ts("2018-03-01 10:00:00")
    p2 = people["p2"]
    assert p2["completed_order_count"] == 0 and p2["first_purchased_at"] is None
    assert p2["customer_state"] == "PE" and p2["is_repeat_buyer"] is False


def test_dim_dates_calendar(spark):
    days = m.dim_dates(spark)
    assert days.count() == 1096
    first = days.filter("date_day = DATE'2017-01-01'").first()
    assert first["day_of_week"] == 0 and first["iso_week"] == 52 and first["year"] == 2017
    assert first["week_start_date"] == dt.date(2016, 12, 26)
    assert first["year_quarter"] == "2017-Q1" and first["year_month"] == "2017-01"


def test_line_fact_keeps_lines_without_parents(spark):
    items = spark.createDataFrame(
        [("o9", 1, "px", "sx", ts("2018-01-01 00:00:00"), 10, 2)],
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price int, freight_value int",
    ).selectExpr("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                 "CAST(price AS DECIMAL(12,2)) AS price", "CAST(freight_value AS DECIMAL(12,2)) AS freight_value")
    orders = orders_df(spark, [])
    customers = customers_df(spark, [])
    sellers = spark.createDataFrame([], RAW_SCHEMAS["mkt_sellers"])
    products = m.dim_products(
        spark.createDataFrame([], RAW_SCHEMAS["mkt_products"]),
        spark.createDataFrame([], RAW_SCHEMAS["category_translation"]),
    )
    row = m.fct_order_items(items, m.fct_orders(orders, customers), sellers, products).first()
    assert row["is_completed"] is None and row["seller_region"] is None and row["is_intra_state"] is None
    assert row["product_category_name"] == "uncategorized" and row["product_department"] == "Other"
    assert str(row["tov_amount"]) == "12.00"


def test_dim_products_department_on_english_or_source(spark):
    products = spark.createDataFrame(
        [("p1", "beleza_saude", 1, 1, 1, 1, 1, 1, 1), ("p2", "pet_shop", 1, 1, 1, 1, 1, 1, 1),
         ("p3", None, None, None, None, None, None, None, None), ("p4", "sem_traducao", 1, 1, 1, 1, 1, 1, 1)],
        RAW_SCHEMAS["mkt_products"],
    )
    translation = spark.createDataFrame(
        [("beleza_saude", "health_beauty"), ("pet_shop", "pet_shop")], RAW_SCHEMAS["category_translation"]
    )
    english = {r["product_id"]: r for r in m.dim_products(products, translation).collect()}
    source = {r["product_id"]: r for r in m.dim_products(products, translation, match_on="source").collect()}
    assert english["p1"]["product_department"] == "Health & Beauty"
    assert source["p1"]["product_department"] == "Other"
    assert english["p2"]["product_department"] == source["p2"]["product_department"] == "Pet"
    assert english["p3"]["product_category_name"] == "uncategorized"
    assert english["p4"]["product_category_name"] == "uncategorized"
    assert english["p4"]["product_category_name_pt"] == "sem_traducao"


def test_staging_renames_and_keys(spark):
    products = spark.createDataFrame([("p1", "pet_shop", 5, 50, 1, 100, 10, 10, 10)], RAW_SCHEMAS["mkt_products"])
    translation = spark.createDataFrame([("pet_shop", "pet_shop")], RAW_SCHEMAS["category_translation"])
    staged = s.stage_products(products, translation).first()
    assert staged["product_name_length"] == 5 and staged["product_category_name_english"] == "pet_shop"
    customers = customers_df(spark, [("c1", "p1", 123, "x", "SP")])
    assert s.stage_customers(customers).first()["customer_zip_code_prefix"] == "00123"
