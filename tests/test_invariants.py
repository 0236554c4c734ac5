"""Invariants that must hold on any input: joins keep fact grains, amounts
add up, shares sum to one, and results do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge.plans import marts, metrics, questions
from martforge.plans.marts import mart_frames
from martforge.sources.tables import Tables
from tests.conftest import data_path, same_rows


@pytest.fixture(scope="module")
def odd(spark):
    return Tables(spark, data_path("odd"))


def test_facts_keep_the_grain_of_their_source(odd):
    frames = mart_frames(odd)
    assert frames["fct_orders"].count() == odd.mkt_orders.count()
    assert frames["fct_order_items"].count() == odd.mkt_order_items.count()
    assert frames["fct_order_payments"].count() == odd.mkt_payments.count()
    assert frames["dim_products"].count() == odd.mkt_products.count()
    assert frames["dim_sellers"].count() == odd.mkt_sellers.count()
    assert frames["dim_customers"].count() == odd.mkt_customers.select("customer_unique_id").distinct().count()
    assert frames["fct_order_reviews"].count() == odd.mkt_reviews.select("review_id", "order_id").distinct().count()


def test_tov_is_gmv_plus_freight(spark):
    root = data_path("odd")
    gmv = {r["month"]: r["gmv"] for r in metrics.gmv_by_month(spark, root).collect()}
    tov = {r["month"]: r["tov"] for r in metrics.tov_by_month(spark, root).collect()}
    freight = {r["month"]: r["f"] for r in metrics.lines_with_orders(Tables(spark, root)).groupBy(
        metrics.month_of().alias("month")).agg(F.sum("freight_value").alias("f")).collect()}
    assert gmv.keys() == tov.keys() and all(tov[m] == gmv[m] + freight[m] for m in gmv)


@pytest.mark.parametrize("job,share,groups", [
    (metrics.category_share, "share", ()),
    (metrics.department_share, "share", ()),
    (metrics.order_status_mix, "share", ()),
    (metrics.payment_mix, "share", ()),
    (metrics.review_score_mix, "share", ()),
    (metrics.installment_profile, "share", ()),
    (metrics.shipping_corridors, "line_share", ()),
    (metrics.geographic_share, "share", ("entity", "level")),
    (questions.q12_gmv_by_region, "share", ()),
])
def test_shares_sum_to_one(spark, job, share, groups):
    df = job(spark, data_path("odd"))
    sums = df.groupBy(*groups).agg(F.sum(share).alias("s")).collect()
    assert sums and all(r["s"] == pytest.approx(1.0) for r in sums)


@pytest.mark.parametrize("job", [metrics.seller_concentration, questions.q36_regional_growth,
                                 metrics.returning_customers_by_month, questions.q33_handoff_by_seller_state])
def test_results_do_not_depend_on_partitioning(spark, job):
    root = data_path("odd")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = job(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = job(spark, root).collect()
    ok, why = same_rows(one, many)
    assert ok, why


def test_build_marts_twice_gives_the_same_tables(spark, scratch_dir):
    root = data_path("sf0.001")
    first = {r["table_name"]: r["row_count"] for r in marts.build_marts(spark, root, out_dir=scratch_dir + "/m").collect()}
    snapshot = {name: spark.table(name).collect() for name in first}
    again = {r["table_name"]: r["row_count"] for r in marts.build_marts(spark, root, out_dir=scratch_dir + "/m").collect()}
    assert first == again and first["dim_dates"] == 1096
    for name, rows in snapshot.items():
        ok, why = same_rows(rows, spark.table(name).collect())
        assert ok, (name, why)
    report = spark.table("mart_test_report")
    assert report.count() == 38
