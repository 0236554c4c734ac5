"""Streaming and incremental jobs end equal to their batch counterparts,
and a restart changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martforge.operators.marts import dedupe_reviews, fct_orders
from martforge.plans.common import lines_with_orders
from martforge.plans.incremental import finished_dates, refresh_order_fact
from martforge.sources.tables import Tables
from martforge.streaming.jobs import stream_daily_gmv, stream_review_dedupe, upsert_reviews
from tests.conftest import data_path


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_daily_gmv_equals_batch(spark, scratch_dir):
    root = data_path("odd")
    t = Tables(spark, root)
    batch = lines_with_orders(t).groupBy(F.to_date("local_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("gmv"))
    first = stream_daily_gmv(spark, root, out_dir=scratch_dir + "/s1")
    assert same(first, batch)
    again = stream_daily_gmv(spark, root, out_dir=scratch_dir + "/s1")
    assert same(again, batch)


def test_stream_review_dedupe_equals_batch(spark, scratch_dir):
    root = data_path("odd")
    batch = dedupe_reviews(Tables(spark, root).mkt_reviews)
    got = stream_review_dedupe(spark, root, out_dir=scratch_dir + "/s2")
    assert same(got, batch)


def test_incremental_refresh_equals_full_rebuild_and_resumes(spark, scratch_dir):
    root = data_path("sf0.001")
    t = Tables(spark, root)
    full = fct_orders(t.mkt_orders, t.mkt_customers)
    base = scratch_dir + "/inc/fct_orders"
    # Stop after the first commit group (simulated by a short history), then resume.
    first_days = t.mkt_orders.filter(F.col("order_purchase_timestamp") < F.lit("2017-01-01").cast("timestamp_ntz"))
    partial = Tables(spark, root, {"mkt_orders": first_days})
    refresh_order_fact(spark, root, base, days_per_commit=7, tables=partial)
    done = finished_dates(spark, base)
    assert done and max(done) < dt.date(2017, 1, 1)
    result = refresh_order_fact(spark, root, base, days_per_commit=31)
    assert same(result, full)
    # Running a finished batch again leaves the table unchanged.
    rerun_day = sorted(done)[0]
    again = refresh_order_fact(spark, root, base, rerun=(rerun_day,))
    assert same(again, full) and again.count() == full.count()


def test_streams_in_several_batches_with_late_rows(spark, scratch_dir):
    """Split the tables into files written newest-first, so later batches
    bring lines and reviews of days already counted; the results must still
    equal the batch computation."""
    import os
    import shutil

    src = data_path("odd")
    root = scratch_dir + "/split"
    os.makedirs(root, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet") and name not in ("mkt_order_items.parquet", "mkt_reviews.parquet"):
            shutil.copy(os.path.join(src, name), os.path.join(root, name))
    t = Tables(spark, src)
    t.mkt_order_items.repartitionByRange(4, F.col("shipping_limit_date").desc()).write.parquet(
        root + "/mkt_order_items.parquet")
    t.mkt_reviews.repartition(5).write.parquet(root + "/mkt_reviews.parquet")
    batch_gmv = lines_with_orders(t).groupBy(F.to_date("local_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("gmv"))
    got = stream_daily_gmv(spark, root, out_dir=scratch_dir + "/s3", files_per_batch=1)
    assert same(got, batch_gmv)
    kept = stream_review_dedupe(spark, root, out_dir=scratch_dir + "/s4", files_per_batch=1)
    assert same(kept, dedupe_reviews(t.mkt_reviews))


def test_stream_restart_after_new_files_counts_each_line_once(spark, scratch_dir):
    import os
    import shutil

    src = data_path("odd")
    root = scratch_dir + "/grow"
    os.makedirs(root, exist_ok=True)
    for name in ("mkt_orders.parquet", "mkt_customers.parquet"):
        shutil.copy(os.path.join(src, name), os.path.join(root, name))
    t = Tables(spark, src)
    lines = t.mkt_order_items
    early = lines.filter(F.col("shipping_limit_date") < F.lit("2018-01-01").cast("timestamp_ntz"))
    late = lines.exceptAll(early)
    early.write.mode("append").parquet(root + "/mkt_order_items.parquet")
    first = stream_daily_gmv(spark, root, out_dir=scratch_dir + "/s5")
    assert first.count() > 0
    late.write.mode("append").parquet(root + "/mkt_order_items.parquet")
    second = stream_daily_gmv(spark, root, out_dir=scratch_dir + "/s5")
    batch = lines_with_orders(t).groupBy(F.to_date("local_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("gmv"))
    assert same(second, batch)


def test_late_changed_and_moved_orders_reach_the_stored_fact(spark, scratch_dir):
    root, base = data_path("sf0.001"), f"{scratch_dir}/corrected/fct_orders"
    orders, customers = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("mkt_orders", "mkt_customers"))
    orders = orders.filter("order_purchase_timestamp < '2016-12-01'")
    late = orders.orderBy("order_purchase_timestamp", "order_id").first()["order_id"]
    at = F.col("order_purchase_timestamp")
    steps = [
        (orders.filter(F.col("order_id") != late), customers),
        (orders, customers),
        (orders.withColumn("order_status", F.lit("canceled")), customers),
        (orders.withColumn("order_purchase_timestamp", F.when(F.col("order_id") == late, at + F.expr(
            "interval 9 days")).otherwise(at)), customers),
        (orders, customers.withColumn("customer_state", F.lit("BA"))),
    ]
    for changed, people in steps:
        tables = Tables(spark, root, {"mkt_orders": changed, "mkt_customers": people})
        assert same(refresh_order_fact(spark, root, base, tables=tables), fct_orders(changed, people))


def test_kept_reviews_are_current_after_every_batch(spark, scratch_dir):
    base = f"{scratch_dir}/batches/kept_reviews"
    row = lambda review, order, score, day: (review, order, score, dt.datetime(2018, 1, day), dt.datetime(2018, 2, day))
    schema = ("review_id string, order_id string, review_score int, review_creation_date timestamp_ntz, "
              "review_answer_timestamp timestamp_ntz")
    first = [row("a", "1", 5, 3), row("a", "2", 4, 3), row("b", "1", 1, 9)]
    second = [row("a", "1", 2, 1), row("c", "3", 3, 3)]
    for batch, want in ((first, first), (second, first[1:] + second), (second, first[1:] + second)):
        upsert_reviews(spark.createDataFrame(batch, schema), base, parts=2)
        assert same(spark.table("kept_reviews"), spark.createDataFrame(want, schema))
