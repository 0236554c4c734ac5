"""Refreshed marts equal newly built ones, whatever arrived in between."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from martforge.plans import refresh
from martforge.plans.marts import MART_NAMES, fct_orders, mart_frames
from martforge.sources.parts import part_log, parts_table
from martforge.sources.schemas import RAW_TABLES
from martforge.sources.tables import Tables, table_path
from tests.conftest import data_path


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def assert_marts_current(spark, root):
    for name, built in mart_frames(Tables(spark, root)).items():
        stored = spark.table(name)
        assert stored.columns == built.columns and same(stored, built), name


@pytest.fixture(scope="module")
def delivery():
    """A folder with the raw tables, orders up to a day only, each table a folder of files."""
    return tempfile.mkdtemp(prefix="delivery-")


def write(df, root, name, mode="append"):
    df.coalesce(1).write.mode(mode).parquet(table_path(root, name))


def test_added_files_touch_only_their_months(spark, delivery, scratch_dir):
    full, out = Tables(spark, data_path("odd")), scratch_dir + "/refreshed"
    late = full.mkt_orders.filter((F.col("order_purchase_timestamp") >= "2018-03-01") & (F.col("order_purchase_timestamp") < "2018-04-01"))
    for name in RAW_TABLES:
        df = full.get(name)
        if "order_id" in df.columns:
            df = df.join(late, "order_id", "left_anti").select(*df.columns)
        if name == "mkt_customers":
            df = df.join(late, "customer_id", "left_anti").select(*df.columns)
        write(df, delivery, name)
    first = {r["table_name"]: r for r in refresh.refresh_marts(spark, delivery, out_dir=out).collect()}
    assert set(first) == set(MART_NAMES) and all(r["updated"] == r["unchanged"] == 0 for r in first.values())
    assert_marts_current(spark, delivery)

    before = part_log(spark, f"{out}/fct_orders")
    for name in ("mkt_orders", "mkt_order_items", "mkt_payments", "mkt_reviews", "mkt_customers"):
        df, key = full.get(name), "customer_id" if name == "mkt_customers" else "order_id"
        write(df.join(late, key, "left_semi").select(*df.columns), delivery, name)
    second = {r["table_name"]: r for r in refresh.refresh_marts(spark, delivery, out_dir=out).collect()}
    assert second["fct_orders"]["inserted"] == late.count() and second["fct_orders"]["updated"] == 0
    assert second["dim_sellers"]["inserted"] == second["dim_sellers"]["updated"] == 0
    after = part_log(spark, f"{out}/fct_orders")
    assert {p for p in after if p not in before or before[p]["v"] != after[p]["v"]} <= {"2018-02", "2018-03"}
    assert_marts_current(spark, delivery)

    again = refresh.refresh_marts(spark, delivery, out_dir=out).collect()
    assert all(r["inserted"] == r["updated"] == 0 for r in again)
    assert part_log(spark, f"{out}/fct_orders") == after


def test_withdrawn_rows_leave_and_a_stopped_refresh_is_finished(spark, scratch_dir, monkeypatch):
    root, out = data_path("sf0.001"), scratch_dir + "/withdrawn"
    refresh.refresh_marts(spark, root, out_dir=out)
    other = tempfile.mkdtemp(prefix="delivery-")
    for name in RAW_TABLES:
        shutil.copy(table_path(root, name), other)
    changed = Tables(spark, root).mkt_orders.filter("order_status != 'canceled'").withColumn(
        "order_status", F.when(F.col("order_status") == "approved", "shipped").otherwise(F.col("order_status")))
    write(changed, other, "mkt_orders_new")
    os.replace(table_path(other, "mkt_orders_new"), table_path(other, "mkt_orders") + ".d")
    os.remove(table_path(other, "mkt_orders"))
    os.replace(table_path(other, "mkt_orders") + ".d", table_path(other, "mkt_orders"))

    def stop(name, *args, real=refresh._part):
        if name == "fct_order_payments":
            raise RuntimeError("stopped")
        return real(name, *args)

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "_part", stop)
        with pytest.raises(RuntimeError):
            refresh.refresh_marts(spark, other, out_dir=out)
    refresh.refresh_marts(spark, other, out_dir=out)
    assert_marts_current(spark, other)


def test_a_period_reads_only_its_months(spark, scratch_dir):
    refresh.refresh_marts(spark, data_path("sf0.001"), out_dir=scratch_dir + "/pruned")
    plan = spark.table(parts_table("fct_orders", f"{scratch_dir}/pruned/fct_orders")).filter("part BETWEEN '2018-01' AND '2018-03'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(part" in plan and "InMemoryFileIndex(3 paths)" in plan
    # A later full build takes the view's place.
    assert fct_orders(spark, data_path("sf0.001"), out_dir=scratch_dir + "/built").count() == spark.table("fct_orders").count()


def test_changed_rows_are_found_by_key_and_hashes_alone(spark):
    schema = "id string, a string, b string"
    before = spark.createDataFrame([("1", "x", None), ("2", None, None), ("3", "x", "y")], schema)
    after = spark.createDataFrame([("1", None, "x"), ("2", None, None), ("3", "x", "z"), ("4", "x", "y")], schema)
    found = refresh.changes(before, after, "id")
    assert tuple(found.first()) == (1, 2, 1)
    assert "xxhash64" in found._jdf.queryExecution().optimizedPlan().toString()
