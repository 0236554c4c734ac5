"""Shared building blocks of the report and question jobs.

A *job* is a function ``(spark, root, **params) -> DataFrame`` that reads the
tables under ``root``. Its body is written against a :class:`Tables` accessor
and is also available as ``job.over(tables, **params)`` for callers who
already hold DataFrames.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.periods import in_local_period
from martforge.functions.rules import LOCAL_TZ, UNCATEGORIZED, department_of, month_label, region_of
from martforge.operators.marts import dedupe_reviews, order_core
from martforge.sources.tables import Tables


def job(fn):
    """Turn ``fn(tables, **params)`` into a job taking ``(spark, root, **params)``."""

    @functools.wraps(fn)
    def run(spark, root, **params):
        return fn(Tables(spark, root), **params)

    run.over = fn
    return run


def orders_in(t: Tables, tz: str = LOCAL_TZ, period=None) -> DataFrame:
    """Order core (flags, local time, delivery measures), optionally restricted
    to a local purchase period [start, end)."""
    orders = t.shared(("orders", tz), lambda: order_core(t.mkt_orders, tz))
    if period is not None:
        orders = orders.filter(in_local_period(F.col("purchased_at"), period[0], period[1], tz))
    return orders


def _lines_base(t: Tables, tz: str) -> DataFrame:
    orders = order_core(t.mkt_orders, tz).select(
        "order_id", "customer_id", "order_status", "is_completed", "is_canceled", "purchased_at",
        F.col("purchased_at_sao_paulo").alias("local_at"),
    )
    return t.mkt_order_items.join(orders, "order_id", "inner")


def lines_with_orders(t: Tables, tz: str = LOCAL_TZ, period=None, completed_only: bool = True) -> DataFrame:
    """Order lines joined to their order; lines without an order never count.

    Filters are applied above the join; Catalyst pushes them through it into
    the orders scan.
    """
    lines = t.shared(("lines", tz), lambda: _lines_base(t, tz))
    if period is not None:
        lines = lines.filter(in_local_period(F.col("purchased_at"), period[0], period[1], tz))
    if completed_only:
        lines = lines.filter(F.col("is_completed"))
    return lines


def product_categories(t: Tables) -> DataFrame:
    """product_id -> English category ('uncategorized' if NULL or untranslated) and department."""
    names = t.category_translation.select(
        "product_category_name", F.col("product_category_name_english").alias("_english")
    )
    english = F.coalesce(F.col("_english"), F.lit(UNCATEGORIZED))
    return t.shared("categories", lambda: t.mkt_products.select("product_id", "product_category_name").join(
        names, "product_category_name", "left"
    ).select("product_id", english.alias("category"), department_of(english).alias("department")))


def with_category(lines: DataFrame, t: Tables) -> DataFrame:
    """Lines with their English category and department; a missing product is uncategorized."""
    joined = lines.join(product_categories(t), "product_id", "left")
    return joined.withColumn("category", F.coalesce(F.col("category"), F.lit(UNCATEGORIZED))).withColumn(
        "department", F.coalesce(F.col("department"), department_of(F.lit(UNCATEGORIZED)))
    )


def customer_states(t: Tables) -> DataFrame:
    """customer_id -> customer_unique_id, state and region, with a match flag."""
    return t.mkt_customers.select(
        "customer_id", "customer_unique_id", "customer_state",
        region_of(F.col("customer_state")).alias("customer_region"),
        F.lit(True).alias("_has_customer"),
    )


def with_customer(df: DataFrame, t: Tables) -> DataFrame:
    """Attach person, state and region by customer_id; region NULL without a customer row."""
    return df.join(customer_states(t), "customer_id", "left").withColumn(
        "region", F.when(F.col("_has_customer"), F.col("customer_region"))
    )


def with_seller_state(df: DataFrame, t: Tables) -> DataFrame:
    return df.join(t.mkt_sellers.select("seller_id", "seller_state"), "seller_id", "left")


def reviews_kept(t: Tables) -> DataFrame:
    """Reviews deduplicated to one per (review_id, order_id)."""
    return t.shared("reviews", lambda: dedupe_reviews(t.mkt_reviews))


def reviews_with_orders(t: Tables, tz: str = LOCAL_TZ, period=None) -> DataFrame:
    """Kept reviews dated by their order's local purchase time; reviews whose
    order is missing are left out."""
    orders = orders_in(t, tz, period).select(
        "order_id", F.col("purchased_at_sao_paulo").alias("local_at"), "is_completed",
        "is_on_time", "is_late",
    )
    return reviews_kept(t).join(orders, "order_id", "inner")


def share_of_total(value: str, partition: tuple[str, ...] = ()) -> tuple:
    """Share of a column in its total; for use on already aggregated rows only,
    whose count is bounded by the grouping (months, regions, statuses ...)."""
    w = Window.partitionBy(*partition)
    return F.try_divide(F.col(value).cast("double"), F.sum(value).over(w).cast("double"))


def month_of(col: str = "local_at"):
    return month_label(F.col(col))


def month_spine(first, last):
    """'YYYY-MM' labels from first to last month inclusive, as an array column."""
    return F.transform(
        F.sequence(F.to_date(F.concat(first, F.lit("-01"))), F.to_date(F.concat(last, F.lit("-01"))),
                   F.expr("INTERVAL 1 MONTH")),
        lambda d: F.date_format(d, "yyyy-MM"),
    )
