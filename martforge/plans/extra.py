"""Further marketplace reports built on the same blocks: a per-seller
scorecard, monthly cohort retention, and weekly regional GMV growth."""

from __future__ import annotations

from pyspark.sql import functions as F

from martforge.functions.rules import LOCAL_TZ, month_label, ratio
from martforge.plans.common import job, lines_with_orders, orders_in, reviews_kept
from martforge.plans.glossary import period_growth
from martforge.plans.marts import mart_frames
from martforge.plans.metrics import person_orders
from martforge.plans.quality import reconcile_payments


@job
def seller_scorecard(t, tz=LOCAL_TZ):
    """One row per seller with completed lines: GMV, lines, orders, and the
    on-time rate, mean delivery days and CSAT of the orders it took part in.

    Orders are reduced to distinct (seller, order) pairs before their
    delivery and review measures are attached, so an order with several
    lines of one seller counts once for that seller.
    """
    lines = lines_with_orders(t, tz)
    sales = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"), F.sum("price").alias("gmv")
    )
    pairs = lines.select("seller_id", "order_id").distinct()
    orders = orders_in(t, tz).select("order_id", "is_on_time", "delivery_time_days")
    reviews = reviews_kept(t).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_reviews"), F.count_if(F.col("review_score") >= 4).alias("_positive")
    )
    service = pairs.join(orders, "order_id", "inner").join(reviews, "order_id", "left").groupBy("seller_id").agg(
        F.count_if(F.col("is_on_time")).alias("_on_time"),
        F.count(F.col("is_on_time")).alias("_assessed"),
        F.avg(F.col("delivery_time_days").cast("double")).alias("avg_delivery_days"),
        F.sum("_reviews").alias("_reviews"),
        F.sum("_positive").alias("_positive"),
    )
    return sales.join(service, "seller_id", "left").select(
        "seller_id", "gmv", "lines", "orders",
        ratio(F.col("_on_time"), F.col("_assessed")).alias("on_time_rate"),
        "avg_delivery_days",
        ratio(F.col("_positive"), F.col("_reviews")).alias("csat"),
    )


def _month_start(col: str):
    return F.to_date(F.concat(F.col(col), F.lit("-01")))


@job
def customer_cohort_retention(t, tz=LOCAL_TZ):
    """Monthly cohorts of people by the local month of their first order (any
    status): for every later month in which some of them ordered, how many
    did, and their share of the cohort. months_since_first is 0 for the
    cohort month itself."""
    orders = person_orders(t, tz).select("customer_unique_id", month_label(F.col("local_at")).alias("month"))
    active = orders.distinct()
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort"))
    joined = active.join(first, "customer_unique_id", "inner")
    offset = F.months_between(_month_start("month"), _month_start("cohort")).cast("int")
    counts = joined.groupBy("cohort", offset.alias("months_since_first")).agg(F.count(F.lit(1)).alias("people"))
    sizes = counts.filter(F.col("months_since_first") == 0).select("cohort", F.col("people").alias("_size"))
    return counts.join(sizes, "cohort", "inner").select(
        "cohort", "months_since_first", "people", ratio(F.col("people"), F.col("_size")).alias("retention")
    )


@job
def weekly_region_gmv_growth(t, tz=LOCAL_TZ):
    """GMV per customer region and Monday-start week, with growth over the
    region's previous week (weeks without sales count as 0)."""
    marts = mart_frames(t, tz)
    out = period_growth(marts, "gmv", "gmv", grain="week", offset=1, by="customer_region")
    return out.select(
        F.col("customer_region").alias("region"), F.col("period").alias("week"), "gmv",
        F.col("prior_gmv").alias("previous_gmv"), "growth",
    )


@job
def payment_reconciliation_by_month(t, tolerance="0.00", tz=LOCAL_TZ):
    """Reconciliation issues per local purchase month of the order and issue:
    how many orders, and the summed difference (payments minus price plus
    freight) of the mismatches. Orders missing from the orders table have a
    NULL month."""
    issues = reconcile_payments.over(t, tolerance=tolerance)
    months = orders_in(t, tz).select("order_id", month_label(F.col("purchased_at_sao_paulo")).alias("month"))
    joined = issues.join(months, "order_id", "left")
    return joined.groupBy("month", "issue").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("difference").alias("difference")
    )
