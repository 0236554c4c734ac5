"""Multi-metric reports: the monthly KPI table and the regional scorecard.

Lines and reviews are summed by order first and then join the orders, so facts
of different grains are never multiplied by each other and each is read once.
Measures of people and sellers are counted on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.rules import LOCAL_TZ, month_label, ratio
from martforge.operators.marts import dim_customers
from martforge.plans.common import (
    job, lines_with_orders, month_of, orders_in, reviews_kept, share_of_total, with_customer,
)
from martforge.plans.metrics import first_orders


def _order_totals(t, tz) -> DataFrame:
    """Orders with the price and freight of their lines (completed orders only)
    and their reviews. Lines and reviews are summed by order before the join, so
    all three tables are read once and shuffled by order_id alone."""
    lines = t.mkt_order_items.groupBy("order_id").agg(
        F.sum("price").alias("_line_price"), F.sum("freight_value").alias("_line_freight"))
    reviews = reviews_kept(t).groupBy("order_id").agg(
        F.count_if(F.col("review_score") >= 4).alias("_pos"), F.count(F.lit(1)).alias("_reviews"))
    return orders_in(t, tz).join(lines, "order_id", "left").join(reviews, "order_id", "left").withColumns({
        "_price": F.when(F.col("is_completed"), F.col("_line_price")),
        "_freight": F.when(F.col("is_completed"), F.col("_line_freight")),
    })


@job
def monthly_kpi_report(t, tz=LOCAL_TZ):
    """One row per local purchase month with GMV, TOV, AOV, orders,
    cancellation rate, on-time rate, CSAT, active sellers and new customers."""
    orders = _order_totals(t, tz).groupBy(month_label(F.col("purchased_at_sao_paulo")).alias("month")).agg(
        F.count_if(F.col("is_completed")).cast("bigint").alias("order_count"),
        F.count_if(F.col("is_canceled")).alias("_canceled"),
        F.count_if(F.col("is_on_time")).alias("_on_time"),
        F.count(F.col("is_on_time")).alias("_assessed"),
        F.sum("_price").cast("decimal(22,2)").alias("_gmv"),
        F.sum(F.col("_price") + F.col("_freight")).cast("decimal(23,2)").alias("_tov"),
        F.count("_price").alias("_orders_with_lines"),
        F.sum("_pos").alias("_pos"),
        F.sum("_reviews").alias("_reviews"),
    )
    sellers = lines_with_orders(t, tz).select(month_of().alias("month"), "seller_id").groupBy("month").agg(
        F.countDistinct("seller_id").alias("_sellers")
    )
    new = first_orders(t, tz).groupBy(month_label(F.col("first_local_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("_new")
    )
    joined = orders.join(sellers, "month", "left").join(new, "month", "left")
    zero2 = F.lit(0).cast("decimal(22,2)")
    return joined.select(
        "month",
        F.coalesce(F.col("_gmv"), zero2).alias("gmv"),
        F.coalesce(F.col("_tov"), F.lit(0).cast("decimal(23,2)")).alias("tov"),
        "order_count",
        ratio(F.col("_gmv"), F.col("_orders_with_lines")).alias("aov"),
        ratio(F.col("_canceled"), F.col("order_count") + F.col("_canceled")).alias("cancellation_rate"),
        ratio(F.col("_on_time"), F.col("_assessed")).alias("on_time_rate"),
        ratio(F.col("_pos"), F.col("_reviews")).alias("csat"),
        F.coalesce(F.col("_sellers"), F.lit(0)).cast("bigint").alias("active_sellers"),
        F.coalesce(F.col("_new"), F.lit(0)).cast("bigint").alias("new_customers"),
    )


@job
def regional_scorecard(t, tz=LOCAL_TZ):
    """One row per customer region: people, GMV and share, freight ratio,
    mean delivery days, on-time rate and CSAT."""
    people = dim_customers(t.mkt_customers, t.mkt_orders).groupBy(F.col("customer_region").alias("region")).agg(
        F.count(F.lit(1)).alias("_people")
    )
    order_stats = with_customer(_order_totals(t, tz), t).filter(F.col("_has_customer")).groupBy("region").agg(
        F.avg(F.col("delivery_time_days").cast("double")).alias("avg_delivery_days"),
        F.count_if(F.col("is_on_time")).alias("_on_time"),
        F.count(F.col("is_on_time")).alias("_assessed"),
        F.sum("_price").cast("decimal(22,2)").alias("_gmv"),
        F.sum("_freight").cast("decimal(22,2)").alias("_freight"),
        F.sum("_pos").alias("_pos"),
        F.sum("_reviews").alias("_reviews"),
    )
    joined = people.join(order_stats, "region", "full")
    gmv = F.coalesce(F.col("_gmv"), F.lit(0).cast("decimal(22,2)"))
    return joined.select(
        "region",
        F.coalesce(F.col("_people"), F.lit(0)).cast("bigint").alias("customers"),
        gmv.alias("gmv"),
        "_freight",
        "avg_delivery_days",
        ratio(F.col("_on_time"), F.col("_assessed")).alias("on_time_rate"),
        ratio(F.col("_pos"), F.col("_reviews")).alias("csat"),
    ).select(
        "region", "customers", "gmv", share_of_total("gmv").alias("gmv_share"),
        ratio(F.col("_freight"), F.col("gmv")).alias("freight_ratio"),
        "avg_delivery_days", "on_time_rate", "csat",
    )
