"""Business metrics over the raw marketplace tables.

Each metric is a job: it reads only the tables and columns it needs, filters
before joining so that predicates reach the Parquet scans, and aggregates
with partial (map-side) aggregation before any shuffle. Shares and ranks
use windows only over already aggregated rows whose count is bounded by the
grouping (months, statuses, regions, categories); rankings over per-seller
rows use :func:`martforge.operators.ranking.top_sums`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.rules import LOCAL_TZ, growth, month_label, ratio, region_of, score_label
from martforge.operators.marts import dim_customers
from martforge.operators.ranking import top_sums
from martforge.plans.common import (
    job, lines_with_orders, month_of, month_spine, orders_in, reviews_kept, reviews_with_orders,
    share_of_total, with_category, with_seller_state,
)

# --------------------------------------------------------------------------- sales


@job
def smoke_total_gmv(t, tz=LOCAL_TZ):
    """Platform total GMV: item price summed over all completed orders."""
    return lines_with_orders(t, tz).agg(F.sum("price").alias("gmv"))


@job
def gmv_by_month(t, tz=LOCAL_TZ):
    """GMV (item price, freight excluded) per local purchase month, completed orders."""
    return lines_with_orders(t, tz).groupBy(month_of().alias("month")).agg(F.sum("price").alias("gmv"))


@job
def tov_by_month(t, tz=LOCAL_TZ):
    """Total order value (price + freight) per local purchase month, completed orders."""
    return lines_with_orders(t, tz).groupBy(month_of().alias("month")).agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("tov")
    )


@job
def aov_by_month(t, tz=LOCAL_TZ):
    """Average order value per month: GMV over distinct completed orders with lines."""
    agg = lines_with_orders(t, tz).groupBy(month_of().alias("month")).agg(
        F.sum("price").alias("gmv"), F.countDistinct("order_id").alias("orders")
    )
    return agg.withColumn("aov", ratio(F.col("gmv"), F.col("orders")))


@job
def order_count_by_month(t, tz=LOCAL_TZ):
    """Completed orders per local purchase month, from the orders table."""
    orders = orders_in(t, tz).filter(F.col("is_completed"))
    return orders.groupBy(month_label(F.col("purchased_at_sao_paulo")).alias("month")).agg(
        F.countDistinct("order_id").alias("order_count")
    )


@job
def cancellation_rate_by_month(t, tz=LOCAL_TZ):
    """Canceled over completed plus canceled orders per local purchase month."""
    orders = orders_in(t, tz).filter(F.col("is_completed") | F.col("is_canceled"))
    agg = orders.groupBy(month_label(F.col("purchased_at_sao_paulo")).alias("month")).agg(
        F.count_if(F.col("is_completed")).cast("bigint").alias("completed"),
        F.count_if(F.col("is_canceled")).cast("bigint").alias("canceled"),
    )
    return agg.withColumn("cancellation_rate", ratio(F.col("canceled"), F.col("completed") + F.col("canceled")))


@job
def active_sellers_by_month(t, tz=LOCAL_TZ):
    """Distinct sellers with a completed order line per local purchase month."""
    return lines_with_orders(t, tz).groupBy(month_of().alias("month")).agg(
        F.countDistinct("seller_id").alias("active_sellers")
    )


@job
def freight_ratio_by_state(t, tz=LOCAL_TZ):
    """Freight over item price per customer state (NULL state its own group)."""
    lines = lines_with_orders(t, tz).join(
        t.mkt_customers.select("customer_id", "customer_state"), "customer_id", "left"
    )
    agg = lines.groupBy("customer_state").agg(
        F.sum("freight_value").alias("freight"), F.sum("price").alias("gmv")
    )
    return agg.withColumn("freight_ratio", ratio(F.col("freight"), F.col("gmv")))


@job
def seller_revenue(t, tz=LOCAL_TZ):
    """GMV attributed line by line to the fulfilling seller, with lines and orders."""
    return lines_with_orders(t, tz).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("price").alias("gmv"),
    )


def seller_gmv(t, tz=LOCAL_TZ) -> DataFrame:
    """One row per active seller with the GMV of its completed lines."""
    return lines_with_orders(t, tz).groupBy("seller_id").agg(F.sum("price").alias("gmv"))


def top_seller_shares(t, fractions=(0.1, 0.2), tz=LOCAL_TZ) -> DataFrame:
    """GMV of the top floor(n x f) sellers by GMV, per fraction."""
    totals = top_sums(seller_gmv(t, tz), "gmv", fractions)
    n = F.coalesce(F.col("rows"), F.lit(0)).cast("decimal(20,0)")
    # Sums of per-seller sums never exceed the platform total, which the
    # line-level sum holds in decimal(22,2).
    rows = [
        F.struct(
            F.lit(float(f)).alias("top_fraction"),
            F.floor(n * F.lit(Decimal(str(f)))).cast("bigint").alias("top_sellers"),
            F.col(f"top_{i}").cast("decimal(22,2)").alias("top_gmv"),
            F.col("gmv").cast("decimal(22,2)").alias("total_gmv"),
        )
        for i, f in enumerate(fractions)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


@job
def seller_concentration(t, fractions=(0.1, 0.2), tz=LOCAL_TZ):
    """Share of completed GMV earned by the top 10% and 20% of active sellers."""
    shares = top_seller_shares(t, fractions, tz)
    return shares.select(
        "top_fraction", "top_sellers", "top_gmv", ratio(F.col("top_gmv"), F.col("total_gmv")).alias("share")
    )


@job
def gmv_year_over_year(t, tz=LOCAL_TZ, offset=12):
    """Monthly GMV against the same month a year earlier over a gap-free month spine."""
    monthly = lines_with_orders(t, tz).groupBy(month_of().alias("month")).agg(F.sum("price").alias("gmv"))
    bounds = monthly.agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    spine = bounds.select(F.explode(month_spine(F.col("_lo"), F.col("_hi"))).alias("month"))
    filled = spine.join(monthly, "month", "left").withColumn(
        "gmv", F.coalesce(F.col("gmv"), F.lit(0).cast("decimal(22,2)"))
    )
    w = Window.orderBy("month")
    prior = F.lag("gmv", offset).over(w)
    return filled.select("month", "gmv", prior.alias("prior_gmv")).withColumn(
        "growth", growth(F.col("gmv"), F.col("prior_gmv"))
    )


@job
def shipping_corridors(t, tz=LOCAL_TZ):
    """Completed lines and GMV per (seller state, customer state) corridor."""
    lines = lines_with_orders(t, tz).join(
        t.mkt_customers.select("customer_id", "customer_state"), "customer_id", "left"
    )
    lines = with_seller_state(lines, t)
    agg = lines.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("gmv")
    )
    return agg.select(
        "seller_state", "customer_state", "lines", "gmv",
        share_of_total("lines").alias("line_share"),
        (F.col("seller_state") == F.col("customer_state")).alias("is_intra_state"),
    )


@job
def multi_seller_order_rate(t, tz=LOCAL_TZ):
    """Share of completed orders whose lines come from two or more sellers."""
    per_order = lines_with_orders(t, tz).groupBy("order_id").agg(
        (F.min("seller_id") != F.max("seller_id")).alias("multi")
    )
    agg = per_order.agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("multi")).cast("bigint").alias("multi_seller_orders")
    )
    return agg.withColumn("rate", ratio(F.col("multi_seller_orders"), F.col("orders")))


@job
def order_status_mix(t):
    """Orders and share per order status exactly as stored, any status."""
    agg = t.mkt_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    return agg.select("order_status", "orders", share_of_total("orders").alias("share"))


def _ranked_share(agg: DataFrame, key: str) -> DataFrame:
    w = Window.orderBy(F.col("gmv").desc(), F.col(key).asc())
    return agg.select(key, "gmv", share_of_total("gmv").alias("share"), F.row_number().over(w).alias("rank"))


@job
def category_share(t, tz=LOCAL_TZ):
    """GMV, share and rank per English category on completed orders."""
    agg = with_category(lines_with_orders(t, tz), t).groupBy("category").agg(F.sum("price").alias("gmv"))
    return _ranked_share(agg, "category")


@job
def department_share(t, tz=LOCAL_TZ):
    """GMV, share and rank per product department on completed orders."""
    agg = with_category(lines_with_orders(t, tz), t).groupBy("department").agg(F.sum("price").alias("gmv"))
    return _ranked_share(agg, "department")


# --------------------------------------------------------------------------- payments


def completed_payments(t, tz=LOCAL_TZ) -> DataFrame:
    orders = orders_in(t, tz).filter(F.col("is_completed")).select("order_id", "purchased_at_sao_paulo")
    return t.mkt_payments.join(orders, "order_id", "inner")


@job
def payment_mix(t, tz=LOCAL_TZ):
    """Payment records, value and share of records per type on completed orders."""
    agg = completed_payments(t, tz).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("records"), F.sum("payment_value").alias("value")
    )
    return agg.select("payment_type", "records", "value", share_of_total("records").alias("share"))


@job
def installment_profile(t, tz=LOCAL_TZ):
    """Distribution and mean of installments over credit-card records of completed orders."""
    cards = completed_payments(t, tz).filter(F.col("payment_type") == "credit_card")
    agg = cards.groupBy("payment_installments").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy()
    mean = F.try_divide(
        F.sum(F.col("payment_installments").cast("double") * F.col("records")).over(w),
        F.sum("records").over(w).cast("double"),
    )
    return agg.select(
        "payment_installments", "records", share_of_total("records").alias("share"), mean.alias("mean_installments")
    )


@job
def multi_payment_rate(t, tz=LOCAL_TZ):
    """Share of paid completed orders with several payment records and with several types."""
    per_order = completed_payments(t, tz).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("records"),
        (F.min("payment_type") != F.max("payment_type")).alias("multi_type"),
    )
    agg = per_order.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("records") >= 2).cast("bigint").alias("multi_record_orders"),
        F.count_if(F.col("multi_type")).cast("bigint").alias("multi_type_orders"),
    )
    return agg.select(
        "orders", "multi_record_orders", "multi_type_orders",
        ratio(F.col("multi_record_orders"), F.col("orders")).alias("multi_record_rate"),
        ratio(F.col("multi_type_orders"), F.col("orders")).alias("multi_type_rate"),
    )


# --------------------------------------------------------------------------- delivery


def delivered_orders(t, tz=LOCAL_TZ, period=None) -> DataFrame:
    """Orders with status exactly delivered and a delivery time."""
    return orders_in(t, tz, period).filter(F.col("delivery_time_days").isNotNull())


@job
def on_time_rate_by_month(t, tz=LOCAL_TZ):
    """On-time share of assessable delivered orders per local purchase month."""
    orders = orders_in(t, tz).filter(F.col("is_on_time").isNotNull())
    agg = orders.groupBy(month_label(F.col("purchased_at_sao_paulo")).alias("month")).agg(
        F.count(F.lit(1)).alias("assessed"), F.count_if(F.col("is_on_time")).cast("bigint").alias("on_time")
    )
    return agg.withColumn("on_time_rate", ratio(F.col("on_time"), F.col("assessed")))


@job
def delivery_time_stats(t, tz=LOCAL_TZ):
    """Mean, median, 95th percentile and maximum delivery days over delivered orders.

    ``percentile`` is exact with linear interpolation; its buffer holds one
    counter per distinct day count, which stays small at any scale.
    """
    days = F.col("delivery_time_days")
    return delivered_orders(t, tz).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(days.cast("double")).alias("mean_days"),
        F.percentile(days, F.lit(0.5)).alias("median_days"),
        F.percentile(days, F.lit(0.95)).alias("p95_days"),
        F.max(days).alias("max_days"),
    )


@job
def delivery_time_quantiles_approx(t, tz=LOCAL_TZ, accuracy=10000):
    """Approximate median and 95th percentile of delivery days per local month."""
    q = F.percentile_approx(F.col("delivery_time_days"), [0.5, 0.95], accuracy)
    agg = delivered_orders(t, tz).groupBy(month_label(F.col("purchased_at_sao_paulo")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    )
    return agg.select(
        "month", "orders", F.col("q")[0].cast("bigint").alias("p50_days"), F.col("q")[1].cast("bigint").alias("p95_days")
    )


@job
def carrier_handoff_by_month(t, tz=LOCAL_TZ):
    """Mean approval-to-carrier days per local month, delivered orders only."""
    orders = orders_in(t, tz).filter(F.col("is_delivered") & F.col("carrier_handoff_days").isNotNull())
    return orders.groupBy(month_label(F.col("purchased_at_sao_paulo")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col("carrier_handoff_days").cast("double")).alias("avg_handoff_days")
    )


@job
def average_days_late_by_month(t, tz=LOCAL_TZ):
    """Mean days past the estimate per local month, over late deliveries."""
    orders = orders_in(t, tz).filter(F.col("is_late"))
    return orders.groupBy(month_label(F.col("purchased_at_sao_paulo")).alias("month")).agg(
        F.count(F.lit(1)).alias("late_orders"), F.avg(F.col("days_late").cast("double")).alias("avg_days_late")
    )


@job
def delivery_outliers(t, max_days=60, tz=LOCAL_TZ):
    """Deliveries over ``max_days`` and mean delivery days with and without them."""
    days = F.col("delivery_time_days")
    return delivered_orders(t, tz).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(days > max_days).cast("bigint").alias("outliers"),
        F.avg(days.cast("double")).alias("mean_days_all"),
        F.avg(F.when(days <= max_days, days.cast("double"))).alias("mean_days_trimmed"),
    )


# --------------------------------------------------------------------------- customers


def person_orders(t, tz=LOCAL_TZ) -> DataFrame:
    """Orders with their person; orders without a customer row are left out."""
    orders = orders_in(t, tz).select(
        "order_id", "customer_id", "is_completed", "purchased_at", F.col("purchased_at_sao_paulo").alias("local_at")
    )
    return orders.join(t.mkt_customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")


@job
def repeat_purchase_rate(t):
    """People with two or more completed orders over all people."""
    people = dim_customers(t.mkt_customers, t.mkt_orders)
    agg = people.agg(
        F.count(F.lit(1)).alias("people"), F.count_if(F.col("is_repeat_buyer")).cast("bigint").alias("repeat_buyers")
    )
    return agg.withColumn("repeat_rate", ratio(F.col("repeat_buyers"), F.col("people")))


def first_orders(t, tz=LOCAL_TZ) -> DataFrame:
    """One row per person with the local time of their first order, any status."""
    return person_orders(t, tz).groupBy("customer_unique_id").agg(F.min("local_at").alias("first_local_at"))


@job
def new_customers_by_month(t, tz=LOCAL_TZ):
    """People whose first order of any status falls in each local month."""
    return first_orders(t, tz).groupBy(month_label(F.col("first_local_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


@job
def returning_customers_by_month(t, tz=LOCAL_TZ):
    """People ordering in a month who completed an order before the month began."""
    orders = person_orders(t, tz)
    monthly = orders.groupBy("customer_unique_id", month_of().alias("month")).agg(F.count(F.lit(1)).alias("_n"))
    first_done = orders.groupBy("customer_unique_id").agg(
        F.min(F.when(F.col("is_completed"), F.col("local_at"))).alias("_first_done")
    )
    month_start = F.to_timestamp_ntz(F.concat(F.col("month"), F.lit("-01 00:00:00")))
    joined = monthly.join(first_done, "customer_unique_id", "inner")
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("ordering"),
        F.count_if(F.col("_first_done") < month_start).cast("bigint").alias("returning"),
    )


@job
def unique_customers_by_month(t, tz=LOCAL_TZ):
    """Distinct people and orders of any status per local purchase month."""
    return person_orders(t, tz).groupBy(month_of().alias("month")).agg(
        F.countDistinct("customer_unique_id").alias("unique_customers"), F.count(F.lit(1)).alias("orders")
    )


@job
def approx_unique_customers_by_month(t, tz=LOCAL_TZ, rsd=0.01):
    """HyperLogLog estimate of distinct people per local month; bounded memory per group."""
    return person_orders(t, tz).groupBy(month_of().alias("month")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("unique_customers")
    )


@job
def geographic_share(t):
    """People (by latest address) and sellers per state and per region, with shares."""
    people = dim_customers(t.mkt_customers, t.mkt_orders).select(F.col("customer_state").alias("state"))
    sellers = t.mkt_sellers.select(F.col("seller_state").alias("state"))

    def levels(df, entity):
        by_state = df.groupBy("state").agg(F.count(F.lit(1)).alias("count"))
        by_state = by_state.select(
            F.lit(entity).alias("entity"), F.lit("state").alias("level"), F.col("state").alias("area"), "count"
        )
        by_region = by_state.groupBy(region_of(F.col("area")).alias("area")).agg(F.sum("count").alias("count"))
        by_region = by_region.select(
            F.lit(entity).alias("entity"), F.lit("region").alias("level"), "area", F.col("count").cast("bigint")
        )
        return by_state.unionByName(by_region)

    rows = levels(people, "customer").unionByName(levels(sellers, "seller"))
    return rows.withColumn("share", share_of_total("count", ("entity", "level")))


# --------------------------------------------------------------------------- reviews


@job
def csat_by_month(t, tz=LOCAL_TZ):
    """Share of kept reviews scoring 4 or 5, dated by their order's local month."""
    agg = reviews_with_orders(t, tz).groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("review_score") >= 4).cast("bigint").alias("positive")
    )
    return agg.withColumn("csat", ratio(F.col("positive"), F.col("reviews")))


@job
def dissatisfaction_by_month(t, tz=LOCAL_TZ):
    """Share of kept reviews scoring 1 or 2, dated by their order's local month."""
    agg = reviews_with_orders(t, tz).groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("review_score") <= 2).cast("bigint").alias("negative")
    )
    return agg.withColumn("dissatisfaction_rate", ratio(F.col("negative"), F.col("reviews")))


def reviewed_order_ids(t) -> DataFrame:
    """Distinct order ids that have at least one review row."""
    return t.mkt_reviews.select("order_id").distinct().withColumn("_reviewed", F.lit(True))


def coverage(orders: DataFrame, t, key) -> DataFrame:
    joined = orders.join(reviewed_order_ids(t), "order_id", "left")
    agg = joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.count_if(F.col("_reviewed").isNotNull()).cast("bigint").alias("reviewed_orders"),
    )
    return agg.withColumn("review_coverage", ratio(F.col("reviewed_orders"), F.col("completed_orders")))


@job
def review_coverage_by_month(t, tz=LOCAL_TZ):
    """Share of completed orders with at least one review, per local month."""
    orders = orders_in(t, tz).filter(F.col("is_completed")).select(
        "order_id", month_label(F.col("purchased_at_sao_paulo")).alias("month")
    )
    return coverage(orders, t, "month")


@job
def review_score_mix(t):
    """Kept reviews and share per score, with the score's label."""
    agg = reviews_kept(t).groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"))
    return agg.select(
        "review_score", score_label(F.col("review_score")).alias("label"), "reviews",
        share_of_total("reviews").alias("share"),
    )


@job
def satisfaction_by_delivery(t, tz=LOCAL_TZ):
    """CSAT and dissatisfaction for reviews of on-time, late and unassessed orders."""
    orders = orders_in(t, tz).select("order_id", "is_on_time", "is_late")
    joined = reviews_kept(t).join(orders, "order_id", "left")
    status = F.when(F.col("is_on_time"), "on_time").when(F.col("is_late"), "late").otherwise("unassessed")
    agg = joined.groupBy(status.alias("delivery_status")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("review_score") >= 4).alias("_pos"),
        F.count_if(F.col("review_score") <= 2).alias("_neg"),
    )
    return agg.select(
        "delivery_status", "reviews", ratio(F.col("_pos"), F.col("reviews")).alias("csat"),
        ratio(F.col("_neg"), F.col("reviews")).alias("dissatisfaction_rate"),
    )
