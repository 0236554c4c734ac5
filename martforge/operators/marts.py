"""Star-schema operators: dimensions and facts built from the raw tables.

All operators take and return lazy DataFrames. Joins are left joins from the
table whose grain the output keeps, so a missing parent never drops a row;
flags derived from a missing parent stay NULL. Rows move between tasks with
packed ids and raw columns; what follows from these is worked out afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.rules import (
    CANCELED_STATUS, COMPLETED_STATUSES, DELIVERED_STATUS, LOCAL_TZ, UNCATEGORIZED, day_diff,
    department_of, is_completed, is_status, packed_id, region_of, surrogate_key, to_local, unpacked_id, zip_prefix,
)


def _packed(df: DataFrame, *ids: str) -> DataFrame:
    return df.withColumns({c: packed_id(F.col(c)) for c in ids})


def _unpacked(df: DataFrame, *ids: str) -> DataFrame:
    return df.withColumns({c: unpacked_id(F.col(c)) for c in ids})


# --------------------------------------------------------------------------- orders

def order_flags(orders: DataFrame, tz: str = LOCAL_TZ, statuses=COMPLETED_STATUSES, also: tuple = ()) -> DataFrame:
    """Orders with warehouse column names, status flags and local purchase time,
    and the ``also`` columns as they are.

    Flags are NULL for a NULL status (never coalesced to false).
    """
    status = F.col("order_status")
    purchased = F.col("order_purchase_timestamp")
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        is_completed(status, statuses).alias("is_completed"),
        is_status(status, DELIVERED_STATUS).alias("is_delivered"),
        is_status(status, CANCELED_STATUS).alias("is_canceled"),
        purchased.alias("purchased_at"),
        to_local(purchased, tz).alias("purchased_at_sao_paulo"),
        F.col("order_approved_at").alias("approved_at"),
        F.col("order_delivered_carrier_date").alias("delivered_to_carrier_at"),
        F.col("order_delivered_customer_date").alias("delivered_to_customer_at"),
        F.col("order_estimated_delivery_date").alias("estimated_delivery_at"),
        *also,
    )


def add_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add delivery_time_days, carrier_handoff_days, is_on_time, is_late and
    days_late to orders that carry the flags of :func:`order_flags`.

    Day counts are calendar-date differences of the UTC timestamps; on-time
    compares full timestamps. Each measure is NULL when its condition does not
    hold; the handoff ignores status and may be negative.
    """
    delivered = F.col("is_delivered")
    purchased = F.col("purchased_at")
    approved = F.col("approved_at")
    carrier = F.col("delivered_to_carrier_at")
    delivered_at = F.col("delivered_to_customer_at")
    estimate = F.col("estimated_delivery_at")
    assessable = delivered & delivered_at.isNotNull() & estimate.isNotNull()
    return orders.withColumns({
        "delivery_time_days": F.when(delivered & delivered_at.isNotNull(), day_diff(delivered_at, purchased)),
        "carrier_handoff_days": F.when(approved.isNotNull() & carrier.isNotNull(), day_diff(carrier, approved)),
        "is_on_time": F.when(assessable, delivered_at <= estimate),
        "is_late": F.when(assessable, delivered_at > estimate),
        "days_late": F.when(assessable & (delivered_at > estimate), day_diff(delivered_at, estimate)),
    })


def order_core(orders: DataFrame, tz: str = LOCAL_TZ, statuses=COMPLETED_STATUSES) -> DataFrame:
    """Orders with status flags, local purchase time and delivery measures."""
    return add_delivery_metrics(order_flags(orders, tz, statuses))


FCT_ORDERS_COLUMNS = (
    "order_id", "customer_id", "customer_unique_id", "customer_state", "customer_region", "order_status",
    "is_completed", "is_delivered", "is_canceled", "purchased_at", "purchased_at_sao_paulo", "approved_at",
    "delivered_to_carrier_at", "delivered_to_customer_at", "estimated_delivery_at", "delivery_time_days",
    "carrier_handoff_days", "is_on_time", "is_late", "days_late",
)


def assign_customer_region(customers: DataFrame, regions=None) -> DataFrame:
    """Customers with customer_region from their state (Unknown when unmapped)."""
    return customers.withColumn("customer_region", region_of(F.col("customer_state"), regions))


def assign_seller_region(sellers: DataFrame, regions=None) -> DataFrame:
    """Sellers with seller_region from their state (Unknown when unmapped)."""
    return sellers.withColumn("seller_region", region_of(F.col("seller_state"), regions))


def enrich_orders(orders: DataFrame, customers: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Orders with person, state and region (NULL without a customer row),
    status flags and local purchase time."""
    people = _packed(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "customer_unique_id")
    joined = _packed(orders, "order_id", "customer_id").join(
        people.withColumn("_has_customer", F.lit(True)), "customer_id", "left")
    region = F.when(F.col("_has_customer"), region_of(F.col("customer_state"))).alias("customer_region")
    return order_flags(_unpacked(joined, "order_id", "customer_id", "customer_unique_id"), tz,
                       also=("customer_unique_id", "customer_state", region))


def fct_orders(orders: DataFrame, customers: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Order fact: one row per order with person, region, flags and delivery measures."""
    return add_delivery_metrics(enrich_orders(orders, customers, tz)).select(*FCT_ORDERS_COLUMNS)


# --------------------------------------------------------------------------- dimensions

def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Seller dimension with region and padded postal prefix."""
    return assign_seller_region(sellers).select(
        "seller_id",
        "seller_state",
        "seller_region",
        "seller_city",
        zip_prefix(F.col("seller_zip_code_prefix")).alias("seller_zip_code_prefix"),
    )


def categorize_products(products: DataFrame, translation: DataFrame, match_on: str = "english") -> DataFrame:
    """Product dimension: English category ('uncategorized' if NULL or untranslated)
    and its department.

    ``match_on='source'`` rolls departments up on the source-language name
    instead, which only matches the few names that are the same in both.
    """
    names = translation.select(
        "product_category_name", F.col("product_category_name_english").alias("_english")
    )
    joined = products.join(names, "product_category_name", "left")
    english = F.coalesce(F.col("_english"), F.lit(UNCATEGORIZED))
    dept_source = F.col("product_category_name") if match_on == "source" else english
    return joined.select(
        "product_id",
        english.alias("product_category_name"),
        F.col("product_category_name").alias("product_category_name_pt"),
        department_of(dept_source).alias("product_department"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_photos_qty",
    )


dim_products = categorize_products


def dim_customers(customers: DataFrame, orders: DataFrame, statuses=COMPLETED_STATUSES) -> DataFrame:
    """Person dimension: latest address, first and last purchase, completed orders.

    Orders are first reduced to one row per customer_id (map-side combined), so
    a person with very many orders never moves all of them through one task.
    """
    per_customer = _packed(orders, "customer_id").groupBy("customer_id").agg(
        F.min("order_purchase_timestamp").alias("_first"),
        F.max("order_purchase_timestamp").alias("_last"),
        (F.count_if(is_completed(F.col("order_status"), statuses)) > 0).alias("_completed"),
    )
    rows = _packed(customers, "customer_id", "customer_unique_id").join(per_customer, "customer_id", "left")
    latest = F.struct(
        F.col("_last").isNotNull(), F.col("_last"), unpacked_id(F.col("customer_id")),
        "customer_state", "customer_city", "customer_zip_code_prefix")
    people = rows.groupBy("customer_unique_id").agg(
        F.max(latest).alias("_addr"),
        F.min("_first").alias("first_purchased_at"),
        F.max("_last").alias("last_purchased_at"),
        F.count_if(F.col("_completed")).cast("bigint").alias("completed_order_count"),
    )
    return people.select(
        unpacked_id(F.col("customer_unique_id")).alias("customer_unique_id"),
        F.col("_addr.customer_state").alias("customer_state"),
        region_of(F.col("_addr.customer_state")).alias("customer_region"),
        F.col("_addr.customer_city").alias("customer_city"),
        zip_prefix(F.col("_addr.customer_zip_code_prefix")).alias("customer_zip_code_prefix"),
        "first_purchased_at",
        "last_purchased_at",
        "completed_order_count",
        (F.col("completed_order_count") >= 2).alias("is_repeat_buyer"),
    )


def dim_dates(spark: SparkSession, start="2016-01-01", end="2019-01-01") -> DataFrame:
    """One row per day in [start, end) with calendar attributes.

    Weeks start on Monday; day_of_week counts from 0 (Sunday) to 6.
    """
    start_d = dt.date.fromisoformat(str(start))
    last_d = dt.date.fromisoformat(str(end)) - dt.timedelta(days=1)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start_d), F.lit(last_d), F.expr("INTERVAL 1 DAY"))).alias("date_day")
    )
    d = F.col("date_day")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("iso_week"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.trunc(d, "week").alias("week_start_date"),
        F.trunc(d, "month").alias("month_start_date"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.trunc(d, "year").alias("year_start_date"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )


# --------------------------------------------------------------------------- facts

FCT_ORDER_ITEMS_COLUMNS = (
    "order_item_pk", "order_id", "order_item_id", "product_id", "seller_id", "customer_id",
    "customer_unique_id", "order_status", "is_completed", "purchased_at", "purchased_at_sao_paulo",
    "customer_state", "customer_region", "seller_state", "seller_region", "is_intra_state",
    "product_category_name", "product_department", "gmv_amount", "freight_amount", "tov_amount",
)


def enrich_order_items(
    items: DataFrame, orders_fact: DataFrame, sellers: DataFrame, products_dim: DataFrame
) -> DataFrame:
    """Line fact: each line with its order, customer, seller and product
    attributes, is_intra_state and GMV, freight and TOV amounts."""
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    order_side = orders_fact.select(
        "order_id", "customer_id", "customer_unique_id", "order_status", "is_completed",
        "purchased_at", "purchased_at_sao_paulo", "customer_state", "customer_region",
    )
    seller_side = assign_seller_region(sellers).select("seller_id", "seller_state", "seller_region")
    product_side = products_dim.select(
        "product_id",
        F.col("product_category_name").alias("_category"),
        F.col("product_department").alias("_department"),
    )
    # The order brings the most columns, so lines meet it last.
    joined = (
        _packed(lines, "order_id", "product_id", "seller_id")
        .join(_packed(product_side, "product_id"), "product_id", "left")
        .join(_packed(seller_side, "seller_id"), "seller_id", "left")
        .join(_packed(order_side, "order_id", "customer_id", "customer_unique_id"), "order_id", "left")
    )
    joined = _unpacked(joined, "order_id", "product_id", "seller_id", "customer_id", "customer_unique_id")
    return joined.select(
        surrogate_key(F.col("order_id"), F.col("order_item_id")).alias("order_item_pk"),
        "order_id", "order_item_id", "product_id", "seller_id", "customer_id", "customer_unique_id",
        "order_status", "is_completed", "purchased_at", "purchased_at_sao_paulo", "customer_state",
        "customer_region", "seller_state", "seller_region",
        (F.col("customer_state") == F.col("seller_state")).alias("is_intra_state"),
        F.coalesce(F.col("_category"), F.lit(UNCATEGORIZED)).alias("product_category_name"),
        F.coalesce(F.col("_department"), department_of(F.lit(UNCATEGORIZED))).alias("product_department"),
        F.col("price").alias("gmv_amount"),
        F.col("freight_value").alias("freight_amount"),
        (F.col("price") + F.col("freight_value")).alias("tov_amount"),
    )


fct_order_items = enrich_order_items


def order_status_lookup(orders: DataFrame, statuses=COMPLETED_STATUSES) -> DataFrame:
    """order_id -> purchase time and completion flag."""
    return orders.select(
        "order_id",
        F.col("order_purchase_timestamp").alias("purchased_at"),
        is_completed(F.col("order_status"), statuses).alias("is_completed"),
    )


def fct_order_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment fact: each payment record with its order's purchase time and completion."""
    joined = _packed(payments, "order_id").join(_packed(order_status_lookup(orders), "order_id"), "order_id", "left")
    joined = _unpacked(joined, "order_id")
    return joined.select(
        surrogate_key(F.col("order_id"), F.col("payment_sequential")).alias("order_payment_pk"),
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
        "purchased_at", "is_completed",
    )


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One review per (review_id, order_id): earliest creation date (NULL last),
    then earliest answer (NULL last), then lowest score.

    Written as an aggregate rather than a window so that partial aggregation
    runs before the shuffle and a pair sent many times never piles up in one task.
    """
    created = F.col("review_creation_date")
    answered = F.col("review_answer_timestamp")
    order = F.struct(
        created.isNull(), created.alias("review_creation_date"), answered.isNull(),
        answered.alias("review_answer_timestamp"), F.col("review_score").alias("review_score"))
    texts = [c for c in ("review_id", "order_id") if isinstance(reviews.schema[c].dataType, T.StringType)]
    picked = _packed(reviews, *texts).groupBy("review_id", "order_id").agg(F.min(order).alias("_kept"))
    return _unpacked(picked, *texts).select(
        "review_id", "order_id",
        F.col("_kept.review_score").alias("review_score"),
        F.col("_kept.review_creation_date").alias("review_creation_date"),
        F.col("_kept.review_answer_timestamp").alias("review_answer_timestamp"),
    )


def fct_order_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review fact: deduplicated reviews with score flags and their order's time."""
    kept = _packed(dedupe_reviews(reviews), "review_id", "order_id").join(
        _packed(order_status_lookup(orders), "order_id"), "order_id", "left")
    kept = _unpacked(kept, "review_id", "order_id")
    score = F.col("review_score")
    return kept.select(
        surrogate_key(F.col("review_id"), F.col("order_id")).alias("review_pk"),
        "review_id", "order_id", "purchased_at", "is_completed", "review_score",
        (score >= 4).alias("is_positive_review"),
        (score <= 2).alias("is_negative_review"),
        F.col("review_creation_date").alias("review_created_at"),
        F.col("review_answer_timestamp").alias("review_answered_at"),
    )
