"""Staging operators: rename and lightly derive, one raw table at a time.

They keep every raw row (no filtering or deduplication) and give columns
their warehouse names, so that downstream models never depend on the
spelling of the source files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.rules import COMPLETED_STATUSES, is_completed, surrogate_key, zip_prefix


def stage_customers(raw: DataFrame) -> DataFrame:
    """Customers with the postal prefix as zero-padded 5-character text."""
    return raw.select(
        "customer_id", "customer_unique_id",
        zip_prefix(F.col("customer_zip_code_prefix")).alias("customer_zip_code_prefix"),
        "customer_city", "customer_state",
    )


def stage_sellers(raw: DataFrame) -> DataFrame:
    """Sellers with the postal prefix as zero-padded 5-character text."""
    return raw.select(
        "seller_id", zip_prefix(F.col("seller_zip_code_prefix")).alias("seller_zip_code_prefix"),
        "seller_city", "seller_state",
    )


def stage_orders(raw: DataFrame, completed_statuses=COMPLETED_STATUSES) -> DataFrame:
    """Orders with lifecycle timestamps renamed and the completion flag."""
    return raw.select(
        "order_id", "customer_id", "order_status",
        is_completed(F.col("order_status"), completed_statuses).alias("is_completed"),
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_approved_at").alias("approved_at"),
        F.col("order_delivered_carrier_date").alias("delivered_to_carrier_at"),
        F.col("order_delivered_customer_date").alias("delivered_to_customer_at"),
        F.col("order_estimated_delivery_date").alias("estimated_delivery_at"),
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Order lines with their surrogate key."""
    return raw.select(
        surrogate_key(F.col("order_id"), F.col("order_item_id")).alias("order_item_pk"),
        "order_id", "order_item_id", "product_id", "seller_id",
        F.col("shipping_limit_date").alias("shipping_limit_at"), "price", "freight_value",
    )


def stage_order_payments(raw: DataFrame) -> DataFrame:
    """Payment records with their surrogate key."""
    return raw.select(
        surrogate_key(F.col("order_id"), F.col("payment_sequential")).alias("order_payment_pk"),
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    )


def stage_order_reviews(raw: DataFrame) -> DataFrame:
    """Review records, duplicates kept, with creation and answer times renamed."""
    return raw.select(
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        F.col("review_creation_date").alias("review_created_at"),
        F.col("review_answer_timestamp").alias("review_answered_at"),
    )


def stage_category_translation(raw: DataFrame) -> DataFrame:
    """The two columns of the category lookup."""
    return raw.select("product_category_name", "product_category_name_english")


def stage_products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with the English category name (NULL when untranslated) and the
    received ``_lenght`` columns spelled correctly."""
    names = stage_category_translation(translation)
    return raw.join(names, "product_category_name", "left").select(
        "product_id", "product_category_name", "product_category_name_english",
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    )
