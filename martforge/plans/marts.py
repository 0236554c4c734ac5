"""Warehouse jobs: typed staging copies of the raw tables, the eight mart
tables, and the mart tests run over what was written."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.rules import LOCAL_TZ
from martforge.operators import marts as m
from martforge.operators.profile import column_profiles
from martforge.operators.quality import quality_report
from martforge.plans.common import job
from martforge.sources.schemas import RAW_TABLES
from martforge.sources.sinks import default_output_dir, publish_table
from martforge.sources.tables import Tables

# Descriptions published with the mart columns; a column keeps one meaning
# in every table it appears in.
COLUMN_DOCS = {
    "order_id": "Order identifier.",
    "customer_id": "Customer record of the order; a new one for every order.",
    "customer_unique_id": "The person behind the order; use it to count customers.",
    "customer_state": "Two-letter state of the customer, as received.",
    "customer_region": "Region of the customer's state; Unknown for unmapped or missing states.",
    "customer_city": "City of the customer, as received.",
    "customer_zip_code_prefix": "Postal prefix as 5-character text.",
    "order_status": "Order status exactly as received.",
    "is_completed": "Status is delivered, shipped, processing, invoiced or approved; NULL if unknown.",
    "is_delivered": "Status is delivered.",
    "is_canceled": "Status is canceled.",
    "purchased_at": "Purchase time, UTC.",
    "purchased_at_sao_paulo": "Purchase time in America/Sao_Paulo; reporting periods use it.",
    "approved_at": "Payment approval time, UTC.",
    "delivered_to_carrier_at": "Carrier handoff time, UTC.",
    "delivered_to_customer_at": "Delivery time, UTC.",
    "estimated_delivery_at": "Promised delivery date, UTC midnight.",
    "delivery_time_days": "Calendar days from purchase to delivery; delivered orders only.",
    "carrier_handoff_days": "Calendar days from approval to carrier handoff; may be negative.",
    "is_on_time": "Delivered no later than the estimate; NULL when not assessable.",
    "is_late": "Delivered after the estimate; NULL when not assessable.",
    "days_late": "Calendar days from estimate to delivery for late orders; can be 0.",
    "order_item_pk": "MD5 key of order_id and order_item_id.",
    "order_item_id": "Line number within the order.",
    "product_id": "Product identifier.",
    "seller_id": "Seller identifier.",
    "seller_state": "Two-letter state of the seller.",
    "seller_region": "Region of the seller's state.",
    "seller_city": "City of the seller, as received.",
    "seller_zip_code_prefix": "Postal prefix as 5-character text.",
    "is_intra_state": "Customer and seller are in the same state; NULL if either is unknown.",
    "product_category_name": "English category, or uncategorized.",
    "product_category_name_pt": "Source-language category as received.",
    "product_department": "Department rollup of the English category; Other when unmapped.",
    "gmv_amount": "Item price (GMV), BRL.",
    "freight_amount": "Freight charged, BRL.",
    "tov_amount": "Price plus freight, BRL.",
    "order_payment_pk": "MD5 key of order_id and payment_sequential.",
    "payment_sequential": "Sequence number of the payment record within the order.",
    "payment_type": "Payment method as received.",
    "payment_installments": "Number of installments.",
    "payment_value": "Amount of the payment record, BRL.",
    "review_pk": "MD5 key of review_id and order_id.",
    "review_id": "Review identifier; one review can cover several orders.",
    "review_score": "Score from 1 to 5.",
    "is_positive_review": "Score of 4 or 5.",
    "is_negative_review": "Score of 1 or 2.",
    "review_created_at": "Creation date of the kept review record.",
    "review_answered_at": "Answer time of the kept review record.",
    "first_purchased_at": "Earliest purchase of the person, UTC.",
    "last_purchased_at": "Latest purchase of the person, UTC.",
    "completed_order_count": "Distinct completed orders of the person.",
    "is_repeat_buyer": "Two or more completed orders.",
    "product_photos_qty": "Photos in the product's listing.",
    "product_name_length": "Characters in the product's name.",
    "product_description_length": "Characters in the product's description.",
    "product_weight_g": "Weight of the product in grams.",
    "product_length_cm": "Length of the product in centimetres.",
    "product_height_cm": "Height of the product in centimetres.",
    "product_width_cm": "Width of the product in centimetres.",
    "date_day": "Calendar day.",
    "year": "Calendar year.",
    "quarter": "Quarter of the year, 1 to 4.",
    "month": "Month of the year, 1 to 12.",
    "iso_week": "ISO week of the year.",
    "day_of_month": "Day of the month.",
    "day_of_week": "Weekday, 0 for Sunday.",
    "week_start_date": "Monday of the day's week.",
    "month_start_date": "First day of the month.",
    "quarter_start_date": "First day of the quarter.",
    "year_start_date": "First day of the year.",
    "year_quarter": "Year and quarter as a label.",
    "year_month": "Year and month as a label.",
}

MART_NAMES = (
    "dim_customers", "dim_sellers", "dim_products", "dim_dates",
    "fct_orders", "fct_order_items", "fct_order_payments", "fct_order_reviews",
)


def mart_frames(t: Tables, tz: str = LOCAL_TZ) -> dict[str, DataFrame]:
    """The eight marts as lazy DataFrames over the raw tables."""
    orders_fact = m.fct_orders(t.mkt_orders, t.mkt_customers, tz)
    products = m.dim_products(t.mkt_products, t.category_translation)
    return {
        "dim_customers": m.dim_customers(t.mkt_customers, t.mkt_orders),
        "dim_sellers": m.dim_sellers(t.mkt_sellers),
        "dim_products": products,
        "dim_dates": m.dim_dates(t.spark),
        "fct_orders": orders_fact,
        "fct_order_items": m.fct_order_items(t.mkt_order_items, orders_fact, t.mkt_sellers, products),
        "fct_order_payments": m.fct_order_payments(t.mkt_payments, t.mkt_orders),
        "fct_order_reviews": m.fct_order_reviews(t.mkt_reviews, t.mkt_orders),
    }


def _out(t: Tables, out_dir: str | None) -> str:
    return out_dir or default_output_dir(t.spark, "marts", t.root)


def _publish(t: Tables, df: DataFrame, name: str, out_dir: str | None, publish: bool) -> DataFrame:
    if not publish:
        return df
    sort = ("purchased_at",) if name.startswith("fct_") else ()
    return publish_table(df, name, _out(t, out_dir), COLUMN_DOCS, sort)


@job
def fct_orders(t, out_dir=None, publish=True, tz=LOCAL_TZ):
    """Order fact: one row per order with person, region, status flags, local
    purchase time and delivery measures; written as table fct_orders."""
    return _publish(t, m.fct_orders(t.mkt_orders, t.mkt_customers, tz), "fct_orders", out_dir, publish)


@job
def fct_order_items(t, out_dir=None, publish=True, tz=LOCAL_TZ):
    """Line fact: each line with order, customer, seller and product
    attributes; written as table fct_order_items."""
    frames = mart_frames(t, tz)
    return _publish(t, frames["fct_order_items"], "fct_order_items", out_dir, publish)


@job
def fct_order_payments(t, out_dir=None, publish=True):
    """Payment fact: each payment record with its order's purchase time and
    completion; written as table fct_order_payments."""
    return _publish(t, m.fct_order_payments(t.mkt_payments, t.mkt_orders), "fct_order_payments", out_dir, publish)


@job
def fct_order_reviews(t, out_dir=None, publish=True):
    """Review fact: one review per (review, order) with score flags and order
    time; written as table fct_order_reviews."""
    return _publish(t, m.fct_order_reviews(t.mkt_reviews, t.mkt_orders), "fct_order_reviews", out_dir, publish)


@job
def dim_customers(t, out_dir=None, publish=True):
    """Person dimension: latest address, first and last purchase, completed
    orders; written as table dim_customers."""
    return _publish(t, m.dim_customers(t.mkt_customers, t.mkt_orders), "dim_customers", out_dir, publish)


@job
def dim_sellers(t, out_dir=None, publish=True):
    """Seller dimension with region and padded postal prefix; written as table dim_sellers."""
    return _publish(t, m.dim_sellers(t.mkt_sellers), "dim_sellers", out_dir, publish)


@job
def dim_products(t, out_dir=None, publish=True):
    """Product dimension with English category and department; written as table dim_products."""
    return _publish(t, m.dim_products(t.mkt_products, t.category_translation), "dim_products", out_dir, publish)


def publish_concurrently(frames: dict[str, DataFrame], put, max_workers: int = 4) -> dict[str, DataFrame]:
    """Run ``put(df, name)`` for independent tables from a few threads; each
    call is its own Spark job, so small tables do not wait for large ones."""
    with ThreadPoolExecutor(max_workers=max(1, max_workers)) as pool:
        futures = {name: pool.submit(put, df, name) for name, df in frames.items()}
        return {name: future.result() for name, future in futures.items()}


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


@job
def load_raw_tables(t, out_dir=None, max_workers=4):
    """Read the eight raw tables with their declared schemas (failing on a
    missing column or a changed type), write each unchanged as a typed staging
    table stg_<name>, and report the rows each held."""
    out = out_dir or default_output_dir(t.spark, "staging", t.root)
    frames = {name: t.get(name) for name in RAW_TABLES}
    written = publish_concurrently(frames, lambda df, name: publish_table(df, f"stg_{name}", out), max_workers)
    return _row_counts({name: written[name] for name in RAW_TABLES})


@job
def build_marts(t, out_dir=None, tz=LOCAL_TZ, max_workers=4):
    """Build and publish the eight marts, then run the mart tests on the
    written tables and publish the test report as mart_test_report.

    Facts that feed other marts are read back from their published version,
    so no subplan is computed twice. A rerun publishes fresh versions and
    gives the same content.
    """
    from martforge.plans.quality import MART_CHECKS

    out = _out(t, out_dir)

    def put(df, name):
        sort = ("purchased_at",) if name.startswith("fct_") else ()
        return publish_table(df, name, out, COLUMN_DOCS, sort)

    # Marts that do not read each other are written concurrently (separate
    # Spark jobs sharing the cluster); the line fact then reads back the
    # published order fact and product dimension.
    first = {
        "dim_sellers": m.dim_sellers(t.mkt_sellers),
        "dim_products": m.dim_products(t.mkt_products, t.category_translation),
        "dim_customers": m.dim_customers(t.mkt_customers, t.mkt_orders),
        "dim_dates": m.dim_dates(t.spark),
        "fct_orders": m.fct_orders(t.mkt_orders, t.mkt_customers, tz),
        "fct_order_payments": m.fct_order_payments(t.mkt_payments, t.mkt_orders),
        "fct_order_reviews": m.fct_order_reviews(t.mkt_reviews, t.mkt_orders),
    }
    written = publish_concurrently(first, put, max_workers)
    written["fct_order_items"] = put(
        m.fct_order_items(t.mkt_order_items, written["fct_orders"], t.mkt_sellers, written["dim_products"]),
        "fct_order_items",
    )
    publish_table(quality_report(written, MART_CHECKS), "mart_test_report", out)
    return _row_counts({name: written[name] for name in MART_NAMES})


# Columns with few values, which the agent context lists.
LISTED_COLUMNS = ("product_department", "customer_region", "seller_region", "order_status", "review_score", "payment_type")


@job
def publish_agent_context(t, out_dir=None, tz=LOCAL_TZ):
    """What each mart column means, how far it is filled and, for columns with few
    values, which occur; written as table agent_context."""

    def present(field):
        if field.name in LISTED_COLUMNS:
            return F.sort_array(F.collect_set(F.col(field.name).cast("string")))
        return F.max(F.lit(None).cast("array<string>"))

    described = {"description": lambda field: F.max(F.lit(COLUMN_DOCS[field.name])), "present_values": present}
    context = column_profiles(mart_frames(t, tz), described).select(
        "table_name", "column_name", "position", "description", "row_count", "filled", "present_values")
    return publish_table(context, "agent_context", _out(t, out_dir))
