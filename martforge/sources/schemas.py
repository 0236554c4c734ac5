"""Declared schemas of the raw marketplace tables and of the grading inputs.

Schemas are never inferred: a reader checks the stored columns against these
declarations and fails on a missing column or a different type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "mkt_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S),
    ),
    "mkt_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "mkt_order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY),
    ),
    "mkt_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY),
    ),
    "mkt_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS),
    ),
    "mkt_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
    ),
    "mkt_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S),
    ),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
}

TOOL_CALL = T.StructType([
    T.StructField("tool", S, True), T.StructField("input", S, True), T.StructField("output", S, True),
])

EVAL_SCHEMAS: dict[str, T.StructType] = {
    "golden_questions": _schema(
        ("id", L), ("question", S), ("expected_sql", S), ("category", S), ("difficulty", S),
        ("business_rule_tested", S),
    ),
    "reference_cells": _schema(
        ("question_id", L), ("row_pos", I), ("col_pos", I), ("col_name", S), ("value", S),
    ),
    "agent_answers": _schema(
        ("run_id", S), ("question_id", S), ("question", S), ("model", S), ("timestamp", TS),
        ("agent_response", S), ("agent_sql", S), ("agent_result", S),
        ("tool_calls", T.ArrayType(TOOL_CALL, True)), ("n_turns", I), ("metric_queried", S),
        ("declined_or_clarified", B), ("tokens", L), ("cost", D), ("duration_ms", L),
        ("error", S), ("error_type", S),
    ),
    "judge_verdicts": _schema(
        ("run_id", S), ("question_id", S), ("verdict", S), ("reason", S), ("judged_at", TS),
    ),
}

ALL_SCHEMAS = {**RAW_SCHEMAS, **EVAL_SCHEMAS}

RAW_TABLES = tuple(RAW_SCHEMAS)
