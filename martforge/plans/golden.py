"""Answering all golden questions in one job and publishing the answers as
cells, the same shape recorded agent answers are graded in."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.rules import packed_id
from martforge.plans import questions as q
from martforge.sources.schemas import RAW_TABLES
from martforge.sources.tables import Tables
from martforge.sources.sinks import default_output_dir, publish_table

# Question number -> (job, key columns that order its rows).
GOLDEN = {
    1: (q.q01_gmv_quarter, ()), 2: (q.q02_completed_orders, ()), 3: (q.q03_aov_quarter, ()),
    4: (q.q04_top_categories, ("rank",)), 5: (q.q05_active_sellers, ()), 6: (q.q06_csat_month, ()),
    7: (q.q07_boleto_share, ()), 8: (q.q08_unique_customers, ()), 9: (q.q09_best_month, ()),
    10: (q.q10_canceled_orders, ()), 11: (q.q11_total_freight, ()), 12: (q.q12_gmv_by_region, ("region",)),
    13: (q.q13_new_customers_monthly, ("month",)), 14: (q.q14_on_time_rate, ()),
    15: (q.q15_weekly_gmv, ("week",)), 16: (q.q16_category_cancellation, ("category",)),
    17: (q.q17_delivery_by_route, ("is_intra_state",)), 18: (q.q18_southeast_share, ()),
    19: (q.q19_dissatisfied_categories, ("category",)), 20: (q.q20_large_order_installments, ()),
    21: (q.q21_department_monthly, ("month",)), 22: (q.q22_freight_ratio_by_region, ("region",)),
    23: (q.q23_review_coverage, ("quarter",)), 24: (q.q24_multi_item_share, ()),
    25: (q.q25_delivery_by_region, ("region",)), 26: (q.q26_department_tov, ()),
    27: (q.q27_aov_by_weekday, ("day_of_week",)), 28: (q.q28_top_bottom_scores, ("side", "category")),
    29: (q.q29_monthly_growth, ("month",)), 30: (q.q30_top_seller_share, ()), 31: (q.q31_repeat_rate, ()),
    32: (q.q32_category_half_growth, ("category",)),
    33: (q.q33_handoff_by_seller_state, ("seller_state",)), 34: (q.q34_days_late_by_region, ("region",)),
    35: (q.q35_csat_by_route, ("quarter", "is_intra_state")),
    36: (q.q36_regional_growth, ("region", "quarter")), 37: (q.q37_black_friday, ("month",)),
}

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def result_cells(question_id: int, result: DataFrame, keys) -> DataFrame:
    """One row per cell of a (small) question result; rows ordered by the key
    columns ascending with NULL first."""
    order = [F.col(k).asc_nulls_first() for k in keys] or [F.lit(0)]
    # A question result has a handful of rows (months, regions, categories),
    # so ordering it in one partition is cheap.
    numbered = result.withColumn("_row", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    cells = []
    for pos, field in enumerate(result.schema.fields):
        c = F.col(field.name)
        if isinstance(field.dataType, _NUMERIC):
            text, num = F.lit(None).cast("string"), c.cast("double")
        elif isinstance(field.dataType, T.BooleanType):
            text, num = F.when(c, "true").when(~c, "false"), F.lit(None).cast("double")
        elif isinstance(field.dataType, T.DateType):
            text, num = F.date_format(c, "yyyy-MM-dd"), F.lit(None).cast("double")
        else:
            text, num = c.cast("string"), F.lit(None).cast("double")
        cells.append(F.struct(
            F.lit(pos).alias("col_pos"), F.lit(field.name).alias("col_name"),
            text.alias("text_value"), num.alias("num_value"),
        ))
    exploded = numbered.select("_row", F.explode(F.array(*cells)).alias("c"))
    return exploded.select(
        F.lit(question_id).cast("bigint").alias("question_id"), F.col("_row").alias("row_pos"),
        F.col("c.col_pos").alias("col_pos"), "c.col_name", "c.text_value", "c.num_value",
    )


def with_packed_ids(t: Tables, share: bool) -> Tables:
    """The raw tables with packed ids. No answer shows an id, they only join and count."""
    frames = {name: t.get(name) for name in RAW_TABLES}
    return Tables(t.spark, t.root, {
        name: df.withColumns({c: packed_id(F.col(c)) for c, kind in df.dtypes if kind == "string" and c.endswith("_id")})
        for name, df in frames.items()
    }, share)


def golden_cells(t, planners: int = 4) -> DataFrame:
    """Cells of all 37 answers as one plan.

    The 37 plans are built from a few threads: building a plan is mostly
    waiting on the JVM's analyzer. Shared frames and raw tables are created
    first, on the calling thread, so the threads only read them.
    """
    from martforge.plans.common import lines_with_orders, orders_in, product_categories, reviews_kept

    for name in ("mkt_orders", "mkt_customers", "mkt_order_items", "mkt_payments", "mkt_reviews",
                 "mkt_products", "mkt_sellers", "category_translation"):
        t.get(name)
    lines_with_orders(t), orders_in(t), reviews_kept(t), product_categories(t)
    items = sorted(GOLDEN.items())
    with ThreadPoolExecutor(max_workers=max(1, planners)) as pool:
        parts = list(pool.map(lambda item: result_cells(item[0], item[1][0].over(t), item[1][1]), items))
    return reduce(DataFrame.unionByName, parts)


def answer_golden_questions(spark, root, out_dir=None, publish=True):
    """All 37 answers in one job, published as table golden_answer_cells.

    The questions share their base frames (lines joined to orders, the order
    core, kept reviews, product categories): each is computed once, persisted
    for the duration of the job and released after the write.
    """
    t = with_packed_ids(Tables(spark, root), share=publish)
    cells = golden_cells(t)
    if not publish:
        return cells
    try:
        return publish_table(cells, "golden_answer_cells", out_dir or default_output_dir(spark, "golden", root))
    finally:
        t.release()
