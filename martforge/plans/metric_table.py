"""Every glossary metric for each value of a dimension and each period."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from martforge.functions.rules import LOCAL_TZ, packed_id, ratio
from martforge.operators.marts import dedupe_reviews
from martforge.operators.ranking import top_sums
from martforge.plans.common import job
from martforge.plans.glossary import period_start
from martforge.plans.marts import mart_frames
from martforge.sources.sinks import store

ORDER_DIMENSIONS = ("all", "customer_state", "customer_region")
LINE_DIMENSIONS = ("seller_state", "seller_region", "product_category_name", "product_department")
GROUP = ("dimension", "value", "grain", "period")
TOP_SELLERS = 0.1


def _values(dimensions, of):
    """An array with a (dimension, value) pair for each dimension of a row; dimensions go by their place in ``of``."""
    return F.array(*(
        F.struct(F.lit(of.index(d)).alias("dimension"), (F.lit("all") if d == "all" else F.col(d)).alias("value"))
        for d in dimensions
    )) if dimensions else F.array().cast("array<struct<dimension:int,value:string>>")


def _periods(grains, also=lambda i: ()):
    """An array with the (grain, period) pairs of a row's day; grains go by their place."""
    return F.array(*(
        F.struct(F.lit(i).alias("grain"), period_start(F.col("day"), g).alias("period"), *also(i)) for i, g in enumerate(grains)))


def _firsts(orders, values, grains):
    """Each order once for each of its ``values``, marked where it is a person's first in a
    period (new_i for the i-th grain) or the person's second completed one (repeat_i).

    Sums of these marks count people, so orders never have to be grouped by person and period.
    """
    in_time = F.col("at").asc_nulls_last()
    orders = orders.withColumn("is_first", F.col("at") == F.first("at").over(Window.partitionBy("who").orderBy(in_time)))
    each = orders.select("*", F.inline(values))
    in_value = "OVER (PARTITION BY who, dimension, value ORDER BY at ASC NULLS LAST)"
    each = each.withColumn("done", F.expr("CASE WHEN is_completed THEN struct(day) END")).select(
        "*", F.expr(f"lag(struct(day)) {in_value}").alias("before"),
        *(F.expr(f"lag(done, {n}) IGNORE NULLS {in_value}").alias(f"done_{n}") for n in (1, 2)))

    def same(earlier, grain):
        return F.col(earlier).isNotNull() & period_start(F.col(earlier)["day"], grain).eqNullSafe(period_start(F.col("day"), grain))

    marks = {"is_new": F.col("known") & F.col("is_first") & F.col("before").isNull()}
    for i, grain in enumerate(grains):
        marks[f"new_{i}"] = F.col("known") & ~same("before", grain)
        marks[f"repeat_{i}"] = F.col("known") & F.col("is_completed") & same("done_1", grain) & ~same("done_2", grain)
    return each.withColumns(marks)


@job
def metric_by(t, dimensions=ORDER_DIMENSIONS + LINE_DIMENSIONS, grains=("day", "week", "month", "quarter"), tz=LOCAL_TZ):
    """All glossary metrics per dimension value and period, for groups that have orders.

    Lines count under their own value, an order and its reviews once for each
    different value among its lines. Orders meet by person and lines by seller;
    they are spread over values and periods only there, and leave as sums.
    """
    marts, dimensions, grains = mart_frames(t, tz), list(dimensions), list(grains)
    by_order, by_line = ([d for d in dimensions if d in kind] for kind in (ORDER_DIMENSIONS, LINE_DIMENSIONS))
    day = F.to_date("purchased_at_sao_paulo").alias("day")
    # Both the orders' values and the sellers' sums come from the lines.
    lines = store(marts["fct_order_items"].filter(F.col("purchased_at").isNotNull()).select(
        packed_id(F.col("order_id")).alias("order"), packed_id(F.col("seller_id")).alias("seller"), day, "is_completed",
        *(d for d in dimensions if d != "all"), "gmv_amount", "freight_amount"), "lines")
    line_values = lines.select("order", F.explode_outer(_values(by_line, dimensions)).alias("v")).groupBy("order").agg(
        F.collect_set("v").alias("line_values"), F.lit(True).alias("has_lines"))
    score = F.col("review_score")
    reviews = dedupe_reviews(t.mkt_reviews).groupBy(packed_id(F.col("order_id")).alias("order")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(score >= 4).alias("positive"), F.count_if(score <= 2).alias("negative"))
    person, order = packed_id(F.col("customer_unique_id")), packed_id(F.col("order_id"))
    orders = marts["fct_orders"].select(
        order.alias("order"), F.coalesce(person, F.concat(F.lit(b"-"), order)).alias("who"), person.isNotNull().alias("known"),
        F.col("purchased_at_sao_paulo").alias("at"), day, "is_completed", "is_delivered", "is_canceled", "is_on_time",
        "delivery_time_days", "carrier_handoff_days", *(d for d in by_order if d != "all"),
    ).join(line_values, "order", "left").join(reviews, "order", "left").drop("order")
    done, delivered = F.col("is_completed"), F.col("is_delivered")
    sums = {
        "order_count": F.count_if(done), "canceled": F.count_if("is_canceled"),
        "on_time": F.count_if("is_on_time"), "assessed": F.count("is_on_time"),
        "with_lines": F.count_if(done & F.col("has_lines")), "reviewed": F.count_if(done & (F.col("reviews") > 0)),
        "reviews": F.sum("reviews"), "positive": F.sum("positive"), "negative": F.sum("negative"),
        "delivery_days": F.sum(F.when(delivered, F.col("delivery_time_days"))),
        "deliveries": F.count(F.when(delivered, F.col("delivery_time_days"))),
        "handoff_days": F.sum(F.when(delivered, F.col("carrier_handoff_days"))),
        "handoffs": F.count(F.when(delivered, F.col("carrier_handoff_days"))),
        "new_customers": F.count_if("is_new"),
    }
    none = F.array().cast("array<struct<dimension:int,value:string>>")
    # Rows multiply after these shuffles, so their partitions are kept small.
    parts = int(t.spark.conf.get("spark.sql.shuffle.partitions")) * 2
    orders = _firsts(orders.repartition(parts, "who"), F.concat(_values(by_order, dimensions), F.coalesce("line_values", none)), grains)
    people = [f"{kind}_{i}" for kind in ("new", "repeat") for i in range(len(grains))]
    daily = orders.groupBy("dimension", "value", "day").agg(
        *(total.alias(name) for name, total in sums.items()), *(F.count_if(c).alias(c) for c in people))
    group = F.struct(*GROUP).alias("group")  # one key, in which NULL values are equal
    of_grain = lambda i: (F.col(f"new_{i}").alias("people"), F.col(f"repeat_{i}").alias("repeat"))
    order_side = daily.select("dimension", "value", *sums, F.inline(_periods(grains, of_grain))).groupBy(group).agg(
        *(F.sum(name).alias(name) for name in (*sums, "people", "repeat")))

    # A busy seller's lines are first added up by day and value.
    sold = [F.sum(c).cast("decimal(18,2)").alias(c) for c in ("gmv_amount", "freight_amount")]
    sellers = lines.filter(done).groupBy("seller", "day", *(d for d in dimensions if d != "all")).agg(*sold)
    sellers = sellers.repartition(parts, "seller").select("*", F.inline(_values(dimensions, dimensions))).select(
        "*", F.inline(_periods(grains))).groupBy(group, "seller").agg(*sold)
    line_side = top_sums(sellers, "gmv_amount", (TOP_SELLERS,), ("group",), ("freight_amount",)).select(
        "group", F.col("gmv_amount").cast("decimal(22,2)").alias("gmv"),
        (F.col("gmv_amount") + F.col("freight_amount")).cast("decimal(23,2)").alias("tov"),
        F.col("freight_amount").alias("freight"), F.col("rows").alias("active_sellers"), F.col("top_0").alias("top_gmv"))
    part = lambda name, of: ratio(F.col(name), F.col(of)).alias
    name = lambda place, names: F.element_at(F.array(*map(F.lit, names)), F.col(place) + 1).alias(place)
    return order_side.join(line_side, "group", "left").select("*", "group.*").select(
        name("dimension", dimensions), "value", name("grain", grains), "period", F.coalesce("gmv", F.lit(0).cast("decimal(22,2)")).alias("gmv"),
        F.coalesce("tov", F.lit(0).cast("decimal(23,2)")).alias("tov"), "order_count",
        part("gmv", "with_lines")("aov"),
        ratio(F.col("canceled"), F.col("order_count") + F.col("canceled")).alias("cancellation_rate"),
        part("on_time", "assessed")("on_time_rate"), part("positive", "reviews")("csat"),
        F.coalesce("active_sellers", F.lit(0).cast("bigint")).alias("active_sellers"), "new_customers",
        part("reviewed", "order_count")("review_coverage"), part("negative", "reviews")("dissatisfaction_rate"),
        part("freight", "gmv")("freight_ratio"), part("delivery_days", "deliveries")("avg_delivery_days"),
        part("handoff_days", "handoffs")("avg_handoff_days"), part("repeat", "people")("repeat_purchase_rate"),
        part("top_gmv", "gmv")("top_seller_share"))
