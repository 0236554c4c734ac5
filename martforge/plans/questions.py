"""The 37 answerable business questions of the golden set, one job each.

Every question is a thin composition of the shared building blocks, with its
period and thresholds as parameters defaulting to those of the question.
Rankings break ties on the group key ascending. Periods are half-open ranges
on local purchase time; see :mod:`martforge.functions.periods`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.rules import (
    DEPARTMENTS, LOCAL_TZ, REGIONS, growth, month_label, quarter_label, ratio,
)
from martforge.plans.common import (
    job, lines_with_orders, orders_in, product_categories, reviews_kept, reviews_with_orders,
    share_of_total, with_category, with_customer, with_seller_state,
)
from martforge.plans.metrics import (
    coverage, delivered_orders, first_orders, repeat_purchase_rate, top_seller_shares,
)

Q1_2018 = ("2018-01-01", "2018-04-01")
JAN_2018 = ("2018-01-01", "2018-02-01")
MAR_2018 = ("2018-03-01", "2018-04-01")
Q4_2017 = ("2017-10-01", "2018-01-01")
Q2_2017 = ("2017-04-01", "2017-07-01")
YEAR_2017 = ("2017-01-01", "2018-01-01")
YEAR_2018 = ("2018-01-01", "2019-01-01")


def _zero():
    return F.lit(0).cast("decimal(22,2)")


def _labels(df: DataFrame, name: str, values) -> DataFrame:
    """A one-column frame of fixed labels (months, quarters, weeks) to frame a
    result; built from the session of ``df`` so it joins like any other input."""
    return df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(name))


def _months(year: int):
    return [f"{year}-{m:02d}" for m in range(1, 13)]


def _local_month(col="local_at"):
    return month_label(F.col(col))


# --------------------------------------------------------------------------- easy


@job
def q01_gmv_quarter(t, period=Q1_2018, tz=LOCAL_TZ):
    """Total GMV for the first quarter of 2018, local time."""
    return lines_with_orders(t, tz, period).agg(F.sum("price").alias("gmv"))


@job
def q02_completed_orders(t, period=JAN_2018, tz=LOCAL_TZ):
    """Completed orders placed in January 2018, local time."""
    return orders_in(t, tz, period).agg(F.count_if(F.col("is_completed")).cast("bigint").alias("order_count"))


@job
def q03_aov_quarter(t, period=Q4_2017, tz=LOCAL_TZ):
    """Average order value for Q4 2017: GMV over distinct completed orders."""
    agg = lines_with_orders(t, tz, period).agg(F.sum("price").alias("gmv"), F.countDistinct("order_id").alias("n"))
    return agg.select(ratio(F.col("gmv"), F.col("n")).alias("aov"))


@job
def q04_top_categories(t, period=YEAR_2017, top=10, tz=LOCAL_TZ):
    """The ten English categories with the highest GMV in 2017."""
    agg = with_category(lines_with_orders(t, tz, period), t).groupBy("category").agg(F.sum("price").alias("gmv"))
    w = Window.orderBy(F.col("gmv").desc(), F.col("category").asc())
    ranked = agg.select(F.row_number().over(w).alias("rank"), "category", "gmv")
    return ranked.filter(F.col("rank") <= top)


@job
def q05_active_sellers(t, period=Q1_2018, tz=LOCAL_TZ):
    """Sellers with at least one completed order line in Q1 2018."""
    return lines_with_orders(t, tz, period).agg(F.countDistinct("seller_id").alias("active_sellers"))


@job
def q06_csat_month(t, period=MAR_2018, tz=LOCAL_TZ):
    """CSAT for orders purchased in March 2018."""
    agg = reviews_with_orders(t, tz, period).agg(
        F.count_if(F.col("review_score") >= 4).alias("pos"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(ratio(F.col("pos"), F.col("n")).alias("csat"))


@job
def q07_boleto_share(t, period=YEAR_2017, tz=LOCAL_TZ):
    """Of 2017's paid completed orders, the share paid at least partly by boleto."""
    orders = orders_in(t, tz, period).filter(F.col("is_completed")).select("order_id")
    per_order = t.mkt_payments.join(orders, "order_id", "inner").groupBy("order_id").agg(
        F.bool_or(F.col("payment_type") == "boleto").alias("boleto")
    )
    agg = per_order.agg(F.count_if(F.col("boleto")).alias("b"), F.count(F.lit(1)).alias("n"))
    return agg.select(ratio(F.col("b"), F.col("n")).alias("boleto_share"))


@job
def q08_unique_customers(t, period=YEAR_2018, tz=LOCAL_TZ):
    """Distinct people who placed an order of any status in 2018."""
    orders = orders_in(t, tz, period).select("customer_id")
    people = orders.join(t.mkt_customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    return people.agg(F.countDistinct("customer_unique_id").alias("unique_customers"))


@job
def q09_best_month(t, period=YEAR_2017, tz=LOCAL_TZ):
    """The 2017 month with the highest GMV (earliest on a tie) and its GMV."""
    agg = lines_with_orders(t, tz, period).groupBy(_local_month().alias("month")).agg(F.sum("price").alias("gmv"))
    return agg.orderBy(F.col("gmv").desc(), F.col("month").asc()).limit(1)


@job
def q10_canceled_orders(t, period=YEAR_2017, tz=LOCAL_TZ):
    """Orders canceled among those purchased in 2017."""
    return orders_in(t, tz, period).agg(F.count_if(F.col("is_canceled")).cast("bigint").alias("canceled_orders"))


@job
def q11_total_freight(t, period=YEAR_2017, tz=LOCAL_TZ):
    """Total freight on completed orders purchased in 2017."""
    return lines_with_orders(t, tz, period).agg(F.sum("freight_value").alias("freight"))


# --------------------------------------------------------------------------- medium


@job
def q12_gmv_by_region(t, period=YEAR_2017, tz=LOCAL_TZ):
    """GMV and GMV share per customer region for 2017."""
    lines = with_customer(lines_with_orders(t, tz, period), t)
    agg = lines.groupBy("region").agg(F.sum("price").alias("gmv"))
    return agg.select("region", "gmv", share_of_total("gmv").alias("share"))


@job
def q13_new_customers_monthly(t, year=2017, tz=LOCAL_TZ):
    """New people per month of 2017; first orders are found over all history."""
    firsts = first_orders(t, tz).groupBy(_local_month("first_local_at").alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    months = _labels(firsts, "month", _months(year))
    return months.join(firsts, "month", "left").select(
        "month", F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint").alias("new_customers")
    )


@job
def q14_on_time_rate(t, period=Q1_2018, tz=LOCAL_TZ):
    """On-time delivery rate for orders purchased in Q1 2018."""
    orders = orders_in(t, tz, period).filter(F.col("is_on_time").isNotNull())
    agg = orders.agg(F.count_if(F.col("is_on_time")).alias("on"), F.count(F.lit(1)).alias("n"))
    return agg.select(ratio(F.col("on"), F.col("n")).alias("on_time_rate"))


@job
def q15_weekly_gmv(t, first_monday="2018-01-01", last_monday="2018-01-29", tz=LOCAL_TZ):
    """GMV per Monday-start week for the weeks starting in January 2018, with
    growth over the previous week."""
    import datetime as dt

    first = dt.date.fromisoformat(first_monday)
    last = dt.date.fromisoformat(last_monday)
    prev = first - dt.timedelta(days=7)
    end = last + dt.timedelta(days=7)
    lines = lines_with_orders(t, tz, (prev.isoformat(), end.isoformat()))
    weekly = lines.groupBy(F.trunc(F.to_date(F.col("local_at")), "week").alias("week")).agg(
        F.sum("price").alias("gmv")
    )
    weeks = []
    d = prev
    while d <= last:
        weeks.append(d)
        d += dt.timedelta(days=7)
    spine = _labels(weekly, "week", weeks)
    filled = spine.join(weekly, "week", "left").withColumn("gmv", F.coalesce(F.col("gmv"), _zero()))
    w = Window.orderBy("week")
    out = filled.select("week", "gmv", growth(F.col("gmv"), F.lag("gmv", 1).over(w)).alias("growth"))
    return out.filter(F.col("week") >= F.lit(first))


@job
def q16_category_cancellation(t, top=10, tz=LOCAL_TZ):
    """Cancellation rate of the ten categories with most completed plus canceled orders."""
    lines = lines_with_orders(t, tz, completed_only=False).filter(F.col("is_completed") | F.col("is_canceled"))
    pairs = with_category(lines, t).groupBy("category", "order_id").agg(F.max("is_canceled").alias("canceled"))
    agg = pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("canceled")).alias("_canceled")
    )
    w = Window.orderBy(F.col("orders").desc(), F.col("category").asc())
    ranked = agg.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= top)
    return ranked.select("category", "orders", ratio(F.col("_canceled"), F.col("orders")).alias("cancellation_rate"))


def _route_flags(t, orders: DataFrame) -> DataFrame:
    """Distinct (order_id, is_intra_state) over the lines of the given orders.

    ``orders`` carries order_id and customer_id; a line is intra-state when the
    customer's state equals its seller's state, NULL when either is NULL.
    """
    lines = t.mkt_order_items.select("order_id", "seller_id").join(orders.select("order_id", "customer_id"), "order_id")
    lines = lines.join(t.mkt_customers.select("customer_id", "customer_state"), "customer_id", "left")
    lines = with_seller_state(lines, t)
    flag = (F.col("customer_state") == F.col("seller_state")).alias("is_intra_state")
    return lines.select("order_id", flag).distinct()


@job
def q17_delivery_by_route(t, period=Q4_2017, tz=LOCAL_TZ):
    """Mean delivery days of intra- against inter-state orders, Q4 2017."""
    orders = delivered_orders(t, tz, period).select("order_id", "customer_id", "delivery_time_days")
    flagged = _route_flags(t, orders).join(orders.select("order_id", "delivery_time_days"), "order_id")
    return flagged.groupBy("is_intra_state").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col("delivery_time_days").cast("double")).alias("avg_days")
    )


@job
def q18_southeast_share(t, region="Southeast", tz=LOCAL_TZ):
    """Share of all completed GMV bought by customers in the Southeast."""
    lines = lines_with_orders(t, tz).join(
        t.mkt_customers.select("customer_id", "customer_state"), "customer_id", "left"
    )
    in_region = F.col("customer_state").isin(*REGIONS[region])
    agg = lines.agg(F.sum(F.when(in_region, F.col("price"))).alias("r"), F.sum("price").alias("all"))
    return agg.select(ratio(F.coalesce(F.col("r"), _zero()), F.col("all")).alias("share"))


def _review_categories(t) -> DataFrame:
    """Kept reviews with each distinct category in which their order has a line."""
    bridge = t.mkt_order_items.select("order_id", "product_id").join(
        product_categories(t), "product_id", "left"
    ).select("order_id", F.coalesce(F.col("category"), F.lit("uncategorized")).alias("category")).distinct()
    return reviews_kept(t).join(bridge, "order_id", "inner")


@job
def q19_dissatisfied_categories(t, min_reviews=50, threshold=0.15):
    """Categories over 15% dissatisfied among those with at least 50 reviews."""
    agg = _review_categories(t).groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("review_score") <= 2).alias("_neg")
    )
    out = agg.select("category", "reviews", ratio(F.col("_neg"), F.col("reviews")).alias("dissatisfaction_rate"))
    return out.filter((F.col("reviews") >= min_reviews) & (F.col("dissatisfaction_rate") > threshold))


@job
def q20_large_order_installments(t, min_total="500.00", tz=LOCAL_TZ):
    """Mean installments over credit-card payments of completed orders whose
    item total exceeds 500."""
    large = lines_with_orders(t, tz).groupBy("order_id").agg(F.sum("price").alias("total")).filter(
        F.col("total") > F.lit(Decimal(min_total))
    )
    cards = t.mkt_payments.filter(F.col("payment_type") == "credit_card").join(large, "order_id", "left_semi")
    return cards.agg(F.avg(F.col("payment_installments").cast("double")).alias("avg_installments"))


@job
def q21_department_monthly(t, department="Health & Beauty", period=YEAR_2017, tz=LOCAL_TZ):
    """Monthly GMV and completed orders of the Health & Beauty department, 2017."""
    lines = with_category(lines_with_orders(t, tz, period), t).filter(
        F.col("category").isin(*DEPARTMENTS[department])
    )
    return lines.groupBy(_local_month().alias("month")).agg(
        F.sum("price").alias("gmv"), F.countDistinct("order_id").alias("order_count")
    )


@job
def q22_freight_ratio_by_region(t, tz=LOCAL_TZ):
    """Freight over item price per customer region, completed orders."""
    agg = with_customer(lines_with_orders(t, tz), t).groupBy("region").agg(
        F.sum("freight_value").alias("_f"), F.sum("price").alias("_p")
    )
    return agg.select("region", ratio(F.col("_f"), F.col("_p")).alias("freight_ratio"))


@job
def q23_review_coverage(t, period=YEAR_2017, tz=LOCAL_TZ):
    """Review coverage per quarter of 2017."""
    orders = orders_in(t, tz, period).filter(F.col("is_completed")).select(
        "order_id", quarter_label(F.col("purchased_at_sao_paulo")).alias("quarter")
    )
    return coverage(orders, t, "quarter").select("quarter", "review_coverage")


@job
def q24_multi_item_share(t, tz=LOCAL_TZ):
    """Of completed orders with lines, the share with more than one line."""
    per_order = lines_with_orders(t, tz).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_order.agg(F.count_if(F.col("n") >= 2).alias("m"), F.count(F.lit(1)).alias("all"))
    return agg.select(ratio(F.col("m"), F.col("all")).alias("share"))


@job
def q25_delivery_by_region(t, tz=LOCAL_TZ):
    """Mean delivery days per customer region over delivered orders."""
    orders = with_customer(delivered_orders(t, tz).select("customer_id", "delivery_time_days"), t)
    return orders.groupBy("region").agg(F.avg(F.col("delivery_time_days").cast("double")).alias("avg_days"))


@job
def q26_department_tov(t, department="Electronics", period=Q2_2017, tz=LOCAL_TZ):
    """TOV (price + freight) of the Electronics department, Q2 2017."""
    lines = with_category(lines_with_orders(t, tz, period), t).filter(
        F.col("category").isin(*DEPARTMENTS[department])
    )
    return lines.agg(F.sum(F.col("price") + F.col("freight_value")).alias("tov"))


@job
def q27_aov_by_weekday(t, tz=LOCAL_TZ):
    """Average order value per local weekday of purchase (0 Sunday to 6 Saturday)."""
    lines = lines_with_orders(t, tz)
    agg = lines.groupBy((F.dayofweek(F.col("local_at")) - 1).alias("day_of_week")).agg(
        F.sum("price").alias("_gmv"), F.countDistinct("order_id").alias("_n")
    )
    return agg.select("day_of_week", ratio(F.col("_gmv"), F.col("_n")).alias("aov"))


@job
def q28_top_bottom_scores(t, n=5, tz=LOCAL_TZ):
    """Mean review score of the five highest- and five lowest-GMV categories."""
    gmv = with_category(lines_with_orders(t, tz), t).groupBy("category").agg(F.sum("price").alias("gmv"))
    top = Window.orderBy(F.col("gmv").desc(), F.col("category").asc())
    bottom = Window.orderBy(F.col("gmv").asc(), F.col("category").asc())
    ranked = gmv.select("category", "gmv", F.row_number().over(top).alias("_t"), F.row_number().over(bottom).alias("_b"))
    sides = ranked.filter(F.col("_t") <= n).select(F.lit("top").alias("side"), "category", "gmv").unionByName(
        ranked.filter(F.col("_b") <= n).select(F.lit("bottom").alias("side"), "category", "gmv")
    )
    scores = _review_categories(t).groupBy("category").agg(
        F.avg(F.col("review_score").cast("double")).alias("avg_score")
    )
    return sides.join(scores, "category", "left").select("side", "category", "gmv", "avg_score")


# --------------------------------------------------------------------------- hard


@job
def q29_monthly_growth(t, year=2017, tz=LOCAL_TZ):
    """Month-over-month GMV growth for each month of 2017 (January NULL)."""
    period = (f"{year}-01-01", f"{year + 1}-01-01")
    monthly = lines_with_orders(t, tz, period).groupBy(_local_month().alias("month")).agg(F.sum("price").alias("gmv"))
    months = _labels(monthly, "month", _months(year))
    filled = months.join(monthly, "month", "left").withColumn("gmv", F.coalesce(F.col("gmv"), _zero()))
    w = Window.orderBy("month")
    return filled.select("month", "gmv", growth(F.col("gmv"), F.lag("gmv", 1).over(w)).alias("growth"))


@job
def q30_top_seller_share(t, fraction=0.1, tz=LOCAL_TZ):
    """Share of completed GMV earned by the top 10% of active sellers."""
    shares = top_seller_shares(t, (fraction,), tz)
    share = F.when(F.col("top_sellers") == 0, F.when(F.col("total_gmv") != 0, F.lit(0.0))).otherwise(
        ratio(F.col("top_gmv"), F.col("total_gmv"))
    )
    return shares.select("top_sellers", share.alias("share"))


@job
def q31_repeat_rate(t):
    """Repeat purchase rate: people with two or more completed orders over all people."""
    return repeat_purchase_rate.over(t).select("repeat_rate")


@job
def q32_category_half_growth(t, year=2017, tz=LOCAL_TZ):
    """Categories ranked by GMV growth from the first to the second half of 2017."""
    mid = F.to_timestamp_ntz(F.lit(f"{year}-07-01 00:00:00"))
    lines = with_category(lines_with_orders(t, tz, (f"{year}-01-01", f"{year + 1}-01-01")), t)
    agg = lines.groupBy("category").agg(
        F.coalesce(F.sum(F.when(F.col("local_at") < mid, F.col("price"))), _zero()).alias("h1_gmv"),
        F.coalesce(F.sum(F.when(F.col("local_at") >= mid, F.col("price"))), _zero()).alias("h2_gmv"),
    )
    out = agg.withColumn("growth", growth(F.col("h2_gmv"), F.col("h1_gmv")))
    w = Window.orderBy(F.col("growth").desc_nulls_last(), F.col("category").asc())
    return out.withColumn("rank", F.row_number().over(w))


@job
def q33_handoff_by_seller_state(t, top=10, tz=LOCAL_TZ):
    """Mean carrier handoff days in the ten seller states with most delivered orders."""
    orders = orders_in(t, tz).filter(F.col("is_delivered") & F.col("carrier_handoff_days").isNotNull()).select(
        "order_id", "carrier_handoff_days"
    )
    lines = with_seller_state(t.mkt_order_items.select("order_id", "seller_id"), t)
    states = lines.join(orders.select("order_id"), "order_id", "left_semi").select("order_id", "seller_state").distinct()
    agg = states.join(orders, "order_id").groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col("carrier_handoff_days").cast("double")).alias("avg_days")
    )
    w = Window.orderBy(F.col("orders").desc(), F.col("seller_state").asc_nulls_first())
    return agg.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top).drop("_r")


@job
def q34_days_late_by_region(t, tz=LOCAL_TZ):
    """Mean days past the estimate per customer region, over late deliveries."""
    late = with_customer(orders_in(t, tz).filter(F.col("is_late")).select("customer_id", "days_late"), t)
    return late.groupBy("region").agg(
        F.count(F.lit(1)).alias("late_orders"), F.avg(F.col("days_late").cast("double")).alias("avg_days_late")
    )


@job
def q35_csat_by_route(t, tz=LOCAL_TZ):
    """Quarterly CSAT split by whether the order's lines ship within or across states."""
    orders = orders_in(t, tz).select("order_id", "customer_id", "purchased_at_sao_paulo")
    reviews = reviews_kept(t).join(orders, "order_id", "inner").select(
        "order_id", "review_score", quarter_label(F.col("purchased_at_sao_paulo")).alias("quarter")
    )
    flagged = reviews.join(_route_flags(t, orders), "order_id", "inner")
    agg = flagged.groupBy("quarter", "is_intra_state").agg(
        F.count_if(F.col("review_score") >= 4).alias("_pos"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select("quarter", "is_intra_state", ratio(F.col("_pos"), F.col("_n")).alias("csat"))


@job
def q36_regional_growth(t, year=2017, tz=LOCAL_TZ):
    """Quarter-over-quarter GMV growth per customer region in 2017, ranked per quarter."""
    lines = with_customer(lines_with_orders(t, tz, (f"{year - 1}-10-01", f"{year + 1}-01-01")), t)
    quarterly = lines.groupBy("region", quarter_label(F.col("local_at")).alias("quarter")).agg(
        F.sum("price").alias("gmv")
    )
    quarters = [f"{year}-Q{q}" for q in range(1, 5)]
    regions = quarterly.filter(F.col("quarter").isin(*quarters)).select("region").distinct()
    frame = regions.select(
        "region", F.explode(F.array(*[F.lit(q) for q in [f"{year - 1}-Q4"] + quarters])).alias("quarter")
    )
    # Orders without a customer have a NULL region, which must meet itself.
    found = quarterly.toDF("found_region", "found_quarter", "gmv")
    same = frame["region"].eqNullSafe(found["found_region"]) & (frame["quarter"] == found["found_quarter"])
    filled = frame.join(found, same, "left").select("region", "quarter", F.coalesce("gmv", _zero()).alias("gmv"))
    w = Window.partitionBy("region").orderBy("quarter")
    with_growth = filled.withColumn("growth", growth(F.col("gmv"), F.lag("gmv", 1).over(w))).filter(
        F.col("quarter").isin(*quarters)
    )
    rank_w = Window.partitionBy("quarter").orderBy(F.col("growth").desc_nulls_last(), F.col("region").asc())
    return with_growth.select("region", "quarter", "gmv", "growth", F.row_number().over(rank_w).alias("rank"))


@job
def q37_black_friday(t, months=("2017-10", "2017-11", "2017-12"), tz=LOCAL_TZ):
    """GMV, completed orders and CSAT for October to December 2017, each
    aggregated on its own fact before joining on month."""
    first = f"{months[0]}-01"
    y, m = (int(x) for x in months[-1].split("-"))
    end = f"{y + (m == 12)}-{(m % 12) + 1:02d}-01"
    period = (first, end)
    gmv = lines_with_orders(t, tz, period).groupBy(_local_month().alias("month")).agg(F.sum("price").alias("gmv"))
    orders = orders_in(t, tz, period).filter(F.col("is_completed")).groupBy(
        month_label(F.col("purchased_at_sao_paulo")).alias("month")
    ).agg(F.count(F.lit(1)).alias("order_count"))
    csat = reviews_with_orders(t, tz, period).groupBy(_local_month().alias("month")).agg(
        ratio(F.count_if(F.col("review_score") >= 4), F.count(F.lit(1))).alias("csat")
    )
    spine = _labels(gmv, "month", list(months))
    return (
        spine.join(gmv, "month", "left").join(orders, "month", "left").join(csat, "month", "left")
        .select(
            "month", F.coalesce(F.col("gmv"), _zero()).alias("gmv"),
            F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"), "csat",
        )
    )
