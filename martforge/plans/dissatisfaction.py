"""Why customers are dissatisfied: the words they use, and what went wrong with their orders."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.rules import LOCAL_TZ
from martforge.functions.texts import plain_text
from martforge.plans.common import job, reviews_kept
from martforge.plans.marts import mart_frames
from martforge.sources.sinks import store


@job
def complaint_words(t):
    """Words of reviews' titles and messages with the reviews scoring 1 or 2 and those
    scoring 4 or 5 that use them, and the odds of the former against the latter.

    Accents and case don't matter. A word counts once per review, in whichever of
    its records it stands. Half a review is added to each count, so rare words have odds too.
    """
    score = F.col("review_score")
    scored = reviews_kept(t).filter((score <= 2) | (score >= 4)).select("review_id", "order_id", (score <= 2).alias("bad"))
    texts = t.mkt_reviews.select("review_id", "order_id", F.explode(F.array_compact(
        F.array("review_comment_title", "review_comment_message"))).alias("text"))
    words = F.array_distinct(F.regexp_extract_all(plain_text("text"), F.lit(r"\p{L}+"), F.lit(0)))
    # An empty word stands for the review itself and counts the reviews with any word.
    marked = F.when(F.size(words) > 0, F.concat(words, F.array(F.lit(""))))
    used = texts.select("review_id", "order_id", F.explode(marked).alias("word")).distinct()
    counts = store(used.join(scored, ["review_id", "order_id"]).groupBy("word").agg(
        F.count_if("bad").alias("dissatisfied"), F.count_if(~F.col("bad")).alias("satisfied")), "word-counts")
    total = counts.filter("word = ''").agg(F.max(F.struct("dissatisfied", "satisfied"))).scalar()

    def odds(kind):
        return (F.col(kind) + 0.5) / (total[kind] - F.col(kind) + 0.5)

    return counts.filter("word != ''").select(
        "word", "dissatisfied", "satisfied", (odds("dissatisfied") / odds("satisfied")).alias("odds_ratio"))


def fit_logistic(rows: DataFrame, terms: list[str], label: str, ridge: float = 1.0, tolerance: float = 1e-10) -> np.ndarray:
    """Coefficients that minimise the logistic loss of all rows plus ridge / 2 times their squares.

    Newton's method: each step is one pass that sums the loss, its gradient and its
    curvature; only these sums reach the driver. ``rows`` is read once per step, so
    it should be stored. Without rows all coefficients are 0.
    """
    k = len(terms)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]

    def sums(b):
        z = sum((F.lit(float(c)) * F.col(x) for c, x in zip(b, terms)), F.lit(0.0))
        p = 1 / (1 + F.exp(-F.col("z")))
        loss = F.greatest("z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("z"))) - F.col(label) * F.col("z")
        row = rows.withColumn("z", z).withColumn("p", p).withColumn("w", F.col("p") * (1 - F.col("p"))).agg(
            F.sum(loss), *(F.sum((F.col("p") - F.col(label)) * F.col(x)) for x in terms),
            *(F.sum(F.col("w") * F.col(terms[i]) * F.col(terms[j])) for i, j in pairs)).first()
        found = np.array([v or 0.0 for v in row])
        curve = ridge * np.eye(k)
        for (i, j), v in zip(pairs, found[k + 1:]):
            curve[i, j] += v
            curve[j, i] = curve[i, j]
        return found[0] + ridge / 2 * b @ b, found[1:k + 1] + ridge * b, curve

    at = np.zeros(k)
    loss, slope, curve = sums(at)
    step = np.linalg.solve(curve, slope)
    while np.abs(step).max() > tolerance:
        there = sums(at - step)
        if there[0] > loss * (1 + 1e-12):  # too far
            step = step / 2
            continue
        at = at - step
        loss, slope, curve = there
        step = np.linalg.solve(curve, slope)
    return at


TRAITS = ("intercept", "late", "delivery_weeks", "interstate", "several_lines", "several_sellers", "freight_share")


def reviewed_orders(t, tz=LOCAL_TZ) -> DataFrame:
    """Per review of an assessed order with lines: whether it is negative, and the order's traits as numbers."""
    marts = mart_frames(t, tz)
    lines = marts["fct_order_items"].groupBy("order_id").agg(
        F.count_if(~F.col("is_intra_state")).alias("interstate"), F.count(F.lit(1)).alias("lines"),
        F.min("seller_id").alias("one"), F.max("seller_id").alias("other"),
        F.sum("freight_amount").cast("double").alias("freight"), F.sum("tov_amount").cast("double").alias("total"))
    orders = marts["fct_orders"].filter(F.col("is_late").isNotNull()).select("order_id", "is_late", "delivery_time_days")
    number = lambda condition: F.coalesce(condition.cast("double"), F.lit(0.0))
    values = (
        F.lit(1.0), number(F.col("is_late")), number(F.col("delivery_time_days") / 7), number(F.col("interstate") > 0),
        number(F.col("lines") > 1), number(F.col("one") != F.col("other")), number(F.try_divide("freight", "total")),
    )
    reviews = reviews_kept(t).select("order_id", number(F.col("review_score") <= 2).alias("negative"))
    return reviews.join(orders, "order_id").join(lines, "order_id").select(
        "negative", *(value.alias(trait) for trait, value in zip(TRAITS, values)))


@job
def dissatisfaction_drivers(t, tz=LOCAL_TZ):
    """How much each trait of an order multiplies the odds of a review scoring 1 or 2,
    the other traits being equal: late delivery, each week of delivery time, lines from
    another state, several lines or sellers, and freight's share of the order's value."""
    found = fit_logistic(store(reviewed_orders(t, tz), "reviewed-orders"), list(TRAITS), "negative")
    return t.spark.createDataFrame(
        [(trait, float(np.exp(b))) for trait, b in zip(TRAITS, found)], "term string, odds_ratio double")
