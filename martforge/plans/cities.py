"""Cities of people and sellers, with their different spellings brought together."""

from __future__ import annotations

from pyspark.sql import functions as F

from martforge.functions.texts import plain_text, strip_space
from martforge.operators.marts import dim_customers
from martforge.plans.common import job
from martforge.sources.sinks import default_output_dir, publish_table


@job
def unify_cities(t, out_dir=None, publish=True):
    """One row per city with its spellings, people and sellers; written as table cities.

    Spellings that differ only in accents, case or white space name one city if
    their state is the same. ``city`` is the most frequent one. Each person counts
    once, where they live by their latest order.
    """
    sources = [  # rows, people and sellers that one row of each table stands for
        (t.mkt_customers, "customer", (1, 0, 0)),
        (dim_customers(t.mkt_customers, t.mkt_orders), "customer", (0, 1, 0)),
        (t.mkt_sellers, "seller", (1, 0, 1)),
    ]
    counted = None
    for table, kind, weights in sources:
        n = table.groupBy(F.col(f"{kind}_state").alias("state"), F.col(f"{kind}_city").alias("spelling")).agg(
            *(F.count(F.lit(1) if w else F.lit(None)).alias(c) for c, w in zip(("rows", "customers", "sellers"), weights)))
        counted = n if counted is None else counted.unionByName(n)
    # One row per state and spelling from here on.
    spelled = counted.groupBy(F.upper(strip_space(F.col("state"))).alias("state"), "spelling").agg(
        *(F.sum(c).alias(c) for c in ("rows", "customers", "sellers")))
    key = F.regexp_replace(strip_space(plain_text("spelling")), r"(?U)\s+", " ")
    named = spelled.groupBy("state", key.alias("city_key"), strip_space(F.col("spelling")).alias("name")).agg(
        F.collect_set("spelling").alias("spellings"), *(F.sum(c).alias(c) for c in ("rows", "customers", "sellers")))
    cities = named.groupBy("state", "city_key").agg(
        F.min_by("name", F.struct(-F.col("rows"), F.col("name"))).alias("city"),
        F.sort_array(F.flatten(F.collect_list("spellings"))).alias("spellings"),
        F.sum("customers").alias("customers"), F.sum("sellers").alias("sellers"))
    return publish_table(cities, "cities", out_dir or default_output_dir(t.spark, "marts", t.root)) if publish else cities
