"""Incremental refresh of the order fact, one purchase day at a time.

The stored fact is laid out as ``day=<UTC purchase date>/v=<version>``, and a
log beside it names each day's current version with a checksum of its rows. A
refresh compares these checksums with the input and handles every day that
differs: new days, days with late or changed orders or customers, and both
days of an order whose purchase date moved. A day's new version replaces the
old one whole, so each order is stored once.

A version counts only when the log names it, and the log is written after the
data. A stop in the middle therefore leaves no trace, and a restart resumes at
the first day that still differs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.periods import ntz
from martforge.functions.rules import LOCAL_TZ
from martforge.operators.marts import FCT_ORDERS_COLUMNS, fct_orders
from martforge.sources.sinks import default_output_dir, version_token
from martforge.sources.tables import Tables


LOG_SCHEMA = "day date, v string, sign string"


def _log(spark: SparkSession, base: str) -> DataFrame:
    """The current version and checksum of each stored day; no rows before the first refresh."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{base}_log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)
    return log.groupBy("day").agg(F.max_by(F.struct("v", "sign"), "v").alias("r")).select("day", "r.*")


def _signs(fact: DataFrame) -> DataFrame:
    """Row count and sum of row hashes of each purchase day."""
    row = F.xxhash64(*FCT_ORDERS_COLUMNS).cast("decimal(20,0)")
    return fact.groupBy(F.to_date("purchased_at").alias("day")).agg(
        F.concat_ws(":", F.count("*"), F.sum(row)).alias("sign"))


def finished_dates(spark: SparkSession, base: str) -> set[dt.date]:
    return {r["day"] for r in _log(spark, base).collect()}


def current_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored fact: the current version of every day."""
    current = _log(spark, base).select(F.col("day").alias("of_day"), F.col("v").alias("of_v"))
    stored = spark.read.option("basePath", base).parquet(base)
    same = (stored["day"].cast("date") == current["of_day"]) & (stored["v"] == current["of_v"])
    return stored.join(F.broadcast(current), same, "left_semi").select(*FCT_ORDERS_COLUMNS)


def refresh_order_fact(
    spark: SparkSession, root: str, base: str, tz: str = LOCAL_TZ, rerun: tuple[dt.date, ...] = (),
    days_per_commit: int = 31, tables: Tables | None = None,
) -> DataFrame:
    """Bring every purchase date that differs from the input up to date, in date
    order (plus any dates in ``rerun``), and return the stored fact.

    Each date is a batch with a version of its own. Up to ``days_per_commit``
    consecutive batches share a write job and become current together, which
    keeps a backfill over years to a few dozen jobs; with 1, each date is
    committed alone. ``tables`` supplies the input as DataFrames instead of
    reading ``root``.
    """
    t = tables or Tables(spark, root)
    orders, customers = t.mkt_orders, t.mkt_customers
    now = _signs(fct_orders(orders, customers, tz))
    was = _log(spark, base).select("day", F.col("sign").alias("old_sign"))
    differs = ~F.col("sign").eqNullSafe(F.col("old_sign"))
    # One row a day: bounded by the calendar, not by the number of orders.
    days = now.join(was, "day", "full").filter(differs | F.col("day").isin(*rerun)).orderBy("day").collect()
    days = [r for r in days if r["sign"] or r["old_sign"]]
    ts = F.col("order_purchase_timestamp")
    for i in range(0, len(days), max(1, days_per_commit)):
        group = days[i:i + max(1, days_per_commit)]
        start, end = group[0]["day"].isoformat(), (group[-1]["day"] + dt.timedelta(days=1)).isoformat()
        in_group = (ts >= ntz(start)) & (ts < ntz(end)) & F.to_date(ts).isin(*(r["day"] for r in group))
        version = version_token()
        fct_orders(orders.filter(in_group), customers, tz).withColumn("day", F.to_date("purchased_at")).withColumn(
            "v", F.lit(version)).repartition("day").write.partitionBy("day", "v").mode("append").parquet(base)
        # A day whose orders have all gone keeps a log entry for a version without rows.
        spark.createDataFrame([(r["day"], version, r["sign"]) for r in group], LOG_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{base}_log")
    return current_table(spark, base)


def incremental_build_marts(spark: SparkSession, root: str, out_dir: str | None = None, tz: str = LOCAL_TZ,
                            days_per_commit: int = 31):
    """Refresh the order fact day by purchase day; restartable, and equal to a
    full rebuild of fct_orders at the end."""
    base = f"{out_dir or default_output_dir(spark, 'incremental', root)}/fct_orders"
    return refresh_order_fact(spark, root, base, tz, days_per_commit=days_per_commit)
