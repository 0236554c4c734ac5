"""Bringing the stored marts up to date after a new delivery of raw data.

Facts are stored by local purchase month, dimensions by ranges of their hashed
key. A refresh first looks at the raw tables' files. Where files have only been
added, the new ones name the orders and people that they touch; only these are
built anew and merged into their months, and the rest of the history is not
joined. Otherwise all marts are compared with what is stored. Either way only
parts that differ are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.rules import LOCAL_TZ, month_label, packed_id, to_local
from martforge.plans.common import job
from martforge.plans.marts import COLUMN_DOCS, MART_NAMES, mart_frames
from martforge.sources.parts import merged_parts, part_log, publish_parts, read_log, replace_parts, stored_rows
from martforge.sources.schemas import RAW_TABLES
from martforge.sources.sinks import default_output_dir, version_token, with_comments
from martforge.sources.tables import Tables

KEYS = {
    "dim_customers": "customer_unique_id", "dim_sellers": "seller_id", "dim_products": "product_id", "dim_dates": "date_day",
    "fct_orders": "order_id", "fct_order_items": "order_item_pk", "fct_order_payments": "order_payment_pk", "fct_order_reviews": "review_pk",
}
#: Raw tables with an order_id, and the facts that follow from the orders they name.
BY_ORDER = ("mkt_orders", "mkt_order_items", "mkt_payments", "mkt_reviews")
#: Ranges of hashed keys in which a dimension is stored.
KEY_RANGES = 16
FILES_SCHEMA = "at string, table_name string, path string, size long, modified timestamp"


def _part(name: str, tz: str) -> Column:
    if name.startswith("fct_"):
        return F.coalesce(month_label(to_local(F.col("purchased_at"), tz)), F.lit("none"))
    return F.format_string("%02d", F.pmod(F.xxhash64(KEYS[name]), F.lit(KEY_RANGES)))


def raw_files(t: Tables) -> set[tuple] | None:
    """(table, path, size, modified) of all raw files, or None where tables do not come from files."""
    file = [F.col(f"_metadata.file_{c}") for c in ("path", "size", "modification_time")]
    try:
        listed = [t.get(name).select(F.lit(name).alias("table_name"), *file).distinct() for name in RAW_TABLES]
    except AnalysisException:
        return None
    return {tuple(r) for r in reduce(DataFrame.unionAll, listed).collect()}


def _last_files(spark, out: str) -> set[tuple]:
    log = read_log(spark, f"{out}/raw_files", FILES_SCHEMA)
    last = log.agg(F.max("at")).first()[0]
    return {tuple(r)[1:] for r in log.filter(F.col("at") == last).collect()} if last else set()


def touched_tables(t: Tables, added: set[tuple]) -> tuple[Tables, Tables, DataFrame, DataFrame]:
    """The raw rows that added files can change: those of orders, and those of people; and the ids of both."""
    new = {}
    for name in (*BY_ORDER, "mkt_customers"):
        paths = [path for table, path, _, _ in added if table == name]
        new[name] = t.spark.read.schema(t.get(name).schema).parquet(*paths) if paths else t.get(name).limit(0)
    orders, customers = t.mkt_orders, t.mkt_customers
    moved = orders.join(new["mkt_customers"], "customer_id", "left_semi")
    ids = reduce(DataFrame.unionAll, [df.select("order_id") for df in (*(new[n] for n in BY_ORDER), moved)]).distinct()
    of_orders = Tables(t.spark, t.root, {n: t.get(n).join(ids, "order_id", "left_semi") for n in BY_ORDER})

    seen = new["mkt_orders"].select("customer_id").unionAll(new["mkt_customers"].select("customer_id"))
    people = customers.join(seen, "customer_id", "left_semi").select("customer_unique_id").distinct()
    theirs = customers.join(people, "customer_unique_id", "left_semi")
    of_people = Tables(t.spark, t.root, {"mkt_customers": theirs, "mkt_orders": orders.join(theirs, "customer_id", "left_semi")})
    return of_orders, of_people, ids, people


def changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """inserted, updated and unchanged rows of ``after`` by ``key``; NULL equals NULL.

    Rows are compared by 128 bits of hashes, so only these and the keys move.
    """
    columns = [c for c in after.columns if c != "part"]
    # Hashes pass over NULLs, so which columns are NULL is hashed as well.
    content = [*map(F.col, columns), *(F.col(c).isNull() for c in columns)]
    row = F.struct(F.xxhash64(*content), F.xxhash64(F.lit(1), *content))
    k = packed_id(F.col(key)) if isinstance(after.schema[key].dataType, T.StringType) else F.col(key)
    old, new = before.select(k.alias("k"), row.alias("old")), after.select(k.alias("k"), row.alias("new"))
    both = new.join(old, "k", "left")
    return both.agg(F.count_if(F.col("old").isNull()).alias("inserted"),
                    F.count_if(F.col("old").isNotNull() & (F.col("old") != F.col("new"))).alias("updated"),
                    F.count_if(F.col("old") == F.col("new")).alias("unchanged"))


@job
def refresh_marts(t, out_dir=None, tz=LOCAL_TZ):
    """Bring the eight stored marts up to date with the raw tables, writing only
    the months and key ranges that differ, and report what changed in each.

    The first refresh stores everything. A refresh that was stopped is finished
    by the next one, which then reports what was left to do.
    """
    spark = t.spark
    out = out_dir or default_output_dir(spark, "refreshed", t.root)
    now, last = raw_files(t), _last_files(spark, out)
    added = (now or set()) - last
    frames, scopes = mart_frames(t, tz), {}
    if now is not None and last and last <= now and all(name in (*BY_ORDER, "mkt_customers") for name, *_ in added):
        of_orders, of_people, orders, people = touched_tables(t, added)
        part_frames = mart_frames(of_orders, tz)
        scopes = {name: (part_frames[name], orders) for name in MART_NAMES if name.startswith("fct_")}
        scopes["dim_customers"] = mart_frames(of_people, tz)["dim_customers"], people
        scopes |= {name: None for name in ("dim_sellers", "dim_products", "dim_dates")}  # their inputs are as before

    report = []
    for name in MART_NAMES:
        base, before = f"{out}/{name}", part_log(spark, f"{out}/{name}")
        df, ids = scopes.get(name, (frames[name], None)) or (None, None)
        new = with_comments(frames[name], COLUMN_DOCS).withColumn("part", _part(name, tz))
        schema, changed = new.schema, set()
        if ids is not None:
            rows, parts = merged_parts(df.withColumn("part", _part(name, tz)), ids, base)
            changed = replace_parts(rows, base, parts)
        elif df is not None:
            changed = replace_parts(new, base)
        publish_parts(spark, name, base, schema, changed)
        after = part_log(spark, base)
        same = sum(r["n_rows"] for part, r in after.items() if part not in changed)
        found = changes(stored_rows(spark, base, schema, before, changed), stored_rows(spark, base, schema, after, changed), KEYS[name])
        report.append(found.select(F.lit(name).alias("table_name"), "inserted", "updated", (F.col("unchanged") + same).alias("unchanged")))
    if now:
        at = version_token()
        spark.createDataFrame([(at, *file) for file in now], FILES_SCHEMA).write.mode("append").parquet(f"{out}/raw_files")
    return reduce(DataFrame.unionByName, report)
