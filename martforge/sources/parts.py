"""Tables stored in parts, of which a refresh replaces only those that changed.

Each part (a month of a fact, a range of a dimension's keys) lies in a folder of
its own. A log beside the table names each part's current folder with a checksum
of its rows; folders are written first and named afterwards, so a stop in between
leaves the table as it was. The catalog has the partitioned table (see
parts_table) and ``<name>``, a view of it without the column ``part``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.sources.sinks import input_tag, store, version_token

#: n_rows is 0 for a part whose rows have all gone.
LOG_SCHEMA = "part string, v string, sign string, n_rows long"


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A log's rows; none before its first entry."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def part_log(spark: SparkSession, base: str) -> dict[str, T.Row]:
    """The latest entry of each part; parts are bounded by the calendar or by a fixed number of key ranges."""
    log = read_log(spark, f"{base}_log", LOG_SCHEMA)
    return {r["part"]: r["r"] for r in log.groupBy("part").agg(F.max_by(F.struct(*log.columns), "v").alias("r")).collect()}


def stored_rows(spark: SparkSession, base: str, schema: T.StructType, log: dict, parts=None) -> DataFrame:
    """Rows of the given parts (all by default) as ``log`` names them, with their column ``part``."""
    paths = [f"{base}/v={r['v']}/part={p}" for p, r in log.items() if r["n_rows"] and (parts is None or p in parts)]
    if not paths:
        return spark.createDataFrame([], schema)
    full = T.StructType([*(f for f in schema if f.name != "part"), T.StructField("v", T.StringType()), T.StructField("part", T.StringType())])
    return spark.read.schema(full).option("basePath", base).parquet(*paths).select(*schema.names)


def merged_parts(new: DataFrame, ids: DataFrame, base: str) -> tuple[DataFrame, set[str]]:
    """Whole parts in which ``new`` takes the place of the stored rows that ``ids`` names; and which parts those are."""
    spark, log, key = new.sparkSession, part_log(new.sparkSession, base), ids.columns
    stored = stored_rows(spark, base, new.schema, log)
    parts = {r["part"] for r in stored.join(ids, key, "left_semi").select("part").unionAll(new.select("part")).distinct().collect()}
    kept = stored_rows(spark, base, new.schema, log, parts).join(ids, key, "left_anti")
    return kept.unionByName(new), parts


def _write_parts(df: DataFrame, path: str) -> None:
    # Rebalancing splits a large part among tasks and joins small ones.
    df.hint("rebalance", "part").write.option("compression", "zstd").partitionBy("part").parquet(path)


def _written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def replace_parts(new: DataFrame, base: str, among: set[str] | None = None) -> set[str]:
    """Store ``new`` (with a column part) where it differs from what is stored, and say which parts that were.

    ``new`` holds whole parts. Parts that it lacks are emptied; with ``among``
    only parts named there are looked at.
    """
    spark = new.sparkSession
    was, version = part_log(spark, base), version_token()
    if was:
        new = store(new, "parts")  # looked at first, then written in part
    else:
        _write_parts(new, f"{base}/v={version}")
        new = _written(spark, f"{base}/v={version}", new.schema)
    row = F.xxhash64(*(c for c in new.columns if c != "part")).cast("decimal(20,0)")
    signs = new.groupBy("part").agg(F.count("*").alias("n_rows"), F.concat_ws(":", F.count("*"), F.sum(row)).alias("sign"))
    now = {r["part"]: r for r in signs.collect()}
    gone = {p for p, r in was.items() if p not in now and r["n_rows"] and (among is None or p in among)}
    changed = {p for p, r in now.items() if p not in was or was[p]["sign"] != r["sign"]}
    if changed or gone:
        if changed and was:
            _write_parts(new.filter(F.col("part").isin(*changed)), f"{base}/v={version}")
        entries = [(p, version, now[p]["sign"], now[p]["n_rows"]) for p in changed] + [(p, version, "", 0) for p in gone]
        spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}_log")
    return changed | gone


def publish_parts(spark: SparkSession, name: str, base: str, schema: T.StructType, changed: set[str]) -> DataFrame:
    """Point the catalog at the ``changed`` parts' current folders, or at all where it lacks the table; returns the view."""
    columns, table = [f for f in schema if f.name != "part"], parts_table(name, base)
    comment = lambda f: " COMMENT '" + f.metadata["comment"].replace("'", "\\'") + "'" if "comment" in f.metadata else ""
    if not spark.catalog.tableExists(table):
        declared = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns)
        spark.sql(f"CREATE TABLE {table} ({declared}, part string) USING parquet PARTITIONED BY (part) LOCATION '{base}'")
    known = {r["partition"].removeprefix("part=") for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    filled = {p: f"{base}/v={r['v']}/part={p}" for p, r in part_log(spark, base).items() if r["n_rows"]}
    for part in sorted(known & changed):
        spark.sql(f"ALTER TABLE {table} PARTITION (part='{part}') SET LOCATION '{filled[part]}'" if part in filled
                  else f"ALTER TABLE {table} DROP PARTITION (part='{part}')")
    if added := filled.keys() - known:
        places = " ".join(f"PARTITION (part='{p}') LOCATION '{filled[p]}'" for p in sorted(added))
        spark.sql(f"ALTER TABLE {table} ADD {places}")
    spark.catalog.refreshTable(table)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")
    listed = ", ".join(f"{f.name}{comment(f)}" for f in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} ({listed}) AS SELECT {', '.join(f.name for f in columns)} FROM {table}")
    return spark.table(name)


def parts_table(name: str, base: str) -> str:
    """Catalog name of the partitioned table ``name`` stored under ``base``."""
    return f"{name}_parts_{input_tag(base)}"
