"""Publishing tables: versioned Parquet folders behind catalog names.

A table is written to a fresh version folder and only then pointed to by its
catalog name, so a job stopped halfway never exposes a partial table and a
rerun simply publishes a new complete version. Earlier versions are left in
place (a retention policy, not the job, decides when to delete them).
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from martforge.session import checkpoint_dir, warehouse_dir


def input_tag(root: str) -> str:
    """Short stable tag of an input folder, to keep outputs of different inputs apart."""
    return hashlib.md5(root.rstrip("/").encode()).hexdigest()[:12]


def default_output_dir(spark: SparkSession, kind: str, root: str) -> str:
    return f"{warehouse_dir(spark).rstrip('/')}/martforge_{kind}/{input_tag(root)}"


def version_token() -> str:
    """Sortable unique token: nanosecond clock then random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def store(df: DataFrame, label: str, kind: str = "steps") -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that
    did it. The folder's owner clears old runs, as with Spark's own checkpoints.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/martforge-{kind}/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column descriptions as schema metadata (kept by the catalog)."""
    cols = []
    for f in df.schema.fields:
        meta = dict(f.metadata or {})
        if f.name in comments:
            meta["comment"] = comments[f.name]
        cols.append(df[f.name].alias(f.name, metadata=meta))
    return df.select(*cols)


def publish_table(
    df: DataFrame,
    name: str,
    out_dir: str,
    comments: dict[str, str] | None = None,
    sort_within: tuple[str, ...] = (),
) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` under ``out_dir`` and
    point the catalog name at it. Returns the published table."""
    spark = df.sparkSession
    path = f"{out_dir.rstrip('/')}/{name}/v={version_token()}"
    out = with_comments(df, comments or {})
    if sort_within:
        # Clusters rows inside each file so Parquet min/max statistics let
        # period filters skip row groups; no shuffle is added.
        out = out.sortWithinPartitions(*sort_within)
    out.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    exists = spark.catalog.tableExists(name)
    is_view = exists and spark.catalog.getTable(name).tableType == "VIEW"
    # Stored columns are always nullable, so nullability is no difference.
    described = lambda schema: [(f.name, f.dataType.simpleString(), f.metadata) for f in schema]
    if exists and not is_view and described(spark.table(name).schema) == described(out.schema):
        # Same columns: move the name to the new version in one catalog step,
        # so readers see either the old or the new table, never none.
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet", schema=out.schema)
    return spark.table(name)

