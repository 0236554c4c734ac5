"""What the text operators share: reading documents, shared intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martforge.session import checkpoint_dir
from martforge.sources.tables import table_path

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def ids_and_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text (NULL counts as empty), named doc_id and text."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def document_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Id and text digest, which name a document even where ids are missing or shared.

    Keys sort by id, those without one last.
    """
    digest = F.unhex(F.sha2(F.coalesce(docs[text_col], F.lit("")), 256))
    return F.struct(docs[id_col].isNull().alias("no_id"), docs[id_col].alias("id"), digest.alias("digest"))


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that
    did it. The folder's owner clears old runs, as with Spark's own checkpoints.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/martforge-text/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_documents(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept`` (one column), one row for each id.

    Ids name documents. Should several rows share one, any one of them stays.
    """
    counted = store(docs.select(docs[id_col].alias("kept_id")).groupBy("kept_id").agg(F.count("*").alias("n_rows")).join(
        kept.toDF("id"), F.col("kept_id").eqNullSafe(F.col("id")), "left_semi"), "kept")
    rows = lambda which: docs.join(which, docs[id_col].eqNullSafe(which["kept_id"]), "left_semi")
    single, repeated = rows(counted.filter("n_rows = 1")), counted.filter("n_rows > 1")
    return single if repeated.isEmpty() else single.unionByName(rows(repeated).dropDuplicates([id_col]))


def unsigned_hex(value: Column) -> Column:
    """A long's 64 bits as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def running_totals(rows: DataFrame, group: str, order: list[str], size: str) -> DataFrame:
    """``rows`` with ``before``, the sum of ``size`` over the group's earlier rows, and ``total``, that of the whole group.

    Rows are dealt out in ranges of group and order, so a group of any size is
    shared by many tasks; only one sum for each range and group is brought
    together. ``group`` holds no NULL. Rows are read several times: pass a
    stored table.
    """
    dealt = store(rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()), "ranges")
    sums = dealt.groupBy(F.col("range").alias("sum_range"), F.col(group).alias("sum_group")).agg(F.sum(size).alias("in_range"))
    whole = W.partitionBy("sum_group")
    sums = sums.select("sum_range", "sum_group", F.sum("in_range").over(whole).alias("total"), (
        F.sum("in_range").over(whole.orderBy("sum_range")) - F.col("in_range")).alias("earlier"))
    inside = W.partitionBy("range", group).orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = dealt.withColumn("inside", F.sum(size).over(inside) - F.col(size))
    joined = placed.join(sums, (placed["range"] == sums["sum_range"]) & (placed[group] == sums["sum_group"]))
    return joined.select(*(placed[c] for c in rows.columns), (F.col("earlier") + F.col("inside")).alias("before"), "total")


def text_key(value: Column) -> Column:
    """``value`` as text that is never NULL and sorts a missing value before all others."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))
