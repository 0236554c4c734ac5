"""Structured Streaming jobs over tables that keep receiving files.

Both jobs read a table folder as a file stream, keep their running state in
Spark's state store under a checkpoint beside their output, and publish results with
``foreachBatch``. A restart resumes from the checkpoint: files already
processed are not read again, and a replayed micro-batch writes content
identical to its first attempt, so nothing is lost or counted twice.

``trigger(availableNow=True)`` processes everything present and stops, which
is how a scheduled run uses them; a long-running deployment uses a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.rules import COMPLETED_STATUSES, LOCAL_TZ, is_completed, to_local
from martforge.sources.parts import merged_parts, publish_parts, replace_parts
from martforge.sources.schemas import RAW_SCHEMAS
from martforge.sources.sinks import default_output_dir, store, version_token
from martforge.sources.tables import read_table, table_path


def stream_source(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table folder (or single file) as a file stream with its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob matches both a folder of part files and a single file.
    return reader.parquet(table_path(root, name) + "*")


def read_latest_version(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """The newest complete version under ``base`` (folders named v=<token>);
    an empty table of ``schema`` when nothing has been written yet."""
    try:
        versions = spark.read.parquet(base).select("v").distinct().agg(F.max("v").alias("v")).first()["v"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{base}/v={versions}")


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


DAILY_GMV_SCHEMA = "day date, lines bigint, gmv decimal(22,2)"


def daily_gmv_stream(lines: DataFrame, orders: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Streaming daily GMV: lines joined to the static orders table, completed
    orders only, grouped by local purchase day. No watermark: a line arriving
    after lines of later days still updates its own day (state is one row per
    day, so it stays small)."""
    completed = orders.filter(is_completed(F.col("order_status"), COMPLETED_STATUSES)).select(
        "order_id", F.to_date(to_local(F.col("order_purchase_timestamp"), tz)).alias("day")
    )
    joined = lines.select("order_id", "price").join(completed, "order_id", "inner")
    return joined.groupBy("day").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("gmv"))


def stream_daily_gmv(spark: SparkSession, root: str, out_dir: str | None = None, files_per_batch: int | None = None,
                     tz: str = LOCAL_TZ) -> DataFrame:
    """Maintain daily GMV from order lines read as a stream; returns the
    current daily table."""
    base = f"{out_dir or default_output_dir(spark, 'streams', root)}/daily_gmv"
    lines = stream_source(spark, root, "mkt_order_items", files_per_batch)
    daily = daily_gmv_stream(lines, read_table(spark, root, "mkt_orders"), tz)

    def publish(batch: DataFrame, batch_id: int):
        # Complete mode hands over the whole (day-sized) table each batch.
        batch.write.mode("errorifexists").parquet(f"{base}/v={version_token()}")

    _run(daily.writeStream.outputMode("complete").foreachBatch(publish),
         f"{base}_progress")
    return read_latest_version(spark, base, DAILY_GMV_SCHEMA)


REVIEW_KEY = ("review_id", "order_id")
#: Ranges of hashed keys in which kept reviews are stored; a batch rewrites those that it touches.
REVIEW_PARTS = 16


def kept_reviews_stream(reviews: DataFrame) -> DataFrame:
    """Streaming review deduplication: per (review_id, order_id) the row with
    the earliest creation date (NULL last), then earliest answer, then lowest
    score. The aggregate keeps one row per key in the state store and emits a
    key again only when a better row arrives."""
    created = F.col("review_creation_date")
    answered = F.col("review_answer_timestamp")
    row = F.struct("review_score", "review_creation_date", "review_answer_timestamp")
    order = F.struct(created.isNull(), created, answered.isNull(), answered, F.col("review_score"))
    return reviews.groupBy(*REVIEW_KEY).agg(F.min_by(row, order).alias("kept")).select(*REVIEW_KEY, "kept.*")


def upsert_reviews(batch: DataFrame, base: str, parts: int = REVIEW_PARTS) -> DataFrame:
    """Put each row of ``batch`` in place of the stored one with its key, and return table kept_reviews.

    Readers see the table before or after the batch. Repeating a batch changes nothing.
    """
    part = F.format_string("%03d", F.pmod(F.xxhash64(*REVIEW_KEY), F.lit(parts)))
    rows = store(batch.withColumn("part", part), "review-batch")
    merged, touched = merged_parts(rows, rows.select(*REVIEW_KEY), base)
    return publish_parts(batch.sparkSession, "kept_reviews", base, rows.schema, replace_parts(merged, base, touched))


def stream_review_dedupe(spark: SparkSession, root: str, out_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Deduplicate reviews arriving as a stream to one per (review, order).

    Each micro-batch puts the keys whose kept row changed into table kept_reviews,
    which is thus current after every batch.
    """
    base = f"{out_dir or default_output_dir(spark, 'streams', root)}/kept_reviews"
    kept = kept_reviews_stream(stream_source(spark, root, "mkt_reviews", files_per_batch))
    _run(kept.writeStream.outputMode("update").foreachBatch(lambda batch, _: upsert_reviews(batch, base)), f"{base}_progress")
    # Names the table even where no row has arrived yet.
    schema = kept.withColumn("part", F.lit("")).schema
    return publish_parts(spark, "kept_reviews", base, schema, set())
