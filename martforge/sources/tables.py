"""Readers for the raw marketplace tables and the grading inputs.

Each table lives at ``{root}/{name}.parquet`` (a file or a directory of
part files). Reads use the declared schema from :mod:`martforge.sources.schemas`;
the stored schema is checked first so that a missing column or a changed
type fails the job instead of silently producing NULLs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.sources.schemas import ALL_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored columns of a table differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema after checking the stored one."""
    declared = schema or ALL_SCHEMAS[name]
    path = table_path(root, name)
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def read_raw_csv(
    spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False, line_sep: str | None = None,
    check_header: bool = False,
) -> DataFrame:
    """Read a raw CSV export with a declared schema.

    Copes with a byte-order mark and CRLF line ends, and with quoted text
    spanning lines when ``multi_line`` is set (which makes each file one split,
    so it is only used for tables with free text such as reviews). Give
    ``line_sep='\\r\\n'`` for CRLF exports to keep CR/LF inside quoted text
    exactly as written. With ``check_header`` a header that lacks a declared
    column, or has them in another order, fails the job.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", not check_header)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    )
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    df = reader.csv(path)
    first = schema.fields[0].name
    # A UTF-8 byte-order mark glued to the first header name is dropped by the
    # CSV reader when a schema is given; strip one from the first value too.
    if isinstance(schema.fields[0].dataType, T.StringType):
        df = df.withColumn(first, F.regexp_replace(F.col(first), "^﻿", ""))
    return df


class Tables:
    """Lazy accessor for the tables under one root folder.

    ``Tables(spark, root).mkt_orders`` reads (and caches the DataFrame handle,
    not the data) the first time it is used. ``frames`` supplies tables that
    are already DataFrames; they take precedence over files.
    """

    def __init__(
        self, spark: SparkSession, root: str, frames: dict[str, DataFrame] | None = None, share: bool = False
    ):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._share = share
        self._shared: dict = {}

    def shared(self, key, build) -> DataFrame:
        """A derived frame used by several parts of one job.

        Normally it is simply built (so filters applied on top still reach the
        scans). When the accessor was made with ``share=True`` (a job running
        many plans over the same base, such as answering every question) it is
        built once and persisted, spilling to disk when memory runs short.
        """
        if not self._share:
            return build()
        if key not in self._shared:
            self._shared[key] = build().persist(StorageLevel.MEMORY_AND_DISK)
        return self._shared[key]

    def release(self) -> None:
        """Drop persisted shared frames."""
        for df in self._shared.values():
            df.unpersist()
        self._shared.clear()

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


# Header of the question-set CSV export, in file order, and the column names
# the question table uses for them.
QUESTION_CSV_COLUMNS = (
    ("id", "id"), ("question", "question"), ("expected_sql", "expected_sql"), ("Category", "category"),
    ("Difficulty", "difficulty"), ("Business Rule Tested", "business_rule_tested"),
)


def read_questions(spark: SparkSession, path: str) -> DataFrame:
    """Read the golden question set, from its table folder or a CSV export."""
    if path.lower().endswith(".csv"):
        schema = T.StructType([
            T.StructField(src, T.LongType() if src == "id" else T.StringType(), True)
            for src, _ in QUESTION_CSV_COLUMNS
        ])
        df = read_raw_csv(spark, path, schema, multi_line=True, check_header=True)
        return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in QUESTION_CSV_COLUMNS])
    return read_table(spark, path, "golden_questions")
