"""Reading recorded agent answers and flattening their result arrays to cells.

An answer record carries its result as JSON text: an array of objects, column
name to value. Parsing keeps what a relational JSON reader would lose: the
order of keys as written, repeated keys, and numbers exactly as written. It
runs as an Arrow-batched ``mapInPandas`` over the records, one partition at a
time; everything around it (deduplication, joins, grading) is Spark.
"""

from __future__ import annotations

import sys
import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql import types as T

# The Python functions below run inside Spark tasks; shipping them by value
# lets executors run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("question_id", T.LongType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("col_pos", T.IntegerType()),
    T.StructField("col_name", T.StringType()),
    T.StructField("value", T.StringType()),
])


class _Number:
    """A JSON number kept as the text it was written with."""

    __slots__ = ("text",)

    def __init__(self, text):
        self.text = text


class _Object:
    """A JSON object kept as its (key, value) pairs in written order."""

    __slots__ = ("pairs",)

    def __init__(self, pairs):
        self.pairs = pairs


def _plain(value):
    if isinstance(value, _Number):
        return json.loads(value.text)
    if isinstance(value, _Object):
        return {k: _plain(v) for k, v in value.pairs}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


def _text(value):
    """A JSON value as text: strings as they are, numbers as written,
    booleans true/false, null as None, nested values as compact JSON."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, _Number):
        return value.text
    return json.dumps(_plain(value), separators=(",", ":"), ensure_ascii=False)


def _no_constant(name):
    raise ValueError(f"{name} is not JSON")


def parse_result(text):
    """Cells (row_pos, col_pos, col_name, value) of one result array, or []
    when the text is NULL, not valid JSON or not an array of objects."""
    if text is None:
        return []
    try:
        data = json.loads(
            text, object_pairs_hook=_Object, parse_float=_Number, parse_int=_Number, parse_constant=_no_constant,
        )
    except (ValueError, RecursionError):
        return []
    if not isinstance(data, list) or not all(isinstance(obj, _Object) for obj in data):
        return []
    return [
        (row_pos, col_pos, key, _text(value))
        for row_pos, obj in enumerate(data)
        for col_pos, (key, value) in enumerate(obj.pairs)
    ]


def _explode_results(batches):
    for pdf in batches:
        runs, qids, rows, cols, names, values = [], [], [], [], [], []
        for run_id, qid, text in zip(pdf["run_id"], pdf["question_id"], pdf["agent_result"]):
            for r, c, k, v in parse_result(None if pd.isna(text) else text):
                runs.append(run_id)
                qids.append(qid)
                rows.append(r)
                cols.append(c)
                names.append(k)
                values.append(v)
        yield pd.DataFrame({
            "run_id": pd.Series(runs, dtype="object"),
            "question_id": pd.Series(qids, dtype="int64"),
            "row_pos": pd.Series(rows, dtype="int32"),
            "col_pos": pd.Series(cols, dtype="int32"),
            "col_name": pd.Series(names, dtype="object"),
            "value": pd.Series(values, dtype="object"),
        })


def answer_records(answers: DataFrame) -> DataFrame:
    """One record per (run_id, question_id), the question id being trimmed text
    read as bigint. Records whose id is no whole number are left out. Of several
    records the latest counts; at equal times that with the smallest stored id."""
    whole = F.trim(F.col("question_id")).try_cast("bigint")
    latest = Window.partitionBy("run_id", "_id").orderBy(F.col("timestamp").desc_nulls_last(), "question_id")
    picked = answers.withColumn("_id", whole).filter("_id is not null").withColumn(
        "_nth", F.row_number().over(latest)).filter("_nth = 1")
    fields = [c for c in answers.columns if c not in ("run_id", "question_id")]
    return picked.select("run_id", F.col("_id").alias("question_id"), *fields)


def flatten_results(records: DataFrame) -> DataFrame:
    """One row per cell of each record's agent_result."""
    return records.select("run_id", "question_id", "agent_result").mapInPandas(_explode_results, CELL_SCHEMA)
