"""Column profiles: how many rows a table has and how far each column is filled."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profiles(tables: dict[str, DataFrame],
                    more: dict[str, Callable[[T.StructField], Column]] | None = None) -> DataFrame:
    """One row per column of each table: table_name, column_name, position (from 1),
    row_count, filled (non-NULL values) and the aggregates in ``more``, each a
    function of the column's field. Every table is scanned once."""

    def profile(name: str, df: DataFrame) -> DataFrame:
        rows = [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"), F.count(F.lit(1)).alias("row_count"),
                F.count(field.name).alias("filled"),
                *(measure(field).alias(label) for label, measure in (more or {}).items()),
            )
            for position, field in enumerate(df.schema.fields, 1)
        ]
        return df.agg(F.array(*rows).alias("columns")).select(F.inline("columns"))

    return reduce(DataFrame.unionByName, [profile(name, df) for name, df in tables.items()])
