"""What the largest values of each group add up to, without ranking any group whole.

Values are counted in narrow ranges first. A range above the cut-off counts as a
whole; only the range in which the cut-off lies is looked at value by value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges per doubling of the value. One range then holds values within about 1 % of each other.
RANGES_PER_DOUBLING = 64


def value_range(value: Column) -> Column:
    """Number of the range that a value falls in; it never falls as the value grows."""
    v = value.cast("double")
    return F.coalesce((F.signum(v) * F.floor(F.log2(F.abs(v) + 1) * RANGES_PER_DOUBLING)).cast("int"), F.lit(0))


def top_sums(df: DataFrame, value: str, fractions, groups: tuple[str, ...] = (), also: tuple[str, ...] = ()) -> DataFrame:
    """Per group its ``rows``, the sums of ``value`` and the ``also`` columns, and for
    the i-th fraction ``top_i``, the sum of the largest floor(rows x fraction) values.

    ``value`` is numeric and not NULL. Which of several equal values are in the top
    doesn't change its sum. Groups may be NULL; an empty table has no groups.
    """
    sums = (value, *also)
    # Rows move once, by group and range; all that follows per range stays where they are.
    # Structs compare NULL groups as equal, so the join below needs no other keys.
    place = F.struct(*groups, value_range(F.col(value)).alias("_range"))
    # As one array the sums stay together, so all readers find the same shuffled rows.
    moved = df.select(place.alias("_place"), F.array(*sums).alias("_sums")).repartition("_place")
    each = moved.select("_place", *(F.col("_sums")[i].cast(df.schema[c].dataType).alias(c) for i, c in enumerate(sums))).groupBy("_place", F.col(value).alias("_value")).agg(
        F.count(F.lit(1)).alias("rows"), *(F.sum(c).alias(c) for c in sums))
    # A group has a few thousand ranges at most, however many rows it has.
    downward = Window.partitionBy(*groups).orderBy(F.desc("_range"))
    ranges = each.groupBy("_place").agg(F.sum("rows").alias("rows"), *(F.sum(c).alias(c) for c in sums)).select("*", "_place.*")
    ranges = ranges.withColumn("_end", F.sum("rows").over(downward)).withColumn("_n", F.sum("rows").over(Window.partitionBy(*groups)))
    tops = [F.floor(F.col("_n").cast("decimal(20,0)") * F.lit(Decimal(str(f)))).cast("bigint") for f in fractions]
    ranges = ranges.withColumn("_tops", F.array(*tops)).withColumn("_start", F.col("_end") - F.col("rows"))
    ranges = ranges.withColumn("_cut", F.exists("_tops", lambda k: (F.col("_start") < k) & (k < F.col("_end"))))

    def taken(amount):
        return [amount(F.col("_tops")[i]).alias(f"top_{i}") for i in range(len(fractions))]

    whole = ranges.filter(~F.col("_cut")).select(
        *groups, "rows", *sums, *taken(lambda k: F.when(F.col("_end") <= k, F.col(value))))
    # Cut ranges bring all their sums from here, so both halves read the same shuffled rows.
    cuts = ranges.filter("_cut").select(F.col("_place").alias("_cut_place"), "_tops", "_start")
    within = Window.partitionBy("_place").orderBy(F.desc("_value"))
    inside = each.join(cuts, F.col("_place") == F.col("_cut_place")).withColumn(
        "_before", F.col("_start") + F.sum("rows").over(within) - F.col("rows"))
    share = lambda k: F.greatest(F.lit(0), F.least("rows", k - F.col("_before")))
    inside = inside.select(*(F.col("_place")[g].alias(g) for g in groups), "rows", *sums, *taken(lambda k: F.col("_value") * share(k)))
    return whole.unionByName(inside).groupBy(*groups).agg(
        *(F.sum(c).alias(c) for c in ("rows", *sums)),
        *(F.coalesce(F.sum(f"top_{i}"), F.lit(0)).alias(f"top_{i}") for i in range(len(fractions))))
