"""Business rules on hand-made rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martforge.functions.periods import in_local_period
from martforge.plans import questions
from tests.conftest import data_path
from martforge.functions.rules import (
    day_diff, department_of, month_label, quarter_label, region_of, surrogate_key, to_local, zip_prefix,
)


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_region_of_exact_states(spark):
    df = spark.createDataFrame([("SP",), ("XX",), (None,), ("sp",), ("DF",), ("TO",)], "s string")
    got = [r[0] for r in df.select(region_of(F.col("s"))).collect()]
    assert got == ["Southeast", "Unknown", "Unknown", "Unknown", "Central-West", "North"]


def test_zip_prefix_pads_and_cuts(spark):
    df = spark.createDataFrame([(123,), (1234567,), (None,), (1001,)], "z int")
    assert [r[0] for r in df.select(zip_prefix(F.col("z"))).collect()] == ["00123", "12345", None, "01001"]


def test_department_uses_english_names(spark):
    df = spark.createDataFrame(
        [("health_beauty",), ("construction_tools_garden",), ("beleza_saude",), ("uncategorized",), (None,)],
        "c string",
    )
    got = [r[0] for r in df.select(department_of(F.col("c"))).collect()]
    assert got == ["Health & Beauty", "Tools & Construction", "Other", "Other", "Other"]


def test_surrogate_key_separates_null_positions(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "1")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("x"), F.col("y"))).collect()]
    assert keys[0] != keys[1]
    assert keys[2] == "737c191aed52450b9c655083c9971bdd"  # md5('a-1')


def test_local_time_follows_daylight_saving(spark):
    df = spark.createDataFrame(
        [(ts("2018-01-01 02:30:00"),), (ts("2017-07-01 02:30:00"),), (ts("2018-02-01 01:00:00"),)],
        "t timestamp_ntz",
    )
    got = [r[0] for r in df.select(to_local(F.col("t"))).collect()]
    # Summer time (UTC-2) in January 2018, standard time (UTC-3) in July.
    assert got == [ts("2018-01-01 00:30:00"), ts("2017-06-30 23:30:00"), ts("2018-01-31 23:00:00")]


def test_local_rules_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(ts("2017-07-01 02:30:00"),)], "t timestamp_ntz")
    expr = [to_local(F.col("t")).alias("l"), month_label(to_local(F.col("t"))).alias("m"),
            quarter_label(to_local(F.col("t"))).alias("q")]
    before = df.select(*expr).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = df.select(*expr).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert before[0]["m"] == "2017-06" and before[0]["q"] == "2017-Q2"


def test_day_diff_counts_calendar_days(spark):
    df = spark.createDataFrame([(ts("2018-03-01 23:00:00"), ts("2018-03-02 01:00:00"))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(day_diff(F.col("b"), F.col("a"))).first()[0] == 1


def test_local_period_is_half_open_and_exact(spark):
    rows = [(ts("2018-01-01 01:59:59"),), (ts("2018-01-01 02:00:00"),), (ts("2018-04-01 02:59:59"),),
            (ts("2018-04-01 03:00:00"),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(in_local_period(F.col("t"), "2018-01-01", "2018-04-01")).collect()]
    assert got == [False, True, True, False]


def test_week_and_month_jobs_ignore_session_zone(spark):
    root = data_path("sf0.001")
    before = sorted(questions.q15_weekly_gmv(spark, root).collect())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        after = sorted(questions.q15_weekly_gmv(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after and all(r["week"].weekday() == 0 for r in after)


def test_packed_ids_are_short_and_stay_apart(spark):
    from martforge.functions.rules import packed_id, unpacked_id

    # Made up for the test: hex digests, near misses of them, and other texts.
    ids = ["0" * 32, "", "ab" * 16, "AB" * 16, "ab" * 16 + "\n", "ab" * 15, "nobody", "\0" * 16, "é" * 8, None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed_id(F.col("id")).alias("p")).select(
        "*", unpacked_id(F.col("p")).alias("back")).collect()
    assert [r["back"] for r in rows] == ids and len({r["p"] and bytes(r["p"]) for r in rows}) == len(ids)
    assert len(rows[0]["p"]) == len(rows[2]["p"]) == 16
