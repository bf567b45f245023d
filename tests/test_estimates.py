"""Estimates, storage sizes and comparisons: quality on known rows, no leaks from held-out or later rows, hand-made cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.operators import energy, estimates, reconcile
from meteolake.plans import questions


@pytest.fixture(scope="module")
def known(spark, data_root):
    return questions.observations(spark, f"{data_root}/sf0.01")


def test_uv_estimates_beat_the_mean_and_ignore_held_out_rows(spark, known):
    held = F.expr(estimates.HELD_OUT)
    got = estimates.estimate_uv_index(known)
    assert got.count() == known.count() and got.where("uv_estimate is null or isnan(uv_estimate) or uv_estimate < 0").isEmpty()
    mean = known.where(~held & ~F.isnan("uv_index")).agg(F.avg("uv_index")).first()[0]
    rows = got.join(known.where(held).select("city", "event_ts"), ["city", "event_ts"]).where("uv_known is not null")
    ours, plain = rows.agg(F.sqrt(F.avg((F.col("uv_known") - F.col("uv_estimate")) ** 2)), F.sqrt(F.avg((F.col("uv_known") - mean) ** 2))).first()
    assert ours <= 0.8 * plain
    changed = estimates.estimate_uv_index(known.withColumn("uv_index", F.when(held, 99.0).otherwise(F.col("uv_index"))))
    assert changed.select("city", "event_ts", "uv_estimate").exceptAll(got.select("city", "event_ts", "uv_estimate")).isEmpty()
    nothing = estimates.estimate_uv_index(known.limit(9).withColumn("uv_index", F.lit(float("nan"))))
    assert {tuple(r) for r in nothing.select("uv_known", "uv_estimate").collect()} == {(None, 0.0)}


def test_forecasts_beat_persistence_and_see_no_later_day(spark, data_root):
    daily = questions._daily(spark, f"{data_root}/sf0.01").select("city_name", "date", "rps_day").cache()
    got = estimates.forecast_daily_score(daily, "2025-01-01")
    before = daily.select("city_name", F.date_add("date", 1).alias("date"), F.col("rps_day").alias("before"))
    ours, plain = got.join(before, ["city_name", "date"]).where("rps_day is not null").agg(
        F.avg((F.col("rps_day") - F.col("forecast")) ** 2), F.avg((F.col("rps_day") - F.col("before")) ** 2)).first()
    assert ours <= 0.81 * plain
    day = daily.where("date > '2025-03-01'").agg(F.min("date")).first()[0]
    later = daily.withColumn("rps_day", F.when(F.col("date") >= day, F.lit(1.0)).otherwise(F.col("rps_day")))
    upto = lambda df: {(r.city_name, r.date): round(r.forecast, 12) for r in df.where(F.col("date") <= day).collect()}
    assert upto(estimates.forecast_daily_score(later, "2025-01-01")) == upto(got)


def test_first_forecasts_fall_back_to_other_cities(spark):
    rows = [("a", dt.date(2024, 12, 30), 0.2), ("b", dt.date(2025, 1, 1), 0.6), ("b", dt.date(2025, 1, 2), None)]
    got = {(r[0], str(r[1])): r[3] for r in estimates.forecast_daily_score(spark.createDataFrame(rows, "city_name string, date date, rps_day double"), "2024-12-01").collect()}
    assert got == {("a", "2024-12-30"): 0.5, ("a", "2024-12-31"): pytest.approx(0.2), ("b", "2025-01-01"): pytest.approx(0.2),
                   ("b", "2025-01-02"): pytest.approx(0.6), ("b", "2025-01-03"): pytest.approx(0.6)}


def test_store_covers_the_worst_stretch(spark):
    power = {0: 10.0, 1: 0.0, 2: 4.0, 5: 30.0, 6: 2.0}  # demand: half of the mean 9.2
    rows = [("a", 2024, 1, h, p) for h, p in power.items()] + [("calm", 2024, 1, 0, 0.0), ("a", 2024, 1, 3, None), ("a", 2024, 1, 4, float("nan"))]
    silver = spark.createDataFrame(rows, "city string, event_year int, event_month int, h int, wind_power_wm2 double").withColumn(
        "event_ts", F.timestamp_seconds(F.lit(1704067200) + F.col("h") * 3600))
    got = {r.city: r for r in energy.size_wind_storage(silver, 0.5).withColumn("lowest", F.unix_seconds("lowest_hour")).collect()}
    assert (got["a"].hours, got["a"].lowest) == (5, 1704067200 + 2 * 3600)
    assert (got["a"].demand_w_m2, got["a"].storage_wh_m2) == (pytest.approx(4.6), pytest.approx(4.6 + 0.6))
    assert tuple(got["calm"])[1:6] == (1, 0.0, 0.0, None, None)


def test_any_row_of_the_latest_landing_may_agree(spark):
    stations = spark.createDataFrame([(1, "A", "a", "m", 0.0, 0.0, 0)], schemas.STATIONS)
    history = spark.createDataFrame([("m", dt.date(2024, 1, 2), "f", 1704067200, t) for t in (5.0, 6.0)] + [("m", dt.date(2024, 1, 1), "f", 1704070800, 5.0)],
                                    "manual_prefix string, ingest_date date, file_name string, dt bigint, t double").withColumn("main", F.struct(F.col("t").alias("temp")))
    snapshots = spark.createDataFrame([], "api_prefix string, _airbyte_raw_id string, _airbyte_extracted_at timestamp, dt bigint")
    silver = spark.createDataFrame([("A", 1704067200, 5.0), ("A", 1704070800, 6.0), ("A", 1704074400, None)], "city string, s bigint, temp double").select(
        "city", F.timestamp_seconds("s").alias("event_ts"), "temp", *[F.lit(None).cast("double").alias(c) for c in ("humidity", "pressure", "wind_speed")])
    assert [tuple(r)[2:] for r in reconcile.reconcile_silver(silver, history, snapshots, stations).collect()] == [(2, 3, 0, 1, 1)]
