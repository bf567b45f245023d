"""Hand-computed cases for formulas, boundaries and schema variants, on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row, functions as F

from meteolake import schemas
from meteolake.functions.keys import md5_key, text_key
from meteolake.functions.scaling import unit_scaled
from meteolake.functions.timecols import local_parts, utc_parts
from meteolake.operators import marts, reports

# A made-up history record: 2024-03-05 17:00 UTC at a station five hours behind UTC.
RECORD = {
    "manual_prefix": "hist_test", "ingest_date": dt.date(2024, 3, 6), "file_name": "h1.json",
    "dt": 1709658000, "dt_iso": None, "timezone": -18000, "city_name": " test city ", "lat": 11.54, "lon": -72.92,
    "coord": None,
    "main": {"temp": 15.0, "feels_like": 14.2, "temp_min": None, "temp_max": None, "pressure": 1013, "humidity": 60},
    "wind": {"speed": 10.0, "deg": 70, "gust": None}, "clouds": {"all": 25},
    "rain": {"1h": 0.5, "3h": None}, "snow": None,
    "weather": [{"id": 500, "main": "Rain", "description": "lluvia ligera", "icon": None}],
    "visibility": None,
}
# A made-up one-station registry for the test.
STATIONS = [(1, "Riohacha", "owapi_rio", "hist_test", 11.54, -72.92, -18000)]


def _history(spark, rows):
    return spark.createDataFrame(rows, schemas.HISTORY_RECORD)


def _stations(spark):
    return spark.createDataFrame(STATIONS, schemas.STATIONS)


@pytest.mark.parametrize("hour,flag", [(6, 0), (7, 1), (19, 1), (20, 0)])
def test_daylight_boundaries(spark, hour, flag):
    df = spark.createDataFrame([(hour * 3600 + 59, 0)], "dt long, tz long")
    lp = local_parts(F.col("dt"), F.col("tz"))
    got = df.select(lp["local_hour"].alias("h"), lp["is_daylight"].alias("d")).first()
    assert (got.h, got.d) == (hour, flag)


def test_time_parts_ignore_session_zone_and_null_offset(spark):
    df = spark.createDataFrame([(-1, None), (None, 3600)], "dt long, tz long")
    u, lp = utc_parts(F.col("dt")), local_parts(F.col("dt"), F.col("tz"))
    rows = df.select(u["event_date"].alias("d"), u["hour"].alias("h"), lp["timezone_off"].alias("o"),
                     lp["local_hour"].alias("lh"), lp["is_daylight"].alias("day")).collect()
    assert (rows[0].d, rows[0].h, rows[0].o, rows[0].lh) == (dt.date(1969, 12, 31), 23, 0, 23)
    assert (rows[1].d, rows[1].h, rows[1].o, rows[1].lh, rows[1].day) == (None, None, 3600, None, None)


def test_half_hour_offset(spark):
    df = spark.createDataFrame([(1709658000, 19800)], "dt long, tz long")
    lp = local_parts(F.col("dt"), F.col("tz"))
    assert df.select(lp["local_hour"]).first()[0] == 22


def test_keys_depend_on_exact_text(spark):
    df = spark.createDataFrame([("Riohacha",), ("riohacha",), (" Riohacha",), ("Riohácha",)], "c string")
    keys = [r[0] for r in df.select(md5_key(F.col("c"))).collect()]
    assert keys[0] == 803493793082940553 == text_key("Riohacha")
    assert len(set(keys)) == 4 and all(0 <= k < 2 ** 60 for k in keys)


def test_normalize_guard_and_clamp(spark):
    df = spark.createDataFrame([(5.0,), (15.0,), (25.0,), (None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(unit_scaled(F.col("x"), F.lit(10.0), F.lit(20.0))).collect()]
    assert got == [0.0, 0.5, 1.0, 0.0, 0.0]


def _daily(spark, rows):
    """Enriched daily rows from (city, date, rps_day, max_temp, min_temp)."""
    out = []
    for city, d, rps, hi, lo in rows:
        out.append(Row(city_key=text_key(city), date_key=d.year * 10000 + d.month * 100 + d.day,
                       event_year=d.year, event_month=d.month, event_date=d, hours_observed=24,
                       solar_idx_day=0.1, wind_idx_day=0.1, rps_day=rps, precip_1d_sum=0.0, hours_daylight=13,
                       avg_clouds=1.0, avg_humidity=1.0, max_temp=hi, min_temp=lo, pct_sunny_hours=0.0,
                       pct_windy_hours=0.0, city_name=city, date=d, year=d.year, month=d.month, day=d.day))
    return spark.createDataFrame(out, schemas.ENRICHED_DAILY)


def test_day_vs_last_year_cases(spark):
    today, last = dt.date(2025, 2, 10), dt.date(2024, 2, 10)
    rows = [("A", today, 0.3, 1.0, 0.0), ("A", last, 0.4, 1.0, 0.0),
            ("B", today, 0.3, 1.0, 0.0), ("B", last, 0.0, 1.0, 0.0),
            ("C", today, 0.3, 1.0, 0.0)]
    got = {r.city_name: r for r in marts.day_vs_last_year(_daily(spark, rows), today).collect()}
    assert got["A"].diff_abs == pytest.approx(-0.1) and got["A"].diff_pct == pytest.approx(-25.0)
    assert got["B"].diff_abs == pytest.approx(0.3) and got["B"].diff_pct is None
    assert got["C"].diff_abs is None and got["C"].diff_pct is None
    assert got["A"].date == today


def test_leap_day_compares_with_28_february(spark):
    rows = [("A", dt.date(2024, 2, 29), 0.5, 1.0, 0.0), ("A", dt.date(2023, 2, 28), 0.25, 1.0, 0.0)]
    got = marts.day_vs_last_year(_daily(spark, rows), "2024-02-29").first()
    assert got.rps_last_year == 0.25


def test_coldest_days_ties_and_nulls(spark):
    m = [dt.date(2024, 1, d) for d in range(1, 8)]
    rows = [("A", m[0], 0.1, 5.0, None), ("A", m[1], 0.1, 5.0, -3.0), ("A", m[2], 0.1, 5.0, -3.0),
            ("A", m[3], 0.1, 5.0, 1.0), ("A", m[4], 0.1, 5.0, 2.0), ("A", m[5], 0.1, 5.0, 3.0),
            ("A", m[6], 0.1, 5.0, 4.0)]
    got = [r.date for r in marts.coldest_days(_daily(spark, rows), k=5).orderBy("min_temp", "date").collect()]
    assert got == [m[1], m[2], m[3], m[4], m[5]]
    few = marts.coldest_days(_daily(spark, rows[:2]), k=5).collect()
    assert len(few) == 2


def test_top_days_plan_uses_group_limit(spark):
    rows = [("A", dt.date(2024, 1, d), d / 10, 1.0, 0.0) for d in range(1, 9)]
    plan = marts.best_days(_daily(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_single_month_has_null_deviation(spark):
    df = spark.createDataFrame([("A", 2024, 1, 12, 0.4)], "city_name string, year int, month int, local_hour int, solar_idx_mean double")
    r = reports.solar_hour_variability(df).first()
    assert r.solar_std is None and r.band_low is None and r.solar_mean == 0.4


def test_peak_hour_earliest_on_ties(spark):
    solar = spark.createDataFrame([("A", 2024, 1, 10, 0.5), ("A", 2024, 1, 11, 0.5), ("A", 2024, 1, 12, 0.1)],
                                  "city_name string, year int, month int, local_hour int, solar_idx_mean double")
    wind = spark.createDataFrame([("A", 2024, 1, 3, 0.2), ("B", 2024, 1, 4, 0.3)],
                                 "city_name string, year int, month int, local_hour int, wind_idx_mean double")
    got = {(r.city_name, r.measure): (r.peak_hour, r.peak_value) for r in reports.peak_hour(solar, wind).collect()}
    assert got == {("A", "solar"): (10, 0.5), ("A", "wind"): (3, 0.2), ("B", "wind"): (4, 0.3)}


def test_low_output_spells_cross_months_and_end_at_gaps(spark):
    days = [("A", "2024-01-31", 0.1), ("A", "2024-02-01", 0.0), ("A", "2024-02-03", 0.1), ("A", "2024-02-04", 0.15), ("B", "2024-02-01", None)]
    daily = spark.createDataFrame(days, "city_name string, date string, rps_day double").withColumn("date", F.to_date("date"))
    got = sorted((str(r.start_date), str(r.end_date), r.days, r.rps_mean) for r in reports.low_output_spells(daily).collect())
    assert got == [("2024-01-31", "2024-02-01", 2, 0.05), ("2024-02-03", "2024-02-03", 1, 0.1)]
