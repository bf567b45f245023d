"""Estimates learned from the lake itself: missing UV indices, and the renewable score of the next day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window, functions as F

#: Rows (or days) of weight that a coarser mean has beside a finer one.
SHRINK = 100
#: Days over which a city's recent level is taken, and the weight of the last day in the forecast.
RECENT_DAYS = 28
LAST_DAY_WEIGHT = 0.15
HELD_OUT = "event_day % 5 = 0"


def estimate_uv_index(silver: DataFrame, held_out: str = HELD_OUT) -> DataFrame:
    """(city, event_ts, uv_known, uv_estimate) for every observation.

    The estimate is the mean UV index of known rows by day or by night, refined by
    local hour, calendar month and cloud bin as far as there are rows for it: each
    finer mean is drawn towards the coarser one with the weight of ``SHRINK`` rows.
    Rows for which ``held_out`` holds are not learned from. Where nothing is known
    the estimate is 0. All means together are at most 24 * 12 * 6 rows, which is
    why they are broadcast.
    """
    known = F.when(~F.isnan("uv_index"), F.col("uv_index"))
    keys = ["is_daylight", "local_hour", "event_month", "cloud"]
    rows = silver.select("city", "event_ts", known.alias("uv_known"), *keys[:3], F.coalesce("cloud_bin", F.lit("")).alias("cloud"),
                         F.expr(held_out).alias("held"))
    cells = rows.where("uv_known is not null and not held").groupBy(*keys).agg(F.sum("uv_known").alias("sum"), F.count(F.lit(1)).alias("n"))
    out, above = rows, F.lit(0.0)
    for size in range(1, len(keys) + 1):
        level = cells.groupBy(*keys[:size]).agg(F.sum("sum").alias(f"sum{size}"), F.sum("n").alias(f"n{size}"))
        out = out.join(F.broadcast(level), keys[:size], "left")
        weight = SHRINK if size > 1 else 0
        above = F.coalesce((F.col(f"sum{size}") + weight * above) / (F.col(f"n{size}") + weight), above)
    return out.select("city", "event_ts", "uv_known", F.greatest(above, F.lit(0.0)).alias("uv_estimate"))


def forecast_daily_score(daily: DataFrame, start: _dt.date | str) -> DataFrame:
    """(city_name, date, rps_day, forecast) for each day from ``start`` on, and for the day after each city's last one.

    A forecast blends the city's last score with its mean over the ``RECENT_DAYS``
    before; without any it is the mean score of all cities on all earlier days,
    and 0.5 before the first day of all. Only earlier days enter, so forecasts for
    past days show how good those for the next day are.
    """
    days = daily.select("city_name", "date", F.col("rps_day").cast("double").alias("rps_day"))
    ahead = days.groupBy("city_name").agg(F.date_add(F.max("date"), 1).alias("date")).withColumn("rps_day", F.lit(None).cast("double"))
    rows = days.withColumn("ahead", F.lit(False)).unionByName(ahead.withColumn("ahead", F.lit(True))).withColumn("day", F.unix_date("date"))
    city = Window.partitionBy("city_name").orderBy("day")
    past = city.rowsBetween(Window.unboundedPreceding, -1)
    recent = F.avg("rps_day").over(city.rangeBetween(-RECENT_DAYS, -1))
    own = F.coalesce(recent, F.avg("rps_day").over(past))
    last = F.last("rps_day", ignorenulls=True).over(past)
    # One row for each calendar day, so this window stays small whatever the number of cities.
    everywhere = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = rows.groupBy("day").agg(F.sum("rps_day").alias("s"), F.count("rps_day").alias("n"))
    before = by_day.select("day", F.try_divide(F.sum("s").over(everywhere), F.sum("n").over(everywhere)).alias("all_cities"))
    blended = rows.withColumn("forecast", LAST_DAY_WEIGHT * last + (1 - LAST_DAY_WEIGHT) * own).join(before, "day")
    forecast = F.coalesce("forecast", "all_cities", F.lit(0.5))
    return blended.where((F.col("date") >= F.lit(str(start)).cast("date")) | F.col("ahead")).select(
        "city_name", "date", "rps_day", F.least(F.greatest(forecast, F.lit(0.0)), F.lit(1.0)).alias("forecast"))
