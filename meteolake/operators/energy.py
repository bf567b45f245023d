"""Energy and storage estimates: solar energy from sun height and clouds, and the store that wind power needs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from meteolake.operators.reports import hourly_wind_power

# Clear-sky power on level ground, W/m2: CLEAR_SKY * s * exp(-HAZE / s) for the sine s of the sun's height.
CLEAR_SKY = 1098.0
HAZE = 0.057
LEAST_SUN = 0.01
# Power under cloud share c is reduced by the factor 1 - CLOUD_LOSS * c ** CLOUD_POWER.
CLOUD_LOSS = 0.75
CLOUD_POWER = 3.4


def clear_sky_power(lat: Column, lon: Column, date: Column, hour: Column) -> Column:
    """Solar power in W/m2 without clouds at the middle of a UTC hour, 0 while the sun is down."""
    tilt = F.radians(23.45 * F.sin(2 * math.pi * (284 + F.dayofyear(date)) / 365))
    turn = F.radians(15 * (hour - 11.5) + lon)
    s = F.sin(F.radians(lat)) * F.sin(tilt) + F.cos(F.radians(lat)) * F.cos(tilt) * F.cos(turn)
    return F.when(s > LEAST_SUN, CLEAR_SKY * s * F.exp(-HAZE / s)).otherwise(F.when(s.isNotNull(), 0.0))


def solar_energy_yield(silver: DataFrame, stations: DataFrame) -> DataFrame:
    """Monthly solar energy per square metre of each city, estimated for the full month from the hours with known clouds.

    Rows of one hour count with their mean cloud cover, so extra readings change
    nothing. A city without coordinates in ``stations`` has no row; of several
    stations with one name the smallest station_id counts.
    """
    place = stations.groupBy("city").agg(F.min_by(F.struct("lat", "lon"), "station_id").alias("place")).select("city", "place.lat", "place.lon")
    month = ["city", "event_year", "event_month"]
    hourly = silver.where("clouds_pct between 0 and 100").groupBy(*month, "event_date", "hour").agg((F.avg("clouds_pct") / 100).alias("c"))
    power = clear_sky_power(F.col("lat"), F.col("lon"), F.col("event_date"), F.col("hour"))
    seen = (hourly.join(place, "city").withColumn("clear", power).where("clear > 0").groupBy(*month)
            .agg(F.sum("clear").alias("clear"), F.sum(F.col("clear") * (1 - CLOUD_LOSS * F.pow("c", F.lit(CLOUD_POWER)))).alias("power")))
    # Clear-sky power of every hour of the month, with or without readings.
    first = F.make_date("event_year", "event_month", F.lit(1))
    days = seen.join(place, "city").withColumn("event_date", F.explode(F.sequence(first, F.last_day(first))))
    whole = (days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).groupBy(*month, "clear", "power")
             .agg((F.sum(power) / 1000).alias("clear_kwh_m2")))
    clearness = F.col("power") / F.col("clear")
    return whole.select(*month, "clear_kwh_m2", clearness.alias("clearness"), (F.col("clear_kwh_m2") * clearness).alias("month_kwh_m2"))


def size_wind_storage(silver: DataFrame, demand_share: float = 0.8) -> DataFrame:
    """Per city, the smallest lossless store that starts full and meets a constant demand from wind power.

    Demand is ``demand_share`` of the city's mean power. The worst stretch of
    successive hours with a power is where the shortfall summed from the start
    rises most above an earlier value. One window holds a city's hours, about
    8,800 a year however many readings there are.
    """
    hours = hourly_wind_power(silver).select("city", "slot", "power")
    city = Window.partitionBy("city")
    upto = city.orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    drawn = hours.withColumn("demand", demand_share * F.avg("power").over(city))
    summed = drawn.withColumn("total", F.sum(F.col("demand") - F.col("power")).over(upto))
    before = F.least(F.lit(0.0), F.min(F.col("total") - (F.col("demand") - F.col("power"))).over(upto))
    worst = summed.withColumn("short", F.col("total") - before).groupBy("city").agg(
        F.count(F.lit(1)).alias("hours"), F.max("demand").alias("demand_w_m2"), F.max(F.struct("short", (-F.col("slot")).alias("slot"))).alias("w"))
    needed = F.greatest(F.col("w.short"), F.lit(0.0))
    return worst.select("city", "hours", "demand_w_m2", needed.alias("storage_wh_m2"),
                        F.try_divide(needed, F.col("demand_w_m2")).alias("backup_hours"),
                        F.when(needed > 0, F.timestamp_seconds(-F.col("w.slot") * 3600)).alias("lowest_hour"))
