"""Report queries over the marts: profiles, peaks, variability, month series and extremes.

Means here are unweighted means of mart rows (a mean of hourly or monthly
means), as the charts they feed are drawn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from meteolake import schemas


def solar_hour_pivot(solar_hours: DataFrame, cities: Sequence[str] | None = None,
                     year: int | None = None, month: int | None = None) -> DataFrame:
    """Mean solar score by local hour, one column per city; one month or all months."""
    df = solar_hours
    if year is not None:
        df = df.where(F.col("year") == year)
    if month is not None:
        df = df.where(F.col("month") == month)
    if not cities:  # one column each, so the list is as short as a table is wide
        cities = [r["city_name"] for r in df.select("city_name").distinct().orderBy("city_name").collect()]
    return df.groupBy("local_hour").pivot("city_name", list(cities)).agg(F.avg("solar_idx_mean")).orderBy("local_hour")


def hour_profile(mart: DataFrame, value: str) -> DataFrame:
    """(city_name, local_hour, value): unweighted mean of a mart measure over its months."""
    return mart.groupBy("city_name", "local_hour").agg(F.avg(value).alias("value"))


def peak_hour(solar_hours: DataFrame, wind_hours: DataFrame) -> DataFrame:
    """Per city and measure, the local hour with the greatest profile value; earliest hour on ties."""
    def peaks(profile: DataFrame, measure: str) -> DataFrame:
        best = profile.groupBy("city_name").agg(
            F.max(F.struct(F.col("value"), (-F.col("local_hour")).alias("neg_hour"))).alias("_b"))
        return best.select("city_name", F.lit(measure).alias("measure"),
                           (-F.col("_b.neg_hour")).cast("int").alias("peak_hour"),
                           F.col("_b.value").alias("peak_value"))
    return peaks(hour_profile(solar_hours, "solar_idx_mean"), "solar").unionByName(
        peaks(hour_profile(wind_hours, "wind_idx_mean"), "wind"))


def solar_hour_variability(solar_hours: DataFrame) -> DataFrame:
    """Per city and hour, mean and sample deviation of the monthly solar score, with a one-deviation band."""
    out = solar_hours.groupBy("city_name", "local_hour").agg(
        F.avg("solar_idx_mean").alias("solar_mean"),
        F.stddev_samp("solar_idx_mean").alias("solar_std"))
    return out.withColumns({
        "band_low": F.col("solar_mean") - F.col("solar_std"),
        "band_high": F.col("solar_mean") + F.col("solar_std"),
    })


def year_month(year: str = "year", month: str = "month"):
    return F.format_string("%04d-%02d", F.col(year), F.col(month))


def solar_by_month(solar_hours: DataFrame) -> DataFrame:
    """Mean of hourly solar means per city-month, labelled YYYY-MM."""
    out = solar_hours.groupBy("city_name", "year", "month").agg(F.avg("solar_idx_mean").alias("solar_idx_mean"))
    return out.select("city_name", "year", "month", year_month().alias("year_month"), "solar_idx_mean")


def wind_hour_profile(wind_hours: DataFrame) -> DataFrame:
    """Mean wind score and power per city and local hour across months."""
    return wind_hours.groupBy("city_name", "local_hour").agg(
        F.avg("wind_idx_mean").alias("wind_idx_mean"),
        F.avg("wind_power_wm2_mean").alias("wind_power_wm2_mean"))


def wind_by_month(wind_hours: DataFrame) -> DataFrame:
    """Mean wind score and power per city-month, dated by the first of the month."""
    out = wind_hours.groupBy("city_name", "year", "month").agg(
        F.avg("wind_idx_mean").alias("wind_idx_mean"),
        F.avg("wind_power_wm2_mean").alias("wind_power_wm2_mean"))
    return out.select("city_name", "year", "month",
                      F.make_date("year", "month", F.lit(1)).alias("month_start"),
                      "wind_idx_mean", "wind_power_wm2_mean")


def score_delta_by_month(by_condition: DataFrame) -> DataFrame:
    """Mean % gap across conditions per city and YYYY-MM, in month order."""
    out = by_condition.groupBy("city_name", year_month().alias("year_month")).agg(
        F.avg("rps_delta_pct").alias("rps_delta_pct_mean"))
    return out.orderBy("city_name", "year_month")


def tagged_extremes(**rankings: DataFrame) -> DataFrame:
    """Stack rankings with a ``type`` column naming their source; duplicates are kept."""
    out = None
    for tag, df in rankings.items():
        t = df.select(*schemas.ENRICHED_COLUMNS, F.lit(tag).alias("type"))
        out = t if out is None else out.unionByName(t)
    return out


def best_worst_summary(tagged: DataFrame) -> DataFrame:
    """Mean daily score of each city's best and worst days."""
    return (tagged.where(F.col("type").isin("best", "worst"))
                  .groupBy("city_name", "type").agg(F.avg("rps_day").alias("rps_day_mean")))


def _global_top(df: DataFrame, measure: str, descending: bool, tag: str, n: int) -> DataFrame:
    key = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()
    top = df.orderBy(key, F.col("date").asc_nulls_last(), F.col("city_name").asc_nulls_last()).limit(n)
    return top.select("city_name", "date", F.lit(tag).alias("type"), F.col(measure).alias("temp"))


def global_temperature_extremes(hottest: DataFrame, coldest: DataFrame, n: int = 5) -> DataFrame:
    """The n hottest and n coldest ranked days across all cities, with a common temp column."""
    return _global_top(hottest, "max_temp", True, "hot", n).unionByName(
        _global_top(coldest, "min_temp", False, "cold", n))


def extreme_temperature_by_city(extremes: DataFrame) -> DataFrame:
    """Mean temperature of each city's entries among the global extremes."""
    return extremes.groupBy("city_name", "type").agg(F.avg("temp").alias("temp_mean"))


def monthly_temperature_extremes(hottest: DataFrame, coldest: DataFrame) -> DataFrame:
    """Per city-month, the highest ranked max_temp ('hot') and lowest ranked min_temp ('cold')."""
    keys = ["city_name", "year", "month"]
    hot = hottest.groupBy(*keys).agg(F.max("max_temp").alias("max_temp")).select(
        *keys, F.lit("hot").alias("type"), "max_temp", F.lit(None).cast("double").alias("min_temp"))
    cold = coldest.groupBy(*keys).agg(F.min("min_temp").alias("min_temp")).select(
        *keys, F.lit("cold").alias("type"), F.lit(None).cast("double").alias("max_temp"), "min_temp")
    return hot.unionByName(cold)


def seasonal_temperature_extremes(monthly: DataFrame) -> DataFrame:
    """Monthly extremes averaged over years per city, calendar month and type."""
    value = F.when(F.col("type") == "hot", F.col("max_temp")).otherwise(F.col("min_temp"))
    return monthly.groupBy("city_name", "month", "type").agg(F.avg(value).alias("temp"))


def monthly_renewable_ranking(daily: DataFrame) -> DataFrame:
    """Cities ranked by mean daily renewable score within each year-month.

    rank 1 is the best site of the month; equal means share a rank and the
    next rank skips (standard competition ranking). The ranking window holds
    one row per city and month, so its size follows the number of stations.
    """
    means = daily.groupBy("year", "month", "city_name").agg(
        F.avg("rps_day").alias("rps_day_mean"), F.count(F.lit(1)).alias("days"))
    w = Window.partitionBy("year", "month").orderBy(F.col("rps_day_mean").desc_nulls_last())
    return means.select("year", "month", year_month().alias("year_month"), "city_name", "rps_day_mean", "days",
                        F.rank().over(w).alias("rank"))


# ---------------------------------------------------------------- wind and storage planning
def wind_rose(silver: DataFrame) -> DataFrame:
    """Per city, how often and how strongly the wind blows from each of 16 directions, by speed class.

    Sector 0 is centred on north and sectors run clockwise. Rows without a
    direction or speed are left out; the shares of a city add up to 1.
    """
    sector = F.pmod(F.floor((F.col("wind_deg") + 11.25) / 22.5), F.lit(16)).cast("int")
    rows = silver.where("wind_deg is not null and wind_speed is not null")
    counted = rows.groupBy("city", sector.alias("sector"), "wind_bin").agg(
        F.count(F.lit(1)).alias("observations"), F.avg("wind_power_wm2").alias("wind_power_wm2_mean"))
    share = F.col("observations") / F.sum("observations").over(Window.partitionBy("city"))
    return counted.select("city", "sector", "wind_bin", "observations", share.alias("share"), "wind_power_wm2_mean")


def hourly_wind_power(silver: DataFrame) -> DataFrame:
    """(city, event_year, event_month, slot, power): mean wind power of each hour with a reading of it; slot counts hours since 1970."""
    known = silver.where("wind_power_wm2 is not null and not isnan(wind_power_wm2)")
    return known.groupBy("city", "event_year", "event_month", F.floor(F.unix_seconds("event_ts") / 3600).alias("slot")).agg(
        F.avg("wind_power_wm2").alias("power"))


def wind_energy_yield(silver: DataFrame) -> DataFrame:
    """Monthly wind energy per square metre of each city, estimated for the full month from the hours covered.

    An hour counts with the mean of its readings, so extra readings add no energy.
    """
    hourly = hourly_wind_power(silver)
    month = hourly.groupBy("city", "event_year", "event_month").agg(
        F.count(F.lit(1)).alias("hours"), (F.sum("power") / 1000).alias("measured_kwh_m2"))
    in_month = F.dayofmonth(F.last_day(F.make_date("event_year", "event_month", F.lit(1)))) * 24
    return month.withColumn("coverage", F.col("hours") / in_month).withColumn(
        "month_kwh_m2", F.col("measured_kwh_m2") / F.col("coverage"))


def low_output_spells(daily: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Runs of consecutive days on which a city's renewable score stays below ``threshold``.

    A day without observations ends a run; the end of a month or year does not.
    """
    low = daily.where(F.col("rps_day") < threshold).select("city_name", "date", "rps_day")
    place = F.row_number().over(Window.partitionBy("city_name").orderBy("date"))
    # Date minus place is the same for all days of a run.
    return low.withColumn("run", F.date_sub("date", place)).groupBy("city_name", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"), F.avg("rps_day").alias("rps_mean")).drop("run")
