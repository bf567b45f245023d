"""The eight marts: hourly profiles, condition effects, year-over-year and ranked days.

Profiles and condition effects read named hourly rows (``city_name``, UTC
``year`` and ``month``, local hour, scores); comparisons and rankings read the
enriched daily fact. A city-month is (city_name, year, month). Rankings keep
at most k rows per city-month through a per-group row limit, which Spark runs
as a partial top-k before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from meteolake import schemas, settings as S

CITY_MONTH = ["city_name", "year", "month"]
PROFILE_KEYS = CITY_MONTH + ["local_hour"]


def solar_by_hour(hourly: DataFrame) -> DataFrame:
    """Daylight rows: mean solar score, clouds and rain, and days observed per city-month and local hour."""
    return (hourly.where(F.col("is_daylight") == 1)
                  .groupBy(*PROFILE_KEYS)
                  .agg(F.avg("solar_norm").alias("solar_idx_mean"),
                       F.avg("clouds_pct").alias("avg_clouds"),
                       F.avg("precip_1h").alias("precip_1h_mean"),
                       F.countDistinct("date_key").alias("obs_days")))


def wind_by_hour(hourly: DataFrame) -> DataFrame:
    """All rows: mean wind score and wind power per city-month and local hour."""
    return hourly.groupBy(*PROFILE_KEYS).agg(
        F.avg("wind_norm").alias("wind_idx_mean"),
        F.avg("wind_power_wm2").alias("wind_power_wm2_mean"))


def score_by_condition(hourly: DataFrame, min_baseline: float = S.MIN_BASELINE) -> DataFrame:
    """Mean score per city-month and condition, and its % gap from the city-month row mean.

    One aggregate produces sums and counts per condition; the baseline is the
    ratio of their totals over the city-month, so it weighs rows, not conditions.
    """
    per = hourly.groupBy(*CITY_MONTH, F.col("condition_main").alias("weather_main")).agg(
        F.sum("rps_hour").alias("_s"), F.count("rps_hour").alias("_n"))
    w = Window.partitionBy(*CITY_MONTH)
    base = F.try_divide(F.sum("_s").over(w), F.sum("_n").over(w))
    mean = F.try_divide(F.col("_s"), F.col("_n"))
    out = per.select(*CITY_MONTH, "weather_main", mean.alias("rps_mean"), base.alias("rps_baseline"))
    delta = F.when(F.col("rps_baseline").isNull() | (F.abs(F.col("rps_baseline")) < F.lit(min_baseline)),
                   F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * (F.col("rps_mean") - F.col("rps_baseline")) / F.col("rps_baseline"))
    return out.withColumn("rps_delta_pct", delta)


def day_vs_last_year(daily: DataFrame, compare_date: _dt.date | str,
                     min_baseline: float = S.MIN_BASELINE) -> DataFrame:
    """Each city's daily score on a date against the same date twelve months earlier."""
    d = F.to_date(F.lit(str(compare_date)))
    before, now = F.add_months(d, -12), F.col("date") == d
    j = (daily.where(F.col("date").isin(d, before)).groupBy("city_name")
         .agg(F.max(F.when(now, F.col("rps_day"))).alias("rps_today"), F.max(F.when(~now, F.col("rps_day"))).alias("rps_last_year"),
              F.count(F.when(now, 1)).alias("_days")).where("_days > 0"))
    diff = F.col("rps_today") - F.col("rps_last_year")
    pct = F.when(F.col("rps_last_year").isNull() | (F.abs(F.col("rps_last_year")) < F.lit(min_baseline)),
                 F.lit(None).cast("double")).otherwise(F.lit(100.0) * diff / F.col("rps_last_year"))
    return j.select("city_name", d.alias("date"), "rps_today", "rps_last_year",
                    diff.alias("diff_abs"), pct.alias("diff_pct"))


def top_days(daily: DataFrame, measure: str, descending: bool, k: int = S.TOP_K) -> DataFrame:
    """The k days per city-month ranked by a measure; nulls last, ties to the earlier date then city."""
    key: Column = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()
    w = Window.partitionBy(*CITY_MONTH).orderBy(key, F.col("date").asc_nulls_last(),
                                                F.col("city_name").asc_nulls_last())
    return (daily.withColumn("_rank", F.row_number().over(w))
                 .where(F.col("_rank") <= k)
                 .select(*schemas.ENRICHED_COLUMNS))


def best_days(daily: DataFrame, k: int = S.TOP_K) -> DataFrame:
    return top_days(daily, "rps_day", descending=True, k=k)


def worst_days(daily: DataFrame, k: int = S.TOP_K) -> DataFrame:
    return top_days(daily, "rps_day", descending=False, k=k)


def hottest_days(daily: DataFrame, k: int = S.TOP_K) -> DataFrame:
    return top_days(daily, "max_temp", descending=True, k=k)


def coldest_days(daily: DataFrame, k: int = S.TOP_K) -> DataFrame:
    return top_days(daily, "min_temp", descending=False, k=k)
