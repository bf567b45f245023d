"""Questions answered over a folder of lake tables, one function per question.

Each function takes a ``SparkSession`` and the folder holding the tables as
``<name>.parquet`` (``stations``, ``history_records``, ``api_snapshots``,
``observations``, ``reading_messages``) and returns a lazy DataFrame; nothing
is written. Bronze questions read the landed records as they are; gold and mart
questions read the stored silver observations and rebuild the star schema from
them in memory, so every answer scales with the tables it reads.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from meteolake import schemas
from meteolake.functions.physics import air_density as density_expr
from meteolake.functions.physics import wind_power_density as power_expr
from meteolake.functions.timecols import local_parts, utc_parts
from meteolake.operators import energy, estimates, gold, marts, reconcile, reports, silver
from meteolake.sources.scratch import ensure_checkpoint_dir
from meteolake.streaming import readings


# ---------------------------------------------------------------- table access
def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored silver observations, with the declared schema and column order."""
    path = f"{data_dir.rstrip('/')}/observations.parquet"
    return spark.read.schema(schemas.SILVER).parquet(path).select(*schemas.SILVER_COLUMNS)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "history_records")


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "api_snapshots")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "stations")


# ---------------------------------------------------------------- bronze derivations
def tag_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze record with its registry city, source system and the run time."""
    st = stations(spark, data_dir)
    run_ts = F.current_timestamp()
    h = silver.tag_provenance(history(spark, data_dir), st, "manual_prefix", "manual", run_ts)
    s = silver.tag_provenance(snapshots(spark, data_dir), st, "api_prefix", "airbyte", run_ts)
    cols = ["prefix", "dt", "city", "src_system", "etl_run_ts"]
    return (h.withColumnRenamed("manual_prefix", "prefix").select(*cols)
             .unionByName(s.withColumnRenamed("api_prefix", "prefix").select(*cols)))


def resolve_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """History records' lat/lon: nested coordinate when present, else top-level."""
    h = history(spark, data_dir)
    c = silver.coordinates(h)
    return h.select("file_name", "dt", c["lat"].alias("lat"), c["lon"].alias("lon"))


def flatten_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots' nested measures as typed flat columns."""
    s = snapshots(spark, data_dir)
    m = silver.measurements(s)
    return s.select("_airbyte_raw_id", *[m[c].alias(c) for c in
                    ("temp", "feels_like", "humidity", "pressure", "wind_speed", "wind_deg", "clouds_pct", "uv_index")])


def primary_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """History records' primary weather condition (first list element)."""
    h = history(spark, data_dir)
    c = silver.primary_condition(h)
    return h.select("file_name", "dt", c["weather_main"].alias("weather_main"), c["weather_desc"].alias("weather_desc"))


def hourly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour rain, snow and their sum for every bronze record of both shapes."""
    out = []
    for df, src in ((history(spark, data_dir), "manual"), (snapshots(spark, data_dir), "airbyte")):
        p = silver.precipitation(df)
        out.append(df.select(F.lit(src).alias("src_system"), "dt",
                             *[p[c].alias(c) for c in ("rain_1h", "snow_1h", "precip_1h")]))
    return out[0].unionByName(out[1])


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC instant and calendar parts of each history record."""
    h = history(spark, data_dir)
    u = utc_parts(F.col("dt"))
    return h.select("file_name", "dt", *[v.alias(k) for k, v in u.items()])


def local_time_daylight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-local time, local hour and daylight flag of each history record."""
    h = history(spark, data_dir)
    lp = local_parts(F.col("dt"), F.col("timezone"))
    return h.select("file_name", "dt", *[v.alias(k) for k, v in lp.items()])


def solar_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw solar potential of each snapshot from UV, or daylight cloud cover."""
    s = snapshots(spark, data_dir)
    day = local_parts(F.col("dt"), F.col("timezone"))["is_daylight"]
    sc = silver.solar_columns(F.col("uv_index").cast("double"), F.col("clouds.all"), F.col("is_daylight"))
    return s.select("_airbyte_raw_id", "uv_index", "clouds", day.alias("is_daylight")).select(
        "_airbyte_raw_id", "is_daylight", *[v.alias(k) for k, v in sc.items()])


def air_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moist-air density of each history record."""
    h = history(spark, data_dir)
    p, t = F.col("main.pressure").cast("int"), F.col("main.temp").cast("double")
    return h.select("file_name", "dt", p.alias("pressure"), t.alias("temp"), density_expr(p, t).alias("air_density"))


def wind_power_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable wind power per square metre of each history record."""
    h = history(spark, data_dir)
    v = F.col("wind.speed").cast("double")
    rho = density_expr(F.col("main.pressure").cast("int"), F.col("main.temp").cast("double"))
    return h.select("file_name", "dt", v.alias("wind_speed"), rho.alias("air_density")).select(
        "file_name", "dt", "wind_speed", "air_density",
        power_expr(F.col("air_density"), F.col("wind_speed")).alias("wind_power_wm2"))


def bin_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud, wind and humidity bins of each history record."""
    h = history(spark, data_dir)
    c, w, hu = F.col("clouds.all").cast("int"), F.col("wind.speed").cast("double"), F.col("main.humidity").cast("int")
    b = silver.measurement_bins(c, w, hu)
    return h.select("file_name", "dt", c.alias("clouds_pct"), w.alias("wind_speed"), hu.alias("humidity"),
                    *[v.alias(k) for k, v in b.items()])


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history observation per city and instant; the latest upload (then file name) wins."""
    h = history(spark, data_dir).where(F.col("dt").isNotNull())
    lookup = silver.provenance(stations(spark, data_dir), "manual_prefix")
    rows = h.join(lookup, "manual_prefix", "inner").select(
        F.col("_station_city").alias("city"), F.timestamp_seconds("dt").alias("event_ts"),
        "ingest_date", "file_name", F.col("main.temp").cast("double").alias("temp"))
    return silver.keep_latest(rows, ["city", "event_ts"], ["ingest_date", "file_name"],
                              ["ingest_date", "file_name", "temp"])


def normalize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both bronze shapes as deduplicated 36-column silver rows."""
    return silver.normalize_observations(stations(spark, data_dir), history(spark, data_dir),
                                         snapshots(spark, data_dir))


def conform_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised rows projected onto exactly the silver columns, order and types."""
    return silver.conform_silver(normalize_observations(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, rows kept and rows dropped by the silver gate over normalised bronze."""
    return silver.quality_gate_counts(normalize_observations(spark, data_dir))


def merge_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored observations with newly normalised snapshots merged in, new rows winning per key."""
    new = silver.normalize_observations(stations(spark, data_dir), snapshots=snapshots(spark, data_dir))
    keys = silver.snapshots_to_silver_rows(snapshots(spark, data_dir), stations(spark, data_dir), F.current_timestamp())
    return silver.merge_incremental(observations(spark, data_dir), new, keys)


# ---------------------------------------------------------------- gold
def filter_scope(spark: SparkSession, data_dir: str, years=(2024,), months=(6, 7, 8), cities=None) -> DataFrame:
    """Observations restricted to the given years, months and cities."""
    return gold.restrict(observations(spark, data_dir), {"event_year": years, "event_month": months, "city": cities})


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city with its stable 60-bit key."""
    return gold.surrogate_keys(observations(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dim_date(observations(spark, data_dir))


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dim_city(observations(spark, data_dir))


def dim_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dim_weather_condition(observations(spark, data_dir))


def group_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p5/p95 of raw solar potential and wind power per city and calendar month."""
    return gold.group_percentiles(observations(spark, data_dir), exact=True)


def approx_group_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same percentiles from a one-pass sketch with accuracy 250."""
    return gold.group_percentiles(observations(spark, data_dir), exact=False)


def calibration_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.calibration_bounds(group_percentiles(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.score_observations(observations(spark, data_dir))


def robust_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("city", "event_ts", "solar_norm", "wind_norm")


def renewable_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("city", "event_ts", "is_daylight", "solar_norm", "wind_norm", "rps_hour")


def fact_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.fact_hourly(_scored(spark, data_dir))


def fact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.fact_daily(fact_hourly(spark, data_dir))


def enrich_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fact joined to the city and date dimensions."""
    obs = observations(spark, data_dir)
    daily = gold.fact_daily(gold.fact_hourly(gold.score_observations(obs)))
    return gold.enrich_facts(daily, gold.dim_city(obs), gold.dim_date(obs))


# ---------------------------------------------------------------- marts
def _hourly_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.hourly_with_keys(_scored(spark, data_dir))


def _hourly_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.hourly_named(_hourly_keyed(spark, data_dir))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.daily_enriched(_hourly_keyed(spark, data_dir))


def solar_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.solar_by_hour(_hourly_named(spark, data_dir)).orderBy(*marts.PROFILE_KEYS)


def wind_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.wind_by_hour(_hourly_named(spark, data_dir)).orderBy(*marts.PROFILE_KEYS)


def score_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.score_by_condition(_hourly_named(spark, data_dir))


def pick_compare_date(daily: DataFrame, year: int = 2025) -> _dt.date | None:
    """The latest date of ``year`` on which some city also has a row twelve months earlier."""
    a = daily.select("city_name", "date").where(F.year("date") == year)
    b = daily.select("city_name", F.col("date").alias("prev"))
    hit = a.join(b, (a.city_name == b.city_name) & (b.prev == F.add_months(a.date, -12)), "left_semi")
    row = hit.agg(F.max("date").alias("d")).first()
    return row["d"] if row else None


def day_vs_last_year(spark: SparkSession, data_dir: str, compare_date: _dt.date | str | None = None) -> DataFrame:
    """Each city's score on a date against twelve months earlier.

    Without a date, the latest 2025 date with a year-earlier match is used.
    """
    daily = _daily(spark, data_dir)
    d = compare_date or pick_compare_date(daily)
    if d is None:
        return spark.createDataFrame([], "city_name string, date date, rps_today double, rps_last_year double, "
                                         "diff_abs double, diff_pct double")
    return marts.day_vs_last_year(daily, d)


def best_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.best_days(_daily(spark, data_dir))


def worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.worst_days(_daily(spark, data_dir))


def hottest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.hottest_days(_daily(spark, data_dir))


def coldest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.coldest_days(_daily(spark, data_dir))


def best_days_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bronze records straight to the five best days per city-month.

    Calibration needs two passes over the silver rows and scoring a third, so
    the normalised rows are materialised once as a reliable checkpoint under
    the shared checkpoint folder instead of being derived and deduplicated
    three times; no table is written.
    """
    ensure_checkpoint_dir(spark)
    rows = silver.quality_gate(normalize_observations(spark, data_dir)).checkpoint(eager=True)
    keyed = gold.hourly_with_keys(gold.score_observations(rows))
    return marts.best_days(gold.daily_enriched(keyed))


# ---------------------------------------------------------------- reports
def solar_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean solar score by local hour, one column per city, over all months."""
    return reports.solar_hour_pivot(marts.solar_by_hour(_hourly_named(spark, data_dir)))


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _hourly_named(spark, data_dir)
    return reports.peak_hour(marts.solar_by_hour(h), marts.wind_by_hour(h))


def solar_hour_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.solar_hour_variability(marts.solar_by_hour(_hourly_named(spark, data_dir)))


def solar_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.solar_by_month(marts.solar_by_hour(_hourly_named(spark, data_dir)))


def wind_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wind_hour_profile(marts.wind_by_hour(_hourly_named(spark, data_dir)))


def wind_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wind_by_month(marts.wind_by_hour(_hourly_named(spark, data_dir)))


def score_delta_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_delta_by_month(marts.score_by_condition(_hourly_named(spark, data_dir)))


def _rankings(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    daily = _daily(spark, data_dir)
    return {"best": marts.best_days(daily), "worst": marts.worst_days(daily),
            "hot": marts.hottest_days(daily), "cold": marts.coldest_days(daily)}


def tagged_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tagged_extremes(**_rankings(spark, data_dir))


def best_worst_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _rankings(spark, data_dir)
    return reports.best_worst_summary(reports.tagged_extremes(best=r["best"], worst=r["worst"]))


def global_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _rankings(spark, data_dir)
    return reports.global_temperature_extremes(r["hot"], r["cold"])


def extreme_temperature_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.extreme_temperature_by_city(global_temperature_extremes(spark, data_dir))


def monthly_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _rankings(spark, data_dir)
    return reports.monthly_temperature_extremes(r["hot"], r["cold"])


def seasonal_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seasonal_temperature_extremes(monthly_temperature_extremes(spark, data_dir))


# ---------------------------------------------------------------- readings
def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot as a ten-field reading message and its JSON text."""
    return readings.encode_readings(snapshots(spark, data_dir))


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message decoded into the ten typed reading fields."""
    return readings.decode_readings(table(spark, data_dir, "reading_messages"))


def date_partition_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings with their observation day as zero-padded strings."""
    return readings.date_partition_readings(decode_readings(spark, data_dir))


def monthly_renewable_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities ranked by mean daily renewable score within each year-month."""
    return reports.monthly_renewable_ranking(_daily(spark, data_dir))


# ---------------------------------------------------------------- lake health
def station_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC month: readings, hours covered, hour coverage of the month,
    readings per covered hour, and rows missing measures, a condition or a UV index.

    Coverage below 1 shows gaps; more than one reading per hour shows irregular
    or repeated readings, which inflate daily counts and sums.
    """
    obs = observations(spark, data_dir)
    hour_slot = F.floor(F.unix_seconds("event_ts") / 3600)
    missing = (F.col("temp").isNull() | F.col("pressure").isNull() | F.col("humidity").isNull()
               | F.col("wind_speed").isNull() | F.col("clouds_pct").isNull())
    uv = F.col("uv_index").isNotNull() & ~F.isnan("uv_index")
    out = obs.groupBy("city", "event_year", "event_month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct(hour_slot).alias("hours_covered"),
        F.count(F.when(missing, 1)).alias("rows_missing_measures"),
        F.count(F.when(F.col("weather_main").isNull(), 1)).alias("rows_missing_condition"),
        F.count(F.when(uv, 1)).alias("rows_with_uv"),
    )
    hours_in_month = F.dayofmonth(F.last_day(F.make_date("event_year", "event_month", F.lit(1)))) * 24
    return out.select(
        "city", "event_year", "event_month", "readings", "hours_covered",
        (F.col("hours_covered") / hours_in_month).alias("hour_coverage"),
        (F.col("readings") / F.col("hours_covered")).alias("readings_per_hour"),
        "rows_missing_measures", "rows_missing_condition", "rows_with_uv")


def upload_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and upload month: files and records uploaded, days between
    observation and upload (min, mean, max), and records already uploaded before.

    A record counts as re-uploaded when the same station and instant arrived
    under an earlier ingest date.
    """
    h = history(spark, data_dir).where(F.col("dt").isNotNull())
    lookup = silver.provenance(stations(spark, data_dir), "manual_prefix")
    rows = h.join(lookup, "manual_prefix", "left").select(
        "manual_prefix", F.col("_station_city").alias("city"), "ingest_date", "file_name", "dt")
    first = F.min("ingest_date").over(Window.partitionBy("manual_prefix", "dt"))
    late = F.datediff(F.col("ingest_date"), F.date_from_unix_date(F.floor(F.col("dt") / 86400).cast("int")))
    return rows.withColumn("first_ingest", first).groupBy("manual_prefix", "city", F.year("ingest_date").alias("upload_year"),
                     F.month("ingest_date").alias("upload_month")).agg(
        F.countDistinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("records"),
        F.min(late).alias("min_lateness_days"),
        F.avg(late).alias("avg_lateness_days"),
        F.max(late).alias("max_lateness_days"),
        F.count(F.when(F.col("ingest_date") > F.col("first_ingest"), 1)).alias("reuploaded_records"),
    )


def reading_stream_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and observation day: readings archived, distinct instants, and the share that came over a day late."""
    return readings.reading_freshness(table(spark, data_dir, "reading_messages"), stations(spark, data_dir))


# ---------------------------------------------------------------- wind and storage planning
def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and mean power of the wind by direction and speed class at every city."""
    return reports.wind_rose(observations(spark, data_dir))


def wind_energy_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated wind energy per square metre of each city and month."""
    return reports.wind_energy_yield(observations(spark, data_dir))


def low_output_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days with a low renewable score, per city."""
    return reports.low_output_spells(_daily(spark, data_dir))


def solar_energy_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated solar energy per square metre of each city and month."""
    return energy.solar_energy_yield(observations(spark, data_dir), stations(spark, data_dir))


def size_wind_storage(spark: SparkSession, data_dir: str, demand_share: float = 0.8) -> DataFrame:
    """The energy store that lets each city's wind power meet a constant demand."""
    return energy.size_wind_storage(observations(spark, data_dir), demand_share)


# ---------------------------------------------------------------- estimates and comparisons
def estimate_uv_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known and estimated UV index of every observation."""
    return estimates.estimate_uv_index(observations(spark, data_dir))


def forecast_daily_score(spark: SparkSession, data_dir: str, start: _dt.date | str = "2025-01-01") -> DataFrame:
    """Each city's renewable score as forecast from earlier days, up to the day after its last one."""
    return estimates.forecast_daily_score(_daily(spark, data_dir), start)


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far snapshots and uploaded history differ at nearly the same instant, per city."""
    return reconcile.source_agreement(snapshots(spark, data_dir), history(spark, data_dir), stations(spark, data_dir))


def reconcile_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days on which stored silver and all of bronze differ, and those on which they agree."""
    return reconcile.reconcile_silver(observations(spark, data_dir), history(spark, data_dir), snapshots(spark, data_dir), stations(spark, data_dir))
