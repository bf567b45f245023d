"""Declared schemas for every layer of the lake.

Bronze readers use these instead of inference, so a malformed or partial file
cannot silently change a column's type, and gold readers use them to recover
partition columns with their declared types instead of re-inferred ones.
"""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WEATHER_ELEMENT = _struct(("id", _L), ("main", _S), ("description", _S), ("icon", _S))
WEATHER_ARRAY = T.ArrayType(WEATHER_ELEMENT, True)
WIND = _struct(("speed", _D), ("deg", _L), ("gust", _D))
CLOUDS = _struct(("all", _L))

# One record of an uploaded history file (the JSON payload, no folder values).
HISTORY_PAYLOAD = _struct(
    ("dt", _L),
    ("dt_iso", _S),
    ("timezone", _L),
    ("city_name", _S),
    ("lat", _D),
    ("lon", _D),
    ("coord", _struct(("lat", _D), ("lon", _D))),
    ("main", _struct(("temp", _D), ("feels_like", _D), ("temp_min", _D), ("temp_max", _D),
                     ("pressure", _L), ("humidity", _L))),
    ("wind", WIND),
    ("clouds", CLOUDS),
    ("rain", _struct(("1h", _D), ("3h", _D))),
    ("snow", _struct(("1h", _D), ("3h", _D))),
    ("weather", WEATHER_ARRAY),
    ("visibility", _L),
)

# Folder values of the history layout: manual_upload/<prefix>/ingest_date=D/<file>.json
HISTORY_FOLDERS = _struct(("manual_prefix", _S), ("ingest_date", T.DateType()), ("file_name", _S))
HISTORY_RECORD = T.StructType(HISTORY_FOLDERS.fields + HISTORY_PAYLOAD.fields)

# One current-weather snapshot as landed by the sync tool, without folder values.
SNAPSHOT_PAYLOAD = _struct(
    ("_airbyte_raw_id", _S),
    ("_airbyte_extracted_at", T.TimestampType()),
    ("coord", _struct(("lon", _D), ("lat", _D))),
    ("weather", WEATHER_ARRAY),
    ("base", _S),
    ("main", _struct(("temp", _D), ("feels_like", _D), ("temp_min", _D), ("temp_max", _D),
                     ("pressure", _L), ("humidity", _L), ("sea_level", _L), ("grnd_level", _L))),
    ("visibility", _L),
    ("wind", WIND),
    ("rain", _struct(("_1h", _D))),
    ("snow", _struct(("_1h", _D))),
    ("clouds", CLOUDS),
    ("dt", _L),
    ("sys", _struct(("country", _S), ("sunrise", _L), ("sunset", _L))),
    ("timezone", _L),
    ("id", _L),
    ("name", _S),
    ("cod", _L),
    ("uv_index", _D),
)
SNAPSHOT_FOLDERS = _struct(("api_prefix", _S), ("year", _I), ("month", _I), ("day", _I))
SNAPSHOT_COLUMNS = (
    ["_airbyte_raw_id", "_airbyte_extracted_at"]
    + [f.name for f in SNAPSHOT_FOLDERS.fields]
    + [f.name for f in SNAPSHOT_PAYLOAD.fields][2:]
)

# The silver observation table: 36 columns in this fixed order.
SILVER = _struct(
    ("city", _S),
    ("event_ts", T.TimestampType()),
    ("event_date", T.DateType()),
    ("hour", _I),
    ("timezone_off", _I),
    ("local_ts", T.TimestampType()),
    ("local_hour", _I),
    ("is_daylight", _I),
    ("event_year", _I),
    ("event_month", _I),
    ("event_day", _I),
    ("lat", _D),
    ("lon", _D),
    ("temp", _D),
    ("feels_like", _D),
    ("humidity", _I),
    ("pressure", _I),
    ("wind_speed", _D),
    ("wind_deg", _I),
    ("clouds_pct", _I),
    ("rain_1h", _D),
    ("snow_1h", _D),
    ("precip_1h", _D),
    ("weather_main", _S),
    ("weather_desc", _S),
    ("uv_index", _D),
    ("solar_uv_proxy", _D),
    ("solar_cloud_proxy", _D),
    ("solar_potential_raw", _D),
    ("air_density", _D),
    ("wind_power_wm2", _D),
    ("cloud_bin", _S),
    ("wind_bin", _S),
    ("humidity_bin", _S),
    ("src_system", _S),
    ("etl_run_ts", T.TimestampType()),
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]
SILVER_PARTITIONS = ["city", "event_year", "event_month", "event_day"]
SILVER_MONTHS = SILVER_PARTITIONS[:-1]
SILVER_KEY = ["city", "event_ts"]

# Gold star schema.
DIM_DATE = _struct(("date_key", _I), ("date", T.DateType()), ("year", _I), ("month", _I), ("day", _I))
DIM_CITY = _struct(("city_key", _L), ("city_name", _S), ("lat", _D), ("lon", _D))
DIM_WEATHER = _struct(("weather_key", _L), ("weather_main", _S), ("weather_desc", _S))

FACT_HOURLY = _struct(
    ("date_key", _I), ("city_key", _L), ("weather_key", _L), ("event_date", T.DateType()),
    ("event_year", _I), ("event_month", _I), ("local_hour", _I), ("is_daylight", _I),
    ("solar_norm", _D), ("wind_norm", _D), ("rps_hour", _D), ("wind_power_wm2", _D),
    ("wind_speed", _D), ("clouds_pct", _I), ("precip_1h", _D), ("humidity", _I),
    ("temp", _D), ("feels_like", _D),
)
# A station has a few dozen rows a day, so a folder holds a month of them; scopes and refreshes never replace less.
FACT_HOURLY_PARTITIONS = ["city_key", "event_year", "event_month"]

FACT_DAILY = _struct(
    ("city_key", _L), ("date_key", _I), ("event_year", _I), ("event_month", _I),
    ("event_date", T.DateType()), ("hours_observed", _L), ("solar_idx_day", _D),
    ("wind_idx_day", _D), ("rps_day", _D), ("precip_1d_sum", _D), ("hours_daylight", _L),
    ("avg_clouds", _D), ("avg_humidity", _D), ("max_temp", _D), ("min_temp", _D),
    ("pct_sunny_hours", _D), ("pct_windy_hours", _D),
)
FACT_DAILY_PARTITIONS = ["city_key", "event_year", "event_month"]
DAILY_COLUMNS = [f.name for f in FACT_DAILY.fields]
ENRICHED_DAILY = T.StructType(
    FACT_DAILY.fields + _struct(("city_name", _S), ("date", T.DateType()), ("year", _I),
                                ("month", _I), ("day", _I)).fields
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED_DAILY.fields]

# Ten-field reading message carried on the reading topic.
READING = _struct(
    ("source", _S), ("city", _S), ("lat", _D), ("lon", _D), ("ts", _L), ("datetime_utc", _S),
    ("temp_c", _D), ("humidity", _D), ("pressure", _D), ("wind_speed", _D),
)
READING_COLUMNS = [f.name for f in READING.fields]

# Raw message as a topic source returns it.
RAW_MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", _S, True),
    T.StructField("partition", _I, True),
    T.StructField("offset", _L, True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", _I, True),
])

STATIONS = _struct(
    ("station_id", _L), ("city", _S), ("api_prefix", _S), ("manual_prefix", _S),
    ("lat", _D), ("lon", _D), ("utc_offset_s", _I),
)


def ddl(schema: T.StructType) -> str:
    """Schema as a DDL string, for readers that take one."""
    return schema.simpleString()[len("struct<"):-1]
