"""End-to-end jobs: bronze to silver, silver to gold and marts, and the daily lake refresh.

Jobs are the only code that writes. Each one reads what it needs, cuts lineage
with a reliable checkpoint (under ``spark.checkpoint.dir``) wherever a result is
read again or written over its own input, and returns what it wrote.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from meteolake import schemas, settings as S
from meteolake.functions.keys import md5_key, text_key
from meteolake.operators import gold, marts
from meteolake.operators.silver import merge_incremental, normalize_observations, quality_gate, quality_gate_counts
from meteolake.sources.bronze import read_api_snapshots, read_history_json
from meteolake.sources.scratch import MANY_FOLDERS, by_folder, ensure_checkpoint_dir, written
from meteolake.sources.tables import read_silver, read_table, write_silver, write_table
from meteolake.streaming.readings import readings_to_silver

GOLD_TABLES = ("dim_date", "dim_city", "dim_weather_condition", "fact_weather_hourly", "fact_weather_daily")
MART_TABLES = ("solar_hr_by_month", "wind_hr_by_month", "rps_var", "best_days_top", "worst_days_top",
               "htemps_top", "ltemps_top", "day_vs_last_year_day")
MART_PARTITIONS = ["city_name", "year", "month"]


# ---------------------------------------------------------------- silver
def backfill_silver(spark: SparkSession, history_root: str, stations: DataFrame, silver_root: str,
                    manual_prefix: str | None = None, ingest_date: _dt.date | str | None = None) -> dict[str, int]:
    """Load uploaded history files into silver, replacing every station-day they touch.

    One station and ingest date per run, or everything under ``history_root``
    when both are omitted. Stored rows of touched station-days are replaced,
    not merged. Returns the quality gate's counts.
    """
    history = read_history_json(spark, history_root, manual_prefix, ingest_date)
    rows = normalize_observations(stations, history=history)
    return write_silver(rows, silver_root)


def increment_silver(spark: SparkSession, snapshot_root: str, stations: DataFrame, silver_root: str,
                     api_prefix: str | None = None, year: int | None = None, month: int | None = None,
                     day: int | None = None, partitions: Sequence[str] = tuple(schemas.SILVER_PARTITIONS)) -> dict[str, int]:
    """Merge landed snapshots into silver; new rows replace stored rows with the same key.

    Only the station-days the new rows fall on are read from the stored table
    (a semi join that prunes every other folder) and rewritten. A new row dated
    on another day than its sync day merges into its own day. ``partitions`` are those
    of the stored table: a table kept by month is merged by station-month. Returns the
    quality gate's counts over the new rows.
    """
    ensure_checkpoint_dir(spark)
    snaps = read_api_snapshots(spark, snapshot_root, api_prefix, year, month, day)
    gated = gate_and_count(normalize_observations(stations, snapshots=snaps))
    merge_into_silver(spark, gated["rows"], silver_root, partitions)
    return gated["counts"]


def merge_into_silver(spark: SparkSession, new: DataFrame, silver_root: str,
                      partitions: Sequence[str] = tuple(schemas.SILVER_PARTITIONS)) -> None:
    """Merge gated, materialised rows into the partitions they fall on; others are neither read nor written."""
    stored = read_silver(spark, silver_root)
    if stored is not None:
        stored = touched_partitions(stored, new, partitions)
    write_silver(merge_incremental(stored, new).checkpoint(eager=True), silver_root, partitions)


def fill_silver_from_readings(spark: SparkSession, decoded: DataFrame, stations: DataFrame, silver_root: str) -> dict[str, int]:
    """Add archived readings to silver for the instants that it lacks; stored rows stay as they are.

    ``decoded`` holds decoded readings. Only station-days that gain a row are
    rewritten, so a second run changes nothing. Returns the quality gate's counts
    over the added rows.
    """
    ensure_checkpoint_dir(spark)
    rows = readings_to_silver(decoded, stations)
    stored = read_silver(spark, silver_root)
    if stored is not None:
        rows = rows.join(stored.select(*schemas.SILVER_KEY), schemas.SILVER_KEY, "left_anti")
    gated = gate_and_count(rows)
    if gated["counts"]["rows_after"]:
        merge_into_silver(spark, gated["rows"], silver_root)
    return gated["counts"]


def touched_partitions(stored: DataFrame, new: DataFrame, partitions: Sequence[str] = tuple(schemas.SILVER_PARTITIONS)) -> DataFrame:
    """Stored rows of the station-days, or station-months, that the new rows fall on.

    The distinct days of the new batch (a handful: the sync day and the late
    days it carries) become a static partition filter, so the scan lists and
    reads only those day folders; a semi join on all partition columns
    then keeps exactly the touched partitions. A month counts as its first day.
    """
    day = F.make_date("event_year", "event_month", "event_day" if "event_day" in partitions else F.lit(1))
    days = [r[0] for r in new.select(day.alias("d")).distinct().collect()]
    touched = new.select(*partitions).distinct()
    return stored.where(day.isin(days)).join(touched, list(partitions), "left_semi")


def gate_and_count(rows: DataFrame) -> dict:
    """Materialise a batch of new rows once, then count and gate the stored copy."""
    stored = rows.checkpoint(eager=True)
    counts = quality_gate_counts(stored).first().asDict()
    return {"rows": quality_gate(stored), "counts": {k: int(v) for k, v in counts.items()}}


# ---------------------------------------------------------------- gold
@dataclass
class GoldOptions:
    """What a gold build covers and how it writes."""

    years: Sequence[int] | None = None
    months: Sequence[int] | None = None
    cities: Sequence[str] | None = None
    compare_date: _dt.date | str | None = None
    top_k: int = S.TOP_K
    max_records_per_file: int | None = 150_000
    exact_percentiles: bool = True

    @property
    def scoped(self) -> bool:
        return bool(self.years or self.months or self.cities)


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema
        return df
    except AnalysisException as err:
        if (err.getCondition() or "") == "PATH_NOT_FOUND":
            return None
        raise


def _merge_dimension(spark: SparkSession, new: DataFrame, path: str, schema, key: Sequence[str]) -> DataFrame:
    """New dimension rows plus stored rows whose key the new rows lack, materialised."""
    stored = _read_or_none(spark, path, schema)
    if stored is None:
        return new
    kept = stored.select(*schema.fieldNames()).join(new.select(*key), list(key), "left_anti")
    return kept.unionByName(new.select(*schema.fieldNames())).checkpoint(eager=True)


def build_gold(spark: SparkSession, silver_root: str, gold_root: str, options: GoldOptions | None = None) -> dict[str, str]:
    """Build the three dimensions, two facts and eight marts from the silver table.

    A scoped run (years, months or cities) calibrates and scores only the scoped
    rows, merges the dimensions by key instead of replacing them, and replaces
    only the fact partitions it covers; an unscoped run replaces every table.
    City coordinates always come from the whole silver table.
    The marts are then rebuilt from the whole stored gold tables.
    Returns the path of every table written.
    """
    opts = options or GoldOptions()
    ensure_checkpoint_dir(spark)
    stored_silver = read_table(spark, silver_root)
    scope = {"event_year": opts.years, "event_month": opts.months}
    silver = gold.restrict(stored_silver, scope | {"city": opts.cities})
    cap = opts.max_records_per_file
    out: dict[str, str] = {}

    dims = {
        "dim_date": (gold.dim_date(silver), schemas.DIM_DATE, ["date_key"]),
        "dim_city": (gold.dim_city(stored_silver), schemas.DIM_CITY, ["city_key"]),
        "dim_weather_condition": (gold.dim_weather_condition(silver), schemas.DIM_WEATHER, ["weather_key"]),
    }
    for name, (df, schema, key) in dims.items():
        path = _path(gold_root, name)
        if opts.scoped:
            df = _merge_dimension(spark, df, path, schema, key)
        write_table(df.select(*schema.fieldNames()), path, max_records_per_file=cap)
        out[name] = path

    hourly = gold.fact_hourly(gold.score_observations(silver, exact=opts.exact_percentiles))
    hourly_path = _path(gold_root, "fact_weather_hourly")
    _write_fact(hourly, hourly_path, schemas.FACT_HOURLY_PARTITIONS, opts.scoped, cap)
    out["fact_weather_hourly"] = hourly_path

    stored_hourly = spark.read.schema(schemas.FACT_HOURLY).parquet(hourly_path)
    daily = gold.fact_daily(gold.restrict(stored_hourly, scope | {"city_key": [text_key(c) for c in opts.cities or ()]}))
    daily_path = _path(gold_root, "fact_weather_daily")
    _write_fact(daily, daily_path, schemas.FACT_DAILY_PARTITIONS, opts.scoped, cap)
    out["fact_weather_daily"] = daily_path

    out.update(build_marts(spark, gold_root, opts))
    return out


def _write_fact(df: DataFrame, path: str, partitions: Sequence[str], scoped: bool, cap: int | None) -> None:
    mode = "dynamic" if scoped else "static"
    writer = (by_folder(df, *partitions).write.mode("overwrite").options(**MANY_FOLDERS)
              .option("partitionOverwriteMode", mode).option("compression", "snappy"))
    if cap:
        writer = writer.option("maxRecordsPerFile", int(cap))
    writer.partitionBy(*partitions).parquet(path)


def read_gold(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    """The stored dimensions and facts with their declared schemas."""
    specs = {
        "dim_date": schemas.DIM_DATE, "dim_city": schemas.DIM_CITY,
        "dim_weather_condition": schemas.DIM_WEATHER,
        "fact_weather_hourly": schemas.FACT_HOURLY, "fact_weather_daily": schemas.FACT_DAILY,
    }
    return {n: spark.read.schema(s).parquet(_path(gold_root, n)).select(*s.fieldNames()) for n, s in specs.items()}


def named_hourly_fact(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored hourly fact with city_name, UTC year and month, and condition main, for the marts."""
    cities = tables["dim_city"].select("city_key", F.col("city_name").alias("city"))
    conds = tables["dim_weather_condition"].select("weather_key", F.col("weather_main").alias("condition_main"))
    h = tables["fact_weather_hourly"].join(cities, "city_key", "left").join(conds, "weather_key", "left")
    return gold.hourly_named(h)


def build_marts(spark: SparkSession, gold_root: str, opts: GoldOptions | None = None, touched: DataFrame | None = None) -> dict[str, str]:
    """Rebuild the eight marts from the whole stored gold tables.

    With ``touched`` (city_key, event_month), only the partitions of those pairs are
    built and replaced; the comparison with last year is always built whole.
    """
    opts = opts or GoldOptions()
    t = read_gold(spark, gold_root)
    whole_daily = gold.enrich_facts(t["fact_weather_daily"], t["dim_city"], t["dim_date"])
    if touched is not None:
        t |= {n: t[n].join(touched, ["city_key", "event_month"], "left_semi") for n in ("fact_weather_hourly", "fact_weather_daily")}
    hourly = named_hourly_fact(t)
    daily = gold.enrich_facts(t["fact_weather_daily"], t["dim_city"], t["dim_date"])
    cap = opts.max_records_per_file
    marts_root = _path(gold_root, "bqs")
    built = {
        "solar_hr_by_month": marts.solar_by_hour(hourly),
        "wind_hr_by_month": marts.wind_by_hour(hourly),
        "rps_var": marts.score_by_condition(hourly),
        "best_days_top": marts.best_days(daily, opts.top_k),
        "worst_days_top": marts.worst_days(daily, opts.top_k),
        "htemps_top": marts.hottest_days(daily, opts.top_k),
        "ltemps_top": marts.coldest_days(daily, opts.top_k),
    }
    out = {}
    for name, df in built.items():
        path = _path(marts_root, name)
        sort_keys = [c for c in marts.PROFILE_KEYS if c in df.columns]
        write_table(df, path, partition_by=MART_PARTITIONS, max_records_per_file=cap, sort_by=sort_keys, replace_all=touched is None,
                    small_folders=True)
        out[name] = path
    if opts.compare_date is not None:
        d = str(opts.compare_date)
        path = _path(marts_root, f"day_vs_last_year_day/date={d}")
        write_table(marts.day_vs_last_year(whole_daily, d).drop("date"), path, partition_by=["city_name"],
                    max_records_per_file=cap, small_folders=True)
        out["day_vs_last_year_day"] = path
    return out


def read_mart(spark: SparkSession, gold_root: str, name: str) -> DataFrame:
    """A stored mart, partition columns recovered."""
    return spark.read.parquet(_path(_path(gold_root, "bqs"), name))


def refresh_changed_months(spark: SparkSession, snapshot_root: str, stations: DataFrame, silver_root: str, gold_root: str,
                           since: _dt.date | str, options: GoldOptions | None = None,
                           partitions: Sequence[str] = tuple(schemas.SILVER_PARTITIONS)) -> dict:
    """Merge the snapshots landed from ``since`` on into silver and rebuild gold only where they fall.

    Scores are calibrated per city and calendar month over all years, so the pairs
    (city, month) with a new snapshot are rebuilt in every year and all others are
    left alone; the result equals a full build. ``partitions`` are those of the silver
    table (see ``increment_silver``). Returns the quality gate's counts,
    the touched pairs (city_key, event_month) and the paths written, none without
    new snapshots.
    """
    opts = options or GoldOptions()
    ensure_checkpoint_dir(spark)
    snaps = read_api_snapshots(spark, snapshot_root).where(F.make_date("year", "month", "day") >= F.to_date(F.lit(str(since))))
    gated = gate_and_count(normalize_observations(stations, snapshots=snaps))
    pairs = written(gated["rows"].select("city", "event_month").distinct(), "touched-months")
    touched = pairs.select(md5_key(F.col("city")).alias("city_key"), "event_month")
    out = {"quality_gate": gated["counts"], "touched": touched, "tables": {}}
    if not gated["counts"]["rows_after"]:
        return out
    merge_into_silver(spark, gated["rows"], silver_root, partitions)

    stored = read_table(spark, silver_root)
    months = [r[0] for r in pairs.select("event_month").distinct().collect()]  # at most twelve: a filter on folders
    silver = stored.where(F.col("event_month").isin(months)).join(pairs, ["city", "event_month"], "left_semi")
    cities = gold.dim_city(stored.join(pairs.select("city").distinct(), "city", "left_semi"))
    for name, df, schema, key in (("dim_date", gold.dim_date(silver), schemas.DIM_DATE, "date_key"), ("dim_city", cities, schemas.DIM_CITY, "city_key"),
                                  ("dim_weather_condition", gold.dim_weather_condition(silver), schemas.DIM_WEATHER, "weather_key")):
        path = _path(gold_root, name)
        write_table(_merge_dimension(spark, df, path, schema, [key]).select(*schema.fieldNames()), path, max_records_per_file=opts.max_records_per_file)
        out["tables"][name] = path

    hourly_path, daily_path = _path(gold_root, "fact_weather_hourly"), _path(gold_root, "fact_weather_daily")
    hourly = gold.fact_hourly(gold.score_observations(silver, exact=opts.exact_percentiles))
    _write_fact(hourly, hourly_path, schemas.FACT_HOURLY_PARTITIONS, True, opts.max_records_per_file)
    rebuilt = spark.read.schema(schemas.FACT_HOURLY).parquet(hourly_path).join(touched, ["city_key", "event_month"], "left_semi")
    _write_fact(gold.fact_daily(rebuilt), daily_path, schemas.FACT_DAILY_PARTITIONS, True, opts.max_records_per_file)
    out["tables"] |= {"fact_weather_hourly": hourly_path, "fact_weather_daily": daily_path} | build_marts(spark, gold_root, opts, touched)
    return out


# ---------------------------------------------------------------- the daily refresh
def refresh_lake(spark: SparkSession, snapshot_root: str, stations: DataFrame, silver_root: str, gold_root: str,
                 options: GoldOptions | None = None, **increment) -> dict:
    """Merge new snapshots into silver, then rebuild gold and the marts, in one application.

    Further arguments go to ``increment_silver``: the snapshots to merge, and the partitions of silver.
    """
    counts = increment_silver(spark, snapshot_root, stations, silver_root, **increment)
    written = build_gold(spark, silver_root, gold_root, options)
    return {"quality_gate": counts, "tables": written}
