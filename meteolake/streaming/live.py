"""Tables kept up to date from the live reading stream: hourly weather, and alerts for record temperatures.

Each batch of messages is decoded, matched with the stations and stored by day
under its own number. The days it touched are then computed anew from all their
stored readings and replace those days in the result. A batch that is repeated
after a failure writes the same files again, so no reading is lost or counted
twice, and neither the size of the batches nor the order of late readings
matters. No state is held in memory between batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from meteolake.sources.scratch import MANY_FOLDERS, by_folder, written
from meteolake.streaming.readings import DAY_SECONDS, decode_readings, station_readings

MAX_LATE_DAYS = 14


def keep_by_day(rows: DataFrame, root: str, checkpoint_location: str, derive: Callable[[DataFrame], DataFrame],
                trigger_seconds: int = 3600, available_now: bool = False) -> StreamingQuery:
    """Store streamed ``rows`` (with event_date) under ``root`` and keep ``derive`` of every touched day in ``<root>/result``.

    ``derive`` must need only the rows of one day at a time and return event_date.
    The checkpoint location names the stream: a restart with it resumes, and a
    new stream over the same ``root`` needs a new location.
    """
    if not checkpoint_location:
        raise ValueError("keep_by_day needs an explicit checkpoint location")
    stored, result = f"{root.rstrip('/')}/rows", f"{root.rstrip('/')}/result"
    stream = hashlib.md5(checkpoint_location.rstrip("/").encode()).hexdigest()[:12]

    def replace(df: DataFrame, path: str, *parts: str) -> None:
        (by_folder(df, *parts).write.mode("overwrite").options(**MANY_FOLDERS)
            .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))

    def update(batch: DataFrame, number: int) -> None:
        spark, name = batch.sparkSession, f"{stream}-{number}"
        replace(batch.withColumn("batch", F.lit(name)), stored, "event_date", "batch")
        schema = batch.schema.add("batch", "string")
        kept = spark.read.schema(schema).parquet(stored)
        days = [r[0] for r in kept.where(F.col("batch") == name).select("event_date").distinct().collect()]  # calendar days, not readings
        if days:
            replace(derive(kept.where(F.col("event_date").isin(days))), result, "event_date")

    # Readers need the columns and the folder before the first day is there.
    empty = rows.sparkSession.createDataFrame([], derive(rows).schema)
    empty.write.mode("overwrite").parquet(_columns(root))
    empty.write.mode("append").partitionBy("event_date").parquet(result)
    writer = rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    return writer.start()


def _columns(root: str) -> str:
    return f"{root.rstrip('/')}/columns"


def read_kept(spark: SparkSession, root: str) -> DataFrame:
    """The table that ``keep_by_day`` keeps, without its day column; empty as long as no day has a row."""
    schema = spark.read.parquet(_columns(root)).schema
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/result").drop("event_date")


def punctual_readings(raw: DataFrame, stations: DataFrame, max_late_days: int = MAX_LATE_DAYS) -> DataFrame:
    """Readings of registered stations that reached the topic at most ``max_late_days`` after their observation."""
    found = station_readings(decode_readings(raw, keep=["timestamp", "value"]), stations)
    late = F.unix_micros("timestamp") - F.unix_micros("event_ts")
    return found.where(late <= max_late_days * DAY_SECONDS * 1_000_000).select(
        "city", "event_ts", "event_date", "temp_c", "wind_speed", F.sha2("value", 256).alias("message"))


def hourly_weather(readings: DataFrame) -> DataFrame:
    """Per city and UTC hour: readings, mean temperature, mean and greatest wind speed; equal messages count once."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_ts") / 3600) * 3600)
    return readings.dropDuplicates(["event_date", "message"]).groupBy("event_date", "city", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp_c").alias("temp_mean"),
        F.avg("wind_speed").alias("wind_speed_mean"), F.max("wind_speed").alias("wind_speed_max"))


def temperature_records(silver: DataFrame) -> DataFrame:
    """The greatest and least stored temperature of each city and calendar month, all years together."""
    known = silver.where("temp is not null and not isnan(temp)")
    return known.groupBy("city", "event_month").agg(F.max("temp").alias("hottest"), F.min("temp").alias("coldest"))


def record_readings(raw: DataFrame, stations: DataFrame, records: DataFrame) -> DataFrame:
    """Readings above the hottest or below the coldest stored temperature of their city and calendar month."""
    found = station_readings(decode_readings(raw), stations).withColumn("event_month", F.month("event_date")).join(records, ["city", "event_month"])
    kind = F.when(F.col("temp_c") > F.col("hottest"), "hot").when(F.col("temp_c") < F.col("coldest"), "cold")
    beaten = F.when(F.col("temp_c") > F.col("hottest"), F.col("hottest")).otherwise(F.col("coldest"))
    return found.select("city", "event_ts", "event_date", kind.alias("type"), "temp_c", beaten.alias("previous_record")).where("type is not null")


def record_alerts(readings: DataFrame) -> DataFrame:
    """One alert for each city, instant and kind of record, with the most extreme value reported."""
    return readings.groupBy("event_date", "city", "event_ts", "type", "previous_record").agg(F.max("temp_c").alias("high"), F.min("temp_c").alias("low")).select(
        "event_date", "city", "event_ts", "type", F.when(F.col("type") == "hot", F.col("high")).otherwise(F.col("low")).alias("temp_c"), "previous_record")


def live_hourly_weather(raw_stream: DataFrame, stations: DataFrame, root: str, checkpoint_location: str, **trigger) -> StreamingQuery:
    """Keep ``hourly_weather`` of the reading topic under ``root``."""
    return keep_by_day(punctual_readings(raw_stream, stations), root, checkpoint_location, hourly_weather, **trigger)


def live_record_alerts(raw_stream: DataFrame, stations: DataFrame, silver: DataFrame, root: str, checkpoint_location: str, **trigger) -> StreamingQuery:
    """Keep ``record_alerts`` of the reading topic against stored silver under ``root``.

    The records to beat are taken once, when the stream starts.
    """
    records = written(temperature_records(silver), "temperature-records")
    return keep_by_day(record_readings(raw_stream, stations, records), root, checkpoint_location, record_alerts, **trigger)
