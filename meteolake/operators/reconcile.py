"""Comparisons between the layers and sources of the lake: what silver lost, and how far two sources differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from meteolake.operators.silver import history_to_silver_rows, normalize_observations, snapshots_to_silver_rows

MEASURES = ("temp", "humidity", "pressure", "wind_speed")
#: Length of the time slices in which neighbours are looked for; only bounds the rows of one group.
SLICE_SECONDS = 6 * 3600


def reconcile_silver(silver: DataFrame, history: DataFrame, snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Per city and UTC day: instants in bronze and in silver, and those missing, unexplained or outdated in silver.

    A stored instant is outdated when none of the most recently landed bronze
    rows of that instant agrees with it in all of ``MEASURES`` (nulls and NaN agree
    with their like). Days without differences are listed too.
    """
    cols = ["city", "event_ts", "_landed_us", *MEASURES]
    bronze = (history_to_silver_rows(history, stations).select(*cols).unionByName(snapshots_to_silver_rows(snapshots, stations).select(*cols))
              .where("city is not null and event_ts is not null"))
    stored = silver.select("city", "event_ts", F.lit(True).alias("stored"), *[F.col(m).alias(f"stored_{m}") for m in MEASURES])
    agrees = F.lit(True)
    for m in MEASURES:
        agrees = agrees & F.col(m).eqNullSafe(F.col(f"stored_{m}"))
    # The greatest pair of landing and agreement: whether any row of the latest landing agrees.
    instants = (bronze.join(stored, ["city", "event_ts"], "full").groupBy("city", "event_ts")
                .agg(F.max(F.struct("_landed_us", agrees.alias("agrees"))).alias("latest"), F.max("stored").alias("stored"))
                .select("city", F.date_from_unix_date(F.floor(F.unix_seconds("event_ts") / 86400).cast("int")).alias("event_date"),
                        F.col("latest._landed_us").isNotNull().alias("landed"), F.col("stored").isNotNull().alias("stored"), "latest.agrees"))
    return instants.groupBy("city", "event_date").agg(
        F.count_if("landed").alias("bronze_instants"), F.count_if("stored").alias("silver_instants"),
        F.count_if(F.expr("landed and not stored")).alias("missing"), F.count_if(F.expr("stored and not landed")).alias("unexplained"),
        F.count_if(F.expr("landed and stored and not agrees")).alias("outdated"))


def source_agreement(snapshots: DataFrame, history: DataFrame, stations: DataFrame, seconds: int = 1800) -> DataFrame:
    """Per city, how snapshots differ from the uploaded history row nearest in time, at most ``seconds`` away.

    Neighbours are looked for within time slices; a history row near the border
    of a slice is given to both, so a hot station spreads over many tasks.
    """
    measures = ["temp", "wind_speed", "pressure"]

    def rows(**source: DataFrame) -> DataFrame:
        out = normalize_observations(stations, **source).where("city is not null and event_ts is not null")
        return out.select("city", F.unix_seconds("event_ts").alias("at"), F.struct(F.unix_seconds("event_ts").alias("at"), *measures).alias("row"))

    cut = lambda at: F.floor(at / SLICE_SECONDS)
    ours = rows(snapshots=snapshots).select("city", cut(F.col("at")).alias("slice"), "at", F.col("row").alias("mine"), F.lit(None).alias("theirs"))
    slices = F.explode(F.array_distinct(F.array(cut(F.col("at") - seconds), cut(F.col("at") + seconds))))
    theirs = rows(history=history).select("city", slices.alias("slice"), "at", F.lit(None).alias("mine"), F.col("row").alias("theirs"))
    group = Window.partitionBy("city", "slice")
    # All rows of the same instant are in each other's reach, in both directions.
    before = F.last("theirs", ignorenulls=True).over(group.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.last("theirs", ignorenulls=True).over(group.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    pairs = ours.unionByName(theirs).select("city", "at", "mine", before.alias("before"), after.alias("after")).where("mine is not null")
    gap_before, gap_after = F.col("at") - F.col("before.at"), F.col("after.at") - F.col("at")
    nearest = (F.when((gap_before <= seconds) & (gap_after.isNull() | (gap_before <= gap_after)), F.col("before"))
               .when(gap_after <= seconds, F.col("after")))
    diff = {m: F.col(f"mine.{m}") - F.col(f"near.{m}") for m in measures}
    return pairs.withColumn("near", nearest).groupBy("city").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count("near").alias("pairs"),
        F.avg(diff["temp"]).alias("temp_bias"), F.sqrt(F.avg(diff["temp"] * diff["temp"])).alias("temp_rmse"),
        F.avg(diff["wind_speed"]).alias("wind_speed_bias"), F.sqrt(F.avg(diff["wind_speed"] * diff["wind_speed"])).alias("wind_speed_rmse"),
        F.avg(diff["pressure"]).alias("pressure_bias"))
