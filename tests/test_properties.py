"""Properties that hold for any input: bounded scores, conserved counts, complete keys,
and results that do not depend on how the data is partitioned."""

import pytest
from pyspark.sql import functions as F
from meteolake.plans import questions


@pytest.fixture(params=["small", "odd"])
def tables(request, small, odd):
    return small if request.param == "small" else odd


def test_scores_lie_in_unit_interval(spark, tables):
    scored = questions.renewable_score(spark, tables)
    bad = scored.where(
        F.col("solar_norm").isNull() | F.col("wind_norm").isNull() | F.col("rps_hour").isNull()
        | ~F.col("solar_norm").between(0, 1) | ~F.col("wind_norm").between(0, 1) | ~F.col("rps_hour").between(0, 1))
    assert bad.count() == 0
    assert scored.where((F.col("is_daylight") == 0) & (F.col("solar_norm") != 0)).count() == 0


def test_daily_hours_add_up_to_observations(spark, tables):
    daily = questions.fact_daily(spark, tables)
    total = daily.agg(F.sum("hours_observed")).first()[0]
    assert total == questions.observations(spark, tables).count()
    assert daily.where(F.col("hours_daylight") > F.col("hours_observed")).count() == 0


def test_rankings_do_not_depend_on_partitioning(spark, small):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            return sorted(map(str, questions.tagged_extremes(spark, small).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert run(1) == run(13)


def test_normalisation_is_deterministic(spark, odd):
    cols = [c for c in questions.observations(spark, odd).columns if c != "etl_run_ts"]
    a = sorted(map(str, questions.normalize_observations(spark, odd).select(*cols).collect()))
    b = sorted(map(str, questions.normalize_observations(spark, odd).repartition(5).select(*cols).collect()))
    assert a == b


def test_run_time_is_one_value_per_run(spark, small):
    tagged = questions.tag_provenance(spark, small)
    assert tagged.select("etl_run_ts").distinct().count() == 1
    assert tagged.where(F.col("etl_run_ts").isNull()).count() == 0
