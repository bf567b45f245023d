"""Command line for the jobs.

    python -m meteolake backfill  --history-root R --stations S --silver-root T [--prefix P --ingest-date D]
    python -m meteolake increment --snapshot-root R --stations S --silver-root T [--prefix P --year Y --month M --day D]
    python -m meteolake gold      --silver-root T --gold-root G [--years ..] [--months ..] [--cities ..]
                                  [--compare-date D] [--top-k K] [--max-records-per-file N] [--approx]
    python -m meteolake refresh   --snapshot-root R --stations S --silver-root T --gold-root G [scope and gold options]
    python -m meteolake archive   --bootstrap-servers B --topic T --archive-path A --checkpoint C
                                  [--trigger-seconds N] [--once] [--starting-offsets latest]

On a cluster: ``spark-submit --py-files meteolake.zip meteolake/__main__.py <command> ...``.

Each command prints a JSON summary of what it wrote. Session settings (shuffle
partitions, checkpoint folder, adaptive execution) come from spark-submit.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meteolake.plans import jobs
from meteolake.streaming import readings


def _gold_options(a: argparse.Namespace) -> jobs.GoldOptions:
    return jobs.GoldOptions(years=a.years, months=a.months, cities=a.cities, compare_date=a.compare_date,
                            top_k=a.top_k, max_records_per_file=a.max_records_per_file,
                            exact_percentiles=not a.approx)


def _add_gold(p: argparse.ArgumentParser) -> None:
    p.add_argument("--gold-root", required=True)
    p.add_argument("--years", type=int, nargs="*")
    p.add_argument("--months", type=int, nargs="*")
    p.add_argument("--cities", nargs="*")
    p.add_argument("--compare-date")
    p.add_argument("--top-k", type=int, default=5)
    p.add_argument("--max-records-per-file", type=int, default=150_000)
    p.add_argument("--approx", action="store_true", help="approximate percentiles (accuracy 250)")


def parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="meteolake", description="Weather lake jobs")
    sub = ap.add_subparsers(dest="command", required=True)

    b = sub.add_parser("backfill", help="load history uploads into silver")
    b.add_argument("--history-root", required=True)
    b.add_argument("--stations", required=True, help="Parquet path of the station registry")
    b.add_argument("--silver-root", required=True)
    b.add_argument("--prefix")
    b.add_argument("--ingest-date")

    i = sub.add_parser("increment", help="merge landed snapshots into silver")
    i.add_argument("--snapshot-root", required=True)
    i.add_argument("--stations", required=True)
    i.add_argument("--silver-root", required=True)
    i.add_argument("--prefix")
    i.add_argument("--year", type=int)
    i.add_argument("--month", type=int)
    i.add_argument("--day", type=int)

    g = sub.add_parser("gold", help="build dimensions, facts and marts")
    g.add_argument("--silver-root", required=True)
    _add_gold(g)

    r = sub.add_parser("refresh", help="increment silver, then rebuild gold")
    r.add_argument("--snapshot-root", required=True)
    r.add_argument("--stations", required=True)
    r.add_argument("--silver-root", required=True)
    r.add_argument("--prefix")
    r.add_argument("--year", type=int)
    r.add_argument("--month", type=int)
    r.add_argument("--day", type=int)
    _add_gold(r)

    s = sub.add_parser("archive", help="archive the reading topic by day")
    s.add_argument("--bootstrap-servers", required=True)
    s.add_argument("--topic", required=True)
    s.add_argument("--archive-path", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--trigger-seconds", type=int, default=readings.DAY_SECONDS)
    s.add_argument("--starting-offsets", default="latest")
    s.add_argument("--once", action="store_true", help="process what is available, then stop")
    return ap


def main(argv: Sequence[str] | None = None) -> dict:
    a = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"meteolake-{a.command}").getOrCreate()
    if a.command == "backfill":
        out = jobs.backfill_silver(spark, a.history_root, spark.read.parquet(a.stations), a.silver_root,
                                   a.prefix, a.ingest_date)
    elif a.command == "increment":
        out = jobs.increment_silver(spark, a.snapshot_root, spark.read.parquet(a.stations), a.silver_root,
                                    a.prefix, a.year, a.month, a.day)
    elif a.command == "gold":
        out = jobs.build_gold(spark, a.silver_root, a.gold_root, _gold_options(a))
    elif a.command == "refresh":
        out = jobs.refresh_lake(spark, a.snapshot_root, spark.read.parquet(a.stations), a.silver_root, a.gold_root,
                                _gold_options(a), api_prefix=a.prefix, year=a.year, month=a.month, day=a.day)
    else:
        raw = readings.read_reading_stream(spark, a.bootstrap_servers, a.topic, a.starting_offsets)
        query = readings.archive_readings(raw, a.archive_path, a.checkpoint, a.trigger_seconds, available_now=a.once)
        query.awaitTermination()
        out = {"archive": a.archive_path}
    print(json.dumps(out, default=str))
    return out
