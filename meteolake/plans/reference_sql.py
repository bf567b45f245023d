"""Reference SQL for the questions, as plain DuckDB-compatible SQL over the tables.

Each ``sql/<name>.sql`` file holds one SELECT that defines the relation
``name`` in terms of the tables (``observations``, ``history_records``,
``api_snapshots``, ``stations``, ``reading_messages``) and of other such
relations. ``statement(name)`` returns one self-contained statement: the
relations it builds on, in dependency order, as common table expressions.
Tests run these statements in DuckDB and compare the results with the Spark
questions of the same name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Relations each relation reads, besides the base tables.
DEPENDS_ON: dict[str, list[str]] = {
    "dedupe_observations": ["station_lookup"],
    "normalized_bronze": ["bronze_rows", "station_lookup"],
    "quality_gate": ["normalized_bronze"],
    "gated_bronze": ["normalized_bronze"],
    "surrogate_key": ["silver"],
    "dim_date": ["silver"],
    "dim_city": ["silver"],
    "dim_weather_condition": ["silver"],
    "group_percentiles": ["silver"],
    "calibration_bounds": ["group_percentiles"],
    "scored": ["silver", "calibration_bounds"],
    "robust_normalize": ["scored"],
    "renewable_score": ["scored"],
    "hourly": ["scored"],
    "fact_hourly": ["hourly"],
    "fact_daily": ["hourly"],
    "enrich_facts": ["fact_daily", "dim_city", "dim_date"],
    "solar_by_hour": ["hourly"],
    "wind_by_hour": ["hourly"],
    "score_by_condition": ["hourly"],
    "day_vs_last_year": ["enrich_facts"],
    "best_days": ["enrich_facts"],
    "worst_days": ["enrich_facts"],
    "hottest_days": ["enrich_facts"],
    "coldest_days": ["enrich_facts"],
    "peak_hour": ["solar_by_hour", "wind_by_hour"],
    "solar_hour_variability": ["solar_by_hour"],
    "solar_by_month": ["solar_by_hour"],
    "wind_hour_profile": ["wind_by_hour"],
    "wind_by_month": ["wind_by_hour"],
    "score_delta_by_month": ["score_by_condition"],
    "tagged_extremes": ["best_days", "worst_days", "hottest_days", "coldest_days"],
    "best_worst_summary": ["tagged_extremes"],
    "global_temperature_extremes": ["hottest_days", "coldest_days"],
    "extreme_temperature_by_city": ["global_temperature_extremes"],
    "monthly_temperature_extremes": ["hottest_days", "coldest_days"],
    "seasonal_temperature_extremes": ["monthly_temperature_extremes"],
    "date_partition_readings": ["decode_readings"],
    "upload_lateness": ["station_lookup"],
    "tag_provenance": ["station_lookup"],
    "monthly_renewable_ranking": ["enrich_facts"],
    "solar_energy_yield": ["clear_sky"],
    "bronze_measures": ["bronze_rows", "station_lookup"],
    "reconcile_silver": ["bronze_measures"],
    "latest_measures": ["bronze_measures"],
    "source_agreement": ["latest_measures"],
}

# Questions whose statement is another relation evaluated over a different silver input.
VARIANTS: dict[str, tuple[str, dict[str, str]]] = {
    "best_days_from_bronze": ("best_days", {"silver": "SELECT * FROM gated_bronze"}),
    "normalize_observations": ("normalized_bronze", {}),
    "conform_silver": ("normalized_bronze", {}),
}


def text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in DEPENDS_ON.get(name, []):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str) -> str:
    """One self-contained SELECT computing the relation ``name``."""
    target, overrides = VARIANTS.get(name, (name, {}))
    order: list[str] = []
    for body in overrides.values():
        for rel in sorted(DEPENDS_ON):
            if rel in body:
                _order(rel, order)
    _order(target, order)
    ctes = []
    for rel in order[:-1]:
        body = overrides.get(rel, text(rel))
        ctes.append(f"{rel} AS (\n{body}\n)")
    final = text(order[-1])
    if not ctes:
        return final
    return "WITH " + ",\n".join(ctes) + "\n" + final


def available() -> list[str]:
    """Names with a reference statement."""
    return sorted([p.stem for p in SQL_DIR.glob("*.sql")] + list(VARIANTS))
