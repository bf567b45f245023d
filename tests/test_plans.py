"""Plan shapes: no Python in any question, pruned scans, partial aggregation and bounded top-k."""

import inspect

import pytest

from meteolake.plans import questions

NAMES = [n for n, f in inspect.getmembers(questions, inspect.isfunction)
         if f.__module__ == questions.__name__ and not n.startswith("_")
         and n not in ("table", "observations", "history", "snapshots", "stations", "pick_compare_date")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_evaluation(spark, small, name):
    plan = _plan(getattr(questions, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(questions.dim_date(spark, small))
    assert "ReadSchema: struct<event_date:date>" in plan


def test_scope_filter_reaches_the_scan(spark, small):
    plan = _plan(questions.filter_scope(spark, small))
    assert "PushedFilters" in plan and "event_year" in plan.split("PushedFilters")[1]


def test_dedupe_limits_each_key_before_the_shuffle(spark, small):
    plan = _plan(questions.normalize_observations(spark, small))
    shuffle = plan.index("Exchange hashpartitioning(city")
    assert "WindowGroupLimit" in plan[:shuffle] and "WindowGroupLimit" in plan[shuffle:]


def test_rankings_limit_each_group_before_the_window(spark, small):
    assert "WindowGroupLimit" in _plan(questions.best_days(spark, small))


def test_merge_never_aggregates_stored_rows(spark, small):
    plan = _plan(questions.merge_incremental(spark, small))
    assert "LeftAnti" in plan
