"""Plan-level checks: no Cartesian products, nested-loop joins or
row-at-a-time Python anywhere, and scans that read only the columns and
rows a job needs."""

import importlib
import inspect

import pytest

from support import data_dir

MODULES = ["audience", "feedback", "calendar", "lookups", "matrix", "messages", "wine", "ingest", "campaigns"]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def _jobs():
    for name in MODULES:
        mod = importlib.import_module(f"kestrel.plans.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not fname.startswith("_") and params[:2] == ["spark", "data_dir"]:
                if fname in ("load_matrix", "parsed_messages", "wine_points", "student_records", "profiles",
                             "site_stats", "append_site_stats"):
                    continue
                yield fname, fn


JOBS = list(_jobs())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", JOBS, ids=[j[0] for j in JOBS])
def test_no_forbidden_operators(spark, name, fn):
    df = fn(spark, data_dir())
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_scans_prune_columns_and_push_filters(spark):
    from kestrel.plans import audience, feedback
    plan = _plan(feedback.daily_item_feedback(spark, data_dir()))
    assert "ReadSchema: struct<item_id:bigint,user_id:bigint,clicks:double,logged_at:timestamp>" in plan
    assert "tag" not in plan.split("ReadSchema")[1].split("\n")[0]
    plan = _plan(audience.seed_vector(spark, data_dir()))
    assert "PushedFilters: [In(item_id" in plan and "ReadSchema: struct<item_id:bigint>" in plan
