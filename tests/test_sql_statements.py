"""Every job that has a SQL statement beside it agrees with that
statement, run by DuckDB over the same tables, on the regular tables and on
the small copy with nulls, repeated rows and repeated keys."""

import importlib

import pytest

from support import assert_same_rows, data_dir, duck, odd_dir

PLAN_MODULES = ["audience", "feedback", "calendar", "lookups", "matrix", "messages", "wine",
                "ingest", "streams", "campaigns"]


def _cases():
    for name in PLAN_MODULES:
        sql_mod = importlib.import_module(f"kestrel.plans.{name}_sql")
        for const in sorted(dir(sql_mod)):
            if const.endswith("_SQL") and not const.startswith("_"):
                yield name, const[:-4].lower(), const


CASES = list(_cases())


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("module,job,const", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql_statement(spark, module, job, const, folder):
    plans = importlib.import_module(f"kestrel.plans.{module}")
    sql = getattr(importlib.import_module(f"kestrel.plans.{module}_sql"), const)
    where = data_dir("0.01") if folder == "sf" else odd_dir()
    assert_same_rows(getattr(plans, job)(spark, where), duck(where, sql), rel=1e-7)
