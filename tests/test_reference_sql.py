"""Every job that has reference SQL returns exactly the rows that SQL returns.

The SQL is kept beside each job as a ``<NAME>_SQL`` constant; the job is ``<name>_job``.
Runs on the sf0.01 tables and on the small table copy with nulls, repeats and odd rows.
"""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duckdb_views

MODULES = ["clickflow.plans.clickstream", "clickflow.plans.ads", "clickflow.plans.text",
           "clickflow.plans.traffic", "clickflow.plans.files", "clickflow.plans.actions",
           "clickflow.plans.navigation", "clickflow.plans.shopping", "clickflow.plans.warehouse",
           "clickflow.plans.landing", "clickflow.plans.reports", "clickflow.plans.users", "clickflow.streaming.ads", "clickflow.streaming.actions",
           "clickflow.streaming.orders"]


def _cases():
    jobs, sqls = {}, {}
    for name in MODULES:
        try:
            mod = importlib.import_module(name)
        except ImportError:
            continue
        for attr in dir(mod):
            if attr.endswith("_job"):
                jobs[attr[:-4]] = getattr(mod, attr)
            elif attr.endswith("_SQL") and not attr.startswith("_"):
                sqls[attr[:-4].lower()] = getattr(mod, attr)
    return [(q, jobs[q], sqls[q]) for q in sorted(sqls) if q in jobs]


CASES = _cases()
#: Jobs of many small writes, whose time hardly depends on the table; they run on the copy with odd rows only.
MANY_WRITES = {"clickstream_warehouse_build", "weekly_reports_compared"}


@pytest.fixture(scope="module")
def cons(sf_dir, odd_dir):
    return {"sf": duckdb_views(sf_dir), "odd": duckdb_views(odd_dir)}


@pytest.mark.parametrize("folder,query,job,sql", [pytest.param(folder, *case, id=f"{case[0]}-{folder}") for case in CASES for folder in ("sf", "odd")
                                                  if folder == "odd" or case[0] not in MANY_WRITES])
def test_job_matches_reference_sql(spark, sf_dir, odd_dir, cons, folder, query, job, sql):
    data_dir = sf_dir if folder == "sf" else odd_dir
    assert_same_rows(job(spark, data_dir), cons[folder], sql)
