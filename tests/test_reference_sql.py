"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables: a clean folder and a dirty one (nulls, NaN,
repeated rows and keys, case and space variants)."""

import importlib
import os

import pytest

from oracle import assert_same

MODULES = ["cleaning", "reports", "rfm", "series", "demand_plans", "feed", "stock", "customers", "ledger", "impact"]


def _cases():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"salescope.plans.{m}")
        except ModuleNotFoundError:
            continue
        for name in sorted(dir(mod)):
            if not name.endswith("_SQL"):
                continue
            job = getattr(mod, name[: -len("_SQL")].lower(), None)
            if callable(job):
                out.append(pytest.param(job, getattr(mod, name), id=f"{m}.{job.__name__}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_sql(spark, job, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} tables absent")
    assert_same(job(spark, path), sql, path)
