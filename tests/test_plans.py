"""Plan shape: SQL-expressible jobs run entirely in the JVM (no Python UDF
nodes), and windows never run over raw sales lines."""

import importlib
import os

import pytest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
MODULES = ["cleaning", "reports", "rfm", "series", "demand_plans", "feed", "stock", "customers"]


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"salescope.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and callable(getattr(mod, name[:-4].lower(), None)):
                out.append(pytest.param(getattr(mod, name[:-4].lower()), id=f"{m}.{name[:-4].lower()}"))
    return out


@pytest.mark.parametrize("job", _jobs())
def test_no_python_in_sql_jobs(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_fit_is_the_only_python_step(spark):
    from salescope.plans.forecasting import forecast_fit

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = forecast_fit(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInPandas" in plan
    assert not any(n in plan for n in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"))


def test_series_windows_are_on_reduced_rows(spark):
    from salescope.plans.series import category_sales_anomalies

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = category_sales_anomalies(spark, folder)._jdf.queryExecution().executedPlan().toString()
    window_part = plan[plan.index("Window"):]
    # the window's input is the per-category daily aggregate, partitioned by category
    assert "HashAggregate" in window_part and "category" in plan.split("Window", 1)[1].split("\n", 1)[0]


@pytest.mark.parametrize("name", ["cleaning.cleaning_audit", "rfm.rfm_metrics", "rfm.rfm_metrics_rowcount"])
def test_sales_are_read_once(spark, monkeypatch, name):
    """All plans that a job runs, those of tables written on the way included, scan the sales lines once."""
    from pyspark.sql import DataFrameWriter

    module, job = name.split(".")
    plans, write = [], DataFrameWriter.parquet

    def parquet(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = getattr(importlib.import_module(f"salescope.plans.{module}"), job)(spark, folder)
    plans.append(df._jdf.queryExecution().executedPlan().toString())
    assert sum(line.count("transactions.parquet") for plan in plans for line in plan.splitlines() if "FileScan" in line) == 1
