"""Plan checks: no Python UDFs anywhere, date bounds and rule filters pushed into the parquet scan, column
pruning, and every series window partitioned by ledger."""

from __future__ import annotations

import datetime as _dt
import inspect

import pytest

from ledgerflow.plans import jobs

from .conftest import data_root

AS_OF = _dt.date(2024, 12, 31)
MODEL_JOBS = {"linear_model", "forest_model", "ensemble_prediction", "model_metrics", "best_model", "feature_importance"}
JOBS = sorted(
    n
    for n, f in vars(jobs).items()
    if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_") and n not in MODEL_JOBS
)


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_and_partitioned_windows(spark, name):
    df = getattr(jobs, name)(spark, f"{data_root()}/sf0.01")
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if line.startswith("(") and line.split(")", 1)[1].strip() == "Window":
            spec = next(x for x in lines[i + 1 : i + 6] if x.startswith("Arguments"))
            assert "entity_id" in spec, spec


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(jobs.summary_stats(spark, f"{data_root()}/sf0.01", AS_OF))
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    read = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "GreaterThanOrEqual(transaction_date,2023-01-01)" in pushed
    assert "LessThanOrEqual(transaction_date,2024-12-31)" in pushed
    assert "In(transaction_type, [inflow,outflow])" in pushed
    assert "IsNotNull(description)" in pushed and "IsNotNull(category)" in pushed
    assert "created_at" not in read and "subcategory" not in read


def test_top_k_is_cut_before_the_shuffle(spark):
    text = plan_text(jobs.top_customers(spark, f"{data_root()}/sf0.01"))
    assert "WindowGroupLimit" in text
