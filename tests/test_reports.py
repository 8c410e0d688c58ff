"""The forecast and scenario runs: shapes, laws, the saved run and the scenario ordering."""

from __future__ import annotations

import datetime as _dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import jobs, reports
from ledgerflow.session import output_dir
from ledgerflow.sources.sinks import live_forecasts
from ledgerflow.sources.tables import read_published, read_table

from .conftest import data_root

AS_OF = _dt.date(2024, 12, 31)


@pytest.fixture(scope="module")
def run(spark):
    root = os.path.join(output_dir(spark), f"forecast-{uuid.uuid4().hex}")
    path = f"{data_root()}/sf0.01"
    rows = reports.forecast_run(spark, path, AS_OF, days=30, model="ensemble", root=root)
    return root, path, rows


def test_forecast_run_rows_and_laws(spark, run):
    root, path, rows = run
    eligible = jobs.train_test_split(spark, path, AS_OF).select("entity_id").distinct()
    assert rows.count() == 30 * eligible.count()
    last = jobs.daily_flows(spark, path, AS_OF).groupBy("entity_id").agg(F.max("date").alias("last"))
    span = rows.groupBy("entity_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi")).join(last, "entity_id")
    assert span.where((F.datediff("lo", "last") != 1) | (F.datediff("hi", "last") != 30)).count() == 0
    assert rows.where(F.col("predicted_inflow") - F.col("predicted_outflow") != F.col("predicted_net_flow")).count() == 0
    ends = rows.groupBy("entity_id").agg(F.max_by("cumulative_net_flow", "date").alias("c"), F.sum("predicted_net_flow").alias("s"))
    assert ends.where(F.col("c") != F.col("s")).count() == 0
    assert rows.where(F.col("model_used") != "ensemble").count() == 0
    assert rows.agg(F.max("confidence")).first()[0] == 0.9


def test_forecast_run_is_saved_once(spark, run):
    root, path, rows = run
    saved = live_forecasts(spark, root)
    mine = saved.where(F.col("forecast_date") == F.lit(AS_OF)).join(rows.select("entity_id").distinct(), "entity_id")
    assert mine.count() == rows.count()
    assert read_published(spark, f"{root}/forecast_run", "model_metrics").count() == 3
    reports.forecast_run(spark, path, AS_OF, days=30, model="ensemble", root=root).count()
    again = live_forecasts(spark, root)
    assert again.count() == saved.count()


def test_unknown_model_is_an_error(spark):
    with pytest.raises(ValueError):
        reports.forecast_run(spark, f"{data_root()}/sf0.001", AS_OF, model="arima")


def test_scenario_run_laws(spark):
    out = reports.scenario_run(spark, f"{data_root()}/sf0.01", AS_OF).collect()
    by = {}
    for r in out:
        assert r["final_cash_position"] == r["total_net_flow"]
        assert r["total_scenarios"] == 3
        assert r["risk_level"] == ("HIGH" if r["negative_scenarios"] > 0 else "LOW")
        by.setdefault(r["entity_id"], {})[r["scenario"]] = r["total_net_flow"]
    for s in by.values():
        assert s["optimistic"] >= s["realistic"] >= s["pessimistic"]


def test_saved_run_feeds_the_rollups(spark, run):
    from ledgerflow.plans import bundles
    from ledgerflow.sources.sinks import saved_run

    root, path, rows = run
    daily = saved_run(spark, root, AS_OF)
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, rows.collect()))
    rollups = bundles.forecast_rollups(daily)
    weekly = rollups.weekly.groupBy("entity_id").agg(F.sum("predicted_net_flow").alias("w"))
    summary = rollups.summary.select("entity_id", "total_predicted_net_flow", "final_cumulative_cash")
    j = weekly.join(summary, "entity_id")
    assert j.where((F.col("w") != F.col("total_predicted_net_flow")) | (F.col("w") != F.col("final_cumulative_cash"))).count() == 0


def test_history_report_takes_a_history_length(spark, sf001, tmp_path):
    got = reports.history_report(spark, sf001, "2024-12-31", str(tmp_path), days=60)
    rows = read_table(spark, sf001, "cash_transactions").where(
        "transaction_type in ('inflow', 'outflow') and description is not null and category is not null"
        " and transaction_date between date'2024-11-01' and date'2024-12-31'"
    )
    expected = {r["entity_id"]: r["n"] for r in rows.groupBy("entity_id").agg(F.countDistinct("id").alias("n")).collect()}
    assert {r["entity_id"]: r["total_transactions"] for r in got.collect()} == expected
