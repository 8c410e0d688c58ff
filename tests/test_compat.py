"""Both modes of each switch that keeps a legacy rule."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from ledgerflow.operators import features as FE
from ledgerflow.operators import forecast as FC
from ledgerflow.operators import history as H
from ledgerflow.operators import liquidity as L
from ledgerflow.operators import payables as P
from ledgerflow.sources.schemas import ACCOUNTS_PAYABLE, ACCOUNTS_RECEIVABLE

from .test_edge_cases import AS_OF, D, ap_row, ar_row, tx_frame, tx_row


def test_days_until_due(spark):
    ap = spark.createDataFrame([ap_row(1, AS_OF)], ACCOUNTS_PAYABLE)
    assert P.ap_summary(ap, AS_OF).first()["overdue_amount"] == D(0)
    assert P.ap_summary(ap, AS_OF, compat=True).first()["overdue_amount"] == D(100)


def test_open_ended_lookbacks(spark):
    rows = [tx_row(1, AS_OF, 100), tx_row(2, AS_OF + _dt.timedelta(days=10), 50)]
    tx = tx_frame(spark, rows)
    assert H.category_breakdown(tx, AS_OF).first()["total"] == D(100)
    assert H.category_breakdown(tx, AS_OF, compat=True).first()["total"] == D(150)
    empty = spark.createDataFrame([], ACCOUNTS_RECEIVABLE)
    empty_ap = spark.createDataFrame([], ACCOUNTS_PAYABLE)
    assert L.key_metrics(tx, empty, empty_ap, AS_OF, compat=True).first()["inflows_30d"] == D(150)


def test_payment_order(spark):
    rows = [ap_row(1, AS_OF - _dt.timedelta(days=5)), ap_row(2, AS_OF + _dt.timedelta(days=3))]
    ap = spark.createDataFrame(rows, ACCOUNTS_PAYABLE)
    ranks = {r["id"]: r["payment_rank"] for r in P.payment_schedule(ap, AS_OF).collect()}
    assert ranks == {1: 1, 2: 2}
    ranks = {r["id"]: r["payment_rank"] for r in P.payment_schedule(ap, AS_OF, compat=True).collect()}
    assert ranks == {1: 2, 2: 1}


def test_seven_day_payments(spark):
    ar = spark.createDataFrame([ar_row(1, AS_OF, amount=1000)], ACCOUNTS_RECEIVABLE)
    ap = spark.createDataFrame([ap_row(1, AS_OF + _dt.timedelta(days=3), amount=200)], ACCOUNTS_PAYABLE)
    week = {r["horizon_days"]: r["expected_payments"] for r in L.cash_flow_impact(ar, ap, AS_OF, compat=True).collect()}
    assert week[7] == D(0) and week[30] == D(200)


def test_negative_net_split(spark):
    fc = spark.createDataFrame([(1, AS_OF, D(-100))], "entity_id long, date date, predicted_net_flow decimal(18,2)")
    r = FC.net_flow_split(fc).first()
    assert (r["predicted_inflow"], r["predicted_outflow"]) == (D(400), D(500))
    r = FC.net_flow_split(fc, compat=True).first()
    assert (r["predicted_inflow"], r["predicted_outflow"]) == (D(0), D(0))


def test_trailing_features_include_the_day_in_compat(spark):
    rows = [tx_row(i, AS_OF - _dt.timedelta(days=9 - i), 10 * (i + 1)) for i in range(10)]
    dense = H.daily_flows_dense(tx_frame(spark, rows), AS_OF)
    last = F.col("date") == F.lit(AS_OF)
    strict = FE.rolling_mean_features(dense).where(last).first()["inflow_ma_7"]
    leaky = FE.rolling_mean_features(dense, compat=True).where(last).first()["inflow_ma_7"]
    assert strict == sum(10 * (i + 1) for i in range(2, 9)) / 7
    assert leaky == sum(10 * (i + 1) for i in range(3, 10)) / 7


def test_forecast_run_in_both_modes(spark):
    import os
    import uuid

    from ledgerflow.plans import reports
    from ledgerflow.session import output_dir

    from .conftest import data_root

    path = f"{data_root()}/sf0.001"
    root = os.path.join(output_dir(spark), f"compat-{uuid.uuid4().hex}")
    legacy = reports.forecast_run(spark, path, AS_OF, days=20, root=root, compat=True)
    negative = legacy.where(F.col("predicted_net_flow") < 0)
    assert negative.where((F.col("predicted_inflow") != 0) | (F.col("predicted_outflow") != 0)).count() == 0
    current = reports.forecast_run(spark, path, AS_OF, days=20, root=root)
    assert current.where(F.col("predicted_inflow") - F.col("predicted_outflow") != F.col("predicted_net_flow")).count() == 0
