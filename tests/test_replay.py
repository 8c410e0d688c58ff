"""Forecasts by size, replayed forecasts and their bands, against the forecasts of the single jobs."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import features as FE
from ledgerflow.operators import history as H
from ledgerflow.operators import models as MO
from ledgerflow.operators import replay as RP
from ledgerflow.plans import jobs, reports
from ledgerflow.session import checkpoint_dir, output_dir
from ledgerflow.sources.tables import read_published, read_table

AS_OF = _dt.date(2024, 12, 31)
CUTOFF = AS_OF - _dt.timedelta(days=30)


def test_forecasts_scale_with_a_ledgers_amounts(spark, sf001):
    tx = read_table(spark, sf001, "cash_transactions")
    larger = tx.withColumn("amount", F.when(F.col("entity_id") == 1, F.col("amount") * 1000).otherwise(F.col("amount")).cast("decimal(18,2)"))

    def forecasts(rows):
        split_fm = FE.with_split(FE.feature_matrix(H.daily_flows_dense(rows, AS_OF)))
        scale = MO.target_scale(split_fm)
        models = MO.fit_models(MO.standardise_target(split_fm, scale), forest=False)
        scored = MO.restore_target(MO.score_days(split_fm, models, F.array(F.lit(AS_OF))), scale)
        return {r.entity_id: r.linear_prediction for r in scored.collect()}

    one, thousand = forecasts(tx), forecasts(larger)
    assert thousand[1] == pytest.approx(1000 * one[1], rel=1e-6)
    assert all(thousand[i] == pytest.approx(one[i], rel=1e-5, abs=0.01) for i in one if i != 1)


def test_run_by_size_reports_errors_per_ledger_and_is_saved(spark, sf001):
    root = f"{output_dir(spark)}/by-size"
    rows = reports.forecast_run_by_size(spark, sf001, AS_OF, days=10, model="linear_regression", root=root)
    ledgers = rows.select("entity_id").distinct().count()
    assert rows.count() == 10 * ledgers
    assert read_published(spark, f"{root}/forecast_run_by_size", "ledger_errors").count() == 3 * ledgers


def test_a_replay_sees_only_what_was_known(spark, sf001):
    checkpoint_dir(spark)
    daily = H.daily_flows(read_table(spark, sf001, "cash_transactions"), AS_OF, days=900)
    got = {(r.entity_id, r.method, r.date): float(r.predicted_net_flow) for r in RP.replay(daily, [CUTOFF, CUTOFF - _dt.timedelta(days=30)], 30).where(F.col("cutoff") == F.lit(CUTOFF)).collect()}
    seasonal = {(r.entity_id, "seasonal", r.date): float(r.predicted_net_flow) for r in jobs.seasonal_baseline_forecast(spark, sf001, CUTOFF, 30).collect()}
    frame, _ = reports.forecast_frame(spark, sf001, CUTOFF, 200, "linear_regression")
    linear = {(r.entity_id, "linear_regression", r.date): float(r.predicted_net_flow) for r in frame.where(F.col("date") > F.lit(CUTOFF)).collect()}
    assert {method for _, method, _ in got} == set(RP.METHODS)
    for (entity, method, date), value in got.items():
        assert CUTOFF < date <= AS_OF
        expected = seasonal if method == "seasonal" else linear
        if method in ("seasonal", "linear_regression"):
            assert value == pytest.approx(expected[entity, method, date], rel=1e-6, abs=0.011)


def rated(spark, rows):
    return spark.createDataFrame(rows, "entity_id long, cutoff date, method string, date date, predicted_net_flow decimal(18,2), actual decimal(18,2)")


def test_method_errors_and_ties(spark):
    from decimal import Decimal as D

    day = CUTOFF + _dt.timedelta(days=1)
    rows = [(1, CUTOFF, m, day, D(p), D(10)) for m, p in (("seasonal", 12), ("ensemble", 8), ("random_forest", 13))]
    got = {r.method: tuple(r)[2:] for r in RP.method_errors(rated(spark, rows + [(1, CUTOFF, "seasonal", day, D(10), D(10))] + [(1, CUTOFF, "ensemble", day, D(10), D(10))])).collect()}
    assert got == {"ensemble": (2, 1.0, 2**0.5, -1.0, True), "seasonal": (2, 1.0, 2**0.5, 1.0, False), "random_forest": (1, 3.0, 3.0, 3.0, False)}


def test_bands_leave_the_tail_out(spark):
    from decimal import Decimal as D

    cutoffs = [CUTOFF - _dt.timedelta(days=30 * k) for k in (1, 2)]
    # Errors 1 to 20 over two replays: a tail of ten percent leaves 1 and 20 at the ends of the band, the second ones.
    past = rated(spark, [(1, cutoffs[i % 2], "seasonal", cutoffs[i % 2] + _dt.timedelta(days=8 + i // 2), D(0), D(i + 1)) for i in range(20)])
    forecasts = past.where("actual = 1").withColumn("predicted_net_flow", F.lit(D(100)))
    row = RP.with_intervals(forecasts, past, 10).first()
    assert (row.horizon, row.lower, row.upper) == ("8_to_30", 102, 119)
    covered = {r.cutoff: (r.coverage, r.days) for r in RP.interval_coverage(past, 10).collect()}
    assert covered == {cutoffs[0]: (0.9, 10), cutoffs[1]: (0.9, 10)}
