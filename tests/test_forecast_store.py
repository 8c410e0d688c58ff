"""The forecast store's merge rules on hand-built saved runs."""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.session import output_dir
from ledgerflow.sources.schemas import CASH_FORECASTS
from ledgerflow.sources.sinks import forecast_save

AS_OF = _dt.date(2024, 12, 30)
TS = _dt.datetime(2024, 12, 1)


def saved_row(i, entity, run_date, model="ensemble", confidence=0.7):
    d = run_date + _dt.timedelta(days=1)
    m = Decimal("1.00")
    return (i, entity, run_date, d, d, m, m, m, m, confidence, model, TS)


def test_merge_rules_and_idempotence(spark):
    saved = spark.createDataFrame(
        [
            saved_row(1, 1, _dt.date(2024, 12, 23)),  # earlier run of the run's ledger: kept
            saved_row(2, 1, AS_OF, model="random_forest"),  # same run date, other model: replaced
            saved_row(3, 1, _dt.date(2025, 1, 6)),  # later run of the run's ledger: removed
            saved_row(4, 2, _dt.date(2025, 1, 6), confidence=None),  # other ledger: kept, NULL reads 0.8
        ],
        CASH_FORECASTS,
    )
    run = spark.createDataFrame(
        [(1, AS_OF + _dt.timedelta(days=k), Decimal("5.00"), Decimal("4.00"), Decimal("1.00"), Decimal(k), 0.9, "ensemble") for k in (1, 2)],
        "entity_id long, date date, predicted_inflow decimal(18,2), predicted_outflow decimal(18,2), "
        "predicted_net_flow decimal(18,2), cumulative_net_flow decimal(18,2), confidence double, model_used string",
    )
    root = os.path.join(output_dir(spark), f"store-{uuid.uuid4().hex}")
    first = forecast_save(spark, run, AS_OF, root, initial=saved)
    rows = {(r["entity_id"], r["forecast_date"], r["model_used"], r["forecast_period_start"]): r for r in first.collect()}
    assert len(rows) == 4
    assert (1, _dt.date(2024, 12, 23), "ensemble", _dt.date(2024, 12, 24)) in rows
    assert not any(k[0] == 1 and k[1] == _dt.date(2025, 1, 6) for k in rows)
    assert not any(k[2] == "random_forest" for k in rows)
    assert rows[(2, _dt.date(2025, 1, 6), "ensemble", _dt.date(2025, 1, 7))]["confidence_level"] == 0.8
    new = first.where((F.col("entity_id") == 1) & (F.col("forecast_date") == F.lit(AS_OF)))
    assert sorted(r["forecast_period_start"] for r in new.collect()) == [_dt.date(2024, 12, 31), _dt.date(2025, 1, 1)]
    second = forecast_save(spark, run, AS_OF, root, initial=saved)
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, first.collect()))


def test_saving_a_run_leaves_other_files_untouched(spark):
    root = os.path.join(output_dir(spark), f"store-{uuid.uuid4().hex}")
    one = "entity_id long, date date, predicted_inflow decimal(18,2), predicted_outflow decimal(18,2), predicted_net_flow decimal(18,2), cumulative_net_flow decimal(18,2), confidence double, model_used string"

    def save(entity, as_of):
        money = [Decimal("1.00")] * 4
        return forecast_save(spark, spark.createDataFrame([(entity, as_of + _dt.timedelta(days=1), *money, 0.9, "ensemble")], one), as_of, root)

    def files():
        return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(root) for f in names}

    save(1, AS_OF)
    save(2, AS_OF)
    before = files()
    # A run dated earlier replaces the later one of its ledger only.
    rows = save(2, AS_OF - _dt.timedelta(days=7)).collect()
    assert sorted((r.entity_id, r.forecast_date) for r in rows) == [(1, AS_OF), (2, AS_OF - _dt.timedelta(days=7))]
    assert before.items() <= files().items()
