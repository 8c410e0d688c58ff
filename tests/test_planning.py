"""Recurring series, budgets and forecast accuracy on hand-built rows."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from ledgerflow.operators import history as H
from ledgerflow.operators.accuracy import forecast_accuracy
from ledgerflow.operators.budget import budget_report
from ledgerflow.operators.recurring import recurring_series
from ledgerflow.sources.schemas import CASH_FORECASTS, CASH_TRANSACTIONS

TS = _dt.datetime(2024, 1, 1)


def tx(i, date, amount=10, kind="inflow", category="Rent", entity=1):
    return (i, entity, _dt.date.fromisoformat(date), "memo", category, None, Decimal(amount), kind, None, None, None, None, TS)


def frame(spark, rows):
    return spark.createDataFrame(rows, CASH_TRANSACTIONS)


def test_monthly_series_and_its_next_date(spark):
    rows = [tx(1, "2024-01-01"), tx(2, "2024-02-01"), tx(3, "2024-03-01", 11), tx(4, "2024-03-01"), tx(5, "2024-01-05", category="Odd"), tx(6, "2024-01-06", category="Odd"), tx(7, "2024-03-06", category="Odd")]
    rows += [tx(8, "2024-01-01", category="Twice"), tx(9, "2024-01-08", category="Twice")]
    got = {r.category: r for r in recurring_series(frame(spark, rows), _dt.date(2024, 3, 31)).collect()}
    rent = got["Rent"]
    assert (rent.occurrences, rent.median_gap, rent.cadence, rent.mean_amount, rent.next_date) == (3, 30.0, "monthly", Decimal("13.67"), _dt.date(2024, 3, 31))
    assert got["Odd"].cadence is None and got["Odd"].next_date is None and got["Odd"].median_gap == 30.5 and "Twice" not in got


def test_budget_lines_of_all_periods(spark):
    lines = [(1, "Rent", "outflow", period, _dt.date.fromisoformat(start), Decimal(amount)) for period, start, amount in (
        ("month", "2024-01-01", 31), ("month", "2024-02-01", 29), ("quarter", "2024-01-01", 91), ("year", "2024-01-01", 366), ("month", "2024-03-01", 5), ("year", "2023-01-01", 999))]
    budget = spark.createDataFrame(lines, "entity_id bigint, category string, transaction_type string, period string, period_start date, amount decimal(18,2)")
    rows = [tx(1, "2024-01-01", 50, "outflow"), tx(2, "2024-02-10", 20, "outflow"), tx(3, "2024-02-11", 1, "outflow"), tx(4, "2023-12-31", 7, "outflow"), tx(5, "2024-01-02", 8)]
    got = {r.transaction_type: r for r in budget_report(frame(spark, rows), budget, _dt.date(2024, 2, 10)).collect()}
    assert got["outflow"][3:7] == (522, 31 + 10 + 41 + 41, 70, -53) and abs(got["outflow"].variance_pct + 5300 / 123) < 1e-9
    assert got["inflow"][3:] == (0, 0, 8, 8, None)


def test_accuracy_over_long_periods_and_saved_twice(spark):
    def saved(i, start, end, net, at=1):
        days = [_dt.date.fromisoformat(d) for d in ("2024-01-01", start, end)]
        return (i, 1, *days, Decimal(0), Decimal(0), Decimal(net), Decimal(0), None, "ensemble", _dt.datetime(2024, 1, at))

    forecasts = [saved(1, "2024-01-02", "2024-01-02", 5), saved(2, "2024-01-02", "2024-01-02", 7), saved(3, "2024-01-03", "2024-01-08", 30, 2), saved(4, "2024-01-03", "2024-01-08", 99), saved(5, "2024-01-09", "2024-02-20", 1)]
    rows = [tx(1, "2024-01-02", 10), tx(2, "2024-01-04", 25), tx(2, "2024-01-04", 25), tx(3, "2024-01-08", 5, "outflow"), tx(4, "2024-01-09", 100)]
    got = forecast_accuracy(frame(spark, rows), spark.createDataFrame(forecasts, CASH_FORECASTS), _dt.date(2024, 1, 31)).collect()
    assert [tuple(r)[2:9] for r in got] == [("up_to_7", 2, 37, 30, 6.5, ((9 + 100) / 2) ** 0.5, 3.5)] and abs(got[0].wape - 13 / 30) < 1e-12


def test_a_ledger_without_kept_rows_counts_zero(spark):
    rows = [tx(1, "2024-01-02"), tx(1, "2024-01-02"), tx(2, "2024-01-02", kind="transfer"), tx(3, "2024-01-02", kind="transfer", entity=2), tx(4, "2024-01-02", kind=None, entity=2)]
    assert {tuple(r) for r in H.transaction_count(frame(spark, rows)).collect()} == {(1, 1), (2, 0)}
