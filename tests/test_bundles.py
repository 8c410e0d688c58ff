"""The bundles hold the same tables as the single jobs."""

from __future__ import annotations

import datetime as _dt

from ledgerflow.plans import bundles, jobs
from ledgerflow.sources.tables import read_table

from .conftest import data_root

AS_OF = _dt.date(2024, 12, 31)


def same(a, b) -> bool:
    def rows(df):
        return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))

    return a.columns == b.columns and rows(a) == rows(b)


def test_history_bundle(spark):
    path = f"{data_root()}/sf0.001"
    h = bundles.analyze_history(read_table(spark, path, "cash_transactions"), AS_OF)
    assert len(h.tables()) == 18
    assert same(h.weekly_volatility, jobs.weekly_volatility(spark, path, AS_OF))
    assert same(h.top_outflow_categories, jobs.top_outflow_categories(spark, path, AS_OF))


def test_invoice_bundles(spark):
    path = f"{data_root()}/sf0.001"
    ar, ap = read_table(spark, path, "accounts_receivable"), read_table(spark, path, "accounts_payable")
    r = bundles.analyze_receivables(ar, read_table(spark, path, "customers"), AS_OF)
    p = bundles.analyze_payables(ap, read_table(spark, path, "vendor_accounts"), AS_OF)
    assert same(r.collections_totals, jobs.collections_totals(spark, path, AS_OF))
    assert same(p.payments_weekly, jobs.payments_weekly(spark, path, AS_OF))
    c = bundles.cash_flow_outlook(ar, ap, AS_OF)
    assert same(c.working_capital, jobs.working_capital(spark, path))


def test_seasonal_bundle(spark):
    path = f"{data_root()}/sf0.001"
    s = bundles.predict_seasonal(read_table(spark, path, "cash_transactions"), AS_OF)
    assert same(s.seasonal_forecast, jobs.seasonal_baseline_forecast(spark, path, AS_OF))
