"""The weekly outlook on hand-built rows."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest

from ledgerflow.operators import outlook as OU
from ledgerflow.sources.schemas import ACCOUNTS_RECEIVABLE, CASH_TRANSACTIONS

AS_OF, TS = _dt.date(2024, 3, 31), _dt.datetime(2024, 1, 1)


def ago(days):
    return AS_OF - _dt.timedelta(days=days)


def test_weeks_opening_balance_and_run_rate(spark):
    predictions = spark.createDataFrame([(1, day, Decimal(amount)) for day, amount in ((AS_OF, 5), (ago(-7), 6), (ago(-8), 7), (ago(-15), 99))], "entity_id long, predicted_date date, expected_amount decimal(18,2)")
    schedule = spark.createDataFrame([(1, ago(-14), Decimal(20))], "entity_id long, recommended_payment_date date, amount decimal(18,2)")
    # Of the flows, only those without a party and of the last 30 days count: 30 in, 15 out.
    flows = [(30, 29, "inflow", None, None), (99, 30, "inflow", None, None), (15, 0, "outflow", 4, None), (99, 0, "inflow", 4, None), (99, 0, "outflow", None, 4)]
    tx = [(i, 1, ago(at), "memo", "Sales", None, Decimal(amount), kind, None, None, customer, vendor, TS) for i, (amount, at, kind, customer, vendor) in enumerate(flows)]
    opening = spark.createDataFrame([(1, Decimal(100))], "entity_id long, opening_balance decimal(18,2)")
    got = OU.liquidity_by_week(predictions, schedule, spark.createDataFrame(tx, CASH_TRANSACTIONS), AS_OF, weeks=2, opening=opening).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == [(1, ago(-1), 11, 0, 7, Decimal("3.50"), Decimal("14.50"), Decimal("114.50")), (2, ago(-8), 7, 20, 7, Decimal("3.50"), Decimal("-9.50"), 105)]


def test_learned_collections_follow_the_ages_at_payment(spark):
    # Made-up invoices of three customers: settled at ages 10 and 20, one open at age 15, one recorded as paid without a payment.
    invoices = [(i, 1, i, f"INV-{i}", ago(days), ago(0), Decimal(amount), None, status, 30, "Party", None, TS) for i, days, amount, status in ((1, 40, 100, None), (2, 40, 50, None), (3, 15, 90, None), (4, 15, 90, "paid"))]
    tx = [(i, 1, ago(at), "memo", "Sales", None, Decimal(amount), "inflow", None, None, i, None, TS) for i, at, amount in ((1, 30, 100), (2, 20, 50), (3, 1, 30))]
    got = OU.collections_learned(spark.createDataFrame(tx, CASH_TRANSACTIONS), spark.createDataFrame(invoices, ACCOUNTS_RECEIVABLE), AS_OF, weeks=3).collect()
    assert [(r.week, r.week_start) for r in sorted(got)] == [(k, ago(6 - 7 * k)) for k in (1, 2, 3)]
    assert [r.expected_collections for r in sorted(got)] == pytest.approx([60, 0, 0])
