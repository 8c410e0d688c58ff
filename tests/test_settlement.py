"""Payments applied to invoices, on made-up rows, against applying them one by one."""

from __future__ import annotations

import datetime as _dt
import random
from decimal import Decimal

from ledgerflow.operators import settlement as ST
from ledgerflow.sources.schemas import ACCOUNTS_PAYABLE, ACCOUNTS_RECEIVABLE, CASH_TRANSACTIONS

AS_OF, TS = _dt.date(2024, 3, 31), _dt.datetime(2024, 1, 1)


def day(n):
    return _dt.date(2024, 1, 1) + _dt.timedelta(days=n)


def paid(i, at, amount, party=1, kind="inflow", category="Sales"):
    parties = (party, None) if kind == "inflow" else (None, party)
    return (i, 1, day(at), "memo", category, None, Decimal(amount), kind, None, None, *parties, TS)


def invoice(i, at, amount, party=1, status="outstanding", due=30):
    return (i, 1, party, f"INV-{i}", day(at), day(at + due), Decimal(amount), None, status, 30, "Party", None if party != 9 else "x", TS)


def applied(spark, receipts, invoices):
    rows, left = ST.cash_application(spark.createDataFrame(receipts, CASH_TRANSACTIONS), spark.createDataFrame(invoices, ACCOUNTS_RECEIVABLE), AS_OF)
    return {(r.invoice_id, r.transaction_id): (r.applied_amount, r.days_to_pay) for r in rows.collect()}, {r.transaction_id: r.unapplied_amount for r in left.collect()}


def test_a_receipt_pays_the_oldest_invoices_first(spark):
    got, left = applied(spark, [paid(7, 9, 120)], [invoice(1, 0, 100), invoice(2, 4, 50)])
    assert got == {(1, 7): (100, 9), (2, 7): (20, 5)} and left == {7: 0}


def test_what_exceeds_the_open_invoices_is_lost(spark):
    receipts = [paid(1, 0, 30), paid(2, 5, 80), paid(2, 5, 80), paid(3, 8, 10), paid(4, 9, 5, category=None), paid(5, 95, 99)]
    got, left = applied(spark, receipts, [invoice(1, 2, 50), invoice(2, 8, 25), invoice(3, 3, 40, status="void"), invoice(4, 3, 40, party=2)])
    assert got == {(1, 2): (50, 3), (2, 3): (10, 0)} and left == {1: 30, 2: 30, 3: 0}


def one_by_one(receipts, invoices):
    out, owed = {}, {r[0]: r[6] for r in invoices}
    for r in sorted(receipts, key=lambda r: (r[2], r[0])):
        rest = r[6]
        for i in sorted(invoices, key=lambda i: (i[4], i[0])):
            if i[2] == r[10] and i[4] <= r[2] and rest and owed[i[0]]:
                part = min(rest, owed[i[0]])
                out[i[0], r[0]] = (part, (r[2] - i[4]).days)
                owed[i[0]] -= part
                rest -= part
    return out


def test_random_payments_match_applying_them_one_by_one(spark):
    draw = random.Random(3)
    for _ in range(3):
        receipts = [paid(i, draw.randrange(60), draw.randrange(1, 90), draw.randrange(3)) for i in range(120)]
        invoices = [invoice(i, draw.randrange(60), draw.randrange(1, 70), draw.randrange(3)) for i in range(120)]
        assert applied(spark, receipts, invoices)[0] == one_by_one(receipts, invoices)


def test_payment_patterns_count_unpaid_invoices_that_are_due(spark):
    tx = spark.createDataFrame([paid(1, 10, 60), paid(2, 20, 60), paid(3, 20, 5, party=4), paid(4, 6, 70, party=8, kind="outflow")], CASH_TRANSACTIONS)
    # Paid in full after 20 days; paid in full after 15; due but open; not yet due; and a party that paid only a part.
    ar = [invoice(1, 0, 100), invoice(2, 5, 20), invoice(3, 6, 10), invoice(4, 80, 10), invoice(5, 0, 50, party=4)]
    ap = spark.createDataFrame([invoice(1, 0, 70, party=8, due=400)[:11] + ("Rent", TS)], ACCOUNTS_PAYABLE)
    got = {(r.pattern_type, r.customer_id, r.vendor_id): r[4:] for r in ST.payment_patterns(tx, spark.createDataFrame(ar, ACCOUNTS_RECEIVABLE), ap, AS_OF).collect()}
    assert got == {("customer_payment", 1, None): (2, 17.5, 12.5**0.5, 2 / 3), ("vendor_payment", None, 8): (1, 6.0, 0.0, 1.0)}
