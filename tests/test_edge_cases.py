"""Hand-built rows for bucket edges, worked examples and odd input (NULLs, stray values, repeated ids)."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import forecast as FC
from ledgerflow.operators import history as H
from ledgerflow.operators import liquidity as L
from ledgerflow.operators import payables as P
from ledgerflow.operators import receivables as R
from ledgerflow.operators import scenarios as SC
from ledgerflow.operators import features as FE
from ledgerflow.sources.schemas import (
    ACCOUNTS_PAYABLE,
    ACCOUNTS_RECEIVABLE,
    CASH_TRANSACTIONS,
    CUSTOMERS,
)

AS_OF = _dt.date(2024, 3, 15)
TS = _dt.datetime(2024, 1, 1, 12, 0)


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def tx_row(i, day, amount, kind="inflow", entity=1, category="Sales", description="memo", recurring=None, pattern=None):
    return (i, entity, day, description, category, None, D(amount), kind, recurring, pattern, None, None, TS)


def tx_frame(spark, rows):
    return spark.createDataFrame(rows, CASH_TRANSACTIONS)


def ar_row(i, due, amount=100, paid=0, status="outstanding", customer=1, entity=1, terms=30):
    return (i, entity, customer, f"INV-{i}", due - _dt.timedelta(days=terms), due, D(amount),
            None if paid is None else D(paid), status, terms, "Customer", None, TS)


def ap_row(i, due, amount=100, paid=0, status="outstanding", vendor=1, entity=1):
    return (i, entity, vendor, f"V-{i}", due - _dt.timedelta(days=30), due, D(amount), D(paid), status, 30,
            "Vendor", "Supplies", TS)


def by_key(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_ar_aging_bucket_edges(spark):
    rows = [ar_row(i, AS_OF - _dt.timedelta(days=d)) for i, d in enumerate([0, 1, 30, 31, 60, 61, 90, 91, 120, 121])]
    aging = R.ar_aging(spark.createDataFrame(rows, ACCOUNTS_RECEIVABLE), AS_OF)
    counts = by_key(aging, "bucket", "count")
    assert [counts[b] for b in R.AR_AGING_BUCKETS] == [1, 2, 2, 2, 2, 1]
    assert sum(r["amount"] for r in aging.collect()) == D(1000)


def test_ar_aging_one_invoice_gives_six_rows(spark):
    aging = R.ar_aging(spark.createDataFrame([ar_row(1, AS_OF)], ACCOUNTS_RECEIVABLE), AS_OF).collect()
    assert len(aging) == 6
    assert sorted(r["count"] for r in aging) == [0, 0, 0, 0, 0, 1]
    assert all(r["average_amount"] == 0.0 for r in aging if r["count"] == 0)


def test_ap_aging_bucket_edges(spark):
    rows = [ap_row(i, AS_OF + _dt.timedelta(days=u)) for i, u in enumerate([-1, 0, 7, 8, 30, 31, 60, 61, 90, 91])]
    aging = P.ap_aging(spark.createDataFrame(rows, ACCOUNTS_PAYABLE), AS_OF)
    counts = by_key(aging, "bucket", "count")
    assert [counts[b] for b in P.AP_AGING_BUCKETS] == [1, 2, 2, 2, 2, 1]


def test_due_on_as_of_is_not_overdue(spark):
    ap = spark.createDataFrame([ap_row(1, AS_OF)], ACCOUNTS_PAYABLE)
    assert P.ap_enriched(ap, spark.createDataFrame([], "entity_id long, id long, vendor_name string, contact_email string, category string, payment_terms int, average_monthly_spend decimal(18,2), created_at timestamp"), AS_OF).first()["days_until_due"] == 0


def test_invalid_and_null_statuses(spark):
    rows = [
        ar_row(1, AS_OF, status=None),  # NULL reads outstanding: open
        ar_row(2, AS_OF, status="PAID"),  # stray value: left out
        ar_row(3, AS_OF, status="paid", paid=100),
        ar_row(4, AS_OF, status="partial", paid=None),  # NULL paid reads 0
    ]
    s = R.ar_summary(spark.createDataFrame(rows, ACCOUNTS_RECEIVABLE), AS_OF).first()
    assert s["number_of_invoices"] == 3
    assert s["outstanding_invoices"] == 2
    assert s["total_outstanding"] == D(200)
    assert s["total_collected"] == D(100)


def test_risk_classes_overlap_and_null_score(spark):
    customers = spark.createDataFrame(
        [(1, 1, "A", None, 70.0, 30.0, None, None, TS), (3, 1, "C", None, 85.0, 30.0, None, None, TS)], CUSTOMERS
    )
    rows = [
        ar_row(1, AS_OF - _dt.timedelta(days=130), customer=1),  # (130, 70): medium and critical
        ar_row(2, AS_OF - _dt.timedelta(days=45), customer=2),  # (45, no customer row): medium
        ar_row(3, AS_OF - _dt.timedelta(days=100), customer=3),  # (100, 85): none
    ]
    got = R.ar_risk_invoices(spark.createDataFrame(rows, ACCOUNTS_RECEIVABLE), customers, AS_OF)
    pairs = sorted((r["id"], r["risk_class"]) for r in got.collect())
    assert pairs == [(1, "critical_risk"), (1, "medium_risk"), (2, "medium_risk")]
    summary = R.ar_risk_summary(spark.createDataFrame(rows, ACCOUNTS_RECEIVABLE), customers, AS_OF)
    assert summary.count() == 4


def test_collection_prediction_example(spark):
    customers = spark.createDataFrame([(1, 1, "A", None, 85.0, 30.0, None, None, TS)], CUSTOMERS)
    ar = spark.createDataFrame([ar_row(1, AS_OF - _dt.timedelta(days=31), amount=1000)], ACCOUNTS_RECEIVABLE)
    r = R.collection_predictions(ar, customers, AS_OF).first()
    assert r["collection_probability"] == 0.68
    assert r["expected_amount"] == D(680)
    assert r["predicted_date"] == AS_OF + _dt.timedelta(days=14)  # max(7, 30 - 31/2) floored


def test_customer_risk_example(spark):
    customers = spark.createDataFrame([(1, 1, "A", None, 70.0, 45.0, None, None, TS)], CUSTOMERS)
    ar = spark.createDataFrame([ar_row(1, AS_OF, amount=1000, paid=500, status="partial")], ACCOUNTS_RECEIVABLE)
    assert R.customer_stats(ar, customers).first()["risk_score"] == 42.0


def test_payment_priority_and_rank(spark):
    rows = [ap_row(i, AS_OF + _dt.timedelta(days=u)) for i, u in enumerate([6, 7, 29, 30, -5])]
    sched = P.payment_schedule(spark.createDataFrame(rows, ACCOUNTS_PAYABLE), AS_OF)
    got = {r["days_until_due"]: (r["priority"], r["payment_rank"]) for r in sched.collect()}
    assert got == {-5: ("High", 1), 6: ("High", 2), 7: ("Medium", 3), 29: ("Medium", 4), 30: ("Low", 5)}
    assert sched.where(F.col("days_until_due") == -5).first()["recommended_payment_date"] == AS_OF


def test_payment_schedule_ranks_every_invoice_of_a_large_ledger_over_many_partitions(spark, tmp_path):
    days = {i: i * 7 % 37 - 10 for i in range(3000)}
    rows = [ap_row(i, AS_OF + _dt.timedelta(days=u)) for i, u in days.items()]
    P.payment_schedule(spark.createDataFrame(rows, ACCOUNTS_PAYABLE).repartition(16), AS_OF).write.parquet(str(tmp_path / "schedule"))
    got = {r["id"]: r["payment_rank"] for r in spark.read.parquet(str(tmp_path / "schedule")).collect()}
    assert got == {i: rank for rank, i in enumerate(sorted(days, key=lambda i: (days[i], i)), 1)}


def test_cash_flow_impact_example(spark):
    ar = spark.createDataFrame([ar_row(1, AS_OF, amount=1000)], ACCOUNTS_RECEIVABLE)
    ap = spark.createDataFrame([ap_row(1, AS_OF + _dt.timedelta(days=3), amount=200)], ACCOUNTS_PAYABLE)
    impact = by_key(L.cash_flow_impact(ar, ap, AS_OF), "horizon_days", "net_cash_flow")
    assert impact == {7: D(-100), 30: D(200), 60: D(500), 90: D(700)}


def test_entity_with_one_side_only(spark):
    ar = spark.createDataFrame([ar_row(1, AS_OF, amount=1000, entity=1)], ACCOUNTS_RECEIVABLE)
    ap = spark.createDataFrame([ap_row(1, AS_OF, amount=200, entity=2)], ACCOUNTS_PAYABLE)
    wc = {r["entity_id"]: r["net_working_capital"] for r in L.working_capital(ar, ap).collect()}
    assert wc == {1: D(1000), 2: D(-200)}


def test_transactions_rules_and_repeats(spark):
    rows = [
        tx_row(1, AS_OF, 100),
        tx_row(1, AS_OF, 100),  # the same delivery twice
        tx_row(2, AS_OF, 50, kind="Inflow"),  # stray spelling: not valid
        tx_row(3, AS_OF, 70, category=None),  # NULL category: not valid
        tx_row(4, AS_OF, 30, kind="outflow", description=None),  # NULL description: not valid
        tx_row(5, AS_OF + _dt.timedelta(days=1), 10),  # after as_of: outside every window
        tx_row(6, AS_OF, -20, kind="outflow"),  # a reversal counts as stored
    ]
    s = H.summary_stats(tx_frame(spark, rows), AS_OF).first()
    assert s["total_transactions"] == 2
    assert s["total_inflows"] == D(100)
    assert s["total_outflows"] == D(-20)
    assert s["net_cash_flow"] == D(120)
    assert s["inflow_std"] is None  # one inflow row
    assert H.transaction_count(tx_frame(spark, rows)).first()["transaction_count"] == 3


def test_category_reliability_example(spark):
    rows = [tx_row(i, AS_OF - _dt.timedelta(days=i), a) for i, a in enumerate([100, 200, 300])]
    r = H.category_stats(tx_frame(spark, rows), AS_OF).first()
    assert r["mean"] == D(200) and r["std"] == D(100)
    assert r["reliability_score"] == pytest.approx(2 / 3)


def test_monthly_growth_example(spark):
    months = [_dt.date(2023, 11, 5), _dt.date(2023, 12, 5), _dt.date(2024, 1, 5), _dt.date(2024, 2, 5)]
    rows = []
    for i, (d, a) in enumerate(zip(months, [100, 150, 0, 50])):
        rows.append(tx_row(i, d, a))
        rows.append(tx_row(100 + i, d, 1, kind="outflow"))
    flows = H.monthly_flows(H.monthly_type_stats(tx_frame(spark, rows), AS_OF)).orderBy("month").collect()
    assert [r["inflow_growth_pct"] for r in flows] == [None, 50.0, -100.0, None]


def test_seasonal_index_example(spark):
    rows = [tx_row(1, _dt.date(2024, 1, 10), 300, kind="outflow"), tx_row(2, _dt.date(2024, 2, 10), 100)]
    idx = by_key(H.seasonal_index(tx_frame(spark, rows), AS_OF), "month", "seasonal_index")
    assert idx == {1: pytest.approx(3.0), 2: pytest.approx(-1.0)}


def test_trend_example(spark):
    rows = [tx_row(i, AS_OF - _dt.timedelta(weeks=3 * i), 100) for i in range(3)]
    t = H.trend_regression(H.daily_cumulative(tx_frame(spark, rows), AS_OF)).first()
    assert t["trend_slope"] == pytest.approx(100.0)
    assert t["r_squared"] == pytest.approx(1.0)
    assert t["trend_direction"] == "improving"


def test_weekly_volatility_example_and_week_edges(spark):
    rows = [tx_row(1, _dt.date(2024, 3, 10), 100), tx_row(2, _dt.date(2024, 3, 11), 100, kind="outflow")]
    weeks = by_key(H.weekly_flows(tx_frame(spark, rows), AS_OF), "week_start", "net")
    assert weeks == {_dt.date(2024, 3, 4): D(100), _dt.date(2024, 3, 11): D(-100)}
    v = H.weekly_volatility(H.weekly_flows(tx_frame(spark, rows), AS_OF)).first()
    assert v["coefficient_of_variation"] is None and v["risk_level"] == "High"


def test_train_test_split_sizes(spark):
    def dense(n):
        days = [AS_OF - _dt.timedelta(days=i) for i in range(n)]
        rows = [tx_row(i, d, 10 + i) for i, d in enumerate(days)]
        return H.daily_flows_dense(tx_frame(spark, rows), AS_OF)

    split = FE.train_test_split(FE.feature_matrix(dense(40)))
    assert by_key(split.groupBy("split").count(), "split", "count") == {"train": 8, "validation": 2}
    assert FE.train_test_split(FE.feature_matrix(dense(39))).count() == 0


def test_scenario_example(spark):
    fc = spark.createDataFrame(
        [(1, _dt.date(2025, 1, 1), D(100)), (1, _dt.date(2025, 1, 2), D(-100))],
        "entity_id long, date date, predicted_net_flow decimal(18,2)",
    )
    per_day = SC.scenario_forecast(FC.net_flow_split(fc))
    finals = by_key(SC.scenario_summary(per_day), "scenario", "final_cash_position")
    assert finals == {"optimistic": D(180), "realistic": D(0), "pessimistic": D(-225)}
    risk = SC.scenario_risk(SC.scenario_summary(per_day)).first()
    assert (risk["negative_scenarios"], risk["total_scenarios"], risk["risk_level"]) == (1, 3, "HIGH")


def test_net_flow_split_law(spark):
    fc = spark.createDataFrame(
        [(1, _dt.date(2025, 1, i + 1), D(v)) for i, v in enumerate([0.01, -0.01, 0, 123.45, -999.99])],
        "entity_id long, date date, predicted_net_flow decimal(18,2)",
    )
    for r in FC.net_flow_split(fc).collect():
        assert r["predicted_inflow"] - r["predicted_outflow"] == r["predicted_net_flow"]


def test_lookback_by_months_clamps_to_month_end(spark):
    as_of = _dt.date(2024, 3, 31)
    days = [_dt.date(2024, 2, 28), _dt.date(2024, 2, 29), _dt.date(2024, 3, 31), _dt.date(2024, 4, 1)]
    rows = [tx_row(i, d, 10) for i, d in enumerate(days)]
    got = H.lookback_window(tx_frame(spark, rows), as_of, n_months=1)
    assert sorted(r["transaction_date"] for r in got.collect()) == [_dt.date(2024, 2, 29), _dt.date(2024, 3, 31)]
    got = H.lookback_window(tx_frame(spark, rows), as_of, n_days=31)
    assert sorted(r["transaction_date"] for r in got.collect()) == [_dt.date(2024, 2, 29), _dt.date(2024, 3, 31)]


def test_transactions_range_bounds_and_order(spark):
    days = [_dt.date(2024, 1, d) for d in (1, 5, 10, 15)]
    tx = tx_frame(spark, [tx_row(i, d, 10) for i, d in enumerate(days)])
    got = H.transactions_range(tx, _dt.date(2024, 1, 5), _dt.date(2024, 1, 10)).collect()
    assert [r["transaction_date"] for r in got] == [_dt.date(2024, 1, 10), _dt.date(2024, 1, 5)]
    assert H.transactions_range(tx, end_date=_dt.date(2024, 1, 5)).count() == 2
    assert [r["transaction_date"] for r in H.transactions_range(tx).collect()] == sorted(days, reverse=True)
