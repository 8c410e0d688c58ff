"""Receivables, payables and liquidity operators against their expected-result SQL."""

from __future__ import annotations

import datetime as _dt

import pytest

from ledgerflow.operators import history_sql
from ledgerflow.operators import payables_sql as P
from ledgerflow.operators import receivables_sql as R
from ledgerflow.plans import jobs

from .compare import assert_same_rows
from .conftest import data_root, duck

AS_OF = _dt.date(2024, 12, 31)

CASES = [
    ("open_receivables", R.OPEN_RECEIVABLES_SQL, ["id"], False),
    ("ar_enriched", R.AR_ENRICHED_SQL, ["id"], True),
    ("ar_summary", R.AR_SUMMARY_SQL, ["entity_id"], True),
    ("ar_aging", R.AR_AGING_SQL, ["entity_id", "bucket"], True),
    ("customer_stats", R.CUSTOMER_STATS_SQL, ["entity_id", "customer_id"], False),
    ("top_customers", R.TOP_CUSTOMERS_SQL, ["entity_id", "rank"], False),
    ("highest_risk_customers", R.HIGHEST_RISK_CUSTOMERS_SQL, ["entity_id", "rank"], False),
    ("best_paying_customers", R.BEST_PAYING_CUSTOMERS_SQL, ["entity_id", "rank"], False),
    ("collection_predictions", R.COLLECTION_PREDICTIONS_SQL, ["id"], True),
    ("collections_weekly", R.COLLECTIONS_WEEKLY_SQL, ["entity_id", "week_start"], True),
    ("collections_monthly", R.COLLECTIONS_MONTHLY_SQL, ["entity_id", "month"], True),
    ("collections_totals", R.COLLECTIONS_TOTALS_SQL, ["entity_id"], True),
    ("ar_risk_invoices", R.AR_RISK_INVOICES_SQL, ["id", "risk_class"], True),
    ("ar_risk_summary", R.AR_RISK_SUMMARY_SQL, ["entity_id", "risk_class"], True),
    ("open_payables", P.OPEN_PAYABLES_SQL, ["id"], False),
    ("ap_enriched", P.AP_ENRICHED_SQL, ["id"], True),
    ("ap_summary", P.AP_SUMMARY_SQL, ["entity_id"], True),
    ("ap_aging", P.AP_AGING_SQL, ["entity_id", "bucket"], True),
    ("vendor_stats", P.VENDOR_STATS_SQL, ["entity_id", "vendor_id"], False),
    ("top_vendors", P.TOP_VENDORS_SQL, ["entity_id", "rank"], False),
    ("largest_outstanding_vendors", P.LARGEST_OUTSTANDING_VENDORS_SQL, ["entity_id", "rank"], False),
    ("payment_schedule", P.PAYMENT_SCHEDULE_SQL, ["id"], True),
    ("payments_weekly", P.PAYMENTS_WEEKLY_SQL, ["entity_id", "week_start"], True),
    ("payments_totals", P.PAYMENTS_TOTALS_SQL, ["entity_id"], True),
    ("cash_requirements", P.CASH_REQUIREMENTS_SQL, ["entity_id"], True),
    ("working_capital", P.WORKING_CAPITAL_SQL, ["entity_id"], False),
    ("cash_flow_impact", P.CASH_FLOW_IMPACT_SQL, ["entity_id", "horizon_days"], True),
    ("key_metrics", P.KEY_METRICS_SQL, ["entity_id"], True),
    ("ar_ap_calendar", P.AR_AP_CALENDAR_SQL, ["entity_id", "date", "category"], True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key,dated", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, name, sql, key, dated, folder):
    path = f"{data_root()}/{folder}"
    rel = duck(path).sql(history_sql.render(sql, AS_OF))
    want = rel.fetchall()
    job = getattr(jobs, name)
    got = job(spark, path, AS_OF) if dated else job(spark, path)
    assert_same_rows(got, want, rel.columns, key)
