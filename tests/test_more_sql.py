"""Features, forecast baselines, quality counts and report headlines against their expected-result SQL."""

from __future__ import annotations

import datetime as _dt

import pytest

from ledgerflow.operators import features_sql as FS
from ledgerflow.operators import forecast_sql as FC
from ledgerflow.operators import history_sql
from ledgerflow.operators import planning_sql as PL
from ledgerflow.operators import quality_sql as Q
from ledgerflow.operators import settlement_sql as ST
from ledgerflow.plans import jobs, reports
from ledgerflow.plans import reports_sql as RS

from .compare import assert_same_rows
from .conftest import data_root, duck

AS_OF = _dt.date(2024, 12, 31)

CASES = [
    ("calendar_features", FS.CALENDAR_FEATURES_SQL, ["entity_id", "date"], jobs, True),
    ("lag_features", FS.LAG_FEATURES_SQL, ["entity_id", "date"], jobs, True),
    ("rolling_mean_features", FS.ROLLING_MEAN_FEATURES_SQL, ["entity_id", "date"], jobs, True),
    ("rolling_std_features", FS.ROLLING_STD_FEATURES_SQL, ["entity_id", "date"], jobs, True),
    ("feature_matrix", FS.FEATURE_MATRIX_SQL, ["entity_id", "date"], jobs, True),
    ("train_test_split", FS.TRAIN_TEST_SPLIT_SQL, ["entity_id", "date"], jobs, True),
    ("scaled_features", FS.SCALED_FEATURES_SQL, ["entity_id", "date", "feature"], jobs, True),
    ("forecast_horizon", FC.FORECAST_HORIZON_SQL, ["entity_id", "date"], jobs, True),
    ("baseline_run_rate", FC.BASELINE_RUN_RATE_SQL, ["entity_id"], jobs, True),
    ("seasonal_baseline_forecast", FC.SEASONAL_BASELINE_FORECAST_SQL, ["entity_id", "date"], jobs, True),
    ("ledger_violations", Q.LEDGER_VIOLATIONS_SQL, ["table_name", "rule", "column_name"], jobs, False),
    ("ledger_conform", Q.LEDGER_CONFORM_SQL, None, jobs, False),
    ("receivables_conform", Q.RECEIVABLES_CONFORM_SQL, None, jobs, False),
    ("payables_conform", Q.PAYABLES_CONFORM_SQL, None, jobs, False),
    ("customers_conform", Q.CUSTOMERS_CONFORM_SQL, None, jobs, False),
    ("vendors_conform", Q.VENDORS_CONFORM_SQL, None, jobs, False),
    ("recurring_series", PL.RECURRING_SERIES_SQL, None, jobs, True),
    ("forecast_accuracy", PL.FORECAST_ACCURACY_SQL, None, jobs, True),
    ("cash_application", ST.CASH_APPLICATION_SQL, ["invoice_id", "transaction_id"], reports, True),
    ("payment_patterns", ST.PAYMENT_PATTERNS_SQL, None, reports, True),
    ("treasury_refresh", RS.TREASURY_REFRESH_SQL, ["entity_id"], reports, True),
    ("liquidity_13_weeks", RS.LIQUIDITY_13_WEEKS_SQL, ["entity_id", "week"], jobs, True),
    ("history_report", RS.HISTORY_REPORT_SQL, ["entity_id"], reports, True),
    ("ar_ap_report", RS.AR_AP_REPORT_SQL, ["entity_id"], reports, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key,module,dated", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, name, sql, key, module, dated, folder):
    path = f"{data_root()}/{folder}"
    rel = duck(path).sql(history_sql.render(sql, AS_OF))
    want = rel.fetchall()
    job = getattr(module, name)
    got = job(spark, path, AS_OF) if dated else job(spark, path)
    assert_same_rows(got, want, rel.columns, key)
