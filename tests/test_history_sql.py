"""History operators against their expected-result SQL, on the regular and the odd tables."""

from __future__ import annotations

import datetime as _dt

import pytest

from ledgerflow.operators import history_sql as S
from ledgerflow.plans import jobs

from .compare import assert_same_rows
from .conftest import duck

AS_OF = _dt.date(2024, 12, 31)

CASES = [
    ("transaction_count", S.TRANSACTION_COUNT_SQL, ["entity_id"]),
    ("lookback_window", S.LOOKBACK_WINDOW_SQL, ["id"]),
    ("summary_stats", S.SUMMARY_STATS_SQL, ["entity_id"]),
    ("daily_flows", S.DAILY_FLOWS_SQL, ["entity_id", "date"]),
    ("daily_flows_dense", S.DAILY_FLOWS_DENSE_SQL, ["entity_id", "date"]),
    ("monthly_type_stats", S.MONTHLY_TYPE_STATS_SQL, ["entity_id", "month", "transaction_type"]),
    ("monthly_flows", S.MONTHLY_FLOWS_SQL, ["entity_id", "month"]),
    ("monthly_summary", S.MONTHLY_SUMMARY_SQL, ["entity_id"]),
    ("monthly_trend_12m", S.MONTHLY_TREND_12M_SQL, ["entity_id", "month"]),
    ("seasonal_index", S.SEASONAL_INDEX_SQL, ["entity_id", "month"]),
    ("seasonal_extremes", S.SEASONAL_EXTREMES_SQL, ["entity_id"]),
    ("weekday_pattern", S.WEEKDAY_PATTERN_SQL, ["entity_id", "day_of_week", "transaction_type"]),
    ("daily_cumulative", S.DAILY_CUMULATIVE_SQL, ["entity_id", "date"]),
    ("trend_regression", S.TREND_REGRESSION_SQL, ["entity_id"]),
    ("recent_vs_historical", S.RECENT_VS_HISTORICAL_SQL, ["entity_id"]),
    ("category_stats", S.CATEGORY_STATS_SQL, ["entity_id", "category", "transaction_type"]),
    ("top_inflow_categories", S.TOP_INFLOW_CATEGORIES_SQL, ["entity_id", "rank"]),
    ("top_outflow_categories", S.TOP_OUTFLOW_CATEGORIES_SQL, ["entity_id", "rank"]),
    ("most_reliable_categories", S.MOST_RELIABLE_CATEGORIES_SQL, ["entity_id", "rank"]),
    ("category_breakdown", S.CATEGORY_BREAKDOWN_SQL, ["entity_id", "category", "transaction_type"]),
    ("recurring_stats", S.RECURRING_STATS_SQL, ["entity_id", "recurrence_pattern", "transaction_type"]),
    ("recurring_totals", S.RECURRING_TOTALS_SQL, ["entity_id"]),
    ("weekly_flows", S.WEEKLY_FLOWS_SQL, ["entity_id", "week_start"]),
    ("weekly_volatility", S.WEEKLY_VOLATILITY_SQL, ["entity_id"]),
    ("transactions_range", S.TRANSACTIONS_RANGE_SQL, ["id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, name, sql, key, folder):
    from .conftest import data_root

    path = f"{data_root()}/{folder}"
    con = duck(path)
    rel = con.sql(S.render(sql, AS_OF))
    want = rel.fetchall()
    if name in ("transaction_count", "transactions_range"):
        got = getattr(jobs, name)(spark, path)
    else:
        got = getattr(jobs, name)(spark, path, AS_OF)
    assert_same_rows(got, want, rel.columns, key)
