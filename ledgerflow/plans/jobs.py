"""Runnable jobs: each reads the ledger tables under ``path`` and returns one result DataFrame.

Every job has the form ``job(spark, path, as_of=None, **options)``. ``as_of`` defaults as described in
:mod:`ledgerflow.session`. Jobs with a ``compat`` option reproduce, when it is set, the arithmetic of the
legacy rules where those differ (see the operator's docstring). Nothing is collected;
callers decide whether to show, count or write.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import accuracy as AC
from ledgerflow.operators import decomposition as DE
from ledgerflow.operators import features as FE
from ledgerflow.operators import forecast as FC
from ledgerflow.operators import history as H
from ledgerflow.operators import models as MO
from ledgerflow.operators import quality as Q
from ledgerflow.operators import liquidity as L
from ledgerflow.operators import outlook as OU
from ledgerflow.operators import payables as P
from ledgerflow.operators import receivables as R
from ledgerflow.operators import recurring as RC
from ledgerflow.session import checkpoint_dir, resolve_as_of
from ledgerflow.sources.conform import window_filter
from ledgerflow.sources.schemas import LEDGER_TABLES
from ledgerflow.sources.sinks import ledger_conform as _ledger_conform
from ledgerflow.sources.tables import read_table

AsOf = str | _dt.date | None


def _tx(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "cash_transactions")


def _ar(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "accounts_receivable")


def _ap(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "accounts_payable")


def _customers(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "customers")


def _vendors(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "vendor_accounts")


# ------------------------------------------------------------------------------------------- history


def lookback_window(spark: SparkSession, path: str, as_of: AsOf = None, n_days: int | None = None, n_months: int | None = None) -> DataFrame:
    return H.lookback_window(_tx(spark, path), resolve_as_of(spark, as_of), n_days, n_months)


def transactions_range(spark: SparkSession, path: str, start_date: AsOf = None, end_date: AsOf = None) -> DataFrame:
    start = _dt.date.fromisoformat(start_date) if isinstance(start_date, str) else start_date
    end = _dt.date.fromisoformat(end_date) if isinstance(end_date, str) else end_date
    return H.transactions_range(_tx(spark, path), start, end)


def transaction_count(spark: SparkSession, path: str) -> DataFrame:
    return H.transaction_count(_tx(spark, path))


def summary_stats(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.summary_stats(_tx(spark, path), resolve_as_of(spark, as_of))


def daily_flows(spark: SparkSession, path: str, as_of: AsOf = None, compat: bool = False) -> DataFrame:
    return H.daily_flows(_tx(spark, path), resolve_as_of(spark, as_of), compat=compat)


def daily_flows_dense(spark: SparkSession, path: str, as_of: AsOf = None, compat: bool = False) -> DataFrame:
    return H.daily_flows_dense(_tx(spark, path), resolve_as_of(spark, as_of), compat=compat)


def monthly_type_stats(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.monthly_type_stats(_tx(spark, path), resolve_as_of(spark, as_of))


def monthly_flows(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.monthly_flows(H.monthly_type_stats(_tx(spark, path), resolve_as_of(spark, as_of)))


def monthly_summary(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.monthly_summary(monthly_flows(spark, path, as_of))


def monthly_trend_12m(spark: SparkSession, path: str, as_of: AsOf = None, compat: bool = False) -> DataFrame:
    return H.monthly_trend_12m(_tx(spark, path), resolve_as_of(spark, as_of), compat=compat)


def seasonal_index(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.seasonal_index(_tx(spark, path), resolve_as_of(spark, as_of))


def seasonal_decomposition(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return DE.seasonal_decomposition(H.daily_flows_dense(_tx(spark, path), resolve_as_of(spark, as_of), days=H.HISTORY_DAYS))


def seasonal_extremes(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.seasonal_extremes(seasonal_index(spark, path, as_of))


def weekday_pattern(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.weekday_pattern(_tx(spark, path), resolve_as_of(spark, as_of))


def daily_cumulative(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.daily_cumulative(_tx(spark, path), resolve_as_of(spark, as_of))


def trend_regression(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.trend_regression(daily_cumulative(spark, path, as_of))


def recent_vs_historical(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.recent_vs_historical(daily_cumulative(spark, path, as_of))


def category_stats(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.category_stats(_tx(spark, path), resolve_as_of(spark, as_of))


def top_inflow_categories(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.top_categories(category_stats(spark, path, as_of), "inflow")


def top_outflow_categories(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.top_categories(category_stats(spark, path, as_of), "outflow")


def most_reliable_categories(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.most_reliable_categories(category_stats(spark, path, as_of))


def category_breakdown(spark: SparkSession, path: str, as_of: AsOf = None, compat: bool = False) -> DataFrame:
    return H.category_breakdown(_tx(spark, path), resolve_as_of(spark, as_of), compat=compat)


def recurring_stats(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.recurring_stats(_tx(spark, path), resolve_as_of(spark, as_of))


def recurring_series(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return RC.recurring_series(_tx(spark, path), resolve_as_of(spark, as_of))


def recurring_totals(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.recurring_totals(_tx(spark, path), resolve_as_of(spark, as_of))


def weekly_flows(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.weekly_flows(_tx(spark, path), resolve_as_of(spark, as_of))


def weekly_volatility(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return H.weekly_volatility(weekly_flows(spark, path, as_of))


# --------------------------------------------------------------------------------------- receivables


def open_receivables(spark: SparkSession, path: str) -> DataFrame:
    return R.open_receivables(_ar(spark, path))


def ar_enriched(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return R.ar_enriched(_ar(spark, path), _customers(spark, path), resolve_as_of(spark, as_of))


def ar_summary(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return R.ar_summary(_ar(spark, path), resolve_as_of(spark, as_of))


def ar_aging(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return R.ar_aging(_ar(spark, path), resolve_as_of(spark, as_of))


def customer_stats(spark: SparkSession, path: str) -> DataFrame:
    return R.customer_stats(_ar(spark, path), _customers(spark, path))


def top_customers(spark: SparkSession, path: str) -> DataFrame:
    return R.top_customers(customer_stats(spark, path))


def highest_risk_customers(spark: SparkSession, path: str) -> DataFrame:
    return R.highest_risk_customers(customer_stats(spark, path))


def best_paying_customers(spark: SparkSession, path: str) -> DataFrame:
    return R.best_paying_customers(customer_stats(spark, path))


def collection_predictions(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return R.collection_predictions(_ar(spark, path), _customers(spark, path), resolve_as_of(spark, as_of))


def collections_weekly(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return R.collections_weekly(collection_predictions(spark, path, as_of))


def collections_monthly(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return R.collections_monthly(collection_predictions(spark, path, as_of))


def collections_totals(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return R.collections_totals(collection_predictions(spark, path, as_of))


def ar_risk_invoices(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return R.ar_risk_invoices(_ar(spark, path), _customers(spark, path), resolve_as_of(spark, as_of))


def ar_risk_summary(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return R.ar_risk_summary(_ar(spark, path), _customers(spark, path), resolve_as_of(spark, as_of))


# ------------------------------------------------------------------------------------------ payables


def open_payables(spark: SparkSession, path: str) -> DataFrame:
    return P.open_payables(_ap(spark, path))


def ap_enriched(spark: SparkSession, path: str, as_of: AsOf = None, compat: bool = False) -> DataFrame:
    return P.ap_enriched(_ap(spark, path), _vendors(spark, path), resolve_as_of(spark, as_of), compat=compat)


def ap_summary(spark: SparkSession, path: str, as_of: AsOf = None, compat: bool = False) -> DataFrame:
    return P.ap_summary(_ap(spark, path), resolve_as_of(spark, as_of), compat=compat)


def ap_aging(spark: SparkSession, path: str, as_of: AsOf = None, compat: bool = False) -> DataFrame:
    return P.ap_aging(_ap(spark, path), resolve_as_of(spark, as_of), compat=compat)


def vendor_stats(spark: SparkSession, path: str) -> DataFrame:
    return P.vendor_stats(_ap(spark, path), _vendors(spark, path))


def top_vendors(spark: SparkSession, path: str) -> DataFrame:
    return P.top_vendors(vendor_stats(spark, path))


def largest_outstanding_vendors(spark: SparkSession, path: str) -> DataFrame:
    return P.largest_outstanding_vendors(vendor_stats(spark, path))


def payment_schedule(spark: SparkSession, path: str, as_of: AsOf = None, compat: bool = False) -> DataFrame:
    return P.payment_schedule(_ap(spark, path), resolve_as_of(spark, as_of), compat=compat)


def payments_weekly(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return P.payments_weekly(P.scheduled_payments(_ap(spark, path), resolve_as_of(spark, as_of)))


def payments_totals(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return P.payments_totals(P.scheduled_payments(_ap(spark, path), resolve_as_of(spark, as_of)))


def cash_requirements(spark: SparkSession, path: str, as_of: AsOf = None, compat: bool = False) -> DataFrame:
    return P.cash_requirements(_ap(spark, path), resolve_as_of(spark, as_of), compat=compat)


# ----------------------------------------------------------------------------------------- liquidity


def working_capital(spark: SparkSession, path: str) -> DataFrame:
    return L.working_capital(_ar(spark, path), _ap(spark, path))


def cash_flow_impact(spark: SparkSession, path: str, as_of: AsOf = None, compat: bool = False) -> DataFrame:
    return L.cash_flow_impact(_ar(spark, path), _ap(spark, path), resolve_as_of(spark, as_of), compat=compat)


def key_metrics(spark: SparkSession, path: str, as_of: AsOf = None, compat: bool = False) -> DataFrame:
    return L.key_metrics(_tx(spark, path), _ar(spark, path), _ap(spark, path), resolve_as_of(spark, as_of), compat=compat)


def liquidity_13_weeks(spark: SparkSession, path: str, as_of: AsOf = None, weeks: int = OU.WEEKS, opening: DataFrame | None = None) -> DataFrame:
    d = resolve_as_of(spark, as_of)
    return OU.liquidity_by_week(collection_predictions(spark, path, d), P.scheduled_payments(_ap(spark, path), d), _tx(spark, path), d, weeks, opening)


def collections_learned(spark: SparkSession, path: str, as_of: AsOf = None, weeks: int = OU.WEEKS) -> DataFrame:
    return OU.collections_learned(_tx(spark, path), _ar(spark, path), resolve_as_of(spark, as_of), weeks)


def ar_ap_calendar(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return L.ar_ap_calendar(_ar(spark, path), _customers(spark, path), _ap(spark, path), resolve_as_of(spark, as_of))


# ------------------------------------------------------------------------------------------ features


def _dense(spark: SparkSession, path: str, as_of: AsOf, compat: bool = False) -> DataFrame:
    return H.daily_flows_dense(_tx(spark, path), resolve_as_of(spark, as_of), compat=compat)


def calendar_features(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return FE.calendar_features(_dense(spark, path, as_of))


def lag_features(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return FE.lag_features(_dense(spark, path, as_of))


def rolling_mean_features(spark: SparkSession, path: str, as_of: AsOf = None, compat: bool = False) -> DataFrame:
    return FE.rolling_mean_features(_dense(spark, path, as_of), compat=compat)


def rolling_std_features(spark: SparkSession, path: str, as_of: AsOf = None, compat: bool = False) -> DataFrame:
    return FE.rolling_std_features(_dense(spark, path, as_of), compat=compat)


def feature_matrix(spark: SparkSession, path: str, as_of: AsOf = None, compat: bool = False) -> DataFrame:
    return FE.feature_matrix(_dense(spark, path, as_of, compat), compat=compat)


def train_test_split(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return FE.train_test_split(feature_matrix(spark, path, as_of))


def _split_fm(spark: SparkSession, path: str, as_of: AsOf) -> DataFrame:
    return FE.with_split(feature_matrix(spark, path, as_of))


def scaled_features(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return FE.scaled_features(_split_fm(spark, path, as_of))


# ------------------------------------------------------------------------------------------- models


def linear_model(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return MO.linear_model(MO.fit_models(_split_fm(spark, path, as_of), forest=False))


def forest_model(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return MO.forest_model(MO.fit_models(_split_fm(spark, path, as_of), linear=False))


def ensemble_prediction(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return MO.ensemble_prediction(MO.fit_models(_split_fm(spark, path, as_of)))


def model_metrics(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return MO.model_metrics(MO.fit_models(_split_fm(spark, path, as_of)))


def best_model(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return MO.best_model(model_metrics(spark, path, as_of))


def feature_importance(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return MO.feature_importance(spark, MO.fit_models(_split_fm(spark, path, as_of), linear=False))


# ----------------------------------------------------------------------------------------- forecasts


def forecast_horizon(spark: SparkSession, path: str, as_of: AsOf = None, days: int = 90) -> DataFrame:
    return FC.forecast_horizon(daily_flows(spark, path, as_of), days)


def baseline_run_rate(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return FC.baseline_run_rate(_dense(spark, path, as_of))


def _daily_history(spark: SparkSession, path: str, d: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Each ledger's daily flows of the history window, from one pass over the transactions, and its recent run rate."""
    checkpoint_dir(spark)
    daily = H.daily_flows(_tx(spark, path), d, days=H.HISTORY_DAYS).checkpoint()
    recent = window_filter(daily, d, days=H.SERIES_DAYS, date_col="date")
    return daily, FC.baseline_run_rate(H.densify(recent))


def seasonal_baseline_forecast(spark: SparkSession, path: str, as_of: AsOf = None, days: int = 90) -> DataFrame:
    d = resolve_as_of(spark, as_of)
    daily, run_rate = _daily_history(spark, path, d)
    return FC.seasonal_baseline_forecast(run_rate, H.seasonal_index_of(daily), d, days)


def seasonal_forecast_noisy(spark: SparkSession, path: str, as_of: AsOf = None, days: int = 90, seed: int = 42) -> DataFrame:
    d = resolve_as_of(spark, as_of)
    daily, run_rate = _daily_history(spark, path, d)
    volatility = H.weekly_volatility(H.weekly_flows_of(daily))
    return FC.seasonal_forecast_noisy(run_rate, H.seasonal_index_of(daily), volatility, d, days, seed)


def forecast_accuracy(spark: SparkSession, path: str, as_of: AsOf = None) -> DataFrame:
    return AC.forecast_accuracy(_tx(spark, path), read_table(spark, path, "cash_forecasts"), resolve_as_of(spark, as_of))


# ------------------------------------------------------------------------------------------- quality


def ledger_conform(spark: SparkSession, path: str, table: str = "cash_transactions") -> DataFrame:
    return _ledger_conform(spark, path, table)


def receivables_conform(spark: SparkSession, path: str) -> DataFrame:
    return _ledger_conform(spark, path, "accounts_receivable")


def payables_conform(spark: SparkSession, path: str) -> DataFrame:
    return _ledger_conform(spark, path, "accounts_payable")


def customers_conform(spark: SparkSession, path: str) -> DataFrame:
    return _ledger_conform(spark, path, "customers")


def vendors_conform(spark: SparkSession, path: str) -> DataFrame:
    return _ledger_conform(spark, path, "vendor_accounts")


def ledger_violations(spark: SparkSession, path: str) -> DataFrame:
    return Q.ledger_violations({t: read_table(spark, path, t) for t in LEDGER_TABLES})
