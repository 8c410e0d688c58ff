"""Whole analyses as bundles of DataFrames, for callers who want every table of a report at once.

Each function composes the operators over frames the caller provides and returns a frozen dataclass of
lazy DataFrames; nothing runs until a table is used. To compute a bundle once and reuse it, publish it
(:func:`ledgerflow.sources.tables.publish_all`) or use the report jobs in :mod:`ledgerflow.plans.reports`.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from ledgerflow.operators import features as FE
from ledgerflow.operators import forecast as FC
from ledgerflow.operators import history as H
from ledgerflow.operators import liquidity as L
from ledgerflow.operators import models as MO
from ledgerflow.operators import payables as P
from ledgerflow.operators import receivables as R
from ledgerflow.operators import scenarios as SC


class _Bundle:
    def tables(self) -> dict[str, DataFrame]:
        """The bundle's tables by name, e.g. to publish them together."""
        return {f.name: getattr(self, f.name) for f in fields(self)}


@dataclass(frozen=True)
class HistoricalAnalysis(_Bundle):
    summary_stats: DataFrame
    monthly_type_stats: DataFrame
    monthly_flows: DataFrame
    monthly_summary: DataFrame
    seasonal_index: DataFrame
    seasonal_extremes: DataFrame
    weekday_pattern: DataFrame
    daily_cumulative: DataFrame
    trend_regression: DataFrame
    recent_vs_historical: DataFrame
    category_stats: DataFrame
    top_inflow_categories: DataFrame
    top_outflow_categories: DataFrame
    most_reliable_categories: DataFrame
    recurring_stats: DataFrame
    recurring_totals: DataFrame
    weekly_flows: DataFrame
    weekly_volatility: DataFrame


def analyze_history(tx: DataFrame, as_of: _dt.date) -> HistoricalAnalysis:
    """Every historical table of the last 730 days for each ledger."""
    type_stats = H.monthly_type_stats(tx, as_of)
    flows = H.monthly_flows(type_stats)
    season = H.seasonal_index(tx, as_of)
    daily = H.daily_cumulative(tx, as_of)
    cats = H.category_stats(tx, as_of)
    weeks = H.weekly_flows(tx, as_of)
    return HistoricalAnalysis(
        summary_stats=H.summary_stats(tx, as_of),
        monthly_type_stats=type_stats,
        monthly_flows=flows,
        monthly_summary=H.monthly_summary(flows),
        seasonal_index=season,
        seasonal_extremes=H.seasonal_extremes(season),
        weekday_pattern=H.weekday_pattern(tx, as_of),
        daily_cumulative=daily,
        trend_regression=H.trend_regression(daily),
        recent_vs_historical=H.recent_vs_historical(daily),
        category_stats=cats,
        top_inflow_categories=H.top_categories(cats, "inflow"),
        top_outflow_categories=H.top_categories(cats, "outflow"),
        most_reliable_categories=H.most_reliable_categories(cats),
        recurring_stats=H.recurring_stats(tx, as_of),
        recurring_totals=H.recurring_totals(tx, as_of),
        weekly_flows=weeks,
        weekly_volatility=H.weekly_volatility(weeks),
    )


@dataclass(frozen=True)
class ReceivablesAnalysis(_Bundle):
    ar_enriched: DataFrame
    ar_summary: DataFrame
    ar_aging: DataFrame
    customer_stats: DataFrame
    top_customers: DataFrame
    highest_risk_customers: DataFrame
    best_paying_customers: DataFrame
    collection_predictions: DataFrame
    collections_weekly: DataFrame
    collections_monthly: DataFrame
    collections_totals: DataFrame
    ar_risk_invoices: DataFrame
    ar_risk_summary: DataFrame


def analyze_receivables(ar: DataFrame, customers: DataFrame, as_of: _dt.date) -> ReceivablesAnalysis:
    stats = R.customer_stats(ar, customers)
    predictions = R.collection_predictions(ar, customers, as_of)
    return ReceivablesAnalysis(
        ar_enriched=R.ar_enriched(ar, customers, as_of),
        ar_summary=R.ar_summary(ar, as_of),
        ar_aging=R.ar_aging(ar, as_of),
        customer_stats=stats,
        top_customers=R.top_customers(stats),
        highest_risk_customers=R.highest_risk_customers(stats),
        best_paying_customers=R.best_paying_customers(stats),
        collection_predictions=predictions,
        collections_weekly=R.collections_weekly(predictions),
        collections_monthly=R.collections_monthly(predictions),
        collections_totals=R.collections_totals(predictions),
        ar_risk_invoices=R.ar_risk_invoices(ar, customers, as_of),
        ar_risk_summary=R.ar_risk_summary(ar, customers, as_of),
    )


@dataclass(frozen=True)
class PayablesAnalysis(_Bundle):
    ap_enriched: DataFrame
    ap_summary: DataFrame
    ap_aging: DataFrame
    vendor_stats: DataFrame
    top_vendors: DataFrame
    largest_outstanding_vendors: DataFrame
    payment_schedule: DataFrame
    payments_weekly: DataFrame
    payments_totals: DataFrame
    cash_requirements: DataFrame


def analyze_payables(ap: DataFrame, vendors: DataFrame, as_of: _dt.date) -> PayablesAnalysis:
    stats = P.vendor_stats(ap, vendors)
    scheduled = P.scheduled_payments(ap, as_of)
    return PayablesAnalysis(
        ap_enriched=P.ap_enriched(ap, vendors, as_of),
        ap_summary=P.ap_summary(ap, as_of),
        ap_aging=P.ap_aging(ap, as_of),
        vendor_stats=stats,
        top_vendors=P.top_vendors(stats),
        largest_outstanding_vendors=P.largest_outstanding_vendors(stats),
        payment_schedule=P.payment_schedule(ap, as_of),
        payments_weekly=P.payments_weekly(scheduled),
        payments_totals=P.payments_totals(scheduled),
        cash_requirements=P.cash_requirements(ap, as_of),
    )


@dataclass(frozen=True)
class CashFlowImpact(_Bundle):
    cash_flow_impact: DataFrame
    working_capital: DataFrame


def cash_flow_outlook(ar: DataFrame, ap: DataFrame, as_of: _dt.date) -> CashFlowImpact:
    return CashFlowImpact(cash_flow_impact=L.cash_flow_impact(ar, ap, as_of), working_capital=L.working_capital(ar, ap))


@dataclass(frozen=True)
class ForecastingModels(_Bundle):
    feature_matrix: DataFrame
    train_test_split: DataFrame
    ensemble_prediction: DataFrame
    model_metrics: DataFrame
    best_model: DataFrame
    feature_importance: DataFrame


def build_models(tx: DataFrame, as_of: _dt.date) -> tuple[ForecastingModels, MO.PooledModels]:
    """Fit the pooled models once (this runs Spark jobs) and return their tables with the fitted models."""
    fm = FE.feature_matrix(H.daily_flows_dense(tx, as_of))
    split_fm = FE.with_split(fm)
    models = MO.fit_models(split_fm)
    metrics = MO.model_metrics(models)
    bundle = ForecastingModels(
        feature_matrix=fm,
        train_test_split=FE.train_test_split(fm),
        ensemble_prediction=MO.ensemble_prediction(models),
        model_metrics=metrics,
        best_model=MO.best_model(metrics),
        feature_importance=MO.feature_importance(tx.sparkSession, models),
    )
    return bundle, models


@dataclass(frozen=True)
class Forecast(_Bundle):
    daily: DataFrame
    weekly: DataFrame
    monthly: DataFrame
    summary: DataFrame
    first_weeks: DataFrame


def forecast_rollups(daily: DataFrame) -> Forecast:
    """Rollups of a daily forecast with predicted flows, running net and confidence."""
    weekly = FC.forecast_weekly(daily)
    return Forecast(
        daily=daily,
        weekly=weekly,
        monthly=FC.forecast_monthly(daily),
        summary=FC.forecast_summary(daily),
        first_weeks=FC.forecast_first_weeks(weekly),
    )


@dataclass(frozen=True)
class ScenarioAnalysis(_Bundle):
    scenario_forecast: DataFrame
    scenario_summary: DataFrame
    scenario_risk: DataFrame


def analyze_scenarios(daily: DataFrame, scenarios=SC.DEFAULT_SCENARIOS) -> ScenarioAnalysis:
    per_day = SC.scenario_forecast(daily, scenarios)
    summary = SC.scenario_summary(per_day)
    return ScenarioAnalysis(scenario_forecast=per_day, scenario_summary=summary, scenario_risk=SC.scenario_risk(summary))


@dataclass(frozen=True)
class SeasonalForecast(_Bundle):
    baseline_run_rate: DataFrame
    seasonal_index: DataFrame
    seasonal_forecast: DataFrame


def predict_seasonal(tx: DataFrame, as_of: _dt.date, days: int = 90, seed: int | None = None) -> SeasonalForecast:
    """The model-free forecast; with a ``seed``, seeded noise scaled to weekly volatility is added."""
    rate = FC.baseline_run_rate(H.daily_flows_dense(tx, as_of))
    index = H.seasonal_index(tx, as_of)
    if seed is None:
        fc = FC.seasonal_baseline_forecast(rate, index, as_of, days)
    else:
        vol = H.weekly_volatility(H.weekly_flows(tx, as_of))
        fc = FC.seasonal_forecast_noisy(rate, index, vol, as_of, days, seed)
    return SeasonalForecast(baseline_run_rate=rate, seasonal_index=index, seasonal_forecast=fc)


@dataclass(frozen=True)
class ReceivablesPayablesCalendar(_Bundle):
    calendar: DataFrame
    ar_summary: DataFrame
    ap_summary: DataFrame


def ar_ap_outlook(ar: DataFrame, customers: DataFrame, ap: DataFrame, as_of: _dt.date) -> ReceivablesPayablesCalendar:
    return ReceivablesPayablesCalendar(
        calendar=L.ar_ap_calendar(ar, customers, ap, as_of),
        ar_summary=R.ar_summary(ar, as_of),
        ap_summary=P.ap_summary(ap, as_of),
    )
