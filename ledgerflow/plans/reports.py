"""Report jobs: each computes a family of result tables from one shared base, publishes them, and returns
a headline table with one row per ledger.

The shared base (valid transactions of the window, conformed invoices, the feature matrix) is cut from
its lineage once with a reliable ``checkpoint()``, so the report tables reuse it instead of rescanning and
reshuffling the raw tables. The transaction operators are told the base is already valid
(``valid=True``), so they neither filter nor de-duplicate it again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import money
from ledgerflow.operators import features as FE
from ledgerflow.operators import history as H
from ledgerflow.operators import liquidity as L
from ledgerflow.operators import models as MO
from ledgerflow.operators import payables as P
from ledgerflow.operators import receivables as R
from ledgerflow.operators import replay as RP
from ledgerflow.operators import scenarios as SC
from ledgerflow.operators import settlement as ST
from ledgerflow.session import checkpoint_dir, output_dir, resolve_as_of
from ledgerflow.sources.conform import valid_transactions, window_filter
from ledgerflow.sources.schemas import LEDGER_TABLES
from ledgerflow.sources.sinks import conformed_rows, conformed_table, forecast_save, ledger_load as _ledger_load
from ledgerflow.sources.sinks import ledger_overwrite as _ledger_overwrite
from ledgerflow.sources.tables import publish, publish_all, read_published, read_table

AsOf = str | _dt.date | None

#: What the history tables read of a transaction. Long texts such as the description stay out of their base.
HISTORY_COLUMNS = ("entity_id", "transaction_date", "category", "amount", "transaction_type", "is_recurring", "recurrence_pattern")


def _zero():
    return F.lit(0).cast("decimal(18,2)")


def history_report(spark: SparkSession, path: str, as_of: AsOf = None, root: str | None = None, days: int = H.HISTORY_DAYS) -> DataFrame:
    """Historical analysis of each ledger's last ``days`` days.

    Publishes summary_stats, monthly_flows, seasonal_index, weekday_pattern, trend_regression,
    category_stats, recurring_stats and weekly_volatility under ``root``/history_report, and returns one
    headline row per ledger with transactions in the window.
    """
    d = resolve_as_of(spark, as_of)
    checkpoint_dir(spark)
    base = valid_transactions(read_table(spark, path, "cash_transactions"), d, days=days).select(*HISTORY_COLUMNS).checkpoint()
    return _history_headline(base, d, days, root or output_dir(spark))


def _history_headline(base: DataFrame, d: _dt.date, days: int, root: str) -> DataFrame:
    """Publish the history tables of the valid transactions ``base`` and return the headline."""
    tables = {
        "summary_stats": H.summary_stats(base, d, days, valid=True),
        "monthly_flows": H.monthly_flows(H.monthly_type_stats(base, d, days, valid=True)),
        "seasonal_index": H.seasonal_index(base, d, days, valid=True),
        "weekday_pattern": H.weekday_pattern(base, d, days, valid=True),
        "trend_regression": H.trend_regression(H.daily_cumulative(base, d, days, valid=True)),
        "category_stats": H.category_stats(base, d, days, valid=True),
        "recurring_stats": H.recurring_stats(base, d, days, valid=True),
        "weekly_volatility": H.weekly_volatility(H.weekly_flows(base, d, days, valid=True)),
    }
    folder = f"{root}/history_report"
    publish_all(tables, folder)
    # The headline is built from the tables just published, so it always agrees with them.
    summary, flows, season, trend, weekly = (
        read_published(base.sparkSession, folder, n)
        for n in ("summary_stats", "monthly_flows", "seasonal_index", "trend_regression", "weekly_volatility")
    )
    monthly = H.monthly_summary(flows).select("entity_id", "avg_monthly_net", "monthly_volatility")
    extremes = H.seasonal_extremes(season).select("entity_id", "best_month", "worst_month")
    return (
        summary.select(
            "entity_id",
            "total_transactions",
            "total_inflows",
            "total_outflows",
            "net_cash_flow",
            "average_inflow",
            "average_outflow",
        )
        .join(monthly, "entity_id", "left")
        .join(extremes, "entity_id", "left")
        .join(trend.select("entity_id", "trend_direction"), "entity_id", "left")
        .join(weekly.select("entity_id", "weekly_volatility", "risk_level"), "entity_id", "left")
    )


def ar_ap_report(spark: SparkSession, path: str, as_of: AsOf = None, root: str | None = None) -> DataFrame:
    """Receivables and payables headline per ledger, after publishing the detailed report tables under
    ``root``/ar_ap_report."""
    tables = [read_table(spark, path, name) for name in LEDGER_TABLES[1:]]
    return _invoice_headline(*tables, resolve_as_of(spark, as_of), root or output_dir(spark))


def _invoice_headline(ar: DataFrame, ap: DataFrame, customers: DataFrame, vendors: DataFrame, d: _dt.date, root: str) -> DataFrame:
    """Publish the receivables and payables tables and return the headline."""
    tables = {
        "ar_enriched": R.ar_enriched(ar, customers, d),
        "ar_aging": R.ar_aging(ar, d),
        "customer_stats": R.customer_stats(ar, customers),
        "collection_predictions": R.collection_predictions(ar, customers, d),
        "ar_risk_summary": R.ar_risk_summary(ar, customers, d),
        "ap_enriched": P.ap_enriched(ap, vendors, d),
        "ap_aging": P.ap_aging(ap, d),
        "vendor_stats": P.vendor_stats(ap, vendors),
        "payment_schedule": P.payment_schedule(ap, d),
        "cash_requirements": P.cash_requirements(ap, d),
    }
    publish_all(tables, f"{root}/ar_ap_report")
    ars = R.ar_summary(ar, d).select(
        "entity_id",
        F.col("total_outstanding").alias("ar_total_outstanding"),
        "collection_rate",
        "average_days_outstanding",
        F.col("overdue_amount").alias("ar_overdue_amount"),
    )
    aps = P.ap_summary(ap, d).select(
        "entity_id",
        F.col("total_outstanding").alias("ap_total_outstanding"),
        "payment_rate",
        F.col("due_in_30_days").alias("ap_due_in_30_days"),
        F.col("overdue_amount").alias("ap_overdue_amount"),
    )
    impact = L.cash_flow_impact(ar, ap, d).groupBy("entity_id").agg(
        *[F.max(F.when(F.col("horizon_days") == n, F.col("net_cash_flow"))).alias(f"net_{n}_days") for n in (7, 30, 60, 90)]
    )
    wc = L.working_capital(ar, ap).select("entity_id", "net_working_capital")
    out = wc.join(ars, "entity_id", "left").join(aps, "entity_id", "left").join(impact, "entity_id", "left")
    return out.select(
        "entity_id",
        F.coalesce("ar_total_outstanding", _zero()).alias("ar_total_outstanding"),
        F.coalesce("collection_rate", F.lit(0.0)).alias("collection_rate"),
        F.coalesce("average_days_outstanding", F.lit(0.0)).alias("average_days_outstanding"),
        F.coalesce("ar_overdue_amount", _zero()).alias("ar_overdue_amount"),
        F.coalesce("ap_total_outstanding", _zero()).alias("ap_total_outstanding"),
        F.coalesce("payment_rate", F.lit(0.0)).alias("payment_rate"),
        F.coalesce("ap_due_in_30_days", _zero()).alias("ap_due_in_30_days"),
        F.coalesce("ap_overdue_amount", _zero()).alias("ap_overdue_amount"),
        "net_working_capital",
        *[money(F.coalesce(f"net_{n}_days", _zero())).alias(f"net_{n}_days") for n in (7, 30, 60, 90)],
    )


def treasury_refresh(spark: SparkSession, path: str, as_of: AsOf = None, period_days: int = H.HISTORY_DAYS, root: str | None = None) -> DataFrame:
    """Load the raw ledger tables once and run both reports on the loaded tables, with a history of ``period_days`` days.

    The raw tables are cleaned and de-duplicated by the load alone. Returns a row for each ledger with transactions in the
    period or with invoices.
    """
    d = resolve_as_of(spark, as_of)
    root = root or output_dir(spark)
    _ledger_load(spark, path, root)
    tx, *invoices = (conformed_table(spark, root, name) for name in LEDGER_TABLES)
    base = window_filter(tx, d, days=period_days).select(*HISTORY_COLUMNS)
    history = _history_headline(base, d, period_days, root)
    invoiced = _invoice_headline(*invoices, d, root)
    both = history.join(invoiced, "entity_id", "full")
    counts = [F.coalesce(name, F.lit(0)).cast(history.schema[name].dataType).alias(name) for name in ("total_transactions", "total_inflows", "total_outflows", "net_cash_flow")]
    sides = ("ar_total_outstanding", "collection_rate", "ap_total_outstanding", "payment_rate", "net_working_capital", "net_30_days", "net_90_days")
    return both.select(
        "entity_id", *counts, "monthly_volatility", "best_month", "worst_month", "trend_direction", "risk_level",
        *[F.coalesce(name, F.lit(0)).cast(invoiced.schema[name].dataType).alias(name) for name in sides],
    )


def _model_base(spark: SparkSession, path: str, d: _dt.date, compat: bool = False) -> DataFrame:
    """The split feature matrix of every ledger, checkpointed: fitting, scaling and scoring all reuse it."""
    checkpoint_dir(spark)
    dense = H.daily_flows_dense(read_table(spark, path, "cash_transactions"), d, compat=compat)
    return FE.with_split(FE.feature_matrix(dense, compat=compat)).checkpoint()


def forecast_frame(
    spark: SparkSession, path: str, d: _dt.date, days: int = 90, model: str = "ensemble", compat: bool = False
) -> tuple[DataFrame, MO.PooledModels]:
    """Fit the pooled models once and score each eligible ledger's next ``days`` days (not saved).
    ``compat`` keeps the legacy rules: an open-ended history window, trailing features that include the
    day itself, and negative nets split to zero flows."""
    if model not in MO.MODELS:
        raise ValueError(f"unknown model {model!r}; expected one of {', '.join(MO.MODELS)}")
    split_fm = _model_base(spark, path, d, compat)
    models = MO.fit_models(split_fm)
    return MO.forecast_rows(split_fm, models, model, days, compat=compat), models


def forecast_run(
    spark: SparkSession,
    path: str,
    as_of: AsOf = None,
    days: int = 90,
    model: str = "ensemble",
    root: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Train the pooled models on each ledger's last year, forecast the next ``days`` days, publish the
    validation metrics and save the run into the forecast store under ``root``; returns the run."""
    d = resolve_as_of(spark, as_of)
    root = root or output_dir(spark)
    rows, models = forecast_frame(spark, path, d, days, model, compat)
    rows = rows.checkpoint()
    publish(MO.model_metrics(models), f"{root}/forecast_run", "model_metrics")
    forecast_save(spark, rows, d, root, initial=read_table(spark, path, "cash_forecasts"))
    return rows


def forecast_run_compat(
    spark: SparkSession, path: str, as_of: AsOf = None, days: int = 90, model: str = "ensemble", root: str | None = None
) -> DataFrame:
    """The forecast run with the legacy arithmetic, for side-by-side comparison; it is not saved.

    Trailing features include the day itself, and a negative net has neither inflow nor outflow. Publishes the validation metrics.
    """
    if model not in MO.MODELS:
        raise ValueError(f"unknown model {model!r}; expected one of {', '.join(MO.MODELS)}")
    d = resolve_as_of(spark, as_of)
    checkpoint_dir(spark)
    dense = H.daily_flows_dense(read_table(spark, path, "cash_transactions"), d)
    split_fm = FE.with_split(FE.feature_matrix(dense, compat=True)).checkpoint()
    models = MO.fit_models(split_fm)
    publish(MO.model_metrics(models), f"{root or output_dir(spark)}/forecast_run_compat", "model_metrics")
    return MO.forecast_rows(split_fm, models, model, days, compat=True)


def forecast_run_by_size(
    spark: SparkSession, path: str, as_of: AsOf = None, days: int = 90, model: str = "ensemble", root: str | None = None
) -> DataFrame:
    """The forecast run with one model of standardised daily net, converted back to each ledger's own size.

    The pooled models of :func:`forecast_run` predict money, so large ledgers set the scale for small ones. Here they predict how
    many standard deviations a day lies from its ledger's mean. Publishes the validation errors per ledger and saves the run.
    """
    if model not in MO.MODELS:
        raise ValueError(f"unknown model {model!r}; expected one of {', '.join(MO.MODELS)}")
    d = resolve_as_of(spark, as_of)
    root = root or output_dir(spark)
    split_fm = _model_base(spark, path, d)
    scale = MO.target_scale(split_fm).checkpoint()
    models = MO.fit_models(MO.standardise_target(split_fm, scale))
    rows = MO.forecast_rows(split_fm, models, model, days, scale=scale).checkpoint()
    publish(MO.ledger_errors(MO.restore_target(MO.ensemble_prediction(models), scale)), f"{root}/forecast_run_by_size", "ledger_errors")
    models.scaled.unpersist()
    forecast_save(spark, rows, d, root, initial=read_table(spark, path, "cash_forecasts"))
    return rows


def _daily_since(spark: SparkSession, path: str, d: _dt.date, first_cutoff: _dt.date) -> DataFrame:
    """Daily flows up to ``d`` with a whole history window before the first cutoff, computed once."""
    checkpoint_dir(spark)
    days = (d - first_cutoff).days + H.HISTORY_DAYS
    return H.daily_flows(read_table(spark, path, "cash_transactions"), d, days=days).checkpoint()


def forecast_backtest(spark: SparkSession, path: str, as_of: AsOf = None, replays: int = 6, days: int = 30) -> DataFrame:
    """Replay all forecast methods from past dates, ``days`` apart, and rate each method per ledger. Saves no forecast."""
    d = resolve_as_of(spark, as_of)
    cutoffs = [d - _dt.timedelta(days=days * k) for k in range(1, replays + 1)]
    daily = _daily_since(spark, path, d, cutoffs[-1])
    return RP.method_errors(RP.with_actuals(RP.replay(daily, cutoffs, days), daily))


def forecast_intervals(
    spark: SparkSession, path: str, as_of: AsOf = None, tail: int = 10, replays: int = 6, days: int = 90, apart: int = 30, root: str | None = None
) -> DataFrame:
    """Forecast the next ``days`` days by all methods, with bands from how far past forecasts were off.

    ``tail`` percent of the past errors lie beyond the band on each side. Publishes ``interval_coverage`` under ``root``: how often the
    actual flows of each replay fall into the bands that the other replays give.
    """
    d = resolve_as_of(spark, as_of)
    cutoffs = [d - _dt.timedelta(days=days + apart * k) for k in range(replays)]
    daily = _daily_since(spark, path, d, cutoffs[-1])
    forecasts = RP.replay(daily, [d, *cutoffs], days)
    past = RP.with_actuals(forecasts.where(F.col("cutoff") < F.lit(d)), daily).checkpoint()
    publish(RP.interval_coverage(past, tail), root or output_dir(spark), "interval_coverage")
    return RP.with_intervals(forecasts.where(F.col("cutoff") == F.lit(d)), past, tail)


def scenario_run(
    spark: SparkSession,
    path: str,
    as_of: AsOf = None,
    scenarios=SC.DEFAULT_SCENARIOS,
) -> DataFrame:
    """Scale the 90-day ensemble forecast into scenarios and rate each ledger's risk of ending below zero."""
    d = resolve_as_of(spark, as_of)
    rows, _ = forecast_frame(spark, path, d, 90, "ensemble")
    per_day = SC.scenario_forecast(rows.checkpoint(), scenarios)
    return SC.scenario_report(SC.scenario_summary(per_day))


def ledger_load(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Conform and publish the five ledger tables with their quarantines; returns the load counts."""
    return _ledger_load(spark, path, root or output_dir(spark))


def ledger_overwrite(spark: SparkSession, path: str, table: str = "cash_transactions", root: str | None = None) -> DataFrame:
    """Replace the conformed table ``table`` under ``root`` with the raw table's kept rows, whole, and
    return the table as published."""
    return _ledger_overwrite(conformed_rows(spark, path, table), root or output_dir(spark), table)


def cash_application(spark: SparkSession, path: str, as_of: AsOf = None, root: str | None = None) -> DataFrame:
    """Apply customers' receipts to their oldest unpaid invoices. Publishes the receipts with what stays unapplied of each as
    ``receipt_remainders`` under ``root``."""
    d = resolve_as_of(spark, as_of)
    applications, remainders = ST.cash_application(read_table(spark, path, "cash_transactions"), read_table(spark, path, "accounts_receivable"), d)
    publish(remainders, root or output_dir(spark), "receipt_remainders")
    return applications


def payment_patterns(spark: SparkSession, path: str, as_of: AsOf = None, root: str | None = None) -> DataFrame:
    """Learn how long customers take to pay and vendors wait, replace the table ``payment_patterns`` under ``root``, and return it."""
    tables = [read_table(spark, path, name) for name in ("cash_transactions", "accounts_receivable", "accounts_payable")]
    root = root or output_dir(spark)
    publish(ST.payment_patterns(*tables, resolve_as_of(spark, as_of)), root, "payment_patterns")
    return read_published(spark, root, "payment_patterns")
