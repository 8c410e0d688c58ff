"""Historical cash-flow analysis per ledger: totals, daily, weekly and monthly flows, seasonality, trend,
categories and recurring flows.

Every function takes the raw (or conformed) transaction frame and the statement date ``as_of``, applies
the shared rules of :mod:`ledgerflow.sources.conform` and returns one DataFrame keyed by ``entity_id``.
Aggregations over raw rows are partial-then-final hash aggregates, so a very large ledger never lands on
one task; the series steps (windows over days, weeks and months) run after those aggregates, on at most a
few hundred rows per ledger.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import as_date, month_start, week_start, weekday_name
from ledgerflow.functions.money import growth_pct, mean_double, mean_r2, money, msum, r2, reliability
from ledgerflow.operators.common import top_k
from ledgerflow.sources.conform import (
    inflow_amount,
    outflow_amount,
    signed_amount,
    transaction_rules,
    valid_transactions,
    window_filter,
)

HISTORY_DAYS = 730
SERIES_DAYS = 365

LOOKBACK_COLUMNS = (
    "id",
    "entity_id",
    "transaction_date",
    "category",
    "subcategory",
    "amount",
    "transaction_type",
    "is_recurring",
    "recurrence_pattern",
)

RANGE_COLUMNS = (
    "id",
    "entity_id",
    "transaction_date",
    "description",
    "category",
    "subcategory",
    "amount",
    "transaction_type",
    "is_recurring",
    "recurrence_pattern",
    "customer_id",
    "vendor_id",
)


def _rows(
    tx: DataFrame,
    as_of: _dt.date | None,
    days: int | None = None,
    months: int | None = None,
    open_end: bool = False,
    valid: bool = False,
) -> DataFrame:
    """The window's valid transactions. ``valid=True`` says ``tx`` already holds valid rows with unique
    ids (a conformed table, or a checkpointed base), so only the window is applied: no rule filter and no
    de-duplication shuffle."""
    if valid:
        return tx if as_of is None else window_filter(tx, as_of, days=days, months=months, open_end=open_end)
    return valid_transactions(tx, as_of, days=days, months=months, open_end=open_end)


def _entity_order(col: str) -> Window:
    return Window.partitionBy("entity_id").orderBy(col)


def _running(col: str, order: str) -> F.Column:
    w = _entity_order(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return money(F.sum(col).over(w))


# ---------------------------------------------------------------------------------------------- scans


def lookback_window(tx: DataFrame, as_of: _dt.date, n_days: int | None = None, n_months: int | None = None) -> DataFrame:
    """Valid transactions of a trailing window ending at ``as_of`` (730 days unless told otherwise), as stored."""
    if n_days is None and n_months is None:
        n_days = HISTORY_DAYS
    return valid_transactions(tx, as_of, days=n_days, months=n_months, defaults=False).select(*LOOKBACK_COLUMNS)


def transactions_range(tx: DataFrame, start_date: _dt.date | None = None, end_date: _dt.date | None = None) -> DataFrame:
    """Conformed transactions between optional inclusive dates, newest first."""
    # Copies of a transaction share its date, so the bounds can come first and reach the scan.
    if start_date is not None:
        tx = tx.where(F.col("transaction_date") >= as_date(start_date))
    if end_date is not None:
        tx = tx.where(F.col("transaction_date") <= as_date(end_date))
    return valid_transactions(tx).select(*RANGE_COLUMNS).orderBy(F.col("transaction_date").desc())


def transaction_count(tx: DataFrame, valid: bool = False) -> DataFrame:
    """Conformed transactions per ledger, over all dates; 0 for a ledger none of whose rows are kept."""
    kept = F.lit(True) if valid else transaction_rules()
    by_id = tx.groupBy("entity_id", "id").agg(F.max(F.coalesce(kept, F.lit(False))).alias("kept"))
    return by_id.groupBy("entity_id").agg(F.count_if("kept").alias("transaction_count"))


# ------------------------------------------------------------------------------------------- totals


def summary_stats(tx: DataFrame, as_of: _dt.date, days: int = HISTORY_DAYS, valid: bool = False) -> DataFrame:
    """Count, totals per direction, net, and per-transaction mean and sample std of each direction."""
    rows = _rows(tx, as_of, days=days, valid=valid)
    i, o = inflow_amount(), outflow_amount()
    agg = rows.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        msum(i).alias("total_inflows"),
        msum(o).alias("total_outflows"),
        F.count(i).alias("inflow_transactions"),
        F.count(o).alias("outflow_transactions"),
        mean_double(i).alias("_avg_in"),
        mean_double(o).alias("_avg_out"),
        F.stddev_samp(i.cast("double")).alias("_std_in"),
        F.stddev_samp(o.cast("double")).alias("_std_out"),
    )
    return agg.select(
        "entity_id",
        "total_transactions",
        "total_inflows",
        "total_outflows",
        money(F.col("total_inflows") - F.col("total_outflows")).alias("net_cash_flow"),
        "inflow_transactions",
        "outflow_transactions",
        F.coalesce("_avg_in", F.lit(0.0)).alias("average_inflow"),
        F.coalesce("_avg_out", F.lit(0.0)).alias("average_outflow"),
        F.when(F.col("inflow_transactions") == 0, F.lit(0.0)).otherwise(F.col("_std_in")).alias("inflow_std"),
        F.when(F.col("outflow_transactions") == 0, F.lit(0.0)).otherwise(F.col("_std_out")).alias("outflow_std"),
    )


# -------------------------------------------------------------------------------------- daily series


def daily_aggregate(rows: DataFrame) -> DataFrame:
    """Inflow, outflow, count and net per ledger and active day of already-valid rows."""
    return (
        rows.groupBy("entity_id", F.col("transaction_date").alias("date"))
        .agg(
            msum(inflow_amount()).alias("inflow"),
            msum(outflow_amount()).alias("outflow"),
            F.count(F.lit(1)).alias("transaction_count"),
        )
        .withColumn("net", money(F.col("inflow") - F.col("outflow")))
    )


def daily_flows(tx: DataFrame, as_of: _dt.date, days: int = SERIES_DAYS, compat: bool = False, valid: bool = False) -> DataFrame:
    """Per ledger and active day of the last ``days`` days: inflow, outflow, count and net.
    ``compat`` leaves the window open after ``as_of``, as the legacy forecast preparation did."""
    return daily_aggregate(_rows(tx, as_of, days=days, open_end=compat, valid=valid))


def densify(daily: DataFrame) -> DataFrame:
    """Fill every missing day between each ledger's first and last active day with zeros.

    Each active day emits itself and the idle days up to the next active day (``lead`` over the
    ledger's days, then ``sequence``), so the daily aggregate is computed once and never joined back to
    itself; the window runs over at most a year of daily rows per ledger.
    """
    w = Window.partitionBy("entity_id").orderBy("date")
    upto = F.coalesce(F.date_sub(F.lead("date").over(w), 1), F.col("date"))
    spread = daily.withColumn("_upto", upto).select(
        "entity_id",
        "inflow",
        "outflow",
        "transaction_count",
        "net",
        F.posexplode(F.sequence(F.col("date"), F.col("_upto"))).alias("_k", "_day"),
    )
    z = F.lit(0).cast("decimal(18,2)")
    active = F.col("_k") == 0
    return spread.select(
        "entity_id",
        F.col("_day").alias("date"),
        F.when(active, F.col("inflow")).otherwise(z).alias("inflow"),
        F.when(active, F.col("outflow")).otherwise(z).alias("outflow"),
        F.when(active, F.col("transaction_count")).otherwise(F.lit(0).cast("bigint")).alias("transaction_count"),
        F.when(active, F.col("net")).otherwise(z).alias("net"),
    )


def daily_flows_dense(
    tx: DataFrame, as_of: _dt.date, days: int = SERIES_DAYS, compat: bool = False, valid: bool = False
) -> DataFrame:
    """The daily flows with zero rows for idle days, from each ledger's first to last active day."""
    return densify(daily_flows(tx, as_of, days, compat, valid))


def daily_cumulative(tx: DataFrame, as_of: _dt.date, days: int = HISTORY_DAYS, valid: bool = False) -> DataFrame:
    """Per ledger and active day: net, running net and a 0-based index of active days."""
    daily = _rows(tx, as_of, days=days, valid=valid).groupBy(
        "entity_id", F.col("transaction_date").alias("date")
    ).agg(msum(signed_amount()).alias("net"))
    w = _entity_order("date")
    return daily.select(
        "entity_id",
        "date",
        "net",
        _running("net", "date").alias("cumulative_net"),
        (F.row_number().over(w) - 1).cast("int").alias("day_index"),
    )


def trend_regression(daily_cum: DataFrame) -> DataFrame:
    """Least-squares slope and R² of running net on active-day index, a label, and daily-net spread."""
    y, x = F.col("cumulative_net").cast("double"), F.col("day_index").cast("double")
    agg = daily_cum.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_slope(y, x).alias("_slope"),
        F.var_pop(y).alias("_vy"),
        F.corr(y, x).alias("_r"),
        mean_double("net").alias("avg_daily_net"),
        F.stddev_samp(F.col("net").cast("double")).alias("net_flow_volatility"),
    )
    slope = F.when(F.col("_n") > 1, F.col("_slope"))
    r2_ = F.when(F.col("_n") <= 1, F.lit(None).cast("double")).when(F.col("_vy") == 0, F.lit(1.0)).otherwise(
        F.col("_r") * F.col("_r")
    )
    direction = (
        F.when(slope.isNull() | (F.abs(slope) < 100), F.lit("stable"))
        .when(slope > 0, F.lit("improving"))
        .otherwise(F.lit("declining"))
    )
    return agg.select(
        "entity_id",
        slope.alias("trend_slope"),
        r2_.alias("r_squared"),
        direction.alias("trend_direction"),
        "avg_daily_net",
        "net_flow_volatility",
    )


def recent_vs_historical(daily_cum: DataFrame, recent_days: int = 30) -> DataFrame:
    """Percentage change of mean daily net over the last ``recent_days`` active days vs the earlier ones."""
    w = Window.partitionBy("entity_id").orderBy(F.col("date").desc())
    ranked = daily_cum.withColumn("_back", F.row_number().over(w))
    recent = F.col("_back") <= recent_days
    agg = ranked.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("_n"),
        mean_double(F.when(recent, F.col("net"))).alias("_recent"),
        mean_double(F.when(~recent, F.col("net"))).alias("_hist"),
    )
    value = (
        F.when((F.col("_n") <= recent_days) | (F.col("_hist") == 0), F.lit(0.0))
        .otherwise(F.lit(100.0) * (F.col("_recent") - F.col("_hist")) / F.abs(F.col("_hist")))
    )
    return agg.select("entity_id", value.alias("recent_vs_historical_pct"))


# ------------------------------------------------------------------------------------ months and weeks


def monthly_type_stats(tx: DataFrame, as_of: _dt.date, days: int = HISTORY_DAYS, valid: bool = False) -> DataFrame:
    """Per ledger, month and direction: rounded total, count and mean."""
    rows = _rows(tx, as_of, days=days, valid=valid)
    agg = rows.groupBy("entity_id", month_start("transaction_date").alias("month"), "transaction_type").agg(
        F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("count")
    )
    return agg.select(
        "entity_id",
        "month",
        "transaction_type",
        r2("_sum").alias("total"),
        "count",
        mean_r2("_sum", "count").alias("mean"),
    )


def monthly_flows(type_stats: DataFrame) -> DataFrame:
    """Monthly totals pivoted to inflow and outflow, with net, running net and growth over the previous
    active month."""
    m = type_stats.groupBy("entity_id", "month").agg(
        msum(F.when(F.col("transaction_type") == "inflow", F.col("total"))).alias("inflow"),
        msum(F.when(F.col("transaction_type") == "outflow", F.col("total"))).alias("outflow"),
    )
    m = m.withColumn("net", money(F.col("inflow") - F.col("outflow")))
    w = _entity_order("month")
    return m.select(
        "entity_id",
        "month",
        "inflow",
        "outflow",
        "net",
        _running("net", "month").alias("cumulative_net"),
        growth_pct(F.col("inflow"), F.lag("inflow").over(w)).alias("inflow_growth_pct"),
        growth_pct(F.col("outflow"), F.lag("outflow").over(w)).alias("outflow_growth_pct"),
    )


def monthly_summary(flows: DataFrame) -> DataFrame:
    """Mean monthly inflow, outflow and net, and the sample std of monthly net, over active months."""
    return flows.groupBy("entity_id").agg(
        mean_double("inflow").alias("avg_monthly_inflow"),
        mean_double("outflow").alias("avg_monthly_outflow"),
        mean_double("net").alias("avg_monthly_net"),
        F.stddev_samp(F.col("net").cast("double")).alias("monthly_volatility"),
    )


def monthly_trend_12m(tx: DataFrame, as_of: _dt.date, months: int = 12, compat: bool = False, valid: bool = False) -> DataFrame:
    """Per ledger and 'YYYY-MM' month of the last ``months`` calendar months: flows and running net.
    ``compat`` leaves the window open after ``as_of``, as the legacy dashboard did."""
    rows = _rows(tx, as_of, months=months, open_end=compat, valid=valid)
    m = rows.groupBy("entity_id", F.date_format("transaction_date", "yyyy-MM").alias("month")).agg(
        msum(inflow_amount()).alias("inflows"), msum(outflow_amount()).alias("outflows")
    )
    m = m.withColumn("net_flow", money(F.col("inflows") - F.col("outflows")))
    return m.withColumn("cumulative_flow", _running("net_flow", "month"))


def seasonal_index(tx: DataFrame, as_of: _dt.date, days: int = HISTORY_DAYS, valid: bool = False) -> DataFrame:
    """Per ledger and calendar month: flows summed across years and net relative to the mean month."""
    rows = _rows(tx, as_of, days=days, valid=valid)
    m = rows.groupBy("entity_id", F.month("transaction_date").cast("int").alias("month")).agg(
        msum(inflow_amount()).alias("inflow"), msum(outflow_amount()).alias("outflow")
    )
    return _with_index(m)


def seasonal_index_of(daily: DataFrame) -> DataFrame:
    """The seasonal index of a ledger's daily flows (:func:`daily_aggregate`)."""
    return _with_index(_daily_totals(daily, F.month("date").cast("int").alias("month")))


def _daily_totals(daily: DataFrame, period: Column) -> DataFrame:
    return daily.groupBy("entity_id", period).agg(msum("inflow").alias("inflow"), msum("outflow").alias("outflow"))


def _with_index(m: DataFrame) -> DataFrame:
    m = m.withColumn("net", money(F.col("inflow") - F.col("outflow")))
    whole = Window.partitionBy("entity_id")
    mean_net = F.sum("net").over(whole).cast("double") / F.count(F.lit(1)).over(whole).cast("double")
    index = F.when(mean_net == 0, F.lit(1.0)).otherwise(F.col("net").cast("double") / mean_net)
    return m.withColumn("seasonal_index", index)


def seasonal_extremes(index: DataFrame) -> DataFrame:
    """The calendar months with the largest and smallest summed net (ties to the lower month) and the spread."""
    return index.groupBy("entity_id").agg(
        F.max_by("month", F.struct(F.col("net"), -F.col("month"))).alias("best_month"),
        F.min_by("month", F.struct(F.col("net"), F.col("month"))).alias("worst_month"),
        money(F.max("net") - F.min("net")).alias("amplitude"),
    )


def weekday_pattern(tx: DataFrame, as_of: _dt.date, days: int = HISTORY_DAYS, valid: bool = False) -> DataFrame:
    """Per ledger, weekday name and direction: rounded total and count."""
    rows = _rows(tx, as_of, days=days, valid=valid)
    return rows.groupBy("entity_id", weekday_name("transaction_date").alias("day_of_week"), "transaction_type").agg(
        r2(F.sum("amount")).alias("total"), F.count(F.lit(1)).alias("count")
    )


def weekly_flows(tx: DataFrame, as_of: _dt.date, days: int = HISTORY_DAYS, valid: bool = False) -> DataFrame:
    """Per ledger and active Monday-to-Sunday week: inflow, outflow and net."""
    rows = _rows(tx, as_of, days=days, valid=valid)
    w = rows.groupBy("entity_id", week_start("transaction_date").alias("week_start")).agg(
        msum(inflow_amount()).alias("inflow"), msum(outflow_amount()).alias("outflow")
    )
    return w.withColumn("net", money(F.col("inflow") - F.col("outflow")))


def weekly_flows_of(daily: DataFrame) -> DataFrame:
    """The weekly flows of a ledger's daily flows (:func:`daily_aggregate`)."""
    return _daily_totals(daily, week_start("date").alias("week_start")).withColumn("net", money(F.col("inflow") - F.col("outflow")))


def weekly_volatility(weeks: DataFrame) -> DataFrame:
    """Spread of weekly net over active weeks, sign counts and a risk level from the coefficient of variation."""
    agg = weeks.groupBy("entity_id").agg(
        F.stddev_samp(F.col("net").cast("double")).alias("weekly_volatility"),
        mean_double("net").alias("_mean"),
        F.min("net").alias("min_weekly_net"),
        F.max("net").alias("max_weekly_net"),
        F.count_if(F.col("net") < 0).cast("bigint").alias("negative_weeks"),
        F.count_if(F.col("net") > 0).cast("bigint").alias("positive_weeks"),
        F.count(F.lit(1)).alias("total_weeks"),
    )
    cv = F.when(
        F.col("weekly_volatility").isNull() | (F.col("_mean") == 0), F.lit(None).cast("double")
    ).otherwise(F.col("weekly_volatility") / F.abs(F.col("_mean")))
    agg = agg.withColumn("coefficient_of_variation", cv)
    risk = (
        F.when(F.col("coefficient_of_variation") < 0.5, F.lit("Low"))
        .when(F.col("coefficient_of_variation") < 1, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )
    return agg.select(
        "entity_id",
        "weekly_volatility",
        "coefficient_of_variation",
        "min_weekly_net",
        "max_weekly_net",
        money(F.col("max_weekly_net") - F.col("min_weekly_net")).alias("net_range"),
        "negative_weeks",
        "positive_weeks",
        "total_weeks",
        risk.alias("risk_level"),
    )


# ------------------------------------------------------------------------------------------ categories


def _group_stats(rows: DataFrame, keys: list, score_name: str) -> DataFrame:
    agg = rows.groupBy(*keys).agg(
        F.sum("amount").alias("_sum"),
        F.count(F.lit(1)).alias("count"),
        F.stddev_samp(F.col("amount").cast("double")).alias("_std"),
    )
    agg = agg.select(
        *keys,
        r2("_sum").alias("total"),
        "count",
        mean_r2("_sum", "count").alias("mean"),
        r2("_std").alias("std"),
    )
    return agg.withColumn(score_name, reliability(F.col("std"), F.col("mean")))


def category_stats(tx: DataFrame, as_of: _dt.date, days: int = HISTORY_DAYS, valid: bool = False) -> DataFrame:
    """Per ledger, category and direction: rounded total, count, mean, std and a reliability score."""
    rows = _rows(tx, as_of, days=days, valid=valid)
    return _group_stats(rows, ["entity_id", "category", "transaction_type"], "reliability_score")


def top_categories(stats: DataFrame, direction: str, k: int = 5) -> DataFrame:
    """The ``k`` categories of one direction with the largest totals, ties by category."""
    rows = stats.where(F.col("transaction_type") == direction)
    ranked = top_k(rows, k, [F.col("total").desc(), F.col("category").asc()])
    return ranked.select("entity_id", "rank", "category", "total", "count", "mean")


def most_reliable_categories(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` category-direction pairs with the highest reliability score."""
    rows = stats.where(F.col("reliability_score").isNotNull())
    ranked = top_k(
        rows,
        k,
        [F.col("reliability_score").desc(), F.col("category").asc(), F.col("transaction_type").asc()],
    )
    return ranked.select("entity_id", "rank", "category", "transaction_type", "reliability_score", "total")


def category_breakdown(tx: DataFrame, as_of: _dt.date, days: int = 90, compat: bool = False, valid: bool = False) -> DataFrame:
    """Per ledger over the last ``days`` days: total per category and direction and its share of the direction.
    ``compat`` leaves the window open after ``as_of``, as the legacy dashboard did."""
    rows = _rows(tx, as_of, days=days, open_end=compat, valid=valid)
    g = rows.groupBy("entity_id", "category", "transaction_type").agg(msum("amount").alias("total"))
    direction_total = F.sum("total").over(Window.partitionBy("entity_id", "transaction_type"))
    share = F.when(direction_total == 0, F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * F.col("total").cast("double") / direction_total.cast("double")
    )
    return g.withColumn("share_pct", share)


def recurring_stats(tx: DataFrame, as_of: _dt.date, days: int = HISTORY_DAYS, valid: bool = False) -> DataFrame:
    """Statistics of flagged recurring transactions per recurrence pattern and direction."""
    rows = _rows(tx, as_of, days=days, valid=valid).where(
        F.col("is_recurring") & F.col("recurrence_pattern").isNotNull()
    )
    return _group_stats(rows, ["entity_id", "recurrence_pattern", "transaction_type"], "predictability_score")


def recurring_totals(tx: DataFrame, as_of: _dt.date, days: int = HISTORY_DAYS, valid: bool = False) -> DataFrame:
    """Whether recurring flows exist, their totals per direction and the share of rows that recur."""
    rows = _rows(tx, as_of, days=days, valid=valid)
    rec = F.col("is_recurring")
    agg = rows.groupBy("entity_id").agg(
        F.bool_or(rec).alias("has_recurring"),
        msum(F.when(rec, inflow_amount())).alias("recurring_inflow"),
        msum(F.when(rec, outflow_amount())).alias("recurring_outflow"),
        F.count_if(rec).alias("_rec"),
        F.count(F.lit(1)).alias("_all"),
    )
    return agg.select(
        "entity_id",
        "has_recurring",
        "recurring_inflow",
        "recurring_outflow",
        (F.lit(100.0) * F.col("_rec").cast("double") / F.col("_all").cast("double")).alias("recurring_pct"),
    )
