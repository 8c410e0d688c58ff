"""Forecast operators: horizons, the seasonal baseline forecast and rollups of any daily forecast.

A *daily forecast* is a frame with ``entity_id``, ``date`` and ``predicted_net_flow`` (money), and
optionally ``predicted_inflow``, ``predicted_outflow`` and ``confidence``. The rollups take any such frame,
from a model or not. Horizon dates are generated per ledger with ``sequence`` + ``explode``, so the work
grows with ledgers × days and never passes through the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import as_date, month_start, week_start
from ledgerflow.functions.money import mean_double, money, msum, r2
from ledgerflow.operators.common import top_k

INFLOW_SHARE = 0.6


def horizon_confidence(i: Column, n: Column | int, drop: float = 0.5) -> Column:
    """Confidence of the ``i``-th forecast day of ``n``: falls linearly from 0.9, floored at 0.3, 3 places."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.round(F.greatest(F.lit(0.3), F.lit(0.9) - F.lit(drop) * i.cast("double") / n.cast("double")), 3)


def forecast_horizon(daily: DataFrame, days: int = 90) -> DataFrame:
    """The ``days`` dates after each ledger's last active day, with a decaying confidence score."""
    last = daily.groupBy("entity_id").agg(F.max("date").alias("_last"))
    out = last.select("entity_id", "_last", F.posexplode(F.sequence(F.lit(1), F.lit(days))).alias("_i", "_k"))
    return out.select(
        "entity_id",
        F.date_add("_last", F.col("_k")).alias("date"),
        F.col("_i").cast("int").alias("horizon_index"),
        horizon_confidence(F.col("_i"), days).alias("confidence"),
    )


def baseline_run_rate(dense: DataFrame, days: int = 30) -> DataFrame:
    """Mean daily inflow, outflow and net over the last ``days`` rows of each ledger's dense series."""
    w = Window.partitionBy("entity_id").orderBy(F.col("date").desc())
    recent = dense.withColumn("_back", F.row_number().over(w)).where(F.col("_back") <= days)
    return recent.groupBy("entity_id").agg(
        mean_double("inflow").alias("avg_daily_inflow"),
        mean_double("outflow").alias("avg_daily_outflow"),
        mean_double("net").alias("avg_daily_net"),
    )


def _seasonal_days(run_rate: DataFrame, index: DataFrame, as_of: _dt.date | Column, days: int) -> DataFrame:
    """Each ledger's next ``days`` days from ``as_of`` with its run rates and that month's seasonal index."""
    ents = run_rate.join(index.select("entity_id").distinct(), "entity_id")
    start = as_of if isinstance(as_of, Column) else as_date(as_of)
    d = ents.select(
        "entity_id",
        "avg_daily_inflow",
        "avg_daily_outflow",
        F.posexplode(F.sequence(F.lit(1), F.lit(days))).alias("_i", "_k"),
    ).withColumn("date", F.date_add(start, F.col("_k")))
    d = d.withColumn("month", F.month("date").cast("int"))
    j = d.join(index.select("entity_id", "month", "seasonal_index"), ["entity_id", "month"], "left")
    return j.withColumn("_x", F.coalesce(F.col("seasonal_index"), F.lit(1.0)))


def _seasonal_output(d: DataFrame, raw_in: Column, raw_out: Column, days: int) -> DataFrame:
    zero = F.lit(0).cast("decimal(18,2)")
    return d.select(
        "entity_id",
        "date",
        F.greatest(zero, r2(raw_in)).alias("predicted_inflow"),
        F.greatest(zero, r2(raw_out)).alias("predicted_outflow"),
        r2(raw_in - raw_out).alias("predicted_net_flow"),
        horizon_confidence(F.col("_i"), days, drop=0.4).alias("confidence"),
    )


def seasonal_baseline_forecast(run_rate: DataFrame, index: DataFrame, as_of: _dt.date | Column, days: int = 90) -> DataFrame:
    """Run rate × seasonal index for each of the next ``days`` days; net taken before flows clamp at 0.
    ``as_of`` may be a column, for ledgers with different statement dates."""
    d = _seasonal_days(run_rate, index, as_of, days)
    x = F.col("_x")
    return _seasonal_output(d, F.col("avg_daily_inflow") * x, F.col("avg_daily_outflow") * x, days)


def _uniform(seed: int, side: int) -> Column:
    """A uniform draw in (0, 1) fixed by the seed, ledger, date and side; independent of partitioning."""
    h = F.xxhash64(F.lit(seed), F.lit(side), F.col("entity_id"), F.col("date"))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def _normal(seed: int, side: int) -> Column:
    """A standard normal draw by the Box–Muller transform of two keyed uniforms."""
    u1, u2 = _uniform(seed, 2 * side), _uniform(seed, 2 * side + 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def seasonal_forecast_noisy(
    run_rate: DataFrame, index: DataFrame, volatility: DataFrame, as_of: _dt.date, days: int = 90, seed: int = 42
) -> DataFrame:
    """The seasonal baseline with independent normal noise on each flow, σ = weekly volatility / 14."""
    d = _seasonal_days(run_rate, index, as_of, days)
    vol = volatility.select("entity_id", (F.coalesce("weekly_volatility", F.lit(0.0)) / F.lit(14.0)).alias("_sigma"))
    d = d.join(vol, "entity_id", "left").withColumn("_sigma", F.coalesce("_sigma", F.lit(0.0)))
    x, s = F.col("_x"), F.col("_sigma")
    raw_in = F.col("avg_daily_inflow") * x + s * _normal(seed, 0)
    raw_out = F.col("avg_daily_outflow") * x + s * _normal(seed, 1)
    return _seasonal_output(d, raw_in, raw_out, days)


def net_flow_split(fc: DataFrame, compat: bool = False) -> DataFrame:
    """Split each forecast net into inflow and outflow at a fixed 0.6 inflow share of the gross flow:
    a positive net n gives 5n in and 4n out, a negative one 4|n| in and 5|n| out. ``compat`` keeps
    the legacy split, whose divisor turns negative for a negative net so that both flows clamp to 0."""
    n = F.col("predicted_net_flow")
    a = F.abs(n)
    big, small = r2(a * F.lit(5)), r2(a * F.lit(4))
    zero = F.lit(0).cast("decimal(18,2)")
    negative_in, negative_out = (zero, zero) if compat else (small, big)
    return fc.withColumn("predicted_inflow", F.when(n > 0, big).when(n < 0, negative_in).otherwise(zero)).withColumn(
        "predicted_outflow", F.when(n > 0, small).when(n < 0, negative_out).otherwise(zero)
    )


def forecast_cumulative(fc: DataFrame) -> DataFrame:
    """Running sum of the forecast net per ledger in date order, from 0 (no opening balance)."""
    w = Window.partitionBy("entity_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return fc.withColumn("cumulative_net_flow", money(F.sum("predicted_net_flow").over(w)))


def _rollup(split: DataFrame, period: Column, name: str) -> DataFrame:
    return split.groupBy("entity_id", period.alias(name)).agg(
        r2(F.sum("predicted_inflow")).alias("predicted_inflow"),
        r2(F.sum("predicted_outflow")).alias("predicted_outflow"),
        r2(F.sum("predicted_net_flow")).alias("predicted_net_flow"),
    )


def forecast_weekly(split: DataFrame) -> DataFrame:
    return _rollup(split, week_start("date"), "week_start")


def forecast_monthly(split: DataFrame) -> DataFrame:
    return _rollup(split, month_start("date"), "month")


def forecast_summary(split: DataFrame) -> DataFrame:
    """Totals, mean daily net, final running cash (= total net from 0) and mean confidence per ledger."""
    return split.groupBy("entity_id").agg(
        msum("predicted_inflow").alias("total_predicted_inflows"),
        msum("predicted_outflow").alias("total_predicted_outflows"),
        msum("predicted_net_flow").alias("total_predicted_net_flow"),
        mean_double("predicted_net_flow").alias("average_daily_net_flow"),
        msum("predicted_net_flow").alias("final_cumulative_cash"),
        F.avg("confidence").alias("average_confidence"),
    )


def forecast_first_weeks(weekly: DataFrame, weeks: int = 4) -> DataFrame:
    ranked = top_k(weekly, weeks, [F.col("week_start").asc()], name="week_rank")
    return ranked.select("entity_id", "week_rank", "week_start", "predicted_net_flow")


def with_confidence(fc: DataFrame) -> DataFrame:
    """Add a horizon confidence to a forecast by each ledger's row position in date order."""
    w = Window.partitionBy("entity_id").orderBy("date")
    i = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy("entity_id"))
    return fc.withColumn("confidence", horizon_confidence(i, n))
