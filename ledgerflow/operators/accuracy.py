"""Saved forecasts against what happened."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import as_date
from ledgerflow.functions.money import money
from ledgerflow.sources.conform import signed_amount, valid_transactions

_SUM = "decimal(38,2)"
#: Classes of the distance from the run date, with the largest number of days of each.
HORIZONS = {"up_to_7": 7, "8_to_30": 30, "31_to_60": 60, "61_to_90": 90}


def horizon_class(days: Column) -> Column:
    classes = [F.when(days <= most, F.lit(name)) for name, most in HORIZONS.items()]
    return F.coalesce(*classes, F.lit("over_90"))


def latest_forecasts(saved: DataFrame, as_of: _dt.date) -> DataFrame:
    """Saved rows whose period is over, each ledger, run date, model and period once: the row created last."""
    over = (F.col("forecast_period_start") <= F.col("forecast_period_end")) & (F.col("forecast_period_end") <= as_date(as_of))
    key = ["entity_id", "forecast_date", "model_used", "forecast_period_start", "forecast_period_end"]
    last = F.max(F.struct("created_at", "id", "net_cash_flow")).alias("last")
    return saved.where(over).groupBy(*key).agg(last).select(*key, F.col("last.net_cash_flow").alias("predicted"))


def forecast_accuracy(tx: DataFrame, saved: DataFrame, as_of: _dt.date) -> DataFrame:
    """Error and bias of the saved forecasts per ledger, model and distance from the run date.

    The actual net of a period is the ledger's running net at its end less that before its start. Running totals are taken
    over the days that have transactions or bound a period, so periods of any length cost the same.
    """
    forecasts = latest_forecasts(saved, as_of).withColumn("before", F.date_sub("forecast_period_start", 1))
    daily = valid_transactions(tx, as_of, defaults=False).groupBy("entity_id", F.col("transaction_date").alias("day")).agg(F.sum(signed_amount()).cast(_SUM).alias("net"))
    bounds = forecasts.select("entity_id", F.explode(F.array("before", "forecast_period_end")).alias("day")).distinct()
    days = daily.unionByName(bounds.withColumn("net", F.lit(0).cast(_SUM))).groupBy("entity_id", "day").agg(F.sum("net").alias("net"))
    upto = Window.partitionBy("entity_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.select("entity_id", "day", F.sum("net").over(upto).cast(_SUM).alias("running"))
    start = running.withColumnsRenamed({"day": "before", "running": "at_start"})
    end = running.withColumnsRenamed({"day": "forecast_period_end", "running": "at_end"})
    known = forecasts.join(start, ["entity_id", "before"]).join(end, ["entity_id", "forecast_period_end"])
    known = known.withColumn("actual", F.col("at_end") - F.col("at_start")).withColumn("error", F.col("predicted") - F.col("actual"))
    known = known.withColumn("horizon", horizon_class(F.datediff("forecast_period_end", "forecast_date")))
    error = F.col("error").cast("double")
    total = F.sum(F.abs("actual")).cast("double")
    return known.groupBy("entity_id", "model_used", "horizon").agg(
        F.count(F.lit(1)).alias("forecasts"), money(F.sum("predicted")).alias("predicted_net"), money(F.sum("actual")).alias("actual_net"),
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias"),
        F.try_divide(F.sum(F.abs("error")).cast("double"), total).alias("wape"),
    )
