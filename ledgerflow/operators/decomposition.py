"""Daily net flow split into trend, weekday pattern, day-of-month pattern and remainder."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days of the trend's mean; shorter series are left out.
TREND_DAYS = 91


def _least_squares(cells: pd.DataFrame) -> pd.DataFrame:
    """Weekday and day-of-month effects with the least squared remainder, from each pair's mean and number of days."""
    weekday, monthday = cells["weekday"].to_numpy(), cells["monthday"].to_numpy() - 1
    # The seven weekday effects add up to 0: the last is what the others leave.
    design = np.zeros((len(cells), 6 + 31))
    rows = np.arange(len(cells))
    design[rows[weekday < 6], weekday[weekday < 6]] = 1
    design[weekday == 6, :6] = -1
    design[rows, 6 + monthday] = 1
    weight = np.sqrt(cells["n"].to_numpy(float))
    effects = np.linalg.lstsq(design * weight[:, None], cells["mean"].to_numpy() * weight, rcond=None)[0]
    weekdays = [*effects[:6], -effects[:6].sum()]
    return pd.DataFrame({"entity_id": cells["entity_id"].iloc[:1], "weekdays": [weekdays], "monthdays": [list(effects[6:])]})


def seasonal_decomposition(dense: DataFrame) -> DataFrame:
    """Split each ledger's dense daily net into its parts, which add up to it.

    The trend is the mean net of 91 days around the day, or the nearest 91 within the series. The weekday and day-of-month effects
    are fitted together to what is left, so that the remainder is smallest; the weekday effects average 0. The fit of a ledger
    reads at most 217 sums, one for each weekday and day of the month.
    """
    half = TREND_DAYS // 2
    order, whole = Window.partitionBy("entity_id").orderBy("date"), Window.partitionBy("entity_id")
    days = dense.select("entity_id", "date", "net", F.row_number().over(order).alias("place"), F.count(F.lit(1)).over(whole).alias("n_days")).where(F.col("n_days") >= TREND_DAYS)
    days = days.withColumn("around", F.sum("net").over(order.rowsBetween(-half, half)).cast("double") / TREND_DAYS)
    first = F.max(F.when(F.col("place") == half + 1, F.col("around"))).over(whole)
    last = F.max(F.when(F.col("place") == F.col("n_days") - half, F.col("around"))).over(whole)
    trend = F.when(F.col("place") <= half, first).when(F.col("place") > F.col("n_days") - half, last).otherwise(F.col("around"))
    days = days.select("entity_id", "date", "net", trend.alias("trend"), F.weekday("date").alias("weekday"), F.dayofmonth("date").alias("monthday"))
    cells = days.groupBy("entity_id", "weekday", "monthday").agg(F.avg(F.col("net") - F.col("trend")).alias("mean"), F.count(F.lit(1)).alias("n"))
    effects = cells.groupBy("entity_id").applyInPandas(_least_squares, "entity_id bigint, weekdays array<double>, monthdays array<double>")
    parts = days.join(effects, "entity_id").select(
        "entity_id", "date", "net", "trend", F.element_at("weekdays", F.col("weekday") + 1).alias("weekday_effect"), F.element_at("monthdays", F.col("monthday")).alias("monthday_effect")
    )
    return parts.withColumn("remainder", F.col("net") - F.col("trend") - F.col("weekday_effect") - F.col("monthday_effect"))
