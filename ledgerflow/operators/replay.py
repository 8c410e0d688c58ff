"""Past forecasts replayed, to compare methods and to measure how far off they are.

Each replay sees only the flows up to its cutoff. The features of all replays are built in one pass: the daily flows are
repeated for each cutoff, and a ledger at a cutoff is then treated as a ledger of its own, ``entity_id`` being a pair of the two.
Only the pooled models are fitted one cutoff at a time, as each learns from all ledgers at its cutoff.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import mean_double, money, r2
from ledgerflow.operators import features as FE
from ledgerflow.operators import forecast as FC
from ledgerflow.operators import history as H
from ledgerflow.operators import models as MO
from ledgerflow.operators.accuracy import horizon_class

#: Ties between methods go to the first.
METHODS = (*MO.MODELS, "seasonal")
CUTOFF = "entity_id.cutoff"


def at_cutoffs(daily: DataFrame, cutoffs: list[_dt.date], days: int) -> DataFrame:
    """The last ``days`` days before each cutoff, for each ledger and cutoff."""
    repeated = daily.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs])))
    seen = repeated.where((F.col("date") <= F.col("cutoff")) & (F.col("date") >= F.date_sub("cutoff", days)))
    return seen.withColumn("entity_id", F.struct("entity_id", "cutoff")).drop("cutoff")


def _model_forecasts(split_fm: DataFrame, days: int) -> DataFrame:
    """The three models' forecasts from the feature rows of one cutoff."""
    models = MO.fit_models(split_fm)
    scored = MO.score_days(split_fm, models, F.sequence(F.date_add(CUTOFF, 1), F.date_add(CUTOFF, days)))
    each = F.array(*[F.struct(F.lit(name).alias("method"), r2(F.col(column)).alias("predicted_net_flow")) for name, column in MO.PREDICTIONS.items()])
    rows = scored.select("entity_id", "date", F.inline(each)).checkpoint()
    models.scaled.unpersist()
    return rows


def replay(daily: DataFrame, cutoffs: list[_dt.date], days: int) -> DataFrame:
    """``entity_id, cutoff, method, date, predicted_net_flow``: each method's forecasts of the ``days`` days after each cutoff.

    ``daily`` has the flows of active days. A ledger takes part at a cutoff if it has enough days before it for the models.
    """
    dense = H.densify(at_cutoffs(daily, cutoffs, H.SERIES_DAYS)).checkpoint()
    split_fm = FE.with_split(FE.feature_matrix(dense)).checkpoint()
    taking_part = split_fm.select("entity_id").distinct()
    found = [row[0] for row in taking_part.select(CUTOFF).distinct().collect()]
    index = H.seasonal_index_of(at_cutoffs(daily, cutoffs, H.HISTORY_DAYS))
    seasonal = FC.seasonal_baseline_forecast(FC.baseline_run_rate(dense), index, F.col(CUTOFF), days).join(taking_part, "entity_id", "left_semi")
    forecasts = [seasonal.select("entity_id", "date", F.lit("seasonal").alias("method"), "predicted_net_flow")]
    with ThreadPoolExecutor(max_workers=4) as pool:
        forecasts += pool.map(lambda cutoff: _model_forecasts(split_fm.where(F.col(CUTOFF) == F.lit(cutoff)), days), found)
    return reduce(DataFrame.unionByName, forecasts).select("entity_id.entity_id", "entity_id.cutoff", "method", "date", "predicted_net_flow")


def with_actuals(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """The forecasts with the ``actual`` net of their days, 0 on idle ones."""
    actual = daily.select("entity_id", "date", F.col("net").alias("actual"))
    return forecasts.join(actual, ["entity_id", "date"], "left").withColumn("actual", money(F.coalesce("actual", F.lit(0))))


def method_errors(rated: DataFrame) -> DataFrame:
    """Errors of each method per ledger over all replays; ``best`` marks the lowest mean absolute error."""
    error = F.col("predicted_net_flow") - F.col("actual")
    errors = rated.groupBy("entity_id", "method").agg(
        F.count(F.lit(1)).alias("days_scored"), mean_double(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error.cast("double") * error.cast("double"))).alias("rmse"), mean_double(error).alias("bias"),
    )
    place = F.array_position(F.array(*map(F.lit, METHODS)), F.col("method"))
    first = F.row_number().over(Window.partitionBy("entity_id").orderBy("mae", place)) == 1
    return errors.withColumn("best", first)


def _band(errors: Column, tail: int) -> tuple[Column, Column]:
    """The ends of a band with ``tail`` percent of the sorted errors beyond each."""
    n = F.size(errors)
    beyond = F.greatest(F.lit(1), F.floor(n * tail / 100).cast("int"))
    return F.element_at(errors, beyond), F.element_at(errors, -beyond)


def _past_errors(past: DataFrame, *more: str) -> DataFrame:
    """The sorted errors of each ledger, method and distance; a few hundred at most, by the number of replays."""
    error = money(F.col("actual") - F.col("predicted_net_flow")).alias("error")
    errors = past.withColumn("horizon", horizon_class(F.datediff("date", "cutoff")))
    return errors.groupBy("entity_id", "method", "horizon").agg(F.array_sort(F.collect_list(F.struct(error, *more))).alias("errors"))


def with_intervals(forecasts: DataFrame, past: DataFrame, tail: int) -> DataFrame:
    """The forecasts with the band of past errors at their distance; those of ledgers without a replay are left out."""
    low, high = _band(F.col("errors.error"), tail)
    bands = _past_errors(past).select("entity_id", "method", "horizon", low.alias("low"), high.alias("high"))
    rows = forecasts.withColumn("horizon", horizon_class(F.datediff("date", "cutoff"))).join(bands, ["entity_id", "method", "horizon"])
    ends = [money(F.col("predicted_net_flow") + F.col(end)).alias(name) for end, name in (("low", "lower"), ("high", "upper"))]
    return rows.select("entity_id", "method", "date", "horizon", "predicted_net_flow", *ends)


def interval_coverage(past: DataFrame, tail: int) -> DataFrame:
    """Per method and distance, the share of each replay's actual flows within the bands of the ledger's other replays."""
    rows = _past_errors(past, "cutoff").withColumn("mine", F.explode("errors"))
    others = F.transform(F.filter("errors", lambda e: e["cutoff"] != F.col("mine.cutoff")), lambda e: e["error"])
    rows = rows.withColumn("others", others).where(F.size("others") > 0)
    low, high = _band(F.col("others"), tail)
    within = F.col("mine.error").between(low, high).cast("int")
    return rows.groupBy("method", "horizon", "mine.cutoff").agg(F.avg(within).alias("coverage"), F.count(F.lit(1)).alias("days"))
