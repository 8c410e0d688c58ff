"""Recurring cash flows found from their dates, whatever the stored flag says."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import mean_r2
from ledgerflow.operators.history import HISTORY_DAYS
from ledgerflow.sources.conform import valid_transactions

SERIES_KEYS = ("entity_id", "transaction_type", "category", "customer_id", "vendor_id")
#: Each cadence with the days between two occurrences that fit it.
CADENCES = {"weekly": (6, 8), "monthly": (26, 35), "quarterly": (84, 98), "annual": (358, 372)}
FITTING_SHARE = 0.75
MIN_DATES = 3


def recurring_series(tx: DataFrame, as_of: _dt.date, days: int = HISTORY_DAYS) -> DataFrame:
    """Series of transactions with the same ledger, direction, category and party on at least three dates.

    The gaps between successive dates give the median gap, the cadence (if three quarters of them fit one) and the next expected
    date. Transactions are summed by date first, so a series takes at most one entry for each day of the window.
    """
    rows = valid_transactions(tx, as_of, days=days, defaults=False)
    daily = rows.groupBy(*SERIES_KEYS, "transaction_date").agg(F.sum("amount").alias("amount"))
    series = daily.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("amount").alias("total"), F.array_sort(F.collect_list("transaction_date")).alias("dates")
    ).where(F.col("occurrences") >= MIN_DATES)
    n_gaps = (F.col("occurrences") - 1).cast("int")
    gaps = F.zip_with(F.slice("dates", 2, n_gaps), F.slice("dates", 1, n_gaps), lambda later, earlier: F.datediff(later, earlier))
    series = series.withColumn("gaps", F.array_sort(gaps))
    middle = [F.element_at("gaps", F.floor(F.expr("occurrences - 1") / 2 + half).cast("int")) for half in (0.5, 1)]
    series = series.withColumn("median_gap", (middle[0] + middle[1]) / F.lit(2.0)).withColumn("last_date", F.array_max("dates"))
    cadence = F.lit(None).cast("string")
    for name, (low, high) in CADENCES.items():
        fitting = F.expr(f"size(filter(gaps, gap -> gap between {low} and {high}))")
        cadence = F.when(fitting >= FITTING_SHARE * n_gaps, F.lit(name)).otherwise(cadence)
    series = series.withColumn("cadence", cadence)
    next_date = F.when(F.col("cadence").isNotNull(), F.date_add("last_date", F.floor("median_gap").cast("int")))
    return series.select(*SERIES_KEYS, "occurrences", "median_gap", "cadence", mean_r2("total", "occurrences").alias("mean_amount"), "last_date", next_date.alias("next_date"))
