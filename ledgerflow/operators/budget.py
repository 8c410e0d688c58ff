"""Budgets against actual flows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import as_date
from ledgerflow.functions.money import money, msum, r2
from ledgerflow.sources.conform import valid_transactions

LINE_KEYS = ("entity_id", "category", "transaction_type")
#: Months that a budget line covers, by its period.
PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def budget_report(tx: DataFrame, lines: DataFrame, as_of: _dt.date) -> DataFrame:
    """Each ledger's budget for the year of ``as_of``, per category and direction, against its flows so far.

    ``lines`` has ``entity_id, category, transaction_type, period, period_start, amount``; the period is a month, quarter or year from
    ``period_start``. A line counts for the part of its days that has passed. Lines of other years are left out. Budgets without flows and
    flows without a budget have a row too.
    """
    year_start, as_of_day = as_date(_dt.date(as_of.year, 1, 1)), as_date(as_of)
    months = F.coalesce(*[F.when(F.col("period") == name, F.lit(n)) for name, n in PERIOD_MONTHS.items()])
    end = F.add_months("period_start", months)
    elapsed = F.greatest(F.lit(0), F.least(F.datediff(end, "period_start"), F.datediff(as_of_day, "period_start") + 1))
    to_date = F.col("amount").cast("decimal(28,2)") * elapsed / F.datediff(end, "period_start")
    nothing = F.lit(0).cast("decimal(38,10)")
    budget = lines.where(F.year("period_start") == as_of.year).select(
        *LINE_KEYS, F.col("amount").alias("budget"), to_date.cast("decimal(38,10)").alias("to_date"), F.lit(0).cast("decimal(18,2)").alias("actual")
    )
    rows = valid_transactions(tx.where(F.col("transaction_date") >= year_start), as_of, defaults=False)
    actual = rows.select(*LINE_KEYS, F.lit(0).cast("decimal(18,2)").alias("budget"), nothing.alias("to_date"), F.col("amount").alias("actual"))
    both = budget.unionByName(actual).groupBy(*LINE_KEYS).agg(
        msum("budget").alias("budget_amount"), r2(F.sum("to_date")).alias("budget_to_date"), msum("actual").alias("actual_to_date")
    )
    variance = F.col("actual_to_date") - F.col("budget_to_date")
    percent = F.when(F.col("budget_to_date") != 0, 100.0 * variance.cast("double") / F.col("budget_to_date").cast("double"))
    return both.select(*LINE_KEYS, "budget_amount", "budget_to_date", "actual_to_date", money(variance).alias("variance"), percent.alias("variance_pct"))
