"""The cash of the coming weeks, from open invoices and recent flows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import as_date
from ledgerflow.functions.money import money, msum, r2
from ledgerflow.operators.settlement import PARTY, apply_payments, billed, payments
from ledgerflow.sources.conform import valid_transactions

WEEKS = 13
#: Flows without an invoice are expected to go on as in the last so many days.
RUN_RATE_DAYS = 30


def week_of(date: str, as_of: _dt.date) -> Column:
    """The week, counted from 1 on the day after ``as_of``, that a date falls in; earlier dates belong to week 1."""
    return F.greatest(F.lit(1), F.ceil(F.datediff(date, as_date(as_of)) / 7)).cast("int")


def liquidity_by_week(
    predictions: DataFrame, schedule: DataFrame, tx: DataFrame, as_of: _dt.date, weeks: int = WEEKS, opening: DataFrame | None = None
) -> DataFrame:
    """Expected cash of each ledger at the end of the next ``weeks`` weeks.

    Adds up predicted collections, scheduled payments and the run rate of flows that name no invoice party. ``opening`` may give an
    ``opening_balance`` per ``entity_id``. All weeks of a ledger come from one aggregate, so its invoices never meet in one task.
    """
    nothing = F.lit(0).cast("decimal(18,2)")
    names = ("collections", "payments", "other_inflow", "other_outflow")

    def rows(frame: DataFrame, week: Column, **amounts: Column) -> DataFrame:
        return frame.select("entity_id", week.alias("week"), *[amounts.get(name, nothing).alias(name) for name in names])

    recent = valid_transactions(tx, as_of, days=RUN_RATE_DAYS - 1, defaults=False)
    inflow = (F.col("transaction_type") == "inflow") & F.col("customer_id").isNull()
    outflow = (F.col("transaction_type") == "outflow") & F.col("vendor_id").isNull()
    flows = rows(predictions, week_of("predicted_date", as_of), collections=F.col("expected_amount"))
    flows = flows.unionByName(rows(schedule, week_of("recommended_payment_date", as_of), payments=F.col("amount")))
    either = [F.when(test, F.col("amount")).otherwise(nothing) for test in (inflow, outflow)]
    flows = flows.unionByName(rows(recent.where(inflow | outflow), F.lit(None).cast("int"), other_inflow=either[0], other_outflow=either[1]))
    by_week = [msum(F.when(F.col("week") == k, F.col(name))).alias(f"{name}_{k}") for k in range(1, weeks + 1) for name in names[:2]]
    ledgers = flows.groupBy("entity_id").agg(*by_week, *[r2(F.sum(name) * 7 / RUN_RATE_DAYS).alias(name) for name in names[2:]])
    each = [F.struct(F.lit(k).alias("week"), *[F.col(f"{name}_{k}").alias(name) for name in names[:2]]) for k in range(1, weeks + 1)]
    out = ledgers.select("entity_id", *names[2:], F.inline(F.array(*each)))
    out = out.withColumn("net", money(F.col("collections") - F.col("payments") + F.col("other_inflow") - F.col("other_outflow")))
    start = nothing
    if opening is not None:
        out, start = out.join(opening.select("entity_id", "opening_balance"), "entity_id", "left"), F.coalesce("opening_balance", nothing)
    upto = Window.partitionBy("entity_id").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_start = F.date_add(as_date(as_of), 7 * F.col("week") - 6)
    return out.select("entity_id", "week", week_start.alias("week_start"), *names, "net", money(start + F.sum("net").over(upto)).alias("closing_balance"))


def collections_learned(tx: DataFrame, receivables: DataFrame, as_of: _dt.date, weeks: int = WEEKS) -> DataFrame:
    """Expected collections of the next weeks, from how long each ledger's invoices took to be paid.

    Invoices that are still open say that payment takes longer than their age. From both kinds, the share of invoices unpaid at each
    age is estimated as the product of the shares that stay unpaid at every earlier age (the Kaplan-Meier estimate). An open invoice
    is expected to be paid in a week with the probability that this share gives for its age.
    """
    invoices = billed(receivables, as_of, "customer_id", "status")
    applied, _ = apply_payments(invoices, payments(tx, as_of, "inflow", "customer_id"))
    paid = applied.groupBy(*PARTY, F.col("invoice.id").alias("id")).agg(F.sum("amount").alias("paid"), F.max("payment.day").alias("last_day"))
    known = invoices.join(paid, [*PARTY, "id"], "left").withColumn("balance", F.col("amount") - F.coalesce("paid", F.lit(0)))
    settled = F.col("balance") == 0
    known = known.where(settled | (F.coalesce("status", F.lit("outstanding")) != "paid"))
    age = F.datediff(F.when(settled, F.col("last_day")).otherwise(as_date(as_of)), "day")
    ages = known.groupBy("entity_id", age.alias("age")).agg(F.count_if(settled).alias("settled"), F.count(F.lit(1)).alias("invoices"), F.sum("balance").alias("balance"))
    # The ages at which a week starts or ends for an open invoice take part without invoices of their own.
    starts = ages.where("balance > 0").select("entity_id", "age", "balance", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week"))
    points = starts.select("entity_id", (F.col("age") + 7 * F.col("week")).alias("age"), F.lit(0).alias("settled"), F.lit(0).alias("invoices"))
    steps = ages.select("entity_id", "age", "settled", "invoices").union(points).groupBy("entity_id", "age").agg(F.sum("settled").alias("settled"), F.sum("invoices").alias("invoices"))
    as_old = F.sum("invoices").over(Window.partitionBy("entity_id").orderBy(F.col("age").desc()))
    stay = steps.select("entity_id", "age", (1 - F.coalesce(F.try_divide("settled", as_old), F.lit(0.0))).alias("stay"))
    unpaid = stay.select("entity_id", F.col("age").alias("at"), F.product("stay").over(Window.partitionBy("entity_id").orderBy("age")).alias("unpaid"))
    at = F.col("age") + 7 * F.col("week")
    weekly = starts.withColumn("at", at).join(unpaid, ["entity_id", "at"])
    order = Window.partitionBy("entity_id", "age").orderBy("week")
    share = (F.lag("unpaid").over(order) - F.col("unpaid")) / F.first("unpaid").over(order)
    expected = weekly.withColumn("expected", F.col("balance").cast("double") * share).where("week > 0")
    sums = expected.groupBy("entity_id", "week").agg(F.sum("expected").alias("expected_collections"))
    return sums.select("entity_id", "week", F.date_add(as_date(as_of), 7 * F.col("week") - 6).alias("week_start"), "expected_collections")
