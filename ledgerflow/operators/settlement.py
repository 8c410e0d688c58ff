"""Which payments settle which invoices, and how long that takes.

The ledgers record invoices and payments, but not which payment belongs to which invoice. Each party's payments are applied to
its oldest unpaid invoices. Lay a party's invoices end to end along a line of money, oldest first: payments then cover that line
from the start, each going on where the last one stopped, but never beyond what is invoiced by its day. A payment settles the
invoices that its stretch of the line overlaps.

Running totals per party are taken over days, not over single rows, and rows are only ordered within a day, so a party
with very many invoices or payments is spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import as_date
from ledgerflow.functions.money import money
from ledgerflow.sources.conform import conformed_invoices, valid_transactions

PARTY = ["entity_id", "party_id"]
_SUM = "decimal(38,2)"


def payments(tx: DataFrame, as_of: _dt.date, transaction_type: str, party: str) -> DataFrame:
    """Payments that name a party, up to ``as_of``: ``entity_id, party_id, day, id, amount``."""
    named = tx.where((F.col("transaction_type") == transaction_type) & F.col(party).isNotNull() & (F.col("amount") > 0))
    rows = valid_transactions(named, as_of, defaults=False)
    return rows.select("entity_id", F.col(party).alias("party_id"), F.col("transaction_date").alias("day"), "id", F.col("amount").cast(_SUM).alias("amount"))


def billed(inv: DataFrame, as_of: _dt.date, party: str, *more: str) -> DataFrame:
    """Invoices up to ``as_of`` whatever was recorded as paid: ``entity_id, party_id, day, id, amount, due_date`` and ``more``."""
    rows = conformed_invoices(inv, default_terms=False).where((F.col("amount") > 0) & (F.col("invoice_date") <= as_date(as_of)))
    return rows.select("entity_id", F.col(party).alias("party_id"), F.col("invoice_date").alias("day"), "id", F.col("amount").cast(_SUM).alias("amount"), "due_date", *more)


def _day_totals(invoices: DataFrame, paid: DataFrame) -> DataFrame:
    """Per party and day, where its invoices and its payments start and end on the party's line of money.

    What is paid by a day is all that was received, less what was received while nothing was owed: the largest lead that
    receipts ever had over invoices.
    """
    nothing = F.lit(0).cast(_SUM)
    moves = invoices.select(*PARTY, "day", F.col("amount").alias("billed"), nothing.alias("received"))
    moves = moves.unionByName(paid.select(*PARTY, "day", nothing.alias("billed"), F.col("amount").alias("received")))
    days = moves.groupBy(*PARTY, "day").agg(F.sum("billed").cast(_SUM).alias("billed"), F.sum("received").cast(_SUM).alias("received"))
    order = Window.partitionBy(*PARTY).orderBy("day")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name in ("billed", "received"):
        days = days.withColumn(f"{name}_to", F.sum(name).over(upto).cast(_SUM))
    lead = F.min(F.col("billed_to") - F.col("received_to")).over(upto)
    days = days.withColumn("paid_to", (F.col("received_to") + F.least(nothing, lead)).cast(_SUM))
    return days.select(
        *PARTY, "day", (F.col("billed_to") - F.col("billed")).cast(_SUM).alias("billed_from"), "billed_to",
        F.lag("paid_to", 1, 0).over(order).cast(_SUM).alias("paid_from"), "paid_to",
    )


def _within_day() -> Column:
    """The total of the day's rows up to the current one, by id."""
    return F.sum("amount").over(Window.partitionBy(*PARTY, "day").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(_SUM)


def overlaps(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, left, right, amount``: the overlaps of two sets of stretches.

    Both have the keys, ``item``, ``low`` and ``high``; stretches of one set with the same keys don't overlap each other. An overlap starts
    where the later of its two stretches does, so one pass in order of the starts finds them all.
    """
    sides = []
    for frame, mine, other in ((left, "left", "right"), (right, "right", "left")):
        others = (right if mine == "left" else left).schema
        stretch = F.struct("item", "high").alias(mine)
        absent = F.lit(None).cast(f"struct<item:{others['item'].dataType.simpleString()},high:{_SUM}>").alias(other)
        sides.append(frame.where("high > low").select(*keys, "low", stretch, absent))
    so_far = Window.partitionBy(*keys).orderBy("low").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = sides[0].unionByName(sides[1]).select(*keys, "low", *[F.last(side, ignorenulls=True).over(so_far).alias(side) for side in ("left", "right")])
    met = met.where("left is not null and right is not null").withColumn("amount", F.least("left.high", "right.high") - F.col("low"))
    return met.where("amount > 0").select(*keys, F.col("left.item").alias("left"), F.col("right.item").alias("right"), "amount")


def apply_payments(invoices: DataFrame, paid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply payments to the oldest unpaid invoices of the same party.

    Takes the frames of :func:`billed` and :func:`payments`. Payments go by day, then id, and so do invoices. A payment
    reaches invoices of its day and before; what exceeds them stays unapplied for good. Returns ``entity_id, party_id, invoice,
    payment, amount``, where ``invoice`` is ``id, day, amount, due_date`` and ``payment`` is ``id, day``; and every payment with its ``applied`` amount.
    """
    days = _day_totals(invoices, paid)
    end = F.least(F.col("paid_from") + F.col("running"), F.col("billed_to"))
    start = F.least(F.col("paid_from") + F.col("running") - F.col("amount"), F.col("billed_to"))
    placed = paid.withColumn("running", _within_day()).join(days, [*PARTY, "day"])
    placed = placed.select(*PARTY, "day", "id", "amount", start.cast(_SUM).alias("low"), end.cast(_SUM).alias("high"))
    # Days of invoices that each day of payments reaches, then the rows of just these days.
    billed_days = days.select(*PARTY, F.struct("day", F.col("billed_from").alias("low"), F.col("billed_to").alias("high")).alias("item"), F.col("billed_from").alias("low"), F.col("billed_to").alias("high"))
    paid_days = days.select(*PARTY, F.col("day").alias("item"), F.col("paid_from").alias("low"), F.col("paid_to").alias("high"))
    reached = overlaps(billed_days, paid_days, PARTY).select(*PARTY, F.col("right").alias("day"), F.col("left").alias("reached"))
    parts = placed.where("high > low").join(reached, [*PARTY, "day"])
    parts = parts.select(
        *PARTY, F.col("reached.day").alias("billed_day"), F.struct("id", "day").alias("item"),
        F.greatest("low", "reached.low").alias("low"), F.least("high", "reached.high").alias("high"),
    )
    lines = invoices.withColumn("running", _within_day()).join(days.select(*PARTY, "day", "billed_from"), [*PARTY, "day"])
    upto = (F.col("billed_from") + F.col("running")).cast(_SUM)
    lines = lines.select(*PARTY, F.col("day").alias("billed_day"), F.struct("id", "day", "amount", "due_date").alias("item"), (upto - F.col("amount")).cast(_SUM).alias("low"), upto.alias("high"))
    found = overlaps(lines, parts, [*PARTY, "billed_day"])
    return found.select(*PARTY, F.col("left").alias("invoice"), F.col("right").alias("payment"), "amount"), placed.withColumn("applied", F.col("high") - F.col("low"))


def cash_application(tx: DataFrame, receivables: DataFrame, as_of: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Customers' receipts applied to their invoices, and the receipts with what could not be applied."""
    applied, receipts = apply_payments(billed(receivables, as_of, "customer_id"), payments(tx, as_of, "inflow", "customer_id"))
    applications = applied.select(
        F.col("invoice.id").alias("invoice_id"), F.col("payment.id").alias("transaction_id"), "entity_id", F.col("party_id").alias("customer_id"),
        F.col("payment.day").alias("payment_date"), money("amount").alias("applied_amount"), F.datediff("payment.day", "invoice.day").alias("days_to_pay"),
    )
    remainders = receipts.select(
        F.col("id").alias("transaction_id"), "entity_id", F.col("party_id").alias("customer_id"), F.col("day").alias("payment_date"),
        money("amount").alias("amount"), money(F.col("amount") - F.col("applied")).alias("unapplied_amount"),
    )
    return applications, remainders


def _patterns(invoices: DataFrame, paid: DataFrame, as_of: _dt.date, pattern_type: str) -> DataFrame:
    applied, _ = apply_payments(invoices, paid)
    by_invoice = applied.groupBy(*PARTY, "invoice").agg(F.sum("amount").alias("paid"), F.max("payment.day").alias("last_day"))
    settled = by_invoice.where(F.col("paid") == F.col("invoice.amount"))
    due = F.col("due_date") <= as_date(as_of)
    # Invoices that are due count whether settled or not; settled ones that are not yet due are added to them.
    rows = settled.select(*PARTY, F.datediff("last_day", "invoice.day").alias("days"), (~(F.col("invoice.due_date") <= as_date(as_of))).cast("int").alias("expected"))
    rows = rows.unionByName(invoices.where(due).select(*PARTY, F.lit(None).cast("int").alias("days"), F.lit(1).alias("expected")))
    learned = rows.groupBy(*PARTY).agg(
        F.count("days").alias("settled_invoices"), F.avg("days").alias("days_to_pay_avg"),
        F.coalesce(F.stddev_samp("days"), F.lit(0.0)).alias("days_to_pay_std"), F.sum("expected").alias("expected"),
    )
    customer = pattern_type == "customer_payment"
    return learned.where("settled_invoices > 0").select(
        "entity_id", F.lit(pattern_type).alias("pattern_type"),
        *[(F.col("party_id") if mine else F.lit(None)).cast("bigint").alias(name) for name, mine in (("customer_id", customer), ("vendor_id", not customer))],
        "settled_invoices", "days_to_pay_avg", "days_to_pay_std", (F.col("settled_invoices") / F.col("expected")).alias("payment_probability"),
    )


def payment_patterns(tx: DataFrame, receivables: DataFrame, payables: DataFrame, as_of: _dt.date) -> DataFrame:
    """How long each customer takes to pay, and each vendor waits, over the invoices that are fully paid.

    ``payment_probability`` is the share of settled invoices among those that are settled or due. Parties without a settled
    invoice have no row.
    """
    customers = _patterns(billed(receivables, as_of, "customer_id"), payments(tx, as_of, "inflow", "customer_id"), as_of, "customer_payment")
    vendors = _patterns(billed(payables, as_of, "vendor_id"), payments(tx, as_of, "outflow", "vendor_id"), as_of, "vendor_payment")
    return customers.unionByName(vendors)
