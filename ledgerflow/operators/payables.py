"""Payables: what each ledger owes, when it falls due, which vendors matter and in what order to pay.

``u`` is days until due (``due_date − as_of``): 0 when due on ``as_of``, negative when overdue. The
payment schedule's rank is the one step that orders raw invoices within a ledger; it works by due day, which spreads
a very large ledger over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import as_date, week_start
from ledgerflow.functions.money import mean_double, mean_r2, money, msum, pct, r2
from ledgerflow.operators.common import bucket_report, top_k
from ledgerflow.operators.receivables import rate_pct
from ledgerflow.sources.conform import conformed_invoices, is_open

AP_AGING_BUCKETS = ("overdue", "due_this_week", "due_in_30_days", "due_in_60_days", "due_in_90_days", "due_later")
HORIZONS = (7, 30, 60, 90)

OPEN_PAYABLE_COLUMNS = (
    "id",
    "entity_id",
    "vendor_id",
    "invoice_number",
    "invoice_date",
    "due_date",
    "amount",
    "amount_paid",
    "status",
    "payment_terms",
    "vendor_name",
    "category",
    "outstanding_amount",
)

ENRICHED_COLUMNS = (
    "id",
    "entity_id",
    "vendor_id",
    "invoice_date",
    "due_date",
    "amount",
    "amount_paid",
    "status",
    "vendor_payment_terms",
    "average_monthly_spend",
    "vendor_category",
    "days_until_due",
    "outstanding_amount",
)


def vendor_profile(vendors: DataFrame) -> DataFrame:
    """Vendor columns the analyses use, with declared defaults for NULL terms and monthly spend."""
    return vendors.select(
        "entity_id",
        F.col("id").alias("vendor_id"),
        F.coalesce("payment_terms", F.lit(30)).alias("vendor_payment_terms"),
        F.coalesce("average_monthly_spend", F.lit(1000).cast("decimal(18,2)")).alias("average_monthly_spend"),
        F.col("category").alias("vendor_category"),
    )


def days_until_due(as_of: _dt.date, compat: bool = False) -> F.Column:
    """Whole days from ``as_of`` to the due date. ``compat`` counts one day short, the legacy rule
    of flooring a time difference taken after midnight (an invoice due today reads as overdue)."""
    u = F.datediff(F.col("due_date"), as_date(as_of))
    return (u - 1 if compat else u).cast("int")


def open_payables(ap: DataFrame) -> DataFrame:
    """Open vendor invoices with their balance, earliest due first."""
    return conformed_invoices(ap).where(is_open()).select(*OPEN_PAYABLE_COLUMNS).orderBy("due_date")


def payables_base(ap: DataFrame, vendors: DataFrame, as_of: _dt.date, compat: bool = False) -> DataFrame:
    inv = conformed_invoices(ap).withColumn("days_until_due", days_until_due(as_of, compat))
    return inv.join(vendor_profile(vendors), ["entity_id", "vendor_id"], "left")


def ap_enriched(ap: DataFrame, vendors: DataFrame, as_of: _dt.date, compat: bool = False) -> DataFrame:
    return payables_base(ap, vendors, as_of, compat).select(*ENRICHED_COLUMNS)


def ap_summary(ap: DataFrame, as_of: _dt.date, compat: bool = False) -> DataFrame:
    """Invoiced, paid, payment rate, and open balance, count and balances due within 30 and 60 days or overdue."""
    inv = conformed_invoices(ap).withColumn("_u", days_until_due(as_of, compat))
    o = is_open()
    bal = F.col("outstanding_amount")
    u = F.col("_u")
    agg = inv.groupBy("entity_id").agg(
        msum("amount").alias("total_payables"),
        msum("amount_paid").alias("total_paid"),
        F.count(F.lit(1)).alias("number_of_invoices"),
        mean_double("amount").alias("average_invoice_amount"),
        msum(F.when(o, bal)).alias("total_outstanding"),
        F.count_if(o).cast("bigint").alias("outstanding_invoices"),
        msum(F.when(o & (u <= 30), bal)).alias("due_in_30_days"),
        msum(F.when(o & (u <= 60), bal)).alias("due_in_60_days"),
        msum(F.when(o & (u < 0), bal)).alias("overdue_amount"),
    )
    return agg.select(
        "entity_id",
        "total_payables",
        "total_paid",
        pct(F.col("total_paid"), F.col("total_payables")).alias("payment_rate"),
        "number_of_invoices",
        "average_invoice_amount",
        "total_outstanding",
        "outstanding_invoices",
        "due_in_30_days",
        "due_in_60_days",
        "overdue_amount",
    )


def ap_aging(ap: DataFrame, as_of: _dt.date, compat: bool = False) -> DataFrame:
    """Open payables in six days-until-due buckets, empty buckets as zeros."""
    inv = conformed_invoices(ap).where(is_open())
    u = days_until_due(as_of, compat)
    bucket = (
        F.when(u < 0, "overdue")
        .when(u <= 7, "due_this_week")
        .when(u <= 30, "due_in_30_days")
        .when(u <= 60, "due_in_60_days")
        .when(u <= 90, "due_in_90_days")
        .otherwise("due_later")
    )
    return bucket_report(inv, bucket, AP_AGING_BUCKETS)


def vendor_stats(ap: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per vendor over all valid invoices: totals, newest terms and name, profile, payment rate, outstanding."""
    inv = conformed_invoices(ap, default_terms=False)
    by_newest = F.struct("invoice_date", "id")
    per = inv.groupBy("entity_id", "vendor_id").agg(
        F.sum("amount").alias("_inv"),
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("amount_paid").alias("_paid"),
        F.max_by("payment_terms", F.when(F.col("payment_terms").isNotNull(), by_newest)).alias("payment_terms"),
        F.max_by("vendor_name", F.when(F.col("vendor_name").isNotNull(), by_newest)).alias("vendor_name"),
    )
    prof = vendor_profile(vendors).select(
        "entity_id",
        "vendor_id",
        F.col("average_monthly_spend").alias("avg_monthly_spend"),
        F.col("vendor_category").alias("category"),
    )
    j = per.join(prof, ["entity_id", "vendor_id"], "left")
    out = j.select(
        "entity_id",
        "vendor_id",
        "vendor_name",
        r2("_inv").alias("total_invoiced"),
        "invoice_count",
        mean_r2("_inv", "invoice_count").alias("avg_invoice"),
        r2("_paid").alias("total_paid"),
        "payment_terms",
        "avg_monthly_spend",
        "category",
    )
    out = out.withColumn("payment_rate", rate_pct(F.col("total_paid"), F.col("total_invoiced")))
    return out.withColumn("outstanding_amount", money(F.col("total_invoiced") - F.col("total_paid")))


def top_vendors(stats: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(stats, k, [F.col("total_invoiced").desc(), F.col("vendor_id").asc()])
    return ranked.select("entity_id", "rank", "vendor_id", "vendor_name", "total_invoiced", "outstanding_amount")


def largest_outstanding_vendors(stats: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(stats, k, [F.col("outstanding_amount").desc(), F.col("vendor_id").asc()])
    return ranked.select("entity_id", "rank", "vendor_id", "vendor_name", "outstanding_amount", "total_invoiced")


def payment_schedule(ap: DataFrame, as_of: _dt.date, compat: bool = False) -> DataFrame:
    """Open payables ranked for payment, most overdue first (ties by id), with pay date, amount and priority.

    ``compat`` keeps the legacy order, which scores an overdue invoice 1000 − u and so puts it
    last, and the legacy one-day-short count of days until due."""
    inv = conformed_invoices(ap).where(is_open()).withColumn("days_until_due", days_until_due(as_of, compat))
    u0 = F.col("days_until_due")
    inv = inv.select(
        "id", "entity_id", "vendor_name", "invoice_number", "due_date", "days_until_due", "outstanding_amount",
        (F.when(u0 < 0, F.lit(1000) - u0).otherwise(u0) if compat else u0).alias("_order"),
    )
    # Rank within a ledger's due day, plus the invoices of its earlier days: no task needs a whole ledger.
    days = inv.groupBy("entity_id", "_order").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("entity_id").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("entity_id", "_order", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("entity_id", "_order").orderBy("id"))
    ranked = inv.withColumn("_within", within).join(days, ["entity_id", "_order"])
    ranked = ranked.withColumn("payment_rank", F.col("_before") + F.col("_within"))
    u = F.col("days_until_due")
    priority = F.when(u < 7, "High").when(u < 30, "Medium").otherwise("Low")
    return ranked.select(
        "id",
        "entity_id",
        F.col("payment_rank").cast("bigint").alias("payment_rank"),
        "vendor_name",
        "invoice_number",
        "due_date",
        "days_until_due",
        F.col("outstanding_amount").alias("amount"),
        F.greatest(as_date(as_of), F.col("due_date")).alias("recommended_payment_date"),
        priority.alias("priority"),
    )


def scheduled_payments(ap: DataFrame, as_of: _dt.date, compat: bool = False) -> DataFrame:
    """Open payables with pay date, amount and priority, without the rank (for the weekly and total rollups)."""
    inv = conformed_invoices(ap).where(is_open())
    u = days_until_due(as_of, compat)
    return inv.select(
        "entity_id",
        F.col("outstanding_amount").alias("amount"),
        F.greatest(as_date(as_of), F.col("due_date")).alias("recommended_payment_date"),
        F.when(u < 7, "High").when(u < 30, "Medium").otherwise("Low").alias("priority"),
    )


def payments_weekly(schedule: DataFrame) -> DataFrame:
    return schedule.groupBy("entity_id", week_start("recommended_payment_date").alias("week_start")).agg(
        r2(F.sum("amount")).alias("amount")
    )


def payments_totals(schedule: DataFrame) -> DataFrame:
    return schedule.groupBy("entity_id").agg(
        msum("amount").alias("total_payment_required"),
        msum(F.when(F.col("priority") == "High", F.col("amount"))).alias("high_priority_amount"),
    )


def cash_requirements(
    ap: DataFrame, as_of: _dt.date, horizons: tuple[int, ...] = HORIZONS, compat: bool = False
) -> DataFrame:
    """Open payable balance due immediately (overdue) and within each horizon, and cumulative needs."""
    inv = conformed_invoices(ap).where(is_open())
    u = days_until_due(as_of, compat)
    bal = F.col("outstanding_amount")
    aggs = [msum(F.when(u < 0, bal)).alias("immediate")]
    aggs += [msum(F.when((u >= 0) & (u <= n), bal)).alias(f"next_{n}_days") for n in horizons]
    aggs.append(msum(bal).alias("total_outstanding"))
    agg = inv.groupBy("entity_id").agg(*aggs)
    for n in horizons:
        agg = agg.withColumn(f"cumulative_{n}_days", money(F.col("immediate") + F.col(f"next_{n}_days")))
    return agg
