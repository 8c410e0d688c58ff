"""Receivables: who owes each ledger, how old the debt is, how likely and when it will be collected.

Inputs are the raw ``accounts_receivable`` and ``customers`` frames; invoices are conformed by
:func:`ledgerflow.sources.conform.conformed_invoices`. ``d`` is days past due (``as_of − due_date``).
Per-ledger results are single partial-then-final aggregations; per-customer results aggregate the invoices
before joining the customer dimension, so the join sees one row per customer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import as_date, month_start, week_start
from ledgerflow.functions.money import mean_double, mean_r2, money, msum, pct, r2, weighted
from ledgerflow.operators.common import bucket_report, top_k
from ledgerflow.sources.conform import conformed_invoices, is_open

AR_AGING_BUCKETS = ("current", "1_30_days", "31_60_days", "61_90_days", "91_120_days", "over_120_days")
RISK_CLASSES = ("low_risk", "medium_risk", "high_risk", "critical_risk")

OPEN_RECEIVABLE_COLUMNS = (
    "id",
    "entity_id",
    "customer_id",
    "invoice_number",
    "invoice_date",
    "due_date",
    "amount",
    "amount_paid",
    "status",
    "payment_terms",
    "customer_name",
    "outstanding_amount",
)

ENRICHED_COLUMNS = (
    "id",
    "entity_id",
    "customer_id",
    "invoice_date",
    "due_date",
    "amount",
    "amount_paid",
    "status",
    "payment_history_score",
    "average_days_to_pay",
    "industry",
    "days_outstanding",
    "outstanding_amount",
)


def customer_profile(customers: DataFrame) -> DataFrame:
    """Customer columns the analyses use, with declared defaults for NULL score and days to pay."""
    return customers.select(
        "entity_id",
        F.col("id").alias("customer_id"),
        F.coalesce("payment_history_score", F.lit(75.0)).alias("payment_history_score"),
        F.coalesce("average_days_to_pay", F.lit(30.0)).alias("average_days_to_pay"),
        "industry",
    )


def open_receivables(ar: DataFrame) -> DataFrame:
    """Open customer invoices with their balance, earliest due first."""
    rows = conformed_invoices(ar).where(is_open())
    return rows.select(*OPEN_RECEIVABLE_COLUMNS).orderBy("due_date")


def receivables_base(ar: DataFrame, customers: DataFrame, as_of: _dt.date) -> DataFrame:
    """Valid invoices left-joined to their customer, with days past due and balance (all columns kept)."""
    inv = conformed_invoices(ar).withColumn(
        "days_outstanding", F.datediff(as_date(as_of), F.col("due_date")).cast("int")
    )
    return inv.join(customer_profile(customers), ["entity_id", "customer_id"], "left")


def ar_enriched(ar: DataFrame, customers: DataFrame, as_of: _dt.date) -> DataFrame:
    return receivables_base(ar, customers, as_of).select(*ENRICHED_COLUMNS)


def ar_summary(ar: DataFrame, as_of: _dt.date) -> DataFrame:
    """Invoiced, collected, collection rate, and open balance, count, mean days past due, overdue and current."""
    inv = conformed_invoices(ar).withColumn("_d", F.datediff(as_date(as_of), F.col("due_date")))
    o = is_open()
    bal = F.col("outstanding_amount")
    agg = inv.groupBy("entity_id").agg(
        msum("amount").alias("total_receivables"),
        msum("amount_paid").alias("total_collected"),
        F.count(F.lit(1)).alias("number_of_invoices"),
        mean_double("amount").alias("average_invoice_amount"),
        msum(F.when(o, bal)).alias("total_outstanding"),
        F.count_if(o).cast("bigint").alias("outstanding_invoices"),
        F.avg(F.when(o, F.col("_d").cast("double"))).alias("_avg_d"),
        msum(F.when(o & (F.col("_d") > 0), bal)).alias("overdue_amount"),
        msum(F.when(o & (F.col("_d") <= 0), bal)).alias("current_amount"),
    )
    return agg.select(
        "entity_id",
        "total_receivables",
        "total_collected",
        pct(F.col("total_collected"), F.col("total_receivables")).alias("collection_rate"),
        "number_of_invoices",
        "average_invoice_amount",
        "total_outstanding",
        "outstanding_invoices",
        F.coalesce("_avg_d", F.lit(0.0)).alias("average_days_outstanding"),
        "overdue_amount",
        "current_amount",
    )


def ar_aging(ar: DataFrame, as_of: _dt.date) -> DataFrame:
    """Open receivables in six days-past-due buckets, empty buckets as zeros."""
    inv = conformed_invoices(ar).where(is_open())
    d = F.datediff(as_date(as_of), F.col("due_date"))
    bucket = (
        F.when(d <= 0, "current")
        .when(d <= 30, "1_30_days")
        .when(d <= 60, "31_60_days")
        .when(d <= 90, "61_90_days")
        .when(d <= 120, "91_120_days")
        .otherwise("over_120_days")
    )
    return bucket_report(inv, bucket, AR_AGING_BUCKETS)


def risk_score(score: Column, days: Column, rate: Column) -> Column:
    """Weighted customer risk: 40% payment score, 30% days to pay (against 90), 30% collection rate."""
    return F.round(
        F.lit(0.4) * (F.lit(100.0) - score) + F.lit(0.3) * (days / F.lit(90.0) * F.lit(100.0)) + F.lit(0.3) * (F.lit(100.0) - rate),
        2,
    )


def rate_pct(part: Column, whole: Column) -> Column:
    """``round(100·part/whole, 2)``; NULL when the whole is 0."""
    return F.when(whole == 0, F.lit(None).cast("double")).otherwise(
        F.round(F.lit(100.0) * part.cast("double") / whole.cast("double"), 2)
    )


def customer_stats(ar: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer over all valid invoices: totals, newest name, profile, collection rate and risk."""
    inv = conformed_invoices(ar)
    newest = F.when(F.col("customer_name").isNotNull(), F.struct("invoice_date", "id"))
    per = inv.groupBy("entity_id", "customer_id").agg(
        F.sum("amount").alias("_inv"),
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("amount_paid").alias("_paid"),
        F.max_by("customer_name", newest).alias("customer_name"),
    )
    prof = customer_profile(customers).select(
        "entity_id",
        "customer_id",
        F.col("payment_history_score").alias("payment_score"),
        F.col("average_days_to_pay").alias("avg_days_to_pay"),
        "industry",
    )
    j = per.join(prof, ["entity_id", "customer_id"], "left")
    rate = rate_pct(F.col("total_paid"), F.col("total_invoiced"))
    out = j.select(
        "entity_id",
        "customer_id",
        "customer_name",
        r2("_inv").alias("total_invoiced"),
        "invoice_count",
        mean_r2("_inv", "invoice_count").alias("avg_invoice"),
        r2("_paid").alias("total_paid"),
        "payment_score",
        "avg_days_to_pay",
        "industry",
    )
    out = out.withColumn("collection_rate", rate).withColumn(
        "outstanding_amount", money(F.col("total_invoiced") - F.col("total_paid"))
    )
    return out.withColumn(
        "risk_score", risk_score(F.col("payment_score"), F.col("avg_days_to_pay"), F.col("collection_rate"))
    )


def top_customers(stats: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(stats, k, [F.col("total_invoiced").desc(), F.col("customer_id").asc()])
    return ranked.select("entity_id", "rank", "customer_id", "customer_name", "total_invoiced", "risk_score")


def highest_risk_customers(stats: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(stats, k, [F.col("risk_score").desc_nulls_last(), F.col("customer_id").asc()])
    return ranked.select("entity_id", "rank", "customer_id", "customer_name", "risk_score", "outstanding_amount")


def best_paying_customers(stats: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(stats, k, [F.col("risk_score").asc_nulls_last(), F.col("customer_id").asc()])
    return ranked.select("entity_id", "rank", "customer_id", "customer_name", "risk_score", "collection_rate")


def collection_probability(d: Column, s: Column) -> Column:
    """Chance of collecting an invoice ``d`` days past due from a customer scoring ``s`` (0–1)."""
    return (
        F.when(d <= 30, F.least(F.lit(0.95), s))
        .when(d <= 60, F.least(F.lit(0.8), F.lit(0.8) * s))
        .when(d <= 90, F.least(F.lit(0.6), F.lit(0.6) * s))
        .otherwise(F.least(F.lit(0.3), F.lit(0.4) * s))
    )


def collection_predictions(ar: DataFrame, customers: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per open invoice: collection probability, predicted collection date and weighted expected amount."""
    base = receivables_base(ar, customers, as_of).where(is_open())
    d = F.col("days_outstanding")
    s = F.coalesce(F.col("payment_history_score"), F.lit(75.0)) / F.lit(100.0)
    e = F.coalesce(F.col("average_days_to_pay"), F.lit(30.0))
    t = F.col("payment_terms").cast("double")
    p = collection_probability(d, s)
    late = F.date_add(as_date(as_of), F.floor(F.greatest(F.lit(7.0), e - d / F.lit(2.0))).cast("int"))
    early = F.date_add(F.col("due_date"), F.floor(e - t).cast("int"))
    return base.select(
        "id",
        "entity_id",
        "customer_id",
        "outstanding_amount",
        F.round(p, 3).alias("collection_probability"),
        F.when(d > 0, late).otherwise(early).alias("predicted_date"),
        weighted(F.col("outstanding_amount"), p).alias("expected_amount"),
    )


def collections_weekly(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("entity_id", week_start("predicted_date").alias("week_start")).agg(
        r2(F.sum("expected_amount")).alias("expected_amount")
    )


def collections_monthly(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("entity_id", month_start("predicted_date").alias("month")).agg(
        r2(F.sum("expected_amount")).alias("expected_amount")
    )


def collections_totals(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("entity_id").agg(
        msum("expected_amount").alias("total_expected_collections"),
        F.avg("collection_probability").alias("average_collection_probability"),
    )


def _risk_flags(d: Column, s: Column) -> list[tuple[str, Column]]:
    """The four collection-risk tests. They overlap and leave gaps; a NULL score fails every score test."""
    return [
        ("low_risk", (d <= 30) & (s >= 80)),
        ("medium_risk", ((d > 30) & (d <= 60)) | ((s >= 60) & (s < 80))),
        ("high_risk", (d > 60) & (s < 60)),
        ("critical_risk", d > 120),
    ]


def ar_risk_invoices(ar: DataFrame, customers: DataFrame, as_of: _dt.date) -> DataFrame:
    """Each open invoice once under every risk class it meets, in one pass over the invoices."""
    base = receivables_base(ar, customers, as_of).where(is_open())
    flags = _risk_flags(F.col("days_outstanding"), F.col("payment_history_score"))
    classes = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in flags]))
    return base.select(
        "id",
        F.explode(classes).alias("risk_class"),
        "entity_id",
        "customer_id",
        "days_outstanding",
        "payment_history_score",
        "outstanding_amount",
    )


def ar_risk_summary(ar: DataFrame, customers: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per ledger and risk class: balance, count and share of the whole open balance; four rows per ledger."""
    base = receivables_base(ar, customers, as_of).where(is_open())
    flags = _risk_flags(F.col("days_outstanding"), F.col("payment_history_score"))
    bal = F.col("outstanding_amount")
    aggs = [msum(bal).alias("_total")]
    for i, (_, test) in enumerate(flags):
        hit = F.coalesce(test, F.lit(False))
        aggs += [msum(F.when(hit, bal)).alias(f"_a{i}"), F.count_if(hit).cast("bigint").alias(f"_c{i}")]
    per = base.groupBy("entity_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("risk_class"), F.col(f"_a{i}").alias("amount"), F.col(f"_c{i}").alias("count"))
            for i, (name, _) in enumerate(flags)
        ]
    )
    out = per.select("entity_id", "_total", F.explode(rows).alias("_r"))
    return out.select(
        "entity_id",
        F.col("_r.risk_class").alias("risk_class"),
        F.col("_r.amount").alias("amount"),
        F.col("_r.count").alias("count"),
        pct(F.col("_r.amount"), F.col("_total")).alias("percentage"),
    )
