"""Conforming raw ledger rows: declared defaults, the transaction rules, and repeated deliveries.

These are the rules every analysis shares:

* a *valid* transaction has ``transaction_type`` exactly ``inflow`` or ``outflow`` and non-NULL
  ``description`` and ``category``; a repeated delivery of an id (an exact copy) counts once;
* an invoice's NULL status reads ``outstanding``, NULL ``amount_paid`` reads 0 and NULL terms read 30; a
  status other than exactly outstanding, partial, paid or overdue leaves the invoice out;
* an *open* invoice has status outstanding, partial or overdue, and its balance is amount − amount_paid.

Filters come before the de-duplication so that date bounds and rule checks reach the parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import as_date
from ledgerflow.sources.schemas import (
    DEFAULTS,
    INVOICE_STATUSES,
    MONEY,
    OPEN_STATUSES,
    TRANSACTION_TYPES,
)

TRANSACTION_COLUMNS = (
    "id",
    "entity_id",
    "transaction_date",
    "description",
    "category",
    "subcategory",
    "amount",
    "transaction_type",
    "is_recurring",
    "recurrence_pattern",
    "customer_id",
    "vendor_id",
    "created_at",
)


def transaction_rules() -> Column:
    """True for rows that pass the transaction rules (NOT NULL and enum)."""
    return (
        F.col("transaction_type").isin(*TRANSACTION_TYPES)
        & F.col("description").isNotNull()
        & F.col("category").isNotNull()
    )


def with_defaults(df: DataFrame, table: str) -> DataFrame:
    """Read NULLs in columns with a declared default as that default, keeping column order and types."""
    defaults = DEFAULTS[table]
    cols = []
    for field in df.schema.fields:
        if field.name in defaults:
            cols.append(F.coalesce(F.col(field.name), F.lit(defaults[field.name]).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def window_filter(
    df: DataFrame,
    as_of: _dt.date,
    days: int | None = None,
    months: int | None = None,
    date_col: str = "transaction_date",
    open_end: bool = False,
) -> DataFrame:
    """Trailing window ending at ``as_of``, both ends inclusive: ``days`` back, or ``months`` calendar
    months back (clamped to the month end). With neither, no lower bound. ``open_end`` drops the upper
    bound, so rows dated after ``as_of`` count too, as the legacy lookbacks did."""
    d = F.col(date_col)
    end = as_date(as_of)
    if days is not None:
        start = as_date(as_of - _dt.timedelta(days=days))
    elif months is not None:
        start = F.add_months(end, -months)
    else:
        return df if open_end else df.where(d <= end)
    return df.where(d >= start) if open_end else df.where((d >= start) & (d <= end))


def valid_transactions(
    tx: DataFrame,
    as_of: _dt.date | None = None,
    days: int | None = None,
    months: int | None = None,
    open_end: bool = False,
    defaults: bool = True,
) -> DataFrame:
    """Valid transactions, each id once, optionally restricted to a trailing window ending at ``as_of``.

    A missing ``is_recurring`` counts as false, unless ``defaults`` is off and values stay as stored.

    De-duplicating on ``id`` hashes on the id, so a ledger holding a third of all rows is still spread
    evenly over the tasks.
    """
    rows = tx.where(transaction_rules())
    if as_of is not None:
        rows = window_filter(rows, as_of, days=days, months=months, open_end=open_end)
    # The direction travels through the de-duplication as a boolean: with only fixed-width columns left
    # (when the caller needs no other text), Spark keeps the first-of-each-id step in a hash aggregate
    # instead of sorting every row on both sides of the shuffle.
    rows = rows.withColumn("_inflow", F.col("transaction_type") == "inflow").drop("transaction_type")
    rows = rows.dropDuplicates(["id"])
    direction = F.when(F.col("_inflow"), F.lit("inflow")).otherwise(F.lit("outflow"))
    cols = [direction.alias("transaction_type") if c == "_inflow" else F.col(c) for c in rows.columns]
    rows = rows.select(*cols)
    return rows.withColumn("is_recurring", F.coalesce(F.col("is_recurring"), F.lit(False))) if defaults else rows


def signed_amount() -> Column:
    """Amount with the direction applied: inflows positive, outflows negative."""
    return F.when(F.col("transaction_type") == "inflow", F.col("amount")).otherwise(-F.col("amount"))


def inflow_amount() -> Column:
    return F.when(F.col("transaction_type") == "inflow", F.col("amount"))


def outflow_amount() -> Column:
    return F.when(F.col("transaction_type") == "outflow", F.col("amount"))


def conformed_invoices(inv: DataFrame, default_terms: bool = True) -> DataFrame:
    """Invoices with status, paid amount and (unless told not to) terms defaulted; invalid statuses left
    out; with ``outstanding_amount``."""
    status = F.coalesce(F.col("status"), F.lit("outstanding"))
    out = (
        inv.withColumn("status", status)
        .where(F.col("status").isin(*INVOICE_STATUSES))
        .withColumn("amount_paid", F.coalesce(F.col("amount_paid"), F.lit(0).cast(MONEY)))
        .withColumn("outstanding_amount", (F.col("amount") - F.col("amount_paid")).cast(MONEY))
    )
    if default_terms:
        out = out.withColumn("payment_terms", F.coalesce(F.col("payment_terms"), F.lit(30)))
    return out


def is_open() -> Column:
    return F.col("status").isin(*OPEN_STATUSES)


def open_invoices(inv: DataFrame) -> DataFrame:
    return conformed_invoices(inv).where(is_open())
