"""Declared schemas, defaults and rules of the five ledger tables and the forecast table.

Money is ``decimal(18,2)`` so that sums are exact and do not depend on partition order. Direction of a
cash movement lives in ``transaction_type``, never in the sign of ``amount``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CASH_TRANSACTIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("is_recurring", T.BooleanType()),
        T.StructField("recurrence_pattern", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

ACCOUNTS_RECEIVABLE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_number", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("amount", MONEY),
        T.StructField("amount_paid", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("payment_terms", T.IntegerType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("product_service", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

ACCOUNTS_PAYABLE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("invoice_number", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("amount", MONEY),
        T.StructField("amount_paid", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("payment_terms", T.IntegerType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("contact_email", T.StringType()),
        T.StructField("payment_history_score", T.DoubleType()),
        T.StructField("average_days_to_pay", T.DoubleType()),
        T.StructField("credit_limit", MONEY),
        T.StructField("industry", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

VENDOR_ACCOUNTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("contact_email", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("payment_terms", T.IntegerType()),
        T.StructField("average_monthly_spend", MONEY),
        T.StructField("created_at", T.TimestampType()),
    ]
)

CASH_FORECASTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("forecast_period_start", T.DateType()),
        T.StructField("forecast_period_end", T.DateType()),
        T.StructField("predicted_inflows", MONEY),
        T.StructField("predicted_outflows", MONEY),
        T.StructField("net_cash_flow", MONEY),
        T.StructField("cumulative_cash", MONEY),
        T.StructField("confidence_level", T.DoubleType()),
        T.StructField("model_used", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "cash_transactions": CASH_TRANSACTIONS,
    "accounts_receivable": ACCOUNTS_RECEIVABLE,
    "accounts_payable": ACCOUNTS_PAYABLE,
    "customers": CUSTOMERS,
    "vendor_accounts": VENDOR_ACCOUNTS,
    "cash_forecasts": CASH_FORECASTS,
}

LEDGER_TABLES = ("cash_transactions", "accounts_receivable", "accounts_payable", "customers", "vendor_accounts")

# Declared column defaults: a NULL in one of these columns reads as the value given.
DEFAULTS: dict[str, dict[str, object]] = {
    "cash_transactions": {"is_recurring": False},
    "accounts_receivable": {"amount_paid": 0, "status": "outstanding", "payment_terms": 30},
    "accounts_payable": {"amount_paid": 0, "status": "outstanding", "payment_terms": 30},
    "customers": {"payment_history_score": 75.0, "average_days_to_pay": 30.0, "credit_limit": 10000},
    "vendor_accounts": {"payment_terms": 30, "average_monthly_spend": 1000},
    "cash_forecasts": {"confidence_level": 0.8},
}

# Declared NOT NULL columns whose NULLs make a row unusable after loading (ids and dates are promised).
REQUIRED: dict[str, tuple[str, ...]] = {
    "cash_transactions": ("description", "category", "transaction_type"),
    "accounts_receivable": (),
    "accounts_payable": ("category",),
    "customers": (),
    "vendor_accounts": ("category",),
}

# Allowed values of the enum columns, compared exactly as stored.
TRANSACTION_TYPES = ("inflow", "outflow")
INVOICE_STATUSES = ("outstanding", "partial", "paid", "overdue")
OPEN_STATUSES = ("outstanding", "partial", "overdue")

ENUMS: dict[str, dict[str, tuple[str, ...]]] = {
    "cash_transactions": {"transaction_type": TRANSACTION_TYPES},
    "accounts_receivable": {"status": INVOICE_STATUSES},
    "accounts_payable": {"status": INVOICE_STATUSES},
}

# Every declared NOT NULL column that a raw table can break, per table (checked before defaults apply).
NOT_NULL_RULES: dict[str, tuple[str, ...]] = {
    "cash_transactions": ("transaction_date", "description", "category", "amount", "transaction_type"),
    "accounts_receivable": ("customer_id", "invoice_number", "invoice_date", "due_date", "amount", "customer_name"),
    "accounts_payable": (
        "vendor_id",
        "invoice_number",
        "invoice_date",
        "due_date",
        "amount",
        "vendor_name",
        "category",
    ),
    "customers": ("customer_name",),
    "vendor_accounts": ("vendor_name", "category"),
}

# Columns meant to hold a value once per ledger.
UNIQUE_RULES: dict[str, tuple[str, ...]] = {
    "accounts_receivable": ("invoice_number",),
    "customers": ("customer_name",),
    "vendor_accounts": ("vendor_name",),
}
