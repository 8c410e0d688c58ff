"""Expected-result SQL (DuckDB dialect) for the data-quality rule counts."""

from __future__ import annotations

from ledgerflow.sources.schemas import ENUMS, NOT_NULL_RULES, UNIQUE_RULES


def _parts() -> list[str]:
    out = []
    for table, cols in NOT_NULL_RULES.items():
        for c in cols:
            out.append(
                f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {table}"
            )
        for c, allowed in ENUMS.get(table, {}).items():
            values = ", ".join(f"'{v}'" for v in allowed)
            out.append(
                f"SELECT '{table}', 'enum', '{c}', CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({values})) AS BIGINT) "
                f"FROM {table}"
            )
        for c in UNIQUE_RULES.get(table, ()):
            out.append(
                f"SELECT '{table}', 'unique', '{c}', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) "
                f"FROM (SELECT count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY entity_id, {c})"
            )
    return out


LEDGER_VIOLATIONS_SQL = "\nUNION ALL\n".join(_parts())

LEDGER_CONFORM_SQL = """SELECT * REPLACE (coalesce(is_recurring, false) AS is_recurring) FROM cash_transactions"""

RECEIVABLES_CONFORM_SQL = """SELECT * REPLACE (coalesce(amount_paid, 0) AS amount_paid, coalesce(status, 'outstanding') AS status,
  coalesce(payment_terms, 30) AS payment_terms) FROM accounts_receivable"""

PAYABLES_CONFORM_SQL = RECEIVABLES_CONFORM_SQL.replace("accounts_receivable", "accounts_payable")

CUSTOMERS_CONFORM_SQL = """SELECT * REPLACE (coalesce(payment_history_score, 75) AS payment_history_score,
  coalesce(average_days_to_pay, 30) AS average_days_to_pay, coalesce(credit_limit, 10000) AS credit_limit) FROM customers"""

VENDORS_CONFORM_SQL = """SELECT * REPLACE (coalesce(payment_terms, 30) AS payment_terms,
  coalesce(average_monthly_spend, 1000) AS average_monthly_spend) FROM vendor_accounts"""
