"""Expected-result SQL (DuckDB dialect) for :mod:`ledgerflow.operators.settlement`, over the raw tables."""

from __future__ import annotations

from ledgerflow.operators.history_sql import VALID


def _applied(name: str, table: str, party: str, direction: str) -> str:
    """The invoices and payments of one side in order, and the overlaps of their running totals."""
    return f"""{name}_invoice AS (
  SELECT * FROM {table}
  WHERE coalesce(status, 'outstanding') IN ('outstanding', 'partial', 'paid', 'overdue') AND amount > 0 AND invoice_date <= :as_of
), {name}_event AS (
  SELECT entity_id, {party} AS party_id, invoice_date AS day, 0 AS kind, id, amount AS billed, 0 AS received, due_date FROM {name}_invoice
  UNION ALL
  SELECT entity_id, {party}, transaction_date, 1, id, 0, amount, NULL FROM valid
  WHERE transaction_type = '{direction}' AND {party} IS NOT NULL AND amount > 0 AND transaction_date <= :as_of
), {name}_total AS (
  SELECT *, sum(billed) OVER w AS billed_to, sum(received) OVER w AS received_to FROM {name}_event
  WINDOW w AS (PARTITION BY entity_id, party_id ORDER BY day, kind, id ROWS UNBOUNDED PRECEDING)
), {name}_paid AS (
  SELECT *, received_to + least(0, min(billed_to - received_to) OVER w) AS paid_to FROM {name}_total
  WINDOW w AS (PARTITION BY entity_id, party_id ORDER BY day, kind, id ROWS UNBOUNDED PRECEDING)
), {name}_stretch AS (
  SELECT *, lag(paid_to, 1, 0) OVER (PARTITION BY entity_id, party_id ORDER BY day, kind, id) AS paid_from FROM {name}_paid
), {name}_applied AS (
  SELECT i.entity_id, i.party_id, i.id AS invoice_id, p.id AS transaction_id, i.day AS invoice_date, p.day AS payment_date, i.billed, i.due_date,
    least(i.billed_to, p.paid_to) - greatest(i.billed_to - i.billed, p.paid_from) AS amount
  FROM {name}_stretch i JOIN {name}_stretch p ON i.kind = 0 AND p.kind = 1 AND i.entity_id = p.entity_id AND i.party_id = p.party_id
    AND i.billed_to > p.paid_from AND p.paid_to > i.billed_to - i.billed AND p.paid_to > p.paid_from
)"""


def _patterns(name: str, pattern_type: str, customer: str, vendor: str) -> str:
    return f"""SELECT e.entity_id, '{pattern_type}' AS pattern_type, {customer} AS customer_id, {vendor} AS vendor_id,
  count(s.days) AS settled_invoices, avg(s.days) AS days_to_pay_avg, coalesce(stddev_samp(s.days), 0) AS days_to_pay_std,
  count(s.days) / count(*) FILTER (s.days IS NOT NULL OR e.due_date <= :as_of) AS payment_probability
FROM {name}_event e LEFT JOIN (
  SELECT invoice_id, max(payment_date) - any_value(invoice_date) AS days FROM {name}_applied GROUP BY invoice_id HAVING sum(amount) = any_value(billed)
) s ON e.id = s.invoice_id
WHERE e.kind = 0 GROUP BY e.entity_id, e.party_id HAVING count(s.days) > 0"""


_RECEIVED = _applied("ar", "accounts_receivable", "customer_id", "inflow")

CASH_APPLICATION_SQL = f"""WITH {VALID}, {_RECEIVED}
SELECT invoice_id, transaction_id, entity_id, party_id AS customer_id, payment_date, CAST(amount AS DECIMAL(18,2)) AS applied_amount,
  CAST(payment_date - invoice_date AS INTEGER) AS days_to_pay
FROM ar_applied"""

PAYMENT_PATTERNS_SQL = f"""WITH {VALID}, {_RECEIVED}, {_applied("ap", "accounts_payable", "vendor_id", "outflow")}
{_patterns("ar", "customer_payment", "e.party_id", "NULL::BIGINT")}
UNION ALL
{_patterns("ap", "vendor_payment", "NULL::BIGINT", "e.party_id")}"""
