"""Expected-result SQL (DuckDB dialect) for the receivables operators; ``:as_of`` is the statement date."""

from __future__ import annotations

from ledgerflow.operators.history_sql import mean_r2

M = "CAST({} AS DECIMAL(18,2))"

# Valid invoices with declared defaults, days past due and balance.
INVOICES = """inv AS (
  SELECT * REPLACE (coalesce(status, 'outstanding') AS status, coalesce(amount_paid, 0) AS amount_paid,
                    coalesce(payment_terms, 30) AS payment_terms),
    CAST(:as_of - due_date AS INTEGER) AS days_outstanding,
    CAST(amount - coalesce(amount_paid, 0) AS DECIMAL(18,2)) AS outstanding_amount,
    coalesce(status, 'outstanding') IN ('outstanding', 'partial', 'overdue') AS is_open
  FROM accounts_receivable
  WHERE coalesce(status, 'outstanding') IN ('outstanding', 'partial', 'paid', 'overdue'))"""

ENRICHED = f"""{INVOICES},
enr AS (
  SELECT inv.*, coalesce(c.payment_history_score, 75) AS payment_history_score,
    coalesce(c.average_days_to_pay, 30) AS average_days_to_pay, c.industry, c.id IS NOT NULL AS has_customer
  FROM inv LEFT JOIN customers c ON c.entity_id = inv.entity_id AND c.id = inv.customer_id)"""

OPEN_RECEIVABLES_SQL = f"""WITH {INVOICES}
SELECT id, entity_id, customer_id, invoice_number, invoice_date, due_date, amount, amount_paid, status,
  payment_terms, customer_name, outstanding_amount
FROM inv WHERE is_open ORDER BY due_date"""

AR_ENRICHED_SQL = f"""WITH {ENRICHED}
SELECT id, entity_id, customer_id, invoice_date, due_date, amount, amount_paid, status,
  CASE WHEN has_customer THEN payment_history_score END AS payment_history_score,
  CASE WHEN has_customer THEN average_days_to_pay END AS average_days_to_pay,
  industry, days_outstanding, outstanding_amount
FROM enr"""

AR_SUMMARY_SQL = f"""WITH {INVOICES}
SELECT entity_id, {M.format("sum(amount)")} AS total_receivables, {M.format("sum(amount_paid)")} AS total_collected,
  CASE WHEN sum(amount) > 0 THEN 100.0 * CAST(sum(amount_paid) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) ELSE 0 END
    AS collection_rate,
  count(*) AS number_of_invoices, CAST(sum(amount) AS DOUBLE) / count(*) AS average_invoice_amount,
  {M.format("coalesce(sum(outstanding_amount) FILTER (WHERE is_open), 0)")} AS total_outstanding,
  CAST(count(*) FILTER (WHERE is_open) AS BIGINT) AS outstanding_invoices,
  coalesce(avg(CAST(days_outstanding AS DOUBLE)) FILTER (WHERE is_open), 0) AS average_days_outstanding,
  {M.format("coalesce(sum(outstanding_amount) FILTER (WHERE is_open AND days_outstanding > 0), 0)")} AS overdue_amount,
  {M.format("coalesce(sum(outstanding_amount) FILTER (WHERE is_open AND days_outstanding <= 0), 0)")} AS current_amount
FROM inv GROUP BY entity_id"""

AR_AGING_SQL = f"""WITH {INVOICES},
o AS (SELECT entity_id, outstanding_amount,
    CASE WHEN days_outstanding <= 0 THEN 'current' WHEN days_outstanding <= 30 THEN '1_30_days'
         WHEN days_outstanding <= 60 THEN '31_60_days' WHEN days_outstanding <= 90 THEN '61_90_days'
         WHEN days_outstanding <= 120 THEN '91_120_days' ELSE 'over_120_days' END AS bucket
  FROM inv WHERE is_open),
b AS (SELECT * FROM (VALUES ('current'), ('1_30_days'), ('31_60_days'), ('61_90_days'), ('91_120_days'),
    ('over_120_days')) t(bucket)),
e AS (SELECT entity_id, sum(outstanding_amount) AS total FROM o GROUP BY entity_id),
g AS (SELECT entity_id, bucket, sum(outstanding_amount) AS amount, count(*) AS n FROM o GROUP BY ALL)
SELECT e.entity_id, b.bucket, {M.format("coalesce(g.amount, 0)")} AS amount,
  CASE WHEN e.total > 0 THEN 100.0 * CAST(coalesce(g.amount, 0) AS DOUBLE) / CAST(e.total AS DOUBLE) ELSE 0 END AS percentage,
  coalesce(g.n, 0) AS count,
  CASE WHEN g.n > 0 THEN CAST(g.amount AS DOUBLE) / g.n ELSE 0 END AS average_amount
FROM e CROSS JOIN b LEFT JOIN g ON g.entity_id = e.entity_id AND g.bucket = b.bucket"""

_CUSTOMER_STATS = f"""{INVOICES},
per AS (SELECT entity_id, customer_id, sum(amount) AS inv_sum, count(*) AS invoice_count, sum(amount_paid) AS paid_sum,
    arg_max(customer_name, (invoice_date, id)) FILTER (WHERE customer_name IS NOT NULL) AS customer_name
  FROM inv GROUP BY ALL),
cs0 AS (
  SELECT per.entity_id, per.customer_id, per.customer_name, {M.format("inv_sum")} AS total_invoiced, invoice_count,
    {mean_r2("inv_sum", "invoice_count")} AS avg_invoice, {M.format("paid_sum")} AS total_paid,
    CASE WHEN c.id IS NOT NULL THEN coalesce(c.payment_history_score, 75) END AS payment_score,
    CASE WHEN c.id IS NOT NULL THEN coalesce(c.average_days_to_pay, 30) END AS avg_days_to_pay,
    c.industry,
    CASE WHEN inv_sum = 0 THEN NULL
         ELSE round(100.0 * CAST(paid_sum AS DOUBLE) / CAST(inv_sum AS DOUBLE), 2) END AS collection_rate,
    {M.format("inv_sum - paid_sum")} AS outstanding_amount
  FROM per LEFT JOIN customers c ON c.entity_id = per.entity_id AND c.id = per.customer_id),
cs AS (SELECT *, round(0.4 * (100 - payment_score) + 0.3 * (avg_days_to_pay / 90 * 100) + 0.3 * (100 - collection_rate), 2)
    AS risk_score FROM cs0)"""

CUSTOMER_STATS_SQL = f"""WITH {_CUSTOMER_STATS}
SELECT * FROM cs"""

TOP_CUSTOMERS_SQL = f"""WITH {_CUSTOMER_STATS},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY entity_id ORDER BY total_invoiced DESC, customer_id) AS INTEGER) AS rank FROM cs)
SELECT entity_id, rank, customer_id, customer_name, total_invoiced, risk_score FROM r WHERE rank <= 5"""

HIGHEST_RISK_CUSTOMERS_SQL = f"""WITH {_CUSTOMER_STATS},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY entity_id ORDER BY risk_score DESC NULLS LAST, customer_id) AS INTEGER) AS rank FROM cs)
SELECT entity_id, rank, customer_id, customer_name, risk_score, outstanding_amount FROM r WHERE rank <= 5"""

BEST_PAYING_CUSTOMERS_SQL = f"""WITH {_CUSTOMER_STATS},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY entity_id ORDER BY risk_score ASC NULLS LAST, customer_id) AS INTEGER) AS rank FROM cs)
SELECT entity_id, rank, customer_id, customer_name, risk_score, collection_rate FROM r WHERE rank <= 5"""

_PREDICTIONS = f"""{ENRICHED},
pr0 AS (
  SELECT *, payment_history_score / 100.0 AS s, average_days_to_pay AS e, days_outstanding AS d FROM enr WHERE is_open),
pr1 AS (
  SELECT *, CASE WHEN d <= 30 THEN least(0.95, s) WHEN d <= 60 THEN least(0.8, 0.8 * s)
                 WHEN d <= 90 THEN least(0.6, 0.6 * s) ELSE least(0.3, 0.4 * s) END AS p FROM pr0),
pred AS (
  SELECT id, entity_id, customer_id, outstanding_amount, round(p, 3) AS collection_probability,
    CASE WHEN d > 0 THEN CAST(:as_of + CAST(floor(greatest(7.0, e - d / 2.0)) AS INTEGER) AS DATE)
         ELSE CAST(due_date + CAST(floor(e - payment_terms) AS INTEGER) AS DATE) END AS predicted_date,
    CAST(round(outstanding_amount * CAST(p AS DECIMAL(20,10)), 2) AS DECIMAL(18,2)) AS expected_amount
  FROM pr1)"""

COLLECTION_PREDICTIONS_SQL = f"""WITH {_PREDICTIONS}
SELECT * FROM pred"""

COLLECTIONS_WEEKLY_SQL = f"""WITH {_PREDICTIONS}
SELECT entity_id, CAST(date_trunc('week', predicted_date) AS DATE) AS week_start,
  {M.format("sum(expected_amount)")} AS expected_amount
FROM pred GROUP BY ALL"""

COLLECTIONS_MONTHLY_SQL = f"""WITH {_PREDICTIONS}
SELECT entity_id, CAST(date_trunc('month', predicted_date) AS DATE) AS month,
  {M.format("sum(expected_amount)")} AS expected_amount
FROM pred GROUP BY ALL"""

COLLECTIONS_TOTALS_SQL = f"""WITH {_PREDICTIONS}
SELECT entity_id, {M.format("sum(expected_amount)")} AS total_expected_collections,
  avg(collection_probability) AS average_collection_probability
FROM pred GROUP BY entity_id"""

_RISK = f"""{ENRICHED},
o AS (SELECT *, CASE WHEN has_customer THEN payment_history_score END AS sc FROM enr WHERE is_open),
cls AS (
  SELECT id, 'low_risk' AS risk_class FROM o WHERE days_outstanding <= 30 AND sc >= 80
  UNION ALL SELECT id, 'medium_risk' FROM o WHERE (days_outstanding > 30 AND days_outstanding <= 60) OR (sc >= 60 AND sc < 80)
  UNION ALL SELECT id, 'high_risk' FROM o WHERE days_outstanding > 60 AND sc < 60
  UNION ALL SELECT id, 'critical_risk' FROM o WHERE days_outstanding > 120)"""

AR_RISK_INVOICES_SQL = f"""WITH {_RISK}
SELECT o.id, cls.risk_class, o.entity_id, o.customer_id, o.days_outstanding, o.sc AS payment_history_score,
  o.outstanding_amount
FROM cls JOIN o USING (id)"""

AR_RISK_SUMMARY_SQL = f"""WITH {_RISK},
e AS (SELECT entity_id, sum(outstanding_amount) AS total FROM o GROUP BY entity_id),
k AS (SELECT * FROM (VALUES ('low_risk'), ('medium_risk'), ('high_risk'), ('critical_risk')) t(risk_class)),
g AS (SELECT o.entity_id, cls.risk_class, sum(o.outstanding_amount) AS amount, count(*) AS n
  FROM cls JOIN o USING (id) GROUP BY ALL)
SELECT e.entity_id, k.risk_class, {M.format("coalesce(g.amount, 0)")} AS amount, coalesce(g.n, 0) AS count,
  CASE WHEN e.total > 0 THEN 100.0 * CAST(coalesce(g.amount, 0) AS DOUBLE) / CAST(e.total AS DOUBLE) ELSE 0 END AS percentage
FROM e CROSS JOIN k LEFT JOIN g ON g.entity_id = e.entity_id AND g.risk_class = k.risk_class"""
