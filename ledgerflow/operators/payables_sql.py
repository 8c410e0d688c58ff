"""Expected-result SQL (DuckDB dialect) for the payables and liquidity operators; ``:as_of`` is the statement date."""

from __future__ import annotations

from ledgerflow.operators.history_sql import IN_, OUT_, VALID, mean_r2
from ledgerflow.operators.receivables_sql import _PREDICTIONS
from ledgerflow.operators.receivables_sql import INVOICES as AR_INVOICES

M = "CAST({} AS DECIMAL(18,2))"

INVOICES = """pinv AS (
  SELECT * REPLACE (coalesce(status, 'outstanding') AS status, coalesce(amount_paid, 0) AS amount_paid,
                    coalesce(payment_terms, 30) AS payment_terms),
    payment_terms AS raw_terms,
    CAST(due_date - :as_of AS INTEGER) AS days_until_due,
    CAST(amount - coalesce(amount_paid, 0) AS DECIMAL(18,2)) AS outstanding_amount,
    coalesce(status, 'outstanding') IN ('outstanding', 'partial', 'overdue') AS is_open
  FROM accounts_payable
  WHERE coalesce(status, 'outstanding') IN ('outstanding', 'partial', 'paid', 'overdue'))"""

OPEN_PAYABLES_SQL = f"""WITH {INVOICES}
SELECT id, entity_id, vendor_id, invoice_number, invoice_date, due_date, amount, amount_paid, status,
  payment_terms, vendor_name, category, outstanding_amount
FROM pinv WHERE is_open ORDER BY due_date"""

AP_ENRICHED_SQL = f"""WITH {INVOICES}
SELECT p.id, p.entity_id, p.vendor_id, p.invoice_date, p.due_date, p.amount, p.amount_paid, p.status,
  CASE WHEN v.id IS NOT NULL THEN coalesce(v.payment_terms, 30) END AS vendor_payment_terms,
  CASE WHEN v.id IS NOT NULL THEN coalesce(v.average_monthly_spend, 1000) END AS average_monthly_spend,
  v.category AS vendor_category, p.days_until_due, p.outstanding_amount
FROM pinv p LEFT JOIN vendor_accounts v ON v.entity_id = p.entity_id AND v.id = p.vendor_id"""

AP_SUMMARY_SQL = f"""WITH {INVOICES}
SELECT entity_id, {M.format("sum(amount)")} AS total_payables, {M.format("sum(amount_paid)")} AS total_paid,
  CASE WHEN sum(amount) > 0 THEN 100.0 * CAST(sum(amount_paid) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) ELSE 0 END
    AS payment_rate,
  count(*) AS number_of_invoices, CAST(sum(amount) AS DOUBLE) / count(*) AS average_invoice_amount,
  {M.format("coalesce(sum(outstanding_amount) FILTER (WHERE is_open), 0)")} AS total_outstanding,
  CAST(count(*) FILTER (WHERE is_open) AS BIGINT) AS outstanding_invoices,
  {M.format("coalesce(sum(outstanding_amount) FILTER (WHERE is_open AND days_until_due <= 30), 0)")} AS due_in_30_days,
  {M.format("coalesce(sum(outstanding_amount) FILTER (WHERE is_open AND days_until_due <= 60), 0)")} AS due_in_60_days,
  {M.format("coalesce(sum(outstanding_amount) FILTER (WHERE is_open AND days_until_due < 0), 0)")} AS overdue_amount
FROM pinv GROUP BY entity_id"""

AP_AGING_SQL = f"""WITH {INVOICES},
o AS (SELECT entity_id, outstanding_amount,
    CASE WHEN days_until_due < 0 THEN 'overdue' WHEN days_until_due <= 7 THEN 'due_this_week'
         WHEN days_until_due <= 30 THEN 'due_in_30_days' WHEN days_until_due <= 60 THEN 'due_in_60_days'
         WHEN days_until_due <= 90 THEN 'due_in_90_days' ELSE 'due_later' END AS bucket
  FROM pinv WHERE is_open),
b AS (SELECT * FROM (VALUES ('overdue'), ('due_this_week'), ('due_in_30_days'), ('due_in_60_days'),
    ('due_in_90_days'), ('due_later')) t(bucket)),
e AS (SELECT entity_id, sum(outstanding_amount) AS total FROM o GROUP BY entity_id),
g AS (SELECT entity_id, bucket, sum(outstanding_amount) AS amount, count(*) AS n FROM o GROUP BY ALL)
SELECT e.entity_id, b.bucket, {M.format("coalesce(g.amount, 0)")} AS amount,
  CASE WHEN e.total > 0 THEN 100.0 * CAST(coalesce(g.amount, 0) AS DOUBLE) / CAST(e.total AS DOUBLE) ELSE 0 END AS percentage,
  coalesce(g.n, 0) AS count,
  CASE WHEN g.n > 0 THEN CAST(g.amount AS DOUBLE) / g.n ELSE 0 END AS average_amount
FROM e CROSS JOIN b LEFT JOIN g ON g.entity_id = e.entity_id AND g.bucket = b.bucket"""

_VENDOR_STATS = f"""{INVOICES},
per AS (SELECT entity_id, vendor_id, sum(amount) AS inv_sum, count(*) AS invoice_count, sum(amount_paid) AS paid_sum,
    arg_max(raw_terms, (invoice_date, id)) FILTER (WHERE raw_terms IS NOT NULL) AS payment_terms,
    arg_max(vendor_name, (invoice_date, id)) FILTER (WHERE vendor_name IS NOT NULL) AS vendor_name
  FROM pinv GROUP BY ALL),
vs AS (
  SELECT per.entity_id, per.vendor_id, per.vendor_name, {M.format("inv_sum")} AS total_invoiced, invoice_count,
    {mean_r2("inv_sum", "invoice_count")} AS avg_invoice, {M.format("paid_sum")} AS total_paid,
    per.payment_terms,
    CASE WHEN v.id IS NOT NULL THEN coalesce(v.average_monthly_spend, 1000) END AS avg_monthly_spend,
    v.category,
    CASE WHEN inv_sum = 0 THEN NULL
         ELSE round(100.0 * CAST(paid_sum AS DOUBLE) / CAST(inv_sum AS DOUBLE), 2) END AS payment_rate,
    {M.format("inv_sum - paid_sum")} AS outstanding_amount
  FROM per LEFT JOIN vendor_accounts v ON v.entity_id = per.entity_id AND v.id = per.vendor_id)"""

VENDOR_STATS_SQL = f"""WITH {_VENDOR_STATS}
SELECT * FROM vs"""

TOP_VENDORS_SQL = f"""WITH {_VENDOR_STATS},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY entity_id ORDER BY total_invoiced DESC, vendor_id) AS INTEGER) AS rank FROM vs)
SELECT entity_id, rank, vendor_id, vendor_name, total_invoiced, outstanding_amount FROM r WHERE rank <= 5"""

LARGEST_OUTSTANDING_VENDORS_SQL = f"""WITH {_VENDOR_STATS},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY entity_id ORDER BY outstanding_amount DESC, vendor_id) AS INTEGER) AS rank FROM vs)
SELECT entity_id, rank, vendor_id, vendor_name, outstanding_amount, total_invoiced FROM r WHERE rank <= 5"""

_SCHEDULE = f"""{INVOICES},
sched AS (
  SELECT id, entity_id, row_number() OVER (PARTITION BY entity_id ORDER BY days_until_due, id) AS payment_rank,
    vendor_name, invoice_number, due_date, days_until_due, outstanding_amount AS amount,
    greatest(:as_of, due_date) AS recommended_payment_date,
    CASE WHEN days_until_due < 7 THEN 'High' WHEN days_until_due < 30 THEN 'Medium' ELSE 'Low' END AS priority
  FROM pinv WHERE is_open)"""

PAYMENT_SCHEDULE_SQL = f"""WITH {_SCHEDULE}
SELECT * FROM sched"""

PAYMENTS_WEEKLY_SQL = f"""WITH {_SCHEDULE}
SELECT entity_id, CAST(date_trunc('week', recommended_payment_date) AS DATE) AS week_start,
  {M.format("sum(amount)")} AS amount
FROM sched GROUP BY ALL"""

PAYMENTS_TOTALS_SQL = f"""WITH {_SCHEDULE}
SELECT entity_id, {M.format("sum(amount)")} AS total_payment_required,
  {M.format("coalesce(sum(amount) FILTER (WHERE priority = 'High'), 0)")} AS high_priority_amount
FROM sched GROUP BY entity_id"""

_REQ = """coalesce(sum(outstanding_amount) FILTER (WHERE {}), 0)"""

_REQUIREMENTS = f"""req AS (
  SELECT entity_id,
    {M.format(_REQ.format("days_until_due < 0"))} AS immediate,
    {M.format(_REQ.format("days_until_due BETWEEN 0 AND 7"))} AS next_7_days,
    {M.format(_REQ.format("days_until_due BETWEEN 0 AND 30"))} AS next_30_days,
    {M.format(_REQ.format("days_until_due BETWEEN 0 AND 60"))} AS next_60_days,
    {M.format(_REQ.format("days_until_due BETWEEN 0 AND 90"))} AS next_90_days,
    {M.format("sum(outstanding_amount)")} AS total_outstanding
  FROM pinv WHERE is_open GROUP BY entity_id)"""

CASH_REQUIREMENTS_SQL = f"""WITH {INVOICES}, {_REQUIREMENTS}
SELECT *, {M.format("immediate + next_7_days")} AS cumulative_7_days,
  {M.format("immediate + next_30_days")} AS cumulative_30_days,
  {M.format("immediate + next_60_days")} AS cumulative_60_days,
  {M.format("immediate + next_90_days")} AS cumulative_90_days
FROM req"""

_SIDES = f"""{AR_INVOICES}, {INVOICES},
ents AS (SELECT entity_id FROM inv UNION SELECT entity_id FROM pinv),
ar_open AS (SELECT entity_id, sum(outstanding_amount) AS r FROM inv WHERE is_open GROUP BY entity_id),
ap_open AS (SELECT entity_id, sum(outstanding_amount) AS p FROM pinv WHERE is_open GROUP BY entity_id)"""

WORKING_CAPITAL_SQL = f"""WITH {_SIDES.replace(":as_of", "DATE '2000-01-01'")}
SELECT ents.entity_id, {M.format("coalesce(r, 0)")} AS total_receivables_outstanding,
  {M.format("coalesce(p, 0)")} AS total_payables_outstanding, {M.format("coalesce(r, 0) - coalesce(p, 0)")} AS net_working_capital
FROM ents LEFT JOIN ar_open USING (entity_id) LEFT JOIN ap_open USING (entity_id)"""

CASH_FLOW_IMPACT_SQL = f"""WITH {_SIDES}, {_REQUIREMENTS},
h AS (SELECT * FROM (VALUES (7, 0.1), (30, 0.4), (60, 0.7), (90, 0.9)) t(horizon_days, share)),
x AS (
  SELECT ents.entity_id, CAST(h.horizon_days AS INTEGER) AS horizon_days,
    {M.format("round(coalesce(ar_open.r, 0) * CAST(h.share AS DECIMAL(20,10)), 2)")} AS expected_collections,
    {M.format('''coalesce(CASE h.horizon_days WHEN 7 THEN req.immediate + req.next_7_days
        WHEN 30 THEN req.immediate + req.next_30_days WHEN 60 THEN req.immediate + req.next_60_days
        ELSE req.immediate + req.next_90_days END, 0)''')} AS expected_payments
  FROM ents CROSS JOIN h LEFT JOIN ar_open USING (entity_id) LEFT JOIN req USING (entity_id))
SELECT *, {M.format("expected_collections - expected_payments")} AS net_cash_flow FROM x"""

KEY_METRICS_SQL = f"""WITH {VALID}, {AR_INVOICES}, {INVOICES},
flows AS (SELECT entity_id, sum({IN_}) AS i, sum({OUT_}) AS o FROM valid
  WHERE transaction_date BETWEEN :as_of - 30 AND :as_of GROUP BY entity_id),
ar_open AS (SELECT entity_id, sum(outstanding_amount) AS r FROM inv WHERE is_open GROUP BY entity_id),
ap_open AS (SELECT entity_id, sum(outstanding_amount) AS p FROM pinv WHERE is_open GROUP BY entity_id),
ents AS (SELECT entity_id FROM flows UNION SELECT entity_id FROM ar_open UNION SELECT entity_id FROM ap_open)
SELECT ents.entity_id, {M.format("coalesce(i, 0)")} AS inflows_30d, {M.format("coalesce(o, 0)")} AS outflows_30d,
  {M.format("coalesce(i, 0) - coalesce(o, 0)")} AS net_30d,
  CASE WHEN coalesce(i, 0) - coalesce(o, 0) >= 0 THEN 'Positive' ELSE 'Negative' END AS net_status,
  {M.format("coalesce(r, 0)")} AS open_receivables, {M.format("coalesce(p, 0)")} AS open_payables
FROM ents LEFT JOIN flows USING (entity_id) LEFT JOIN ar_open USING (entity_id) LEFT JOIN ap_open USING (entity_id)"""

AR_AP_CALENDAR_SQL = f"""WITH {_PREDICTIONS}, {_SCHEDULE}
SELECT entity_id, CAST(date_trunc('week', predicted_date) AS DATE) AS date, 'inflow' AS flow_type,
  'receivables_collection' AS category, {M.format("sum(expected_amount)")} AS amount
FROM pred GROUP BY ALL
UNION ALL
SELECT entity_id, CAST(date_trunc('week', recommended_payment_date) AS DATE), 'outflow', 'payables_payment',
  {M.format("sum(amount)")}
FROM sched GROUP BY ALL"""
