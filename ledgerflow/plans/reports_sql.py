"""Expected-result SQL (DuckDB dialect) for the headline tables of the report jobs; ``:as_of`` is the statement date."""

from __future__ import annotations

from ledgerflow.operators import history_sql as H
from ledgerflow.operators import payables_sql as P
from ledgerflow.operators import receivables_sql as R

HISTORY_REPORT_SQL = f"""SELECT s.entity_id, s.total_transactions, s.total_inflows, s.total_outflows, s.net_cash_flow,
  s.average_inflow, s.average_outflow, m.avg_monthly_net, m.monthly_volatility, e.best_month, e.worst_month,
  t.trend_direction, w.weekly_volatility, w.risk_level
FROM ({H.SUMMARY_STATS_SQL}) s
LEFT JOIN ({H.MONTHLY_SUMMARY_SQL}) m USING (entity_id)
LEFT JOIN ({H.SEASONAL_EXTREMES_SQL}) e USING (entity_id)
LEFT JOIN ({H.TREND_REGRESSION_SQL}) t USING (entity_id)
LEFT JOIN ({H.WEEKLY_VOLATILITY_SQL}) w USING (entity_id)"""

_Z = "CAST(0 AS DECIMAL(18,2))"

AR_AP_REPORT_SQL = f"""SELECT wc.entity_id,
  coalesce(a.total_outstanding, {_Z}) AS ar_total_outstanding, coalesce(a.collection_rate, 0.0) AS collection_rate,
  coalesce(a.average_days_outstanding, 0.0) AS average_days_outstanding,
  coalesce(a.overdue_amount, {_Z}) AS ar_overdue_amount,
  coalesce(p.total_outstanding, {_Z}) AS ap_total_outstanding, coalesce(p.payment_rate, 0.0) AS payment_rate,
  coalesce(p.due_in_30_days, {_Z}) AS ap_due_in_30_days, coalesce(p.overdue_amount, {_Z}) AS ap_overdue_amount,
  wc.net_working_capital,
  coalesce(i.n7, {_Z}) AS net_7_days, coalesce(i.n30, {_Z}) AS net_30_days,
  coalesce(i.n60, {_Z}) AS net_60_days, coalesce(i.n90, {_Z}) AS net_90_days
FROM ({P.WORKING_CAPITAL_SQL}) wc
LEFT JOIN ({R.AR_SUMMARY_SQL}) a USING (entity_id)
LEFT JOIN ({P.AP_SUMMARY_SQL}) p USING (entity_id)
LEFT JOIN (SELECT entity_id,
    max(net_cash_flow) FILTER (WHERE horizon_days = 7) AS n7, max(net_cash_flow) FILTER (WHERE horizon_days = 30) AS n30,
    max(net_cash_flow) FILTER (WHERE horizon_days = 60) AS n60, max(net_cash_flow) FILTER (WHERE horizon_days = 90) AS n90
  FROM ({P.CASH_FLOW_IMPACT_SQL}) GROUP BY entity_id) i USING (entity_id)"""

_LOADED = AR_AP_REPORT_SQL.replace("FROM accounts_payable", "FROM (SELECT * FROM accounts_payable WHERE category IS NOT NULL)")

TREASURY_REFRESH_SQL = f"""SELECT entity_id, coalesce(h.total_transactions, 0) AS total_transactions, coalesce(h.total_inflows, {_Z}) AS total_inflows,
  coalesce(h.total_outflows, {_Z}) AS total_outflows, coalesce(h.net_cash_flow, {_Z}) AS net_cash_flow, h.monthly_volatility, h.best_month, h.worst_month,
  h.trend_direction, h.risk_level, coalesce(i.ar_total_outstanding, {_Z}) AS ar_total_outstanding, coalesce(i.collection_rate, 0.0) AS collection_rate,
  coalesce(i.ap_total_outstanding, {_Z}) AS ap_total_outstanding, coalesce(i.payment_rate, 0.0) AS payment_rate,
  coalesce(i.net_working_capital, {_Z}) AS net_working_capital, coalesce(i.net_30_days, {_Z}) AS net_30_days, coalesce(i.net_90_days, {_Z}) AS net_90_days
FROM ({HISTORY_REPORT_SQL}) h FULL JOIN ({_LOADED}) i USING (entity_id)"""

LIQUIDITY_13_WEEKS_SQL = f"""WITH {H.VALID}, flow AS (
  SELECT entity_id, greatest(1, CAST(ceil((predicted_date - :as_of) / 7.0) AS INT)) AS week, expected_amount AS collections, 0 AS payments FROM ({R.COLLECTION_PREDICTIONS_SQL})
  UNION ALL
  SELECT entity_id, greatest(1, CAST(ceil((recommended_payment_date - :as_of) / 7.0) AS INT)), 0, amount FROM ({P.PAYMENT_SCHEDULE_SQL})
), other AS (
  SELECT entity_id, coalesce(sum(amount) FILTER (transaction_type = 'inflow'), 0) AS i, coalesce(sum(amount) FILTER (transaction_type = 'outflow'), 0) AS o
  FROM valid WHERE transaction_date BETWEEN :as_of - 29 AND :as_of
    AND CASE WHEN transaction_type = 'inflow' THEN customer_id IS NULL ELSE vendor_id IS NULL END GROUP BY entity_id
), ledger AS (SELECT entity_id FROM flow UNION SELECT entity_id FROM other
), week AS (
  SELECT l.entity_id, CAST(k AS INT) AS week, coalesce(sum(f.collections), 0) AS collections, coalesce(sum(f.payments), 0) AS payments
  FROM ledger l CROSS JOIN range(1, 14) t(k) LEFT JOIN flow f ON f.entity_id = l.entity_id AND f.week = k GROUP BY ALL
), part AS (
  SELECT w.entity_id, week, CAST(:as_of + 7 * week - 6 AS DATE) AS week_start, CAST(collections AS DECIMAL(18,2)) AS collections, CAST(payments AS DECIMAL(18,2)) AS payments,
    {H.mean_r2("coalesce(o.i, 0) * 7", "30")} AS other_inflow, {H.mean_r2("coalesce(o.o, 0) * 7", "30")} AS other_outflow FROM week w LEFT JOIN other o USING (entity_id)
), net AS (SELECT *, CAST(collections - payments + other_inflow - other_outflow AS DECIMAL(18,2)) AS net FROM part)
SELECT *, CAST(sum(net) OVER (PARTITION BY entity_id ORDER BY week) AS DECIMAL(18,2)) AS closing_balance FROM net"""
