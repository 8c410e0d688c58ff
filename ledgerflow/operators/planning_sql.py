"""Expected-result SQL (DuckDB dialect) for recurring series and forecast accuracy, over the raw tables."""

from __future__ import annotations

from ledgerflow.operators.history_sql import VALID, mean_r2, window

RECURRING_SERIES_SQL = f"""WITH {VALID}, {window(730)}, day AS (
  SELECT entity_id, transaction_type, category, customer_id, vendor_id, transaction_date, sum(amount) AS amount FROM win GROUP BY ALL
), gap AS (
  SELECT *, transaction_date - lag(transaction_date) OVER (
    PARTITION BY entity_id, transaction_type, category, customer_id, vendor_id ORDER BY transaction_date) AS gap FROM day
), series AS (
  SELECT entity_id, transaction_type, category, customer_id, vendor_id, count(*) AS occurrences, median(gap) AS median_gap, sum(amount) AS total,
    max(transaction_date) AS last_date, avg(CAST(gap BETWEEN 6 AND 8 AS INT)) AS w, avg(CAST(gap BETWEEN 26 AND 35 AS INT)) AS m,
    avg(CAST(gap BETWEEN 84 AND 98 AS INT)) AS q, avg(CAST(gap BETWEEN 358 AND 372 AS INT)) AS a
  FROM gap GROUP BY ALL HAVING count(*) >= 3
), named AS (
  SELECT *, CASE WHEN w >= 0.75 THEN 'weekly' WHEN m >= 0.75 THEN 'monthly' WHEN q >= 0.75 THEN 'quarterly' WHEN a >= 0.75 THEN 'annual' END AS cadence FROM series
)
SELECT entity_id, transaction_type, category, customer_id, vendor_id, occurrences, median_gap, cadence, {mean_r2("total", "occurrences")} AS mean_amount,
  last_date, CASE WHEN cadence IS NOT NULL THEN last_date + CAST(floor(median_gap) AS INT) END AS next_date
FROM named"""

FORECAST_ACCURACY_SQL = f"""WITH {VALID}, forecast AS (
  SELECT DISTINCT ON (entity_id, forecast_date, model_used, forecast_period_start, forecast_period_end) * FROM cash_forecasts
  WHERE forecast_period_start <= forecast_period_end AND forecast_period_end <= :as_of ORDER BY created_at DESC, id DESC
), known AS (
  SELECT f.*, coalesce((SELECT sum(CASE WHEN transaction_type = 'inflow' THEN amount ELSE -amount END) FROM valid v
    WHERE v.entity_id = f.entity_id AND v.transaction_date BETWEEN f.forecast_period_start AND f.forecast_period_end), 0) AS actual FROM forecast f
), rated AS (
  SELECT *, net_cash_flow - actual AS error, forecast_period_end - forecast_date AS h FROM known
)
SELECT entity_id, model_used, CASE WHEN h <= 7 THEN 'up_to_7' WHEN h <= 30 THEN '8_to_30' WHEN h <= 60 THEN '31_to_60' WHEN h <= 90 THEN '61_to_90' ELSE 'over_90' END AS horizon,
  count(*) AS forecasts, CAST(sum(net_cash_flow) AS DECIMAL(18,2)) AS predicted_net, CAST(sum(actual) AS DECIMAL(18,2)) AS actual_net, avg(abs(error)) AS mae,
  sqrt(avg(CAST(error AS DOUBLE) ** 2)) AS rmse, avg(error) AS bias, CAST(sum(abs(error)) AS DOUBLE) / nullif(CAST(sum(abs(actual)) AS DOUBLE), 0) AS wape
FROM rated GROUP BY ALL"""
