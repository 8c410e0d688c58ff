"""Expected-result SQL (DuckDB dialect) for the forecast operators that need no model; ``:as_of`` is the statement date."""

from __future__ import annotations

from ledgerflow.operators.features_sql import DENSE
from ledgerflow.operators.history_sql import DAILY_FLOWS_SQL, SEASONAL_INDEX_SQL

FORECAST_HORIZON_SQL = f"""WITH daily AS ({DAILY_FLOWS_SQL}),
last AS (SELECT entity_id, max(date) AS last_day FROM daily GROUP BY entity_id)
SELECT entity_id, CAST(last_day + 1 + CAST(i AS INTEGER) AS DATE) AS date, CAST(i AS INTEGER) AS horizon_index,
  round(greatest(0.3, 0.9 - 0.5 * i / 90.0), 3) AS confidence
FROM last CROSS JOIN range(0, 90) t(i)"""

_RUN_RATE = f"""{DENSE},
back AS (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY date DESC) AS b FROM dense),
rate AS (SELECT entity_id, CAST(sum(inflow) AS DOUBLE) / count(*) AS avg_daily_inflow,
    CAST(sum(outflow) AS DOUBLE) / count(*) AS avg_daily_outflow, CAST(sum(net) AS DOUBLE) / count(*) AS avg_daily_net
  FROM back WHERE b <= 30 GROUP BY entity_id)"""

BASELINE_RUN_RATE_SQL = f"""WITH {_RUN_RATE}
SELECT * FROM rate"""

SEASONAL_BASELINE_FORECAST_SQL = f"""WITH {_RUN_RATE}, idx AS ({SEASONAL_INDEX_SQL}),
days AS (
  SELECT r.*, CAST(:as_of + 1 + CAST(i AS INTEGER) AS DATE) AS date, i FROM rate r CROSS JOIN range(0, 90) t(i)
  WHERE r.entity_id IN (SELECT entity_id FROM idx)),
x AS (SELECT days.*, coalesce(idx.seasonal_index, 1.0) AS x FROM days
  LEFT JOIN idx ON idx.entity_id = days.entity_id AND idx.month = month(days.date))
SELECT entity_id, date,
  greatest(0, CAST(round(CAST(avg_daily_inflow * x AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))) AS predicted_inflow,
  greatest(0, CAST(round(CAST(avg_daily_outflow * x AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))) AS predicted_outflow,
  CAST(round(CAST(avg_daily_inflow * x - avg_daily_outflow * x AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS predicted_net_flow,
  round(greatest(0.3, 0.9 - 0.4 * i / 90.0), 3) AS confidence
FROM x"""
