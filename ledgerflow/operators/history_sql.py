"""Expected-result SQL (DuckDB dialect) for the history operators, over the raw tables as views of their names.

Each constant states in plain SQL what the matching operator in :mod:`ledgerflow.operators.history`
returns; the tests run both and compare. ``:as_of`` stands for the statement date (see :func:`render`).
"""

from __future__ import annotations

import datetime as _dt


def render(sql: str, as_of: _dt.date | str) -> str:
    """Put the statement date into an expected-result query."""
    return sql.replace(":as_of", f"DATE '{as_of}'")


def mean_r2(total: str, count: str) -> str:
    """``total / count`` rounded half up to cents with integer arithmetic (DuckDB divides decimals as doubles)."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (
        f"CAST(CAST(sign({cents}) * ((abs({cents}) * 2 + ({count})) // (2 * ({count}))) AS DECIMAL(38,0)) * 0.01"
        " AS DECIMAL(18,2))"
    )


# Valid transactions: the transaction rules, each id once.
VALID = """valid AS (
  SELECT DISTINCT ON (id) * REPLACE (coalesce(is_recurring, false) AS is_recurring)
  FROM cash_transactions
  WHERE transaction_type IN ('inflow', 'outflow') AND description IS NOT NULL AND category IS NOT NULL
)"""


def window(days: int) -> str:
    return f"""win AS (SELECT * FROM valid WHERE transaction_date BETWEEN :as_of - {days} AND :as_of)"""


M = "CAST({} AS DECIMAL(18,2))"
IN_ = "CASE WHEN transaction_type = 'inflow' THEN amount END"
OUT_ = "CASE WHEN transaction_type = 'outflow' THEN amount END"

TRANSACTION_COUNT_SQL = f"""WITH {VALID}
SELECT t.entity_id, count(DISTINCT v.id) AS transaction_count FROM cash_transactions t LEFT JOIN valid v ON v.id = t.id GROUP BY t.entity_id"""

LOOKBACK_WINDOW_SQL = f"""WITH {VALID.replace("coalesce(is_recurring, false)", "is_recurring")}, {window(730)}
SELECT id, entity_id, transaction_date, category, subcategory, amount, transaction_type, is_recurring,
       recurrence_pattern
FROM win"""

TRANSACTIONS_RANGE_SQL = f"""WITH {VALID}
SELECT id, entity_id, transaction_date, description, category, subcategory, amount, transaction_type,
       is_recurring, recurrence_pattern, customer_id, vendor_id
FROM valid ORDER BY transaction_date DESC"""

SUMMARY_STATS_SQL = f"""WITH {VALID}, {window(730)}
SELECT entity_id, count(*) AS total_transactions,
  {M.format(f"coalesce(sum({IN_}), 0)")} AS total_inflows,
  {M.format(f"coalesce(sum({OUT_}), 0)")} AS total_outflows,
  {M.format(f"coalesce(sum({IN_}), 0) - coalesce(sum({OUT_}), 0)")} AS net_cash_flow,
  count({IN_}) AS inflow_transactions, count({OUT_}) AS outflow_transactions,
  coalesce(CAST(sum({IN_}) AS DOUBLE) / nullif(count({IN_}), 0), 0) AS average_inflow,
  coalesce(CAST(sum({OUT_}) AS DOUBLE) / nullif(count({OUT_}), 0), 0) AS average_outflow,
  CASE WHEN count({IN_}) = 0 THEN 0 ELSE stddev_samp(CAST({IN_} AS DOUBLE)) END AS inflow_std,
  CASE WHEN count({OUT_}) = 0 THEN 0 ELSE stddev_samp(CAST({OUT_} AS DOUBLE)) END AS outflow_std
FROM win GROUP BY entity_id"""

_DAILY = f"""SELECT entity_id, transaction_date AS date,
    {M.format(f"coalesce(sum({IN_}), 0)")} AS inflow,
    {M.format(f"coalesce(sum({OUT_}), 0)")} AS outflow,
    count(*) AS transaction_count,
    {M.format(f"coalesce(sum({IN_}), 0) - coalesce(sum({OUT_}), 0)")} AS net
  FROM win GROUP BY entity_id, transaction_date"""

DAILY_FLOWS_SQL = f"""WITH {VALID}, {window(365)}
{_DAILY}"""

DAILY_FLOWS_DENSE_SQL = f"""WITH {VALID}, {window(365)}, daily AS ({_DAILY}),
spans AS (SELECT entity_id, min(date) AS lo, max(date) AS hi FROM daily GROUP BY entity_id),
days AS (SELECT entity_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans)
SELECT d.entity_id, d.date, coalesce(f.inflow, 0.00::DECIMAL(18,2)) AS inflow,
  coalesce(f.outflow, 0.00::DECIMAL(18,2)) AS outflow, coalesce(f.transaction_count, 0) AS transaction_count,
  coalesce(f.net, 0.00::DECIMAL(18,2)) AS net
FROM days d LEFT JOIN daily f USING (entity_id, date)"""

MONTHLY_TYPE_STATS_SQL = f"""WITH {VALID}, {window(730)}
SELECT entity_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, transaction_type,
  {M.format("sum(amount)")} AS total, count(*) AS count, {mean_r2("sum(amount)", "count(*)")} AS mean
FROM win GROUP BY ALL"""

_MONTHLY = f"""m AS (
  SELECT entity_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
    {M.format(f"coalesce(sum({IN_}), 0)")} AS inflow, {M.format(f"coalesce(sum({OUT_}), 0)")} AS outflow
  FROM win GROUP BY ALL)"""

MONTHLY_FLOWS_SQL = f"""WITH {VALID}, {window(730)}, {_MONTHLY}
SELECT entity_id, month, inflow, outflow, {M.format("inflow - outflow")} AS net,
  {M.format("sum(inflow - outflow) OVER (PARTITION BY entity_id ORDER BY month)")} AS cumulative_net,
  100.0 * CAST(inflow - lag(inflow) OVER w AS DOUBLE) / nullif(CAST(lag(inflow) OVER w AS DOUBLE), 0) AS inflow_growth_pct,
  100.0 * CAST(outflow - lag(outflow) OVER w AS DOUBLE) / nullif(CAST(lag(outflow) OVER w AS DOUBLE), 0) AS outflow_growth_pct
FROM m WINDOW w AS (PARTITION BY entity_id ORDER BY month)"""

MONTHLY_SUMMARY_SQL = f"""WITH {VALID}, {window(730)}, {_MONTHLY}
SELECT entity_id, CAST(sum(inflow) AS DOUBLE) / count(*) AS avg_monthly_inflow,
  CAST(sum(outflow) AS DOUBLE) / count(*) AS avg_monthly_outflow,
  CAST(sum(inflow - outflow) AS DOUBLE) / count(*) AS avg_monthly_net,
  stddev_samp(CAST(inflow - outflow AS DOUBLE)) AS monthly_volatility
FROM m GROUP BY entity_id"""

MONTHLY_TREND_12M_SQL = f"""WITH {VALID},
win AS (SELECT * FROM valid WHERE transaction_date BETWEEN CAST(:as_of - INTERVAL 12 MONTH AS DATE) AND :as_of),
m AS (SELECT entity_id, strftime(transaction_date, '%Y-%m') AS month,
    {M.format(f"coalesce(sum({IN_}), 0)")} AS inflows, {M.format(f"coalesce(sum({OUT_}), 0)")} AS outflows
  FROM win GROUP BY ALL)
SELECT entity_id, month, inflows, outflows, {M.format("inflows - outflows")} AS net_flow,
  {M.format("sum(inflows - outflows) OVER (PARTITION BY entity_id ORDER BY month)")} AS cumulative_flow
FROM m"""

_SEASONAL = f"""s AS (
  SELECT entity_id, CAST(month(transaction_date) AS INTEGER) AS month,
    {M.format(f"coalesce(sum({IN_}), 0)")} AS inflow, {M.format(f"coalesce(sum({OUT_}), 0)")} AS outflow
  FROM win GROUP BY ALL),
si AS (
  SELECT entity_id, month, inflow, outflow, {M.format("inflow - outflow")} AS net,
    CAST(sum(inflow - outflow) OVER (PARTITION BY entity_id) AS DOUBLE) / count(*) OVER (PARTITION BY entity_id) AS mean_net
  FROM s)"""

SEASONAL_INDEX_SQL = f"""WITH {VALID}, {window(730)}, {_SEASONAL}
SELECT entity_id, month, inflow, outflow, net,
  CASE WHEN mean_net = 0 THEN 1.0 ELSE CAST(net AS DOUBLE) / mean_net END AS seasonal_index
FROM si"""

SEASONAL_EXTREMES_SQL = f"""WITH {VALID}, {window(730)}, {_SEASONAL}
SELECT entity_id, CAST(arg_max(month, (net, -month)) AS INTEGER) AS best_month,
  CAST(arg_min(month, (net, month)) AS INTEGER) AS worst_month, {M.format("max(net) - min(net)")} AS amplitude
FROM si GROUP BY entity_id"""

WEEKDAY_PATTERN_SQL = f"""WITH {VALID}, {window(730)}
SELECT entity_id, dayname(transaction_date) AS day_of_week, transaction_type, {M.format("sum(amount)")} AS total,
  count(*) AS count
FROM win GROUP BY ALL"""

_DAILY_CUM = f"""dc AS (
  SELECT entity_id, date, net,
    {M.format("sum(net) OVER (PARTITION BY entity_id ORDER BY date)")} AS cumulative_net,
    CAST(row_number() OVER (PARTITION BY entity_id ORDER BY date) - 1 AS INTEGER) AS day_index
  FROM (SELECT entity_id, transaction_date AS date,
          {M.format(f"coalesce(sum({IN_}), 0) - coalesce(sum({OUT_}), 0)")} AS net
        FROM win GROUP BY ALL))"""

DAILY_CUMULATIVE_SQL = f"""WITH {VALID}, {window(730)}, {_DAILY_CUM}
SELECT * FROM dc"""

TREND_REGRESSION_SQL = f"""WITH {VALID}, {window(730)}, {_DAILY_CUM},
t AS (
  SELECT entity_id, count(*) AS n,
    regr_slope(CAST(cumulative_net AS DOUBLE), CAST(day_index AS DOUBLE)) AS slope,
    var_pop(CAST(cumulative_net AS DOUBLE)) AS vy,
    corr(CAST(cumulative_net AS DOUBLE), CAST(day_index AS DOUBLE)) AS r,
    CAST(sum(net) AS DOUBLE) / count(*) AS avg_daily_net,
    stddev_samp(CAST(net AS DOUBLE)) AS net_flow_volatility
  FROM dc GROUP BY entity_id)
SELECT entity_id, CASE WHEN n > 1 THEN slope END AS trend_slope,
  CASE WHEN n <= 1 THEN NULL WHEN vy = 0 THEN 1.0 ELSE r * r END AS r_squared,
  CASE WHEN n <= 1 OR abs(slope) < 100 THEN 'stable' WHEN slope > 0 THEN 'improving' ELSE 'declining' END
    AS trend_direction,
  avg_daily_net, net_flow_volatility
FROM t"""

RECENT_VS_HISTORICAL_SQL = f"""WITH {VALID}, {window(730)}, {_DAILY_CUM},
r AS (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY date DESC) AS back FROM dc),
a AS (SELECT entity_id, count(*) AS n,
    CAST(sum(net) FILTER (WHERE back <= 30) AS DOUBLE) / count(*) FILTER (WHERE back <= 30) AS recent,
    CAST(sum(net) FILTER (WHERE back > 30) AS DOUBLE) / nullif(count(*) FILTER (WHERE back > 30), 0) AS hist
  FROM r GROUP BY entity_id)
SELECT entity_id, CASE WHEN n <= 30 OR hist = 0 THEN 0.0 ELSE 100.0 * (recent - hist) / abs(hist) END
  AS recent_vs_historical_pct
FROM a"""

_STATS = """SELECT {keys}, CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS count,
    {mean} AS mean,
    CAST(stddev_samp(CAST(amount AS DOUBLE)) AS DECIMAL(18,2)) AS std
  FROM {src} GROUP BY ALL"""


def _stats(keys: str, src: str, score: str) -> str:
    inner = _STATS.format(keys=keys, src=src, mean=mean_r2("sum(amount)", "count(*)"))
    return f"""SELECT *, CASE WHEN std IS NULL THEN NULL
    ELSE 1.0 / (1.0 + CAST(std AS DOUBLE) / CASE WHEN mean = 0 THEN 1.0 ELSE CAST(mean AS DOUBLE) END) END AS {score}
  FROM ({inner})"""


CATEGORY_STATS_SQL = f"""WITH {VALID}, {window(730)}
{_stats("entity_id, category, transaction_type", "win", "reliability_score")}"""

_TOP_CATEGORIES = f"""WITH {VALID}, {window(730)}, cs AS ({_stats("entity_id, category, transaction_type", "win", "reliability_score")}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY entity_id ORDER BY total DESC, category) AS INTEGER) AS rank
      FROM cs WHERE transaction_type = '{{direction}}')
SELECT entity_id, rank, category, total, count, mean FROM r WHERE rank <= 5"""

TOP_INFLOW_CATEGORIES_SQL = _TOP_CATEGORIES.replace("{direction}", "inflow")
TOP_OUTFLOW_CATEGORIES_SQL = _TOP_CATEGORIES.replace("{direction}", "outflow")

MOST_RELIABLE_CATEGORIES_SQL = f"""WITH {VALID}, {window(730)}, cs AS ({_stats("entity_id, category, transaction_type", "win", "reliability_score")}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY entity_id
        ORDER BY reliability_score DESC, category, transaction_type) AS INTEGER) AS rank
      FROM cs WHERE reliability_score IS NOT NULL)
SELECT entity_id, rank, category, transaction_type, reliability_score, total FROM r WHERE rank <= 10"""

CATEGORY_BREAKDOWN_SQL = f"""WITH {VALID}, {window(90)},
g AS (SELECT entity_id, category, transaction_type, {M.format("sum(amount)")} AS total FROM win GROUP BY ALL)
SELECT *, 100.0 * CAST(total AS DOUBLE)
  / nullif(CAST(sum(total) OVER (PARTITION BY entity_id, transaction_type) AS DOUBLE), 0) AS share_pct
FROM g"""

RECURRING_STATS_SQL = f"""WITH {VALID}, {window(730)},
rec AS (SELECT * FROM win WHERE is_recurring AND recurrence_pattern IS NOT NULL)
{_stats("entity_id, recurrence_pattern, transaction_type", "rec", "predictability_score")}"""

RECURRING_TOTALS_SQL = f"""WITH {VALID}, {window(730)}
SELECT entity_id, bool_or(is_recurring) AS has_recurring,
  {M.format(f"coalesce(sum(CASE WHEN is_recurring THEN {IN_} END), 0)")} AS recurring_inflow,
  {M.format(f"coalesce(sum(CASE WHEN is_recurring THEN {OUT_} END), 0)")} AS recurring_outflow,
  100.0 * count(*) FILTER (WHERE is_recurring) / count(*) AS recurring_pct
FROM win GROUP BY entity_id"""

_WEEKLY = f"""wk AS (
  SELECT entity_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
    {M.format(f"coalesce(sum({IN_}), 0)")} AS inflow, {M.format(f"coalesce(sum({OUT_}), 0)")} AS outflow,
    {M.format(f"coalesce(sum({IN_}), 0) - coalesce(sum({OUT_}), 0)")} AS net
  FROM win GROUP BY ALL)"""

WEEKLY_FLOWS_SQL = f"""WITH {VALID}, {window(730)}, {_WEEKLY}
SELECT * FROM wk"""

WEEKLY_VOLATILITY_SQL = f"""WITH {VALID}, {window(730)}, {_WEEKLY},
a AS (SELECT entity_id, stddev_samp(CAST(net AS DOUBLE)) AS weekly_volatility,
    CAST(sum(net) AS DOUBLE) / count(*) AS mean_net, min(net) AS min_weekly_net, max(net) AS max_weekly_net,
    CAST(count(*) FILTER (WHERE net < 0) AS BIGINT) AS negative_weeks,
    CAST(count(*) FILTER (WHERE net > 0) AS BIGINT) AS positive_weeks, count(*) AS total_weeks
  FROM wk GROUP BY entity_id),
c AS (SELECT *, CASE WHEN weekly_volatility IS NULL OR mean_net = 0 THEN NULL
    ELSE weekly_volatility / abs(mean_net) END AS coefficient_of_variation FROM a)
SELECT entity_id, weekly_volatility, coefficient_of_variation, min_weekly_net, max_weekly_net,
  {M.format("max_weekly_net - min_weekly_net")} AS net_range, negative_weeks, positive_weeks, total_weeks,
  CASE WHEN coefficient_of_variation < 0.5 THEN 'Low' WHEN coefficient_of_variation < 1 THEN 'Medium'
       ELSE 'High' END AS risk_level
FROM c"""
