"""Expected-result SQL (DuckDB dialect) for the feature operators; ``:as_of`` is the statement date."""

from __future__ import annotations

from ledgerflow.operators.features import FEATURES, LAGS, MEAN_WINDOWS, SERIES
from ledgerflow.operators.history_sql import DAILY_FLOWS_DENSE_SQL

# The dense daily series as a CTE named ``dense`` (the nested query keeps its own CTEs).
DENSE = f"dense AS ({DAILY_FLOWS_DENSE_SQL})"

W = "PARTITION BY entity_id ORDER BY date"

CALENDAR = """CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
  CAST(quarter(date) AS INTEGER) AS quarter, CASE WHEN day(date) > 25 THEN 1 ELSE 0 END AS is_month_end,
  CASE WHEN day(date) > 25 AND month(date) % 3 = 0 THEN 1 ELSE 0 END AS is_quarter_end"""

LAG_COLUMNS = ",\n  ".join(f"lag({src}, {k}) OVER ({W}) AS {name}_lag_{k}" for k in LAGS for src, name in SERIES)

MEAN_COLUMNS = ",\n  ".join(
    f"CASE WHEN count(*) OVER ({W} ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) = {w} "
    f"THEN CAST(sum({src}) OVER ({W} ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) AS DOUBLE) / {w} END AS {name}_ma_{w}"
    for w in MEAN_WINDOWS
    for src, name in SERIES
)

STD_COLUMNS = ",\n  ".join(
    f"CASE WHEN count(*) OVER ({W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7 "
    f"THEN stddev_samp(CAST({src} AS DOUBLE)) OVER ({W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS {src}_volatility_7d"
    for src in ("inflow", "outflow")
)

CALENDAR_FEATURES_SQL = f"""WITH {DENSE}
SELECT entity_id, date, {CALENDAR} FROM dense"""

LAG_FEATURES_SQL = f"""WITH {DENSE}
SELECT entity_id, date, {LAG_COLUMNS} FROM dense"""

ROLLING_MEAN_FEATURES_SQL = f"""WITH {DENSE}
SELECT entity_id, date, {MEAN_COLUMNS} FROM dense"""

ROLLING_STD_FEATURES_SQL = f"""WITH {DENSE}
SELECT entity_id, date, {STD_COLUMNS} FROM dense"""

_COMPLETE = " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)

_FM = f"""{DENSE},
wide AS (SELECT entity_id, date, {CALENDAR}, {LAG_COLUMNS}, {MEAN_COLUMNS}, {STD_COLUMNS}, net AS target FROM dense),
fm AS (SELECT * FROM wide WHERE {_COMPLETE})"""

FEATURE_MATRIX_SQL = f"""WITH {_FM}
SELECT * FROM fm"""

_SPLIT = f"""{_FM},
sp AS (SELECT *, count(*) OVER (PARTITION BY entity_id) AS n, row_number() OVER ({W}) AS rn FROM fm),
labelled AS (SELECT * EXCLUDE (n, rn), CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'validation' END AS split
  FROM sp WHERE n >= 10)"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {_SPLIT}
SELECT entity_id, date, split FROM labelled"""

_SCALED_COLUMNS = ",\n  ".join(
    f"""CASE WHEN stddev_pop(CASE WHEN split = 'train' THEN CAST({f} AS DOUBLE) END) OVER (PARTITION BY entity_id) = 0
    THEN CAST({f} AS DOUBLE) - avg(CASE WHEN split = 'train' THEN CAST({f} AS DOUBLE) END) OVER (PARTITION BY entity_id)
    ELSE (CAST({f} AS DOUBLE) - avg(CASE WHEN split = 'train' THEN CAST({f} AS DOUBLE) END) OVER (PARTITION BY entity_id))
      / stddev_pop(CASE WHEN split = 'train' THEN CAST({f} AS DOUBLE) END) OVER (PARTITION BY entity_id) END AS {f}"""
    for f in FEATURES
)

SCALED_FEATURES_SQL = f"""WITH {_SPLIT},
scaled AS (SELECT entity_id, date, {_SCALED_COLUMNS} FROM labelled)
SELECT entity_id, date, feature, value FROM scaled UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURES)}))"""
