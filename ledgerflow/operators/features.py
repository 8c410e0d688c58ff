"""Model features on each ledger's dense daily series: calendar, lags, trailing means and spreads.

The dense series has one row per ledger and calendar day, so a lag of ``k`` rows is the value ``k`` days
earlier. All lag and rolling columns share one window specification (partitioned by ``entity_id``,
ordered by ``date``), so Spark computes them in a single Window operator over at most a year of rows per
ledger. Trailing windows end the day before the row's date, so that the same-day target never leaks into
its own features.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import CALENDAR_FEATURES, calendar_columns

LAGS = (1, 2, 3, 7, 14, 30)
MEAN_WINDOWS = (7, 14, 30)
STD_WINDOW = 7
SERIES = (("inflow", "inflow"), ("outflow", "outflow"), ("net", "net_flow"))

LAG_FEATURES = tuple(f"{name}_lag_{k}" for k in LAGS for _, name in SERIES)
MEAN_FEATURES = tuple(f"{name}_ma_{w}" for w in MEAN_WINDOWS for _, name in SERIES)
STD_FEATURES = ("inflow_volatility_7d", "outflow_volatility_7d")
FEATURES = CALENDAR_FEATURES + LAG_FEATURES + MEAN_FEATURES + STD_FEATURES
NON_NET_FEATURES = tuple(f for f in FEATURES if not f.startswith("net_flow_"))


def _order() -> Window:
    return Window.partitionBy("entity_id").orderBy("date")


def _trailing(w: int, compat: bool = False) -> Window:
    """The ``w`` rows before the current one; ``compat`` ends the frame at the current row instead, the
    legacy frame, which lets the same-day target leak into its features."""
    return _order().rowsBetween(1 - w, 0) if compat else _order().rowsBetween(-w, -1)


def lag_columns() -> list[Column]:
    return [F.lag(src, k).over(_order()).alias(f"{name}_lag_{k}") for k in LAGS for src, name in SERIES]


def mean_columns(compat: bool = False) -> list[Column]:
    cols = []
    for w in MEAN_WINDOWS:
        frame = _trailing(w, compat)
        full = F.count(F.lit(1)).over(frame) == w
        for src, name in SERIES:
            mean = F.sum(src).over(frame).cast("double") / F.lit(float(w))
            cols.append(F.when(full, mean).alias(f"{name}_ma_{w}"))
    return cols


def std_columns(compat: bool = False) -> list[Column]:
    w = _trailing(STD_WINDOW, compat)
    full = F.count(F.lit(1)).over(w) == STD_WINDOW
    return [
        F.when(full, F.stddev_samp(F.col(src).cast("double")).over(w)).alias(f"{src}_volatility_7d")
        for src in ("inflow", "outflow")
    ]


def calendar_features(dense: DataFrame) -> DataFrame:
    return dense.select("entity_id", "date", *calendar_columns("date"))


def lag_features(dense: DataFrame) -> DataFrame:
    return dense.select("entity_id", "date", *lag_columns())


def rolling_mean_features(dense: DataFrame, compat: bool = False) -> DataFrame:
    return dense.select("entity_id", "date", *mean_columns(compat))


def rolling_std_features(dense: DataFrame, compat: bool = False) -> DataFrame:
    return dense.select("entity_id", "date", *std_columns(compat))


def feature_matrix(dense: DataFrame, compat: bool = False) -> DataFrame:
    """The 34 features and the same-day net as target; days with an incomplete feature are dropped (the
    first 30 of each ledger either way, since the 30-day lag needs 30 earlier days)."""
    wide = dense.select(
        "entity_id",
        "date",
        *calendar_columns("date"),
        *lag_columns(),
        *mean_columns(compat),
        *std_columns(compat),
        F.col("net").alias("target"),
    )
    complete = F.lit(True)
    for name in FEATURES:
        complete = complete & F.col(name).isNotNull()
    return wide.where(complete)


def with_split(fm: DataFrame, train_share: float = 0.8, min_rows: int = 10) -> DataFrame:
    """Label each ledger's first ``floor(train_share·n)`` rows 'train' and the rest 'validation';
    ledgers with fewer than ``min_rows`` feature rows are left out."""
    whole = Window.partitionBy("entity_id")
    n = F.count(F.lit(1)).over(whole)
    rn = F.row_number().over(_order())
    labelled = fm.withColumn("_n", n).withColumn("_rn", rn).where(F.col("_n") >= min_rows)
    split = F.when(F.col("_rn") <= F.floor(F.col("_n") * F.lit(train_share)), "train").otherwise("validation")
    return labelled.withColumn("split", split).drop("_n", "_rn")


def train_test_split(fm: DataFrame) -> DataFrame:
    return with_split(fm).select("entity_id", "date", "split")


def feature_array() -> Column:
    """The 34 features, in order, as one array of doubles."""
    return F.array(*[F.col(name).cast("double") for name in FEATURES])


def scaling_stats(split_fm: DataFrame) -> DataFrame:
    """Per ledger: training-row mean and population std of every feature, as two arrays.

    One MLlib ``Summarizer`` aggregate computes the mean and variance vectors of all 34 features per
    ledger (partial-then-final, like any aggregate); the sample variance is turned into the population
    one with the ledger's training row count.
    """
    train = split_fm.where(F.col("split") == "train").select("entity_id", array_to_vector(feature_array()).alias("_v"))
    summary = Summarizer.metrics("mean", "variance", "count").summary(F.col("_v"))
    s = train.groupBy("entity_id").agg(summary.alias("_s"))
    n = F.col("_s.count").cast("double")
    return s.select(
        "entity_id",
        vector_to_array(F.col("_s.mean")).alias("_mean"),
        F.transform(vector_to_array(F.col("_s.variance")), lambda v: F.sqrt(v * (n - 1) / n)).alias("_sd"),
    )


def scaled_array(values: Column, mean: Column, sd: Column) -> Column:
    """Element-wise z-scores; a feature whose training std is 0 is only centred."""
    centred = F.zip_with(values, mean, lambda x, m: x - m)
    return F.zip_with(centred, sd, lambda c, s: F.when(s == 0, c).otherwise(c / s))


def apply_scaling(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Replace the named features of ``rows`` by one array ``scaled`` of their per-ledger z-scores."""
    keep = [c for c in rows.columns if c not in FEATURES]
    j = rows.select(*keep, feature_array().alias("_x")).join(stats, "entity_id")
    return j.select(*keep, scaled_array(F.col("_x"), F.col("_mean"), F.col("_sd")).alias("scaled"))


def scaled_wide(split_fm: DataFrame) -> DataFrame:
    """Split feature rows with the per-ledger z-scores of all 34 features in one array and a double target."""
    rows = split_fm.select("entity_id", "date", "split", *FEATURES, F.col("target").cast("double").alias("target"))
    return apply_scaling(rows, scaling_stats(split_fm))


def scaled_features(split_fm: DataFrame) -> DataFrame:
    """Long form of the scaled matrix: one row per ledger, date and feature."""
    names = F.array(*[F.lit(n) for n in FEATURES])
    return scaled_wide(split_fm).select("entity_id", "date", F.posexplode("scaled").alias("_i", "value")).select(
        "entity_id", "date", F.element_at(names, F.col("_i") + 1).alias("feature"), "value"
    )
