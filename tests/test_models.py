"""Pooled models: least squares against NumPy, a planted signal for the forest, metric laws, and the
seeded noise of the seasonal forecast."""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import features as FE
from ledgerflow.operators import models as MO
from ledgerflow.plans import jobs

from .conftest import data_root

AS_OF = _dt.date(2024, 12, 31)


@pytest.fixture(scope="module")
def split_fm(spark):
    return jobs._split_fm(spark, f"{data_root()}/sf0.01", AS_OF).checkpoint()


def test_linear_model_equals_least_squares(spark, split_fm):
    models = MO.fit_models(split_fm, forest=False)
    scaled = FE.scaled_wide(split_fm).toPandas()
    train, val = scaled[scaled.split == "train"], scaled[scaled.split == "validation"]
    positions = [FE.FEATURES.index(f) for f in FE.NON_NET_FEATURES]

    def design(frame):
        values = np.array(frame["scaled"].tolist(), dtype=float)[:, positions]
        return np.column_stack([np.ones(len(frame)), values])

    beta, *_ = np.linalg.lstsq(design(train), train["target"].to_numpy(float), rcond=None)
    expected = design(val) @ beta
    got = MO.linear_model(models).toPandas().merge(val[["entity_id", "date"]].assign(expected=expected), on=["entity_id", "date"])
    assert len(got) == len(val)
    np.testing.assert_allclose(got["prediction"], got["expected"], rtol=1e-6, atol=1e-4 * np.abs(expected).max())


def test_metrics_laws_and_best_model(spark, split_fm):
    models = MO.fit_models(split_fm, num_trees=20)
    metrics = {r["model"]: r for r in MO.model_metrics(models).collect()}
    assert set(metrics) == set(MO.MODELS)
    for r in metrics.values():
        assert r["rmse"] >= r["mae"]
    lin, rf, ens = (metrics[m] for m in MO.MODELS)
    assert ens["mae"] <= (lin["mae"] + rf["mae"]) / 2 + 1e-9
    assert ens["rmse"] <= (lin["rmse"] + rf["rmse"]) / 2 + 1e-9
    assert lin["n_train"] + lin["n_validation"] == split_fm.count()
    best = MO.best_model(MO.model_metrics(models)).first()
    assert best["mae"] == min(r["mae"] for r in metrics.values())
    preds = MO.ensemble_prediction(models)
    assert preds.where(F.abs(F.col("ensemble_prediction") - (F.col("linear_prediction") + F.col("forest_prediction")) / 2) > 1e-9).count() == 0


def test_few_rows_train_the_forest_in_few_tasks(spark):
    values = F.array(*[F.rand(i) for i in range(3)])
    rows = spark.range(600).select(array_to_vector(values).alias(MO.FOREST_VECTOR), F.rand(9).alias("target")).repartition(30).checkpoint()
    sc = spark.sparkContext
    sc.setJobGroup("forest", "forest")
    MO._fit_forest(rows, seed=1, num_trees=5, max_depth=3, min_rows_per_leaf=5)
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("forest") for s in tracker.getJobInfo(j).stageIds]
    # Only the count of the rows reads all parts.
    assert len(stages) > 3 and sum(s is not None and s.numCompletedTasks > MO.FOREST_TASKS for s in stages) == 1


def test_forest_learns_a_planted_signal(spark):
    # Made-up feature rows: the target equals one feature, the others are noise.
    rng = np.random.default_rng(7)
    rows = []
    start = _dt.date(2024, 1, 1)
    for entity in range(3):
        for i in range(200):
            values = rng.normal(size=len(FE.FEATURES)) * 100
            target = float(values[FE.FEATURES.index("outflow_lag_7")])
            split = "train" if i < 160 else "validation"
            rows.append((entity, start + _dt.timedelta(days=i), split, *[float(v) for v in values], target))
    schema = T.StructType(
        [T.StructField("entity_id", T.LongType()), T.StructField("date", T.DateType()), T.StructField("split", T.StringType())]
        + [T.StructField(f, T.DoubleType()) for f in FE.FEATURES]
        + [T.StructField("target", T.DoubleType())]
    )
    fm = spark.createDataFrame(rows, schema)
    models = MO.fit_models(fm, linear=False, num_trees=30)
    preds = MO.forest_model(models).toPandas()
    spread = preds["actual"].std()
    assert np.mean(np.abs(preds["actual"] - preds["prediction"])) < 0.25 * spread
    imp = MO.feature_importance(spark, models).toPandas().sort_values("importance", ascending=False)
    assert imp.iloc[0]["feature"] == "outflow_lag_7"
    assert abs(imp["importance"].sum() - 1) < 1e-9 and (imp["importance"] >= 0).all()
    train_targets = fm.where("split = 'train'").agg(F.min("target"), F.max("target")).first()
    assert preds["prediction"].between(train_targets[0], train_targets[1]).all()


def test_forecast_rows_shape(spark, split_fm):
    models = MO.fit_models(split_fm, num_trees=10)
    fc = MO.forecast_rows(split_fm, models, "ensemble", days=30)
    n_entities = split_fm.select("entity_id").distinct().count()
    assert fc.count() == 30 * n_entities
    assert fc.where(F.col("predicted_inflow") - F.col("predicted_outflow") != F.col("predicted_net_flow")).count() == 0
    last = fc.groupBy("entity_id").agg(F.max_by("cumulative_net_flow", "date").alias("c"), F.sum("predicted_net_flow").alias("s"))
    assert last.where(F.col("c") != F.col("s")).count() == 0
    with pytest.raises(ValueError):
        MO.forecast_rows(split_fm, models, "arima", days=3)


def test_seasonal_noise_is_seeded_and_scaled(spark):
    path = f"{data_root()}/sf0.01"
    days = 300
    noisy = jobs.seasonal_forecast_noisy(spark, path, AS_OF, days=days, seed=11)
    clean = jobs.seasonal_baseline_forecast(spark, path, AS_OF, days=days)
    again = jobs.seasonal_forecast_noisy(spark, path, AS_OF, days=days, seed=11).repartition(5)
    assert sorted(noisy.collect()) == sorted(again.collect())
    sigma = {r["entity_id"]: (r["weekly_volatility"] or 0.0) / 14 for r in jobs.weekly_volatility(spark, path, AS_OF).collect()}
    diff = noisy.alias("n").join(clean.alias("c"), ["entity_id", "date"]).select(
        "entity_id", (F.col("n.predicted_net_flow") - F.col("c.predicted_net_flow")).cast("double").alias("e")
    )
    stats = diff.groupBy("entity_id").agg(F.count("e").alias("n"), F.avg("e").alias("m"), F.stddev_samp("e").alias("s")).collect()
    for r in stats:
        s = sigma[r["entity_id"]]
        if r["n"] >= 100 and s > 0:
            assert abs(r["m"]) <= 4 * s * np.sqrt(2 / r["n"])
            assert abs(r["s"] - s * np.sqrt(2)) <= 0.25 * s * np.sqrt(2)


def test_ensemble_beats_predicting_yesterday(spark, split_fm):
    models = MO.fit_models(split_fm)
    mae = {r["model"]: r["mae"] for r in MO.model_metrics(models).collect()}
    naive = (
        split_fm.where("split = 'validation'")
        .agg(F.avg(F.abs(F.col("target") - F.col("net_flow_lag_1")).cast("double")))
        .first()[0]
    )
    assert mae["ensemble"] <= naive
