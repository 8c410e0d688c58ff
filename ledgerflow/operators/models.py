"""Pooled cash-flow models: one least-squares and one random-forest regression over all eligible ledgers.

Features are z-scored per ledger with that ledger's training rows (:mod:`ledgerflow.operators.features`),
so ledgers of very different size share one model without the largest dominating its scale. Each model is
fitted once per call by MLlib, which distributes the passes over the training rows; nothing loops over
ledgers. The least-squares model leaves out the nine ``net_flow_*`` features, which equal inflow minus
outflow and would make the normal equations singular.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from ledgerflow.functions.calendar import CALENDAR_FEATURES, calendar_columns
from ledgerflow.functions.money import r2
from ledgerflow.operators import features as FE
from ledgerflow.operators.forecast import forecast_cumulative, horizon_confidence, net_flow_split

#: Each model with the column of its predictions.
PREDICTIONS = {"linear_regression": "linear_prediction", "random_forest": "forest_prediction", "ensemble": "ensemble_prediction"}
MODELS = tuple(PREDICTIONS)

#: A forest is trained by up to so many tasks, or by more if each then has so many rows.
FOREST_TASKS = 8
FOREST_TASK_ROWS = 20_000

LINEAR_VECTOR = "_linear_features"
FOREST_VECTOR = "_forest_features"


@dataclass
class PooledModels:
    """Fitted models, with the scaled training/validation rows they were fitted on."""

    linear: object
    forest: object
    scaled: DataFrame


NON_NET_POSITIONS = tuple(FE.FEATURES.index(f) for f in FE.NON_NET_FEATURES)


def _assemble(df: DataFrame) -> DataFrame:
    """Model vectors from the scaled feature array: all 34 for the forest, the 25 non-net ones for the
    least-squares model."""
    linear = array_to_vector(F.array(*[F.col("scaled")[i] for i in NON_NET_POSITIONS]))
    return df.withColumn(LINEAR_VECTOR, linear).withColumn(FOREST_VECTOR, array_to_vector(F.col("scaled")))


def fit_models(
    split_fm: DataFrame,
    seed: int = 42,
    num_trees: int = 100,
    max_depth: int = 5,
    linear: bool = True,
    forest: bool = True,
    min_rows_per_leaf: int = 5,
) -> PooledModels:
    """Fit the models on the training rows of all eligible ledgers (one pooled fit each)."""
    scaled = _assemble(FE.scaled_wide(split_fm)).persist(StorageLevel.MEMORY_AND_DISK)
    train = scaled.where(F.col("split") == "train")
    return PooledModels(
        linear=_fit_linear(train) if linear else None,
        forest=_fit_forest(train, seed, num_trees, max_depth, min_rows_per_leaf) if forest else None,
        scaled=scaled,
    )


def _fit_linear(train: DataFrame):
    return LinearRegression(
        featuresCol=LINEAR_VECTOR,
        labelCol="target",
        predictionCol="linear_prediction",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
    ).fit(train)


def _fit_forest(train: DataFrame, seed: int, num_trees: int, max_depth: int, min_rows_per_leaf: int):
    """100 trees over all 34 features. Shallow trees with a few rows per leaf generalise best on a year of
    daily rows per ledger (deeper ones fit the noise of single days); both are arguments.

    Every task shuffles statistics of all nodes, tens of megabytes however few its rows, so their number follows the rows.
    """
    train = train.coalesce(max(FOREST_TASKS, train.count() // FOREST_TASK_ROWS))
    return RandomForestRegressor(
        featuresCol=FOREST_VECTOR,
        labelCol="target",
        predictionCol="forest_prediction",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="all",
        minInstancesPerNode=min_rows_per_leaf,
        seed=seed,
        # Node statistics gathered per task and pass; small enough for many concurrent tasks per executor.
        maxMemoryInMB=64,
    ).fit(train)


def _score(models: PooledModels, df: DataFrame) -> DataFrame:
    out = df
    for m in (models.linear, models.forest):
        if m is not None:
            out = m.transform(out)
    if models.linear is not None and models.forest is not None:
        out = out.withColumn(
            "ensemble_prediction", (F.col("linear_prediction") + F.col("forest_prediction")) / F.lit(2.0)
        )
    return out


def ensemble_prediction(models: PooledModels) -> DataFrame:
    """For every validation row: actual net, both models' predictions and their mean."""
    val = models.scaled.where(F.col("split") == "validation")
    return _score(models, val).select(
        "entity_id",
        "date",
        F.col("target").alias("actual"),
        "linear_prediction",
        "forest_prediction",
        "ensemble_prediction",
    )


def _validation(models: PooledModels, col: str) -> DataFrame:
    val = models.scaled.where(F.col("split") == "validation")
    return _score(models, val).select("entity_id", "date", F.col("target").alias("actual"), F.col(col).alias("prediction"))


def linear_model(models: PooledModels) -> DataFrame:
    """Validation rows with the pooled least-squares prediction."""
    return _validation(models, "linear_prediction")


def forest_model(models: PooledModels) -> DataFrame:
    """Validation rows with the pooled random-forest prediction."""
    return _validation(models, "forest_prediction")


def model_metrics(models: PooledModels) -> DataFrame:
    """Validation MAE and RMSE of the three models, with training and validation row counts.

    One aggregation: validation rows carry their three predictions, training rows only count.
    """
    train = models.scaled.where(F.col("split") == "train").select(
        F.lit(True).alias("_train"),
        F.lit(None).cast("double").alias("actual"),
        *[F.lit(None).cast("double").alias(c) for c in ("linear_prediction", "forest_prediction", "ensemble_prediction")],
    )
    val = ensemble_prediction(models).select(
        F.lit(False).alias("_train"), "actual", "linear_prediction", "forest_prediction", "ensemble_prediction"
    )
    rows = val.unionByName(train)
    long = rows.select(
        "_train",
        "actual",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("model"), F.col(col).alias("prediction"))
                    for name, col in zip(MODELS, ("linear_prediction", "forest_prediction", "ensemble_prediction"))
                ]
            )
        ).alias("_m"),
    )
    err = F.col("actual") - F.col("_m.prediction")
    return long.groupBy(F.col("_m.model").alias("model")).agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count_if(F.col("_train")).cast("bigint").alias("n_train"),
        F.count_if(~F.col("_train")).cast("bigint").alias("n_validation"),
    )


def best_model(metrics: DataFrame) -> DataFrame:
    """The model with the lowest MAE; ties go to linear, then forest, then ensemble."""
    order = F.when(F.col("model") == "linear_regression", 0).when(F.col("model") == "random_forest", 1).otherwise(2)
    return metrics.agg(
        F.min_by("model", F.struct("mae", order)).alias("best_model"), F.min("mae").alias("mae")
    )


def feature_importance(spark: SparkSession, models: PooledModels) -> DataFrame:
    """The forest's impurity importance per feature; the model holds one value per feature."""
    values = models.forest.featureImportances.toArray().tolist()
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(list(zip(FE.FEATURES, [float(v) for v in values])), schema)


def target_scale(split_fm: DataFrame) -> DataFrame:
    """Per ledger, the mean and population standard deviation of its daily net over the training rows."""
    net = F.col("target").cast("double")
    train = split_fm.where(F.col("split") == "train")
    return train.groupBy("entity_id").agg(F.avg(net).alias("target_mean"), F.stddev_pop(net).alias("target_sd"))


def standardise_target(split_fm: DataFrame, scale: DataFrame) -> DataFrame:
    """The feature rows with each ledger's target as a z-score, or 0 where its daily net never changes."""
    z = F.coalesce(F.try_divide(F.col("target").cast("double") - F.col("target_mean"), F.col("target_sd")), F.lit(0.0))
    return split_fm.join(scale, "entity_id").withColumn("target", z).select(*split_fm.columns)


def restore_target(scored: DataFrame, scale: DataFrame) -> DataFrame:
    """Predicted z-scores (and actual ones, if there) back in each ledger's money."""
    joined = scored.join(scale, "entity_id")
    for name in {"actual", *PREDICTIONS.values()} & set(scored.columns):
        joined = joined.withColumn(name, F.col("target_mean") + F.col("target_sd") * F.col(name))
    return joined.select(*scored.columns)


def ledger_errors(validation: DataFrame) -> DataFrame:
    """Mean absolute and root mean squared error per ledger and model, from the rows of :func:`ensemble_prediction`."""
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("model"), (F.col(column) - F.col("actual")).alias("error")) for name, column in PREDICTIONS.items()]))
    errors = validation.select("entity_id", each.alias("m")).groupBy("entity_id", "m.model")
    return errors.agg(F.avg(F.abs("m.error")).alias("mae"), F.sqrt(F.avg(F.col("m.error") * F.col("m.error"))).alias("rmse"), F.count(F.lit(1)).alias("n_validation"))


def score_days(split_fm: DataFrame, models: PooledModels, days: Column) -> DataFrame:
    """All models' predictions for the dates ``days`` of each eligible ledger, from its last feature row.

    Only the calendar features change with the date; lags and trailing means stay those of the last day, so every day is
    scored in parallel. ``days`` is an array of dates and may use the ledger's last ``date``. ``_i`` numbers the days from 0.
    """
    last = split_fm.groupBy("entity_id").agg(F.max("date").alias("_last"))
    base = split_fm.join(last, "entity_id").where(F.col("date") == F.col("_last")).drop("_last", "target", "split", *CALENDAR_FEATURES)
    future = base.select("*", F.posexplode(days).alias("_i", "_day")).withColumn("date", F.col("_day")).drop("_day")
    future = future.select("*", *calendar_columns("date"))
    return _score(models, _assemble(FE.apply_scaling(future, FE.scaling_stats(split_fm))))


def forecast_rows(
    split_fm: DataFrame, models: PooledModels, model: str = "ensemble", days: int = 90, compat: bool = False, scale: DataFrame | None = None
) -> DataFrame:
    """Score the ``days`` days after each eligible ledger's last day with its last feature row.

    Predictions are rounded to cents, split into inflow and outflow, and followed by the running cash from 0 and a decaying
    confidence. With a ``scale`` (:func:`target_scale`), the models predict z-scores, which are turned back into money.
    """
    if model not in MODELS:
        raise ValueError(f"unknown model {model!r}; expected one of {', '.join(MODELS)}")
    scored = score_days(split_fm, models, F.sequence(F.date_add("date", 1), F.date_add("date", days)))
    if scale is not None:
        scored = restore_target(scored, scale)
    fc = scored.select(
        "entity_id",
        "date",
        r2(F.col(PREDICTIONS[model])).alias("predicted_net_flow"),
        horizon_confidence(F.col("_i"), days).alias("confidence"),
    )
    fc = forecast_cumulative(net_flow_split(fc, compat=compat))
    return fc.select(
        "entity_id",
        "date",
        "predicted_inflow",
        "predicted_outflow",
        "predicted_net_flow",
        "cumulative_net_flow",
        "confidence",
        F.lit(model).alias("model_used"),
    )
