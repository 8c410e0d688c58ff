"""What-if scenarios: scale a daily forecast's inflows and outflows and follow the running cash.

Scenarios are a short list of (name, inflow factor, outflow factor) given by the caller. Each forecast
row is expanded into one row per scenario by exploding a literal array, so no join is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.money import money, msum, r2

# Default scenarios: name, inflow factor, outflow factor.
DEFAULT_SCENARIOS = (
    ("optimistic", "1.15", "0.95"),
    ("realistic", "1", "1"),
    ("pessimistic", "0.85", "1.10"),
)

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario", T.StringType(), False),
        T.StructField("inflow_factor", T.DecimalType(12, 6), False),
        T.StructField("outflow_factor", T.DecimalType(12, 6), False),
    ]
)


def scenario_table(spark: SparkSession, scenarios: Sequence[tuple[str, object, object]] = DEFAULT_SCENARIOS) -> DataFrame:
    """The scenarios as a small table, e.g. for display."""
    from decimal import Decimal

    rows = [(name, Decimal(str(i)), Decimal(str(o))) for name, i, o in scenarios]
    return spark.createDataFrame(rows, SCENARIO_SCHEMA)


def scenario_forecast(split: DataFrame, scenarios: Sequence[tuple[str, object, object]] = DEFAULT_SCENARIOS) -> DataFrame:
    """Per ledger, scenario and day: scaled inflow and outflow (to cents), net and running net from 0."""
    factor = SCENARIO_SCHEMA["inflow_factor"].dataType
    options = F.array(
        *[
            F.struct(
                F.lit(name).alias("scenario"),
                F.lit(str(i)).cast(factor).alias("inflow_factor"),
                F.lit(str(o)).cast(factor).alias("outflow_factor"),
            )
            for name, i, o in scenarios
        ]
    )
    s = split.select("*", F.explode(options).alias("_s")).select("*", "_s.*").drop("_s")
    s = s.select(
        "entity_id",
        "scenario",
        "date",
        r2(F.col("predicted_inflow") * F.col("inflow_factor")).alias("inflow"),
        r2(F.col("predicted_outflow") * F.col("outflow_factor")).alias("outflow"),
    ).withColumn("net", money(F.col("inflow") - F.col("outflow")))
    w = Window.partitionBy("entity_id", "scenario").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return s.withColumn("cumulative", money(F.sum("net").over(w)))


def scenario_summary(per_day: DataFrame) -> DataFrame:
    """Total net and final cash position per ledger and scenario."""
    return per_day.groupBy("entity_id", "scenario").agg(
        msum("net").alias("total_net_flow"),
        F.max_by("cumulative", "date").alias("final_cash_position"),
    )


def scenario_risk(summary: DataFrame) -> DataFrame:
    """How many scenarios end below zero cash, of all, and a HIGH or LOW risk level."""
    agg = summary.groupBy("entity_id").agg(
        F.count_if(F.col("final_cash_position") < 0).cast("bigint").alias("negative_scenarios"),
        F.count(F.lit(1)).alias("total_scenarios"),
    )
    return agg.withColumn("risk_level", F.when(F.col("negative_scenarios") > 0, "HIGH").otherwise("LOW"))


def scenario_report(summary: DataFrame) -> DataFrame:
    """Scenario summary rows with their ledger's risk figures alongside."""
    return summary.join(scenario_risk(summary), "entity_id").select(
        "entity_id",
        "scenario",
        "total_net_flow",
        "final_cash_position",
        "negative_scenarios",
        "total_scenarios",
        "risk_level",
    )
