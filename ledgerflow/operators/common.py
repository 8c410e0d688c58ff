"""Shared building blocks: top-k per ledger and bucket reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import msum, pct


def top_k(df: DataFrame, k: int, order: Sequence[Column], by: str = "entity_id", name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group in ``order`` and number them from 1.

    ``row_number() <= k`` plans as a WindowGroupLimit, which cuts every group to ``k`` rows on the map side,
    so a ledger with millions of candidates sends only ``k`` rows per task through the shuffle.
    """
    w = Window.partitionBy(by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)


def bucket_report(
    df: DataFrame,
    bucket: Column,
    labels: Sequence[str],
    value: str = "outstanding_amount",
    label_col: str = "bucket",
    with_average: bool = True,
) -> DataFrame:
    """One row per ledger and label, including empty labels as zeros, with amount, count and share.

    A single partial aggregation per ledger carries every label's sum and count, so the shuffle moves one
    small row per ledger and task whatever the ledger's size; ``explode`` then turns it into label rows.
    """
    tagged = df.withColumn("_bucket", bucket)
    aggs = [msum(value).alias("_total")]
    for i, label in enumerate(labels):
        hit = F.col("_bucket") == label
        aggs.append(msum(F.when(hit, F.col(value))).alias(f"_a{i}"))
        aggs.append(F.count_if(hit).cast("bigint").alias(f"_c{i}"))
    per_entity = tagged.groupBy("entity_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("label"), F.col(f"_a{i}").alias("amount"), F.col(f"_c{i}").alias("count"))
            for i, label in enumerate(labels)
        ]
    )
    out = per_entity.select("entity_id", "_total", F.explode(rows).alias("_b")).select(
        "entity_id",
        F.col("_b.label").alias(label_col),
        F.col("_b.amount").alias("amount"),
        F.col("_b.count").alias("count"),
        "_total",
    )
    cols = [
        "entity_id",
        label_col,
        "amount",
        pct(F.col("amount"), F.col("_total")).alias("percentage"),
        "count",
    ]
    if with_average:
        cols.append(
            F.when(F.col("count") > 0, F.col("amount").cast("double") / F.col("count").cast("double"))
            .otherwise(F.lit(0.0))
            .alias("average_amount")
        )
    return out.select(*cols)
