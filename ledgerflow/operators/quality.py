"""Data-quality rules of the raw ledger tables: NOT NULL, allowed values and per-ledger uniqueness.

Counts are over raw rows, before defaults or de-duplication. Each table is scanned once for all its NOT
NULL and enum counts (one partial aggregation, turned into rows with ``explode``); each uniqueness rule is
one group-by on (ledger, value).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.schemas import ENUMS, NOT_NULL_RULES, UNIQUE_RULES


def ledger_violations(raw: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table, rule and column with the number of rows breaking it (0 when none)."""
    parts = []
    for table, frame in raw.items():
        checks = [("not_null", c, F.count_if(F.col(c).isNull())) for c in NOT_NULL_RULES.get(table, ())]
        for col, allowed in ENUMS.get(table, {}).items():
            checks.append(("enum", col, F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))))
        if checks:
            agg = frame.agg(*[c.alias(f"_v{i}") for i, (_, _, c) in enumerate(checks)])
            rows = F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"_v{i}").cast("bigint").alias("violations"))
                    for i, (rule, col, _) in enumerate(checks)
                ]
            )
            parts.append(
                agg.select(F.explode(rows).alias("_r")).select(
                    F.lit(table).alias("table_name"), "_r.rule", "_r.column_name", "_r.violations"
                )
            )
        for col in UNIQUE_RULES.get(table, ()):
            counts = frame.where(F.col(col).isNotNull()).groupBy("entity_id", col).agg(F.count(F.lit(1)).alias("_n"))
            dup = counts.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("violations"))
            parts.append(
                dup.select(
                    F.lit(table).alias("table_name"), F.lit("unique").alias("rule"), F.lit(col).alias("column_name"), "violations"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
