"""Writing conformed ledgers and saved forecasts.

Both write through :func:`ledgerflow.sources.tables.publish`: a new version folder made current by a
commit marker, so a job stopped half way leaves the last complete version and a rerun publishes exactly
one copy. A loaded ledger table is written once, its kept and quarantined rows as two partitions of
``load_status``; the load counts are then read back from two narrow columns of what was written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.calendar import as_date
from ledgerflow.sources.conform import with_defaults
from ledgerflow.sources.schemas import ENUMS, LEDGER_TABLES, MONEY, REQUIRED, SCHEMAS
from ledgerflow.sources.tables import append, count_additions, publish, publish_all, read_published, read_table

FORECAST_COLUMNS = (
    "entity_id",
    "forecast_date",
    "forecast_period_start",
    "forecast_period_end",
    "predicted_inflows",
    "predicted_outflows",
    "net_cash_flow",
    "cumulative_cash",
    "confidence_level",
    "model_used",
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("entity_id", T.LongType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("forecast_period_start", T.DateType()),
        T.StructField("forecast_period_end", T.DateType()),
        T.StructField("predicted_inflows", MONEY),
        T.StructField("predicted_outflows", MONEY),
        T.StructField("net_cash_flow", MONEY),
        T.StructField("cumulative_cash", MONEY),
        T.StructField("confidence_level", T.DoubleType()),
        T.StructField("model_used", T.StringType()),
    ]
)

#: Forecast rows carry the number of the save that wrote them; those that the store started from have 0.
SAVE_NO = "save_no"
STORE_SCHEMA = T.StructType([*FORECAST_SCHEMA.fields, T.StructField(SAVE_NO, T.LongType())])

KEPT = "kept"
QUARANTINED = "quarantined"

LOAD_STATS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("repeats_dropped", T.LongType()),
        T.StructField("rows_quarantined", T.LongType()),
        T.StructField("rows_kept", T.LongType()),
    ]
)


# ------------------------------------------------------------------------------------------ forecasts


def saved_forecasts(df: DataFrame) -> DataFrame:
    """A stored forecast table in the saved layout, NULL confidence read as its declared default 0.8."""
    return df.select(
        *[F.coalesce("confidence_level", F.lit(0.8)).alias(c) if c == "confidence_level" else F.col(c) for c in FORECAST_COLUMNS]
    )


def run_as_saved(run: DataFrame, as_of: _dt.date) -> DataFrame:
    """A forecast run (entity_id, date, predicted flows, running net, confidence, model) as saved rows."""
    return run.select(
        "entity_id",
        as_date(as_of).alias("forecast_date"),
        F.col("date").alias("forecast_period_start"),
        F.col("date").alias("forecast_period_end"),
        F.col("predicted_inflow").alias("predicted_inflows"),
        F.col("predicted_outflow").alias("predicted_outflows"),
        F.col("predicted_net_flow").alias("net_cash_flow"),
        F.col("cumulative_net_flow").alias("cumulative_cash"),
        F.col("confidence").alias("confidence_level"),
        "model_used",
    )


def forecast_save(
    spark: SparkSession,
    run: DataFrame,
    as_of: _dt.date,
    root: str,
    initial: DataFrame | None = None,
    name: str = "cash_forecasts",
) -> DataFrame:
    """Save a forecast run under ``root`` and return all saved forecasts.

    The run replaces what its ledgers have saved for ``as_of`` and later, for all models. Only its own rows are written: they are
    added with the next save number, and reading leaves out what a later save replaced (:func:`live_forecasts`). The
    store starts from ``initial`` (a stored forecast table) when nothing was saved yet. Saving a run twice shows one copy.
    """
    if read_published(spark, root, name, STORE_SCHEMA) is None:
        start = saved_forecasts(initial) if initial is not None else spark.createDataFrame([], FORECAST_SCHEMA)
        publish(start.withColumn(SAVE_NO, F.lit(0).cast("bigint")), root, name, partition_by=("forecast_date",))
    number = F.lit(count_additions(spark, root, name) + 1).cast("bigint")
    append(run_as_saved(run, as_of).withColumn(SAVE_NO, number), root, name, partition_by=("forecast_date",))
    return live_forecasts(spark, root, name)


def live_forecasts(spark: SparkSession, root: str, name: str = "cash_forecasts") -> DataFrame | None:
    """The saved forecasts that no later save of the same ledger replaced, or None if nothing was saved."""
    stored = read_published(spark, root, name, STORE_SCHEMA)
    if stored is None:
        return None
    saves = stored.where(F.col(SAVE_NO) > 0).select("entity_id", SAVE_NO, "forecast_date").distinct()
    saves = saves.groupBy("entity_id").agg(F.collect_list(F.struct(F.col(SAVE_NO).alias("number"), F.col("forecast_date").alias("from_date"))).alias("saves"))
    replaced = F.exists("saves", lambda save: (save["number"] > F.col(SAVE_NO)) & (save["from_date"] <= F.col("forecast_date")))
    return stored.join(saves, "entity_id", "left").where(~F.coalesce(replaced, F.lit(False))).select(*FORECAST_COLUMNS)


def saved_run(spark: SparkSession, root: str, run_date: _dt.date, model: str = "ensemble") -> DataFrame | None:
    """One saved forecast run as a daily forecast frame (the layout the forecast operators take)."""
    saved = live_forecasts(spark, root)
    if saved is None:
        return None
    rows = saved.where((F.col("forecast_date") == as_date(run_date)) & (F.col("model_used") == model))
    return rows.select(
        "entity_id",
        F.col("forecast_period_start").alias("date"),
        F.col("predicted_inflows").alias("predicted_inflow"),
        F.col("predicted_outflows").alias("predicted_outflow"),
        F.col("net_cash_flow").alias("predicted_net_flow"),
        F.col("cumulative_cash").alias("cumulative_net_flow"),
        F.col("confidence_level").alias("confidence"),
        "model_used",
    )


# ----------------------------------------------------------------------------------------- ledgers


def broken_rules(table: str) -> Column:
    """Comma-separated rules a conformed row breaks, or NULL when it breaks none."""
    tests = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED[table]]
    for col, allowed in ENUMS.get(table, {}).items():
        tests.append(F.when(F.col(col).isNotNull() & ~F.col(col).isin(*allowed), F.lit(f"enum:{col}")))
    if not tests:
        return F.lit(None).cast("string")
    joined = F.array_join(F.array_compact(F.array(*tests)), ",")
    return F.when(joined == "", F.lit(None).cast("string")).otherwise(joined)


def _tag(raw: DataFrame, table: str) -> DataFrame:
    """Conformed rows of one table with their delivery count, the rules they break and their load status."""
    cols = [f.name for f in SCHEMAS[table].fields]
    if table == "cash_transactions":
        rows = raw.groupBy("id").agg(
            F.count(F.lit(1)).alias("deliveries"), *[F.first(c).alias(c) for c in cols if c != "id"]
        ).select(*cols, "deliveries")
    else:
        rows = raw.withColumn("deliveries", F.lit(1).cast("bigint"))
    rows = with_defaults(rows, table)
    rule = broken_rules(table)
    return rows.select(
        *cols,
        "deliveries",
        rule.alias("broken_rule"),
        F.when(rule.isNull(), F.lit(KEPT)).otherwise(F.lit(QUARANTINED)).alias("load_status"),
    )


def ledger_load(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Load the five raw ledger tables and publish each whole, its kept rows and its quarantined rows (with
    the rules they break) as the two ``load_status`` partitions of one write; return per table the rows
    read, repeated deliveries dropped, rows quarantined and rows kept, counted from what was published."""
    tagged = {table: _tag(read_table(spark, path, table), table) for table in LEDGER_TABLES}
    publish_all(tagged, root, {table: ("load_status",) for table in LEDGER_TABLES})
    stats = []
    for table in LEDGER_TABLES:
        loaded = read_published(spark, root, table)
        stats.append(
            loaded.agg(
                F.lit(table).alias("table_name"),
                F.sum("deliveries").cast("bigint").alias("rows_read"),
                F.sum(F.col("deliveries") - 1).cast("bigint").alias("repeats_dropped"),
                F.count_if(F.col("load_status") == QUARANTINED).cast("bigint").alias("rows_quarantined"),
                F.count_if(F.col("load_status") == KEPT).cast("bigint").alias("rows_kept"),
            )
        )
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out.select(
        "table_name",
        *[F.coalesce(F.col(f.name), F.lit(0)).cast(f.dataType).alias(f.name) for f in LOAD_STATS_SCHEMA.fields[1:]],
    )


def append_transactions(delivered: DataFrame, root: str) -> None:
    """Add delivered transactions to the published transaction table, each id once.

    A repeated delivery keeps its ``created_at``, so ids are looked up only among the published rows of the load times
    that were delivered, however late they come. Adding the same delivery again therefore adds nothing.
    """
    spark, table = delivered.sparkSession, "cash_transactions"
    rows = _tag(delivered, table)
    published = read_published(spark, root, table)
    if published is not None:
        first, last = delivered.agg(F.min("created_at"), F.max("created_at")).first()
        same_times = F.col("created_at").isNull() if first is None else F.col("created_at").isNull() | F.col("created_at").between(first, last)
        rows = rows.join(published.where(same_times).select("id"), "id", "left_anti").select(*rows.columns)
    append(rows, root, table, partition_by=("load_status",))


def ledger_conform(spark: SparkSession, path: str, table: str = "cash_transactions") -> DataFrame:
    """A raw ledger table read with its declared types and with declared defaults for NULLs; nothing is
    dropped, so repeated deliveries and rule-breaking rows are still there."""
    return with_defaults(read_table(spark, path, table), table)


def conformed_rows(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The rows of a raw table that a load keeps: declared defaults applied, each transaction id once,
    rule-breaking rows left out."""
    cols = [f.name for f in SCHEMAS[table].fields]
    raw = read_table(spark, path, table)
    if table == "cash_transactions":
        raw = raw.dropDuplicates(["id"])
    rows = with_defaults(raw, table)
    return rows.where(broken_rules(table).isNull()).select(*cols)


def ledger_overwrite(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace a whole conformed table with ``df`` (all rows kept) and return the table as now published."""
    rows = df.select(
        *df.columns,
        F.lit(1).cast("bigint").alias("deliveries"),
        F.lit(None).cast("string").alias("broken_rule"),
        F.lit(KEPT).alias("load_status"),
    )
    publish(rows, root, name, partition_by=("load_status",))
    return conformed_table(df.sparkSession, root, name)


def conformed_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The kept rows of the current version of ledger table ``name``, if one was published."""
    loaded = read_published(spark, root, name)
    if loaded is None:
        return None
    return loaded.where(F.col("load_status") == KEPT).select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])


def quarantined_rows(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The quarantined rows of the current version of ledger table ``name``, with the rules they break."""
    loaded = read_published(spark, root, name)
    if loaded is None:
        return None
    cols = [F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]
    return loaded.where(F.col("load_status") == QUARANTINED).select(*cols, "broken_rule")
