"""Daily flows kept up to date as transactions arrive.

The stream counts each transaction id once and keeps running totals per ledger and day as state, so a batch updates only the days
that it touches, however late its rows are. After each batch the new totals of those days are added to the table; reading
takes the latest totals of each day. The checkpoint holds the state and records which files are done. If a stopped batch
runs again, it adds the same totals again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.history import daily_aggregate
from ledgerflow.sources.conform import transaction_rules
from ledgerflow.sources.tables import append, read_published

TABLE = "daily_flows"
#: Keeps the state on disk, so that it may outgrow the executors' memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_daily_flows(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Start keeping the daily flows of a transaction stream under ``root``; processes what is available, then stops."""
    columns = ["id", "entity_id", "transaction_date", "amount", "transaction_type"]
    totals = daily_aggregate(stream.where(transaction_rules()).select(*columns).dropDuplicates(["id"]))

    def add(batch: DataFrame, batch_id: int) -> None:
        append(batch.withColumn("batch", F.lit(batch_id).cast("bigint")), root, TABLE)

    # A query keeps the settings that it starts with.
    conf, setting = stream.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(setting)
    conf.set(setting, STATE_STORE)
    try:
        return totals.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(setting, before)


def current_daily_flows(spark: SparkSession, root: str) -> DataFrame | None:
    """The daily flows as of the last batch, or None before the first."""
    stored = read_published(spark, root, TABLE)
    if stored is None:
        return None
    values = [c for c in stored.columns if c not in ("entity_id", "date", "batch")]
    latest = stored.groupBy("entity_id", "date").agg(F.max_by(F.struct(*values), "batch").alias("totals"))
    return latest.select("entity_id", "date", "totals.*")
