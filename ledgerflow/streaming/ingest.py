"""Incremental ingest of cash transactions with Structured Streaming.

Files of transactions land in a folder. Each batch of new files is added to the published transaction table, the one
that a full load writes and :func:`ledgerflow.sources.sinks.conformed_table` reads:

* an id that the table already holds adds nothing, whether it is repeated within a batch, in a later one or because a
  stopped batch runs again;
* a first delivery is kept however late it arrives, as no watermark limits it;
* rows that break a rule go to the table's quarantine.

The checkpoint records which files are done, so a restart resumes after the last complete batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources.schemas import CASH_TRANSACTIONS
from ledgerflow.sources.sinks import append_transactions


def transaction_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw transaction parquet files landing in ``source_dir``, oldest file first."""
    reader = spark.readStream.schema(CASH_TRANSACTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_ingest(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Start adding the stream to the tables published under ``root``; processes what is available, then stops."""

    def add(batch: DataFrame, batch_id: int) -> None:
        append_transactions(batch, root)

    return stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
