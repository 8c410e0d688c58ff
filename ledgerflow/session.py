"""Session settings the jobs read: the statement date, and the shared folders for checkpoints and outputs.

No operator reads the clock. The statement date (``as_of``) comes from the caller, else from the session
setting ``spark.ledgerflow.asOf``, else from :data:`DEFAULT_AS_OF`, the close of the bundled ledger period.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

from pyspark.sql import SparkSession

AS_OF_CONF = "spark.ledgerflow.asOf"
OUTPUT_CONF = "spark.ledgerflow.outputDir"
DEFAULT_AS_OF = _dt.date(2024, 12, 31)


def resolve_as_of(spark: SparkSession, as_of: str | _dt.date | None = None) -> _dt.date:
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, str):
        return _dt.date.fromisoformat(as_of)
    return as_of


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a fresh folder of its own; a cluster session must name one, since a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledgerflow jobs")
    folder = tempfile.mkdtemp(prefix="ledgerflow-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_dir(spark: SparkSession) -> str:
    """Where jobs publish their tables: ``spark.ledgerflow.outputDir``, else beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    root = checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(os.path.dirname(root.rstrip("/")) or root, "ledgerflow-tables")


def input_bytes(spark: SparkSession, path: str, tables: tuple[str, ...]) -> int:
    """Total size on storage of the named ``<table>.parquet`` files or folders under ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in tables:
        p = jvm.org.apache.hadoop.fs.Path(os.path.join(path, f"{name}.parquet"))
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            total += fs.getContentSummary(p).getLength()
    return total


def recommended_settings(total_input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings that keep shuffle partitions near ``partition_bytes`` for an input of the given size.

    The initial shuffle partition count follows the input size (parquet expands about three times in
    memory), and adaptive execution coalesces small partitions, splits skewed ones in sort-merge joins and
    rebalances skewed partitions of ordinary shuffles.
    """
    partitions = max(8, -(-3 * total_input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def apply_recommended_settings(spark: SparkSession, path: str, tables: tuple[str, ...]) -> dict[str, str]:
    """Size the session's shuffles for the tables under ``path`` and return what was set."""
    settings = recommended_settings(input_bytes(spark, path, tables))
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
