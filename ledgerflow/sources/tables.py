"""Reading the raw ledger tables with their declared types, and publishing result tables.

Tables live as ``<path>/<name>.parquet`` (a file or a folder of parquet files). They are always read with
the declared schema, so a writer's type drift fails loudly instead of changing sums.

Published tables are written to a fresh version folder and then named current by a small pointer file
written last (an empty ``_commit-<n>-<version>`` marker), so a job stopped half way leaves the previous
version current and a rerun publishes one complete copy. Nothing is deleted or overwritten in place.

Rows can be added to the current version: they get a folder of their own, which an ``_append-<version>-<addition>``
marker, written last too, makes part of that version. The next whole version replaces all of it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.schemas import SCHEMAS

COMMIT_PREFIX = "_commit-"
APPEND_PREFIX = "_append-"


def table_path(path: str, name: str) -> str:
    return os.path.join(path, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(path, name))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def _markers(spark: SparkSession, folder: str, prefix: str = COMMIT_PREFIX) -> list[str]:
    fs, jfolder, jvm = _hadoop_fs(spark, folder)
    if not fs.exists(jfolder):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(jfolder)]
    return sorted(n for n in names if n.startswith(prefix))


def _add_marker(spark: SparkSession, folder: str, name: str) -> None:
    fs, marker, jvm = _hadoop_fs(spark, os.path.join(folder, name))
    fs.create(marker, False).close()


def _write_version(df: DataFrame, folder: str, partition_by: tuple[str, ...]) -> str:
    version = uuid.uuid4().hex
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(os.path.join(folder, f"version={version}"))
    return version


def publish(df: DataFrame, root: str, name: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root`` and make it current."""
    spark, folder = df.sparkSession, os.path.join(root, name)
    version = _write_version(df, folder, partition_by)
    # The marker with the highest number names the current version.
    done = _markers(spark, folder)
    n = int(done[-1].split("-")[1]) + 1 if done else 1
    _add_marker(spark, folder, f"{COMMIT_PREFIX}{n:09d}-{version}")
    return os.path.join(folder, f"version={version}")


def append(df: DataFrame, root: str, name: str, partition_by: tuple[str, ...] = ()) -> str:
    """Add the rows of ``df`` to the current version of table ``name``, or publish them if there is none.

    ``partition_by`` is that of the version. One job at a time may write a table.
    """
    spark, folder = df.sparkSession, os.path.join(root, name)
    current = _current_version(spark, folder)
    if current is None:
        return publish(df, root, name, partition_by)
    added = _write_version(df, folder, partition_by)
    _add_marker(spark, folder, f"{APPEND_PREFIX}{current}-{added}")
    return os.path.join(folder, f"version={added}")


def _current_version(spark: SparkSession, folder: str) -> str | None:
    done = _markers(spark, folder)
    return done[-1].split("-", 2)[2] if done else None


def count_additions(spark: SparkSession, root: str, name: str) -> int:
    """How many times rows were added to the current version of a published table."""
    folder = os.path.join(root, name)
    current = _current_version(spark, folder)
    return len(_markers(spark, folder, f"{APPEND_PREFIX}{current}-")) if current else 0


def read_published(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame | None:
    """The current version of a published table with all that was added to it, or None if none was published."""
    folder = os.path.join(root, name)
    current = _current_version(spark, folder)
    if current is None:
        return None
    added = [marker.rsplit("-", 1)[1] for marker in _markers(spark, folder, f"{APPEND_PREFIX}{current}-")]
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", folder).parquet(*[os.path.join(folder, f"version={v}") for v in [current, *added]]).drop("version")


def publish_all(tables: Mapping[str, DataFrame], root: str, partition_by: Mapping[str, tuple[str, ...]] | None = None) -> dict[str, str]:
    """Publish several independent tables at once; Spark runs jobs submitted from different threads
    concurrently, so small tables do not leave the cluster idle while they run one after another."""
    partition_by = partition_by or {}
    if not tables:
        return {}
    with ThreadPoolExecutor(max_workers=min(8, len(tables))) as pool:
        futures = {name: pool.submit(publish, df, root, name, partition_by.get(name, ())) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}
