"""Connected components of a large graph of links."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_dir

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """The frame written as a table in the shared checkpoint folder, so that it is computed once and survives lost executors.

    Parquet keeps hashes and counts in about a third of the space of a checkpoint's rows.
    """
    folder = f"{checkpoint_dir(df.sparkSession)}/saved-{uuid.uuid4().hex}"
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    # What the write has shuffled is dropped at its end, as the table replaces it.
    conf = df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES, "false")
    conf.set(DROP_SHUFFLES, "true")
    try:
        numbered.write.parquet(folder)
    finally:
        conf.set(DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(numbered.schema).parquet(folder).toDF(*df.columns)


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs below a single root, which hangs below nothing."""
    ends = edges.select(F.explode(F.array(F.struct("node", F.lit(1).alias("below")), F.struct(F.col("root").alias("node"), F.lit(0).alias("below")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.below").alias("below"), F.count(F.lit(1)).alias("ends"))
    return nodes.agg(F.count_if((F.col("below") > 0) & (F.col("ends") > 1))).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has bigint columns ``a`` and ``b``. Returns ``node, root`` for every node but the roots themselves.
    Large-star and small-star steps alternate until every node hangs below its root: each hangs nodes below smaller ones
    with an aggregate and a join, so a node with very many links needs no task of its own. To add links to a result, pass
    them together with it: groups that they leave alone are settled already.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    while not _settled(edges):
        above = edges.groupBy("node").agg(F.min("root").alias("low"))
        large = edges.join(above.toDF("root", "low"), "root", "left").select("node", F.coalesce("low", "root").alias("root"))
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", "low"), F.struct(F.col("root").alias("node"), "low"))).alias("e")
        )
        edges = saved(small.select("e.node", F.col("e.low").alias("root")).where("node <> root").distinct())
    return edges


def unconnected_pairs(members: DataFrame, roots: DataFrame, fits: Column, part_rows: int = 256) -> DataFrame:
    """Pairs of nodes that share a tile, lie in different components and pass ``fits``, each once as ``a < b``.

    ``members`` has ``tile``, ``node`` and what ``fits`` reads of its two sides, aliased ``a`` and ``b``; ``roots`` is the
    result of :func:`components`. The members of a tile's largest component meet only those outside it. A tile with many
    members is cut into squares of about ``part_rows`` by ``part_rows``.
    """
    rooted = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    largest = rooted.groupBy("tile", "root").count().groupBy("tile").agg(
        F.max(F.struct("count", "root"))["root"].alias("main"), F.ceil(F.sum("count") / part_rows).cast("int").alias("parts"), F.count(F.lit(1)).alias("n_roots")
    )
    dealt = rooted.join(largest.where("n_roots > 1"), "tile").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    a, b = dealt.where("root <> main").alias("a"), dealt.alias("b")
    square = (F.col("a.tile") == F.col("b.tile")) & (F.col("a.part") == F.col("b.other")) & (F.col("a.other") == F.col("b.part"))
    once = (F.col("b.root") == F.col("b.main")) | (F.col("a.node") < F.col("b.node"))
    pairs = a.join(b, square & (F.col("a.root") != F.col("b.root")) & once & fits)
    return pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
