"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words and cut into blocks of equal length. The schedule is a
sequence of slots: slot i maps the fractional part of i times the golden ratio through the cumulative targets to a
source, so every stretch of the schedule holds the sources close to their shares. A source's k-th slot takes its k-th
block, starting over after the last one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.components import saved
from ledgerflow.llm.words import WORD_PATTERN
from ledgerflow.sources.tables import table_path

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 128
#: Rows of a source are ordered inside this many random parts, and slots inside runs of this length.
STREAM_PARTS = 4096
RUN_SLOTS = 1 << 16
_GOLDEN = 0.6180339887498949
_RUN_STEP = (RUN_SLOTS * 11400714819323198485 % (1 << 64)) / 2**64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most_passes: int = MOST_PASSES) -> DataFrame:
    """How many words each source should give.

    ``sizes`` has one row a ``source`` with its ``source_size``. In code point order, null last, the sources weigh
    ``weights`` in turn. A target stops at ``most_passes`` times the source; the rest goes to the others by weight.
    """
    by_name, everything = W.orderBy(F.col("source").asc_nulls_last()), W.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    filled = W.orderBy((F.col("most") / F.col("weight")), F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    left = total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(filled), F.lit(0))
    waiting = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    ranked = sizes.withColumn("weight", weight).withColumn("most", most_passes * F.col("source_size")).withColumn("level", left / waiting)
    # Sources reach their limit in the order of limit by weight; the first that does not sets the level for the rest.
    level = F.min(F.when(F.col("most") > F.col("level") * F.col("weight"), F.struct(F.col("most") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)["level"]
    return ranked.withColumn("target", F.least(F.col("most").cast("double"), F.coalesce(level * F.col("weight"), F.col("most").cast("double")))).select("source", "source_size", "target")


def _streams(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Each document's place ``start`` in the shuffled word stream of its source."""
    dealt = docs.withColumn("order", F.xxhash64("doc_id", F.lit("order"))).withColumn("part", F.pmod("order", F.lit(STREAM_PARTS)))
    parts = dealt.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start"))
    inside = W.partitionBy("source", "part").orderBy("order", "doc_id", "size", *keep).rowsBetween(W.unboundedPreceding, -1)
    placed = dealt.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return placed.join(parts, placed["source"].eqNullSafe(parts["s"]) & (placed["part"] == parts["p"])).select("doc_id", *keep, "source", "size", (F.col("part_start") + F.col("inside")).alias("start"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot, source, turn``, where ``turn`` counts the slots of the source from 0."""
    total = targets.agg(F.sum("target")).first()[0] or 0
    by_name = W.orderBy(F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, 0)
    high = F.sum("target").over(by_name) / F.lit(float(total or 1))
    cells = 1024
    spans = targets.withColumn("high", high).withColumn("low", F.col("high") - F.col("target") / F.lit(float(total or 1))).where("target > 0")
    spans = spans.select("source", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))).alias("cell"))
    slots = targets.sparkSession.range(round(total / block_words)).withColumnRenamed("id", "slot").withColumn("run", F.floor(F.col("slot") / RUN_SLOTS))
    point = (F.col("run") * _RUN_STEP % 1 + (F.col("slot") % RUN_SLOTS) * _GOLDEN) % 1
    slots = slots.withColumn("point", point).withColumn("cell", F.floor(F.col("point") * cells))
    dealt = slots.join(spans, "cell").where("point >= low and point < high").select("slot", "run", "source")
    runs = dealt.groupBy("source", "run").count()
    before = W.partitionBy("source").orderBy("run").rowsBetween(W.unboundedPreceding, -1)
    runs = runs.select(F.col("source").alias("s"), F.col("run").alias("r"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    dealt = dealt.withColumn("inside", F.row_number().over(W.partitionBy("source", "run").orderBy("slot")) - 1)
    return dealt.join(runs, dealt["source"].eqNullSafe(runs["s"]) & (dealt["run"] == runs["r"])).select("slot", "source", (F.col("earlier") + F.col("inside")).alias("turn"))


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Deal the documents of all sources into one mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns two frames. The first has a row for every document:
    ``doc_id``, the ``keep`` columns, ``size`` (its words), ``source, source_size, target, start`` (its place in the source's
    stream). The second is the mix: ``slot, pass, source, start, from_word, n_words`` names the piece of a document that a slot takes. No
    document is taken more than twice. A null text has no words; documents without words are never taken. A null source
    is a source of its own. Repeated rows are separate documents. The same input gives the same mix.
    """
    sized = saved(docs.select("doc_id", *keep, "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint").alias("size")))
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    placed = _streams(sized, keep)
    named = targets.withColumnRenamed("source", "s")
    placed = saved(placed.join(named, placed["source"].eqNullSafe(named["s"])).drop("s"))
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), last)))
    low = F.greatest("start", F.col("block") * block_words)
    high = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = pieces.select("source", "start", "block", (low - F.col("start")).alias("from_word"), (high - low).alias("n_words"))
    turns = schedule(targets, block_words).join(named.select("s", F.ceil(F.col("source_size") / block_words).alias("blocks")), F.col("source").eqNullSafe(F.col("s")))
    turns = turns.withColumn("pass", F.floor(F.col("turn") / F.col("blocks"))).where(F.col("pass") < MOST_PASSES)
    turns = turns.select("slot", "pass", "s", (F.col("turn") % F.col("blocks")).alias("b"))
    return placed, pieces.join(turns, pieces["source"].eqNullSafe(turns["s"]) & (pieces["block"] == turns["b"])).select("slot", "pass", "source", "start", "from_word", "n_words")


def words_taken(docs: DataFrame) -> DataFrame:
    """Per document, its size, its source's size and target, and how many of its words the mix takes."""
    placed, mixed = mix_sources(docs)
    taken = mixed.groupBy("source", "start").agg(F.sum("n_words").alias("taken")).toDF("s", "at", "taken")
    same = placed["source"].eqNullSafe(taken["s"]) & (placed["start"] == taken["at"]) & (placed["size"] > 0)
    return placed.join(taken, same, "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the mix takes of each row of the ``documents`` table under ``path``."""
    return words_taken(spark.read.parquet(table_path(path, "documents")))
