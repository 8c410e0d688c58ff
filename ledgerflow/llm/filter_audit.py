"""What each filter of a chain removes, for every order of the filters at once.

A document is described by the set of filters that it fails. In a given order it goes at the first of them, so the orders in
which it goes at step k through filter f are those that start with k - 1 filters that it passes and then f. Orders that share
their start are neighbours in lexicographic order: their Lehmer ranks form one interval. Each set of failures thus covers a
fixed list of intervals. Counting only at interval ends and summing along the ranks gives the removals of all orders, from one
count of documents per set of failures.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.words import WORD_PATTERN
from ledgerflow.sources.tables import table_path

#: Names of the filters of :func:`failed_filters`, by bit: short, repetitive, capitals, symbols, copy.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = "[#$%&*|]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COUNTS = ("removed", "good_lost", "toxic_lost")


def removal_intervals(n_filters: int) -> list[tuple[int, int, int, int]]:
    """``mask, step, start, stop``: documents that fail the filters in ``mask`` go at ``step`` in the orders ranked start to stop - 1."""

    def walk(mask: int, rest: list[int], step: int, start: int) -> Iterator[tuple[int, int, int, int]]:
        span = factorial(len(rest) - 1)
        for digit, name in enumerate(rest):
            low = start + digit * span
            if mask >> name & 1:
                yield mask, step, low, low + span
            else:
                yield from walk(mask, rest[:digit] + rest[digit + 1 :], step + 1, low)

    return [row for mask in range(1, 1 << n_filters) for row in walk(mask, list(range(n_filters)), 1, 0)]


def _text_failures() -> Column:
    """The filters, as bits, that a text fails by itself."""
    words, length = F.col("words"), F.length("text")
    failures = (
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * (length - F.length(F.translate("text", CAPITALS, ""))) > MAX_CAPITAL_PERCENT * length,
        F.col("text").rlike(SYMBOLS),
    )
    return sum((failed.cast("int") * (1 << bit) for bit, failed in enumerate(failures)), F.lit(0))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, documents, good, toxic``: how many documents of each part fail each set of filters.

    The last filter fails copies of the text of any document with a smaller ``doc_id``. Copies are counted by text before
    they meet, so a text with very many copies needs no task of its own.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)))
    # Rows without an id match no label; a second key spreads them over the tasks of the join.
    digest = F.unhex(F.md5("text"))
    judged = texts.select("doc_id", "part", digest.alias("digest"), _text_failures().alias("mask"))
    judged = judged.withColumn("spread", F.when(F.col("doc_id").isNull(), F.xxhash64("digest", F.rand(0))).otherwise(0))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = judged.join(marks.withColumn("spread", F.lit(0).cast("bigint")), ["doc_id", "spread"], "left").na.fill(False, ["good", "toxic"])
    kind = ["digest", "part", "mask", "good", "toxic"]
    by_id = marked.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id")
    alike = by_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), "n")).alias("first"))
    earliest = F.min("first.place").over(W.partitionBy("digest"))
    originals = F.when(F.col("first.place") == F.col("earliest"), F.col("first.n")).otherwise(0)
    split = alike.withColumn("earliest", earliest).withColumn("originals", originals)
    copy = 1 << FILTERS.index("E")
    both = F.array(F.struct("mask", F.col("originals").alias("n")), F.struct((F.col("mask") + copy).alias("mask"), (F.col("n") - F.col("originals")).alias("n")))
    split = split.select("part", "good", "toxic", F.inline(both)).where("n > 0")
    number = [F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")]
    return split.groupBy("part", "mask").agg(F.sum("n").alias("documents"), *number)


def effects_by_order(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """The effect of each step in every order of the filters, from the counts of :func:`failed_filters`.

    Its tables have one row for each part, order and step at most, however many documents there are.
    """
    n = len(filters)
    intervals = failed.sparkSession.createDataFrame(removal_intervals(n), "mask int, step int, start int, stop int")
    counts = [F.col(c) for c in ("documents", "good", "toxic")]
    ends = F.array(*[F.struct(F.col(at).alias("rank"), *[(sign * c).alias(to) for c, to in zip(counts, _COUNTS, strict=True)]) for at, sign in (("start", 1), ("stop", -1))])
    changes = failed.join(intervals, "mask").select("part", "step", F.inline(ends)).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in _COUNTS])

    def per_filter(holds) -> Column:
        return F.array(*[F.sum(F.when(holds(1 << bit), F.col("documents")).otherwise(0)) for bit in range(n)])

    parts = failed.groupBy("part").agg(
        F.sum("documents").alias("total"), per_filter(lambda bit: F.col("mask").bitwiseAND(bit) > 0).alias("fails"), per_filter(lambda bit: F.col("mask") == bit).alias("only")
    )
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    grid = parts.select("*", F.posexplode(orders).alias("rank", "filter_order")).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    along = W.partitionBy("part", "step").orderBy("rank").rowsBetween(W.unboundedPreceding, 0)
    steps = grid.join(changes, ["part", "step", "rank"], "left").select("*", *[F.coalesce(F.sum(c).over(along), F.lit(0)).alias(f"{c}_here") for c in _COUNTS])
    bit = F.expr(f"instr('{filters}', substr(filter_order, step, 1))")
    so_far = F.sum("removed_here").over(W.partitionBy("part", "rank").orderBy("step"))
    steps = steps.withColumn("filter", bit).withColumn("kept", F.col("total") - so_far)
    return steps.select(
        "part", "filter_order", "step", "kept", F.col("removed_here").alias("removed"), (F.element_at("fails", F.col("filter")) - F.col("removed_here")).alias("redundant"),
        F.element_at("only", F.col("filter")).alias("unique_fails"), F.col("good_lost_here").alias("good_lost"), F.col("toxic_lost_here").alias("toxic_lost"),
        F.sum("removed_here").over(W.partitionBy("part", "filter")).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five filters in all 120 orders, for each language of the documents.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``. The filters reject texts with
    (A) under 100 words, (B) under 80% different words, (C) over 10% capitals A to Z, (D) any of ``#$%&*|``, and (E) copies of a
    document with a smaller id. Returns a row for each ``part`` (language; null is an empty string), ``filter_order`` and ``step``:
    documents ``kept`` after the step and ``removed`` by it; ``redundant``, which fail its filter but went before; ``unique_fails``,
    which fail no other; the removed ones that labels call good (``good_lost``) or toxic (``toxic_lost``); and ``shapley``, what the
    filter removes over all orders together.

    A null text is empty. Rows without an id come after all ids, and rows that repeat an id are no copies of each other. A
    document counts as good or toxic if any of its labels says so. Without documents there are no rows.
    """
    return effects_by_order(failed_filters(docs, labels))


def document_filters(spark: SparkSession, path: str) -> DataFrame:
    """The filter audit of the ``documents`` table under ``path``, with its ``labels``."""
    return audit_filters(spark.read.parquet(table_path(path, "documents")), spark.read.parquet(table_path(path, "labels")))
