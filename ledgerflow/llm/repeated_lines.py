"""Lines that repeat across documents, up to a few edits, by a segment-partition edit join.

Two lines within ``EDITS`` edits share at least one of ``EDITS + 1`` segments of the shorter line, at nearly the same
place. Every line is therefore indexed by its segments and looks up the substrings of itself that could be a segment
of a line of its own length or slightly less. A banded edit distance decides on the lines that meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components, saved, unconnected_pairs
from ledgerflow.llm.words import WORD_PATTERN
from ledgerflow.sources.tables import table_path

EDITS = 2
#: Shorter lines count as repeats only if they are equal: a few edits can change all they say.
MIN_CHARS = 30
#: Groups of characters that are counted in each line, to tell lines apart before their texts are compared.
COUNTED = ("e", "t", "a", "o", "i", "n", "s", "h", "r", "d", "lcu", "mwfgypbvk", " .,")


def _segment(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """Start, from 0, and length of the i-th of ``parts`` segments of a line; the last ones take the remainder."""
    short, longer_from = F.floor(length / parts), parts - length % parts
    return i * short + F.greatest(F.lit(0), i - longer_from), short + (F.lit(i) >= longer_from).cast("int")


def _keys(edits: int) -> tuple[Column, Column]:
    """The segment keys of ``line`` and the keys of the substrings that it looks up besides."""
    parts, length = edits + 1, F.length("line")
    own, sought = [], []
    for shorter in range(edits + 1):
        for i in range(parts):
            start, size = _segment(length - shorter, i, parts)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                key = F.xxhash64(length - shorter, F.lit(i), F.substring("line", (start + shift + 1).cast("int"), size.cast("int")))
                (own if shorter == shift == 0 else sought).append(key)
    return F.array(*own), F.array(*sought)


def _lines(docs: DataFrame) -> DataFrame:
    """The lines of all documents that hold more than white space, with a hash that stands for the line."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(WORD_PATTERN)).withColumn("node", F.xxhash64("line"))


def _within(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    return both.where(F.levenshtein("line_a", "line_b", edits) >= 0).select("a", "b")


def _with_hubs(met: DataFrame) -> DataFrame:
    """The members of tiles that several lines share, one of them indexed at least, with an indexed one as ``hub``.

    Tiles are summed up before they are shuffled, so one that very many lines share needs no task of its own.
    """
    # Hashes combined with the tile's own put its members in an order that differs by tile.
    order = F.col("node").bitwiseXOR(F.col("tile"))
    hubs = met.groupBy("tile").agg(F.min(F.when(F.col("indexed"), order)).alias("first"), F.min("node").alias("least"), F.max("node").alias("last"))
    hubs = hubs.where("first is not null and last <> least").select("tile", F.col("first").bitwiseXOR(F.col("tile")).alias("hub"))
    return met.join(hubs, "tile").select("tile", "node", "indexed", "hub")


def line_links(lines: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """``node, root`` for different lines that chains of at most ``edits`` edits connect."""
    own, sought = _keys(edits)
    keyed = lines.where(F.length("line") >= min_chars).select("node", own.alias("own"), sought.alias("sought"))
    keyed = keyed.groupBy("node").agg(F.first("own").alias("own"), F.first("sought").alias("sought"))
    entries = F.concat(F.transform("own", lambda k: F.struct(k.alias("tile"), F.lit(True).alias("indexed"))), F.transform("sought", lambda k: F.struct(k.alias("tile"), F.lit(False).alias("indexed"))))
    met = keyed.select("node", F.explode(entries).alias("e")).select("node", "e.*")
    met = saved(_with_hubs(met))
    to_hub = met.where("node <> hub").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()
    texts = lines.join(met.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("line").alias("line"))
    counted = saved(texts.withColumn("counts", F.array(*[F.length("line") - F.length(F.translate("line", c, "")) for c in COUNTED])))
    texts = counted.select("node", "line")
    roots = components(_within(to_hub, texts, edits))
    # An edit changes two of the counts by one at most.
    apart = sum(F.abs(F.col("a.counts")[i] - F.col("b.counts")[i]) for i in range(len(COUNTED)))
    members = met.drop("hub").join(counted.select("node", "counts"), "node")
    rest = unconnected_pairs(members, roots, (F.col("a.indexed") | F.col("b.indexed")) & (apart <= 2 * edits))
    return components(_within(rest.join(to_hub, ["a", "b"], "left_anti"), texts, edits).union(roots))


def repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every line that repeats an earlier one.

    ``docs`` has ``doc_id`` and ``text``. Equal lines form a class, and so do lines of ``min_chars`` or more that chains of
    at most ``edits`` edits connect. The first line of a class by document and place is the original; for each other line
    the result has ``doc_id, line_no, first_doc_id, first_line_no``, with line numbers from 0. Lines of white space only
    never repeat. A null text has no lines. Rows with the same ``doc_id``, or without one, count as one document.
    """
    lines = _lines(docs)
    roots = line_links(lines, edits, min_chars)
    places = lines.groupBy("node").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("copies"))
    places = places.join(roots, "node", "left").withColumn("linked", F.coalesce("root", "node"))
    classes = places.groupBy("linked").agg(F.min("first").alias("first"), F.sum("copies").alias("copies")).where("copies > 1")
    named = places.select("node", "linked").join(classes, "linked").select("node", "first")
    found = lines.select("doc_id", "line_no", "node").join(named, "node")
    return found.where(~F.struct("doc_id", "line_no").eqNullSafe(F.col("first"))).select(
        "doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no")
    )


def repeated_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Repeated lines of the ``documents`` table under ``path``."""
    return repeated_lines(spark.read.parquet(table_path(path, "documents")))
