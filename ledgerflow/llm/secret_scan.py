"""Secrets in texts, with credentials whose parts stand apart.

Strong patterns count wherever they match. Weak ones (a bare 40-character key, a service address) are common in harmless
text; they are reported only as parts of one credential: when an access identifier or an assigned secret lies within
the same scope. The scope is an interval around each part, joined on cells of that width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import saved
from ledgerflow.sources.tables import table_path

#: Characters between two parts of one credential, at most.
SCOPE_CHARS = 400
#: Kind, pattern, group to measure, its fewest characters. For runs of one character class, a minimum length in the
#: pattern finds the same matches as a filter afterwards, and far faster.
STRONG = (
    ("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
WEAK = (
    ("key", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    ("endpoint", r"https?://[A-Za-z0-9.-]+\.[A-Za-z]{2,}(?::[0-9]+)?[A-Za-z0-9/_.-]*", 0, 12),
)
#: The kinds that complete each weak kind.
COMPLEMENTS = {"key": ("access",), "endpoint": ("access", "assign")}


def _spans(rank: int, kind: str, pattern: str, group: int, fewest: int) -> Column:
    """All matches as structs of start, rank, end and kind, in code points.

    Spark returns matches without their places, so places are summed from the text between and inside the matches.
    """
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else matches
    pieces = F.arrays_zip(F.slice(F.split("text", pattern, -1), 1, F.size(matches)).alias("gap"), matches.alias("match"), measured.alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["match"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        kept = F.when(F.length(piece["value"]) >= fewest, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    return F.when(F.col("text").rlike(pattern), F.aggregate(pieces, start, step, lambda done: done["spans"])).otherwise(none)


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, with commas between."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _confirmed(found: DataFrame, scope: int) -> DataFrame:
    """The weak spans with a complementary part in scope, by ``doc_id`` and ``text_key``."""
    both = found.where((F.size("weak") > 0) & (F.size("strong") > 0)).dropDuplicates(["doc_id", "text_key"])
    weak = both.select("doc_id", "text_key", F.explode("weak").alias("span")).withColumn("cell", F.explode(F.sequence(F.floor((F.col("span.start") - scope) / scope), F.floor((F.col("span.end") + scope) / scope))))
    # Of the parts in one cell, only the outermost matter to a weak span that lies outside; inside, any part is in scope.
    # A part lies in every cell that it reaches.
    cells = F.explode(F.sequence(F.floor(F.col("s.start") / scope), F.floor(F.col("s.end") / scope)))
    strong = both.select("doc_id", "text_key", F.explode("strong").alias("s")).select("doc_id", "text_key", F.col("s.kind").alias("part"), cells.alias("cell"), "s.start", "s.end")
    strong = strong.groupBy("doc_id", "text_key", "part", "cell").agg(F.min("start").alias("first_start"), F.max("end").alias("last_end"))
    w, s = weak.alias("w"), strong.alias("s")
    complete = F.lit(False)
    for kind, parts in COMPLEMENTS.items():
        complete = complete | ((F.col("w.span.kind") == kind) & F.col("s.part").isin(*parts))
    same = F.col("w.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("w.text_key") == F.col("s.text_key")) & (F.col("w.cell") == F.col("s.cell"))
    near = (F.col("s.first_start") <= F.col("w.span.end") + scope) & (F.col("s.last_end") >= F.col("w.span.start") - scope)
    linked = w.join(s, same & near & complete, "left_semi")
    return linked.groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("linked"))


def scan_secrets(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """Find secrets in every text.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty and has none. Returns a row per document with the arrays
    ``strong`` and ``linked`` of spans (start and end in code points, end exclusive, and kind). Matches of one kind never
    overlap; those of different kinds may. Repeated rows each get their result.
    """
    spans = [[_spans(i + len(STRONG) * (group is WEAK), *rule) for i, rule in enumerate(group)] for group in (STRONG, WEAK)]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = saved(texts.select("doc_id", F.xxhash64("text").alias("text_key"), F.concat(*spans[0]).alias("strong"), F.concat(*spans[1]).alias("weak")))
    linked = _confirmed(found, scope).toDF("id", "key", "linked")
    same = found["doc_id"].eqNullSafe(linked["id"]) & (found["text_key"] == linked["key"])
    return found.join(linked, same, "left").select("doc_id", "strong", F.coalesce("linked", F.slice("weak", 1, 0)).alias("linked"))


def secrets_in_documents(spark: SparkSession, path: str) -> DataFrame:
    """Counts and places of secrets in the ``documents`` table under ``path``.

    The places stay out of reach of anyone who sees only this table: it never holds a secret itself.
    """
    found = scan_secrets(spark.read.parquet(table_path(path, "documents")))
    counts = [F.size(F.expr(f"filter(strong, s -> s.kind = '{kind}')")).cast("bigint").alias(f"n_{kind}") for kind, *_ in STRONG]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("strong")), 256).alias("base_sha256"), _joined(F.concat("strong", "linked")).alias("spans"))
