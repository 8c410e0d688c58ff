"""Judge URLs by host and path rules with a sort-merge range join.

With the labels of a host reversed, a rule for a host and all its subdomains covers one interval of sorted keys. URLs and
rules are cut into the same key ranges, and a sweep over each range keeps a stack of the rules whose interval is open.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import table_path

#: Host, start of the path, verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
DEFAULT_VERDICT = "allow"
URLS_PER_RANGE = 500_000


def host_key(host: str) -> str:
    """The reversed labels of a host, each closed by a low character, so that subdomains follow their host."""
    return "".join(label + "\x01" for label in reversed(host.split(".")))


def split_url(url: str = "url") -> tuple[F.Column, F.Column]:
    """Host, lower-cased, and path of a URL column; both are empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


class _Open:
    """The rules of one host whose key interval is open: path starts by length, for the longest match."""

    def __init__(self, key: str):
        self.key, self.paths, self.lengths = key, {}, []

    def add(self, path: str, rule: str, verdict: str) -> None:
        self.paths.setdefault(path, (rule, verdict))
        self.lengths = sorted({len(p) for p in self.paths}, reverse=True)

    def match(self, path: str) -> tuple[str, str] | None:
        return next((self.paths[path[:n]] for n in self.lengths if n <= len(path) and path[:n] in self.paths), None)


def sweep(urls: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """Give each URL of one key range the longest rule that fits it, in one pass over both in key order."""
    urls = urls.iloc[sorted(range(len(urls)), key=list(urls["key"]).__getitem__)]
    waiting = sorted(zip(rules["key"], rules["start"], rules["rule"], rules["verdict"], strict=True))
    stack, found = [], []
    at = 0
    for key, path in zip(urls["key"], urls["path"], strict=True):
        while at < len(waiting) and waiting[at][0] <= key:
            rule_key, start, rule, verdict = waiting[at]
            while stack and not rule_key.startswith(stack[-1].key):
                stack.pop()
            if not stack or stack[-1].key != rule_key:
                stack.append(_Open(rule_key))
            stack[-1].add(start, rule, verdict)
            at += 1
        while stack and not key.startswith(stack[-1].key):
            stack.pop()
        fitting = [m for m in (level.match(path) for level in stack) if m]
        found.append(max(fitting, key=lambda m: len(m[0]), default=(None, None)))
    # A range may have rules and no URLs; its columns of texts then need a type.
    rule, verdict = (pd.Series([f[i] for f in found], urls.index, dtype=object) for i in (0, 1))
    return urls[["row", "host", "path"]].assign(rule=rule, verdict=verdict)


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] | DataFrame, default: str = DEFAULT_VERDICT, urls_per_range: int = URLS_PER_RANGE) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` and return ``page_id, host, path, rule, verdict``.

    ``rules`` has ``host, start, verdict``. A rule fits its host and all subdomains if the path begins with ``start``. The
    longest rule, counted as host and start together, wins; of equal ones the first by verdict. Without a rule, ``rule`` is
    null and ``verdict`` the default. A null URL, or one without ``://``, has an empty host and path and fits no rule.
    Rows may repeat; without pages there are no rows. A key that fills several ranges is spread over them, so a host with very many pages needs no task of
    its own; each range gets only the rules whose interval reaches it.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "host string, start string, verdict string")
    host, path = split_url()
    to_key = F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "\x01"), F.lit("\x01"))
    urls = pages.select(F.col("page_id").alias("row"), host.alias("host"), path.alias("path")).withColumn("key", to_key)
    n_ranges = -(-urls.count() // urls_per_range)
    edges = _edges(urls, n_ranges, urls_per_range)

    @F.pandas_udf("int")
    def range_of(key: pd.Series, row: pd.Series) -> pd.Series:
        first, last = ([f(edges, k) for k in key] for f in (bisect_left, bisect_right))
        return pd.Series([a + r % (b - a + 1) for a, b, r in zip(first, last, row, strict=True)], dtype="int32")

    @F.pandas_udf("array<int>")
    def ranges_of(key: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect_left(edges, k), bisect_right(edges, k[:-1] + "\x02") + 1)) for k in key])

    rules = rules.select("host", "start", "verdict", F.concat("host", "start").alias("rule")).withColumn("key", to_key)
    dealt = urls.withColumn("range", range_of("key", F.pmod(F.xxhash64("row", "path"), F.lit(1 << 30))))
    placed = rules.withColumn("range", F.explode(ranges_of("key"))).drop("host")
    kind = dict(urls.dtypes)["row"]
    judged = dealt.groupBy("range").cogroup(placed.groupBy("range")).applyInPandas(sweep, f"row {kind}, host string, path string, rule string, verdict string")
    return judged.select(F.col("row").alias("page_id"), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def _edges(urls: DataFrame, n_ranges: int, urls_per_range: int) -> list[str]:
    """Keys that cut the URLs into ranges of similar size; a frequent key can appear several times.

    They come from a sample of about 20 keys a range. It only sets the sizes of the ranges, never the result.
    """
    if n_ranges < 2:
        return []
    step = max(1, urls_per_range // 20)
    keys = sorted(r[0] for r in urls.where(F.pmod(F.xxhash64("row", "key", "path"), F.lit(step)) == 0).select("key").collect())
    return [keys[i * len(keys) // n_ranges] for i in range(1, n_ranges)] if keys else []


def judged_pages(spark: SparkSession, path: str) -> DataFrame:
    """Verdicts for the URLs of the ``pages`` table under ``path``."""
    return filter_urls(spark.read.parquet(table_path(path, "pages")), RULES)
