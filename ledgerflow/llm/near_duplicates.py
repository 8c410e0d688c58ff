"""Near-duplicate documents: a Jaccard join on word shingles in size-banded tiles.

Documents with the same set of five-word shingles are one class. A class is dealt into tiles by pairs of minimum
hashes and by size band, so only sets that can be similar enough meet. Each tile has a hub. A set is first compared with
the likeliest of its hubs, then with the best-linked members of its tiles; groups of near copies are linked that way in
linear work. Sets that are still unconnected then meet by their rarest shingles. Of all pairs, hashed bitmaps bound the
overlap from above, and an exact intersection of the sets decides. A pair at exactly the threshold misses all 32 tiles with a probability of 3e-12.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.components import components, saved
from ledgerflow.llm.words import Texts, list_column, map_texts, mix, shingle_sets
from ledgerflow.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TILE_KEYS = 32
BITMAP_WORDS = 16

_HASHES = mix(np.arange(1, 2 * TILE_KEYS + 1, dtype=np.uint64)) | np.uint64(1)
_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)


def _minimums(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    low = np.full(len(_HASHES), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(low, (shingles[i : i + 4096, None] * _HASHES).min(axis=0), out=low)
    return low


def _tiles(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The tiles of a set: one for each key in its size band, and in the next band if a similar set can lie there."""
    if not len(shingles):
        return np.zeros(0, np.uint64)
    low = _minimums(shingles)
    keys = mix(low[0::2] * np.uint64(0x9E3779B97F4A7C15) + low[1::2]) + np.arange(TILE_KEYS, dtype=np.uint64)
    band = len(shingles).bit_length()
    bands = [band, band + 1] if 100 * len(shingles) >= percent * 2**band else [band]
    return np.concatenate([mix(keys ^ np.uint64(b << 56)) for b in bands])


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    words = np.zeros(BITMAP_WORDS, np.uint64)
    np.bitwise_or.at(words, ((shingles >> np.uint64(6)) % np.uint64(BITMAP_WORDS)).astype(np.int64), _BIT[(shingles & np.uint64(63)).astype(np.int64)])
    return words


def _class_of(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mix(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0


def _signatures(percent: int):
    def kernel(texts: Texts) -> list:
        sets = list(shingle_sets(texts, SHINGLE_WORDS))
        return [
            np.array([len(s) for s in sets], np.int64),
            np.array([_class_of(s) for s in sets], np.int64),
            list_column([_tiles(s, percent) for s in sets], pa.int64()),
            list_column([_bitmap(s) for s in sets], pa.int64()),
        ]

    return kernel


def _sets(texts: Texts) -> list:
    sets = list(shingle_sets(texts, SHINGLE_WORDS))
    return [np.array([_class_of(s) for s in sets], np.int64), list_column(sets, pa.int64()), list_column([_bitmap(s) for s in sets], pa.int64())]


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose bitmaps leave enough overlap possible, with the highest similarity they allow."""
    short = sets.select("class", F.size("shingles").alias("n"), "bits")
    near = pairs.join(short.toDF("a", "n_a", "bits_a"), "a").join(short.toDF("b", "n_b", "bits_b"), "b")
    ones = [F.expr(f"aggregate({bits}, 0, (n, x) -> n + bit_count(x))") for bits in ("bits_a", "bits_b")]
    both = F.expr("aggregate(zip_with(bits_a, bits_b, (x, y) -> bit_count(x & y)), 0, (n, x) -> n + x)")
    most = both + F.least(F.col("n_a") - ones[0], F.col("n_b") - ones[1])
    return near.select("a", "b", (100 * most / (F.col("n_a") + F.col("n_b") - most)).alias("alike")).where(F.col("alike") >= percent)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, by exact intersection."""
    shingles = sets.select("class", "shingles")
    both = pairs.select("a", "b").join(shingles.toDF("a", "set_a"), "a").join(shingles.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents that near-duplicate links connect.

    ``docs`` has ``doc_id`` and ``text``. Two documents are linked when their sets of distinct five-word shingles,
    with A to Z lower-cased, have a Jaccard similarity of at least ``percent`` hundredths. Returns ``doc_id,
    n_shingles, component_id`` per row; ``component_id`` is the smallest ``doc_id`` in the group. A text without words,
    or null, has no shingles and is linked with nothing. Rows may repeat; a null ``doc_id`` takes part like any other
    and gets its group's smallest id, or null alone.
    """
    docs = docs.select("doc_id", "text")
    signed = saved(map_texts(docs.withColumn("text_key", F.xxhash64("text")), ["doc_id", "text_key"], "n_shingles bigint, class bigint, tiles array<bigint>, bits array<bigint>", _signatures(percent), fold_case=True))
    classes = signed.where("n_shingles > 0").groupBy("class").agg(F.first("n_shingles").alias("n"), F.first("tiles").alias("tiles"))
    tiles = classes.select(F.explode("tiles").alias("tile"), "class", "n")
    hubs = tiles.groupBy("tile").agg(F.min(F.struct(F.xxhash64("tile", "class").alias("order"), "class", "n")).alias("hub"), F.count(F.lit(1)).alias("members")).where("members > 1")
    met = saved(tiles.join(hubs.select("tile", F.col("hub.class").alias("hub"), F.col("hub.n").alias("hub_n")), "tile"))
    if met.isEmpty():
        roots = signed.select("class").limit(0).withColumn("root", F.col("class"))
    else:
        sets = saved(_candidate_sets(docs, signed, met))
        # Sets are long: of its hubs, each set is first compared with the likeliest one alone.
        likely = _possible(_to_hub(met, percent), sets, percent).groupBy("a").agg(F.max(F.struct("alike", "b"))["b"].alias("b"))
        links = saved(_linked(likely, sets, percent))
        roots = components(links)
        central = _apart(_to_hub(_best_linked_hubs(met, links), percent), roots)
        roots = components(_linked(_possible(central, sets, percent), sets, percent).union(roots))
        rest = _possible(_unconnected(met, sets, roots, percent), sets, percent)
        roots = components(_linked(rest, sets, percent).union(roots)).toDF("class", "root")
    grouped = signed.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("first_id")).join(roots, "class", "left")
    grouped = grouped.select("class", "first_id", F.coalesce("root", "class").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("class", "component_id")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return signed.where("n_shingles > 0").select("doc_id", "n_shingles", "class").join(named, "class").select("doc_id", "n_shingles", "component_id").union(alone)


def _to_hub(met: DataFrame, percent: int) -> DataFrame:
    """Each set ``a`` with the hub ``b`` of each of its tiles, where their sizes allow a link."""
    sizes_fit = 100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n")
    return met.where((F.col("class") != F.col("hub")) & sizes_fit).select(F.col("class").alias("a"), F.col("hub").alias("b")).distinct()


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that no chain of links connects yet."""
    both = pairs.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left")
    return both.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def _best_linked_hubs(met: DataFrame, links: DataFrame) -> DataFrame:
    """The tiles with their best-linked member as hub: of near copies, often the text that the others were made from."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("class")).groupBy("class").agg(F.count(F.lit(1)).alias("links"))
    hubs = met.select("tile", "class", "n").join(degrees, "class").groupBy("tile").agg(F.max(F.struct("links", "class", "n")).alias("hub"))
    return met.select("tile", "class", "n").join(hubs.select("tile", F.col("hub.class").alias("hub"), F.col("hub.n").alias("hub_n")), "tile")


def _candidate_sets(docs: DataFrame, signed: DataFrame, met: DataFrame) -> DataFrame:
    """The shingle sets of the classes that met another in a tile, from one document of each."""
    one = signed.join(met.select("class").distinct(), "class", "left_semi").groupBy("class").agg(F.min(F.struct("doc_id", "text_key")).alias("one"))
    wanted = one.select(F.col("one.doc_id").alias("id"), F.col("one.text_key").alias("key"))
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["id"]) & (F.xxhash64(docs["text"]) == wanted["key"]), "left_semi")
    return map_texts(texts, [], "class bigint, shingles array<bigint>, bits array<bigint>", _sets, fold_case=True).dropDuplicates(["class"])


def _unconnected(met: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that may be similar enough and that no link connects yet.

    Only members of tiles that hold several groups take part. Their shingles are put in one order, the rarest first. Two similar sets
    share one of their first shingles: were these all different, too few would be left in common. Where that shingle lies in
    both sets also bounds what they share. So texts that have a frequent passage in common, but little else, never meet.
    """
    rooted = met.select("tile", "class").join(roots.toDF("class", "root"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    mixed = rooted.groupBy("tile").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = rooted.join(mixed.select("tile"), "tile", "left_semi").select("class", "root").distinct()
    shingles = sets.join(apart, "class").select("class", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("often"), F.min("root").alias("low"), F.max("root").alias("high")).where("often > 1")
    whole = W.partitionBy("class")
    # Shingles that only one set has come first, so it is enough to count them.
    place = F.col("n") - F.count(F.lit(1)).over(whole) + F.row_number().over(whole.orderBy("often", "shingle")) - 1
    first = shingles.join(shared, "shingle").withColumn("place", place)
    first = saved(first.where(f"low <> high and place <= n - ceil({percent} * n / 100)").select("shingle", "class", "root", "n", "place"))
    a, b = (first.toDF("shingle", side, *[f"{c}_{side}" for c in ("root", "n", "place")]) for side in ("a", "b"))
    sizes_fit = f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    enough = f"least(n_a - place_a, n_b - place_b) >= {percent} * (n_a + n_b) / {100 + percent}"
    return a.join(b, "shingle").where(f"a < b and root_a <> root_b and {sizes_fit} and {enough}").select("a", "b").distinct()


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table under ``path``."""
    return near_duplicates(spark.read.parquet(table_path(path, "documents")))
