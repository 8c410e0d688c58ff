"""Documents that hold benchmark items, also reworded ones, by latent semantic retrieval.

Benchmark passages span a latent space: a randomised singular value decomposition of their TF-IDF matrix, made in passes
over Spark partitions. Every passage of every document is projected into it and compared with all benchmark passages by
cosine; its length counts in full, with the words that the latent space leaves out. Where they are close, the longest common subsequence of words and the item's closing words decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerflow.llm.words import WORD_PATTERN, Texts, blocks, count_values
from ledgerflow.sources.tables import table_path

FEATURE_BITS = 16
NO_WORD = 1 << FEATURE_BITS
LATENT = 128
#: A passage is two steps of words long and starts at each step.
STEP = 8
#: A document's passage is a candidate from this share of the cosine that an exact copy would have.
COSINE = 0.6
#: Share of an item's words that a document must have in order, and share of its closing words.
COMMON = 0.6
ANSWER = 0.5
ANSWER_WORDS = 8
#: Benchmark items that are compared at once. More are taken in turn.
ITEMS_AT_ONCE = 5000


def _features(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _text_features(texts: Texts) -> np.ndarray:
    """Each feature once for each text that has it."""
    pairs = np.unique((texts.text_of_word().astype(np.uint64) << np.uint64(FEATURE_BITS)) | _features(texts.word_hashes()).astype(np.uint64))
    return pairs & np.uint64((1 << FEATURE_BITS) - 1)


def rarity(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of every word feature over all documents."""
    counts = np.zeros(1 << FEATURE_BITS)
    for value, n in count_values(docs, _text_features).collect():
        counts[value] = n
    return np.log((docs.count() + 1) / (counts + 1)).astype(np.float32)


def _steps(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each step, and the text it is in."""
    n = -(-texts.n_words // STEP)
    text = np.repeat(np.arange(len(texts)), n)
    return texts.first[text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)), text


def passages(texts: Texts, vectors: np.ndarray, place: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sum of its words' vectors for each passage, the passage's first word, and its text.

    ``place`` gives the row of ``vectors`` for a feature, if that is not its number.
    """
    starts, text = _steps(texts)
    if not len(starts):
        return np.zeros((0, vectors.shape[1]), np.float32), starts, text
    features = _features(texts.word_hashes())
    sums = np.add.reduceat(vectors[features if place is None else place[features]], starts, axis=0)
    same = np.flatnonzero(text[1:] == text[:-1])
    total = sums.copy()
    total[same] += sums[same + 1]
    return total, starts, text


def latent_space(items: DataFrame, weights: np.ndarray, size: int = LATENT, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The features that the items have, and for each its part of the leading right singular vectors of their TF-IDF passages.

    The vectors are scaled by the weights; those of all other features are zero.

    Each pass multiplies a feature-by-``size`` matrix with the passages and back. Partitions do so for their passages; a
    few sums of that fixed size reach the driver.
    """

    active = np.array(sorted(r.value for r in count_values(items, _text_features).select("value").collect()), np.int64)
    place = np.zeros(len(weights), np.int64)
    place[active] = np.arange(len(active))
    own = weights[active][:, None]

    def multiplied(matrix: np.ndarray) -> np.ndarray:
        scaled = own * matrix

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(scaled)
            for batch in batches:
                for _, texts in blocks(pa.array(batch["text"], pa.string()), fold_case=True):
                    projected, starts, text = passages(texts, scaled, place)
                    features = place[_features(texts.word_hashes())]
                    ends = np.minimum(starts + 2 * STEP, texts.first[text + 1])
                    for row, start, end in zip(projected, starts, ends, strict=True):
                        np.add.at(total, features[start:end], row)
            yield pd.DataFrame({"total": [total.tobytes()]})

        parts = items.select("text").coalesce(4).mapInPandas(run, "total binary").toLocalIterator()
        return own * sum(np.frombuffer(r[0], np.float32).reshape(scaled.shape) for r in parts)

    basis = np.random.default_rng(seed).normal(size=(len(active), size)).astype(np.float32)
    for _ in range(2):
        basis = np.linalg.qr(multiplied(basis))[0].astype(np.float32)
    values, turn = np.linalg.eigh(basis.T @ multiplied(basis))
    return active, own * (basis @ turn[:, values > 1e-6 * values.max()]).astype(np.float32)


def word_places(item: np.ndarray) -> dict[int, int]:
    """The places of each word of an item, as bits."""
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    return places


def common_words(places: dict[int, int], size: int, words: list[int], least: float = 0) -> int:
    """The length of the longest common subsequence with an item of ``size`` words; 0 if it can't reach ``least``."""
    found = [at for w in words if (at := places.get(w))]
    if len(found) < least or reduce(or_, found, 0).bit_count() < least:
        return 0
    full = (1 << size) - 1
    row = full
    for at in found:
        if hit := row & at:
            row = ((row + hit) | (row - hit)) & full
    return size - row.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, cosine: float = COSINE, common: float = COMMON) -> DataFrame:
    """``doc_id, item_id, common, answer`` for every document that holds a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. ``common`` is the share of the item's words that
    the document has in order near one place, ``answer`` that of its last words. Letters A to Z are lower-cased. Null or
    empty texts hold nothing and items without words are never found. Repeated rows each get their result.
    """
    weights = rarity(docs)
    items = benchmark.where(F.col("text").rlike(WORD_PATTERN)).select("item_id", "text")
    turns = -(-items.count() // ITEMS_AT_ONCE)
    kinds = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, common double, answer double"
    found = docs.sparkSession.createDataFrame([], schema)
    for turn in range(turns):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn)
        found = found.union(_search(docs, some, weights, schema, cosine, common))
    return found


def _words_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row with the word features of each passage, its first word, and its text. Past the end of a text the feature is ``NO_WORD``."""
    starts, text = _steps(texts)
    if not len(starts):
        return np.zeros((0, 2 * STEP), np.int64), starts, text
    at = starts[:, None] + np.arange(2 * STEP)
    features = _features(texts.word_hashes())[np.minimum(at, texts.first[-1] - 1)]
    return np.where(at < texts.first[text + 1][:, None], features, NO_WORD), starts, text


def _longest(features: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The length of each passage's vector; a word that occurs n times counts n times over in each of its places."""
    ordered = np.sort(features, axis=1)
    each = squares[ordered]
    total = each.sum(axis=1)
    for apart in range(1, ordered.shape[1]):
        again = (ordered[:, apart:] == ordered[:, :-apart]) & (each[:, apart:] > 0)
        if not again.any():
            break
        total += 2 * (each[:, apart:] * again).sum(axis=1)
    return np.sqrt(total)


def _search(docs: DataFrame, items: DataFrame, weights: np.ndarray, schema: str, cosine: float, common: float) -> DataFrame:
    active, space = latent_space(items, weights)
    # The last row stands for all features that the items lack.
    space = np.append(space, np.zeros((1, space.shape[1]), np.float32), axis=0)
    row_of = np.full(len(weights) + 1, len(active), np.int32)
    row_of[active] = np.arange(len(active))
    # The last column adds up the squared weights, for the length of the whole passage.
    measured = np.concatenate([space, np.append(weights[active] ** 2, np.float32(0))[:, None]], axis=1)
    rows = items.collect()
    ids, words, sums, owners = [r.item_id for r in rows], [], [], []
    id_type = to_arrow_type(items.schema["item_id"].dataType)
    for start, texts in blocks(pa.array([r.text for r in rows], pa.string()), fold_case=True):
        hashes = texts.word_hashes()
        projected, _, text = passages(texts, measured, row_of)
        sums.append(projected)
        owners.append(text + start)
        words += [hashes[a:b] for a, b in zip(texts.first[:-1], texts.first[1:], strict=True)]
    owner, sums = np.concatenate(owners), np.concatenate(sums)
    # The last step of an item is half a passage; it counts only if the item has no other.
    whole = np.flatnonzero(np.append(owner[1:] == owner[:-1], False) | np.append(True, owner[1:] != owner[:-1])[: len(owner)])
    owner, latent, lengths = owner[whole], sums[whole, :-1], np.sqrt(sums[whole, -1]) + 1e-9
    # The product with a passage reaches the passage's length where the cosine is high enough.
    least = cosine * np.linalg.norm(latent, axis=1) / lengths
    index = (_unit(latent) / np.maximum(least, 1e-3)[:, None]).T
    lowest = least.min(initial=1.0)
    # Sums over a passage's words: of the squared weights, all and those of the items' words, and of latent vectors.
    squares = np.append(weights**2, 0).astype(np.float32)
    known = np.where(row_of < len(active), squares, np.float32(0))
    places = [(word_places(own), word_places(own[-ANSWER_WORDS:])) for own in words]

    def search(texts: Texts) -> Iterator[tuple[int, int, float, float]]:
        hashes = texts.word_hashes()
        features, starts, text = _words_of(texts)
        lengths = np.sqrt(squares[features].sum(axis=1)) + 1e-9
        # The latent space holds the items' words only, so no cosine exceeds their share of a passage's length.
        inside = np.flatnonzero(_longest(features, known) >= 0.999 * lowest * lengths)
        near = set()
        for i in range(0, len(inside), 2048):
            rows = inside[i : i + 2048]
            at, passage = np.nonzero(space[row_of[features[rows]]].sum(axis=1) @ index >= lengths[rows][:, None])
            near.update(zip(rows[at].tolist(), owner[passage].tolist(), strict=True))
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for at, item in near:
            size, place = len(words[item]), (int(text[at]), item)
            if best.get(place, (0.0, 0.0))[0] == 1.0:
                continue
            low, high = max(texts.first[text[at]], starts[at] - size), min(texts.first[text[at] + 1], starts[at] + 2 * STEP + size)
            window, closing = hashes[low:high].tolist(), min(size, ANSWER_WORDS)
            share = common_words(places[item][0], size, window, common * size - 1) / size
            if share >= common:
                answer = common_words(places[item][1], closing, window) / closing
                if answer >= ANSWER:
                    best[place] = max(best.get(place, (0.0, 0.0)), (share, answer))
        return ((t, item, *shares) for (t, item), shares in sorted(best.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch.column(1), fold_case=True):
                hits = list(search(texts))
                if hits:
                    at, item, share, answer = zip(*hits, strict=True)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.array(at) + start)), pa.array([ids[i] for i in item], id_type), pa.array(share), pa.array(answer)], names=["doc_id", "item_id", "common", "answer"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def contaminated_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the ``documents`` table under ``path`` that hold items of its ``benchmark``."""
    return find_benchmark_items(spark.read.parquet(table_path(path, "documents")), spark.read.parquet(table_path(path, "benchmark")))
