"""Find the documents that match each query best, without scoring all of them.

The impact of a term on a document depends on its frequency and the document's length; a score is the sum of the impacts of
the query's terms, weighted by their rarity. A document's impacts are folded into a short sketch: terms are hashed to cells,
and a cell keeps the largest impact. Looking a query's terms up in the sketch can only overstate the score. One product of the
sketches with the weights of all queries therefore bounds every score, and documents are scored exactly in descending order of
their bounds, until no bound reaches the worst result kept. Each task does this for its documents; the best of all tasks are
ranked at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerflow.llm.words import Texts, blocks, mix
from ledgerflow.sources.tables import table_path

RESULTS = 20
#: Cells of a document's sketch.
CELLS = 512
#: One pass over the documents answers this many queries, or as many as fit in this many characters.
QUERIES_AT_ONCE = 1000
CHARACTERS_AT_ONCE = 4 << 20
_DOCUMENTS_AT_ONCE = 2048
_NO_ID = np.iinfo(np.int64).max

#: Bytes of terms (digits, letters, all beyond ASCII), with A to Z lower-cased; others become spaces.
_TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def _terms(texts: Texts) -> Texts:
    return Texts(_TERM_BYTES[texts.data], texts.bounds, fold_case=False)


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the sorted vocabulary, and where."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    found = vocabulary[at] == hashes
    return found, at[found]


def _frequencies(texts: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys ``text * len(vocabulary) + term`` of the vocabulary's terms in each text, and their frequencies."""
    found, term = _known(texts.word_hashes(), vocabulary)
    return np.unique(texts.text_of_word()[found] * len(vocabulary) + term, return_counts=True)


class Queries:
    """Queries as weighted terms, numbered by a common vocabulary."""

    def __init__(self, texts: list[str | None]):
        hashes, query = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for start, block in blocks(pa.array(texts, pa.string())):
            terms = _terms(block)
            hashes.append(terms.word_hashes()), query.append(start + terms.text_of_word())
        self.vocabulary, term = np.unique(np.concatenate(hashes), return_inverse=True)
        keys, self.repeats = np.unique(np.concatenate(query) * max(1, len(self.vocabulary)) + term, return_counts=True)
        self.query, self.term = np.divmod(keys, max(1, len(self.vocabulary)))
        self.first = np.searchsorted(self.query, np.arange(len(texts) + 1))

    def weigh(self, n_documents: int, holding: np.ndarray) -> None:
        """Set the weights from the number of documents, and of those that hold each term."""
        self.weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * holding + 1))).astype(np.int64)[self.term] * self.repeats
        self.cell = (mix(self.vocabulary) % np.uint64(CELLS)).astype(np.int64)
        self.lookup = np.zeros((CELLS, len(self.first) - 1))
        np.add.at(self.lookup, (self.cell[self.term], self.query), self.weights)


class Impacts:
    """The impacts of query terms on a block of documents."""

    def __init__(self, texts: Texts, queries: Queries, n_documents: int, n_terms: int):
        self.queries, size = queries, len(queries.vocabulary)
        self.keys, often = _frequencies(texts, queries.vocabulary)
        length = 75 + 25 * texts.n_words * n_documents // n_terms
        self.impacts = 1_000_000_000 * often // (1000 * often + 12 * length[self.keys // size])

    def bounds(self, low: int, high: int) -> np.ndarray:
        """For the documents from ``low`` to ``high``, a bound of the score for each query."""
        size = len(self.queries.vocabulary)
        part = slice(*np.searchsorted(self.keys, (low * size, high * size)))
        text, term = np.divmod(self.keys[part], size)
        sketches = np.zeros((high - low, len(self.queries.lookup)))
        np.maximum.at(sketches, (text - low, self.queries.cell[term]), self.impacts[part])
        return sketches @ self.queries.lookup

    def scores(self, document: np.ndarray, query: np.ndarray) -> np.ndarray:
        """The exact score of each pair of a document and a query."""
        first = self.queries.first[query]
        n = self.queries.first[query + 1] - first
        ends = np.cumsum(n)
        at = np.arange(ends[-1]) + np.repeat(first - ends + n, n)
        keys = np.repeat(document, n) * len(self.queries.vocabulary) + self.queries.term[at]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.add.reduceat(np.where(self.keys[found] == keys, self.impacts[found], 0) * self.queries.weights[at], ends - n)


class Best:
    """The best documents of each query so far: higher scores first, then smaller ids."""

    def __init__(self, n_queries: int, size: int):
        self.scores, self.ids = np.zeros((n_queries, size), np.int64), np.full((n_queries, size), _NO_ID)

    def add(self, impacts: Impacts, ids: np.ndarray, low: int, high: int) -> None:
        """Score documents from the highest bound down, until none left can enter."""
        bounds, own = impacts.bounds(low, high), ids[low:high, None]
        size = min(self.scores.shape[1], high - low)
        while True:
            worst, worst_id = self.scores[:, -1], self.ids[:, -1]
            bounds[(bounds < worst) | ((bounds == worst) & (own >= worst_id)) | (bounds <= 0)] = -1
            next_up = np.argpartition(-bounds, size - 1, axis=0)[:size]
            rank, query = np.nonzero(np.take_along_axis(bounds, next_up, axis=0) > 0)
            if not len(rank):
                return
            document = next_up[rank, query]
            bounds[document, query] = -1
            scores, found = np.zeros((len(worst), size), np.int64), np.full((len(worst), size), _NO_ID)
            scores[query, rank], found[query, rank] = impacts.scores(document + low, query), own[document, 0]
            scores, found = np.concatenate((self.scores, scores), axis=1), np.concatenate((self.ids, found), axis=1)
            order = np.lexsort((found, -scores), axis=1)[:, : self.scores.shape[1]]
            self.scores, self.ids = np.take_along_axis(scores, order, axis=1), np.take_along_axis(found, order, axis=1)


def _count_terms(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """The documents with terms, all their terms, and how many documents hold each term of the vocabulary."""
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, block in blocks(batch.column(0)):
                texts = _terms(block)
                counts[:2] += (texts.n_words > 0).sum(), texts.n_words.sum()
                counts[2:] += np.bincount(_frequencies(texts, vocabulary)[0] % size, minlength=size)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["place", "n"])

    totals = np.zeros(size + 2, np.int64)
    for place, n in docs.select("text").mapInArrow(run, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect():
        totals[place] = n
    return int(totals[0]), int(totals[1]), totals[2:]


def _best_of_tasks(docs: DataFrame, texts: list[str | None], first_no: int, results: int) -> DataFrame | None:
    """``query_no, doc_id, score``: the best documents that each task has for the queries, numbered from ``first_no``."""
    queries = Queries(texts)
    if not len(queries.vocabulary):
        return None
    n_documents, n_terms, holding = _count_terms(docs, queries.vocabulary)
    queries.weigh(n_documents, holding)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(texts), results)
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for start, block in blocks(batch.column(1)):
                impacts = Impacts(_terms(block), queries, n_documents, max(1, n_terms))
                for low in range(0, len(block) if len(impacts.keys) else 0, _DOCUMENTS_AT_ONCE):
                    best.add(impacts, ids[start : start + len(block)], low, min(low + _DOCUMENTS_AT_ONCE, len(block)))
        query, rank = np.nonzero(best.scores)
        found = best.ids[query, rank]
        columns = [pa.array((query + first_no).astype(np.int32)), pa.array(found, mask=found == _NO_ID), pa.array(best.scores[query, rank])]
        yield pa.RecordBatch.from_arrays(columns, names=["query_no", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "query_no int, doc_id bigint, score bigint")


def _in_blocks(items: DataFrame) -> Iterator[list[Row]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and (len(block) == QUERIES_AT_ONCE or size + len(row["text"] or "") > CHARACTERS_AT_ONCE):
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row["text"] or "")
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """Rank all documents for each item and return the best.

    ``docs`` has a whole-number ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms are runs of digits, letters and characters
    beyond ASCII; only A to Z are lower-cased. Returns ``item_id, rank, doc_id, score`` for the ``results`` documents with the highest scores
    above 0, ranked from 1; of equal scores the smaller id comes first, and rows without an id come last. Repeated rows of
    either table count each. Null and empty texts have no terms: such documents match nothing, such items find nothing.
    """
    found, names = [], []
    for block in _in_blocks(items.select("item_id", "text")):
        found.append(_best_of_tasks(docs, [row["text"] for row in block], len(names), results))
        names += [row["item_id"] for row in block]
    found = [frame for frame in found if frame is not None]
    spark = docs.sparkSession
    ranked = found[0] if found else spark.createDataFrame([], "query_no int, doc_id bigint, score bigint")
    for frame in found[1:]:
        ranked = ranked.union(frame)
    order = W.partitionBy("query_no").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
    named = spark.createDataFrame(list(enumerate(names)), StructType([StructField("query_no", IntegerType()), items.schema["item_id"]]))
    return ranked.join(named, "query_no").select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, path: str) -> DataFrame:
    """The best of the ``documents`` for each item of the ``benchmark``, both under ``path``."""
    return search(spark.read.parquet(table_path(path, "documents")), spark.read.parquet(table_path(path, "benchmark")))
