"""Ranked lexical search in reverse: the items to look up stay, the documents stream past.

An inverted index of the items' terms is broadcast.  Each document's term counts run through it once
and raise the scores of the items that share a term; every task keeps a bounded heap of the best
documents for each item, and the heaps are merged at the end.  A document is never indexed, so the
corpus is read twice (for its statistics, and for the scores) and hardly shuffled.

Items are taken in blocks of a bounded number of terms, so what is broadcast doesn't grow with them.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetlens.sources.workspace import materialize

BEST = 10
BLOCK_TERMS = 1_000_000  # terms of items, repeats among items included, in one broadcast index
WEIGHT_SCALE, TERM_SCALE, SATURATION, LENGTH_PERCENT = 1000, 10 ** 9, 8, 90

# ASCII letters and digits and all bytes of other characters make up terms; A-Z become a-z.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order and with repeats; a null text has none."""
    return (text or b"").translate(_FOLDED).split()


def term_weight(documents: int, holding: int) -> int:
    """How much a term tells that `holding` of `documents` hold."""
    return floor(WEIGHT_SCALE * log((2 * documents + 2) / (2 * holding + 1)))


def length_norm(length: int, documents: int, total: int) -> int:
    """A document's length relative to the mean, in hundredths, for the most part."""
    return 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * documents // total


def _texts(table: DataFrame, key: str) -> DataFrame:
    return table.select(F.col(key).cast("long").alias("key"),
                        F.col("text").cast("string").cast("binary").alias("text")).where("key is not null")


def _item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term) once for every term of an item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(t.as_py()))) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(found, pa.list_(pa.binary()))],
                                             ["item_id", "terms"])
    rows = _texts(items, "item_id").mapInArrow(run, "item_id long, terms array<binary>")
    return rows.select("item_id", F.explode("terms").alias("term")).distinct()


def _count(wanted) -> Callable:
    """Counts, over the documents of a task, those that hold each wanted term; the row without a term
    has the number of documents with any term, and of all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter = Counter()
        documents = total = 0
        for batch in batches:
            for text in batch["text"]:
                found = terms(text.as_py())
                documents += bool(found)
                total += len(found)
                holding.update(wanted.value.keys() & set(found))
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *holding], pa.binary()), pa.array([documents, *holding.values()], pa.int64()),
             pa.array([total] + [0] * len(holding), pa.int64())], ["term", "documents", "total"])
    return run


def _score(index, ids: np.ndarray, documents: int, total: int, count: int) -> Callable:
    """Streams documents through the index (term -> weight, places of its items in `ids`)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = index.value
        best: list[list[tuple[int, int]]] = [[] for _ in ids]
        least = np.ones(len(ids), np.int64)  # the score that a document must reach, for each item
        for batch in batches:
            for doc_id, text in zip(batch["key"].to_pylist(), batch["text"]):
                found = terms(text.as_py())
                if not found:
                    continue
                norm = SATURATION * length_norm(len(found), documents, total)
                scores = np.zeros(len(ids), np.int64)
                for term, times in Counter(found).items():
                    if term in postings:
                        weight, places = postings[term]
                        scores[places] += weight * (TERM_SCALE * times // (1000 * times + norm))
                for place in np.flatnonzero(scores >= least).tolist():
                    heap, entry = best[place], (int(scores[place]), -doc_id)
                    if len(heap) < count:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == count:
                        least[place] = max(1, heap[0][0])
        rows = [(item, -doc, score) for item, heap in zip(ids.tolist(), best) for score, doc in heap]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         ["item_id", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, item_terms: DataFrame, count: int) -> DataFrame:
    """The best documents of each task for the items of one block."""
    context = docs.sparkSession.sparkContext
    items_of: dict[bytes, list[int]] = defaultdict(list)
    places: dict[int, int] = {}
    for item, term in item_terms.toLocalIterator():
        items_of[bytes(term)].append(places.setdefault(item, len(places)))
    counted = (docs.mapInArrow(_count(context.broadcast(dict.fromkeys(items_of))),
                               "term binary, documents long, total long")
               .groupBy("term").agg(F.sum("documents"), F.sum("total")).collect())
    documents, total = next(((n, length) for term, n, length in counted if term is None), (0, 0))
    index = {bytes(term): (term_weight(documents, n), np.array(items_of[bytes(term)]))
             for term, n, _ in counted if term is not None}
    return docs.mapInArrow(_score(context.broadcast(index), np.array(list(places), np.int64), documents,
                                  total, count), "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, count: int = BEST) -> DataFrame:
    """The `count` documents that match each item best, of `docs` (doc_id, text) and `items`
    (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, highest first and ties by doc_id.  A score adds
    up the item's terms, once each: a term's weight falls with the documents that hold it, and its
    occurrences count less the more there are and the longer the document is.  Only scores above 0
    are listed, so an item without terms has no rows.  Null texts have no terms; rows without an ID
    take no part; rows that share an item_id are one item with the terms of all; repeated documents
    are ranked each.  Empty tables give an empty result.
    """
    item_terms = materialize(_item_terms(items), "item_terms")
    blocks = max(1, -(-item_terms.count() // BLOCK_TERMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    texts = _texts(docs, "doc_id")
    found = reduce(DataFrame.unionByName, (_search_block(texts, item_terms.where(block == number), count)
                                           for number in range(blocks)))
    rank = F.row_number().over(W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test passages."""
    return search(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
