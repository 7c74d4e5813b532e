"""Ranked lexical search: term weights of queries times term impacts of documents, in dense tiles."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropflow.llm.tables import text_slices
from cropflow.session import materialize

SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
UPPER = bytes(range(ord("A"), ord("Z") + 1))
FOLDED = bytes.maketrans(SEPARATORS + UPPER, b" " * len(SEPARATORS) + UPPER.lower())
ITEMS_AT_ONCE = 2_048  # queries that share a pass over the documents
TILE_TERMS = 4_096
TILE_CELLS = 2_000_000
MOST_IMPACT = 1_000_000
EXACT = 1 << 53  # whole numbers below are exact in double precision


def terms(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, with A to Z in lower case; none for null.

    Upper-case letters beyond ASCII stay as they are.
    """
    return text.encode().translate(FOLDED).split() if text else []


def _count_terms(vocabulary: dict[bytes, int]):
    """Per document its number of terms, and those of the vocabulary with their number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                sizes, found, times = [], [], []
                for text in texts:
                    own = terms(text)
                    known = np.array([n for n in map(vocabulary.get, own) if n is not None], np.uint32)
                    numbers, counts = np.unique(known, return_counts=True)
                    sizes.append(len(own))
                    found.append(numbers.tobytes())
                    times.append(counts.astype(np.uint32).tobytes())
                columns = [part.column("id"), pa.array(sizes, pa.int64()), pa.array(found, pa.binary()), pa.array(times, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "terms", "times"])

    return run


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed ones, and the row of each."""
    packed = column.to_pylist()
    lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    return np.frombuffer(b"".join(packed), np.uint32), np.repeat(np.arange(len(packed)), lengths)


def _count_documents(terms_known: int):
    """Per task the documents that hold each term of the vocabulary."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms_known, np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch.column("terms"))[0], minlength=terms_known)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], names=["term", "n"])

    return run


def _products(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Exact scores (queries by documents), summed over tiles of the vocabulary."""
    scores = np.zeros((len(weights), impacts.shape[1]), np.int64)
    for at in range(0, weights.shape[1], TILE_TERMS):
        tile, other = weights[:, at : at + TILE_TERMS], impacts[at : at + TILE_TERMS]
        if int(tile.sum(axis=1).max(initial=0)) * MOST_IMPACT < EXACT:
            scores += (tile.astype(np.float64) @ other.astype(np.float64)).astype(np.int64)
        else:
            scores += tile @ other
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best scores above 0, ties by smaller id."""
    found = np.flatnonzero(scores > 0)
    if len(found) > k:
        least = np.partition(scores[found], len(found) - k)[len(found) - k]
        found = found[scores[found] >= least]  # all that tie with the last place
    return found[np.lexsort((ids[found], -scores[found]))[:k]]


def _search(weights: np.ndarray, documents: int, all_terms: int, k: int):
    """Each task keeps its best documents per query."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(weights)
        tile = max(64, TILE_CELLS // max(weights.shape[1], 1))
        for batch in batches:
            for at in range(0, batch.num_rows, tile):
                part = batch.slice(at, tile)
                ids, sizes = part.column("id").to_numpy(), part.column("size").to_numpy()
                numbers, rows = _numbers(part.column("terms"))
                times = _numbers(part.column("times"))[0].astype(np.int64)
                length = 75 + 25 * sizes * documents // all_terms
                impacts = np.zeros((weights.shape[1], part.num_rows), np.int64)
                impacts[numbers, rows] = 1_000_000_000 * times // (1000 * times + 12 * length[rows])
                for i, scores in enumerate(_products(weights, impacts)):
                    new = _best(scores, ids, k)
                    if len(new):
                        every, own = np.append(top[i][0], scores[new]), np.append(top[i][1], ids[new])
                        order = _best(every, own, k)
                        top[i] = every[order], own[order]
        item = np.repeat(np.arange(len(top), dtype=np.int32), [len(s) for s, _ in top])
        columns = [pa.array(item), *(pa.array(np.concatenate(c)) for c in (zip(*top) if top else ([], [])))]
        yield pa.RecordBatch.from_arrays([columns[0], columns[2], columns[1]], names=["item", "doc_id", "score"])

    return run


def _ranked(docs: DataFrame, items: list[tuple[object, list[bytes]]], k: int) -> DataFrame:
    """(item, rank, doc_id, score) of one block of queries; ``item`` is the place in the block."""
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for _, own in items for t in own))}
    counted = materialize(docs.mapInArrow(_count_terms(vocabulary), "id bigint, size bigint, terms binary, times binary"))
    documents, all_terms = counted.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in counted.mapInArrow(_count_documents(len(vocabulary)), "term int, n bigint").groupBy("term").agg(F.sum("n")).collect():
        holding[row[0]] = row[1]  # at most one row for each term of the queries
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
    weights = np.zeros((len(items), len(vocabulary)), np.int64)
    for i, (_, own) in enumerate(items):
        for term in own:
            weights[i, vocabulary[term]] += weight[vocabulary[term]]
    found = counted.where("size > 0").mapInArrow(_search(weights, documents, max(all_terms, 1), k), "item int, doc_id bigint, score bigint")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def ranked_search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each item: ``item_col``, ``rank``, ``doc_id`` and ``score``.

    Rare terms weigh more, further occurrences in a document add less, and long
    documents are discounted; scores are whole numbers, and ties go to the
    smaller id. Only scores above 0 count, so items without terms (null texts
    too) have no rows. Documents need an id to take part; equal ids are ranked
    row by row. Items are the queries: they are read in blocks of bounded
    number, and each block is one pass over all documents.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    kind = items.schema[item_col].dataType.simpleString()
    queries = ((r[0], terms(r[1])) for r in items.select(item_col, item_text_col).toLocalIterator())
    result = spark.createDataFrame([], f"`{item_col}` {kind}, rank int, doc_id bigint, score bigint")
    while block := list(islice(queries, ITEMS_AT_ONCE)):
        names = F.broadcast(spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"item int, `{item_col}` {kind}"))
        result = result.unionByName(_ranked(rows, block, k).join(names, "item").select(item_col, "rank", "doc_id", "score"))
    return result
