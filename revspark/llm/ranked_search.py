"""Ranked lexical search over bit-sliced Bloom signatures of documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revspark.llm.storage import documents, saved
from revspark.llm.wordhash import TERM_BYTES, TERM_VALUES, byte_slices, hash_words, mix

TOP_DOCUMENTS = 10
HASHES = 3
BITS_PER_KEY = 10.4  # sets a quarter of the bits with three hashes a key
BLOCK_DOCUMENTS = 512
INDEX_SLICE_BYTES = 8 << 20
QUERY_BLOCK_CHARS = 250_000
LEVELS = 40
_STEP = 0x9E3779B97F4A7C15
_NO_ID = -(1 << 63)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all rows, repeats included, and the rows' bounds in them."""
    return hash_words(texts, TERM_BYTES, TERM_VALUES)


def distinct_terms(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, occurrences) of every distinct term of every row."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((words, row))
    words, row = words[order], row[order]
    first = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (row[1:] != row[:-1])])[: len(words)])
    return row[first], words[first], np.diff(np.append(first, len(words)))


def _positions(keys: np.ndarray, width: int) -> Iterator[np.ndarray]:
    for i in range(1, HASHES + 1):
        yield (mix(keys + np.uint64(i * _STEP & (1 << 64) - 1)) % np.uint64(width)).astype(np.int64)


def _level(term: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    """Key that says a document holds ``term`` at least 2**level times."""
    return mix(term ^ mix(np.atleast_1d(level).astype(np.uint64)))


def slices_of(rows: np.ndarray, keys: np.ndarray, n: int) -> tuple[int, np.ndarray]:
    """Bloom signatures of ``n`` documents turned by 90 degrees: one bitmap over the documents for each bit."""
    width = max(8, int(np.bincount(rows, minlength=1).max(initial=0) * BITS_PER_KEY))
    bits = np.zeros((width, n), bool)
    for at in _positions(keys, width):
        bits[at, rows] = True
    return width, np.packbits(bits, axis=1)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in byte_slices(batch.column(1), INDEX_SLICE_BYTES):
            ids = np.asarray(batch.column(0)[a:b])
            words, bounds = terms(batch.column(1)[a:b])
            row, term, times = distinct_terms(words, bounds)
            levels = np.floor(np.log2(times)).astype(np.int64) + 1
            level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
            row, keys = np.repeat(row, levels), _level(np.repeat(term, levels), level)
            counts = np.bincount(row, minlength=b - a)
            # Documents of like size share a block, as the fullest sets its width.
            order = np.argsort(counts, kind="stable")
            order = order[counts[order] > 0]
            ends = np.cumsum(counts)
            found = []
            while len(order):
                n = min(BLOCK_DOCUMENTS, int(np.searchsorted(counts[order], 2 * counts[order[0]], "right")))
                own, order = order[:n], order[n:]
                pick = np.concatenate([np.arange(ends[i] - counts[i], ends[i]) for i in own.tolist()])
                width, slices = slices_of(np.repeat(np.arange(n), counts[own]), keys[pick], n)
                found.append((ids[own], np.diff(bounds)[own], width, slices.tobytes()))
            docs, sizes, widths, bits = zip(*found, strict=True) if found else [()] * 4
            columns = [pa.array(docs, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int64())), pa.array(widths, pa.int32()), pa.array(bits, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["docs", "sizes", "width", "slices"])


def index_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(docs, sizes, width, slices): Bloom signatures of blocks of documents that hold a term, stored bit by bit.

    Besides each term, a signature holds a key for every power of two that the
    term's occurrences reach.  It takes about a quarter of the text's size.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_ID)).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(_index, "docs array<long>, sizes array<long>, width int, slices binary")


class QueryBlock:
    """The terms of some items and all that scoring needs, small enough for every task."""

    def __init__(self, texts: list[str | None]):
        words, bounds = terms(pa.array(texts, pa.string()))
        self.item, term, self.times = distinct_terms(words, bounds)
        self.terms, self.term = np.unique(term, return_inverse=True)

    def weigh(self, frequencies: dict[int, int], n_docs: int, n_terms: int) -> None:
        self.n_docs, self.n_terms = n_docs, n_terms
        found = [frequencies.get(i, 0) for i in range(len(self.terms))]
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in found], np.int64)

    def size_factor(self, size: int) -> int:
        return 100 - 75 + 75 * size * self.n_docs // self.n_terms

    def bounds(self, sizes: np.ndarray, width: int, slices: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """(item, highest possible score of each document) over one block of the index.

        Bitmaps of a term's slices, joined by AND, mark all documents that hold
        it, and a few others.  The highest power of two marked limits how often.
        """
        n = len(sizes)
        bits = np.frombuffer(slices, np.uint8).reshape(width, -1)
        levels = np.zeros((len(self.terms), n), np.uint8)
        open_, held = np.arange(len(self.terms)), None
        for level in range(LEVELS):
            maps = reduce(np.bitwise_and, (bits[at] for at in _positions(_level(self.terms[open_], level), width)))
            held = maps if held is None else held & maps
            some = held.any(axis=1)
            open_, held = open_[some], held[some]
            if not len(open_):
                break
            levels[open_] += np.unpackbits(held, axis=1, count=n)
        most = 2.0 ** np.arange(LEVELS + 1)[:, None] - 1  # occurrences
        factors = np.array([self.size_factor(s) for s in sizes.tolist()], float)
        share = (1e9 * most / (1e3 * most + 8 * factors)).astype(np.float32)
        parts = share[levels, np.arange(n)] * self.weights[:, None].astype(np.float32)
        edges = np.flatnonzero(np.diff(self.item, prepend=-1))
        for first, end in zip(edges.tolist(), [*edges[1:].tolist(), len(self.item)], strict=True):
            # Rounded up for what single precision may lose.
            yield int(self.item[first]), (self.times[first:end].astype(np.float32) @ parts[self.term[first:end]]) * 1.0001 + 1

    def score(self, items: list[int], words: np.ndarray) -> list[int]:
        """Exact scores of the document made of ``words`` for ``items``."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        tf = np.bincount(at[self.terms[at] == words], minlength=len(self.terms))
        parts = self.weights * ((1_000_000_000 * tf) // (1000 * tf + 8 * self.size_factor(len(words))))
        first, end = np.searchsorted(self.item, items), np.searchsorted(self.item, items, "right")
        return [int((self.times[a:b] * parts[self.term[a:b]]).sum()) for a, b in zip(first.tolist(), end.tolist(), strict=True)]


def _frequencies(block: QueryBlock):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(block.terms), np.int64)
        for batch in batches:
            for a, b in byte_slices(batch.column(0)):
                words, bounds = terms(batch.column(0)[a:b])
                at = np.minimum(np.searchsorted(block.terms, words), len(block.terms) - 1)
                known = block.terms[at] == words
                row = np.repeat(np.arange(b - a), np.diff(bounds))[known]
                pairs = np.unique(row * len(block.terms) + at[known])
                total += np.bincount(pairs % len(block.terms), minlength=len(block.terms))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "n"])

    return run


def _promising(block: QueryBlock, k: int):
    """The ``k`` documents of each partition with the highest possible scores for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for ids, sizes, width, slices in zip(*batch.columns, strict=True):
                ids = np.asarray(ids.values)
                for item, top in block.bounds(np.asarray(sizes.values), width.as_py(), slices.as_py()):
                    if item in best:
                        top, own = np.concatenate([best[item][0], top]), np.concatenate([best[item][1], ids])
                    else:
                        own = ids
                    pick = np.argsort(-top, kind="stable")[:k]
                    best[item] = top[pick], own[pick]
        rows = [(item, float(t), int(d)) for item, (top, own) in best.items() for t, d in zip(top, own, strict=True)]
        item, top, doc = zip(*rows, strict=True) if rows else [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(top, pa.float64()), pa.array(doc, pa.int64())], names=["item", "top", "doc"])

    return run


def _candidates(block: QueryBlock, least: dict[int, int]):
    """(doc, items) for which the document may reach the item's least score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sizes, width, slices in zip(*batch.columns, strict=True):
                found: dict[int, list[int]] = {}
                for item, top in block.bounds(np.asarray(sizes.values), width.as_py(), slices.as_py()):
                    for at in np.flatnonzero(top >= least.get(item, 1)).tolist():
                        found.setdefault(at, []).append(item)
                columns = [ids.values.take(pa.array(list(found), pa.int64())), pa.array(list(found.values()), pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "items"])

    return run


def _exact(block: QueryBlock):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(batch.column(1)):
                words, bounds = terms(batch.column(1)[a:b])
                rows = []
                for i, (doc, items) in enumerate(zip(batch.column(0)[a:b].to_pylist(), batch.column(2)[a:b].to_pylist(), strict=True)):
                    scores = block.score(items, words[bounds[i] : bounds[i + 1]])
                    rows += [(item, doc, score) for item, score in zip(items, scores, strict=True) if score > 0]
                item, doc, score = zip(*rows, strict=True) if rows else [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc, pa.int64()), pa.array(score, pa.int64())], names=["item", "doc", "score"])

    return run


def _best(rows: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each item; every task keeps that many before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, index: DataFrame, sizes: tuple[int, int], texts: list[str | None], k: int) -> DataFrame:
    """(item, rank, doc, score): the best documents for ``texts``, whose positions name the items."""
    block = QueryBlock(texts)
    frequencies = docs.select("text").mapInArrow(_frequencies(block), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    block.weigh({r.term: r.n for r in frequencies.collect()}, *sizes)  # one row a term of this block

    def score(candidates: DataFrame) -> DataFrame:
        return docs.join(candidates, "doc").select("doc", "text", "items").mapInArrow(_exact(block), "item int, doc long, score long")

    promising = index.mapInArrow(_promising(block, k), "item int, top double, doc long")
    promising = saved(_best(promising, [F.desc("top"), "doc"], k).groupBy("doc").agg(F.collect_set("item").alias("items")), "search-seeds")
    # At most k documents an item of this block.
    reached = score(F.broadcast(promising)).groupBy("item").agg(F.sort_array(F.collect_list("score"), False).alias("scores"))
    least = {r.item: r.scores[k - 1] for r in reached.where(F.size("scores") >= k).collect()}
    candidates = index.mapInArrow(_candidates(block, least), "doc long, items array<int>")
    candidates = candidates.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return _best(score(saved(candidates, "search-candidates")), [F.desc("score"), "doc"], k)


def _query_blocks(items: DataFrame, key: str, text: str) -> Iterator[list]:
    """The items in blocks of about ``QUERY_BLOCK_CHARS``."""
    block, size = [], 0
    for row in items.select(F.col(key).alias("key"), F.col(text).alias("text")).toLocalIterator():
        block.append(row)
        size += len(row.text or "")
        if size >= QUERY_BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = TOP_DOCUMENTS, item_key: str = "item_id", key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(item_key, rank, key, score): the ``k`` best documents for the text of each item, equal scores by ``key``.

    Terms are runs of letters, digits and non-ASCII characters, A to Z in lower
    case.  A document's score grows with each of the item's terms that it
    holds, more for rare terms and for short documents, and only documents that
    score above 0 count.  Null and empty texts hold no terms.  Repeated
    documents each take a rank, repeated items each get their ranking, and a
    null ``key`` comes before all others.

    Signatures bound every document's score from above.  The ``k`` documents
    with the highest bounds are scored first; their ``k``-th score then rules
    out most of the others, and all that may still reach it are scored exactly.
    Items are taken in blocks small enough for one task, each against all
    documents.
    """
    spark = docs.sparkSession
    slim = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_ID)).alias("doc"), F.col(text).alias("text"))
    index = saved(index_documents(docs, key, text), "search-index")
    totals = index.agg(F.sum(F.size("docs")).alias("docs"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("terms")).first()
    id_type, key_type = items.schema[item_key].dataType.simpleString(), docs.schema[key].dataType.simpleString()
    found = [spark.createDataFrame([], f"id {id_type}, rank int, doc long, score long")]
    for rows in _query_blocks(items, item_key, text) if totals.docs else ():
        if not len(terms(pa.array([r.text for r in rows], pa.string()))[0]):
            continue
        names = spark.createDataFrame([(i, r.key) for i, r in enumerate(rows)], f"item int, id {id_type}")
        best = _search_block(slim, index, (totals.docs, totals.terms), [r.text for r in rows], k)
        found.append(best.join(F.broadcast(names), "item").select("id", "rank", "doc", "score"))
    best = reduce(DataFrame.unionByName, found)
    doc = F.when(F.col("doc") != _NO_ID, F.col("doc")).cast(key_type)
    return best.select(F.col("id").alias(item_key), "rank", doc.alias(key), "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
