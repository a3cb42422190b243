"""Documents whose word shingles overlap: a Jaccard join with Bayesian pruning."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.graph import components
from revspark.llm.storage import documents, saved
from revspark.llm.wordhash import byte_slices, hash_words, mix, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 4
MISS_RATE = 1e-6
COMPARE_STEP = 16
BLOCK_TEXTS = 256
BLOCK_BYTES = 8 << 20
_SEEDS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019)) | np.uint64(1)


def shingles(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    words, bounds = hash_words(texts)
    runs = window_hashes(words, width, 1_099_511_628_211)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        own = runs[a : b - width + 1] if b - a >= width else window_hashes(words[a:b], b - a, 31)[:1] if b > a else runs[:0]
        found.append(np.unique(own))
    return found


def minhashes(found: list[np.ndarray]) -> np.ndarray:
    """A row of 32-bit MinHash values for each set; sets must not be empty."""
    joined = np.concatenate(found)
    starts = np.cumsum([0, *[len(x) for x in found[:-1]]])
    lanes = [np.minimum.reduceat((joined * seed) ^ ((joined * seed) >> np.uint64(32)), starts) for seed in _SEEDS]
    return mix(np.stack(lanes, axis=1)).astype(np.uint32)


@lru_cache
def fewest_matches(threshold: float = SIMILARITY, miss_rate: float = MISS_RATE) -> tuple[tuple[int, int], ...]:
    """(n, m): a pair is dropped after n compared values if fewer than m agree.

    With a uniform prior, the similarity given m matches in n values follows a
    Beta(m + 1, n - m + 1) distribution.  Its mass above ``threshold`` is the
    chance that at most m of n + 1 tries succeed at that rate, a finite sum.
    """
    def chance(m, n):
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    steps = range(COMPARE_STEP, BANDS * BAND_ROWS + 1, COMPARE_STEP)
    return tuple((n, next(m for m in range(n + 1) if chance(m, n) >= miss_rate)) for n in steps)


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], same: bool, threshold: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sets with a Jaccard similarity of at least ``threshold``; i < j if both sides are the same.

    MinHash values are compared a few at a time, and pairs that have become
    hopeless are dropped; the rest is counted exactly.
    """
    a, b = minhashes(left), minhashes(right)
    i, j = np.triu_indices(len(left), 1) if same else (x.ravel() for x in np.indices((len(left), len(right))))
    agree, done = np.zeros(len(i), np.int32), 0
    for n, least in fewest_matches(threshold):
        agree += (a[i, done:n] == b[j, done:n]).sum(axis=1, dtype=np.int32)
        keep = agree >= least
        i, j, agree, done = i[keep], j[keep], agree[keep], n
    if len(i) < 64:
        common = np.array([len(np.intersect1d(left[x], right[y], assume_unique=True)) for x, y in zip(i, j, strict=True)], np.int64)
    else:
        common = _common_counts(left, right)[i, j]
    total = np.array([len(x) for x in left])[i] + np.array([len(x) for x in right])[j] - common
    good = common >= threshold * total - 1e-9
    return i[good], j[good]


def _common_counts(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements each pair of sets shares, by matrix products over slices of the shared elements."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(shared), columns):
        part = shared[first : first + columns]
        sides = []
        for sets in (left, right):
            m = np.zeros((len(sets), len(part)), np.float32)
            for row, x in enumerate(sets):
                x = x[np.searchsorted(x, part[0]) : np.searchsorted(x, part[-1], "right")]
                at = np.searchsorted(part, x)
                m[row, at[part[at] == x]] = 1
            sides.append(m)
        counts += sides[0] @ sides[1].T
    return counts.astype(np.int64)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, key, bytes, keys) for each (id, key, text) row with words: a hash for each band of its MinHash values."""
    for batch in batches:
        for first, end in byte_slices(batch.column(2)):
            found = shingles(batch.column(2)[first:end])
            full = np.flatnonzero([len(x) for x in found])
            if not len(full):
                continue
            bands = minhashes([found[i] for i in full]).reshape(len(full), BANDS, BAND_ROWS).astype(np.uint64)
            keys = np.zeros((len(full), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(BAND_ROWS):
                keys = mix(keys * np.uint64(1_099_511_628_211) + bands[:, :, row])
            values = pa.array(keys.ravel().view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS), values)
            ids, texts = (batch.column(c)[first:end].take(pa.array(full)) for c in (0, 1))
            size = pc.binary_length(batch.column(2)[first:end].take(pa.array(full))).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, texts, size, lists], names=["doc_id", "key", "size", "bands"])


def _compare_blocks(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                i, j = batch.column("i")[row].as_py(), batch.column("j")[row].as_py()
                items = batch.column("items")[row].values
                ids, sides = np.asarray(items.field("id")), np.asarray(items.field("block"))
                texts = items.field("text")
                sets = [own for first, end in byte_slices(texts) for own in shingles(texts[first:end])]
                at = [np.flatnonzero(sides == side) for side in ((i,) if i == j else (i, j))]
                if len(at) == 2 and not (len(at[0]) and len(at[1])):
                    continue
                x, y = similar_pairs([sets[k] for k in at[0]], [sets[k] for k in at[-1]], i == j, threshold)
                a, b = ids[at[0]][x], ids[at[-1]][y]
                nodes, links = np.unique(np.concatenate([a, b]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(_roots(nodes, a, b)), pa.array(links)], names=["id", "root", "links"])

    return run


def _roots(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that links lead to, for each node."""
    x, y, root = np.searchsorted(nodes, a), np.searchsorted(nodes, b), np.arange(len(nodes))
    while True:
        new = root.copy()
        np.minimum.at(new, x, root[y])
        np.minimum.at(new, y, root[x])
        new = new[new]
        if (new == root).all():
            return nodes[root]
        root = new


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, links, copies) for every row: its group of near copies.

    Two texts are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``threshold``; a group is all that links connect, and
    ``class_id`` its smallest doc_id.  ``links`` counts the other distinct texts
    linked to this one, ``copies`` the rows with exactly this text.  Null texts
    and texts without words are alone, and so are rows without an id.  Repeated
    ids count as one document.

    Copies of a text are joined first.  MinHash bands then give rough groups,
    in which each text moves once.  Inside a group all pairs are compared in
    blocks of about ``BLOCK_TEXTS`` texts, or fewer where they are long, so that
    a large group is spread over many tasks and only counts leave them.

    Of the pairs just at a ``threshold`` of 0.8, 3 in 100,000 share no band and
    are missed, and fewer of those more alike.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2("text", 256).alias("key"), "text")
    usable = rows.where("doc_id IS NOT NULL AND text IS NOT NULL")
    banded = saved(usable.mapInArrow(_band_keys, "doc_id long, key string, size long, bands array<long>"), "near-bands")
    texts = banded.groupBy("key").agg(F.min(F.struct("doc_id", "bands")).alias("_m"), F.countDistinct("doc_id").alias("copies"), F.max("size").alias("size"))
    texts = saved(texts.select("key", F.col("_m.doc_id").alias("id"), "_m.bands", "copies", "size"), "near-texts")

    buckets = texts.select("id", F.explode("bands").alias("band"))
    heads = saved(buckets.groupBy("band").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "near-heads")
    rough = components(buckets.join(heads, "band").where("id <> head").select(F.col("id").alias("src"), F.col("head").alias("dst")).distinct())
    rough = saved(rough, "near-groups")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("size") / BLOCK_BYTES)).cast("int")
    sizes = saved(rough.join(texts.select(F.col("id").alias("node"), "size"), "node").groupBy("component").agg(blocks.alias("blocks")), "near-sizes")
    placed = rough.join(sizes, "component").select("component", "blocks", F.col("node").alias("doc_id"), F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))

    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least("block", b).alias("i"), F.greatest("block", b).alias("j")))
    pairs = (
        usable.join(saved(placed, "near-blocks"), "doc_id")
        .select("component", F.inline(others), F.struct(F.col("doc_id").alias("id"), "block", "text").alias("item"))
        .groupBy("component", "i", "j")
        .agg(F.collect_list("item").alias("items"))
        .select("i", "j", "items")
    )
    linked = saved(pairs.mapInArrow(_compare_blocks(threshold), "id long, root long, links long"), "near-links")
    classes = components(linked.select(F.col("id").alias("src"), F.col("root").alias("dst")).distinct())
    counts = linked.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links"))
    found = texts.select("key", F.col("id").alias("node"), "copies").join(classes, "node", "left").join(counts, "node", "left")
    found = saved(found.select("key", "copies", F.coalesce("component", "node").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")), "near-classes")
    members = banded.select("doc_id", "key").distinct().join(found, "key").select("doc_id", "class_id", "links", "copies")
    single = rows.select("doc_id").join(banded.select("doc_id").distinct(), "doc_id", "left_anti")
    return members.unionByName(single.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links"), F.lit(1).cast("long").alias("copies")))


def drop_near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest doc_id."""
    surplus = saved(near_duplicates(docs, threshold).where("doc_id <> class_id").select("doc_id"), "near-surplus")
    return docs.join(surplus.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies, number of links and number of exact copies of every document."""
    return near_duplicates(documents(spark, data_dir))
