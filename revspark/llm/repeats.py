"""Passages that stand earlier in the corpus, found by recompression and removed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.storage import documents, saved
from revspark.llm.wordhash import byte_slices, hash_words, mix, span_hashes, window_hashes

WINDOW_WORDS = 20
LONG_SYMBOL_WORDS = 40
_KEY_BASE, _CHECK_BASE = 0x5851F42D4C957F2D, 0x14057B7EF767814F
_NO_ID = -(1 << 63)
_SYMBOLS = "array<struct<name:long,check:int,start:int,end:int>>"
_STRETCHES = "array<struct<name:long,start:int,end:int>>"
_RANGES = "array<struct<start:int,end:int>>"


def recompress(words: np.ndarray, bounds: np.ndarray, least: int = LONG_SYMBOL_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, start, end) of all symbols of ``least`` words or more, over rows that end at ``bounds``.

    A round joins runs of one symbol, then pairs of neighbours whose first is a
    left and whose second is a right symbol by a bit of their names.  A name
    depends on the symbols joined alone, so that it is the same wherever in the
    corpus it is given.  Rounds go on until each row is one symbol.
    """
    name, start, end = words, np.arange(len(words)), np.arange(len(words)) + 1
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found = [(name[:0], start[:0], end[:0])]
    turn = 0
    while (row[1:] == row[:-1]).any():
        turn += 1
        for joins_runs in (True, False):
            tie = row[1:] == row[:-1]
            if joins_runs:
                tie &= name[1:] == name[:-1]
            else:
                side = (mix(name + np.uint64(turn)) & np.uint64(1)).astype(bool)
                tie &= ~side[:-1] & side[1:]
            first = np.flatnonzero(np.concatenate([[True], ~tie]))
            last = np.append(first[1:], len(name)) - 1
            made = last > first
            if joins_runs:
                joined = mix(name[first] * np.uint64(_KEY_BASE) + (last - first).astype(np.uint64))
            else:
                joined = mix(mix(name[first] + np.uint64(turn)) * np.uint64(_CHECK_BASE) + name[last])
            name, start, end, row = np.where(made, joined, name[first]), start[first], end[last], row[first]
            long = made & (end - start >= least)
            found.append((name[long], start[long], end[long]))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def window_symbols(words: np.ndarray, bounds: np.ndarray, width: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, start, end): runs of windows that share one interior symbol, by the windows' starts.

    The symbol of a window is the stretch of half its words that has the least
    name, the first of equals.  Equal windows have it at the same place.
    """
    half = width // 2
    windows = np.flatnonzero(np.arange(len(words)) + width <= np.repeat(bounds[1:], np.diff(bounds)))
    if not len(windows):
        return words[:0], windows, windows
    names = window_hashes(words, half, _KEY_BASE)
    at = np.lib.stride_tricks.sliding_window_view(names, width - half + 1).argmin(axis=1)[windows] + windows
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(windows) != 1)]))
    return names[at[first]], windows[first], windows[np.append(first[1:], len(windows)) - 1] + 1


def _structs(n: int, owner: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """One list of structs for each of ``n`` rows; ``owner`` names the row of each struct, in order."""
    values = pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], list(fields))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), values)


def _parse(width: int):
    """Long symbols and window symbols of every text; positions count from the text's start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(batch.column(1)):
                words, bounds = hash_words(batch.column(1)[a:b])
                lists = []
                for name, start, end, checked in ((*recompress(words, bounds, 2 * width), True), (*window_symbols(words, bounds, width), False)):
                    row = np.searchsorted(bounds, start, "right") - 1
                    order = np.argsort(row, kind="stable")
                    row, start, end, fields = row[order], start[order], end[order], {"name": name[order].view(np.int64)}
                    if checked:
                        fields["check"] = (span_hashes(words, start, end) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    fields |= {"start": (start - bounds[row]).astype(np.int32), "end": (end - bounds[row]).astype(np.int32)}
                    lists.append(_structs(b - a, row, **fields))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *lists], names=["doc", "symbols", "stretches"])

    return run


def _covered(ranges: pa.Scalar, size: int) -> np.ndarray:
    """Which of the places 0 to ``size`` - 1 lie in one of the ranges."""
    edges = np.zeros(size + 1, np.int64)
    if ranges.is_valid:
        start, end = (np.minimum(np.asarray(ranges.values.field(i)), size) for i in (0, 1))
        edges += np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(edges[:-1]) > 0


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of windows that are not all within ``settled``."""
    for batch in batches:
        keep = []
        for stretches, settled in zip(batch.column(1), batch.column(2), strict=True):
            start, end = np.asarray(stretches.values.field(1)), np.asarray(stretches.values.field(2))
            done = np.concatenate([[0], np.cumsum(_covered(settled, int(end.max(initial=0))))])
            keep.append(done[end] - done[start] < end - start)
        doc = batch.column(0).take(pa.array(np.repeat(np.arange(len(keep)), [k.sum() for k in keep])))
        found = batch.column(1).flatten().filter(pa.array(np.concatenate([*keep, np.zeros(0, bool)])))
        yield pa.RecordBatch.from_arrays([doc, *found.flatten()], names=["doc", "name", "start", "end"])


def _windows(width: int):
    """(key, check, doc, start) of the windows that start in the given ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(batch.column(1)):
                words, bounds = hash_words(batch.column(1)[a:b])
                sizes = np.maximum(np.diff(bounds) - width + 1, 0)
                starts = [np.flatnonzero(_covered(r, n)) for r, n in zip(batch.column(2)[a:b], sizes.tolist(), strict=True)]
                row = np.repeat(np.arange(b - a), [len(s) for s in starts])
                start = np.concatenate(starts)
                at = start + bounds[row]
                key = window_hashes(words, width, _KEY_BASE)[at].view(np.int64)
                check = (window_hashes(words, width, _CHECK_BASE)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                columns = [pa.array(key), pa.array(check), batch.column(0)[a:b].take(pa.array(row)), pa.array(start.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "check", "doc", "start"])

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, texts = [], [], []
        for text, cuts in zip(batch.column(1), batch.column(2), strict=True):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            totals.append(len(words))
            if cuts.is_valid:
                words = [w for w, gone in zip(words, _covered(cuts, len(words)).tolist(), strict=True) if not gone]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        columns = [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept_text"])


def _later(places: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``places`` but for the first of each group of equal ``keys``, by doc and start."""
    first = places.groupBy(*keys).agg(F.min(F.struct("doc", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    first = saved(first.where("n > 1").select(*keys, "first"), name)
    return places.join(first, keys).where("doc <> first.doc OR start <> first.start")


def _ranges(places: DataFrame, name: str) -> DataFrame:
    """(doc, name): all ranges of each document that has any."""
    return places.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias(name))


def remove_repeats(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text): every text without passages that stand earlier.

    A word, a run of characters other than ASCII whitespace, goes if it lies in
    a window of ``width`` words that also starts earlier: in a smaller doc_id,
    or further up in the same document.  Windows are judged on the texts as
    given.  Kept words are joined by one space.  Null and empty texts have no
    words.  Rows with equal ids count as one document, in which only the start
    decides; a null id comes before all others.

    The corpus is recompressed: rounds of joining give equal stretches equal
    symbols, up to one symbol a text.  Where a long symbol is not the first of
    its name, it settles all windows inside at once.  The first place of any
    window is never settled so, hence the windows left need comparing only with
    each other, and only where an interior symbol of theirs is shared.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), "text")
    parsed = saved(rows.mapInArrow(_parse(width), f"doc long, symbols {_SYMBOLS}, stretches {_STRETCHES}"), "repeat-symbols")
    copied = saved(_later(parsed.select("doc", F.inline("symbols")), ["name", "check"], "repeat-long-firsts").select("doc", "start", "end"), "repeat-long")

    settled = _ranges(copied.select("doc", "start", (F.col("end") - width + 1).alias("end")), "settled")
    open_ = parsed.select("doc", "stretches").join(settled, "doc", "left").mapInArrow(_open, "doc long, name long, start int, end int")
    open_ = saved(open_, "repeat-open")
    shared = saved(open_.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name"), "repeat-shared")
    doubtful = saved(_ranges(open_.join(shared, "name"), "ranges"), "repeat-doubtful")

    windows = saved(rows.join(doubtful, "doc").mapInArrow(_windows(width), "key long, check int, doc long, start int"), "repeat-windows")
    later = _later(windows, ["key", "check"], "repeat-firsts").select("doc", "start", (F.col("start") + width).alias("end"))
    cuts = saved(_ranges(copied.unionByName(later), "cuts"), "repeat-cuts")
    kept = rows.join(cuts, "doc", "left").mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept_text string")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what stays of every document."""
    kept = remove_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
