"""Packing of tokenised documents into training sequences of one length."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.storage import documents, saved
from revspark.llm.wordhash import byte_slices

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
GROUP_DOCUMENTS = 4096
LONG_TEXT_CHARS = 100_000
TOKENIZER_FILE = "byte_bpe_50k.json"
ID_BYTES = 4
# A space between two ASCII letters starts a new word for the tokenizer, and no special token holds one.
_WORD_BREAK = re.compile(r"(?<=[A-Za-z])(?= [A-Za-z])")
# The tokenizer starts a new word wherever white space follows other characters.
_WORD = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
_RARE_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
KNOWN_WORDS = 200_000
KNOWN_WORD_CHARS = 40
_encoders: dict = {}


def split_at_words(text: str, size: int = LONG_TEXT_CHARS) -> list[str]:
    """Parts of about ``size`` characters whose tokens, one after another, are those of ``text``."""
    parts, start = [], 0
    while len(text) - start > size and (m := _WORD_BREAK.search(text, start + size)):
        parts.append(text[start : m.start()])
        start = m.start()
    return [*parts, text[start:]]


class WordEncoder:
    """Token ids of texts by the tokenizers library, which sees each frequent word once.

    Texts with white space other than space, tab and line ends go to the
    library as they are.
    """

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        split = [[text] if _RARE_SPACE.search(text) else _WORD.findall(text) for text in texts]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((word, array("I", e.ids).tobytes()) for word, e in zip(new, found, strict=True))
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > KNOWN_WORD_CHARS:
                del self.known[word]
        return ids


def _encoder(description: str) -> WordEncoder:
    if description not in _encoders:
        _encoders[description] = WordEncoder(description)
    return _encoders[description]


def encode(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, start, length, ids, doc_tokens): the tokens of every text and its end mark, ``capacity`` a row.

    ``ids`` holds them as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        description = f.read()
    key_type, end = docs.schema[key].dataType.simpleString(), array("I", [END_OF_DOCUMENT]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(description)
        for batch in batches:
            for first, last in byte_slices(batch.column(1)):
                rows = [split_at_words(t or "") for t in batch.column(1)[first:last].to_pylist()]
                found = iter(encoder.encode([p for row in rows for p in row]))
                owner, start, length, ids, totals = [], [], [], [], []
                for i, row in enumerate(rows):
                    tokens = b"".join([next(found) for _ in row]) + end
                    total = len(tokens) // ID_BYTES
                    for at in range(0, total, capacity):
                        owner.append(first + i)
                        start.append(at)
                        length.append(min(capacity, total - at))
                        ids.append(tokens[at * ID_BYTES : (at + capacity) * ID_BYTES])
                        totals.append(total)
                numbers = [pa.array(c, pa.int64()) for c in (start, length, totals)]
                columns = [batch.column(0).take(pa.array(owner, pa.int64())), *numbers[:2], pa.array(ids, pa.binary()), numbers[2]]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "start", "length", "ids", "doc_tokens"])

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return slim.mapInArrow(run, f"key {key_type}, start long, length long, ids binary, doc_tokens long")


class OpenBins:
    """Tournament tree of bin capacities: each node holds the larger of its two children's.

    The first bin with enough room is found, and its capacity updated, by one
    walk between root and leaf.
    """

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Index of the first bin with room for ``size``, which it takes."""
        at = 1
        while at < self.leaves:
            at *= 2
            if self.room[at] < size:
                at += 1
        found, self.room[at] = at - self.leaves, self.room[at] - size
        while at > 1:
            at //= 2
            self.room[at] = max(self.room[2 * at], self.room[2 * at + 1])
        return found


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each size: the largest first, each into the first bin with room."""
    bins, placed = OpenBins(len(sizes), capacity), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        placed[i] = bins.place(int(sizes[i]))
    return placed


def pack(sizes: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(item, start, length, bin, offset) of pieces that fill as few bins as can be.

    First-fit decreasing places items whole.  Bins beyond the fewest possible
    are then emptied, the least filled first, and their items cut to fill the
    gaps of the others, widest gap first.  Less than one bin's capacity stays
    unused over all bins.
    """
    placed = first_fit_decreasing(sizes, capacity)
    filled = np.bincount(placed, sizes, minlength=1).astype(np.int64)
    order = np.argsort(-filled, kind="stable")
    fewest = -(-int(sizes.sum()) // capacity)
    number = np.empty(len(filled), np.int64)
    number[order] = np.arange(len(filled))
    placed, used = number[placed], filled[order][:fewest]
    pieces, offsets = [], np.zeros(fewest, np.int64)
    for item in np.flatnonzero(placed < fewest).tolist():
        b, size = int(placed[item]), int(sizes[item])
        pieces.append((item, 0, size, b, int(offsets[b])))
        offsets[b] += size
    gap = fewest - 1
    for item in np.flatnonzero(placed >= fewest).tolist():
        start, size = 0, int(sizes[item])
        while start < size:
            while used[gap] == capacity:
                gap -= 1
            length = min(size - start, capacity - int(used[gap]))
            pieces.append((item, start, length, gap, int(used[gap])))
            used[gap] += length
            start += length
    return pieces


def _pack_group(capacity: int, names: list[str]):
    def run(group: pa.Table) -> pa.Table:
        item, start, length, bin_, offset = np.array(pack(group["length"].to_numpy(), capacity), np.int64).reshape(-1, 5).T
        rows = group.take(pa.array(item))
        ids = [rest[s * ID_BYTES : (s + n) * ID_BYTES] for rest, s, n in zip(rows["ids"].to_pylist(), start.tolist(), length.tolist(), strict=True)]
        # Odd numbers: even ones name the sequences that one document fills.
        sequence = ((rows["grp"].to_numpy() << 24) + bin_) * 2 + 1
        columns = [rows["key"], pa.array(rows["start"].to_numpy() + start), pa.array(length), pa.array(ids, pa.binary()), rows["doc_tokens"]]
        return pa.table([*columns, pa.array(sequence), pa.array(offset)], names=names)

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    group_documents: int = GROUP_DOCUMENTS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(key, start, length, ids, doc_tokens, sequence_id, offset): the pieces of ``docs`` in sequences.

    ``ids`` holds a piece's tokens as little-endian unsigned 32-bit numbers;
    every document ends with ``END_OF_DOCUMENT``.  A document fills whole
    sequences of its own first.  What is left of it, under one sequence, goes
    into a random group of about ``group_documents`` and is packed there with
    others, so that each group stays small however many rows there are and
    however many are equal.  A group leaves less than one sequence of padding.

    Null and empty texts are their end mark alone.  Repeated rows and equal or
    null keys are packed one by one.  An empty table gives no pieces.
    """
    # Numbered once and stored, so that the draw of groups is the same for whoever reads it.
    parts = saved(encode(docs, tokenizer_path, capacity, key, text).withColumn("row", F.monotonically_increasing_id()), "packing-tokens")
    columns = ["key", "start", "length", "ids", "doc_tokens"]
    full = parts.where(F.col("length") == capacity).select(*columns, (F.col("row") * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = parts.where(F.col("length") < capacity)
    groups = max(1, -(-rest.count() // group_documents))
    grouped = rest.select(*columns, F.pmod(F.xxhash64("row"), F.lit(groups)).alias("grp")).groupBy("grp")
    packed = grouped.applyInArrow(_pack_group(capacity, full.columns), full.schema)
    return full.unionByName(packed).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its tokens."""
    pieces = pack_documents(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
