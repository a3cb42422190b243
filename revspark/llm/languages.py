"""Language identification with a Bloom filter whose slots hold one bit per language."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revspark.llm.storage import documents
from revspark.llm.wordhash import byte_slices, mix

TRAINING_TEXTS = 300
GRAMS_PER_LANGUAGE = 20_000
GRAM_CHARS = 4
SLOT_BITS = 18
UNDECIDED = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space for anything but letters."""
    table = np.full(0x110000, 32, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``GRAM_CHARS`` characters with letters in the middle, their row bounds, letters by row."""
    bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    joined = "\n".join(texts) + "\n"
    points = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.uint64)
    padded = np.concatenate([[np.uint64(32)], points, np.full(GRAM_CHARS, 32, np.uint64)])
    n = len(points)
    value = np.zeros(n, np.uint64)
    for k in range(GRAM_CHARS):
        value = (value << np.uint64(16)) ^ padded[k : k + n]
    real = (padded[1 : n + 1] != 32) & (padded[2 : n + 2] != 32)
    at = np.flatnonzero(real)
    letters = np.add.reduceat(points != 32, bounds[:-1], dtype=np.int64) if n else np.zeros(len(texts), np.int64)
    return mix(value[at]), np.searchsorted(at, bounds), letters


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64), (grams & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


class LanguageFilter:
    """Which languages know an n-gram, in two table reads for each 64 of them.

    Each slot is a bit mask of languages, of as many 64-bit words as they need.  The masks at an n-gram's two slots,
    combined by AND, hold every language that has the n-gram, and now and then
    another one by chance; ``chance`` is that rate for each language.
    """

    def __init__(self, examples: dict[str, list[str]]):
        self.languages = sorted(examples)
        self.slots = np.zeros((-(-len(examples) // 64), 1 << SLOT_BITS), np.uint64)
        for i, language in enumerate(self.languages):
            grams, counts = np.unique(_grams(examples[language])[0], return_counts=True)
            often = grams[np.lexsort((grams, -counts))[:GRAMS_PER_LANGUAGE]]
            for at in _slots(often):
                self.slots[i // 64, at] |= np.uint64(1 << i % 64)
        filled = [float(((self.slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean()) for i in range(len(self.languages))]
        self.chance = np.array(filled) ** 2

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language of each text and its share of n-grams known there, corrected for chance hits."""
        grams, bounds, letters = _grams(texts)
        first, second = _slots(grams)
        total = np.maximum(np.diff(bounds), 1)
        shares = np.zeros((len(self.languages), len(texts)))
        for i in range(len(self.languages)):
            if i % 64 == 0:
                masks = self.slots[i // 64, first] & self.slots[i // 64, second]
            hits = np.concatenate([[0], np.cumsum((masks >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)])
            shares[i] = (hits[bounds[1:]] - hits[bounds[:-1]]) / total
        if not self.languages:
            return [UNDECIDED] * len(texts), [0.0] * len(texts)
        scores = np.clip((shares - self.chance[:, None]) / np.maximum(1 - self.chance[:, None], 1e-9), 0, 1)
        best = scores.argmax(axis=0)
        known = letters > 0
        return (
            [self.languages[b] if k else UNDECIDED for b, k in zip(best, known, strict=True)],
            [float(scores[b, i]) if k else 0.0 for i, (b, k) in enumerate(zip(best, known, strict=True))],
        )


def learn_languages(labelled: DataFrame, per_language: int = TRAINING_TEXTS) -> LanguageFilter:
    """A filter learnt from ``text`` and ``lang``, with at most ``per_language`` texts of each language.

    Rows without either are left out.  Texts are picked by a hash of their
    content, so reruns agree.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    rows = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    picked = rows.withColumn("_at", F.row_number().over(order)).where(F.col("_at") <= per_language)
    examples: dict[str, list[str]] = {}
    for row in picked.select("lang", "text").toLocalIterator():
        examples.setdefault(row.lang, []).append(row.text)
    return LanguageFilter(examples)


def identify_languages(docs: DataFrame, languages: LanguageFilter, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from each whole text alone.

    Null texts and texts without letters get ``und`` and 0.  Ties go to the
    first language by name.  Repeated rows get equal results.
    """
    rest = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    given = docs.select(*rest, text)
    schema = given.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    shared = docs.sparkSession.sparkContext.broadcast(languages)  # 2 MB for each 64 languages, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            names, scores = [], []
            for first, end in byte_slices(texts):
                got = shared.value.predict([t or "" for t in texts[first:end].to_pylist()])
                names += got[0]
                scores += got[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=schema.names)

    return given.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, fixed by id, is never learnt from."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    languages = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), languages)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
