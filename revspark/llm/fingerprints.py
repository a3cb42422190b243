"""Fingerprints of whole texts made of prefix polynomial hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revspark.llm.storage import documents

PRIMES = (2_147_483_629, 2_147_483_587)
BASES = (1_000_003, 69_069)
GRID = 64
RANGE_BYTES = 256 * 1024 * 1024
_powers: dict[int, np.ndarray] = {}


def _base_powers(lane: int, n: int) -> np.ndarray:
    have = _powers.get(lane, np.ones(1, np.int64))
    while len(have) <= n:
        step = int(have[-1]) * BASES[lane] % PRIMES[lane]
        have = np.concatenate([have, have * step % PRIMES[lane]])
    _powers[lane] = have
    return have


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1


class PrefixHashes:
    """Answers whether two spans of texts are equal, from one pass over each text.

    ``sums[lane][i]`` is the polynomial hash of the first ``i`` characters
    modulo a prime.  Two primes together give 62 bits.
    """

    def __init__(self, text: str):
        points = code_points(text)
        self.n = len(points)
        self.sums = []
        for lane, prime in enumerate(PRIMES):
            # Terms stay under 2**31, so that their sum fits for any text Spark can hold.
            terms = points * _base_powers(lane, self.n)[: self.n] % prime
            self.sums.append(np.concatenate([[0], np.cumsum(terms) % prime]))

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """Hash of the characters from ``start`` to ``end``, independent of where they stand."""
        return tuple(
            int(s[end] - s[start]) * pow(BASES[lane], -start, PRIMES[lane]) % PRIMES[lane] for lane, s in enumerate(self.sums)
        )


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """Length of the longest common text from ``i`` in ``a`` and ``j`` in ``b``, by binary search."""
    low, high = 0, min(a.n - i, b.n - j)
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a.span(i, i + mid) == b.span(j, j + mid) else (low, mid - 1)
    return low


def _step(n: int) -> int:
    """Grid step for ``n`` characters: a power of two, so that grids of similar texts nest."""
    return 1 << max(0, (n - 1) // GRID).bit_length()


def fingerprint(text: str) -> str:
    """``length.hash.head.tail`` in hex: span hashes from the start and up to the end.

    ``head`` holds the hash of the first k steps for each k, and ``tail`` that of
    the last k steps.  At most ``GRID`` of each, 8 digits long, so that a
    fingerprint stays near 1 KB for any text.
    """
    hashes = PrefixHashes(text)
    n, step, prime = hashes.n, _step(hashes.n), PRIMES[0]
    sums, whole = hashes.sums[0], hashes.span(0, hashes.n)
    head = sums[step : n + 1 : step]
    starts = np.arange(n - step, -1, -step)
    # Scaled to the end of the text, equal endings get equal hashes at any start.
    tail = (sums[n] - sums[starts]) % prime * pow(BASES[0], -n, prime) % prime
    return f"{n:x}.{whole[0]:08x}{whole[1]:08x}." + head.astype(">u4").tobytes().hex() + "." + tail.astype(">u4").tobytes().hex()


def _agree(a: str, step_a: int, b: str, step_b: int) -> int:
    """Characters up to the last grid point, found by binary search, where both hash lists agree."""
    step = max(step_a, step_b)
    one = [a[i : i + 8] for i in range(8 * (step // step_a - 1), len(a), 8 * (step // step_a))]
    two = [b[i : i + 8] for i in range(8 * (step // step_b - 1), len(b), 8 * (step // step_b))]
    low, high = 0, min(len(one), len(two))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if one[mid - 1] == two[mid - 1] else (low, mid - 1)
    return low * step


def likeness(a: str, b: str) -> float:
    """Share of the longer text that both have in common at the start and at the end, 0 to 1."""
    if a == b:
        return 1.0
    (na, _, head_a, tail_a), (nb, _, head_b, tail_b) = a.split("."), b.split(".")
    na, nb = int(na, 16), int(nb, 16)
    same = _agree(head_a, _step(na), head_b, _step(nb)) + _agree(tail_a, _step(na), tail_b, _step(nb))
    return min(same, na, nb) / max(na, nb, 1)


def ranges_for(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> int:
    """How many ranges of ``docs`` keep each near ``range_bytes`` of text; at least one for each shuffle partition."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // range_bytes))


def with_next_text(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """(doc_id, text, next_text): each text beside that of the next lower doc_id; the last gets the first's.

    Rows are dealt by ranges of doc_id, so that each text moves once.  The top
    document of each range is copied into the range above, which needs its
    text.  Null texts count as empty, null ids come last, and equal ids are
    ordered by text.
    """
    spark = docs.sparkSession
    slim = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = ranges or ranges_for(slim)
    shares = [i / ranges for i in range(1, ranges)]
    edges = np.unique(slim.approxQuantile("doc_id", shares, 0.2 / ranges) if shares else [])

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(edges, ids.fillna(0).astype("float64"))), dtype="int32")

    placed = slim.withColumn("_range", range_of("doc_id"))
    tops = sorted(tuple(r) for r in placed.groupBy("_range").agg(F.max("doc_id").alias("top")).collect())  # one row a range
    above = [r for r, _ in tops][1:] + [r for r, _ in tops][:1]
    guests = spark.createDataFrame([(top, to) for (_, top), to in zip(tops, above, strict=True)], "_top long, _to int")
    both = placed.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("_top")), "left").select(
        "doc_id", "text", F.explode(F.when(F.col("_to").isNull(), F.array(F.struct("_range", F.lit(False).alias("_guest")))).otherwise(
            F.array(F.struct("_range", F.lit(False).alias("_guest")), F.struct(F.col("_to").alias("_range"), F.lit(True).alias("_guest"))))).alias("_at")
    ).select("doc_id", "text", "_at.*")
    order = Window.partitionBy("_range").orderBy("_guest", F.desc_nulls_last("doc_id"), "text")
    return both.withColumn("next_text", F.lead("text").over(order)).where("NOT _guest").select("doc_id", "text", "next_text")


def fingerprint_edits(pairs: DataFrame) -> DataFrame:
    """Fingerprints of each text, its edited text and how far they stay alike.

    ``pairs`` holds doc_id, text and next_text.  The edited text has the last
    third of its characters replaced by as many from the start of next_text.
    """
    schema = "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text, following = text or "", following or ""
                third = len(text) // 3
                edited = text[: len(text) - third] + following[:third]
                own, new, other = fingerprint(text), fingerprint(edited), fingerprint(following)
                rows.append((doc_id, len(text), edited, own, new, likeness(own, new), likeness(own, other)))
            types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return pairs.select("doc_id", "text", "next_text").mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    found = fingerprint_edits(with_next_text(documents(spark, data_dir)))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )
