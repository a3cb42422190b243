"""Benchmark passages in training documents, found by shared word windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.storage import apart, documents, saved

WINDOW_WORDS = 10
MAX_BROADCAST_WINDOWS = 1_000_000
# Words are runs of digits, lower-case ASCII letters and all non-ASCII characters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _windows(words: str, width: Column) -> Column:
    """Start (from 0) and hash of each run of ``width`` words; none if there are fewer."""
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - width + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, width, key, words) for each distinct window of each item.

    An item of fewer than ``window`` words, but not none, is one window.
    """
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("_w")).where(F.size("_w") > 0)
    items = items.withColumn("width", F.least(F.lit(window), F.size("_w")))
    at = items.select("item_id", "width", "_w", F.posexplode(_windows("_w", F.col("width"))).alias("_at", "key"))
    return at.select("item_id", "width", "key", F.slice("_w", F.col("_at") + 1, F.col("width")).alias("words")).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """(text_key, hit_words, items) for each distinct text that holds a benchmark window.

    ``text_key`` is the SHA-256 of the text, ``hit_words`` the sorted positions
    (from 0) of all words inside such a window and ``items`` the ids of the
    items it belongs to, sorted as strings.  Copies of a text share one row;
    null and empty texts and items match nothing.

    The hashes of all document windows are looked up in the benchmark's, which
    are broadcast as long as they are at most ``MAX_BROADCAST_WINDOWS``.  Hits
    are then compared word by word.
    """
    windows = saved(benchmark_windows(benchmark, window), "benchmark-windows")
    keys = windows.select("width", "key").distinct()
    if windows.count() <= MAX_BROADCAST_WINDOWS:  # one key may stand for many items' windows
        keys, windows = F.broadcast(keys), F.broadcast(windows)
    widths = sorted(r.width for r in windows.select("width").distinct().collect())  # at most ``window`` values
    words = docs.select(F.sha2(text, 256).alias("text_key"), normal_words(F.col(text)).alias("_w")).where(F.size("_w") > 0)
    by_width = F.array(*[F.struct(F.lit(w).alias("width"), _windows("_w", F.lit(w)).alias("keys")) for w in widths or [window]])
    found = (
        words.select("text_key", F.inline(by_width))
        .select("text_key", "width", F.posexplode("keys").alias("at", "key"))
        .join(keys, ["width", "key"])
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("at", "width", "key")).alias("found"))
    )
    # Tasks drop their copies of a text before it moves, so that no text gathers all of its copies.
    texts = docs.where(F.col(text).isNotNull()).groupBy(F.sha2(text, 256).alias("text_key")).agg(F.first(text).alias("_text"))
    hits = (
        texts.join(saved(found, "benchmark-hits").hint("shuffle_hash"), "text_key")
        .select("text_key", "found", normal_words(F.col("_text")).alias("_w"))
        .select("text_key", F.explode(F.transform("found", lambda x: F.struct(x["at"], x["width"], x["key"], F.slice("_w", x["at"] + 1, x["width"]).alias("words")))).alias("hit"))
        .select("text_key", "hit.*")
        .join(windows, ["width", "key", "words"])
    )
    covered = F.sequence(F.col("at"), F.col("at") + F.col("width") - 1)
    return hits.groupBy("text_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(covered)))).alias("hit_words"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: how many of its words lie in benchmark passages, and of which items."""
    found = saved(find_contamination(docs, benchmark, window), "contamination")
    counted = docs.select("doc_id", F.coalesce(F.size(normal_words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"), F.sha2("text", 256).alias("text_key"))
    counted = counted.withColumn("text_key", F.coalesce("text_key", F.lit("")))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce(F.size("hit_words"), F.lit(0)).cast("long")
    return counted.join(found, "text_key", "left").select(
        "doc_id",
        F.greatest("n_words", F.lit(0)).alias("n_words"),
        F.greatest(n_hit, F.lit(0)).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        items.alias("items"),
        (F.coalesce(F.size("hit_words"), F.lit(0)) > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; null texts stay."""
    found = saved(find_contamination(docs, benchmark, window).select("text_key"), "contamination")
    own = apart(docs, "text_key")
    keyed = own.withColumn("text_key", F.coalesce(F.sha2("text", 256), F.lit("")))
    return keyed.join(found.hint("shuffle_hash"), "text_key", "left_anti").select(*own.columns).toDF(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    report = contamination_report(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return report.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")
