"""Token counts of whole texts with a public sentencepiece vocabulary."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.storage import documents
from revspark.llm.wordhash import byte_slices

CONTEXT_TOKENS = 4096
LONG_TEXT_CHARS = 20_000
MODEL_FILE = "piece_bpe_32k.model"
# A single space between two letters or digits always starts a new piece.
_SAFE_SPACE = re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")
_encoders: dict = {}


def split_at_safe_spaces(text: str, size: int = LONG_TEXT_CHARS) -> list[str]:
    """Parts of about ``size`` characters whose token counts add up to the text's.

    A part ends before a single space between two ASCII letters or digits.
    No piece of the vocabulary spans such a space, and the encoder puts one in
    front of every part itself, so the space is left out.  Where none follows,
    the part runs on.
    """
    parts, start = [], 0
    while len(text) - start > size and (m := _SAFE_SPACE.search(text, start + size)):
        parts.append(text[start : m.start()])
        start = m.end()
    return [*parts, text[start:]]


def _encoder(model: bytes):
    if model not in _encoders:
        import sentencepiece

        _encoders[model] = sentencepiece.SentencePieceProcessor(model_proto=model)
    return _encoders[model]


def token_counts(
    docs: DataFrame, model_path: str, limit: int = CONTEXT_TOKENS, text: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Columns ``keep`` of every row with n_bytes, n_tokens and over_limit.

    The library encodes whole texts in Arrow batches of about equal bytes, and
    only lengths leave the Python worker.  No begin, end or other special token
    is added, and special strings in a text count as ordinary text.  Null and
    empty texts have 0 tokens.  Repeated rows each get their row; other columns
    are ignored.  The model file (under 1 MB) is read where the job starts and
    travels with the task.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    kept = docs.select(*keep, F.octet_length(F.coalesce(text, F.lit(""))).cast("long").alias("n_bytes"), F.col(text).alias("_text"))
    schema = kept.drop("_text").withColumn("n_tokens", F.lit(0).cast("long")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            totals: list[int] = []
            for first, end in byte_slices(texts):
                rows = [split_at_safe_spaces(t or "") for t in texts[first:end].to_pylist()]
                lengths = iter([len(ids) for ids in encoder.encode([p for row in rows for p in row], num_threads=1)])
                totals += [sum(next(lengths) for _ in row) for row in rows]
            columns = [*batch.columns[:-1], pa.array(totals, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds one training context."""
    return token_counts(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
