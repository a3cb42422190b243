"""Published tables as versioned Parquet snapshots.

A publish writes a complete new version ``v=<version>`` under the table's folder
and then names it in the small table ``<table>.commits``.  Readers take the
newest version named there, so a refresh replaces the table as a whole, and a
run that stops at any point before leaves the previous version current.
Nothing is deleted; earlier versions stay for readers still using them.

Within a version, rows are range-partitioned and sorted on the lookup key, so
each file covers a narrow key range and Parquet's min/max statistics let a
key filter skip almost every file and row group.  Bloom filters on the first
key column skip the rest where a key is absent.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

VERSION_COLUMN = "v"
COMMIT_SCHEMA = "version string"


def new_version() -> str:
    """A version id that sorts by commit time: epoch milliseconds and a random tag."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    table_path: str,
    key: Sequence[str] | str | None = None,
    num_files: int | None = None,
) -> str:
    """Write ``df`` as the new current version of the table at ``table_path``.

    ``key`` organises the files for lookups; ``num_files`` sets how many range
    partitions (and so files) the version gets.  Returns the version id.
    """
    version = new_version()
    out = df
    if key:
        keys = [key] if isinstance(key, str) else list(key)
        parts = [num_files] if num_files else []
        out = out.repartitionByRange(*parts, *keys).sortWithinPartitions(*keys)
    # Each version is its own folder, written once; an empty result still
    # leaves a file with the schema, so an empty table reads back as empty.
    writer = out.write.mode("errorifexists")
    if key:
        writer = with_lookups(writer, keys[0])
    writer.parquet(_version_path(table_path, version))
    # One row in one file: the version becomes current with a single rename.
    done = df.sparkSession.createDataFrame([(version,)], COMMIT_SCHEMA).coalesce(1)
    done.write.mode("append").parquet(_commits_path(table_path))
    return version


def with_lookups(writer: DataFrameWriter, key: str) -> DataFrameWriter:
    """``writer`` that adds Bloom filters on ``key``, as large as its distinct values need."""
    return writer.option(f"parquet.bloom.filter.enabled#{key}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")


def _version_path(table_path: str, version: str) -> str:
    return f"{table_path.rstrip('/')}/{VERSION_COLUMN}={version}"


def _commits_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}.commits"


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """The newest committed version of a published table; None before the first."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(_commits_path(table_path))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return commits.agg(F.max("version")).first()[0]


def read_published(spark: SparkSession, table_path: str) -> DataFrame:
    """The current version of a published table; no other version's files are listed."""
    version = current_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no published version under {table_path}")
    return spark.read.parquet(_version_path(table_path, version))


def upsert_by_key(current: DataFrame, updates: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Keyed store without truncation: every update row, plus current rows with no update."""
    keys = [key] if isinstance(key, str) else list(key)
    kept = current.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.select(*updates.columns).unionByName(updates)
