"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from revspark.session import checkpoint_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Lineage ends there, so a lost executor costs no recomputation, and Spark
    knows the table's real size: it broadcasts it only when it is small, and
    otherwise shuffles both sides of a join, whose hot partitions adaptive
    execution can then split.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/revspark-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def apart(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with each column that is named like one of ``names`` under another name.

    An operator adds columns of such names; ``toDF`` gives the old names back.
    """
    taken = {name.lower() for name in names}
    if taken.isdisjoint(c.lower() for c in docs.columns):
        return docs
    return docs.toDF(*[f"_given_{i}" if c.lower() in taken else c for i, c in enumerate(docs.columns)])


def documents(spark, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")
