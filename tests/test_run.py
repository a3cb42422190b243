"""The command-line runner writes a query's result as Parquet."""

from __future__ import annotations

import os

from revspark import run
from tests.conftest import data_root


def test_runner_writes_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "anonymous_average")
    run.main(["revspark.plans.review_queries:anonymous_average", os.path.join(data_root(), "sf0.001"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["average_score"] is not None
