"""Jobs that stop half-way and start again, and sessions with other settings."""

from __future__ import annotations

import os
import subprocess
import sys

from revspark.functions.expressions import REVIEW_COLUMNS
from revspark.operators import metrics
from revspark.plans import ingest_jobs, publish_jobs
from revspark.sources import snapshots
from tests.conftest import data_root


def _block(product: str) -> str:
    values = [product, "Title", "1.00", "A1", "Ann", "1/1", "5.0", "86400", "good", "text"]
    return "\n".join(f"{c}: {v}" for c, v in zip(REVIEW_COLUMNS, values, strict=True))


def test_ingest_ignores_output_without_a_commit(spark, scratch_dir):
    names = ["001", "1", "part-a"]
    blocks = spark.createDataFrame([(n, i, _block(f"B{n}{i}")) for n in names for i in range(4)], "dump_file string, block_no long, block string")
    path = f"{scratch_dir}/records"
    # A run that stopped before it noted its dump file as done.
    ingest_jobs._parsed_records(blocks.where("dump_file = '001' AND block_no < 2")).write.parquet(f"{path}/commit=stopped")
    for given in (blocks.where("dump_file = '1'"), blocks, blocks):
        records = ingest_jobs.ingest_dump_records(spark, given, path)
    assert sorted((r.dump_file, r.block_no) for r in records.collect()) == [(n, i) for n in names for i in range(4)]
    assert records.where("status = 'kept' AND fields IS NOT NULL").isEmpty()


def test_half_written_version_stays_unseen(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    snapshots.publish(spark.range(1000), path, key="id")
    spark.range(5).write.parquet(f"{path}/v=9999999999999-00000000")
    assert snapshots.read_published(spark, path).count() == 1000


def test_second_refresh_starts_from_the_first(spark, scratch_dir):
    folder, path = os.path.join(data_root(), "sf0.001"), f"{scratch_dir}/store"
    first = publish_jobs.refresh_most_reviewed_store(spark, folder, min_reviews=2, store_path=path).collect()
    second = publish_jobs.refresh_most_reviewed_store(spark, folder, min_reviews=10**9, store_path=path).collect()
    assert sorted(first) == sorted(second) and first


def test_months_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        reviews = spark.createDataFrame([("B1", 5, 1359676800), ("B1", 5, -1)], "product_id string, score int, time long")
        assert {r.month for r in metrics.monthly_score_distribution(reviews).collect()} == {"2013-02", "1969-12"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
