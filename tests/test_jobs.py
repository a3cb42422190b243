"""Whole jobs write every table they promise, and reruns replace rather than double."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from revspark.plans import index_queries, ingest_jobs, publish_jobs
from revspark.sources import snapshots
from tests.conftest import data_root

ODD = os.path.join(data_root(), "odd")


def _published(spark, path):
    return snapshots.read_published(spark, path)


def test_build_search_tables_publishes_all_tables(spark, scratch_dir):
    counts = {r["table_name"]: r["row_count"] for r in ingest_jobs.build_search_tables(spark, ODD, out_dir=scratch_dir).collect()}
    assert counts["review_cells"] == _published(spark, f"{scratch_dir}/review_cells").count()
    assert counts["keyword_postings"] == _published(spark, f"{scratch_dir}/keyword_postings").distinct().count()
    assert _published(spark, f"{scratch_dir}/dropped_keywords").count() == 0
    ingest = {r["outcome"]: r["row_count"] for r in _published(spark, f"{scratch_dir}/ingest_counts").collect()}
    records = spark.read.parquet(f"{scratch_dir}/records")
    assert sum(ingest.values()) == records.count() and ingest["field_count"] > 0

    # A rerun over the same folder ingests nothing twice and publishes new versions.
    before = snapshots.current_version(spark, f"{scratch_dir}/review_cells")
    again = {r["table_name"]: r["row_count"] for r in ingest_jobs.build_search_tables(spark, ODD, out_dir=scratch_dir).collect()}
    assert again == counts
    assert spark.read.parquet(f"{scratch_dir}/records").count() == records.count()
    assert snapshots.current_version(spark, f"{scratch_dir}/review_cells") > before


def test_keyword_index_job_writes_dropped_keywords(spark, scratch_dir):
    postings = index_queries.build_keyword_index(spark, ODD, max_occurrences=40, out_dir=scratch_dir)
    dropped = _published(spark, f"{scratch_dir}/dropped_keywords")
    assert dropped.count() > 0
    assert postings.join(dropped, "keyword").count() == 0
    assert postings.agg(F.max("occurrences")).first()[0] <= 40


def test_brand_jobs_write_rejects_and_counts(spark, scratch_dir):
    brands = ingest_jobs.ingest_brand_dump(spark, ODD, out_dir=scratch_dir)
    rejected = _published(spark, f"{scratch_dir}/rejected")
    counts = {r["outcome"]: r["row_count"] for r in _published(spark, f"{scratch_dir}/counts").collect()}
    total = spark.read.parquet(os.path.join(ODD, "brand_dump.parquet")).count()
    assert brands.count() + rejected.count() == total == sum(counts.values())
    metrics_dir = os.path.join(scratch_dir, "metrics")
    table = publish_jobs.build_brand_metrics(spark, ODD, out_dir=metrics_dir)
    assert table.count() > 0
    assert _published(spark, f"{metrics_dir}/rejected_brand_lines").count() == rejected.count()


def test_leaderboards_show_stored_products_and_survive_a_second_run(spark, scratch_dir):
    first = publish_jobs.refresh_leaderboards(spark, ODD, scratch_dir).orderBy("board", "rank").collect()
    assert first == publish_jobs.refresh_leaderboards(spark, ODD, scratch_dir).orderBy("board", "rank").collect()
    assert any(r["board"] == "most_reviewed" for r in first)
