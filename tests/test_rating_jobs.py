"""The audit of copied ratings and the comparison with old exports, against plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from revspark.operators.scoring import rating_shifts
from revspark.plans import inputs
from revspark.plans.file_jobs import import_postings, import_review_json
from revspark.plans.reconcile_jobs import reconcile_old_exports
from revspark.sources import snapshots
from tests.conftest import data_root
from tests.oracle import duck

REVIEWS = "product_id string, title string, price string, user_id string, profile_name string, helpfulness string, score int, time long, summary string, text string"


def test_old_exports_are_accounted_for_key_by_key(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    old, new = defaultdict(set), defaultdict(set)
    for r in import_review_json(spark, folder).collect():
        old[r.export_name, r.key].add((r.timestamp, r.user_id))
    for r in import_postings(spark, folder).collect():
        old[r.index_name, r.key].add(r.product_id)
    con, sql = duck(folder), inputs
    served = sql.with_sql(sql.CLEAN_SQL, sql.UNIQUE_SQL, sql.SERVABLE_SQL, sql.CELLS_SQL, sql.TITLE_CELLS_SQL)
    for name, key, source in (("reviews_by_product_id", "product_id", "cells"), ("reviews_by_title", "title_key", "title_cells")):
        for k, *entry in con.sql(f"{served} SELECT {key}, timestamp, user_id FROM {source}").fetchall():
            new[name, k].add(tuple(entry))
    indexed = sql.with_sql(sql.CLEAN_SQL, sql.TITLES_SQL, sql.TITLE_POSTINGS_SQL, sql.TOKENS_SQL, sql.OCCURRENCES_SQL, sql.KEYWORD_POSTINGS_SQL)
    for name, key, source in (("products_by_title", "title_key", "tpost"), ("products_by_keyword", "keyword", "kpost")):
        for k, product in con.sql(f"{indexed} SELECT {key}, product_id FROM {source}").fetchall():
            new[name, k].add(product)
    expected = {(*k, len(old[k]), len(new[k]), len(old[k] & new[k])) for k in {*old, *new}}
    assert {tuple(r) for r in reconcile_old_exports(spark, folder, scratch_dir).collect()} == expected
    sides = Counter(r.side for r in snapshots.read_published(spark, f"{scratch_dir}/differences").collect())
    assert sides == {"old": sum(e[2] - e[4] for e in expected), "new": sum(e[3] - e[4] for e in expected)}


def test_rating_shifts_tell_close_fractions_apart(spark):
    # Two splits of equal strength: the earlier one wins.  One score only, or one moment only: no shift.
    rows = [("A", 1, 10), ("A", 5, 20), ("A", 5, 30), ("A", 1, 40), ("B", 3, 1), ("B", 3, 2), ("C", 1, 7), ("C", 5, 7), ("D", None, 1), ("D", 4, None)]
    found = rating_shifts(spark.createDataFrame(rows, "product_id string, score int, time long")).collect()
    assert [tuple(r) for r in found] == [("A", 20, 1, 1.0, 3, 11 / 3, 16 / 3)]
