"""Cells counted, chosen and fetched by their keys."""

from __future__ import annotations

import random

from revspark.functions.expressions import REVIEW_SCHEMA
from revspark.operators import cleaning


def _reviews(spark):
    # Made-up reviews with few values of each column, so that copies and ties of every kind occur.
    rng = random.Random(3)
    rows = [
        (rng.choice("PQR"), rng.choice(["a", "b"]), rng.choice(["1", None]), rng.choice(["u", "v", "Unknown"]), rng.choice(["n", "m", None]), "0/0",
         rng.choice([1, 5, None]), rng.choice([10, 20, None]), rng.choice(["s", "t"]), f"text {rng.randint(0, 12)}")
        for _ in range(400)
    ]
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def _shuffled_columns(df):
    """The columns that each shuffle of the plan moves."""
    found, todo = [], [df._jdf.queryExecution().sparkPlan(), df._jdf.queryExecution().executedPlan()]
    while todo:
        plan = todo.pop()
        if plan.nodeName() == "AdaptiveSparkPlan":
            todo.append(plan.initialPlan())
        if plan.nodeName() == "Exchange":
            found.append(plan.output().mkString(","))
        todo += [plan.children().apply(i) for i in range(plan.children().size())]
    return found


def test_cells_fetched_by_key_are_the_stored_cells(spark):
    clean = cleaning.clean_reviews(_reviews(spark))
    expected = sorted(map(repr, cleaning.review_cells(cleaning.servable_reviews(cleaning.dedup_reviews(clean))).collect()))
    keys = cleaning.cell_keys(clean).checkpoint()
    assert len(expected) > 5 and keys.count() == len(expected)
    for few in (False, True):
        assert sorted(map(repr, cleaning.cells_at(clean, keys, few).collect())) == expected
