"""Ranked text search, related products and complaint terms against brute force on made-up reviews."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

from revspark.operators.affinity import also_reviewed_products
from revspark.operators.complaints import brand_complaint_terms

CELLS = "product_id string, timestamp long, user_id string, text string"


def tokens(text):
    return re.findall("[a-z0-9']+", text.lower())


def best_reviews(queries, cells, limit):
    bags = [(t, p, u, text, Counter(tokens(text))) for p, t, u, text in cells]
    mean = sum(b.total() for *_, b in bags) / len(bags)
    holders = Counter(w for *_, b in bags for w in b)
    rows = []
    for query_id, query in queries:
        found = []
        for t, p, u, text, bag in bags:
            held = [w for w in set(tokens(query or "")) if bag[w]]
            rarity = {w: math.log(1 + (len(bags) - holders[w] + 0.5) / (holders[w] + 0.5)) for w in held}
            score = sum(rarity[w] * 2.2 * bag[w] / (bag[w] + 0.3 + 0.9 * bag.total() / mean) for w in held)
            if held:
                found.append((-round(score, 6), t, p, u, text))
        rows += [(query_id, i + 1, p, t, u, -s, text) for i, (s, t, p, u, text) in enumerate(sorted(found)[:limit])]
    return rows


def test_related_products_are_exact_with_a_very_active_reviewer(spark):
    rng = random.Random(4)
    reviews = [(f"P{i:03}", "busy") for i in range(0, 120, 2)] + [(f"P{i:03}", "other") for i in range(0, 120, 3)]
    reviews += [(f"P{rng.randrange(150):03}", f"U{int(rng.paretovariate(0.7)) % 60}") for _ in range(260)]
    reviews += [("P001", "Unknown"), ("P005", "UNKNOWN"), ("P149", "lone"), *reviews[:9]]
    by_product = defaultdict(set)
    for product, user in reviews:
        if user.lower() != "unknown":
            by_product[product].add(user)
    expected = []
    for a, own in by_product.items():
        scored = [(-Fraction(len(own & other), len(own | other)), -len(own & other), b) for b, other in by_product.items() if a != b and own & other]
        expected += [(a, i + 1, b, f"title {b}", -n, float(-s)) for i, (s, n, b) in enumerate(sorted(scored)[:4])]
    unique = spark.createDataFrame(reviews, "product_id string, user_id string")
    titles = spark.createDataFrame([(p, f"title {p}") for p in by_product], "product_id string, title string")
    for active in (5, 45, 1000):  # most reviewers, one or none set apart
        found = [tuple(r) for r in also_reviewed_products(unique, titles, 4, active).collect()]
        assert sorted(found) == sorted(expected)


def test_complaint_terms_rank_by_exact_shares(spark):
    reviews = [("P1", 1, "broke broke b'd the"), ("P1", 2, "Broke the zip"), ("P1", 5, "the zip fits"), ("P1", 3, "the box"), ("P1", None, "broke")]
    reviews += [("P2", 1, "late the"), ("P2", 4, "fine"), ("P3", 1, "bad"), ("P4", 5, "good")]
    brands = [("P1", "Ada"), ("P1", "Ada"), ("P2", "Ada"), ("P1", "ada"), ("P3", "Low"), ("P4", "High"), ("P9", "None")]
    found = brand_complaint_terms(
        spark.createDataFrame(reviews, "product_id string, score int, text string"), spark.createDataFrame(brands, "product_id string, brand string"), 2, 4
    )
    third = 1 / 3
    assert sorted(map(tuple, found.collect())) == [
        ("Ada", 1, "broke", 2 / 3, 0.0),
        ("Ada", 2, "b'd", third, 0.0),
        ("Ada", 3, "late", third, 0.0),
        ("Ada", 4, "the", 1.0, 2 / 3),
        ("ada", 1, "broke", 1.0, 0.0),
        ("ada", 2, "b'd", 0.5, 0.0),
    ]
