"""Hand-made rows with known answers for every operator family.

The review rows, brand lines and dump text below are made up for these tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revspark.functions.expressions import REVIEW_SCHEMA
from revspark.operators import cleaning, indexes, metrics
from revspark.sources import dumps


def _r(n, product, title, user, score, time, text):
    return (product, title, "unknown", user, "n", "0/0", score, time, "s", text)


GOLDEN = [
    _r(1, "P1", "Red Widget", "U1", 5, 100, "great"),
    _r(2, "P2", "red widget", "U1", 5, 200, "great"),
    _r(3, "P1", "Red Widget", "U2", 3, 99, 'ok: "fine"'),
    _r(4, "P1", "Red Widget", "unknown", 1, 300, "anon a"),
    _r(5, "P3", "Blue Widget, widget", "unknown", 4, 300, "anon b"),
    _r(6, "P3", "Blue Widget, widget", "Unknown", 2, 400, "cased"),
    _r(7, "P3", "Blue Widget, widget", "U3", 4, 500, "first"),
    _r(8, "P3", "Blue Widget, widget", "U3", 2, 500, "second"),
    _r(9, "P4", 'Kid\'s 12" Red Ball', "U4", 1, 600, "flat"),
    _r(10, "P5", "", "U5", 5, 700, "no title"),
    _r(11, "P4", 'Kid\'s 12" Red Ball', "U6", 5, 700, ""),
    _r(12, "", "Ghost", "U7", 5, 700, "no id"),
    _r(13, "P1", "Red Widget", "", 5, 700, "no user"),
    _r(14, "P1", "Red Widget v2", "U8", 4, 800, "great"),
]


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame(GOLDEN, REVIEW_SCHEMA)


@pytest.fixture(scope="module")
def brands(spark):
    rows = [(1, "P1", "Acme"), (2, "P2", "Acme"), (3, "P3", "Blue Co"), (4, "P3", "Zed"), (5, "P9", "Orphan")]
    return spark.createDataFrame(rows, "line_no long, product_id string, brand string")


@pytest.fixture(scope="module")
def unique(reviews):
    return cleaning.dedup_reviews(cleaning.clean_reviews(reviews))


@pytest.fixture(scope="module")
def titles(reviews):
    return cleaning.product_titles(cleaning.clean_reviews(reviews))


def _texts(df):
    return sorted(r["text"] for r in df.select("text").collect())


def test_clean_keeps_named_complete_rows(reviews):
    kept = cleaning.clean_reviews(reviews)
    assert _texts(kept) == sorted(GOLDEN[i - 1][9] for i in (1, 2, 3, 6, 7, 8, 9, 14))
    assert cleaning.clean_reviews(kept).count() == kept.count()


def test_dedup_drops_same_user_copy_only(unique):
    assert unique.count() == 7
    assert unique.where("product_id = 'P2'").count() == 0
    assert unique.where("text = 'great'").count() == 2


def test_cells_oldest_first_and_collapsed(unique):
    cells = cleaning.review_cells(cleaning.servable_reviews(unique))
    got = sorted((r["product_id"], r["cell_key"], r["text"]) for r in cells.collect())
    assert got == [
        ("P1", "0000000099_U2", 'ok: "fine"'),
        ("P1", "0000000100_U1", "great"),
        ("P1", "0000000800_U8", "great"),
        ("P3", "0000000500_U3", "second"),
        ("P4", "0000000600_U4", "flat"),
    ]
    assert dict((r["product_id"], r["score"]) for r in cells.where("product_id = 'P3'").collect()) == {"P3": 2.0}


def test_catalogue_titles(titles):
    got = {r["product_id"]: r["title"] for r in titles.collect()}
    assert got == {"P1": "Red Widget", "P2": "red widget", "P3": "Blue Widget, widget", "P4": 'Kid\'s 12" Red Ball'}


def test_tokens_and_keyword_cap(titles):
    tokens = indexes.title_tokens(titles)
    assert tokens.count() == 11 and tokens.distinct().count() == 10
    dropped = indexes.overfrequent_keywords(tokens, max_occurrences=3).collect()
    assert [(r["keyword"], r["occurrences"]) for r in dropped] == [("widget", 4)]
    index = {r["keyword"]: r["product_ids"] for r in indexes.products_by_keyword(tokens).collect()}
    assert index["red"] == ["P1", "P2", "P4"] and index["widget"] == ["P1", "P2", "P3"]
    assert index["kid's"] == ["P4"] and index["12"] == ["P4"] and index["blue"] == ["P3"]
    capped = {r["keyword"] for r in indexes.products_by_keyword(tokens, max_occurrences=3).collect()}
    assert "widget" not in capped and "red" in capped


def test_unicode_tokens(spark):
    titles = spark.createDataFrame([("P1", "Café İzmir KID'S")], "product_id string, title string")
    assert [r["keyword"] for r in indexes.title_tokens(titles).collect()] == ["caf", "i", "zmir", "kid's"]


def test_brand_metrics_and_leaderboards(unique, brands):
    m = {r["brand"]: (r["review_count"], r["average_score"]) for r in metrics.brand_metrics(unique, brands).collect()}
    assert m["Acme"] == (3, 4.0)
    assert m["Blue Co"][0] == 3 and m["Blue Co"][1] == pytest.approx(8 / 3)
    assert "Orphan" not in m
    swb = metrics.scores_with_brand(unique, brands)
    assert swb.count() == 9
    table = metrics.brand_metrics(unique, brands)
    top = [(r["rank"], r["brand"], r["display_score"]) for r in metrics.top_brands(table, 3).collect()]
    assert top == [(1, "Acme", 4.0), (2, "Blue Co", 2.67), (3, "Zed", 2.67)]
    bottom = [r["brand"] for r in metrics.bottom_brands(table, 3).collect()]
    assert bottom == ["Blue Co", "Zed", "Acme"]
    assert metrics.top_brands(table, 4).count() == 0


def test_display_rounds_half_up(spark):
    df = spark.createDataFrame([(4.125,), (2.675,), (3.0,), (8 / 3,), (4.124999,)], "x double")
    got = [r[0] for r in df.select(metrics.display_two_places(F.col("x"))).collect()]
    # 2.675 rounds up as written (Python's format would show 2.67).
    assert got == [4.13, 2.68, 3.0, 2.67, 4.12]


def test_counts_and_anonymous_average(reviews, unique):
    counts = {r["product_id"]: r["review_count"] for r in metrics.review_counts(unique).collect()}
    assert counts == {"P1": 3, "P3": 3, "P4": 1}
    assert metrics.anonymous_average(reviews).collect()[0]["average_score"] == 2.5
    none = reviews.where("user_id <> 'unknown' or user_id is null")
    assert metrics.anonymous_average(none).collect()[0]["average_score"] is None


DUMP = (
    "product/productId: P1\n"
    "product/title: Red Widget: Deluxe\n"
    "product/price: unknown\n"
    "review/userId: U1\n"
    "review/profileName:\n"
    "review/helpfulness: 2/3\n"
    "review/score: 4.7\n"
    "review/time: 999999999\n"
    'review/summary:   "Nice\n'
    "review/text: either\\or\n"
    "\n"
    "product/productId: P2\n"
    "product/title: Cut short\n"
    "a stray line\n"
    "review/score: 5.0\r"
)


def test_dump_parsing(spark):
    blocks = spark.createDataFrame([("d1", 0, DUMP), ("d1", 1, ""), ("d1", 2, "\n\n")], "dump_file string, block_no long, block string")
    rows = dumps.ingest_review_dump(blocks).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["title"], r["profile_name"], r["score"], r["time"], r["summary"], r["text"]) == (
        "Red Widget: Deluxe", "", 4, 999999999, '"Nice', "eitheror"
    )
    rejects = dumps.rejected_review_records(blocks).orderBy("record_no").collect()
    assert [(x["record_no"], x["reason"], len(x["fields"])) for x in rejects] == [(1, "field_count", 2), (2, "field_count", 1)]


def test_brand_lines(spark):
    lines = spark.createDataFrame(
        [(1, "P1 Acme"), (2, "P3  Blue Co \r"), (3, "P4 "), (4, " Acme"), (5, ""), (6, "P5"), (7, "P6\tX Y")],
        "line_no long, line string",
    )
    kept = {r["line_no"]: (r["product_id"], r["brand"]) for r in dumps.ingest_brand_dump(lines).collect()}
    assert kept == {1: ("P1", "Acme"), 2: ("P3", "Blue Co"), 7: ("P6\tX", "Y")}
    reasons = {r["line_no"]: r["reason"] for r in dumps.rejected_brand_lines(lines).collect()}
    assert reasons == {3: "blank_brand", 4: "blank_id", 5: "no_space", 6: "no_space"}


def test_scores_over_time_keep_every_raw_review(reviews):
    got = sorted(map(tuple, metrics.score_series(reviews).select("product_id", "timestamp", "score").collect()))
    assert got == sorted((r[0], r[7] * 1000, r[6]) for r in GOLDEN)


def test_most_reviewed_products_and_their_catalogue(unique, titles, brands):
    most = metrics.most_reviewed(metrics.review_counts(unique), titles, min_reviews=3)
    assert sorted(map(tuple, most.collect())) == [("P1", "Red Widget", 3), ("P3", "Blue Widget, widget", 3)]
    assert [tuple(r) for r in metrics.top_reviewed(most, k=1).collect()] == [(1, "P1", "Red Widget", 3)]
    catalogue = metrics.product_catalogue(titles, metrics.review_counts(unique), brands).collect()
    assert {r["product_id"]: (r["review_count"], r["brands"]) for r in catalogue} == {
        "P1": (3, ["Acme"]), "P2": (0, ["Acme"]), "P3": (3, ["Blue Co", "Zed"]), "P4": (1, []),
    }


def test_copied_texts_and_monthly_brand_scores(reviews, unique, brands):
    copied = metrics.copied_review_users(cleaning.clean_reviews(reviews)).select("user_id", "copied_texts", "products", "copies")
    assert [tuple(r) for r in copied.collect()] == [("U1", 1, 2, 1)]
    # The last second of January and the first of February, in UTC.
    moved = F.when(F.col("user_id") == "U2", 2678399).when(F.col("user_id") == "U8", 2678400).otherwise(F.col("time"))
    trend = metrics.brand_score_trend(unique.withColumn("time", moved.cast("bigint")), brands)
    got = {(r["brand"], r["month"]): (r["review_count"], r["average_score"]) for r in trend.collect()}
    assert got == {
        ("Acme", "1970-01"): (2, 4.0), ("Acme", "1970-02"): (1, 4.0),
        ("Blue Co", "1970-01"): (3, pytest.approx(8 / 3)), ("Zed", "1970-01"): (3, pytest.approx(8 / 3)),
    }


def test_nested_reviews_stand_oldest_first(unique):
    servable = cleaning.servable_reviews(unique)
    titled = {r["title_key"]: r for r in indexes.reviews_by_title(servable).collect()}
    assert [tuple(x) for x in titled["red widget"]["reviews"]] == [
        ("P1", "Red Widget", "U2", 3.0, 99, 'ok: "fine"'), ("P1", "Red Widget", "U1", 5.0, 100, "great"),
    ]
    assert titled["red widget"]["review_count"] == 2 and titled["red widget v2"]["review_count"] == 1
    assert [x["text"] for x in titled["blue widget, widget"]["reviews"]] == ["second", "first"]
    product = {r["product_id"]: r["reviews"] for r in indexes.reviews_by_product(servable).collect()}
    assert product["P4"][0].asDict() == {
        "productId": "P4", "title": 'Kid\'s 12" Red Ball', "userId": "U4", "profileName": "n", "score": 1.0, "timestamp": 600, "text": "flat",
    }
