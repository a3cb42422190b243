"""Text sources and sinks: written to a fresh folder and read back."""

from __future__ import annotations

import gzip
import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from revspark.functions.expressions import REVIEW_SCHEMA
from revspark.operators import audit, cleaning, indexes
from revspark.plans import file_jobs, ingest_jobs
from revspark.sources import dumps, snapshots, textfiles
from tests.conftest import data_root
from tests.test_golden import DUMP, GOLDEN


def test_dump_text_files_round_trip(spark, scratch_dir):
    # A made-up dump: the golden record, then a second file with CRLF line ends.
    with gzip.open(os.path.join(scratch_dir, "a.txt.gz"), "wt") as f:
        f.write(DUMP + "\n\n" + DUMP.replace("P1", "P7"))
    blocks = dumps.read_review_dump_text(spark, os.path.join(scratch_dir, "a.txt.gz"))
    rows = dumps.ingest_review_dump(blocks).collect()
    assert sorted(r["product_id"] for r in rows) == ["P1", "P7"]
    assert {r["text"] for r in rows} == {"eitheror"}
    with open(os.path.join(scratch_dir, "b.txt"), "w", newline="") as f:
        f.write(DUMP.replace("\n", "\r\n"))
    crlf = dumps.read_review_dump_text(spark, os.path.join(scratch_dir, "b.txt"), crlf=True)
    assert [r["score"] for r in dumps.ingest_review_dump(crlf).collect()] == [4]


def test_tsv_round_trip_replaces_tabs_and_newlines(spark, scratch_dir):
    rows = GOLDEN + [("P9", "tab\there", None, "U9", "line\nbreak", "0/0", None, None, "cr\rhere", "t")]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    path = os.path.join(scratch_dir, "tsv")
    textfiles.write_tsv(df, path, rows_per_file=5)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert all(sum(1 for _ in open(os.path.join(path, f))) <= 5 for f in files)
    back, rejects = textfiles.read_review_tsv(spark, path)
    assert rejects.count() == 0 and back.count() == len(rows)
    p9 = back.where("product_id = 'P9'").collect()[0]
    assert (p9["title"], p9["price"], p9["profile_name"], p9["score"], p9["time"], p9["summary"]) == (
        "tab here", "", "line break", None, None, "cr here"
    )


def test_wide_tsv_lines_are_rejected(spark, scratch_dir):
    path = os.path.join(scratch_dir, "wide")
    spark.createDataFrame([("a\tb",), ("\t".join(["x"] * 10),)], "value string").write.text(path)
    rows, rejects = textfiles.read_review_tsv(spark, path)
    assert rows.count() == 1 and [r["field_count"] for r in rejects.collect()] == [2]


def test_review_json_round_trip(spark):
    reviews = spark.createDataFrame(GOLDEN, REVIEW_SCHEMA)
    servable = cleaning.servable_reviews(cleaning.dedup_reviews(cleaning.clean_reviews(reviews)))
    nested = indexes.reviews_by_product(servable)
    lines = textfiles.review_json_lines(nested, "product_id").select(F.lit("x").alias("export_name"), "line")
    back, rejects = textfiles.parse_review_json_lines(lines)
    assert rejects.count() == 0
    cols = ["product_id", "title", "user_id", "profile_name", "score", "timestamp", "text"]
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, servable.select(*cols).collect()))


def test_bad_json_lines_are_rejected(spark):
    lines = spark.createDataFrame(
        [("x", "K1\t" + r'[{"productId": "P1", "score": 4.0, "text": "a \\\"q\\\""}]'), ("x", "K2 []"), ("x", 'K3\t[{"a": '), ("x", "K4\t[]"), ("x", 'K5\t{"productId": "P1"}'), ("x", "K6\t[1, 2]")],
        "export_name string, line string",
    )
    rows, rejects = textfiles.parse_review_json_lines(lines)
    assert [(r["key"], r["text"]) for r in rows.collect()] == [("K1", 'a \\"q\\"')]
    assert sorted(r["line"][:2] for r in rejects.collect()) == ["K2", "K3", "K5", "K6"]


def test_json_import_takes_strict_json_only(spark):
    # Deliberately broken lines, made up for the test.
    good = '[{"productId": "P1", "timestamp": 1.0e9}]'
    rests = {"plain": good, "padded": f" \r {good} ", "text": f"{good} trailing", "bracket": f"{good}]", "two": f"{good}, {good}", "quotes": "[{'productId': 'P1'}]", "cut": good[:-1]}
    lines = spark.createDataFrame([("x", f"{k}\t{v}") for k, v in rests.items()], "export_name string, line string")
    rows, rejects = textfiles.parse_review_json_lines(lines)
    assert sorted((r["key"], r["timestamp"]) for r in rows.collect()) == [("padded", 10**9), ("plain", 10**9)]
    assert sorted(r["line"].split("\t")[0] for r in rejects.collect()) == ["bracket", "cut", "quotes", "text", "two"]


def test_json_import_counts_its_rejects(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "exports"), os.path.join(scratch_dir, "rejected")
    lines = [("a", "K1\t[]"), ("a", "K2 []"), ("a", "K3\t["), ("b", "K4")]
    spark.createDataFrame(lines, "export_name string, line string").write.parquet(f"{source}/review_exports.parquet")
    file_jobs.import_review_json(spark, source, out)
    counts = snapshots.read_published(spark, f"{out}_counts").collect()
    assert sorted(map(tuple, counts)) == [("a", 2), ("b", 1)]


def test_posting_lines_round_trip(spark):
    postings = spark.createDataFrame(
        [("red", ["P1", "P2"]), ("tab\tkey", ["P3"])], "keyword string, product_ids array<string>"
    )
    lines = textfiles.posting_lines(postings, "keyword").select(F.lit("k").alias("index_name"), "line")
    pairs = textfiles.parse_posting_lines(lines).collect()
    assert sorted((r["key"], r["product_id"]) for r in pairs) == [("red", "P1"), ("red", "P2"), ("tab key", "P3")]
    odd = spark.createDataFrame([("k", "w\tP1\tP1\t\t"), ("k", "\tP2"), ("k", "lonely"), ("k", "w\tP1")], "index_name string, line string")
    assert sorted((r["key"], r["product_id"]) for r in textfiles.parse_posting_lines(odd).collect()) == [("w", "P1")]


def test_publish_replaces_whole_table_and_upsert_keeps_others(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    first = spark.createDataFrame([("P1", "a", 5), ("P2", "b", 6)], "product_id string, title string, review_count long")
    snapshots.publish(first, path, key="product_id")
    updates = spark.createDataFrame([("P2", "B", 9), ("P3", "c", 1)], "product_id string, title string, review_count long")
    merged = snapshots.upsert_by_key(snapshots.read_published(spark, path), updates, "product_id")
    snapshots.publish(merged, path, key="product_id")
    got = sorted(map(tuple, snapshots.read_published(spark, path).collect()))
    assert got == [("P1", "a", 5), ("P2", "B", 9), ("P3", "c", 1)]
    again = snapshots.upsert_by_key(snapshots.read_published(spark, path), updates, "product_id")
    assert sorted(map(tuple, again.collect())) == got


def test_external_table_load_leaves_files(spark, scratch_dir):
    text = os.path.join(scratch_dir, "metrics_text")
    spark.createDataFrame([("Acme\t3\t4.0",), ('Q "co"\t2\t2.5',)], "value string").write.text(text)
    table = file_jobs.load_text_table(
        spark, text, "metrics", "brand STRING, review_count BIGINT, average_score DOUBLE",
        database="golden_db", database_location=os.path.join(scratch_dir, "wh"),
    )
    assert sorted(map(tuple, table.collect())) == [("Acme", 3, 4.0), ('Q "co"', 2, 2.5)]
    assert os.path.isdir(text)
    assert [t.name for t in spark.catalog.listTables("golden_db")] == ["metrics"]


def test_brand_dump_text_and_generic_tsv(spark, scratch_dir):
    # A made-up brand dump with a CR line end and a line without a space.
    path = os.path.join(scratch_dir, "brands.txt")
    with open(path, "w", newline="") as f:
        f.write("P1 Acme\r\nP2\nP3  Blue Co \n")
    kept = sorted((r["product_id"], r["brand"]) for r in dumps.read_brand_dump(spark, path).collect())
    assert kept == [("P1", "Acme"), ("P3", "Blue Co")]
    titles = os.path.join(scratch_dir, "titles")
    spark.createDataFrame([("P1\tRed",), ("P2\t",), ("bad",)], "value string").write.text(titles)
    schema = T.StructType([T.StructField("product_id", T.StringType()), T.StructField("title", T.StringType())])
    rows, rejects = textfiles.read_tsv(spark, titles, schema)
    assert sorted(map(tuple, rows.collect())) == [("P1", "Red"), ("P2", "")]
    assert [r["field_count"] for r in rejects.collect()] == [1]


def test_reject_reasons_per_stage(spark):
    records = spark.createDataFrame(
        [(["P1", "Red"],), (["", "Red"],), (["P2", ""],), (["P3"],)], "record array<string>"
    )
    reasons = sorted(r["reason"] for r in audit.rejected_records(records, "titles").collect())
    assert reasons == ["blank_id", "blank_title", "field_count"]
    counts = {r["outcome"]: r["row_count"] for r in audit.ingest_counts(records, "titles").collect()}
    assert counts == {"kept": 1, "blank_id": 1, "blank_title": 1, "field_count": 1}
    brands = spark.createDataFrame([(["P1", "Acme"],), (["P1", ""],)], "record array<string>")
    assert [r["reason"] for r in audit.rejected_records(brands, "brands").collect()] == ["blank_brand"]


def test_dump_file_ingest_restarts_per_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "dumps")
    os.makedirs(folder)
    # Made-up dump files: the golden record under three product codes.
    for name, code in [("a.txt", "P1"), ("b.txt", "P2")]:
        with open(os.path.join(folder, name), "w") as f:
            f.write(DUMP.replace("P1", code))
    records = os.path.join(scratch_dir, "records")
    ingest_jobs.ingest_dump_files(spark, folder, records, files_per_commit=1)
    with open(os.path.join(folder, "c.txt"), "w") as f:
        f.write(DUMP.replace("P1", "P3"))
    out = ingest_jobs.ingest_dump_files(spark, folder, records, files_per_commit=1)
    kept = sorted(r["product_id"] for r in ingest_jobs.kept_reviews(out).collect())
    assert kept == ["P1", "P2", "P3"]
    assert ingest_jobs.rejected_records(out).count() == 6


def test_empty_table_publishes_and_reads_back_empty(spark, scratch_dir):
    path = os.path.join(scratch_dir, "empty")
    empty = spark.createDataFrame([], "keyword string, occurrences long")
    snapshots.publish(empty, path)
    back = snapshots.read_published(spark, path)
    assert back.count() == 0 and back.columns == ["keyword", "occurrences"]


def _python_import(lines):
    rows, rejected = [], 0
    for name, line in lines:
        key, tab, rest = line.partition("\t")
        try:
            value = json.loads(rest) if tab else None
        except ValueError:
            value = None
        if not isinstance(value, list) or not all(isinstance(x, dict) for x in value):
            rejected += 1
            continue
        for x in value:
            score = x.get("score")
            rows.append(
                (name, key, x.get("productId"), x.get("title"), x.get("userId"), x.get("profileName"),
                 None if score is None else round(float(score), 3), x.get("timestamp"), x.get("text"))
            )
    return sorted(rows, key=repr), rejected


def test_review_json_import_equals_python_json(spark):
    for folder in ("sf0.01", "odd"):
        table = spark.read.parquet(os.path.join(data_root(), folder, "review_exports.parquet"))
        expected, rejected = _python_import([(r["export_name"], r["line"]) for r in table.collect()])
        rows, rejects = textfiles.parse_review_json_lines(table)
        got = sorted(
            (tuple(round(v, 3) if isinstance(v, float) else v for v in r) for r in rows.collect()), key=repr
        )
        assert got == expected
        assert rejects.count() == rejected


def test_exported_files_hold_the_returned_lines(spark, scratch_dir):
    data = f"{data_root()}/sf0.001"
    for name, export in (("products", file_jobs.export_review_json), ("titles", file_jobs.export_title_review_json)):
        lines = {r["line"] for r in export(spark, data, out_dir=f"{scratch_dir}/{name}").collect()}
        written = [r["value"] for r in spark.read.text(f"{scratch_dir}/{name}").collect()]
        assert set(written) == lines and len(written) == len(lines) > 0
        assert all(json.loads(line.split("\t", 1)[1])[0]["productId"] for line in written)
    postings = file_jobs.export_postings(spark, data, out_dir=f"{scratch_dir}/postings").collect()
    written = spark.read.text(f"{scratch_dir}/postings").collect()
    assert sorted((r["index_name"], r["value"]) for r in written) == sorted((r["index_name"], r["line"]) for r in postings)


def test_lookups_of_absent_keys_read_no_rows(spark, scratch_dir):
    # So many distinct keys that the files hold no dictionary of them.
    rows = spark.range(200_000).select(F.md5(F.col("id").cast("string")).alias("key"), "id")
    snapshots.publish(rows, f"{scratch_dir}/t", key="key", num_files=2)

    def rows_read(value):
        found = snapshots.read_published(spark, f"{scratch_dir}/t").where(F.col("key") == value)
        n = len(found.collect())
        return n, found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()

    known, absent = spark.range(1).select(F.md5(F.lit("7")), F.md5(F.lit("none"))).first()
    assert rows_read(absent) == (0, 0)
    assert rows_read(known)[0] == 1
