"""The whole pipeline, and operators on tables whose columns are named like their own."""

import random

import regex
from pyspark.sql import functions as F

import corpus_pipeline
from revspark.llm.boilerplate import drop_site_boilerplate
from revspark.llm.contamination import drop_contaminated
from revspark.llm.languages import identify_languages, learn_languages
from revspark.llm.licenses import EQUIVALENT_SPELLINGS, KNOWN_TEXTS, full_texts, known_licenses, scan_licenses
from revspark.llm.mixing import mix_sources
from revspark.llm.surrogates import replace_personal_data
from tests.conftest import data_root
from tests.llm.corpora import SCHEMA, odd_rows
from tests.llm.test_near_duplicates import brute_force as near_copies

CLASHING = ["_host", "_common", "text_key", "score", "lang_pred", "_size", "_source", "_copies", "_key", "_found", "_whole", "_line", "size", "n"]


def with_clashes(docs):
    return docs.withColumns({c: F.concat(F.lit(f"{c} of "), F.col("doc_id").cast("string")) for c in CLASHING})


def keeps_clashes(rows, names=CLASHING):
    return all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in names)


def test_pipeline_keeps_clean_documents_alone(spark, scratch_dir):
    rng = random.Random(8)
    words = "the of and that with this from have they were which their would there about when".split()
    passage = " ".join(rng.choices(words, k=25))
    own = [" ".join(rng.choices(words, k=60)) for _ in range(14)]
    texts = [f"Menu\n{t}" for t in own]
    texts += [f"{own[2]} when", own[3], f"{own[0][:80]} {passage} {own[1][:80]}"]
    # Made-up gibberish, then texts without a language.
    texts += ["xqzv kjwq zzkx " * 9, None, "", "12 !?"]
    docs = spark.createDataFrame([(i, t, "en" if i < 14 else None, "site", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    with_clashes(docs).withColumn("copies", F.lit(7)).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch_dir)
    assert found.columns == [*docs.columns, *CLASHING, "copies"]
    rows = found.collect()
    assert {r.doc_id: (r.text, r.copies, r.n_chars) for r in rows} == {i: (t, 1, len(t)) for i, t in enumerate(own)}
    assert keeps_clashes(rows)


def test_columns_named_like_inner_ones_stay(spark):
    # The address is made up for the test.
    rows = [(i, f"Menu\nwrite to a{i}@mail.example.com {i}", None, "a", 1) for i in range(5)]
    docs = with_clashes(spark.createDataFrame(rows, SCHEMA))
    benchmark = spark.createDataFrame([("q", "a3 mail example com 3")], "item_id string, text string")
    lines, mails, clean = drop_site_boilerplate(docs), replace_personal_data(docs, "k"), drop_contaminated(docs, benchmark)
    for found, n in ((lines, 5), (mails, 5), (clean, 4)):
        got = found.collect()
        assert found.columns == docs.columns and len(got) == n and keeps_clashes(got)
    assert not any("Menu" in r.text for r in lines.collect())
    rest = [c for c in CLASHING if c not in ("_size", "_copies")]
    assert keeps_clashes(mix_sources(docs).where("_copies = 1 AND _size = 5").collect(), rest)
    assert keeps_clashes(scan_licenses(docs.withColumn("licenses", F.lit("x")), known_licenses(spark)).where("size(licenses) = 0").collect())


def test_boilerplate_equals_counting_lines_page_by_page(spark):
    heads = ["Menu\n", " Menu \nLegal\n", "", "Legal\nMenu\nLegal\n", "About\n"]
    rows = [(i, None if t is None else heads[i % 5] + t, *rest) for i, t, *rest in odd_rows(3)]
    pages = {}
    for doc_id, (page, _, _) in near_copies(rows).items():
        text, source = next((r[1], r[3]) for r in rows if r[0] == doc_id)
        if text is not None:
            pages.setdefault(source, {}).setdefault(page, set()).update(line.strip(" ") for line in text.split("\n"))

    def stays(source, line):
        n = sum(line.strip(" ") in lines for lines in pages[source].values())
        return not line.strip(" ") or n < 3 or n <= 0.3 * len(pages[source])

    want = {i: None if t is None else "\n".join(x for x in t.split("\n") if stays(source, x)) for i, t, _, source, _ in rows}
    got = {r.doc_id: r.text for r in drop_site_boilerplate(spark.createDataFrame(rows, SCHEMA), max_ratio=0.3).collect()}
    assert got == want and sum(t != want[i] for i, t, *_ in rows) > 10


def test_licenses_equal_comparing_each_text_with_all_known_ones(spark):
    def canonical(text):
        text = text.lower()
        for old, new in EQUIVALENT_SPELLINGS:
            text = text.replace(old, new)
        lines = [x for x in text.split("\n") if not regex.match(r"[^\p{L}\p{N}©]*(©|\(c\)|copyright (©|\(c\)|\d)|all rights reserved)", x)]
        return [x for x in (regex.sub(r"[^\p{L}\p{N}]+", " ", x).strip() for x in lines) if x]

    known = {}
    for name, text in [*KNOWN_TEXTS, *full_texts()]:
        known.setdefault(" ".join(canonical(text)), set()).add(name)
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: (r.licenses, r.license_text) for r in scan_licenses(docs, known_licenses(spark)).collect()}
    want = {}
    for r in docs.collect():
        lines = canonical(r.text or "")
        whole = " ".join(lines)
        want[r.doc_id] = sorted(set().union(*(known.get(x, ()) for x in [whole, *lines] if x))), bool(whole) and whole in known
    assert got == want and any(names for names, _ in want.values())


def test_languages_of_real_tables_are_told_apart(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet").where("lang IS NOT NULL AND text rlike '\\\\p{L}'")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs.where(held_out), learn_languages(docs.where(~held_out)))
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert n > 100 and right >= 0.95 * n
