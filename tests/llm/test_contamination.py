import re

from revspark.llm.contamination import contamination_report, drop_contaminated
from tests.llm.corpora import SCHEMA, odd_rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(rows, items):
    out = {}
    for doc_id, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            n = min(10, len(w))
            windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
        out[doc_id] = (len(own), len(hit), sorted(found), bool(hit))
    return out


def test_report_matches_brute_force(spark):
    rows = odd_rows()
    passage = rows[5][1].split()
    items = [(1, " ".join(passage[10:25]).upper()), (2, "P, q?"), (10, None), (3, ""), (4, "never seen words"), (5, "-".join(passage[:12])), (6, "漢字")]
    docs, bench = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination_report(docs, bench).collect()}
    want = brute_force(rows, items)
    assert got == want
    assert {r.doc_id for r in drop_contaminated(docs, bench).collect()} == {i for i, w in want.items() if not w[3]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    assert contamination_report(docs, none).where("contaminated").isEmpty()
    assert contamination_report(docs.limit(0), none).isEmpty()
    assert drop_contaminated(docs, none).count() == docs.count()
