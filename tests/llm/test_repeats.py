import re

import pyarrow as pa
import pytest

from revspark.llm.repeats import recompress, remove_repeats, window_symbols
from revspark.llm.wordhash import hash_words
from tests.conftest import data_root
from tests.llm.corpora import SCHEMA, odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, width=20):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_removes_what_brute_force_removes(spark):
    for seed in (1, 2):
        rows = odd_rows(seed)
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == brute_force(rows)
        assert sum(r[1] for r in got.values()) > 1000


def test_lone_texts_lose_repeats_of_their_own(spark):
    texts = [" ".join(str(i % cycle) + f"_{cycle}" for i in range(60)) for cycle in range(1, 26)]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == brute_force(rows)
    assert min(r.n_removed for r in found) > 0


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_removes_what_brute_force_removes_from_tables(spark, table_set):
    docs = spark.read.parquet(f"{data_root()}/{table_set}/documents.parquet")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()}
    assert found == brute_force(docs.select("doc_id", "text").collect())


def test_symbols_are_the_same_wherever_their_words_stand():
    texts = [r[1] or "" for r in odd_rows(5)]
    words, bounds = hash_words(pa.array(texts))
    by_window = {}
    for name, start, end in zip(*window_symbols(words, bounds), strict=True):
        for at in range(start, end):
            assert by_window.setdefault(words[at : at + 20].tobytes(), name) == name
    by_name = {}
    for name, start, end in zip(*recompress(words, bounds), strict=True):
        assert end - start >= 40 and by_name.setdefault(name, words[start:end].tobytes()) == words[start:end].tobytes()
    # Each text of that size ends up as one symbol.
    spans = {(s, e) for _, s, e in zip(*recompress(words, bounds), strict=True)}
    assert all((a, b) in spans for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True) if b - a >= 40)


def test_copies_are_found_whatever_stands_beside_them(spark):
    text = " ".join(map(str, range(60)))
    rows = [(1, text), (2, text), (3, "x x")]
    apart = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    assert apart.rdd.glom().map(len).collect() == [1, 2]
    assert {r.doc_id: r.n_removed for r in remove_repeats(apart).collect()} == {1: 0, 2: 60, 3: 0}


def test_empty_table_and_null_id(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(25)))
    got = remove_repeats(spark.createDataFrame([(None, text), (4, text)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_removed) for r in got} == {(None, 0), (4, 25)}
