import re
from itertools import combinations

import numpy as np

from revspark.llm.near_duplicates import drop_near_duplicates, fewest_matches, near_duplicates, similar_pairs
from tests.llm.corpora import SCHEMA, odd_rows


def brute_force(rows):
    """class, links and copies of each row, from all pairs of distinct texts."""
    sets, ids = {}, {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if words:
            ids.setdefault(text, []).append(doc_id)
            sets[text] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    group, links = {t: {t} for t in sets}, dict.fromkeys(sets, 0)
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            group[a] |= group[b]
            for t in group[a]:
                group[t] = group[a]
    out = {r[0]: (r[0], 0, 1) for r in rows}
    for text, own in ids.items():
        root = min(min(ids[t]) for t in group[text])
        out |= {i: (root, links[text], len(own)) for i in own}
    return out


def test_groups_and_links_match_brute_force(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.class_id, r.links, r.copies) for r in near_duplicates(docs).collect()}
    want = brute_force(rows)
    assert got == want
    assert max(n for _, n, _ in got.values()) >= 7
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (root, _, _) in want.items() if i == root}


def test_large_blocks_find_the_pairs_of_small_ones():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 300).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[: 300 - k], rng.integers(0, 1 << 62, k).astype(np.uint64)])) for k in range(0, 90, 3)]
    i, j = similar_pairs(sets, sets, True)
    want = {(a, b) for a, b in combinations(range(len(sets)), 2) if len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b]))}
    assert set(zip(i.tolist(), j.tolist(), strict=True)) == want and len(want) > 64
    assert all(0 < least < 0.8 * n for n, least in fewest_matches())


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "same words here"), (1, "same words here"), (1, "same words here"), (2, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in got) == [(0, 0), (1, 1), (2, 2)]
