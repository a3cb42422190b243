import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from revspark.llm.packing import TOKENIZER_FILE, WordEncoder, first_fit_decreasing, pack, pack_documents, split_at_words
from tests.llm.corpora import SCHEMA, odd_rows


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_pieces_give_back_every_document_and_fill_the_sequences(spark, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = odd_rows() + odd_rows()[:20] + [(None, "no id", None, None, None)]
    rows += [(900, "a <|endoftext|> b  c d 漢字 " + "some words,  more words\n" * 9000, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = pack_documents(docs, tokenizer_path, capacity=256, group_documents=20).collect()

    texts, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length > 0
        texts[r.doc_id].append((r.start, r.doc_tokens, ids.tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    expected = defaultdict(list)
    for doc_id, text, *_ in rows:
        expected[doc_id].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
    assert texts.keys() == expected.keys()
    for doc_id, documents in expected.items():
        # Repeated rows have equal texts, so that any of their pieces fit together.
        assert all(d == documents[0] for d in documents)
        covered = np.zeros(len(documents[0]), int)
        for start, size, ids in texts[doc_id]:
            assert size == len(documents[0]) and documents[0][start : start + len(ids)] == ids
            covered[start : start + len(ids)] += 1
        assert (covered == len(documents)).all()

    padding = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
        padding += 256 - end
    groups = -(-len(rows) // 20)
    assert padding < 256 * groups
    assert pack_documents(docs.limit(0), tokenizer_path).collect() == []


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(5)
    for n in (0, 1, 2, 3, 64, 200):
        sizes = np.array([rng.randrange(1, 101) for _ in range(n)], np.int64)
        room, placed = [100] * n, [0] * n
        for i in sorted(range(n), key=lambda i: (-sizes[i], i)):
            placed[i] = next(b for b in range(n) if room[b] >= sizes[i])
            room[placed[i]] -= sizes[i]
        assert first_fit_decreasing(sizes, 100).tolist() == placed


def test_groups_fill_the_fewest_sequences_and_cut_few_documents():
    rng = random.Random(6)
    for sizes in ([60] * 50, [100] * 4, [1], [rng.randrange(1, 100) for _ in range(500)]):
        pieces = pack(np.array(sizes, np.int64), 100)
        assert len({p[3] for p in pieces}) == -(-sum(sizes) // 100)
        assert sum(p[2] for p in pieces) == sum(sizes)
    assert len(pieces) < 1.1 * len(sizes)


def test_long_texts_are_split_where_tokens_end(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    text = "It's 12 o clock  now<|endoftext|> he said , Änd then \n we go " * 40
    parts = split_at_words(text, 50)
    assert "".join(parts) == text and len(parts) > 20
    assert [i for p in parts for i in tokenizer.encode(p, add_special_tokens=False).ids] == tokenizer.encode(text, add_special_tokens=False).ids
    assert split_at_words("x" * 500, 50) == ["x" * 500]


def test_words_encoded_once_give_the_tokens_of_whole_texts(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoder = WordEncoder(tokenizer.to_str())
    rng = random.Random(9)
    parts = ["It's", "we'll'd", "don't", " ", "  ", "\n", "\r\n", "\t", "\xa0", "\u3000", "\x1c", "\x0b", "\u200b", "12a", "é漢字", "ña", "!?", "<|endoftext|>", "'", "\U0001f600", "x" * 50]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    texts += ["".join(rng.choices(parts[:8] + parts[13:], k=12)) for _ in range(3000)]
    for first in range(0, len(texts), 500):
        some = texts[first : first + 500]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(some)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in some]
