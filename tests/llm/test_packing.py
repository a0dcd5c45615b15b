"""Packing: exact ids, gapless sequences, full lengths, and the curve's neighbourhoods."""

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from inspecta.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


# Made-up texts with white space and special strings in odd places.
ODD = ["", " ", "  ", "a  b", "a \n b", "a\n \n b", "it's  ", "x<|endoftext|>y", "tab\t end ", "é ü  z", "a\n", "\n a", "one two " * 3000]


def test_word_cache_gives_the_tokenizers_ids(path):
    from tokenizers import Tokenizer

    plain, cached = Tokenizer.from_file(path), packing.WordTokenizer(path)
    for text in map("".join, itertools.chain(([t] for t in ODD), itertools.product(["a", " ", "\n", "'s", "1"], repeat=5))):
        assert cached.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_hilbert_neighbours_differ_by_one_step():
    cube = np.array(list(itertools.product(range(8), repeat=3)))
    key = packing.hilbert_key(cube, 3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(cube[np.argsort(key)], axis=0)).sum(1) == 1).all()


def test_every_id_lies_in_one_piece_of_a_gapless_sequence(spark, path):
    from tokenizers import Tokenizer

    texts = [*ODD, None, *(f"word{i} " * (i * 7 % 900) for i in range(60))]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, place int"), path).collect()
    tokens = Tokenizer.from_file(path)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokens.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(documents[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, ids.size)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == ids.size
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024 and at.bit_count() == 1


def test_repeated_and_null_ids_and_empty_table(spark, path):
    documents = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "c"), (3, "c")], "doc_id long, text string")
    assert sum(r.length for r in packing.pack(documents, path).collect()) == 10
    assert packing.pack(documents.limit(0), path).collect() == []


def test_places_on_the_curve_follow_whole_words():
    # Made-up words that begin alike.
    texts = [" ".join(f"beginning{letter}{i}" for i in range(40)).encode() for letter in "ab"]
    assert packing.project(texts[0]).tolist() != packing.project(texts[1]).tolist()
    assert packing.project(b"  ".join(texts[0].split()[::-1])).tolist() == packing.project(texts[0]).tolist()
    assert packing.project(None).tolist() == packing.project(b" \n").tolist() == [0] * packing.DIMENSIONS
