"""Word scores against direct counting, and laws of the byte model, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from inspecta.llm import byte_model
from inspecta.llm import language_model as lm


def tokens(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", folded), None]


def test_scores_equal_direct_counting(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 5)
    rng = random.Random(6)
    make = lambda: " ".join(rng.choice(["the", "The", "Ärger", "river", f"r{rng.randrange(50)}"]) for _ in range(rng.randint(0, 30)))
    training = [make() for _ in range(80)] + [None]
    rows = [(i, make()) for i in range(30)] + [(90, None), (91, ""), (91, ""), (None, "the new"), (92, "a\x0bb\x85c　d")]
    counts = Counter(t for text in training for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    got = lm.score(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(t,) for t in training], "text string")).collect()
    found = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got)
    want = sorted((i or -1, len(t), sum(counts[x] > 0 for x in t), total, round(sum(math.log10((counts[x] + 1) / (total + distinct + 1)) for x in t), 6)) for i, t in ((i, tokens(t)) for i, t in rows))
    assert found == [(a or -1, *rest) for a, *rest in want]
    assert all(r.score < 0 for r in got)


def plain_scores(training, texts):
    """Escapes followed one by one, byte for byte."""
    order = byte_model.ORDER
    stream = lambda t: b"\xff" * order + (t or "").encode().lower() + b"\xff"
    seen = {}
    for text in training:
        s = stream(text)
        for i in range(order, len(s)):
            for k in range(order + 1):
                seen.setdefault(s[i - k : i], Counter())[s[i]] += 1

    def share(context, byte):
        share, excluded = 1.0, set()
        for k in range(order + 1):
            counts = {b: n for b, n in seen.get(context[k:], {}).items() if b not in excluded}
            if counts:
                n, kinds = sum(counts.values()), len(counts)
                if byte in counts:
                    return share * counts[byte] / (n + kinds)
                share *= kinds / (n + kinds)
                excluded |= set(counts)
        return share / (256 - len(excluded))

    assert math.isclose(sum(share(b"\xffabra", b) for b in range(256)), 1)
    return [sum(math.log10(share(s[i - order : i], s[i])) for i in range(order, len(s))) for s in map(stream, texts)]


def test_long_texts_are_read_in_parts(monkeypatch):
    texts = [b"abracadabra" * 9, None, b"", b"Abra"]
    (owners, runs), = byte_model.byte_runs(texts)
    monkeypatch.setattr(byte_model, "PART", 7)
    parts = list(byte_model.byte_runs(texts))
    assert len(parts) > 9
    assert np.array_equal(np.concatenate([p[0] for p in parts]), owners) and np.array_equal(np.concatenate([p[1] for p in parts]), runs)


@pytest.mark.parametrize("frequent", [1 << 20, 9, 0])
def test_byte_scores_against_plain_escapes(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT_RUNS", frequent)
    rng = random.Random(4)
    training = ["abracadabra", "Abrasive", "bravo cabra", "", None, "Ärger", *("".join(rng.choice("abr c") for _ in range(60)) for _ in range(20))]
    texts = ["abra", "zebra", "", None, "cab cab" * 9, "Ärger", "日本 abracadabra", "abrasive bravo"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(lm.score(rows, spark.createDataFrame([(t,) for t in training], "text string")).collect(), key=lambda r: r.doc_id)
    assert np.allclose([r.score for r in got], plain_scores(training, texts))


def test_training_rows_picked_by_a_condition(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(["abra cadabra", "abra", None, "cab", "zebra cab"])], "doc_id long, text string")
    condition = F.col("doc_id") < 3
    found, want = (sorted(map(tuple, lm.score(rows, t).collect())) for t in (condition, rows.where(condition)))
    assert np.allclose(np.array(found, float), np.array(want, float))


def test_held_out_texts_are_better_predicted_than_noise(spark):
    rng = random.Random(2)
    make = lambda: " ".join(rng.choice(["river", "stone", "light", "under"]) + rng.choice(["s", "ing", ""]) for _ in range(40))
    training = spark.createDataFrame([(make(),) for _ in range(60)], "text string")
    text, noise = make(), "".join(rng.choice("qxzjkvwy ") for _ in range(250))
    scores = {r.doc_id: r.score / len(t) for r, t in zip(sorted(lm.score(spark.createDataFrame([(1, text), (2, noise)], "doc_id long, text string"), training).collect(), key=lambda r: r.doc_id), (text, noise), strict=True)}
    assert scores[1] > scores[2] / 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score(none, none).collect() == []
    row = lm.score(spark.createDataFrame([(1, "a")], "doc_id long, text string"), none).first()
    assert (row.train_tokens, row.n_known, row.base_score) == (0, 0, 0.0) and math.isclose(row.score, -2 * math.log10(256), rel_tol=1e-5)
