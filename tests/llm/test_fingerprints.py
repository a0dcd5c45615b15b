"""Fingerprint likeness against the exact similarity of made-up texts."""

import random

from inspecta.llm import fingerprints as fp


def exact(a, b):
    a, b = ({tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (a.split(), b.split()))
    return len(a & b) / len(a | b)


def test_likeness_follows_exact_similarity():
    rng = random.Random(1)
    errors = []
    for i in range(150):
        a = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([20, 200, 3000]))]
        b = a[: len(a) * (i % 10) // 9] + [f"v{rng.randrange(5000)}" for _ in range(len(a) // 3)]
        a, b = " ".join(a), " ".join(b)
        errors.append(fp.similarity(fp.packed(a.encode()), fp.packed(b.encode())) - exact(a, b))
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors) / len(errors)) < 0.02


def test_odd_texts(spark):
    rows = [(1, "One two"), (2, "one  TWO"), (3, None), (4, ""), (5, " \n"), (6, "a " * 100_000)]
    got = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", fp.fingerprint("text").alias("f"))
    f = {r.doc_id: r.f for r in got.collect()}
    assert f[1] == f[2] != f[3] == f[4] == f[5] and {len(x) for x in f.values()} == {fp.BINS * fp.BITS // 4}
    assert fp.similarity(f[1], f[2]) == 1 and fp.similarity(f[1], f[3]) < 0.2
    assert got.limit(0).select(fp.likeness("f", "f")).collect() == []
