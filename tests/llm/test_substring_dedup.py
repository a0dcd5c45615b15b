"""Removed bytes against a direct reading of the rule, on made-up texts with planted repeats."""

import random

from inspecta.llm import substring_dedup as sd


def plain(rows, length=100):
    seen, kept = set(), {}
    for i, text in sorted(rows):
        data, gone = (text or "").encode(), set()
        for a in range(len(data) - length + 1):
            if data[a : a + length] in seen:
                gone.update(range(a, a + length))
            seen.add(data[a : a + length])
        spans = sum(1 for x in gone if x - 1 not in gone)
        kept[i] = (bytes(b for k, b in enumerate(data) if k not in gone), len(gone), spans)
    return kept


def check(spark, rows, **options):
    got = sd.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), **options).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == plain(rows)


def test_equals_the_rule(spark):
    rng = random.Random(7)
    noise = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passages = [noise(rng.choice([90, 100, 101, 140, 700])) for _ in range(8)]
    rows = []
    for i in range(90):
        parts = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            a, b = sorted((rng.randrange(len(p)), rng.randrange(len(p)))) if rng.random() < 0.4 else (0, len(p))
            parts += [noise(rng.choice([0, 1, 30, 300])), p[a:b]]
        rows.append((i, "".join(parts)))
    check(spark, rows)


def test_anchor_with_very_many_surroundings(spark):
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    shared = noise(130)
    rows = [(i, noise(200) + shared[rng.randrange(20) :] + noise(200)) for i in range(60)]
    check(spark, rows, common=5)
    check(spark, rows)


def test_runs_of_one_byte_periods_and_odd_rows(spark):
    check(spark, [(1, "a" * 500), (2, "a" * 99), (3, "b" + "a" * 100), (4, "abc" * 200), (5, None), (6, ""), (7, "xyz " * 3000 + "a" * 120)])


def test_repeated_and_null_ids_and_empty_table(spark):
    text = "".join(map(chr, range(200, 400)))
    rows = [(1, text), (1, text), (None, text), (2, text + "end")]
    got = sd.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in got) == [(0, text.encode()), (1, b""), (1, b""), (2, b"end")]
    assert sd.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
