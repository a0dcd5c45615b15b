"""Benchmark items planted in made-up documents, against exact containment over all pairs."""

import random

from inspecta.llm import decontaminate


def shingles(text, size=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_finds_planted_items_and_nothing_else(spark):
    rng = random.Random(1)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, " ".join(words(rng.choice([9, 14, 30, 59, 200])))) for i in range(40)]
    rows = []
    for i in range(160):
        body = words(rng.choice([0, 20, 300, 6000]))
        if i % 2:
            item = items[i % 40][1].split()
            if i % 3 == 0:
                item[-1] = "changed"
            at = rng.randint(0, len(body))
            body[at:at] = item
        rows.append((i, " ".join(body)))
    got = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id): round(r.containment, 6) for r in got.collect()}
    of_item = {i: shingles(t) for i, t in items}
    want = {}
    for d, t in rows:
        inside = shingles(t)
        for i, s in of_item.items():
            if (share := len(s & inside) / len(s)) >= 0.8:
                want[d, i] = round(share, 6)
    assert found == want and len(want) >= 75


def test_items_that_repeat_text(spark):
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randrange(9000)}" for _ in range(n)]
    # A made-up prompt that repeats its instruction before each of ten questions.
    instruction = words(80)
    item = [w for _ in range(10) for w in instruction + words(10)]
    rows = [(i, " ".join(words(150 * i) + item + words(2000))) for i in range(12)] + [(99, " ".join(words(3000)))]
    got = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert sorted((r.doc_id, r.containment) for r in got.collect()) == [(i, 1.0) for i in range(12)]


def test_odd_rows_and_clashing_columns(spark):
    item = "one two three four five six seven eight"
    rows = [(1, item, 1, None), (1, item, 1, None), (None, f"x {item}", 2, "a"), (2, None, 3, "b"), (3, "", 4, "c"), (1, "clean", 5, "d")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, version int, row string")
    benchmark = spark.createDataFrame([(5, item), (5, item), (6, None), (None, "")], "item_id long, text string")
    kept = decontaminate.remove_leaks(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r["version"] for r in kept.collect()) == [3, 4, 5]
    empty = documents.limit(0)
    assert decontaminate.remove_leaks(empty, benchmark).count() == 0
    assert decontaminate.remove_leaks(documents, benchmark.limit(0)).count() == 6
