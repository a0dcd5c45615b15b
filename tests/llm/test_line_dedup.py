"""Runs of lines against a direct reading of the rule on small made-up texts."""

import random

from inspecta.llm import line_dedup


def expected(rows, min_words):
    """Removed lines per document: every run of enough words that also starts earlier."""
    words = lambda line: max(1, len(line.split()))
    split = {d: t.split("\n") for d, t in rows if t is not None}
    runs = {}
    for d in sorted(split):
        for i in range(len(split[d])):
            for j in range(i, len(split[d])):
                if sum(map(words, split[d][i : j + 1])) >= min_words:
                    runs.setdefault(tuple(split[d][i : j + 1]), []).append((d, i, j))
    gone = {d: set() for d in split}
    for places in runs.values():
        for d, i, j in places[1:]:
            gone[d].update(range(i, j + 1))
    return {d: "\n".join(x for k, x in enumerate(split[d]) if k not in gone[d]) for d in split}


def test_equals_the_rule_on_random_texts(spark):
    rng = random.Random(5)
    lines = ["a b c", "d", "", "e f", "g h i j", "k l m n o p"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 12)))) for i in range(60)] + [(60, None), (61, "")]
    got = line_dedup.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_words=7)
    found = {r.doc_id: r.text for r in got.collect()}
    assert found.pop(60) is None
    assert found == expected(rows, 7)


def test_odd_rows_and_columns(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long, "x", 5), (1, long, "x", 5), (2, f"new\n{long}\nend", None, 6), (None, long, "y", 7), (3, "short", "z", None)]
    got = line_dedup.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, id string, lines_removed int"))
    assert got.columns == ["doc_id", "text", "id", "lines_removed", "lines_total"]
    found = sorted(((r.doc_id, r.text, r.id, r.lines_removed) for r in got.collect()), key=str)
    # A null id comes first and keeps the run; both rows of id 1 lose it.
    assert found == sorted([(None, long, "y", 0), (1, "", "x", 1), (1, "", "x", 1), (2, "new\nend", None, 1), (3, "short", "z", 0)], key=str)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.remove_repeated_runs(empty).collect() == []
