"""Merkle trees against a plain recursion over lists, on small made-up tables."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from inspecta.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root and, per leaf, the siblings of each level as (left, right)."""
    level, paths, place = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for i, at in enumerate(place):
            run = at - at % 3
            paths[i].append(("".join(level[run:at]), "".join(level[at + 1 : run + 3])))
        level = [digest(*level[i : i + 3]) for i in range(0, len(level), 3)]
        place = [at // 3 for at in place]
    return level[0], paths


def plain_proofs(rows):
    """(subroot, root, path) of each (group, order, leaf); nulls come first."""
    groups = {}
    for group, order, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((order, leaf))
    trees = {g: plain_tree([leaf for _, leaf in rows]) for g, rows in groups.items()}
    root, above = plain_tree([t[0] for t in trees.values()])
    return sorted(
        (str(g), str(order), leaf, trees[g][0], root, tuple(trees[g][1][i] + above[k]))
        for k, g in enumerate(groups) for i, (order, leaf) in enumerate(groups[g])
    )


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "b": 2}, {"é": 28, "a": 82, "Z": 3, None: 4, "": 9}, {"hot": 6600, "b": 81, "c": 243}])
def test_proofs_equal_a_plain_recursion(spark, sizes):
    rng = random.Random(5)
    rows = [(group, rng.choice([None, i, i]), digest(str(rng.random()))) for group, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string").repartition(7)
    got = merkle.prove(table, group="source", order="doc_id", digest="leaf").withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()
    assert sorted((str(r.source), str(r.doc_id), r.leaf, r.subroot, r.root, tuple((x.left, x.right) for x in r.path)) for r in got) == plain_proofs(rows)
    assert {r.folded == r.root for r in got} == {True}


def test_digest_of_a_row_and_of_a_path(spark):
    row = spark.createDataFrame([(12, None, "é\n")], "doc_id long, source string, text string").select(merkle.record_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    assert row.first()[0] == digest("2:12-3:é\n")
    path = F.array(F.struct(F.lit("a").alias("left"), F.lit("").alias("right")), F.struct(F.lit("b").alias("left"), F.lit("c").alias("right")))
    got = spark.range(1).select(merkle.path_digest(path), merkle.path_digest(F.slice(path, 1, 0))).first()
    assert tuple(got) == (digest("abc"), digest(""))


def test_repeated_rows_clashing_names_and_an_empty_table(spark):
    rows = [("a", 1, "x", "p"), ("a", 1, "x", "p"), ("b", 2, "y", "q")]
    table = spark.createDataFrame(rows, "source string, at long, digest string, path string")
    got = merkle.prove(table, group="source", order="at", digest="digest").collect()
    assert sorted(r.digest for r in got) == ["x", "x", "y"] and len({r.root for r in got}) == 1
    assert merkle.prove(table.limit(0), group="source", order="at", digest="digest").collect() == []
