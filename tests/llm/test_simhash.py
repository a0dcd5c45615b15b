"""Fingerprints and groups against brute force over all pairs of small made-up texts."""

import random
import re

import numpy as np
import xxhash

from inspecta.llm import components, simhash


def plain_print(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits):
    """Smallest id reachable from each id; `prints` maps id to fingerprint."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= bits)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    return group


def test_fingerprint_of_odd_texts():
    for text in ["", None, "One", "a B c d", "a\x0bb\tc  d e f É é", " ".join("ab" for _ in range(9)), "x " * 70_000 + "y z"]:
        assert simhash.simhash(None if text is None else text.encode()) == plain_print(text)


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(900)}" for _ in range(rng.choice([3, 40, 200]))] for _ in range(25)]
    texts = []
    for words in base:
        for _ in range(rng.randint(1, 12)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rows = list(enumerate([*texts, None, "", texts[0]]))
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {i: plain_print(t) for i, t in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints, 4)


def test_links_keep_groups_in_dense_and_split_anchors(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 50)
    monkeypatch.setattr(simhash, "DIRECT", 200)
    rng = random.Random(9)
    prints = {0}
    for centre in (0, rng.getrandbits(64), rng.getrandbits(64)):
        while len(prints) % 250 != 249:
            value = centre
            for bit in rng.sample(range(64), rng.randint(1, 9)):
                value ^= 1 << bit
            prints.add(value)
        prints.add(centre ^ 1)
    values = np.array(sorted(prints), np.uint64).view(np.int64)
    links = simhash.near_links(spark.createDataFrame([(int(v),) for v in values], "print long"))
    found = {int(v): int(v) for v in values} | {r.node: r.component for r in components.connected_components(links).collect()}
    want = plain_groups({int(v): int(v) % 2**64 for v in values}, 4)
    assert found == want


def test_null_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (7, "q r s t u"), (7, "q r s t u")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got.collect()) == [(0, 0), (0, 0), (7, 7), (7, 7)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "a b c d e", 1, "x"), (2, "a b c d e", 2, None), (2, "a b c d e", 2, None), (None, "a b c d e", 3, "y"), (None, "f g h i", 4, "z"), (9, None, 5, "v")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, version int, row string")
    kept = simhash.remove_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["version"] for r in kept.collect()) == [2, 4, 5]
