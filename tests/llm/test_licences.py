"""Licence notices planted in made-up texts, and look-alikes that name none."""

import random

from inspecta.llm import licences


def test_finds_notices_and_leaves_other_text_alone(spark):
    rng = random.Random(3)
    plain = lambda: " ".join(rng.choice(["the", "river", "is", "under", "this", "free", "work", f"w{rng.randrange(99)}"]) for _ in range(30))
    notices = [(f, s) for f, ss in licences.TEMPLATES.items() for s in ss]
    rows = [(i, f"{plain()}\n{notices[i % len(notices)][1]}\n{plain()}") for i in range(2 * len(notices))]
    rows += [(1000 + i, plain()) for i in range(200)] + [(2000, "You need a license to fish in this river."), (2001, None), (2002, ""), (2002, ""), (None, "Released under the MIT License.")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("licences", licences.F.lit(1))
    got = licences.find_licences(documents, licences.train(documents)).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: [(x.line, x.family) for x in r.licences] for r in got}
    assert all(found[i] == [(1, notices[i % len(notices)][0])] for i in range(2 * len(notices)))
    assert found[None] == [(0, "MIT")] and not any(v for k, v in found.items() if k and k >= 1000)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert licences.find_licences(none, licences.train(none)).collect() == []
