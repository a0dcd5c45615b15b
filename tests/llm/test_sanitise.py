"""Personal data against plain patterns, and revealing terms in a made-up corpus."""

import random
import re
import time

import numpy as np

from inspecta.llm import sanitise

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP, CARD, PHONE = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(number):
    total = 0
    for i, d in enumerate(reversed(number)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text):
    digits = lambda m: "".join(c for c in m[0] if c in "0123456789")
    keep = [
        (EMAIL, lambda m: True), (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (CARD, lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))), (PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, good) in enumerate(keep) for m in re.finditer(p, text) if good(m))


def test_spans_equal_plain_patterns():
    rng = random.Random(4)
    # All numbers and addresses here are made up.
    parts = ["a@b.co", "@", ".", "x.y%", "1.2.3.4", "255", "256", "4111 1111 1111 1111", "+1 (706) 555-3138", "+", "-", " ", "é", "0", "99", "a-b.c", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert sanitise.personal_spans(text) == plain_spans(text), text
    assert sanitise.personal_spans("1" * 200_000 + "a" * 200_000 + "@" * 9) == []


def corpus():
    rng = random.Random(8)
    words = lambda n: " ".join(f"w{rng.randrange(200)}" for _ in range(n))
    # An invented person whose name stands only near one invented address.
    rows = [(i, f"{words(20)} Zebulon écrit: zeb@mail.example {words(20)}", "x") for i in range(12)]
    return rows + [(100 + i, words(60), None) for i in range(50)] + [(200, f"about Zebulon {words(9)}", "y"), (None, None, "z"), (300, "", "z"), (300, "", "z")]


def test_revealing_terms_go_everywhere(spark):
    documents = spark.createDataFrame(corpus(), "doc_id long, text string, personal string")
    got = sanitise.sanitise(documents)
    assert got.columns == documents.columns and got.count() == documents.count()
    texts = {r.doc_id: r.text for r in got.collect()}
    assert "Zebulon" not in texts[200] and texts[200].startswith("about ")
    assert "[EMAIL]" in texts[0] and "zeb" not in texts[0].lower() and texts[None] is None
    assert all(texts[i] == t for i, t, _ in corpus() if i and 100 <= i < 150)


def test_few_mentions_and_copies_are_enough(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    # Invented people: one in a footer copied word for word, one beside an address given three times.
    footer = f"{words(9)} Quillon quill@mail.example {words(9)}"
    rows = [f"{words(40)} {footer}" for _ in range(4)] + [f"{words(30)} Ysolde yso@mail.example {words(30)}" for _ in range(3)]
    # A word met once beside an address, even between two mentions of it, proves nothing.
    rows += [f"{words(30)} Hapax one@mail.example {words(30)}", f"{words(30)} two@mail.example Between two@mail.example {words(30)}"]
    rows += [words(100) for _ in range(200)] + ["ask Quillon", "ask Ysolde", "ask Hapax", "ask Between"]
    got = sanitise.sanitise(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in got.collect()}
    assert [texts[i].split()[1:] in ([], ["[TERM]"]) for i in range(len(rows) - 4, len(rows))] == [True, True, False, False]
    assert all(texts[i] == rows[i] for i in range(9, 209))


def test_report(spark, tmp_path):
    spark.createDataFrame(corpus()[:-1], "doc_id long, text string, personal string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in sanitise.personal_data_report(spark, str(tmp_path)).collect()}
    assert rows[0].n_email == 1 and rows[200].n_email == 0 and re.fullmatch(r"term:6:13", rows[200].spans)
    assert re.search(r"term:\d+:\d+,.*email:\d+:\d+", rows[0].spans) and rows[300].spans == ""
    assert rows[300].base_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_empty_table(spark):
    assert sanitise.sanitise(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_text_with_very_many_addresses_takes_seconds():
    # Made-up log lines, 100,000 addresses in one text.
    text = " ".join(f"host {i % 256}.{i // 256 % 256}.7.{i % 250} up" for i in range(100_000))
    begun = time.monotonic()
    spans = sanitise.personal_spans(text)
    _, starts, ends = sanitise._terms(text)
    covered = sanitise._covered(starts, ends, spans)
    assert time.monotonic() - begun < 30
    assert spans == plain_spans(text) and len(spans) == 100_000
    # Four numbers of each address are covered, the two words around it aren't.
    assert covered.tolist() == [False, True, True, True, True, False] * 100_000


def test_ranges_that_touch_overlapping_spans():
    rng = random.Random(1)
    for _ in range(300):
        spans = sorted((a, rng.randrange(4), a + rng.randint(1, 9)) for a in rng.choices(range(60), k=rng.randint(0, 6)))
        starts = np.array(sorted(rng.choices(range(70), k=20)))
        ends = starts + rng.randint(1, 5)
        assert sanitise._covered(starts, ends, spans).tolist() == [any(a < e and b > s for a, _, b in spans) for s, e in zip(starts, ends)]
