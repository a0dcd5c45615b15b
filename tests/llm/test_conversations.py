"""Repairs against a search over all edits, on short conversations made up for the test."""

import hashlib
import random
import re
from functools import cache

import pytest

from inspecta.llm import conversations

SPACE = " \t\n\v\f\r"


def faults(rows):
    """First fault of each (role, text)."""
    seen, out = set(), []
    for role, text in rows:
        last = text.strip(SPACE)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return out


def plain_repair(rows):
    """(cost, edits, repaired turns) of the cheapest repair, found by trying every edit at every turn."""
    wrong = faults(rows)

    @cache
    def rest(i, roles, insertions=2):  # `roles`: first letters kept so far; more than two insertions in a row never pay
        options = []
        if i == len(rows):
            if re.fullmatch("(s?(ua)+)?", roles):
                options.append((0, "", ()))
        else:
            role, text = rows[i]
            cost, edits, turns = rest(i + 1, roles)
            options.append((cost + 2, "D" + edits, turns))
            if wrong[i] not in ("blank", "duplicate"):
                for new, letter, price in ((role, "K", 0), ("user", "R", 1), ("assistant", "R", 1)):
                    if follows(roles, new[:1]):
                        cost, edits, turns = rest(i + 1, short(roles + new[:1]))
                        options.append((cost + price + 5 * (wrong[i] == "truncated"), letter + edits, (f"{new}:{text}", *turns)))
        for new in ("user", "assistant"):
            if follows(roles, new[0]) and insertions:
                cost, edits, turns = rest(i, short(roles + new[0]), insertions - 1)
                options.append((cost + 5, "I" + edits, (f"{new}:", *turns)))
        return min(options, default=(10**6, "", ()))

    return rest(0, "")


def follows(roles, letter):
    return bool(letter) and re.fullmatch("s?(ua)*u?", roles + letter) is not None


def short(roles):
    """The same possibilities with fewer letters: pairs in the middle don't matter."""
    return re.sub("(ua)+", "ua", roles)


def made_up(rng):
    roles = ["user", "assistant", "system", "tool", " "]
    texts = ["Yes.", "No!", "And then", "", " \n", "Why? ", "It is."]
    return [(rng.choices(roles, [5, 5, 2, 1, 1])[0], rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}{rng.choice(['.', '!', ' ', ''])}") for _ in range(rng.randint(1, 9))]


@pytest.mark.parametrize("part", [2, 5, 4096])
def test_repairs_equal_a_full_search(spark, monkeypatch, part):
    monkeypatch.setattr(conversations, "PART", part)
    rng = random.Random(part)
    made = {i: made_up(rng) for i in range(300)}
    table = spark.createDataFrame([(i, t, *row) for i, rows in made.items() for t, row in enumerate(rows)], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.repair_report(table.repartition(5)).collect()}
    assert got.keys() == made.keys()
    for i, rows in made.items():
        cost, edits, turns = plain_repair(tuple(rows))
        wrong, r = faults(rows), got[i]
        assert (r.cost, r.audit) == (cost, edits), rows
        assert r.repaired_sha256 == hashlib.sha256("\n".join(turns).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [wrong.count(x) for x in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_null_turns_repeated_rows_gaps_and_an_empty_table(spark):
    rows = [(None, None, None, None), (1, 4, "user", "a."), (1, None, "system", "s."), (1, 9, "assistant", "b."), (1, 9, "assistant", "b.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.repair_report(table).collect()}
    assert (got[1].gaps, got[1].audit, got[1].duplicate, got[1].cost) == (4, "KKKD", 1, 2)
    assert (got[None].gaps, got[None].audit, got[None].blank) == (0, "D", 1)
    assert got[None].repaired_sha256 == hashlib.sha256().hexdigest()
    assert conversations.repair_report(table.limit(0)).collect() == []


def test_repaired_turns_are_complete(spark):
    # Made-up turns: the answer is missing.
    table = spark.createDataFrame([(1, 0, "user", "Who?"), (1, 1, "user", "Me."), (1, 2, "assistant", "You.")], "conv_id long, turn long, role string, text string")
    turns = conversations.repaired_turns(*conversations.find_edits(table)).orderBy("at", "step").collect()
    assert [(r.role, r.text, r.edit) for r in turns] == [("user", "Me.", "K"), ("assistant", "You.", "K")]
