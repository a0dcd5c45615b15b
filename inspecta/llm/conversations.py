"""Cheapest repair of conversations, with block tables after the method of the Four Russians.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn. Turns can be kept (cost 0), given to the user or assistant (1), deleted
(2), or inserted without text (5); keeping a truncated turn costs 5 more, and blank and
repeated turns have to go.

What the rest of a conversation costs depends only on what the last turn kept was. These
four costs, less the least of them, take few different values. So a table gives for every
block of `BLOCK` turns and every such vector the one before the block. A conversation
is read block by block from its end with one lookup each. Then each block is expanded
backward from the vector behind it, and its edits are chosen from its start on: of the
cheapest ones the first in the alphabet.

Rows carry no text while edits are sought, and long conversations are cut into parts that
pass through a task one by one.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspecta.llm.order import numbered
from inspecta.session import work_dir

BLOCK = 4
# Turns of one conversation that stand in one row while edits are sought.
PART = 4096
RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# What was kept last: nothing, a system, a user or an assistant turn. A conversation may end after the first and the last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
# The only turn that can be inserted or retyped after each of them.
NEXT = (USER, USER, ASSISTANT, USER)
# Where turns that begin with a letter can be kept: state before and after.
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "x": {}}
# Symbols of a turn: its letter (x: another role), whether it is truncated; the last one stands for turns that have to go.
SYMBOLS = [(letter, extra) for extra in (0, TRUNCATED) for letter in "suax"] + [None]
# Pairs of first letters that may stand side by side.
LEGAL = {"su", "ua", "au"}


def _choices(symbol: tuple[str, int] | None, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn after `state`, in alphabetical order: letter, cost, state afterwards."""
    found = [("D", DELETE, state)]
    if symbol:
        letter, extra = symbol
        if state in KEPT[letter]:
            found.append(("K", extra, KEPT[letter][state]))
        found.append(("R", RETYPE + extra, NEXT[state]))
    return found


def _inserted(costs: list[int]) -> tuple[int, ...]:
    """Costs when turns may be inserted first; a second insertion serves the states before a user turn."""
    once = [min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(min(c, INSERT + once[NEXT[s]]) for s, c in enumerate(once))


def _before(symbol: tuple[str, int] | None, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each state on, given those behind one turn."""
    return _inserted([min(cost + after[new] for _, cost, new in _choices(symbol, s)) for s in range(4)])


END = _inserted([0, 10 * INSERT, 10 * INSERT, 0])


@cache
def tables() -> tuple[list[tuple[int, ...]], dict[int, list[list[int]]]]:
    """All vectors that occur, and per number of turns up to `BLOCK`: [vector behind][block] -> vector before."""
    vectors, steps = [END], []
    for after in vectors:  # grows on the way
        row = []
        for symbol in SYMBOLS:
            costs = _before(symbol, after)
            least = tuple(c - min(costs) for c in costs)
            if least not in vectors:
                vectors.append(least)
            row.append(vectors.index(least))
        steps.append(row)
    one = np.array(steps)
    by_length, table = {}, one
    for length in range(1, BLOCK + 1):
        by_length[length] = table.tolist()
        # The new first turn is the highest digit of the block's number.
        table = one[table].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, by_length


@cache
def expand(block: str, behind: int, state: int) -> tuple[tuple[tuple[str, str], ...], int, int]:
    """Edits of a block after `state`: per turn their letters and states kept; then the last state and the cost."""
    costs = [tables()[0][behind]]
    for digit in reversed(block):
        costs.insert(0, _before(SYMBOLS[int(digit)], costs[0]))
    start, out = costs[0][state], []
    for i, digit in enumerate(block):
        edits, states = "", ""
        while True:
            now, here = costs[i][state], costs[i + 1]
            found = [(letter, new) for letter, cost, new in _choices(SYMBOLS[int(digit)], state) if cost + here[new] == now]
            # D precedes I, which precedes K and R.
            if (not found or found[0][0] != "D") and INSERT + costs[i][NEXT[state]] == now:
                state = NEXT[state]
                edits, states = edits + "I", states + str(state)
                continue
            letter, state = found[0]
            edits, states = edits + letter, states + (str(state) if letter != "D" else "-")
            break
        out.append((edits, states))
    return tuple(out), state, start - costs[-1][state]


def _blocks(turns: str) -> list[str]:
    """Blocks of a part; the first may be shorter."""
    first = len(turns) % BLOCK
    return [turns[:first]] * (first > 0) + [turns[i : i + BLOCK] for i in range(first, len(turns), BLOCK)]


def _look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the number of the cost vector behind each part; parts of a conversation come last first."""
    _, by_length = tables()
    at, vector = None, 0
    for batch in batches:
        behind = []
        for key, turns in zip(batch["key"], batch["symbols"], strict=True):
            if key != at:
                at, vector = key, 0
            behind.append(vector)
            for block in reversed(_blocks(turns)):
                vector = by_length[len(block)][vector][int(block, len(SYMBOLS))]
        yield batch.assign(behind=behind)


def _trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chooses the edits of each part; parts of a conversation come in order."""
    _, by_length = tables()
    at, state, last = None, NOTHING, ""
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.key != at:
                at, state, last = row.key, NOTHING, ""
            illegal = sum(a + b not in LEGAL for a, b in itertools.pairwise(last + row.letters))
            last = row.letters[-1]
            blocks, vectors = _blocks(row.symbols), [row.behind]
            for block in reversed(blocks[1:]):
                vectors.append(by_length[len(block)][vectors[-1]][int(block, len(SYMBOLS))])
            edits, states, total = [], [], 0
            for block, vector in zip(blocks, reversed(vectors), strict=True):
                found, state, cost = expand(block, vector, state)
                edits += [e for e, _ in found]
                states += [s for _, s in found]
                total += cost
            if row.final:  # what is still missing
                while END[state]:
                    state, total = NEXT[state], total + INSERT
                    edits[-1], states[-1] = edits[-1] + "I", states[-1] + str(state)
            out.append((row.key, row.part, edits, states, illegal, total))
        yield pd.DataFrame(out, columns=["key", "part", "edits", "states", "illegal", "cost"])


def _key() -> Column:
    """The id as text that is never null, so that joins find null ids too."""
    return F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))


def find_edits(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns in order, and the cheapest edits of every conversation in parts; both are checkpointed.

    `turns` has `conv_id`, `turn`, `role` and `text`. Turns are ordered by `turn` (nulls
    first), then role and text. The first result adds `key` (the id as text) and
    `at` (place from 0). The second has a row per `key` and `part`: arrays with each turn's
    `edits` (D, I, K, R) and the roles they leave as `states`, and the part's counts of `blank`,
    `duplicate`, `truncated` and `illegal` turns and its `cost`. A turn counts by its
    first fault. Null roles and texts count as one space, null ids as one conversation.
    """
    work_dir(turns.sparkSession)
    known = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    placed = numbered(known, "conv_id", ["turn", "role", "text"])
    placed = placed.withColumn("key", _key())
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    letter = F.when(F.length("role") > 0, F.substring("role", 1, 1)).otherwise("x")
    narrow = placed.select(
        "key", "at", "total", F.when(letter.isin("s", "u", "a"), letter).otherwise("x").alias("letter"),
        (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("open"),
        F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("content"),
    )
    repeated = narrow.groupBy("key", "content").agg(F.min("at").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    fault = F.when(F.col("blank"), "blank").when(F.col("at") > F.col("first"), "duplicate").when(F.col("open"), "truncated")
    gone = fault.isin("blank", "duplicate")
    place = F.when(F.col("letter") == "s", 0).when(F.col("letter") == "u", 1).when(F.col("letter") == "a", 2).otherwise(3)
    symbol = F.when(gone, len(SYMBOLS) - 1).when(fault == "truncated", place + 4).otherwise(place)
    judged = narrow.join(repeated, ["key", "content"], "left").select("key", "at", "total", "letter", fault.alias("fault"), symbol.cast("string").alias("symbol"))
    parts = judged.groupBy("key", F.floor(F.col("at") / PART).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("at", "symbol", "letter"))).alias("turns"), (F.max("at") + 1 == F.max("total")).alias("final"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
    ).select("*", F.array_join("turns.symbol", "").alias("symbols"), F.array_join("turns.letter", "").alias("letters")).drop("turns")
    fields = "key string, part long, final boolean, symbols string, letters string"
    read = parts.select("key", "part", "final", "symbols", "letters").repartition("key")
    looked_up = read.sortWithinPartitions("key", F.desc("part")).mapInPandas(_look_up, f"{fields}, behind int")
    traced = looked_up.repartition("key").sortWithinPartitions("key", "part").mapInPandas(_trace, "key string, part long, edits array<string>, states array<string>, illegal long, cost long")
    edits = traced.join(parts.select("key", "part", "blank", "duplicate", "truncated"), ["key", "part"])
    return placed.drop("total"), edits.checkpoint()


def repaired_turns(placed: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: `conv_id`, `at` and `step` (order), `role`, `text`, `edit`; deleted turns are left out."""
    each = edits.select("key", "part", F.posexplode(F.arrays_zip("edits", "states")).alias("i", "e")).select("key", (F.col("part") * PART + F.col("i")).alias("at"), "e.*")
    steps = F.transform(F.sequence(F.lit(1), F.length("edits")), lambda i: F.struct(F.substring("edits", i, F.lit(1)).alias("edit"), F.substring("states", i, F.lit(1)).alias("state")))
    joined = placed.join(each, ["key", "at"]).select("key", "conv_id", "at", "role", "text", F.posexplode(steps).alias("step", "e"))
    edit = F.col("e.edit")
    role = F.when(edit == "K", F.col("role")).when(F.col("e.state") == str(USER), NAMES[USER]).otherwise(NAMES[ASSISTANT])
    return joined.where(edit != "D").select("key", "conv_id", "at", "step", role.alias("role"), F.when(edit == "I", "").otherwise(F.col("text")).alias("text"), edit.alias("edit"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's turns, which come in order."""
    at, digest = None, None
    for batch in batches:
        out = []
        for key, role, text in zip(batch["key"], batch["role"], batch["text"], strict=True):
            if key != at:
                if digest:
                    out.append((at, digest.hexdigest()))
                at, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pd.DataFrame(out, columns=["key", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([(at, digest.hexdigest())], columns=["key", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired, one row per `conv_id`.

    `gaps` counts missing turn numbers, `illegal` neighbours whose roles don't fit, `audit`
    has the edits' letters in order and `repaired_sha256` the digest of the repaired turns, each
    as role, colon and text, joined by line breaks. See `find_edits` for the rest.
    """
    placed, edits = find_edits(turns)
    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    known = placed.groupBy("key", "conv_id").agg(missing.alias("gaps"))
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    letters = F.array_join(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("part", "edits"))), lambda p: p["edits"])), "")
    sums = edits.groupBy("key").agg(*[F.sum(c).alias(c) for c in counts], letters.alias("audit"))
    texts = repaired_turns(placed, edits).select("key", "at", "step", "role", "text")
    digests = texts.repartition("key").sortWithinPartitions("key", "at", "step").mapInPandas(_digests, "key string, repaired_sha256 string")
    nothing = hashlib.sha256().hexdigest()
    return known.join(sums, "key").join(digests, "key", "left").select("conv_id", "gaps", *counts, "audit", F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"))
