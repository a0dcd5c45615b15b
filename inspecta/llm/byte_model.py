"""Prediction by partial matching over bytes, with all contexts of a corpus in Spark tables.

The model is a trie of contexts of up to `ORDER` bytes. Each context predicts the bytes
seen after it and escapes to the next shorter one with a probability estimated from
their variety (method C); bytes predicted by a longer context are excluded from the
shorter ones. No context is dropped, so the tables grow with the training texts.

The bytes seen after a context were all seen after its shorter ones, too. So what is left
of a shorter context after exclusion depends on two contexts alone. Runs of bytes that
share their last `SHARED` context bytes meet in one task, which builds that branch of the
trie and scores them; what lies above the branches is small and goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 5
# Begin and end of a text; UTF-8 never has this byte.
EDGE = b"\xff"
# Context bytes that the runs of a branch have in common; a branch has at most 256 ** 3 runs.
SHARED = 3
# Bytes handled at once, and runs of whole branches.
PART = 1 << 20


def byte_runs(texts: Iterable[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of all texts and their ends, each as a number with the `ORDER` bytes before it.

    Yields the number of each run's text and the runs, about `PART` at a time. Letters A-Z are folded.
    """
    owners, runs, size = [], [], 0
    for i, text in enumerate(texts):
        stream = np.frombuffer(EDGE * ORDER + (text or b"").lower() + EDGE, np.uint8)
        for start in range(0, stream.size - ORDER, PART):
            wide = stream[start : start + PART + ORDER].astype(np.int64)
            run = wide[:-ORDER].copy()
            for place in range(1, ORDER + 1):
                run <<= 8
                run |= wide[place : place + run.size]
            owners.append(np.full(run.size, i)), runs.append(run)
            size += run.size
            if size >= PART:
                yield np.concatenate(owners), np.concatenate(runs)
                owners, runs, size = [], [], 0
    if size:
        yield np.concatenate(owners), np.concatenate(runs)


def run_counts(texts: DataFrame) -> DataFrame:
    """How often each run of `ORDER + 1` bytes (`run`) occurs in texts marked `scored` (`count`) and `trained` (`trained`)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = {"count": batch["scored"].to_numpy(float), "trained": batch["trained"].to_numpy(float)}
            for owner, runs in byte_runs(batch["text"]):
                place, found = pd.factorize(runs)
                yield pd.DataFrame({"run": found} | {name: np.bincount(place, mark[owner]).astype(np.int64) for name, mark in marks.items()})

    rows = texts.select(F.col("text").cast("binary").alias("text"), "scored", "trained")
    return rows.mapInPandas(count, "run long, count long, trained long").groupBy("run").agg(F.sum("count").alias("count"), F.sum("trained").alias("trained"))


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of `wanted` in the sorted `keys`, and whether they are there."""
    if not keys.size:
        return np.zeros(wanted.size, int), np.zeros(wanted.size, bool)
    at = np.minimum(np.searchsorted(keys, wanted), keys.size - 1)
    return at, keys[at] == wanted


class Level:
    """All contexts of `size` bytes, with the bytes seen after them.

    `rest_total` and `rest_kinds` tell what the contexts one byte shorter have left
    (occurrences and different bytes) without the bytes seen after these.
    """

    def __init__(self, size: int, runs: np.ndarray, counts: np.ndarray, above: Level | None):
        self.strings, place = np.unique(runs & (1 << 8 * (size + 1)) - 1, return_inverse=True)
        self.counts = np.bincount(place, counts, self.strings.size)
        self.contexts, place = np.unique(self.strings >> 8, return_inverse=True)
        add = lambda values: np.bincount(place, values, self.contexts.size)
        self.total, self.kinds = add(self.counts), add(np.ones(place.size))
        self.rest_total = self.rest_kinds = np.zeros(self.contexts.size)
        if above and self.strings.size:
            at, _ = look_up(above.strings, self.strings & (1 << 8 * size) - 1)
            parent, _ = look_up(above.contexts, self.contexts & (1 << 8 * (size - 1)) - 1)
            self.rest_total = above.total[parent] - add(above.counts[at])
            self.rest_kinds = above.kinds[parent] - self.kinds


def levels(runs: np.ndarray, counts: np.ndarray, sizes: range, above: list[Level]) -> list[Level]:
    """`above` and the levels of `sizes` below it, from runs that end in at least that many context bytes."""
    found = list(above)
    for size in sizes:
        found.append(Level(size, runs, counts, found[-1] if found else None))
    return found


def run_scores(runs: np.ndarray, trie: list[Level]) -> np.ndarray:
    """Log10 probability of the last byte of each run after the others."""
    score, pending, entered = np.zeros(runs.size), np.ones(runs.size, bool), np.zeros(runs.size, bool)
    rest_total, rest_kinds = np.zeros(runs.size), np.zeros(runs.size)
    for size in range(len(trie) - 1, -1, -1):
        level = trie[size]
        if not level.contexts.size:
            continue
        at, seen = look_up(level.contexts, runs >> 8 & (1 << 8 * size) - 1)
        total, kinds = np.where(entered, rest_total, level.total[at]), np.where(entered, rest_kinds, level.kinds[at])
        string, known = look_up(level.strings, runs & (1 << 8 * (size + 1)) - 1)
        hit = pending & known
        score[hit] += np.log10(level.counts[string[hit]] / (total + kinds)[hit])
        pending &= ~known
        escape = pending & seen & (total > 0)
        score[escape] += np.log10(kinds[escape] / (total + kinds)[escape])
        entered |= seen
        rest_total, rest_kinds = level.rest_total[at], level.rest_kinds[at]
    score[pending] -= np.log10(256 - trie[0].kinds.sum())
    return score


def score_runs(texts: DataFrame) -> DataFrame:
    """Every different `run` of the texts marked `scored`, with its `count` there and its `score` by a trie of all texts marked `trained`."""
    runs = run_counts(texts).checkpoint()
    # At most 256 ** SHARED strings.
    top = runs.where("trained > 0").groupBy(F.col("run").bitwiseAND(F.lit((1 << 8 * SHARED) - 1)).alias("run")).agg(F.sum("trained").alias("trained")).toArrow()
    above = texts.sparkSession.sparkContext.broadcast(levels(top["run"].to_numpy(), top["trained"].to_numpy(), range(SHARED), []))

    def scored(rows: pd.DataFrame) -> pd.DataFrame:
        trained = rows[rows["trained"] > 0]
        trie = levels(trained["run"].to_numpy(), trained["trained"].to_numpy(), range(SHARED, ORDER + 1), above.value)
        wanted = rows[rows["count"] > 0]
        return pd.DataFrame({"run": wanted["run"], "count": wanted["count"], "score": run_scores(wanted["run"].to_numpy(), trie)})

    def branches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, enough = [], 0, PART
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= enough:
                rows = pd.concat(held)
                # The last branch may go on in the next batch.
                whole = int(np.searchsorted(rows["branch"], rows["branch"].iloc[-1]))
                if whole:
                    yield scored(rows.iloc[:whole])
                held, size = [rows.iloc[whole:]], size - whole
                enough = max(PART, 2 * size)
        if size:
            yield scored(pd.concat(held))

    branch = F.shiftright("run", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    return runs.withColumn("branch", branch).repartition("branch").sortWithinPartitions("branch").mapInPandas(branches, "run long, count long, score double")
