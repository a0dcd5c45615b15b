"""Scores texts by prediction by partial matching, beside a smoothed word model.

A text's score is the log10 probability of all of its bytes and of its end under the
byte model of `byte_model`, pretrained on the training texts.

Both models grow with the corpus: all counts are kept in Spark tables. Tasks get the
values of the most frequent words and byte runs, at most `FREQUENT` and `FREQUENT_RUNS`;
all others meet theirs in a join. The limits change what is sent where, not the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.llm import byte_model
from inspecta.llm import text as tx
from inspecta.session import work_dir

FREQUENT = 1 << 16
FREQUENT_RUNS = 1 << 20
# The end of a text counts as a word.
END = tx.mix(np.array([12345], np.uint64))


def most_frequent(table: DataFrame, rows: int) -> DataFrame:
    """Rows with the highest `count`, at most `rows`; those with similar counts are taken or left together."""
    level = F.floor(F.log2("count") * 8)
    lowest, taken = None, 0
    for found in sorted(table.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).collect(), reverse=True):  # under 512 levels
        taken += found["rows"]
        if taken > rows:
            break
        lowest = found["level"]
    return table.where(level >= lowest if lowest is not None else F.lit(False))


def _counted(keys: list[np.ndarray]) -> pd.DataFrame:
    key, count = np.unique(np.concatenate(keys), return_counts=True)
    return pd.DataFrame({"key": tx.signed(key.astype(np.uint64)), "count": count})


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word hash (`key`) occurs; each text adds one end."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _counted([np.append(tx.word_hashes(t), END) for t in batch["text"]] or [END[:0]])

    return documents.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


def _sorted_values(table: DataFrame, key: str, value: str) -> tuple[np.ndarray, np.ndarray]:
    rows = table.select(key, value).toArrow()  # columns, not a Python object for each row
    keys = rows[key].to_numpy()
    order = np.argsort(keys)
    return keys[order], rows[value].to_numpy()[order]


def score(documents: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Scores every row of `documents` by models of `training` (both with `text`).

    If the training texts are rows of `documents`, a condition (never null) that picks them
    saves reading them twice.

    Returns `doc_id`, `n_tokens` (words and the end), `n_known` (those seen in training),
    `train_tokens`, `base_score` (word model with one added to every count) and `score`
    (byte model). Null texts are empty; repeated rows keep a row each. Without training
    rows all bytes are equally likely.
    """
    work_dir(documents.sparkSession)
    if isinstance(training, Column):
        marked = documents.select("text", F.lit(True).alias("scored"), training.alias("trained"))
        training = documents.where(training)
    else:
        mark = lambda rows, scored: rows.select("text", F.lit(scored).alias("scored"), F.lit(not scored).alias("trained"))
        marked = mark(documents, True).unionByName(mark(training, False))
    counts = word_counts(training).checkpoint()
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    scored = byte_model.score_runs(marked).checkpoint()
    context = documents.sparkSession.sparkContext
    words_known = context.broadcast(_sorted_values(most_frequent(counts, FREQUENT), "key", "count"))
    runs_known = context.broadcast(_sorted_values(most_frequent(scored, FREQUENT_RUNS), "run", "score"))
    schema = "doc_id string, version long, bytes boolean, key long, times long, rows long, n_tokens long, n_known long, logs double, score double"

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                yield from parts(batch.iloc[i : i + 1000].reset_index(drop=True))

    def rows(batch: pd.DataFrame, at: np.ndarray, **values: object) -> pd.DataFrame:
        zeros = dict.fromkeys(("rows", "n_tokens", "n_known", "logs", "score"), 0)
        return pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[at], "version": batch["version"].to_numpy()[at], **zeros, **values})

    def parts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        keys, found = words_known.value
        texts, rare, times, sizes = [], [], [], []
        for text in batch["text"]:
            words, n = np.unique(tx.signed(np.append(tx.word_hashes(text), END)), return_counts=True)
            at, here = byte_model.look_up(keys, words)
            texts.append((int(n.sum()), int(n[here].sum()), float((n[here] * np.log10(found[at[here]] + 1.0)).sum())))
            rare.append(words[~here]), times.append(n[~here]), sizes.append(int((~here).sum()))
        every = np.arange(len(batch))
        yield rows(batch, np.repeat(every, sizes), bytes=False, key=np.concatenate(rare), times=np.concatenate(times))
        keys, found = runs_known.value
        scores = np.zeros(len(batch))
        for owner, run in byte_model.byte_runs(batch["text"]):
            place, kinds = pd.factorize(run)
            at, here = byte_model.look_up(keys, kinds)
            values = np.where(here, found[at], 0.0) if keys.size else np.zeros(kinds.size)
            scores += np.bincount(owner, values[place], len(batch))
            other = ~here[place]
            pairs, n = np.unique(owner[other] * kinds.size + place[other], return_counts=True)
            yield rows(batch, pairs // kinds.size, bytes=True, key=kinds[pairs % kinds.size], times=n)
        # A row of its own for each text; its key meets no word that counts, as it occurs zero times.
        n_tokens, n_known, logs = zip(*texts, strict=True)
        yield rows(batch, every, bytes=False, key=batch["version"], times=0, rows=1, n_tokens=n_tokens, n_known=n_known, logs=logs, score=scores)

    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))
    values = counts.select(F.lit(False).alias("bytes"), "key", "count", F.lit(0.0).alias("value")).unionByName(
        scored.select(F.lit(True).alias("bytes"), F.col("run").alias("key"), "count", F.col("score").alias("value"))
    )
    word = ~F.col("bytes")
    # Repeated rows share id and text: their sums are divided by their number, and each gets its row again.
    each = lambda c: F.sum(c) / F.sum("rows")
    sums = (
        texts.mapInPandas(scan, schema).join(values, ["bytes", "key"], "left")
        .groupBy("doc_id", "version").agg(
            F.sum("rows").alias("rows"), each("n_tokens").cast("long").alias("n_tokens"),
            each(F.col("n_known") + F.when(word & (F.col("count") > 0), F.col("times")).otherwise(0)).cast("long").alias("n_known"),
            each(F.col("logs") + F.when(word & (F.col("times") > 0), F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 1.0)).otherwise(0.0)).alias("logs"),
            each(F.col("score") + F.col("times") * F.coalesce("value", F.lit(0.0))).alias("score"),
        )
    )
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))
    return sums.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"), "n_tokens", "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
    )


def corpus_scores(spark: SparkSession, data: str) -> DataFrame:
    """Scores every document by models of six sevenths of the corpus; the rest is held out."""
    documents = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = score(documents, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
