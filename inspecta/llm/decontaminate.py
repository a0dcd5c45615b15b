"""Benchmark items inside documents by size-partitioned MinHash containment search.

A short item and a long document have next to no Jaccard similarity, so items are
partitioned by size, and documents are read in overlapping windows of each size
class. An item inside a document fills a large share of some window of its class,
and their MinHash values then agree at one place at least. Candidates are verified by
exact containment of the item's shingles in the window. An item that repeats text is
longer than its distinct shingles tell, while a part of it may hold them all; it is
sought in windows of every class from the one to the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.llm import text as tx
from inspecta.llm.key_filter import key_filter, may_hold

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
HASHES = 32
# A window is this many blocks, each half as long as the largest item of the class.
WINDOW_BLOCKS = 3
FACTORS = tx.stream(HASHES, 5)


def size_class(shingles: int) -> int:
    """Items of 2**(c-1)+1 to 2**c shingles have class c; the smallest class is 2."""
    return max(2, int(shingles - 1).bit_length())


def signature_keys(least: np.ndarray, size: int) -> np.ndarray:
    """One key per MinHash value (rows: windows, columns: hash functions), apart for each class and function."""
    return tx.mix(least + FACTORS * np.uint64(2 * size + 1))


def _values(shingles: np.ndarray) -> np.ndarray:
    return shingles[:, None] * FACTORS >> np.uint64(8)


def window_minima(shingles: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First shingle and MinHash values of each window of class `size`."""
    block = 1 << (size - 1)
    starts = np.arange(0, shingles.size, block)
    # Blocks are formed in slices, so that a very long text needs little memory.
    part = max(block, 1 << 14)
    least = np.concatenate([np.minimum.reduceat(_values(shingles[i : i + part]), np.arange(0, min(part, shingles.size - i), block)) for i in range(0, shingles.size, part)])
    windows = max(1, len(starts) - WINDOW_BLOCKS + 1)
    out = least[:windows].copy()
    for i in range(1, min(WINDOW_BLOCKS, len(starts))):
        np.minimum(out, least[i : i + windows], out=out)
    return starts[:windows], out


def benchmark_items(benchmark: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """`item_id`, `size` (class), `shingles` (distinct hashes) and `keys`; items without words have no row.

    Items that repeat text have a row for each class from their distinct shingles to all of them.
    """

    def items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                every = tx.shingle_hashes(tx.word_hashes(text), shingle)
                found = np.unique(every)
                for size in range(size_class(found.size), size_class(every.size) + 1) if found.size else ():
                    out.append((item, size, tx.signed(found).tolist(), tx.signed(signature_keys(_values(found).min(0), size)).tolist()))
            yield pd.DataFrame(out, columns=["item_id", "size", "shingles", "keys"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", F.col("text").cast("binary").alias("text")).distinct().mapInPandas(items, f"item_id {kind}, size int, shingles array<long>, keys array<long>")


def find_leaks(documents: DataFrame, benchmark: DataFrame, shingle: int = SHINGLE_WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns `doc_id`, `version` (hash of the text, to tell apart rows with equal ids),
    `item_id` and `containment`: the largest share of the item's distinct shingles
    found within one window. Items shorter than a shingle are matched as a whole
    only by documents that consist of them. Null and empty texts contain nothing.
    """
    items = benchmark_items(benchmark, shingle).cache()
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())  # one per power of two
    keys = items.select("item_id", "size", "shingles", F.explode("keys").alias("key"))
    wanted = key_filter(keys.select("key"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, version, text in zip(batch["doc_id"], batch["version"], batch["text"], strict=True):
                found = tx.shingle_hashes(tx.word_hashes(text), shingle)
                for size in sizes if found.size else ():
                    starts, least = window_minima(found, size)
                    near = signature_keys(least, size)
                    hit, column = np.nonzero(may_hold(wanted.value, near))
                    for i in np.unique(hit):
                        inside = found[starts[i] : starts[i] + (WINDOW_BLOCKS << (size - 1))]
                        out.append((doc, version, tx.signed(near[i, column[hit == i]]).tolist(), tx.signed(np.unique(inside)).tolist()))
            yield pd.DataFrame(out, columns=["doc_id", "version", "keys", "inside"])

    # As text, ids pass through pandas unchanged even beside nulls.
    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))
    found = texts.mapInPandas(windows, "doc_id string, version long, keys array<long>, inside array<long>")
    share = F.size(F.array_intersect("shingles", "inside")) / F.size("shingles")
    return (
        found.select("doc_id", "version", "inside", F.explode("keys").alias("key")).join(keys, "key")
        .groupBy("doc_id", "version", "item_id").agg(F.max(share).alias("containment")).where(F.col("containment") >= containment)
        .withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
    )


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`documents` without those that contain a benchmark item; all columns stay."""
    leaks = find_leaks(documents, benchmark).select(F.col("doc_id").alias("id"), "version").distinct()
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    kept = rows.alias("d").join(leaks.alias("l"), F.expr("d.id <=> l.id and d.version = l.version"), "left_anti")
    return kept.select("row.*")


def benchmark_leaks(spark: SparkSession, data: str) -> DataFrame:
    """All benchmark items found in documents."""
    documents, benchmark = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_leaks(documents, benchmark).drop("version")
