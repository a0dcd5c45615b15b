"""Document fingerprints by one-permutation MinHash.

All distinct shingles are hashed once; the upper bits choose a bin, and each bin keeps
its smallest hash. Empty bins copy from the first filled one in a random order that is
fixed for each bin (optimal densification). Only the lowest bits of each bin are stored;
they also agree by chance, which the likeness of two fingerprints corrects for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from inspecta.llm import text as tx

SHINGLE_WORDS = 5
BINS = 512
BITS = 4
BIN_SHIFT = np.uint64(64 - (BINS.bit_length() - 1))
# For every bin, all bins in a random order of its own: the first filled one is the source of an empty bin.
SOURCES = np.argsort(tx.stream(BINS * BINS, 19).reshape(BINS, BINS), axis=1)
# Sets bins apart, so that copies of one hash don't all store the same bits.
APART = tx.stream(BINS, 23)


def bins(text: bytes | None) -> np.ndarray:
    """Smallest shingle hash per bin, empty bins filled; texts without words share one fixed shingle."""
    hashes = np.unique(tx.shingle_hashes(tx.word_hashes(text), SHINGLE_WORDS))
    if not hashes.size:
        hashes = tx.stream(1, 17)
    filled, first = np.unique(hashes >> BIN_SHIFT, return_index=True)
    out, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    out[filled.astype(int)], full[filled.astype(int)] = hashes[first], True
    empty = np.flatnonzero(~full)
    for tries in (16, BINS):
        found = full[SOURCES[empty, :tries]]
        first = found.argmax(1)
        done = found[np.arange(empty.size), first]
        out[empty[done]] = out[SOURCES[empty[done], first[done]]]
        empty = empty[~done]
    return out


def packed(text: bytes | None) -> str:
    """The lowest bits of all bins in hexadecimal, one digit per bin."""
    low = (tx.mix(bins(text) ^ APART) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return (low[::2] << BITS | low[1::2]).tobytes().hex()


def similarity(a: str, b: str) -> float:
    """Estimated Jaccard similarity of the shingles: the share of equal bins, less those equal by chance."""
    x, y = (np.frombuffer(v.encode(), np.uint8) for v in (a, b))
    chance = 2.0**-BITS
    return float(max(0.0, ((x == y).mean() - chance) / (1 - chance)))


@F.pandas_udf(StringType())
def _packed(texts: pd.Series) -> pd.Series:
    return pd.Series([packed(t) for t in texts], dtype=object)


@F.pandas_udf(DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([None if x is None or y is None else similarity(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a whole text column; null counts as empty, equal texts have equal fingerprints."""
    return _packed((F.col(text) if isinstance(text, str) else text).cast("binary"))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated similarity (0 to 1) of two fingerprint columns; null if either is null."""
    return _similarity(a, b)
