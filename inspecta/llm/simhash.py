"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

Two fingerprints within the threshold agree, but for one bit at most, in one of
three blocks of 21 or 22 bits. Each block's values are covered by anchors: code
words of the [15, 11] Hamming code (every 15 bits are within one bit of exactly one)
joined with the remaining bits. A fingerprint lives at its nearest anchor and is
replicated to every anchor within covering radius plus threshold, so each pair
meets at an anchor, and only fingerprints at the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.llm.components import connected_components
from inspecta.session import work_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCKS = ((0, 21), (21, 21), (42, 22))
CODE_BITS = 15
# Rows of one anchor that one task compares; larger anchors are dealt to several tasks.
CELL_ROWS = 20_000
# Comparisons at one anchor up to which all of its pairs are formed at once.
DIRECT = 4096


def simhash(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set if over half of the shingles' XXH64 hashes have it.

    Shingles are runs of `size` words (A-Z folded, repeats included), joined by
    spaces; a shorter text is one shingle, a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= size:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    begins = (np.append(0, ends[:-1])[: len(words) - size + 1]).tolist()
    stops = (ends[size - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(begins), 1 << 16):
        part = slice(i, i + (1 << 16))
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(begins[part], stops[part], strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(begins), bitorder="little").view("<u8")[0])


def _covering() -> tuple[np.ndarray, np.ndarray]:
    """Nearest code word of every 15-bit value, and all code words within two bits (-1: none)."""
    values = np.arange(1 << CODE_BITS)
    syndrome = np.zeros_like(values)
    for place in range(1, CODE_BITS + 1):
        syndrome ^= np.where(values >> (place - 1) & 1, place, 0)
    nearest = np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)
    near = np.full((values.size, 1 + CODE_BITS), -1)
    near[:, 0] = nearest
    for place in range(1, CODE_BITS + 1):
        # Flipping this bit and the one that the rest of the syndrome names gives another code word.
        rest = syndrome ^ place
        found = (syndrome > 0) & (rest > place)
        near[found, place] = values[found] ^ (1 << (place - 1)) ^ (1 << (rest[found] - 1))
    return nearest, near


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of fingerprints: anchor, row in `prints`, and whether the row is at home there.

    At its nearest anchor a fingerprint has two rows: at home and as a replica, which
    the other fingerprints at home there meet.
    """
    nearest, near = _covering()
    out = []
    for block, (shift, width) in enumerate(BLOCKS):
        value = (prints >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64)
        code, rest = value & ((1 << CODE_BITS) - 1), value >> CODE_BITS
        rows, columns = np.nonzero(near[code] >= 0)
        every = np.arange(value.size)
        found = [(nearest[code], rest, every, True), (near[code[rows], columns], rest[rows], rows, False)]
        found += [(nearest[code], rest ^ (1 << bit), every, False) for bit in range(width - CODE_BITS)]
        out += [((block << 40) | (r << CODE_BITS) | c, row, np.full(row.size, home)) for c, r, row, home in found]
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _spanning(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs within `bits` would, one per fingerprint at most."""
    rest, a, b = np.unique(prints), [], []
    while rest.size:
        queue, rest = [rest[0]], rest[1:]
        while queue and rest.size:
            x = queue.pop()
            close = np.bitwise_count(rest ^ x) <= bits
            new = rest[close]
            a.append(np.full(new.size, x)), b.append(new)
            queue.extend(new)
            rest = rest[~close]
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def _close_pairs(cell: np.ndarray, prints: np.ndarray, home: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each cell; rows are sorted by cell, those at home first."""
    starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if cell.size else np.zeros(0, int)
    sizes = np.diff(np.append(starts, cell.size))
    homes = np.add.reduceat(home.astype(np.int64), starts) if cell.size else sizes
    a, b = [prints[:0]], [prints[:0]]
    for i in np.flatnonzero(homes * sizes > DIRECT):
        x, y = _spanning(prints[starts[i] : starts[i] + sizes[i]], bits)
        a.append(x), b.append(y)
    few = homes * sizes <= DIRECT
    left = np.flatnonzero(home & np.repeat(few, sizes))
    first, count = np.repeat(starts + homes, sizes)[left], np.repeat(sizes - homes, sizes)[left]
    for i in range(0, left.size, 1 << 15):
        n = count[i : i + (1 << 15)]
        x = np.repeat(prints[left[i : i + (1 << 15)]], n)
        y = prints[np.repeat(first[i : i + (1 << 15)] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        close = (x != y) & (np.bitwise_count(x ^ y) <= bits)
        a.append(x[close]), b.append(y[close])
    return np.concatenate(a), np.concatenate(b)


def near_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (`a`, `b`) that connect all distinct fingerprints (`print`, long) within `bits` bits.

    Anchors with over `CELL_ROWS` rows are split into blocks, and every pair of blocks
    is compared by a task of its own. Where fingerprints are dense, links form a
    spanning forest rather than all pairs.
    """
    if not 0 <= bits <= 5:
        raise ValueError("the three blocks cover distances from 0 to 5 bits")

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy()
            for i in range(0, len(values), 1 << 14):
                part = values[i : i + (1 << 14)]
                anchor, row, home = anchors(part.view(np.uint64))
                yield pd.DataFrame({"anchor": anchor, "print": part[row], "home": home})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            cell = held["cell"].to_numpy()
            whole = int(np.searchsorted(cell, cell[-1])) if cell.size else 0
            if whole:
                yield links(held.iloc[:whole])
                held = held.iloc[whole:]
        if held is not None and len(held):
            yield links(held)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = _close_pairs(rows["cell"].to_numpy(), rows["print"].to_numpy().view(np.uint64), rows["home"].to_numpy(), bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()

    work_dir(prints.sparkSession)
    placed = prints.mapInPandas(replicate, "anchor long, print long, home boolean")
    large = placed.groupBy("anchor").count().where(F.col("count") > CELL_ROWS).select("anchor", F.ceil(F.col("count") / CELL_ROWS).alias("parts"))
    own, other = F.pmod(F.xxhash64("print"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (
        placed.join(large, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("anchor", "print", "home", own.alias("own"), other.alias("other"))
        # Each block of rows at home meets each block of replicas in one cell.
        .select(F.when(F.col("home"), F.xxhash64("anchor", "own", "other")).otherwise(F.xxhash64("anchor", "other", "own")).alias("cell"), "print", "home", "own", "other")
    )
    return dealt.select("cell", "print", "home").repartition("cell").sortWithinPartitions("cell", F.desc("home")).mapInPandas(compare, "a long, b long")


def _grouped(documents: DataFrame, size: int, bits: int) -> DataFrame:
    """Per document: `doc_id`, `version` (hash of its text), `print`, the group's `root` and `component_id`."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, size) for t in texts], np.uint64).view(np.int64))

    work_dir(documents.sparkSession)
    found = documents.select("doc_id", F.xxhash64("text").alias("version"), prints(F.col("text").cast("binary")).alias("print")).checkpoint()
    distinct = found.groupBy("print").agg(F.min("doc_id").alias("first"))
    nodes = connected_components(near_links(distinct.select("print"), bits))
    roots = distinct.join(nodes, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("component", "print").alias("root"))
    groups = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    return found.join(roots.join(groups, "root").select("print", "root", "component_id"), "print")


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """One row per document: `doc_id`, `fingerprint` (16 hex digits) and `component_id`.

    The component is the smallest `doc_id` that links of at most `bits` differing bits
    reach, the document itself included. Rows with equal ids or null ids keep a row
    each; a group in which every id is null has a null component. Null texts are empty.
    """
    return _grouped(documents, size, bits).select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def remove_near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each group, with all its columns; null ids come last."""
    row = F.struct(F.col("doc_id").isNull(), F.col("doc_id").cast("string").alias("id"), "version")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "version")
    chosen = _grouped(documents, size, bits).groupBy("root").agg(F.min_by(row, order).alias("row")).select(F.coalesce("row.id", F.lit("")).alias("id"), "row.version")
    rows = documents.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.xxhash64("text").alias("version"))
    # Repeated rows share id and text; one of them stays.
    return rows.join(chosen, ["id", "version"], "left_semi").dropDuplicates(["id", "version"]).select("row.*")


def document_groups(spark: SparkSession, data: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text"))
