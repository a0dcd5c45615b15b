"""Removes repeated byte strings by longest-previous-factor arrays over anchored suffixes.

A byte goes if a string of `LENGTH` bytes that covers it also starts earlier, that is,
if the longest previous factor of some start before it has at least that length.

Suffixes of a whole corpus don't fit anywhere, and nearly none of them repeats. So every
string is anchored at the smallest hash among its 32-byte grams: equal strings have equal
anchors at equal places. Runs of neighbouring strings share an anchor and form a segment.

1. Anchors that occur once are counted and dropped.
2. Of segments that are equal as a whole, all but the first are removed.
3. The first ones are compared where an anchor has several different segments. Their
   suffixes are sorted column by column around the anchor. In suffix order, equal strings
   stand together, and one has an earlier match if a smaller position precedes or follows
   it among them.

An anchor with over `COMMON` different segments is too large for one task. Its strings are
spread by their own hashes instead, and each is compared with the smallest position of its like.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.llm import text as tx
from inspecta.llm.key_filter import key_filter, may_hold
from inspecta.session import work_dir

LENGTH = 100
GRAM = 32
WINDOW = LENGTH - GRAM + 1
FILTER_BITS = 27
FACTORS = tx.stream(12, 29)
PLACE = np.uint64((1 << 24) - 1)
# Starts handled at once; a longer text is cut into overlapping parts.
PART = 1 << 22
NO_ID = -(1 << 63)
# Different segments of one anchor that one task compares.
COMMON = 50_000


def _double(h: np.ndarray, size: int, factor: np.uint64) -> np.ndarray:
    """Hashes of strings twice as long as those of `size` bytes."""
    return h[..., :-size] * factor + h[..., size:]


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all grams and of all strings of LENGTH bytes, along the last axis."""
    h = tx.BYTE_VALUES[data]
    for i, size in enumerate((1, 2, 4, 8, 16)):
        h = _double(h, size, FACTORS[i])
    grams = h
    h = _double(h, GRAM, FACTORS[5])
    rest = LENGTH - 64
    return grams, tx.mix(h[..., :-rest] * FACTORS[6] + h[..., rest:])


def segments(text: bytes | None) -> dict[str, np.ndarray]:
    """Runs of strings with one anchor: first and last start, anchor place, its hash, and a hash of the run."""
    whole = np.frombuffer(text or b"", np.uint8)
    parts = []
    for offset in range(0, max(0, whole.size - LENGTH + 1), PART):
        grams, strings = _hashes(whole[offset : offset + PART + LENGTH - 1])
        grams = tx.mix(grams)
        least = (grams & ~PLACE) | np.arange(grams.size, dtype=np.uint64)
        for size in (1, 2, 4, 8, 16, 32):
            least = np.minimum(least[:-size], least[size:])
        least = np.minimum(least[: 64 - WINDOW], least[WINDOW - 64 :]) & PLACE
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        last = np.append(first[1:], least.size) - 1
        anchor = least[first].astype(np.int64)
        shape = ((last - first) * LENGTH + anchor - first).astype(np.uint64)
        run = tx.mix(strings[first] * FACTORS[7] + strings[last] * FACTORS[8] + shape * FACTORS[9])
        parts.append((first + offset, last + offset, anchor + offset, grams[anchor], run))
    columns = zip(*parts, strict=True) if parts else [[np.zeros(0, np.int64)]] * 3 + [[np.zeros(0, np.uint64)]] * 2
    return dict(zip(("first", "last", "anchor", "gram", "run"), map(np.concatenate, columns), strict=True))


def earlier_matches(rows: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which strings of segments also occur in an earlier one.

    `rows` holds the bytes of each segment around its anchor, in order of position, with
    the anchor at column WINDOW - 1; `first` and `last` are the columns of its strings.
    Returns a table of rows by starting columns.
    """
    strings = _hashes(rows)[1]
    out = np.zeros((len(rows), WINDOW), bool)
    order = np.arange(len(rows))
    for column in range(rows.shape[1] - 1, -1, -1):
        # A suffix is its first byte and the suffix behind it, whose order is known.
        order = order[np.argsort(rows[order, column], kind="stable")]
        if column >= WINDOW:
            continue
        suffixes = order[(first[order] <= column) & (last[order] >= column)]
        if suffixes.size:
            string = strings[suffixes, column]
            start = np.flatnonzero(np.append(True, string[1:] != string[:-1]))
            smallest = np.repeat(np.minimum.reduceat(suffixes, start), np.diff(np.append(start, suffixes.size)))
            out[suffixes, column] = smallest < suffixes
    return out


def common_spans(documents: DataFrame, anchors: DataFrame) -> DataFrame:
    """Spans of all strings at `anchors` (`gram`) that occur earlier as well; no task holds all strings of an anchor."""
    wanted = key_filter(anchors.select(F.col("gram").alias("key")), FILTER_BITS)

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in _places(batch, lambda s, _: may_hold(wanted.value, s["gram"]), texts=True):
                hashes = [_hashes(np.frombuffer(t, np.uint8))[1] for t in rows["text"]]
                sizes = [h.size for h in hashes]
                start = np.concatenate([np.arange(a, a + n) for a, n in zip(rows["first"], sizes, strict=True)])
                yield pd.DataFrame({"string": tx.signed(np.concatenate(hashes)), "id": np.repeat(rows["id"], sizes), "version": np.repeat(rows["version"], sizes), "start": start})

    found = documents.mapInPandas(strings, "string long, id long, version int, start long")
    place = F.struct("id", "version", "start")
    firsts = found.groupBy("string").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest < latest").drop("latest")
    return found.join(firsts, "string").where(place > F.col("earliest")).select("id", "version", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_spans(documents: DataFrame, common: int = COMMON) -> DataFrame:
    """Byte spans (`start`, `end`) to remove from each document (`id`, `version`, `text` as bytes); they may overlap."""
    work_dir(documents.sparkSession)

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            gram, count = np.unique(np.concatenate([segments(t)["gram"] for t in batch["text"]] or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pd.DataFrame({"gram": tx.signed(gram), "count": count})

    counts = documents.select("text").mapInPandas(grams, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))
    repeated = key_filter(counts.where("count > 1").select(F.col("gram").alias("key")), FILTER_BITS)

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in _places(batch, lambda s, _: may_hold(repeated.value, s["gram"]), texts=False):
                yield rows[["id", "version", "gram", "run", "first", "last"]]

    found = documents.mapInPandas(places, "id long, version int, gram long, run long, first long, last long")
    place = F.struct("id", "version", "first")
    # Scanning the texts again costs less than storing all places. A run's hash covers its anchor.
    runs = found.groupBy("run").agg(F.min(place).alias("earliest"), F.count("*").alias("copies"), F.min("gram").alias("gram")).checkpoint()
    whole = found.drop("gram").join(runs.where("copies > 1").select("run", "earliest"), "run").where(place > F.col("earliest")).select("id", "version", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))

    several = runs.groupBy("gram").count().where("count > 1")
    large = several.where(F.col("count") > common).select("gram")
    if not large.isEmpty():
        whole = whole.unionByName(common_spans(documents, large))
    compared = runs.join(several.where(F.col("count") <= common).select("gram"), "gram").select("gram", "run", "earliest.*")
    at_first = F.col("run").bitwiseXOR(F.col("id")).bitwiseXOR(F.shiftleft("first", 13))
    wanted = key_filter(compared.select(at_first.alias("key")), FILTER_BITS)

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # The same key as below: a run at its first place.
            key = lambda s, id: s["run"] ^ np.uint64(id & tx.MASK) ^ (s["first"].astype(np.uint64) << np.uint64(13))
            yield from _places(batch, lambda s, id: may_hold(wanted.value, key(s, id)), texts=True)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            gram = held["gram"].to_numpy()
            whole = int(np.searchsorted(gram, gram[-1])) if gram.size else 0
            if whole:
                yield partial(held.iloc[:whole])
                held = held.iloc[whole:]
        if held is not None and len(held):
            yield partial(held)

    def partial(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        gram = rows["gram"].to_numpy()
        cuts = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
        # Anchors are handled some thousand rows at a time.
        pick = np.append(cuts[np.append(True, np.diff(cuts // 4096) > 0)], len(rows))
        for a, b in zip(pick[:-1], pick[1:], strict=True):
            part = rows.iloc[a:b]
            lead = (part["anchor"] - part["first"]).to_numpy()
            first, size = WINDOW - 1 - lead, (part["last"] - part["first"]).to_numpy()
            table = np.zeros((len(part), WINDOW - 1 + LENGTH), np.uint8)
            length = size + LENGTH
            columns = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length - first, length)
            table[np.repeat(np.arange(len(part)), length), columns] = np.frombuffer(b"".join(part["text"]), np.uint8)
            edges = np.diff(np.pad(earlier_matches(table, first, first + size).astype(np.int8), ((0, 0), (1, 1))), axis=1)
            (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            base = part["anchor"].to_numpy()[row] - (WINDOW - 1)
            out.append(pd.DataFrame({"id": part["id"].to_numpy()[row], "version": part["version"].to_numpy()[row], "start": base + begin, "end": base + end - 1 + LENGTH}))
        return pd.concat(out)

    columns = "id long, version int, gram long, run long, first long, last long, anchor long, text binary"
    firsts = documents.mapInPandas(contents, columns).join(compared, ["gram", "run", "id", "version", "first"], "left_semi")
    rows = firsts.select("id", "version", "gram", "first", "last", "anchor", "text").repartition("gram").dropDuplicates(["gram", "id", "version", "first"])
    # Sorted by position within each anchor.
    parts = rows.sortWithinPartitions("gram", "id", "version", "first").mapInPandas(compare, "id long, version int, start long, end long")
    return whole.unionByName(parts)


def _places(batch: pd.DataFrame, keep, texts: bool) -> Iterator[pd.DataFrame]:
    """The segments for which `keep` (of the segments and the document's id) holds, with their bytes if asked for."""
    columns = ["id", "version", "first", "last", "anchor", "gram", "run"]
    out, parts, size = [], [], 0
    for id, version, text in zip(batch["id"], batch["version"], batch["text"], strict=True):
        found = segments(text)
        hit = np.flatnonzero(keep(found, id))
        if hit.size:
            out.append([np.full(hit.size, id), np.full(hit.size, version), *(tx.signed(found[c][hit]) for c in columns[2:])])
            if texts:
                parts += [text[a : b + LENGTH] for a, b in zip(found["first"][hit].tolist(), found["last"][hit].tolist(), strict=True)]
            size += hit.size
        if size > 50_000:
            yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*out, strict=True)), strict=True)) | ({"text": parts} if texts else {}))
            out, parts, size = [], [], 0
    if size:
        yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*out, strict=True)), strict=True)) | ({"text": parts} if texts else {}))


def remove_repeats(documents: DataFrame, common: int = COMMON) -> DataFrame:
    """The bytes left of every document: `doc_id`, `kept`, `n_bytes`, `n_removed`, `n_spans`.

    `doc_id` is a whole number and gives the order, null first; rows with equal ids are
    ordered by a hash of their text, and rows that share id and text count as one document,
    with its result for each. Null texts are empty. Cuts may split characters, so `kept`
    is binary. Strings are judged on the input and never cross documents.
    """
    id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    rows = documents.select("doc_id", id.alias("id"), F.hash("text").alias("version"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    spans = repeated_spans(rows.select("id", "version", "text"), common).groupBy("id", "version").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans, strict=True):
            parts, end, count = [], 0, 0
            for span in found if found is not None else ():
                if span["start"] > end or not count:
                    parts.append(text[end : span["start"]])
                    count += 1
                end = max(end, span["end"])
            kept = b"".join([*parts, text[end:]])
            out.append((kept, len(text) - len(kept), count))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    joined = rows.join(spans, ["id", "version"], "left")
    return joined.select("doc_id", F.length("text").cast("long").alias("n_bytes"), cut("text", "spans").alias("cut")).select("doc_id", "n_bytes", "cut.*")


def document_repeats(spark: SparkSession, data: str) -> DataFrame:
    """What repeated strings take from each document, and a digest of what is left."""
    found = remove_repeats(spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
