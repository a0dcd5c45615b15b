"""Packs documents into fixed-length token sequences along a space-filling curve.

Each document is a vector of hashed words, projected to a few dimensions and placed on
a Hilbert curve. Spark range-sorts the documents by their place on the curve, so that
similar ones are neighbours, and every partition cuts its stream of tokens into full
sequences. What is left at a partition's end goes into sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.llm import text as tx
from inspecta.session import work_dir

SEQUENCE = 1024
END = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
DIMENSIONS = 4
DEPTH = 12

PIECES = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def hilbert_key(axes: np.ndarray, depth: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of integer coordinates below 2**depth (Skilling, 2004)."""
    x = axes.T.astype(np.int64).copy()
    n = len(x)
    bit = 1 << (depth - 1)
    while bit > 1:
        for i in range(n):
            above = (x[i] & bit) > 0
            swap = np.where(above, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(above, bit - 1, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(depth - 1, 0, -1):
        turn ^= np.where(x[n - 1] >> b & 1, (1 << b) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(depth - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


# Weighs the places of a word's bytes.
FACTOR = 0x9E3779B97F4A7C15


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of an odd number and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full((1 << bits) - 1, x, np.uint64))) for x in (FACTOR, pow(FACTOR, -1, 1 << 64)))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per whole word: differences of running sums, so that a text is read once."""
    powers, inverse = _powers(max(16, data.size.bit_length()))
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(tx.BYTE_VALUES[data] * powers[: data.size], out=sums[1:])
    return tx.mix((sums[ends] - sums[starts]) * inverse[starts])


def project(text: bytes | None) -> np.ndarray:
    """Coordinates below 2**DEPTH of a text's hashed words, by random signs per dimension."""
    data = np.frombuffer(text or b"", np.uint8)
    starts, ends = tx.word_bounds(data)
    if not starts.size:
        return np.zeros(DIMENSIONS, np.int64)
    words = _word_hashes(data, starts, ends)
    mean = np.array([2 * np.count_nonzero(words & np.uint64(1 << bit)) / words.size - 1 for bit in range(8, 8 + DIMENSIONS)])
    # Means crowd around zero; this evens them out over the cube.
    return np.minimum(((1 << DEPTH) / (1 + np.exp(-12 * mean))).astype(np.int64), (1 << DEPTH) - 1)


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of frequent words.

    The tokenizer never joins a space to what stands before it, so a text may be cut
    in front of its spaces and each part encoded alone, unless white space runs on
    past the space. Such texts, and those that spell a special token, are encoded whole.
    """

    REMEMBERED = 400_000
    RUN = re.compile(r"\s \s|\s \Z")

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # the vocabulary's sign for a space
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Remembers the ids of words after a space; most are encoded in one go and cut where a space begins."""
        plain = [w for w in words if w and w == w.strip()]
        if plain:
            ids = self._whole(["".join(f" {w}" for w in plain)])[0]
            starts = (4 * np.flatnonzero(self.spaced[np.frombuffer(ids, "<u4")])).tolist()
            self.known.update((w, ids[a:b]) for w, a, b in zip(plain, starts, [*starts[1:], len(ids)], strict=True))
        odd = [w for w in words if w not in self.known]
        self.known.update(zip(odd, self._whole([f" {w}" for w in odd]), strict=True))

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text as unsigned 32-bit integers."""
        if self.RUN.search(text) or any(s in text for s in self.special):
            return np.frombuffer(self._whole([text])[0], "<u4")
        first, *words = text.split(" ")
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > self.REMEMBERED:
            self.known.clear()
            new = set(words)
        if new:
            self._learn(new)
        return np.frombuffer(b"".join([*self._whole([first]), *map(self.known.__getitem__, words)]), "<u4")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def cut(documents: Iterator[tuple[object, np.ndarray]], sequence: int, first_id: int) -> Iterator[tuple]:
    """Pieces of consecutive documents: each id lies in one piece, each sequence is full.

    The last ids fill sequences whose lengths are powers of two.
    """
    held, room = [], sequence

    def placed(pieces: list[tuple], at: int) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids.size, zlib.crc32(ids.tobytes()), total, at, offset
            offset += ids.size

    for doc, ids in documents:
        start = 0
        while start < ids.size:
            part = ids[start : start + room]
            held.append((doc, start, part, ids.size))
            start, room = start + part.size, room - part.size
            if not room:
                yield from placed(held, first_id)
                held, room, first_id = [], sequence, first_id + 1
    left = sequence - room
    while left:
        size = 1 << (left.bit_length() - 1)
        now, later, room = [], [], size
        for doc, start, ids, total in held:
            if room:
                now.append((doc, start, ids[:room], total))
            if ids.size > room:
                later.append((doc, start + room, ids[room:], total))
            room -= min(room, ids.size)
        yield from placed(now, first_id)
        held, left, first_id = later, left - size, first_id + 1


def pack(documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end: int = END) -> DataFrame:
    """Packs all documents into sequences of `sequence` ids; returns one row per piece.

    A document is its ids and then `end`; null texts are empty. `start` and
    `doc_tokens` count within the document, `offset` within the sequence. Sequence ids
    are unique but have gaps. Rows with equal or null ids are packed as they come,
    each as a document of its own.
    """

    @F.pandas_udf("long")
    def place(texts: pd.Series) -> pd.Series:
        return pd.Series(hilbert_key(np.stack([project(t) for t in texts]), DEPTH)) if len(texts) else pd.Series([], dtype="int64")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_tokenizer(tokenizer).encode
        last = np.array([end], "<u4")
        columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        ids = ((d, np.concatenate([encode(t or ""), last])) for b in batches for d, t in zip(b["doc_id"], b["text"], strict=True))
        out = []
        for piece in cut(ids, sequence, TaskContext.get().partitionId() << 32):
            out.append(piece)
            if len(out) == 10_000:
                yield pd.DataFrame(out, columns=columns)
                out = []
        if out:
            yield pd.DataFrame(out, columns=columns)

    # Copies have one place; the id and a hash of the text spread them over partitions.
    order = ["place", "doc_id", "version"]
    work_dir(documents.sparkSession)
    placed = documents.select(place(F.col("text").cast("binary")).alias("place"), "doc_id", F.xxhash64("text").alias("version"), "text")
    kind = documents.schema["doc_id"].dataType
    # As text, ids pass through pandas unchanged even beside nulls.
    # Range partitioning reads its input twice; the checkpoint keeps it from projecting every text again.
    rows = placed.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order).select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return rows.mapInPandas(pieces, PIECES).withColumn("doc_id", F.col("doc_id").cast(kind))


def packed_documents(spark: SparkSession, data: str) -> DataFrame:
    """All documents, packed; the tokenizer is read from the folder in TOKENIZER_DIR."""
    documents = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    return pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
