"""Licence notices in documents, by a trained paragraph classifier and templates.

A multinomial logistic regression over hashed word n-grams names the licence family of
each paragraph (line). It is trained on altered pieces of the templates below, against
ordinary paragraphs and made-up licence-like ones as the unknown class, and calibrated
on pieces held back from training. A family counts only if its template holds most of
the paragraph's word pairs, or the paragraph most of a template sentence's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.llm import text as tx

# Short notices by which texts state their licence, one sentence each.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0-only"],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
}
FAMILIES = list(TEMPLATES)
UNKNOWN = len(FAMILIES)
BUCKETS = 1 << 16
PROBABILITY = 0.5
CONFIRMED = 0.7
PLAIN_ROWS = 2000

# Punctuation separates words, but for the hyphens of names like BY-NC.
TO_SPACE = bytes(32 if c < 128 and not chr(c).isalnum() and c not in b"-\n" else c for c in range(256))


def _grams(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, with the paragraph (line) of each, and the pairs' hashes."""
    data = np.frombuffer(text.lower().translate(TO_SPACE), np.uint8)
    starts, ends = tx.word_bounds(data)
    words = tx.hash_words(data, starts, ends)
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    pairs = tx.mix(words[:-1] * np.uint64(3) + words[1:])
    together = line[:-1] == line[1:]
    grams = np.concatenate([words, pairs[together]])
    return (grams % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([line, line[:-1][together]]), grams[words.size :]


class ParagraphClassifier:
    """Sparse multinomial logistic regression with a calibrated temperature."""

    def __init__(self, seed: int = 3):
        self.weights, self.bias, self.temperature = np.zeros((BUCKETS, UNKNOWN + 1), np.float32), np.zeros(UNKNOWN + 1, np.float32), 1.0
        self.rng = np.random.default_rng(seed)

    def logits(self, buckets: np.ndarray, line: np.ndarray, lines: int) -> np.ndarray:
        out = np.zeros((lines, UNKNOWN + 1))
        if line.size:
            order = np.argsort(line, kind="stable")
            found, first = np.unique(line[order], return_index=True)
            size = np.diff(np.append(first, line.size))
            out[found] = np.add.reduceat(self.weights[buckets[order]], first) / np.sqrt(size)[:, None]
        return out + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        x = np.exp((logits - logits.max(1, keepdims=True)) / self.temperature)
        return x / x.sum(1, keepdims=True)

    def _altered(self, sentence: str) -> str:
        """A training piece: the sentence with some words lost or replaced, between others."""
        words = [w if self.rng.random() > 0.05 else f"w{self.rng.integers(10**6)}" for w in sentence.split() if self.rng.random() > 0.05]
        around = [f"x{self.rng.integers(10**6)}" for _ in range(self.rng.integers(0, 4))]
        return " ".join([*around, *words])

    def fit(self, plain: list[str], steps: int = 300) -> ParagraphClassifier:
        licence_words = "this work file is licensed released under the terms of a license licence version general public software permission use free".split()
        pieces = [(self._altered(s), k) for k, f in enumerate(FAMILIES) for s in TEMPLATES[f] for _ in range(60)]
        pieces += [(" ".join(self.rng.choice(licence_words, self.rng.integers(2, 12))), UNKNOWN) for _ in range(600)] + [(p, UNKNOWN) for p in plain]
        grams = [_grams(t.replace("\n", " ").encode())[0] for t, _ in pieces]
        label = np.array([k for _, k in pieces])
        held = np.arange(len(pieces)) % 5 == 0
        sets = []
        for rows in (np.flatnonzero(~held), np.flatnonzero(held)):
            sets.append((np.concatenate([grams[i] for i in rows]), np.repeat(np.arange(rows.size), [grams[i].size for i in rows]), label[rows]))
        buckets, line, y = sets[0]
        size = np.sqrt(np.maximum(np.bincount(line, minlength=y.size), 1))
        squares = np.full_like(self.weights, 1e-6)
        for _ in range(steps):
            error = self.probabilities(self.logits(buckets, line, y.size))
            error[np.arange(y.size), y] -= 1
            grad = np.zeros_like(self.weights)
            np.add.at(grad, buckets, (error / size[:, None] / y.size)[line].astype(np.float32))
            squares += grad**2
            self.weights -= 0.3 * grad / np.sqrt(squares)
            self.bias -= error.mean(0).astype(np.float32)
        buckets, line, y = sets[1]
        logits, losses = self.logits(buckets, line, y.size), {}
        for self.temperature in np.geomspace(0.1, 10, 41):
            losses[self.temperature] = -np.log(self.probabilities(logits)[np.arange(y.size), y] + 1e-12).mean()
        self.temperature = float(min(losses, key=losses.get))
        return self


def train(documents: DataFrame, rows: int = PLAIN_ROWS) -> ParagraphClassifier:
    """Trains on the templates and on the first lines of at most `rows` documents, chosen by a hash, that name no licence."""
    line = F.substring_index("text", "\n", 1)
    plain = documents.select(F.xxhash64("text").alias("order"), F.substring(line, 1, 400).alias("line")).where("line is not null and not lower(line) rlike 'licen[cs]e|permission|spdx|copyright|cc by'")
    return ParagraphClassifier().fit([r["line"] for r in plain.orderBy("order", "line").limit(rows).collect()])


def _template_pairs() -> list[list[np.ndarray]]:
    return [[np.unique(_grams(s.encode())[2]) for s in TEMPLATES[f]] for f in FAMILIES]


def find_licences(documents: DataFrame, model: ParagraphClassifier) -> DataFrame:
    """One row per row of `documents`: `doc_id`, `paragraphs` (lines with words) and `licences`.

    `licences` lists (line, family, probability, match) of every confirmed paragraph, lines
    counted from 0. Null and empty texts have none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = _template_pairs()
        for batch in batches:
            counts, found = [], []
            for text in batch["text"]:
                buckets, line, pairs = _grams(text or b"")
                lines, place = np.unique(line, return_inverse=True)
                shares = shared.value.probabilities(shared.value.logits(buckets, place, lines.size)) if lines.size else np.zeros((0, UNKNOWN + 1))
                best, hits = shares.argmax(1), []
                for i in np.flatnonzero((best != UNKNOWN) & (shares.max(1) >= PROBABILITY)):
                    own = np.unique(pairs[line[line.size - pairs.size :] == lines[i]])
                    match = max(np.isin(t, own).sum() / max(1, min(t.size, own.size)) for t in templates[best[i]])
                    if match >= CONFIRMED:
                        hits.append({"line": int(lines[i]), "family": FAMILIES[best[i]], "probability": float(shares[i, best[i]]), "match": float(match)})
                counts.append(lines.size), found.append(hits)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "paragraphs": counts, "licences": found})

    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id string, paragraphs long, licences array<struct<line:long,family:string,probability:double,match:double>>"
    return rows.mapInPandas(scan, schema).withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def document_licences(spark: SparkSession, data: str) -> DataFrame:
    """Licence notices of every document."""
    documents = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    return find_licences(documents, train(documents))
