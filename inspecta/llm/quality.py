"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is described by how it is written
(letter case, digits, symbols, repeated words and phrases), encoded by a small
network, and weighted by gated attention learnt from document labels alone; the
weighted passage representation gives the document's score.

The model is fitted on a bounded sample of labelled rows (`FIT_ROWS` documents,
`FIT_PASSAGES` evenly spaced passages of each); scoring reads every passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.llm import text as tx

PASSAGE_WORDS = 64
FIT_ROWS = 6000
FIT_PASSAGES = 32
THRESHOLD = 0.7
FEATURES = 11


def _class(chars: str) -> np.ndarray:
    table = np.zeros(256, np.float32)
    table[list(chars.encode())] = 1
    return table


UPPER = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGIT = _class("0123456789")
STOP = _class(".,;:")
SYMBOL = _class("!\"#$%&'()*+-/<=>?@[\\]^_`{|}~")


def _seen_before(x: np.ndarray) -> np.ndarray:
    """1 where the same value stands earlier in the array."""
    again = np.ones(x.size, np.float32)
    again[np.unique(x, return_index=True)[1]] = 0
    return again


def describe(text: bytes | None) -> np.ndarray:
    """One row of features per passage; a text without words is one row of zeros."""
    data = np.frombuffer(text or b"", np.uint8)
    starts, ends = tx.word_bounds(data)
    n = starts.size
    if not n:
        return np.zeros((1, FEATURES), np.float32)
    words = tx.hash_words(np.frombuffer((text or b"").lower(), np.uint8), starts, ends)
    cuts = np.arange(0, n, PASSAGE_WORDS)
    counts = np.diff(np.append(cuts, n)).astype(np.float32)
    size = np.add.reduceat((ends - starts).astype(np.float32), cuts)
    shares = [np.add.reduceat(t[data], starts[cuts]) / size for t in (UPPER, DIGIT, STOP, SYMBOL)]
    repeats = np.append(0, words[1:] == words[:-1]).astype(np.float32)
    marked = SYMBOL[data[ends - 1]] * SYMBOL[data[np.maximum(ends - 2, 0)]]
    alone = SYMBOL[data[starts]] * (ends - starts == 1)
    phrases = np.zeros(n, np.float32)
    if n > 2:
        phrases[2:] = _seen_before(tx.shingle_hashes(words, 3))
    per_word = [repeats, marked, alone, _seen_before(words), phrases]
    shares += [np.add.reduceat(x.astype(np.float32), cuts) / counts for x in per_word]
    return np.stack([*shares, np.log1p(size / counts) / 3, np.log1p(counts) / 4], axis=1).astype(np.float32)


class AttentionModel:
    """Passage encoder, gated attention and a logistic output, trained with Adam."""

    def __init__(self, features: int, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.center, self.scale = np.zeros(features), np.ones(features)
        self.w = {
            "encode": draw(features, hidden), "encode0": np.zeros(hidden),
            "tanh": draw(hidden, hidden), "gate": draw(hidden, hidden), "attend": draw(hidden, 1)[:, 0],
            "out": draw(hidden, 1)[:, 0], "out0": np.zeros(1),
        }

    def _forward(self, x: np.ndarray, firsts: np.ndarray):
        w = self.w
        h = np.tanh((x - self.center) / self.scale @ w["encode"] + w["encode0"])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        # |t * g| < 1, so the exponent is bounded by the attention vector and can't overflow.
        e = np.exp((t * g) @ w["attend"])
        bag = np.repeat(np.arange(firsts.size), np.diff(np.append(firsts, len(x))))
        a = e / np.add.reduceat(e, firsts)[bag]
        z = np.add.reduceat(a[:, None] * h, firsts)
        p = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["out0"], -30, 30)))
        return h, t, g, a, z, p, bag

    def score(self, x: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag; bags start at the rows `firsts`."""
        return self._forward(x, firsts)[5]

    def _gradients(self, x: np.ndarray, firsts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w = self.w
        h, t, g, a, z, p, bag = self._forward(x, firsts)
        d = (p - y) / len(y)
        dz = d[:, None] * w["out"]
        da = (dz[bag] * h).sum(1)
        ds = a * (da - np.add.reduceat(a * da, firsts)[bag])
        dt, dg = ds[:, None] * w["attend"] * g * (1 - t * t), ds[:, None] * w["attend"] * t * g * (1 - g)
        dh = (a[:, None] * dz[bag] + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - h * h)
        return {
            "encode": ((x - self.center) / self.scale).T @ dh, "encode0": dh.sum(0), "tanh": h.T @ dt, "gate": h.T @ dg,
            "attend": (ds[:, None] * t * g).sum(0), "out": z.T @ d, "out0": np.array([d.sum()]),
        }

    def fit(self, bags: list[np.ndarray], y: np.ndarray, epochs: int = 40, batch: int = 64, seed: int = 11) -> AttentionModel:
        rng, rate = np.random.default_rng(seed), 0.01
        rows = np.concatenate(bags)
        self.center, self.scale = rows.mean(0), rows.std(0) + 1e-3
        m = {k: np.zeros_like(v) for k, v in self.w.items()}
        v = {k: np.zeros_like(x) for k, x in self.w.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(bags))
            for i in range(0, len(order), batch):
                pick = order[i : i + batch]
                sizes = np.array([len(bags[j]) for j in pick])
                grads = self._gradients(np.concatenate([bags[j] for j in pick]), np.cumsum(sizes) - sizes, y[pick])
                step += 1
                for k, grad in grads.items():
                    grad = grad + 1e-4 * self.w[k]
                    m[k] = 0.9 * m[k] + 0.1 * grad
                    v[k] = 0.999 * v[k] + 0.001 * grad**2
                    self.w[k] = self.w[k] - rate * (1 - epoch / epochs) * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
        return self


def fit(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> AttentionModel:
    """Fits the model on at most `rows` labelled documents, chosen by a hash of their id.

    Rows with a null id, null text or null label are left out. Without any labelled
    row the model is the untrained one, whose scores carry no information.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
        .where("id is not null and label is not null")
        .orderBy(F.xxhash64("id"), "id", "label").limit(rows)
    )

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                x = describe(text)
                keep = np.linspace(0, len(x) - 1, min(len(x), FIT_PASSAGES)).astype(int)
                out.append(x[keep].tobytes())
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "bag": out})

    texts = documents.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text")).where("text is not null")
    # At most `rows` ids and labels are sent to the tasks, whatever the size of the tables.
    sample = (
        texts.join(F.broadcast(chosen), "id").select(F.col("id").cast("string").alias("id"), F.col("label").cast("double").alias("label"), "text")
        .mapInPandas(bags, "id string, label double, bag binary").limit(2 * rows).toPandas().sort_values(["id", "bag"])
    )
    model = AttentionModel(FEATURES)
    if not len(sample):
        return model
    found = [np.frombuffer(b, np.float32).reshape(-1, FEATURES).astype(np.float64) for b in sample["bag"]]
    return model.fit(found, sample["label"].to_numpy())


def score(documents: DataFrame, model: AttentionModel, column: str = "quality_score") -> DataFrame:
    """Adds the probability that a document is of good quality, from its whole text.

    Null and empty texts are scored as one passage of zeros. All columns of
    `documents` stay; one named like `column` is replaced.
    """

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts))
        for i in range(0, len(texts), 500):
            bags = [describe(t) for t in texts[i : i + 500]]
            sizes = np.array([len(b) for b in bags])
            out[i : i + 500] = model.score(np.concatenate(bags), np.cumsum(sizes) - sizes)
        return pd.Series(out)

    return documents.withColumn(column, scores(F.col("text").cast("binary")))


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Scores every document; labels are learnt outside the quarter of ids that is held out."""
    documents = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(documents, labels.where(~held_out))
    return score(documents, model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
