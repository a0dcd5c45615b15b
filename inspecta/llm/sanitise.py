"""Finds and removes personal data, and terms that give it away.

Four patterns find personal data itself: mail and IP addresses, card and phone
numbers. Each distinct value is a protected entity. How strongly a term reveals an
entity is estimated from the whole corpus: the pointwise mutual information of the two,
as a share of the entity's own information content. A share of 1 means that the term
occurs only near the entity. Terms above a threshold are generalised, and those above a
higher one removed, wherever they occur.

Any rare word beside an entity would seem to reveal it, so a term must also meet the
entity more often than chance explains: given one mention with the term beside it, a
binomial test asks how surprising the other mentions are, copies of a text included. One
meeting proves nothing; a rare term may need only two.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.llm import text as tx
from inspecta.llm.key_filter import key_filter, may_hold
from inspecta.session import work_dir

KINDS = ("email", "ip", "card", "phone")
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "generalise": "[TERM]", "remove": ""}
WINDOW_WORDS = 8
# Pairs of a term and an entity that may pass by chance in a whole corpus.
BY_CHANCE = 1.0
GENERALISE = 0.8
REMOVE = 0.95

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats keep long runs of digits linear; a run that fails from its start fails from anywhere in it.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of personal data in code points, sorted; kinds are places in KINDS."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        match = DOMAIN.match(text, at)
        start = after + len(text[after:at].rstrip(LOCAL))
        if match and start < at:
            found.append((start, 0, match.end()))
        after = match.end() if match and start < at else at + 1
        at = text.find("@", after)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


# Stands for the entity itself among the terms around it.
MENTION = np.uint64(0)

# Punctuation separates terms.
TO_SPACE = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))


def _terms(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every term (letters and digits, A-Z folded)."""
    data = np.frombuffer(text.encode().lower().translate(TO_SPACE), np.uint8)
    starts, ends = tx.word_bounds(data)
    return tx.hash_words(data, starts, ends), starts, ends


def _code_points(text: str, places: np.ndarray) -> np.ndarray:
    """Code-point offsets of byte offsets."""
    if text.isascii():
        return places
    first = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    return np.append(0, np.cumsum(first))[places]


def _covered(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Whether each range touches personal data; `spans` ascend by their starts."""
    if not spans:
        return np.zeros(starts.size, bool)
    begins, _, stops = np.array(spans).T
    # Of the spans that begin before a range ends, the farthest has to reach into it.
    before = np.searchsorted(begins, ends)
    return (before > 0) & (np.maximum.accumulate(stops)[before - 1] > starts)


def disclosing_terms(documents: DataFrame, by_chance: float = BY_CHANCE, threshold: float = GENERALISE) -> DataFrame:
    """Terms (`term`, a hash) that reveal some protected entity, with the greatest `disclosure` (0 to 1)."""

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [[], [], [], []]
            for text in batch["text"]:
                spans = personal_spans(text or "")
                if not spans:
                    continue
                terms, starts, ends = _terms(text)
                starts, ends = _code_points(text, starts), _code_points(text, ends)
                free = ~_covered(starts, ends, spans)
                windows = {}
                for start, _, end in spans:
                    left, right = np.searchsorted(starts, start), np.searchsorted(starts, end)
                    around = np.r_[max(0, left - WINDOW_WORDS) : left, right : min(terms.size, right + WINDOW_WORDS)]
                    digest = hashlib.blake2b(text[start:end].lower().encode(), digest_size=8).digest()
                    windows.setdefault(digest, []).append(around[free[around]])
                for digest, places in windows.items():
                    around, times = np.unique(terms[np.unique(np.concatenate(places))], return_counts=True)
                    mentions = np.unique(np.concatenate([np.unique(terms[p]) for p in places]), return_counts=True)[1]
                    out[0].append(np.repeat(np.frombuffer(digest, np.uint64), around.size + 1))
                    out[1].append(np.append(around, MENTION))
                    out[2].append(np.append(times, len(places)))
                    # One word between two mentions is a single meeting.
                    out[3].append(np.append(np.minimum(mentions, times), len(places)))
            if out[0]:
                yield pd.DataFrame({k: np.concatenate(v).view(np.int64) for k, v in zip(("entity", "term", "times", "near"), out, strict=True)})

    work_dir(documents.sparkSession)
    texts = documents.select("text")
    seen = texts.mapInPandas(near, "entity long, term long, times long, near long")
    both = seen.groupBy("entity", "term").agg(F.sum("times").alias("both"), F.sum("near").alias("near")).checkpoint()
    # With a single mention, or a single one near the term, nothing is left to test.
    entities = both.where("term = 0 and near > 1").select("entity", F.col("near").alias("mentions"))
    tests = both.where("term != 0").join(entities, "entity").agg(F.count("*").alias("tests"))
    pairs = both.where("term != 0 and near > 1")
    wanted = key_filter(pairs.select(F.col("term").alias("key")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, total = [], 0
            for text in batch["text"]:
                terms = _terms(text or "")[0]
                total += terms.size
                found.append(terms[may_hold(wanted.value, terms)])
            terms, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0, int))
            yield pd.DataFrame({"term": tx.signed(terms), "count": counts})
            yield pd.DataFrame({"term": [None], "count": [total]}).astype({"term": "Int64"})

    counts = texts.mapInPandas(count, "term long, count long").groupBy("term").agg(F.sum("count").alias("count")).checkpoint()
    words = counts.where("term is null").select(F.col("count").alias("words"))
    known = pairs.join(counts, "term").join(entities, "entity").crossJoin(F.broadcast(words)).crossJoin(F.broadcast(tests))  # one row each
    # Chernoff's bound on the chance that so many of the other mentions stand near the term's other occurrences.
    others, hits = F.col("mentions") - 1, F.col("near") - 1
    chance = F.least(F.lit(1.0), 2 * WINDOW_WORDS * (F.col("count") - 1) / F.col("words"))
    misses = F.when(hits < others, (others - hits) * F.log(others * (1 - chance) / (others - hits))).otherwise(0.0)
    surprising = (hits > others * chance) & (hits * F.log(others * chance / hits) + misses + F.log("tests") < math.log(by_chance))
    information = F.log(F.col("words") / F.col("mentions"))
    mutual = F.log(F.col("both") * F.col("words") / (F.col("mentions") * F.col("count")))
    return known.where(surprising).groupBy("term").agg(F.max(F.least(F.lit(1.0), mutual / information)).alias("disclosure")).where(F.col("disclosure") >= threshold)


def find_disclosures(documents: DataFrame, by_chance: float = BY_CHANCE, threshold: float = GENERALISE) -> DataFrame:
    """One row per row of `documents`: `doc_id`, `version` (hash of the text) and two lists of spans.

    `personal` holds (kind, start, end), `terms` (start, end, disclosure) of terms outside of
    personal data that reveal an entity. Offsets are code points; null texts have none.
    """
    disclosing = disclosing_terms(documents, by_chance, threshold).checkpoint()
    wanted = key_filter(disclosing.select(F.col("term").alias("key")))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            personal, hits = [], []
            for text in batch["text"]:
                spans = personal_spans(text or "")
                personal.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
                terms, starts, ends = _terms(text or "")
                hit = may_hold(wanted.value, terms)
                terms, starts, ends = tx.signed(terms[hit]), starts[hit], ends[hit]
                if terms.size:
                    starts, ends = _code_points(text, starts), _code_points(text, ends)
                    free = ~_covered(starts, ends, spans)
                    terms, starts, ends = terms[free], starts[free], ends[free]
                hits.append([{"term": t, "start": a, "end": b} for t, a, b in zip(terms.tolist(), starts.tolist(), ends.tolist(), strict=True)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "version": batch["version"], "personal": personal, "hits": hits})

    span = "start:long,end:long"
    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    # The checkpoint fixes the rows, so their numbers hold for both uses below.
    found = (
        rows.mapInPandas(scan, f"doc_id string, version long, personal array<struct<kind:string,{span}>>, hits array<struct<term:long,{span}>>")
        .checkpoint().withColumn("row", F.monotonically_increasing_id())
    )
    terms = (
        found.select("row", F.explode("hits").alias("hit")).select("row", "hit.*").join(disclosing, "term")
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "disclosure"))).alias("terms"))
    )
    none = F.expr("cast(array() as array<struct<start:long,end:long,disclosure:double>>)")
    return found.join(terms, "row", "left").select(F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"), "version", "personal", F.coalesce("terms", none).alias("terms"))


def sanitise(documents: DataFrame, by_chance: float = BY_CHANCE, threshold: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """`documents` with personal data replaced by its kind, revealing terms generalised or removed.

    Terms from `threshold` on become [TERM], from `remove` on they go. Null texts stay
    null; all other columns, and repeated rows, stay as they are.
    """
    spans = find_disclosures(documents, by_chance, threshold).dropDuplicates(["doc_id", "version"])

    @F.pandas_udf("string")
    def rewrite(texts: pd.Series, personal: pd.Series, terms: pd.Series) -> pd.Series:
        def one(text, own, revealing):
            if text is None:
                return None
            cuts = [(s["start"], s["end"], LABELS[s["kind"]]) for s in own]
            cuts += [(s["start"], s["end"], LABELS["remove" if s["disclosure"] >= remove else "generalise"]) for s in revealing]
            parts, at = [], 0
            for start, end, label in sorted(cuts):
                if end > at:  # of overlapping spans the first gives the label
                    parts += [text[at:start], label if start >= at else ""]
                    at = end
            return "".join([*parts, text[at:]])

        return pd.Series([one(*x) for x in zip(texts, personal, terms, strict=True)], dtype=object)

    rest = [c for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*rest).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text")
    joined = rows.join(spans, F.expr("id <=> doc_id and hash = version")).select("row", rewrite("text", "personal", "terms").alias("text"))
    return joined.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns])


def personal_data_report(spark: SparkSession, data: str) -> DataFrame:
    """Counts and places of personal data and of the terms that reveal it, per document."""
    found = find_disclosures(spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    terms = F.transform("terms", lambda s: F.struct(F.lit("term").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    rank = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, [*KINDS, "term"])), s["kind"]))
    by_place = lambda a, b: F.when(rank(a) < rank(b), -1).when(rank(a) > rank(b), 1).otherwise(0)
    every = F.when(F.size("terms") == 0, F.col("personal")).otherwise(F.array_sort(F.concat("personal", terms), by_place))
    counts = [F.expr(f"cast(size(filter(personal, s -> s.kind = '{k}')) as long) as n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("personal")), 256).alias("base_sha256"), joined(every).alias("spans"), F.size("terms").cast("long").alias("n_terms"))
