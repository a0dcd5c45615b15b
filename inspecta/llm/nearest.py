"""Exact top-k search by inner product: a Voronoi join of query vectors with all vectors.

With one more component, sqrt(M^2 - |x|^2) for a vector x and 0 for a query, where M is the
greatest length, the greatest inner products are the smallest distances. So vectors are
dealt to the cells of their nearest pivots, and the triangle inequality applies:

1. A summary counts the vectors in each ring around each pivot, and the reach of each
   cell's queries. It bounds how far the k-th neighbour of any query of a cell can be.
2. A vector is sent only to groups of cells whose queries may have it within that bound.
3. Each group is solved locally. Its vectors are dealt to tasks by their ids and pass the
   group's queries in batches, so neither a common vector nor a full cell fills a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inspecta.session import work_dir

PIVOTS = 256
RINGS = 64
# Queries that one task holds, and about how many vectors pass them there.
GROUP_QUERIES = 8192
TASK_VECTORS = 50_000
SCORES = 1 << 22


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors as bytes, with their numbers of components and squared lengths."""
    for batch in batches:
        values = [np.asarray(v, "<i8") for v in batch["values"]]
        yield batch.assign(values=[v.tobytes() for v in values], size=[v.size for v in values], square=[float((v.astype(np.float64) ** 2).sum()) for v in values])


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    """Rows of long integers; shorter ones are filled up with zeros."""
    flat = np.frombuffer(b"".join(values), "<i8")
    sizes = np.fromiter(map(len, values), np.int64, len(values)) // 8
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(values), width), np.int64)
    out[np.repeat(np.arange(len(values)), sizes), np.arange(flat.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products as exact integers; floating point serves where its 53 bits suffice."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _lifted(values: np.ndarray, reach: float, query: bool) -> np.ndarray:
    """Vectors with the component that turns inner products into distances."""
    x = values.astype(np.float64)
    return np.c_[x, np.zeros(len(x)) if query else np.sqrt(np.maximum(reach**2 - (x**2).sum(1), 0))]


def bounds(pivots: np.ndarray, rings: np.ndarray, width: float, reaches: np.ndarray, k: int) -> np.ndarray:
    """For every cell, the distance within which each of its queries has k vectors; infinite if there are too few.

    `rings` counts the vectors per pivot and ring of the given width, and `reaches` has the
    greatest distance of a cell's queries to its pivot.
    """
    between = _distances(pivots, pivots)
    counts, outer = rings.ravel(), (np.arange(1, rings.shape[1] + 1) * width)
    out = np.full(len(pivots), np.inf)
    for i in range(len(pivots)):
        most = (reaches[i] + between[i][:, None] + outer).ravel()
        order = np.argsort(most)
        enough = np.searchsorted(np.cumsum(counts[order]), k)
        if enough < order.size:
            out[i] = most[order[enough]]
    return out


def _groups(pivots: np.ndarray, queries: np.ndarray) -> list[tuple[list[int], int]]:
    """Neighbouring cells that hold about `GROUP_QUERIES` queries together, and into how many parts each group is split."""
    left, groups = set(np.flatnonzero(queries).tolist()), []
    between = _distances(pivots, pivots)
    while left:
        first, held, total = min(left), [], 0
        for cell in np.argsort(between[first]).tolist():
            if cell in left and (not held or total + queries[cell] <= GROUP_QUERIES):
                held.append(cell)
                total += int(queries[cell])
        left -= set(held)
        groups.append((held, -(-total // GROUP_QUERIES)))
    return groups


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k vectors with the greatest inner product with each query: `query_id`, `rank` (from 1), `vec_id`, `score`.

    `vectors` has `vec_id` and `values` (array of long integers); `is_query` chooses the rows
    to search for. A query isn't its own neighbour; ties go to the smaller id. Rows with a
    null id, null values or a null among them take no part. Of rows with the same id only
    the one with the smallest values counts; shorter vectors end in zeros. With fewer
    vectors than k all are returned.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    valid = F.col("vec_id").isNotNull() & F.coalesce(F.forall("values", lambda v: v.isNotNull()), F.lit(False))
    distinct = vectors.where(valid).groupBy("vec_id").agg(F.min("values").alias("values")).select("vec_id", is_query.alias("query"), "values")
    rows = distinct.mapInPandas(_packed, "vec_id long, query boolean, values binary, size int, square double").checkpoint()
    facts = rows.agg(F.count("*").alias("n"), F.max("size").alias("width"), F.max("square").alias("square")).first()
    if not facts["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    dims, reach = facts["width"], float(np.sqrt(facts["square"]))
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("values").toPandas()["values"]
    pivots = np.unique(_lifted(_matrix(drawn, dims), reach, False), axis=0)
    # No vector is farther from a pivot than twice the greatest length.
    ring = max(2 * reach, 1.0) / (RINGS - 1)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["values"], dims)
            for query in (False, True):
                own = batch["query"].to_numpy(bool) if query else np.ones(len(batch), bool)
                away = _distances(_lifted(x[own], reach, query), pivots)
                yield pd.DataFrame({"vec_id": batch["vec_id"][own], "query": query, "values": batch["values"][own], "cell": away.argmin(1), "away": away.min(1)})

    placed = rows.select("vec_id", "query", "values").mapInPandas(place, "vec_id long, query boolean, values binary, cell int, away double")
    summary = placed.groupBy("query", "cell", F.floor(F.col("away") / ring).cast("int").alias("ring")).agg(F.count("*").alias("n"), F.max("away").alias("away")).toPandas()
    data, asked = summary[~summary["query"]], summary[summary["query"]]
    rings = np.zeros((len(pivots), RINGS + 1), np.int64)
    np.add.at(rings, (data["cell"], data["ring"]), data["n"])
    queries, reaches = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    np.add.at(queries, asked["cell"], asked["n"])
    np.maximum.at(reaches, asked["cell"], asked["away"])
    # A query is among the vectors too, hence one more; the slack covers rounding.
    within = reaches + bounds(pivots, rings, ring, reaches, k + 1) + 1e-6 * reach + 1e-3
    groups, between = _groups(pivots, queries), _distances(pivots, pivots)
    # Per group and cell: distances to the pivot at which a vector may be a neighbour of one of the group's queries.
    near = np.array([(between[g] - within[g][:, None]).min(0) for g, _ in groups]).reshape(len(groups), len(pivots))
    far = np.array([(between[g] + within[g][:, None]).max(0) for g, _ in groups]).reshape(len(groups), len(pivots))
    group_of, parts = np.zeros(len(pivots), np.int64), np.array([n for _, n in groups], np.int64)
    for i, (cells, _) in enumerate(groups):
        group_of[cells] = i
    tasks = -(-facts["n"] // TASK_VECTORS)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sends each query to all tasks of one part of its group, and each vector to one task of every part that may need it."""
        for batch in batches:
            cell, away, share = batch["cell"].to_numpy(), batch["away"].to_numpy(), batch["share"].to_numpy()
            query = batch["query"].to_numpy(bool)
            asks, row = np.flatnonzero(query), np.flatnonzero(~query)
            for task in range(tasks if asks.size else 0):
                group = group_of[cell[asks]]
                yield pd.DataFrame({"group": group, "part": share[asks] % parts[group], "task": task, "query": True, "vec_id": batch["vec_id"].to_numpy()[asks], "values": batch["values"].to_numpy()[asks]})
            for group in range(len(groups)):
                held = row[(away[row] >= near[group][cell[row]]) & (away[row] <= far[group][cell[row]])]
                for part in range(parts[group]):
                    yield pd.DataFrame({"group": group, "part": part, "task": share[held] % tasks, "query": False, "vec_id": batch["vec_id"].to_numpy()[held], "values": batch["values"].to_numpy()[held]})

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come task by task, queries first; vectors pass them in batches."""
        at, held, best = None, [], None
        for batch in batches:
            for key, rows in batch.groupby(["group", "part", "task"], sort=False):
                if key != at:
                    if best is not None:
                        yield best.found
                    at, held, best = key, [], None
                asks = rows["query"].to_numpy(bool)
                if asks.any():
                    held.append(rows[asks])
                if not asks.all() and held:
                    if best is None:
                        best = _Best(pd.concat(held), dims, k)
                    best.meet(rows[~asks])
        if best is not None:
            yield best.found

    keys = ["group", "part", "task"]
    dealt = placed.withColumn("share", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))).mapInPandas(deal, "group long, part long, task long, query boolean, vec_id long, values binary")
    found = dealt.repartition(*keys).sortWithinPartitions(*keys, F.desc("query")).mapInPandas(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class _Best:
    """The best neighbours of some queries so far."""

    def __init__(self, queries: pd.DataFrame, dims: int, k: int):
        self.ids, self.values, self.dims, self.k = queries["vec_id"].to_numpy(), _matrix(queries["values"], dims), dims, k
        self.found = pd.DataFrame({"query_id": self.ids[:0], "vec_id": self.ids[:0], "score": self.ids[:0]})

    def meet(self, vectors: pd.DataFrame) -> None:
        ids, values = vectors["vec_id"].to_numpy(), _matrix(vectors["values"], self.dims)
        order = np.argsort(ids)
        ids, values = ids[order], values[order]
        step = max(1, SCORES // max(1, len(ids)))
        new = [self.found]
        for i in range(0, len(self.ids), step):
            scores = _products(self.values[i : i + step], values)
            own = self.ids[i : i + step, None] == ids
            scores[own] = np.iinfo(np.int64).min
            least = np.partition(scores, -self.k, axis=1)[:, [-self.k]] if scores.shape[1] > self.k else scores.min(axis=1, keepdims=True)
            good = (scores >= least) & ~own
            if np.count_nonzero(good) > 4 * self.k * len(good):  # many equal vectors: the first k of each score are enough
                good &= (scores > least) | (np.cumsum(scores == least, axis=1) <= self.k)
            query, vector = np.nonzero(good)
            new.append(pd.DataFrame({"query_id": self.ids[i + query], "vec_id": ids[vector], "score": scores[query, vector]}))
        found = pd.concat(new).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        self.found = found[found.groupby("query_id").cumcount() < self.k]


def similar_vectors(spark: SparkSession, data: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k vectors most similar to each vector whose id is divisible by `every`.

    Components are taken in steps of 1/256. Vectors with a missing, infinite or undefined
    component take no part.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = spark.read.parquet(f"{data}/embeddings.parquet").select("vec_id", F.when(finite, steps).alias("values"))
    return top_k(vectors, F.col("vec_id") % every == 0, k)
