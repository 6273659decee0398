"""Nearest neighbours by inner product, over balanced posting lists.

A bounded sample of the vectors is halved again and again, always at the median, which gives
lists of about equal size; their means are the centroids. A graph that links each centroid
with its nearest ones is searched in memory, for vectors and for queries. Every vector goes to the
list of its nearest centroid, and if it lies near a boundary, to the next lists as well. A query
reads the lists whose centroids are at most some ratio farther than its nearest one. Scores are exact.

What ratio that takes depends on the vectors, so it is measured: a bounded number of queries
is compared with all vectors, and the ratio is set so that the lists within it hold nearly all
neighbours found that way. Where vectors form groups, a query reads few lists; where they fill the
space evenly, it reads most of them. Neighbouring lists stand on one shelf, which one task searches,
so a query is sent once to each shelf it reads from.

The largest inner product is the nearest point once each vector gets one more component that
brings all to the same length, so vectors of any length can be searched.

Defined cases: vectors that are null, zero, of an unusual dimension or hold null or non-finite
components take no part, nor do rows without id; of rows with equal ids the smallest vector
counts. Of equal vectors only as many are indexed as a result can hold, those with the smallest
ids. Small tables are one list, so their results are exact. Shelves with too many vectors or queries
for one task are searched in parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratum.session import checkpoint_root

#: Vectors the centroids are made from at most, vectors in a list on average, and lists at most.
SAMPLE, LIST, MOST_LISTS = 50_000, 128, 4096
#: Lists that a vector is in at most, each with a centroid at most this many times as far as the nearest one.
VECTOR_LISTS, VECTOR_RATIO = 4, 1.06
#: Queries compared with all vectors first, and the share of their neighbours that the lists read must hold.
TRIED, RECALL = 256, 0.99
#: Vectors on a shelf on average, and most vectors of a shelf, or queries to it, that one task holds (about).
SHELF, PART = 4096, 50_000
#: Neighbours of a centroid in the graph, and distances that a search holds at once.
DEGREE, STEP = 24, 1 << 18


def halved(points: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` (a power of two) equal shares, each split across the direction between two far groups."""
    shares, random = [points], np.random.default_rng(7)
    while len(shares) < lists:
        halves = []
        for share in shares:
            two = share[random.choice(len(share), 2, replace=False)]
            for _ in range(8):
                nearer = ((share - two[0]) ** 2).sum(1) < ((share - two[1]) ** 2).sum(1)
                if nearer.all() or not nearer.any():
                    break
                two = np.stack([share[nearer].mean(0), share[~nearer].mean(0)])
            order = np.argsort(share @ (two[1] - two[0]), kind="stable")
            halves += [share[order[: len(order) // 2]], share[order[len(order) // 2 :]]]
        shares = halves
    return np.stack([share.mean(0) for share in shares])


@dataclass(frozen=True)
class CentroidGraph:
    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        distance = (centroids**2).sum(1)[:, None] - 2 * centroids @ centroids.T + (centroids**2).sum(1)
        links = np.argsort(distance, 1, kind="stable")[:, : DEGREE + 1]
        return cls(centroids, links, np.arange(0, len(centroids), max(1, int(len(centroids) ** 0.5))))

    def reached(self, points: np.ndarray, width: int, ratio: float = 1.0) -> Iterator[np.ndarray]:
        """Distances of some points at a time to all centroids, infinite where the search didn't come.

        It follows the links of each point's ``width`` nearest centroids, and of all at most ``ratio`` times as far as
        the nearest, until they lead to no others.
        """
        n = len(self.centroids)
        width, step = min(width, n), max(1, STEP // n)
        for some in (points[at : at + step] for at in range(0, len(points), step)):
            near, followed = np.full((len(some), n), np.inf), np.zeros((len(some), n), bool)
            new = (np.arange(len(some))[:, None] * n + self.entries).ravel()
            while len(new):
                row, centroid = np.divmod(new, n)
                near[row, centroid] = np.sqrt(((self.centroids[centroid] - some[row]) ** 2).sum(1))
                edge = np.maximum(np.partition(near, width - 1, 1)[:, width - 1], ratio * near.min(1))
                row, centroid = np.nonzero((near <= edge[:, None]) & np.isfinite(near) & ~followed)
                followed[row, centroid] = True
                new = np.unique(row[:, None] * n + self.links[centroid])
                new = new[np.isinf(near.ravel()[new])]
            yield near

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each point and their distances, nearest first."""
        found = [(order := np.argsort(near, 1, kind="stable")[:, :width], np.take_along_axis(near, order, 1)) for near in self.reached(points, width)]
        return np.concatenate([ids for ids, _ in found]), np.concatenate([near for _, near in found])

    def lists_of(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The lists that each vector is in."""
        if not len(vectors):
            return []
        return [ids[near <= VECTOR_RATIO * near[0]] for ids, near in zip(*self.search(vectors, VECTOR_LISTS), strict=True)]

    def lists_within(self, queries: np.ndarray, ratio: float, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """The lists that each query reads: those within the ratio, and the next ones until they hold ``least`` vectors."""
        lists = []
        for near in (near for some in self.reached(queries, 8, ratio) for near in some):
            order = np.argsort(near, kind="stable")
            nearer = np.cumsum(sizes[order]) - sizes[order]
            lists.append(order[(near[order] <= ratio * near[order[0]]) | (nearer < least)])
        return lists

    def ratio_needed(self, queries: np.ndarray, asked: np.ndarray, neighbours: np.ndarray) -> float:
        """The ratio at which the lists read hold the wanted share of ``neighbours``, each of the query in its row of ``asked``."""
        if not len(neighbours):
            return 1.0
        ratios = np.concatenate([near / np.maximum(near.min(1), 1e-12)[:, None] for near in self.reached(queries, len(self.centroids))])
        needed = [ratios[query, own].min() for query, own in zip(asked, self.lists_of(neighbours), strict=True)]
        return float(np.quantile(needed, RECALL, method="higher")) * (1 + 1e-9)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _by_list(column: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """The rows in each list."""
    column = column.combine_chunks()
    lists, rows = column.flatten().to_numpy(), np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
    order = np.argsort(lists, kind="stable")
    found, starts = np.unique(lists[order], return_index=True)
    return dict(zip(found.tolist(), np.split(rows[order], starts[1:]), strict=True))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and v of the rows that can be searched."""
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(F.col(id_col).isNotNull() & F.coalesce(sound, F.lit(False)))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual["n"] if usual else 0)).groupBy("id").agg(F.min("v").alias("v"))


def true_neighbours(indexed: DataFrame, queries: pa.Table, k: int) -> pa.Table:
    """query (its row in ``queries``) and v of the ``k`` nearest vectors of each query, compared with all."""
    names, asked = queries["id"].to_numpy(), _matrix(queries["v"])

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.full(len(names), -np.inf)  # what a vector has to exceed to be among the nearest of this task
        for batch in batches:
            if not len(batch):
                continue
            scores = asked @ _matrix(batch["v"]).T
            scores[names[:, None] == batch["id"].to_numpy()] = -np.inf
            take = min(k, len(batch))
            top = np.argpartition(-scores, take - 1, 1)[:, :take]
            scores = np.take_along_axis(scores, top, 1)
            better = scores > least[:, None]
            if take == k:
                least = np.maximum(least, scores.min(1))
            yield pa.RecordBatch.from_arrays([pa.array(np.nonzero(better)[0], pa.int32()), pa.array(scores[better]), batch["v"].take(pa.array(top[better]))], ["query", "score", "v"])

    kind = indexed.schema["v"].dataType.simpleString()
    found = indexed.select("id", "v").mapInArrow(nearest, f"query int, score double, v {kind}")
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "v").toArrow()


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, the neighbour's id and score for each query (rows of ``vectors`` for which ``is_query`` holds, on column ``id``)."""
    checkpoint_root(vectors.sparkSession)
    rows = usable(vectors, id_col, vector_col).checkpoint()
    length = F.aggregate(F.transform("v", lambda x: x.cast("double") * x.cast("double")), F.lit(0.0), lambda a, b: a + b)
    same = Window.partitionBy("v").orderBy("id")
    indexed = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    count, longest = indexed.agg(F.count("*"), F.max(length)).first()
    if not count:
        return rows.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")

    def level(v: np.ndarray) -> np.ndarray:
        """All vectors at the length of the longest."""
        return np.concatenate([v, np.sqrt(np.maximum(longest - (v**2).sum(1), 0))[:, None]], 1)

    flat = lambda v: np.pad(v, ((0, 0), (0, 1)))  # queries at their own length
    lists = 1 << int(np.log2(max(1, min(count / LIST, min(count, SAMPLE) / 8, MOST_LISTS))))
    queries = rows.where(is_query).select("id", "v")
    first = lambda side, most: side.orderBy(F.xxhash64("id"), "id").limit(most).toArrow()
    graph = CentroidGraph.over(halved(level(_matrix(first(indexed, SAMPLE)["v"])), lists))
    ratio = 1.0
    if lists > 1 and len(tried := first(queries, TRIED)):
        true = true_neighbours(indexed, tried, k)
        ratio = graph.ratio_needed(flat(_matrix(tried["v"])), true["query"].to_numpy(), level(_matrix(true["v"])))

    as_lists = lambda found: pa.array([x.tolist() for x in found], pa.list_(pa.int32()))
    put = F.arrow_udf(lambda v: as_lists(graph.lists_of(level(_matrix(v)))), "array<int>")
    on_shelf = max(1, int(SHELF * lists // count))
    shelf_of = lambda at: F.floor(at / on_shelf).cast("int")

    def shelved(side: DataFrame, lists_of: Callable) -> DataFrame:
        """Each row once for every shelf on which it has lists."""
        side = side.select("id", "v", lists_of("v").alias("all")).select("*", F.explode(F.array_distinct(F.transform("all", shelf_of))).alias("shelf"))
        return side.select("id", "v", "shelf", F.col("all")[0].alias("nearest"), F.filter("all", lambda at: shelf_of(at) == F.col("shelf")).alias("lists")).checkpoint()

    postings = shelved(indexed, put)
    held = postings.where(F.array_contains("lists", F.col("nearest"))).groupBy("nearest").count().toArrow()  # at most MOST_LISTS rows
    sizes = np.zeros(lists, np.int64)
    sizes[held["nearest"].to_numpy()] = held["count"].to_numpy()
    ask = F.arrow_udf(lambda v: as_lists(graph.lists_within(flat(_matrix(v)), ratio, sizes, k + 1)), "array<int>")
    questions = shelved(queries, ask)
    pieces = lambda side, name: side.groupBy("shelf").agg(F.ceil(F.count("*") / PART).cast("int").alias(name))
    split = F.broadcast(pieces(postings, "parts").join(pieces(questions, "shares"), "shelf"))  # at most MOST_LISTS rows
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    share_of = lambda count: F.pmod(F.xxhash64("id"), count).cast("int")
    stored = postings.join(split, "shelf").select("shelf", share_of("parts").alias("part"), each("shares").alias("share"), F.col("id").alias("stored"), F.col("v").alias("vector"), F.col("lists").alias("own"))
    asked = questions.join(split, "shelf").select("shelf", each("parts").alias("part"), share_of("shares").alias("share"), F.col("id").alias("query"), F.col("v").alias("asked"), F.col("lists").alias("read"))

    def best(queries: pa.Table, stored: pa.Table) -> pa.Table:
        """The nearest vectors of each query in the lists that it reads here."""
        row, place, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        names, ids = queries["query"].to_numpy(), stored["stored"].to_numpy()
        if len(names) and len(ids):
            q, v = _matrix(queries["asked"]), _matrix(stored["vector"])
            readers, members = _by_list(queries["read"]), _by_list(stored["own"])
            least, pairs = np.full(len(q), -1e300), [np.zeros(0, np.int64)]
            for at in readers.keys() & members.keys():
                own = members[at]
                for some in (readers[at][i : i + 256] for i in range(0, len(readers[at]), 256)):
                    rough = q[some] @ v[own].T
                    if len(own) > k:  # k others are at least as near as the next one
                        least[some] = np.maximum(least[some], np.partition(rough, len(own) - k - 1, 1)[:, len(own) - k - 1])
                    query, vector = np.nonzero(rough >= (least[some] - 1e-9 * (1 + np.abs(least[some])))[:, None])
                    pairs.append(some[query] * len(v) + own[vector])
            row, place = np.divmod(np.unique(np.concatenate(pairs)), len(v))
            other = ids[place] != names[row]
            row, place = row[other], place[other]
            # Summed alike for all, so that equal vectors tie.
            score = np.concatenate([np.zeros(0), *((v[place[i : i + STEP]] * q[row[i : i + STEP]]).sum(1) for i in range(0, len(row), STEP))])
            order = np.lexsort((ids[place], -score, row))
            row, place, score = row[order], place[order], score[order]
            keep = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, place, score = row[keep], place[keep], score[keep]
        return pa.table([pa.array(names[row], pa.int64()), pa.array(ids[place], pa.int64()), pa.array(score)], ["query_id", id_col, "score"])

    keys = ["shelf", "part", "share"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(best, f"query_id long, {id_col} long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    found = found.groupBy("query_id", id_col).agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
