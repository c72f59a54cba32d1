"""Hard negatives for contrastive training, found with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.staging import stage
from vitrine.llm.vectors import matrix
from vitrine.session import ship_with_tasks

CODES = 16
FITTED_ROWS = 5_000
SHARD_ROWS, ANCHOR_ROWS = 100_000, 20_000
VISITED_AT_ONCE = 512


def fit_codebook(points: np.ndarray, codes: int = CODES, rounds: int = 8) -> np.ndarray:
    """Centres of a half of the dimensions, by k-means from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(codes, len(points))).astype(int)]
    for _ in range(rounds):
        code = nearest(points, centres)
        centres = np.stack([points[code == c].mean(0) if (code == c).any() else centres[c] for c in range(len(centres))])
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, 1)


class MultiIndex:
    """Vectors in cells, one for each pair of codes of the two halves of the dimensions."""

    def __init__(self, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.books, self.half = books, books[0].shape[1]
        halves = vectors[:, :self.half], vectors[:, self.half:]
        codes = [nearest(x, book) for x, book in zip(halves, books)]
        self.radii = []
        for x, book, code in zip(halves, books, codes):
            radius = np.full(len(book), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(x - book[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        self.rows = np.argsort(cell, kind="stable")
        self.begins = np.searchsorted(cell[self.rows], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def visit(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Row numbers by falling bound of their cells, and a bound on the scores of all rows still to come.

        A half's part of a score is at most the centre's score plus the length
        of the query's half times the code's radius. A heap merges the two
        falling lists of half bounds, so cells come by their summed bound.
        """
        bounds, codes = [], []
        for part, book, radius in zip((query[:self.half], query[self.half:]), self.books, self.radii):
            used = np.flatnonzero(radius >= 0)
            bound = book[used] @ part + np.linalg.norm(part) * radius[used]
            order = np.argsort(-bound, kind="stable")
            bounds.append(bound[order].tolist())
            codes.append(used[order].tolist())
        (first, second), width = bounds, len(self.books[1])
        heap = [(-first[0] - second[0], 0, 0)] if first else []
        found, size = [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = codes[0][i] * width + codes[1][j]
            found.append(self.rows[self.begins[cell]:self.begins[cell + 1]])
            size += len(found[-1])
            if size >= VISITED_AT_ONCE or not heap:
                # Room for rounding: scores are whole numbers.
                yield np.concatenate(found), -heap[0][0] + 0.5 if heap else -np.inf
                found, size = [], 0


class Best:
    """The first `k` rows of a window of scores: highest first, then smallest id."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        least = max(self.low, self.scores[-1]) if len(self.scores) == self.k else self.low
        taken = (scores >= least) & (scores <= self.high)
        if taken.any():
            scores, ids = np.concatenate([self.scores, scores[taken]]), np.concatenate([self.ids, ids[taken]])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]

    def certified(self, bound: float) -> bool:
        """Whether no row that scores `bound` or less can still come in."""
        return bound < self.low or self.low > self.high or (len(self.scores) == self.k and bound < self.scores[-1])


def search(rows: DataFrame, anchors: DataFrame, books: tuple[np.ndarray, np.ndarray], sizes: tuple[int, int],
           windows: str, k: int) -> DataFrame:
    """The first `k` rows in each anchor's window, or windows, of scores: anchor_id, window, id, score.

    Every anchor meets every row: rows are dealt to shards and anchors to
    blocks, and a task holds one shard with its index and one block. `windows`
    is "same", for other rows of the anchor's label, or "other", for rows of
    different labels in the windows that the anchor's `scores` open.
    """
    shards, blocks = sizes

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    def nearest_of(shard: pa.Table, block: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "window": [], "id": [], "score": []}
        if len(shard) and len(block):
            vectors, queries = (matrix(t["x"]).astype(np.float64) for t in (shard, block))
            ids, labels = shard["vec_id"].to_numpy(), shard["label"].to_numpy()
            index = MultiIndex(vectors, books)
            scores = block["scores"].to_pylist() if windows == "other" else [None] * len(block)
            for query, anchor, label, opened in zip(queries, block["vec_id"].to_pylist(), block["label"].to_pylist(), scores):
                best = [Best(k)] if opened is None else [Best(k, -(-30 * s // 100), 90 * s // 100) for s in opened]
                open_windows = best
                for found, bound in index.visit(query):
                    found = found[(labels[found] == label) & (ids[found] != anchor) if opened is None else labels[found] != label]
                    score = vectors[found] @ query
                    for b in open_windows:
                        b.add(score, ids[found])
                    open_windows = [b for b in open_windows if not b.certified(bound)]
                    if not open_windows:
                        break
                for window, b in enumerate(best):
                    for name, values in zip(out, ([anchor] * len(b.ids), [window] * len(b.ids), b.ids.tolist(), b.scores.astype(np.int64).tolist())):
                        out[name] += values
        return pa.table(out, schema=pa.schema([(name, pa.int64()) for name in out]))

    # Anchors come from the same table as the rows; new names keep their columns apart.
    anchors = anchors.toDF(*anchors.columns)
    left, right = dealt(rows, "shard", shards, "part", blocks), dealt(anchors, "part", blocks, "shard", shards)
    near = left.groupBy("shard", "part").cogroup(right.groupBy("shard", "part")).applyInArrow(
        nearest_of, "anchor_id long, window long, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score clearly below the positive.

    `vectors` has vec_id, label and x, a list of whole numbers; a score is the
    inner product with the anchor. An anchor's positives are its best other
    rows of the same label. A negative scores 30 to 90% of the positive's
    score. Higher scores come first, then smaller ids. Results are exact as
    long as scores stay below 2^53 in size: cells are passed over only when
    their bound shows that none of their rows can belong to a result. Rows
    with a null id, label or vector, or a vector of another length than the
    longest, take no part, nor do empty vectors. Returns anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    The codebooks are fitted on 5,000 rows chosen by a hash of the id; all
    rows are indexed.
    """
    spark = vectors.sparkSession
    ship_with_tasks(__name__)
    ship_with_tasks(matrix.__module__)
    rows = stage(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "x").dropna(), "vectors")
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.filter((F.size("x") == width) & (F.size("x") > 0))
    sample = rows.select("x").orderBy(F.xxhash64("vec_id"), "vec_id", "x").limit(FITTED_ROWS).toPandas()["x"] if width else []
    points = np.stack(sample).astype(np.float64) if len(sample) else np.zeros((1, 2))
    half = (points.shape[1] + 1) // 2
    books = fit_codebook(points[:, :half]), fit_codebook(points[:, half:])

    anchors = rows.filter(is_anchor)
    n_rows, n_anchors = rows.count(), anchors.count()
    sizes = max(spark.sparkContext.defaultParallelism, -(-n_rows // SHARD_ROWS)), max(1, -(-n_anchors // ANCHOR_ROWS))
    positive = stage(search(rows, anchors, books, sizes, "same", positives), "positives")
    opened = positive.groupBy("anchor_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("scores"))
    opened = anchors.join(opened, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    negative = search(rows, opened, books, sizes, "other", negatives).select(
        "anchor_id", (F.col("window") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = positive.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negative.join(named, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
