"""The items with the largest inner products for every row, without scoring every item.

Items lie in small balls of similar vectors.  A ball's centre and radius bound the score of
everything in it, so a row visits its most promising balls first and stops at the first
that can't beat what it has.  The result is exact.

Items reach the tasks in blocks of a fixed number, longest vectors first.  Between blocks,
only rows go on for which the longest vector left could still be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ranking import dense_index
from rivulet.session import checkpoint_root

#: Items that are broadcast at a time: about 10 MB for vectors of ten numbers.
BLOCK = 1 << 17
#: Items in a ball, at most.
BALL = 64
#: Rows that are searched together.
ROWS = 1024


def _reaches(bound: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Whether a bound allows the score or a tie, give or take rounding."""
    return bound + 1e-9 * (1 + np.abs(bound)) >= score


class Balls:
    """A block of items, halved along its widest side until the parts are small."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        halvings = max(0, int(np.ceil(np.log2(len(ids) / BALL))))
        missing = -len(ids) % (1 << halvings)  # filled with copies that are never reported
        ids = np.concatenate([ids, np.full(missing, -1)]).astype(np.int64)
        vectors = np.concatenate([vectors, np.repeat(vectors[-1:], missing, axis=0)]).astype(np.float64)
        order = np.arange(len(ids)).reshape(1, -1)
        for _ in range(halvings):
            parts = vectors[order]
            widest = np.argmax(parts.max(axis=1) - parts.min(axis=1), axis=1)
            along = np.take_along_axis(parts, widest[:, None, None], axis=2)[:, :, 0]
            order = np.take_along_axis(order, np.argsort(along, axis=1), axis=1).reshape(2 * len(order), -1)
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres = self.vectors.mean(axis=1)
        self.radii = np.linalg.norm(self.vectors - self.centres[:, None], axis=2).max(axis=1)

    def search(self, rows: np.ndarray, skip: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> int:
        """Put better items into each row's ``ids`` and ``scores``, best first; returns how many products it took.

        ``skip`` holds ``row << 32 | id`` of items that a row must not get, ascending.
        """
        bounds = rows @ self.centres.T + np.outer(np.linalg.norm(rows, axis=1), self.radii)
        order = np.argsort(-bounds, axis=1)
        skip = np.append(skip, np.iinfo(np.int64).max)
        left, products = np.arange(len(rows)), 0
        for step in range(len(self.centres)):
            ball = order[left, step]
            more = _reaches(bounds[left, ball], scores[left, -1])
            left, ball = left[more], ball[more]
            if not len(left):
                break
            found = self.ids[ball]
            new = np.einsum("rd,rmd->rm", rows[left], self.vectors[ball])
            products += new.size
            keys = left[:, None] << 32 | found
            new[(found < 0) | (skip[np.searchsorted(skip, keys)] == keys)] = -np.inf
            found, new = np.concatenate([ids[left], found], axis=1), np.concatenate([scores[left], new], axis=1)
            best = np.lexsort((found, -new), axis=1)[:, : ids.shape[1]]
            ids[left], scores[left] = np.take_along_axis(found, best, axis=1), np.take_along_axis(new, best, axis=1)
        return products


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def largest_products(rows: DataFrame, items: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """``(key, ids, scores)``: the ``k`` items with the largest inner products for every row, best first, ties by id.

    ``rows`` has ``key string, vector array<float>, skip array<int>``, where ``skip`` lists items
    to leave out; ``items`` has ``id int, vector array<float>``.  A row gets fewer than ``k`` items
    only where no more are left.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    placed = dense_index(items.select("id", "vector", length.alias("length")), [F.col("length").desc(), F.col("id")], "place")
    placed = placed.withColumn("block", F.floor(F.col("place") / block))
    longest = [r["length"] for r in placed.groupBy("block").agg(F.max("length").alias("length")).orderBy("block").collect()]
    going = rows.select("key", "vector", "skip", F.array_repeat(F.lit(-1).cast("bigint"), k).alias("ids"),
                        F.array_repeat(F.lit(float("-inf")), k).alias("scores"), F.lit(True).alias("open"))
    done = going.where("false")
    for number, ahead in enumerate([*longest[1:], None]):
        if not longest:
            break
        part = placed.where(F.col("block") == number).select("id", "vector").toArrow().combine_chunks()
        vectors = part.column("vector").combine_chunks()
        balls = spark.sparkContext.broadcast(Balls(part.column("id").to_numpy(), _matrix(vectors, len(vectors[0]))))

        def search(batches: Iterator[pa.RecordBatch], balls=balls, ahead=ahead) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for begin in range(0, whole.num_rows, ROWS):
                    batch = whole.slice(begin, ROWS)
                    key, vector, skip, ids, scores, _ = batch.columns
                    vector = _matrix(vector, balls.value.vectors.shape[2]).astype(np.float64)
                    ids, scores = _matrix(ids, k).copy(), _matrix(scores, k).copy()
                    owner = np.repeat(np.arange(len(batch)), skip.value_lengths().to_numpy())
                    skipped = np.sort(owner << 32 | skip.flatten().to_numpy().astype(np.int64))
                    balls.value.search(vector, skipped, ids, scores)
                    open_ = np.zeros(len(batch), bool) if ahead is None else _reaches(np.linalg.norm(vector, axis=1) * ahead, scores[:, -1])
                    edges = pa.array(np.arange(len(batch) + 1) * k, pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns[:3], pa.ListArray.from_arrays(edges, pa.array(ids.ravel())),
                         pa.ListArray.from_arrays(edges, pa.array(scores.ravel())), pa.array(open_)], names=whole.schema.names)

        searched = going.mapInArrow(search, going.schema)
        if ahead is None:
            done = done.unionByName(searched)
            break
        searched = searched.checkpoint()
        done, going = done.unionByName(searched.where("not open")), searched.where("open")
        if going.isEmpty():
            break
    found = F.filter(F.arrays_zip("ids", "scores"), lambda x: x["scores"] > float("-inf"))
    return done.select("key", found.alias("found")).select("key", F.col("found.ids").alias("ids"), F.col("found.scores").alias("scores"))
