"""Group near copies: documents whose sets of word shingles have a high Jaccard similarity.

The join is exact.  Every set is ordered from rare shingles to common ones, and two
sets that are similar enough share a shingle within their short prefixes.  Only such
pairs are candidates; lengths, positions and the sizes of hashed parts rule most of
them out before any text is read.  Large groups of near copies don't make all their
pairs: exact copies are one node from the start, every node is first tried against
the most central node of each prefix shingle, and afterwards only pairs that would
join two components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.staging import staged
from rivulet.llm.words import Words, mix, slices
from rivulet.sources.tables import table_path

SHINGLE = 3
#: Two documents link when the intersection has at least this many hundredths of the union.
PERCENT = 90
#: log2 of the number of counters that order shingles by frequency, whatever their number.
COUNTER_BITS = 18
#: More parts rule out more pairs.  A count takes one byte and stops at 127, which only makes sets look more alike.
PARTS = 128


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every distinct shingle, in order of text.  A text of fewer words is one shingle."""
    words = Words(texts)
    at, hashes = words.windows(list(range(size)))
    owners, values = [words.owner[at]], [hashes]
    lengths = np.diff(words.bounds)
    for n in range(1, size):
        few = np.flatnonzero(lengths == n)
        at, hashes = words.windows(list(range(n)))
        mine = np.isin(words.owner[at], few)
        owners.append(words.owner[at][mine])
        values.append(hashes[mine])
    owner, value = np.concatenate(owners), np.concatenate(values)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return owner[new], value[new]


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents hold a shingle of each counter: a table of fixed size, summed over all documents.

    It only sets an order, so shingles that share a counter cost time but no links.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for begin, end in slices(batch.column(0)):
                counts += np.bincount(_counter(shingle_sets(batch.column(0).slice(begin, end - begin), size)[1]), minlength=len(counts))
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(counts[met])], names=["counter", "n"])

    summed = docs.select("text").mapInArrow(count, "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << COUNTER_BITS, np.int64)
    out[summed.column("counter").to_numpy()] = summed.column("n").to_numpy()
    return out


def profiles(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """``(doc_id, version, n, h1, h2, prefix, parts)`` of every document.

    ``n`` is the size of its set, ``h1`` and ``h2`` hash the whole set, ``prefix`` has its
    rarest shingles, and ``parts`` how many shingles fall into each of ``PARTS`` parts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(2)):
                rows = end - begin
                owner, value = shingle_sets(batch.column(2).slice(begin, rows), size)
                order = np.lexsort((value, shared.value[_counter(value)], owner))
                value = value[order]
                n = np.bincount(owner, minlength=rows)
                starts = np.cumsum(n) - n
                length = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                in_prefix = np.arange(len(value)) - starts[owner] < length[owner]
                sums = []
                for salt in (1, 2):
                    running = np.concatenate([[0], np.cumsum(mix(value + np.uint64(salt)))]).astype(np.uint64)
                    sums.append(pa.array((running[starts + n] - running[starts]).view(np.int64)))
                parts = np.bincount(owner * PARTS + (value % np.uint64(PARTS)).astype(np.int64), minlength=rows * PARTS)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(begin, rows).columns[:2], pa.array(n), *sums,
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()), pa.array(value[in_prefix].view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * PARTS, pa.int32()), pa.array(np.minimum(parts, 127), pa.int8()))],
                    names=["doc_id", "version", "n", "h1", "h2", "prefix", "parts"])

    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        profile, f"doc_id {kind}, version bigint, n bigint, h1 bigint, h2 bigint, prefix array<bigint>, parts array<tinyint>")


def _like_sizes(percent: int, n: Column, m: Column) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _may_link(percent: int, x: str, y: str) -> Column:
    """Length filter, then suffix filter: parts of unlike sizes show how many shingles must differ."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    overlap = F.ceil(percent * (n + m) / (100 + percent))
    differing = F.aggregate(F.zip_with(f"{x}.parts", f"{y}.parts", lambda a, b: F.abs(a - b)), F.lit(0), lambda s, d: s + d)
    return _like_sizes(percent, n, m) & (differing <= n + m - 2 * overlap)


def verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose texts really are similar enough.

    ``pairs`` names the document of each side by ``doc_id_a``, ``version_a``, ``doc_id_b`` and ``version_b``.
    """
    both = pairs
    for side in ("b", "a"):
        texts = docs.select(F.col("doc_id").alias(f"doc_id_{side}"), F.xxhash64("text").alias(f"version_{side}"), F.col("text").alias(f"text_{side}"))
        both = both.join(texts, [f"doc_id_{side}", f"version_{side}"])
    both = both.select("a", "b", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(2)):
                part = batch.slice(begin, end - begin)
                (i, x), (j, y) = (shingle_sets(part.column(k), size) for k in (2, 3))
                owner, value = np.concatenate([i, j]), np.concatenate([x, y])
                order = np.lexsort((value, owner))
                owner, value = owner[order], value[order]
                common = np.bincount(owner[1:][(owner[1:] == owner[:-1]) & (value[1:] == value[:-1])], minlength=len(part))
                total = np.bincount(owner, minlength=len(part)) - common
                yield part.select(["a", "b"]).filter(pa.array(100 * common >= percent * total))

    return both.mapInArrow(compare, "a bigint, b bigint")


def group_near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, version, n_shingles, component_id)`` of every row.

    ``component_id`` is the smallest doc_id that links lead to.  Null and empty texts have
    no shingles and are alone, as are rows without a doc_id; rows that repeat a doc_id
    are compared each; an empty table gives no rows.  ``version`` is a hash of the text.
    """
    docs = docs.select("doc_id", "text")
    sets = staged(profiles(docs, shingle_counts(docs, size), size, percent), "sets")
    nodes = staged(
        sets.where((F.col("n") > 0) & F.col("doc_id").isNotNull()).groupBy("h1", "h2", "n")
        .agg(F.min("doc_id").alias("smallest"), F.min(F.struct("doc_id", "version", "prefix", "parts")).alias("one"))
        .select(F.monotonically_increasing_id().alias("node"), "h1", "h2", "n", "smallest", "one.*"),
        "nodes")

    postings = nodes.select("node", "n", F.posexplode("prefix").alias("at", "gram"))
    centres = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("nodes"), F.min_by("node", "at").alias("centre")).where("nodes > 1")
    shared = staged(postings.join(centres, "gram").select("gram", "node", "n", "at", "centre"), "postings", free_shuffles=True)
    sketch = nodes.select("node", F.struct("n", "parts", "doc_id", "version").alias("set"))

    def likely(pairs: DataFrame) -> DataFrame:
        """Of ``(a, b, n)`` the pairs that may link, with their documents; ``n`` is the size of ``b``'s set."""
        a, b = (sketch.select(F.col("node").alias(side), F.col("set").alias(f"set_{side}")) for side in ("a", "b"))
        # sizes first, so that few pairs take a's set along to b
        sides = pairs.distinct().join(a, "a").where(_like_sizes(percent, F.col("n"), F.col("set_a.n"))).join(b, "b")
        return sides.where(_may_link(percent, "set_a", "set_b")).select(
            "a", "b", *[F.col(f"set_{side}.{c}").alias(f"{c}_{side}") for side in ("a", "b") for c in ("doc_id", "version")])

    central = likely(shared.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b"), "n"))
    links = staged(verified(central, docs, size, percent), "central", free_shuffles=True)

    found = connected_components(links)
    placed = shared.join(found, "node", "left").select("gram", "node", "n", "at", F.coalesce("component", "node").alias("component"))
    placed = staged(placed, "placed")
    mixed = (
        placed.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("nodes"))
        .groupBy("gram").agg(F.count(F.lit(1)).alias("components"), F.max_by("component", "nodes").alias("largest"))
        .where("components > 1")
    )
    # members of a shingle's largest component needn't be compared with one another
    open_ = placed.join(mixed.select("gram", "largest"), "gram")
    x, y = open_.where("component != largest").alias("x"), open_.alias("y")
    n, m = F.col("x.n"), F.col("y.n")
    rest = F.least(n - F.col("x.at"), m - F.col("y.at"))
    across = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component"))
                    & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node")))
                    & _like_sizes(percent, n, m)
                    # position filter: at their first common shingle, enough must be left in both
                    & (rest >= F.ceil(percent * (n + m) / (100 + percent))))
    more = verified(likely(across.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), m.alias("n"))), docs, size, percent)
    groups = connected_components(links.unionByName(more))

    grouped = nodes.join(groups, "node", "left").select("h1", "h2", "smallest", F.coalesce("component", "node").alias("component"))
    names = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = grouped.join(names, "component").select("h1", "h2", "component_id")
    return sets.join(named, ["h1", "h2"], "left").select(
        "doc_id", "version", F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents with all their columns, of each group only the one with the smallest doc_id.

    Repeated rows count as copies.  Rows without a doc_id stay.
    """
    extra = group_near_duplicates(docs, size, percent).where("component_id != doc_id").select("doc_id", "version").distinct()
    alone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (
        docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("version"), alone.alias("alone"))
        .join(extra, ["doc_id", "version"], "left_anti")
        .dropDuplicates(["doc_id", "version", "alone"]).select("row.*")
    )


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return group_near_duplicates(docs).select("doc_id", "n_shingles", "component_id")
