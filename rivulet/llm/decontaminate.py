"""Find benchmark passages in training documents, even with some words replaced.

Words are hashed under spaced seeds: fixed masks that read some positions of a
short window and skip the others, so a replaced word at a skipped position leaves
the hash as it was.  Equal hashes of a benchmark item and a document line both up,
and on each such alignment all words of the two are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.staging import staged
from rivulet.llm.words import Words, mix, slices
from rivulet.sources.tables import table_path

#: Positions read (1) and skipped (0), chosen so that over nine in ten passages that are leaks by the rule below
#: leave a mask intact, wherever their words are replaced.
MASKS = ["110111", "101001011", "10110011", "1010111"]
#: A leak agrees in at least this many words, or in all words of a shorter item ...
MIN_WORDS = 12
#: ... which are at least this share of the stretch from the first to the last of them.  Words outside it don't count.
MIN_SHARE = 0.6
#: A shorter item is hashed whole, by the mask of its length.
WHOLE = ["1" * n for n in range(1, MIN_WORDS)]
#: Such an item is a common phrase and no leak if more documents hold it than this share of all, and than this number.
COMMON_SHARE, COMMON = 0.01, 10
#: log2 of the size in bits of the filter sent to every task, whatever the benchmark's size.
FILTER_BITS = 24

#: Letters and digits make words; case, punctuation and spacing don't matter.
_BREAKS = [c for c in range(128) if not chr(c).isalnum()]


def _mask_offsets(mask: str) -> list[int]:
    return [i for i, c in enumerate(mask) if c == "1"]


def _filter_slots(hashes: np.ndarray) -> list[np.ndarray]:
    """Two independent bits of the filter for each hash."""
    return [(hashes >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1) for shift in (0, 64 - FILTER_BITS)]


def _seeds(words: Words, masks: list[int], wanted: np.ndarray | None) -> pa.ListArray:
    """Each text's windows ``(mask, at, hash)`` as an item, or those of a document that may be in the filter ``wanted``."""
    parts = []
    for k in masks:
        mask = (MASKS + WHOLE)[k]
        at, hashes = words.windows(_mask_offsets(mask))
        if wanted is None:  # an item
            size = np.diff(words.bounds)[words.owner[at]]
            fits = size == len(mask) if k >= len(MASKS) else size >= MIN_WORDS
            at, hashes = at[fits], hashes[fits]
        hashes = mix(hashes + np.uint64(k))
        if wanted is not None:
            first, second = _filter_slots(hashes)
            may = np.flatnonzero(wanted[first])
            may = may[wanted[second[may]]]
            at, hashes = at[may], hashes[may]
        parts.append((np.full(len(at), k, np.int32), at, hashes))
    masks, at, hashes = map(np.concatenate, zip(*parts))
    order = np.argsort(at, kind="stable")
    masks, at, hashes = masks[order], at[order], hashes[order]
    inside = (at - words.bounds[words.owner[at]]).astype(np.int32)
    seeds = pa.StructArray.from_arrays([pa.array(masks), pa.array(inside), pa.array(hashes.view(np.int64))], names=["mask", "at", "hash"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.bounds), pa.int32()), seeds)


def seeded(texts: DataFrame, key: str, masks: list[int], wanted: np.ndarray | None = None) -> DataFrame:
    """``(row, key, words, seeds)`` of the texts that have any seeds: a number of their own, all words' hashes, and the seeds."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted) if wanted is not None else None
    kind = texts.schema[key].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                words = Words(pc.utf8_lower(part.column(1).cast(pa.large_string())), blanks=_BREAKS)
                seeds = _seeds(words, masks, shared.value if shared is not None else None)
                hashes = pa.ListArray.from_arrays(pa.array(words.bounds, pa.int32()), pa.array(words.hashes.view(np.int64)))
                out = pa.RecordBatch.from_arrays([part.column(0), hashes, seeds], names=[key, "words", "seeds"])
                yield out.filter(pc.greater(pc.list_value_length(seeds), 0))

    rows = texts.select(key, "text").mapInArrow(hashed, f"`{key}` {kind}, words array<bigint>, seeds array<struct<mask:int,at:int,hash:bigint>>")
    # written once, so that a text keeps its number, which tells apart texts with equal or null keys
    return staged(rows.select(F.monotonically_increasing_id().alias("row"), key, "words", "seeds"), "seeds")


def common_phrases(docs: DataFrame, masks: list[int], wanted: np.ndarray) -> DataFrame:
    """``(mask, hash)`` of the short items that so many documents hold whole that they are no leaks."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(0)):
                words = Words(pc.utf8_lower(batch.column(0).slice(begin, end - begin).cast(pa.large_string())), blanks=_BREAKS)
                found = _seeds(words, masks, shared.value)
                owner = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
                seeds = found.values
                once = np.unique(np.stack([owner, seeds.field("mask").to_numpy(), seeds.field("hash").to_numpy()]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(once[1].astype(np.int32)), pa.array(once[2].copy())], names=["mask", "hash"])

    most = max(COMMON, COMMON_SHARE * docs.count())
    return docs.select("text").mapInArrow(count, "mask int, hash bigint").groupBy("mask", "hash").count().where(F.col("count") > most).drop("count")


def benchmark_filter(index: DataFrame) -> np.ndarray:
    """A filter of fixed size over the benchmark's hashes; what it lets through by chance, the join drops."""
    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            for slot in _filter_slots(batch.column(0).to_numpy().view(np.uint64)):
                seen[slot] = True
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen), pa.int32())], names=["slot"])

    out = np.zeros(1 << FILTER_BITS, bool)
    slots = index.select("hash").mapInArrow(folded, "slot int").distinct().toArrow()
    out[slots.column("slot").to_numpy()] = True
    return out


def longest_stretch(agreed: np.ndarray) -> np.ndarray:
    """The most of the ascending positions ``agreed`` in a row that are ``MIN_SHARE`` of the stretch they span."""
    rank = np.arange(len(agreed))
    # positions i to j are enough if surplus[i] <= surplus[j] + 1 - MIN_SHARE, so the first such i is best for j
    surplus = rank - MIN_SHARE * (agreed - agreed[:1])
    first = np.searchsorted(-np.minimum.accumulate(surplus), -(surplus + 1 - MIN_SHARE) - 1e-6)
    last = int(np.argmax(rank - first)) if len(rank) else -1
    return agreed[first[last] : last + 1] if len(rank) else agreed


def _best_stretches(aligned: DataFrame) -> DataFrame:
    """``(doc_id, item_id, n_words, first_word, last_word)`` of the alignments that are leaks.

    ``equal`` tells which words agree, from the document's word ``first`` on; ``size`` is the item's number of words.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, equal = batch.column(2).to_numpy(), batch.column(3)
            ends, flags = equal.offsets.to_numpy(), equal.values.to_numpy(zero_copy_only=False)
            best = [first + longest_stretch(np.flatnonzero(flags[b:e])) for first, b, e in zip(firsts, ends[:-1], ends[1:])]
            kept = [i for i, (x, size) in enumerate(zip(best, batch.column(4).to_pylist())) if len(x) >= min(MIN_WORDS, size)]
            found = np.array([(len(best[i]), best[i][0], best[i][-1]) for i in kept], np.int64).reshape(-1, 3)
            keys = batch.select([0, 1]).take(pa.array(kept, pa.int32()))
            yield pa.RecordBatch.from_arrays([*keys.columns, *map(pa.array, found.T.copy())],
                                             names=["doc_id", "item_id", "n_words", "first_word", "last_word"])

    kinds = ", ".join(f"{k} {aligned.schema[k].dataType.simpleString()}" for k in ("doc_id", "item_id"))
    return aligned.mapInArrow(judged, f"{kinds}, n_words bigint, first_word bigint, last_word bigint")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, n_words, first_word, last_word)``: the longest agreement of each document and item that share a passage.

    Words are numbered from 0 in the document.  Null and empty texts share nothing; a
    repeated document counts once; items shorter than ``MIN_WORDS`` must be there whole,
    and common phrases among them are no leaks; an empty table on either side gives no rows.  Only doc_id, item_id and text are read.
    """
    items = seeded(benchmark, "item_id", [*range(len(MASKS + WHOLE))]).withColumnRenamed("row", "item")
    index = items.select("item", F.inline("seeds")).withColumnRenamed("at", "item_at")
    short = [r.mask for r in index.where(F.col("mask") >= len(MASKS)).select("mask").distinct().collect()]
    if short:
        index = staged(index.join(common_phrases(docs, short, benchmark_filter(index.where(F.col("mask") >= len(MASKS)))), ["mask", "hash"], "left_anti"), "index")
    found = seeded(docs, "doc_id", [*range(len(MASKS)), *short], benchmark_filter(index)).withColumnRenamed("row", "doc")
    aligned = (
        found.select("doc", F.inline("seeds")).join(index, ["hash", "mask"])
        .select("doc", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
        .join(items.select("item", "item_id", F.col("words").alias("item_words")), "item")
        .join(found.select("doc", "doc_id", "words"), "doc")
    )
    # the document may begin or end within the item
    first = F.greatest("shift", F.lit(0))
    size = F.size("item_words")
    equal = F.zip_with(F.slice("words", first + 1, size), F.slice("item_words", first - F.col("shift") + 1, size), lambda a, b: a.eqNullSafe(b))
    return (
        _best_stretches(aligned.select("doc_id", "item_id", first.alias("first"), equal.alias("equal"), size.alias("size")))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("n_words", "first_word", "last_word")).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with all their columns.

    Each text is judged by itself, whatever its doc_id, and null texts stay.
    """
    leaks = find_leaks(docs.select(F.md5("text").alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaks, F.md5(docs["text"]) == leaks["leaked"], "left_anti")


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item."""
    return find_leaks(*(spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark")))
