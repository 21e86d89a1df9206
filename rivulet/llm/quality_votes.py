"""Score text quality by the labels of the most similar labelled texts.

Texts are compared by how they are written and by their words: terms are runs of three
character classes (small letter, capital, digit, symbol ...), which serve all languages,
and words, hashed to a fixed number of terms.  Weighted by rarity over the whole corpus and projected on the main
directions of the labelled texts, every document is held against every labelled one,
block by block, and the nearest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.words import Words, slices
from rivulet.sources.tables import table_path

#: Labelled texts that vote, and that the directions are found from: those with the smallest hashes of their ids.
MAX_VOTERS = 4096
DIRECTIONS = 32
NEIGHBOURS = 15
#: Power of the cosine that weights a vote.
SHARPNESS = 8
THRESHOLD = 0.7

_CLASSES = 9
_STYLES = _CLASSES**3 + 1
#: Terms that all words share.
WORD_TERMS = 1024
TERMS = _STYLES + WORD_TERMS


def _class_table() -> np.ndarray:
    """Class of each byte: 0 small letters and letters beyond ASCII, then capitals, digits, space, line break,
    full stop and comma, exclamation and question mark, symbols rare in prose, other marks."""
    table = np.zeros(256, np.int64)
    table[33:128] = 8
    table[[*range(97, 123)]] = 0
    for k, members in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,", b"!?", b"#*$%&|<>"], 1):
        table[list(members)] = k
    return table


_TABLE = _class_table()


def text_terms(texts: pa.Array) -> np.ndarray:
    """Share of every term in each text, under a square root: character classes, words that repeat the one before, and hashed words."""
    words = Words(texts, lower=False)
    n = len(texts)
    letters = (words.data & 0xC0) != 0x80  # the first byte of each character
    kinds = _TABLE[words.data[letters]]
    sizes = words.per_text(letters)
    owner = np.repeat(np.arange(n), sizes)
    inside = owner[2:] == owner[:-2] if len(owner) > 2 else np.empty(0, bool)
    codes = (kinds[:-2] * _CLASSES + kinds[1:-1]) * _CLASSES + kinds[2:] if len(owner) > 2 else np.empty(0, np.int64)
    counts = np.bincount((owner[: len(codes)] * _STYLES + codes)[inside], minlength=n * _STYLES).reshape(n, _STYLES).astype(np.float32)
    h, o = words.hashes, words.owner
    counts[:, -1] = 5 * np.bincount(o[1:][(h[1:] == h[:-1]) & (o[1:] == o[:-1])], minlength=n)
    said = np.bincount(o * WORD_TERMS + (h % np.uint64(WORD_TERMS)).astype(np.int64), minlength=n * WORD_TERMS).reshape(n, WORD_TERMS)
    counts = np.concatenate([counts, said.astype(np.float32)], axis=1)
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None])


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every term over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            for begin, end in slices(batch.column(0)):
                found[:-1] += (text_terms(batch.column(0).slice(begin, end - begin)) > 0).sum(0)
            found[-1] += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1), pa.int32()), pa.array(found)], names=["term", "n"])

    summed = docs.select("text").mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(TERMS + 1)
    out[summed.column("term").to_numpy()] = summed.column("n").to_numpy()
    return np.log((1 + out[-1]) / (1 + out[:-1])) + 1


class Voters:
    """Labelled texts as unit vectors in the space of the main directions."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, weights: np.ndarray):
        self.weights, self.labels = weights.astype(np.float32), labels.astype(np.float32)
        terms = np.concatenate([text_terms(texts.slice(b, e - b)) for b, e in slices(texts)] or [np.zeros((0, TERMS), np.float32)])
        terms = terms * self.weights
        self.directions = np.linalg.svd(terms, full_matrices=False)[2][:DIRECTIONS].T if len(terms) else np.zeros((TERMS, 1), np.float32)
        self.vectors = self._unit(terms @ self.directions)

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Share of the nearest voters' weight that has label 1; the share of all voters where nothing is near."""
        usual = float(self.labels.mean()) if len(self.labels) else 0.5
        vectors = self._unit((text_terms(texts) * self.weights) @ self.directions)
        out = np.full(len(texts), usual)
        k = min(NEIGHBOURS, len(self.labels))
        for begin in range(0, len(texts) if k else 0, 512):
            near = vectors[begin : begin + 512] @ self.vectors.T
            top = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, top, 1), 0).astype(float) ** SHARPNESS
            total = weight.sum(1)
            votes = (weight * self.labels[top]).sum(1)
            out[begin : begin + 512] = np.where(total > 0, votes / np.maximum(total, 1e-300), usual)
        return np.clip(out, 0, 1)


def fit_voters(docs: DataFrame, labels: DataFrame) -> Voters:
    """Learn from ``labels (doc_id, label)``, at most ``MAX_VOTERS`` of them."""
    chosen = labels.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_VOTERS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(MAX_VOTERS).toArrow()
    texts = rows.column("text").combine_chunks()
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    return Voters(texts, rows.column("label").to_numpy(), term_weights(docs))


def score_texts(docs: DataFrame, voters: Voters) -> DataFrame:
    """``(doc_id, score)`` of every row.  A null text counts as empty, and an empty one gets the voters' mean label."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shared.value.scores(part.column(1)))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, by id, never teaches the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model of the labelled documents that aren't held out."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    voters = fit_voters(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))
    return score_texts(docs, voters).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
