"""Score how toxic a text is, by boosted trees over a few dense features.

The features say how densely a text uses words that labelled toxic texts use more than
others, whether they stand near words that address the reader, and how the text is
written: capitals, marks, and symbols within words that disguise them.  The word list
is learned from the labels, by whole words and by beginnings of words, which carry over
to compounds and inflected forms in any language.  Scores are calibrated to be the
share of toxic texts among those with that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.staging import staged
from rivulet.llm.words import Words, mix, slices
from rivulet.sources.tables import table_path

#: Labelled texts that are learned from: those with the smallest hashes of their ids.
MAX_LESSONS = 20_000
#: Texts are learned from in folds, and each is described by a word list that other folds gave.
FOLDS = 4
#: Lengths in bytes of the word beginnings that the list may hold beside whole words.
BEGINNINGS = range(4, 9)
#: A text counts a term this often at most.
MOST_OFTEN = 4
#: Terms of the list, and how many standard errors each must be more frequent in toxic texts.
LIST_SIZE, CERTAINTY = 4096, 4.0
#: Log ratio of frequencies from which a word counts as a strong one.
STRONG = 2.5
#: Words on either side that count as near.
NEAR = 5
TREES, DEPTH, STEP = 30, 4, 0.2
THRESHOLD = 0.5

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself du dich dir dein deine deinen ihr euch euer eure tu toi te ton ta tes vous votre vos "
                 "tú ti tus usted ustedes vosotros").split()
_NOT_LETTERS = [c for c in range(128) if not chr(c).isalpha()]
_WHOLE = np.uint64(0xD6E8FEB86659FD93)


def _terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words, and the hashes of one of their terms: whole words first, then beginnings of each length."""
    yield np.arange(len(words.starts)), mix(words.hashes ^ _WHOLE)
    for size in BEGINNINGS:
        at = np.flatnonzero(words.ends - words.starts >= size)
        yield at, words.spans(words.starts[at], words.starts[at] + size)


class WordList:
    """Terms with their log ratios: one column for each fold's texts, and the last for all other texts."""

    def __init__(self, terms: np.ndarray, ratios: np.ndarray):
        order = np.argsort(terms)
        self.terms, self.ratios = terms[order], ratios[order].astype(np.float32)
        self.known = np.zeros(1 << 16, bool)
        self.known[self.terms & np.uint64(0xFFFF)] = True

    def weigh(self, words: Words, fold: np.ndarray) -> np.ndarray:
        """The highest ratio among the terms of each word, 0 if it has none."""
        out = np.zeros(len(words.starts), np.float32)
        for at, hashes in _terms(words) if len(self.terms) else ():
            maybe = np.flatnonzero(self.known[hashes & np.uint64(0xFFFF)])
            row = np.minimum(np.searchsorted(self.terms, hashes[maybe]), len(self.terms) - 1)
            hit = self.terms[row] == hashes[maybe]
            which = at[maybe[hit]]
            out[which] = np.maximum(out[which], self.ratios[row[hit], fold[words.owner[which]]])
        return out

    @cached_property
    def addressing(self) -> np.ndarray:
        return np.sort(Words(pa.array(SECOND_PERSON), blanks=_NOT_LETTERS).hashes)


def describe(texts: pa.Array, fold: np.ndarray, listed: WordList) -> np.ndarray:
    """One row of features per text."""
    words, n = Words(texts, blanks=_NOT_LETTERS), len(texts)
    owner, data = words.owner, words.data
    sizes = np.maximum(np.diff(words.bounds), 1)
    bytes_ = np.maximum(np.diff(words.edges), 1)

    def per_word(flags: np.ndarray) -> np.ndarray:
        return np.bincount(owner, flags, minlength=n) / sizes

    weight = listed.weigh(words, fold)
    strong = weight >= STRONG
    addressed = np.isin(words.hashes, listed.addressing)
    so_far = np.concatenate([[0], np.cumsum(addressed)])
    at = np.arange(len(owner))
    close = so_far[np.minimum(at + NEAR + 1, words.bounds[1:][owner])] > so_far[np.maximum(at - NEAR, words.bounds[:-1][owner])]
    highest = np.zeros(n)
    np.maximum.at(highest, owner, weight)

    capital = (data >= 65) & (data <= 90)
    capitals = np.concatenate([[0], np.cumsum(capital)])
    shouted = (words.ends - words.starts > 1) & (capitals[words.ends] - capitals[words.starts] == words.ends - words.starts)
    disguised = np.zeros(len(data), bool)
    mark = ~words.inside & ~np.isin(data, np.frombuffer(b" \t\n\r\x0b\x0c'-", np.uint8))
    disguised[1:-1] = mark[1:-1] & words.inside[:-2] & words.inside[2:]
    return np.stack([
        per_word(strong), per_word((weight > 0) & ~strong), per_word(weight), np.log1p(np.bincount(owner, strong, minlength=n)), highest,
        per_word(strong & close), per_word(addressed),
        words.per_text(capital) / bytes_, per_word(shouted),
        words.per_text(np.isin(data, np.frombuffer(b"!?", np.uint8))) / bytes_, words.per_text(mark) / bytes_,
        words.per_text(disguised) / sizes, np.log1p(np.diff(words.bounds)),
    ], 1).astype(np.float32)


def learn_words(lessons: DataFrame) -> WordList:
    """The word list from ``lessons (text, label, fold)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column(2).to_numpy() * 2 + batch.column(1).to_numpy()
            for begin, end in slices(batch.column(0)):
                words = Words(batch.column(0).slice(begin, end - begin), blanks=_NOT_LETTERS)
                found = [(words.owner[at], h) for at, h in _terms(words)]
                owner, term = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((term, owner))
                owner, term = owner[order], term[order]
                first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (term[1:] != term[:-1])])[: len(owner)])
                times = np.minimum(np.diff(np.append(first, len(owner))), MOST_OFTEN)
                yield pa.RecordBatch.from_arrays([pa.array(term[first].view(np.int64)), pa.array(group[begin:end][owner[first]]), pa.array(times)],
                                                 names=["term", "part", "n"])

    parts = range(2 * FOLDS)
    texts = {r.part: r.n for r in lessons.groupBy((F.col("fold") * 2 + F.col("label")).alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = lessons.select("text", F.col("label").cast("bigint"), F.col("fold").cast("bigint")).mapInArrow(count, "term bigint, part bigint, n bigint").groupBy("term").agg(
        *[F.sum(F.when(F.col("part") == p, F.col("n")).otherwise(0)).alias(f"n{p}") for p in parts])

    def compared(left_out: int) -> tuple[Column, Column]:
        """Log ratio of a term's frequency in toxic texts to that in others, and its standard error."""
        kept = [f for f in range(FOLDS) if f != left_out]
        a, b = (sum((F.col(f"n{2 * f + label}") for f in kept), F.lit(0.5)) for label in (1, 0))
        of_a, of_b = (1 + sum(texts.get(2 * f + label, 0) for f in kept) for label in (1, 0))
        return F.log(a / of_a) - F.log(b / of_b), F.sqrt(1 / a + 1 / b)

    ratios = []
    for f in range(FOLDS + 1):
        ratio, error = compared(f)
        ratios.append(F.when(ratio > CERTAINTY * error, ratio).otherwise(0.0).alias(f"r{f}"))
    ratio, error = compared(FOLDS)
    top = counts.select("term", *ratios, (ratio / error).alias("certainty")).where(F.greatest(*[f"r{f}" for f in range(FOLDS + 1)]) > 0).orderBy(
        F.desc("certainty"), "term").limit(LIST_SIZE).toArrow()
    return WordList(top.column("term").to_numpy().view(np.uint64), np.stack([top.column(f"r{f}").to_numpy() for f in range(FOLDS + 1)], 1))


def _described(texts: DataFrame, listed: WordList) -> DataFrame:
    """``features`` of ``texts (..., fold, text)`` in place of the text."""
    shared = texts.sparkSession.sparkContext.broadcast(listed)
    names = [*texts.columns[:-1], "features"]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields[:-1])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(len(names) - 1)):
                part = batch.slice(begin, end - begin)
                rows = describe(part.column(len(names) - 1), part.column(len(names) - 2).to_numpy(), shared.value)
                lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], names=names)

    return texts.mapInArrow(features, f"{kept}, features array<float>").withColumn("features", array_to_vector("features"))


class ToxicityModel:
    """A word list, boosted trees and their calibration; without both kinds of labels, their mean."""

    def __init__(self, usual: float, listed: WordList | None = None, trees: GBTClassificationModel | None = None, calibration: IsotonicRegressionModel | None = None):
        self.usual, self.listed, self.trees, self.calibration = usual, listed, trees, calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, score)`` of every row, from 0 to 1.

        A null text counts as empty, and an empty one is scored by its features like any
        other.  Repeated rows get equal scores, an empty table gives no rows, and other
        columns are ignored.
        """
        if self.listed is None:
            return docs.select("doc_id", F.lit(self.usual).alias("score"))
        described = _described(docs.select("doc_id", F.lit(FOLDS).alias("fold"), "text"), self.listed)
        return self.calibration.transform(_voted(self.trees, described)).select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def _voted(trees: GBTClassificationModel, described: DataFrame) -> DataFrame:
    return trees.transform(described).withColumn("vote", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels (doc_id, label)``, label 1 for toxic texts; rows with nulls teach nothing."""
    chosen = labels.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_LESSONS)
    lessons = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("label").cast("int").alias("label"), F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(FOLDS)).cast("int").alias("fold"), "text"), "lessons")
    known = lessons.agg(F.avg("label"), F.min(F.when(F.col("fold") > 0, F.col("label"))), F.max(F.when(F.col("fold") > 0, F.col("label"))), F.count(F.when(F.col("fold") == 0, 1))).first()
    if known[1] == known[2] or not known[3]:
        return ToxicityModel(0.5 if known[0] is None else known[0])
    listed = learn_words(lessons)
    described = staged(_described(lessons, listed), "described")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=1).fit(described.where("fold > 0"))
    calibration = IsotonicRegression(featuresCol="vote", labelCol="label", predictionCol="score").fit(
        _voted(trees, described.where("fold = 0")).select("vote", F.col("label").cast("double").alias("label")))
    return ToxicityModel(known[0], listed, trees, calibration)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by id, never teaches the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model of the labelled documents that aren't held out."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label")))
    return model.score(docs).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
