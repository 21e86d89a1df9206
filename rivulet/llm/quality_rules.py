"""Quality rules: fixed checks on word statistics, then robust outliers per language and source.

Every text is reduced to a few counts in one scan.  Fixed checks reject texts that
are nearly empty or mostly repeat themselves.  The others are judged among their
peers: a minimum-covariance-determinant estimate (the mean and covariance of the
half of a group's texts that lies most densely) describes what is usual for a
language and source, and texts too far from it by Mahalanobis distance go.  The
estimate ignores up to half of a group being junk, which a plain mean would not.
Estimates of small groups lean on those of their language, and these on that of all
texts, by weights that change smoothly with the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from rivulet.llm.staging import staged
from rivulet.llm.words import Words, mix, slices
from rivulet.sources.tables import table_path

#: Characters that prose rarely holds.
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echoes", "n_upper", "n_marks"]
#: Least standard deviation of each feature: many are all but constant in clean text.
FLOORS = [0.06, 0.06, 0.06, 0.06, 0.06]
#: Words of average text that each text is judged with, so that short ones don't stand out by chance.
PRIOR_WORDS = 40
#: Squared distance beyond which a text is an outlier; a normal sample of five features passes it once in 10**9.
CUTOFF = 50.0
#: A group of so many texts weighs as much in its estimate as the wider group does; larger ones weigh more.
PRIOR_PEERS = 50
#: Standard deviation of each feature before any text is seen, with the weight of as many texts.
PRIOR_SPREAD = 0.2
STEPS = 6
#: Quartiles of all features at which the search for the densest half starts.
STARTS = [0, 1, 2]
#: Covariance of a normal sample of five features over that of its densest half.
CONSISTENCY = 2.5
#: Distance classes per power of e: how finely the densest half is cut out.
FINENESS = 40


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text."""
    w = Words(texts, lower=False)
    n = len(w.edges) - 1
    flag = np.zeros(256, bool)
    flag[list(SYMBOLS)] = True
    marks = np.zeros(256, bool)
    marks[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
    at, window = w.windows(list(range(WINDOW)))
    repeated = at[_seen(mix(window + w.owner[at].astype(np.uint64)), first=True)]
    steps = np.zeros(len(w.hashes) + 1, np.int64)
    np.add.at(steps, repeated, 1)
    np.add.at(steps, repeated + WINDOW, -1)
    covered = np.cumsum(steps)[:-1] > 0

    breaks = np.flatnonzero(w.data == 10)
    starts = np.unique(np.concatenate([w.edges[:-1], breaks + 1]))
    starts = starts[starts < len(w.data)]
    ends = np.minimum(np.append(breaks, len(w.data))[np.searchsorted(breaks, starts)],
                      w.edges[np.searchsorted(w.edges, starts, "right")])
    worded = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    starts, ends = starts[worded], ends[worded]
    owner = np.searchsorted(w.edges, starts, "right") - 1
    again = _seen(mix(w.spans(starts, ends) + owner.astype(np.uint64)), first=False)
    return {
        "n_words": np.diff(w.bounds),
        "word_chars": w.per_text(w.inside & ((w.data & 0xC0) != 0x80)),
        "n_symbols": w.per_text(flag[w.data]),
        "n_dup_lines": np.bincount(owner[again], minlength=n),
        "n_repeat_words": np.bincount(w.owner[covered], minlength=n),
        "n_echoes": np.bincount(w.owner[1:][(w.hashes[1:] == w.hashes[:-1]) & (w.owner[1:] == w.owner[:-1])], minlength=n),
        "n_upper": w.per_text((w.data >= 65) & (w.data <= 90)),
        "n_marks": w.per_text(marks[w.data]),
    }


def _seen(keys: np.ndarray, first: bool) -> np.ndarray:
    """Which keys occur earlier too; with ``first``, or later."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    if first:
        out[order[:-1][same]] = True
    return out


def word_statistics(rows: DataFrame) -> DataFrame:
    """Replace the column ``text`` by the counts of every text; a null text counts as empty."""
    kept = [f for f in rows.schema.fields if f.name != "text"]
    names = [*(f.name for f in kept), *COUNTS]
    schema = StructType([*kept, *(StructField(c, LongType()) for c in COUNTS)])
    ordered = rows.select(*(F.col(f"`{f.name}`") for f in kept), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(len(kept))):
                part = batch.slice(begin, end - begin)
                counts = text_counts(part.column(len(kept)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(counts[c], pa.int64()) for c in COUNTS)], names=names)

    return ordered.mapInArrow(count, schema)


def peers() -> Column:
    """Keys of the groups a text is judged in, the narrowest first.  Null is a language or source like any other."""
    levels = [["lang", "source"], ["lang"], []]
    return F.array(*[F.to_json(F.struct(F.lit(len(on)).alias("level"), *on)) for on in levels])


def features() -> list[Column]:
    """Transformed statistics, each near normal and of like spread for texts of any length."""
    n = F.col("n_words") + F.lit(PRIOR_WORDS)
    shares = ["n_symbols", "n_echoes", "n_upper", "n_marks"]
    return [F.log((F.col("word_chars") + F.lit(5.0 * PRIOR_WORDS)) / n), *[F.sqrt(F.col(c) / n) for c in shares]]


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _distance(x: str, fit: str) -> Column:
    """Squared Mahalanobis distance of each ``x``; null where there is no estimate."""
    size = len(FLOORS)
    off = [F.col(x)[i] - F.col(f"{fit}.mean")[i] for i in range(size)]
    inverse = F.col(f"{fit}.inverse")
    terms = [off[i] * off[j] * inverse[i * size + j] * (1 if i == j else 2) for i in range(size) for j in range(i, size)]
    return reduce(Column.__add__, terms)


def _matrices(covariances: pa.Array) -> np.ndarray:
    size = len(FLOORS)
    return covariances.flatten().to_numpy().reshape(-1, size, size) + np.diag(np.square(FLOORS))


@F.arrow_udf(ArrayType(DoubleType()))
def _inverse(covariances: pa.Array) -> pa.Array:
    return pa.array(list(np.linalg.inv(_matrices(covariances)).reshape(-1, len(FLOORS) ** 2)), pa.list_(pa.float64()))


@F.arrow_udf(DoubleType())
def _log_determinant(covariances: pa.Array) -> pa.Array:
    return pa.array(np.linalg.slogdet(_matrices(covariances))[1], pa.float64())


def densest_halves(statistics: DataFrame) -> DataFrame:
    """``(peer, level, wider, n, mean, covariance)`` of the densest half of every group's texts.

    The search starts from three quartiles.  Each step ranks a group's texts by distance
    from the last estimate and estimates anew from the nearer half; of the three results
    the one with the smallest determinant stays.  Rows are summed by group and distance
    class before any shuffle, so a group of any size costs a task few rows; each step's
    small result is written to the shared folder, which also cuts its lineage.
    """
    size = range(len(FLOORS))
    points = (
        statistics.where(~base_failed())
        .select(F.posexplode("peers").alias("level", "peer"), "peers", F.array(*features()).alias("x"))
        .select("peer", "level", F.get("peers", F.col("level") + 1).alias("wider"), "x")
    )
    xs = [F.col("x")[i] for i in size]
    quartiles = points.groupBy("peer", "level", "wider").agg(
        F.count(F.lit(1)).alias("n"), *[F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(f"q{i}") for i, x in enumerate(xs)]
    ).withColumn("start", F.explode(F.array(*map(F.lit, STARTS))))
    group = ["peer", "level", "wider", "n"]
    spread = [((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35) for i in size]
    covariance = F.array(*[spread[i] * spread[i] if i == j else F.lit(0.0) for i in size for j in size])
    fits = quartiles.select(*group, "start", F.array(*[F.col(f"q{i}")[F.col("start")] for i in size]).alias("mean"), covariance.alias("covariance"))

    pairs = [(i, j) for i in size for j in size if i <= j]
    sums = [f"s{i}" for i in size] + [f"s{i}_{j}" for i, j in pairs]
    products = [*xs, *[xs[i] * xs[j] for i, j in pairs]]
    for step in range(STEPS):
        last = staged(fits.select(*group, "start", F.struct("mean", _inverse("covariance").alias("inverse")).alias("fit")), f"peers-{step}")
        near = F.floor(F.lit(FINENESS) * F.log(_distance("x", "fit") + F.lit(1e-3)))
        classes = points.select("peer", "x").join(last, "peer").groupBy(*group, "start", near.alias("near")).agg(
            F.count(F.lit(1)).alias("rows"), *[F.sum(p).alias(s) for p, s in zip(products, sums)])
        before = F.sum("rows").over(Window.partitionBy("peer", "start").orderBy("near")) - F.col("rows")
        half = classes.withColumn("before", before).where(F.col("before") * 2 < F.col("n")).groupBy(*group, "start").agg(
            F.sum("rows").alias("rows"), *[F.sum(s).alias(s) for s in sums])
        mean = [F.col(f"s{i}") / F.col("rows") for i in size]
        covariance = [(F.col(f"s{min(i, j)}_{max(i, j)}") / F.col("rows") - mean[i] * mean[j]) * CONSISTENCY for i in size for j in size]
        fits = half.select(*group, "start", F.array(*mean).alias("mean"), F.array(*covariance).alias("covariance"))
    found = fits.withColumn("volume", _log_determinant("covariance"))
    best = F.min(F.struct("volume", "start", "mean", "covariance")).alias("best")
    return staged(found.groupBy(*group).agg(best).select(*group, "best.mean", "best.covariance"), "halves")


def fit_peers(statistics: DataFrame) -> DataFrame:
    """``(peer, fit)``: mean and inverse covariance of what is usual in every group.

    Each group's estimate is blended with the one of the next wider group, by their numbers
    of texts; the widest is blended with ``PRIOR_SPREAD`` around its own mean.
    """
    size = range(len(FLOORS))
    halves = densest_halves(statistics)
    prior = F.array(*[F.lit(PRIOR_SPREAD**2 if i == j else 0.0) for i in size for j in size])
    levels: list[DataFrame] = []
    for level in (2, 1, 0):
        own = halves.where(F.col("level") == level)
        if levels:
            own = own.join(levels[-1].select(F.col("peer").alias("wider"), F.col("mean").alias("mean_"), F.col("covariance").alias("covariance_")), "wider")
        else:
            own = own.withColumns({"mean_": F.col("mean"), "covariance_": prior})
        share = F.col("n") / (F.col("n") + PRIOR_PEERS)
        off = [F.col("mean")[i] - F.col("mean_")[i] for i in size]
        mean = [F.col("mean_")[i] + share * off[i] for i in size]
        covariance = [
            share * F.col("covariance")[i * len(size) + j] + (1 - share) * (F.col("covariance_")[i * len(size) + j] + share * off[i] * off[j])
            for i in size for j in size]
        levels.append(own.select("peer", F.array(*mean).alias("mean"), F.array(*covariance).alias("covariance")))
    every = reduce(DataFrame.union, levels)
    return staged(every.select("peer", F.struct("mean", _inverse("covariance").alias("inverse")).alias("fit")), "peers")


def judge(statistics: DataFrame, fits: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` (null where no text passes the fixed checks) and ``kept``."""
    out = statistics
    for level in range(3):
        out = out.join(fits.select(F.col("peer").alias(f"peer{level}"), F.col("fit").alias(f"fit{level}")),
                       F.col("peers")[level] == F.col(f"peer{level}"), "left")
    out = out.withColumn("fit", F.coalesce("fit0", "fit1", "fit2"))
    return (
        out.withColumns({"base_failed": base_failed(), "x": F.array(*features())})
        .withColumn("distance", _distance("x", "fit"))
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True)))
        .drop("peers", "x", "fit", *[f"{c}{i}" for c in ("peer", "fit") for i in range(3)])
    )


def rate_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed``, ``distance`` and ``kept``.

    Null and empty texts have no words and fail; repeated rows are rated each; an
    empty table gives no rows; columns other than doc_id, text, lang and source are
    not read.
    """
    statistics = staged(word_statistics(docs.select("doc_id", "text", peers().alias("peers"))), "statistics")
    return judge(statistics, fit_peers(statistics))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    The texts are counted twice, once to learn what is usual and once to judge, which
    is cheaper than sending them through a shuffle.
    """
    fits = fit_peers(staged(word_statistics(docs.select("text", peers().alias("peers"))), "statistics"))
    rows = word_statistics(docs.select(F.struct("*").alias("row"), "text", peers().alias("peers")))
    return judge(rows, fits).where("kept").select("row.*")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate every document: word statistics, fixed checks and the verdict among its peers."""
    rated = rate_documents(spark.read.parquet(table_path(tables_dir, "documents")))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "distance")
