"""Collaborative filtering on session-page visit counts, and its evaluation stages.

The stages are separate table operations so each can be checked alone:

* :func:`interaction_counts`: visits per (session, page) are the ratings;
* :func:`index_labels` / :func:`restore_labels`: frequency-ordered label indexes;
* :func:`train_test_split`: deterministic, exact held-out fraction;
* :func:`collaborative_filtering`: ALS fitted on the training side, scoring the
  held-out side (NaN for sessions or pages unseen in training);
* :func:`tune_recommender`: choice of settings, and a saved model for later scoring;
* :func:`drop_unscored`, :func:`prediction_rmse`, :func:`prediction_residuals`,
  :func:`rmse_coverage`: evaluation.

ALS itself is Spark MLlib's blocked implementation; everything else is joins and
aggregations, so no label dictionary or rating matrix passes through the driver.
"""

from __future__ import annotations

import itertools
import logging
import math
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.inner_products import largest_products
from rivulet.operators.joins import join_frequent
from rivulet.operators.ranking import frequency_indexes, hash_split
from rivulet.session import checkpoint_root

log = logging.getLogger(__name__)

USER, ITEM, RATING = "session_id", "url", "rating"
#: Sessions or pages that a model can tell apart.
MAX_IDS = 2**31 - 1
#: Blocks of session factors for one block of page factors.  In every iteration a session's factors are sent to each
#: block that holds one of its pages, while the few pages are quickly solved.  The model doesn't depend on it.
SESSION_BLOCKS_PER_PAGE_BLOCK = 6
PREDICTION_COLUMNS = [
    "session_id", "url", "rating", "url_indexed", "session_id_indexed", "rating_indexed", "prediction",
    "url_unindexed", "session_id_unindexed", "rating_unindexed",
]


@dataclass(frozen=True)
class AlsParams:
    rank: int = 10
    max_iter: int = 5
    reg_param: float = 0.01
    seed: int = 25
    implicit_prefs: bool = False
    # blocks of session factors; None sizes them to the cluster (ALS runs one task per block)
    blocks: int | None = None


def page_url() -> Column:
    """Page identity: site followed directly by path."""
    return F.concat(F.col("page.site"), F.col("page.url"))


def interaction_counts(page_views: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Visits per (session, page): the ratings.  Rows with a null session are skipped.

    ``ordered`` adds the presentation order (session ascending, count descending);
    inside the recommender it is left out, since ALS does not need it.
    """
    out = (
        page_views.select(F.col("session.session_id").alias(USER), page_url().alias(ITEM))
        .where(F.col(USER).isNotNull())
        .groupBy(USER, ITEM)
        .agg(F.count(F.lit(1)).alias(RATING))
    )
    return out.orderBy(F.col(USER).asc(), F.col(RATING).desc()) if ordered else out


INTERACTION_COUNTS_SQL = """
SELECT session.session_id AS session_id, page.site || page.url AS url, count(*) AS rating
FROM page_views WHERE session.session_id IS NOT NULL GROUP BY 1, 2
"""


def label_dictionaries(ratings: DataFrame, columns=(ITEM, USER, RATING)) -> dict[str, DataFrame]:
    """One ``(label, <col>_indexed, rows)`` dictionary per column; labels are the column's text.

    All dictionaries come from one shared sort (see ``frequency_indexes``).
    """
    both = frequency_indexes(ratings, list(columns))
    return {
        c: both.where(F.col("column") == c).select(F.col("value").alias(c), F.col("index").alias(f"{c}_indexed"), "rows")
        for c in columns
    }


def index_labels(ratings: DataFrame, dictionaries: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add ``<col>_indexed`` for url, session_id and rating (as text), most frequent first."""
    dictionaries = dictionaries or label_dictionaries(ratings)
    out = ratings
    for c, d in dictionaries.items():
        key = f"_{c}_text"
        # one page may have a tenth of all pairs, and most ratings are 1
        out = join_frequent(out.withColumn(key, F.col(c).cast("string")), d.withColumnRenamed(c, key), key, "rows", "left").drop(key, "rows")
    return out.select(*ratings.columns, *[f"{c}_indexed" for c in dictionaries])


def _dense_ids(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    d = frequency_indexes(ratings, [USER, ITEM])
    users = d.where(F.col("column") == USER).select(F.col("value").alias(USER), F.col("index").alias("uid"), "rows")
    items = d.where(F.col("column") == ITEM).select(F.col("value").alias(ITEM), F.col("index").alias("iid"), "rows")
    _check_ids(users, USER)
    _check_ids(items, ITEM)
    return users, items


def _check_ids(dictionary: DataFrame, column: str) -> None:
    """ALS numbers both sides with 32 bits."""
    if (n := dictionary.count()) > MAX_IDS:
        raise ValueError(f"{n} different values of {column}; the model takes {MAX_IDS} at most")


def _with_ids(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """``(uid, iid, rating)``; a popular page's ratings stay where they are."""
    numbered = join_frequent(join_frequent(ratings, users.select(USER, "uid", "rows"), USER, "rows").drop("rows"), items.select(ITEM, "iid", "rows"), ITEM, "rows")
    return numbered.select(F.col("uid").cast("int").alias("uid"), F.col("iid").cast("int").alias("iid"), RATING)


INDEX_LABELS_SQL = """
WITH r AS (SELECT session.session_id AS session_id, page.site || page.url AS url, count(*) AS rating
           FROM page_views WHERE session.session_id IS NOT NULL GROUP BY 1, 2),
u AS (SELECT url AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, encode(url)) - 1 AS DOUBLE) AS i FROM r GROUP BY url),
s AS (SELECT session_id AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, encode(session_id)) - 1 AS DOUBLE) AS i FROM r GROUP BY session_id),
g AS (SELECT CAST(rating AS VARCHAR) AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, encode(CAST(rating AS VARCHAR))) - 1 AS DOUBLE) AS i
      FROM r GROUP BY rating)
SELECT r.session_id, r.url, r.rating, u.i AS url_indexed, s.i AS session_id_indexed, g.i AS rating_indexed
FROM r JOIN u ON u.v = r.url JOIN s ON s.v = r.session_id JOIN g ON g.v = CAST(r.rating AS VARCHAR)
"""


def restore_labels(df: DataFrame, dictionary: DataFrame, column: str) -> DataFrame:
    """Map ``<column>_indexed`` back to its label text as ``<column>_unindexed``."""
    d = dictionary.select(F.col(f"{column}_indexed"), F.col(column).alias(f"{column}_unindexed"))
    return df.join(d, f"{column}_indexed", "left")


def train_test_split(ratings: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Add ``side``: 'test' for an exact, hash-chosen ``test_fraction`` of pairs, else 'train'."""
    return hash_split(ratings, [USER, ITEM], test_fraction, "side", "test", "train")


# --- evaluation ---------------------------------------------------------------

def item_mean_predictions(ratings: DataFrame) -> DataFrame:
    """Baseline scores: the mean rating of the *other* pairs of the same page (NaN if none).

    Per-page sums are aggregated first and joined back, so a very popular page is
    one row on the small side of the join rather than a hot window partition.
    """
    stats = ratings.groupBy(ITEM).agg(F.sum(RATING).alias("_s"), F.count(F.lit(1)).alias("_c"))
    pred = F.when(
        F.col("_c") > 1, (F.col("_s") - F.col(RATING)).cast("double") / (F.col("_c") - 1)
    ).otherwise(F.lit(float("nan")))
    return ratings.join(stats, ITEM, "inner").select(USER, ITEM, RATING, pred.alias("prediction"))


def drop_unscored(predictions: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column (cold starts, before evaluation)."""
    return predictions.na.drop()


def _scored(predictions: DataFrame) -> DataFrame:
    p = F.col("prediction")
    return predictions.where(p.isNotNull() & ~F.isnan(p))


def prediction_rmse(predictions: DataFrame) -> DataFrame:
    """One row: RMSE of prediction against rating over rows with a usable prediction."""
    err = F.col(RATING) - F.col("prediction")
    return _scored(predictions).agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def prediction_residuals(predictions: DataFrame) -> DataFrame:
    """Signed residuals and their ratio to the overall RMSE (null when RMSE is 0)."""
    scored = _scored(predictions)
    rmse = prediction_rmse(predictions).scalar()
    resid = (F.col(RATING) - F.col("prediction")).cast("double")
    return scored.select(
        USER,
        ITEM,
        RATING,
        F.col("prediction").cast("double").alias("prediction"),
        resid.alias("residual_error"),
        F.when(rmse != 0, resid / rmse).alias("within_rmse"),
    )


def rmse_coverage(residuals: DataFrame) -> DataFrame:
    """Percent of rows with ``|within_rmse|`` strictly below 1, and below 2."""
    w = F.abs(F.col("within_rmse"))
    n = F.count(F.lit(1))
    ok = F.count(F.col("within_rmse")) == n
    return residuals.agg(
        F.when(ok & (n > 0), F.count_if(w < 1) * 100.0 / n).alias("pct_within_1"),
        F.when(ok & (n > 0), F.count_if(w < 2) * 100.0 / n).alias("pct_within_2"),
    )


# --- model --------------------------------------------------------------------

def _als(params: AlsParams, user_col: str, item_col: str, parallelism: int = 10) -> ALS:
    blocks = params.blocks or max(10, parallelism)
    return ALS(
        numUserBlocks=blocks,
        numItemBlocks=math.ceil(blocks / SESSION_BLOCKS_PER_PAGE_BLOCK),
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        seed=params.seed,
        implicitPrefs=params.implicit_prefs,
        userCol=user_col,
        itemCol=item_col,
        ratingCol=RATING,
        coldStartStrategy="nan",
    )


@dataclass
class Recommendation:
    """Scored held-out pairs, with the model and the evaluation over them."""

    predictions: DataFrame
    model: ALSModel

    def rmse(self) -> float | None:
        return prediction_rmse(self.predictions).first()["rmse"]

    def coverage(self) -> tuple[float | None, float | None]:
        r = rmse_coverage(prediction_residuals(self.predictions)).first()
        return r["pct_within_1"], r["pct_within_2"]


def collaborative_filtering(
    ratings: DataFrame, params: AlsParams = AlsParams(), test_fraction: float = 0.2
) -> Recommendation:
    """Fit ALS on the training side of the ratings and score the held-out side.

    Indexes are fitted on all pairs before the split; pairs with a null page are
    not rated.  Returns held-out rows with indexes, prediction (NaN for unseen
    sessions or pages) and restored labels.
    """
    # reused by the dictionaries, the split, training and scoring: computed once
    checkpoint_root(ratings.sparkSession)
    ratings = ratings.where(F.col(USER).isNotNull() & F.col(ITEM).isNotNull()).checkpoint()
    dictionaries = label_dictionaries(ratings)
    for column in (USER, ITEM):
        _check_ids(dictionaries[column], column)
    indexed = index_labels(train_test_split(ratings, test_fraction), dictionaries)
    train = indexed.where(F.col("side") == "train").drop("side")
    test = indexed.where(F.col("side") == "test").drop("side")
    cores = ratings.sparkSession.sparkContext.defaultParallelism
    model = _als(params, "session_id_indexed", "url_indexed", cores).fit(train)
    scored = model.transform(test)
    # each dictionary is a bijection, so the label an index stands for is the
    # value it was built from; no join back to the dictionary is needed
    out = scored.select(
        USER,
        ITEM,
        RATING,
        F.col("url_indexed").cast("double").alias("url_indexed"),
        F.col("session_id_indexed").cast("double").alias("session_id_indexed"),
        F.col("rating_indexed").cast("double").alias("rating_indexed"),
        F.col("prediction").cast("float").alias("prediction"),
        F.col(ITEM).alias("url_unindexed"),
        F.col(USER).alias("session_id_unindexed"),
        F.col(RATING).cast("string").alias("rating_unindexed"),
    )
    return Recommendation(out, model)


def recommend_top_urls(ratings: DataFrame, k: int = 10, params: AlsParams = AlsParams()) -> DataFrame:
    """Top ``k`` unvisited pages per session by the model's predicted rating, ties by the pages' popularity.

    The prediction is an inner product, so most pages are ruled out by bounds and never
    scored.  A session carries the numbers of the pages that it visited.
    """
    spark = ratings.sparkSession
    ratings = ratings.where(F.col(USER).isNotNull() & F.col(ITEM).isNotNull())
    users, items = _dense_ids(ratings)
    checkpoint_root(spark)
    r = _with_ids(ratings, users, items).checkpoint()
    if r.isEmpty():
        return spark.createDataFrame([], f"{USER} string, rank int, {ITEM} string, score float")
    model = _als(params, "uid", "iid", spark.sparkContext.defaultParallelism).fit(r)
    visited = r.groupBy("uid").agg(F.collect_list("iid").alias("skip"))
    sessions = (
        users.select(F.col("uid").cast("int").alias("uid"), F.col(USER).alias("key")).join(visited, "uid")
        .join(model.userFactors.select(F.col("id").alias("uid"), F.col("features").alias("vector")), "uid")
    )
    best = largest_products(sessions, model.itemFactors.select("id", F.col("features").alias("vector")), k)
    top = best.select(F.col("key").alias(USER), F.posexplode(F.arrays_zip("ids", "scores")).alias("at", "page")).select(
        USER, (F.col("at") + 1).alias("rank"), F.col("page.ids").alias("iid"), F.col("page.scores").cast("float").alias("score")).checkpoint()
    # a few pages are recommended to most sessions
    names = top.groupBy("iid").agg(F.count(F.lit(1)).alias("times")).join(items.select(F.col("iid").cast("bigint").alias("iid"), ITEM), "iid")
    return join_frequent(top, names, "iid", "times").select(USER, "rank", ITEM, "score")


# --- choice of settings ---------------------------------------------------------

@dataclass
class SavedRecommender:
    """A model on disk with the numbers of its sessions and pages."""

    folder: str

    def save(self, model: ALSModel, users: DataFrame, items: DataFrame) -> None:
        users.select(USER, "uid").write.parquet(f"{self.folder}/{USER}")
        items.select(ITEM, "iid").write.parquet(f"{self.folder}/{ITEM}")
        model.write().save(f"{self.folder}/model")

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows of sessions and pages; pairs of unknown ones are left out."""
        spark = pairs.sparkSession
        users, items = (spark.read.parquet(f"{self.folder}/{c}") for c in (USER, ITEM))
        known = pairs.join(users.withColumn("uid", F.col("uid").cast("int")), USER).join(items.withColumn("iid", F.col("iid").cast("int")), ITEM)
        return ALSModel.load(f"{self.folder}/model").transform(known).drop("uid", "iid")


def tune_recommender(ratings: DataFrame, folder: str, ranks: list[int], reg_params: list[float], test_fraction: float = 0.2) -> DataFrame:
    """Compare settings by their error on one held-out set of pairs, and save the best model, fitted on all pairs, in ``folder``.

    Returns one row per combination: ``rank, regularization, scored_pairs, rmse, chosen``.
    Pairs whose session or page is in no training pair can't be scored and don't count.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    ratings = ratings.where(F.col(USER).isNotNull() & F.col(ITEM).isNotNull()).checkpoint()
    users, items = _dense_ids(ratings)
    numbered = _with_ids(ratings, users, items).checkpoint()
    split = hash_split(numbered, ["uid", "iid"], test_fraction).checkpoint()
    train = split.where("side = 'train'")
    test = split.where("side = 'test'").join(train.select("uid").distinct(), "uid", "left_semi").join(train.select("iid").distinct(), "iid", "left_semi").checkpoint()
    pairs, cores = test.count(), spark.sparkContext.defaultParallelism

    def settings(rank: int, reg: float) -> AlsParams:
        return AlsParams(rank=rank, reg_param=reg)

    found = []
    for rank, reg in itertools.product(sorted(ranks), sorted(reg_params)):
        error = None
        if pairs:
            error = prediction_rmse(_als(settings(rank, reg), "uid", "iid", cores).fit(train).transform(test)).first()["rmse"]
        found.append((rank, reg, error))
    best = min(found, key=lambda x: (math.inf if x[2] is None else x[2], x[0], x[1]))
    if not numbered.isEmpty():
        SavedRecommender(folder).save(_als(settings(*best[:2]), "uid", "iid", cores).fit(numbered), users, items)
    return spark.createDataFrame([(rank, float(reg), pairs, error, (rank, reg) == best[:2]) for rank, reg, error in found],
                                 "rank int, regularization double, scored_pairs bigint, rmse double, chosen boolean")
