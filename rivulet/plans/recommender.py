"""Recommender jobs and evaluation reports over logged page views.

The stand-in evaluation reports score each (session, page) pair by the mean
rating of the other pairs of the same page, a baseline that needs no model and
has an exact SQL statement, so the evaluation stages can be checked alone.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import recommend as R
from rivulet.session import run_dir
from rivulet.sources.tables import read_table

log = logging.getLogger(__name__)


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.interaction_counts(read_table(spark, tables_dir, "page_views"), ordered=False)


def run_interaction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.interaction_counts(read_table(spark, tables_dir, "page_views"))


def run_index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.index_labels(_ratings(spark, tables_dir))


def run_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.train_test_split(_ratings(spark, tables_dir)).select("session_id", "url", "rating", "side")


def _baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.item_mean_predictions(_ratings(spark, tables_dir))


def run_prediction_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.prediction_rmse(_baseline(spark, tables_dir))


def run_prediction_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.prediction_residuals(_baseline(spark, tables_dir))


def run_rmse_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rmse_coverage(R.prediction_residuals(_baseline(spark, tables_dir)))


_BASELINE_CTE = """
r AS (SELECT session.session_id AS session_id, page.site || page.url AS url, count(*) AS rating
      FROM page_views WHERE session.session_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT url, sum(rating) AS s, count(*) AS c FROM r GROUP BY url),
p AS (SELECT r.session_id, r.url, r.rating, CAST(s.s - r.rating AS DOUBLE) / (s.c - 1) AS prediction
      FROM r JOIN s ON r.url = s.url WHERE s.c > 1),
m AS (SELECT sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse FROM p)
"""

PREDICTION_RMSE_SQL = f"WITH {_BASELINE_CTE} SELECT rmse FROM m"

PREDICTION_RESIDUALS_SQL = f"""WITH {_BASELINE_CTE}
SELECT p.session_id, p.url, p.rating, p.prediction, p.rating - p.prediction AS residual_error,
       CASE WHEN m.rmse <> 0 THEN (p.rating - p.prediction) / m.rmse END AS within_rmse
FROM p, m
"""

RMSE_COVERAGE_SQL = f"""WITH {_BASELINE_CTE},
w AS (SELECT (p.rating - p.prediction) / nullif(m.rmse, 0) AS w FROM p, m)
SELECT CASE WHEN count(*) > 0 AND count(w) = count(*) THEN 100.0 * count(*) FILTER (WHERE abs(w) < 1) / count(*) END AS pct_within_1,
       CASE WHEN count(*) > 0 AND count(w) = count(*) THEN 100.0 * count(*) FILTER (WHERE abs(w) < 2) / count(*) END AS pct_within_2
FROM w
"""


def clickstream_recommendation_job(
    spark: SparkSession, page_views: DataFrame, output: str, params: R.AlsParams = R.AlsParams()
) -> DataFrame:
    """Train on four fifths of the visit counts, score the held-out fifth, write and report.

    The scored rows are written once and read back, so evaluation and callers
    never refit or rescore the model.
    """
    ratings = R.interaction_counts(page_views, ordered=False)
    rec = R.collaborative_filtering(ratings, params)
    rec.predictions.write.mode("errorifexists").parquet(output)
    scored = spark.read.parquet(output)
    rmse = R.prediction_rmse(scored).first()["rmse"]
    cov = R.rmse_coverage(R.prediction_residuals(scored)).first()
    log.warning(
        "collaborative filtering: rmse=%s within 1 rmse=%s%% within 2 rmse=%s%%",
        rmse, cov["pct_within_1"], cov["pct_within_2"],
    )
    # the evaluation, one row beside the scored rows
    spark.createDataFrame(
        [(rmse, cov["pct_within_1"], cov["pct_within_2"])], "rmse double, pct_within_1 double, pct_within_2 double"
    ).write.mode("errorifexists").parquet(output.rstrip("/") + "_evaluation")
    return scored


def run_clickstream_recommendation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "clickstream_recommendation") + "/scored"
    return clickstream_recommendation_job(spark, read_table(spark, tables_dir, "page_views"), out)


def run_recommender_tuning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare nine settings of the recommender and keep the best model."""
    folder = run_dir(spark, "recommender")
    return R.tune_recommender(_ratings(spark, tables_dir), folder, ranks=[5, 10, 20], reg_params=[0.01, 0.1, 1.0])


def run_collaborative_filtering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommender step alone: scored held-out pairs with indexes and labels."""
    return R.collaborative_filtering(_ratings(spark, tables_dir)).predictions


def run_recommend_top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.recommend_top_urls(_ratings(spark, tables_dir))
