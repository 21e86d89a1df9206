import math

import pytest
from pyspark.sql import functions as F

from rivulet.operators import recommend as R
from rivulet.operators.joins import join_frequent
from rivulet.operators.ranking import dense_index, frequency_index, hash_split
from rivulet.plans import recommender as RP
from rivulet.session import run_dir
from tests.oracle import assert_same, duck


def test_interaction_counts_match_sql_and_are_ordered(spark, tables):
    df = RP.run_interaction_counts(spark, tables)
    assert_same(df, tables, R.INTERACTION_COUNTS_SQL)
    rows = df.collect()
    keys = [(r.session_id, -r.rating) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1]))


def test_index_labels_match_sql(spark, tables):
    assert_same(RP.run_index_labels(spark, tables), tables, R.INDEX_LABELS_SQL)


def test_frequency_index_ties_by_code_point(spark):
    # values from the index edge case: ties broken by text, '10' before '9'
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", "10", "9"]], "v string")
    got = {r.v: r.v_indexed for r in frequency_index(df, "v").collect()}
    assert got == {"c": 0.0, "10": 1.0, "9": 2.0, "a": 3.0, "b": 4.0}


def test_dense_index_is_a_permutation_across_many_partitions(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    got = dense_index(df, [F.col("k").asc()], "i").collect()
    assert sorted((r.k, r.i) for r in got) == [(i, i) for i in range(5000)]


@pytest.mark.parametrize("n", [1, 7, 100, 4999])
def test_hash_split_is_exact_and_stable(spark, n):
    df = spark.range(n).select(F.col("id").cast("string").alias("a"), F.lit("x").alias("b"))
    a = {(r.a, r.side) for r in hash_split(df, ["a", "b"], 0.2).collect()}
    b = {(r.a, r.side) for r in hash_split(df.repartition(5), ["a", "b"], 0.2).collect()}
    assert a == b
    assert sum(1 for _, s in a if s == "test") == round(0.2 * n)


def test_train_test_split_is_disjoint_and_complete(spark, tables):
    df = RP.run_train_test_split(spark, tables)
    n = duck(tables).execute(f"SELECT count(*) FROM ({R.INTERACTION_COUNTS_SQL})").fetchone()[0]
    rows = df.collect()
    assert len(rows) == n == len({(r.session_id, r.url) for r in rows})
    share = sum(r.side == "test" for r in rows) / n
    assert abs(share - 0.2) <= 0.01


@pytest.mark.parametrize(
    "run,sql",
    [(RP.run_prediction_rmse, RP.PREDICTION_RMSE_SQL), (RP.run_prediction_residuals, RP.PREDICTION_RESIDUALS_SQL),
     (RP.run_rmse_coverage, RP.RMSE_COVERAGE_SQL)],
)
def test_evaluation_stages_match_sql(spark, tables, run, sql):
    assert_same(run(spark, tables), tables, sql)


def test_drop_unscored_removes_null_and_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None)], "a int, prediction double")
    assert [r.a for r in R.drop_unscored(df).collect()] == [1]


def test_recommendation_job_scores_held_out_fifth(spark, tables):
    out = RP.run_clickstream_recommendation_job(spark, tables)
    assert out.columns == R.PREDICTION_COLUMNS
    rows = out.collect()
    split = {(r.session_id, r.url): r.side for r in RP.run_train_test_split(spark, tables).collect()}
    assert all(split[(r.session_id, r.url)] == "test" for r in rows)
    assert len(rows) == sum(1 for s in split.values() if s == "test")
    train = {k for k, s in split.items() if s == "train"}
    seen_s, seen_u = {k[0] for k in train}, {k[1] for k in train}
    for r in rows:
        known = r.session_id in seen_s and r.url in seen_u
        assert math.isnan(r.prediction) != known
        assert r.url_unindexed == r.url and r.session_id_unindexed == r.session_id
        assert r.rating_unindexed == str(r.rating)


def test_recommend_top_urls_excludes_visited(spark, data_root):
    d = f"{data_root}/sf0.001"
    recs = RP.run_recommend_top_urls(spark, d).collect()
    ratings = RP._ratings(spark, d).collect()
    visited = {(r.session_id, r.url) for r in ratings}
    urls = {r.url for r in ratings}
    by_session = {}
    for r in recs:
        assert (r.session_id, r.url) not in visited and math.isfinite(r.score)
        by_session.setdefault(r.session_id, []).append(r)
    sessions = {r.session_id for r in ratings}
    for s in sessions:
        n_cand = len(urls - {u for (x, u) in visited if x == s})
        got = sorted(by_session.get(s, []), key=lambda r: r.rank)
        assert [r.rank for r in got] == list(range(1, min(10, n_cand) + 1))
        assert len({r.url for r in got}) == len(got)
        assert all(a.score >= b.score for a, b in zip(got, got[1:]))


def test_nothing_is_recommended_without_ratings(spark):
    none = spark.createDataFrame([("a", None, 1)], "session_id string, url string, rating bigint")
    assert R.recommend_top_urls(none).collect() == []


def test_restore_labels_maps_indexes_back_to_text(spark, tables):
    from rivulet.plans.operator_queries import run_restore_labels
    rows = run_restore_labels(spark, tables).collect()
    assert rows and all(r.session_id_unindexed == r.session_id for r in rows)
    assert len({r.session_id_indexed for r in rows}) == len({r.session_id for r in rows})


def test_frequent_keys_join_like_others(spark):
    rows = spark.createDataFrame([("a", i) for i in range(9)] + [("b", 1), ("c", 2), (None, 3)], "k string, v int")
    lookup = spark.createDataFrame([("a", 9, "A"), ("b", 1, "B"), ("z", 0, "Z")], "k string, n bigint, label string")
    for frequent in (1, 5, 100):
        for how in ("inner", "left"):
            got = join_frequent(rows, lookup, "k", "n", how, frequent)
            assert sorted(map(repr, got.select("k", "v", "n", "label").collect())) == sorted(map(repr, rows.join(lookup, "k", how).select("k", "v", "n", "label").collect()))


def test_too_many_sessions_for_a_model_are_refused(spark, monkeypatch):
    monkeypatch.setattr(R, "MAX_IDS", 1)
    ratings = spark.createDataFrame([("a", "x", 1), ("b", "x", 1)], "session_id string, url string, rating bigint")
    with pytest.raises(ValueError, match="session_id"):
        R.collaborative_filtering(ratings)


def test_best_settings_are_kept_and_score_later_pairs(spark, data_root):
    ratings = RP._ratings(spark, f"{data_root}/sf0.001").checkpoint()
    folder = run_dir(spark) + "/tuned"
    rows = R.tune_recommender(ratings, folder, [2, 3], [0.1, 1.0]).collect()
    assert [(r.rank, r.regularization) for r in rows] == [(2, 0.1), (2, 1.0), (3, 0.1), (3, 1.0)]
    assert len({r.scored_pairs for r in rows}) == 1 and 0 < rows[0].scored_pairs <= 0.21 * ratings.count()
    best = min(rows, key=lambda r: (r.rmse, r.rank, r.regularization))
    assert [r.chosen for r in rows] == [r is best for r in rows]
    known = ratings.where("url is not null").limit(20)
    scored = R.SavedRecommender(folder).score(known.unionByName(spark.createDataFrame([("new", "page", 1)], known.schema))).collect()
    assert len(scored) == known.count() and all(math.isfinite(r.prediction) for r in scored)


def test_pages_are_in_few_blocks_and_the_model_is_the_same(spark, monkeypatch):
    ratings = spark.range(600).select((F.col("id") % 97).cast("int").alias("uid"), (F.col("id") * 7 % 31).cast("int").alias("iid"), (F.col("id") % 3 + 1).alias("rating"))

    def fit():
        als = R._als(R.AlsParams(rank=3, blocks=12), "uid", "iid")
        scored = als.fit(ratings).transform(ratings.select("uid", "iid").distinct()).collect()
        return als.getNumUserBlocks(), als.getNumItemBlocks(), {(r.uid, r.iid): r.prediction for r in scored}

    sessions, pages, got = fit()
    assert (sessions, pages) == (12, 2)
    monkeypatch.setattr(R, "SESSION_BLOCKS_PER_PAGE_BLOCK", 1)
    assert fit()[:2] == (12, 12) and got == pytest.approx(fit()[2], rel=1e-3)
