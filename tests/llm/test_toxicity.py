import random

import pyarrow as pa
from pyspark.sql import functions as F

from rivulet.llm import toxicity
from tests.llm.rows import ODD_TEXTS, documents, words


def _rude(n, seed):
    """Made-up insults, some with an ending that no other text has."""
    r = random.Random(seed)
    out = words(n, seed)
    for k in range(0, n, 9):
        out[k] = r.choice(["krumpf", "zwetbold", "zwetbolder", f"zwetbold{r.choice(['ba', 'lim', 'sev'])}"])
    return " ".join(out)


def test_held_out_texts_are_told_apart(spark):
    texts = [_rude(40 + i % 50, i) if i % 4 == 0 else " ".join(words(40 + i % 50, i)) for i in range(600)] + ODD_TEXTS
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id in (0, 1)")).unionByName(docs.where("doc_id = 3").selectExpr("cast(null as bigint) doc_id", *docs.columns[1:]))
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("label"))
    labels = labels.unionByName(spark.createDataFrame([(None, 1), (1, None)], "doc_id bigint, label int"))
    model = toxicity.fit_toxicity(docs, labels)
    out = model.score(docs).collect()
    assert len(out) == len(texts) + 3 and all(0 <= r.score <= 1 for r in out)
    scores = {r.doc_id: r.score for r in out}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600))
    assert all(scores[i] < 0.5 for i in range(600, len(texts)))
    assert sum(r.score == scores[0] for r in out if r.doc_id == 0) == 2
    assert model.score(docs.limit(0)).count() == 0


def test_without_both_labels_all_get_the_mean(spark):
    docs = documents(spark, ["one", None])
    for rows, mean in (([], 0.5), ([(0, 1), (1, 1)], 1.0)):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(rows, "doc_id bigint, label int"))
        assert [r.score for r in model.score(docs).collect()] == [mean] * 2


def test_features_count_what_they_say():
    texts = pa.array(["you zwet, HE id1ot! a", None, "you a b c d e zwet"])
    found = toxicity.Words(pa.array(["zwet"]), blanks=toxicity._NOT_LETTERS)
    listed = toxicity.WordList(next(toxicity._terms(found))[1], toxicity.np.array([[3.0] * (toxicity.FOLDS + 1)]))
    first, empty, last = toxicity.describe(texts, toxicity.np.full(3, toxicity.FOLDS), listed).tolist()
    assert [round(x * 6, 4) for x in first[:3]] == [1, 0, 3] and first[4] == 3
    assert [round(x * 6, 4) for x in (first[5], first[6], first[8], first[11])] == [1, 1, 1, 1]
    assert round(first[9] * 21, 4) == 1 and not any(empty)
    assert last[0] > 0 and last[5] == 0  # six words away
