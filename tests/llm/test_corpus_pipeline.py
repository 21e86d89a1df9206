from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm.staging import staged
from rivulet.session import run_dir
from tests.llm.rows import ODD_TEXTS, documents, prose, words


def test_stages_drop_what_they_should_and_keep_clean_documents(spark):
    leaked = prose(40, 900)
    junk = [" ".join(f"{x}***" for x in words(80, i)) for i in range(20)]
    texts = [prose(80, i) for i in range(120)] + [prose(80, 5), f"{prose(60, 300)} {leaked}"] + junk + ODD_TEXTS
    folder = run_dir(spark)
    docs = documents(spark, texts).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in out.collect()} == set(range(120))
    assert set(docs.columns) < set(out.columns)


def test_extra_columns_of_any_name_stay(spark):
    names = ["_drop", "_version", "_doc_id", "_alone", "version", "row", "h1", "a.b", "drop", "leaked", "peers"]
    docs = documents(spark, [*[prose(80, i) for i in range(6)], prose(80, 1), *ODD_TEXTS]).select("doc_id", "text", "lang", "source", "n_chars")
    docs = docs.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    folder = run_dir(spark)
    spark.createDataFrame([(1, prose(80, 2))], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    for empty in (False, True):
        rows = docs.limit(0) if empty else docs
        for name, stage in corpus_pipeline.STAGES[:-1]:
            rows = staged(stage(spark, rows, folder), "stage")
            assert rows.columns == docs.columns, name
            assert all(r[n] == f"{n}{r.doc_id}" for r in rows.collect() for n in names), name
        assert {r.doc_id for r in rows.collect()} == (set() if empty else {0, 1, 3, 4, 5})
