"""Indexing rows as search documents, in bulk per write or per micro-batch.

Live indexes go through the ``es`` connector.  With ``export_dir`` documents
land as JSON Lines under ``<export_dir>/<index>/`` (null fields left out, as in
an indexed document).

:func:`write_documents` keeps one document per id instead: later batches replace or
remove earlier documents, and writing a batch again changes nothing.  Exported, such an
index is a changelog folder, read back by :func:`read_documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.streaming import changelog

CONNECTOR_PREFIXES = ("es.",)


def connector_options(conf: dict | None) -> dict[str, str]:
    return {k: str(v) for k, v in (conf or {}).items() if k.startswith(CONNECTOR_PREFIXES)}


def index_folder(export_dir: str, index: str) -> str:
    return f"{export_dir.rstrip('/')}/{index.replace('/', '__')}"


def write_index(
    df: DataFrame,
    index: str,
    *,
    conf: dict | None = None,
    export_dir: str | None = None,
    json_documents: bool = False,
) -> None:
    """Append one document per row (``json_documents``: rows are a ``document`` JSON column)."""
    if export_dir:
        path = index_folder(export_dir, index)
        if json_documents:
            df.select("document").write.mode("append").text(path)
        else:
            df.write.mode("append").json(path)
        return
    w = df.write.format("es").options(**connector_options(conf)).mode("append")
    if json_documents:
        w = w.option("es.input.json", "true")
        df = df.select("document")
    w.save(index)


def write_documents(changes: DataFrame, index: str, batch_id: int, *, conf: dict | None = None,
                    export_dir: str | None = None) -> None:
    """Put each ``document`` (JSON object text) under its ``doc_id``; a null document removes the id's document.

    Rows without a doc_id are left out.  A live index also keeps the id in the document, as field ``doc_id``.
    """
    changes = changes.select(F.col("doc_id").cast("string").alias("doc_id"), "document").where("doc_id is not null")
    if export_dir:
        path = index_folder(export_dir, index)
        changelog.changelog_writer(path, ["doc_id"])(changes, batch_id)
        return
    ident = F.regexp_replace(F.to_json(F.struct("doc_id")), r"\}$", "")
    fields = F.regexp_replace("document", r"^\s*\{\s*", "")
    body = F.concat(ident, F.when(fields.startswith("}"), "").otherwise(","), fields).alias("document")
    to = {**connector_options(conf), "es.mapping.id": "doc_id"}
    changes.where("document is not null").select(body).write.format("es").options(**to).option("es.input.json", "true").option(
        "es.write.operation", "index").mode("append").save(index)
    changes.where("document is null").select("doc_id").write.format("es").options(**to).option(
        "es.write.operation", "delete").mode("append").save(index)


def update_documents(changes: DataFrame, index: str, *, conf: dict | None = None, export_dir: str | None = None) -> None:
    """Set fields of existing documents: every column but ``doc_id`` is a field, and other fields stay as they are.

    A null value removes its field.  Ids without a document are passed over, and documents
    that hold the values already aren't written again.
    """
    fields = [c for c in changes.columns if c != "doc_id"]
    if not export_dir:
        changes.write.format("es").options(**connector_options(conf)).option("es.mapping.id", "doc_id").option("es.mapping.exclude", "doc_id").option(
            "es.spark.dataframe.write.null", "true").option("es.write.operation", "update").mode("append").save(index)
        return
    spark = changes.sparkSession
    new = changes.select("doc_id", F.from_json(F.to_json(F.struct(*fields)), "map<string,variant>").alias("_new"))
    old = F.map_filter(F.from_json("document", "map<string,variant>"), lambda k, _: ~k.isin(fields))
    merged = read_documents(spark, index, export_dir).join(new, "doc_id").select(
        "doc_id", "document", F.to_json(F.map_concat(old, F.coalesce("_new", F.create_map().cast("map<string,variant>")))).alias("merged"))
    path = index_folder(export_dir, index)
    changed = merged.where("merged != document").select("doc_id", F.col("merged").alias("document")).checkpoint()
    if not changed.isEmpty():
        write_documents(changed, index, changelog.next_batch(spark, path), export_dir=export_dir)


def read_documents(spark: SparkSession, index: str, export_dir: str) -> DataFrame:
    """``(doc_id, document)`` of an exported index that :func:`write_documents` keeps."""
    return changelog.latest(spark, index_folder(export_dir, index), ["doc_id"], ["document"]).where("document is not null")
