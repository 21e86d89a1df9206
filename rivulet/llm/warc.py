"""Web archives: write pages as WARC files of even size, and read such files back.

The same pages always give the same files.  Records are compressed one by one, and
files are cut where the running sum of compressed sizes, in order of page_id, passes
a limit.  Files get their final names only when all are written, and the manifest
comes last: a folder with a manifest is complete.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from rivulet.llm.staging import staged
from rivulet.session import run_dir
from rivulet.sources.tables import table_path

#: Compressed bytes after which a new file starts.  A file is read back in one piece, so it must fit a task.
FILE_BYTES = 32 << 20
#: Pages carry no fetch time; archives need one.
DATE = "1970-01-01T00:00:00Z"
_END = b"\r\n"


def _member(kind: str, page_id: int | None, url: str | None, digest: str, http: bytes, payload: bytes, more: list[str]) -> bytes:
    """One record as a gzip member that ends in a zero byte."""
    name = "" if page_id is None else page_id
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{name}")
    block = http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {DATE}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{_digest(block)}", *more,
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    out = gzip.compress("".join(f"{x}\r\n" for x in lines).encode() + _END + block + _END + _END, 6, mtime=0)
    # the last byte is the top byte of the length; an empty member behind it ends in zero whatever that was
    return out if out[-1] == 0 else out + gzip.compress(b"", mtime=0)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _http(length: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()


def _responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "digest", "length", "member", "size"]
    for batch in batches:
        for begin in range(0, len(batch), 256):
            rows = []
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.slice(begin, 256).columns)):
                payload = (html or "").encode()
                digest = _digest(payload)
                member = _member("response", page_id, url, digest, _http(len(payload)), payload, [])
                rows.append((page_id, url, digest, len(payload), member, len(member)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=names)


_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64()]


def _revisits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = [
            _member("revisit", page_id, url, digest, _http(length), b"",
                    ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"])
            for page_id, url, digest, length, first in zip(*(c.to_pylist() for c in batch.columns))]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(members, pa.binary()), pa.array(map(len, members), pa.int64())],
            names=["page_id", "url", "digest", "revisit", "size"])


def _file_starts(sizes: DataFrame, file_bytes: int) -> list[int]:
    """The page_id at which each file but the first begins, from ``(page_id, size)``."""
    ranged = staged(sizes.repartitionByRange("page_id").withColumn("part", F.spark_partition_id()), "sizes")
    parts = ranged.groupBy("part").agg(F.sum("size").alias("total"))
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))  # a row per partition
    running = F.sum("size").over(Window.partitionBy("part").orderBy("page_id").rowsBetween(Window.unboundedPreceding, 0))
    placed = ranged.withColumn("running", running - F.col("size")).join(before, "part")
    starts = placed.groupBy(F.floor((F.col("running") + F.col("before")) / file_bytes).alias("file")).agg(F.min("page_id").alias("start"))
    return sorted(r.start for r in starts.where("file > 0").collect())  # a row per archive file


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages (page_id, url, html)`` to new files in ``folder`` and return the manifest.

    Of pages with equal payloads the one with the smallest page_id is stored, and the
    others refer to it.  A null html is an empty payload; a null page_id sorts first and
    is stored in full; every repeated row has a record of its own; an empty table gives
    no files.  Other columns are ignored.
    """
    spark = pages.sparkSession
    responses = staged(pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(
        _responses, "page_id bigint, url string, digest string, length bigint, member binary, size bigint"), "responses")
    first = responses.groupBy("digest").agg(F.min("page_id").alias("first"))
    later = responses.select("page_id", "url", "digest", "length").distinct().join(first, "digest").where("page_id > first")
    revisits = staged(later.select("page_id", "url", "digest", "length", "first").mapInArrow(
        _revisits, "page_id bigint, url string, digest string, revisit binary, size bigint"), "revisits")

    sizes = responses.select("page_id", "digest", "size").join(revisits.select("page_id", "digest", F.col("size").alias("less")).distinct(), ["page_id", "digest"], "left")
    starts = np.array(_file_starts(sizes.select("page_id", F.coalesce("less", "size").alias("size")), file_bytes), np.int64)

    @F.arrow_udf(IntegerType())
    def file_of(page_ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, page_ids.fill_null(np.iinfo(np.int64).min).to_numpy(), "right"), pa.int32())

    none = F.lit(None).cast("binary")
    both = responses.select("page_id", "url", "digest", "member", none.alias("revisit")).unionByName(
        revisits.select("page_id", "url", "digest", none.alias("member"), "revisit"))
    same = Window.partitionBy("file", "page_id", "digest", "url")
    records = (
        both.withColumn("file", file_of("page_id")).repartition("file")
        .withColumn("revisit", F.max("revisit").over(same)).where("member is not null")
        .select("file", F.coalesce("revisit", "member").alias("record"), "page_id", "digest")
    )
    draft = f"{run_dir(spark)}/archives"
    # every record ends in a zero byte, which the text writer puts between rows anyway
    (records.sortWithinPartitions("file", "page_id", "digest")
     .select("file", F.expr("substring(record, 1, length(record) - 1)").cast("string").alias("value"))
     .write.partitionBy("file").option("lineSep", "\0").text(draft))
    return _publish(spark, draft, folder)


def _publish(spark: SparkSession, draft: str, folder: str) -> DataFrame:
    """Move finished files to their final names, then write the manifest."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(draft).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(folder))
    rows = []
    for status in files.globStatus(path(f"{draft}/file=*/part-*")) or []:
        number = int(re.search(r"/file=(\d+)/", status.getPath().toString())[1])
        name = f"pages-{number:06d}.warc.gz"
        if not files.rename(status.getPath(), path(f"{folder}/{name}")):
            raise FileExistsError(f"{folder}/{name}")
        rows.append((name, status.getLen()))
    manifest = spark.createDataFrame(sorted(rows), "file string, bytes bigint")
    manifest.coalesce(1).write.json(f"{folder}/manifest")
    return manifest


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload)`` of every record.

    Digests of stored payloads are computed anew, and a record that doesn't match its
    header raises an error.  A revisit has no payload of its own; its length and digest
    are those of the payload it refers to.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                records = gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))
                while rows := [row for _ in range(256) if (row := _read_record(records))]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()])],
                        names=["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"])

    manifest = spark.read.schema("file string, bytes bigint").json(f"{folder}/manifest")
    names = [f"{folder}/{r.file}" for r in manifest.collect()]  # a row per archive file
    schema = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.format("binaryFile").load(names).select("content").mapInArrow(parse, schema)


def _read_record(records: gzip.GzipFile) -> tuple | None:
    def headers() -> dict[str, str]:
        lines = iter(lambda: records.readline().rstrip(_END), b"")
        return {k.lower(): v.strip() for k, _, v in (x.decode().partition(":") for x in lines)}

    if not records.readline():
        return None
    head = headers()
    end = records.tell() + int(head["content-length"])
    records.readline()
    length = int(headers()["content-length"])
    payload = records.read(end - records.tell())
    records.read(4)
    digest = head["warc-payload-digest"].removeprefix("sha1:")
    stored = head["warc-type"] == "response"
    if stored and (len(payload) != length or _digest(payload) != digest):
        raise ValueError(f"damaged record {head['warc-record-id']}")

    def page(field: str) -> int | None:
        number = head.get(field, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return (page("warc-record-id"), head["warc-target-uri"], head["warc-type"], length, digest, page("warc-refers-to"), payload if stored else None)


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in a new folder, and list what its files hold."""
    folder = f"{run_dir(spark)}/warc"
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
