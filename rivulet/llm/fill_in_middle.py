"""Rearrange documents so that a model learns to fill in the middle of a text.

Every document is cut into prefix, middle and suffix at line breaks, and the parts are
reordered behind markers.  A batch of texts is one run of bytes: each part moves by one
distance, so the distances of all bytes are the running sum of their changes at the
cuts, and one scatter writes the whole batch.  Reading a sample back is the inverse gather.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rivulet.llm.words import slices
from rivulet.sources.tables import table_path

SEED = 7
#: Hundredths of the documents that are rearranged, and of these, those with the suffix in front.
REARRANGED = 100
SUFFIX_FIRST = 50
#: Markers in front of prefix, suffix and middle.  All have three bytes.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FORMS = np.array(["plain", "psm", "spm"])


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    return (np.frombuffer(body, np.uint8)[edges[0] : edges[-1]] if body and edges[-1] > edges[0] else np.empty(0, np.uint8)), edges - edges[0]


def _strings(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _markers(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every marker that lies within one text, and the text that holds it."""
    opens = np.flatnonzero(data[:-2] == ord("<")) if len(data) > 2 else np.empty(0, np.int64)
    opens = opens[(data[opens + 2] == ord(">")) & np.isin(data[opens + 1], np.frombuffer(b"PSM", np.uint8))]
    owner = np.searchsorted(edges, opens, "right") - 1
    whole = opens + 3 <= edges[owner + 1]
    return opens[whole], owner[whole]


def _distances(begins: np.ndarray, moved_to: np.ndarray, n: int) -> np.ndarray:
    """How far each of ``n`` bytes moves, when the part that begins at ``begins[i]`` moves to ``moved_to[i]``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, begins, np.diff(moved_to - begins, prepend=0))
    return np.cumsum(change[:-1])


def _part_starts(form: np.ndarray, start: np.ndarray, prefix: np.ndarray, middle: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Where prefix, middle and suffix of each text begin in its sample, which begins at ``start``."""
    plain = [start, start + prefix, start + prefix + middle]
    psm = [start + 3, start + 9 + prefix + suffix, start + 6 + prefix]
    spm = [start + 6 + suffix, start + 9 + prefix + suffix, start + 3]
    return np.choose(form, [np.stack(x, 1).T for x in (plain, psm, spm)]).T


def _arrange(texts: pa.Array, draws: np.ndarray, rearranged: int, suffix_first: int) -> list[pa.Array]:
    data, edges = _flat(texts)
    first, last = edges[:-1], edges[1:]
    sizes = last - first
    breaks = np.flatnonzero(data == ord("\n")) + 1
    before = np.searchsorted(breaks, first, "right")  # a break that ends at a text's first byte is another text's
    n_breaks = np.searchsorted(breaks, last, "right") - before
    open_end = (sizes > 0) & (np.append(data, 0)[last - 1] != ord("\n"))
    n_units = n_breaks + open_end

    cuts = np.sort(draws[:2] % (n_units + 1), axis=0)
    padded = np.append(breaks, 0)
    at = np.where(cuts == 0, first, np.where(cuts <= n_breaks, padded[np.clip(before + cuts - 1, 0, len(breaks))], last))
    marked = np.zeros(len(sizes), bool)
    marked[_markers(data, edges)[1]] = True
    form = np.where((sizes == 0) | marked | (draws[2] % 100 >= rearranged), 0, np.where(draws[3] % 100 < suffix_first, 2, 1))

    prefix, middle, suffix = at[0] - first, at[1] - at[0], last - at[1]
    ends = np.cumsum(sizes + 9 * (form > 0))
    starts = ends - sizes - 9 * (form > 0)
    parts = _part_starts(form, starts, prefix, middle, suffix)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    out[np.arange(len(data)) + _distances(np.stack([first, at[0], at[1]], 1).ravel(), parts.ravel(), len(data))] = data
    for marker, part in ((PREFIX, 0), (MIDDLE, 1), (SUFFIX, 2)):
        out[(parts[form > 0, part] - 3)[:, None] + np.arange(3)] = np.frombuffer(marker, np.uint8)

    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [pa.array(n_units.astype(np.int64)), pa.array(FORMS[form]), _strings(out, np.concatenate([[0], ends])),
            pa.array(letters[at[0]] - letters[first], mask=form == 0), pa.array(letters[at[1]] - letters[at[0]], mask=form == 0)]


def _restore(samples: pa.Array, forms: pa.Array) -> pa.Array:
    data, edges = _flat(samples)
    form = np.searchsorted(FORMS, forms.to_numpy(zero_copy_only=False).astype(str))
    at, owner = _markers(data, edges)
    at = at[form[owner] > 0].reshape(-1, 3)  # every rearranged sample has its three markers and no other
    ends = np.concatenate([at[:, 1:], edges[1:][form > 0][:, None]], 1)
    sizes = np.zeros((len(form), 3), np.int64)
    sizes[form == 0, 0] = np.diff(edges)[form == 0]
    sizes[form > 0] = ends - at - 3
    # parts in the order prefix, middle, suffix
    order = np.array([[0, 1, 2], [0, 2, 1], [1, 2, 0]])[form]
    sizes = np.take_along_axis(sizes, order, 1)
    source = _part_starts(form, edges[:-1], *sizes.T)
    stops = np.cumsum(sizes.ravel())
    begins = stops - sizes.ravel()
    n = int(stops[-1]) if len(stops) else 0
    return _strings(data[np.arange(n) + _distances(begins, source.ravel(), n)], np.concatenate([[0], stops[2::3]]))


def fill_in_middle(docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``(doc_id, n_units, form, sample, prefix_chars, middle_chars)`` of every row.

    Units are lines with their breaks.  ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``: the text as it is, without lengths.
    Empty and null texts are plain, and so are texts that hold a marker themselves, as
    nobody could read them back.  The cuts depend on ``seed`` and doc_id alone, so
    repeated rows give equal samples; a null doc_id counts as an empty one.  An empty
    table gives no rows, and other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"h{i}") for i in range(4)]
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_units", "form", "sample", "prefix_chars", "middle_chars"]

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                drawn = np.stack([part.column(2 + i).to_numpy() for i in range(4)])
                yield pa.RecordBatch.from_arrays([part.column(0), *_arrange(part.column(1), drawn, rearranged, suffix_first)], names=names)

    return docs.select("doc_id", "text", *draws).mapInArrow(
        arrange, f"doc_id {kind}, n_units bigint, form string, sample string, prefix_chars bigint, middle_chars bigint")


def restore_texts(samples: DataFrame) -> DataFrame:
    """Add ``restored``, the text that each ``sample`` was made from, worked out from ``sample`` and ``form`` alone."""
    sample, form = samples.columns.index("sample"), samples.columns.index("form")

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(sample)):
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([*part.columns, _restore(part.column(sample), part.column(form))], names=[*batch.schema.names, "restored"])

    return samples.mapInArrow(restore, StructType([*samples.schema, StructField("restored", StringType())]))


def run_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's sample and of the text that it gives back."""
    samples = fill_in_middle(spark.read.parquet(table_path(tables_dir, "documents")))
    return restore_texts(samples).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("sample", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
