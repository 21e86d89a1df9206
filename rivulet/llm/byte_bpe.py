"""Byte-level BPE: texts to token ids and back, for a given table of merge ranks.

A text is cut into pieces by a pattern, and a piece that a task
has met before keeps its ids.  A segment tree over a piece's byte positions holds, at its root, the lowest
pair rank and the leftmost position that has it; a merge changes two leaves and
their ancestors only.  Short pieces are merged together, one tree per row of an
array; a long piece has a tree of its own, so that a text of one endless word takes
time in proportion to its length times the tree's height.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from rivulet.llm.words import slices
from rivulet.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of at most this many bytes share arrays.
SHORT = 64
#: Bytes of short pieces merged at once.
BLOCK_BYTES = 1 << 20
#: Distinct pieces that a task remembers, with their ids, before it starts afresh.
MAX_KNOWN = 1 << 18

_NONE = np.int64(1) << np.int64(62)  # the rank of a pair that doesn't merge


class ByteBpe:
    """Merge ranks, ready for encoding and decoding.

    ``ranks`` maps a token's bytes to its id, and all 256 single bytes are tokens.  The
    pair with the lowest joint rank merges first, the leftmost of equals.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}  # pieces met before and their ids
        self.size = max(ranks.values()) + 1
        tokens = [b""] * self.size
        for token, i in ranks.items():
            tokens[i] = token
        self.text = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.fromiter(map(len, tokens), np.int64, self.size)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {ranks[t[:k]] * self.size + ranks[t[k:]]: i for t, i in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.int64(1) << np.int64(62))
        self.merged = np.append(np.fromiter(pairs.values(), np.int64, len(pairs))[order], 0)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Joint ids of pairs, ``_NONE`` where they don't merge or where either side is missing (negative)."""
        key = left * self.size + right
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], _NONE)

    def encode_short(self, pieces: list[bytes]) -> list[bytes]:
        """Merge pieces of like length together: each has a stretch of every array to itself."""
        n, width = len(pieces), 1 << max(1, (max(map(len, pieces)) - 1).bit_length())
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        grid = np.full((n, width + 2), -1, np.int64)  # ids; a merged or missing position has -1
        grid[:, :width][np.arange(width) < lengths[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        # a node holds rank * width + position, so that a lower rank and then a lower position wins
        none = _NONE // width * width
        nodes = np.empty((n, 2 * width), np.int64)
        nodes[:, width:] = np.minimum(self._ranks_of(grid[:, :width], grid[:, 1 : width + 1]), none // width) * width + np.arange(width)
        level = width
        while level > 1:
            nodes[:, level // 2 : level] = np.minimum(nodes[:, level : 2 * level : 2], nodes[:, level + 1 : 2 * level : 2])
            level //= 2
        # flat views: position p of piece r is r * (width + 2) + p, its node 2 * width * r + width + p
        ids, tree = grid.ravel(), nodes.ravel()
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)

        def put(rows: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
            base = rows * (2 * width)
            node = at + width
            changed = np.flatnonzero(tree[base + node] != values)
            base, node, values = base[changed], node[changed], values[changed]
            tree[base + node] = values
            for _ in range(width.bit_length() - 1):
                values = np.minimum(values, tree[base + (node ^ 1)])
                node = node >> 1
                tree[base + node] = values

        rows = np.flatnonzero(nodes[:, 1] < none)
        while len(rows):
            rank, at = np.divmod(tree[rows * (2 * width) + 1], width)
            first = rows * (width + 2)
            here = first + at
            gone = after[here]
            right = after[gone]
            ids[here], ids[gone] = rank, -1
            after[here], before[right] = right, here
            ahead = np.minimum(self._ranks_of(rank, ids[right]), none // width)
            put(rows, gone - first, none + gone - first)
            put(rows, at, ahead * width + at)
            has = np.flatnonzero(at > 0)
            left = before[here[has]]
            behind = np.minimum(self._ranks_of(ids[left], rank[has]), none // width)
            left = left - first[has]
            put(rows[has], left, behind * width + left)
            rows = rows[tree[rows * (2 * width) + 1] < none]
        live = grid >= 0
        ends = (4 * np.cumsum(live.sum(1))).tolist()
        flat = grid[live].astype(np.int32).tobytes()
        return [flat[b:e] for b, e in zip([0, *ends], ends)]

    def encode_long(self, piece: bytes) -> bytes:
        """Merge one long piece with a tree of its own."""
        n = len(piece)
        width = 1 << (n - 1).bit_length()
        none = int(_NONE)
        ids = self.bytes[np.frombuffer(piece, np.uint8)]
        tree = np.full(2 * width, _NONE, np.int64)
        ranks = self._ranks_of(ids[:-1], ids[1:])
        tree[width : width + n - 1] = np.where(ranks < _NONE, ranks * width + np.arange(n - 1), _NONE)
        level = width
        while level > 1:
            tree[level // 2 : level] = np.minimum(tree[level : 2 * level : 2], tree[level + 1 : 2 * level : 2])
            level //= 2
        tree, ids = tree.tolist(), ids.tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(at: int, value: int) -> None:
            node = at + width
            tree[node] = value
            while node > 1:
                node >>= 1
                a, b = tree[2 * node], tree[2 * node + 1]
                low = a if a < b else b
                if tree[node] == low:
                    break
                tree[node] = low

        def weigh(at: int, right: int) -> None:
            rank = self.ranks.get(piece[at : after[right]]) if right < n else None
            put(at, none if rank is None else rank * width + at)

        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            right = after[gone]
            ids[at], ids[gone], after[at] = rank, -1, right
            put(gone, none)
            if right < n:
                before[right] = at
            weigh(at, right)
            if before[at] >= 0:
                weigh(before[at], at)
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of every piece, as 32-bit numbers.  A piece that is a token itself gets that token's id."""
        whole = [self.ranks.get(p) for p in pieces]
        out = [b"" if i is None else i.to_bytes(4, sys.byteorder) for i in whole]
        rest = sorted((k for k, i in enumerate(whole) if i is None), key=lambda k: len(pieces[k]))
        begin = 0
        while begin < len(rest):
            length = len(pieces[rest[begin]])
            if length > SHORT:
                out[rest[begin]] = self.encode_long(pieces[rest[begin]])
                begin += 1
                continue
            width = 1 << max(1, (length - 1).bit_length())
            end = begin
            while end < len(rest) and len(pieces[rest[end]]) <= width and (end - begin) * width < BLOCK_BYTES:
                end += 1
            for k, ids in zip(rest[begin:end], self.encode_short([pieces[k] for k in rest[begin:end]])):
                out[k] = ids
            begin = end
        return out

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Lists of ids, one for each text; a null text has none."""
        cut = [self.split(t) if t else [] for t in texts]
        fresh = list({p for pieces in cut for p in pieces if p not in self.known})
        ids = dict(zip(fresh, self.encode_pieces([p.encode() for p in fresh])))
        if len(self.known) + len(ids) > MAX_KNOWN:
            ids |= {p: self.known[p] for pieces in cut for p in pieces if p in self.known}
            self.known = {}
        self.known |= ids
        rows = [b"".join([self.known[p] for p in pieces]) for pieces in cut]
        if len(self.known) > MAX_KNOWN:
            self.known = {}
        ends = np.cumsum([0, *map(len, rows)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of every list of ids; a null list has none."""
        ids = ids.fill_null([]) if ids.null_count else ids
        flat, counts = ids.flatten().to_numpy(zero_copy_only=False), pc.list_value_length(ids).to_numpy()
        lengths = self.lengths[flat]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        data = self.text[np.repeat(self.begins[flat] - ends[:-1], lengths) + np.arange(ends[-1])]
        edges = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(edges), pa.py_buffer(data)])


@lru_cache(maxsize=2)
def load_ranks(path: str, pattern: str = PATTERN) -> ByteBpe:
    """Read a rank file: on each line a token in base64 and its id."""
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}, pattern)


def _shipped(spark: SparkSession, path: str) -> str:
    """Send the rank file to every executor and return its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def decode_column(spark: SparkSession, ids: str | Column, ranks_path: str) -> Column:
    """The bytes that a column of token ids stands for.  Ids may end within a character, so this isn't a string."""
    name = _shipped(spark, ranks_path)

    @F.arrow_udf(BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        return load_ranks(SparkFiles.get(name)).decode(ids)

    return decode(ids)


def tokenize(docs: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` to the documents, in place of columns of these names.

    Null and empty texts have no ids.  With ``decode``, the column ``decoded`` takes the
    place of the text and holds the bytes that its ids stand for.
    """
    name = _shipped(docs.sparkSession, ranks_path)
    kept = [f for f in docs.schema.fields if f.name not in ("ids", "n_tokens", *(["text", "decoded"] if decode else []))]
    new = [StructField("ids", ArrayType(IntegerType())), StructField("n_tokens", LongType()), *([StructField("decoded", BinaryType())] if decode else [])]
    names = [f.name for f in [*kept, *new]]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(SparkFiles.get(name))
        for batch in batches:
            # results leave in small batches, so a task never holds all ids of a large one
            for begin, end in slices(batch.column(len(kept))):
                part = batch.slice(begin, end - begin)
                ids = bpe.encode(part.column(len(kept)).to_pylist())
                out = [*part.columns[:-1], ids, pc.list_value_length(ids).cast(pa.int64())]
                yield pa.RecordBatch.from_arrays([*out, bpe.decode(ids)] if decode else out, names=names)

    rows = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col("text").alias("_text"))
    return rows.mapInArrow(encode, StructType([*kept, *new]))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to, with the number of tokens."""
    return tokenize(docs.select("doc_id", "text"), ranks_path, decode=True).select(
        "doc_id", "n_tokens",
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def run_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    return round_trip(spark.read.parquet(table_path(tables_dir, "documents")), default_ranks())
