"""Words of a batch of texts as arrays of hashes, without a Python object per word.

A word is a maximal run of characters other than ASCII white space (space and
``\\x09``-``\\x0D``).  Hashes are 64 bits wide, so two different words, lines or
shingles of one text compare equal with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

BLANKS = [0x20, *range(0x09, 0x0E)]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``SLICE_BYTES`` in all, or of one longer text.

    Arrow keeps what earlier batches have freed; it goes back to the system here, as
    Spark reuses a Python process for many tasks.
    """
    pa.default_memory_pool().release_unused()
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(ends):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield begin, end
        begin = end


class Words:
    """The words of consecutive texts.  A null text has no words.

    ``hashes[i]`` is word ``i``'s hash, ``bounds[d]:bounds[d + 1]`` are the words of
    text ``d``.  With ``lower``, A-Z count as a-z.  ``blanks`` are the ASCII codes
    that separate words.
    """

    def __init__(self, texts: pa.Array, lower: bool = True, blanks: list[int] = BLANKS):
        texts = texts.cast(pa.large_string()).fill_null("")
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        self.data = np.frombuffer(body, np.uint8)[edges[0] : edges[-1]] if body and edges[-1] > edges[0] else np.empty(0, np.uint8)
        self.edges = edges - edges[0]
        codes = _CODES.copy()
        if lower:
            codes[65:91] = codes[97:123]
        blank = np.zeros(256, bool)
        blank[blanks] = True
        self.inside = ~blank[self.data]
        n = len(self.data)
        rise, cut = np.ones(n + 1, bool), np.zeros(n + 1, bool)
        cut[self.edges] = True
        rise[1:n] = ~self.inside[:-1]
        rise[n] = True
        starts_here = self.inside & (rise | cut)[:n]
        fall = np.ones(n + 1, bool)
        fall[1:n] = ~self.inside[1:]
        ends_here = np.zeros(n + 1, bool)
        ends_here[1:] = self.inside & (fall | cut)[1:]
        self.starts, self.ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
        up, self._down = _powers(1 << max(20, n.bit_length()))
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[self.data] * up[:n], out=self._sums[1:])
        self.bounds = np.searchsorted(self.starts, self.edges)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges ``starts[i]:ends[i]``."""
        length = (ends - starts).astype(np.uint64)
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + length)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.spans(self.starts, self.ends)

    @cached_property
    def owner(self) -> np.ndarray:
        """The text that holds each word."""
        return np.repeat(np.arange(len(self.edges) - 1), np.diff(self.bounds))

    def windows(self, offsets: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Positions where a window that starts there lies within one text, and its hash.

        The window covers the words at ``offsets`` (ascending, from 0) behind its position.
        """
        last = self.bounds[1:][self.owner] if len(self.owner) else np.empty(0, np.int64)
        at = np.flatnonzero(np.arange(len(self.hashes)) + offsets[-1] < last)
        total = np.zeros(len(at), np.uint64)
        for k in offsets:
            total = mix(total + self.hashes[at + k])
        return at, total

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text have their flag set."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[self.edges])
