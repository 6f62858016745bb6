"""Whole texts as byte arrays: word spans, 64-bit hashes and n-gram windows.

Operators that look at every word of a corpus run inside Arrow batches.  The
helpers here cut a batch into blocks of whole texts, find all words of a block
at once and hash them without a Python step per word.  Words are runs of bytes
other than space, tab, line feed, vertical tab, form feed and carriage return.
Hashes depend only on the bytes hashed, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER, _UNPOWER = _powers(_BASE, BLOCK_BYTES + 1), _powers(_UNBASE, BLOCK_BYTES + 1)


def release_memory() -> None:
    """Give freed memory back to the system.  Python workers outlive their tasks, so
    what one stage has freed but kept would add to the memory of the next."""
    pa.system_memory_pool().release_unused()


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, a function for ``mapInArrow``, which gives its memory back when it
    ends.  Of Arrow's allocators only the system's does so."""
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())
        yield from run(batches)
        release_memory()
    return tidied


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near values get unrelated results."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``data[start:end]``.  Spans are in order of
    their start; ends may not decrease either."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        part = data[base:int(ends[last - 1])]
        power, unpower = _POWER, _UNPOWER
        if len(part) >= len(power):
            power, unpower = _powers(_BASE, len(part) + 1), _powers(_UNBASE, len(part) + 1)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[part] * power[:len(part)], out=total[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = mix((total[b] - total[a]) * unpower[a] + (b - a).astype(np.uint64))
        first = last
    return out


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and ``len(texts) + 1`` offsets into
    them.  A null text is empty."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut texts into blocks of at most ``limit`` bytes, or of one longer
    text: ``(row of the first text, bytes, offsets)``.  No text is cut."""
    data, at = text_buffers(texts) if len(texts) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield row, data[at[row]:at[stop]], at[row:stop + 1] - at[row]
        row = stop


@dataclass
class Words:
    """All words of a block in order: the text each is in, and its byte span."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    per_text: np.ndarray

    def first(self) -> np.ndarray:
        """Index of each text's first word, and after the last text the end."""
        return np.concatenate(([0], np.cumsum(self.per_text)))


def find_spans(inside: np.ndarray, at: np.ndarray) -> Words:
    """Runs of true values in ``inside`` that do not cross the offsets ``at``."""
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[at] = True
    before, after = np.zeros(len(inside), dtype=bool), np.zeros(len(inside), dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    bounds = np.searchsorted(start, at)
    per_text = np.diff(bounds)
    return Words(np.repeat(np.arange(len(per_text)), per_text), start, end, per_text)


def find_words(data: np.ndarray, at: np.ndarray) -> Words:
    return find_spans(~IS_SPACE[data], at)


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` values within one text, and the index of
    its first value."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(text[:n] == text[size - 1:])
    out = hashes[at]
    for k in range(1, size):
        out = mix(out * np.uint64(_BASE) + hashes[at + k])
    return out, at


def sums(values: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Sum of ``values`` per text."""
    return np.bincount(text, weights=values, minlength=n_texts)
