"""Numpy kernels over the UTF-8 bytes of many texts at once.

A *batch* is the concatenated bytes of its texts plus the offset at which
each text starts. Every kernel works on whole batches, so per-text Python
code is only needed for texts that matter to the caller. All kernels treat a
null text as an empty one, and words or windows never cross two texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Bytes of text a kernel works on at once; one longer text is worked on alone.
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15 | 2  # odd, and 3 modulo 4
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_LETTER = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: list[np.ndarray] = []


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is True for the byte values in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of an Arrow string column and their n + 1 offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return text, at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS.clear()
        for base in (_MULTIPLIER, _INVERSE):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _POWERS.append(np.cumprod(steps, dtype=np.uint64))
    return _POWERS[0], _POWERS[1]


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal spans get equal hashes."""
    power, inverse = _powers(len(text) + 1)
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_LETTER[text] * power[:len(text)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def rolling_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes at every place where so many are left."""
    power, inverse = _powers(len(text) + 1)
    total = np.zeros(len(text) + 1, np.uint64)
    np.multiply(_LETTER[text], power[:len(text)], out=total[1:])
    np.cumsum(total, out=total)
    found = total[width:] - total[:-width]
    found *= inverse[:len(found)]
    return mix(found)


def words(text: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``letters`` bytes, and the index of the first word of each text."""
    inside = letters[text]
    edge = np.zeros(len(text) + 1, bool)
    edge[offsets] = True
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes."""
    _, offsets = utf8(batch.column(text))
    start, n = 0, batch.num_rows
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        stop = min(max(stop, start + 1), n)
        yield batch.slice(start, stop - start)
        start = stop


def with_columns(docs: DataFrame, text: str, fields: T.StructType,
                 work: Callable[[np.ndarray, np.ndarray], list], keep_text: bool = True) -> DataFrame:
    """Add columns computed from the whole text of each row, without a shuffle.

    ``work`` gets the bytes and offsets of a run of texts and returns one
    sequence per field. Input columns that have the name of a new field are
    replaced. With ``keep_text=False`` the text itself is left out.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema if f.name.lower() not in new]
    source = docs.select(*[docs[f"`{f.name}`"] for f in kept])
    passed = [f for f in kept if keep_text or f.name != text]
    schema = T.StructType(passed + list(fields))
    added = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                columns = [part.column(f.name) for f in passed]
                made = work(*utf8(part.column(text)))
                columns += [pa.array(v, type=t.type) if not isinstance(v, pa.Array) else v
                            for v, t in zip(made, added, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)
