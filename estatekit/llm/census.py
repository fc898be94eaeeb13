"""Count in how many documents each key of a text occurs, for billions of keys.

Texts are packed into blocks of bounded size. Every block sends each of its
distinct keys once, with the number of its documents that hold it, as packed
numbers sorted by key range. The counts come back in the same order, so that
a block reads them beside its texts. A key that a third of all documents hold
costs one entry a block, and no task ever sees a key's documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from estatekit.llm.storage import stored
from estatekit.llm.textbytes import slices, utf8

# Counts are exact up to this value and stay there beyond it.
MANY = 255

Keys = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def packed(batch: pa.RecordBatch) -> bytes:
    """A batch as compressed Arrow bytes."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(body: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, the bytes of the texts and their offsets of a packed block."""
    batch = pa.ipc.open_stream(body.as_buffer()).read_next_batch()
    return batch.column(0).to_numpy(zero_copy_only=False), *utf8(batch.column(1))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    made = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text"):
            yield pa.RecordBatch.from_arrays([pa.array([made], pa.int64()), pa.array([packed(part)], pa.binary())],
                                             names=["block", "body"])
            made += 1


def text_blocks(docs: DataFrame) -> DataFrame:
    """Store documents (id, text) as blocks (block, body) of about SLICE_BYTES of text each."""
    return stored(docs.select("id", "text").mapInArrow(_pack, "block long, body binary"), "blocks")


def ranges(blocks: DataFrame) -> int:
    """Key ranges for a census of ``blocks``, so that one holds a few million keys at most."""
    return 64 + blocks.count() // 16


def distinct_keys(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of a block and how many of its documents hold each; ``doc`` ascends."""
    order = np.argsort(keys, kind="stable")
    keys, doc = keys[order], doc[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    other = fresh.copy()
    other[1:] |= doc[1:] != doc[:-1]
    starts = np.flatnonzero(fresh)
    return keys[starts], np.add.reduceat(other, starts, dtype=np.int64) if len(starts) else starts


def key_counts(blocks: DataFrame, keys_of: Keys, most: int = MANY) -> DataFrame:
    """For every block and key range: the corpus-wide document counts of the block's keys, in key order.

    ``keys_of`` gives the keys of a block's texts and the text of each, in
    text order. Keys are compared by 32 bits within their range; the rare
    strangers that agree there only raise a count. Counts stop at ``most``.
    """
    parts, number = ranges(blocks), np.min_scalar_type(most)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(batch.column("block"), batch.column("body")):
                _, text, offsets = unpacked(body)
                keys, counts = distinct_keys(*keys_of(text, offsets))
                part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
                low, counts = keys.astype(np.uint32), np.minimum(counts, most).astype(number)
                some = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays([
                    pa.array(some, pa.int32()), pa.array([block.as_py()] * len(some), pa.int64()),
                    pa.array([low[cuts[p]:cuts[p + 1]].tobytes() for p in some], pa.binary()),
                    pa.array([counts[cuts[p]:cuts[p + 1]].tobytes() for p in some], pa.binary()),
                ], names=["part", "block", "keys", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint32)
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), number)
        _, at = np.unique(keys, return_inverse=True)
        total = np.minimum(np.bincount(at, counts), most).astype(number)[at]
        ends = np.cumsum([len(k.as_buffer()) // 4 for k in rows["keys"]])
        return pa.table({"part": rows["part"], "block": rows["block"],
                         "counts": pa.array([total[a:b].tobytes() for a, b in zip(np.append(0, ends), ends)], pa.binary())})

    sent = blocks.mapInArrow(send, "part int, block long, keys binary, counts binary")
    return sent.groupBy("part").applyInArrow(add, "part int, block long, counts binary")


def counted(keys: np.ndarray, rows: pa.Table, most: int = MANY) -> np.ndarray:
    """The counts up to ``most`` that came back for a block, for each of its keys."""
    order = np.argsort(rows["part"].to_numpy())
    bodies = rows["counts"].to_pylist()
    counts = np.frombuffer(b"".join(bodies[i] for i in order), np.min_scalar_type(most))
    return counts[np.searchsorted(np.unique(keys), keys)] if len(keys) else counts
