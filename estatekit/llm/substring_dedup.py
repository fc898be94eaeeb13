"""Remove byte passages that an earlier document already has, with sorted suffixes.

A passage counts from LENGTH bytes on. Every window of that length belongs to
the smallest hash among its short grams, so equal windows of all documents
carry the same anchor. A census drops anchors that only one document has.
What remains, usually a small part of the text, is dealt out by anchor. There
the suffixes are sorted by bucket-pointer refinement: they start in buckets of
equal first bytes, and buckets are refined by the buckets of the suffixes
further on, which doubles the sorted depth each time. Windows in one bucket of
full depth are equal, and all but those of the smallest document go.

A line that very many documents share has a different passage at its edges in
each of them. The windows of such an anchor are dealt out one by one, by their
own hash, so that no task gets all its passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatekit.llm.census import counted, key_counts, ranges, text_blocks, unpacked
from estatekit.llm.textbytes import mix, rolling_hashes, span_hashes

LENGTH, GRAM = 50, 24

# Documents from which an anchor's windows are dealt out singly; up to there its passages take about 1 MB.
COMMON = 1 << 14


def anchors(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: anchor, first window, end of the last one, and text of each run."""
    none = np.zeros(0, np.int64)
    if len(text) < LENGTH:
        return none.astype(np.uint64), none, none, none
    least = rolling_hashes(text, GRAM)
    wide, width = LENGTH - GRAM + 1, 1
    while width * 2 <= wide:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (wide - width)], least[wide - width:]) if wide > width else least
    doc = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    inside = doc[:len(least)] == doc[LENGTH - 1:]
    fresh = np.append(True, (least[1:] != least[:-1]) | (doc[1:len(least)] != doc[:len(least) - 1]))
    starts = np.flatnonzero(inside & fresh)
    stops = np.flatnonzero(inside & np.append(fresh[1:] | ~inside[1:], True))
    # Smallest hashes crowd near 0; scrambled again, they fill all key ranges alike.
    return mix(least[starts]), starts, stops + LENGTH, doc[starts]


def window_buckets(text: np.ndarray) -> np.ndarray:
    """Number the first LENGTH bytes at every place, equal ones alike.

    Places closer to the end than LENGTH get numbers without meaning.
    """
    padded = np.append(text, np.zeros(8, np.uint8))
    first = np.zeros(len(text), np.uint64)
    for i in range(8):
        first = (first << np.uint64(8)) | padded[i:i + len(text)]
    bucket = np.unique(first, return_inverse=True)[1].astype(np.int64)
    depth = 8
    while depth < LENGTH:
        step = min(depth, LENGTH - depth)
        later = np.zeros_like(bucket)
        later[:-step] = bucket[step:]
        # Places that are alone in their bucket keep it; the others are refined.
        size = np.bincount(bucket)
        tied = np.flatnonzero(size[bucket] > 1)
        new = np.unique(bucket[tied] * (bucket.max() + 1) + later[tied], return_inverse=True)[1]
        kept = np.flatnonzero(size[bucket] == 1)
        bucket = np.empty_like(bucket)
        bucket[tied] = new
        bucket[kept] = len(tied) + np.arange(len(kept))
        depth += step
    return bucket


def _runs(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes that spans cover, given by ascending begin, as separate runs (start, stop, start, stop, ...)."""
    if len(begin) == 0:
        return begin
    reach = np.maximum.accumulate(end)
    cut = np.flatnonzero(begin[1:] > reach[:-1])
    return np.stack([begin[np.append(0, cut + 1)], reach[np.append(cut, len(begin) - 1)]], axis=1).ravel()


def _repeats(same: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which spans a smaller document has too; ``same`` holds their hashes."""
    order = np.lexsort((owner, same))
    return owner > owner[order][np.searchsorted(same[order], same)]


def _shared_passages(blocks: DataFrame) -> DataFrame:
    """Passages with a shared anchor by key range, and under a negative range of its own what a block can decide alone.

    Ranges of single windows follow those of the passages. They have the
    hashes of the windows for passages, and no sizes.
    """
    counts = key_counts(blocks, lambda text, offsets: anchors(text, offsets)[::3], COMMON)
    parts = ranges(blocks)

    def read(body: pa.Table, rows: pa.Table) -> pa.Table:
        ids, text, offsets = unpacked(body["body"][0])
        key, start, stop, doc = anchors(text, offsets)
        often = counted(key, rows, COMMON)
        few, common = (often > 1) & (often < COMMON), np.flatnonzero(often >= COMMON)
        windows = stop[common] - start[common] - LENGTH + 1
        single = np.repeat(start[common] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        owner = ids[np.concatenate([doc[few], np.repeat(doc[common], windows)])]
        key, start, stop = key[few], np.append(start[few], single), np.append(stop[few], single + LENGTH)
        # Of equal passages, the smallest document's goes on; the others are known to repeat it.
        same = span_hashes(text, start, stop)
        key = np.append(key, same[len(key):])
        part = (((key >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
        part[len(part) - len(single):] += parts
        gone = _repeats(same, owner)
        alone = np.zeros(len(text) + 1, np.int64)
        np.add.at(alone, start[gone], 1)
        np.add.at(alone, stop[gone], -1)
        edge = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(alone) > 0, [0]]).astype(np.int8)))
        key, start, stop, owner, part = key[~gone], start[~gone], stop[~gone], owner[~gone], part[~gone]
        order = np.argsort(part, kind="stable")
        some, first = np.unique(part[order], return_index=True)
        block = body["block"][0].as_py()
        sent = [(-1 - block, b"", [], [], [], edge)]
        for p, own in zip(some, np.split(order, first[1:]) if len(some) else []):
            if p >= parts:
                sent.append((int(p), key[own].tobytes(), None, None, owner[own], start[own]))
                continue
            joined = b"".join(text[a:b].tobytes() for a, b in zip(start[own], stop[own]))
            sent.append((int(p), pa.compress(joined, "zstd", asbytes=True), key[own].astype(np.uint32).tobytes(),
                         stop[own] - start[own], owner[own], start[own]))
        part, passages, keys, sizes, owners, places = zip(*sent)
        return pa.table({"part": pa.array(part, pa.int64()), "block": pa.array([block] * len(part), pa.int64()),
                         "passages": pa.array(passages, pa.binary()), "keys": pa.array([k or b"" for k in keys], pa.binary()), "sizes": pa.array(sizes, pa.list_(pa.int32())),
                         "owners": pa.array(owners, pa.list_(pa.int64())), "places": pa.array(places, pa.list_(pa.int64()))})

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        read, "part long, block long, passages binary, keys binary, sizes array<int>, owners array<long>, places array<long>")


def _by_block(rows: pa.Table, row: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Table:
    """The runs that spans cover in the block of each row."""
    order = np.lexsort((begin, row))
    row, begin, end = row[order], begin[order], end[order]
    cuts = np.searchsorted(row, np.arange(rows.num_rows + 1))
    return pa.table({"block": rows["block"], "runs": pa.array(
        [_runs(begin[a:b], end[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.list_(pa.int64()))})


def _repeated(rows: pa.Table) -> pa.Table:
    """Byte runs of each block whose windows a smaller document has too."""
    flat = lambda name: rows[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    if rows["part"][0].as_py() < 0:
        return pa.table({"block": rows["block"], "runs": rows["places"]})
    owner, place = flat("owners"), flat("places")
    row = np.repeat(np.arange(rows.num_rows), [len(p) for p in rows["places"]])
    if rows["sizes"].null_count:
        gone = _repeats(np.frombuffer(b"".join(rows["passages"].to_pylist()), np.uint64), owner)
        return _by_block(rows, row[gone], place[gone], place[gone] + LENGTH)
    size = flat("sizes").astype(np.int64)
    bytes_in = np.bincount(row, size, rows.num_rows).astype(int)
    text = np.frombuffer(b"".join(pa.decompress(p.as_buffer(), int(n), "zstd", asbytes=True)
                                  for p, n in zip(rows["passages"], bytes_in)), np.uint8)
    anchor = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint32)
    start = np.cumsum(size) - size
    # Whole passages that a smaller document has go at once.
    same = span_hashes(text, start, start + size)
    whole = _repeats(same, owner)
    # Windows can also repeat where passages of one anchor differ around them; those are sorted.
    left = np.flatnonzero(~whole)
    pair = np.unique(np.stack([anchor[left].astype(np.uint64), same[left]]), axis=1)[0]
    kinds = np.searchsorted(pair, anchor[left], side="right") - np.searchsorted(pair, anchor[left])
    left = left[kinds > 1]
    gone = np.flatnonzero(whole)
    found = [(row[gone], place[gone], place[gone] + size[gone])]
    if len(left):
        windows = size[left] - LENGTH + 1
        which = np.repeat(np.arange(len(left)), windows)
        step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        rest = np.concatenate([text[a:b] for a, b in zip(start[left], start[left] + size[left])])
        bucket = window_buckets(rest)[(np.cumsum(size[left]) - size[left])[which] + step]
        least = np.full(bucket.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, bucket, owner[left][which])
        gone = np.flatnonzero(owner[left][which] > least[bucket])
        window = place[left][which[gone]] + step[gone]
        found.append((row[left][which[gone]], window, window + LENGTH))
    return _by_block(rows, *(np.concatenate(c) for c in zip(*found)))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut from every document (id, text) the bytes of passages that a document with a smaller id has too.

    A passage is any string of LENGTH UTF-8 bytes; overlapping ones all
    count, and strings are looked for in the input, not in what is left.
    Returns id, ``n_bytes``, ``kept`` (the remaining bytes) and ``removed``
    (maximal runs cut, as byte offsets). Null texts count as empty. Rows that
    repeat an id never remove each other's text.
    """
    blocks = text_blocks(docs)
    passages = _shared_passages(blocks)
    runs = passages.groupBy("part").applyInArrow(_repeated, "block long, runs array<long>")

    def cut(body: pa.Table, rows: pa.Table) -> pa.Table:
        ids, text, offsets = unpacked(body["body"][0])
        edges = rows["runs"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        cover = np.zeros(len(text) + 1, np.int64)
        np.add.at(cover, edges[::2], 1)
        np.add.at(cover, edges[1::2], -1)
        gone = np.cumsum(cover[:-1]) > 0
        kept, removed = [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            own = gone[a:b]
            kept.append(text[a:b][~own].tobytes())
            edge = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]]).astype(np.int8)))
            removed.append([{"start": s, "stop": e} for s, e in zip(edge[::2].tolist(), edge[1::2].tolist())])
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        return pa.table({"id": pa.array(ids, pa.int64()), "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                         "kept": pa.array(kept, pa.binary()), "removed": pa.array(removed, span)})

    return blocks.groupBy("block").cogroup(runs.groupBy("block")).applyInArrow(
        cut, "id long, n_bytes long, kept binary, removed array<struct<start: long, stop: long>>")


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """For every document: its bytes, what earlier documents already have, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return remove_repeated_passages(docs).select(
        F.col("id").alias("doc_id"), "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
