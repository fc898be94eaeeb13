"""Find passages of evaluation items inside training documents.

Every slice of training text gets a suffix array over its words. All suffixes
of the evaluation items are then looked up in it at once by binary search,
one further word at a time, which gives the longest verbatim match of every
suffix and all places where it occurs. Documents stay where they are read:
nothing is shuffled, and the items travel to the tasks in blocks of bounded
size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatekit.llm.textbytes import LOWER, byte_class, span_hashes, utf8, with_columns, words

# Digits, lower-case letters and every byte of a non-ASCII character.
LETTERS = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

# Bytes of item text that are looked up in one pass over the documents.
BLOCK_BYTES = 16 << 20

FIELDS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("longest_match", T.LongType()),
])


def word_hashes(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and the first word of each text."""
    text = LOWER[text]
    starts, ends, first = words(text, offsets, LETTERS)
    return span_hashes(text, starts, ends), first


class ItemSuffixes:
    """The word suffixes of a block of evaluation items, ready to be looked up."""

    def __init__(self, ids: list[str], texts: pa.Array, window: int):
        hashes, first = word_hashes(*utf8(texts))
        self.ids = np.array(ids, dtype=object)
        self.vocabulary = np.unique(hashes)
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[self.vocabulary & np.uint64(0xFFFFF)] = True
        lengths = np.diff(first)
        item = np.repeat(np.arange(len(lengths)), lengths)
        at = np.arange(len(hashes))
        left = first[item + 1] - at
        self.words = np.append(np.searchsorted(self.vocabulary, hashes) + 1, 0)
        whole = np.minimum(window, lengths[item])
        self.start, self.item, self.left = at, item, left
        # A suffix opens a window when the window still fits into its item.
        self.window = np.where(left >= whole, whole, 0)
        self.shortest = int(lengths[lengths > 0].min(initial=window))

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number in the items' vocabulary, or 0 for a word that no item has."""
        known = np.flatnonzero(self.sieve[hashes & np.uint64(0xFFFFF)])
        at = np.searchsorted(self.vocabulary, hashes[known])
        at[at == len(self.vocabulary)] = 0
        out = np.zeros(len(hashes), np.int64)
        same = self.vocabulary[at] == hashes[known] if len(self.vocabulary) else np.zeros(0, bool)
        out[known[same]] = at[same] + 1
        return out


def suffix_array(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sort the suffixes of ``ids`` that start at ``at``; each ends at its first 0.

    Ranks of the first n words are doubled until no two suffixes tie or all
    tied ones have ended.
    """
    rank = np.append(np.unique(ids, return_inverse=True)[1] if len(ids) else ids, 0).astype(np.int64)
    if len(ids) and ids.min() > 0:
        rank[:-1] += 1
    here, width = np.arange(len(rank)), 1
    ends = np.flatnonzero(rank == 0)
    left = ends[np.searchsorted(ends, here)] - here
    while True:
        later = np.minimum(here + width, len(rank) - 1)
        pair = rank * (rank.max() + 1) + np.where(left > width, rank[later], 0)
        new = np.unique(pair, return_inverse=True)[1]
        if new.max() == rank.max():
            return at[np.argsort(rank[at], kind="stable")]
        rank, width = new, width * 2


def find_items(ids: np.ndarray, doc: np.ndarray, items: ItemSuffixes) -> tuple[np.ndarray, ...]:
    """Look all item suffixes up in the suffix array of a slice of documents.

    ``ids`` are the documents' word numbers and ``doc`` their document.
    Returns (position, length, item) of every window that occurs, and
    (document, length) of the longest match of each suffix.
    """
    # A match starts where at least the shortest window's words are all known.
    breaks = np.flatnonzero((ids == 0) | (np.diff(doc, prepend=-1) != 0))
    stop = np.append(breaks, len(ids))
    here = np.arange(len(ids))
    end = stop[np.searchsorted(breaks, here, side="right")]
    useful = np.flatnonzero((ids > 0) & (end - here >= items.shortest))
    none = np.zeros(0, np.int64)
    if len(useful) == 0 or len(items.start) == 0:
        return none, none, none, none, none
    # Compact text: runs of known words, each closed by a 0.
    keep = np.zeros(len(ids), bool)
    keep[useful] = True
    for step in range(1, items.shortest):
        keep[np.minimum(useful + step, len(ids) - 1)] = True
    spot = np.flatnonzero(keep)
    closed = np.append((np.diff(spot) > 1) | (doc[spot[1:]] != doc[spot[:-1]]), True)
    room = np.arange(len(spot)) + np.concatenate([[0], np.cumsum(closed)[:-1]])
    text = np.zeros(room[-1] + 2, np.int64)
    text[room] = ids[spot]
    place = np.full(len(text), -1)
    place[room] = spot
    array = suffix_array(text, room)

    base = len(items.vocabulary) + 2
    group = np.zeros(len(array), np.int64)
    low, high = np.zeros(len(items.start), np.int64), np.full(len(items.start), len(array))
    mine = np.zeros(len(items.start), np.int64)
    alive = np.arange(len(items.start))
    depth, found = 0, []
    longest = np.zeros(len(items.start), np.int64)
    while len(alive):
        word = text[np.minimum(array + depth, len(text) - 1)]
        ended = group < 0
        key = np.where(ended, -1, group * base + word)
        # The array is sorted by its first depth + 1 words, so live keys are too.
        order = np.flatnonzero(~ended)
        sorted_key = key[order]
        want = mine[alive] * base + items.words[np.minimum(items.start[alive] + depth, len(items.words) - 1)]
        left = np.searchsorted(sorted_key, want, side="left")
        right = np.searchsorted(sorted_key, want, side="right")
        hit = (right > left) & (items.left[alive] > depth)
        alive, left, right = alive[hit], left[hit], right[hit]
        depth += 1
        longest[alive] = depth
        low[alive], high[alive] = order[left] if len(left) else left, order[right - 1] + 1 if len(right) else right
        fresh = np.concatenate([[0], np.cumsum(np.diff(sorted_key) != 0)]) if len(sorted_key) else none
        group = np.full(len(array), -1)
        group[order] = np.where(word[order] > 0, fresh, -1)
        mine[alive] = fresh[left] if len(left) else left
        full = alive[items.window[alive] == depth]
        if len(full):
            many = high[full] - low[full]
            which = np.repeat(np.arange(len(full)), many)
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            found.append((place[array[low[full][which] + step]], np.full(len(which), depth), items.item[full][which]))
    some = np.flatnonzero(longest)
    matched_doc = doc[place[array[low[some]]]] if len(some) else none
    at, size, item = (np.concatenate(c) for c in zip(*found)) if found else (none, none, none)
    return at, size, item, matched_doc, longest[some]


def _scan(docs: DataFrame, text: str, items: ItemSuffixes, keep_text: bool) -> DataFrame:
    """Add FIELDS to every document for one block of items; ``hits`` holds runs of hit words."""

    def work(data: np.ndarray, offsets: np.ndarray) -> list:
        n = len(offsets) - 1
        hashes, first = word_hashes(data, offsets)
        doc = np.repeat(np.arange(n), np.diff(first))
        at, size, item, matched, length = find_items(items.word_ids(hashes), doc, items)
        cover = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + size, -1)
        hit = np.cumsum(cover[:-1]) > 0
        # Runs are cut at documents' ends.
        edge = np.diff(doc, prepend=-1) != 0
        opens = np.flatnonzero(hit & (edge | ~np.concatenate([[False], hit[:-1]])))
        closes = np.flatnonzero(hit & np.append(edge[1:] | ~hit[1:], True)) + 1 if len(hit) else opens
        runs: list[list[dict]] = [[] for _ in range(n)]
        for a, b in zip(opens, closes):
            d = doc[a]
            runs[d].append({"start": a - first[d], "stop": b - first[d]})
        names: list[list[str]] = [[] for _ in range(n)]
        if len(at):
            pairs = np.unique(np.stack([doc[at], item]), axis=1)
            for d, i in pairs.T:
                names[d].append(items.ids[i])
            # Several rows of the benchmark may share an id.
            names = [list(dict.fromkeys(of_doc)) for of_doc in names]
        longest = np.zeros(n, np.int64)
        np.maximum.at(longest, matched, length)
        return [np.diff(first), runs, names, longest]

    return with_columns(docs, text, FIELDS, work, keep_text)


def item_blocks(benchmark: DataFrame, item_id: str, text: str, window: int) -> Iterator[ItemSuffixes]:
    """The items in blocks of about BLOCK_BYTES, fetched one block at a time."""
    ids: list[str] = []
    texts: list[str] = []
    size = 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).where(F.col(text).isNotNull())
    for name, body in rows.toLocalIterator():
        ids.append(name)
        texts.append(body)
        size += len(body)
        if size >= BLOCK_BYTES:
            yield ItemSuffixes(ids, pa.array(texts, pa.large_string()), window)
            ids, texts, size = [], [], 0
    yield ItemSuffixes(ids, pa.array(texts, pa.large_string()), window)


def item_matches(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id",
                 window: int = 10, keep_text: bool = True) -> DataFrame:
    """Mark the words of ``docs`` that lie inside a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or the whole of a
    shorter item. Added columns: ``n_words``, ``n_hit`` (words inside an
    occurring passage), ``item_ids`` (items with an occurring passage, sorted
    as text), ``longest_match`` (words of the longest verbatim match found)
    and ``contaminated``. Words are lower-cased runs of digits, ASCII letters
    and non-ASCII characters. A null or empty text has no words and no hits,
    null items match nothing, item rows with the same id count as one item,
    repeated documents are each marked, and an input
    column with the name of an added one is replaced.
    """
    blocks = list(item_blocks(benchmark, item_id, "text", window))
    out = None
    for block in blocks:
        if out is None:
            out = _scan(docs, text, block, keep_text or len(blocks) > 1)
            continue
        # Later blocks add to what earlier ones have found.
        before = [F.col(f.name).alias(f"earlier_{f.name}") for f in FIELDS]
        others = [F.col(f"`{c}`") for c in out.columns if c not in FIELDS.names]
        out = _scan(out.select(*others, *before), text, block, True)
        out = out.withColumns({
            "hits": F.concat("hits", "earlier_hits"),
            "item_ids": F.array_union("item_ids", "earlier_item_ids"),
            "longest_match": F.greatest("longest_match", "earlier_longest_match"),
        }).drop(*[f"earlier_{f.name}" for f in FIELDS])
    if not keep_text and text in out.columns:
        out = out.drop(text)
    none = F.lit(0).cast("long")
    covered = F.aggregate(
        F.array_sort("hits"), F.struct(none.alias("n"), none.alias("to")),
        lambda s, r: F.struct((s["n"] + F.greatest(r["stop"] - F.greatest(r["start"], s["to"]), none)).alias("n"),
                              F.greatest(r["stop"], s["to"]).alias("to")), lambda s: s["n"])
    return (out.withColumn("n_hit", covered)
            .withColumn("item_ids", F.array_sort("item_ids"))
            .withColumn("contaminated", F.col("n_hit") > 0).drop("hits"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark passage, with their own columns."""
    others = F.struct(F.lit(1).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    marked = item_matches(docs.select(others.alias("row"), "text"), benchmark, **options)
    return marked.where(~F.col("contaminated")).select(
        *["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def contamination_report(spark, data_dir: str) -> DataFrame:
    """For every document: its words, the words that lie in benchmark passages, and the items concerned."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    marked = item_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep_text=False)
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "longest_match")
