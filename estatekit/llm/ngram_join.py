"""Link documents whose sets of word n-grams are nearly equal (Jaccard join).

Two sets that overlap enough must share tokens among their rarest ones, the
prefix. Rare tokens are indexed alone. Frequent ones are indexed only in
combination with a second shared token, for which the prefix is extended by
one; the second token is reduced to one of SECOND classes, so the number of
combinations stays in proportion to the prefix. Documents that share an index
entry form candidate clusters. Those are verified exactly, in pairs of small
parts, by multiplying token matrices. Only the edges that connect documents
are kept, never all pairs of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatekit.llm.census import MANY, counted, key_counts, text_blocks, unpacked
from estatekit.llm.components import components, paired_parts
from estatekit.llm.storage import stored
from estatekit.llm.textbytes import LOWER, byte_class, mix, span_hashes, words

# Everything but the ASCII white space.
LETTERS = ~byte_class((0x09, 0x0D), (0x20, 0x20))

# Classes of the second token in a combination, and documents verified against each other at once.
SECOND, TOGETHER = 16, 64

SETS = "block long, at int, id long, size long, digest binary, tokens binary, marks array<long>, cluster long"


def shingles(text: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of lower-cased words of every text, as (hash, text), sorted by text and hash.

    A text of fewer words has one shorter n-gram; one without words has none.
    """
    text = LOWER[text]
    starts, ends, first = words(text, offsets, LETTERS)
    word = span_hashes(text, starts, ends)
    many = np.diff(first)
    doc = np.repeat(np.arange(len(many)), many)
    left = first[doc + 1] - np.arange(len(word))
    total = np.zeros(len(word), np.uint64)
    # Unrelated factors, so that words in another order give another hash, repeated ones too.
    place = np.random.default_rng(20250110).integers(1, 1 << 63, length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for i in range(length):
        there = left > i
        total[there] += word[np.flatnonzero(there) + i] * place[i]
    opens = (left >= length) | (np.arange(len(word)) == first[doc])
    token, doc = mix(total[opens]), doc[opens]
    order = np.lexsort((token, doc))
    token, doc = token[order], doc[order]
    fresh = np.ones(len(token), bool)
    fresh[1:] = (token[1:] != token[:-1]) | (doc[1:] != doc[:-1])
    return token[fresh], doc[fresh]


def index_marks(tokens: np.ndarray, counts: np.ndarray, single: int, percent: int) -> np.ndarray:
    """Index entries of one set: ``tokens`` that others may hold, and ``single`` more that nobody else has."""
    size = single + len(tokens)
    # Tokens outside the prefix are too few for the overlap that a link needs.
    least = -(-percent * size // 100)
    prefix = size - least + 1 - single
    order = np.lexsort((tokens, counts))[:prefix + 1]
    tokens, often = tokens[order], counts[order] >= MANY
    alone = tokens[:prefix][~often[:prefix]]
    many = tokens[often]
    found = [alone]
    if len(many):
        kind = (many % np.uint64(SECOND)).astype(int)
        later = np.zeros((len(many) + 1, SECOND), bool)
        for i in range(len(many) - 1, 0, -1):
            later[i - 1] = later[i]
            later[i - 1, kind[i]] = True
        first, second = np.nonzero(later[:len(many)])
        found.append(mix(many[first] + np.uint64(1) + second.astype(np.uint64)))
        if least == 1:
            found.append(many)
    return np.concatenate(found)


def local_clusters(group: np.ndarray, node: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node that each node is connected to through common groups."""
    label = np.arange(nodes)
    if len(group) == 0:
        return label
    order = np.argsort(group, kind="stable")
    group, node = group[order], node[order]
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(starts, len(group)))
    while True:
        least = np.repeat(np.minimum.reduceat(label[node], starts), sizes)
        new = label.copy()
        np.minimum.at(new, node, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _sets(blocks: DataFrame, length: int, percent: int) -> DataFrame:
    """Every document's set: size and digest, and for those that may have links their shared tokens and index entries.

    ``block`` and ``at`` tell rows apart. Of equal sets in a block, only the
    one with the smallest id carries tokens. Index entries are listed once a
    block, by one of the documents that they connect there; ``cluster`` names
    that document.
    """
    counts = key_counts(blocks, lambda text, offsets: shingles(text, offsets, length))

    def read(body: pa.Table, rows: pa.Table) -> pa.Table:
        ids, text, offsets = unpacked(body["body"][0])
        token, doc = shingles(text, offsets, length)
        often = counted(token, rows)
        first = np.searchsorted(doc, np.arange(len(ids) + 1))
        size = np.diff(first)
        digest = [b""] * len(ids)
        for d in np.flatnonzero(size):
            own = token[first[d]:first[d + 1]]
            digest[d] = np.array([own.sum(), mix(own).sum(), size[d]], np.uint64).tobytes()
        shared = np.bincount(doc[often > 1], minlength=len(ids))
        seen, chosen = set(), []
        for d in np.argsort(ids, kind="stable"):
            if size[d] and 100 * shared[d] >= percent * size[d] and digest[d] not in seen:
                seen.add(digest[d])
                chosen.append(d)
        tokens, marks = [None] * len(ids), {}
        for d in chosen:
            own, many = token[first[d]:first[d + 1]], often[first[d]:first[d + 1]]
            tokens[d] = own[many > 1].tobytes()
            marks[d] = index_marks(own[many > 1], many[many > 1], int(size[d] - shared[d]), percent)
        mark = np.concatenate([marks[d] for d in chosen]) if chosen else np.zeros(0, np.uint64)
        node = np.repeat(np.arange(len(chosen)), [len(marks[d]) for d in chosen])
        label = local_clusters(mark, node, len(chosen))
        listed, cluster = [None] * len(ids), [None] * len(ids)
        mark, at = np.unique(mark, return_index=True)
        owner = label[node[at]] if len(at) else at
        for i, d in enumerate(chosen):
            cluster[d] = ids[chosen[label[i]]]
            listed[d] = mark[owner == i].view(np.int64) if label[i] == i else None
        return pa.table({"block": pa.array([body["block"][0].as_py()] * len(ids), pa.int64()), "at": pa.array(range(len(ids)), pa.int32()),
                         "id": pa.array(ids, pa.int64()), "size": pa.array(size, pa.int64()), "digest": pa.array(digest, pa.binary()),
                         "tokens": pa.array(tokens, pa.binary()), "marks": pa.array(listed, pa.list_(pa.int64())),
                         "cluster": pa.array(cluster, pa.int64())})

    return stored(blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(read, SETS), "sets")


def overlaps(tokens: list[np.ndarray], columns: int = 1 << 15) -> np.ndarray:
    """The size of the intersection of every two token sets."""
    owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    _, at = np.unique(np.concatenate(tokens), return_inverse=True)
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    total = np.zeros((len(tokens), len(tokens)), np.int64)
    for start in range(0, at[-1] + 1 if len(at) else 0, columns):
        a, b = np.searchsorted(at, [start, start + columns])
        held = np.zeros((len(tokens), columns), np.float32)
        held[owner[a:b], at[a:b] - start] = 1
        total += (held @ held.T).astype(np.int64)
    return total


def _links(single: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (group, node) that connect all linked documents of every cluster of ``single`` (id, block, at, cluster)."""
    def verify(rows: pa.Table) -> pa.Table:
        size = rows["size"].to_numpy()
        both = overlaps([np.frombuffer(t.as_buffer(), np.uint64) for t in rows["tokens"]])
        linked = 100 * both >= percent * (size[:, None] + size - both)
        np.fill_diagonal(linked, False)
        one, two = np.nonzero(linked)
        label = local_clusters(np.append(one, one), np.append(one, two), len(size))
        ids = rows["id"].to_numpy()
        joined = np.flatnonzero(linked.any(axis=1))
        return pa.table({"group": pa.array(ids[label[joined]], pa.int64()), "node": pa.array(ids[joined], pa.int64())})

    # The tokens are by far the largest part, so they join only where sets meet.
    met = paired_parts(single, ["cluster"], TOGETHER)
    tokens = sets.where("tokens is not null").select("block", "at", "size", "tokens")
    met = met.join(tokens, ["block", "at"])
    return met.groupBy("cluster", "a", "b").applyInArrow(verify, "group long, node long")


def near_duplicate_groups(docs: DataFrame, *, length: int = 5, percent: int = 80) -> DataFrame:
    """For every document (id, text): its number of distinct n-grams and its component.

    Two documents link when the intersection of their sets of ``length``
    lower-cased words holds at least ``percent`` hundredths of their union.
    ``component`` is the smallest id that links reach. A null or empty text
    has an empty set and links with nothing. Repeated rows and ids are kept
    row by row; an empty table gives an empty result.
    """
    sets = _sets(text_blocks(docs), length, percent)
    # Equal sets are linked; their smallest id stands for all of them.
    first = (sets.where("size > 0").groupBy("digest").agg(F.min(F.struct("id", "block", "at")).alias("first"))
             .select("digest", "first.*"))
    first = stored(first, "first")
    marked = sets.where("marks is not null").select(F.explode("marks").alias("group"), F.col("cluster").alias("node"))
    clusters = components(marked).select(F.col("node").alias("cluster"), F.col("component").alias("wide"))
    single = (sets.where("tokens is not null").select("block", "at", "cluster").join(first.drop("digest"), ["block", "at"])
              .join(clusters, "cluster", "left").select("id", "block", "at", F.coalesce("wide", "cluster").alias("cluster")))
    first = first.select("digest", F.col("id").alias("first"))
    linked = components(_links(single, sets, percent)).select(F.col("node").alias("first"), "component")
    known = stored(first.join(linked, "first", "left").select("digest", F.coalesce("component", "first").alias("component")), "groups")
    return sets.join(known, "digest", "left").select("id", "size", F.coalesce("component", "id").alias("component"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one document of every group of near duplicates, the one with the smallest ``doc_id``."""
    groups = near_duplicate_groups(docs.select(F.col("doc_id").alias("id"), "text"), **options)
    # Fewer documents go than stay. While their ids are few enough to be broadcast, no text has to move.
    gone = (groups.groupBy(F.col("id").alias("doc_id")).agg(F.max(F.col("id") == F.col("component")).alias("kept"))
            .where("not kept").select("doc_id"))
    return docs.join(stored(gone, "dropped"), "doc_id", "left_anti")


def linked_documents(spark, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word n-grams and a similarity of 0.85."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    found = near_duplicate_groups(docs, length=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
