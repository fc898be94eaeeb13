"""Find near-duplicate embeddings with spherical-cap filters.

Random filter directions are products of short codes: the vector is rotated
and cut into BLOCKS pieces, and a direction takes one of CODES unit vectors
for each. A vector is listed under the LISTED directions it lies closest to,
that is, all those beyond the height of its cap; they are found from the sums
of its pieces' products, without trying all directions. This is repeated for
several rotations. Vectors under one direction and with one label are
compared exactly. What is linked forms components, within which every
vector's links are then counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatekit.llm.components import components, paired_parts
from estatekit.llm.ngram_join import local_clusters
from estatekit.llm.storage import stored

BLOCKS, CODES = 4, 32

# With these, two vectors of 64 numbers with a cosine of 0.93 share a direction in over 99.9% of cases.
LISTED, ROTATIONS = 20, 3

# Vectors compared at once.
TOGETHER = 256


class CapFilters:
    """Filter directions for vectors of one dimension."""

    def __init__(self, dimension: int, seed: int):
        rng = np.random.default_rng(seed)
        self.width = -(-dimension // BLOCKS)
        self.turn = np.linalg.qr(rng.normal(size=(dimension, dimension)))[0]
        codes = rng.normal(size=(BLOCKS, self.width, CODES))
        self.codes = codes / np.linalg.norm(codes, axis=1, keepdims=True)

    def directions(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector: the numbers of the LISTED directions that it lies closest to."""
        turned = np.zeros((len(vectors), BLOCKS * self.width))
        turned[:, :vectors.shape[1]] = vectors @ self.turn
        near = np.einsum("nbw,bwc->bnc", turned.reshape(-1, BLOCKS, self.width), self.codes)
        # Sums over the first and over the last half of the pieces. No direction beyond
        # the cap uses a half that LISTED others surpass.
        left = (near[0][:, :, None] + near[1][:, None, :]).reshape(len(vectors), -1)
        right = (near[2][:, :, None] + near[3][:, None, :]).reshape(len(vectors), -1)
        one = np.argpartition(-left, LISTED, axis=1)[:, :LISTED]
        two = np.argpartition(-right, LISTED, axis=1)[:, :LISTED]
        total = np.take_along_axis(left, one, 1)[:, :, None] + np.take_along_axis(right, two, 1)[:, None, :]
        best = np.argpartition(-total.reshape(len(vectors), -1), LISTED, axis=1)[:, :LISTED]
        return (np.take_along_axis(one, best // LISTED, 1) * CODES * CODES + np.take_along_axis(two, best % LISTED, 1))


def _linked(rows: pa.Table, kind: type, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, parts and the matrix of linked pairs of a group of vectors."""
    vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), kind).reshape(rows.num_rows, -1).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= least
    np.fill_diagonal(linked, False)
    return rows["id"].to_numpy(), rows["part"].to_numpy(), linked


def near_duplicates(vectors: DataFrame, *, cosine: float = 0.93) -> DataFrame:
    """Links and components among vectors (id, embedding, label) with equal labels.

    Two vectors link when their cosine is at least ``cosine`` in double
    precision. Vectors that are null or zero or hold null or non-finite
    numbers, and those with a null label, link with nothing. Vectors of
    different lengths never link. Returns id, ``n_links`` and ``component``,
    the smallest id that links reach. Ids must be unique.
    """

    # Vectors travel in the precision they come in and are compared in double precision.
    kind = np.float32 if vectors.schema["embedding"].dataType.elementType == T.FloatType() else np.float64

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, list[CapFilters]] = {}
        for batch in batches:
            ids, labels, units, listed = [], [], [], []
            raw = [np.array([np.nan if x is None else x for x in v], float) if v else np.zeros(0)
                   for v in batch.column("embedding").to_pylist()]
            norm = np.array([np.linalg.norm(v) if np.isfinite(v).all() else 0.0 for v in raw])
            for size in {len(v) for v in raw} - {0}:
                rows = [i for i, v in enumerate(raw) if len(v) == size and 0 < norm[i] < np.inf]
                own = filters.setdefault(size, [CapFilters(size, seed) for seed in range(ROTATIONS)])
                for start in range(0, len(rows), 512):
                    some = rows[start:start + 512]
                    unit = np.array([raw[i] / norm[i] for i in some])
                    listed += list(np.concatenate([f.directions(unit) + (size << 32) + (r << 24) for r, f in enumerate(own)], axis=1))
                    units += [raw[i].astype(kind).tobytes() for i in some]
                    ids += [batch.column("id")[i].as_py() for i in some]
                    labels += [batch.column("label")[i].as_py() for i in some]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(labels, pa.int64()), pa.array(units, pa.binary()),
                pa.array(listed, pa.list_(pa.int64()))], names=["id", "label", "vector", "directions"])

    usable = vectors.where(F.col("label").isNotNull()).select("id", F.col("label").cast("long").alias("label"), "embedding")
    units = stored(usable.mapInArrow(prepare, "id long, label long, vector binary, directions array<long>"), "units")

    def connect(rows: pa.Table) -> pa.Table:
        ids, _, linked = _linked(rows, kind, cosine)
        one, two = np.nonzero(linked)
        label = local_clusters(np.append(one, one), np.append(one, two), len(ids))
        joined = np.flatnonzero(linked.any(axis=1))
        return pa.table({"group": pa.array(ids[label[joined]], pa.int64()), "node": pa.array(ids[joined], pa.int64())})

    under = units.select("id", "label", "vector", F.explode("directions").alias("direction"))
    met = paired_parts(under, ["label", "direction"], TOGETHER)
    # Stored, as finding components reads the clusters more than once.
    clusters = stored(met.groupBy("label", "direction", "a", "b").applyInArrow(connect, "group long, node long"), "clusters")
    groups = components(clusters)

    def count(rows: pa.Table) -> pa.Table:
        ids, part, linked = _linked(rows, kind, cosine)
        # Two vectors of one part also meet beside every other part; only their own meeting counts.
        if len(set(part)) > 1:
            linked &= part[:, None] != part
        elif rows["a"][0] != rows["b"][0]:
            linked[:] = False
        return pa.table({"id": pa.array(ids, pa.int64()), "links": pa.array(linked.sum(axis=1), pa.int64())})

    inside = units.select("id", "vector").join(groups.withColumnRenamed("node", "id"), "id")
    links = (paired_parts(inside, ["component"], TOGETHER).groupBy("component", "a", "b")
             .applyInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("n_links")))
    return (vectors.select("id").join(groups.withColumnRenamed("node", "id"), "id", "left").join(links, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")))


def duplicate_vectors(spark, data_dir: str) -> DataFrame:
    """The links and the near-duplicate component of every embedding, and whether it stays."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), "embedding", "label")
    found = near_duplicates(rows)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
