"""Exact k-means over vectors cut into column blocks."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.frames import record_batches
from tablecraft.sources.tables import stored, table

SLICES = pa.schema({"chunk": pa.int64(), "shard": pa.int32(), "rows": pa.int32(), "values": pa.binary(), "ids": pa.list_(pa.int64())})
SLICE_COLUMNS = "chunk long, shard int, rows int, values binary, ids array<long>"


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in the narrowest type that holds them all."""
    for kind in (np.int16, np.int32):
        if (numbers == numbers.astype(kind)).all():
            return numbers.astype(kind).tobytes()
    return numbers.tobytes()


def unpacked(values: bytes, columns: int, rows: int) -> np.ndarray:
    return np.frombuffer(values, f"i{len(values) // (columns * rows)}").reshape(rows, columns).astype(np.int64)


def _cut(size: int, shards: int, scale: float, chunk_rows: int):
    """Scaled whole vectors as blocks of rows and columns. A row block's ids go along with its first column block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, chunk_rows):
                part = batch.slice(at, chunk_rows)
                whole = np.floor(part.column(1).flatten().to_numpy().reshape(-1, size) * scale).astype(np.int64)
                ids = part.column(0).to_pylist()
                blocks = np.array_split(whole, shards, axis=1)
                yield from record_batches(((chunk, s, len(ids), packed(block), None if s else ids) for s, block in enumerate(blocks)), SLICES)
                chunk += 1

    return run


def _partial_distances(centroids: np.ndarray, shards: int):
    """Squared distances over one column block, from its vectors' slices to the centroids' slices."""
    slices = np.array_split(centroids, shards, axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                shard, rows = one.column("shard")[0].as_py(), one.column("rows")[0].as_py()
                centre = slices[shard]
                values = unpacked(one.column("values")[0].as_py(), centre.shape[1], rows)
                apart = (values**2).sum(1)[:, None] - 2 * (values @ centre.T) + (centre**2).sum(1)
                yield pa.RecordBatch.from_arrays([*one.columns, pa.array([packed(apart)], pa.binary())], names=[*one.schema.names, "apart"])

    return run


def _nearest(group: pa.Table, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Adds the column blocks' distances; of equal ones the centroid with the smaller number counts."""
    rows = group.column("rows")[0].as_py()
    apart = sum(unpacked(part, clusters, rows) for part in group.column("apart").to_pylist())
    cluster = apart.argmin(1)
    return cluster, apart[np.arange(rows), cluster]


def _member_sums(clusters: int, widths: list[int]):
    """Per column block the sum of each cluster's slices, from one row block."""

    def run(group: pa.Table) -> pa.Table:
        cluster, _ = _nearest(group, clusters)
        members = cluster == np.arange(clusters)[:, None]
        shards = group.column("shard").to_pylist()
        sums = [members.astype(np.int64) @ unpacked(v, widths[s], len(cluster)) for s, v in zip(shards, group.column("values").to_pylist(), strict=True)]
        counts = members.sum(1).astype(np.int64).tobytes()
        return pa.table({"shard": pa.array(shards, pa.int32()), "counts": pa.array([counts] * len(shards)), "sums": pa.array([s.tobytes() for s in sums])})

    return run


def _task_sums(clusters: int):
    """Adds up what one task's row blocks give, so that a task passes on one number per cluster and dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for shard, *found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts, sums = (np.frombuffer(b, np.int64).reshape(clusters, -1) for b in found)
                if shard in totals:
                    totals[shard][0] += counts
                    totals[shard][1] += sums
                else:
                    totals[shard] = [counts.copy(), sums.copy()]
        for shard, (counts, sums) in totals.items():
            cluster, column = np.indices(sums.shape)
            arrays = [np.full(sums.size, shard, np.int32), cluster.ravel(), column.ravel(), sums.ravel(), np.repeat(counts, sums.shape[1])]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["shard", "cluster", "place", "total", "members"])

    return run


def _members(clusters: int):
    def run(group: pa.Table) -> pa.Table:
        cluster, distance = _nearest(group, clusters)
        ids = next(ids for shard, ids in zip(group.column("shard").to_pylist(), group.column("ids").to_pylist(), strict=True) if not shard)
        return pa.table({"id": pa.array(ids, pa.int64()), "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)})

    return run


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: float = 256, shards: int = 2, seed: int = 2, chunk_rows: int = 2048,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Nearest of ``clusters`` centroids for each vector after ``rounds`` rounds of k-means, in whole numbers throughout.

    Components are multiplied by ``scale`` and rounded down. The first centroids are
    the vectors with the smallest hash of ``seed`` and id. Vectors are stored in
    ``shards`` column blocks. In each round a task works out exact partial distances
    from one column block to the same slice of the centroids; grouping by row block
    adds them up and finds the nearest centroid. Each column block then updates its
    own slice of the centroids from sums that tasks gather first. An empty cluster
    keeps its centroid, and the smaller number wins a tie.

    A row block holds ``chunk_rows`` vectors. Only centroids pass through the driver. Vectors of another size, and those that
    are null or hold null or non-finite components, are left out; rows that repeat
    count each. Squared distances must fit 64 bits. Fewer vectors than ``clusters``
    give as many centroids. An empty table gives an empty result.

    Returns id, cluster, distance (squared), cluster_inertia, inertia (distances
    summed over the cluster and over all) and centroid_sha256.
    """
    value = F.col(vector_column)
    sound = (F.size(value) == size) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where(F.coalesce(sound, F.lit(False))).select(F.col(id_column).cast("long").alias("id"), value.cast("array<double>").alias("vector"))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(place.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.floor(np.array([r["vector"] for r in first]).reshape(-1, size) * scale).astype(np.int64)
    found = len(centroids)

    slices = stored(kept.mapInArrow(_cut(size, shards, scale, chunk_rows), SLICE_COLUMNS), "vector-slices")
    widths = [part.shape[1] for part in np.array_split(centroids, shards, axis=1)]
    starts = np.cumsum([0, *widths])

    def measured(carried: str) -> DataFrame:
        """The column blocks with their partial distances, and with one of their own columns."""
        apart = slices.mapInArrow(_partial_distances(centroids, shards), f"{SLICE_COLUMNS}, apart binary")
        return apart.select("chunk", "shard", "rows", "apart", carried).groupBy("chunk")

    for _ in range(rounds):
        sums = measured("values").applyInArrow(_member_sums(found, widths), "shard int, counts binary, sums binary")
        sums = sums.mapInArrow(_task_sums(found), "shard int, cluster long, place long, total long, members long")
        for r in sums.groupBy("shard", "cluster", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).where("members > 0").collect():
            centroids[r["cluster"], starts[r["shard"]] + r["place"]] = r["total"] // r["members"]

    nearest = stored(measured("ids").applyInArrow(_members(found), "id long, cluster int, distance long"), "vector-clusters")
    inertia = {r["cluster"]: r["inertia"] for r in nearest.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)]
    summary = vectors.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    joined = nearest.join(summary, "cluster")
    return joined.select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return cluster_vectors(table(spark, folder, "embeddings"))
