"""Cluster embeddings around centroids, comparing each block of vectors with few of them.

Vectors are sorted along a Hilbert curve and cut into small blocks, each stored with the
smallest and largest value of every component (a zone map). Distances between a centroid
and that box bound its distance to all vectors inside, so centroids that cannot be the
nearest one of any vector are skipped for the whole block; the rest are compared exactly.
All arithmetic is on integers, so results do not depend on how rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from revlens.session import work_path

SCALE = 256
LIMIT = 1 << 26  # components beyond it could make a squared distance overflow 64 bits
CURVE_BITS = 4
BLOCK_ROWS = 128
ASSIGNED = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
TOTALS = pa.schema([("cluster", pa.int32()), ("size", pa.int64()), ("inertia", pa.int64()), ("sums", pa.list_(pa.int64()))])


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row on the Hilbert curve through a grid of ``bits`` bits a dimension.

    The keys are byte strings that sort like the curve. The transform works on bit planes:
    from the highest on, each bit of a dimension either inverts or swaps the lower bits of
    the first dimension; a Gray code over the dimensions then gives the curve's digits.
    """
    x = np.ascontiguousarray(cells.T).astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            swap = np.where(axis >> level & 1, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(axis >> level & 1, low, swap)
            if axis is not x[0]:
                axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    planes = np.stack([x >> level & 1 for level in range(bits - 1, -1, -1)]).astype(np.uint8)  # level, dimension, row
    return np.packbits(planes.transpose(2, 0, 1).reshape(x.shape[1], -1), axis=1)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to each centroid."""
    largest = max(int(np.abs(points).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if points.shape[1] * (2 * largest) ** 2 >= 1 << 53:
        return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    p, c = points.astype(np.float64), centroids.astype(np.float64)  # whole numbers below 2**53 stay exact
    return ((p * p).sum(axis=1)[:, None] - 2 * (p @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids that may be the nearest one of some point in the box."""
    inside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    across = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((inside ** 2).sum(axis=1) <= (across ** 2).sum(axis=1).min())


def nearest(block: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points of a block, the number of each one's nearest centroid (ties: the smallest) and its squared distance."""
    low, high = (np.frombuffer(block[name], np.int32).astype(np.int64) for name in ("low", "high"))
    points = np.frombuffer(block["points"], np.int32).reshape(-1, len(low)).astype(np.int64)
    chosen = candidates(low, high, centroids)
    distances = squared_distances(points, centroids[chosen])
    best = distances.argmin(axis=1)
    return points, chosen[best], distances[np.arange(len(points)), best]


def whole_vectors(vectors: DataFrame, key: str, vector: str, dimensions: int) -> DataFrame:
    """(key, point): vectors with exactly ``dimensions`` finite components, each as floor(256 * x)."""
    usable = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * SCALE < LIMIT))
    point = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.where(usable).select(F.col(key).alias("key"), point.alias("point"))


def zone_blocks(points: DataFrame, dimensions: int) -> DataFrame:
    """Points in the order of a Hilbert curve as blocks (keys, points, low, high), written to a shared folder.

    Equal points are dealt by their keys, so none is too common for one task."""
    spark = points.sparkSession
    bounds = points.agg(*[f(F.col("point")[i]) for f in (F.min, F.max) for i in range(dimensions)]).first()
    floor, top = np.array([b or 0 for b in bounds], np.int64).reshape(2, dimensions)
    width = top - floor + 1

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((matrix(batch) - floor) << CURVE_BITS) // width
            places = pa.array([k.tobytes() for k in hilbert_keys(cells, CURVE_BITS)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, places], ["key", "point", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, values = range(0, batch.num_rows, BLOCK_ROWS), matrix(batch).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array([*starts, batch.num_rows], pa.int32()), batch.column("key"))
            parts = [values[at:at + BLOCK_ROWS] for at in starts]
            columns = [pa.array([view(part).tobytes() for part in parts], pa.binary())
                       for view in (np.asarray, lambda part: part.min(axis=0), lambda part: part.max(axis=0))]
            yield pa.RecordBatch.from_arrays([keys, *columns], ["keys", "points", "low", "high"])

    located = points.mapInArrow(locate, StructType([*points.schema.fields, StructField("place", BinaryType())]))
    ordered = located.repartitionByRange("place", F.xxhash64("key")).sortWithinPartitions("place").select("key", "point")
    fields = [StructField("keys", ArrayType(points.schema["key"].dataType)), *(StructField(n, BinaryType()) for n in ("points", "low", "high"))]
    folder = work_path(spark, "vector-blocks")
    ordered.mapInArrow(cut, StructType(fields)).write.parquet(folder)
    return spark.read.parquet(folder)


def cluster_totals(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Of each non-empty cluster: its size, the sum of its squared distances and the sum of its points."""
    dimensions = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, inertia = np.zeros((2, len(centroids)), np.int64)
        sums = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                points, cluster, distance = nearest(block, centroids)
                np.add.at(size, cluster, 1)
                np.add.at(inertia, cluster, distance)
                np.add.at(sums, cluster, points)
        rows = [{"cluster": int(c), "size": int(size[c]), "inertia": int(inertia[c]), "sums": sums[c].tolist()} for c in np.flatnonzero(size)]
        yield pa.RecordBatch.from_pylist(rows, TOTALS)

    partial = blocks.select("points", "low", "high").mapInArrow(add_up, "cluster int, size long, inertia long, sums array<long>")
    total = partial.groupBy("cluster").agg(F.sum("size"), F.sum("inertia"), *[F.sum(F.col("sums")[i]) for i in range(dimensions)])
    return {row[0]: (row[1], row[2], list(row[3:])) for row in total.collect()}


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", dimensions: int = 64,
                    clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Assign every usable vector to one of ``clusters`` centroids found in ``rounds`` rounds of k-means.

    Centroids start as the vectors whose SHA-256 of ``seed:key`` is smallest and move to the
    rounded-down mean of their vectors; one without vectors stays. Ties go to the smaller number.
    Returns the key, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and
    ``centroid_sha256``. Left out are vectors that are null, of another length, with a null or
    non-finite component, or with one of 2**18 or more, whose distances could exceed 64 bits.
    Repeated rows are kept, a null key counts as empty text, other columns are dropped, and with
    fewer vectors than clusters each starts one. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    points = whole_vectors(vectors, key, vector, dimensions)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))).cast("binary"), 256)
    first = points.select(drawn.alias("drawn"), "point").orderBy("drawn", "point").limit(clusters).collect()
    out = StructType([StructField(key, points.schema["key"].dataType), *StructType.fromDDL(ASSIGNED).fields])
    if not first:
        return spark.createDataFrame([], out)
    centroids = np.array([row["point"] for row in first], np.int64)
    blocks = zone_blocks(points, dimensions)
    for _ in range(rounds):
        for cluster, (size, _, sums) in cluster_totals(blocks, centroids).items():
            centroids[cluster] = [total // size for total in sums]
    inertia = {cluster: total[1] for cluster, total in cluster_totals(blocks, centroids).items()}
    of_cluster = np.array([inertia.get(c, 0) for c in range(len(centroids))])
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in ("points", "low", "high")}
                _, cluster, distance = nearest(block, centroids)
                columns = [batch.column("keys")[row].values, pa.array(cluster, pa.int32()), pa.array(distance), pa.array(of_cluster[cluster]),
                           pa.array(np.full(len(cluster), sum(inertia.values()))), pa.array([digests[c] for c in cluster])]
                yield pa.RecordBatch.from_arrays(columns, out.names)

    return blocks.mapInArrow(assign, out)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters, with the tightness of each cluster and of the whole."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
