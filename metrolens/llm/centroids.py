"""Group embedding vectors around centroids, with the vectors' dimensions dealt out over tasks.

Vectors are cut into blocks of columns.  A task holds one block of a chunk
of vectors and works out exact partial distances to the same columns of
every centroid.  The partial distances of a vector are added up where its
blocks meet, which tells its nearest centroid.  Each block of columns then
averages its own part of the centroids.  Only the centroids pass through
the driver: their number and width are parameters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from metrolens.session import materialize

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SEED = 2
#: Components are whole multiples of 1 / SCALE, which makes sums and distances exact.
SCALE = 256
#: Columns in a block, and vectors in a chunk.
BLOCK_COLUMNS, CHUNK_VECTORS = 16, 2048
#: Scaled components below the first limit are exact in floating point; from the second on, squared distances
#: may not fit 64 bits.
FLOAT_LIMIT, INTEGER_LIMIT = 1 << 22, 1 << 27


def usable(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Whether a vector has the right length and only finite components of a size that can be measured."""
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < INTEGER_LIMIT / SCALE)
    return vector.isNotNull() & (F.size(vector) == dimensions) & F.forall(vector, fits)


def _chunks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Rows of (chunk, ids, blocks): up to CHUNK_VECTORS ids and their scaled components by column block."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, CHUNK_VECTORS):
                batch = whole.slice(at, CHUNK_VECTORS)
                parts = np.asarray(batch.column(1).flatten(), np.float64).reshape(-1, dimensions)
                parts = np.floor(SCALE * parts).astype(np.int32)
                blocks = [parts[:, i:i + BLOCK_COLUMNS].tobytes() for i in range(0, dimensions, BLOCK_COLUMNS)]
                ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(task << 32) + number]), ids, pa.array([blocks], pa.list_(pa.binary()))],
                    names=["chunk", "ids", "blocks"])
                number += 1

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(cut, f"chunk long, ids array<{kind}>, blocks array<binary>")


def partial_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, within some columns, of every point to every centroid; exact integers."""
    small = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) < FLOAT_LIMIT
    p, c = (x.astype(np.float64 if small else np.int64) for x in (points, centroids))
    return ((p * p).sum(1)[:, None] - 2 * (p @ c.T) + (c * c).sum(1)).astype(np.int64)


def _nearest(blocks: RDD, centroids: np.ndarray) -> RDD:
    """(chunk, (number of the nearest centroid, squared distance)) as arrays over the chunk's vectors."""
    shared = blocks.context.broadcast(centroids)

    def measure(block: tuple[int, np.ndarray]) -> np.ndarray:
        at = block[0] * BLOCK_COLUMNS
        return partial_distances(block[1], shared.value[:, at:at + BLOCK_COLUMNS])

    return (blocks.mapValues(measure).reduceByKey(np.add)
            .mapValues(lambda distances: (distances.argmin(1), distances.min(1))))


def _moved(blocks: RDD, nearest: RDD, centroids: np.ndarray) -> np.ndarray:
    """The centroids after each column block has averaged its own part of them."""
    clusters = len(centroids)

    def sums(joined: tuple) -> tuple[int, np.ndarray]:
        (block, points), (cluster, _) = joined
        total = np.zeros((clusters, points.shape[1] + 1), np.int64)
        np.add.at(total, cluster, np.column_stack([points, np.ones(len(points), np.int64)]))
        return block, total

    means = (blocks.join(nearest).map(lambda x: sums(x[1])).reduceByKey(np.add)
             .mapValues(lambda t: (t[:, -1] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1))).collectAsMap())
    moved = centroids.copy()
    for block, (filled, mean) in means.items():
        moved[filled, block * BLOCK_COLUMNS:block * BLOCK_COLUMNS + mean.shape[1]] = mean[filled]
    return moved


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors that come first by a hash of their ids, scaled to integers."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(rank.alias("rank"), "vector").orderBy("rank", "vector").limit(clusters).collect()
    return np.floor(SCALE * np.array([r["vector"] for r in rows], np.float64)).astype(np.int64)


def clustered(embeddings: DataFrame, vector: str = "embedding", dimensions: int = DIMENSIONS,
              clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """One row per usable vector: its cluster and how far it is from the centroid.

    Returns vec_id, cluster (from 0), distance (squared, in units of
    1 / SCALE squared), cluster_inertia and inertia (distances summed over
    the cluster and over all) and centroid (the final components).  Ties go
    to the smaller cluster number, and a cluster without vectors keeps its
    centroid.  Vectors that are null, of another length, or have a component
    that is null, not finite or beyond half a million are left out.
    Repeated rows count as often as they occur; with fewer vectors than
    ``clusters`` each starts a cluster; an empty table gives an empty one.
    Other columns are ignored.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.filter(usable(F.col(vector), dimensions)).select("vec_id", F.col(vector).alias("vector"))
    centroids = first_centroids(vectors, clusters, seed)
    kind = StructType([StructField("vec_id", vectors.schema["vec_id"].dataType),
                       StructField("cluster", IntegerType()), StructField("distance", LongType())])
    if len(centroids):
        chunks = materialize(_chunks(vectors, dimensions))
        dealt = materialize(chunks.select("chunk", F.posexplode("blocks").alias("block", "points"))
                            .repartition("block", "chunk"))
        blocks = dealt.rdd.map(lambda r: (r.chunk, (r.block, np.frombuffer(r.points, np.int32).reshape(
            -1, min(BLOCK_COLUMNS, dimensions - r.block * BLOCK_COLUMNS)))))
        for _ in range(rounds):
            centroids = _moved(blocks, _nearest(blocks, centroids), centroids)
        rows = (chunks.select("chunk", "ids").rdd.map(tuple).join(_nearest(blocks, centroids))
                .flatMap(lambda x: zip(x[1][0], x[1][1][0].tolist(), x[1][1][1].tolist())))
        assigned = materialize(spark.createDataFrame(rows, kind))
    else:
        assigned = spark.createDataFrame([], kind)
    final = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)],
                                  "cluster int, centroid array<long>")
    # One row per cluster, so these sums fit a broadcast.
    inertia = (assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
               .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())))
    return (assigned.join(F.broadcast(inertia.join(final, "cluster")), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def clustered_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every stored embedding, with each centroid as a checksum of its components."""
    found = clustered(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
