"""Exact centroid clustering of integer vectors through dictionaries of their parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidecar_lake.session import stage

CHUNK_ROWS = 16_384
# Components below this keep every squared distance of up to 512 dimensions within 64 bits.
LARGEST = 1 << 26

RESULT = ("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
DESCRIPTION = "cluster int, cluster_inertia long, inertia long, centroid array<long>"
CHUNK = "ids array<long>, widths array<int>, sizes array<int>, entries array<int>, codes binary"


def encode_blocks(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Cut the dimensions into blocks; per block its distinct subvectors and each row's code among them.

    Neighbouring blocks are joined while the joint dictionary stays small
    against the rows, so copies of whole vectors end up in wide blocks.
    """
    blocks = [np.unique(column[:, None], axis=0, return_inverse=True) for column in vectors.T]
    blocks = [(entries, codes.ravel()) for entries, codes in blocks]
    while True:
        joined, i = [], 0
        while i < len(blocks):
            if i + 1 < len(blocks):
                (left, a), (right, b) = blocks[i : i + 2]
                pairs, codes = np.unique(a * len(right) + b, return_inverse=True)
                if len(pairs) * 8 <= len(vectors):
                    joined.append((np.hstack([left[pairs // len(right)], right[pairs % len(right)]]), codes))
                    i += 2
                    continue
            joined.append(blocks[i])
            i += 1
        if len(joined) == len(blocks):
            return blocks
        blocks = joined


def _encode_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of vectors, each as the dictionaries of its blocks and the codes of its rows."""

    def chunk(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = pa.concat_arrays([p.column("id") for p in parts])
        flat = pa.concat_arrays([p.column("vector") for p in parts]).flatten().to_numpy()
        vectors = flat.reshape(len(ids), -1)
        if np.abs(vectors).max() >= LARGEST:
            raise ValueError(f"vector components must lie within {LARGEST} for exact distances")
        blocks = encode_blocks(vectors)
        row = {
            "ids": ids.to_pylist(),
            "widths": [entries.shape[1] for entries, _ in blocks],
            "sizes": [len(entries) for entries, _ in blocks],
            "entries": np.concatenate([entries.ravel() for entries, _ in blocks]).astype(np.int32),
            "codes": np.concatenate([codes for _, codes in blocks]).astype(np.uint16).tobytes(),
        }
        types = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))

    held, rows = [], 0
    for batch in batches:
        while len(batch):
            part = batch.slice(0, CHUNK_ROWS - rows)
            batch = batch.slice(len(part))
            held.append(part)
            rows += len(part)
            if rows == CHUNK_ROWS:
                yield chunk(held)
                held, rows = [], 0
    if rows:
        yield chunk(held)


def _nearest(row: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Each vector's nearest centroid and squared distance: partial distances per dictionary entry, summed by code."""
    codes = np.frombuffer(row["codes"], np.uint16).reshape(len(row["widths"]), -1)
    total = np.zeros((codes.shape[1], len(centroids)), np.int64)
    blocks, at, dimension = [], 0, 0
    for width, size, own in zip(row["widths"], row["sizes"], codes, strict=True):
        entries = np.array(row["entries"][at : at + width * size], np.int64).reshape(size, width)
        partial = ((entries[:, None, :] - centroids[None, :, dimension : dimension + width]) ** 2).sum(axis=2)
        total += partial[own]
        blocks.append((entries, own))
        at, dimension = at + width * size, dimension + width
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster], blocks


def _sums_task(centroids: np.ndarray):
    """Per chunk the rows of every cluster and the sums of their components."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cluster, _, blocks = _nearest(row, centroids)
                total = []
                for entries, codes in blocks:
                    counts = np.bincount(cluster * len(entries) + codes, minlength=len(centroids) * len(entries))
                    total.append(counts.reshape(len(centroids), -1) @ entries)
                members = np.bincount(cluster, minlength=len(centroids))
                used = np.flatnonzero(members)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int32()), pa.array(members[used]), pa.array(list(np.hstack(total)[used]), pa.list_(pa.int64()))],
                    names=["cluster", "members", "total"],
                )

    return sums


def _assign_task(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cluster, distance, _ = _nearest(row, centroids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"]
                )

    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: str = "2") -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` exact updates.

    Takes ``vec_id`` and ``embedding``; components become the integers
    ``floor(scale * x)``, so that sums and distances are exact and reruns agree.
    The vectors whose ids have the smallest hashes are the first centroids. An
    update moves each centroid to the floored mean of its vectors; one without
    vectors stays. Of equally near centroids the one with the smaller number wins.

    Every task stores its vectors once as chunks: dictionaries of distinct
    subvectors for blocks of dimensions, and the codes of the rows. A round
    computes distances per dictionary entry and adds them up by code. Only the
    centroids and their sums pass through the driver.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid`` (its components). Vectors that are null, of another length, or
    with null or infinite components or NaN are left out; repeated rows count
    each; vectors without an id become first centroids only if there are too
    few others. With fewer vectors than clusters, each starts one. Components
    from 2**26 on are refused. Other input columns are not returned.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (x > float("-inf")) & (x < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    kept = vectors.where((F.size("embedding") == dimensions) & finite).select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], f"vec_id long, distance long, {DESCRIPTION}").select(*RESULT)
    centroids = np.array([row.vector for row in first], np.int64)
    chunks = stage(kept.mapInArrow(_encode_task, CHUNK), "vector-chunks")
    for _ in range(rounds):
        sums = chunks.drop("ids").mapInArrow(_sums_task(centroids), "cluster int, members long, total array<long>")
        summed = sums.select("cluster", "members", F.posexplode("total").alias("dimension", "total")).groupBy("cluster", "dimension")
        for row in summed.agg(F.sum("members").alias("members"), F.sum("total").alias("total")).collect():
            centroids[row.cluster, row.dimension] = row.total // row.members
    assigned = stage(chunks.mapInArrow(_assign_task(centroids), "id long, cluster int, distance long"), "vector-clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    total = sum(inertia.values())
    described = [(i, inertia.get(i, 0), total, c.tolist()) for i, c in enumerate(centroids)]
    # One row per cluster, so this side is as small as the centroids.
    described = F.broadcast(spark.createDataFrame(described, DESCRIPTION))
    return assigned.join(described, "cluster").withColumnRenamed("id", "vec_id").select(*RESULT)
