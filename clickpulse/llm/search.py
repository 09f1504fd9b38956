"""Exact top-k inner-product search over integer vectors.

Vectors are processed by descending length. All are rotated onto the
principal axes of the collection, so the first coordinates carry most of a
product; the rest is bounded by the lengths of the two remainders
(Cauchy-Schwarz). Only pairs whose bound reaches the query's current k-th
score get their exact integer product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import stage
from clickpulse.session import table_path

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
LEADING = 16
# Room for rounding in the rotated coordinates, relative to the two lengths.
SLACK = 1e-9

_BLOCK = "block long, longest double, ids binary, vectors binary"


def _matrix(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(vectors, np.int64).reshape(len(numbers), -1)


def integer_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector, length) with components floor(scale * x). Vectors
    that are null, empty, or hold a null, NaN or infinite component take no
    part. A repeated id counts once, with its smallest vector."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    whole = F.col("wide").isNotNull() & (F.size("wide") > 0) & F.forall(
        "wide", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return (embeddings.select("vec_id", wide.alias("wide")).where(F.col("vec_id").isNotNull() & whole)
            .select("vec_id", F.transform("wide", lambda x: F.floor(x * scale)).alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector"))
            .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))))


def pack(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` vectors each, in descending order of length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            values = batch.column("vector")
            for first in range(0, batch.num_rows, size):
                part = values.slice(first, size)
                made += 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([made]), pa.array([batch.column("length")[first].as_py()]),
                    pa.array([batch.column("vec_id").slice(first, size).to_numpy().astype(np.int64).tobytes()],
                             pa.binary()),
                    pa.array([part.flatten().to_numpy().astype(np.int64).tobytes()], pa.binary())],
                    names=["block", "longest", "ids", "vectors"])

    ordered = vectors.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(
        F.desc("length"), "vec_id")
    return ordered.mapInArrow(run, _BLOCK)


def principal_axes(blocks: DataFrame) -> np.ndarray:
    """Right singular vectors of the collection, strongest first, from the
    sum of the blocks' Gram matrices (one small matrix per task)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for ids, vectors in zip(batch.column("ids"), batch.column("vectors")):
                part = _matrix(ids.as_py(), vectors.as_py())[1].astype(np.float64)
                total = total + part.T @ part
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = (blocks.select("ids", "vectors").mapInArrow(run, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toPandas())
    width = int(round(len(cells) ** 0.5))
    return np.linalg.eigh(cells.value.to_numpy().reshape(width, width))[1][:, ::-1]


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  axes: np.ndarray, floors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ids and scores of up to ``k`` best vectors of a block for each
    query, best first and ties to the smaller id. Scores below the query's
    floor may be left out. A vector with the query's id is no candidate."""
    turned, others = queries @ axes, vectors @ axes
    rest = [np.sqrt((x[:, LEADING:] ** 2).sum(axis=1)) for x in (turned, others)]
    lengths = [np.sqrt((x ** 2).sum(axis=1)) for x in (turned, others)]
    bounds = (turned[:, :LEADING] @ others[:, :LEADING].T + np.outer(*rest)
              + SLACK * (np.outer(*lengths) + 1))
    bounds[query_ids[:, None] == ids[None, :]] = -np.inf
    found = []
    for query, bound, floor in zip(queries, bounds, floors):
        left = np.flatnonzero(bound > -np.inf)
        if len(left) > k:
            likely = np.argpartition(-bound, k)[:k]
            floor = max(floor, (vectors[likely] @ query).min())
        left = left[bound[left] >= floor]
        scores = vectors[left] @ query
        order = np.lexsort((ids[left], -scores))[:k]
        found.append((ids[left][order], scores[order]))
    return found


def top_products(embeddings: DataFrame, is_query: Column, k: int, scale: int = 1024) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    Returns (query_id, rank, vec_id, score), fewer than ``k`` rows where there
    are fewer vectors, ties to the smaller id. All vectors must have the same
    number of components. Query blocks first meet the block of the longest
    vectors, which gives each query a floor; then each query block meets only
    the blocks that are long enough to reach one of its floors.
    """
    spark = embeddings.sparkSession
    vectors = stage(integer_vectors(embeddings, scale), "vectors")
    candidates = stage(pack(vectors, CANDIDATE_BLOCK), "candidates")
    head = candidates.orderBy(F.desc("longest"), "block").limit(1).collect()
    schema = "query_id long, vec_id long, score long"
    if not head:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    axes = spark.sparkContext.broadcast(principal_axes(candidates))
    longest = spark.sparkContext.broadcast((bytes(head[0].ids), bytes(head[0].vectors)))
    first = head[0].block

    def with_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, others = _matrix(*longest.value)
        for batch in batches:
            for row in batch.to_pylist():
                numbers, queries = _matrix(row["ids"], row["vectors"])
                met = best_in_block(numbers, queries, ids, others, axes.value,
                                    np.full(len(numbers), -np.inf), k)
                floor = np.array([scores[-1] if len(scores) == k else -np.inf for _, scores in met])
                lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
                # The shortest length with which a vector can reach some floor.
                needed = np.where(lengths > 0, floor / np.maximum(lengths, 1), -np.inf)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["ids"]]), pa.array([row["vectors"]]), pa.array([floor.tobytes()]),
                    pa.array([float(needed.min())])], names=["query_ids", "queries", "floors", "needed"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                numbers, queries = _matrix(row["query_ids"], row["queries"])
                ids, others = _matrix(row["ids"], row["vectors"])
                found = best_in_block(numbers, queries, ids, others, axes.value,
                                      np.frombuffer(row["floors"]), k)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(numbers, [len(best) for best, _ in found])),
                    pa.array(np.concatenate([best for best, _ in found])),
                    pa.array(np.concatenate([scores for _, scores in found]))],
                    names=["query_id", "vec_id", "score"])

    queries = pack(vectors.where(is_query), QUERY_BLOCK).mapInArrow(
        with_floors, "query_ids binary, queries binary, floors binary, needed double")
    # One row per block of thousands of vectors: the list of blocks is short.
    blocks = candidates.select("block", "longest")
    pairs = queries.join(blocks, (F.col("longest") * (1 + SLACK) >= F.col("needed")) | (F.col("block") == first))
    met = pairs.join(candidates.drop("longest"), "block").repartition("block", "needed")
    best = met.mapInArrow(meet, schema)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return top_products(embeddings, F.col("vec_id") % 100 == 0, k=10)
