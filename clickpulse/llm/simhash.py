"""Near-duplicate documents by SimHash fingerprints and vantage points.

Distances between unrelated 64-bit fingerprints all lie near 32, where a
single vantage-point tree can prune almost nothing for a radius of 4. The
tree's first level therefore works on parts of the fingerprint: of five parts,
two fingerprints within 4 bits agree in at least one, where their distance to
any vantage point is the same, so that shards need no overlap. Inside a shard
fingerprints are ordered by their full distance to a vantage point, and a query
visits only those that the triangle inequality leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from xxhash import xxh64_intdigest

from clickpulse.llm.arrow_text import map_texts
from clickpulse.llm.components import connected_components
from clickpulse.llm.storage import stage
from clickpulse.session import table_path

SEED = 42
SMALL_SHARD = 128


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """Replace the text by ``fingerprint``, a signed 64-bit integer.

    A bit is set if it is set in over half of the hashes of the text's word
    shingles, repeats included. A shorter text is one shingle; a text without
    words, or a null one, has fingerprint 0.
    """

    def compute(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray]:
        whole, hashes, amounts = data.tobytes(), [], []
        for first, last in zip(starts[:-1].tolist(), starts[1:].tolist()):
            words = whole[first:last].lower().split()
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            begins = np.append(0, ends)[:max(len(words) - shingle + 1, min(len(words), 1))].tolist()
            stops = (ends[shingle - 1:] - 1).tolist() or [len(joined)]
            hashes += [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begins, stops)]
            amounts.append(len(begins))
        amounts = np.array(amounts)
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8), bitorder="little").reshape(-1, 64)
        made = np.zeros(len(amounts), np.uint64)
        full = amounts > 0
        if full.any():
            opens = (np.cumsum(amounts) - amounts)[full]
            counts = np.add.reduceat(bits, opens, axis=0, dtype=np.int64)
            set_ = (2 * counts > amounts[full, None]).astype(np.uint8)
            made[full] = np.packbits(set_, axis=1, bitorder="little").view(np.uint64).ravel()
        return (made.view(np.int64),)

    return map_texts(documents, compute, [StructField("fingerprint", LongType())])


def shard_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (root, member) that connect all values within ``radius`` bits of
    each other, one per member instead of one per pair."""
    if len(values) <= SMALL_SHARD:
        close = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
        if close.sum() == len(values):
            return []
    distance = np.bitwise_count(values ^ values[0])
    order = np.argsort(distance, kind="stable")
    values, distance = values[order], distance[order].astype(np.int64)
    lower = np.searchsorted(distance, distance - radius).tolist()
    upper = np.searchsorted(distance, distance + radius, side="right").tolist()
    free, links = np.ones(len(values), bool), []
    for root in range(len(values)):
        waiting = [root] if free[root] else []
        free[root] = False
        while waiting:
            at = waiting.pop()
            a, b = lower[at], upper[at]
            near = a + np.flatnonzero(free[a:b] & (np.bitwise_count(values[a:b] ^ values[at]) <= radius))
            free[near] = False
            waiting += near.tolist()
            links += [(root, x) for x in near.tolist()]
    signed = values.view(np.int64).tolist()
    return [(signed[a], signed[b]) for a, b in links]


def close_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprint`` values that lie
    within ``radius`` bits of each other, directly or over others."""
    cuts = np.linspace(0, 64, radius + 2).astype(int).tolist()
    parts = F.array(*(F.struct(F.lit(i).alias("part"), F.shiftrightunsigned(
        F.shiftleft("fingerprint", 64 - b), 64 - (b - a)).alias("value"))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links_of(shard: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            if links := shard_links(np.concatenate(shard), radius):
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*links))), names=["a", "b"])

        shard, key = [], None
        for batch in batches:
            keys = batch.column("shard").to_numpy()
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist() if len(keys) else []
            for first, last in zip(cuts, [*cuts[1:], len(keys)]):
                if shard and keys[first] != key:
                    yield from links_of(shard)
                    shard = []
                key = keys[first]
                shard.append(values[first:last])
        if shard:
            yield from links_of(shard)

    shards = (distinct.select("fingerprint", F.explode(parts).alias("at"))
              .select("fingerprint", (F.col("at.value") * (radius + 1) + F.col("at.part")).alias("shard")))
    return (shards.repartition("shard").sortWithinPartitions("shard")
            .select("shard", "fingerprint").mapInArrow(run, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    the component is named by its smallest doc_id. Texts without words share
    fingerprint 0 and are linked like any others.
    """
    prints = stage(fingerprints(documents.select("doc_id", "text"), shingle), "fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(distinct, radius))
    named = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints in hexadecimal."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
