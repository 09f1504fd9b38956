"""Shards of near-equal size by histogram sort.

Documents are ordered by a key that puts equal texts next to each other. The
bytes below a set of candidate boundaries are counted exactly, the candidates
are refined around each wanted split until every count is close enough, and
only then do the documents move, once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import stage
from clickpulse.session import table_path

KEY_BITS = 63
COPY_BITS = 23
PROBES = 16
TOLERANCE = 0.05
PIECES_PER_SHARD = 8
PIECE_ROWS = 500_000
ROW_BYTES = 8


@dataclass(frozen=True)
class Pieces:
    """Key ranges of near-equal size, and what lies before each."""

    splitters: np.ndarray
    rows_before: np.ndarray
    bytes_before: np.ndarray
    rows: int
    bytes: int


def with_key(documents: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 8) and ``place``, 40 bits of
    the text's hash followed by 23 bits of the id's, so that a large group of
    copies can still be cut."""
    text, copy = F.xxhash64("text"), F.xxhash64(F.lit("id"), "doc_id")
    return documents.withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES,
        "place": F.shiftleft(F.shiftrightunsigned(text, 64 - KEY_BITS + COPY_BITS), COPY_BITS)
        .bitwiseOR(F.shiftrightunsigned(copy, 64 - COPY_BITS))})


def _below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact rows and bytes with a key below each probe (sorted)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sizes = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1)
        for batch in batches:
            slot = np.searchsorted(probes, batch.column("place").to_numpy(), side="right")
            rows += np.bincount(slot, minlength=len(rows))
            sizes += np.bincount(slot, weights=batch.column("size").to_numpy(), minlength=len(rows))
        seen = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(rows[seen]),
                                          pa.array(sizes[seen].astype(np.int64))], names=["slot", "n", "size"])

    counts = (keys.mapInArrow(run, "slot long, n long, size long").groupBy("slot")
              .agg(F.sum("n").alias("n"), F.sum("size").alias("size")).toPandas())
    found = np.zeros((2, len(probes) + 1), np.int64)
    found[0, counts.slot], found[1, counts.slot] = counts.n, counts["size"]
    rows, sizes = np.cumsum(found, axis=1)
    return rows[:-1], sizes[:-1]


def find_pieces(keys: DataFrame, shards: int) -> Pieces:
    """Split the keys into pieces of near-equal bytes, several per shard.

    A split is settled when the bytes below it are within ``TOLERANCE`` of a
    piece from its target, or when its key cannot be refined any more. The
    driver holds ``PROBES`` counters per piece. Small groups of copies are
    never cut: probes fall inside a group only when it spans a whole interval.
    """
    rows, total = keys.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    amount = max(PIECES_PER_SHARD * shards, -(-rows // PIECE_ROWS))
    targets = total * np.arange(1, amount) / amount
    low, high = np.zeros(len(targets), np.int64), np.full(len(targets), (1 << KEY_BITS) - 1)
    best, gap = high.copy(), np.full(len(targets), np.inf)
    open_ = np.arange(len(targets)) if total else np.arange(0)
    while len(open_):
        step = (high[open_] - low[open_]) // (PROBES + 1)
        probes = low[open_, None] + np.maximum(step, 1)[:, None] * np.arange(1, PROBES + 1)
        coarse = probes >> COPY_BITS << COPY_BITS
        probes = np.where(coarse > low[open_, None], coarse, probes)
        probes = np.unique(np.minimum(probes, high[open_, None]))
        _, below = _below(keys, probes)
        for i in open_:
            first = np.searchsorted(probes, low[i])
            last = np.searchsorted(probes, high[i], side="right")
            near = first + np.abs(below[first:last] - targets[i]).argmin()
            if abs(below[near] - targets[i]) < gap[i]:
                best[i], gap[i] = probes[near], abs(below[near] - targets[i])
            cut = np.searchsorted(below, targets[i], side="right")
            if cut > 0:
                low[i] = max(low[i], probes[cut - 1])
            if cut < len(probes):
                high[i] = min(high[i], probes[cut])
        open_ = open_[(gap[open_] > TOLERANCE * total / amount) & (high[open_] - low[open_] > 1)]
    splitters = np.unique(best)
    rows_below, bytes_below = _below(keys, splitters)
    return Pieces(splitters, np.append(0, rows_below), np.append(0, bytes_below), rows, total)


def _positions(keyed: DataFrame, pieces: Pieces) -> DataFrame:
    """Exchange the rows by piece and add ``row`` and ``shard_bytes``, the
    row's number and the bytes before its middle in the whole order. A small
    group of copies counts as one item."""
    known = keyed.sparkSession.createDataFrame(
        [(i, *map(int, x)) for i, x in enumerate(zip(pieces.rows_before, pieces.bytes_before))],
        "piece int, rows_before long, bytes_before long")
    splitters = keyed.sparkSession.sparkContext.broadcast(pieces.splitters)

    @F.pandas_udf("int")
    def piece_of(place):
        import pandas as pd
        return pd.Series(np.searchsorted(splitters.value, place.to_numpy(), side="right").astype(np.int32))

    group = F.shiftright("place", COPY_BITS)
    ordered = Window.partitionBy("piece").orderBy("place", "doc_id", "size")
    copies = Window.partitionBy("piece", group)
    return (keyed.withColumn("piece", piece_of("place"))
            .withColumns({"row": F.row_number().over(ordered) - 1,
                          "until": F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0))})
            .withColumns({"group_size": F.sum("size").over(copies), "group_until": F.max("until").over(copies)})
            .join(F.broadcast(known), "piece")
            .withColumn("row", F.col("row") + F.col("rows_before")))


def shard_documents(documents: DataFrame, shards: int, together: float = 0.01) -> DataFrame:
    """The documents with their ``size``, ``shard`` and ``slot`` in the shard.

    Shards take consecutive stretches of the order, so each is within one
    document of its even share of the bytes, or within ``together`` of a
    share where equal texts are kept in one shard. Slots count from 0 without
    gaps. Null texts are empty; repeated rows all get slots. A document larger
    than a share can leave a neighbouring shard empty.
    """
    keyed = with_key(documents)
    keys = stage(keyed.select("place", "doc_id", "size"), "shard-keys")
    pieces = find_pieces(keys.select("place", "size"), shards)
    share = max(pieces.bytes, 1) / shards
    middle = F.when(F.col("group_size") <= together * share, F.col("group_until") - F.col("group_size") / 2
                    ).otherwise(F.col("until") - F.col("size") / 2) + F.col("bytes_before")
    shard: Column = F.least(F.floor(middle / share), F.lit(shards - 1)).cast("int")
    opens = {row.shard: row.first for row in _positions(keys, pieces).groupBy(shard.alias("shard"))
             .agg(F.min("row").alias("first")).collect()}
    first = F.create_map(*(F.lit(x) for pair in opens.items() for x in pair)) if opens else F.lit(None)
    placed = _positions(keyed, pieces).withColumn("shard", shard)
    slot = F.col("row") - first[F.col("shard")] if opens else F.lit(0)
    return placed.select(*documents.columns, "size", "shard", slot.cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return shard_documents(documents, 24).select(
        "doc_id", "size", checksum.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
