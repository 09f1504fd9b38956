"""Exact repeated byte spans across documents.

Sorting every suffix of a corpus is out of reach, and most of it occurs once.
So each 50-byte window first picks an anchor, its 16-byte string with the
smallest hash: equal windows pick equal anchors. An anchor whose surroundings
(all windows that can hold it) already occur in an earlier document settles
all of them at once. Only anchors with several surroundings need more. Their
fragments are sorted column by column: each round puts one more symbol in
front of every fragment, updates the order (the collection's Burrows-Wheeler
order) and the common prefixes, and reads the columns one after the other from
a file.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.arrow_text import byte_view, text_numbers, text_slices
from clickpulse.llm.storage import stage
from clickpulse.session import table_path

SPAN, ANCHOR = 50, 16
LEFT = SPAN - ANCHOR
FRAGMENT = LEFT + SPAN
OUTSIDE = 0xFF  # no byte of UTF-8
PART_BYTES = 16 << 20
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _planes(values: np.ndarray) -> bytes:
    """Numbers by byte significance, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _padded(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with at least SPAN outside bytes around each, and their starts."""
    text = text_numbers(starts)
    out = np.full(len(data) + SPAN * (len(starts) + 1), OUTSIDE, np.uint8)
    out[np.arange(len(data)) + SPAN * (text + 1)] = data
    return out, starts[:-1] + SPAN * np.arange(1, len(starts))


def _eights(padded: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """The eight bytes from each place on (or from the given places) as a number."""
    views = np.lib.stride_tricks.as_strided(padded, (len(padded) - 7, 8), (1, 1))
    return np.ascontiguousarray(views if at is None else views[at]).view(np.uint64).ravel()


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each stretch of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return values if done == width else pick(values[:len(values) - (width - done)], values[width - done:])


def _anchor_hash(eight: np.ndarray, later: np.ndarray) -> np.ndarray:
    mixed = (eight * _ODD[0]) ^ (eight >> np.uint64(29)) ^ (later * _ODD[1])
    mixed *= _ODD[0]
    return mixed ^ (mixed >> np.uint64(31))


def anchors(padded: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all windows inside the texts."""
    eight = _eights(padded)
    hashes = _anchor_hash(eight[:-8], eight[8:])
    least = _slide(hashes, LEFT + 1, np.minimum)
    # Windows that leave their text pick nothing.
    mark = np.zeros(len(least) + 1, np.int32)
    long = sizes >= SPAN
    np.add.at(mark, first[long], 1)
    np.add.at(mark, first[long] + sizes[long] - SPAN + 1, -1)
    least[np.cumsum(mark[:-1]) == 0] = 0
    picked = _slide(least, LEFT + 1, np.maximum)
    at = np.flatnonzero(hashes[LEFT:LEFT + len(picked)] == picked) + LEFT
    return at, hashes[at]


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the numbers over all bits, one to one."""
    for odd, shift in ((_ODD[0], 32), (_ODD[1], 29)):
        values = (values ^ (values >> np.uint64(shift))) * odd
    return values ^ (values >> np.uint64(32))


def _surroundings(padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the fragment around each anchor."""
    total = np.zeros(len(at), np.uint64)
    for step in (*range(0, FRAGMENT - 8, 8), FRAGMENT - 8):
        total = _mixed(total ^ _eights(padded, at - LEFT + step)) + _ODD[1]
    return total


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Where a new group starts among sorted keys."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _spread(values: np.ndarray, opens: np.ndarray, size: int) -> np.ndarray:
    return np.repeat(values, np.diff(np.append(opens, size)))


def _earlier(around: np.ndarray, kinds: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Whether an earlier document has the same anchor and surroundings. Both
    hashes must agree, which together are long enough to prove equality."""
    order = np.lexsort((kinds, around))
    opens = _groups(around[order], kinds[order])
    result = np.zeros(len(around), bool)
    if len(order):
        least = np.minimum.reduceat(documents[order], opens)
        result[order] = _spread(least, opens, len(order)) < documents[order]
    return result


def _contested(kind: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Whether an anchor occurs in more than one document."""
    order = np.argsort(kind, kind="stable")
    opens = _groups(kind[order])
    result = np.zeros(len(kind), bool)
    if len(order):
        sorted_ = documents[order]
        many = np.minimum.reduceat(sorted_, opens) != np.maximum.reduceat(sorted_, opens)
        result[order] = _spread(many, opens, len(order))
    return result


def repeated_windows(fragments: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(fragment, column) of every window that an earlier document has at the
    same distance from its anchor."""
    rows, columns = [], []
    order, common = np.arange(len(fragments)), np.zeros(len(fragments), np.uint8)
    with tempfile.TemporaryFile() as file:
        for column in range(FRAGMENT - 1, -1, -1):
            file.write(np.ascontiguousarray(fragments[:, column]))
        file.seek(0)
        for column in range(FRAGMENT - 1, -1, -1):
            symbols = np.frombuffer(file.read(len(fragments)), np.uint8)[order]
            moved = np.argsort(symbols, kind="stable")
            # The common prefix of two new neighbours is one more than the
            # least among the old neighbours between them.
            levels = [common]
            while 2 << (len(levels) - 1) <= len(common):
                half = 1 << (len(levels) - 1)
                levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
            same = np.flatnonzero(symbols[moved[1:]] == symbols[moved[:-1]])
            low, high = moved[same] + 1, moved[same + 1] + 1
            level = np.frexp((high - low).astype(np.float64))[1] - 1
            least = np.zeros(len(same), np.uint8)
            for k in np.unique(level):
                on = level == k
                least[on] = np.minimum(levels[k][low[on]], levels[k][high[on] - (1 << k)])
            common = np.zeros(len(order), np.uint8)
            common[same + 1] = least + 1
            order = order[moved]
            if column <= LEFT:
                inside = (fragments[order, column] != OUTSIDE) & (fragments[order, column + SPAN - 1] != OUTSIDE)
                owner = np.where(inside, documents[order], np.iinfo(np.int64).max)
                opens = np.flatnonzero(common < SPAN)
                hit = inside & (_spread(np.minimum.reduceat(owner, opens), opens, len(order)) < owner)
                rows.append(order[hit])
                columns.append(np.full(hit.sum(), column))
    return np.concatenate(rows), np.concatenate(columns)


def _by_document(documents: np.ndarray, places: np.ndarray, kind: int) -> pa.RecordBatch:
    order = np.lexsort((places, documents))
    documents, places = documents[order], places[order].astype(np.int32)
    opens = _groups(documents)
    return pa.RecordBatch.from_arrays([
        pa.array(documents[opens]), pa.array(np.full(len(opens), kind, np.int32)),
        pa.ListArray.from_arrays(pa.array(np.append(opens, len(places)).astype(np.int32)), pa.array(places))],
        names=["doc_id", "kind", "places"])


_PLACES = "doc_id long, kind int, places array<int>"
SETTLED, OPEN, WINDOW = 0, 1, 2


def _sketch(documents: DataFrame, parts: int) -> DataFrame:
    """Anchors of each slice by part. Of equal surroundings in a slice only
    the earliest document's travel on; the others are settled (part -1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "documents", "places", "kinds", "around"]
        for batch in batches:
            data, starts = byte_view(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for i, j in text_slices(starts, 2 << 20):
                own = starts[i:j + 1] - starts[i]
                padded, first = _padded(data[starts[i]:starts[j]], own)
                at, kinds = anchors(padded, first, np.diff(own))
                if not len(at):
                    continue
                text = np.searchsorted(first, at, side="right") - 1
                owner, place, around = ids[i:j][text], (at - first[text]).astype(np.int32), _surroundings(padded, at)
                settled = _earlier(around, kinds, owner)
                part = np.where(settled, -1, ((kinds >> np.uint64(32)) % np.uint64(parts)).astype(np.int64))
                order = np.argsort(part, kind="stable")
                opens = _groups(part[order])
                rows = [order[a:b] for a, b in zip(opens, np.append(opens[1:], len(order)))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(part[order][opens]), *(pa.array([_planes(values[row]) for row in rows], pa.binary())
                                                    for values in (owner, place, kinds.astype(np.uint32), around))],
                    names=names)

    return documents.mapInArrow(run, "part long, documents binary, places binary, kinds binary, around binary")


def _settle(sketch: DataFrame) -> DataFrame:
    """Judge the anchors of each part by their surroundings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judged(rows: list[dict]) -> Iterator[pa.RecordBatch]:
            documents, places, kinds, around = (
                np.concatenate([_numbers(row[name], kind) for row in rows]) for name, kind in (
                    ("documents", np.int64), ("places", np.int32), ("kinds", np.uint32), ("around", np.uint64)))
            settled = np.ones(len(documents), bool) if rows[0]["part"] < 0 else _earlier(around, kinds, documents)
            if settled.any():
                yield _by_document(documents[settled], places[settled], SETTLED)
            left = np.flatnonzero(~settled)
            left = left[_contested(kinds[left], documents[left])]
            if len(left):
                yield _by_document(documents[left], places[left], OPEN)

        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and (row["part"] != held[0]["part"] or row["part"] < 0):
                    yield from judged(held)
                    held = []
                held.append(row)
        if held:
            yield from judged(held)

    spread = F.when(F.col("part") < 0, F.xxhash64("places")).otherwise(F.col("part"))
    return sketch.repartition(spread).sortWithinPartitions("part").mapInArrow(run, _PLACES)


def _fragments(documents: DataFrame, contested: DataFrame, parts: int) -> DataFrame:
    """The bytes around each contested anchor, by anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = byte_view(batch.column("text"))
            ids, places = batch.column("doc_id").to_numpy(), batch.column("places")
            for i, j in text_slices(starts, 2 << 20):
                padded, first = _padded(data[starts[i]:starts[j]], starts[i:j + 1] - starts[i])
                wanted = places.slice(i, j - i)
                amounts = np.array([len(x) for x in wanted])
                text = np.repeat(np.arange(j - i), amounts)
                place = np.concatenate([x.values.to_numpy() for x in wanted])
                at = first[text] + place
                kinds = _anchor_hash(_eights(padded, at), _eights(padded, at + 8))
                part = ((kinds >> np.uint64(16)) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                opens = _groups(part[order])
                views = np.lib.stride_tricks.as_strided(padded, (len(padded) - FRAGMENT + 1, FRAGMENT), (1, 1))
                rows = [order[a:b] for a, b in zip(opens, np.append(opens[1:], len(order)))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(part[order][opens]), pa.array([_planes(ids[i:j][text[row]]) for row in rows]),
                    pa.array([_planes(place[row]) for row in rows]),
                    pa.array([views[at[row] - LEFT].tobytes() for row in rows])],
                    names=["part", "documents", "places", "fragments"])

    joined = documents.join(contested, "doc_id").select("doc_id", "text", "places")
    return joined.mapInArrow(run, "part long, documents binary, places binary, fragments binary")


def _compare(fragments: DataFrame) -> DataFrame:
    """Windows of contested anchors that occur in an earlier document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(rows: list[dict]) -> Iterator[pa.RecordBatch]:
            documents = np.concatenate([_numbers(row["documents"], np.int64) for row in rows])
            places = np.concatenate([_numbers(row["places"], np.int32) for row in rows])
            table = np.frombuffer(b"".join(row["fragments"] for row in rows), np.uint8).reshape(-1, FRAGMENT)
            which, column = repeated_windows(table, documents)
            if len(which):
                yield _by_document(documents[which], places[which] - LEFT + column, WINDOW)

        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and row["part"] != held[0]["part"]:
                    yield from compared(held)
                    held = []
                held.append(row)
        if held:
            yield from compared(held)

    return fragments.repartition("part").sortWithinPartitions("part").mapInArrow(run, _PLACES)


def repeated_places(documents: DataFrame) -> DataFrame:
    """(doc_id, settled, windows): the anchors whose whole surroundings, and the
    starts of the single windows that, occur in a document with a smaller id."""
    texts = documents.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= SPAN)).select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = max(16, -(-size // PART_BYTES))
    judged = stage(_settle(_sketch(texts, parts)), "anchors")
    gather = lambda kind: F.flatten(F.collect_list(F.when(F.col("kind") == kind, F.col("places"))))
    contested = judged.where(F.col("kind") == OPEN).groupBy("doc_id").agg(gather(OPEN).alias("places"))
    windows = _compare(_fragments(texts, contested, parts))
    return judged.where(F.col("kind") == SETTLED).unionByName(windows).groupBy("doc_id").agg(
        gather(SETTLED).alias("settled"), gather(WINDOW).alias("windows"))


def cut_repeats(documents: DataFrame) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a
    document with a smaller id.

    Returns doc_id, ``kept`` (the remaining bytes), ``n_bytes`` and ``spans``
    (begin and end of each removed run, in bytes). Matches are judged on the
    input and never cross documents; a null text is empty; ids should be unique.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = byte_view(batch.column("text"))
            kept, spans = [], []
            for i, (settled, windows) in enumerate(zip(batch.column("settled"), batch.column("windows"))):
                own = data[starts[i]:starts[i + 1]]
                change = np.zeros(len(own) + 1, np.int64)
                for places, before, after in ((settled, LEFT, SPAN), (windows, 0, SPAN)):
                    if places.is_valid and len(places):
                        at = places.values.to_numpy().astype(np.int64)
                        np.add.at(change, np.maximum(at - before, 0), 1)
                        np.add.at(change, np.minimum(at + after, len(own)), -1)
                gone = np.cumsum(change[:-1]) > 0
                kept.append(own[~gone].tobytes())
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
                spans.append([{"begin": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(np.diff(starts)),
                pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "kept", "n_bytes", "spans"])

    joined = documents.select("doc_id", "text").join(repeated_places(documents), "doc_id", "left")
    return joined.mapInArrow(
        run, "doc_id long, kept binary, n_bytes long, spans array<struct<begin: bigint, end: bigint>>")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated spans."""
    cut = cut_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
