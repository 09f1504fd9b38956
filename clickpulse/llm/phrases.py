"""Phrases whose words stand together more often than chance has it.

Counting all word sequences is a sort of suffix pointers: suffixes that agree
in their first k words are one equal partition, whose size is the count of
that phrase. Each slice of text sorts its own suffixes and sends every distinct
phrase on with its count. Phrases are routed by all of their leading words, so
that a part holds at most one entry per slice for any of them, however frequent
it is. A part first drops the bins that are too small to hold a frequent phrase,
then a three-way quicksort goes through the rest word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickpulse.llm.arrow_text import byte_view, text_slices
from clickpulse.llm.joins import attach
from clickpulse.llm.storage import stage
from clickpulse.session import table_path

LEAST, LONGEST, REPORTED = 10, 3, 2000
COVERED = 50  # percent of a phrase's occurrences that lie in one longer phrase
SLICE_BYTES, PART_BYTES = 8 << 20, 32 << 20
ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
BLANK = np.isin(np.arange(256), list(b" \t"))
_BYTES = np.arange(256)
_FOLD = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_ODD = np.uint64(0x9E3779B97F4A7C15)
HALF = (1 << 15) - 1


def words_of(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of some texts, the word at each place (by number), and the
    piece of text that each place belongs to."""
    inside = ~(ENDS_PIECE | BLANK)[data]
    edge = np.zeros(len(data), bool)
    edge[starts[:-1][np.diff(starts) > 0]] = True
    opens = inside & np.append(True, ~inside[:-1] | edge[1:])[:len(data)]
    first = np.flatnonzero(opens)
    piece = np.cumsum(ENDS_PIECE[data] | edge)[first]
    before = np.append(np.cumsum(inside)[first] - 1, inside.sum())
    texts = pa.Array.from_buffers(pa.large_string(), len(first), [
        None, pa.py_buffer(before.astype(np.int64)), pa.py_buffer(_FOLD[data[inside]])])
    coded = texts.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), piece


def distinct_phrases(codes: np.ndarray, piece: np.ndarray, size: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Every phrase of up to ``longest`` words once, with its count. ``size``
    stands for "no further word"; the phrase of no words counts all places."""
    table, counts = [np.full((1, longest), size)], [np.array([len(codes)])]
    at, group = np.arange(len(codes)), np.zeros(len(codes), np.int64)
    for length in range(1, longest + 1):
        on = at + length - 1 < len(codes)
        at, group = at[on], group[on]
        on = piece[at] == piece[at + length - 1]
        at, group = at[on], group[on]
        _, example, group, count = np.unique(group * (size + 1) + codes[at + length - 1], return_index=True,
                                             return_inverse=True, return_counts=True)
        rows = np.full((len(example), longest), size)
        for word in range(length):
            rows[:, word] = codes[at[example] + word]
        table.append(rows)
        counts.append(count)
    return np.concatenate(table), np.concatenate(counts)


def _columns(longest: int) -> list[str]:
    """Word numbers as two short columns each: the upper halves are nearly all
    zero, so a shuffle compresses them to nothing."""
    return [f"{half}_{i}" for i in range(longest) for half in ("low", "high")]


def _routed(documents: DataFrame, parts: int, longest: int) -> DataFrame:
    """Distinct phrases of each slice by language and part: the words that occur
    in them and, per phrase, the numbers of its words and its count."""

    def routes(words: pa.Array, table: np.ndarray) -> np.ndarray:
        marks = np.array([*(xxh64_intdigest(word) for word in words.to_pylist()), 0], np.uint64)
        total = np.zeros(len(table), np.uint64)
        for column in table.T:
            total = (total ^ marks[column]) * _ODD
            total ^= total >> np.uint64(29)
        return (total % np.uint64(parts)).astype(np.int64)

    def packed(language: str, data: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        words, codes, piece = words_of(data, starts)
        size = len(words)
        table, counts = distinct_phrases(codes, piece, size, longest)
        part = routes(words, table)
        order = np.argsort(part, kind="stable")
        part, table, counts = part[order], table[order], counts[order]
        opens = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        row = np.repeat(np.arange(len(opens)), np.diff(np.append(opens, len(part))))
        # Words are numbered anew within each part.
        used, own = np.unique((row[:, None] * (size + 1) + table).ravel(), return_inverse=True)
        first = np.searchsorted(used, np.arange(len(opens) + 1) * (size + 1))
        own = own.reshape(table.shape) - first[row][:, None]
        number = used % (size + 1)
        listed = words.take(pa.array(number, mask=number == size)).cast(pa.string())
        lists = lambda values, kind: pa.ListArray.from_arrays(
            pa.array(np.append(opens, len(part)).astype(np.int32)), pa.array(values.astype(kind)))
        return pa.RecordBatch.from_arrays([
            pa.array([language] * len(opens), pa.string()), pa.array(part[opens]),
            pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), listed),
            *(lists(half, np.int16) for column in own.T for half in (column & HALF, column >> 15)),
            lists(counts, np.int32)],
            names=["lang", "part", "words", *_columns(longest), "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), language))
                data, starts = byte_view(texts)
                for i, j in text_slices(starts, SLICE_BYTES):
                    if starts[j] > starts[i]:
                        yield packed(language, data[starts[i]:starts[j]], starts[i:j + 1] - starts[i])

    numbers = ", ".join(f"{name} array<smallint>" for name in _columns(longest))
    return documents.mapInArrow(run, f"lang string, part long, words array<string>, {numbers}, counts array<int>")


def equal_partitions(table: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """Rows of ``table`` that occur at least ``least`` times, with their count.

    A multikey quicksort: a pivot splits the pointers by their word at the
    current depth, and those equal to it go on to the next word. A partition
    with too few occurrences is dropped, as no row in it can have enough.
    """
    open_ = [(np.arange(len(table)), 0)]
    while open_:
        at, depth = open_.pop()
        total = int(counts[at].sum())
        if total < least:
            continue
        if depth == table.shape[1]:
            yield table[at[0]], total
            continue
        symbols = table[at, depth]
        pivot = np.partition(symbols, len(symbols) // 2)[len(symbols) // 2]
        open_ += [(at[symbols < pivot], depth), (at[symbols == pivot], depth + 1), (at[symbols > pivot], depth)]


def phrase_counts(documents: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """(lang, words, count) of all phrases of up to ``longest`` words that occur
    at least ``least`` times in a language. No words stand for all places.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends into pieces;
    a phrase lies within one. A null text is empty, a null lang is ``und``.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    names = _columns(longest)

    def counted(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        words = pa.chunked_array([row["words"].values for row in rows]).combine_chunks().dictionary_encode("encode")
        shift = np.repeat(np.cumsum([0, *(len(row["words"]) for row in rows)], dtype=np.int32)[:-1], [len(row["counts"]) for row in rows])
        numbers = words.indices.to_numpy()
        join = lambda name: np.concatenate([row[name].values.to_numpy() for row in rows]).astype(np.int32)
        table, counts = np.stack([numbers[join(low) + (join(high) << 15) + shift]
                                  for low, high in zip(names[::2], names[1::2])], 1), join("counts")
        bins = 1 << max(len(table).bit_length() + 1, 4)
        key = np.zeros(len(table), np.uint64)
        for column in table.T:
            key = (key ^ column.astype(np.uint64)) * _ODD
            key ^= key >> np.uint64(29)
        key = (key % np.uint64(bins)).astype(np.int64)
        kept = np.bincount(key, counts, bins)[key] >= least
        found = list(equal_partitions(table[kept], counts[kept], least))
        if found:
            texts = words.dictionary.take(pa.array(np.concatenate([row for row, _ in found])))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * longest), texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows[0]["lang"]] * len(found), pa.string()), lists,
                 pa.array([count for _, count in found], pa.int64())], names=["lang", "words", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in ["words", *names, "counts"]}
                row |= {name: batch.column(name)[i].as_py() for name in ("lang", "part")}
                if held and (row["lang"], row["part"]) != (held[0]["lang"], held[0]["part"]):
                    yield from counted(held)
                    held = []
                held.append(row)
        if held:
            yield from counted(held)

    parts = max(16, -(-size // PART_BYTES))
    # A fixed number of partitions keeps a task's input near one part.
    routed = _routed(texts, parts, longest).repartition(4 * parts, "lang", "part")
    found = routed.sortWithinPartitions("lang", "part").mapInArrow(run, "lang string, words array<string>, count long")
    return found.withColumn("words", F.filter("words", lambda word: word.isNotNull()))


def collocations(documents: DataFrame, least: int = LEAST, longest: int = LONGEST,
                 reported: int = REPORTED) -> DataFrame:
    """The ``reported`` strongest phrases of two or more words per language.

    A phrase of count a is cut in two parts of counts l and r where
    floor(1000000 * a * a / (l * r)) is least (of equal cuts the first). A phrase
    is left out if a longer one covers half of its occurrences. Ties go to the
    larger count, then to the phrase that is first in byte order. Repeated rows
    count again, other columns are ignored, an empty table gives no phrase.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    counts = stage(phrase_counts(documents, least, longest), "phrases")
    named = counts.select("lang", F.array_join("words", " ").alias("phrase"), "count", F.size("words").alias("size"))
    cut = F.sequence(F.lit(1), F.size("words") - 1)
    text = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    longer = counts.where("size(words) >= 2")
    cuts = stage(longer.select("lang", "words", F.col("count").alias("a"), F.explode(cut).alias("k")).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "k", text(F.lit(1), F.col("k")).alias("left"),
        text(F.col("k") + 1, F.size("words") - F.col("k")).alias("right")), "cuts")
    part = lambda side, name: named.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
    left = stage(attach(cuts, part("left", "l"), ["lang", "left"]), "left-parts")
    known = attach(left, part("right", "r"), ["lang", "right"])
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    score = F.call_function("div", whole("a") * whole("a") * F.lit(1000000), whole("l") * whole("r"))
    scored = known.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # Every shorter run of words inside a phrase, with the count of the phrase.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), lambda start: F.array_join(
            F.slice("words", start, length), " "))))
    covering = counts.where("size(words) >= 3").select("lang", F.explode(inner).alias("phrase"), "count").groupBy(
        "lang", "phrase").agg(F.max("count").alias("longer"))
    kept = scored.join(covering, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * COVERED, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    totals = named.where("size = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l",
                                            "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
