"""Benchmark items in documents, word for word or reworded.

A leak holds at least half of an item's words. Items are cut into parts of at
most 32 words, so that at least one part has half of its words there too, and
an index from words to parts counts them in every passage: no leak is lost
before the real checks. Every candidate is then read again: the longest common
subsequence of words, and for rewordings also the item's answer and its rare
words, decide whether it is a leak.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.arrow_text import byte_view, fold_case, text_slices, words
from clickpulse.session import table_path

PART_WORDS = (8, 16, 32)
BLOCKS = 3
COUNT_BITS = 16
FREQUENT = 32
CELLS = 1 << 21
LEAST_WORDS = 5
VERBATIM, PARAPHRASE, ANSWER, RARE = 0.8, 0.5, 0.7, 0.25
LEAST_RARITY = 0.01
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Parts:
    """Parts of up to ``size`` words: the item of each, how many of its words a
    passage needs, and how often each word of the vocabulary occurs in which
    part. Words of many parts have a row in ``frequent`` (``row`` is -1 for the
    others), all others a stretch of ``part`` and ``times`` from ``opens`` on."""

    size: int
    items: np.ndarray
    least: np.ndarray
    vocabulary: np.ndarray
    row: np.ndarray
    frequent: np.ndarray
    opens: np.ndarray
    part: np.ndarray
    times: np.ndarray


@dataclass(frozen=True)
class Index:
    """The benchmark by parts. Items with fewer than ``LEAST_WORDS`` words are
    in ``short``: by number of words, the hashes of whole items and the items.
    ``weights`` has how often each word occurs in an item, and its share of the
    item's rarity."""

    item_ids: list
    item_words: list[list[int]]
    answers: list[list[int]]
    weights: list[dict[int, tuple[int, float]]]
    rarity: np.ndarray
    parts: list[Parts]
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _text_words(texts: list[str]) -> list[np.ndarray]:
    data, starts = byte_view(pa.array(texts, pa.string()))
    hashes, begin, _ = words(fold_case(data), starts)
    return np.split(hashes, np.searchsorted(begin, starts[1:-1])) if texts else []


def word_rarity(documents: DataFrame) -> np.ndarray:
    """Logarithm of the inverse frequency of each of 2^16 word buckets over all
    documents, less half of its largest value: common words weigh nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            data, starts = byte_view(batch.column("text"))
            for i, j in text_slices(starts):
                hashes, _, _ = words(fold_case(data[starts[i]:starts[j]]), starts[i:j + 1] - starts[i])
                total += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counts = (documents.select("text").mapInArrow(run, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    found = np.ones(1 << COUNT_BITS)
    found[counts.bucket.to_numpy(np.int64)] += counts.n.to_numpy(np.float64)
    rarity = np.log(found.sum() / found)
    return np.maximum(rarity - rarity.max() / 2, 0)


def _rarity_of(hashes: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return rarity[(hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` words."""
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        total = total * _STEP + hashes[i:i + len(total)]
    return total


def index_parts(size: int, items: list[int], texts: list[np.ndarray]) -> Parts:
    """Index parts of items, ``texts``, by their words."""
    lengths = np.array([len(text) for text in texts])
    vocabulary, word = np.unique(np.concatenate(texts), return_inverse=True)
    pairs, times = np.unique(word * len(texts) + np.repeat(np.arange(len(texts)), lengths), return_counts=True)
    word, part = np.divmod(pairs, len(texts))
    spread = np.bincount(word, minlength=len(vocabulary))
    many = np.flatnonzero(spread * FREQUENT > len(texts))
    row = np.full(len(vocabulary), -1)
    row[many] = np.arange(len(many))
    frequent = np.zeros((len(many), len(texts)), np.float32)
    dense = row[word] >= 0
    frequent[row[word[dense]], part[dense]] = times[dense]
    return Parts(size, np.array(items), np.ceil(lengths * PARAPHRASE).astype(np.float32), vocabulary, row, frequent,
                 np.append(0, np.cumsum(spread)), part, times.astype(np.float32))


def candidates(hashes: np.ndarray, cuts: np.ndarray, parts: Parts) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, first, last) for every passage that holds enough words of a
    part. A passage is ``BLOCKS`` blocks of ``parts.size`` words, and one begins
    at every block: a leak that takes up to two blocks lies whole in one."""
    amounts = -(-np.diff(cuts) // parts.size)
    opens = np.cumsum(amounts) - amounts
    text = np.repeat(np.arange(len(amounts)), np.diff(cuts))
    block = (np.arange(len(hashes)) - cuts[text]) // parts.size
    place = np.minimum(np.searchsorted(parts.vocabulary, hashes), len(parts.vocabulary) - 1)
    known = parts.vocabulary[place] == hashes
    text, place = text[known], place[known]
    last, row, back = opens[text] + block[known], parts.row[place], block[known]
    often = row >= 0
    shows = [((last - k)[often & (back >= k)], row[often & (back >= k)]) for k in range(BLOCKS)]
    held = np.unique(np.concatenate([
        ((last - k) * len(parts.vocabulary) + place)[~often & (back >= k)] for k in range(BLOCKS)]))
    passage, place = np.divmod(held, len(parts.vocabulary))
    each = parts.opens[place + 1] - parts.opens[place]
    step = max(1, CELLS // max(parts.frequent.shape))
    owner = np.repeat(np.arange(len(amounts)), amounts)
    for start in range(0, len(owner), step):
        shown = np.zeros((min(step, len(owner) - start), len(parts.frequent)), np.float32)
        for which, word in shows:
            part = slice(*np.searchsorted(which, (start, start + step)))
            shown[which[part] - start, word[part]] = 1
        counts = shown @ parts.frequent
        own = slice(*np.searchsorted(passage, (start, start + step)))
        entry = np.arange(each[own].sum()) + np.repeat(
            parts.opens[place[own]] - (np.cumsum(each[own]) - each[own]), each[own])
        np.add.at(counts.reshape(-1), np.repeat(passage[own] - start, each[own]) * len(parts.items)
                  + parts.part[entry], parts.times[entry])
        for at, part in zip(*(x.tolist() for x in np.nonzero(counts >= parts.least))):
            document = int(owner[start + at])
            first = int(cuts[document] + (start + at - opens[document]) * parts.size)
            yield document, int(parts.items[part]), first, min(first + BLOCKS * parts.size, int(cuts[document + 1]))


def build_index(documents: DataFrame, benchmark: DataFrame) -> Index | None:
    """Index a benchmark (item_id, text and, if present, answer). Without an
    answer column the last sentence counts as the answer. The benchmark must
    fit on one machine; word frequencies cover all documents."""
    rows = benchmark.where("text is not null").orderBy("item_id", "text").collect()
    found = _text_words([row.text for row in rows])
    given = [(row.answer or "") if "answer" in benchmark.columns else
             re.split(r"(?<=[.!?])\s+", row.text.strip())[-1] for row in rows]
    if not any(map(len, found)):
        return None
    cut = [(i, part) for i, item in enumerate(found) if len(item) >= LEAST_WORDS
           for part in np.array_split(item, -(-len(item) // PART_WORDS[-1]))]
    sizes = [next(size for size in PART_WORDS if len(part) <= size) for _, part in cut]
    parts = [index_parts(size, *map(list, zip(*(x for x, own in zip(cut, sizes) if own == size))))
             for size in sorted(set(sizes))]
    short = {}
    for size in range(1, LEAST_WORDS):
        if items := [i for i, item in enumerate(found) if len(item) == size]:
            whole = np.concatenate([_runs(found[i], size) for i in items])
            order = np.argsort(whole, kind="stable")
            short[size] = whole[order], np.array(items)[order]
    rarity = word_rarity(documents)
    return Index([row.item_id for row in rows], [item.tolist() for item in found],
                 [answer.tolist() for answer in _text_words(given)],
                 [word_shares(item, rarity) for item in found], rarity, parts, short)


def word_shares(item: np.ndarray, rarity: np.ndarray) -> dict[int, tuple[int, float]]:
    """How often each word occurs in an item, and its share of the item's rarity."""
    known, times = np.unique(item, return_counts=True)
    weights = times * (_rarity_of(known, rarity) + LEAST_RARITY)
    return dict(zip(known.tolist(), zip(times.tolist(), (weights / weights.sum()).tolist())))


def cosine_of(item: np.ndarray, stretch: np.ndarray, rarity: np.ndarray) -> float:
    """TF-IDF cosine of an item and a stretch of text."""
    known, which = np.unique(np.concatenate([item, stretch]), return_inverse=True)
    weights = _rarity_of(known, rarity) + LEAST_RARITY
    a, b = (np.sqrt(np.bincount(part, minlength=len(known))) * weights
            for part in (which[:len(item)], which[len(item):]))
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def common_words(item: list[int], passage: list[int]) -> int:
    """Length of the longest common subsequence, one bit per item word."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for word in passage:
        met = row & places.get(word, 0)
        row = ((row + met) | (row - met)) & full
    return len(item) - row.bit_count()


def text_leaks(hashes: np.ndarray, cuts: np.ndarray, known: Index) -> dict[tuple[int, int], tuple[float, float, float]]:
    """(common, answer, cosine) of every (text, item) that is a leak; ``cuts``
    are the first words of the texts."""
    found: dict[tuple[int, int], tuple[float, float, float]] = {}
    whole, limits = hashes.tolist(), cuts.tolist()
    for parts in known.parts:
        for document, item, a, b in candidates(hashes, cuts, parts):
            wanted, answer, each = known.item_words[item], known.answers[item], known.weights[item]
            inside = whole[max(limits[document], a - len(wanted)):min(limits[document + 1], b + len(wanted))]
            shared = [each[word] for word in each.keys() & inside]
            reworded = sum(weight for _, weight in shared) >= RARE
            # No subsequence is longer than the number of words that occur at all.
            if sum(times for times, _ in shared) < (PARAPHRASE if reworded else VERBATIM) * len(wanted):
                continue
            common = common_words(wanted, inside) / len(wanted)
            held = common_words(answer, inside) / len(answer) if answer else 0.0
            if common >= VERBATIM or reworded and common >= PARAPHRASE and held >= ANSWER:
                cosine = cosine_of(*(np.array(text, np.uint64) for text in (wanted, inside)), known.rarity)
                key = document, item
                found[key] = max(found.get(key, (0.0, 0.0, 0.0)), (common, held, cosine))
    for size, (runs_of, items) in known.short.items():
        runs = _runs(hashes, size)
        for at in np.flatnonzero(np.isin(runs, runs_of)).tolist():
            document = int(np.searchsorted(cuts, at, side="right")) - 1
            if at + size <= cuts[document + 1]:
                for item in items[runs_of == runs[at]].tolist():
                    found[document, item] = 1.0, 1.0, 1.0
    return found


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, common, answer) for every leaked item.

    ``common`` is the share of the item's words that a stretch of the document
    holds in order, ``answer`` the same for its answer. A leak has 0.8 of the
    words, or half of them, 0.7 of the answer and a quarter of the weight of its
    rare words, as any text holds common ones. Items with fewer than
    ``LEAST_WORDS`` words must occur exactly. Null and empty texts have none.
    """
    fields = [documents.schema["doc_id"], benchmark.schema["item_id"]]
    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in fields)
    schema = f"{kinds}, cosine double, common double, answer double"
    index = build_index(documents, benchmark)
    if index is None:
        return documents.sparkSession.createDataFrame([], schema)
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            data, starts = byte_view(batch.column("text"))
            found = {}
            for i, j in text_slices(starts):
                hashes, begin, _ = words(fold_case(data[starts[i]:starts[j]]), starts[i:j + 1] - starts[i])
                cuts = np.searchsorted(begin, starts[i:j + 1] - starts[i])
                found |= {(i + text, item): leak for (text, item), leak in text_leaks(hashes, cuts, known).items()}
            if found:
                rows = batch.column("doc_id").take(pa.array([document for document, _ in found]))
                common, held, cosine = map(pa.array, zip(*found.values()))
                items = pa.array([known.item_ids[item] for _, item in found])
                yield pa.RecordBatch.from_arrays([rows, items, cosine, common, held],
                                                 names=["doc_id", "item_id", "cosine", "common", "answer"])

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in the documents, word for word or reworded."""
    return leaks(spark.read.parquet(table_path(data_dir, "documents")),
                 spark.read.parquet(table_path(data_dir, "benchmark")))
