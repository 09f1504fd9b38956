"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from clickpulse.llm.arrow_text import byte_view, fold_of, map_texts, text_slices
from clickpulse.session import table_path

UNDETERMINED = "und"
GRAM = 3
BUCKET_BITS = 15
MAX_LANGUAGES = 2000
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Whether each code point is a letter, and its lower case."""
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    lower = np.arange(0x110000, dtype=np.uint32)
    for i in np.flatnonzero(letters):
        small = chr(i).lower()
        if len(small) == 1:
            lower[i] = ord(small)
    return letters, lower


def characters(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 texts and the start of each text among them."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[at].astype(np.uint32)
    wide = np.flatnonzero(points >= 0xC0)
    if len(wide):
        padded = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32) & 0x3F
        lead, place = points[wide], at[wide]
        one, two, three = (padded[place + k] for k in (1, 2, 3))
        points[wide] = np.where(
            lead < 0xE0, (lead & 0x1F) << 6 | one, np.where(
                lead < 0xF0, (lead & 0x0F) << 12 | one << 6 | two,
                (lead & 0x07) << 18 | one << 12 | two << 6 | three)) % 0x110000
    return points, np.searchsorted(at, starts)


def gram_buckets(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-case letters, the text of each, and the number
    of letters per text. A run of other characters counts as one blank."""
    is_letter, lower = _character_tables()
    points, first = characters(data, starts)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(first))
    letter = is_letter[points]
    letters = np.bincount(text[letter], minlength=len(starts) - 1)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    symbols = np.where(letter, lower[points], 32)[kept].astype(np.uint64)
    text = text[kept]
    if len(symbols) < GRAM:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), letters
    mixed = sum(symbols[k:len(symbols) - GRAM + 1 + k] * _MIX[k] for k in range(GRAM))
    mixed ^= mixed >> np.uint64(32)
    buckets = (mixed * _MIX[0] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    same = text[GRAM - 1:] == text[:len(text) - GRAM + 1]
    return buckets[same], text[GRAM - 1:][same], letters


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of each n-gram bucket (rows) in each language."""

    languages: tuple[str, ...]
    prior: np.ndarray
    grams: np.ndarray


def gram_counts(documents: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all given documents, summed per task first.
    Bucket -1 counts the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            data, starts = byte_view(batch.column("text"))
            for i, j in text_slices(starts):
                buckets, text, _ = gram_buckets(data[starts[i]:starts[j]], starts[i:j + 1] - starts[i])
                for name in set(names[i:j]):
                    member = names[i:j] == name
                    found = np.bincount(buckets[member[text]], minlength=1 << BUCKET_BITS)
                    found = np.append(found, member.sum())
                    totals[name] = totals[name] + found if name in totals else found
        for name, found in totals.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen)), pa.array(np.where(seen == 1 << BUCKET_BITS, -1, seen)),
                 pa.array(found[seen])], names=["lang", "bucket", "n"])

    counted = documents.select("lang", "text").mapInArrow(run, "lang string, bucket long, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train(documents: DataFrame) -> LanguageModel:
    """Fit on every document with a language and a text.

    Only the summed counts reach the driver: at most 2^15 numbers per
    language. More than ``MAX_LANGUAGES`` different values mean that the
    column holds something else, which is an error. Without any labelled
    document the model has no language, and every text is undetermined.
    """
    counts = gram_counts(documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()))
    sizes = counts.where("bucket = -1").orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    languages = tuple(row.lang for row in sizes)
    grams = np.ones((1 << BUCKET_BITS, len(languages)))
    if languages:
        table = counts.where("bucket >= 0").toPandas()
        number = {name: k for k, name in enumerate(languages)}
        grams[table.bucket.to_numpy(np.int64), table.lang.map(number).to_numpy(np.int64)] += \
            table.n.to_numpy(np.float64)
    prior = np.array([row.n for row in sizes], np.float64)
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(grams / grams.sum(axis=0)))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior ``score`` in place of the text.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    if not model.languages:
        return documents.drop("text").withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fitted, n = shared.value, len(starts) - 1
        buckets, text, letters = gram_buckets(data, starts)
        support = np.stack([np.bincount(text, weights=fitted.grams[buckets, k], minlength=n)
                            for k in range(len(fitted.languages))], axis=1) + fitted.prior
        best = support.argmax(axis=1)
        share = 1 / np.exp(support - support.max(axis=1, keepdims=True)).sum(axis=1)
        known = letters > 0
        names = np.array([*fitted.languages, UNDETERMINED], dtype=object)
        return names[np.where(known, best, len(fitted.languages))], np.where(known, share, 0.0)

    return map_texts(documents, compute, [StructField("lang_pred", StringType()),
                                          StructField("score", DoubleType())])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document.

    A quarter of the ids is held out of the training and marked as such.
    """
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    held_out: Column = fold_of(F.col("doc_id"), 4) == 2
    model = train(documents.where(~held_out))
    scored = identify(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
