"""Toxicity by gradient-boosted trees over a few dense features.

The lexicons are made of word fragments (five and eight bytes), so they also
find inflected and compounded forms in any language. Each part of the model learns
from texts that the parts before it have not seen: one half of the labelled
sample gives the lexicons, three tenths the trees, the rest the isotonic
calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from clickpulse.llm.arrow_text import (WORD_BYTE, byte_view, class_counts, fold_case, fold_of, map_texts,
                                       text_numbers, text_slices, words)
from clickpulse.llm.training import labelled_texts
from clickpulse.session import table_path

# Bytes of a fragment, and how many times as common it must be in toxic texts.
FRAGMENTS = {5: 20, 8: 8}
LEXICON_SIZE = 2000
TRAINING_ROWS = 20000
NEAR_BYTES = 60
TOXIC = 0.7

# Words that speak to the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton "
                 "vous votre vos tú ti tus usted ustedes vosotros").split()
# Digits and signs that stand in for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

_BARE = np.arange(256, dtype=np.uint8)
for _sign, _letter in DISGUISES.items():
    _BARE[ord(_sign)] = ord(_letter)


def _hashes(listed: list[str]) -> np.ndarray:
    data, starts = byte_view(pa.array(listed))
    return np.sort(words(data, starts)[0])


def fragments(folded: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of words, ``size`` bytes each, as integers, and where each starts.

    Bytes outside words count as blanks. A piece may have a blank first or
    last, so that four-letter words have pieces too."""
    inside = WORD_BYTE[folded]
    if len(folded) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    n = len(folded) - size + 1
    usable = inside[:n] | inside[size - 1:]
    for k in range(1, size - 1):
        usable &= inside[k:n + k]
    at = np.flatnonzero(usable)
    plain = np.where(inside, folded, 32).astype(np.int64)
    return sum(plain[at + k] << 8 * k for k in range(size)), at


def learn_lexicon(sample: DataFrame, fragment: int, excess: float,
                  size: int = LEXICON_SIZE) -> np.ndarray:
    """The ``size`` most widespread fragments that mark label 1.

    Each must occur in at least three texts and one in a hundred of those
    with label 1, and be ``excess`` times as common there as elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = byte_view(batch.column("text"))
            label = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            for i, j in text_slices(starts):
                pieces, at = fragments(fold_case(data[starts[i]:starts[j]]), fragment)
                text = text_numbers(starts[i:j + 1] - starts[i])[at] if len(at) else at
                order = np.lexsort((text, pieces))
                pieces, text = pieces[order], text[order]
                first = np.append(True, (pieces[1:] != pieces[:-1]) | (text[1:] != text[:-1]))[:len(pieces)]
                kinds, which = np.unique(pieces[first], return_inverse=True)
                marked = np.bincount(which, weights=label[i:j][text[first]], minlength=len(kinds))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kinds), pa.array(marked.astype(np.int64)),
                     pa.array(np.bincount(which, minlength=len(kinds)))], names=["piece", "marked", "n"])

    sizes = sample.agg(F.sum("label").alias("marked"), F.count("label").alias("n")).first()
    if not sizes.marked or sizes.marked == sizes.n:
        return np.zeros(0, np.int64)
    counts = sample.select("text", "label").mapInArrow(run, "piece long, marked long, n long")
    share = F.col("marked") / sizes.marked
    elsewhere = (F.col("n") - F.col("marked")) / (sizes.n - sizes.marked)
    chosen = (counts.groupBy("piece").agg(F.sum("marked").alias("marked"), F.sum("n").alias("n"))
              .where((F.col("marked") >= 3) & (share >= 0.01) & (share >= excess * elsewhere))
              .orderBy(F.desc("marked"), "piece").limit(size).collect())
    return np.sort(np.array([row.piece for row in chosen], np.int64))


def _mentions(folded: np.ndarray, lexicon: np.ndarray, size: int,
              starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and text of each run of lexicon fragments."""
    pieces, at = fragments(folded, size)
    if not len(lexicon) or not len(at):
        return at[:0], at[:0]
    place = np.searchsorted(lexicon, pieces)
    at = at[lexicon[np.minimum(place, len(lexicon) - 1)] == pieces]
    text = np.searchsorted(starts, at, side="right") - 1
    inside = at + size <= starts[text + 1] + 1
    at, text = at[inside], text[inside]
    opens = np.append(True, (np.diff(at) > size) | (np.diff(text) > 0))[:len(at)]
    return at[opens], text[opens]


def features(texts: DataFrame, lexicons: dict[int, np.ndarray]) -> DataFrame:
    """Replace the text by the array ``features``: mentions of each lexicon
    (number and density), the share of them near a second-person word,
    mentions that show only without disguise, words with signs or digits among letters,
    and the shares of capitals, punctuation and exclamation marks."""
    you = _hashes(SECOND_PERSON)

    def compute(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array]:
        n, size = len(starts) - 1, np.maximum(np.diff(starts), 1)
        folded = fold_case(data)
        hashes, begin, _ = words(folded, starts)
        in_text = np.bincount(np.searchsorted(starts, begin, side="right") - 1, minlength=n)
        shortest = min(lexicons)
        found = {size: _mentions(folded, lexicon, size, starts) for size, lexicon in lexicons.items()}
        counts = np.column_stack([np.bincount(text, minlength=n) for _, text in found.values()])
        at, text = found[shortest]
        mentions = np.bincount(text, minlength=n)
        addressed = begin[np.isin(hashes, you)]
        reach = np.searchsorted(addressed, np.minimum(at + NEAR_BYTES, starts[text + 1])) \
            - np.searchsorted(addressed, np.maximum(at - NEAR_BYTES, starts[text]))
        near = np.bincount(text[reach > 0], minlength=n)
        bare = np.bincount(_mentions(_BARE[folded], lexicons[shortest], shortest, starts)[1], minlength=n)
        letter = (folded >= 97) & (folded <= 122)
        mixed = np.zeros(len(data), bool)
        mixed[1:-1] = letter[:-2] & letter[2:] & (_BARE[folded[1:-1]] != folded[1:-1])
        numbers = np.bincount(text_numbers(starts)[mixed], minlength=n)
        classes = class_counts(data, starts)
        table = np.column_stack([
            counts, 100 * counts / np.maximum(in_text, 1)[:, None], near / np.maximum(mentions, 1),
            np.maximum(bare - mentions, 0), numbers / np.maximum(in_text, 1),
            classes[:, 2] / size, classes[:, 5] / size, classes[:, 6] / size]).astype(np.float64)
        return (pa.FixedSizeListArray.from_arrays(table.ravel(), table.shape[1]).cast(pa.list_(pa.float64())),)

    return map_texts(texts, compute, [StructField("features", ArrayType(DoubleType()))])


@dataclass(frozen=True)
class ToxicityModel:
    """Without two classes to learn from, every text scores ``share``."""

    share: float
    lexicons: dict[int, np.ndarray]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train(sample: DataFrame) -> ToxicityModel:
    """Fit on (text, label) rows, whose number must be bounded: their dense
    features pass through the driver."""
    spark = sample.sparkSession
    sample = sample.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(10)))
    lexicons = {size: learn_lexicon(sample.where("part < 5"), size, excess)
                for size, excess in FRAGMENTS.items()}
    seen = features(sample.where("part >= 5").select("text", "label", "part"), lexicons).toPandas()
    share = float(seen.label.mean()) if len(seen) else 0.5
    fitting, held = seen[seen.part < 8], seen[seen.part >= 8]
    if fitting.label.nunique() < 2 or held.label.nunique() < 2:
        return ToxicityModel(share, lexicons)
    schema = "label double, features array<double>"

    def rows(part):
        pairs = [(float(a), list(map(float, b))) for a, b in zip(part.label, part.features)]
        return spark.createDataFrame(pairs, schema).coalesce(1).withColumn(
            "features", array_to_vector("features"))

    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=11).fit(rows(fitting))
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
        _raw(trees, rows(held)).select("label", "raw"))
    return ToxicityModel(share, lexicons, trees, calibration)


def _raw(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the text by its ``score`` between 0 and 1. A null text counts
    as empty."""
    kept = [name for name in documents.columns if name != "text"]
    if model.trees is None:
        return documents.select(*kept, F.lit(model.share).alias("score"))
    rows = features(documents, model.lexicons).withColumn("features", array_to_vector("features"))
    return model.calibration.transform(_raw(model.trees, rows)).select(*kept, "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from ``labels.toxic`` of up
    to ``TRAINING_ROWS`` documents outside the held-out third."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = train(labelled_texts(documents, labels, "toxic", fold_of(F.col("doc_id"), 3) != 1, TRAINING_ROWS))
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))
