"""Whole texts as byte arrays: numpy views over Arrow string columns.

The operators that read every byte of a corpus work on slices of these
arrays, so memory stays bounded by the slice size (or by the longest single
text) whatever the size of a partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_TO_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
WORD_BYTE = _UPPER | _LOWER | _DIGIT | (_BYTES >= 128)

# Byte classes counted per text, in the order of CLASS_NAMES.
CLASS_NAMES = ("other", "lower", "upper", "digit", "space", "stop", "shout", "symbol", "accented")
BYTE_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(
        (_LOWER, _UPPER, _DIGIT, _SPACE, np.isin(_BYTES, list(b".,;:'\"-?()")), _BYTES == 33,
         np.isin(_BYTES, list(b"#$%&*|<>{}[]\\/=+~^@_`")), _BYTES >= 128), start=1):
    BYTE_CLASS[_members] = _number

# One random 64-bit number per (position in the word, byte): their sum over a
# word is its hash.
_WORD_HASH = np.random.default_rng(20240229).integers(
    0, 1 << 63, size=32 * 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the start of each text (one more than
    there are texts). A null text is empty."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def text_slices(starts: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``limit`` bytes, or one longer text."""
    first = 0
    while first < len(starts) - 1:
        last = int(np.searchsorted(starts, starts[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(starts) - 1)
        yield first, last
        first = last


def map_texts(texts: DataFrame, compute: Callable, fields: list[StructField],
              text: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """Replace the text column by columns computed from its bytes.

    ``compute(data, starts)`` gets a slice of whole texts and returns one
    array per field, with one entry per text.
    """
    kept = [name for name in texts.columns if name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = byte_view(batch.column(text))
            parts = [compute(data[starts[i]:starts[j]], starts[i:j + 1] - starts[i])
                     for i, j in text_slices(starts, limit)]
            if parts:
                made = [pa.concat_arrays([pa.array(part[k]) for part in parts])
                        for k in range(len(fields))]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in kept), *made],
                    names=[*kept, *(field.name for field in fields)])

    schema = StructType([*(texts.schema[name] for name in kept), *fields])
    return texts.mapInArrow(run, schema)


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII letters and the accented letters of Latin-1."""
    folded = _TO_LOWER[data]
    accented = np.flatnonzero(folded[:-1] == 0xC3) + 1
    accented = accented[(folded[accented] >= 0x80) & (folded[accented] <= 0x9E)
                        & (folded[accented] != 0x97)]
    folded[accented] += 0x20
    return folded


def per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one per byte) over each text."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[starts[1:]] - sums[starts[:-1]]


def text_numbers(starts: np.ndarray) -> np.ndarray:
    """The number of the text that each byte belongs to."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def class_counts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Bytes of each class (columns, see CLASS_NAMES) in each text (rows)."""
    n, width = len(starts) - 1, len(CLASS_NAMES)
    flat = np.bincount(text_numbers(starts) * width + BYTE_CLASS[data], minlength=n * width)
    return flat.reshape(n, width)


def words(folded: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and length of every word (a run of letters and digits)."""
    inside = WORD_BYTE[folded]
    at = np.flatnonzero(inside)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = starts[:-1][starts[:-1] < len(folded)]
    opens[first] = inside[first]
    begin = np.flatnonzero(opens[at])
    lengths = np.diff(np.append(begin, len(at)))
    place = np.arange(len(at)) - np.repeat(begin, lengths)
    hashes = np.add.reduceat(_WORD_HASH[(place & 31) * 256 + folded[at]], begin)
    return hashes, at[begin], lengths


def fold_of(key: Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key's text, modulo ``folds``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds
