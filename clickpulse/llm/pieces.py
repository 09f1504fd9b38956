"""SentencePiece BPE encoding with seeded merge dropout, and decoding.

Merges are taken from an agenda, best score first and then from the left.
With dropout, a candidate merge is skipped for good when a hash of the seed,
the text, the chunk's number in it, the place and the merged piece falls below
the rate: every occurrence of a word is drawn anew. The same seed gives the same
pieces on every run and machine, another seed gives others, and all of them
decode to the same text. Without dropout the pieces are those of
the sentencepiece library.

Merges never cross a blank that follows another character, so texts are cut
there into chunks. Equal chunks of a slice are encoded once, all together. An
occurrence that skips a merge goes on by itself from there.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField

from clickpulse.llm.arrow_text import byte_view, map_texts, text_numbers
from clickpulse.llm.language import characters
from clickpulse.session import table_path

BLANK = 0x2581
NONE = np.iinfo(np.int64).max
END = (1 << 21) - 1
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.random.default_rng(99).integers(0, 1 << 63, size=4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class PieceModel:
    """Pieces, and every merge of two symbols as left * 2^21 + right. Symbols
    are piece ids, or ``size`` + code point for characters without a piece;
    ``symbols`` has the one of every character. ``ranks`` orders the merges, and
    ``ranked`` is the piece that merges of a rank make. ``likely`` is true in the
    slot of every merge, and ``held`` has a merge of that slot."""

    size: int
    first_byte: int
    piece_bytes: list[bytes]
    symbols: np.ndarray
    merges: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    ranked: np.ndarray
    likely: np.ndarray
    held: np.ndarray


def _slot(pairs: np.ndarray) -> np.ndarray:
    """Place of each pair of symbols in the table of likely merges."""
    return (pairs.astype(np.uint64) * _ODD >> np.uint64(44)).astype(np.int64)


def load_pieces(path: str) -> PieceModel:
    """Read a BPE model with byte fallback and without text normalisation."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = {model.id_to_piece(i): i for i in range(size)
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    symbol = lambda part: plain.get(part, size + ord(part) if len(part) == 1 else None)
    merges = {}
    ranked = sorted(plain.values(), key=lambda i: (-model.get_score(i), i))
    order = {i: rank for rank, i in enumerate(ranked)}
    for piece, i in plain.items():
        for cut in range(1, len(piece)):
            left, right = symbol(piece[:cut]), symbol(piece[cut:])
            if left is not None and right is not None:
                merges[left << 21 | right] = i
    keys = np.array(sorted(merges), np.int64)
    merged = np.array([merges[key] for key in keys.tolist()], np.int64)
    symbols = np.arange(0x110001) + size
    for piece, i in plain.items():
        if len(piece) == 1:
            symbols[ord(piece)] = i
    as_bytes = [bytes([i - model.piece_to_id("<0x00>")]) if model.is_byte(i) else
                model.id_to_piece(i).replace(chr(BLANK), " ").encode() if i in order else b"" for i in range(size)]
    likely, held = np.zeros(1 << 20, bool), np.zeros(1 << 20, np.int32)
    likely[_slot(keys)] = True
    held[_slot(keys)] = np.arange(len(keys))
    return PieceModel(size, model.piece_to_id("<0x00>"), as_bytes, symbols, keys, merged,
                      np.array([order[i] for i in merged.tolist()], np.int64), np.array(ranked, np.int64), likely, held)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _ODD
    return values ^ (values >> np.uint64(29))


def _place_hashes(points: np.ndarray, places: np.ndarray) -> np.ndarray:
    return _mix(points.astype(np.uint64) * _PLACE[places & 4095] + places.astype(np.uint64))


# Most characters are these, near the start of their chunk.
_COMMON = _place_hashes(np.tile(np.arange(128), 32), np.repeat(np.arange(32), 128))


def _character_hashes(points: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hash of each character at its place in a chunk; their sum is the chunk's."""
    hashes = _COMMON[(places & 31) << 7 | points & 127]
    others = np.flatnonzero((points > 127) | (places > 31))
    hashes[others] = _place_hashes(points[others], places[others])
    return hashes


def _limit(dropout: float) -> np.uint64:
    return np.uint64(min(int(dropout * 2.0 ** 64), 2 ** 64 - 1))


def _hashes(places: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Hash of merges that make the given pieces at places counted from their chunk's start."""
    return _mix((places.astype(np.uint64) << np.uint64(21)) + pieces.astype(np.uint64))


def merge_chunks(symbols: np.ndarray, starts: np.ndarray, keys: np.ndarray, places: np.ndarray, model: PieceModel,
                 dropout: float, steps: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Merge every chunk (``starts`` are its symbols' indices, ``keys`` its hash,
    ``places`` where in the chunk each symbol begins) until no candidate is left.
    Returns the symbols and the chunk of each. Every round merges once in each
    unfinished chunk; ``steps`` gets the indices of both symbols and the piece made.

    Symbols stay where they are and know their neighbours. The agenda has the
    rank and the index of the merge that starts at each symbol, so the least
    entry of a chunk is its next merge.
    """
    size, lengths = len(symbols), np.diff(starts)
    chunk = np.repeat(np.arange(len(lengths)), lengths)
    limit = _limit(dropout)
    # The place after the last one stands for the end of every chunk; no merge has its symbol.
    symbols = np.append(symbols, END).astype(np.int32)
    after, before = np.arange(1, size + 2, dtype=np.int32), np.arange(-1, size, dtype=np.int32)
    after[starts[1:] - 1] = before[starts[:-1]] = size

    def candidates(at: np.ndarray) -> None:
        """Put the merges that start at the given symbols on the agenda."""
        agenda[at] = NONE
        pair = symbols[at].astype(np.int64) << 21 | symbols[after[at]]
        slot = _slot(pair)
        # Most pairs are no merge: a small table tells them before the search.
        maybe = np.flatnonzero(model.likely[slot])
        at, pair, found = at[maybe], pair[maybe], model.held[slot[maybe]]
        known = model.merges[found] == pair
        other = np.flatnonzero(~known)
        found[other] = np.minimum(np.searchsorted(model.merges, pair[other]), len(model.merges) - 1)
        known[other] = model.merges[found[other]] == pair[other]
        at, found = at[known], found[known]
        if dropout > 0:
            kept = np.flatnonzero(_mix(keys[chunk[at]] + _hashes(places[at], model.merged[found])) >= limit)
            at, found = at[kept], found[kept]
        agenda[at] = model.ranks[found] << 32 | at

    agenda = np.full(size + 1, NONE)
    candidates(np.arange(size))
    gone = np.zeros(size + 1, bool)
    open_places, merged = np.arange(size), 0
    while len(open_places):
        opens = np.cumsum(lengths) - lengths
        best = np.minimum.reduceat(agenda[open_places], opens)
        active = best < NONE
        best = best[active]
        at = best & 0xFFFFFFFF
        right = after[at]
        piece = model.ranked[best >> 32]
        if steps is not None:
            steps.append((at, right, piece))
        symbols[at] = piece
        gone[right], agenda[right] = True, NONE
        after[at] = after[right]
        before[after[at]] = at
        left = before[at]
        candidates(np.append(at, left[left < size]))
        merged += len(at)
        # Finished chunks and merged symbols leave the search once they are many.
        if lengths[active].sum() - merged < 0.8 * len(open_places):
            kept = np.repeat(active, lengths) & ~gone[open_places]
            lengths = np.add.reduceat(kept, opens, dtype=np.int64)[active]
            open_places, merged = open_places[kept], 0
    kept = np.flatnonzero(~gone[:size])
    return symbols[kept], chunk[kept]


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the given stretches, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def merge_varied(symbols: np.ndarray, starts: np.ndarray, steps: list, which: np.ndarray, keys: np.ndarray,
                 model: PieceModel, dropout: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge with dropout those occurrences (``which`` chunk each is, ``keys``
    their hashes) that skip any of the merges made in their chunk (``steps``).
    Returns which occurrences these are, their symbols and the occurrence of each.

    Up to the first merge that it skips, an occurrence is merged like its chunk,
    so it goes on from there. Merges that its chunk never came to change nothing.
    """
    turn = np.repeat(np.arange(len(steps)), [len(at) for at, _, _ in steps])
    at, right, piece = map(np.concatenate, zip(*steps))
    chunk = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[at]
    amounts = np.bincount(chunk, minlength=len(starts) - 1)
    opens = np.cumsum(amounts) - amounts
    # A chunk takes part in every round until it is finished, so its merges lie side by side.
    place, gone, made = (np.empty(len(at), np.int64) for _ in range(3))
    to = opens[chunk] + turn
    place[to], gone[to], made[to] = at - starts[chunk], right - starts[chunk], piece
    each = amounts[which]
    drawn = _mix(np.repeat(keys, each) + _hashes(place, made)[_ragged(opens[which], each)])
    skipped = np.flatnonzero(drawn < _limit(dropout))
    until = np.cumsum(each)
    again = np.searchsorted(until, skipped, side="right")
    first = np.flatnonzero(np.append(True, again[1:] != again[:-1])[:len(again)])
    again = again[first]
    common = skipped[first] - (until - each)[again]

    lengths = np.diff(starts)[which[again]]
    begin = np.cumsum(lengths) - lengths
    symbols = symbols[_ragged(starts[which[again]], lengths)]
    step, base = _ragged(opens[which[again]], common), np.repeat(begin, common)
    symbols[base + place[step]] = made[step]
    kept = np.ones(len(symbols), bool)
    kept[base + gone[step]] = False
    places = (np.arange(len(symbols)) - np.repeat(begin, lengths))[kept]
    varied, part = merge_chunks(symbols[kept], np.append(0, np.cumsum(lengths - common)), keys[again], places, model,
                                dropout)
    return again, varied, part


def encode_texts(data: np.ndarray, starts: np.ndarray, model: PieceModel, dropout: float,
                 seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts and the start of each text among them."""
    points, first = characters(data, starts)
    full = np.diff(first) > 0
    # Each text gets a blank in front; a literal block sign is spelled in bytes.
    points = np.insert(np.where(points == 32, BLANK, np.where(points == BLANK, 0x110000, points)),
                       first[:-1][full], BLANK)
    first = first + np.append(0, np.cumsum(full))
    symbols = model.symbols[points]
    lone = symbols >= model.size
    opens = (points == BLANK) | lone
    opens[1:] = (opens[1:] & ((points[:-1] != BLANK) | lone[1:])) | lone[:-1]
    opens[first[:-1][full]] = True
    begin = np.flatnonzero(opens)
    if not len(begin):
        return np.zeros(0, np.int32), np.zeros(len(starts), np.int64)
    lengths = np.diff(np.append(begin, len(points)))
    offset = np.arange(len(points)) - np.repeat(begin, lengths)
    hashes = np.add.reduceat(_character_hashes(points, offset), begin)
    coded = pa.array(hashes).dictionary_encode()
    keys, which = coded.dictionary.to_numpy(), coded.indices.to_numpy().astype(np.int64)
    sample = np.empty(len(keys), np.int64)
    sample[which] = np.arange(len(which))
    cuts = np.append(0, np.cumsum(lengths[sample]))
    steps = [] if dropout > 0 else None
    source = _ragged(begin[sample], lengths[sample])
    made, chunk = merge_chunks(symbols[source], cuts, keys, offset[source], model, 0, steps)
    if steps:
        # A text's hash and the chunk's number in it make the key of an occurrence.
        text = np.searchsorted(first, begin, side="right") - 1
        opened = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        number = (np.arange(len(begin)) - np.repeat(opened, np.diff(np.append(opened, len(begin))))).astype(np.uint64)
        whole = np.add.reduceat(_mix(hashes + number * _ODD), opened)
        whole = _mix(whole + np.array([seed]).astype(np.uint64) * _ODD)
        own = _mix(np.repeat(whole, np.diff(np.append(opened, len(begin)))) + number * _ODD)
        again, varied, part = merge_varied(symbols[source], cuts, steps, which, own, model, dropout)
        made, chunk = np.append(made, varied), np.append(chunk, part + len(keys))
        which[again] = len(keys) + np.arange(len(again))
    # Characters without a piece become the bytes of their UTF-8 form.
    odd = made >= model.size
    point = np.where(odd, made - model.size, 0)
    point = np.where(point == 0x110000, BLANK, point)
    spelled = np.where(odd, 1 + (point > 0x7F) + (point > 0x7FF) + (point > 0xFFFF), 1)
    ids, source = np.repeat(made, spelled), np.repeat(np.arange(len(made)), spelled)
    again = np.flatnonzero(odd[source])
    if len(again):
        turn = again - (np.cumsum(spelled) - spelled)[source[again]]
        code, total = point[source[again]], spelled[source[again]]
        bits = (code >> 6 * (total - 1 - turn)) & 0x3F
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[total]
        ids[again] = model.first_byte + np.where(total == 1, code, np.where(
            turn == 0, lead | code >> 6 * (total - 1), 0x80 | bits))
    amounts = np.bincount(chunk[source], minlength=which.max() + 1)
    opened = np.cumsum(amounts) - amounts
    tokens = ids[_ragged(opened[which], amounts[which])].astype(np.int32)
    until = np.append(0, np.cumsum(amounts[which]))
    return tokens, until[np.searchsorted(begin, first)]


def decode_ids(ids: list[int], model: PieceModel) -> bytes:
    """The text of a sequence of pieces, without the blank put in front."""
    return b"".join(map(model.piece_bytes.__getitem__, ids))[1:]


def restored_texts(tokens: np.ndarray, cuts: np.ndarray, data: np.ndarray, starts: np.ndarray,
                   model: PieceModel) -> np.ndarray:
    """Whether the pieces of each text decode to exactly its bytes."""
    decoded, at = byte_view(pa.array(model.piece_bytes, pa.large_binary()).take(pa.array(tokens)))
    begin, lengths = at[cuts], np.diff(starts)
    same = np.diff(begin) == lengths + (lengths > 0)
    made, given = np.repeat(same, np.diff(begin)), np.repeat(same, lengths)
    # The first byte is the blank put in front.
    made[begin[:-1][same & (lengths > 0)]] = False
    differs = np.flatnonzero(decoded[made] != data[given])
    same[text_numbers(starts)[given][differs]] = False
    return same


def encode(documents: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """Replace the text by its piece ids, ``pieces``, and ``restored``: whether
    they decode to exactly the same bytes. Null and empty texts have no pieces.
    Only text that is no valid UTF-8 is not restored."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        tokens, cuts = encode_texts(data, starts, shared.value, dropout, seed)
        return (pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(tokens)),
                restored_texts(tokens, cuts, data, starts, shared.value))

    return map_texts(documents, compute, [StructField("pieces", ArrayType(IntegerType())),
                                          StructField("restored", BooleanType())])


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Replace ``pieces`` by the ``text`` they stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def text_of(pieces):
        return pieces.map(lambda ids: decode_ids(ids.tolist(), shared.value).decode("utf-8", "replace"))

    return encoded.withColumn("text", text_of("pieces")).drop("pieces")


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document as pieces, with one merge in ten dropped. The model file
    defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return encode(documents, load_pieces(path)).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")
