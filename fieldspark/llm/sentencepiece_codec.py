"""SentencePiece encoding with seeded merge-dropout, and decoding.

The vocabulary of a merge-type SentencePiece model is applied to whole texts:
within each word, the best-ranked pair of neighbouring pieces is merged until
none is left.  With a dropout above zero each candidate merge is skipped when
a keyed hash of (seed, document, place, piece) falls below it, so the same
word is cut differently from place to place and from seed to seed, while a
rerun of a lost task gives the same pieces.  Every segmentation decodes to the
exact text: characters without a piece, and U+2581, which stands for a space
in pieces, are spelled as byte pieces.

Words of a block are merged side by side in numpy, each by its own agenda;
very long words go through an ordinary priority queue.

Defined results: null and empty texts have no tokens; rows without ``doc_id``
share one key; repeated rows are cut alike; an empty table gives no rows;
other columns are carried along unread, whatever their names.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldspark.llm.storage import table
from fieldspark.llm.text_arrays import BLOCK_BYTES, mix, per_row, utf8

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
SEED = 42

SPACE_MARK = 0x2581
WIDTHS = (4, 8, 16, 32, 64)
_PAD = np.int32(-(1 << 31) + 1)
_NONE = np.int32((1 << 31) - 1)


@dataclass
class Pieces:
    """A vocabulary as arrays: its size is that of the model file."""

    of_char: np.ndarray  # piece of each code point; minus the code point if none
    pairs: np.ndarray  # sorted left * size + right of all merges
    merged: np.ndarray  # the piece that each pair gives
    rank: np.ndarray  # merge order of each piece, best first
    first_byte: int  # piece of the byte 0; the others follow it
    spelled: list[bytes]  # text of each piece

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Piece that each pair merges into, or -1."""
        key = left.astype(np.int64) * len(self.rank) + right
        key[(left < 0) | (right < 0)] = -1
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], np.int32(-1))


def load_pieces(path: str) -> Pieces:
    """Read a merge-type SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(n)]
    spelled = [b"" if model.is_control(i) or model.is_unknown(i) else name.replace("▁", " ").encode()
               for i, name in enumerate(names)]
    first_byte = next(i for i in range(n) if model.is_byte(i))
    for i in range(256):
        spelled[first_byte + i] = bytes([i])
    normal = {names[i]: i for i in range(n)
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    of_char = -np.arange(0x110000, dtype=np.int32)
    for name, i in normal.items():
        if len(name) == 1:
            of_char[ord(name)] = i
    of_char[32], of_char[SPACE_MARK] = of_char[SPACE_MARK], -SPACE_MARK
    of_char[0] = -0x110000  # minus zero would be a piece
    pairs = {normal[name[:cut]] * n + normal[name[cut:]]: i for name, i in normal.items()
             for cut in range(1, len(name)) if name[:cut] in normal and name[cut:] in normal}
    keys = np.array(sorted(pairs), np.int64)
    scores = np.array([model.get_score(i) for i in range(n)])
    _, rank = np.unique(-scores, return_inverse=True)
    return Pieces(of_char, keys, np.array([pairs[k] for k in keys.tolist()], np.int32), rank.astype(np.int32),
                  first_byte, spelled)


def _dropped(key: np.ndarray, place: np.ndarray, piece: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the keyed hash skips the merge that gives ``piece`` at ``place``."""
    h = mix(key + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            + piece.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    return (h >> np.uint64(11)) < np.uint64(dropout * (1 << 53))


def merge_word(pieces: Pieces, symbols: np.ndarray, place: np.ndarray, key: np.uint64, dropout: float) -> np.ndarray:
    """Merge one word with a priority queue."""
    ids, after = symbols.tolist(), list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    agenda: list[tuple] = []

    def offer(lefts: np.ndarray, rights: np.ndarray) -> None:
        left, right = (np.array([ids[i] for i in side], np.int32) for side in (lefts, rights))
        made = pieces.merge_of(left, right)
        ok = (made >= 0)
        if dropout:
            ok &= ~_dropped(np.full(len(made), key), place[lefts], np.maximum(made, 0), dropout)
        for i in np.flatnonzero(ok):
            heapq.heappush(agenda, (int(pieces.rank[made[i]]), int(lefts[i]), int(rights[i]), int(left[i]),
                                    int(right[i]), int(made[i])))

    offer(np.arange(len(ids) - 1), np.arange(1, len(ids)))
    while agenda:
        _, i, j, left, right, made = heapq.heappop(agenda)
        if ids[i] != left or ids[j] != right or after[i] != j:
            continue
        ids[i], ids[j], after[i] = made, int(_PAD), after[j]
        if after[i] < len(ids):
            before[after[i]] = i
        near = [(a, b) for a, b in ((before[i], i), (i, after[i])) if a >= 0 and b < len(ids)]
        if near:
            offer(*np.array(near).T)
    out = np.array(ids, np.int32)
    return out[out != _PAD]


def _merge_side_by_side(pieces: Pieces, ids: np.ndarray, place: np.ndarray, key: np.ndarray,
                        dropout: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge the rows of a padded matrix; yields (rows, their finished pieces)."""

    def offers(left, right, at, keys):
        made = pieces.merge_of(left, right)
        if dropout:
            made = np.where(_dropped(keys, at, np.maximum(made, 0), dropout), np.int32(-1), made)
        return made, np.where(made >= 0, pieces.rank[made], _NONE)

    row = np.arange(len(ids))
    width = ids.shape[1]
    made, order = offers(ids[:, :-1].ravel(), ids[:, 1:].ravel(), place[:, :-1].ravel(), np.repeat(key, width - 1))
    made, order = made.reshape(len(ids), -1), order.reshape(len(ids), -1)
    while len(row):
        if not order.shape[1]:
            yield row, ids
            return
        best = order.argmin(axis=1)
        each = np.arange(len(row))
        busy = order[each, best] != _NONE
        if not busy.all():
            yield row[~busy], ids[~busy]
            row, ids, place, key, made, order, best = (x[busy] for x in (row, ids, place, key, made, order, best))
            each = np.arange(len(row))
        ids[each, best] = made[each, best]
        # Each row has merged once, so every row closes one gap.
        rest = np.arange(ids.shape[1] - 1)
        rest = rest + (rest > best[:, None])
        ids, place = np.take_along_axis(ids, rest, 1), np.take_along_axis(place, rest, 1)
        gone = np.arange(order.shape[1] - 1)
        gone = gone + (gone >= best[:, None])
        made, order = np.take_along_axis(made, gone, 1), np.take_along_axis(order, gone, 1)
        for shift in (-1, 0):  # the pairs on both sides of the merged piece are new
            at = best + shift
            ok = np.flatnonzero((at >= 0) & (at < order.shape[1]))
            at = at[ok]
            made[ok, at], order[ok, at] = offers(ids[ok, at], ids[ok, at + 1], place[ok, at], key[ok])


def _spell_bytes(pieces: Pieces, tokens: np.ndarray, counts_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the pieces of their UTF-8 bytes."""
    if not len(tokens) or tokens.min() >= 0:
        return tokens, counts_at
    char = np.where(tokens < 0, -tokens.astype(np.int64), 0)
    char[char == 0x110000] = 0
    size = np.where(tokens < 0, 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF), 1)
    ends = np.concatenate([[0], np.cumsum(size)])
    out = np.repeat(tokens, size)
    for i in np.flatnonzero(tokens < 0):
        out[ends[i]: ends[i + 1]] = pieces.first_byte + np.frombuffer(chr(char[i]).encode(), np.uint8)
    return out, ends[counts_at]


def encode_block(pieces: Pieces, raw: bytes, at: np.ndarray, keys: np.ndarray, dropout: float,
                 place_0: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of the texts of a block and the offsets of its rows.  With
    ``place_0`` above zero the block continues a text and gets no extra space."""
    begins = (np.frombuffer(raw, np.uint8) & 0xC0) != 0x80
    rows = np.concatenate([[0], np.cumsum(begins)])[at]
    chars = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    if not place_0:
        full = np.diff(rows) > 0
        chars = np.insert(chars, rows[:-1][full], 32)  # SentencePiece starts every text with a space
        rows = rows + np.concatenate([[0], np.cumsum(full)])
    if not len(chars):
        return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
    symbols = pieces.of_char[chars]
    space = chars == 32
    start = space.copy()
    start[1:] &= ~space[:-1]
    start[rows[:-1][np.diff(rows) > 0]] = True
    first = np.flatnonzero(start)
    length = np.diff(np.append(first, len(chars)))
    row = np.searchsorted(rows, first, "right") - 1
    place = np.arange(len(chars)) - np.repeat(rows[:-1], np.diff(rows)) + place_0
    found: list[tuple[np.ndarray, np.ndarray]] = []
    low = 0
    for width in WIDTHS:
        words = np.flatnonzero((length > low) & (length <= width))
        low = width
        if len(words):
            cells = np.minimum(first[words][:, None] + np.arange(width), len(chars) - 1)
            ids = np.where(np.arange(width) < length[words][:, None], symbols[cells], _PAD)
            found += [(words[r], t) for r, t in
                      _merge_side_by_side(pieces, ids, place[cells], keys[row[words]], dropout)]
    for word in np.flatnonzero(length > low):
        part = slice(first[word], first[word] + length[word])
        found.append((np.array([word]), merge_word(pieces, symbols[part], place[part], keys[row[word]], dropout)[None]))
    count = np.zeros(len(first), np.int64)
    for words, tokens in found:
        count[words] = (tokens != _PAD).sum(axis=1)
    offset = np.concatenate([[0], np.cumsum(count)])
    out = np.empty(offset[-1], np.int32)
    for words, tokens in found:
        full = tokens != _PAD
        out[(offset[words][:, None] + np.arange(tokens.shape[1]))[full]] = tokens[full]
    ends = np.concatenate([[0], np.cumsum(per_row(count, np.searchsorted(first, rows)))])
    return _spell_bytes(pieces, out, ends)


def encode_text(pieces: Pieces, raw: bytes, key: np.uint64, dropout: float) -> np.ndarray:
    """Tokens of one text of any length, cut between words into bounded parts."""
    parts, start, place = [], 0, 0
    while start < len(raw):
        end = start + BLOCK_BYTES
        while 0 < end < len(raw) and not (raw[end] == 32 and raw[end - 1] != 32):
            end = raw.find(b" ", end + 1)
        end = len(raw) if end < 0 else min(end, len(raw))
        part = raw[start:end]
        parts.append(encode_block(pieces, part, np.array([0, len(part)]), np.array([key]), dropout, place)[0])
        place += len(part.decode()) + (place == 0)
        start = end
    return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def decode_tokens(pieces: Pieces, tokens: list[int]) -> bytes:
    """The text of a token sequence, without the space that encoding put in front."""
    return b"".join(map(pieces.spelled.__getitem__, tokens))[1:]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded(docs: DataFrame, name: str = "tokens", model_path: str | None = None, dropout: float = DROPOUT,
            seed: int = SEED) -> DataFrame:
    """Add a struct column ``name``: the token ids, and whether they decode to the text."""
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path or default_model()))
    kind = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("lossless", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in batches:
            data, at = utf8(batch.column("text"))
            ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            keys = mix(ids.view(np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
            first = 0
            while first < batch.num_rows:
                end = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES // 4, "right")) - 1)
                raw, rows = data[at[first]: at[end]].tobytes(), at[first: end + 1] - at[first]
                if end == first + 1:
                    tokens = encode_text(pieces, raw, keys[first], dropout)
                    ends = np.array([0, len(tokens)])
                else:
                    tokens, ends = encode_block(pieces, raw, rows, keys[first:end], dropout)
                listed = tokens.tolist()
                same = [decode_tokens(pieces, listed[ends[i]: ends[i + 1]]) == raw[rows[i]: rows[i + 1]]
                        for i in range(end - first)]
                struct = pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens, pa.int32())), pa.array(same)],
                    ["ids", "lossless"])
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns, struct], [*part.schema.names, name])
                first = end

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, kind)]))


def decoded(tokens: DataFrame, ids: str = "ids", name: str = "text", model_path: str | None = None) -> DataFrame:
    """Replace the column ``ids`` of token ids by the text ``name`` that they spell."""
    shared = tokens.sparkSession.sparkContext.broadcast(load_pieces(model_path or default_model()))
    others = [f for f in tokens.schema.fields if f.name != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [None if t is None else decode_tokens(shared.value, t).decode() for t in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in others], pa.array(text, pa.string())], [*[f.name for f in others], name])

    return tokens.mapInArrow(run, T.StructType([*others, T.StructField(name, T.StringType())]))


def tokenized(docs: DataFrame) -> DataFrame:
    """(doc_id, ids, n_tokens, lossless) of every whole text."""
    rows = encoded(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")))
    return rows.select("doc_id", F.col("tokens.ids").alias("ids"), F.size("tokens.ids").cast("long").alias("n_tokens"),
                       F.col("tokens.lossless").alias("lossless"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document of the ``documents`` table."""
    return tokenized(table(spark, sf_dir, "documents"))
