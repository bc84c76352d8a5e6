"""SentencePiece encoding and decoding by a batched Viterbi search.

The distinct pre-tokens of a batch are grouped by length and advance together,
one end position after the other.  Hashes of their substrings probe the sorted
piece keys; the best piece that ends at a position is kept as its backpointer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from massmine.llm.pieces import START, PieceTable, code_points, is_indented, number_words, text_slices


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all ranges in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def encode_words(words: list[str], table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in a row, and how many each word has."""
    lengths = np.array([len(w) for w in words], np.int64)
    found: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
    for i, word in enumerate(words):
        if is_indented(word):
            found[i] = _merged(word, table)
            lengths[i] = 0
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        codes = code_points([words[i] for i in rows]).reshape(len(rows), length)
        total = table.running(codes)
        last = np.full((len(rows), length + 1), START, np.int64)
        every = np.arange(len(rows))
        for end in range(1, length + 1):
            last[:, end] = table.last_pieces(total, last, every, end)
        at, steps = np.full(len(rows), length), []
        while at.any():
            piece = np.where(at > 0, last[every, at], START)
            steps.append((piece, at.copy()))
            at = np.where(at > 0, at - np.where(piece >= 0, table.length[piece], 1), 0)
        pieces = np.stack([p for p, _ in steps[::-1]], axis=1)
        plain = ~(pieces < START).any(axis=1)
        sizes = (pieces != START).sum(axis=1)
        flat = np.split(pieces[pieces != START].astype(np.int32), np.cumsum(sizes)[:-1])
        for i, row in enumerate(rows.tolist()):
            found[row] = flat[i] if plain[i] else _with_bytes(words[row], flat[i], table)
    return np.concatenate(found) if found else np.zeros(0, np.int32), np.array([len(f) for f in found], np.int64)


def _merged(word: str, table: PieceTable) -> np.ndarray:
    parts = table.merge(word)[0]
    return np.array([i for p in parts for i in ([table.piece_ids[p]] if p in table.piece_ids else table.byte_ids[list(p.encode())])], np.int32)


def _with_bytes(word: str, pieces: np.ndarray, table: PieceTable) -> np.ndarray:
    """Characters that no piece has are spelled by their UTF-8 bytes."""
    out, at = [], 0
    for p in pieces.tolist():
        if p >= 0:
            out.append(p)
            at += int(table.length[p])
        else:
            out += table.byte_ids[list(word[at].encode())].tolist()
            at += 1
    return np.array(out, np.int32)


def encode_texts(texts: list[str | None], table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and the offsets of each text."""
    words, numbers, starts = number_words(texts)
    pieces, sizes = encode_words(words, table)
    first = np.cumsum(sizes) - sizes
    ids = pieces[ranges(first[numbers], sizes[numbers])] if len(numbers) else pieces
    return ids, np.concatenate(([0], np.cumsum(sizes[numbers])))[starts]


def decode_ids(ids: np.ndarray, offsets: np.ndarray, table: PieceTable) -> list[str]:
    """The texts that the ids spell, without the space that encoding puts in front."""
    surface = np.frombuffer(b"".join(table.surface), np.uint8)
    sizes = np.array([len(s) for s in table.surface], np.int64)
    first = np.cumsum(sizes) - sizes
    raw = surface[ranges(first[ids], sizes[ids])].tobytes()
    at = np.concatenate(([0], np.cumsum(sizes[ids])))[offsets]
    texts = (raw[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:]))
    return [t[1:] if t.startswith(" ") else t for t in texts]


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Encodes every text: (doc_id, ids, n_tokens, round_trip).

    ``ids`` equals what the model's own library returns.  ``round_trip`` says whether
    decoding them gives the text again.  It fails only for the character U+2581, which
    the format uses for spaces.  A null or empty text has no ids and decodes to ''.
    """
    table = docs.sparkSession.sparkContext.broadcast(PieceTable(model_file))

    def run(batches):
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                ids, offsets = encode_texts(texts, table.value)
                same = [a == (b or "") for a, b in zip(decode_ids(ids, offsets, table.value), texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
                     pa.array(np.diff(offsets), pa.int64()), pa.array(same, pa.bool_())],
                    ["doc_id", "ids", "n_tokens", "round_trip"])
                at += len(texts)

    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id", F.array().cast("array<int>").alias("ids"), F.lit(0).cast("long").alias("n_tokens"), F.lit(True).alias("round_trip")).schema
    return rows.mapInArrow(run, schema)


def decode(coded: DataFrame, model_file: str) -> DataFrame:
    """Decodes the ids of every row: (doc_id, text).  Null or no ids give ''."""
    table = coded.sparkSession.sparkContext.broadcast(PieceTable(model_file))

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [np.array(r or [], np.int64) for r in part.column(1).to_pylist()]
                offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows])))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(decode_ids(np.concatenate(rows), offsets, table.value), pa.string())],
                                                 ["doc_id", "text"])

    rows = coded.select("doc_id", "ids")
    return rows.mapInArrow(run, rows.select("doc_id", F.lit("").alias("text")).schema)
