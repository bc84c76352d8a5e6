"""Token counts by dynamic programming over a trie of the distinct pre-tokens.

Sorting the pre-tokens lays the trie out in rows: a word adds nodes only below
the prefix it shares with the word before it.  The last piece and the number of
pieces are worked out once per node, and the counts at the words' ends are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from massmine.llm.pieces import START, PieceTable, code_points, is_indented, number_words, text_slices


def count_pieces(words: list[str], table: PieceTable) -> np.ndarray:
    """Number of pieces of each word; characters that no piece has count their UTF-8 bytes."""
    counts = np.zeros(len(words), np.int64)
    lengths = np.array([len(w) for w in words], np.int64)
    group = np.ceil(np.log2(np.maximum(lengths, 16))).astype(int)
    for i, word in enumerate(words):
        if is_indented(word):
            counts[i] = sum(1 if p in table.piece_ids else len(p.encode()) for p in table.merge(word)[0])
            group[i] = 0
    for g in np.unique(group[group > 0]).tolist():
        rows = np.array(sorted(np.flatnonzero(group == g).tolist(), key=words.__getitem__))
        counts[rows] = _count_sorted([words[i] for i in rows], lengths[rows], table)
    return counts


def _count_sorted(words: list[str], lengths: np.ndarray, table: PieceTable) -> np.ndarray:
    n, longest = len(words), int(lengths.max())
    codes = np.zeros((n, longest), np.uint64)
    codes[np.arange(longest) < lengths[:, None]] = code_points(words)
    differ = codes[1:] != codes[:-1]
    shared = np.concatenate(([0], np.where(differ.any(axis=1), differ.argmax(axis=1), longest)))
    total = table.running(codes)
    last = np.full((n, longest + 1), START, np.int64)
    count = np.zeros((n, longest + 1), np.int32)
    for depth in range(1, longest + 1):
        node = (shared < depth) & (lengths >= depth)
        rows = np.flatnonzero(node)
        piece = table.last_pieces(total, last, rows, depth)
        size = np.where(piece >= 0, table.length[piece], 1)
        c = codes[rows, depth - 1]
        spelled = 1 + (c > 0x7F).astype(np.int32) + (c > 0x7FF) + (c > 0xFFFF)
        last[rows, depth] = piece
        count[rows, depth] = count[rows, depth - size] + np.where(piece >= 0, 1, spelled)
        # words below a node read its results from their own row
        owner = np.maximum.accumulate(np.where(node, np.arange(n), 0))
        last[:, depth], count[:, depth] = last[owner, depth], count[owner, depth]
    return count[np.arange(n), lengths]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Counts the tokens of every text: (doc_id, n_pretokens, n_tokens).

    ``n_tokens`` is the length of the text's encoding by the model.  A null or
    empty text has none.
    """
    table = docs.sparkSession.sparkContext.broadcast(PieceTable(model_file))

    def run(batches):
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                words, numbers, starts = number_words(texts)
                sums = np.concatenate(([0], np.cumsum(count_pieces(words, table.value)[numbers]))) if words else np.zeros(1, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(np.diff(starts), pa.int64()), pa.array(np.diff(sums[starts]), pa.int64())],
                    ["doc_id", "n_pretokens", "n_tokens"])
                at += len(texts)

    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id", F.lit(0).cast("long").alias("n_pretokens"), F.lit(0).cast("long").alias("n_tokens")).schema
    return rows.mapInArrow(run, schema)
