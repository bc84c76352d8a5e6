"""The pieces of a SentencePiece BPE model as arrays, and the rule which of them may follow each other.

Merging the best pair over and over gives every text exactly one sequence of
pieces, and a sequence is that one if each neighbouring pair is what merging
would make of the two alone.  Texts can therefore be encoded by dynamic
programming over their prefixes: only one piece ending at a position fits the
piece before it.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa

START, UNKNOWN = -1, -2
SPACE = "▁"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: No piece reaches over the border of two matches.
PRETOKEN = re.compile(f"{SPACE}*[{_LATIN}]+|{SPACE}*[^{_LATIN}{SPACE}]+|{SPACE}+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CACHE = 1 << 20


def code_points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class PieceTable:
    """Lookup of pieces by the hash of their characters, and of their place in the merge order."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if any(len(PRETOKEN.findall(names[i])) > 1 for i in plain):
            raise ValueError("the model has pieces that reach over the borders of pre-tokens")
        bytes_ = {int(names[i][3:5], 16): i for i in range(n) if model.is_byte(i)}
        self.byte_ids = np.array([bytes_.get(b, model.unk_id()) for b in range(256)], np.int32)
        self.length = np.ones(n, np.int64)
        self.length[plain] = [len(names[i]) for i in plain]
        self.max_length = int(self.length.max())
        self.power = np.full(self.max_length + 1, _BASE, np.uint64)
        self.power[0] = 1
        self.power = np.cumprod(self.power)
        self.surface = [b"" if model.is_control(i) else names[i].replace(SPACE, " ").encode() for i in range(n)]
        for b, i in bytes_.items():
            self.surface[i] = bytes([b])
        order = sorted((i for i in plain if len(names[i]) > 1), key=lambda i: (-model.get_score(i), len(names[i]), i))
        self.rank = np.full(n, -1, np.int64)
        self.rank[order] = np.arange(len(order))
        self.left, self.right = np.full(n, -1, np.int64), np.full(n, -1, np.int64)
        self.piece_ids = {names[i]: i for i in plain}
        self.scores = {names[i]: model.get_score(i) for i in plain}
        made = [i for i in plain if len(names[i]) == 1 or self._note_merge(names[i])]
        hashes = np.array([self._running(code_points([names[i]])[None])[0, -1] for i in made], np.uint64)
        by_hash = np.argsort(hashes)
        self.keys, self.ids = hashes[by_hash], np.array(made, np.int64)[by_hash]
        self.hash = np.zeros(n, np.uint64)
        self.hash[made] = hashes
        self.cached = np.full(_CACHE, -1, np.int64)
        self.fitting = np.zeros(_CACHE, bool)

    def merge(self, word: str) -> tuple[list[str], tuple[str, str] | None]:
        """Merges the best neighbouring pair, the leftmost of equals, until none is a piece; also returns the last pair."""
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap, pair = [], None

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else len(parts)
            if j < len(parts) and parts[i] + parts[j] in self.scores:
                heapq.heappush(heap, (-self.scores[parts[i] + parts[j]], i, parts[i], parts[j]))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue
            parts[i], parts[j], pair = a + b, None, (a, b)
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None], pair

    def _note_merge(self, name: str) -> bool:
        """Notes the last merge that makes a piece; False if merging its characters never makes it."""
        parts, pair = self.merge(name)
        if len(parts) > 1 or not all(p in self.piece_ids for p in pair):
            return False
        i = self.piece_ids[name]
        self.left[i], self.right[i] = (self.piece_ids[p] for p in pair)
        return True

    @staticmethod
    def _running(codes: np.ndarray) -> np.ndarray:
        """Hashes of all prefixes of equally long rows of characters."""
        total = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
        for j in range(codes.shape[1]):
            total[:, j + 1] = total[:, j] * _BASE + codes[:, j] + np.uint64(1)
        return total

    running = _running

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece ids by hash, UNKNOWN where no piece has it."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ids[at], UNKNOWN)

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the characters of piece a and piece b together leaves just these two."""
        key = a * len(self.rank) + b
        slot = (key * 0x9E3779B1 >> 7) & (_CACHE - 1)
        out = self.fitting[slot] | (a < 0)
        new = np.flatnonzero((self.cached[slot] != key) & (a >= 0))
        if len(new):
            out[new] = self._fits(a[new], b[new])
            self.cached[slot[new]] = key[new]
            self.fitting[slot[new]] = out[new]
            # pairs that share a slot may have been written in any order
            wrong = new[self.cached[slot[new]] != key[new]]
            self.cached[slot[wrong]] = -1
        return out

    def _fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undoes the merges inside both pieces, latest first, looking for a merge across their border that came earlier."""
        out = np.ones(len(a), bool)
        rows, limit = np.arange(len(a)), np.full(len(a), np.iinfo(np.int64).max)
        while len(rows):
            across = self.find(self.hash[a] * self.power[np.minimum(self.length[b], self.max_length)] + self.hash[b])
            earlier = (across >= 0) & (2 * self.rank[across] < limit)
            out[rows[earlier]] = False
            first, second = self.rank[a], self.rank[b]
            more = ~earlier & (np.maximum(first, second) >= 0)
            a, b, rows, first, second = a[more], b[more], rows[more], first[more], second[more]
            # of two equal merges the one further left comes first
            limit = np.where(first > second, 2 * first, 2 * second + 1)
            a, b = np.where(first > second, self.right[a], a), np.where(first > second, b, self.left[b])
        return out

    def last_pieces(self, total: np.ndarray, last: np.ndarray, rows: np.ndarray, end: int) -> np.ndarray:
        """The last piece of the first ``end`` characters of each row, given those of all shorter prefixes."""
        out = np.full(len(rows), UNKNOWN, np.int64)
        todo = np.arange(len(rows))
        for size in range(min(end, self.max_length), 0, -1):
            r = rows[todo]
            piece = self.find(total[r, end] - total[r, end - size] * self.power[size])
            known = np.flatnonzero(piece >= 0)
            known = known[self.fits(last[r[known], end - size], piece[known])]
            out[todo[known]] = piece[known]
            todo = np.delete(todo, known)
            if not len(todo):
                break
        return out


def is_indented(word: str) -> bool:
    """Pieces of several spaces all have one score, so only merging itself tells how a run of spaces is cut."""
    return word.startswith(SPACE + SPACE)


def pretokens(text: str | None) -> list[str]:
    return PRETOKEN.findall(SPACE + text.replace(" ", SPACE)) if text else []


def text_slices(column: pa.Array, max_chars: int = 1 << 21):
    """Lists of texts of a bounded total length, a longer text by itself."""
    some, n = [], 0
    for text in column:
        text = text.as_py()
        if some and n + len(text or "") > max_chars:
            yield some
            some, n = [], 0
        some.append(text)
        n += len(text or "")
    if some:
        yield some


def number_words(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct pre-tokens of the texts, the number of each in running order, and where each text starts."""
    index: dict[str, int] = {}
    numbers, starts = [], [0]
    for text in texts:
        numbers += [index.setdefault(w, len(index)) for w in pretokens(text)]
        starts.append(len(numbers))
    return list(index), np.array(numbers, np.int64), np.array(starts)
