"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The vocabulary, the normaliser (a space becomes a visible mark, one more leads the
text) and the byte fallback are compiled into arcs.  Composed with a text they give
a lattice of pieces.  Going from one piece to the next weighs nothing where merging
pairs by score would leave that border standing, and one otherwise, so the lightest
path in the tropical semiring is the segmentation that merging produces.

No piece reaches over the border in front of a space, so the path is found once for
each different word.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Different words whose path, and pairs of pieces whose border, a worker remembers.
MEMO_WORDS, MEMO_PAIRS = 200_000, 150_000


class PieceTransducer:
    """Encoder and decoder for the pieces and scores of a SentencePiece vocabulary."""

    def __init__(self, pieces: list[tuple[str, float, str]]):
        """``pieces``: (text, score, kind) by id; kind is ``normal``, ``byte`` or ``control``."""
        self.pieces = pieces
        self.ids = {p: i for i, (p, _, kind) in enumerate(pieces) if kind == "normal"}
        self.byte_ids = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(pieces) if kind == "byte"}
        # Lengths of the pieces that begin with the same four characters.
        self.starts: dict[str, list[int]] = {}
        for n, head in sorted({(len(p), p[:4]) for p in self.ids if len(p) > 3}, reverse=True):
            self.starts.setdefault(head, []).append(n)
        self.heads: dict[str, tuple[int, ...]] = {}
        self.scores = {p: pieces[i][1] for p, i in self.ids.items()}
        self.made: dict[str, tuple[str, str] | None] = {}
        split = not any(MARK in p.lstrip(MARK) or "\n" in p for p in self.ids)
        self.words = re.compile(rf"\n|{MARK}*[^{MARK}\n]+|{MARK}+" if split else r"(?s).+")
        self.shown = [
            bytes([int(p[3:5], 16)]) if kind == "byte" else b"" if kind == "control" else p.replace(MARK, " ").encode()
            for p, _, kind in pieces
        ]
        self.memo: dict[str, bytes] = {}
        self.free = lru_cache(maxsize=MEMO_PAIRS)(self._stands)

    def __reduce__(self):
        return PieceTransducer, (self.pieces,)

    def _parts(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes this one; none for single characters and for pieces that no merge makes."""
        if piece not in self.made:
            parts = list(piece)
            while len(parts) > 2:
                scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                at = int(np.argmax(scores)) if len(scores) > 16 else scores.index(max(scores))
                if scores[at] == -np.inf:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.made[piece] = tuple(parts) if len(parts) == 2 else None
        return self.made[piece]

    def _stands(self, left: str, right: str) -> bool:
        """Whether the border between two pieces outlasts merging.

        Goes back in time: the piece made last is taken apart, and the parts that
        then touch must not have had a better merge with each other.
        """
        scores, earlier = self.scores, -np.inf
        made = lambda piece: scores[piece] if len(piece) > 1 else np.inf
        a, b, tie = made(left), made(right), False
        while True:
            joined = scores.get(left + right)
            if joined is not None and (joined > earlier or tie and joined == earlier):
                return False
            if len(left) == 1 and len(right) == 1:
                return True
            # Of equally good merges the left one comes first.
            tie = len(left) == 1 or len(right) > 1 and b <= a
            parts = self._parts(right if tie else left)
            if parts is None:
                return False
            if tie:
                earlier, right = b, parts[0]
                b = made(right)
            else:
                earlier, left = a, parts[1]
                a = made(left)

    def _weightless(self, word: str) -> list[str] | None:
        """A path without weight, found by following the longest arcs first; no other path can be lighter."""
        ids, lengths, free = self.ids, self._lengths, self.free
        end, at, last, dead, trail = len(word), 0, "", set(), []
        options = iter(lengths(word[:4]))
        while True:
            for n in options:
                to = at + n
                piece = word[at:to]
                if (n < 5 or to <= end and piece in ids) and (not last or free(last, piece)) and not (dead and (to, piece) in dead):
                    trail.append((at, last, options))
                    if to == end:
                        return [t[1] for t in trail[1:]] + [piece]
                    at, last, options = to, piece, iter(lengths(word[to : to + 4]))
                    break
            else:
                if not trail:
                    return None
                dead.add((at, last))
                at, last, options = trail.pop()

    def _arcs(self, word: str, at: int) -> list[int]:
        """Lengths of the pieces that begin here, longest first; a single character always does."""
        return [n for n in self._lengths(word[at : at + 4]) if n < 5 or at + n <= len(word) and word[at : at + n] in self.ids]

    def _lengths(self, head: str) -> tuple[int, ...]:
        """Lengths that a piece can have where the next characters are ``head``, longest first; up to 4 they are sure."""
        found = self.heads.get(head)
        if found is None:
            if len(self.heads) > MEMO_WORDS:
                self.heads.clear()
            short = [n for n in (3, 2) if n <= len(head) and head[:n] in self.ids]
            found = self.heads[head] = (*self.starts.get(head, ()), *short, 1)
        return found

    def path(self, word: str) -> list[str]:
        """Pieces of the lightest path through the word; unknown characters stand alone."""
        found = self._weightless(word)
        if found is not None:
            return found
        best: list[dict[str, tuple[int, str]]] = [{} for _ in range(len(word) + 1)]
        best[0][""] = (0, "")
        for i in range(len(word)):
            for n in self._arcs(word, i):
                piece = word[i : i + n]
                weight, last = min((w + bool(p and not self.free(p, piece)), p) for p, (w, _) in best[i].items())
                best[i + n][piece] = (weight, last)
        at, found = len(word), []
        last = min(best[-1], key=lambda p: (best[-1][p][0], p))
        while at:
            found.append(last)
            at, last = at - len(last), best[at][last][1]
        return found[::-1]

    def word_ids(self, word: str) -> bytes:
        out: list[int] = []
        for piece in self.path(word):
            known = self.ids.get(piece)
            if known is not None:
                out.append(known)
            else:
                out += [self.byte_ids.get(b, 0) for b in piece.encode()]
        return array("i", out).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a whole text."""
        return np.frombuffer(self.encode_bytes(text), np.int32)

    def encode_bytes(self, text: str | None) -> bytes:
        if not text:
            return b""
        words = self.words.findall(MARK + text.replace(" ", MARK))
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        memo = self.memo
        for w in set(words).difference(memo):
            memo[w] = self.word_ids(w)
        return b"".join(map(memo.__getitem__, words))

    def decode(self, ids) -> str:
        return b"".join(map(self.shown.__getitem__, ids)).decode("utf-8", "replace")[1:]


def load_transducer(folder: str | None = None, file: str = MODEL_FILE) -> PieceTransducer:
    """Compile a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
    kind = lambda i: "byte" if model.is_byte(i) else "control" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else "normal"
    return PieceTransducer([(model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.get_piece_size())])


def encoded(text: str | Column, transducer: PieceTransducer) -> Column:
    """struct(ids, round_trip): piece ids of the whole text, and whether decoding them gives the text back."""
    shared = F.col(text) if isinstance(text, str) else text

    @arrow_udf("ids array<int>, round_trip boolean")
    def run(texts: pa.Array) -> pa.Array:
        found, ends, same = bytearray(), [0], []
        for t in texts:
            t = t.as_py() or ""
            ids = transducer.encode_bytes(t)
            found += ids
            ends.append(len(found) // 4)
            same.append(transducer.decode(np.frombuffer(ids, np.int32).tolist()) == t)
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(found)])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        return pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["ids", "round_trip"])

    return run(shared.cast("string"))


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", transducer: PieceTransducer | None = None) -> DataFrame:
    """(id, ids, n_pieces, round_trip) for every row; null and empty texts have no ids.

    ``round_trip`` is false only where a text holds the visible space mark itself,
    which decodes to a space.
    """
    found = docs.select(F.col(id_col), encoded(text_col, transducer or load_transducer()).alias("found"))
    return found.select(id_col, "found.ids", F.size("found.ids").cast("long").alias("n_pieces"), "found.round_trip")
