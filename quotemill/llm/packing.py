"""Packing tokenised documents into training sequences by minimum bin slack.

A window is filled with the set of waiting pieces that comes closest to its size.
Subset sums of the waiting lengths are bits of one large integer; every length with
its count is added by a few shifts, and walking back over them tells how many pieces
of each length to take.  Each task packs its own documents, so no token is shuffled.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
WINDOW = 4096
#: Windows' worth of tokens that wait in a task, so that each window has many lengths to choose from.
WAITING_WINDOWS = 64
MEMO_WORDS = 500_000
TOKEN_BYTES = 4


class WordIds(dict):
    """Token ids by word, as unsigned little-endian 32-bit integers, worked out on first use."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        #: Whether words between spaces are encoded on their own, so that each needs encoding only once.
        self.apart = encode("some words, apart") == encode("some") + encode("words") + encode(",") + encode("apart")
        #: Whether the model alone, without its text rules, gives the ids of plain small letters.
        self.plain = self.apart and encode("plainest") == [t.id for t in self.tokenizer.model.tokenize("plainest")]

    def __missing__(self, word: str) -> bytes:
        if word[:-1].isascii() and word[:-1].isalpha() and word[-1] in ".,;:!?":
            ids = self[word[:-1]] + self[word[-1]]
        elif self.plain and word.isascii() and word.isalpha():
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(word.lower())]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) < 64:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if not self.apart:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def fullest(counts: dict[int, int], room: int) -> Counter:
    """How many of each length to take so that their sum comes closest to ``room`` without passing it."""
    sums, mask, steps = 1, (1 << room + 1) - 1, []
    for length in sorted(counts, reverse=True):
        # Groups of 1, 2, 4, ... pieces reach every count up to the one there is.
        left, group = min(counts[length], room // length), 1
        while left:
            group = min(group, left)
            steps.append((length, group, sums))
            sums |= sums << length * group & mask
            left, group = left - group, group * 2
        if sums >> room:
            break
    at, taken = sums.bit_length() - 1, Counter()
    for length, group, before in reversed(steps):
        if not before >> at & 1:
            at -= length * group
            taken[length] += group
    return taken


class Waiting:
    """Pieces (document, start, ids, tokens of the document) that wait for a window, by length."""

    def __init__(self):
        self.pieces: dict[int, deque] = defaultdict(deque)
        self.tokens = 0

    def add(self, doc, start: int, ids: bytes, doc_tokens: int) -> None:
        if ids:
            self.pieces[len(ids) // TOKEN_BYTES].append((doc, start, ids, doc_tokens))
            self.tokens += len(ids) // TOKEN_BYTES

    def take(self, length: int) -> tuple:
        piece = self.pieces[length].popleft()
        if not self.pieces[length]:
            del self.pieces[length]
        self.tokens -= length
        return piece

    def fill(self, room: int) -> list[tuple]:
        """Pieces that fill a window to its last token; where no set does, a longer piece is cut for the rest."""
        chosen = fullest({n: len(p) for n, p in self.pieces.items()}, room)
        window = [self.take(length) for length, count in chosen.items() for _ in range(count)]
        slack = room - sum(length * count for length, count in chosen.items())
        if slack:
            doc, start, ids, doc_tokens = self.take(min(n for n in self.pieces if n > slack))
            window.append((doc, start, ids[: slack * TOKEN_BYTES], doc_tokens))
            self.add(doc, start + slack, ids[slack * TOKEN_BYTES :], doc_tokens)
        return window


def windows(documents: Iterator[tuple[object, bytes]], size: int) -> Iterator[list[tuple]]:
    """The pieces of each sequence.  All hold ``size`` tokens but the last few, whose lengths are powers of two."""
    waiting = Waiting()
    for doc, ids in documents:
        total, whole = len(ids) // TOKEN_BYTES, len(ids) // TOKEN_BYTES // size * size
        for start in range(0, whole, size):
            yield [(doc, start, ids[start * TOKEN_BYTES : (start + size) * TOKEN_BYTES], total)]
        waiting.add(doc, whole, ids[whole * TOKEN_BYTES :], total)
        while waiting.tokens >= WAITING_WINDOWS * size:
            yield waiting.fill(size)
    while waiting.tokens:
        yield waiting.fill(min(size, 1 << waiting.tokens.bit_length() - 1))


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW, file: str | None = None, end_id: int = END_ID
) -> DataFrame:
    """(id, start, ids, doc_tokens, sequence_id, offset): a row for each piece of a document.

    A document's tokens are those of its text and ``end_id``; a null text counts as
    empty.  ``ids`` holds the piece's tokens as unsigned little-endian 32-bit integers,
    ``start`` and ``offset`` its place in the document and in the sequence.  Sequences
    hold ``size`` tokens; the last tokens of a task go into sequences whose lengths are
    powers of two, so none needs padding.  Only documents longer than ``size`` and those
    that fill a gap are cut.  Repeated rows and ids are packed as often as they come, rows without an
    id too.  ``file`` is a vocabulary file of the tokenizers library, by default the
    one in the folder that TOKENIZER_DIR names.  An empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType
    arrow_id = to_arrow_type(id_type)

    def run(batches):
        known = WordIds(file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
        end = array("I", [end_id]).tobytes()
        documents = (
            (batch.column(0)[i].as_py(), known.of_text(batch.column(1)[i].as_py() or "") + end)
            for batch in batches
            for i in range(batch.num_rows)
        )
        sequence, rows, held = TaskContext.get().partitionId() << 40, [], 0
        for window in windows(documents, size):
            offset = 0
            for doc, start, ids, doc_tokens in window:
                rows.append((doc, start, ids, doc_tokens, sequence, offset))
                offset += len(ids) // TOKEN_BYTES
            sequence, held = sequence + 1, held + offset
            if held >= 1 << 20:
                yield batch_of(rows)
                rows, held = [], 0
        yield batch_of(rows)

    def batch_of(rows):
        types = [arrow_id, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    wanted = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    packed = wanted.mapInArrow(run, f"id {id_type.simpleString()}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
