"""Benchmark passages in documents, found by an embedding of edit distance.

The CGK walk (Chakraborty, Goldenberg and Koucky, "Streaming algorithms for
embedding and computing edit distance") rewrites a string so that few edits leave
few differing places.  An item is compared with item-sized windows of the documents
through samples of that embedding: the walk starts anew at each word, and some of its
places, drawn anew for each repetition, form the keys of a locality sensitive hash.  Two
words of a window that share keys with words at the same places of the item make the
window a candidate, whose exact edit distance to the whole item decides.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quotemill.llm.common import text_bytes

MIN_SIMILARITY = 0.8
#: Text of the items whose keys go to the workers at once; more items take more passes over the documents.
BLOCK_BYTES = 1 << 20
#: (least item length in bytes, steps of the walk, places in a key, repetitions).  Half of the steps move on, so a walk
#: spans few of the scattered edits that an item at the least similarity has.
SIZES = [(80, 36, 9, 24), (16, 24, 6, 24)]
#: An item needs one agreeing word, and one more for every so many bytes, up to three.
VOTE_BYTES, MOST_VOTES = 80, 3
#: Keys drawn from one walk.  Edits that lead one walk astray may leave another on its way.
WALK_KEYS = 6
#: Shorter items are searched for word for word.
LEAST_WALKED = SIZES[-1][0]
#: Words whose places put the item's beginning within so many bytes agree.
BAND = 24
#: Documents are walked together up to so many bytes, and so many words at a time.
TOGETHER_BYTES, TOGETHER_WORDS = 1 << 20, 1 << 13


def normal_form(text: bytes) -> bytes:
    return b" ".join(text.lower().split())


@lru_cache
def walk_rules(steps: int, size: int, n: int, seed: int) -> list[tuple[np.ndarray, np.ndarray, list[int]]]:
    """For each step of the walk: which bytes move on, their codes, and the repetitions that see it."""
    rng = np.random.default_rng(seed + steps)
    # One place in each stretch of the walk: keys of early places alone would fit too many texts.
    stretch = np.arange(size + 1) * steps // size
    places = [rng.integers(stretch[:-1], stretch[1:]) for _ in range(n)]
    draw = lambda: (rng.integers(0, 2, 256), rng.integers(1, 2**32, 256, dtype=np.uint32))
    return [(*draw(), [r for r in range(n) if step in places[r]]) for step in range(max(map(max, places)) + 1)]


def walk_keys(text: np.ndarray, starts: np.ndarray, steps: int, places: int, n: int) -> np.ndarray:
    """Keys (repetition, start) of walks from each of ``starts``; ``text`` must end in ``steps`` zero bytes."""
    keys = np.zeros((n, len(starts)), np.uint32)
    for first in range(0, n, WALK_KEYS):
        at = starts.copy()
        for moves, codes, uses in walk_rules(steps, places, WALK_KEYS, first):
            # "clip" spares the check of every index; all of them lie within the text.
            seen = text.take(at, mode="clip")
            if uses:
                code = codes.take(seen, mode="clip")
                for r in uses:
                    keys[first + r] ^= code
            at += moves.take(seen, mode="clip")
    return keys


def word_starts(text: np.ndarray) -> np.ndarray:
    """Places after a space, and those of characters of three or more bytes, whose scripts seldom use spaces."""
    begins = text >= 0xE0
    begins[1:] |= text[:-1] == 32
    begins[:1] = True
    return np.flatnonzero(begins & (text != 0))


def best_match(item: bytes, text: bytes) -> tuple[int, int]:
    """(edits, end) of the part of ``text`` nearest to ``item``, by Myers' bit vectors."""
    masks: dict[int, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best = (edits, 0)
    for j, c in enumerate(text, 1):
        x = masks.get(c, 0)
        d = (((x & up) + up) ^ up) | x | down
        right, left = down | (full & ~(d | up)), up & d
        if right & top:
            edits += 1
        elif left & top:
            edits -= 1
            if edits < best[0]:
                best = (edits, j)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | (full & ~(d | right)), right & d
    return best


class Keys:
    """The keys of all words of some items, and whose they are."""

    def __init__(self, items: list[tuple[int, bytes]], rule: tuple[int, int, int]):
        self.rule, keys, owners = rule, [], []
        for n, text in items:
            data = np.frombuffer(text + bytes(rule[0]), np.uint8)
            starts = word_starts(data)
            # A walk that runs past the item's end would see what follows it in a document.
            starts = starts[(starts <= len(text) - rule[0] * 0.55) | (starts == 0)]
            keys.append(walk_keys(data, starts, *rule))
            owners.append(np.stack([np.full(len(starts), n), starts]))
        keys, self.owners = np.concatenate(keys, axis=1), np.concatenate(owners, axis=1)
        self.order = keys.argsort(axis=1)
        self.keys = np.take_along_axis(keys, self.order, axis=1)
        # A first look at the last bits of a key, in a table with room for many more keys than there are.
        self.low_bits = np.uint32((1 << max(10, keys.shape[1].bit_length() + 4)) - 1)
        self.seen = np.zeros((len(keys), int(self.low_bits) + 1), bool)
        for seen, row in zip(self.seen, keys):
            seen[row & self.low_bits] = True

    def shared(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Columns (item, begin, offset, start): a word of the text that shares a key with one of an item, and where the item would begin."""
        found = [np.empty((4, 0), np.int64)]
        for first in range(0, len(starts), TOGETHER_WORDS):
            part = starts[first : first + TOGETHER_WORDS]
            for r, row in enumerate(walk_keys(text, part, *self.rule)):
                words = np.flatnonzero(self.seen[r][row & self.low_bits])
                low, high = (np.searchsorted(self.keys[r], row[words], side) for side in ("left", "right"))
                many = high - low
                words = np.repeat(part[words], many)
                which = np.arange(len(words)) + np.repeat(low - np.cumsum(many) + many, many)
                item, offset = self.owners[:, self.order[r][which]]
                found.append(np.stack([item, words - offset, offset, words]))
        return np.concatenate(found, axis=1)


@dataclass
class Items:
    """Normalised items (name, text) with the keys of their words, by size class."""

    texts: list[tuple[object, bytes]]
    min_similarity: float

    def __post_init__(self):
        self.spare = np.array([int(len(t) * (1 - self.min_similarity)) + 1 for _, t in self.texts])
        self.votes = np.array([min(MOST_VOTES, 1 + len(t) // VOTE_BYTES) for _, t in self.texts])
        self.trigrams = [[t[i : i + 3] for i in range(len(t) - 2)] for _, t in self.texts]
        self.classes, most = [], math.inf
        for least, *rule in SIZES:
            items = [(n, t) for n, (_, t) in enumerate(self.texts) if least <= len(t) < most]
            if items:
                self.classes.append(Keys(items, tuple(rule)))
            most = least
        short, self.short = defaultdict(list), None
        for n, (_, text) in enumerate(self.texts):
            if 0 < len(text) < LEAST_WALKED:
                short[text.decode("utf-8", "replace")].append(n)
        if short:
            import ahocorasick

            self.short = ahocorasick.Automaton()
            for text, numbers in short.items():
                self.short.add_word(text, (text, numbers))
            self.short.make_automaton()

    def agreeing(self, hits: np.ndarray, shift: int) -> np.ndarray:
        """One word of each band in which enough words of an item were found."""
        item, begin, offset, _ = hits
        band = item * (1 << 40) + (begin + shift) // BAND
        order = np.lexsort((offset, band))
        band, offset = band[order], offset[order]
        first = np.flatnonzero(np.diff(band, prepend=-1))
        if not len(first):
            return hits
        new = np.diff(offset, prepend=-1) != 0
        new[first] = True
        enough = np.add.reduceat(new, first, dtype=np.int64) >= self.votes[item[order[first]]]
        return hits[:, order[first[enough]]]

    def candidates(self, text: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, begin, start) of item-sized windows in which enough words agree with the item's."""
        found = []
        for keys in self.classes:
            hits = keys.shared(text, starts)
            for shift in (0, BAND // 2):
                found += zip(*self.agreeing(hits, shift)[[0, 1, 3]].tolist())
        return found

    def verified(self, n: int, text: bytes, begin: int) -> tuple[int, bytes] | None:
        """(edits, passage) of the part of the text around ``begin`` that is nearest to an item, if it is near enough."""
        item, spare = self.texts[n][1], int(self.spare[n])
        window = text[max(0, begin - spare) : max(0, begin + len(item) + spare + BAND)]
        # An edit spoils three trigrams at most.
        if sum(map(window.__contains__, self.trigrams[n])) < len(item) - 2 - 3 * (spare - 1):
            return None
        edits, end = best_match(item, window)
        return (edits, window[max(0, end - len(item)) : end]) if edits <= (1 - self.min_similarity) * len(item) else None

    def in_texts(self, texts: list[bytes]) -> list[tuple[int, int, int, bytes]]:
        """(text, item, edits, passage) of every item that a text holds, each with its nearest passage."""
        found: dict[tuple[int, int], tuple[int, bytes]] = {}
        gap = bytes(max(steps for _, steps, *_ in SIZES))
        data = np.frombuffer(gap.join(texts) + gap, np.uint8)
        firsts = np.cumsum([0] + [len(t) + len(gap) for t in texts])
        last = (-1, -1, 0)
        for n, begin, start in sorted(self.candidates(data, word_starts(data))):
            i = int(np.searchsorted(firsts, start, "right")) - 1
            begin -= int(firsts[i])
            # The window tried last reaches a band further.
            if (last[:2] != (i, n) or begin > last[2] + BAND) and found.get((i, n), (1,))[0]:
                last = (i, n, begin)
                hit = self.verified(n, texts[i], begin)
                if hit and hit[0] < found.get((i, n), (math.inf,))[0]:
                    found[i, n] = hit
        if self.short:
            for i, text in enumerate(texts):
                for n, passage in self.whole_words(text.decode("utf-8", "replace")):
                    found[i, n] = (0, passage)
        return [(i, n, *hit) for (i, n), hit in sorted(found.items())]

    def whole_words(self, text: str):
        """Short items that stand in the text with no letter or digit of their script next to them."""
        joins = lambda a, b: a.isalnum() and b.isalnum() and max(a, b) < "\u2e80"
        for last, (item, numbers) in self.short.iter(text):
            first = last + 1 - len(item)
            if not joins(text[first - 1 : first], item[0]) and not joins(item[-1], text[last + 1 : last + 2]):
                yield from ((n, item.encode()) for n in numbers)


def benchmark_passages(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """(id, item, edits, similarity, passage): a row for each document and item that it holds.

    Similarity is one less the edits as a share of the item's length; letter case
    (A-Z) and white space do not count.  Items under 16 bytes are found only word for
    word, empty and null ones never.  Null texts hold no item.  Of equally near passages
    the first found is given.  Repeated rows give repeated results.
    """
    wanted = items.select(F.col(item_col).alias("item"), text_bytes(text_col).alias("text"))
    size = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType
    texts, out = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text")), None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        found = texts.mapInArrow(_search([(r["item"], normal_form(bytes(r["text"]))) for r in rows], to_arrow_type(item_type), min_similarity), f"id {id_type}, item {item_type.simpleString()}, edits int, similarity double, passage string")
        out = found if out is None else out.unionByName(found)
    return out.withColumnsRenamed({"id": id_col, "item": item_col})


def _search(items: list[tuple[object, bytes]], item_type: pa.DataType, min_similarity: float):
    """The function that finds the items in Arrow batches of (id, text)."""

    def run(batches):
        known = Items(items, min_similarity)
        for batch in batches:
            first, texts, held = 0, [], 0
            for i, text in enumerate(batch.column(1), 1):
                texts.append(normal_form(text.as_py()))
                held += len(texts[-1])
                if held >= TOGETHER_BYTES or i == batch.num_rows:
                    yield rows(known.in_texts(texts), batch.column(0)[first:i])
                    first, texts, held = i, [], 0

    def rows(hits, ids):
        at, which, edits, passages = zip(*hits) if hits else [()] * 4
        columns = [
            ids.take(pa.array(at, pa.int64())),
            pa.array([items[n][0] for n in which], item_type),
            pa.array(edits, pa.int32()),
            pa.array([1 - e / len(items[n][1]) for n, e in zip(which, edits)], pa.float64()),
            pa.array([p.decode("utf-8", "replace") for p in passages], pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["id", "item", "edits", "similarity", "passage"])

    return run
