"""Groups of spelling variants among the words of a corpus.

Two words one edit apart are equal before and after one place.  The nodes of a trie
of all words number their beginnings, those of a trie of the reversed words their
endings.  A word then stands for the pairs (beginning, ending) that leave out one of its
letters, and for those that leave out none.  Words that meet in a pair are exactly one
inserted, deleted or replaced letter apart, so nothing has to be checked afterwards,
and no more words than the alphabet has letters, and one, can ever meet in a pair.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.common import in_order, kept, text_bytes

MIN_LETTERS = 7
MIN_COUNT = 2
#: How many times as frequent a form must be as its variant.
RATIO = 10
LETTERS = "a-zÀ-ÿ"
#: Words counted within a task before their counts are handed on.
COUNTED_WORDS = 200_000
FIRST_OWN_NODE = 1 << 40


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, with A-Z in lower case, and how often each occurs."""

    def run(batches):
        found, words = Counter(), re.compile(f"[{LETTERS}]+")
        for batch in batches:
            for text in batch.column(0):
                found.update(w for w in words.findall(text.as_py().lower().decode()) if len(w) >= min_letters)
                if len(found) >= COUNTED_WORDS:
                    yield counts(found)
                    found.clear()
        yield counts(found)

    def counts(found):
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    # Bytes are put into lower case, which leaves all letters but A-Z as they are.
    return docs.select(text_bytes(text_col)).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Trie:
    """Numbers the beginnings of words that come in order.

    Beginnings that two partitions may share are those of a partition's last word, so the
    last words of all partitions are numbered first, the same way in each task.  Any other
    beginning lies in one partition alone and takes a number from that partition's own range.
    """

    def __init__(self, borders: list[str], partition: int):
        self.shared: dict[tuple[int, str], int] = {}
        for word in sorted(borders):
            node = 0
            for letter in word:
                node = self.shared.setdefault((node, letter), len(self.shared) + 1)
        self.next = (partition + 1) * FIRST_OWN_NODE
        self.word, self.path = "", [0]

    def nodes(self, word: str) -> list[int]:
        """The number of each beginning of the word, from the empty one on."""
        same = 0
        for a, b in zip(self.word, word):
            if a != b:
                break
            same += 1
        path = self.path[: same + 1]
        for letter in word[same:]:
            node = self.shared.get((path[-1], letter))
            if node is None:
                node, self.next = self.next, self.next + 1
            path.append(node)
        self.word, self.path = word, path
        return path


def last_words(ordered: DataFrame, column: str) -> list[str]:
    """The last word of each partition."""
    return [r["last"] for r in ordered.groupBy(F.spark_partition_id()).agg(F.max(column).alias("last")).collect()]


def word_pairs(words: DataFrame) -> DataFrame:
    """(head, tail, id, n, whole, counts): the pairs that each word stands for.

    ``words`` has the columns id, word and n, with ids in the order of the words.  ``whole`` marks
    pairs that leave out no letter.  Where equal letters follow each other, leaving out any of
    them gives the same shorter word; only the last ``counts``.
    """
    forward = words.select("id", "word", "n", F.spark_partition_id().alias("part"))
    heads_of = last_words(words, "word")

    def heads(batches):
        trie = None
        for batch in batches:
            if batch.num_rows:
                trie = trie or Trie(heads_of, batch.column(3)[0].as_py())
                paths = pa.array((trie.nodes(w) for w in batch.column(1).to_pylist()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], paths], ["id", "word", "n", "heads"])

    backward = in_order(forward.mapInArrow(heads, "id long, word string, n long, heads array<long>").withColumn("back", F.reverse("word")), "back")
    tails_of = last_words(backward, "back")

    def pairs(batches):
        trie = None
        for batch in batches:
            if not batch.num_rows:
                continue
            trie = trie or Trie(tails_of, batch.column(4)[0].as_py())
            rows = [[] for _ in range(6)]
            for id_, back, n, head in zip(*(batch.column(i).to_pylist() for i in range(4))):
                tail, size = trie.nodes(back)[::-1], len(back)
                word = back[::-1]
                rows[0] += head[:-1] + head
                rows[1] += tail[1:] + tail
                rows[2] += [id_] * (2 * size + 1)
                rows[3] += [n] * (2 * size + 1)
                rows[4] += [False] * size + [True] * (size + 1)
                rows[5] += [a != b for a, b in zip(word, word[1:])] + [True] * (size + 2)
                if len(rows[0]) >= 1 << 16:
                    yield pair_batch(rows)
                    rows = [[] for _ in range(6)]
            yield pair_batch(rows)

    def pair_batch(rows):
        types = [pa.int64()] * 4 + [pa.bool_()] * 2
        return pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types)], ["head", "tail", "id", "n", "whole", "counts"])

    wanted = backward.select("id", "back", "n", "heads", F.spark_partition_id().alias("part"))
    return wanted.mapInArrow(pairs, "head long, tail long, id long, n long, whole boolean, counts boolean")


def near_words(pairs: DataFrame) -> DataFrame:
    """(id, n_near, best): how many words are near a word, and (n, -id) of the most frequent of them."""
    pair = Window.partitionBy("head", "tail")
    ranked, named = pair.orderBy(F.desc("n"), "id"), F.struct("n", (-F.col("id")).alias("id"))
    met = pairs.select(
        "id", "whole", "counts",
        F.count("*").over(pair).alias("size"),
        F.count_if("whole").over(pair).alias("wholes"),
        F.count_if(~F.col("whole") & F.col("counts")).over(pair).alias("longer"),
        F.when(F.row_number().over(ranked) == 1, F.lead(named).over(ranked)).otherwise(F.first(named).over(ranked)).alias("best"),
    ).where("size > 1")
    # All words of a pair are near each other; the one that leaves out nothing is a letter shorter than the rest.
    others = F.when(F.col("whole"), F.col("longer")).otherwise(F.col("size") - F.col("wholes") - 1 + F.when(F.col("counts"), F.col("wholes")).otherwise(0))
    return met.groupBy("id").agg(F.sum(others).alias("n_near"), F.max("best").alias("best"))


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the table (word, n).

    ``n_near`` counts the words that are one inserted, deleted or replaced letter away.  The most
    frequent of them, the first in code-point order among equals, is the word's ``form`` if it is
    at least ``ratio`` times as frequent, else there is none.  ``root`` is the end of the way from
    form to form.  Words that come in several rows are counted together, null ones are left out,
    and an empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    counted = words.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    known = in_order(counted, "word").withColumn("id", F.monotonically_increasing_id())
    near = kept(near_words(word_pairs(known)))
    joined = known.join(near, "id", "left").select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "best")
    forms = kept(joined.where(F.col("best.n") >= ratio * F.col("n")).select("id", (-F.col("best.id")).alias("form"), F.col("best.n").alias("form_n")))
    # Each form is so much more frequent that the way to the root is short; every round doubles the part gone.
    most = known.agg(F.max("n")).first()[0] or 1
    roots = forms.select("id", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, math.log(most, ratio))))):
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        roots = kept(roots.join(further, "root", "left").select("id", F.coalesce("further", "root").alias("root")))
    text = lambda name: known.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"))
    named = forms.join(roots, "id").join(text("form"), "form").join(text("root"), "root").select("id", "form_word", "root_word", "form_n")
    return joined.join(named, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )
