"""Packing, the dataset manifest and spelling variants against plain versions.  All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quotemill.llm import manifest, packing, spelling

ODD_TEXTS = [None, "", " ", "\n\n", "don't  stop...", "á é,", "ΣΑΣ ΟΔΟΣ", "日本語のテキスト", "<|endoftext|> x", "tab\tand\x1cseparators wide", "word" * 3000, "x," * 5000]


def test_fullest_set_against_all_sets():
    rng = random.Random(5)
    for _ in range(300):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(1, 8))]
        room = rng.randint(1, 40)
        best = max(s for k in range(len(lengths) + 1) for c in itertools.combinations(lengths, k) if (s := sum(c)) <= room)
        taken = packing.fullest(Counter(lengths), room)
        assert sum(n * c for n, c in taken.items()) == best
        assert all(c <= lengths.count(n) for n, c in taken.items())


def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))
    rng = random.Random(6)
    texts = ODD_TEXTS + ["".join(rng.choice(" abTheé.,'!0#\n日́") for _ in range(rng.randint(1, 300))) for _ in range(300)]
    rows = [(n, t, "x") for n, t in enumerate(texts)] + [(None, "no id", "x"), (3, texts[3], "x")]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), size=256).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], len(p["ids"]) // 4))
    for n, text, _ in rows:
        want = library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        copies = 2 if n == 3 else 1
        found = sorted(documents[n], key=lambda p: p["start"])
        assert sum(len(p["ids"]) // 4 for p in found) == copies * len(want) and {p["doc_tokens"] for p in found} == {len(want)}
        if copies == 1:
            assert np.frombuffer(b"".join(p["ids"] for p in found), "<u4").tolist() == want
            assert [p["start"] for p in found] == [0, *itertools.accumulate(len(p["ids"]) // 4 for p in found)][:-1]
    for parts in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(parts)))
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def plain_tree(nodes, fanout):
    """(root, siblings of each node level by level)."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for k, i in enumerate(at):
            proofs[k].append([n for j, n in enumerate(runs[i // fanout]) if j != i % fanout])
            at[k] = i // fanout
        nodes = [hashlib.sha256("".join(r).encode()).hexdigest() for r in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout, block", [(2, 4), (3, 4096), (2, 4096)])
def test_manifest_against_a_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK_NODES", block)
    rng = random.Random(7)
    rows = [(i, rng.choice(["en", "en", "en", "de", "", None, "fr"]), rng.choice([None, "", "é", "text"]), rng.choice([None, 5])) for i in range(90)]
    rows += [(200, "only", "one of its group", 1), (None, "en", "no id", 1), (7, "en", "same id", 1), (300, "zz", "same row", 2), (300, "zz", "same row", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, node int").selectExpr("*", "if(doc_id % 7 = 0, node + 1, node) as seen")
    got = manifest.dataset_manifest(docs, ["doc_id", "text", "node"], found={"node": "seen"}, fanout=fanout).collect()

    def digest(*values):
        texts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    groups = defaultdict(list)
    for i, lang, text, node in rows:
        groups[lang].append(((i is not None, i or 0), digest(i, text, node), i is not None and i % 7 == 0 and node is not None))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, leaf, _ in sorted(groups[g])], fanout) for g in names}
    root, upper = plain_tree([trees[g][0] for g in names], fanout)
    want = Counter()
    for g, above in zip(names, upper):
        for (_, leaf, changed), own in zip(sorted(groups[g]), trees[g][1]):
            want[leaf, trees[g][0], root, str(own + above), not changed] += 1
    assert Counter((r["leaf"], r["subroot"], r["root"], str([p["others"] for p in r["path"]]), r["folded"] == r["root"]) for r in got) == want


def test_manifest_of_an_empty_table(spark):
    assert manifest.dataset_manifest(spark.createDataFrame([], "doc_id string, lang string"), ["doc_id"]).count() == 0


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_against_all_pairs(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))): rng.choice([2, 3, 30, 400, 5000]) for _ in range(400)}
    words |= {"l" * 20_000: 2, "l" * 20_001: 40}
    table = spark.createDataFrame([(w, n) for w, n in words.items()] + [(None, 5)], "word string, n long").repartition(7)
    got = {r["word"]: r for r in spelling.spelling_variants(table).collect()}
    assert got.keys() == words.keys()
    forms = {}
    for w, n in words.items():
        others = [v for v in words if v != w and abs(len(v) - len(w)) < 2 and near(v, w)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 10 * n else None
        assert (got[w]["n"], got[w]["n_near"], got[w]["form"]) == (n, len(others), forms[w])
        assert got[w]["form_n"] == words.get(forms[w])
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w]["root"] == root
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_word_counts(spark):
    texts = ["Während während WÄHREND", "during1during during-during", None, "", "short", "a" * 9 + " " + "A" * 9]
    got = {r["word"]: r["n"] for r in spelling.word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), min_letters=6).collect()}
    assert got == {"during": 4, "während": 2, "a" * 9: 2}
