"""Operators that judge or rewrite each text on its own.  All texts and pages are made up for the tests."""

import os
import random

import numpy as np
import pytest

from quotemill.llm import decontaminate, language, licenses, main_text, pieces, toxicity, urls

WORDS = "river stone maple garden window silver quiet harbour morning lantern velvet copper thunder meadow orchard".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def transducer():
    return pieces.load_transducer()


def test_pieces_equal_the_library_and_decode_back(transducer):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    rng = random.Random(3)
    texts = ["", " ", "  a  b ", "naïve café\n\n\tx", "日本語🙂 mix", "a\x00b", "<s> hello </s>", "x" * 3000, "aaaa" * 50]
    texts += ["".join(rng.choice(" abtheiné.,0#\n日") for _ in range(rng.randint(1, 40))) for _ in range(400)]
    for t in texts:
        ids = transducer.encode(t)
        assert ids.tolist() == library.encode(t)
        assert transducer.decode(ids.tolist()) == t


def test_encoded_documents(spark, transducer):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (2, None, None), (None, "", "y")], "doc_id long, text string, ids string")
    rows = pieces.encode_documents(docs, transducer=transducer).collect()
    assert sorted(len(r["ids"]) for r in rows) == [0, 0, 2, 2] and all(r["round_trip"] for r in rows)
    assert pieces.encode_documents(docs.limit(0), transducer=transducer).count() == 0


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header><p>Site name, with commas, and a long slogan that is not part of the article at all.</p></header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice"><p>We use cookies, many of them, on this page.</p></div>
<div id="wrap"><div class="post"><h1>A  title &amp; more</h1><p>First paragraph, with a comma,<br>and a <a href="#">link</a>.
<p>Second&nbsp;one, <b>unclosed, but fine.</div><div class="sidebar"><p>Related, related, related, related, related.</p></div></div>
<section id="comments"><article class="comment"><p>Reader comment, long, with, many, commas, in, it.</p></article></section>
<form><p>Search, here, now</p></form><footer>&copy; nobody</footer></body></html>"""


def test_main_text_keeps_only_the_article():
    assert main_text.main_text(PAGE) == "A title & more\nFirst paragraph, with a comma, and a link.\nSecond one, unclosed, but fine."


def test_main_text_inside_marked_wrappers_and_after_icons():
    body = "<p>First paragraph, with a comma.</p><p>Second one, longer, and with more commas.</p>"
    want = "First paragraph, with a comma.\nSecond one, longer, and with more commas."
    menu = '<div class="menu"><p>Home</p></div>'
    for page in (f"<form>{menu}{body}</form>", f'<div class="page has-sidebar">{menu}{body}</div>', body.replace("</p><p>", '</p><svg class="icon"/><p>')):
        assert main_text.main_text(f"<body>{page}</body>") == want
    comments = '<div class="comments">' + "<p>Reader, comment, with, many, commas.</p>" * 9 + "</div>"
    assert main_text.main_text(f"<body><div><h1>Title</h1>{body}</div>{comments}</body>") == f"Title\n{want}"


def test_an_article_split_over_sibling_containers_stays_whole():
    parts = [["One first part, short.", "And more.", "And more, again."], ["Part two, short."], ["Part three, with a sentence that goes on for so long that nobody could take it for a label."]]
    divs = "".join("<div>" + "".join(f"<p>{t}</p>" for t in part) + "</div>" for part in parts)
    page = f'<body><div class="menu"><p>Home, news</p></div>{divs}<div><a href="/">More, and more, to read</a></div></body>'
    assert main_text.main_text(page) == "\n".join(t for part in parts for t in part)


def test_deeply_nested_pages_take_time_in_proportion_to_their_length():
    deep = 100_000
    assert main_text.main_text("<div>" * deep + "text" + "</section>" * deep) == "text"
    assert main_text.main_text("<div>some text, here " * deep).endswith("some text, here")


def test_main_text_of_odd_pages(spark):
    assert main_text.main_text("plain text < 3") == "plain text < 3"
    assert main_text.main_text("<article><h1>Only</h1></article><p unfinished") == "Only"
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<p>a\n b"), (3, "u", "<p>a\n b")], "page_id long, url string, html string")
    rows = main_text.extract_main_text(pages).collect()
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in rows) == [(1, "", 0), (2, "", 0), (3, "a b", 3), (3, "a b", 3)]


def test_licence_notices(spark):
    text = "Some words first.\nReleased under the MIT License.\nMore text about maple trees.\n" + licenses.APACHE
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "The licence of poets is old."), (5, "licensed under the apache license version 2.0")], "doc_id long, text string")
    rows = licenses.licence_notices(docs).orderBy("doc_id", "start").collect()
    assert [(r["doc_id"], r["licence"]) for r in rows] == [(1, "MIT"), (1, "Apache-2.0"), (5, "Apache-2.0")]
    assert rows[0]["notice"] == "Released under the MIT License."


def test_notices_that_follow_each_other_are_each_reported():
    known = licenses.compile_templates(licenses.TEMPLATES)
    holders = licenses.template_grams(known)
    mit, short = f"{licenses.MIT}\n{licenses.AS_IS}\n", "Released under the MIT License.\n"
    cases = [(["MIT", "Apache-2.0"], mit + licenses.APACHE), (["MIT", "MIT"], mit * 2), (["MIT"] * 300, short * 300), (["Apache-2.0", "MIT", "ISC"], f"{licenses.APACHE}\n{short}{licenses.ISC}")]
    for names, text in cases:
        found = licenses.scan_text(f"A quiet garden.\n{text}".encode(), known, holders, licenses.MIN_DICE)
        assert [f[0] for f in found] == names and all(a[3] <= b[2] for a, b in zip(found, found[1:]))


def test_best_stretches_against_every_way_to_cut_a_run():
    rng = random.Random(31)
    word = lambda: rng.choice("abcdef")
    for _ in range(40):
        known = licenses.compile_templates([(str(i), " ".join(word() for _ in range(rng.randint(3, 9)))) for i in range(4)])
        units = [" ".join(word() for _ in range(rng.randint(1, 5))).encode() for _ in range(6)]

        def value(i, j):
            own = licenses.Counter(licenses.bigrams(b" ".join(units[i:j])))
            scores = [(licenses.dice(own, c), sum((own & c).values())) for _, _, c in known]
            return max((s * shared for s, shared in scores if s >= 0.6), default=0)

        def most(i):
            return 0 if i == len(units) else max(most(i + 1), *(value(i, j) + most(j) for j in range(i + 1, len(units) + 1)))

        found = licenses.best_stretches([u.split() for u in units], known, licenses.template_grams(known), 0.6)
        assert sum(value(i, j) for i, j, _, _ in found) == pytest.approx(most(0))


def test_standard_licence_texts_and_headers():
    known = licenses.compile_templates(licenses.TEMPLATES)
    holders = licenses.template_grams(known)
    gnu = "This {0} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {1}General Public License as\npublished by the Free Software Foundation; either version {2} of the License, or\n(at your option) any later version.\n"
    clauses = licenses.BSD_3.replace(" 1. ", "\n\n1. ").replace(" 2. ", "\n2. ").replace(" 3. ", "\n3. ")
    cases = [
        ("GPL-2.0", gnu.format("program", "", 2)), ("GPL-3.0", gnu.format("program", "", 3)), ("LGPL-2.1", gnu.format("library", "Lesser ", "2.1")),
        ("AGPL-3.0", gnu.format("program", "Affero ", 3)), ("BSD-3-Clause", f"{clauses}\n\n{licenses.BSD_REST}"), ("BSD-3-Clause", clauses),
        ("BSD-2-Clause", licenses.BSD_2), ("ISC", f"{licenses.ISC}\n\n{licenses.ISC_REST}"), ("MPL-2.0", licenses.MPL), ("MIT", f"{licenses.MIT}\n\n{licenses.AS_IS}"),
    ]
    for name, text in cases:
        found = licenses.scan_text(f"A quiet garden stood here.\n{text}\nAnother maple tree.".encode(), known, holders, licenses.MIN_DICE)
        assert [f[0] for f in found] == [name], (name, found)


def test_url_rules(spark):
    cases = [
        ("http://a.example.org/es/1", "example.org/es/", "block"), ("http://EXAMPLE.org/en/12?x#y", "example.org/en/1", "block"),
        ("http://example.org/en/2", "org/", "allow"), ("http://x.com/fr/", "com/fr/", "allow"), ("http://x.com/de/a", "com/de/", "block"),
        ("http://x.com/DE/a", None, "allow"), ("http://notorg/a", None, "allow"), ("http://free-casino.net", None, "block"),
        ("http://x.net/casino", None, "allow"), ("http://example.org", None, "allow"), ("no scheme", None, "allow"), (None, None, "allow"), ("", None, "allow"),
    ]
    rows = urls.url_verdicts(spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id long, url string, rule string")).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == [c[1:] for c in cases]
    assert (rows[1]["host"], rows[1]["path"]) == ("example.org", "/en/12") and (rows[10]["host"], rows[10]["path"]) == ("", "")


def test_toxicity_learns_markers_and_leaves_clean_texts(spark):
    rng = random.Random(5)
    bad = ["gorblax", "gorbling", "gorbted", "gorbness"]  # invented insults
    rows = []
    for i in range(600):
        toxic = i % 6 == 0
        text = prose(rng, 60) + (" " + " ".join(rng.sample(bad, 3)) if toxic else "")
        rows.append((i, text, int(toxic)))
    docs = spark.createDataFrame(rows + [(1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 400").select("doc_id", "toxic"), docs.select("doc_id", "text"))
    scores = docs.select("doc_id", "toxic", toxicity.toxicity(model).alias("score")).where("doc_id >= 400").collect()
    assert all((r["score"] >= toxicity.THRESHOLD) == (r["toxic"] == 1) and 0 <= r["score"] <= 1 for r in scores)
    plain = toxicity.fit_toxicity(docs.select("doc_id", "toxic").limit(0), docs.select("doc_id", "text"))
    assert plain.score("you idiot") > toxicity.THRESHOLD > plain.score("a quiet garden") and plain.score(None) < toxicity.THRESHOLD


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ta", "ki", "mo", "ru"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["ção", "lh", "os", "em"]}
    word = lambda lang: "".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 4)))
    text = lambda lang: " ".join(word(lang) for _ in range(40))
    texts, labels = zip(*[(text(k).encode(), i) for i, k in enumerate(syllables) for _ in range(40)])
    model = language.train(list(syllables), list(texts), np.array(labels), steps=80)
    docs = spark.createDataFrame([(k, text(k)) for k in syllables for _ in range(10)] + [("und", None), ("und", "12 ?!"), ("und", ""), ("aa", text("aa") * 200)], "want string, text string")
    rows = docs.select("want", language.language(model).alias("f")).collect()
    assert all(r["f"]["lang"] == r["want"] and 0 <= r["f"]["score"] <= 1 for r in rows)


def test_recurrent_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    table, recur = rng.normal(size=(5, 9)).astype(np.float32) * 0.5, rng.normal(size=(3, 9)).astype(np.float32) * 0.5
    x, weight = rng.integers(0, 5, (6, 4)), rng.normal(size=(6, 4, 3)).astype(np.float32)
    loss = lambda t, r: float((language.run_gru(x, t, r) * weight).sum())
    trace: list = []
    language.run_gru(x, table, recur, trace)
    for which, found in enumerate(language.gru_gradients(x, recur, trace, weight, 5)):
        for at in [(0, 0), (1, 4), (2, 8)]:
            both = []
            for step in (1e-2, -1e-2):
                moved = [table.copy(), recur.copy()]
                moved[which][at] += step
                both.append(loss(*moved))
            assert found[at] == pytest.approx((both[0] - both[1]) / 2e-2, abs=2e-2)


def test_edit_distance_against_the_plain_recurrence():
    rng = random.Random(4)
    for _ in range(60):
        item, text = (bytes(rng.choice(b"abc") for _ in range(rng.randint(a, 12))) for a in (1, 0))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (c != d)))
            row = new
        assert decontaminate.best_match(item, text)[0] == min(row)


def test_benchmark_passages_with_edits(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, rng.randint(16, 50))) for i in range(20)]
    def edited(t):
        w = t.split()
        w[rng.randrange(len(w))] = "changed"
        return " ".join(w).upper().replace(" ", "\n ", 1)
    docs = [(i, prose(rng, 80) + " " + edited(t) + " " + prose(rng, 80)) for i, t in items] + [(100, prose(rng, 300)), (101, None), (102, "")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items + [(50, None), (51, "short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_passages(docs, items).collect()}
    assert found == {(i, i) for i in range(20)}
    assert decontaminate.benchmark_passages(docs, items.limit(0)).count() == 0


def test_short_items_with_many_scattered_edits_are_found():
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n)).encode()
    for share in (0.1, 0.15, 0.19):
        items = [text(40)[:100].strip() for _ in range(60)]
        known, found = decontaminate.Items(list(enumerate(items)), 0.8), 0
        for i, item in enumerate(items):
            edited = bytearray(item)
            for at in rng.sample(range(len(item)), int(share * len(item))):
                edited[at] = rng.choice(b"abcdefghijklmnopqrstuvwxyz")
            found += [hit[1] for hit in known.in_texts([text(30) + b" " + edited + b" " + text(30)])] == [i]
        assert found >= 0.95 * len(items), share


def test_benchmark_items_against_the_distance_to_every_item(spark):
    rng = random.Random(13)
    syllables = "la ciu men te ro sa den tir".split()
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    chinese = lambda n: "".join(chr(rng.randint(0x4E00, 0x4F00)) for _ in range(n))
    items = [" ".join(word() for _ in range(rng.randint(12, 40))) for _ in range(25)] + [chinese(60) for _ in range(5)]
    docs = []
    for n, item in enumerate(items * 3):
        letters = list(item)
        for _ in range(rng.randint(0, len(letters) // 4)):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "xy"])
        around = chinese(40) if item in items[25:] else f" {' '.join(word() for _ in range(40))} "
        docs.append((n, around + "".join(letters) + around))
    normal = [decontaminate.normal_form(t.encode()) for t in items]
    near = {
        (d, i): edits
        for d, text in docs
        for i, item in enumerate(normal)
        if (edits := decontaminate.best_match(item, decontaminate.normal_form(text.encode()))[0]) <= 0.2 * len(item)
    }
    found = decontaminate.benchmark_passages(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item string"), spark.createDataFrame(enumerate(items), "item_id long, text string")
    ).collect()
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in found}
    assert got.items() <= near.items() and len(got) >= 0.95 * len(near) > 40


def test_short_benchmark_items_are_found_as_whole_words(spark):
    items = [(0, "Forty Two"), (1, "42"), (2, "四十二"), (3, ""), (4, "forty  two"), (5, None)]
    docs = [(0, "it is forty\ntwo."), (1, "forty twofold 142 421"), (2, "答案是四十二吗"), (3, "x=42"), (4, None)]
    found = decontaminate.benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(0, 0), (0, 4), (2, 2), (3, 1)]
