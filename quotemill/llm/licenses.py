"""Licence notices in texts, by Dice similarity of word bigrams with known templates.

A text is cut into sentences and lines.  Neighbouring ones that share bigrams
with the templates form a run, which may hold several notices.  It is cut into the
stretches that match templates best.  Only templates whose number of bigrams can
still reach the wanted similarity are compared with a stretch.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.common import text_bytes

MIN_DICE = 0.8
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""
GPL_REST = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You should
have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."""
AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_3 = f"""{BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
BSD_REST = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""
ISC_REST = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def gnu_headers() -> list[tuple[str, str]]:
    """File headers of the GNU licences, with and without the paragraphs on warranty."""
    out = []
    for name, kind, version in [("GPL-3.0", "", "3"), ("GPL-2.0", "", "2"), ("LGPL-3.0", "Lesser ", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("AGPL-3.0", "Affero ", "3")]:
        for thing in ("program", "library") if kind == "Lesser " else ("program",):
            for text in (GPL, f"{GPL} {GPL_REST}"):
                text = text.replace("General Public", f"{kind}General Public").replace("version 3", f"version {version}")
                out.append((name, text.replace("This program", f"This {thing}").replace("this program", f"this {thing}")))
    return out


#: Licence identifiers with the notices by which texts declare them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", MIT),
    ("MIT", f"{MIT} {AS_IS}"),
    ("BSD-2-Clause", BSD_2),
    ("BSD-2-Clause", f"{BSD_2} {BSD_REST}"),
    ("BSD-3-Clause", BSD_3),
    ("BSD-3-Clause", f"{BSD_3} {BSD_REST}"),
    ("ISC", ISC),
    ("ISC", f"{ISC} {ISC_REST}"),
    ("MPL-2.0", MPL),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("Apache-2.0", APACHE),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *gnu_headers(),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
]
WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
UNIT = re.compile(rb"(?:[^\n.]|\.(?!\s))*+(?:\.\s?|\n|\Z)")


def bigrams(text: bytes) -> list[tuple[bytes, bytes]]:
    w = WORD.findall(text.lower())
    return list(zip(w, w[1:]))


def dice(a: Counter, b: Counter) -> float:
    return 2 * sum((a & b).values()) / max(1, sum(a.values()) + sum(b.values()))


def compile_templates(templates: list[tuple[str, str]]) -> list[tuple[str, int, Counter]]:
    counted = [(name, Counter(bigrams(text.encode()))) for name, text in templates]
    return [(name, sum(c.values()), c) for name, c in counted]


def template_grams(templates: list) -> dict[tuple[bytes, bytes], list[tuple[int, int]]]:
    """For every bigram of the templates, (position, count) of those that hold it."""
    out: dict[tuple[bytes, bytes], list[tuple[int, int]]] = {}
    for t, (_, _, grams) in enumerate(templates):
        for gram, n in grams.items():
            out.setdefault(gram, []).append((t, n))
    return out


def best_stretches(units: list[list[bytes]], templates: list, holders: dict, least: float) -> list[tuple[int, int, str, float]]:
    """(first unit, unit after the last, licence, similarity) of the notices in a run of units, given as words.

    ``holders`` are the templates' bigrams, as ``template_grams`` gives them.

    Of all ways to cut the run, the one whose stretches share most bigrams with their
    templates wins, each weighted by its similarity, which must be ``least`` or more.
    """
    after: list[tuple[float, tuple | None]] = [(0.0, None)] * (len(units) + 1)
    for i in range(len(units) - 1, -1, -1):
        after[i] = (after[i + 1][0], None)
        own, shared, n, last = Counter(), [0] * len(templates), 0, None
        for j in range(i, len(units)):
            for word in units[j]:
                if last is not None:
                    gram, n = (last, word), n + 1
                    own[gram] += 1
                    for t, most in holders.get(gram, ()):
                        shared[t] += own[gram] <= most
                last = word
            open_ = False
            for (name, size, _), both in zip(templates, shared):
                # 2 min(a, b) / (a + b) bounds what sizes a and b can reach.
                if 2 * min(n, size) >= least * (n + size) and 2 * both >= least * (n + size):
                    score = 2 * both / (n + size)
                    if both and both * score + after[j + 1][0] > after[i][0] + 1e-9:
                        after[i] = (both * score + after[j + 1][0], (i, j + 1, name, score))
                # What is not shared so far stays so, even if the whole template follows.
                open_ |= 2 * size >= least * (2 * size + n - both)
            if not open_:
                break
    out, i = [], 0
    while i < len(units):
        found = after[i][1]
        out += [found] if found else []
        i = found[1] if found else i + 1
    return out


def scan_text(text: bytes, templates: list, holders: dict, least: float) -> list[tuple[str, float, int, int]]:
    """(licence, similarity, start, end) of every notice, with byte positions, in order."""
    out, run = [], []

    def close():
        for i, j, name, score in best_stretches([words for _, _, words in run], templates, holders, least):
            out.append((name, score, run[i][0], run[j - 1][1]))
        run.clear()

    for m in UNIT.finditer(text):
        words = WORD.findall(m[0].lower())
        grams = list(zip(words, words[1:]))
        if sum(g in holders for g in grams) * 2 > len(grams):
            run.append((m.start(), m.end(), words))
        elif run and grams:
            close()
        elif run and words:  # a lone word, such as a clause's number, ends no notice
            run.append((m.start(), m.end(), words))
    close()
    return out


def licence_notices(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: list[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE
) -> DataFrame:
    """(id, licence, similarity, start, end, notice), a row for each notice found.

    Start and end count bytes of the UTF-8 text.  Texts without a notice, empty
    and null ones give no row.  Of equally similar templates the first listed wins.
    """
    known = compile_templates(templates)
    holders = template_grams(known)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            ids, rows = batch.column(0), []
            for i, text in enumerate(batch.column(1)):
                t = text.as_py()
                rows += [(i, *hit, t[hit[2] : hit[3]].decode("utf-8", "replace").strip()) for hit in scan_text(t, known, holders, min_dice)]
            at, names, scores, starts, ends, notices = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(at, pa.int32())), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(notices, pa.string())],
                ["id", "licence", "similarity", "start", "end", "notice"],
            )

    found = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    return found.mapInArrow(run, f"id {id_type}, licence string, similarity double, start long, end long, notice string").withColumnRenamed("id", id_col)
