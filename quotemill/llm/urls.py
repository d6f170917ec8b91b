"""URL filter whose rules are found through an index of their rarest literal token.

A url is cut into tokens.  Each rule waits under the one of its tokens that is
rarest among the urls, so a url fetches only the few rules it can match, and only
those run their regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

TOKEN = r"[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """A verdict for urls that match ``pattern``, all of which hold every token in ``tokens``.

    Site rules (with a ``name``) outrank plain patterns, and longer ones outrank shorter ones.
    """

    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    name: str | None = None


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains and every path that starts as given, such as ``example.org/en/``."""
    host, _, path = site.partition("/")
    whole = re.findall(TOKEN, f"{host}/{path}".lower())
    if path and re.search(r"[a-zA-Z0-9]$", path):
        whole = whole[:-1]  # the last token may go on in the url
    return Rule(rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(whole), verdict, site)


def word_rule(*words: str) -> Rule:
    """Block hosts that hold these words next to each other."""
    return Rule(r"^[^/]*(?<![a-z0-9])" + "[-_.]?".join(words) + r"(?![a-z0-9])[^/]*/", words, "block")


SITE_RULES = [
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
]
# Host words of gambling, adult, pharmacy, advertising and link-farm sites.
UNWANTED = ["casino", "poker", "bets", "betting", "jackpot", "porn", "xxx", "adult", "escort", "pills", "viagra", "ads", "adserver", "spam"]
RULES = SITE_RULES + [word_rule(w) for w in UNWANTED] + [word_rule("link", "farm"), word_rule("payday", "loans")]


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty where it is null or has no ``://``."""
    c = F.col(url) if isinstance(url, str) else url
    part = lambda i: F.coalesce(F.regexp_extract(c.cast("string"), r"(?s)://([^/?#]*)([^?#]*)", i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def token_counts(urls: DataFrame, rules: list[Rule]) -> dict[str, int]:
    """In how many urls each token of the rules occurs; at most one row per rule token reaches the caller."""
    wanted = sorted({t for r in rules for t in r.tokens})
    found = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(f"({TOKEN})")))
    rows = urls.select(F.explode(found).alias("token")).where(F.col("token").isin(wanted)).groupBy("token").count()
    return {r["token"]: r["count"] for r in rows.collect()}


def index_rules(rules: list[Rule], counts: dict[str, int]) -> dict[str, list[tuple]]:
    """Rules by their rarest token; those without any token stand under the empty one and always run."""
    index = defaultdict(list)
    for r in rules:
        rarest = min(r.tokens, key=lambda t: (counts.get(t, 0), t), default="")
        index[rarest].append((r.name is not None, len(r.name or r.pattern), r.name, r.verdict, re.compile(r.pattern, re.S)))
    return dict(index)


def judge_url(host: str, path: str, index: dict[str, list[tuple]]) -> tuple[str | None, str]:
    url = host + path if path else host + "/" * bool(host)
    best = (False, 0, None, "allow")
    for token in {"", *re.findall(TOKEN, url.lower())}:
        for named, length, name, verdict, pattern in index.get(token, ()):
            if (named, length) > best[:2] and pattern.search(url if not named else host + path):
                best = (named, length, name, verdict)
    return best[2], best[3]


def url_verdicts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: list[Rule] = RULES) -> DataFrame:
    """(id, host, path, rule, verdict) for every row.

    ``rule`` names the longest site rule that fits, else it is null and the
    unwanted-word patterns decide; what nothing blocks is allowed.  Null urls and
    those without ``://`` have an empty host and path, fit no rule and are allowed.
    """
    host, path = host_and_path(url_col)
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    index = index_rules(rules, token_counts(urls, rules))

    @arrow_udf("rule string, verdict string")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [judge_url(h, p, index) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays(
            [pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["rule", "verdict"]
        )

    judged = urls.withColumn("judged", judge("host", "path"))
    return judged.select(id_col, "host", "path", "judged.rule", "judged.verdict")
