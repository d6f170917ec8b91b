"""Toxicity scores from weak supervision.

1. Markers, words or word beginnings that stand in toxic texts far more often than
   in others, are found by counting in a bounded sample of labelled texts.
2. Every marker is a voter, next to fixed lexicons and patterns and the annotators
   themselves.  A generative label model estimates from their votes how accurate each
   voter is and which ones repeat each other, and gives every text a posterior label.
3. A linear classifier learns those posterior labels and scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quotemill.llm.common import kept

#: Labelled texts that the model is fitted on; more labels do not make the fit slower.
SAMPLE_ROWS = 10_000
MAX_MARKERS = 96
THRESHOLD = 0.3
STEMS = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")
INSULTS = "idiot moron loser scum trash stupid disgusting pathetic clown worthless imbecile dumbass bastard vermin".split()
#: Patterns over lower-cased texts, each with the words of which a match holds at least one.
PATTERNS = [
    (["yourself", "yourselves"], re.compile(r"\b(?:kill|hang|hurt)\s+(?:yourself|yourselves)\b")),
    (["shut"], re.compile(r"\bshut\s+up\b")),
    (INSULTS, re.compile(r"\byou(?:'re| are)\s+(?:an?\s+|such an?\s+)?(?:" + "|".join(INSULTS) + r")\b")),
]


def distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def marker_counts(words: set[str]) -> Counter:
    """How many different words each possible marker covers: whole words, and beginnings such as ``abcd*``."""
    found = Counter(words)
    for n in STEMS:
        found.update(w[:n] + "*" for w in words if len(w) > n)
    return found


@dataclass
class ToxicityModel:
    """``markers`` are (stem or word, least number of different words); the rest are the classifier's weights."""

    markers: list[tuple[str, int]]
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.index = {m: i for i, (m, _) in enumerate(self.markers)}
        self.least = np.array([n for _, n in self.markers])
        #: Any word that a marker covers begins like that marker.
        self.heads = {m.rstrip("*")[: STEMS[0]] for m in self.index}

    def features(self, text: str | None) -> np.ndarray:
        """Votes of all voters, then how much of the text the markers cover."""
        text = (text or "").lower()
        words, counts, covered = distinct_words(text), np.zeros(len(self.markers)), 0
        heads, n = self.heads, STEMS[0]
        for w in [w for w in words if w[:n] in heads]:
            hit = [self.index[k] for k in marker_counts({w}) if k in self.index]
            covered += bool(hit)
            counts[hit] += 1
        fixed = [float(not words.isdisjoint(INSULTS)), *(float(not words.isdisjoint(some) and bool(p.search(text))) for some, p in PATTERNS)]
        return np.concatenate([counts >= self.least, fixed, [np.log1p(covered), 20 * covered / max(20, len(words))]])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights + self.bias, -30, 30))))


def find_markers(sample: DataFrame) -> list[tuple[str, int]]:
    """The strongest markers of toxic texts among the sample's (text, toxic) rows."""

    @arrow_udf("array<string>")
    def candidates(texts: pa.Array) -> pa.Array:
        # ``abcd*2``: at least two different words begin so.
        return pa.array([[k + "2" * t for k, n in marker_counts(distinct_words(x.as_py())).items() for t in range(min(n, 2))] for x in texts], pa.list_(pa.string()))

    totals = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    lift = (F.col("t") + 0.5) / (toxic + 1) / ((F.col("c") + 0.5) / (clean + 1))
    rows = (
        sample.select("toxic", F.explode(candidates("text")).alias("marker"))
        .groupBy("marker").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
        .where((F.col("t") >= 3) & (lift >= 6))
        .select("marker", (F.col("t") * F.log(lift)).alias("strength"))
        .orderBy(F.desc("strength"), "marker").limit(20 * MAX_MARKERS).collect()
    )
    chosen: dict[str, int] = {}
    for r in rows:
        stem, least = (r["marker"][:-1], 2) if r["marker"].endswith("2") else (r["marker"], 1)
        wider = {stem, *(stem.rstrip("*")[:n] + "*" for n in STEMS)}
        if wider.isdisjoint(chosen) and len(chosen) < MAX_MARKERS:
            chosen[stem] = least
    return sorted(chosen.items())


def label_model(votes: np.ndarray, annotated: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """(posterior, weight of each voter) by expectation maximisation over a hidden true label.

    ``votes`` has a row of zeros and ones per text.  A voter's firing rates given
    either label are its accuracy.  Voters that still agree once the label is
    accounted for are correlated, and share one voice between them.
    """
    v = np.column_stack([votes, annotated]).astype(float)
    q = 0.05 + 0.9 * annotated
    weight = np.ones(v.shape[1])
    for _ in range(rounds):
        on = (q @ v + 0.5) / (q.sum() + 1)
        off = ((1 - q) @ v + 0.05) / ((1 - q).sum() + 1)
        rest = v - np.outer(q, on) - np.outer(1 - q, off)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        shared = np.clip(rest.T @ rest / len(v) / np.outer(spread, spread), 0, 1)
        weight[:-1] = 1 / (shared[:-1, :-1].sum(axis=1) + 1 - np.diag(shared)[:-1])
        on, off = np.clip(on, 1e-4, 1 - 1e-4), np.clip(off, 1e-4, 1 - 1e-4)
        prior = np.clip(q.mean(), 1e-3, 1 - 1e-3)
        evidence = v * np.log(on / off) + (1 - v) * np.log((1 - on) / (1 - off))
        q = 1 / (1 + np.exp(-np.clip(evidence @ weight + np.log(prior / (1 - prior)), -30, 30)))
    return q, weight[:-1]


def logistic(x: np.ndarray, target: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, keep = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + keep, x.T @ (target - p) - keep @ w)
        w += step * min(1, 4 / (np.abs(step).max() + 1e-9))
    return w[:-1], float(w[-1])


def fit_toxicity(labelled: DataFrame, docs: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", text_col: str = "text", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled texts, chosen by a hash of their id.

    Without any labelled text only the fixed lexicon and patterns speak.
    """
    label = F.col(label_col).cast("int")
    picked = labelled.where(label.isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), label.alias("toxic"))
    picked = picked.orderBy(F.xxhash64("id"), "id", "toxic").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sample = kept(texts.join(F.broadcast(picked), "id").select("text", "toxic"))
    model = ToxicityModel(find_markers(sample), np.zeros(0), 0.0)

    @arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([model.features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    found = sample.select("toxic", features("text").alias("x")).toPandas()
    n = len(model.markers) + 1 + len(PATTERNS)
    if not len(found) or found["toxic"].nunique() < 2:
        weights = np.zeros(n + 2)
        weights[len(model.markers) : n] = 4.0
        return ToxicityModel(model.markers, weights, -3.0)
    x, y = np.stack(found["x"]), found["toxic"].to_numpy(float)
    posterior, _ = label_model(x[:, :n], y)
    weights, bias = logistic(x, posterior)
    return ToxicityModel(model.markers, weights, bias)


def toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get the score of a text without any vote."""

    @arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return run((F.col(text) if isinstance(text, str) else text).cast("string"))
