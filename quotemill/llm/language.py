"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in segments, forwards and backwards, and gives
every position a probability for each language; their mean is the document's.  It
is trained in numpy by backpropagation through time on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quotemill.llm.common import text_bytes

SEGMENT = 64
HIDDEN = 12
#: Texts of each language in the training sample, and how many characters of each are used for it.
SAMPLE_TEXTS, SAMPLE_CHARS = 400, 640
STEPS, BATCH = 350, 128
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def run_gru(x: np.ndarray, table: np.ndarray, recur: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (time, rows, hidden) for bytes ``x`` (time, rows); ``trace`` collects what backpropagation needs."""
    n = recur.shape[0]
    h, states = np.zeros((x.shape[1], n), np.float32), np.empty((*x.shape, n), np.float32)
    for t in range(len(x)):
        given, own = table[x[t]], h @ recur
        gates = _sigmoid(given[:, : 2 * n] + own[:, : 2 * n])
        z, r = gates[:, :n], gates[:, n:]
        new = np.tanh(given[:, 2 * n :] + r * own[:, 2 * n :])
        if trace is not None:
            trace.append((h, z, r, new, own[:, 2 * n :]))
        h = states[t] = new + z * (h - new)
    return states


def gru_gradients(x: np.ndarray, recur: np.ndarray, trace: list, d_states: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the byte table and the recurrent weights, from the last time step back to the first."""
    d_table, d_recur, dh = np.zeros((vocabulary, recur.shape[1]), np.float32), np.zeros_like(recur), 0
    for t in range(len(x) - 1, -1, -1):
        h, z, r, new, own = trace[t]
        dh = dh + d_states[t]
        d_new = dh * (1 - z) * (1 - new**2)
        d_gates = np.hstack([dh * (h - new) * z * (1 - z), d_new * own * r * (1 - r)])
        d_own = np.hstack([d_gates, d_new * r])
        np.add.at(d_table, x[t], np.hstack([d_gates, d_new]))
        d_recur += h.T @ d_own
        dh = dh * z + d_own @ recur.T
    return d_table, d_recur


@dataclass
class LanguageModel:
    """``params``: byte table and recurrent weights forwards, the same backwards, output weights and bias."""

    languages: list[str]
    params: list[np.ndarray]

    def probabilities(self, x: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(probabilities, states) of every position of the segments ``x`` (time, rows)."""
        f, b = traces or (None, None)
        both = np.concatenate([run_gru(x, *self.params[:2], f), run_gru(x[::-1], *self.params[2:4], b)[::-1]], axis=2)
        logits = both @ self.params[4] + self.params[5]
        p = np.exp(logits - logits.max(axis=2, keepdims=True))
        return p / p.sum(axis=2, keepdims=True), both

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all positions of each text; texts must not be empty."""
        sizes = np.array([len(t) for t in texts])
        rows = -(-sizes // SEGMENT)
        data = np.frombuffer(b"".join(t.lower().ljust(n * SEGMENT) for t, n in zip(texts, rows)), np.uint8).reshape(-1, SEGMENT)
        ends = np.cumsum(rows)
        filled = np.full(len(data), SEGMENT)
        filled[ends - 1] = sizes - (rows - 1) * SEGMENT
        sums = np.empty((len(data), len(self.languages)))
        for at in range(0, len(data), 2048):
            p, _ = self.probabilities(data[at : at + 2048].T)
            p *= (np.arange(SEGMENT)[:, None] < filled[None, at : at + 2048])[:, :, None]
            sums[at : at + 2048] = p.sum(axis=0)
        return np.add.reduceat(sums, ends - rows, axis=0) / sizes[:, None]


def train(languages: list[str], texts: list[bytes], labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> LanguageModel:
    """Fit the network with Adam on random segments, drawn evenly over the languages."""
    rng, k = np.random.default_rng(seed), len(languages)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    params = [draw(256, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN), draw(256, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN), draw(2 * HIDDEN, k), np.zeros(k, np.float32)]
    model = LanguageModel(languages, params)
    texts = [t.lower().ljust(SEGMENT) for t in texts]
    members = [np.nonzero(labels == i)[0] for i in range(k)]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        want = rng.integers(0, k, BATCH)
        picked = [texts[rng.choice(members[i])] for i in want]
        starts = [rng.integers(0, len(t) - SEGMENT + 1) for t in picked]
        x = np.frombuffer(b"".join(t[s : s + SEGMENT] for t, s in zip(picked, starts)), np.uint8).reshape(-1, SEGMENT).T
        traces = ([], [])
        p, both = model.probabilities(x, traces)
        p[:, np.arange(BATCH), want] -= 1
        p /= p.shape[0] * p.shape[1]
        d_both = p @ params[4].T
        forward = gru_gradients(x, params[1], traces[0], d_both[:, :, :HIDDEN], 256)
        backward = gru_gradients(x[::-1], params[3], traces[1], d_both[::-1, :, HIDDEN:], 256)
        flat = p.reshape(-1, k)
        grads = [*forward, *backward, both.reshape(-1, 2 * HIDDEN).T @ flat, flat.sum(axis=0)]
        rate = 0.02 * (1 - step / (steps + 1))
        for i, g in enumerate(grads):
            mean[i] += 0.1 * (g - mean[i])
            square[i] += 0.01 * (g * g - square[i])
            params[i] -= (rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def fit_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_TEXTS) -> LanguageModel:
    """Train on about ``per_language`` texts of each language; rows without a language or a letter are no examples.

    From each text of the sample a stretch at a place set by its hash is used.
    """
    c = F.col(text_col).cast("string")
    rows = docs.where(F.col(lang_col).isNotNull() & c.rlike(r"\p{L}")).select(F.col(lang_col).cast("string").alias("lang"), c.alias("text"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    share = {k: min(1.0, per_language / n) for k, n in counts.items()}
    wanted = F.element_at(F.create_map(*[F.lit(x) for kv in share.items() for x in kv]), F.col("lang")) if share else F.lit(0.0)
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS)) + 1
    sample = rows.where(F.rand(7) <= wanted).select("lang", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")).collect()
    sample.sort()
    seen = sorted({r["lang"] for r in sample}) or languages
    if len(seen) < 2:
        return LanguageModel(seen, [])
    return train(seen, [r["text"].encode() for r in sample], np.array([seen.index(r["lang"]) for r in sample]))


def languages_of(texts: list[bytes], model: LanguageModel) -> list[tuple[str, float]]:
    """(language, probability) of each text; texts without a letter must come in empty."""
    found = [(UNDETERMINED, 0.0)] * len(texts)
    at = [i for i, t in enumerate(texts) if t]
    if not at or not model.languages:
        return found
    if not model.params:  # one language seen in training
        return [(model.languages[0], 1.0) if t else found[0] for t in texts]
    for i, p in zip(at, model.pooled([texts[i] for i in at])):
        found[i] = (model.languages[int(p.argmax())], float(min(1.0, p.max())))
    return found


def language(model: LanguageModel, text: str | Column = "text") -> Column:
    """struct(lang, score) of a text column; ``und`` with score 0 where the text is null or has no letter."""

    @arrow_udf("lang string, score double")
    def run(texts: pa.Array) -> pa.Array:
        found = languages_of(texts.to_pylist(), model)
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    c = (F.col(text) if isinstance(text, str) else text).cast("string")
    return run(text_bytes(F.when(c.rlike(r"\p{L}"), c)))
