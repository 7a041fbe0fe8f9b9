"""Toxicity: a linear-chain conditional random field that tags toxic words.

Labels exist per document, so word labels are derived first: the smallest set of
word forms and word beginnings that occur in many toxic and hardly any clean
documents is chosen greedily, and words in toxic documents that match it are
labelled toxic. The field learns from those labelled words with features of each
word's form, so it also tags forms that it never saw. Its forward-backward
marginals give every word's probability of being toxic; a document's score is a
logistic function of its strongest and its summed marginals.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"[^\W\d_]+")
KNOWN_WORDS = 400_000  # word scores that a task keeps at a time
STEP_TEXT = 4_000_000  # characters scored at a time
MARGIN = 1e-9


def _parts(word: str) -> tuple[str, ...]:
    """Features of a lower-case word: its form, beginnings and end."""
    return "=" + word, word[:3], word[:4], word[:5], word[:6], ">" + word[-3:]


def chained(m: np.ndarray) -> np.ndarray:
    """Row vectors v[t] = v[t-1] m[t], scaled to sum 1, from v = (1/2, 1/2). `m`
    holds the entries 00, 01, 10 and 11 of each step's matrix, one row each.

    The sequence is cut into equally long lanes that advance together: first
    each lane's matrix product, then the vector entering each lane, then all
    vectors. The result is that of the plain recursion.
    """
    n = m.shape[1]
    lanes = max(1, int(2 * np.sqrt(n)))
    length = -(-n // lanes)
    full = np.zeros((4, lanes * length))
    full[[0, 3]] = 1
    full[:, :n] = m
    full = np.ascontiguousarray(full.reshape(4, lanes, length).transpose(2, 0, 1))
    product = np.repeat([[1.0], [0.0], [0.0], [1.0]], lanes, axis=1)
    for s in full:
        top = product[0] * s[:2].reshape(2, -1) + product[1] * s[2:].reshape(2, -1)
        low = product[2] * s[:2].reshape(2, -1) + product[3] * s[2:].reshape(2, -1)
        product = np.concatenate([top, low])
        product /= product.sum(axis=0)
    enter, v = np.empty((2, lanes)), (0.5, 0.5)
    for i, (a, b, c, d) in enumerate(product.T.tolist()):
        enter[:, i] = v
        x, y = v[0] * a + v[1] * c, v[0] * b + v[1] * d
        v = x / (x + y), y / (x + y)
    out, v = np.empty((length, 2, lanes)), enter
    for t, s in enumerate(full):
        v = v[0] * s[:2] + v[1] * s[2:]
        v /= v[0] + v[1]
        out[t] = v
    return out.transpose(1, 2, 0).reshape(2, -1)[:, :n]


def marginals(scores: np.ndarray, starts: np.ndarray, trans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once. `scores`: each word's
    log-odds of being toxic; `starts`: positions where a sequence begins;
    `trans`: log-weights of the steps 00, 01, 10 and 11. Returns each word's
    probability and the expected number of each step."""
    m = np.repeat(np.exp(trans)[:, None], len(scores), axis=1)
    m[:, starts] = 1  # forgets what came before
    m[1::2] *= np.exp(np.clip(scores, -50, 50))
    ahead, back = chained(m), np.full((2, len(scores)), 0.5)
    if len(scores) > 1:
        back[:, :-1] = chained(m[[0, 2, 1, 3], :0:-1])[:, ::-1]
    both = ahead * back
    pairs = ahead[[0, 0, 1, 1], :-1] * m[:, 1:] * back[[0, 1, 0, 1], 1:]
    pairs /= pairs.sum(axis=0)
    pairs[:, starts[starts > 0] - 1] = 0
    return both[1] / both.sum(axis=0), pairs.sum(axis=1)


def derived_labels(docs: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Word forms (`=word`) and word beginnings (`<part`) that together explain the toxic documents."""
    def forms(words: list[str]) -> set[str]:
        known = set(words)
        return {f"={w}" for w in known} | {f"<{w[:n]}" for w in known for n in (4, 5, 6) if len(w) > n}

    seen = Counter(f for i in np.flatnonzero(toxic) for f in forms(docs[i]))
    seen = {f for f, n in seen.items() if n >= 3}
    holds, clean = defaultdict(set), Counter()
    for i, words in enumerate(docs):
        found = forms(words) & seen
        if toxic[i]:
            for f in found:
                holds[f].add(i)
        else:
            clean.update(found)
    rate = max(1, toxic.sum()) / max(1, (1 - toxic).sum())
    # at least 20 times as frequent among toxic documents, with one imagined clean one
    strong = able = {f: d for f, d in holds.items() if len(d) >= 3 and len(d) >= 20 * rate * (clean[f] + 1)}
    left, chosen = set(np.flatnonzero(toxic)), set()
    while able:
        best = max(able, key=lambda f: (len(able[f]), f))
        if len(able[best]) < 3:
            break
        chosen.add(best)
        left -= able[best]
        able = {f: d & left for f, d in able.items() if len(d & left) >= 3}
    # forms that explain nothing more but are about as frequent are toxic too
    usual = np.median([len(strong[f]) for f in chosen]) if chosen else 0
    return chosen | {f for f, d in strong.items() if 4 * len(d) >= usual}


class ToxicityModel:
    """The trained field with its document calibration. Its size is bounded by the training text."""

    def __init__(self, rounds: int = 30, penalty: float = 0.02):
        self.rounds, self.penalty = rounds, penalty
        self.weights: dict[str, float] = {}
        self.bias = -6.0
        self.trans = np.zeros(4)
        self.scale = np.array([-4.0, 1.0, 0.0])
        self._known: dict[str, float] = {}

    def fit(self, texts: list[str], toxic: list[int]) -> ToxicityModel:
        toxic = np.array(toxic, dtype=int)
        known: dict[str, str] = {}  # each word is held once, however often it occurs
        docs = [[known.setdefault(w, w) for w in map(str.lower, WORD.findall(t))] for t in texts]
        if not toxic.any() or toxic.all() or not any(docs):
            self.scale = np.array([np.log(0.5 / ((toxic == 0).sum() + 1.5)), 0.0, 0.0])
            return self
        chosen = derived_labels(docs, toxic)
        kept = [i for i, d in enumerate(docs) if d]
        flat = np.array([w for i in kept for w in docs[i]], dtype=object)
        lengths = np.array([len(docs[i]) for i in kept])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        code, words = pd.factorize(flat)
        seeds = np.array([f"={w}" in chosen or any(f"<{w[:n]}" in chosen for n in (4, 5, 6) if len(w) > n) for w in words])
        label = (seeds[code] & np.repeat(toxic[kept] == 1, lengths)).astype(float)
        inside = np.ones(len(label), bool)
        inside[starts] = False
        before = np.concatenate([[0], label[:-1]]).astype(int)
        seen = np.bincount(2 * before[inside] + label[inside].astype(int), minlength=4)
        ids: dict[str, int] = {}
        features = np.array([[ids.setdefault(x, len(ids)) for x in _parts(w)] for w in words], np.int32)
        weights = np.zeros(len(ids))
        grads, bias_grad, trans_grad = np.full(len(ids), 1e-3), 1e-3, np.full(4, 1e-3)
        for _ in range(self.rounds):  # full-batch gradient steps with a rate per weight
            emit = weights[features].sum(axis=1) + self.bias
            p, expected = marginals(emit[code], starts, self.trans)
            miss = np.bincount(code, weights=label - p, minlength=len(words))
            g = np.bincount(features.ravel(), weights=np.repeat(miss, features.shape[1]), minlength=len(ids))
            g -= self.penalty * weights
            grads += g * g
            weights += 0.7 * g / np.sqrt(grads)
            total, moved = miss.sum(), (seen - expected) - self.penalty * self.trans
            bias_grad += total * total
            trans_grad += moved * moved
            self.bias += 0.3 * total / np.sqrt(bias_grad)
            self.trans = self.trans + 0.3 * moved / np.sqrt(trans_grad)
        emit = weights[features].sum(axis=1) + self.bias
        p, _ = marginals(emit[code], starts, self.trans)
        self.weights = {x: float(w) for x, w in zip(ids, weights) if abs(w) > 1e-3}
        x = np.zeros((len(docs), 3))
        x[:, 0], x[:, 1], x[:, 2] = 1, np.log(MARGIN), np.log(MARGIN)
        x[kept, 1:] = self._evidence(p, starts)
        w = np.zeros(3)
        for _ in range(50):  # Newton steps of a penalised logistic regression
            q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            h = (x * (q * (1 - q))[:, None]).T @ x + 1e-2 * np.eye(3)
            w = w + np.linalg.solve(h, x.T @ (toxic - q) - 1e-2 * w)
        self.scale = w
        return self

    @staticmethod
    def _evidence(p: np.ndarray, starts: np.ndarray) -> np.ndarray:
        top = np.clip(np.maximum.reduceat(p, starts), MARGIN, 1 - 1e-6)
        return np.stack([np.log(top / (1 - top)), np.log(np.add.reduceat(p, starts) + MARGIN)], axis=1)

    def _word_scores(self, words: np.ndarray) -> np.ndarray:
        known = self._known
        if len(known) > KNOWN_WORDS:
            known.clear()
        weight = self.weights.get
        for word in words:
            if word not in known:
                known[word] = self.bias + sum(weight(x, 0.0) for x in _parts(word.lower()))
        return np.array([known[w] for w in words])

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Each text's score and the character spans (end exclusive) of its toxic words."""
        docs = [WORD.findall(t or "") for t in texts]
        x = np.tile([1.0, np.log(MARGIN), np.log(MARGIN)], (len(texts), 1))
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        kept = [i for i, d in enumerate(docs) if d]
        if kept:
            code, words = pd.factorize(np.array([w for i in kept for w in docs[i]], dtype=object))
            ends = np.cumsum([len(docs[i]) for i in kept])
            starts = np.concatenate([[0], ends[:-1]])
            p, _ = marginals(self._word_scores(words)[code], starts, self.trans)
            x[kept, 1:] = self._evidence(p, starts)
            for k in np.flatnonzero(np.maximum.reduceat(p, starts) >= 0.5):
                i, tagged = kept[k], p[starts[k]:ends[k]] >= 0.5
                spans[i] = [m.span() for m, hit in zip(WORD.finditer(texts[i]), tagged) if hit]
        return 1 / (1 + np.exp(-np.clip(x @ self.scale, -30, 30))), spans


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 4_000, max_chars: int = 8_000) -> ToxicityModel:
    """Fit on at most `max_docs` labelled documents, picked by a hash of their
    id, of at most `max_chars` characters each (so the training text is bounded).
    Null labels and texts are left out; of equal texts one is used. Without
    labels of both kinds nothing tells toxic texts apart, and all score alike, below 0.5."""
    picked = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("toxic").alias("_toxic")).orderBy(
        F.xxhash64("_id"), "_id", "_toxic").limit(max_docs)
    rows = docs.where(F.length("text") <= max_chars).join(F.broadcast(picked), F.col("doc_id") == F.col("_id"))
    found = rows.select("_id", "_toxic", F.col("text").alias("_text")).toPandas()
    found = found.sort_values(["_id", "_toxic", "_text"]).drop_duplicates("_text")
    texts, toxic = found["_text"].tolist(), found["_toxic"].tolist()
    del found
    return ToxicityModel().fit(texts, toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """`docs` with `toxicity` (0 to 1) and `toxic_spans`, the offsets of toxic
    words; the text itself is returned only with `keep_text`. The score uses
    nothing but the text; a null text scores as an empty one. Existing columns
    with the added names are replaced."""
    kept = [c for c in docs.columns if c not in ("toxicity", "toxic_spans", "_text") and (keep_text or c != text_col)]
    source = docs.select(*kept, F.col(text_col).alias("_text"))
    fitted = source.sparkSession.sparkContext.broadcast(model)  # of fixed size
    schema = T.StructType(source.drop("_text").schema.fields + T.StructType.fromDDL(
        "toxicity double, toxic_spans array<struct<start:int,end:int>>").fields)

    def score(batches):
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("_text")), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(size // STEP_TEXT, prepend=-1))
            for a, b in zip(cuts, [*cuts[1:], batch.num_rows]):
                part = batch.slice(a, b - a)
                scores, spans = fitted.value.score(part.column("_text").to_pylist())
                spans = [[{"start": s, "end": e} for s, e in x] for x in spans]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(scores),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    schema.names)

    return source.mapInArrow(score, schema)
