"""Toxicity scores from subword embeddings.

A word's vector is the mean of the vectors of its character n-grams, a text's
vector the mean over its words, and a linear softmax turns it into a probability.
Embeddings and softmax are trained jointly. Misspelt and inflected forms that no
training text holds share most n-grams with forms that one does.

The model is fitted on the driver from a bounded sample of labelled texts; every
whole text is then scored on the executors. As the model is linear, a word adds a
fixed number to a text's score, which each worker computes once.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rentalytics.llm.text import extended, unused

BUCKETS = 1 << 18
NGRAMS = (3, 4, 5)
CACHED_WORDS = 400_000
EDGES = string.punctuation


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def subwords(word: str) -> list[int]:
    """Bucket numbers of the word's n-grams, its ends marked, and of the whole word."""
    w = f"<{word.strip(EDGES)}>"
    grams = [w[i:i + n] for n in NGRAMS for i in range(len(w) - n + 1)]
    return [zlib.crc32(g.encode("utf-8", "replace")) & (BUCKETS - 1) for g in [w, *grams]]


@dataclass(frozen=True)
class Model:
    """``gain``: what each n-gram's vector adds to the toxic class over the other; ``bias``: the same without words."""

    gain: np.ndarray
    bias: float


class _WordGains(dict):
    """Gain of each word, worked out when first asked for."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.gain = model.gain

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = float(self.gain[subwords(word)].mean())
        return value


def ngram_shares(text: str, known: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams and the share of each in the text's mean; ``known`` keeps words' n-grams."""
    counts = Counter(words_of(text))
    grams = []
    for w in counts:
        if w not in known:
            known[w] = np.array(subwords(w), np.int32)
        grams.append(known[w])
    if not grams:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    each = np.repeat([n / counts.total() / len(g) for n, g in zip(counts.values(), grams)], [len(g) for g in grams])
    seen, at = np.unique(np.concatenate(grams), return_inverse=True)
    return seen.astype(np.int32), np.bincount(at, each).astype(np.float32)


def train(texts: list[str], labels: list[int], weights: list[float] | None = None, dim: int = 4, steps: int = 300,
          rate: float = 0.1, smoothing: float = 10, least: float = 1, seed: int = 1) -> Model:
    """Fit embeddings and softmax together by Adam on the weighted log loss.

    An n-gram starts from the log ratio of its mean shares in toxic and in other
    texts, smoothed by ``smoothing`` rare occurrences; its share counts by the
    cube of that ratio. So the few telling n-grams outweigh the thousands of
    common ones around them, and those with a ratio below ``least`` stay out.
    """
    known: dict[str, np.ndarray] = {}
    bags = [ngram_shares(t, known) for t in texts]
    doc = np.repeat(np.arange(len(bags), dtype=np.int32), [len(b[0]) for b in bags])
    gram, share = (np.concatenate([b[k] for b in bags]) for k in (0, 1))
    y = np.asarray(labels, float)
    rare = smoothing * share.mean() / 10 / len(y) if len(share) else 1.0
    toxic, other = (np.bincount(gram, share * (y[doc] == v), BUCKETS) / (y == v).sum() + rare for v in (1, 0))
    ratio = np.log(toxic / other)
    ratio[np.abs(ratio) < least] = 0
    keep = ratio[gram] != 0
    doc, gram, share = doc[keep], gram[keep], share[keep] * np.abs(ratio[gram[keep]]) ** 3
    norm = np.sqrt((np.bincount(doc, share, len(y)) ** 2).mean()) or 1.0
    seen, gram = np.unique(gram, return_inverse=True)
    share /= norm
    weight = np.ones(len(y)) if weights is None else np.asarray(weights, float)
    weight = (weight / weight.sum())[:, None]
    soft = np.random.default_rng(seed).normal(0, 1, (dim, 1)) * [[-1, 1]]
    params = [soft[:, 1:] * np.sign(ratio[seen]), soft, np.array([1.0, -1.0])]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        emb, soft, bias = params
        vectors = np.stack([np.bincount(doc, share * e[gram], len(y)) for e in emb], 1)
        logits = vectors @ soft + bias
        prob = np.exp(logits - logits.max(1, keepdims=True))
        prob /= prob.sum(1, keepdims=True)
        wrong = (prob - np.stack([1 - y, y], 1)) * weight
        back = wrong @ soft.T
        grads = [np.stack([np.bincount(gram, share * b[doc], len(seen)) for b in back.T]), vectors.T @ wrong, wrong.sum(0)]
        for p, g, m, v in zip(params, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-5)
    emb, soft, bias = params
    gain = np.zeros(BUCKETS)
    gain[seen] = (soft[:, 1] - soft[:, 0]) @ emb * np.abs(ratio[seen]) ** 3 / norm
    return Model(gain, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic",
        sample_rows: int = 3000, max_chars: int = 20_000) -> Model:
    """Fit on at most ``sample_rows`` labelled texts of at most ``max_chars`` characters.

    Up to half of the sample is toxic; weights restore the true shares. An id with
    several labels counts as toxic if one of them says so; null labels are left
    out. Without labels of both kinds the model gives every text the same score.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(
        F.col(doc_id).alias("doc_id")).agg(F.max(label).alias("label"))
    share = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picked = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2)
              for v in (0, 1)]
    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .where(F.length("text") <= max_chars)
            .join(F.broadcast(picked[0].union(picked[1])), "doc_id").dropDuplicates(["doc_id"])
            .orderBy("doc_id").select("text", "label").collect())
    found = Counter(r["label"] for r in rows)
    if len(found) < 2:
        return Model(np.zeros(BUCKETS, np.float32), 9.0 if found.get(1) else -9.0)
    return train([r["text"] for r in rows], [r["label"] for r in rows],
                 [share[r["label"]] / found[r["label"]] for r in rows])


def score(docs: DataFrame, model: Model, name: str = "score", text: str = "text") -> DataFrame:
    """``docs`` with column ``name``, the probability that the whole text is toxic; 0 if it has no words.

    A column of that name is replaced.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at, fields = docs.columns.index(text), [*docs.columns, name]

    def run(batches):
        gains = _WordGains(shared.value)
        for b in batches:
            found = []
            for t in b.column(at):
                words = words_of(t.as_py())
                z = shared.value.bias + sum(map(gains.__getitem__, words)) / max(1, len(words))
                found.append(1 / (1 + math.exp(-max(z, -700.0))) if words else 0.0)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found, pa.float64())], fields)

    return docs.mapInArrow(run, extended(docs, name, DoubleType()))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    name = unused(docs, "toxicity")
    return score(docs, model, name, text).where(F.col(name) < threshold).drop(name)
